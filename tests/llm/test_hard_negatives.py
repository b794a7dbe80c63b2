"""Hard negatives, against scores of all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tapline.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<double>"


def plain(rows, anchors, positives, negatives):
    vectors = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    found = []
    for a in anchors:
        label, vector = vectors[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i, other) for i, (other, v) in vectors.items() if i != a)
        for score, positive, _ in [row for row in scored if row[2] == label][:positives]:
            fit = [row for row in scored if row[2] != label and 30 * -score <= 100 * -row[0] <= 90 * -score][:negatives]
            found += [(a, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    return sorted(found)


def mined(spark, rows, **options):
    table = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("extra")).withColumn("id", F.lit(0))
    return mining.hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0, **options)


@pytest.mark.parametrize("size", [1.0, 1e6])  # the larger scores are beyond exact floating point
def test_matches_scores_of_all_pairs(spark, monkeypatch, size):
    draw = random.Random(2)
    centres = [[draw.gauss(0, size) for _ in range(6)] for _ in range(5)]
    rows = [(i, draw.randrange(3), [c + draw.gauss(0, size / 5) for c in draw.choice(centres)]) for i in range(400)]
    rows += [(i, draw.randrange(3), rows[7][2]) for i in range(400, 600)]  # many equal vectors
    monkeypatch.setattr(mining, "BLOCK_VALUES", 1200)
    found = mined(spark, rows, positives=3, negatives=4).collect()
    assert sorted(map(tuple, found)) == plain(rows, range(0, 600, 10), 3, 4)


def test_tree_leaves_out_far_subtrees(monkeypatch):
    """In clustered vectors, most rows are never scored, and the best are the same."""
    import numpy as np

    monkeypatch.setattr(mining, "LEAF", 50)
    draw = np.random.default_rng(1)
    vectors = np.floor((draw.normal(0, 300, (20, 16))[draw.integers(0, 20, 4000)] + draw.normal(0, 5, (4000, 16))))
    ids, labels, k = np.arange(4000), draw.integers(0, 2, 4000), 3
    tree = mining._Tree(ids, labels, vectors, np.sqrt((vectors**2).sum(axis=1).max()))
    scored = []
    monkeypatch.setattr(tree, "_score", lambda rows, anchors, active, same, score=tree._score: (
        scored.append(len(rows) * len(active)), score(rows, anchors, active, same)))
    best = (vectors[:30] @ vectors.T).max(axis=1).astype(np.int64)
    anchors = mining._Anchors(ids[:30], labels[:30], vectors[:30], best[:, None] * 9 // 10, best[:, None] * 2,
                              np.full((30, 1, k), mining.NONE), np.zeros((30, 1, k), np.int64))
    tree.search(anchors, True)
    for i in range(30):
        scores = vectors[i] @ vectors.T
        right = [j for j in np.lexsort((ids, -scores)) if labels[j] == labels[i] and j != i and scores[j] >= best[i] * 9 // 10][:k]
        assert anchors.found[i, 0][anchors.scores[i, 0] > mining.NONE].tolist() == right
    assert sum(scored) < 30 * 4000 / 2


def test_odd_rows(spark):
    rows = [(10, 1, [1.0, 0.0]), (1, 1, [1.0]), (2, 2, [0.5, 0.0]), (2, 2, [0.5, 0.0]), (3, 2, [float("nan"), 1.0]), (4, 2, None),
            (5, None, [0.5, 0.0]), (6, 2, [None, 0.5]), (7, 2, [float("inf"), 0.0]), (None, 2, [0.5, 0.0]), (8, 2, [1e30, 0.0]), (9, 2, [])]
    assert [tuple(r) for r in mined(spark, rows).collect()] == [(10, 1, 1, 2, 65536, 32768)]
    assert mined(spark, rows[-2:]).collect() == [] and mined(spark, rows[:0]).collect() == []
