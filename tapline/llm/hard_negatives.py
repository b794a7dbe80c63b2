"""Hard negatives for contrastive training: rows of other labels that score close to, but not as high as, a positive.

Scores are inner products of vectors rounded to whole numbers, so results are exact. One more component brings all
vectors to the same length; a range of scores then is a ring of distances around the anchor, and a tree over distances
can search it. Each node of the tree has a few split points, and every row belongs to the nearest. A split point knows the
least and largest distance to the rows of every subtree; a subtree whose distances can't meet the ring is left out. All
rows of the leaves that remain are scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.storage import stored

SPLITS = 8
LEAF = 1024
CELLS_AT_ONCE = 2_000_000  # scores held at a time
BLOCK_VALUES = 4_000_000  # components of the vectors, and of the anchors, that a task gets
NONE = -(1 << 62)  # below every score
EXACT = float(1 << 53)  # whole numbers up to here are exact in floating point
WANTED = "array<struct<positive_id: long, low: long, high: long>>"


@dataclass
class _Anchors:
    """Anchors with the ranges of scores wanted (anchor x range) and the best rows found for each so far."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scores: np.ndarray
    found: np.ndarray


class _Tree:
    """A tree over the rows of a block, which are in order of id."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, reach: float):
        self.ids, self.labels, self.vectors, self.reach = ids, labels, vectors, reach
        rest = np.sqrt(np.maximum(reach**2 - (vectors**2).sum(axis=1), 0))
        self.lifted = np.column_stack([vectors, rest])
        self.draw = np.random.default_rng(len(ids))
        self.root = self._node(np.arange(len(ids)))

    def _node(self, rows: np.ndarray) -> tuple:
        """(rows, None) for a leaf, else (subtrees, (split points, least distances, largest distances))."""
        points = np.unique(self.lifted[self.draw.choice(rows, min(SPLITS, len(rows)), replace=False)], axis=0)
        if len(rows) <= LEAF or len(points) < 2:
            return rows, None
        distances = self._distances(self.lifted[rows], points)
        nearest = distances.argmin(axis=1)
        parts = [nearest == i for i in np.unique(nearest)]
        if len(parts) < 2:
            return rows, None
        least = np.array([distances[part].min(axis=0) for part in parts])
        largest = np.array([distances[part].max(axis=0) for part in parts])
        return [self._node(rows[part]) for part in parts], (points, least, largest)

    def _distances(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))

    def search(self, anchors: _Anchors, same_label: bool) -> None:
        """Update the best rows found for every range of every anchor."""
        self._visit(self.root, anchors, np.arange(len(anchors.ids)), same_label)

    def _visit(self, node: tuple, anchors: _Anchors, active: np.ndarray, same_label: bool) -> None:
        inside, splits = node
        if splits is None:
            step = max(1, CELLS_AT_ONCE // len(inside))
            for first in range(0, len(active), step):
                self._score(inside, anchors, active[first:first + step], same_label)
            return
        points, least, largest = splits
        vectors = anchors.vectors[active]
        to_points = self._distances(np.column_stack([vectors, np.zeros(len(active))]), points)
        length = (vectors**2).sum(axis=1) + self.reach**2
        slack = 1e-6 * self.reach
        for i, subtree in enumerate(inside):
            # The nearest and farthest that a row of the subtree can be, by the triangle inequality at each split point.
            nearest = np.maximum(least[i] - to_points, to_points - largest[i]).max(axis=1)
            farthest = (to_points + largest[i]).min(axis=1)
            limits = anchors.low[active].min(axis=1), anchors.high[active].max(axis=1)
            outer, inner = (np.sqrt(np.maximum(length - 2.0 * score, 0)) for score in limits)
            kept = active[(nearest <= outer + slack) & (farthest >= inner - slack)]
            if len(kept):
                self._visit(subtree, anchors, kept, same_label)

    def _score(self, rows: np.ndarray, anchors: _Anchors, active: np.ndarray, same_label: bool) -> None:
        """Score all rows against the active anchors and merge the best of each range; ties go to smaller ids."""
        left, right = anchors.vectors[active], self.vectors[rows]
        if self.reach * np.sqrt((left**2).sum(axis=1).max()) >= EXACT:
            left, right = left.astype(np.int64), right.astype(np.int64)
        scores = (left @ right.T).astype(np.int64)
        alike = anchors.labels[active][:, None] == self.labels[rows]
        scores[(alike != same_label) | (anchors.ids[active][:, None] == self.ids[rows])] = NONE
        order = np.argsort(-scores, axis=1, kind="stable")
        scores = np.take_along_axis(scores, order, axis=1)
        k = anchors.scores.shape[2]
        for range_ in range(anchors.low.shape[1]):
            low, high = anchors.low[active, range_, None], anchors.high[active, range_, None]
            place = (scores > high).sum(axis=1)[:, None] + np.arange(k)
            within = np.minimum(place, len(rows) - 1)
            new = np.take_along_axis(scores, within, axis=1)
            new[(place >= len(rows)) | (new < low)] = NONE
            both = np.hstack([anchors.scores[active, range_], new])
            ids = np.hstack([anchors.found[active, range_], self.ids[rows][np.take_along_axis(order, within, axis=1)]])
            best = np.lexsort((ids, -both))[:, :k]
            anchors.scores[active, range_] = both = np.take_along_axis(both, best, axis=1)
            anchors.found[active, range_] = np.take_along_axis(ids, best, axis=1)
            anchors.low[active, range_] = np.maximum(low[:, 0], both[:, -1])


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    values = pa.concat_arrays(column.chunks).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(rows, len(values) // rows)


def _search_block(anchors: pa.Table, rows: pa.Table, k: int, same_label: bool, reach: float) -> pa.Table:
    """The k best rows of a block for every range of every anchor."""
    names = ["anchor_id", "positive_id", "vec_id", "score"]
    if not anchors.num_rows or not rows.num_rows:
        return pa.table({name: pa.array([], pa.int64()) for name in names})
    rows = rows.sort_by("id")
    tree = _Tree(rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["v"], rows.num_rows), reach)
    wanted = anchors["wanted"].to_pylist()
    width = max(map(len, wanted))
    # Anchors with fewer ranges get empty ones: above all scores and, at once, below them.
    ranges = np.array([[(r["low"], r["high"]) for r in row] + [(-NONE, NONE)] * (width - len(row)) for row in wanted], np.int64)
    search = _Anchors(
        anchors["id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["v"], len(wanted)),
        ranges[:, :, 0].copy(), ranges[:, :, 1].copy(), np.full((len(wanted), width, k), NONE), np.zeros((len(wanted), width, k), np.int64))
    tree.search(search, same_label)
    anchor, range_, place = np.nonzero(search.scores > NONE)
    positive = [wanted[a][r]["positive_id"] for a, r in zip(anchor.tolist(), range_.tolist(), strict=True)]
    return pa.table([pa.array(search.ids[anchor]), pa.array(positive, pa.int64()), pa.array(search.found[anchor, range_, place]),
                     pa.array(search.scores[anchor, range_, place])], names)


def _best(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool, reach: float, width: int) -> DataFrame:
    """The k best rows for every range of every anchor, with their rank.

    Rows and anchors are dealt to blocks of bounded size, and every block of anchors meets every block of rows.
    """
    size = max(1, BLOCK_VALUES // max(width, 1))
    row_blocks, anchor_blocks = (max(1, -(-df.count() // size)) for df in (rows, anchors))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    found = (
        dealt(anchors, "a", anchor_blocks, "r", row_blocks).groupBy("a", "r")
        .cogroup(dealt(rows, "r", row_blocks, "a", anchor_blocks).groupBy("a", "r"))
        .applyInArrow(lambda left, right: _search_block(left, right, k, same_label, reach),
                      "anchor_id long, positive_id long, vec_id long, score long")
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """id, label and v (whole numbers, as double) of the usable vectors, one row for each id."""
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(x.cast("double") * scale, F.lit(2.0)))
    usable = F.coalesce(squares < float(1 << 61), F.lit(False))
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), v.alias("v")).alias("row"))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30,
                   most: int = 90, scale: int = 256) -> DataFrame:
    """Return anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    vectors has vec_id, label and embedding; is_anchor, over vec_id, tells the anchors. Components are multiplied by
    scale and rounded down, and a row's score is its inner product with the anchor. An anchor's positives are the other
    rows of its label with the highest scores. For each, the result has the rows of other labels with the highest scores
    from least to most percent of the positive's. Ties go to smaller ids.

    Rows with a null id or label, a null vector or a null, infinite or NaN component take no part, nor do those with
    components so large that scores would leave 64 bits. Shorter vectors count as ending in zeros. Of rows with
    the same id, the one with the smallest label and vector counts. Other columns are ignored.
    """
    rows = stored(_whole_numbers(vectors, scale), "vectors")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    width, reach = rows.agg(F.max(F.size("v")), F.max(length)).first()
    width, reach = width or 0, reach or 0.0
    rows = rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v"))))
    anchors = rows.withColumnRenamed("id", "vec_id").where(is_anchor).select(
        F.col("vec_id").alias("id"), F.col("label").alias("label"), F.col("v").alias("v"))  # columns apart from those of rows
    everything = F.array(F.struct(F.lit(None).alias("positive_id"), F.lit(NONE).alias("low"), F.lit(-NONE).alias("high")))
    near = stored(_best(anchors.withColumn("wanted", everything.cast(WANTED)), rows, positives, True, reach, width).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    part = F.col("positive_score").cast("decimal(20,0)") / 100  # exact
    ranges = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(
        "positive_id", F.ceil(part * least).cast("long").alias("low"), F.floor(part * most).cast("long").alias("high"))).alias("wanted"))
    found = _best(anchors.join(ranges, "id"), rows, negatives, False, reach, width)
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
