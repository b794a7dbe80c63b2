"""The hash tree, against a plain version that keeps all nodes in lists."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tapline.llm import manifest


def h(text):
    return sha256(text.encode()).hexdigest()


def climb(nodes):
    """Top node of a list of digests, and the text of all neighbours of each on its way up."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for leaf, place in enumerate(at):
            run = runs[place // 16]
            proofs[leaf] += "".join(run[:place % 16] + run[place % 16 + 1:])
        nodes, at = [h("".join(run)) for run in runs], [place // 16 for place in at]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [[1], [3], [1, 1, 1], [16, 17, 1], [4096, 4097, 2], [300] + [1] * 20])
def test_matches_plain_tree(spark, sizes):
    rows, expected, subroots, parts = [], {}, [], []
    for part, size in enumerate(sizes):
        name = None if part == 0 else f"part {chr(200 + part)}"
        leaves = [h(f"{part}:{i}") for i in range(size)]
        rows += [(part * 10_000 + i, name, leaf, leaf if i % 3 else h("changed")) for i, leaf in enumerate(leaves)]
        subroot, proofs = climb(leaves)
        subroots.append(subroot)
        parts.append((part, leaves, proofs))
    root, upper = climb(subroots)
    for part, leaves, proofs in parts:
        for i, leaf in enumerate(leaves):
            expected[part * 10_000 + i] = (leaf, subroots[part], root, h(proofs[i] + upper[part]), bool(i % 3))
    table = spark.createDataFrame(rows, "id long, part string, leaf string, received string").withColumn("tree", F.lit("extra"))
    found = manifest.verify_rows(table.repartition(5), with_proofs=True).collect()
    assert {r.id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found} == expected
    assert all((r.folded_root == r.root) == r.verified and manifest.fold(r.leaf, r.proof) == root for r in found)


def test_nulls_repeated_rows_and_no_rows(spark):
    rows = [(None, None, h("a"), h("a")), (None, None, h("a"), h("a")), (1, "x", h("b"), h("b"))]
    table = spark.createDataFrame(rows, "id long, part string, leaf string, received string")
    found = manifest.verify_rows(table)
    assert sorted((r.id or 0, r.leaf, r.verified) for r in found.collect()) == [
        (0, h("a"), True), (0, h("a"), True), (1, h("b"), True)]
    assert manifest.verify_rows(table.limit(0)).collect() == []


def test_digests_tell_fields_apart(spark):
    row = spark.range(1).select(
        manifest.digest_of(F.lit("a"), F.lit("ü")).alias("a"), manifest.digest_of(F.lit("aü"), F.lit("")).alias("b"),
        manifest.digest_of(F.lit(None), F.lit(12)).alias("c")).first()
    assert row.a == h("1:a2:ü") and row.b == h("3:aü0:") and row.c == h("-2:12")
