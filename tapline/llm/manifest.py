"""A hash tree over a dataset, so that every row can be checked against one root digest.

Each row's digest is a leaf. The leaves of each part of the dataset, such as a source, form a tree in which 16
neighbours make one node, and the tops of the parts' trees form another one below the root. The tree is cut into
blocks of 4,096 nodes. A first pass reduces each block to its top node; the tops are arranged in blocks again, until one
node is left. On the way back, each block meets the nodes it needs from outside, and finishes the proofs of its
own nodes: the neighbours with which a digest is hashed, level by level, up to the root.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.storage import stored
from tapline.operators.keys import assign_ids

FAN = 16
LEVELS = 3  # of a block
BLOCK = FAN**LEVELS
NODES = "tree long, place long, size long, digest string"


def digest_of(*values: Column) -> Column:
    """SHA-256 of the values in lower-case hexadecimal; the length before each keeps them apart, and nulls count as "-"."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)).cast("binary"), 256)


def joined(digests: Iterable[str]) -> str:
    """The digest of several digests, in order."""
    return sha256("".join(digests).encode()).hexdigest()


def fold(digest: str, proof: list[str]) -> str:
    """The node that a digest leads to; proof holds the digests to its left and to its right for each level."""
    for left, right in zip(proof[::2], proof[1::2], strict=True):
        digest = joined((left, digest, right))
    return digest


def _levels(size: int) -> int:
    """Levels above the nodes of a tree of this size within their block."""
    levels = 0
    while size > 1 and levels < LEVELS:
        size, levels = -(-size // FAN), levels + 1
    return levels


def _climb(digests: list[str], levels: int) -> tuple[list[list[str]], str]:
    """For each digest of a block its proof up to the block's top node, and that node."""
    proofs: list[list[str]] = [[] for _ in digests]
    width = 1
    for _ in range(levels):
        above = []
        for first in range(0, len(digests), FAN):
            run = digests[first:first + FAN]
            above.append(joined(run))
            for i in range(len(run)):
                sides = ["".join(run[:i]), "".join(run[i + 1:])]
                for proof in proofs[(first + i) * width:(first + i + 1) * width]:
                    proof += sides
        digests, width = above, width * FAN
    return proofs, digests[0]


def _top(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    tree, place, size = (int(nodes[c].iloc[0]) for c in ("tree", "place", "size"))
    _, top = _climb(nodes["digest"].tolist(), _levels(size))
    return pd.DataFrame({"tree": [tree], "place": [place // BLOCK], "size": [-(-size // BLOCK)], "digest": [top]})


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).alias("block")


def _proofs(nodes: DataFrame) -> DataFrame:
    """tree, place, digest, proof, subroot and root of all nodes (tree, place, size, digest).

    size is the number of nodes of the tree on the same level. Every call leaves a 4,096th of the nodes.
    """
    count, largest = nodes.agg(F.count("*"), F.max("size")).first()
    if count <= 1:
        return nodes.select("tree", "place", "digest", F.array().cast("array<string>").alias("proof"),
                            F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    if largest == 1:  # one node is left of each tree; together they make up the last tree
        last = nodes.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(count).alias("size"), "digest")
        return _proofs(last).select(
            F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "digest", "proof",
            F.col("digest").alias("subroot"), "root")

    return _with_outer_nodes(nodes).applyInPandas(
        lambda nodes, above: _complete(nodes, above).drop(columns="size"),
        "tree long, place long, digest string, proof array<string>, subroot string, root string")


def _complete(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """A block's nodes with their whole proofs, given that of the block's top node."""
    nodes = nodes.sort_values("place")
    proofs, _ = _climb(nodes["digest"].tolist(), _levels(int(nodes["size"].iloc[0])))
    outer = list(above["proof"].iloc[0])
    return nodes.drop(columns="block", errors="ignore").assign(
        proof=[proof + outer for proof in proofs], subroot=above["subroot"].iloc[0], root=above["root"].iloc[0])


def _with_outer_nodes(nodes: DataFrame):
    """The nodes of each block beside the proof of the block's top node."""
    tops = stored(nodes.groupBy("tree", _block()).applyInPandas(_top, NODES), "manifest-tops")
    outer = _proofs(tops).select("tree", F.col("place").alias("block"), "proof", "subroot", "root")
    return nodes.groupBy("tree", _block()).cogroup(outer.groupBy("tree", "block"))


def verify_rows(rows: DataFrame, with_proofs: bool = False) -> DataFrame:
    """Check rows (id, part, leaf, received) against the hash tree over all leaves.

    leaf is the digest of a row as it was archived, received that of the row as it is now. The tree has the leaves of a
    part in order of id, the parts in order of their names, and nulls first. Returns id, leaf, subroot (top of the
    part's tree), root, proof_sha256 (digest of all digests in the proof), folded_root (what received leads to with
    the archived proof) and verified, whether that is the root; with_proofs adds the proof itself. Rows with equal ids are
    leaves of their own, in order of their digests. No rows give no rows. Digests mustn't be null.
    """
    rows = stored(rows.select("id", "part", "leaf", "received"), "manifest-leaves")
    ordered = assign_ids(rows, ["part", "id", "leaf", "received"], id_col="at")
    parts = ordered.groupBy("part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    parts = stored(assign_ids(parts, ["first"], start_after=-1, id_col="tree"), "manifest-parts").withColumnRenamed("part", "of")
    nodes = ordered.join(parts, F.col("part").eqNullSafe(F.col("of"))).select(
        F.col("id").cast("string"), "tree", (F.col("at") - F.col("first")).alias("place"), "size", F.col("leaf").alias("digest"), "received")

    def finish(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        found = _complete(nodes, above).rename(columns={"digest": "leaf"})
        found["proof_sha256"] = found["proof"].map(joined)
        found["folded_root"] = [fold(received, proof) for received, proof in zip(found["received"], found["proof"], strict=True)]
        found["verified"] = found["folded_root"] == found["root"]
        return found[columns]

    schema = "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    schema += ", proof array<string>" if with_proofs else ""
    columns = [field.split()[0] for field in schema.split(", ")]
    checked = _with_outer_nodes(nodes).applyInPandas(finish, schema)
    return checked.withColumn("id", F.col("id").cast(rows.schema["id"].dataType))
