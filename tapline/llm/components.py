"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.storage import stored


def _towards_least(links: DataFrame) -> DataFrame:
    """For each node a with links (a, b): its least neighbour or itself, beside every link."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Return node and root for each node of the links (columns a and b); root is the least node reachable.

    Each round hangs the larger neighbours of every node, then the smaller ones, onto its least
    neighbour, until every component is a star around its least node. That takes a number of rounds
    that grows with the logarithm of the components' size. Every round is a stored table; only two
    numbers a round reach the driver. Links from a node to itself and repeated links do no harm; rows with
    a null are ignored.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        larger = _towards_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = _towards_least(larger)
        links = stored(
            smaller.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(smaller.select("a", "least")).distinct(), "links",
        )
