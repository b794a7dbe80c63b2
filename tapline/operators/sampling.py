"""Exact-size stratified random samples, drawn in parallel.

Each row gets a uniform pseudo-random number from a hash of the seed and its columns, so the
draw is repeatable and survives task retries. A stratum of n rows keeps the k rows with the
smallest numbers, which is a uniform sample without replacement. To find them without ranking
a whole stratum in one task, the numbers are bucketed: counts per (stratum, bucket) locate the
bucket holding the k-th number; rows below it are kept outright and only that one bucket's rows
are ranked.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.session import broadcast_if_small

# Buckets of the unit interval; the boundary bucket holds about n / BUCKETS rows of a stratum.
BUCKETS = 1 << 20
_MASK = (1 << 52) - 1


def uniform_hash(seed: int, columns: list[str]) -> Column:
    """A number in [0, 1) from a 64-bit hash of seed and the columns."""
    h = F.xxhash64(F.lit(seed), *columns)
    return h.bitwiseAND(F.lit(_MASK)).cast("double") / float(1 << 52)


def sample_per_group(df: DataFrame, group: list[str], size: Callable[[Column], Column], seed: int = 0) -> DataFrame:
    """Keep exactly size(n) rows of each group of n rows (every row when size(n) >= n).

    The input is read twice: once to count rows per (group, bucket), once to select.
    """
    cols = df.columns
    u = df.withColumn("_u", uniform_hash(seed, cols)).withColumn(
        "_b", F.floor(F.col("_u") * BUCKETS).cast("long"))
    per_bucket = u.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    cum = per_bucket.select(
        *group, "_b", "_c", F.sum("_c").over(running).alias("_cum"), F.sum("_c").over(whole).alias("_n"),
    ).withColumn("_k", size(F.col("_n")))
    # The boundary bucket is the first whose running count reaches k; _before rows precede it.
    bounds = (
        cum.groupBy(*group)
        .agg(F.first("_k").alias("_k"),
             F.min(F.when(F.col("_cum") >= F.col("_k"), F.struct("_b", (F.col("_cum") - F.col("_c")).alias("_before"))))
             .alias("_m"))
        .select(*group, "_k", F.col("_m._b").alias("_boundary"), F.col("_m._before").alias("_before"))
    )
    tagged = u.join(broadcast_if_small(bounds), group)
    below = tagged.where(F.col("_boundary").isNull() | (F.col("_b") < F.col("_boundary")))
    edge_order = Window.partitionBy(*group, "_b").orderBy("_u", *cols)
    edge = (
        tagged.where(F.col("_b") == F.col("_boundary"))
        .withColumn("_r", F.row_number().over(edge_order))
        .where(F.col("_r") <= F.col("_k") - F.col("_before"))
    )
    return below.select(*cols).unionByName(edge.select(*cols))
