"""Exact order statistics per group without gathering a group's rows in one place.

Values are first counted per (group, value) with map-side combining, so a hot group shrinks to
its number of distinct values before any window runs. The running count over those distinct
values then locates the middle ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, group: list[str], value: str, out: str = "median") -> DataFrame:
    """Per group: the middle value in sorted order, or the mean of the two middle values.

    Returns the group columns, n (rows with a non-NULL value) and out.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.select(
        *group, value, "_c",
        F.sum("_c").over(w).alias("_hi"),
        F.sum("_c").over(Window.partitionBy(*group)).alias("n"),
    ).withColumn("_lo", F.col("_hi") - F.col("_c") + 1)
    lower_rank = F.floor((F.col("n") + 1) / 2)
    upper_rank = F.floor(F.col("n") / 2) + 1
    lower = F.when((F.col("_lo") <= lower_rank) & (lower_rank <= F.col("_hi")), F.col(value))
    upper = F.when((F.col("_lo") <= upper_rank) & (upper_rank <= F.col("_hi")), F.col(value))
    return ranked.groupBy(*group).agg(
        F.first("n").alias("n"),
        ((F.max(lower) + F.max(upper)) / 2).alias(out),
    )
