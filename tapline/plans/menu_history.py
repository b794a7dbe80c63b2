"""Type 2 history of the menu: when each drink was listed under each glass, and what it sold in that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.operators.history import History, merge_history
from tapline.plans import staging
from tapline.plans.reports import round_menus
from tapline.session import broadcast_if_small
from tapline.sources.landing import read_table

PAIR = ["glass", "drink"]


def merge_rounds(stored: History | None, glasses: DataFrame, pairs: DataFrame) -> History:
    """Merge fetch rounds into the stored history, closing the versions of pairs that aren't listed any more.

    glasses has a row for each round and glass whose drinks are known; a glass without an answer ends no version. pairs has
    the drinks listed in each. Both have round_start and may hold rounds that are already stored.
    """
    listed = pairs.where("glass IS NOT NULL AND drink IS NOT NULL").select("round_start", *PAIR).distinct().withColumn("listed", F.lit(True))
    known = listed.select(*PAIR) if stored is None else listed.select(*PAIR).union(stored.versions.select(*PAIR))
    entries = glasses.select("round_start", "glass").distinct().join(known.distinct(), "glass").join(
        listed, ["round_start", *PAIR], "left").select(*PAIR, "round_start", F.coalesce("listed", F.lit(False)).alias("listed"))
    return merge_history(stored, entries, PAIR, "round_start", ["listed"], F.col("listed"))


def listings_with_sales(versions: DataFrame, sales: DataFrame) -> DataFrame:
    """The times in which pairs were listed, each with the number and amount of the drink's sales in it."""
    listed = versions.where("listed").drop("listed")
    during = (F.col("time") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("time") < F.col("valid_to")))
    key = [*PAIR, "valid_from"]
    by_time = sales.groupBy("drink", "time").agg(F.count("*").alias("sales"), F.sum("amount").alias("revenue"))
    sold = by_time.join(broadcast_if_small(listed), "drink").where(during).groupBy(*key).agg(
        F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"))
    return listed.join(sold, key, "left").select(
        *key, "valid_to", "is_current", F.coalesce("sales", F.lit(0)).alias("sales"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def menu_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the first half of the fetch rounds, then the others, as repeated runs would; return all listings with their sales."""
    glasses, pairs = round_menus(read_table(spark, data_dir, "menu_responses"))
    middle = (glasses.agg(F.max("round_no")).first()[0] or 0) // 2
    history = merge_rounds(None, glasses.where(F.col("round_no") <= middle), pairs.where(F.col("round_no") <= middle))
    history = merge_rounds(history, glasses.where(F.col("round_no") > middle), pairs.where(F.col("round_no") > middle))
    return listings_with_sales(history.versions, staging.conformed_sales(spark, data_dir))
