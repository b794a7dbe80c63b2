"""Access to the landed raw tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables a bar-chain warehouse lands before any cleaning.
LANDED_TABLES = ("till_lines", "feed_files", "pos_batches", "stock_counts", "menu_responses")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from data_dir."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
