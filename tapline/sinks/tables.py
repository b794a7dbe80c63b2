"""Parquet tables: versioned staging tables, and report tables that are only appended to.

Nothing here deletes data: a replaced stage gets a new version beside the old ones.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Schemas of the report tables, in load order. Ids are 64-bit; amount is DECIMAL(18,2);
# dim_date keeps the calendar's generated types.
REPORT_SCHEMAS = {
    "bars": "id BIGINT, bar STRING",
    "glasses": "id BIGINT, glass STRING",
    "cocktails": "id BIGINT, glass_id BIGINT, drink STRING",
    "bar_stock": "id BIGINT, bar_id BIGINT, glass_id BIGINT, stock BIGINT",
    "fact_transactions": "id BIGINT, bar_id BIGINT, cocktail_id BIGINT, date TIMESTAMP_NTZ, amount DECIMAL(18,2), month STRING",
    "dim_date": (
        "date DATE, date_id STRING, calendar_day INT, hour INT, week_number INT, month STRING, "
        "quarter INT, year INT, day_name STRING"
    ),
}

# Tables stored partitioned, with their partition columns.
PARTITION_COLUMNS = {"fact_transactions": ["month"]}


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at path, or None when nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def exists(spark: SparkSession, path: str, schema: str) -> bool:
    """Whether a table folder exists at path (it may hold no rows)."""
    try:
        spark.read.schema(schema).parquet(path)
        return True
    except AnalysisException:
        return False


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write df as a Parquet table: a new table by default, or appended to one with mode="append"."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def new_snapshot_id() -> str:
    """A sortable, unique name for one version of a table."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of a snapshot table, or None when none was written."""
    table = read_if_exists(spark, path)
    if table is None:
        return None
    newest = table.agg(F.max("snapshot")).first()[0]
    return table.where(F.col("snapshot") == newest).drop("snapshot")


def add_version(df: DataFrame, path: str) -> DataFrame:
    """Add df to the table at path as a version of its own and return it read back, also if it has no rows."""
    snapshot = new_snapshot_id()
    write_table(df.withColumn("snapshot", F.lit(snapshot)), path, mode="append", partition_by=["snapshot"])
    table = read_if_exists(df.sparkSession, path)
    if table is None:
        return df.sparkSession.createDataFrame([], df.schema)
    return table.where(F.col("snapshot") == snapshot).drop("snapshot")


def stage_replace(df: DataFrame, path: str) -> DataFrame:
    """Make df the current version of the staging table at path, unless it has no rows.

    Each replacement appends a new version (a snapshot partition) in a single pass; readers see
    the newest. An empty extract writes no partition, so the previous stage stays current, and a
    stage never written reads as empty. Earlier versions are kept, never deleted.
    """
    spark = df.sparkSession
    write_table(df.withColumn("snapshot", F.lit(new_snapshot_id())), path, mode="append", partition_by=["snapshot"])
    current = latest_snapshot(spark, path)
    return current if current is not None else spark.createDataFrame([], df.schema)


def create_report_tables(spark: SparkSession, root: str, tables: list[str] | None = None) -> dict[str, str]:
    """Create each report table under root unless it exists; return table name -> path."""
    paths = {}
    for name in tables or list(REPORT_SCHEMAS):
        path = f"{root.rstrip('/')}/{name}"
        if not exists(spark, path, REPORT_SCHEMAS[name]):
            empty = spark.createDataFrame([], REPORT_SCHEMAS[name])
            write_table(empty, path, mode="append", partition_by=PARTITION_COLUMNS.get(name))
        paths[name] = path
    return paths
