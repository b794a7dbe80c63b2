"""Session helpers: recommended settings, the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Settings a job of this library expects; a cluster's own values take precedence when set.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Largest number of rows and bytes a side may have to be broadcast by broadcast_if_small.
DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 256 << 20


def build_session(master: str | None = None, app_name: str = "tapline", **conf: str) -> SparkSession:
    """Create or fetch a session with the settings above; keyword arguments override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables."""
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
    if not directory and spark.sparkContext.master.startswith("local"):
        # A single-machine session without a configured folder keeps its work in a private one.
        directory = tempfile.mkdtemp(prefix="tapline-")
        spark.sparkContext.setCheckpointDir(directory)
        directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: tables written by a load need a folder shared by the cluster"
        )
    return directory.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """df.checkpoint(), also in a local session that names no checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint folder, unique to this run, for tables a job writes."""
    return f"{checkpoint_dir(spark)}/tapline-{label}-{uuid.uuid4().hex[:12]}"


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when df has at most max_rows rows; reads no more than max_rows + 1 of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def fits_broadcast(df: DataFrame, max_rows: int, max_bytes: int) -> bool:
    """True when df has at most max_rows rows and max_bytes bytes; reads no more than max_rows + 1 rows."""
    kinds = (StringType, BinaryType, ArrayType, MapType, StructType)
    width = F.lit(0).cast("long")
    for field in df.schema.fields:
        text = F.col(f"`{field.name}`").cast("string")
        width += F.coalesce(F.octet_length(text), F.lit(0)) if isinstance(field.dataType, kinds) else F.lit(8)
    rows, size = df.limit(max_rows + 1).agg(F.count("*"), F.sum(width)).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark df for broadcast only when its rows and bytes are proven to be within the bounds.

    The rows that are counted are kept, so a small frame is computed once, however much it reads. Beyond the
    bound the frame is returned unchanged and the join falls back to a shuffle join, which adaptive execution
    may still turn into a broadcast from runtime sizes.
    """
    counted = checkpointed(df.limit(max_rows + 1))
    return F.broadcast(counted) if fits_broadcast(counted, max_rows, max_bytes) else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartition a scan whose rows lie in fewer partitions than there are cores.

    A large table read from many files already has enough partitions and is returned as is; a table stored in a
    few large row groups would otherwise run its parsing in a few tasks. Such a file is cut into many partitions
    too, but most of them are empty, so the rows of each are counted; of a Parquet table, that reads no column.
    Rows are dealt by a hash of all columns: dealing them in turn would have Spark sort each partition first.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        sizes = df.groupBy(F.spark_partition_id()).count()
        largest, rows = sizes.agg(F.max("count"), F.sum("count")).first()
        if (largest or 0) * target <= 2 * (rows or 0):
            return df
    return df.repartition(target, *df.columns)
