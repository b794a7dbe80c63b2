"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapline.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write df once to a fresh folder of the shared checkpoint folder and return the written table.

    Later steps read the table instead of computing df again, also after executors are lost, and
    Spark knows its size, so it broadcasts the table only below its own size threshold.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
