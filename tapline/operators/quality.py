"""Validation: named checks over whole tables, failure reports and gates.

A check is a (column, check name, failing condition) triple. All checks of a table are evaluated
in one scan: each row yields the array of checks it fails, which is exploded into a failure
table. Gates store what failed before they raise, and never collect the failing rows themselves.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.session import new_work_dir

log = logging.getLogger(__name__)


class ValidationError(ValueError):
    """Raised when a table breaks its contract; the message lists the failing checks."""


@dataclass(frozen=True)
class Check:
    column: str
    name: str
    fails: Column


def failure_rows(df: DataFrame, checks: list[Check], keep: list[str]) -> DataFrame:
    """One row per (input row, failed check): the kept columns, column_name and check_name."""
    structs = [
        F.struct(F.lit(c.column).alias("column_name"), F.lit(c.name).alias("check_name"),
                 F.coalesce(c.fails, F.lit(False)).alias("failed"))
        for c in checks
    ]
    failed = F.filter(F.array(*structs), lambda s: s["failed"])
    return df.select(*keep, F.inline(failed)).drop("failed")


def failure_counts(df: DataFrame, checks: list[Check], by: list[str]) -> DataFrame:
    """Number of failing rows per group, column and check (groups without failures are absent)."""
    return (
        failure_rows(df, checks, by)
        .groupBy(*by, "column_name", "check_name")
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def log_failures(failures: DataFrame, by: list[str], source: str) -> tuple[int, str]:
    """Store the number of failures per group and log each; return how many groups there are and where they are stored."""
    path = new_work_dir(failures.sparkSession, "validation-failures")
    failures.groupBy(*by).count().write.parquet(path)
    summary = failures.sparkSession.read.parquet(path)
    groups = 0
    for row in summary.toLocalIterator():
        log.error("Validation failed for %s: %s", source, tuple(row))
        groups += 1
    return groups, path


def raise_if_failures(failures: DataFrame, by: list[str], source: str) -> None:
    """Store and log the failures per group and raise ValidationError if there are any.

    The error names the stored table, which holds every failing group.
    """
    groups, path = log_failures(failures, by, source)
    if groups:
        raise ValidationError(f"validation failed for {source}: {groups} groups of {by}, listed in {path}")


def require_not_null(df: DataFrame, columns: list[str], table: str) -> None:
    """Refuse a load whose key columns hold NULL, after storing all such rows (before anything is loaded)."""
    path = f"{new_work_dir(df.sparkSession, 'null-keys')}/{table}"
    df.where(reduce(Column.__or__, (F.col(c).isNull() for c in columns))).write.parquet(path)
    if not df.sparkSession.read.schema(df.schema).parquet(path).isEmpty():
        raise ValidationError(f"{table}: NULL in {columns}; the rows are stored in {path}")


@dataclass(frozen=True)
class Key:
    """The part that a column plays among the keys of a set of tables.

    space names the values that columns share, such as glass names. The values of a column with is_parent are those that
    the other columns of the space may hold. A column without checks only serves as a parent.
    """

    space: str
    is_parent: bool = False
    unique: bool = False
    checked: bool = True


def key_failures(tables: list[tuple[str, DataFrame, dict[str, Key]]]) -> DataFrame:
    """Unique, parent and null checks over the key columns of several tables, given as (name, rows, keys by column).

    Returns table_name, column_name, check_name (unique, parent or not_null), value and rows, the number of rows that hold
    it. Each table is read once. Its keys are counted before they are shuffled, so a value that a third of all rows hold is
    one row for each task; all columns with a value then meet in one group, which has one entry for each column.
    """
    tagged = []
    for table, rows, keys in tables:
        columns = [F.struct(F.lit(key.space).alias("space"), F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
                            F.col(name).cast("string").alias("value"), F.lit(key.is_parent).alias("is_parent"),
                            F.lit(key.unique).alias("unique"), F.lit(key.checked).alias("checked")) for name, key in keys.items()]
        tagged.append(rows.select(F.inline(F.array(*columns))))
    counted = reduce(DataFrame.union, tagged)
    counted = counted.groupBy(*counted.columns).agg(F.count("*").alias("rows"))
    entry = F.struct("table_name", "column_name", "rows", "is_parent", "unique", "checked")
    values = counted.groupBy("space", "value").agg(F.collect_list(entry).alias("held"), F.max("is_parent").alias("known"))
    failed = values.select("value", "known", F.inline("held")).where("checked").withColumn(
        "check_name",
        F.when(F.col("value").isNull(), "not_null")
        .when(F.col("unique") & (F.col("rows") > 1), "unique")
        .when(~F.col("is_parent") & ~F.col("known"), "parent"))
    return failed.where("check_name IS NOT NULL").select("table_name", "column_name", "check_name", "value", "rows")
