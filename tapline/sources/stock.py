"""Glass-stock count files (``glass_type,stock,bar``), one landed row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.functions.parse import parse_integer
from tapline.functions.text import null_if_missing, title_case

# Failure checks of a stock row as (column, check) pairs; a row counts under every one it fails.
CHECKS = (
    ("glass_type", "not_null"),
    ("bar", "not_null"),
    ("stock", "not_null"),
    ("stock", "type"),
    ("stock", "gt_-1"),
)
# The flags of stock_records, in the order of CHECKS.
FLAGS = ("glass_type_missing", "bar_missing", "stock_missing", "stock_bad", "stock_negative")


def stock_records(stock_counts: DataFrame) -> DataFrame:
    """Every stock row with names title-cased, stock parsed and one flag per check."""
    glass = null_if_missing("glass_type")
    bar = null_if_missing("bar")
    stock_text = null_if_missing("stock")
    stock = parse_integer(stock_text)
    flags = {
        "glass_type_missing": glass.isNull(),
        "bar_missing": bar.isNull(),
        "stock_missing": stock_text.isNull(),
        "stock_bad": stock_text.isNotNull() & stock.isNull(),
        "stock_negative": stock.isNotNull() & ~(stock > -1),
    }
    passes = ~(flags["glass_type_missing"] | flags["bar_missing"] | flags["stock_missing"]
               | flags["stock_bad"] | flags["stock_negative"])
    return stock_counts.select(
        "count_id", "file_name", "counted_at",
        title_case(glass).alias("glass_type"),
        stock.alias("stock"),
        title_case(bar).alias("bar"),
        F.col("stock").alias("raw_stock"),
        *[c.alias(n) for n, c in flags.items()],
        passes.alias("passes"),
    )


def stock_stage(records: DataFrame) -> DataFrame:
    """Passing stock rows, one per distinct (glass_type, stock, bar, counted_at)."""
    return records.where("passes").select("glass_type", "stock", "bar", "counted_at").distinct()
