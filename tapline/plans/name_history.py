"""Type 2 history of the names of bars and glasses, so that sales before and after a rename stay with the same item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions.text import title_case
from tapline.operators.history import History, merge_history
from tapline.plans import staging
from tapline.plans.audits import merge_counts
from tapline.plans.warehouse import named_fact_of
from tapline.session import broadcast_if_small, new_work_dir
from tapline.sinks.tables import write_table
from tapline.sources.landing import read_table

KEYS = ["kind", "item_no"]


def merge_names(stored: History | None, register: DataFrame) -> History:
    """Merge entries of the name register into the stored history of names.

    Entries are in order of effective_at, however late they were recorded. Of several for the same time, the last
    recorded one counts. Names that differ only in case are equal.
    """
    entries = register.select(
        *KEYS, "effective_at", "recorded_at", "entry_id", title_case("name").alias("name"), title_case("source_name").alias("source_name"))
    return merge_history(stored, entries, KEYS, "effective_at", ["name", "source_name"], F.struct("recorded_at", "entry_id"))


def _valid_at(moment: str):
    at = F.col(moment)
    return (at >= F.col("valid_from")) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))


def sales_by_version(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Each version with the number and amount of the sales made under it; fact has bar, glass, date and amount."""
    named = fact.select("date", "amount", F.inline(F.array(*(
        F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("source_name")) for kind in ("bar", "glass")))))
    key = [*KEYS, "valid_from"]
    sold = named.join(broadcast_if_small(versions), ["kind", "source_name"]).where(_valid_at("date")).groupBy(*key).agg(
        F.count("*").alias("sales"), F.sum("amount").alias("revenue"))
    return versions.join(sold, key, "left").select(
        *KEYS, "name", "source_name", "valid_from", "valid_to", "is_current", F.coalesce("sales", F.lit(0)).alias("sales"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"))


def numbered_stock(stock_stage: DataFrame, versions: DataFrame) -> DataFrame:
    """Stock counts with the permanent numbers of their bar and glass (bar_no, glass_no; NULL for an unknown name)."""
    for kind, column in (("bar", "bar"), ("glass", "glass_type")):
        names = versions.where(F.col("kind") == kind).select(
            F.col("source_name").alias("_name"), F.col("item_no").alias(f"{kind}_no"), "valid_from", "valid_to")
        stock_stage = stock_stage.join(
            broadcast_if_small(names), (F.col(column) == F.col("_name")) & _valid_at("counted_at"), "left"
        ).drop("_name", "valid_from", "valid_to")
    return stock_stage


def stock_history_scd2_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of all bar and glass names with their sales; the stock history is stored by permanent numbers beside them.

    The register is merged in two parts by the time of recording, as repeated runs would.
    """
    register = read_table(spark, data_dir, "name_register")
    names = merge_names(None, register.limit(0))
    middle = register.agg(F.expr("percentile_approx(date(recorded_at), 0.5)")).first()[0]
    for part in (F.col("recorded_at") < F.lit(middle), F.col("recorded_at") >= F.lit(middle)):
        names = merge_names(names, register.where(part))
    work = new_work_dir(spark, "name-history")
    counts = numbered_stock(staging.stock_stage_of(read_table(spark, data_dir, "stock_counts")), names.versions)
    known = F.col("bar_no").isNotNull() & F.col("glass_no").isNotNull()
    write_table(merge_counts(None, counts.where(known), ["bar_no", "glass_no"]).versions, f"{work}/stock_history")
    write_table(counts.where(~known), f"{work}/unnumbered_stock")
    return sales_by_version(named_fact_of(spark, data_dir), names.versions)
