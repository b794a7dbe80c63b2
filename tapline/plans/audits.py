"""Data-quality, reconciliation and delivery audits over the landed inputs and the stages.

These reports explain what the loads drop, reject, collapse or multiply: failing lines and
rows, sales that find no bar or menu drink, drinks that multiply fact rows, case and spelling
variants, files and batches delivered twice, late files, unusable API calls and stock history.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.functions.dates import seconds_between
from tapline.functions.text import title_case
from tapline.operators.fuzzy import nearest_by_edit_distance, one_edit_groups
from tapline.operators.history import History, merge_history, versions_of
from tapline.operators.quality import Check, failure_counts, raise_if_failures
from tapline.plans import staging, warehouse
from tapline.session import broadcast_if_small, checkpointed, new_work_dir
from tapline.sinks.tables import write_table
from tapline.sources import menu as menu_source
from tapline.sources import pos, stock, till
from tapline.sources.landing import read_table

log = logging.getLogger(__name__)

# Till-line checks as (column, check, flag column of the till records).
TILL_CHECKS = (
    ("time", "not_null", "time_missing"),
    ("time", "type", "time_bad"),
    ("drink", "not_null", "drink_missing"),
    ("amount", "not_null", "amount_missing"),
    ("amount", "type", "amount_bad"),
    ("amount", "gt_0", "amount_not_positive"),
)


# ---------------------------------------------------------------- sales contract


def sales_failures(till_records: DataFrame, pos_batches: DataFrame) -> DataFrame:
    """Failures per (location, column_name, check_name) over distinct till lines and batches."""
    lines = till_records.where("is_data").dropDuplicates(["line_id"])
    line_checks = [Check("line", "shape", ~F.col("shape_ok"))] + [
        Check(col, name, F.col(flag)) for col, name, flag in TILL_CHECKS]
    from_lines = failure_counts(lines, line_checks, ["location"])
    batches = pos_batches.dropDuplicates(["batch_id"])
    bodies = pos.body_rejects(batches).groupBy("location").agg(F.count(F.lit(1)).alias("failures")).select(
        "location", F.lit("body").alias("column_name"), F.lit("shape").alias("check_name"), "failures")
    elements = pos.sale_records(batches)
    from_sales = failure_counts(elements, [Check(col, name, F.col(flag)) for col, name, flag in TILL_CHECKS],
                                ["location"])
    return (
        from_lines.unionByName(bodies).unionByName(from_sales)
        .groupBy("location", "column_name", "check_name").agg(F.sum("failures").alias("failures"))
    )


def stock_failures(stock_records: DataFrame) -> DataFrame:
    flags = dict(zip(stock.CHECKS, ["glass_type_missing", "bar_missing", "stock_missing", "stock_bad", "stock_negative"]))
    checks = [Check(col, name, F.col(flag)) for (col, name), flag in flags.items()]
    return failure_counts(stock_records, checks, ["bar"])


def rejected_lines(till_records: DataFrame) -> DataFrame:
    return staging.till_rejects(till_records)


# ---------------------------------------------------------------- matching the star schema


def unmatched(sales: DataFrame, stock_stage: DataFrame, menu_drinks: DataFrame) -> DataFrame:
    bars = broadcast_if_small(stock_stage.select(F.col("bar").alias("location")).distinct().withColumn("_bar", F.lit(True)))
    drinks = broadcast_if_small(menu_drinks.select("drink").distinct().withColumn("_drink", F.lit(True)))
    tagged = sales.join(bars, "location", "left").join(drinks, "drink", "left")
    reason = F.when(F.col("_bar").isNull(), "unknown_bar").when(F.col("_drink").isNull(), "unlisted_drink")
    return (
        tagged.select("location", "drink", "amount", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("location", "drink", "reason")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("amount"))
    )


def ambiguous(menu_dim: DataFrame, sales: DataFrame) -> DataFrame:
    multi = menu_dim.groupBy("drink").agg(F.sort_array(F.collect_set("glass")).alias("glasses")).where(
        F.size("glasses") >= 2)
    counts = sales.join(broadcast_if_small(multi.select("drink")), "drink").groupBy("drink").agg(
        F.count(F.lit(1)).alias("sales"))
    return multi.join(counts, "drink", "left").select(
        "drink", F.size("glasses").alias("glass_count"), "glasses", F.coalesce("sales", F.lit(0)).alias("sales"))


def case_variants(till_records: DataFrame) -> DataFrame:
    passing = till_records.where("passes").select("line_id", "raw_drink").dropDuplicates(["line_id"])
    per_text = passing.groupBy("raw_drink").agg(F.count(F.lit(1)).alias("lines"))
    grouped = per_text.groupBy(title_case("raw_drink").alias("name")).agg(
        F.sort_array(F.collect_list("raw_drink")).alias("variants"), F.sum("lines").alias("lines"))
    return grouped.where(F.size("variants") >= 2).select(
        "name", F.size("variants").alias("spellings"), "variants", "lines")


def misspelt_glasses(stock_stage: DataFrame, glass_dim: DataFrame) -> DataFrame:
    unknown = stock_stage.join(glass_dim.select(F.col("glass").alias("glass_type")), "glass_type", "left_anti")
    rows = unknown.groupBy("glass_type").agg(F.count(F.lit(1)).alias("rows"))
    nearest = nearest_by_edit_distance(rows.select(F.col("glass_type").alias("query")),
                                       glass_dim.select(F.col("glass").alias("target")))
    return rows.join(nearest.withColumnRenamed("query", "glass_type"), "glass_type", "left").select(
        "glass_type", F.col("target").alias("nearest_glass"), F.col("distance").cast("int").alias("distance"), "rows")


def unlisted_suggestions(sales: DataFrame, menu_drinks: DataFrame, max_distance: int = 3) -> DataFrame:
    listed = menu_drinks.select("drink").distinct()
    unlisted = sales.join(broadcast_if_small(listed), "drink", "left_anti").groupBy("drink").agg(
        F.count(F.lit(1)).alias("sales"))
    nearest = nearest_by_edit_distance(unlisted.select(F.col("drink").alias("query")),
                                       listed.select(F.col("drink").alias("target")), key=F.lower)
    d = F.col("distance")
    return unlisted.join(nearest.withColumnRenamed("query", "drink"), "drink", "left").select(
        "drink", F.when(d <= max_distance, F.col("target")).alias("suggestion"), d.cast("int").alias("distance"),
        "sales")


def orphans(stock_stage: DataFrame, bar_dim: DataFrame, glass_dim: DataFrame) -> DataFrame:
    bars = broadcast_if_small(bar_dim.select("bar").distinct().withColumn("_b", F.lit(True)))
    glasses = broadcast_if_small(glass_dim.select(F.col("glass").alias("glass_type")).distinct().withColumn("_g", F.lit(True)))
    tagged = stock_stage.join(bars, "bar", "left").join(glasses, "glass_type", "left").select(
        "bar", "glass_type", "counted_at", F.col("_b").isNull().alias("unknown_bar"),
        F.col("_g").isNull().alias("unknown_glass"))
    return tagged.where(F.col("unknown_bar") | F.col("unknown_glass")).groupBy(
        "bar", "glass_type", "unknown_bar", "unknown_glass").agg(
        F.count(F.lit(1)).alias("rows"), F.min("counted_at").alias("first_counted_at"),
        F.max("counted_at").alias("last_counted_at"))


def name_groups(sales: DataFrame, menu_stage: DataFrame) -> DataFrame:
    names = sales.select(F.col("drink").alias("name")).unionByName(menu_stage.select(F.col("drink").alias("name")))
    return one_edit_groups(names.where(F.col("name").isNotNull()), "name")


# ---------------------------------------------------------------- deliveries


def file_audit(till_records: DataFrame, feed_files: DataFrame) -> DataFrame:
    lines = till_records.dropDuplicates(["line_id"])
    per = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_data").alias("data_lines"),
        F.count_if("passes").alias("passing"),
        F.min(F.when(F.col("passes"), F.col("time"))).alias("first_sale"),
        F.max(F.when(F.col("passes"), F.col("time"))).alias("last_sale"),
    )
    return feed_files.select("file_id", "received_at").join(per, "file_id", "left").select(
        "file_id",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.coalesce("passing", F.lit(0)).alias("passing"),
        (F.coalesce("data_lines", F.lit(0)) - F.coalesce("passing", F.lit(0))).alias("rejected"),
        "first_sale", "last_sale", "received_at",
    )


def late_file_list(till_records: DataFrame, feed_files: DataFrame, hours: int = 72) -> DataFrame:
    """Files that arrived more than hours after their last sale."""
    return file_delays(till_records, feed_files).where(F.col("delay_hours") > hours)


def file_delays(till_records: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Each file's last sale and how many hours later the file arrived."""
    last = till_records.where("passes").groupBy("file_id").agg(F.max("time").alias("last_sale"))
    files = feed_files.select("file_id", title_case("location").alias("location"), "received_at")
    delay = F.floor(seconds_between("received_at", "last_sale") / 3600).cast("bigint")
    return files.join(last, "file_id").select("file_id", "location", "last_sale", "received_at",
                                              delay.alias("delay_hours"))


def resent_file_list(till_lines: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Files whose (line_no, line) content equals that of an earlier file of the same location.

    Content is compared by an order-independent fingerprint (line count and sums of two
    31-bit parts of a 64-bit hash over the distinct lines), then confirmed line by line. Only
    hashes are shuffled for all files; the lines themselves only for files with a matching print.
    """
    h = F.col("_h")
    prints = till_lines.select("file_id", F.xxhash64("line_no", "line").alias("_h")).distinct().groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(h.bitwiseAND(F.lit(0x7FFFFFFF))).alias("h1"),
        F.sum(F.shiftrightunsigned(h, 33)).alias("h2"),
    )
    files = feed_files.select("file_id", "location", "received_at").join(prints, "file_id")
    first = files.groupBy("location", "n", "h1", "h2").agg(
        F.min(F.struct("received_at", "file_id")).alias("_o"))
    candidates = checkpointed(files.join(first, ["location", "n", "h1", "h2"]).select(
        "file_id", "received_at", "n", F.col("_o.file_id").alias("original_file_id"),
        F.col("_o.received_at").alias("original_received_at"),
    ).where(F.col("file_id") != F.col("original_file_id")))
    alike = candidates.select("file_id").union(candidates.select("original_file_id")).distinct()
    content = till_lines.join(alike, "file_id", "left_semi").select("file_id", "line_no", "line").distinct()
    a = content.join(candidates.select("file_id", "original_file_id"), "file_id")
    b = content.select(F.col("file_id").alias("original_file_id"), "line_no", "line")
    matched = a.join(b, ["original_file_id", "line_no", "line"]).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_m"))
    return candidates.join(matched, "file_id").where(F.col("_m") == F.col("n")).select(
        "file_id", "original_file_id", "received_at", "original_received_at")


def batch_resends(pos_batches: DataFrame) -> DataFrame:
    batches = pos_batches.select("batch_id", "bar", "body", "received_at").dropDuplicates(["batch_id"])
    keyed = batches.withColumn("_h", F.xxhash64("body"))
    first = keyed.groupBy("bar", "_h", "body").agg(F.min(F.struct("received_at", "batch_id")).alias("_o"))
    return keyed.join(first, ["bar", "_h", "body"]).where(F.col("batch_id") != F.col("_o.batch_id")).select(
        "batch_id", F.col("_o.batch_id").alias("original_batch_id"),
        F.col("received_at").alias("_later"), F.col("_o.received_at").alias("_earlier"),
    ).select("batch_id", "original_batch_id", seconds_between("_later", "_earlier").alias("delay_seconds"))


def duplicate_sales(till_records: DataFrame) -> DataFrame:
    passing = till_records.where("passes").dropDuplicates(["line_id"])
    lines = passing.groupBy("location").agg(F.count(F.lit(1)).alias("passing_lines"))
    sales = till.till_sales(till_records).groupBy("location").agg(F.count(F.lit(1)).alias("distinct_sales"))
    return lines.join(sales, "location").select(
        "location", "passing_lines", "distinct_sales", (F.col("passing_lines") - F.col("distinct_sales")).alias("collapsed"))


def response_errors(responses: DataFrame) -> DataFrame:
    return menu_source.response_checks(responses).where(F.col("reason").isNotNull()).select(
        "response_id", "endpoint", "request_key", "fetched_at", "status", "reason")


# ---------------------------------------------------------------- stock history


def stock_series(stock_stage: DataFrame) -> DataFrame:
    """One stock value per (bar, glass_type, counted_at): the largest when a count has several."""
    return stock_stage.groupBy("bar", "glass_type", "counted_at").agg(F.max("stock").alias("stock"))


def stock_deltas(stock_stage: DataFrame) -> DataFrame:
    w = Window.partitionBy("bar", "glass_type").orderBy("counted_at")
    series = stock_series(stock_stage)
    return series.select(
        "bar", "glass_type", "counted_at", "stock",
        F.lag("counted_at").over(w).alias("prev_counted_at"),
        F.lag("stock").over(w).alias("prev_stock"),
    ).where(F.col("prev_counted_at").isNotNull()).withColumn("change", F.col("stock") - F.col("prev_stock"))


STOCK_KEYS = ["bar", "glass_type"]


def scd2_versions(stock_stage: DataFrame) -> DataFrame:
    """Type 2 versions: a new version at the first count and whenever the stock changes."""
    return versions_of(stock_series(stock_stage), STOCK_KEYS, "counted_at", ["stock"])


def merge_counts(stored: History | None, stock_stage: DataFrame, keys: list[str] = STOCK_KEYS) -> History:
    """Merge new counts into the stored stock history; only pairs with new counts get new versions.

    A late count that falls between two equal ones opens a version of its own and the later of the two another.
    """
    return merge_history(stored, stock_stage.select(*keys, "counted_at", "stock"), keys, "counted_at", ["stock"], F.col("stock"))


# ---------------------------------------------------------------- jobs of (spark, data_dir)


def _stock_stage(spark, data_dir):
    return staging.stock_stage_of(read_table(spark, data_dir, "stock_counts"))


def _menu_drinks(spark, data_dir):
    return warehouse.menu_dimension(read_table(spark, data_dir, "menu_responses"))


def sales_validation_report(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Store the report, log every failing check and return the stored report; strict raises if there are any."""
    path = f"{new_work_dir(spark, 'validation')}/sales_failures"
    write_table(sales_failures(staging.till_records(spark, data_dir), read_table(spark, data_dir, "pos_batches")), path)
    report = spark.read.parquet(path)
    for r in report.toLocalIterator():
        log.warning("Sales check failed: %s %s:%s x%d", r["location"], r["column_name"], r["check_name"], r["failures"])
    if strict:
        raise_if_failures(report, ["location", "column_name", "check_name"], "sales")
    return report


def stock_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_failures(stock.stock_records(read_table(spark, data_dir, "stock_counts")))


def sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the failing till lines as a table beside the staged sales and return it."""
    work = new_work_dir(spark, "rejects")
    passing, failing = staging.parsed_lines(staging.till_records(spark, data_dir), f"{work}/parsed_lines")
    write_table(rejected_lines(failing), f"{work}/sales_rejects")
    write_table(till.till_sales(passing), f"{work}/tmp_transactions")
    return spark.read.parquet(f"{work}/sales_rejects")


def unmatched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched(staging.conformed_sales(spark, data_dir), _stock_stage(spark, data_dir), _menu_drinks(spark, data_dir))


def ambiguous_drinks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ambiguous(_menu_drinks(spark, data_dir), staging.conformed_sales(spark, data_dir))


def case_variant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_variants(staging.till_records(spark, data_dir))


def misspelt_glass_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    glasses = staging.glass_stage_of(read_table(spark, data_dir, "menu_responses")).distinct()
    return misspelt_glasses(_stock_stage(spark, data_dir), glasses)


def resolve_unlisted_drinks(spark: SparkSession, data_dir: str) -> DataFrame:
    return unlisted_suggestions(staging.stored_sales(spark, data_dir), _menu_drinks(spark, data_dir))


def orphan_stock_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    stage = _stock_stage(spark, data_dir)
    glasses = staging.glass_stage_of(read_table(spark, data_dir, "menu_responses"))
    return orphans(stage, stage.select("bar"), glasses)


def drink_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    menu = staging.menu_stage_of(read_table(spark, data_dir, "menu_responses"))
    return name_groups(staging.conformed_sales(spark, data_dir), menu)


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_audit(staging.till_records(spark, data_dir), read_table(spark, data_dir, "feed_files"))


def late_files(spark: SparkSession, data_dir: str, hours: int = 72) -> DataFrame:
    return late_file_list(staging.till_records(spark, data_dir), read_table(spark, data_dir, "feed_files"), hours)


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return resent_file_list(read_table(spark, data_dir, "till_lines"), read_table(spark, data_dir, "feed_files"))


def pos_batch_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_resends(read_table(spark, data_dir, "pos_batches"))


def duplicate_sale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    passing, _ = staging.parsed_lines(staging.till_records(spark, data_dir), new_work_dir(spark, "parsed-lines"))
    return duplicate_sales(passing)


def menu_response_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return response_errors(read_table(spark, data_dir, "menu_responses"))


def stock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stock_deltas(_stock_stage(spark, data_dir))


def stock_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history in two merges (counts before and after the midpoint of the period), as repeated runs would."""
    stage = _stock_stage(spark, data_dir)
    bounds = stage.agg(F.min("counted_at").alias("lo"), F.max("counted_at").alias("hi")).first()
    if bounds["lo"] is None:
        return scd2_versions(stage)
    cut = F.lit(bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2).cast("timestamp_ntz")
    early = merge_counts(None, stage.where(F.col("counted_at") < cut))
    return merge_counts(early, stage.where(F.col("counted_at") >= cut)).versions
