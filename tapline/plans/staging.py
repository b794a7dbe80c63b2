"""Staging: raw landed inputs to the four conformed stage tables, plus the calendar.

The DataFrame functions here are lazy plans over the landed tables. The ``*_job`` style functions of (spark, data_dir) run a
whole staging step: they replace the stage in stage_root, by default a fresh folder under the checkpoint folder, and
return it read back. Rejects are added to a table beside it, a version for each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions.text import title_case
from tapline.sinks.tables import add_version, stage_replace, write_table
from tapline.session import new_work_dir
from tapline.sources import menu, pos, stock, stock_files, till
from tapline.sources.landing import read_table
from tapline.operators.quality import ValidationError, raise_if_failures

SALES_COLUMNS = ("time", "drink", "amount", "location")


# ---------------------------------------------------------------- sales


def till_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return till.till_records(read_table(spark, data_dir, "till_lines"), read_table(spark, data_dir, "feed_files"))


def pos_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return pos.sale_records(read_table(spark, data_dir, "pos_batches"))


def conformed_sales_of(till_lines: DataFrame, feed_files: DataFrame, pos_batches: DataFrame) -> DataFrame:
    """Sales of till files and of API batches together (UNION ALL of the two conformed stages)."""
    files = till.till_sales(till.till_records(till_lines, feed_files))
    api = pos.api_sales(pos.sale_records(pos_batches))
    return files.unionByName(api)


def conformed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed sales of a data folder: time, drink, amount, location."""
    return conformed_sales_of(
        read_table(spark, data_dir, "till_lines"),
        read_table(spark, data_dir, "feed_files"),
        read_table(spark, data_dir, "pos_batches"),
    )


def stored_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed sales, written once and read back, for reports that read them several times."""
    path = new_work_dir(spark, "sales")
    write_table(conformed_sales(spark, data_dir), path)
    return spark.read.parquet(path)


def parsed_lines(records: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write till records once, those that pass apart from those that fail, and return both read back.

    Only lines that fail keep their text.
    """
    passes = F.col("passes")
    write_table(
        records.where("is_data").select(
            "line_id", "file_id", "line_no", F.when(~passes, F.col("line")).alias("line"), "reason", *SALES_COLUMNS, "passes",
            F.when(passes, "pass").otherwise("reject").alias("outcome")),
        path, partition_by=["outcome"],
    )
    schema = records.select("line_id", "file_id", "line_no", "line", "reason", *SALES_COLUMNS, "passes", F.lit("").alias("outcome")).schema
    parsed = records.sparkSession.read.schema(schema).parquet(path)
    return tuple(parsed.where(F.col("outcome") == outcome).drop("outcome") for outcome in ("pass", "reject"))


def sale_arrivals(till_records: DataFrame, pos_records: DataFrame) -> DataFrame:
    """The conformed sales with arrived_at, when the first till line or API batch of their source that yields them came in."""
    first = F.min("received_at").alias("arrived_at")
    files, api = (records.where("passes").groupBy(*SALES_COLUMNS).agg(first) for records in (till_records, pos_records))
    return files.unionByName(api)


def till_rejects(records: DataFrame) -> DataFrame:
    """One row per distinct failing data line with its first reason."""
    return (
        records.where(F.col("reason").isNotNull())
        .select("line_id", "file_id", "location", "line_no", "line", "reason")
        .dropDuplicates(["line_id"])
    )


def ingest_till_files(spark: SparkSession, data_dir: str, strict: bool = False, stage_root: str | None = None) -> DataFrame:
    """Read, check and tag every till file; stage the passing sales and quarantine the rest.

    Lines are parsed once: each data line is written with its outcome (a partition for passing
    lines and one for rejects), and both the reject table and the staged sales are read back from
    there. In strict mode any failing line stops the job before the stage is written. Returns
    the staged sales.
    """
    work = new_work_dir(spark, "till")
    passing, failing = parsed_lines(till_records(spark, data_dir), f"{work}/parsed_lines")
    stage_root = stage_root or work
    rejects = add_version(till_rejects(failing), f"{stage_root}/sales_rejects")
    if strict:
        raise_if_failures(rejects, ["location", "reason"], "till files")
    return stage_replace(passing.select(*SALES_COLUMNS).distinct(), f"{stage_root}/tmp_transactions")


def ingest_pos_batches(spark: SparkSession, data_dir: str, stage_root: str | None = None) -> DataFrame:
    """Parse the API sale batches into the conformed sales shape and stage them.

    Unreadable bodies are kept whole in a reject table beside the stage.
    """
    batches = read_table(spark, data_dir, "pos_batches")
    work = stage_root or new_work_dir(spark, "pos")
    add_version(pos.body_rejects(batches).dropDuplicates(["batch_id"]), f"{work}/pos_rejects")
    return stage_replace(pos.api_sales(pos.sale_records(batches)), f"{work}/tmp_api_transactions")


# ---------------------------------------------------------------- menu


def glass_stage_of(responses: DataFrame) -> DataFrame:
    """Title-cased glasses of the latest usable glass list; case variants stay separate rows."""
    return menu.listed_glasses(responses).select(title_case("raw_glass").alias("glass"))


def menu_stage_of(responses: DataFrame) -> DataFrame:
    """(glass, drink) pairs from the latest usable drinks call of every listed glass.

    glass is the listed name; exact repeats are removed before both are title-cased.
    """
    listed = menu.listed_glasses(responses).where(F.col("raw_glass").isNotNull())
    calls = menu.latest_per_key(
        menu.drink_lists(responses).join(listed, F.col("request_key") == F.col("raw_glass"), "left_semi")
    )
    pairs = menu.drinks_of(calls).select(F.col("request_key").alias("glass"), F.col("raw_drink").alias("drink"))
    return pairs.distinct().select(title_case("glass").alias("glass"), title_case("drink").alias("drink"))


def stage_glasses(spark: SparkSession, data_dir: str, stage_root: str | None = None) -> DataFrame:
    """Stage the glass list of the drinks API; raise if no stored response holds one."""
    responses = read_table(spark, data_dir, "menu_responses")
    if menu.latest_glass_list(responses).isEmpty():
        raise ValidationError("no stored answer of the drinks API holds a list of glasses")
    work = stage_root or new_work_dir(spark, "glasses")
    return stage_replace(glass_stage_of(responses), f"{work}/tmp_glasses")


def stage_menu(spark: SparkSession, data_dir: str, stage_root: str | None = None) -> DataFrame:
    """Stage which drinks are served in which glass."""
    responses = read_table(spark, data_dir, "menu_responses")
    work = stage_root or new_work_dir(spark, "menu")
    return stage_replace(menu_stage_of(responses), f"{work}/tmp_cocktails")


# ---------------------------------------------------------------- stock


def stock_stage_of(stock_counts: DataFrame) -> DataFrame:
    return stock.stock_stage(stock.stock_records(stock_counts))


def stage_stock(spark: SparkSession, data_dir: str, stage_root: str | None = None) -> DataFrame:
    """Clean and validate the stock counts; failing rows go to a reject table beside the stage."""
    records = stock.stock_records(read_table(spark, data_dir, "stock_counts"))
    work = stage_root or new_work_dir(spark, "stock")
    add_version(records.where(~F.col("passes")), f"{work}/stock_rejects")
    return stage_replace(stock.stock_stage(records), f"{work}/tmp_stocks")


def ingest_stock_files(spark: SparkSession, data_dir: str, stage_root: str | None = None) -> DataFrame:
    """Read the bars' inventory files into the stock stage; failing lines go to a reject table beside it."""
    work, stage = new_work_dir(spark, "stock-files"), ["glass_type", "stock", "bar", "counted_at"]
    write_table(stock_files.stock_line_records(read_table(spark, data_dir, "stock_lines")), work)
    records, stage_root = spark.read.parquet(work), stage_root or f"{work}-stage"
    add_version(records.where("reason IS NOT NULL"), f"{stage_root}/stock_line_rejects")
    return stage_replace(records.where("reason IS NULL").select(stage).distinct(), f"{stage_root}/tmp_stocks")


# ---------------------------------------------------------------- live API


def fetch_menu_responses(spark: SparkSession, list_url: str, drinks_template: str, store: str,
                         placeholder: str = "{glass}", **fetch_options) -> DataFrame:
    """Call the drinks API and store every response; return the stored response table.

    One call fetches the glass list; then one call per distinct listed glass (URL-encoded into
    the template) runs on the executors. The responses are appended to the table at store, so
    staging reads them back instead of calling again. Stage with glass_stage_of / menu_stage_of.
    """
    from tapline.sources import http

    first = spark.createDataFrame([(None, list_url)], "request_key string, url string")
    lists = http.fetch_and_store(first, menu.LIST_ENDPOINT, store, **fetch_options)
    glasses = menu.listed_glasses(lists).where(F.col("raw_glass").isNotNull())
    requests = http.request_table(glasses, "raw_glass", drinks_template, placeholder)
    http.fetch_and_store(requests, menu.DRINKS_ENDPOINT, store, **fetch_options)
    return spark.read.parquet(store)
