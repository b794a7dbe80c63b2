"""The star schema: bars, glasses, cocktails, bar_stock and fact_transactions.

Every table is loaded insert-if-absent (see :mod:`tapline.operators.merge`): rows whose match
key is already present are skipped, new rows get new surrogate ids, and existing ids never
change, so a repeated load adds nothing. Tables live as Parquet folders under a warehouse root;
the fact table is partitioned by month so that a load reads back only the months it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions.dates import date_dim
from tapline.operators.merge import LoadResult, insert_if_absent, read_report
from tapline.operators.quality import ValidationError
from tapline.plans import staging
from tapline.session import broadcast_if_small, new_work_dir
from tapline.sinks.tables import new_snapshot_id, stage_replace, write_table
from tapline.sources.landing import read_table

FACT_DECIMAL = "decimal(18,2)"

# Largest dimension that is broadcast to the fact join; beyond it the join shuffles.
MAX_BROADCAST_DIMENSION_ROWS = 5_000_000


# ---------------------------------------------------------------- dimensions


def load_bars_from(stock_stage: DataFrame, root: str) -> LoadResult:
    """Insert the unseen distinct bars of the stock stage."""
    return insert_if_absent(stock_stage.select("bar").distinct(), root, "bars", ["bar"])


def load_glasses_from(glass_stage: DataFrame, root: str) -> LoadResult:
    """Insert the unseen distinct glasses of the glass stage."""
    return insert_if_absent(glass_stage.select("glass").distinct(), root, "glasses", ["glass"])


def resolve_glasses(menu_stage: DataFrame, glasses: DataFrame) -> DataFrame:
    """Menu rows with glass_id looked up by exact glass name (NULL when unknown)."""
    ids = glasses.select(F.col("glass"), F.col("id").alias("glass_id"))
    return menu_stage.join(broadcast_if_small(ids), "glass", "left")


def load_cocktails_from(menu_stage: DataFrame, root: str) -> LoadResult:
    """Insert unseen (glass_id, drink) pairs; a menu glass without a glass id refuses the load."""
    spark = menu_stage.sparkSession
    resolved = resolve_glasses(menu_stage, read_report(spark, root, "glasses"))
    pairs = resolved.select("glass_id", "drink").distinct()
    return insert_if_absent(pairs, root, "cocktails", ["glass_id", "drink"], not_null=["glass_id", "drink"])


def resolve_stock(stock_stage: DataFrame, bars: DataFrame, glasses: DataFrame) -> DataFrame:
    """Stock rows with bar_id and glass_id looked up by exact name (NULL when unknown)."""
    b = bars.select(F.col("bar"), F.col("id").alias("bar_id"))
    g = glasses.select(F.col("glass").alias("glass_type"), F.col("id").alias("glass_id"))
    return stock_stage.join(broadcast_if_small(b), "bar", "left").join(broadcast_if_small(g), "glass_type", "left")


def load_bar_stock_from(stock_stage: DataFrame, root: str, strict: bool = True) -> tuple[LoadResult, DataFrame]:
    """Insert stock for unseen (bar_id, glass_id) pairs, counts taken in counted_at order.

    Applying the counts one at a time in time order means each new pair gets the rows of its
    earliest count (several rows when that count lists the pair more than once). Rows whose bar
    or glass doesn't resolve are returned as rejects; in strict mode they refuse the load.
    """
    spark = stock_stage.sparkSession
    resolved = resolve_stock(stock_stage, read_report(spark, root, "bars"), read_report(spark, root, "glasses"))
    unresolved = resolved.where(F.col("bar_id").isNull() | F.col("glass_id").isNull())
    if strict:
        rejects = stage_replace(unresolved, f"{root}/bar_stock_rejects")
        count = rejects.count()
        if count:
            raise ValidationError(f"bar_stock: unknown bar or glass in {count} rows, stored in {root}/bar_stock_rejects")
    ok = resolved.where(F.col("bar_id").isNotNull() & F.col("glass_id").isNotNull())
    existing = read_report(spark, root, "bar_stock").select("bar_id", "glass_id")
    fresh = ok.join(existing, ["bar_id", "glass_id"], "left_anti")
    first = fresh.groupBy("bar_id", "glass_id").agg(F.min("counted_at").alias("counted_at"))
    rows = fresh.join(first, ["bar_id", "glass_id", "counted_at"]).select("bar_id", "glass_id", "stock")
    result = insert_if_absent(rows, root, "bar_stock", ["bar_id", "glass_id"],
                              order_by=["bar_id", "glass_id", "stock"])
    return result, unresolved


# ---------------------------------------------------------------- fact


def resolve_sales(sales: DataFrame, bars: DataFrame, cocktails: DataFrame) -> DataFrame:
    """Sales joined to bars on location and to cocktails on drink, both exact and inner.

    A sale without a bar or cocktail is dropped; a drink listed under two glasses gives two rows.
    """
    b = broadcast_if_small(bars.select(F.col("bar").alias("location"), F.col("id").alias("bar_id")),
                           MAX_BROADCAST_DIMENSION_ROWS)
    c = broadcast_if_small(cocktails.select("drink", F.col("id").alias("cocktail_id"), "glass_id"),
                           MAX_BROADCAST_DIMENSION_ROWS)
    return sales.join(b, "location").join(c, "drink")


def fits_fact(amount: str = "amount") -> Column:
    """Whether the fact's decimals can hold an amount; sales with a larger one are set aside."""
    return F.col(amount).try_cast(FACT_DECIMAL).isNotNull()


def fact_rows(sales: DataFrame, bars: DataFrame, cocktails: DataFrame) -> DataFrame:
    """The fact rows a load derives from sales: bar_id, cocktail_id, date, amount, month."""
    return resolve_sales(sales.where(fits_fact()), bars, cocktails).select(
        "bar_id", "cocktail_id", F.col("time").alias("date"),
        F.col("amount").cast(FACT_DECIMAL).alias("amount"),
        _month("time").alias("month"),
    )


def _month(time: str) -> Column:
    return F.date_format(F.col(time).cast("date"), "yyyy-MM")


def match_report(sales: DataFrame, bars: DataFrame, cocktails: DataFrame) -> DataFrame:
    """One row of counts: sales, dropped for an unknown bar or drink, and extra rows from drinks
    listed under several glasses."""
    per_drink = cocktails.groupBy("drink").agg(F.count(F.lit(1)).alias("glasses"))
    known_bars = bars.select(F.col("bar").alias("location")).distinct().withColumn("_bar", F.lit(True))
    tagged = sales.join(broadcast_if_small(known_bars), "location", "left").join(
        broadcast_if_small(per_drink), "drink", "left")
    matched = F.col("_bar").isNotNull() & F.col("glasses").isNotNull()
    return tagged.agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(~fits_fact()).alias("dropped_amount_too_large"),
        F.count_if(F.col("_bar").isNull()).alias("dropped_unknown_bar"),
        F.count_if(F.col("_bar").isNotNull() & F.col("glasses").isNull()).alias("dropped_unlisted_drink"),
        F.coalesce(F.sum(F.when(matched, F.col("glasses") - 1)), F.lit(0)).alias("extra_rows_multi_glass"),
    )


def load_fact_from(sales: DataFrame, root: str) -> LoadResult:
    """Insert-if-absent load of the sales fact on (bar_id, cocktail_id, date).

    The sales are staged once under root and read from there. Only the target's months that they fall in are
    read, through partition pruning. Sales with too large an amount go to fact_rejects; fact_load_counts
    gets a row with the numbers of sales loaded, dropped and multiplied.
    """
    spark = sales.sparkSession
    bars, cocktails = read_report(spark, root, "bars"), read_report(spark, root, "cocktails")
    staged = f"{root}/_fact_loads/{new_snapshot_id()}"
    write_table(sales, staged)
    batch = spark.read.schema(sales.schema).parquet(staged)
    report = match_report(batch, bars, cocktails)
    write_table(report, f"{root}/fact_load_counts", mode="append")
    write_table(batch.where(~fits_fact()).withColumn("reason", F.lit("amount:too_large")),
                f"{root}/fact_rejects", mode="append")
    months = [r[0] for r in batch.select(_month("time")).distinct().collect()]
    return insert_if_absent(
        fact_rows(batch, bars, cocktails), root, "fact_transactions", ["bar_id", "cocktail_id", "date"],
        order_by=["bar_id", "cocktail_id", "date", "amount"],
        target_filter=F.col("month").isin(months),
        not_null=["bar_id", "cocktail_id", "date", "amount"],
    )


def fact_with_names(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact with bar, glass and drink names in place of ids."""
    fact = read_report(spark, root, "fact_transactions")
    bars = read_report(spark, root, "bars").select(F.col("id").alias("bar_id"), "bar")
    cocktails = read_report(spark, root, "cocktails").select(F.col("id").alias("cocktail_id"), "glass_id", "drink")
    glasses = read_report(spark, root, "glasses").select(F.col("id").alias("glass_id"), "glass")
    return (
        fact.join(broadcast_if_small(bars), "bar_id")
        .join(broadcast_if_small(cocktails), "cocktail_id")
        .join(broadcast_if_small(glasses), "glass_id")
        .select("bar", "glass", "drink", "date", "amount")
    )


# ---------------------------------------------------------------- names only, no storage


def menu_dimension(responses: DataFrame) -> DataFrame:
    """The cocktails a load into empty tables would hold, by name: distinct (glass, drink)."""
    return staging.menu_stage_of(responses).select("glass", "drink").distinct()


def named_fact(sales: DataFrame, stock_stage: DataFrame, responses: DataFrame) -> DataFrame:
    """The fact a full load into empty tables holds, by name: bar, glass, drink, date, amount.

    Into an empty target every joined sale is inserted, so the rows equal the join of the sales
    with the bars of the stock stage and the menu's (glass, drink) pairs; no ids are needed.
    """
    bars = broadcast_if_small(stock_stage.select(F.col("bar").alias("location")).distinct())
    menu = broadcast_if_small(menu_dimension(responses), MAX_BROADCAST_DIMENSION_ROWS)
    return sales.where(fits_fact()).join(bars, "location").join(menu, "drink").select(
        F.col("location").alias("bar"), "glass", "drink", F.col("time").alias("date"),
        F.col("amount").cast(FACT_DECIMAL).alias("amount"),
    )


def named_fact_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return named_fact(
        staging.conformed_sales(spark, data_dir),
        staging.stock_stage_of(read_table(spark, data_dir, "stock_counts")),
        read_table(spark, data_dir, "menu_responses"),
    )


# ---------------------------------------------------------------- jobs of (spark, data_dir)


def _stages(spark: SparkSession, data_dir: str):
    responses = read_table(spark, data_dir, "menu_responses")
    return (
        staging.glass_stage_of(responses),
        staging.menu_stage_of(responses),
        staging.stock_stage_of(read_table(spark, data_dir, "stock_counts")),
    )


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bar dimension into an empty target from the stock stage; return the target."""
    root = new_work_dir(spark, "warehouse")
    _, _, stock = _stages(spark, data_dir)
    load_bars_from(stock, root)
    return read_report(spark, root, "bars")


def load_glasses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the glass dimension into an empty target from the glass stage; return the target."""
    root = new_work_dir(spark, "warehouse")
    glasses, _, _ = _stages(spark, data_dir)
    load_glasses_from(glasses, root)
    return read_report(spark, root, "glasses")


def load_cocktails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load glasses, then the cocktail dimension, into empty targets; return cocktails."""
    root = new_work_dir(spark, "warehouse")
    glasses, menu, _ = _stages(spark, data_dir)
    load_glasses_from(glasses, root)
    load_cocktails_from(menu, root)
    return read_report(spark, root, "cocktails")


def load_bar_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bars and glasses, then stock per bar and glass (unresolved rows rejected)."""
    root = new_work_dir(spark, "warehouse")
    glasses, _, stock = _stages(spark, data_dir)
    load_bars_from(stock, root)
    load_glasses_from(glasses, root)
    _, rejects = load_bar_stock_from(stock, root, strict=False)
    stage_replace(rejects, f"{root}/bar_stock_rejects")
    return read_report(spark, root, "bar_stock")


def load_dimensions(spark: SparkSession, data_dir: str, root: str) -> None:
    glasses, menu, stock = _stages(spark, data_dir)
    load_bars_from(stock, root)
    load_glasses_from(glasses, root)
    load_cocktails_from(menu, root)


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimensions, then every conformed sale into an empty fact; return the fact."""
    root = new_work_dir(spark, "warehouse")
    load_dimensions(spark, data_dir, root)
    load_fact_from(staging.conformed_sales(spark, data_dir), root)
    return read_report(spark, root, "fact_transactions").drop("month")


def load_star_schema_at(spark: SparkSession, root: str, stages: dict[str, DataFrame], strict_stock: bool) -> DataFrame:
    """Load bars, glasses, cocktails, stock and sales in that order from staged tables.

    Each table is committed by its own write, so a failure leaves earlier tables loaded and a
    rerun completes the rest. Returns one row per table: rows inserted and rows held.
    """
    results = [
        load_bars_from(stages["stock"], root),
        load_glasses_from(stages["glasses"], root),
        load_cocktails_from(stages["menu"], root),
    ]
    stock_result, rejects = load_bar_stock_from(stages["stock"], root, strict=strict_stock)
    stage_replace(rejects, f"{root}/bar_stock_rejects")
    results.append(stock_result)
    results.append(load_fact_from(stages["sales"], root))
    rows = [(r.table, r.inserted, read_report(spark, root, r.table).count()) for r in results]
    return spark.createDataFrame(rows, "table string, inserted bigint, rows bigint")


def stage_sources(spark: SparkSession, data_dir: str, stage_root: str, initial_load: bool = True) -> dict[str, DataFrame]:
    """Stage glasses, menu, stock and sales (and the calendar on an initial load) under stage_root."""
    responses = read_table(spark, data_dir, "menu_responses")
    stages = {
        "glasses": stage_replace(staging.glass_stage_of(responses), f"{stage_root}/tmp_glasses"),
        "menu": stage_replace(staging.menu_stage_of(responses), f"{stage_root}/tmp_cocktails"),
        "stock": stage_replace(
            staging.stock_stage_of(read_table(spark, data_dir, "stock_counts")), f"{stage_root}/tmp_stocks"),
        "sales": stage_replace(staging.conformed_sales(spark, data_dir), f"{stage_root}/tmp_transactions"),
    }
    if initial_load:
        stages["dim_date"] = stage_replace(date_dim(spark), f"{stage_root}/dim_date")
    return stages


def stage_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every staging table; return one row per stage with its row count."""
    root = new_work_dir(spark, "stage")
    stages = stage_sources(spark, data_dir, root)
    rows = [(name, df.count()) for name, df in stages.items()]
    return spark.createDataFrame(rows, "stage string, rows bigint")


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every source, then load the five report tables in order."""
    root = new_work_dir(spark, "warehouse")
    stages = stage_sources(spark, data_dir, f"{root}/stage", initial_load=False)
    return load_star_schema_at(spark, root, stages, strict_stock=False)


def incremental_fact_load(spark: SparkSession, data_dir: str, split_at: str = "2024-01-01 00:00:00") -> DataFrame:
    """Load the fact in two batches split by arrival time, as frequent reruns would.

    Dimensions are loaded in full first. Each batch is staged from its own rows only; the second
    adds only (bar, cocktail, time) keys the first didn't load. Returns the fact by name.
    """
    root = new_work_dir(spark, "warehouse")
    load_dimensions(spark, data_dir, root)
    cut = F.lit(split_at).cast("timestamp_ntz")
    lines = read_table(spark, data_dir, "till_lines")
    feeds = read_table(spark, data_dir, "feed_files")
    batches = read_table(spark, data_dir, "pos_batches")
    for early in (True, False):
        keep = (F.col("received_at") < cut) if early else (F.col("received_at") >= cut)
        sales = staging.conformed_sales_of(lines.where(keep), feeds, batches.where(keep))
        load_fact_from(sales, root)
    return fact_with_names(spark, root)
