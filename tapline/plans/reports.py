"""Dashboard and analysis queries over the conformed sales and the sales fact.

Every query aggregates before it ranks or windows, so windows run over per-day, per-drink or
per-bar summaries whose size is bounded by the calendar or the menu, never over raw sales of one
bar. Each DataFrame function takes the conformed sales (time, drink, amount, location) or the
named fact (bar, glass, drink, date, amount); the functions of (spark, data_dir) read the landed
tables of a folder and run the query over all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapline.functions.dates import hour_key, seconds_between, time_spine, truncate_hour
from tapline.functions.text import title_case
from tapline.operators.sampling import sample_per_group
from tapline.operators.stats import exact_median
from tapline.plans import staging, warehouse
from tapline.session import broadcast_if_small, checkpointed
from tapline.sources import menu as menu_source
from tapline.sources.landing import read_table


def _day(col: str = "time"):
    return F.col(col).cast("date")


def _month(col: str = "time"):
    return F.date_format(F.col(col).cast("date"), "yyyy-MM")


def _location_days(sales: DataFrame) -> DataFrame:
    """Every date from each location's first to last sale day (bounded by the calendar)."""
    span = sales.groupBy("location").agg(F.min(_day()).alias("first_day"), F.max(_day()).alias("last_day"))
    return span.select("location", F.explode(F.sequence("first_day", "last_day")).alias("day"))


# ---------------------------------------------------------------- conformed sales


def hourly_revenue(sales: DataFrame) -> DataFrame:
    hour = truncate_hour("time")
    return (
        sales.groupBy("location", hour.alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("revenue"))
        .select("location", "hour_start", hour_key("hour_start").alias("date_id"), "sales", "revenue")
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    return (
        sales.groupBy("location", _day().alias("day"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("revenue"))
        .select("location", "day", "sales", "revenue", (F.col("revenue") / F.col("sales")).alias("avg_amount"))
    )


def revenue_by_week(sales: DataFrame) -> DataFrame:
    """Revenue per calendar year and ISO week number, paired as the calendar table pairs them."""
    return sales.groupBy(
        "location", F.year("time").alias("year"), F.weekofyear("time").alias("week_number")
    ).agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("revenue"))


def top_drinks(sales: DataFrame, n: int = 10) -> DataFrame:
    per_drink = sales.groupBy("location", "drink").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("revenue"))
    w = Window.partitionBy("location").orderBy(F.col("sales").desc(), F.col("drink"))
    return (
        per_drink.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("location", "rank", "drink", "sales", "revenue")
    )


def weekday_hour_profile_of(sales: DataFrame) -> DataFrame:
    day_name = F.date_format(_day(), "EEEE")
    counts = sales.groupBy("location", day_name.alias("day_name"), F.hour("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("revenue"))
    weeks = _location_days(sales).groupBy("location", F.date_format("day", "EEEE").alias("day_name")).agg(
        F.count(F.lit(1)).alias("weeks"))
    return counts.join(weeks, ["location", "day_name"]).select(
        "location", "day_name", "hour", "sales", "revenue", (F.col("sales") / F.col("weeks")).alias("avg_sales"))


def moving_average_revenue(sales: DataFrame, days: int = 7) -> DataFrame:
    daily = sales.groupBy("location", _day().alias("day")).agg(F.sum("amount").alias("revenue"))
    filled = _location_days(sales).join(daily, ["location", "day"], "left").select(
        "location", "day", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    w = Window.partitionBy("location").orderBy("day").rowsBetween(-(days - 1), Window.currentRow)
    return filled.select("location", "day", "revenue", F.avg("revenue").over(w).alias("avg_7d"))


def monthly_rank(sales: DataFrame) -> DataFrame:
    per = sales.groupBy(_month().alias("month"), "location").agg(F.sum("amount").alias("revenue"))
    month = Window.partitionBy("month")
    return per.select(
        "month", "location", "revenue",
        (F.col("revenue") / F.sum("revenue").over(month)).alias("share"),
        F.rank().over(month.orderBy(F.col("revenue").desc())).alias("rank"),
    )


def menu_coverage(sales: DataFrame, menu_drinks: DataFrame) -> DataFrame:
    """Per location: menu size, menu drinks sold, their share, and sales of unlisted drinks."""
    drinks = broadcast_if_small(menu_drinks.select("drink").distinct().withColumn("_listed", F.lit(True)))
    menu_size = drinks.count()
    tagged = sales.join(drinks, "drink", "left")
    listed = F.col("_listed").isNotNull()
    per = tagged.groupBy("location").agg(
        F.count_distinct(F.when(listed, F.col("drink"))).alias("sold_menu_drinks"),
        F.count_if(~listed).alias("unlisted_sales"),
    )
    return per.select(
        "location", F.lit(menu_size).cast("bigint").alias("menu_drinks"), "sold_menu_drinks",
        F.coalesce(F.try_divide("sold_menu_drinks", F.lit(menu_size)), F.lit(0.0)).alias("coverage"), "unlisted_sales",
    )


def approx_distinct_drinks(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    return sales.groupBy("location").agg(F.approx_count_distinct("drink", rsd).cast("double").alias("distinct_drinks"))


def approx_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return sales.groupBy("location").agg(q.alias("q")).select(
        "location", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitters(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Drinks with at least `share` of all sales, with their counts.

    Per-drink counts are combined map-side, so the shuffle carries one row per drink and task;
    the counts are exact, which is within any stated error.
    """
    counts = checkpointed(sales.groupBy("drink").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(total * share)).select(
        "drink", F.col("n").cast("double").alias("est_sales"))


def stratified_sample(sales: DataFrame, one_in: int = 100, seed: int = 42) -> DataFrame:
    """Exactly max(1, round(n / one_in)) random rows of each location, halves rounded up."""
    def size(n):
        return F.greatest(F.lit(1), F.floor((n + one_in // 2) / one_in)).cast("long")

    return sample_per_group(sales, ["location"], size, seed=seed).select("time", "drink", "amount", "location")


def first_sold(sales: DataFrame) -> DataFrame:
    first = F.min(F.struct("time", "location"))
    return sales.groupBy("drink").agg(
        first.alias("_f"), F.max("time").alias("last_sold"), F.count(F.lit(1)).alias("sales"),
        F.count_distinct("location").alias("locations"),
    ).select("drink", F.col("_f.time").alias("first_sold"), F.col("_f.location").alias("first_location"),
             "last_sold", "sales", "locations")


def gap_days(sales: DataFrame) -> DataFrame:
    active = sales.select("location", _day().alias("day")).distinct()
    return _location_days(sales).join(active, ["location", "day"], "left_anti")


def prices(sales: DataFrame) -> DataFrame:
    return sales.groupBy("location", "drink", "amount").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.count(F.lit(1)).alias("sales"))


def drink_medians(sales: DataFrame) -> DataFrame:
    med = exact_median(sales, ["drink"], "amount", "median_amount")
    ranges = sales.groupBy("drink").agg(F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"))
    return med.join(ranges, "drink").select(
        "drink", F.col("n").alias("sales"), "median_amount", "min_amount", "max_amount")


def outliers(sales: DataFrame, min_rows: int = 5, factor: float = 10.0) -> DataFrame:
    """Sales whose amount is more than factor median absolute deviations from the drink's median."""
    med = exact_median(sales, ["drink"], "amount", "med").where(F.col("n") >= min_rows)
    dev = sales.join(broadcast_if_small(med.select("drink", "med")), "drink").withColumn(
        "dev", F.abs(F.col("amount") - F.col("med")))
    mad = exact_median(dev, ["drink"], "dev", "mad").select("drink", "mad")
    return (
        dev.join(broadcast_if_small(mad), "drink")
        .where((F.col("mad") > 0) & (F.col("dev") > factor * F.col("mad")))
        .select("location", "time", "drink", "amount", "med", "mad")
    )


def activity_summary(till_sales: DataFrame, api_sales: DataFrame, stock_stage: DataFrame) -> DataFrame:
    tagged = till_sales.withColumn("_src", F.lit("files")).unionByName(api_sales.withColumn("_src", F.lit("api")))
    per = tagged.groupBy(F.col("location").alias("bar")).agg(
        F.min("time").alias("first_sale"), F.max("time").alias("last_sale"),
        F.count_distinct(_day()).alias("active_days"), F.count(F.lit(1)).alias("sales"),
        F.sum("amount").alias("revenue"), F.count_distinct("drink").alias("drinks"),
        F.collect_set("_src").alias("_srcs"),
    )
    stocked = stock_stage.select("bar").distinct().withColumn("has_stock", F.lit(True))
    source = F.when(F.size("_srcs") == 2, "both").when(F.size("_srcs") == 1, F.col("_srcs")[0])
    return per.join(stocked, "bar", "full").select(
        "bar", "first_sale", "last_sale",
        F.coalesce("active_days", F.lit(0)).alias("active_days"),
        F.coalesce("sales", F.lit(0)).alias("sales"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("drinks", F.lit(0)).alias("drinks"),
        source.alias("source"),
        F.coalesce("has_stock", F.lit(False)).alias("has_stock"),
    )


def late_revenue(till_records: DataFrame, pos_records: DataFrame, close_day: int = 5) -> DataFrame:
    """Per location and month: all sales, and those that arrived after the month closed.

    A sale arrives with the earliest till line or API batch that yields it; a month closes at
    00:00 on day close_day of the next month.
    """
    arrivals = staging.sale_arrivals(till_records, pos_records)
    month_start = F.trunc(F.col("time").cast("date"), "month")
    close = F.date_add(F.add_months(month_start, 1), close_day - 1).cast("timestamp_ntz")
    late = F.col("arrived_at") >= close
    return arrivals.groupBy("location", _month().alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("revenue"),
        F.count_if(late).alias("late_sales"),
        F.coalesce(F.sum(F.when(late, F.col("amount"))), F.lit(0.0)).alias("late_revenue"),
    )


# ---------------------------------------------------------------- fact by name


def glass_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy("glass").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("revenue"),
        F.count_distinct("bar").alias("bars"), F.count_distinct("drink").alias("drinks"))


def demand_vs_stock(fact: DataFrame, stock_stage: DataFrame) -> DataFrame:
    daily = fact.groupBy("bar", "glass", F.col("date").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    demand = daily.groupBy("bar", "glass").agg(F.sum("n").alias("sales"), F.max("n").alias("peak_day_sales"))
    latest = (
        stock_stage.groupBy("bar", F.col("glass_type").alias("glass"))
        .agg(F.max(F.struct("counted_at", "stock")).alias("_l"))
        .select("bar", "glass", F.col("_l.stock").alias("latest_stock"), F.col("_l.counted_at").alias("latest_counted_at"))
    )
    return demand.join(latest, ["bar", "glass"], "full").select(
        "bar", "glass",
        F.coalesce("sales", F.lit(0)).alias("sales"),
        F.coalesce("peak_day_sales", F.lit(0)).alias("peak_day_sales"),
        "latest_stock", "latest_counted_at",
    )


def month_rollup(fact: DataFrame) -> DataFrame:
    g = F.col("_g")
    level = F.when(g == 0, "detail").when(g == 1, "bar").when(g == 3, "month").when(g == 7, "total")
    # The rollup copies its input once per level, so it gets the sums of the finest level, not every sale.
    detail = (
        fact.withColumn("month", F.date_format(F.col("date").cast("date"), "yyyy-MM"))
        .groupBy("month", "bar", "glass")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("revenue"))
    )
    return (
        detail.rollup("month", "bar", "glass")
        .agg(F.sum("sales").alias("sales"), F.sum("revenue").cast(detail.schema["revenue"].dataType).alias("revenue"),
             F.grouping_id().alias("_g"))
        .select("month", "bar", "glass", level.alias("level"), "sales", "revenue")
    )


def fact_by_calendar(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows joined to the calendar on its hourly text key, summed per bar and calendar hour.

    Joining on the hour key, not on the calendar's date, keeps one calendar row per sale; the
    calendar has a fixed size (one row per hour of its range), so it is broadcast.
    """
    keyed = fact.withColumn("date_id", hour_key(truncate_hour("date")))
    cal = broadcast_if_small(calendar.select("date_id", "year", "quarter", "month", "week_number", "day_name", "hour"))
    return keyed.join(cal, "date_id").groupBy(
        "bar", "year", "quarter", "month", "week_number", "day_name", "hour", "date_id"
    ).agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("revenue"))


# ---------------------------------------------------------------- menu rounds


def fetch_rounds(responses: DataFrame) -> DataFrame:
    """Each usable drinks call tagged with its fetch round: the latest list call at or before it.

    List calls are few (one per round), so their times are brought to the driver as a literal
    array and each call finds its round without a join.
    """
    starts = sorted(
        r[0] for r in responses.where(F.col("endpoint") == menu_source.LIST_ENDPOINT)
        .select("fetched_at").distinct().collect()
    )
    bounds = F.array(*[F.lit(t).cast("timestamp_ntz") for t in starts]) if starts else F.array().cast("array<timestamp_ntz>")
    calls = menu_source.drink_lists(responses)
    start = F.array_max(F.filter(bounds, lambda t: t <= F.col("fetched_at")))
    return calls.withColumn("round_start", start).where(F.col("round_start").isNotNull()).withColumn(
        "round_no", F.array_position(bounds, F.col("round_start")).cast("int"))


def round_menus(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per fetch round: the title-cased glasses with a usable call, and the (glass, drink) pairs
    of the latest usable call of each glass.

    The latest calls are stored, as both results and the comparisons of rounds read them again.
    """
    rounds = fetch_rounds(responses)
    w = Window.partitionBy("round_start", "request_key").orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    latest = checkpointed(rounds.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "round_start", "round_no", "request_key", "body"))
    glasses = latest.select("round_start", "round_no", title_case("request_key").alias("glass")).distinct()
    pairs = latest.select(
        "round_start", "round_no", "request_key",
        F.explode(F.from_json("body", menu_source.DRINKS_SCHEMA).drinks).alias("d"),
    ).select("round_start", "round_no", title_case("request_key").alias("glass"), title_case("d.strDrink").alias("drink"))
    return glasses, pairs.distinct()


def menu_changes_of(responses: DataFrame) -> DataFrame:
    glasses, pairs = round_menus(responses)
    g = glasses.withColumnRenamed("round_no", "_n")
    p = pairs.withColumnRenamed("round_no", "_n")
    both = g.alias("a").join(g.alias("b"), (F.col("a.glass") == F.col("b.glass")) & (F.col("b._n") == F.col("a._n") + 1)).select(
        F.col("a._n").alias("_prev"), F.col("b._n").alias("_next"), F.col("b.round_start").alias("round_start"),
        F.col("a.glass").alias("glass"))
    prev = p.select(F.col("_n").alias("_prev"), "glass", "drink")
    nxt = p.select(F.col("_n").alias("_next"), "glass", "drink")
    added = both.join(nxt, ["_next", "glass"]).join(prev, ["_prev", "glass", "drink"], "left_anti").withColumn("change", F.lit("added"))
    removed = both.join(prev, ["_prev", "glass"]).join(nxt, ["_next", "glass", "drink"], "left_anti").withColumn("change", F.lit("removed"))
    cols = ["round_start", "glass", "drink", "change"]
    return added.select(*cols).unionByName(removed.select(*cols))


def new_drinks(responses: DataFrame, sales: DataFrame) -> DataFrame:
    _, pairs = round_menus(responses)
    in_first = pairs.where(F.col("round_no") == 1).select("drink").distinct()
    added = (
        pairs.join(in_first, "drink", "left_anti")
        .groupBy("drink").agg(F.min("round_start").alias("added_at"))
    )
    tagged = sales.join(broadcast_if_small(added), "drink")
    after = F.col("time") >= F.col("added_at")
    stats = tagged.groupBy("drink").agg(
        F.count_if(~after).alias("sales_before"), F.count_if(after).alias("sales_after"),
        F.min(F.when(after, F.col("time"))).alias("first_sale_after"))
    return added.join(stats, "drink", "left").select(
        "drink", "added_at",
        F.coalesce("sales_before", F.lit(0)).alias("sales_before"),
        F.coalesce("sales_after", F.lit(0)).alias("sales_after"),
        "first_sale_after",
    )


def like_for_like(sales: DataFrame) -> DataFrame:
    """Revenue per month, and that of the bars which also sold in the same month a year earlier, then and now.

    Every month from the first sale to the last has a row. Sales without a location are left out.
    """
    spark = sales.sparkSession
    months = checkpointed(sales.where("location IS NOT NULL").groupBy("location", F.trunc(_day(), "month").alias("month")).agg(
        F.sum("amount").alias("revenue")))  # one row for each bar and month
    first, last = months.agg(F.min("month"), F.max("month")).first()
    calendar = time_spine(spark, str(first or "2000-01-01"), str(last or "1999-01-01"), "MS")
    earlier = months.select("location", F.add_months("month", 12).alias("month"), F.col("revenue").alias("previous"))
    same = F.col("previous").isNotNull()
    compared = months.join(earlier, ["location", "month"], "left").groupBy(F.col("month").cast("timestamp_ntz").alias("ts")).agg(
        F.count("*").alias("bars"), F.sum("revenue").alias("revenue"), F.count_if(same).alias("same_bars"),
        F.sum(F.when(same, F.col("revenue"))).alias("same_revenue"), F.sum("previous").alias("previous_revenue"))
    return calendar.join(compared, "ts", "left").select(
        hour_key("ts").alias("date_id"), *(F.coalesce(c, F.lit(0).cast(kind)).alias(c) for c, kind in (
            ("bars", "long"), ("revenue", "double"), ("same_bars", "long"), ("same_revenue", "double"), ("previous_revenue", "double"))),
        F.try_divide("same_revenue", "previous_revenue").alias("growth"))


# ---------------------------------------------------------------- jobs of (spark, data_dir)


def like_for_like_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return like_for_like(staging.conformed_sales(spark, data_dir))


def batch_latency(pos_batches: DataFrame) -> DataFrame:
    """Per bar: number of API batches and exact quantiles of the whole seconds from sending to receipt.

    Batches are first counted by latency, so a bar's quantiles follow from its distinct latencies.
    """
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99, "p999_seconds": 0.999}
    counts = (
        pos_batches.dropDuplicates(["batch_id"])
        .groupBy(title_case("bar").alias("bar"), seconds_between("received_at", "sent_at").alias("seconds"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    upwards = Window.partitionBy("bar").orderBy("seconds")
    ranked = counts.withColumn("so_far", F.sum("n").over(upwards)).withColumn("all", F.sum("n").over(Window.partitionBy("bar")))
    # The smallest latency that at least a share q of the batches doesn't exceed; thousandths keep it exact.
    picks = [F.min(F.when(F.col("so_far") * 1000 >= F.col("all") * round(q * 1000), F.col("seconds"))).alias(name)
             for name, q in quantiles.items()]
    return ranked.groupBy("bar").agg(
        F.sum("n").alias("batches"), F.min("seconds").alias("min_seconds"), *picks, F.max("seconds").alias("max_seconds"))


def price_changes(sales: DataFrame, least_run: int = 3) -> DataFrame:
    """When the usual amount of a drink changed at a bar.

    A run of at least least_run successive sales with one amount sets the usual amount; shorter ones, such as
    rounds of several drinks or keying errors, don't.
    """
    along = Window.partitionBy("location", "drink").orderBy("time", "amount")
    starts = sales.withColumn("before", F.lag("amount").over(along)).withColumn(
        "run", F.sum(F.when(F.col("before") == F.col("amount"), 0).otherwise(1)).over(along.rowsBetween(Window.unboundedPreceding, 0)))
    runs = starts.groupBy("location", "drink", "run").agg(
        F.min("time").alias("changed_at"), F.first("amount").alias("amount"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") >= least_run)
    usual = runs.withColumn("previous_amount", F.lag("amount").over(Window.partitionBy("location", "drink").orderBy("run")))
    return usual.where(F.col("previous_amount").isNull() | (F.col("previous_amount") != F.col("amount"))).select(
        "location", "drink", "changed_at", F.col("changed_at").cast("date").alias("changed_on"), "previous_amount", "amount")


def pos_batch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_latency(read_table(spark, data_dir, "pos_batches"))


def drink_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_changes(staging.conformed_sales(spark, data_dir))


def hourly_revenue_by_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_revenue(staging.conformed_sales(spark, data_dir))


def daily_revenue_by_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_revenue(staging.conformed_sales(spark, data_dir))


def revenue_by_iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_week(staging.conformed_sales(spark, data_dir))


def top_drinks_per_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_drinks(staging.conformed_sales(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_hour_profile_of(staging.stored_sales(spark, data_dir))


def moving_avg_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return moving_average_revenue(staging.stored_sales(spark, data_dir))


def monthly_bar_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_rank(staging.conformed_sales(spark, data_dir))


def bar_menu_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    menu = warehouse.menu_dimension(read_table(spark, data_dir, "menu_responses"))
    return menu_coverage(staging.conformed_sales(spark, data_dir), menu)


def approx_distinct_drinks_per_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_drinks(staging.conformed_sales(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quantiles(staging.conformed_sales(spark, data_dir))


def approx_top_drinks(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitters(staging.conformed_sales(spark, data_dir))


def sample_sales_by_bar(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return stratified_sample(staging.stored_sales(spark, data_dir), seed=seed)


def drink_first_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_sold(staging.conformed_sales(spark, data_dir))


def feed_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return gap_days(staging.stored_sales(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices(staging.conformed_sales(spark, data_dir))


def median_amount_by_drink(spark: SparkSession, data_dir: str) -> DataFrame:
    return drink_medians(staging.stored_sales(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers(staging.stored_sales(spark, data_dir))


def bar_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from tapline.sources import pos, till

    files = till.till_sales(staging.till_records(spark, data_dir))
    api = pos.api_sales(staging.pos_records(spark, data_dir))
    stock = staging.stock_stage_of(read_table(spark, data_dir, "stock_counts"))
    return activity_summary(files, api, stock)


def late_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_revenue(staging.till_records(spark, data_dir), staging.pos_records(spark, data_dir))


def revenue_by_glass(spark: SparkSession, data_dir: str) -> DataFrame:
    return glass_revenue(warehouse.named_fact_of(spark, data_dir))


def glass_demand_vs_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    stock = staging.stock_stage_of(read_table(spark, data_dir, "stock_counts"))
    return demand_vs_stock(warehouse.named_fact_of(spark, data_dir), stock)


def revenue_rollup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_rollup(warehouse.named_fact_of(spark, data_dir))


def fact_by_calendar_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and revenue of the loaded fact per bar and calendar hour, with the calendar's columns."""
    from tapline.functions.dates import date_dim

    return fact_by_calendar(warehouse.named_fact_of(spark, data_dir), date_dim(spark))


def menu_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return menu_changes_of(read_table(spark, data_dir, "menu_responses"))


def new_drinks_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_drinks(read_table(spark, data_dir, "menu_responses"), staging.conformed_sales(spark, data_dir))
