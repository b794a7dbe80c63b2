"""Forecasts and segments for staffing, stock and menu planning.

The forecasts are seasonal averages: the expected sales of a (weekday, hour) slot are the mean
of that slot over all weeks, counting hours without sales as zero. A week's weight halves every few
weeks of age, and weeks before a bar's first sale don't count. They are computed
from per-hour counts, so the work after the first aggregation is bounded by bars x hours.
Segments cluster bars with MLlib's distributed k-means on their weekday-hour sales shares and
their mix of drinks, hashed to a fixed number of features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions.dates import truncate_hour
from tapline.plans import staging, warehouse
from tapline.session import checkpointed
from tapline.sources.landing import read_table

HOURS_PER_WEEK = 168


def _slot(ts: str) -> F.Column:
    """0..167: hours since Monday 00:00 of the week."""
    return ((F.dayofweek(ts) + 5) % 7) * 24 + F.hour(ts)


def _week_weights(day: F.Column, first_day: F.Column, last_day: F.Column, half_life: float) -> tuple[F.Column, F.Column]:
    """The weight of a day's week, and the sum of the weights of all weeks from first_day to last_day."""
    decay = 0.5 ** (1 / half_life)
    age, weeks = (F.floor(F.datediff(last_day, since) / 7) for since in (day, first_day))
    return F.pow(F.lit(decay), age), (1 - F.pow(F.lit(decay), weeks + 1)) / (1 - decay)


def slot_means(sales: DataFrame, half_life: float = 4) -> DataFrame:
    """Per location and weekday-hour slot: mean sales per hour, recent weeks counting most."""
    hourly = sales.groupBy("location", truncate_hour("time").alias("hour_start")).agg(F.count(F.lit(1)).alias("n"))
    ends = hourly.groupBy("location").agg(
        F.min("hour_start").cast("date").alias("first_day"), F.max("hour_start").cast("date").alias("last_day"))
    weight, total = _week_weights(F.col("hour_start").cast("date"), F.col("first_day"), F.col("last_day"), half_life)
    return hourly.join(ends, "location").groupBy("location", _slot("hour_start").alias("slot")).agg(
        (F.sum(F.col("n") * weight) / F.first(total)).alias("mean_sales"))


def hourly_forecast(sales: DataFrame, half_life: float = 4) -> DataFrame:
    """Expected sales of every hour of the week after the data ends, per location."""
    means = slot_means(sales, half_life)
    last = sales.agg(F.max("time")).first()[0]
    if last is None:
        return sales.select("location").limit(0).select(
            "location", F.lit(None).cast("timestamp_ntz").alias("hour_start"), F.lit(None).cast("string").alias("day_name"),
            F.lit(None).cast("int").alias("hour"), F.lit(None).cast("double").alias("forecast_sales"))
    start = F.lit(str(last.date())).cast("date") + 1
    hours = sales.select("location").distinct().select(
        "location", start.cast("timestamp_ntz").alias("start"),
        F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias("k"))
    future = hours.select(
        "location",
        (F.col("start") + F.make_dt_interval(F.lit(0), F.col("k"), F.lit(0), F.lit(0))).alias("hour_start"))
    return future.withColumn("slot", _slot("hour_start")).join(means, ["location", "slot"], "left").select(
        "location", "hour_start",
        F.date_format(F.col("hour_start").cast("date"), "EEEE").alias("day_name"),
        F.hour("hour_start").alias("hour"),
        F.coalesce("mean_sales", F.lit(0.0)).alias("forecast_sales"),
    )


def bar_features(sales: DataFrame, drink_groups: int = 64) -> DataFrame:
    """Per location: the share of its sales in each weekday-hour slot and in each group of drinks by hash."""
    totals = sales.groupBy("location").agg(F.count(F.lit(1)).alias("total"))
    per_slot = sales.select("location", _slot("time").alias("slot")).groupBy("location").pivot(
        "slot", list(range(HOURS_PER_WEEK))).count()
    groups = [f"d{i}" for i in range(drink_groups)]
    group = F.concat(F.lit("d"), F.pmod(F.xxhash64("drink"), F.lit(drink_groups)))
    per_drink = sales.select("location", group.alias("drink")).groupBy("location").pivot("drink", groups).count()
    feats = totals.join(per_slot, "location", "left").join(per_drink, "location", "left")
    slot_cols = [F.coalesce(F.col(f"`{s}`"), F.lit(0)) / F.col("total") for s in range(HOURS_PER_WEEK)]
    drink_cols = [F.coalesce(F.col(f"`{d}`"), F.lit(0)) / F.col("total") for d in groups]
    return feats.select("location", "total", F.array(*(slot_cols + drink_cols)).alias("features"))


def segments(sales: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    feats = checkpointed(bar_features(sales).withColumn("vec", array_to_vector("features")))
    bars = feats.count()
    model = KMeans(k=max(1, min(k, bars)), seed=seed, featuresCol="vec", predictionCol="segment").fit(feats)
    clustered = model.transform(feats)
    peak = sales.groupBy("location", _slot("time").alias("slot")).count().groupBy("location").agg(
        F.max(F.struct("count", "slot")).alias("_p"))
    favourite = sales.groupBy("location", "drink").count().groupBy("location").agg(
        F.max(F.struct("count", F.col("drink"))).alias("_d"))
    return clustered.join(peak, "location").join(favourite, "location").select(
        F.col("location").alias("bar"), F.col("segment").cast("int").alias("segment"),
        F.col("total").alias("sales"),
        F.element_at(F.array(*[F.lit(d) for d in ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
                                                   "Saturday", "Sunday")]),
                     (F.floor(F.col("_p.slot") / 24) + 1).cast("int")).alias("peak_day"),
        (F.col("_p.slot") % 24).alias("peak_hour"),
        F.col("_d.drink").alias("top_drink"),
    )


def glass_needs(fact: DataFrame, stock_stage: DataFrame, half_life: float = 4, spare: float = 0.2) -> DataFrame:
    """Per bar and glass: forecast drinks served in it next week and on its busiest weekday,
    the latest counted stock, and the stock needed to cover the busiest day with a spare share."""
    daily = fact.groupBy("bar", "glass", F.col("date").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    ends = daily.groupBy("bar").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    weight, total = _week_weights(F.col("day"), F.col("first_day"), F.col("last_day"), half_life)
    by_weekday = daily.join(ends, "bar").groupBy("bar", "glass", F.dayofweek("day").alias("dow")).agg(
        (F.sum(F.col("n") * weight) / F.first(total)).alias("mean_day"))
    forecast = by_weekday.groupBy("bar", "glass").agg(
        F.sum("mean_day").alias("forecast_week_sales"), F.max("mean_day").alias("forecast_peak_day_sales"))
    latest = stock_stage.groupBy("bar", F.col("glass_type").alias("glass")).agg(
        F.max(F.struct("counted_at", "stock")).alias("_l")).select(
        "bar", "glass", F.col("_l.stock").alias("latest_stock"), F.col("_l.counted_at").alias("latest_counted_at"))
    need = F.ceil(F.col("forecast_peak_day_sales") * (1 + spare)).cast("bigint")
    return forecast.join(latest, ["bar", "glass"], "full").select(
        "bar", "glass",
        F.coalesce("forecast_week_sales", F.lit(0.0)).alias("forecast_week_sales"),
        F.coalesce("forecast_peak_day_sales", F.lit(0.0)).alias("forecast_peak_day_sales"),
        "latest_stock", "latest_counted_at",
        F.coalesce(need, F.lit(0)).alias("needed_stock"),
        F.greatest(F.coalesce(need, F.lit(0)) - F.coalesce("latest_stock", F.lit(0)), F.lit(0)).alias("shortfall"),
    )


# ---------------------------------------------------------------- jobs of (spark, data_dir)


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_forecast(staging.stored_sales(spark, data_dir))


def bar_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments(staging.stored_sales(spark, data_dir).withColumn("slot", _slot("time")))


def glass_need_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    stock = staging.stock_stage_of(read_table(spark, data_dir, "stock_counts"))
    return glass_needs(warehouse.named_fact_of(spark, data_dir), stock)

