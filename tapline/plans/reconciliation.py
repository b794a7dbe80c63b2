"""Where every received sale went: rejected, repeated, unmatched or loaded, by location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions.text import title_case
from tapline.operators.clean import union_by_name
from tapline.plans import staging
from tapline.plans.warehouse import FACT_DECIMAL, fits_fact, menu_dimension
from tapline.session import broadcast_if_small, new_work_dir
from tapline.sinks.tables import write_table
from tapline.sources import pos, till
from tapline.sources.landing import read_table

COUNTS = ("received", "rejected", "staged", "unknown_bar", "unlisted_drink", "multiplied", "fact_rows", "lost_revenue", "fact_revenue", "unreadable")
SALE = ["location", "is_sale", "passes", "time", "drink", "amount"]


def reconcile(till_lines: DataFrame, feed_files: DataFrame, pos_batches: DataFrame, bars: DataFrame, menu: DataFrame) -> DataFrame:
    """One row per location; staged - unknown_bar - unlisted_drink + multiplied is fact_rows.

    bars has the column bar, menu glass and drink. Lines and batches landed twice count once. Lines are read and checked
    once: all counts come from the stored outcome.
    """
    spark = till_lines.sparkSession
    work = new_work_dir(spark, "reconciliation")
    batches = pos_batches.dropDuplicates(["batch_id"])
    write_table(till.till_records(till_lines, feed_files).withColumnRenamed("is_data", "is_sale").select("line_id", *SALE), f"{work}/lines")
    write_table(pos.sale_records(batches).withColumn("is_sale", F.lit(True)).select(*SALE), f"{work}/elements")
    lines, elements = (spark.read.parquet(f"{work}/{name}") for name in ("lines", "elements"))

    received = lines.where("is_sale").dropDuplicates(["line_id"]).select("location", "passes").union(elements.select("location", "passes"))
    staged = till.till_sales(lines).unionByName(pos.api_sales(elements))
    known = bars.select(F.col("bar").alias("location")).distinct().withColumn("bar_known", F.lit(True))
    listed = menu.select("glass", "drink").distinct().groupBy("drink").agg(F.count("*").alias("glasses"))
    placed = staged.join(broadcast_if_small(known), "location", "left").join(broadcast_if_small(listed), "drink", "left")
    no_bar = F.col("bar_known").isNull()
    no_drink = ~no_bar & F.col("glasses").isNull()
    loaded = F.when(~no_bar & ~no_drink & fits_fact(), F.col("glasses"))
    unreadable = pos.body_rejects(batches).select("location").union(
        till_lines.join(broadcast_if_small(feed_files.select("file_id")), "file_id", "left_anti").dropDuplicates(["line_id"])
        .select(title_case("feed").alias("location")))

    counted = union_by_name([
        received.groupBy("location").agg(F.count("*").alias("received"), F.count_if(~F.col("passes")).alias("rejected")),
        placed.groupBy("location").agg(
            F.count("*").alias("staged"), F.count_if(no_bar).alias("unknown_bar"), F.count_if(no_drink).alias("unlisted_drink"),
            F.sum(loaded - 1).alias("multiplied"), F.sum(loaded).alias("fact_rows"),
            F.sum(F.when(no_bar | no_drink, F.col("amount"))).alias("lost_revenue"),
            F.sum(F.col("amount").try_cast(FACT_DECIMAL) * loaded.cast("decimal(9,0)")).cast("decimal(28,2)").alias("fact_revenue")),
        unreadable.groupBy("location").agg(F.count("*").alias("unreadable")),
    ])
    totals = counted.groupBy("location").agg(*(F.coalesce(F.sum(c), F.lit(0)).cast(counted.schema[c].dataType).alias(c) for c in COUNTS))
    return totals.select(
        "location", "received", "rejected", (F.col("received") - F.col("rejected") - F.col("staged")).alias("repeated"), *COUNTS[2:])


def sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (read_table(spark, data_dir, name) for name in ("till_lines", "feed_files", "pos_batches"))
    stock = staging.stock_stage_of(read_table(spark, data_dir, "stock_counts"))
    return reconcile(*tables, stock.select("bar"), menu_dimension(read_table(spark, data_dir, "menu_responses")))
