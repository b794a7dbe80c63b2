"""Till lines are parsed by compiled expressions, and once for reports that read the sales several times."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapline.operators.columns import compute_once
from tapline.plans import audits, forecast, reports


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_computed_columns_are_not_left_to_the_generator(spark):
    found = compute_once(spark.createDataFrame([("a-b",)], "s string"), ["s"], {"cut": F.regexp_replace("s", "-", "+")}).where("cut IS NOT NULL")
    assert found.collect() == [("a-b", "a+b")]
    lines = plan_of(found).splitlines()
    assert not any("Generate" in line and "regexp_replace" in line for line in lines)
    assert sum("regexp_replace" in line for line in lines) == 1


@pytest.fixture
def folder(spark, work):
    at = dt.datetime(2024, 1, 1)
    spark.createDataFrame([(1, "a bar", ",", False, "0", "1", "2", "%Y-%m-%d %H:%M:%S", at)], "file_id long, location string, sep string, "
                          "has_header boolean, time_column string, drink_column string, amount_column string, time_format string, "
                          "received_at timestamp_ntz").write.parquet(f"{work}/feed_files.parquet")
    lines = ["2023-12-01 10:00:00,gin fizz,5,x", "2023-12-01 10:00:00,gin fizz,5,x", "2023-12-03 11:00:00,gin fizz,7,x", "bad"]
    spark.createDataFrame([(n, 1, "f", n, line, at) for n, line in enumerate(lines, 1)], "line_id long, file_id long, feed string, line_no int, "
                          "line string, received_at timestamp_ntz").write.parquet(f"{work}/till_lines.parquet")
    spark.createDataFrame([], "batch_id long, bar string, sent_at timestamp_ntz, received_at timestamp_ntz, body string").write.parquet(
        f"{work}/pos_batches.parquet")
    return work


def test_reports_that_read_the_sales_often_parse_them_once(spark, folder):
    for report in (reports.weekday_hour_profile, reports.moving_avg_daily_revenue, reports.sample_sales_by_bar, reports.feed_gap_days,
                   reports.median_amount_by_drink, reports.amount_outliers, forecast.hourly_demand_forecast, audits.duplicate_sale_counts):
        assert "time_regex" not in plan_of(report(spark, folder))
    assert [tuple(r) for r in audits.duplicate_sale_counts(spark, folder).collect()] == [("A Bar", 3, 2, 1)]
    assert [tuple(r) for r in reports.median_amount_by_drink(spark, folder).collect()] == [("Gin Fizz", 2, 6.0, 5.0, 7.0)]


def test_rejects_keep_their_line(spark, folder):
    assert [(r.line, r.reason) for r in audits.sales_rejects(spark, folder).collect()] == [("bad", "line:shape")]
