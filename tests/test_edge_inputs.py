"""Small made-up inputs for cases that the landed tables don't hold."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tapline.functions.parse import parse_wallclock, split_fields
from tapline.operators.quality import ValidationError, require_not_null
from tapline.plans import audits, reports, warehouse
from tapline.sources import pos

LINES = "line_id bigint, file_id bigint, feed string, line_no int, line string, received_at timestamp_ntz"
FEEDS = ("file_id bigint, location string, sep string, has_header boolean, time_column string, drink_column string, "
         "amount_column string, time_format string, received_at timestamp_ntz")
ARRIVED = dt.datetime(2024, 3, 10)


def feeds(spark, *file_ids):
    return spark.createDataFrame(
        [(i, "red fox", ",", True, "time", "drink", "amount", "%Y-%m-%d %H:%M:%S", ARRIVED) for i in file_ids], FEEDS)


def till_lines(spark, rows):
    return spark.createDataFrame([(f * 100 + n, f, "red fox", n, text, ARRIVED) for f, n, text in rows], LINES)


def batches(spark, bodies):
    return spark.createDataFrame(
        [(i, "red fox", ARRIVED, ARRIVED, body) for i, body in enumerate(bodies)],
        "batch_id bigint, bar string, sent_at timestamp_ntz, received_at timestamp_ntz, body string")


def body(drink='"mule"', amount="5", tail=""):
    return ('{"location": "red fox", "sales": [{"sold_at": "2024-03-01T10:00:00", "drink": %s, "amount": %s}]}' % (drink, amount)) + tail


def test_line_with_many_quotes_is_split(spark):
    line = '0,"' + '""' * 10_000 + ',x",3'
    fields = spark.createDataFrame([(line,)], "line string").select(split_fields("line", F.lit(",")).alias("f")).first().f
    assert fields == ["0", '"' * 10_000 + ",x", "3"]


def test_time_formats_are_exact_or_refused(spark):
    def parsed(text, fmt):
        return spark.createDataFrame([(text, fmt)], "t string, f string").select(parse_wallclock("t", "f").alias("p")).first().p

    assert parsed("05.03.2021", "%d.%m.%Y") == dt.datetime(2021, 3, 5)
    assert parsed("05/03/2021", "%d.%m.%Y") is None
    for fmt in ("%Y%m%d %H%M", "%y-%m-%d"):
        with pytest.raises(Exception, match="unreadable time format"):
            parsed("20210305 1000", fmt)


def test_batch_bodies_are_checked_by_json_type(spark):
    rows = batches(spark, [body(amount="12345678.9"), body(drink="5"), body(drink='{"a": 1}'), body(amount="true"),
                           body(tail=" x"), body().replace('"', "'"), '{"sales": {"a": 1}}', "[1]"])
    got = {r.batch_id: (r.amount, r.reason) for r in pos.sale_records(rows).collect()}
    assert got == {0: (12345678.9, None), 1: (5.0, "drink:not_null"), 2: (5.0, "drink:not_null"), 3: (None, "amount:type")}
    assert sorted(r.batch_id for r in pos.body_rejects(rows).collect()) == [4, 5, 6, 7]


def deliver(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


HEADER, SALE = ",time,drink,amount", "{},2024-03-0{} 10:{}:00,mule,5"


def test_late_count_between_two_equal_ones(spark):
    def counts(*rows):
        return spark.createDataFrame([("Mug", stock, "Bar", dt.datetime(2024, month, 1)) for month, stock in rows],
                                     "glass_type string, stock bigint, bar string, counted_at timestamp_ntz")

    merged = audits.merge_counts(audits.merge_counts(None, counts((1, 5), (3, 5), (4, 7))), counts((2, 6)))
    versions = merged.versions.orderBy("valid_from").collect()
    assert [(r.valid_from.month, r.stock) for r in versions] == [(1, 5), (2, 6), (3, 5), (4, 7)]


def test_price_changes_and_latency(spark):
    prices = [5, 5, 5, 9, 5, 6, 6, 6]
    sales = spark.createDataFrame([(dt.datetime(2024, 1, day), "Mule", float(p), "Bar") for day, p in enumerate(prices, 1)],
                                  "time timestamp_ntz, drink string, amount double, location string")
    got = [(r.changed_at.day, r.previous_amount, r.amount) for r in reports.price_changes(sales).orderBy("changed_at").collect()]
    assert got == [(1, None, 5.0), (6, 5.0, 6.0)]
    sent = dt.datetime(2024, 1, 1)
    rows = [(i, "bar", sent, sent + dt.timedelta(seconds=i), "") for i in range(1, 11)] + [(10, "bar", sent, sent + dt.timedelta(seconds=10), "")]
    r = reports.batch_latency(spark.createDataFrame(
        rows, "batch_id bigint, bar string, sent_at timestamp_ntz, received_at timestamp_ntz, body string")).first()
    assert tuple(r) == ("Bar", 10, 1, 5, 9, 10, 10, 10)


def test_amounts_up_to_the_limit_of_the_fact_are_kept(spark):
    amounts = spark.createDataFrame([(2e15,), (9.99e15,), (1e16,)], "amount double")
    assert [r.fits for r in amounts.select(warehouse.fits_fact().alias("fits")).collect()] == [True, True, False]


def test_latency_across_a_change_to_summer_time(spark):
    batches = spark.createDataFrame([(1, "bar", dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 3, 30))],
                                    "batch_id long, bar string, sent_at timestamp_ntz, received_at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert reports.batch_latency(batches).first().max_seconds == 7200
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_coverage_of_an_empty_menu(spark):
    sales = spark.createDataFrame([(ARRIVED, "Mule", 5.0, "Bar")], "time timestamp_ntz, drink string, amount double, location string")
    assert tuple(reports.menu_coverage(sales, spark.createDataFrame([], "drink string")).first()) == ("Bar", 0, 0, 0.0, 1)


def test_null_keys_are_stored_before_a_load_is_refused(spark):
    rows = spark.createDataFrame([("a", None), (None, 1), ("b", 2)], "name string, n int")
    with pytest.raises(ValidationError) as error:
        require_not_null(rows, ["name", "n"], "made_up")
    assert spark.read.parquet(str(error.value).split(" in ")[-1]).count() == 2
