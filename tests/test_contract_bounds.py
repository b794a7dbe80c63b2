"""Approximate and open-batching queries checked against their stated error bounds."""

import bisect
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tapline.plans import reference_sql, reports
from tapline.sources.landing import LANDED_TABLES


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def exact_sales(sf_dir):
    con = duckdb.connect()
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    return con.sql(reference_sql._sales("SELECT time, drink, amount, location FROM sales")).fetchall()


def test_distinct_drinks_within_five_percent(spark, sf_dir, exact_sales):
    exact = {}
    for _, drink, _, loc in exact_sales:
        exact.setdefault(loc, set()).add(drink)
    got = {r.location: r.distinct_drinks for r in reports.approx_distinct_drinks_per_bar(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_quantiles_within_rank_error(spark, sf_dir, exact_sales):
    amounts = {}
    for _, _, amount, loc in exact_sales:
        amounts.setdefault(loc, []).append(amount)
    for row in reports.approx_amount_quantiles(spark, sf_dir).collect():
        values = sorted(amounts[row.location])
        n = len(values)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = bisect.bisect_left(values, est) / n
            hi = bisect.bisect_right(values, est) / n
            assert est in values and lo - 0.01 <= q <= hi + 0.01


def test_heavy_hitters_bounds(spark, sf_dir, exact_sales):
    counts = {}
    for _, drink, _, _ in exact_sales:
        counts[drink] = counts.get(drink, 0) + 1
    n = len(exact_sales)
    got = {r.drink: r.est_sales for r in reports.approx_top_drinks(spark, sf_dir).collect()}
    assert {d for d, c in counts.items() if c >= 0.01 * n} <= got.keys()
    assert all(counts[d] >= 0.005 * n and abs(est - counts[d]) <= 0.005 * n for d, est in got.items())


def test_sample_sizes_and_membership(spark, sf_dir, exact_sales):
    per = {}
    for row in exact_sales:
        per[row[3]] = per.get(row[3], 0) + 1
    rows = [tuple(r) for r in reports.sample_sales_by_bar(spark, sf_dir, seed=3).collect()]
    assert len(set(rows)) == len(rows) and set(rows) <= set(exact_sales)
    got = {}
    for r in rows:
        got[r[3]] = got.get(r[3], 0) + 1
    assert got == {loc: max(1, (n + 50) // 100) for loc, n in per.items()}


def test_month_rollup_keeps_all_levels_and_the_money_type(spark):
    rows = [("2024-01-05", "A", "g", "1.50"), ("2024-01-09", "A", "g", "2.25"), ("2024-02-01", "B", None, "3.00")]
    fact = spark.createDataFrame(rows, "date string, bar string, glass string, amount string").withColumn(
        "amount", F.col("amount").cast("decimal(18,2)"))
    result = reports.month_rollup(fact)
    assert result.schema["revenue"].dataType.simpleString() == "decimal(28,2)"
    found = {(r.level, r.month, r.bar): (r.sales, float(r.revenue)) for r in result.collect()}
    assert found[("detail", "2024-01", "A")] == found[("bar", "2024-01", "A")] == found[("month", "2024-01", None)] == (2, 3.75)
    assert found[("total", None, None)] == (3, 6.75)
