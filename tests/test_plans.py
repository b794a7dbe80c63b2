"""Properties of the physical plans that matter at scale."""

import os

from pyspark.sql import functions as F
from tapline.plans import reports, staging
from tapline.sources.landing import read_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_till_parse_is_jvm_only_with_broadcast_specs(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = plan_of(staging.conformed_sales(spark, d))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_reports_never_window_over_one_partition(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for query in (reports.top_drinks_per_bar, reports.moving_avg_daily_revenue, reports.monthly_bar_rank,
                  reports.median_amount_by_drink, reports.sample_sales_by_bar):
        assert "SinglePartition" not in plan_of(query(spark, d)), query.__name__


def test_scans_prune_columns_and_push_filters(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    lines = read_table(spark, d, "till_lines").where(F.col("line_no") == 1).select("file_id", "line")
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,1)]" in plan
    assert "ReadSchema: struct<file_id:bigint,line_no:int,line:string>" in plan
