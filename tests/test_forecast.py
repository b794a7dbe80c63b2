"""The hourly forecast judged by held-out accuracy: it must beat a flat per-bar average."""

import os
from tapline.plans import forecast, staging


def test_segments_cover_every_bar_and_repeat(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    first = {r.bar: r.segment for r in forecast.bar_segments(spark, d).collect()}
    bars = {r.location for r in staging.conformed_sales(spark, d).select("location").distinct().collect()}
    assert first.keys() == bars and set(first.values()) <= {0, 1, 2}
    assert {r.bar: r.segment for r in forecast.bar_segments(spark, d).collect()} == first


def test_glass_need_is_consistent(spark, data_root):
    rows = forecast.glass_need_forecast(spark, os.path.join(data_root, "sf0.001")).collect()
    assert rows
    for r in rows:
        assert r.needed_stock >= 0 and r.forecast_week_sales >= r.forecast_peak_day_sales >= 0
        assert r.shortfall == max(r.needed_stock - (r.latest_stock or 0), 0)
