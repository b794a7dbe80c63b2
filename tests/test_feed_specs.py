"""Specs worked out from lines alone. All lines are made up for the tests."""

import os

from tapline.sources.feed_specs import propose_feed_specs, propose_specs

LINES = "line_id long, file_id long, feed string, line_no int, line string, received_at timestamp_ntz"


def specs(spark, files):
    """files: (feed, lines) pairs; the first line of each file is repeated, as if landed twice."""
    rows = [(f * 100 + n, f, feed, n, line, None) for f, (feed, lines) in enumerate(files) for n, line in enumerate(lines, 1)]
    found = propose_specs(spark.createDataFrame(rows + rows[:1], LINES)).collect()
    return {r.feed: tuple(r)[1:] for r in found}


def test_specs_of_made_up_files(spark):
    found = specs(spark, [
        ("swapped", ["x,item,cost,at", '0,"Grey, Sour",4.5,03-05-2021 21:14', "1,Grey Sour,4.5,3-5-2021 9:05\r", "", "\r", "2,Grey Sour,NA,3-5-2021 9:05"]),
        ("bare", ["0\t2021-03-05 21:14:09\tGrey Sour\t7"]),
        ("bare", ["0\t2021-03-05 21:14:09\tGrey Sour\t7", "broken"]),
        # Drinks that are numbers could as well be amounts; the smallest time and drink fields win.
        ("unclear", ["0,2021-03-05 21:14:09,7,8"]),
        ("noise", ["a", "b,c"]),
        ("empty", [""]),
    ])
    assert found == {
        "swapped": (",", True, 3, 1, 2, "%m-%d-%Y %H:%M", 2, 4),
        "bare": ("\\t", False, 1, 2, 3, "%Y-%m-%d %H:%M:%S", 2, 3),
        "unclear": (",", False, 1, 2, 3, "%Y-%m-%d %H:%M:%S", 1, 1),
        "noise": (None, None, None, None, None, None, 0, 2),
        "empty": (None, None, None, None, None, None, 0, 0),
    }


def test_finds_the_specs_of_landed_files(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    files = spark.read.parquet(f"{folder}/feed_files.parquet").selectExpr("location", "sep", "has_header", "time_format").distinct().collect()
    found = propose_feed_specs(spark, folder).collect()
    assert {(r.feed, r.sep, r.has_header, r.time_format) for r in found} == {tuple(r) for r in files}
    assert all((r.time_field, r.drink_field, r.amount_field) == (1, 2, 3) for r in found)
