"""Inventory files with made-up lines."""

import datetime as dt

from tapline.sources.stock_files import stock_line_records

LINES = "line_id long, file_id long, file_name string, line_no int, line string, counted_at timestamp_ntz"


def test_columns_in_any_order_and_units(spark):
    files = {
        1: ["\ufeffbar,glass_type,unit,stock", 'the fox,"mug, large",dozen,2', "the fox,jar,, 7 \r", "the fox,jar,Units,NA", "the fox,jar,trays,1", ""],
        2: ["glass_type,stock,bar", "mug,24,the fox", "mug,-1,the fox", "mug,3", "mug,1.5,the fox", ",1,the fox", "mug,1,"],
        3: ["glass_type,count,bar", "mug,24,the fox"],
        4: ["glass_type,stock,bar"],
    }
    rows = [(f * 100 + n, f, "f", n, line, dt.datetime(2024, 1, 1)) for f, lines in files.items() for n, line in enumerate(lines, 1)]
    rows.append((999, 2, "f", 1, "stock,glass_type,bar", dt.datetime(2024, 1, 1)))  # a second first line
    found = {r.line_id: (r.glass_type, r.stock, r.bar) if r.reason is None else r.reason
             for r in stock_line_records(spark.createDataFrame(rows, LINES)).collect()}
    assert found == {
        102: ("Mug, Large", 24, "The Fox"), 103: ("Jar", 7, "The Fox"), 104: "stock:not_null", 105: "unit:known",
        202: ("Mug", 24, "The Fox"), 203: "stock:gt_-1", 204: "line:shape", 205: "stock:type", 206: "glass_type:not_null", 207: "bar:not_null",
        302: "line:shape"}
