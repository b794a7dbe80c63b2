"""Inventory files of the bars: any order of columns, and stock counted in units or dozens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.functions.parse import parse_integer, split_fields, strip_line_end
from tapline.functions.text import null_if_missing, title_case
from tapline.operators.columns import compute_once
from tapline.session import broadcast_if_small, spread

HEADERS = ("bar,glass_type,stock", "bar,glass_type,stock,unit")  # in alphabetical order
PIECES = {"units": 1, "dozen": 12}


def stock_line_records(stock_lines: DataFrame) -> DataFrame:
    """Every line that isn't empty or a header, read by its file's header, with the stock in pieces and reason.

    reason is the first check that fails, NULL for a passing line: line:shape (another number of fields than the header, or
    no header with the columns), a missing value, a stock or unit that can't be read, or a negative stock.
    """
    lines = spread(stock_lines).withColumn("text", strip_line_end("line"))
    names = split_fields(F.regexp_replace("text", "^\ufeff", ""), F.lit(","))
    headers = lines.where("line_no = 1").groupBy("file_id").agg(F.min_by(names, "line_id").alias("header")).where(
        F.array_join(F.array_sort("header"), ",").isin(*HEADERS))
    data = lines.where("line_no > 1 AND text != ''").join(broadcast_if_small(headers), "file_id", "left")
    keep = ["line_id", "file_id", "file_name", "line_no", "line", "counted_at"]
    split = compute_once(data, [*keep, "header"], {"fields": split_fields("text", F.lit(","))})
    fits = F.coalesce(F.size("fields") == F.size("header"), F.lit(False))

    def field(name: str):
        return F.when(fits, null_if_missing(F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1)))

    unit = F.coalesce(F.lower(F.trim(field("unit"))), F.lit("units"))
    pieces = F.coalesce(*(F.when(unit == name, F.lit(n)) for name, n in PIECES.items()))
    read = compute_once(split, keep, {
        "fits": fits, "glass_type": title_case(field("glass_type")), "bar": title_case(field("bar")), "raw_stock": field("stock"),
        "stock": parse_integer(field("stock")), "pieces": pieces})
    reason = (
        F.when(~F.col("fits"), "line:shape").when(F.col("glass_type").isNull(), "glass_type:not_null").when(F.col("bar").isNull(), "bar:not_null")
        .when(F.col("raw_stock").isNull(), "stock:not_null").when(F.col("stock").isNull(), "stock:type")
        .when(F.col("pieces").isNull(), "unit:known").when(F.col("stock") <= -1, "stock:gt_-1"))
    return read.select(*keep, "glass_type", (F.col("stock") * F.col("pieces")).alias("stock"), "bar", reason.alias("reason"))
