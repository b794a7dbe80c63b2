"""Till files landed line by line, read with each file's own spec.

Bars send till files in different dialects: comma-separated with a header naming the columns,
or tab-separated with no header where columns are addressed by position, each with its own time
format. The landing keeps one row per physical line (``till_lines``) and one spec row per
delivered file (``feed_files``). Reading a line therefore means joining it to its file's spec,
which is small: one row per file. The header of a file is itself a landed line (line 1), so the
positions of named columns are found by parsing that line once per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions.parse import (
    LAYOUT_DIRECTIVES, parse_decimal, parse_with_layout, split_fields, strip_line_end, time_layout,
)
from tapline.functions.text import null_if_missing, title_case
from tapline.operators.columns import compute_once
from tapline.session import broadcast_if_small, spread

# Every data line of a till file has exactly this many fields (row index, time, drink, amount).
FIELDS_PER_LINE = 4

# Failure reasons of a data line, in the order they are tested; the first one is its reason.
REASONS = (
    "line:shape",
    "time:not_null",
    "time:type",
    "drink:not_null",
    "amount:not_null",
    "amount:type",
    "amount:gt_0",
)

_BOM = "\ufeff"


def _position(has_header: Column, header: Column, column: Column) -> Column:
    """0-based position of a column given by header name or by its position as text."""
    by_name = (F.array_position(header, column) - 1).cast("int")
    by_name = F.when(by_name >= 0, by_name)
    by_position = column.try_cast("int")
    return F.when(has_header, by_name).otherwise(by_position)


def file_layouts(feed_files: DataFrame, till_lines: DataFrame) -> DataFrame:
    """One row per delivered file: its spec, title-cased location and field positions.

    The header line is taken from the landed lines (line 1 of a file that has a header), with
    a byte-order mark and a trailing carriage return removed.
    """
    specs = feed_files.select(
        "file_id", "location", "sep", "has_header", "time_column", "drink_column", "amount_column",
        "time_format", F.col("received_at").alias("file_received_at"),
    )
    header_lines = (
        till_lines.where(F.col("line_no") == 1)
        .select("file_id", "line")
        .join(specs.where("has_header").select("file_id", "sep"), "file_id")
        .select(
            "file_id",
            split_fields(F.regexp_replace(strip_line_end("line"), f"^{_BOM}", ""), F.col("sep")).alias("header"),
        )
        .groupBy("file_id")
        .agg(F.min("header").alias("header"))
    )
    with_header = specs.join(header_lines, "file_id", "left")
    hh, hdr = F.col("has_header"), F.col("header")
    layout = time_layout(F.col("time_format"))
    return with_header.select(
        "file_id", "sep", "has_header", "time_format", "file_received_at",
        *[c.alias(n) for n, c in layout.items()],
        F.col("location").alias("raw_location"),
        title_case("location").alias("location"),
        _position(hh, hdr, F.col("time_column")).alias("time_pos"),
        _position(hh, hdr, F.col("drink_column")).alias("drink_pos"),
        _position(hh, hdr, F.col("amount_column")).alias("amount_pos"),
    )


def _field(fields: Column, pos: Column) -> Column:
    return F.try_element_at(fields, pos + 1)


def till_records(till_lines: DataFrame, feed_files: DataFrame, max_broadcast_files: int = 2_000_000) -> DataFrame:
    """Every landed till line, read with its file's spec and checked against the sales contract.

    Columns: line_id, file_id, line_no, line, received_at, location (title-cased), is_data
    (neither the header nor empty), the check flags, time, drink (title-cased), raw_drink,
    amount, reason (first failure, NULL when the line passes) and passes. Lines landed twice
    appear twice; callers that count lines deduplicate on line_id.
    """
    layouts = broadcast_if_small(file_layouts(feed_files, till_lines), max_broadcast_files)
    text = strip_line_end("line")
    lines = spread(till_lines).select(
        "line_id", "file_id", "line_no", "line", "received_at", text.alias("text")
    ).join(layouts, "file_id")
    is_header = F.col("has_header") & (F.col("line_no") == 1)
    fields = split_fields(F.col("text"), F.col("sep"))
    base = ["line_id", "file_id", "line_no", "line", "received_at", "location"]
    layout_cols = ["time_regex", *LAYOUT_DIRECTIVES.values()]
    split = compute_once(lines, base + layout_cols + ["time_pos", "drink_pos", "amount_pos"], {
        "is_data": ~is_header & (F.col("text") != ""),
        "fields": fields,
    })
    shape_ok = (
        (F.size("fields") == FIELDS_PER_LINE)
        & F.col("time_pos").isNotNull()
        & F.col("drink_pos").isNotNull()
        & F.col("amount_pos").isNotNull()
    )
    texts = compute_once(split, base + ["is_data"] + layout_cols, {
        "shape_ok": F.coalesce(shape_ok, F.lit(False)),
        "time_text": null_if_missing(_field(F.col("fields"), F.col("time_pos"))),
        "raw_drink": null_if_missing(_field(F.col("fields"), F.col("drink_pos"))),
        "amount_text": null_if_missing(_field(F.col("fields"), F.col("amount_pos"))),
    })
    checked = compute_once(texts, base + ["is_data", "shape_ok", "time_text", "raw_drink", "amount_text"], {
        "time": parse_with_layout(F.col("time_text"), F.col("time_regex"), [F.col(c) for c in layout_cols[1:]]),
        "amount": parse_decimal(F.col("amount_text")),
        "drink": title_case(F.col("raw_drink")),
    })
    s, t, d, a = F.col("shape_ok"), F.col("time"), F.col("raw_drink"), F.col("amount")
    flags = {
        "time_missing": s & F.col("time_text").isNull(),
        "time_bad": s & F.col("time_text").isNotNull() & t.isNull(),
        "drink_missing": s & d.isNull(),
        "amount_missing": s & F.col("amount_text").isNull(),
        "amount_bad": s & F.col("amount_text").isNotNull() & a.isNull(),
        "amount_not_positive": s & a.isNotNull() & ~(a > 0),
    }
    reason = (
        F.when(~s, REASONS[0])
        .when(flags["time_missing"], REASONS[1])
        .when(flags["time_bad"], REASONS[2])
        .when(flags["drink_missing"], REASONS[3])
        .when(flags["amount_missing"], REASONS[4])
        .when(flags["amount_bad"], REASONS[5])
        .when(flags["amount_not_positive"], REASONS[6])
    )
    return checked.select(
        "line_id", "file_id", "line_no", "line", "received_at", "location", "is_data", "shape_ok",
        *[c.alias(n) for n, c in flags.items()],
        F.when(s, t).alias("time"),
        F.when(s, F.col("drink")).alias("drink"),
        F.when(s, d).alias("raw_drink"),
        F.when(s, a).alias("amount"),
        F.when(F.col("is_data"), reason).alias("reason"),
        (F.col("is_data") & reason.isNull()).alias("passes"),
    )


def till_sales(records: DataFrame) -> DataFrame:
    """The conformed sales of till files: one row per distinct passing (location, time, drink, amount)."""
    return records.where("passes").select("time", "drink", "amount", "location").distinct()
