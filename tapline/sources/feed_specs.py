"""Working out how a bar's till files must be read, from their lines alone.

Every line is read in all the ways a till file can be written: two separators, two time formats and six orders of time,
drink and amount. The way in which most lines pass the sales checks is the spec.
"""

from __future__ import annotations

from itertools import permutations, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions.parse import parse_decimal, parse_wallclock, split_fields, strip_line_end
from tapline.functions.text import null_if_missing
from tapline.operators.columns import compute_once
from tapline.session import spread
from tapline.sources.landing import read_table
from tapline.sources.till import FIELDS_PER_LINE

SEPARATORS = (",", "\\t")
TIME_FORMATS = ("%Y-%m-%d %H:%M:%S", "%m-%d-%Y %H:%M")
# Ways to read a line: separator, time format and the fields of time, drink and amount, the preferred first.
CANDIDATES = list(product(SEPARATORS, TIME_FORMATS, permutations(range(1, FIELDS_PER_LINE))))


def _readings(fields: Column) -> Column:
    """For each field after the row index: whether it can be a drink, an amount, and a time of each format."""

    def reading(field: Column) -> Column:
        text = null_if_missing(field)
        return F.struct(
            text.isNotNull().alias("drink"), F.coalesce(parse_decimal(text) > 0, F.lit(False)).alias("amount"),
            *(parse_wallclock(text, F.lit(fmt)).isNotNull().alias(f"time{i}") for i, fmt in enumerate(TIME_FORMATS)))

    return F.when(F.size(fields) == FIELDS_PER_LINE, F.transform(fields, reading))


def line_fits(lines: DataFrame) -> DataFrame:
    """feed, file_id, line_id, is_first, is_empty and fits (one boolean for each candidate) of every line."""
    text = strip_line_end("line")
    read = compute_once(spread(lines).withColumn("text", text), ["feed", "file_id", "line_id", "line_no", "text"], {
        f"s{i}": _readings(split_fields(F.col("text"), F.lit(sep))) for i, sep in enumerate(SEPARATORS)})

    def fits(sep: str, fmt: str, order: tuple[int, ...]) -> Column:
        fields = F.col(f"s{SEPARATORS.index(sep)}")
        time, drink, amount = (fields[i] for i in order)
        return F.coalesce(time[f"time{TIME_FORMATS.index(fmt)}"] & drink["drink"] & amount["amount"], F.lit(False))

    return read.select("feed", "file_id", "line_id", (F.col("line_no") == 1).alias("is_first"), (F.col("text") == "").alias("is_empty"),
                       F.array(*(fits(*candidate) for candidate in CANDIDATES)).alias("fits"))


def propose_specs(till_lines: DataFrame) -> DataFrame:
    """One row per feed with the spec that most of its lines fit.

    Columns: feed, sep, has_header (whether most files' first lines don't fit), time_field, drink_field, amount_field,
    time_format, fitting_lines and lines. Without a fitting line, the spec is NULL. Lines landed twice count once; only
    their readings are shuffled for that, not their texts.
    """
    once = line_fits(till_lines).dropDuplicates(["line_id"])
    counts = once.groupBy("feed").agg(
        F.count_if(~F.col("is_empty")).alias("lines"), F.count_if("is_first").alias("files"),
        F.array(*(F.struct(
            F.count_if(F.col("fits")[i]).alias("fitting_lines"), F.lit(-i).alias("preference"), F.lit(sep).alias("sep"), F.lit(fmt).alias("time_format"),
            *(F.lit(field).alias(f"{name}_field") for name, field in zip(("time", "drink", "amount"), order, strict=True)),
            F.count_if(F.col("is_first") & F.col("fits")[i]).alias("fitting_first_lines"),
        ) for i, (sep, fmt, order) in enumerate(CANDIDATES))).alias("candidates"))
    best = counts.select("feed", "lines", "files", F.array_max("candidates").alias("best"))
    found = F.col("best.fitting_lines") > 0
    return best.select(
        "feed", *(F.when(found, value).alias(name) for name, value in {
            "sep": F.col("best.sep"), "has_header": 2 * (F.col("files") - F.col("best.fitting_first_lines")) > F.col("files"),
            **{name: F.col(f"best.{name}") for name in ("time_field", "drink_field", "amount_field", "time_format")}}.items()),
        "best.fitting_lines", "lines")


def propose_feed_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return propose_specs(read_table(spark, data_dir, "till_lines"))
