"""Moving bars from till files to a sales API, with a time in which both deliver the same sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.plans.staging import SALES_COLUMNS
from tapline.sources import pos


def page_sales(pages: DataFrame) -> DataFrame:
    """The sales in pages of the API (feed, page, body), checked like all others; a body has the form of a till's batch."""
    batches = pages.select(
        F.xxhash64("feed", "page").alias("batch_id"), F.col("feed").alias("bar"), F.lit(None).cast("timestamp_ntz").alias("sent_at"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"), "body")
    return pos.api_sales(pos.sale_records(batches))


def switched_sales(till_records: DataFrame, pages: DataFrame, last_files: dt.datetime, first_api: dt.datetime) -> DataFrame:
    """Every sale that files or the API deliver, once, with source: files, api or both.

    Files that arrive from last_files on only count for the time before the API's first sale. Sales with equal time,
    drink, amount and location are one sale, and NULLs are equal.
    """
    from_files = (F.col("received_at") < F.lit(last_files)) | (F.col("time") < F.lit(first_api))
    delivered = till_records.where(F.col("passes") & from_files).select(*SALES_COLUMNS, F.lit("files").alias("by")).union(
        page_sales(pages).select(*SALES_COLUMNS, F.lit("api").alias("by")))
    first, last = F.min("by"), F.max("by")
    return delivered.groupBy(*SALES_COLUMNS).agg(F.when(first == last, first).otherwise("both").alias("source"))
