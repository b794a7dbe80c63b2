"""Sale batches that bars' tills send over the API as JSON bodies.

A body is ``{"location": ..., "sales": [{"sold_at", "drink", "amount"}, ...]}``. A body that is
not JSON holding a sales array is rejected whole; every sale element is then checked against the
same sales contract as a till line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.functions.parse import parse_decimal, parse_iso_wallclock
from tapline.functions.text import title_case
from tapline.operators.columns import compute_once
from tapline.session import spread

# Reasons a sale element fails, in order; a body that cannot be read fails as body:shape.
REASONS = ("time:not_null", "time:type", "drink:not_null", "amount:not_null", "amount:type", "amount:gt_0")


def _text(value: Column, path: str) -> Column:
    """A field's text if it is a JSON string, else NULL."""
    is_string = F.schema_of_variant(F.try_variant_get(value, path, "variant")) == "STRING"
    return F.when(is_string, F.try_variant_get(value, path, "string"))


def parsed_batches(pos_batches: DataFrame) -> DataFrame:
    """One row per landed batch with the parsed body and whether it holds a sales array."""
    base = ["batch_id", "bar", "sent_at", "received_at", "body"]
    parsed = compute_once(spread(pos_batches), base, {
        # Text after the object would be ignored; as the only element of a list it makes the list invalid.
        "listed": F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))),
    })
    alone = F.try_variant_get("listed", "$[1]", "variant").isNull()
    # Fields are taken from the list itself: taking the object out first would copy it for each of them.
    return compute_once(parsed, base, {
        "raw_location": F.when(alone, _text(F.col("listed"), "$[0].location")),
        "sales": F.when(alone, F.try_variant_get("listed", "$[0].sales", "array<variant>")),
    }).withColumn("body_ok", F.col("sales").isNotNull())


def body_rejects(pos_batches: DataFrame) -> DataFrame:
    """Batches whose body is not JSON with a sales array, kept whole with the sending bar."""
    return (
        parsed_batches(pos_batches)
        .where(~F.col("body_ok"))
        .select("batch_id", "bar", title_case("bar").alias("location"), "sent_at", "received_at", "body",
                F.lit("body:shape").alias("reason"))
    )


def sale_records(pos_batches: DataFrame) -> DataFrame:
    """One row per sale element of a readable body, with check flags, parsed values and reason.

    A drink that isn't a JSON string counts as missing; an amount is a JSON number or a string with one.

    Batches landed twice appear twice; callers that count deduplicate on batch_id.
    """
    sales = parsed_batches(pos_batches).where("body_ok").select(
        "batch_id", "bar", "received_at", "raw_location", F.posexplode("sales").alias("pos", "sale")
    )
    fields = sales.select(
        "batch_id", "bar", "received_at", "pos",
        title_case("raw_location").alias("location"),
        F.try_variant_get("sale", "$.sold_at", "string").alias("time_text"),
        _text(F.col("sale"), "$.drink").alias("raw_drink"),
        F.try_variant_get("sale", "$.amount", "string").alias("amount_text"),
        F.schema_of_variant(F.try_variant_get("sale", "$.amount", "variant")).alias("amount_type"),
        F.try_variant_get("sale", "$.amount", "double").alias("amount_number"),
    )
    is_number = F.col("amount_type").rlike("^(BIGINT|DOUBLE|DECIMAL)")
    is_text = F.col("amount_type") == "STRING"
    fields = compute_once(fields, fields.columns, {
        "time": parse_iso_wallclock("time_text"),
        "amount": F.when(is_number, F.col("amount_number")).when(is_text, parse_decimal("amount_text")),
        "drink": title_case("raw_drink"),
    })
    t, a = F.col("time"), F.col("amount")
    flags = {
        "time_missing": F.col("time_text").isNull(),
        "time_bad": F.col("time_text").isNotNull() & t.isNull(),
        "drink_missing": F.col("raw_drink").isNull(),
        "amount_missing": F.col("amount_text").isNull(),
        "amount_bad": F.col("amount_text").isNotNull() & a.isNull(),
        "amount_not_positive": a.isNotNull() & ~(a > 0),
    }
    reason = F.lit(None).cast("string")
    for name, label in reversed(list(zip(flags, REASONS))):
        reason = F.when(flags[name], label).otherwise(reason)
    return fields.select(
        "batch_id", "bar", "received_at", "pos", "location",
        *[c.alias(n) for n, c in flags.items()],
        "time", "drink", "raw_drink", "amount",
        reason.alias("reason"),
        reason.isNull().alias("passes"),
    )


def api_sales(records: DataFrame) -> DataFrame:
    """The conformed API sales: one row per distinct passing (location, time, drink, amount)."""
    return records.where("passes").select("time", "drink", "amount", "location").distinct()
