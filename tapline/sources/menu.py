"""The drinks API: a glass list and, per glass, the drinks served in it.

Every call is stored as a response row (``response_id, fetched_at, endpoint, request_key, url,
status, body``), whether it came from :mod:`tapline.sources.http` or from an earlier landing.
Staging reads only stored responses, so no later action repeats a request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.operators.quality import raise_if_failures

LIST_ENDPOINT = "list_glasses"
DRINKS_ENDPOINT = "drinks_by_glass"

GLASS_LIST_SCHEMA = "struct<drinks:array<struct<strGlass:string>>>"
DRINKS_SCHEMA = "struct<drinks:array<struct<strDrink:string, strDrinkThumb:string, idDrink:string>>>"


def _drinks_value() -> Column:
    return F.try_variant_get(F.try_parse_json("body"), "$.drinks", "variant")


def response_checks(responses: DataFrame) -> DataFrame:
    """Each response with why it can't be used, if it can't.

    reason is the first of: timeout (no status), http_error (status other than 200), not_json
    (body isn't JSON), no_drinks (not an object whose drinks field is an array or null).
    drinks_is_array tells whether drinks is a real array.
    """
    parsed = F.try_parse_json("body")
    drinks = _drinks_value()
    kind = F.schema_of_variant(drinks)
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    drinks_ok = is_object & drinks.isNotNull() & (F.is_variant_null(drinks) | kind.startswith("ARRAY"))
    reason = (
        F.when(F.col("status").isNull(), "timeout")
        .when(F.col("status") != 200, "http_error")
        .when(parsed.isNull(), "not_json")
        .when(~F.coalesce(drinks_ok, F.lit(False)), "no_drinks")
    )
    return responses.select(
        "*",
        reason.alias("reason"),
        F.coalesce(drinks_ok & ~F.is_variant_null(drinks), F.lit(False)).alias("drinks_is_array"),
    )


def require_answers(responses: DataFrame) -> None:
    """Raise unless every response can be used and every glass list holds an array."""
    reason = F.coalesce("reason", F.when((F.col("endpoint") == LIST_ENDPOINT) & ~F.col("drinks_is_array"), "no_drinks"))
    failed = response_checks(responses).withColumn("reason", reason).where("reason IS NOT NULL")
    raise_if_failures(failed, ["endpoint", "reason"], "the drinks API")


def latest_glass_list(responses: DataFrame) -> DataFrame:
    """The latest list call with status 200 whose body holds a drinks array (one row, or none)."""
    usable = response_checks(responses.where(F.col("endpoint") == LIST_ENDPOINT)).where(
        F.col("reason").isNull() & F.col("drinks_is_array")
    )
    latest = usable.agg(F.max("fetched_at").alias("fetched_at"))
    return usable.join(latest, "fetched_at").select("response_id", "fetched_at", "body")


def listed_glasses(responses: DataFrame) -> DataFrame:
    """The raw strGlass values of the latest usable glass list, exact repeats removed."""
    return (
        latest_glass_list(responses)
        .select(F.explode(F.from_json("body", GLASS_LIST_SCHEMA).drinks).alias("d"))
        .select(F.col("d.strGlass").alias("raw_glass"))
        .distinct()
    )


def drink_lists(responses: DataFrame) -> DataFrame:
    """Usable drinks-by-glass calls: status 200 and a drinks field that is an array or null."""
    return (
        response_checks(responses.where(F.col("endpoint") == DRINKS_ENDPOINT))
        .where(F.col("reason").isNull())
        .select("response_id", "fetched_at", "request_key", "body")
    )


def latest_per_key(calls: DataFrame, key: str = "request_key") -> DataFrame:
    """Keep the call with the latest fetched_at for each key (ties to the larger response_id)."""
    w = Window.partitionBy(key).orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    return calls.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def drinks_of(calls: DataFrame) -> DataFrame:
    """One row per drink element of each call: request_key and the raw strDrink."""
    return calls.select(
        "request_key", "fetched_at", "response_id",
        F.explode(F.from_json("body", DRINKS_SCHEMA).drinks).alias("d"),
    ).select("request_key", "fetched_at", "response_id", F.col("d.strDrink").alias("raw_drink"))
