"""Column helpers for plans whose expressions are expensive to evaluate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, keep: list[str], computed: dict[str, Column]) -> DataFrame:
    """Select keep plus the computed columns, evaluating each computed expression once per row.

    Later filters and projections that refer to a computed column several times would
    otherwise have the optimizer inline (and so repeat) its expression at every reference,
    and push filters on it below joins. A one-element generator on top of the projection
    keeps its columns as plain attributes for everything above, at the cost of no extra pass.
    The expressions themselves stay in the projection, where they are compiled and share
    their common parts; a generator would interpret them.
    """
    named = df.select(*keep, *[expr.alias(name) for name, expr in computed.items()])
    return named.select(*keep, F.inline(F.array(F.struct(*computed))))
