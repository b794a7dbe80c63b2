"""Surrogate keys: contiguous integer ids for new rows, assigned in parallel.

A global ``row_number()`` would pull every row into one task, and
``monotonically_increasing_id()`` alone leaves gaps that depend on the partitioning. Instead the
rows are range-partitioned and sorted on the ordering columns and materialised with a
checkpoint, so the layout is fixed. Each row's position inside its partition comes from
``monotonically_increasing_id()`` (partition index in the upper bits, position in the lower 33
bits); the per-partition row counts, one number per partition, give each partition's offset.
The result equals a global row_number() over the same ordering, plus the starting offset.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def assign_ids(df: DataFrame, order_by: list[str], start_after: int = 0, id_col: str = "id",
               partitions: int | None = None) -> DataFrame:
    """Add id_col = start_after + the row's 1-based rank in order_by; the result is checkpointed.

    Rows that tie on every ordering column get consecutive ids in an unspecified order.
    """
    return assign_ids_counted(df, order_by, start_after, id_col, partitions)[0]


def assign_ids_counted(df: DataFrame, order_by: list[str], start_after: int = 0, id_col: str = "id",
                       partitions: int | None = None, null_keys: list[str] | None = None) -> tuple[DataFrame, int, int]:
    """assign_ids, also returning the number of rows and of rows with a NULL in null_keys.

    Both counts come from the per-partition count job the assignment runs anyway.
    """
    # Without a fixed number, adaptive execution sizes the partitions from the data.
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *order_by).sortWithinPartitions(*order_by)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_mid", _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)
    has_null = F.lit(False)
    for c in null_keys or []:
        has_null = has_null | F.col(c).isNull()
    rows = tagged.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n"), F.count_if(has_null).alias("nulls")).collect()
    counts = {r["p"]: r["n"] for r in rows}
    nulls = sum(r["nulls"] for r in rows)
    if not counts:
        return tagged.select(F.lit(None).cast("bigint").alias(id_col), *df.columns).limit(0), 0, 0
    top = max(counts)
    sizes = [counts.get(p, 0) for p in range(top + 1)]
    offsets = [0] + list(accumulate(sizes))[:-1]
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), (part + 1).cast("int"))
    new_id = (F.lit(start_after).cast("bigint") + offset + local + 1).alias(id_col)
    return tagged.select(new_id, *df.columns), sum(sizes), nulls
