"""Near-duplicate groups by SimHash, found with balls of half the radius around each fingerprint.

Two fingerprints that differ in at most r bits have a common variant that differs from each in at
most r / 2. So every fingerprint emits all its variants within half the radius, a shuffle brings
equal variants together, and whatever meets at a variant is within the radius. No group at a
variant can exceed the number of fingerprints in a ball, whatever the data.
"""

from __future__ import annotations

from functools import partial
from itertools import batched, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.llm.components import connected_components
from tapline.llm.storage import stored

HASH_SEED = 42
SHINGLES_AT_ONCE = 65_536


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 for a text without words."""
    words = (text or b"").lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    set_bits, total = np.zeros(64, np.int64), 0
    for some in batched(shingles, SHINGLES_AT_ONCE):
        hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), some), np.uint64, len(some))
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(some)
    return int(np.packbits(set_bits * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """SimHash column: a bit is 1 if it is set in over half of the hashes of the word shingles."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return F.pandas_udf(of, "long")(text.cast("binary"))


def _ball(radius: int) -> list[int]:
    """Signed 64-bit masks with at most radius bits set."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Return doc_id, fingerprint (long) and component_id for every row of docs (doc_id, text).

    component_id is the smallest doc_id that can be reached over links between fingerprints of at
    most max_distance differing bits, which must be even. Texts that are null or have no words share the
    fingerprint 0. Rows with a null doc_id keep it and count for no component_id but link others.
    Columns other than doc_id and text are ignored.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: each side covers half of it")
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))

    masks = F.lit(_ball(max_distance // 2))
    variants = distinct.select(
        "fingerprint", F.explode(F.transform(masks, lambda mask: F.col("fingerprint").bitwiseXOR(mask))).alias("variant")
    )
    meeting = variants.withColumn("least", F.min("fingerprint").over(Window.partitionBy("variant")))
    links = meeting.where(
        (F.col("fingerprint") != F.col("least"))
        & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("least"))) <= max_distance)
    ).select(F.col("fingerprint").alias("a"), F.col("least").alias("b")).distinct()

    roots = connected_components(links)
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    components = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(components, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
