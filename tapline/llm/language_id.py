"""Language identification by nearest centroid over TF-IDF weighted character n-grams.

A text becomes a vector of hashed letter bigrams and trigrams, weighted by inverse document
frequency and scaled to length one. Each language is described by a few centroids, found by
clustering a sample of its texts, and a text gets the language of the centroid with the largest
cosine. A text further from that centroid than nearly all of the centroid's own texts is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS
BLOCK_CHARS = 500_000
BLOCK_TEXTS = 128
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (one row each) with their languages, rejection limits and the n-gram weights."""

    languages: list[str]
    centroids: np.ndarray
    least_cosine: np.ndarray
    idf: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Maps a code point to its lower-case letter, and to a space if it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for point in range(0x40000):  # the planes above hold no letters
        char = chr(point)
        if char.isalpha():
            lower = char.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def _blocks(texts: list[str]) -> Iterator[list[tuple[int, str]]]:
    """Groups (row, slice of its text) into blocks of bounded size; long texts take several slices."""
    block, chars = [], 0
    for row, text in enumerate(texts):
        for start in range(0, len(text), BLOCK_CHARS):
            part = text[start:start + BLOCK_CHARS]
            if block and (chars + len(part) > BLOCK_CHARS or row - block[0][0] >= BLOCK_TEXTS):
                yield block
                block, chars = [], 0
            block.append((row, part))
            chars += len(part)
    if block:
        yield block


def ngram_counts(texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Yields (first row, counts by row and bucket) for runs of rows; every row with text is covered.

    Slices of one long text can fall into several runs: the caller adds up what has the same row.
    """
    for block in _blocks(texts):
        first = block[0][0]
        rows = np.repeat([row - first for row, _ in block], [len(part) + 1 for _, part in block])
        # The space before a part belongs to it, so that no n-gram counts for the row before.
        joined = "".join(" " + part for _, part in block) + " "
        letters = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
        mixed = letters * np.uint32(0x9E3779B1)
        pairs = mixed[:-1] + (letters[1:] ^ np.uint32(0x5BD1)) * np.uint32(0x85EBCA6B)
        triples = pairs[:-1] * np.uint32(0xC2B2AE35) + mixed[2:]
        size = (int(rows[-1]) + 1) * BUCKETS
        found = np.zeros(size, np.int64)
        offsets = rows * BUCKETS
        for grams in (pairs, triples):
            inside = letters[1:1 + len(grams)] != 32  # the second letter stands in a word
            bucket = (grams >> np.uint32(32 - BUCKET_BITS)).astype(np.int64) + offsets[:len(grams)]
            found += np.bincount(bucket[inside], minlength=size)[:size]
        yield first, found.reshape(-1, BUCKETS)


def count_matrix(texts: list[str]) -> np.ndarray:
    """Counts by text and bucket, for a list of texts of bounded number."""
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    for first, found in ngram_counts(texts):
        counts[first:first + len(found)] += found
    return counts


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; rows without letters stay zero."""
    vectors = np.log1p(counts).astype(np.float32) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every bucket over all given texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, total = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            values = batch["text"].tolist()
            total += len(values)
            for at in range(0, len(values), BLOCK_TEXTS):
                seen += (count_matrix(values[at:at + BLOCK_TEXTS]) > 0).sum(axis=0)
        yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "texts": np.concatenate([[total], seen])})

    counted = texts.select("text").mapInPandas(count, "bucket int, texts long")
    totals = {r.bucket: r.texts for r in counted.groupBy("bucket").agg(F.sum("texts").alias("texts")).collect()}
    seen = np.array([totals.get(bucket, 0) for bucket in range(BUCKETS)], np.float64)
    return np.log((1 + totals.get(-1, 0)) / (1 + seen)).astype(np.float32) + np.float32(0.1)


def _clusters(vectors: np.ndarray, number: int, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart starting points: centroids and each vector's centroid."""
    chosen = [0]
    for _ in range(min(number, len(vectors)) - 1):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(steps):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in np.unique(nearest)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids, (vectors @ centroids.T).argmax(axis=1)


def fit_languages(
    labelled: DataFrame, sample_per_language: int = 400, centroids_per_language: int = 4, seed: int = 7
) -> LanguageModel:
    """Learn a model from the columns text and lang; rows where either is null are left out.

    The n-gram weights count every labelled text. The centroids come from a random sample of about
    sample_per_language texts of each language, clustered language by language on the executors.
    Without labelled texts the model is empty and determines no language.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    idf = _document_frequencies(labelled)
    rates = labelled.groupBy("lang").agg((F.lit(float(sample_per_language)) / F.count("*")).alias("rate"))
    sample = labelled.join(F.broadcast(rates), "lang").where(F.rand(seed) < F.col("rate"))  # one row a language

    def cluster(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        vectors = weigh(count_matrix(rows["text"].tolist()), idf)
        vectors = vectors[vectors.any(axis=1)]
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        centroids, nearest = _clusters(vectors, centroids_per_language)
        cosines = (vectors * centroids[nearest]).sum(axis=1)
        least = [np.quantile(cosines[nearest == k], 0.01) * 0.8 if (nearest == k).any() else 0.0
                 for k in range(len(centroids))]
        return pd.DataFrame({"lang": key[0], "centroid": list(centroids), "least": least})

    found = sample.select("lang", "text").groupBy("lang").applyInPandas(
        cluster, "lang string, centroid array<float>, least double"
    ).collect()
    found.sort(key=lambda r: (r.lang, r.centroid))
    return LanguageModel(
        [r.lang for r in found], np.array([r.centroid for r in found], np.float32).reshape(-1, BUCKETS),
        np.array([r.least for r in found]), idf,
    )


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct for each text: nearest (language), score (cosine, 0 to 1) and rejected.

    A null text and one without letters is nearest to "und" with score 0 and is rejected, as is
    every text under an empty model. Ties go to the first language by name.
    """

    def classify(texts: pd.Series) -> pd.DataFrame:
        values = [text or "" for text in texts]
        nearest, score = np.full(len(values), -1), np.zeros(len(values))
        for at in range(0, len(values) if model.languages else 0, BLOCK_TEXTS):
            counts = count_matrix(values[at:at + BLOCK_TEXTS])
            cosines = weigh(counts, model.idf) @ model.centroids.T
            lettered = counts.any(axis=1)
            nearest[at:at + BLOCK_TEXTS] = np.where(lettered, cosines.argmax(axis=1), -1)
            score[at:at + BLOCK_TEXTS] = np.where(lettered, cosines.max(axis=1), 0)
        names = np.array([*model.languages, UNDETERMINED], object)
        least = np.append(model.least_cosine, np.inf)
        return pd.DataFrame({"nearest": names[nearest], "score": score.clip(0, 1), "rejected": score < least[nearest]})

    return F.pandas_udf(classify, "nearest string, score double, rejected boolean")(text)
