"""Removal of benchmark passages from training texts.

Every run of ten words of the test items goes into a hash set that Spark broadcasts. All runs of ten words of every
text are looked up in it, hits are compared word by word, and the passages found, or the documents that hold
them, are taken out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.storage import stored

# Words are runs of ASCII letters and digits and of characters beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SET_BYTES = 16 << 20  # test texts whose windows go into one broadcast set


class _WordIds(dict):
    """Numbers of the words of the test items; every other word is 0."""

    def __missing__(self, word: bytes) -> int:
        return 0


def _window_hashes(values: np.ndarray, widths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each width in rising order, the hash of the window of that width at each place."""
    hashes = values.copy()
    for width in range(1, min(max(widths), len(values)) + 1):
        if width > 1:
            hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + values[width - 1:]
        if width in widths:
            yield width, hashes


class _Windows:
    """The different windows of one width: sorted hashes, a place of each in the items' words, and the items."""

    def __init__(self, width: int, hashes: np.ndarray, places: np.ndarray, items: np.ndarray):
        self.width = width
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.first, self.size = np.unique(hashes[order], return_index=True, return_counts=True)
        self.places, self.items = places[order], items[order]
        self.shift = np.uint64(60 - len(self.hashes).bit_length())
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)  # at least eight slots for each hash
        self.seen[self.hashes >> self.shift] = True

    def collide(self, words: np.ndarray) -> bool:
        """Whether windows of different words share a hash."""
        of_first = np.repeat(self.places[self.first], self.size)
        return any((words[self.places + i] != words[of_first + i]).any() for i in range(self.width))

    def find(self, hashes: np.ndarray, ids: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of windows in a text, given its hashes and word numbers, and which window stands there."""
        at = np.flatnonzero(self.seen[hashes >> self.shift])
        which = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        known = self.hashes[which] == hashes[at]
        at, which = at[known], which[known]
        place, same = self.places[self.first[which]], np.ones(len(at), bool)
        for i in range(self.width):
            same &= words[place + i] == ids[at + i]
        return at[same], which[same]


class ItemWindows:
    """All windows of a set of test items, ready to be looked up in texts. A short item is one window."""

    def __init__(self, names: list[str | None], texts: list[bytes], width: int):
        cut = [WORD.findall(text.lower()) for text in texts]
        self.names = names
        self.ids = _WordIds((word, i) for i, word in enumerate(dict.fromkeys(chain.from_iterable(cut)), 1))
        self.words = np.fromiter((self.ids[w] for w in chain.from_iterable(cut)), np.int32)
        sizes = np.array([len(words) for words in cut], np.int64)
        item = np.repeat(np.arange(len(cut)), sizes)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(item))
        widths = np.minimum(sizes, width)[item]
        for seed in count():
            self.values = np.random.default_rng(seed).integers(1, 1 << 64, len(self.ids) + 1, np.uint64)
            self.windows = {}
            for size, hashes in _window_hashes(self.values[self.words], np.unique(widths).tolist()) if len(widths) else ():
                places = np.flatnonzero((widths == size) & (left >= size))
                self.windows[size] = _Windows(size, hashes[places], places, item[places])
            if not any(windows.collide(self.words) for windows in self.windows.values()):
                break

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which of the words lie in a window of a test item, and in those of which items."""
        ids = np.fromiter(map(self.ids.__getitem__, words), np.int32, len(words))
        bounds, items = np.zeros(len(words) + 1, np.int64), set()
        if len(words) and self.windows:
            for size, hashes in _window_hashes(self.values[ids], list(self.windows)):
                windows = self.windows[size]
                at, which = windows.find(hashes, ids, self.words)
                bounds[at] += 1
                bounds[at + size] -= 1
                for i in np.unique(which):
                    items.update(windows.items[windows.first[i]:windows.first[i] + windows.size[i]].tolist())
        return np.cumsum(bounds[:-1]) > 0, items


def _scan(text: bytes, tests: ItemWindows, spans: list[dict], names: list[str]) -> tuple:
    """Number of words and of hit ones, the items and the spans (in bytes), those already known included."""
    text = text.lower()
    words = WORD.findall(text)
    hit, items = tests.look_up(words)
    if not spans and not hit.any():
        return len(words), 0, names, []
    places = [match.span() for match in WORD.finditer(text)]
    if spans:
        starts = np.array([start for start, _ in places])
        last = np.searchsorted([span["start"] for span in spans], starts, "right") - 1
        hit |= (last >= 0) & (starts < np.array([span["stop"] for span in spans])[last])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).reshape(-1, 2)
    found = [{"start": places[a][0], "stop": places[b - 1][1]} for a, b in edges.tolist()]
    names = sorted({*names, *(tests.names[i] for i in items if tests.names[i] is not None)})
    return len(words), int(hit.sum()), names, found


def find_leaks(docs: DataFrame, tests: DataFrame, carry: tuple[str, ...] = ("doc_id",), width: int = 10,
               set_bytes: int = SET_BYTES) -> DataFrame:
    """Find the passages of tests (item_id, text) in docs (text and the carried columns).

    Returns for each row of docs: row (a struct of the carried columns), text, n_words, n_hit (words inside a
    passage), items (ids of the items found, as sorted strings) and spans (start and stop of each passage in the
    text's UTF-8 bytes). A passage is any width consecutive words of an item, or the whole of a shorter one, in any
    case of A to Z. Null texts have no words; items without words find nothing, and an item without id marks
    words but isn't listed. Repeated documents are searched one by one; repeated items count once.

    Test texts of up to set_bytes make one broadcast set. More of them are split into several sets, and the
    documents, stored in between, are searched for one after the other.
    """
    spark = docs.sparkSession
    tests = tests.where("text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets = max(1, -(-size // set_bytes))
    found = docs.select(
        F.struct(*carry).alias("row"), "text", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        F.array().cast("array<string>").alias("items"), F.array().cast("array<struct<start: int, stop: int>>").alias("spans"))
    for number in range(sets):
        part = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(sets)) == number).toArrow()
        windows = spark.sparkContext.broadcast(
            ItemWindows(part["item_id"].to_pylist(), part["text"].cast(pa.binary()).to_pylist(), width))

        def search(batches: Iterator[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch["text"].cast(pa.binary())
                results = [
                    _scan(text.as_py() or b"", windows.value, spans, items)
                    for text, spans, items in zip(texts, batch["spans"].to_pylist(), batch["items"].to_pylist(), strict=True)]
                columns = list(zip(*results, strict=True)) or [()] * 4
                new = [pa.array(column, batch.schema.field(i + 2).type) for i, column in enumerate(columns)]
                yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], *new], schema=batch.schema)

        found = found.mapInArrow(search, found.schema)
        if number + 1 < sets:
            found = stored(found, "leaks")
    return found


def remove_leaks(docs: DataFrame, tests: DataFrame, whole_documents: bool = False, width: int = 10) -> DataFrame:
    """docs without the passages of tests, or without the documents that hold any.

    Passages are cut out of text; all columns keep their names and values otherwise. Needs a column text.
    """
    found = find_leaks(docs, tests, tuple(docs.columns), width)
    if whole_documents:
        return found.where("n_hit = 0").select("row.*")

    text = F.col("text").cast("binary")
    starts = F.concat(F.array(F.lit(0)), F.col("spans.stop"))
    stops = F.concat(F.col("spans.start"), F.array(F.octet_length("text")))
    rest = F.array_join(F.zip_with(starts, stops, lambda a, b: F.decode(F.substring(text, a + 1, b - a), "UTF-8")), "")
    return found.select("row", F.when(F.col("n_hit") > 0, rest).otherwise(F.col("text")).alias("rest")).select(
        *(F.col("rest").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
