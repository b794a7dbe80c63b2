"""Packing of tokenized documents into training sequences of fixed size.

Documents are cut into pieces no longer than a sequence. The pieces are dealt at random to groups of
bounded size. Each group is packed best-fit, longest first, and then improved by local search: pieces
move, or change places one-for-one or two-for-one, between sequences that aren't full, whenever that
raises the sum of squared fills, until sequences run empty.
"""

from __future__ import annotations

import json
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# How byte-level BPE vocabularies of this family cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENS_AT_ONCE = 500_000  # a batch of pieces is handed on at this size
PIECES_SCHEMA = "doc_id long, piece int, start long, length int, ids binary"


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [byte for byte in range(256) if byte not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def load_tokenizer(vocabulary: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE vocabulary in the JSON format of the tokenizers library.

    It gives the same ids as that library, several times faster.
    """
    with open(vocabulary, encoding="utf-8") as file:
        spec = json.load(file)
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(vocabulary, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of a text; a null text has none. vocabulary is a file that every executor has."""

    def count(texts: pa.Array) -> pa.Array:
        encoder = load_tokenizer(vocabulary)
        return pa.array([len(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all")) for text in texts], pa.int64())

    return F.arrow_udf(count, "long")(text)


def token_pieces(docs: DataFrame, vocabulary: str, max_tokens: int, end_id: int) -> DataFrame:
    """Tokenize docs (doc_id, text) and cut them into pieces of at most max_tokens.

    Returns doc_id, piece, start (tokens of the document before it), length and ids (little-endian
    unsigned 32-bit). end_id closes every document; a null text is empty. Longer documents are cut into
    full pieces from the end, so only the first can be shorter. vocabulary is a file that every executor has.
    """

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
            ["doc_id", "piece", "start", "length", "ids"],
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(vocabulary)
        for batch in batches:
            rows, tokens = [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                bounds = [0, *range(len(ids) % max_tokens or max_tokens, len(ids) + 1, max_tokens)]
                bounds = bounds if bounds[-1] == len(ids) else [0, len(ids)]
                rows += [(doc_id.as_py(), piece, a, b - a, ids[a:b].tobytes())
                         for piece, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
                tokens += len(ids)
                if tokens >= TOKENS_AT_ONCE:
                    yield batch_of(rows)
                    rows, tokens = [], 0
            if rows:
                yield batch_of(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES_SCHEMA)


class _Bins:
    """Sequences under construction: the pieces in each, by length, and what is free."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.pieces: list[list[int]] = []
        self.free: list[int] = []

    def best_fit(self) -> None:
        """Put each piece, longest first, where the least room is left over."""
        by_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        rooms: list[int] = []  # those with a bin, in order
        for piece in sorted(range(len(self.lengths)), key=self.lengths.__getitem__, reverse=True):
            need = self.lengths[piece]
            at = bisect_right(rooms, need - 1)
            if at < len(rooms):
                room = rooms[at]
                bin_ = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(at)
            else:
                room, bin_ = self.capacity, len(self.pieces)
                self.pieces.append([])
            self.pieces[bin_].append(piece)
            if left := room - need:
                if not by_room[left]:
                    insort(rooms, left)
                by_room[left].append(bin_)
        self.free = [self.capacity - sum(self.lengths[p] for p in pieces) for pieces in self.pieces]

    def improve(self) -> None:
        """Exchange pieces between bins that aren't full until no exchange raises the sum of squared fills.

        The fullest bin takes from the others first. Every exchange raises the sum, so the search ends.
        """
        gained = True
        while gained:
            gained = False
            under = sorted((b for b, free in enumerate(self.free) if free and self.pieces[b]), key=self.free.__getitem__)
            where: dict[int, set[int]] = {}
            for bin_ in under:
                for piece in self.pieces[bin_]:
                    where.setdefault(self.lengths[piece], set()).add(piece)
            home = {piece: bin_ for bin_ in under for piece in self.pieces[bin_]}
            for bin_ in under:
                for piece in self.pieces[bin_]:
                    self._drop(where, piece)  # from here on it only takes from emptier bins
                while self.free[bin_] and (found := self._exchange(bin_, where, home)):
                    out, into = found
                    source = home[into]
                    self.pieces[source].remove(into)
                    self.pieces[bin_].append(into)
                    self._drop(where, into)
                    home[into] = bin_
                    for piece in out:
                        self.pieces[bin_].remove(piece)
                        self.pieces[source].append(piece)
                        where.setdefault(self.lengths[piece], set()).add(piece)
                        home[piece] = source
                    gain = self.lengths[into] - sum(self.lengths[p] for p in out)
                    self.free[bin_] -= gain
                    self.free[source] += gain
                    gained = True

    def _drop(self, where: dict[int, set[int]], piece: int) -> None:
        same = where[self.lengths[piece]]
        same.discard(piece)
        if not same:
            del where[self.lengths[piece]]

    def _exchange(self, bin_: int, where: dict[int, set[int]], home: dict[int, int]) -> tuple[list[int], int] | None:
        """The exchange that fills bin_ most: pieces to give (none, one or two) for one to take.

        With a gain of g, the sum of squares rises if the other bin has less than g more than this one.
        """
        if not where:
            return None
        lengths, own, free = sorted(where), self.pieces[bin_], self.free[bin_]
        same: dict[int, list[int]] = {}
        for piece in own:
            same.setdefault(self.lengths[piece], []).append(piece)
        few = [piece for pieces in same.values() for piece in pieces[:2]]  # two of each length make all sums of two
        gives = chain([[]], ([p] for p in few), ([p, q] for p, q in combinations(few, 2)))
        best, gain = None, 0
        for out in gives:
            given = sum(self.lengths[p] for p in out)
            at = bisect_right(lengths, given + free) - 1
            if at < 0 or lengths[at] - given <= gain:
                continue
            most = lengths[at] - given
            into = next((piece for piece in where[lengths[at]] if self.free[home[piece]] > free - most), None)
            if into is not None:
                best, gain = (out, into), most
                if gain == free:
                    break
        return best


def pack_lengths(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence (numbered from 0) and offset for each piece; no sequence exceeds capacity."""
    bins = _Bins(lengths, capacity)
    bins.best_fit()
    bins.improve()
    sequence, offset = [0] * len(lengths), [0] * len(lengths)
    for number, pieces in enumerate(filter(None, bins.pieces)):
        at = 0
        for piece in pieces:
            sequence[piece], offset[piece] = number, at
            at += lengths[piece]
    return sequence, offset


def corpus_size(docs: DataFrame) -> int:
    """Bytes of all texts, with a thousand more for each document: bounds both the tokens and the pieces."""
    return docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1000))).first()[0] or 0


def pack_pieces(pieces: DataFrame, capacity: int, size: int, group_size: int = 80_000_000) -> DataFrame:
    """Add sequence_id and offset to pieces (length and any other columns).

    size is the corpus_size of the documents that the pieces come from. Pieces are dealt by hash to groups
    that stand for about group_size of it, each packed on its own; a group leaves a few sequences unfilled at
    most. The hash takes all columns and the row's place, so that many equal pieces, too, fall into different groups.
    Full pieces make up their own sequences. Every column of pieces is kept, so pass narrow ones
    unless the sequences themselves are wanted; earlier ones named sequence_id or offset are replaced. No pieces make no sequences.
    """
    pieces = pieces.drop("pack_group", "sequence_id", "offset")
    groups = max(1, -(-size // group_size))
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(*pieces.columns, F.monotonically_increasing_id()), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sequence, offset = pack_lengths(table["length"].to_pylist(), capacity)
        group = table["pack_group"][0].as_py()
        ids = np.asarray(sequence, np.int64) * groups + group
        table = table.drop_columns(["pack_group"])
        return table.append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset, pa.int64()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("pack_group").applyInArrow(pack, f"{fields}, sequence_id long, offset long")
