"""Chat transcripts as training text, assembled column by column.

A turn becomes ``<|im_start|>role newline text<|im_end|> newline``. Control strings inside roles and texts are
escaped so that the transcript can be read back exactly. Whole batches of turns are put together at
once: segment lengths give offsets, offsets give the place of every byte, and one scatter copies
all headers and contents into a preallocated Arrow buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + r"\n", re.DOTALL)
TURNS_AT_ONCE = 2_000
FORMATTED_SCHEMA = "conv_id long, part int, turns int, formatted string, loss array<struct<start:int,length:int>>"


def escape_texts(texts: pa.Array) -> pa.Array:
    """Put one more backslash between "<" and "|", so that no control string is left."""
    return pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\\\1|")


def unescape_text(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_roles(roles: pa.Array) -> pa.Array:
    """Roles end at a line break, so theirs are written as backslash n."""
    for plain, written in (("\\", "\\\\"), ("\n", "\\n")):
        roles = pc.replace_substring(roles, plain, written)
    return escape_texts(roles)


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape_text(role))


def _data(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string array's bytes and the length of each value in bytes."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], np.diff(offsets).astype(np.int64)


def assemble(segments: list[pa.Array | str]) -> tuple[pa.Buffer, np.ndarray]:
    """Join the segments of each row: the buffer of all rows' bytes and each row's end in it.

    A segment is a string array with a value for each row, or one string that all rows share.
    """
    rows = next(len(s) for s in segments if not isinstance(s, str))
    parts = []
    for segment in segments:
        if isinstance(segment, str):
            raw = np.frombuffer(segment.encode(), np.uint8)
            parts.append((np.tile(raw, rows), np.full(rows, len(raw), np.int64)))
        else:
            parts.append(_data(segment))
    lengths = np.stack([length for _, length in parts], axis=1)
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    starts = ends - lengths
    buffer = pa.allocate_buffer(int(ends[-1, -1]) if rows else 0)
    out = np.frombuffer(buffer, np.uint8)
    for column, (raw, length) in enumerate(parts):
        read_from = np.cumsum(length) - length
        out[np.repeat(starts[:, column] - read_from, length) + np.arange(len(raw))] = raw
    return buffer, ends[:, -1] if rows else np.zeros(0, np.int64)


def _format_batch(conv_ids: np.ndarray, roles: pa.Array, texts: pa.Array, trained_role: str) -> dict[str, object]:
    """Transcripts of the turns of one batch, a value for each run of equal conv_id."""
    trained = pc.equal(roles, trained_role).to_numpy(zero_copy_only=False)
    roles, texts = escape_roles(roles), escape_texts(texts)
    buffer, ends = assemble([START, roles, "\n", texts, END + "\n"])
    last = np.flatnonzero(np.append(conv_ids[1:] != conv_ids[:-1], True))
    first = np.append(0, last[:-1] + 1)
    offsets = np.append(0, ends[last]).astype(np.int32)
    formatted = pa.StringArray.from_buffers(len(last), pa.py_buffer(offsets), buffer)

    role_chars = pc.utf8_length(roles).to_numpy(zero_copy_only=False).astype(np.int64)
    text_chars = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    before = np.cumsum(len(START) + role_chars + 1 + text_chars + len(END) + 1)
    starts = before - text_chars - len(END) - 1
    transcript = np.repeat(np.arange(len(last)), last - first + 1)
    starts -= np.append(0, before[last[:-1]])[transcript]
    spans = pa.StructArray.from_arrays(
        [pa.array(starts[trained], pa.int32()), pa.array(text_chars[trained], pa.int32())], ["start", "length"]
    )
    loss_offsets = np.append(0, np.cumsum(trained)[last]).astype(np.int32)
    return {
        "conv_id": pa.array(conv_ids[last]), "turns": pa.array((last - first + 1).astype(np.int32)),
        "formatted": formatted, "loss": pa.ListArray.from_arrays(pa.array(loss_offsets), spans),
    }


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and mark what the loss is taken over.

    Returns conv_id, part, turns, formatted and loss: start and length, in code points of formatted,
    of each text of trained_role. Conversations stay in memory in bounded runs of turns, so a long one takes
    several rows; they follow each other in the same partition, numbered by part, and joined up they are
    the transcript. Turns are in order of turn, nulls first, then role and text, repeated rows included.
    Null roles and texts are empty; turns without conv_id are left out; other columns are ignored.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest, part = None, 0
        for batch in batches:
            for at in range(0, batch.num_rows, TURNS_AT_ONCE):
                some = batch.slice(at, TURNS_AT_ONCE)
                ids = some.column("conv_id").to_numpy(zero_copy_only=False)
                out = _format_batch(ids, some.column("role"), some.column("text"), trained_role)
                parts = np.zeros(len(out["conv_id"]), np.int32)
                part = part + 1 if latest == ids[0] else 0
                parts[0] = part
                if len(parts) > 1:
                    part = 0
                latest = ids[-1]
                yield pa.RecordBatch.from_pydict(
                    {"conv_id": out["conv_id"], "part": pa.array(parts), "turns": out["turns"],
                     "formatted": out["formatted"], "loss": out["loss"]}
                )

    return (
        turns.where("conv_id IS NOT NULL")
        .select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(formatted, FORMATTED_SCHEMA)
    )


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """The roles and texts that a formatted transcript was made of."""
    return ((unescape_role(m[1]), unescape_text(m[2])) for m in TURN.finditer(formatted))


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Read the transcripts of format_chats back and sum them up, a row for each conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break of each turn), loss_chars and
    loss_sha256 (of all unescaped text under the loss mask) and formatted_chars. Parts of a conversation are
    digested one after the other, so no transcript has to fit in memory.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id = None
        for batch in batches:
            done = []
            for part in batch.to_pylist():
                if part["conv_id"] != conv_id:
                    if conv_id is not None:
                        done.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    conv_id, n_turns, loss_chars, chars = part["conv_id"], 0, 0, 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                text = part["formatted"]
                for role, said in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in part["loss"]:
                    learned = unescape_text(text[span["start"]:span["start"] + span["length"]])
                    loss.update(learned.encode())
                    loss_chars += len(learned)
                chars += len(text)
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done])
        if conv_id is not None:
            last = (conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)
            yield pa.RecordBatch.from_pylist([dict(zip(names, last, strict=True))])

    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")
