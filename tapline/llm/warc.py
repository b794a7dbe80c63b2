"""Web archives in the WARC format, compressed record by record with a shared Zstandard dictionary.

Each file starts with a skippable frame that holds a dictionary built from records of all parts of the file. Every
record is a frame of its own, so that single records can be read by offset. A page with the same
payload as another is archived as a revisit record, which names the record that has the payload.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.storage import stored
from tapline.session import new_work_dir

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
FILE_BYTES = 256 << 20  # records, before compression, after which a new file begins
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES_SCHEMA = "path string, records long, bytes long"
RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
)


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{page_id}>"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def _record(page_id: int, url: str | None, payload: bytes, response: int | None, date: str) -> bytes:
    """A record of a page; response is the page that a revisit refers to, or None."""
    digest = _digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if response is None else b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    fields = {
        "WARC-Type": "response" if response is None else "revisit", "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if response is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": _record_id(response)}
    header = "".join(f"{name}: {value}\r\n" for name, value in (fields | {"Content-Length": len(block)}).items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def _compressor(samples: list[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """The leading frame with a dictionary built from the samples, and a compressor that uses it.

    Samples that are too few or too different to choose from are the dictionary themselves.
    """
    try:
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, samples)) // 8), samples, level=3)
    except zstandard.ZstdError:
        dictionary = zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:], zstandard.DICT_TYPE_RAWCONTENT)
    data = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    return struct.pack("<II", DICTIONARY_FRAME, len(data)) + data, zstandard.ZstdCompressor(dict_data=dictionary)


def _write_file(directory: str, records: Iterator[bytes]) -> tuple[str, int, int] | None:
    """Write the next records, up to FILE_BYTES, to an archive; None if there are none.

    They wait, lightly compressed, until the dictionary has been built from a sample of all. The archive has a name of
    its own, so that a repeated task can't touch an earlier one's file.
    """
    light, plain = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
    waiting, size = [], 0
    for record in records:
        waiting.append(light.compress(record))
        size += len(record)
        if size >= FILE_BYTES:
            break
    if not waiting:
        return None
    path = f"{directory}/{uuid.uuid4().hex}.warc.zst"
    filesystem, local = _filesystem(path)
    frame, compressor = _compressor([plain.decompress(record) for record in waiting[::-(-size // SAMPLE_BYTES)]])
    with filesystem.open_output_stream(local) as out:
        out.write(frame)
        for record in waiting:
            out.write(compressor.compress(plain.decompress(record)))
        written = out.tell()
    return path, len(waiting), written


def write_archives(pages: DataFrame, directory: str | None = None) -> DataFrame:
    """Archive pages (page_id, url, html) and return path, records and bytes of each file.

    Of pages with equal payloads (html in UTF-8, null as empty), the one with the largest page_id is stored as
    response and the others as revisits of it. Rows without page_id are left out; rows that repeat a
    page_id are archived each. Other columns are ignored. directory is a URI that all executors
    can write to; without it the files go to a fresh folder of the shared checkpoint folder. Only the returned
    files are complete: a lost task leaves others behind, which nothing refers to.
    """
    spark = pages.sparkSession
    directory = directory or new_work_dir(spark, "warc")
    filesystem, local = _filesystem(directory)
    filesystem.create_dir(local, recursive=True)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    repeated = stored(
        pages.groupBy("digest").agg(F.max("page_id").alias("response"), F.min("page_id").alias("first"))
        .where("first < response").select("digest", "response"), "repeated-payloads",
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _record(page_id.as_py(), url.as_py(), html.as_py(), response.as_py(), date)
            for batch in batches for page_id, url, html, response in zip(*batch.columns, strict=True)
        )
        while file := _write_file(directory, records):
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in file], ["path", "records", "bytes"])

    rows = pages.join(repeated, "digest", "left").select(
        "page_id", "url", F.col("html").cast("binary").alias("html"),
        F.when(F.col("response") != F.col("page_id"), F.col("response")).alias("response"),
    )
    return stored(rows.mapInArrow(write, FILES_SCHEMA), "warc-files")


def read_records(stream: io.RawIOBase) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC fields, HTTP fields and payload of each record of an archive, one record in memory at a time."""
    head = stream.read(8)
    dictionary = None
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        data = stream.read(struct.unpack("<I", head[4:])[0])
        dictionary, head = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(data)), b""

    class Rest(io.RawIOBase):
        """What follows, with the first bytes put back if they were no dictionary."""

        def readable(self) -> bool:
            return True

        def readinto(self, into) -> int:
            nonlocal head
            data, head = head or stream.read(len(into)), b""
            into[:len(data)] = data
            return len(data)

    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    text = io.BufferedReader(decompressor.stream_reader(io.BufferedReader(Rest(), 1 << 20), read_across_frames=True), 1 << 20)

    def fields(source: io.BufferedIOBase) -> dict[str, str]:
        found = {}
        while line := source.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            found[name] = value
        return found

    while text.readline():
        warc = fields(text)
        block = io.BytesIO(text.read(int(warc["Content-Length"])))
        text.read(4)
        block.readline()
        yield warc, fields(block), block.read()


def read_archives(files: DataFrame) -> DataFrame:
    """Read archives (column path) back: a row for each record, with the payload that it holds itself.

    payload_bytes and payload_digest (base32 SHA-1) are those of the full payload. They are worked out from the payload and
    must equal what the record says, or reading fails; revisit records hold no payload, so theirs are taken as they are.
    """

    def page(urn: str | None) -> int | None:
        return int(urn.rpartition(":")[2].rstrip(">")) if urn else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                            ("payload", pa.binary())])
        for path in (path.as_py() for batch in batches for path in batch.column(0)):
            filesystem, local = _filesystem(path)
            with filesystem.open_input_stream(local) as stream:
                rows, size = [], 0
                for warc, http, payload in read_records(stream):
                    said = int(http["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha1:")
                    held = said if warc["WARC-Type"] == "revisit" else (len(payload), _digest(payload))
                    if held != said:
                        raise ValueError(f"damaged payload of {warc['WARC-Record-ID']} in {path}: {held} instead of {said}")
                    rows.append((page(warc["WARC-Record-ID"]), warc["WARC-Target-URI"], warc["WARC-Type"], *held,
                                 page(warc.get("WARC-Refers-To")), payload))
                    size += len(payload)
                    if size > SAMPLE_BYTES or len(rows) >= 1000:
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    return files.select("path").repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path").mapInArrow(
        read, RECORDS_SCHEMA)
