"""Web archives of individually compressed records with a shared dictionary.

A file is a sequence of Zstandard frames: a skippable frame with the
dictionary, then one frame for each WARC record, so a record can be read
without those before it. The dictionary is learned from a sample of the
records to be archived. Files are written and read by Spark's own sources, in any
store that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators.lookup import attach
from clickscope.session import scratch_path

DICTIONARY_FRAME = 0x184D2A5D
# Spark's text writer ends every row with a separator. This one is an empty
# skippable frame, which readers of Zstandard pass over.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FILE_BYTES = 64 << 20
# The dictionary is learned from about so many records, and so much of each.
SAMPLE_RECORDS, SAMPLE_CHARS, DICTIONARY_BYTES = 2000, 8192, 64 << 10


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if ``refers_to`` is given."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or "") or None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Profile": None if refers_to is None else REVISIT,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Content-Type": "application/http; msgtype=response",
    }
    block += payload if refers_to is None else b""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of a record and its payload; fails if the payload isn't what was archived."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    named = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(x) if (x := re.search(r"-?\d+|$", fields.get(name, "").removeprefix("<urn:page:"))[0]) else None
    if fields["WARC-Type"] == "response" and (len(payload) != length or digest(payload) != named):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_bytes": length, "payload_digest": named,
            "payload": payload if fields["WARC-Type"] == "response" else None}


def learn_dictionary(pages: DataFrame) -> bytes:
    """A Zstandard dictionary for the pages' records; plain text of records if there are few."""
    every = pages.count() // SAMPLE_RECORDS + 1
    rows = (pages.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(every)) == 0)
            .select("page_id", "url", F.substring("html", 1, SAMPLE_CHARS).alias("html")).limit(2 * SAMPLE_RECORDS).collect())
    samples = [record(r["page_id"], r["url"], (r["html"] or "").encode(), None, "") for r in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join([record(0, "", b"", None, ""), *samples])[-DICTIONARY_BYTES:]


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Archive every row of ``pages`` (page_id, url, html) in files below ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest page_id is stored as a response and the others as
    revisits that refer to it. Null html is an empty payload. Rows without
    page_id, or repeating the smallest one, refer to it only if they are other pages.
    """
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    keyed = pages.withColumn("sha", F.unhex(F.sha1("html")))
    same = (keyed.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha")
            .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null").drop("n"))
    size = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    files = size // FILE_BYTES + pages.sparkSession.sparkContext.defaultParallelism
    dictionary, date = learn_dictionary(pages), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frame = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
        yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])
        packer = zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                frames = [packer.compress(record(r["page_id"], r["url"], r["html"].encode(), r["refers_to"], date))
                          for r in batch.slice(k, 500).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("first")), F.col("first"))
    rows = attach(keyed, same, "sha", "left").select("page_id", "url", "html", refers.alias("refers_to"))
    # A partition is a file: its dictionary comes first.
    frames = rows.repartition(files, "page_id", "url").mapInArrow(compress, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 0).text(path)


def frames(data: bytes) -> Iterator[bytes]:
    """The decompressed frames of a file, one at a time."""
    view, at, unpacker = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic >> 4 == 0x184D2A5:
            if magic == DICTIONARY_FRAME:
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[at + 8:at + 8 + size])))
            at += 8 + size
            continue
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the last record is cut off")
            parts.append(frame.decompress(view[at:at + (1 << 15)]))
            at = min(at + (1 << 15), len(view)) - len(frame.unused_data)
        yield b"".join(parts)


RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archive files below ``path``; revisits have no payload."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        schema = pa.schema(list(zip(names, types)))
        for batch in batches:
            for row in range(batch.num_rows):
                rows = []
                for data in frames(batch.column("content")[row].as_py()):
                    rows.append(parse_record(data))
                    if len(rows) == 200:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(unpack, RECORD)


def archived(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` in the shared folder and read all records back."""
    path = scratch_path(pages.sparkSession, "archive")
    write_archive(pages, path, min_revisit_bytes)
    return read_archive(pages.sparkSession, path)
