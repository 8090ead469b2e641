"""Web archives as seekable Zstandard bundles of WARC records."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ..session import scratch_root
from .storage import as_uri, new_file, store

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 64 << 20
RECORD_ID = "urn:page:%d"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Skippable frame with the seek table, and the number that ends it, in the seekable Zstandard format.
SEEK_TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if it refers to another."""
    block = HTTP_HEAD if refers_to is not None else HTTP_HEAD + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{RECORD_ID % page_id}>", "WARC-Date": date,
              "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "about:blank"),
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "X-Payload-Length": len(payload)}
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{RECORD_ID % refers_to}>"}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record; the payload is checked against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    if fields["WARC-Type"] == "response" and fields["WARC-Payload-Digest"] != f"sha1:{payload_digest(payload)}":
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return fields, payload


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Footer that lists the packed and the plain size of every frame."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    return struct.pack("<II", SEEK_TABLE_MAGIC, len(entries) + 9) + entries + struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)


def write_bundles(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html",
                  min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a WARC record into bundles under ``folder``, a path or URI that executors reach.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest id is stored and the others refer to it. Records are packed in frames
    that can be read alone, and a seek table ends each file.

    Returns a row per frame: ``path``, ``frame_offset``, ``frame_bytes``, and
    ``records``, each with its ``id``, ``offset`` and ``length`` in the unpacked
    frame. A null text is an empty payload, a null address ``about:blank``. Pages
    without an id are left out; repeated rows are written as often as they come.
    """
    folder = as_uri(folder)
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), F.coalesce(text_col, F.lit("")).cast("binary").alias("payload"))
    digest = F.sha1("payload").alias("digest")
    first = rows.where(F.length("payload") >= min_revisit_bytes).groupBy(digest).agg(F.min("id").alias("first"))
    marked = rows.select("*", digest).join(first, "digest", "left").select(
        "id", "url", "payload", F.when((F.length("payload") >= min_revisit_bytes) & (F.col("first") < F.col("id")), F.col("first")).alias("refers_to"))

    place = StructType([StructField(name, LongType()) for name in ("id", "offset", "length")])
    schema = StructType([StructField("path", StringType()), StructField("frame_offset", LongType()),
                         StructField("frame_bytes", LongType()), StructField("records", ArrayType(place))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        records = ((i, write_record(i, u, p, r, date)) for batch in batches for i, u, p, r in zip(*(c.to_pylist() for c in batch.columns)))
        packer, task, number = zstandard.ZstdCompressor(level=3), TaskContext.get().partitionId(), 0
        following = next(records, None)
        while following:
            path, position, sizes, index = f"{folder}/{task:06d}-{number:06d}.warc.zst", 0, [], []
            with new_file(path) as out:
                while following and position < BUNDLE_BYTES:
                    frame, members = bytearray(), []
                    while following and len(frame) < FRAME_BYTES:
                        members.append({"id": following[0], "offset": len(frame), "length": len(following[1])})
                        frame += following[1]
                        following = next(records, None)
                    packed = packer.compress(bytes(frame))
                    out.write(packed)
                    index.append({"path": path, "frame_offset": position, "frame_bytes": len(packed), "records": members})
                    sizes.append((len(packed), len(frame)))
                    position += len(packed)
                out.write(seek_table(sizes))
            number += 1
            yield pa.RecordBatch.from_pylist(index, to_arrow_schema(schema))

    return store(marked.mapInArrow(write, schema), "bundle-index")


def read_bundles(frames: DataFrame) -> DataFrame:
    """Read records back by their place: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``url``, ``payload``."""
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string, payload binary"
    names = [part.split()[0] for part in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, offset, size, members in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            files, place = fs.FileSystem.from_uri(path)
            with files.open_input_file(place) as source:
                frame = zstandard.ZstdDecompressor().decompress(source.read_at(size, offset))
            found = []
            for member in members:
                fields, payload = read_record(frame[member["offset"]: member["offset"] + member["length"]])
                refers_to = fields.get("WARC-Refers-To")
                found.append((int(fields["WARC-Record-ID"][1:-1].rpartition(":")[2]), int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                              fields["WARC-Type"], refers_to and int(refers_to[1:-1].rpartition(":")[2]), fields["WARC-Target-URI"], payload))
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*found), types)], names)

    tasks = max(1, frames.count() // 16)
    return frames.select("path", "frame_offset", "frame_bytes", "records").repartition(tasks).mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages``, read the archives back, and tell what each page's record holds."""
    frames = write_bundles(spark.read.parquet(f"{data_dir}/pages.parquet"), scratch_root(spark, "web-archives"))
    return read_bundles(frames).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
