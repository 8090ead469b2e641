"""Token ids in wavelet matrix files: small, and searchable without unpacking."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_root
from .storage import as_uri, new_file, store
from .tokens import row_slices, text_encoder

MAGIC = b"WVLTMTX1"
HEADER = struct.Struct("<8sQII")  # magic, number of ids, bit-planes, documents
RANK_BITS = 512  # bits between stored counts of ones
SHARD_TOKENS = 4 << 20


class WaveletMatrix:
    """A sequence of ids as bit-planes, highest bit first.

    Each plane holds one bit of every id, in the order that a stable sort by the
    bits above leaves; ones are counted at every ``RANK_BITS``, so that the rank
    of a position takes one look-up and one small sum.
    """

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes
        self._counts = [np.append(0, np.cumsum(np.bitwise_count(p).reshape(-1, RANK_BITS // 64).sum(1, dtype=np.int64))) for p in planes]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, current = [], ids
        for bit in reversed(range(bits)):
            ones = (current >> bit & 1).astype(bool)
            packed = np.zeros(-(-max(len(ids), 1) // RANK_BITS) * RANK_BITS // 8, np.uint8)
            packed[: -(-len(ids) // 8)] = np.packbits(ones, bitorder="little")
            planes.append(packed.view("<u8"))
            current = np.concatenate([current[~ones], current[ones]])
        return cls(len(ids), planes)

    def _ones(self, plane: int) -> np.ndarray:
        return np.unpackbits(self.planes[plane].view(np.uint8), count=self.size, bitorder="little").astype(bool)

    def rank(self, plane: int, position: int) -> int:
        """Ones of a plane before a position."""
        word, bit = divmod(position, 64)
        block = word // (RANK_BITS // 64)
        bits = self.planes[plane]
        count = int(self._counts[plane][block]) + int(np.bitwise_count(bits[block * (RANK_BITS // 64): word]).sum())
        return count + (int(bits[word]) & (1 << bit) - 1).bit_count() if bit else count

    def _step(self, plane: int, position: int, one: int) -> int:
        """Where the plane below has a position's id."""
        before = self.rank(plane, position)
        return self.size - int(self._counts[plane][-1]) + before if one else position - before

    def access(self, position: int) -> int:
        """The id at a position."""
        value = 0
        for plane, bits in enumerate(self.planes):
            one = int(bits[position // 64]) >> position % 64 & 1
            value, position = value << 1 | one, self._step(plane, position, one)
        return value

    def _span(self, token: int, start: int, stop: int) -> tuple[int, int]:
        for plane in range(len(self.planes)):
            one = token >> len(self.planes) - 1 - plane & 1
            start, stop = self._step(plane, start, one), self._step(plane, stop, one)
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often a token occurs between two positions."""
        low, high = self._span(token, start, self.size if stop is None else stop)
        return high - low

    def select(self, token: int, number: int) -> int:
        """Position of a token's occurrence, numbered from 0."""
        low, high = self._span(token, 0, self.size)
        if not 0 <= number < high - low:
            raise IndexError(f"token {token} has {high - low} occurrences")
        position = low + number
        for plane in reversed(range(len(self.planes))):
            one = token >> len(self.planes) - 1 - plane & 1
            wanted = position - (self.size - int(self._counts[plane][-1])) if one else position
            low, high = 0, self.size
            while low < high:  # the first end before which there are more than ``wanted`` such bits
                middle = (low + high) // 2
                ones = self.rank(plane, middle + 1)
                low, high = (low, middle) if (ones if one else middle + 1 - ones) > wanted else (middle + 1, high)
            position = low
        return position

    def to_ids(self) -> np.ndarray:
        """All ids, by undoing the sort of each plane from the lowest to the highest."""
        ids = np.zeros(self.size, np.uint32)
        for weight, plane in enumerate(reversed(range(len(self.planes)))):
            ones = self._ones(plane)
            before, zeros = np.empty_like(ids), self.size - int(self._counts[plane][-1])
            before[~ones], before[ones] = ids[:zeros], ids[zeros:] | np.uint32(1 << weight)
            ids = before
        return ids


def write_shard(path: str, ids: np.ndarray, docs: np.ndarray, ends: np.ndarray, bits: int) -> None:
    """Write the ids of documents: their numbers ``docs``, and where each ends in ``ids``."""
    with new_file(path) as out:
        out.write(HEADER.pack(MAGIC, len(ids), bits, len(docs)))
        out.write(np.stack([docs, ends]).astype("<i8").tobytes())
        for plane in WaveletMatrix.build(ids.astype(np.uint16) if bits <= 16 else ids, bits).planes:
            out.write(plane.tobytes())


def read_shard(path: str) -> tuple[WaveletMatrix, np.ndarray, np.ndarray]:
    """The matrix of a file, its documents, and where each ends in it."""
    files, place = fs.FileSystem.from_uri(path)
    with files.open_input_file(place) as source:
        data = source.read()
    magic, size, bits, count = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError(f"{path} is no wavelet matrix file")
    docs, ends = np.frombuffer(data, "<i8", 2 * count, HEADER.size).reshape(2, count)
    planes = np.frombuffer(data, "<u8", offset=HEADER.size + 16 * count).reshape(bits, -1)
    return WaveletMatrix(size, list(planes)), docs, ends


def write_token_shards(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                       text_col: str = "text", shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode texts in ascending order of their bigint id into files of about ``shard_tokens`` ids.

    ``folder`` is a path or URI that all executors reach. Returns a row per file:
    ``path``, ``first_doc`` and ``n_tokens``, and ``start``, the ids in earlier
    files. Every document ends with ``end_id``; null and empty texts have no other.
    Rows that share an id lie side by side; rows without an id are left out.
    """
    folder = as_uri(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, task = text_encoder(tokenizer_path), TaskContext.get().partitionId()
        parts, docs_of, ends_of, size, number = [], [], [], 0, 0

        def flush() -> pa.RecordBatch:
            path, first = f"{folder}/{task:06d}-{number:06d}.wm", docs_of[0][0]
            write_shard(path, np.concatenate(parts), np.concatenate(docs_of), np.concatenate(ends_of), encoder.id_bits)
            return pa.record_batch([pa.array([path]), pa.array([int(first)]), pa.array([size])], ["path", "first_doc", "n_tokens"])

        for part in (s for batch in batches for s in row_slices(batch, "text", 4 << 20)):
            ids, bounds = encoder.encode(part.column("text"))
            parts.append(np.insert(ids, bounds[1:], end_id))
            docs_of.append(part.column("id").to_numpy())
            ends_of.append(size + bounds[1:] + np.arange(1, part.num_rows + 1))
            size += len(parts[-1])
            if size >= shard_tokens:
                yield flush()
                parts, docs_of, ends_of, size, number = [], [], [], 0, number + 1
        if size:
            yield flush()

    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    files = source.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(write, "path string, first_doc bigint, n_tokens bigint")
    earlier = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    return store(files, "token-shards").withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_shards(shards: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids before it in all files) and ``ids`` of every document in the files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((p.as_py(), s.as_py()) for batch in batches for p, s in zip(*batch.columns)):
            matrix, docs, ends = read_shard(path)
            values = pa.py_buffer(matrix.to_ids().astype("<u4").tobytes())
            bounds = np.append(0, ends)
            for a in range(0, len(docs), 1024):
                b = min(a + 1024, len(docs))
                low, high = int(bounds[a]), int(bounds[b])
                ids = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer((4 * (bounds[a: b + 1] - low)).astype("<i4").tobytes()),
                                                                values.slice(4 * low, 4 * (high - low))])
                yield pa.record_batch([pa.array(docs[a:b]), pa.array(start + bounds[a:b]), ids], ["doc_id", "start", "ids"])

    tasks = max(1, shards.count())
    return shards.select("path", "start").repartition(tasks).mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def token_file_report(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the ``documents`` as token files, read them back, and sum up each document's ids.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    shards = write_token_shards(docs, scratch_root(spark, "token-files"), path, end_id=2)
    return read_token_shards(shards).select("doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
