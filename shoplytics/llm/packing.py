"""Best-fit packing of tokenized documents into training sequences."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .names import free_name
from .storage import store
from .tokens import row_slices, text_encoder

#: Pieces packed together. Each group leaves about one sequence partly filled.
GROUP_PIECES = 50_000


class OpenBins:
    """Open bins by remaining capacity, under a segment tree that tells which capacities occur."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._occurs = bytearray(2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, room: int) -> None:
        self._bins[room].append(bin_id)
        node = self._leaves + room
        while node and not self._occurs[node]:
            self._occurs[node] = 1
            node //= 2

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``length``, and that room."""
        occurs, node = self._occurs, self._leaves + length
        while not occurs[node]:
            while node & 1:  # a right child has nothing to its right below the same parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if occurs[2 * node] else 2 * node + 1
        room = node - self._leaves
        bin_id = self._bins[room].pop()
        if not self._bins[room]:
            while node and not (node < self._leaves and (occurs[2 * node] or occurs[2 * node + 1])):
                occurs[node] = 0
                node //= 2
        return bin_id, room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of every item: longest first, each into the open bin it fills best."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins, used = OpenBins(capacity), 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        found = open_bins.take_tightest(length)
        if found is None:
            found = used, capacity
            used += 1
        bins[item], offsets[item] = found[0], capacity - found[1]
        if found[1] > length:
            open_bins.add(found[0], found[1] - length)
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of every document and ``end_id``, cut into pieces only where longer than ``capacity``.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit). Null and empty
    texts have the end id only. Rows that repeat are separate documents.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for part in (s for batch in batches for s in row_slices(batch, "text")):
            ids, bounds = encoder.encode(part.column("text"))
            rows, numbers, starts, chunks = [], [], [], []
            for row, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                whole = ids[a:b].tobytes() + end
                for number, at in enumerate(range(0, len(whole), 4 * capacity)):
                    rows.append(row)
                    numbers.append(number)
                    starts.append(at // 4)
                    chunks.append(whole[at: at + 4 * capacity])
            yield pa.record_batch([part.column("id").take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                                   pa.array([len(c) // 4 for c in chunks], pa.int64()), pa.array(chunks, pa.binary())],
                                  [id_col, "piece", "start", "length", "ids"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(pieces, f"`{id_col}` {source.schema['id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids binary")


def pack(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` long ``length``.

    Pieces are dealt at random to groups of about ``group_pieces``, so that each
    group has its share of every length, and each group is packed by best-fit
    decreasing. Pieces that fill a sequence alone need no packing but take part
    alike. Other columns are kept, apart from former ones of the two names.
    """
    rows = store(pieces.drop("sequence_id", "offset"), "pieces")
    groups = max(1, round(rows.count() / group_pieces))
    spread = F.pmod(F.xxhash64(*[c for c, t in rows.dtypes if not t.startswith("map")]), F.lit(groups))

    def pack_group(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(order, ignore_index=True)
        bins, offsets = best_fit_decreasing(part["length"].to_numpy(), capacity)
        return part.assign(sequence_id=(int(part[group].iloc[0]) << 32) + bins, offset=offsets)[columns]

    group, columns = free_name(rows, "group"), [*rows.columns, "sequence_id", "offset"]
    order = [c for c, t in rows.dtypes if t in ("bigint", "int", "string")]
    result = rows.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")}).schema
    return rows.withColumn(group, spread).groupBy(group).applyInPandas(pack_group, result)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Place of every piece of ``doc_id`` and ``text`` rows in sequences, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_path, capacity=capacity)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place of every piece of the ``documents`` in sequences of 2048 tokens.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
