"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import Forest, connected_components
from .storage import store

HASH_SEED = 42
FINGERPRINT_BYTES = 8


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash: a bit is set if over half of the shingles' XXH64 hashes have it.

    A-Z are lower-cased and words end at ASCII white space. A text of fewer words
    than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.append(0, ends[:-1] + 1)
    size = min(shingle_words, len(words))
    spans = zip(begins[: len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hash_of = xxhash.xxh64_intdigest
    hashes = np.array([hash_of(line[a:b], HASH_SEED) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return sum(1 << bit for bit in np.flatnonzero(counts * 2 > len(hashes)).tolist())


def _postings(fingerprints: DataFrame, positions: int, shared: int) -> DataFrame:
    """``key``, ``id``, ``fp`` for each choice of ``shared`` of the first ``positions`` bytes.

    The key is the number of the choice and the bytes found there.
    """
    choices = list(combinations(range(positions), shared))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column("fp").to_numpy()
            for number, chosen in enumerate(choices, start=1):
                key = np.full(len(fps), number)
                for position in chosen:
                    key = key << 8 | fps >> 8 * position & 255
                yield pa.record_batch([pa.array(key), batch.column("id"), batch.column("fp")], ["key", "id", "fp"])

    return fingerprints.select("id", "fp").mapInArrow(keyed, "key bigint, id bigint, fp bigint")


def _list_links(keys: np.ndarray, ids: np.ndarray, fps: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within complete posting lists, as each member's link to the first of its group."""
    forest, step = Forest(len(keys)), 1
    here = np.arange(len(keys))
    while len(here := here[here < len(keys) - step]) and len(here := here[keys[here] == keys[here + step]]):
        differing = fps[here] ^ fps[here + step]
        shared = (differing.view(np.uint8).reshape(-1, FINGERPRINT_BYTES) == 0).sum(1)
        found = here[(shared >= FINGERPRINT_BYTES - max_bits) & (np.bitwise_count(differing.view(np.uint64)) <= max_bits)]
        forest.link(found, found + step)
        step += 1
    roots = forest.roots()
    linked = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch([pa.array(ids[linked]), pa.array(ids[roots[linked]])], ["a", "b"])


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3, crowded: int = 1000) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints at ``max_bits`` or fewer differing bits.

    ``fingerprints`` has distinct bigints ``fp`` with a bigint ``id`` each. Two
    fingerprints that differ in k bits share at least 8 - k of their 8 bytes, and
    so three of the first k + 3. An inverted index on three positional bytes finds
    the candidates, their shared bytes are counted, and those that reach the
    minimum are compared bit by bit. Lists longer than ``crowded`` are split by
    indexing their members on as many bytes as a link must share.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must be from 0 to 5")
    least = FINGERPRINT_BYTES - max_bits
    postings = _postings(fingerprints, max_bits + 3, 3)
    full = postings.groupBy("key").count().where(F.col("count") > crowded).select("key")
    split = postings.join(full, "key").select("id", "fp").distinct()
    lists = postings.join(full, "key", "left_anti").union(
        _postings(split, FINGERPRINT_BYTES, least))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            complete = int(np.searchsorted(held[0], held[0, -1])) if held.size else 0
            if complete:
                yield _list_links(*held[:, :complete], max_bits)
                held = held[:, complete:]
        yield _list_links(*held, max_bits)

    return lists.repartition("key").sortWithinPartitions("key").mapInArrow(links, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``id_col``, ``fp`` (bigint) and ``component_id``, the smallest id
    reachable over fingerprints at ``max_bits`` or fewer differing bits. Null and
    empty texts have fingerprint zero and are linked like any other. Rows that
    repeat come out as often as they came in; rows without an id are left out.
    """
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(fps.view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    marked = store(rows.mapInArrow(fingerprints, "id bigint, fp bigint"), "fingerprints")
    classes = store(marked.groupBy("fp").agg(F.min("id").alias("id")), "fingerprint-classes")
    groups = connected_components(fingerprint_links(classes, max_bits))
    labelled = classes.join(groups, F.col("id") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "id").alias("component_id"))
    return marked.join(labelled, "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each of the ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
