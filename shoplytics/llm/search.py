"""Ranked lexical search: sketches of document impacts bound every score, exact scores settle the rest."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from .storage import store_once

#: Coordinates of a sketch; terms that share one give a looser bound, never a wrong result.
SKETCH_WIDTH = 1024

#: Documents sketched together, and queries answered in one pass over the documents.
SLICE_DOCS, BLOCK_ITEMS = 2048, 1000

#: Bytes as terms see them: A-Z in lower case, other ASCII but digits and letters a space.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, A-Z lower-cased."""
    return (text or b"").translate(_TERM_BYTES).split()


@dataclass
class _Queries:
    """The terms of a block of queries, numbered, and how much each weighs."""

    vocabulary: dict[bytes, int]
    items: list[np.ndarray]
    places: np.ndarray  # sketch coordinate of each term
    weights: np.ndarray
    mean_terms: tuple[int, int] = (0, 1)  # documents with terms, and their terms

    def impacts(self, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What an occurrence count is worth in a document of so many terms, before the term's weight."""
        docs, terms = self.mean_terms
        norm = 10 + 90 * lengths * docs // terms
        return 1_000_000_000 * counts // (1000 * counts + 8 * norm)

    def lookups(self) -> np.ndarray:
        """One column a query: the summed weights of its terms at each sketch coordinate."""
        table = np.zeros((SKETCH_WIDTH, len(self.items)))
        for number, terms in enumerate(self.items):
            np.add.at(table[:, number], self.places[terms], self.weights[terms])
        return table


def _numbered(rows: list[Row]) -> _Queries:
    texts = [list(dict.fromkeys(terms_of(bytes(row.text)))) for row in rows]
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(term for text in texts for term in text))}
    places = np.array([xxhash.xxh32_intdigest(term) % SKETCH_WIDTH for term in vocabulary], np.int64)
    return _Queries(vocabulary, [np.array([vocabulary[t] for t in text], np.int64) for text in texts], places, np.zeros(len(vocabulary), np.int64))


def _known_terms(source: DataFrame, queries) -> DataFrame:
    """Each document's number of terms, and which terms of the queries it holds how often."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = queries.value.vocabulary.get
        for batch in batches:
            lengths, held, counts = [], [], []
            for text in batch.column("text"):
                terms = terms_of(text.as_py())
                found = np.unique(np.array([n for n in map(number, terms) if n is not None], np.int32), return_counts=True)
                lengths.append(len(terms))
                held.append(found[0])
                counts.append(found[1].astype(np.int32))
            yield pa.record_batch([batch.column("id"), pa.array(lengths, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                                   pa.array(counts, pa.list_(pa.int32()))], ["id", "length", "terms", "counts"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(counted, f"id {id_type}, length bigint, terms array<int>, counts array<int>")


class _Slice:
    """Some documents with their impacts, best scores first for any query."""

    def __init__(self, queries: _Queries, part: pa.RecordBatch, lookups: np.ndarray):
        held = part.column("terms")
        self.starts = held.offsets.to_numpy().astype(np.int64) - held.offsets[0].as_py()
        self.terms = held.flatten().to_numpy()
        docs = np.repeat(np.arange(part.num_rows), np.diff(self.starts))
        self.impacts = queries.impacts(part.column("length").to_numpy()[docs], part.column("counts").flatten().to_numpy().astype(np.int64))
        sketches = np.zeros((part.num_rows, SKETCH_WIDTH))
        np.maximum.at(sketches.reshape(-1), docs * SKETCH_WIDTH + queries.places[self.terms], self.impacts)
        self.bounds = sketches @ lookups

    def best(self, item: int, weights: np.ndarray, top: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and exact scores that can be among the ``top`` of a query, given the score to reach.

        Documents are scored from the highest bound down until no bound reaches the last score.
        """
        bounds = self.bounds[:, item]
        order = np.flatnonzero(bounds >= max(floor, 1))
        order = order[np.argsort(-bounds[order], kind="stable")]
        scores = np.empty(0, np.int64)
        while len(scores) < len(order) and bounds[order[len(scores)]] >= floor:
            chosen = order[len(scores): len(scores) + 4 * top]
            scores = np.append(scores, [int(weights[self.terms[a:b]] @ self.impacts[a:b]) for a, b in zip(self.starts[chosen], self.starts[chosen + 1])])
            if len(scores) >= top:
                floor = max(floor, int(np.partition(scores, -top)[-top]))
        good = scores >= max(floor, 1)
        return order[: len(scores)][good], scores[good]


def rank_documents(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id",
                   query_text_col: str = "text", top: int = 10, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The ``top`` documents for every query by weighted shared terms, rare terms and short documents first.

    A document's impacts, one for each query term it holds, fold into a sketch of
    coordinatewise maxima. A product of the sketches with a table of the queries
    bounds all scores from above; documents are then scored exactly in the order of
    their bounds until no other can enter the list. Tasks pass on their best
    documents only.

    Returns ``query_col``, ``rank`` (from 1), ``id_col`` and ``score``; equal scores
    go by ascending id, and documents that share no term are left out. All integers
    are exact. Null and empty texts match nothing. A row that repeats a query counts
    once; queries that share an id but not the text have a list each. Repeated
    documents rank beside each other. Queries are taken in blocks of about ``block_items``,
    each a pass over the documents.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    wanted = queries.select(F.col(query_col).alias("query"), F.col(query_text_col).cast("binary").alias("text")).where("text is not null").distinct()
    id_type, query_type = source.schema["id"].dataType, wanted.schema["query"].dataType.simpleString()
    blocks = max(1, -(-wanted.count() // block_items))

    def block_best(block: int) -> DataFrame | None:
        rows = wanted.where(F.pmod(F.xxhash64("query", "text"), F.lit(blocks)) == block).collect()
        numbered = _numbered(rows)
        if not numbered.vocabulary:
            return None
        held = store_once(_known_terms(source, spark.sparkContext.broadcast(numbered)), "search-terms")
        with_terms, total = held.where("length > 0").agg(F.count("*"), F.sum("length")).first()
        if not with_terms:
            return None
        holders = np.zeros(len(numbered.vocabulary), np.int64)
        for row in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[row.term] = row["count"]
        numbered.weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        numbered.mean_terms = with_terms, total
        shared = spark.sparkContext.broadcast(numbered)

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked = shared.value
            lookups, reached = asked.lookups(), np.zeros((len(asked.items), top), np.int64)
            weights = np.zeros(len(asked.vocabulary), np.int64)
            for part in (batch.slice(at, SLICE_DOCS) for batch in batches for at in range(0, batch.num_rows, SLICE_DOCS)):
                found = _Slice(asked, part, lookups)
                docs_found, items, scores = [], [], []
                for item, terms in enumerate(asked.items):
                    weights[terms] = asked.weights[terms]
                    at, score = found.best(item, weights, top, int(reached[item, 0]))
                    weights[terms] = 0
                    reached[item] = np.sort(np.append(reached[item], score))[-top:]
                    docs_found.append(at)
                    items.append(np.full(len(at), item))
                    scores.append(score)
                yield pa.record_batch([pa.array(np.concatenate(items), pa.int32()), part.column("id").take(pa.array(np.concatenate(docs_found))),
                                       pa.array(np.concatenate(scores), pa.int64())], ["item", "id", "score"])

        order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
        ranked = (held.where("size(terms) > 0").mapInArrow(best, f"item int, id {id_type.simpleString()}, score bigint")
                  .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
        names = spark.createDataFrame([(i, row.query) for i, row in enumerate(rows)], f"item int, query {query_type}")
        return ranked.join(F.broadcast(names), "item").select("query", "rank", "id", "score")  # one name for each query of the block

    result = spark.createDataFrame([], f"query {query_type}, rank int, id {id_type.simpleString()}, score bigint")
    for found in filter(None, map(block_best, range(blocks))):
        result = result.union(found)
    return result.toDF(query_col, "rank", id_col, "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten ``documents`` that match each ``benchmark`` item best."""
    return rank_documents(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")))
