"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import discard, store_once
from .tokens import row_slices
from .words import held_out, letter_words, sample_share

HASH_BITS = 18
STEM_LETTERS = (4, 5, 6, 7, 8)
TERM_RANGES = 32
TRAINING_DOCS = 20_000
SLICE_BYTES = 2 << 20  # text whose terms are found at once
TOXIC_SCORE = 0.7


@dataclass
class FactorizationMachine:
    """Logistic model of binary terms: a weight for each, and a vector whose products weigh pairs."""

    terms: np.ndarray  # sorted term numbers that the model knows
    weights: np.ndarray
    vectors: np.ndarray
    bias: float = 0.0

    def margins(self, rows: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of ``size`` documents and their summed vectors; document ``rows[i]`` has term ``at[i]``."""
        vectors = self.vectors[at]
        sums = np.stack([np.bincount(rows, column, size) for column in vectors.T], 1)
        pairs = (sums ** 2).sum(1) - np.bincount(rows, (vectors ** 2).sum(1), size)
        return self.bias + np.bincount(rows, self.weights[at], size) + pairs / 2, sums

    def scores(self, rows: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(rows, at, size)[0], -500, 500)))

    def fit(self, terms: np.ndarray, bounds: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.3,
            batch: int = 256, decay: float = 1e-4) -> None:
        """Stochastic gradient descent with a step for each weight that shrinks as it moves.

        Document i has the terms from ``bounds[i]`` to ``bounds[i + 1]``.
        """
        order = np.random.default_rng(7)
        moved, moved_vectors = np.full(self.weights.shape, 1e-6), np.full(self.vectors.shape, 1e-6)
        for _ in range(epochs):
            for chosen in np.array_split(order.permutation(len(labels)), len(labels) // batch + 1):
                if not len(chosen):
                    continue
                at = np.concatenate([terms[bounds[i]: bounds[i + 1]] for i in chosen])
                rows = np.repeat(np.arange(len(chosen)), bounds[chosen + 1] - bounds[chosen])
                margins, sums = self.margins(rows, at, len(chosen))
                errors = (1 / (1 + np.exp(-np.clip(margins, -500, 500))) - labels[chosen]) / len(chosen)
                used, place = np.unique(at, return_inverse=True)
                slope = np.bincount(place, errors[rows], len(used)) + decay * self.weights[used] / len(chosen)
                moved[used] += slope ** 2
                self.weights[used] -= rate * slope / np.sqrt(moved[used])
                pull = errors[rows, None] * (sums[rows] - self.vectors[at])
                slopes = np.stack([np.bincount(place, column, len(used)) for column in pull.T], 1) + decay * self.vectors[used] / len(chosen)
                moved_vectors[used] += slopes ** 2
                self.vectors[used] -= 0.3 * rate * slopes / np.sqrt(moved_vectors[used])
                self.bias -= rate * errors.sum()


def hashed_terms(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and term numbers, each pair once: hashes of words and of their first letters.

    The first letters stand for the stem, so inflected forms share a term. With
    ``known`` terms, only those are returned, as places in that sorted array.
    """
    words, codes, rows = letter_words(texts)
    rows, codes = np.divmod(np.unique(rows * len(words) + codes), max(len(words), 1))
    forms = [[word, *(word[:n] + "-" for n in STEM_LETTERS if len(word) > n)] for word in words]
    counts = np.fromiter(map(len, forms), np.int64, len(forms))
    terms = np.array([xxhash.xxh32_intdigest(form) for word in forms for form in word], np.int64) & (1 << HASH_BITS) - 1
    owners = np.repeat(np.arange(len(words)), counts)
    if known is not None:
        places = np.searchsorted(known, terms)
        found = np.append(known, -1)[places] == terms
        terms, owners = places[found], owners[found]
        counts = np.bincount(owners, minlength=len(words))
    begins, per_word = np.cumsum(counts) - counts, counts[codes]
    ends = np.cumsum(per_word)
    at = np.repeat(begins[codes] - (ends - per_word), per_word) + np.arange(int(ends[-1]) if len(ends) else 0)
    pairs = np.unique(np.repeat(rows, per_word) << HASH_BITS | terms[at])
    return pairs >> HASH_BITS, pairs & (1 << HASH_BITS) - 1


def evidence(toxic: np.ndarray, n: np.ndarray, share: float) -> np.ndarray:
    """How surprising ``toxic`` of ``n`` documents are where ``share`` of them is expected.

    By Chernoff's bound, chance alone gives so uneven a split with a probability of at most exp(-evidence).
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        found = toxic / n
        parts = (np.where(f > 0, f * np.log(f / s), 0) for f, s in ((found, share), (1 - found, 1 - share)))
        return np.where(n > 0, n * sum(parts), 0)


def terms_beside(training: DataFrame, leads: dict[int, float], least: float) -> DataFrame:
    """Terms whose toxic share, among the documents with one of the ``leads``, differs from that lead's own with ``least`` evidence.

    Each group counts one range of terms over all documents, so pairs of terms are never written.
    """
    width, known = (1 << HASH_BITS) // TERM_RANGES, np.array(sorted(leads), np.int64)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, terms = _flat(batch.column("terms"))
            telling = np.isin(terms, known)
            held = np.bincount(docs[telling], minlength=batch.num_rows) > 0
            kept, numbers = np.flatnonzero(held), np.cumsum(held) - 1
            leads_of = _listed(numbers[docs[telling]], terms[telling], len(kept))
            docs, terms = numbers[docs[held[docs]]], terms[held[docs]]
            owners = pa.array(np.repeat(np.arange(len(kept)), TERM_RANGES))
            yield pa.record_batch([pa.array(np.tile(np.arange(TERM_RANGES), len(kept))), batch.column("toxic").take(pa.array(kept)).take(owners), leads_of.take(owners),
                                   _listed(docs * TERM_RANGES + terms // width, terms, len(owners))], ["range", "toxic", "leads", "terms"])

    def counted(pieces: pa.Table) -> pa.Table:
        docs, terms = _flat(pieces.column("terms").combine_chunks())
        holders, held = _flat(pieces.column("leads").combine_chunks())
        first, sizes = pieces.column("range")[0].as_py() * width, np.bincount(docs, minlength=len(pieces))
        begins = np.cumsum(sizes) - sizes
        codes = (terms - first) * 2 + pieces.column("toxic").to_numpy()[docs]
        order = np.argsort(held, kind="stable")
        present, starts = np.unique(held[order], return_index=True)
        telling = np.zeros(width, bool)
        for lead, docs in zip(present.tolist(), np.split(holders[order], starts[1:])):
            counts = sizes[docs]
            ends = np.cumsum(counts)
            at = np.repeat(begins[docs] - (ends - counts), counts) + np.arange(ends[-1])
            harmless, toxic = np.bincount(codes[at], minlength=2 * width).reshape(width, 2).T
            telling |= evidence(toxic, harmless + toxic, leads[lead]) >= least
        return pa.table({"term": first + np.flatnonzero(telling)})

    return (training.select("toxic", "terms").mapInArrow(split, "range bigint, toxic int, leads array<int>, terms array<int>")
            .groupBy("range").applyInArrow(counted, "term bigint"))


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Row number and value of every list element."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()), lists.flatten().to_numpy()


def _listed(rows: np.ndarray, values: np.ndarray, size: int) -> pa.ListArray:
    """Values as lists, by their ascending row numbers."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(size + 1)).astype(np.int32)), pa.array(values.astype(np.int32)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS, min_docs: int = 3,
                 min_deviation: float = 4.0, factors: int = 4, chance: float = 0.01) -> FactorizationMachine:
    """Learn from ``text`` of ``docs`` and ``toxic`` (0 or 1) of ``labels``, matched by ``doc_id``.

    Training takes the labelled documents, or a sample of about ``max_docs`` of
    them where there are more. The model keeps the terms of at least ``min_docs``
    documents whose toxic share is ``min_deviation`` standard errors from the mean.
    It also keeps those that tell only beside such a term: among the documents with
    that term their toxic share is so far from its own that, over all pairs of terms
    tried, chance gives one such term with a probability of at most ``chance``.

    Labels that contradict each other both count. Without labels, or with equal ones,
    every document gets the same score.
    """
    usable = labels.where("toxic in (0, 1)").select("doc_id", "toxic").distinct()
    chosen = usable.where(sample_share("doc_id", usable.count(), max_docs))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for batch in batches for s in row_slices(batch, "text", SLICE_BYTES)):
            yield pa.record_batch([part.column("toxic"), _listed(*hashed_terms(part.column("text")), part.num_rows)], ["toxic", "terms"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int"))
    training = store_once(rows.mapInArrow(terms, "toxic int, terms array<int>"), "toxicity-terms")
    total, toxic = training.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    mean = toxic / max(total, 1)
    deviation = (F.col("toxic") - F.col("n") * mean) / F.sqrt(F.col("n") * mean * (1 - mean))
    alone = (training.select("toxic", F.explode("terms").alias("term")).groupBy("term")
             .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
             .where((F.col("n") >= min_docs) & (F.abs(deviation) >= min_deviation)).collect() if 0 < mean < 1 else [])
    least = math.log(max(len(alone), 1) * (1 << HASH_BITS) / chance)
    # No part of a term's documents can differ more from the whole than its toxic ones alone, or its other ones.
    leads = {row.term: row.toxic / row.n for row in alone if 0 < row.toxic < row.n
             and max(row.toxic * math.log(row.n / row.toxic), (row.n - row.toxic) * math.log(row.n / (row.n - row.toxic))) >= least}
    beside = terms_beside(training, leads, least).collect() if leads else []
    known = np.array(sorted({row.term for row in alone + beside}), np.int64)
    start = np.random.default_rng(7).normal(0, 0.01, (len(known), factors))
    model = FactorizationMachine(known, np.zeros(len(known)), start, 0.0 if 0 < mean < 1 else 500.0 * (2 * mean - 1))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, terms = _flat(batch.column("terms"))
            places = np.searchsorted(known, terms)
            found = np.append(known, -1)[places] == terms
            yield pa.record_batch([batch.column("toxic"), _listed(docs[found], places[found], batch.num_rows)], ["toxic", "terms"])

    if len(known):
        kept = training.select("toxic", "terms").mapInArrow(placed, "toxic int, terms array<int>").toArrow()
        held = kept.column("terms").combine_chunks()
        model.fit(held.flatten().to_numpy(), np.cumsum(np.append(0, pc.list_value_length(held))), kept.column("toxic").to_numpy())
    discard(training)
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Add the probability that a text is toxic, from the whole text; it replaces a column of that name.

    A null text is scored like an empty one, and rows that repeat get equal scores.
    """
    kept = docs.drop(score_col)
    schema = kept.withColumn(score_col, F.lit(0.0)).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for batch in batches for s in row_slices(batch, text_col, SLICE_BYTES)):
            scores = model.scores(*hashed_terms(part.column(text_col), model.terms), part.num_rows)
            yield pa.record_batch([*part.columns, pa.array(scores)], schema.names)

    return kept.mapInArrow(scored, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each of the ``documents``, learned from the ``labels`` of two thirds of them."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(~held_out("doc_id")))
    return score_toxicity(docs.select("doc_id", "text"), model, score_col="score").select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
