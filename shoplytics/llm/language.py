"""Language identification by known words, and by their letters where a word is new."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import store
from .tokens import row_slices
from .words import held_out, letter_words, sample_share

TRAINING_DOCS = 20_000
LONGEST_GRAM = 5
KNOWN_TERMS = 30_000  # of each language and length
UNDETERMINED = "und"


def word_grams(word: str, length: int) -> list[str]:
    """Character n-grams of a word between its boundary marks."""
    marked = f"^{word}$"
    return [marked[i: i + length] for i in range(len(marked) - length + 1)]


@dataclass
class LanguageModel:
    """Log frequencies by language: of words (length 0) and of n-grams by their length."""

    languages: list[str]
    tables: list[dict[str, np.ndarray]] = field(default_factory=list)

    def word_scores(self, word: str) -> np.ndarray:
        """A known word's log frequencies, else the mean of those of its longest known n-grams."""
        known = self.tables[0].get(word)
        if known is not None:
            return known
        for length in range(LONGEST_GRAM, 0, -1):
            table = self.tables[length]
            found = [table[gram] for gram in word_grams(word, length) if gram in table]
            if found:
                return sum(found) / len(found)
        return np.zeros(len(self.languages))


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                  max_docs: int = TRAINING_DOCS, known_terms: int = KNOWN_TERMS) -> LanguageModel:
    """Count the words and n-grams of documents whose language is given.

    Takes all of them, or a sample of about ``max_docs`` where there are more, and
    keeps the ``known_terms`` most frequent of each language and length, with their
    counts in every language.
    """
    usable = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    chosen = usable.where(sample_share(id_col, usable.count(), max_docs)).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for batch in batches for s in row_slices(batch, "text")):
            words, codes, rows = letter_words(part.column("text"))
            langs = part.column("lang").dictionary_encode()
            pairs, counts = np.unique(langs.indices.to_numpy()[rows].astype(np.int64) * len(words) + codes, return_counts=True)
            terms: Counter = Counter()
            for pair, count in zip(pairs.tolist(), counts.tolist()):
                lang, word = divmod(pair, len(words))
                terms[lang, 0, words[word]] += count
                for length in range(1, LONGEST_GRAM + 1):
                    for gram in word_grams(words[word], length):
                        terms[lang, length, gram] += count
            lang, length, term = zip(*terms) if terms else ((), (), ())
            yield pa.record_batch([langs.dictionary.take(pa.array(lang, pa.int32())), pa.array(length, pa.int32()), pa.array(term, pa.string()),
                                   pa.array(terms.values(), pa.int64())], ["lang", "length", "term", "n"])

    terms = store(chosen.mapInArrow(counted, "lang string, length int, term string, n bigint")
                  .groupBy("lang", "length", "term").agg(F.sum("n").alias("n")), "language-terms")
    totals = {(r.lang, r.length): (r.n, r.kinds) for r in terms.groupBy("lang", "length").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()}
    common = Window.partitionBy("lang", "length").orderBy(F.desc("n"), "term")
    model = LanguageModel(sorted({lang for lang, _ in totals}), [{} for _ in range(LONGEST_GRAM + 1)])
    number = {lang: i for i, lang in enumerate(model.languages)}
    unseen = [np.array([-np.log(sum(totals.get((lang, length), (0, 0))) + 1) for lang in model.languages]) for length in range(LONGEST_GRAM + 1)]
    known = terms.withColumn("rank", F.row_number().over(common)).where(F.col("rank") <= known_terms).select("length", "term")
    for row in terms.join(known, ["length", "term"], "left_semi").toLocalIterator():
        scores = model.tables[row.length].setdefault(row.term, unseen[row.length].copy())
        scores[number[row.lang]] += np.log(row.n + 1)
    return model


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      lang_col: str = "lang_pred", score_col: str = "lang_score") -> DataFrame:
    """Add the likeliest language of each whole text and its probability; they replace columns of these names.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if the model knows no language. Of equally likely languages the first by
    name is taken.
    """
    kept = docs.drop(lang_col, score_col)
    schema = kept.withColumns({lang_col: F.lit("").cast("string"), score_col: F.lit(0.0)}).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for part in (s for batch in batches for s in row_slices(batch, text_col)):
            words, codes, rows = letter_words(part.column(text_col))
            scores = np.array([known.word_scores(word) for word in words]).reshape(len(words), len(known.languages))
            sums = np.stack([np.bincount(rows, column[codes], part.num_rows) for column in scores.T] or [np.zeros(part.num_rows)], 1)
            lettered = (np.bincount(rows, minlength=part.num_rows) > 0) & bool(known.languages)
            best = np.where(lettered, sums.argmax(1), len(known.languages))
            chance = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
            yield pa.record_batch([*part.columns, pa.array(names[best], pa.string()), pa.array(np.where(lettered, chance, 0.0))], schema.names)

    return kept.mapInArrow(identified, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each of the ``documents``, learned from the ``lang`` of two thirds of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out("doc_id")))
    return identify_language(docs.select("doc_id", "text"), model, score_col="score").select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
