"""Benchmark passages in training documents: rare n-gram seeds, then Smith-Waterman alignment."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

SEED_WORDS = 3
KEPT_WORDS = 0.8  # share of an item's words that a copy must keep
PENALTY = 0.5  # for a word replaced or left out, against 1 for a word that agrees
PUT_IN = 1.0  # penalty for a word put in
EDITED_WORDS = 6  # shorter items count only where they are copied exactly
BLOCK_ITEMS = 20_000

#: Each character of a script without spaces (Thai, Lao, Khmer, kana, Han) is a word.
_UNSPACED = "\u0e00-\u0eff\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_words = re.compile(rf"[^\W{_UNSPACED}]+|[{_UNSPACED}]").findall


def _least_score(words: int) -> float:
    """Score that the copy of an item of so many words needs."""
    return words * (KEPT_WORDS - PENALTY * (1 - KEPT_WORDS)) - 1e-9 if words >= EDITED_WORDS else words


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best Smith-Waterman score of two word sequences, and where it ends in the second."""
    across = PUT_IN * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        new = np.maximum(row - PENALTY, 0)
        np.maximum(new[1:], row[:-1] + np.where(passage == word, 1, -PENALTY), out=new[1:])
        row = np.maximum.accumulate(new + across) - across  # words put in
        if row.max() > best:
            best, end = float(row.max()), int(row.argmax())
    return best, end


@dataclass
class _Seeds:
    """N-grams of a block of test items, as numbers of their words."""

    vocabulary: dict[str, int]
    items: list[np.ndarray]
    codes: np.ndarray  # sorted
    owners: list[list[int]]  # items that have the n-gram as a seed
    least: list[int]  # seeds that a copy of the item has at least
    short: dict[tuple[int, ...], list[int]]  # items with too few words for an n-gram

    def numbers(self, text: str | None) -> np.ndarray:
        get = self.vocabulary.get
        return np.array([get(word, -1) for word in _words((text or "").lower())], np.int64)

    def codes_of(self, numbers: np.ndarray) -> np.ndarray:
        """The code of the n-gram at each word, -1 where one of its words is in no item."""
        if len(numbers) < SEED_WORDS:
            return np.empty(0, np.int64)
        grams = np.lib.stride_tricks.sliding_window_view(numbers, SEED_WORDS)
        return np.where((grams >= 0).all(1), grams @ (len(self.vocabulary) ** np.arange(SEED_WORDS)), -1)

    def found(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the text has a seed, and which."""
        codes = self.codes_of(numbers)
        at = np.flatnonzero(codes >= 0)
        places = np.searchsorted(self.codes, codes[at])
        known = np.append(self.codes, -1)[places] == codes[at]
        return at[known], places[known]


def _all_seeds(items: list[Row]) -> _Seeds:
    texts = [_words(item.text.lower()) for item in items]
    vocabulary = {word: i for i, word in enumerate(dict.fromkeys(word for text in texts for word in text))}
    seeds = _Seeds(vocabulary, [np.array([vocabulary[w] for w in text], np.int64) for text in texts], np.empty(0, np.int64), [], [], defaultdict(list))
    seeds.codes = np.unique(np.concatenate([seeds.codes_of(item) for item in seeds.items]))
    for number, item in enumerate(seeds.items):
        if len(item) < SEED_WORDS:
            seeds.short[tuple(item.tolist())].append(number)
    return seeds


def _rare_seeds(seeds: _Seeds, frequency: np.ndarray) -> _Seeds:
    """Give each item its rarest n-grams, as many as leave two after all edits that are allowed.

    A word replaced or left out lowers the score by 1.5 and spoils three n-grams, one
    put in lowers it by 1 and spoils two. So any edits spoil two n-grams for each point.
    """
    owners, least = defaultdict(list), []
    for number, item in enumerate(seeds.items):
        own = np.unique(np.searchsorted(seeds.codes, seeds.codes_of(item)))
        spoiled = int((SEED_WORDS - 1) * (len(item) - _least_score(len(item))))
        rarest = own[np.argsort(frequency[own], kind="stable")][: spoiled + 2]
        least.append(max(1, len(rarest) - spoiled))
        for seed in rarest.tolist():
            owners[seed].append(number)
    return _Seeds(seeds.vocabulary, seeds.items, seeds.codes, [owners[i] for i in range(len(seeds.codes))], least, seeds.short)


def _matches(seeds: _Seeds, text: str | None) -> Iterator[tuple[int, float, int, int]]:
    """Item number, score, first and last word of the best copy of each item in a text."""
    numbers = seeds.numbers(text)
    if 0 < len(numbers) < SEED_WORDS:
        for item in seeds.short.get(tuple(numbers.tolist()), ()):
            yield item, 1.0, 0, len(numbers) - 1
    places = defaultdict(list)
    for at, seed in zip(*(x.tolist() for x in seeds.found(numbers))):
        for item in seeds.owners[seed]:
            places[item].append(at)
    for item, at in places.items():
        if len(at) < seeds.least[item]:
            continue
        words, best = seeds.items[item], (0.0, 0, 0)
        reach = 2 * len(words)
        for group in np.split(np.array(at), np.flatnonzero(np.diff(at) > reach) + 1):
            if len(group) >= seeds.least[item]:
                start = max(0, int(group[0]) - reach)
                score, end = align(words, numbers[start: int(group[-1]) + reach])
                if score > best[0]:
                    length = align(words[::-1], numbers[start: start + end][::-1])[1]
                    best = score, start + end - length, start + end - 1
        if best[0] >= _least_score(len(words)):
            yield item, best[0] / len(words), best[1], best[2]


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Documents that hold a test item, copied or edited, with the place of the best copy.

    ``benchmark`` has ``item_id`` and ``text``. Words are compared in lower case
    and without punctuation. The frequency of the items' three-word sequences is
    counted over all documents; each item's rarest ones are its seeds, and where a
    document has enough of them the whole item is aligned with that passage. A copy
    counts if its alignment scores as much as one that keeps four of five words and
    has the others replaced, or has three words put in for every ten. Items of under six
    words must be copied exactly, and those of one or two words must be all that a
    document says. Each character of a script without spaces is a word.

    Returns ``id_col``, ``item_id``, ``score`` (1 for an exact copy), ``first_word``
    and ``last_word`` (from 0). Items are taken in blocks of about ``block_items``,
    one after the other. Null texts and texts without words hold nothing, and items
    without words are never found. Rows that repeat give repeated results.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    id_type, item_type = source.schema["id"].dataType, items.schema["item_id"].dataType
    schema = f"`{id_col}` {id_type.simpleString()}, item_id {item_type.simpleString()}, score double, first_word bigint, last_word bigint"
    blocks, context = max(1, -(-items.count() // block_items)), docs.sparkSession.sparkContext

    def block_matches(block: int) -> DataFrame | None:
        rows = [r for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect() if _words(r.text)]
        if not rows:
            return None
        every = context.broadcast(_all_seeds(rows))

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seeds = every.value
            frequency = np.zeros(len(seeds.codes), np.int64)
            for batch in batches:
                for text in batch.column(0):
                    frequency[np.unique(seeds.found(seeds.numbers(text.as_py()))[1])] += 1
            seen = np.flatnonzero(frequency)
            yield pa.record_batch([pa.array(seen), pa.array(frequency[seen])], ["seed", "n"])

        frequency = np.zeros(len(every.value.codes), np.int64)
        for row in source.select("text").mapInArrow(counted, "seed bigint, n bigint").groupBy("seed").agg(F.sum("n").alias("n")).collect():
            frequency[row.seed] = row.n
        rare = context.broadcast(_rare_seeds(every.value, frequency))

        def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(row, *match) for row, text in enumerate(batch.column("text")) for match in _matches(rare.value, text.as_py())]
                row, item, score, first, last = zip(*found) if found else ((),) * 5
                yield pa.record_batch([batch.column("id").take(pa.array(row, pa.int64())), pa.array([rows[i].item_id for i in item], to_arrow_type(item_type)),
                                       pa.array(score, pa.float64()), pa.array(first, pa.int64()), pa.array(last, pa.int64())],
                                      [id_col, "item_id", "score", "first_word", "last_word"])

        return source.mapInArrow(matched, schema)

    result = docs.sparkSession.createDataFrame([], schema)
    for found in filter(None, map(block_matches, range(blocks))):
        result = result.union(found)
    return result


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of ``benchmark`` items in the ``documents``."""
    return find_contamination(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")))
