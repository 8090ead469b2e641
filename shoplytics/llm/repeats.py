"""Removal of long byte strings that occur more than once, found in suffix arrays.

A string's home is where its rarest-looking short piece begins, as ranked by a
hash, so equal strings have equal homes. The strings of one home that lie side by
side in a text form a stretch; only stretches whose home occurs again are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import discard, store_once
from .tokens import row_slices

#: Ends a stretch while suffixes are sorted; no byte of UTF-8 has this value.
END = 0xFF

#: Bytes of a text whose homes are found at once, and bytes sorted at once.
SEGMENT_BYTES, BLOCK_BYTES = 1 << 18, 4 << 20

#: Different stretches of one home that are sorted together; further ones go to other tasks.
CROWD = 2000

_FACTOR, _MIX = (np.array([x], np.uint64) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9))


def _homes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each stretch of strings of ``length`` bytes begins, and the hash of its home.

    Of equally ranked pieces in a string the first is its home.
    """
    piece = 1 << (length // 3).bit_length() - 1
    hashes, factor, span = text.astype(np.uint64) + np.uint64(1), _FACTOR, 1
    while span < piece:
        hashes = hashes[:-span] * factor + hashes[span:]
        factor, span = factor * factor, 2 * span
    hashes = (hashes ^ hashes >> np.uint64(29)) * _MIX
    hashes ^= hashes >> np.uint64(32)
    best, window, span = hashes >> np.uint64(20) << np.uint64(20) | np.arange(len(hashes), dtype=np.uint64), length - piece + 1, 1
    while span < window:  # least of a window from those of two halves
        step = min(span, window - span)
        best, span = np.minimum(best[:-step], best[step:]), span + step
    starts = np.flatnonzero(np.append(True, best[1:] != best[:-1]))
    return starts, hashes[(best[starts] & np.uint64((1 << 20) - 1)).astype(np.int64)]


def stretches(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """Home, first string and number of strings of each stretch of a text."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - length + 1, SEGMENT_BYTES):
        segment = data[at: at + SEGMENT_BYTES + length - 1]
        starts, homes = _homes(segment, length)
        sizes = np.diff(np.append(starts, len(segment) - length + 1))
        yield from zip(homes.view(np.int64).tolist(), (starts + at).tolist(), sizes.tolist())


def suffix_order(texts: list[bytes], wanted: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts in a row, each ended by ``END``, the suffixes that begin at the first ``wanted`` bytes of each, sorted, and their texts.

    Suffixes are ordered within their group of texts; ``groups`` never falls. Only
    suffixes smaller than their successors are compared. Each of the others follows
    from its successor: buckets of equal first bytes are scanned from the smallest,
    and every suffix met puts the one before it at the end of its own bucket.
    """
    raw = b"".join(text + bytes([END]) for text in texts)
    data, sizes = np.frombuffer(raw, np.uint8), np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    ends = np.cumsum(sizes)
    owners, places = np.repeat(np.arange(len(texts)), sizes), np.arange(len(data))

    # A byte equal to the next one is smaller or larger as that one is.
    last_of_run = np.append(data[1:] != data[:-1], True)
    turn = np.minimum.accumulate(np.where(last_of_run, places, len(data))[::-1])[::-1]
    smaller = data[turn] < np.append(data, 0)[turn + 1]
    smaller[ends - 1] = True
    next_smaller = np.minimum.accumulate(np.where(smaller, places, len(data))[::-1])[::-1]
    needed = places <= next_smaller[ends - sizes + np.minimum(wanted, sizes) - 1][owners]

    direct = np.flatnonzero(smaller & needed)
    bounds = np.flatnonzero(np.diff(groups[owners[direct]])) + 1
    stops, ordered = ends[owners[direct]].tolist(), []
    starts = direct.tolist()
    for a, b in zip([0, *bounds.tolist()], [*bounds.tolist(), len(starts)]):
        suffixes = [raw[i:j] for i, j in zip(starts[a:b], stops[a:b])]
        ordered += [starts[a + i] for i in sorted(range(b - a), key=suffixes.__getitem__)]
    direct = np.array(ordered, np.int64)

    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    by_byte = np.argsort(data[direct], kind="stable")
    first = np.searchsorted(data[direct][by_byte], np.arange(257))
    induced = needed & ~smaller
    result = []

    def induce(scanned: np.ndarray) -> None:
        before = scanned[scanned > 0] - 1
        before = before[induced[before]]
        order = np.argsort(data[before], kind="stable")
        before = before[order]
        cuts = np.flatnonzero(np.diff(data[before])) + 1
        for part in np.split(before, cuts) if len(before) else ():
            buckets[data[part[0]]].append(part)

    for byte in range(256):
        while buckets[byte]:  # runs of one byte put suffixes into the bucket being scanned
            scanned = np.concatenate(buckets[byte])
            buckets[byte] = []
            result.append(scanned)
            induce(scanned)
        scanned = direct[by_byte[first[byte]: first[byte + 1]]]
        result.append(scanned)
        induce(scanned)
    found = np.concatenate(result)
    found = found[places[found] - (ends - sizes)[owners[found]] < wanted[owners[found]]]
    found = found[np.argsort(groups[owners[found]], kind="stable")]
    return data, found, owners[found]


def same_prefix(data: np.ndarray, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffixes of each pair have their first ``length`` bytes in common."""
    words = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8, np.uint8)), 8)
    agree = np.arange(len(left))
    for at in [*range(0, length - 8, 8), length - 8]:
        a, b = (np.ascontiguousarray(words[side[agree] + at]).view(np.uint64)[:, 0] for side in (left, right))
        agree = agree[a == b]
    result = np.zeros(len(left), bool)
    result[agree] = True
    return result


def _runs(numbers: np.ndarray) -> list[tuple[int, int]]:
    """Ascending numbers as half-open runs."""
    cuts = np.flatnonzero(np.diff(numbers) > 1) + 1
    return [(int(run[0]), int(run[-1]) + 1) for run in np.split(numbers, cuts)] if len(numbers) else []


def _sorted_block(rows: list[tuple], length: int) -> Iterator[tuple]:
    """Repeated strings of some homes: ``home``, ``stretch``, first and last string, ``string``, ``known``.

    ``string`` is null, but where the home's stretches are spread over tasks: there each
    string that is single so far is listed by its checksum, and so is one of each that is
    ``known`` to repeat.
    """
    homes, stretch_ids, copies, sizes, spread, texts = zip(*rows)
    groups = np.cumsum(np.append(0, np.array(homes)[1:] != np.array(homes)[:-1]))
    data, order, owners = suffix_order(list(texts), np.array(sizes), groups)
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])[:-1]
    near = groups[owners[1:]] == groups[owners[:-1]]
    pairs = np.flatnonzero(near)
    equal = np.zeros(len(order) + 1, bool)  # to the suffix before
    equal[pairs[same_prefix(data, order[pairs], order[pairs + 1], length)] + 1] = True
    repeated = equal[:-1] | equal[1:] | (np.array(copies) > 1)[owners]

    at = np.argsort(order, kind="stable")
    strings = order[at][repeated[at]]
    holders = owners[at][repeated[at]]
    cuts = np.searchsorted(holders, np.arange(len(texts) + 1))
    for i in np.unique(holders).tolist():
        for first, stop in _runs(strings[cuts[i]: cuts[i + 1]] - begins[i]):
            yield homes[i], stretch_ids[i], first, stop, None, True
    for k in np.flatnonzero(~equal[:-1] & np.array(spread)[owners]).tolist():
        i, start = int(owners[k]), int(order[k])
        first = start - int(begins[i])
        yield homes[i], stretch_ids[i], first, first + 1, xxhash.xxh3_128_digest(data[start: start + length]), bool(repeated[k])


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def repeated_strings(docs: DataFrame, text_col: str = "text", length: int = 200, crowd: int = CROWD) -> DataFrame:
    """The strings of ``length`` bytes that also begin elsewhere, as rows ``text_key`` and ``runs`` of their first bytes.

    ``text_key`` is the MD5 checksum of the text, so equal texts share a row. Equal
    stretches are sorted once, with their number. Where a home has more than ``crowd``
    different stretches, they are dealt over several suffix arrays, and the strings
    left single in one are compared by checksum with those of the others.
    """
    source = docs.select(F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text")).where(F.length("text") >= length)
    keyed = source.select(_text_key(F.col("text")).alias("text_key"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for batch in batches for s in row_slices(batch, "text")):
            copies, columns = {}, ([], [], [], [], [], [])
            for key, text in zip(part.column("text_key").to_pylist(), part.column("text")):
                copies.setdefault(key, [text, 0])[1] += 1
            for key, (text, n) in copies.items():
                text = text.as_py()
                for home, first, size in stretches(text, length):
                    for column, value in zip(columns, (home, xxhash.xxh3_64_intdigest(text[first: first + size + length - 1]) - (1 << 63), key, first, size, n)):
                        column.append(value)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int64()))],
                                  ["home", "stretch", "text_key", "first", "size", "n"])

    every = store_once(keyed.mapInArrow(cut, "home bigint, stretch bigint, text_key binary, first int, size int, n bigint"), "stretches")
    # Written first, so that the join can split a home that very many stretches have.
    again = store_once(every.groupBy("home").agg(F.sum("n").alias("n")).where("n > 1").select("home"), "repeated-homes")
    shared = store_once(every.join(again, "home"), "shared-stretches")
    discard(every, again)

    # One place of each different stretch, to take its bytes from.
    single = shared.groupBy("home", "stretch").agg(F.sum("n").alias("n"), F.min(F.struct("text_key", "first", "size")).alias("at"))
    single = store_once(single.select("home", "stretch", "n", "at.*"), "different-stretches")
    crowds = single.groupBy("home").count().where(F.col("count") > crowd).select("home", F.ceil(F.col("count") / crowd).alias("parts"))
    dealt = single.join(crowds, "home", "left").withColumn("part", F.coalesce(F.pmod("stretch", "parts"), F.lit(0).cast("bigint")))
    asked = store_once(dealt.groupBy("text_key").agg(F.collect_list(F.struct(
        "home", "stretch", "n", "size", F.col("parts").isNotNull().alias("spread"), "part", "first")).alias("asked")), "asked-stretches")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for key, text, wanted in zip(*batch.columns):
                if key != before:  # copies of a text lie side by side
                    text = text.as_py()
                    rows += [{**w, "bytes": text[w["first"]: w["first"] + w["size"] + length - 1]} for w in wanted.as_py()]
                before = key
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("home", pa.int64()), ("stretch", pa.int64()), ("n", pa.int64()), ("size", pa.int32()), ("spread", pa.bool_()), ("part", pa.int64()), ("bytes", pa.binary())])
    with_bytes = keyed.join(asked, "text_key").select("text_key", "text", "asked").mapInArrow(
        read, "home bigint, stretch bigint, n bigint, size int, spread boolean, part bigint, bytes binary")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["home", "stretch", "first", "stop", "string", "known"]
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.bool_())

        def sorted_rows(rows: list[tuple]) -> pa.RecordBatch:
            found = list(zip(*_sorted_block(rows, length))) or [()] * len(names)
            return pa.record_batch([pa.array(c, t) for c, t in zip(found, types)], names)

        held, weight, before = [], 0, None
        listed = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (home, part), rows in groupby(listed, key=lambda row: (row[0], row[5])):
            if held and (weight > BLOCK_BYTES or home == before):
                yield sorted_rows(held)
                held, weight = [], 0
            different = {row[1]: (home, row[1], row[2], row[3], row[4], row[6]) for row in rows}
            held += different.values()
            weight += sum(len(row[5]) for row in different.values())
            before = home
        if held:
            yield sorted_rows(held)

    found = store_once(with_bytes.repartition("home", "part").sortWithinPartitions("home", "part")
                       .mapInArrow(sort, "home bigint, stretch bigint, first int, stop int, string binary, known boolean"), "repeated-strings")
    listed = found.where("string is not null")
    across = listed.groupBy("string").agg(F.count("*").alias("tasks")).where("tasks > 1").select("string")
    runs = (found.where("string is null").select("home", "stretch", F.col("first").alias("a"), F.col("stop").alias("b"))
            .union(listed.where("not known").join(across, "string").select("home", "stretch", "first", "stop")))
    spans = shared.join(runs, ["home", "stretch"]).select("text_key", (F.col("first") + F.col("a")).alias("first"), (F.col("first") + F.col("b")).alias("stop"))
    result = store_once(spans.groupBy("text_key").agg(F.collect_set(F.struct("first", "stop")).alias("runs")), "repeats")
    discard(shared, single, asked, found)
    return result


def remove_repeats(docs: DataFrame, text_col: str = "text", length: int = 200, crowd: int = CROWD) -> DataFrame:
    """Take out every byte that lies in a string of ``length`` bytes which also begins anywhere else.

    Both places lose the string, in one text or two, and all strings are judged on
    the texts as they came. Texts are compared as UTF-8 and may be cut within a
    character, so ``text_col`` becomes binary. Adds ``n_bytes`` (before) and
    ``removed``, the spans taken out, which replace columns of these names. A null
    text counts as empty. A row that repeats repeats its text, which both then lose.
    """
    if length < 16:
        raise ValueError("strings of under 16 bytes repeat everywhere")
    rest = docs.drop("n_bytes", "removed")
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = rest.withColumn(text_col, text).select(F.struct("*").alias("row"), _text_key(text).alias("key"))
    marked = rows.join(repeated_strings(docs, text_col, length, crowd).withColumnRenamed("text_key", "key"), "key", "left")
    columns = [*rest.columns, "n_bytes", "removed"]
    spans = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = dict(zip(columns, batch.column("row").flatten()))
            texts, sizes, removed = [], [], []
            for whole, runs in zip(own[text_col], batch.column("runs")):
                whole, kept, last, spans_here = whole.as_py(), [], 0, []
                for run in sorted((r["first"], r["stop"] + length - 1) for r in runs.as_py() or ()):
                    if spans_here and run[0] <= spans_here[-1]["stop"]:
                        spans_here[-1]["stop"] = max(spans_here[-1]["stop"], run[1])
                    else:
                        spans_here.append({"start": run[0], "stop": run[1]})
                for span in spans_here:
                    kept.append(whole[last: span["start"]])
                    last = span["stop"]
                texts.append(b"".join([*kept, whole[last:]]))
                sizes.append(len(whole))
                removed.append(spans_here)
            new = {text_col: pa.array(texts, pa.binary()), "n_bytes": pa.array(sizes, pa.int64()), "removed": pa.array(removed, spans)}
            yield pa.record_batch([(own | new)[c] for c in columns], columns)

    schema = rows.select("row.*").withColumns({"n_bytes": F.lit(0).cast("bigint"), "removed": F.array(F.struct(
        F.lit(0).cast("bigint").alias("start"), F.lit(0).cast("bigint").alias("stop")))}).schema
    return marked.select("row", "runs").mapInArrow(shortened, schema)


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each of the ``documents`` without the 200-byte strings that repeat, as counts and a hash."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    lengths = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span["stop"] - span["start"])
    return remove_repeats(docs).select("doc_id", "n_bytes", lengths.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                                       F.sha2("text", 256).alias("kept_sha256"))
