"""Text operators against plain versions of the same rules. All texts are made up for the tests."""
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from shoplytics.llm.contamination import find_contamination
from shoplytics.llm.language import fit_languages
from shoplytics.llm.lines import dedup_lines
from shoplytics.llm.packing import pack, pack_documents
from shoplytics.llm.quotes import link_quotations
from shoplytics.llm.simhash import near_duplicates
from shoplytics.llm.vectors import near_duplicate_vectors

WHITE = " \t\n\x0b\x0c\r"


def texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id bigint, text string")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def copy_score(item, text):
    """Best local alignment by the full table: 1 for a word that agrees, less for every edit."""
    best, before = 0.0, [0.0] * (len(text) + 1)
    for word in item:
        row = [0.0]
        for j, other in enumerate(text):
            row.append(max(0.0, before[j] + (1 if word == other else -0.5), before[j + 1] - 0.5, row[j] - 1))
        best, before = max(best, *row), row
    return best


def test_every_copy_that_aligns_is_found(spark):
    draw, serial = random.Random(2), iter(range(10**6))
    items = [[f"w{next(serial)}" for _ in range(size)] for size in (3, 4, 5, 6, 7, 10, 15, 20, 22, 40) for _ in range(2)]
    docs, expected = [], set()
    for number in range(900):
        which = number % len(items)
        copy = list(items[which])
        for _ in range(draw.randrange(len(copy) // 2 + 2)):
            place = draw.randrange(len(copy) + 1)
            copy[place:place + draw.choice([0, 0, 0, 1])] = draw.choice([[], [f"x{next(serial)}"], [f"x{next(serial)}"]])
        docs.append([f"x{next(serial)}" for _ in range(30)] + copy + [f"x{next(serial)}" for _ in range(30)])
        needed = len(items[which]) * (0.7 if len(items[which]) >= 6 else 1)
        if copy_score(items[which], docs[-1]) >= needed - 1e-6:
            expected.add((number, which))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in find_contamination(texts(spark, [" ".join(d) for d in docs]), benchmark).collect()}
    assert 100 < len(expected) < 800 and found == expected


def test_short_items_and_scripts_without_spaces(spark):
    benchmark = spark.createDataFrame([(1, "今天天气很好,我们去公园。"), (2, "Yes, sir!"), (3, "ราคาเท่าไร")], "item_id bigint, text string")
    docs = ["她说:今天天气很好,我们去公园。然后走了。", "今天天气不错。", "yes sir", "Oh yes sir", "ถามว่าราคาเท่าไรครับ", "12"]
    assert {(r.doc_id, r.item_id) for r in find_contamination(texts(spark, docs), benchmark).collect()} == {(0, 1), (2, 2), (4, 3)}


def test_lines_equal_a_plain_search(spark):
    draw = random.Random(4)
    stock = ["", "short", "A line that is long enough", "a LINE that is long enough\t", "é" * 19 + "X", "ÉÉ" * 10, "\x0b twenty characters ok \r", "x" * 19]
    docs = [None, ""] + ["\n".join(draw.choices(stock + [f"A line of its own, number {i}"], k=draw.randrange(1, 9))) for i in range(60)]
    holders = defaultdict(set)
    for number, text in enumerate(docs):
        for line in (text or "").split("\n"):
            holders[lowered(line.strip(WHITE))].add(number)
    expected = {}
    for number, text in enumerate(docs):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key := lowered(x.strip(WHITE))) < 20 or len(holders[key]) < 3 or max(holders[key]) == number]
        expected[number] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in dedup_lines(texts(spark, docs)).collect()} == expected


def test_fingerprints_equal_plain_counts(spark):
    docs = [None, "", "one", "One\x0btwo", "É é ÉE e\x85f g", "a b c a b c a b c d", " ".join(str(i * i) for i in range(300)), "a b c a b c a b c d"]
    rows = texts(spark, docs).union(texts(spark, docs[:1]).selectExpr("CAST(NULL AS bigint)", "text"))
    got = {r.doc_id: r for r in near_duplicates(rows).collect() if r.doc_id is not None}
    for number, text in enumerate(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text or ""))
        shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert got[number].fp % 2**64 == expected
    assert got[7].component_id == 5 and got[1].component_id == 0


@pytest.mark.parametrize("capacity", [8, 2048])
def test_packed_pieces_cover_every_document(spark, capacity):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs, whole = [None, "", "a few words", "many words " * 40, "many words " * 40, "end <|endoftext|> mark"], Tokenizer.from_file(path)
    rows = pack_documents(texts(spark, docs), path, capacity).collect()
    for number, text in enumerate(docs):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected = {(at // capacity, at, len(ids[at: at + capacity]), zlib.crc32(ids[at: at + capacity].tobytes())) for at in range(0, len(ids), capacity)}
        assert {(r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == number} == expected
    filled = defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for places in filled.values():
        ends = np.cumsum([0] + [length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= capacity


def test_columns_with_clashing_names_stay(spark):
    names = ["g", "n", "group", "number", "keys", "loser", "_group", "id", "key", "line"]
    extra = [f"'{name}' AS {name}" for name in names]
    mails = spark.createDataFrame([("c", 1, "Shall we?"), ("c", 2, "Yes.\n> Shall we?")], "conv_id string, turn int, text string").selectExpr("*", *extra)
    docs = texts(spark, ["one\ntwo", None]).selectExpr("*", *extra)
    lengths = docs.selectExpr("*", "CAST(5 AS bigint) AS length")
    for result in (link_quotations(mails), dedup_lines(docs), pack(lengths, 10)):
        rows = result.collect()
        assert len(rows) == 2 and all(row[name] == name for row in rows for name in names)


def test_vectors_that_share_an_id_all_stay(spark):
    rows = [(1, [1.0, 0.0], 0), (1, None, 0), (2, [1.0, 0.01], 0), (None, [1.0, 0.0], 0)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id or -1, r.n_links) for r in got) == [(-1, 0), (1, 0), (1, 1), (2, 1)]


def test_a_known_word_is_counted_in_every_language(spark):
    docs = [(1, "aa aa bb bb cc", "x"), (2, "cc", "y")]
    model = fit_languages(spark.createDataFrame(docs, "doc_id bigint, text string, lang string"), known_terms=1)
    assert set(model.tables[0]) == {"aa", "cc"}
    # One more than the count, against all words, the different ones and one more.
    assert model.tables[0]["cc"].tolist() == pytest.approx([np.log(2 / 9), np.log(2 / 3)])
