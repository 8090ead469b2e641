"""Repeated byte strings against a count of all strings. All texts are made up for the tests."""
from collections import Counter

import numpy as np
import pytest

from shoplytics.llm.repeats import remove_repeats, suffix_order


def plain_removal(texts, length):
    """What stays of each text, and the removed spans, from a count of all strings."""
    seen = Counter(text[i: i + length] for text in texts for i in range(len(text) - length + 1))
    for text in texts:
        gone = np.zeros(len(text) + 2, np.int8)
        for i in range(len(text) - length + 1):
            if seen[text[i: i + length]] > 1:
                gone[i + 1: i + 1 + length] = 1
        edges = np.flatnonzero(np.diff(gone)).tolist()
        yield bytes(b for b, g in zip(text, gone[1:]) if not g), list(zip(edges[::2], edges[1::2]))


def test_suffixes_are_in_order():
    random = np.random.default_rng(1)
    for letters in (1, 2, 3) * 30:
        texts = [bytes(random.integers(97, 97 + letters, random.integers(1, 30)).astype(np.uint8)) for _ in range(6)]
        groups, wanted = np.sort(random.integers(0, 3, 6)), np.array([random.integers(1, len(t) + 1) for t in texts])
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        plain = sorted((groups[k], t[i:] + b"\xff", begins[k] + i) for k, t in enumerate(texts) for i in range(wanted[k]))
        assert suffix_order(texts, wanted, groups)[1].tolist() == [at for *_, at in plain]


@pytest.mark.parametrize("crowd", [2000, 2])
def test_repeated_strings_are_removed(spark, crowd):
    random = np.random.default_rng(1)
    texts = ["".join(map(chr, random.integers(97, 100, random.integers(0, 300)))) for _ in range(40)]
    texts += [texts[i][5:90] + "é" + texts[i + 1][10:120] for i in range(20)]
    texts += [texts[0], texts[0], "a" * 150, "ab" * 80, "x" * 19, "long " + "".join(map(chr, random.integers(200, 900, 200_000))), None]
    docs = spark.createDataFrame([(i, t, i, i) for i, t in enumerate(texts)], "doc_id bigint, text string, runs int, key int")
    got = {r.doc_id: (bytes(r.text), [tuple(s) for s in r.removed], r.n_bytes, r.runs) for r in remove_repeats(docs, length=20, crowd=crowd).collect()}
    whole = [(t or "").encode() for t in texts]
    assert got == {i: (*found, len(whole[i]), i) for i, found in enumerate(plain_removal(whole, 20))}
    assert sum(len(spans) for _, spans, *_ in got.values()) > 50


def test_empty_table_stays_empty(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
