"""Ranked search against a plain scorer. All texts are made up for the tests."""
import math
import re
from collections import Counter

import numpy as np
import pytest

from shoplytics.llm import search
from shoplytics.llm.search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def counted(text):
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def plain_ranks(docs, items, top=10):
    """Every document scored for every item, in plain integers."""
    held = [(doc_id, counted(text)) for doc_id, text in docs]
    sizes = [c.total() for _, c in held if c]
    holders = Counter(term for _, c in held for term in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c in held:
            if not c:
                continue
            norm = 10 + 90 * c.total() * len(sizes) // sum(sizes)
            scores.append((-sum(math.floor(1000 * math.log((2 * len(sizes) + 2) / (2 * holders[t] + 1)))
                                * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * norm)) for t in counted(text) if t in c), doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1) if score]
    return sorted(rows)


@pytest.mark.parametrize("width, slice_docs", [(1024, 2048), (4, 7)])
def test_ranks_equal_a_plain_scorer(spark, monkeypatch, width, slice_docs):
    # Few sketch coordinates give loose bounds, small slices carry the score to reach along.
    monkeypatch.setattr(search, "SKETCH_WIDTH", width)
    monkeypatch.setattr(search, "SLICE_DOCS", slice_docs)
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in range(60)] + ["Été", "日本語", "DON'T", "a_b"]
    docs = [(i, " ".join(random.choice(words, random.integers(1, 40)))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "!?"), (1003, docs[0][1]), (1004, "w1 " * 5000)]
    items = [(i, " ".join(random.choice(words, 6))) for i in range(12)] + [(90, None), (91, ""), (92, "nowhere"), (93, "W1 w1")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS item", "2 AS score", "3 AS rank")
    queries = spark.createDataFrame(items + items[:1], "item_id int, text string")
    got = rank_documents(table, queries, block_items=5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_ranks(docs, items)


def test_empty_tables_have_no_ranks(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    for some, asked in ((docs.limit(0), queries), (docs, queries.limit(0))):
        assert rank_documents(some, asked).count() == 0
