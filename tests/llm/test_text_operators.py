"""Text operators on small tables. All texts, pages and messages are made up for the tests."""
import hashlib
import os
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shoplytics.llm.components import connected_components
from shoplytics.llm.contamination import find_contamination
from shoplytics.llm.language import fit_languages, identify_language
from shoplytics.llm.lines import dedup_lines
from shoplytics.llm.packing import best_fit_decreasing, pack
from shoplytics.llm.quotes import link_quotations
from shoplytics.llm.simhash import fingerprint_links, near_duplicates
from shoplytics.llm.tokens import TextEncoder
from shoplytics.llm.toxicity import fit_toxicity, score_toxicity
from shoplytics.llm.vectors import near_duplicate_vectors
from shoplytics.llm.warc import read_bundles, write_bundles
from shoplytics.llm.wavelet import WaveletMatrix, read_token_shards, write_token_shards

ODD = ["", None, "a", "  x  y ", "It's  \n\n odd\t text ", "Éa ß Σας　x", "x\x1cy \x0bz", "word " * 3000, "see <|endoftext|> here", "<|endoftext|>", "<|endoftext|",
       "a\0b cd e\0", "ab, .x . 1. a1. we'll stop! \u0301x e\u0301", "ΑΣ ΑΣ. İx ﬁ ½. ²"]


def groups_of(ids, links):
    """Smallest id reachable from each id, by repeated merging."""
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id bigint, text string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    ids, bounds = TextEncoder(path, remember=3).encode(pa.array(ODD))
    for text, a, b in zip(ODD, bounds, bounds[1:]):
        assert ids[a:b].tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    assert got == {i: c for i, c in groups_of({i for pair in links for i in pair}, links).items() if i != c}
    assert connected_components(spark.createDataFrame([], "x bigint, y bigint")).count() == 0


def test_fingerprint_links_join_all_near_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.integers(-2**63, 2**63, 20)
    fps = list({int(np.int64(c) ^ np.int64(sum(1 << int(b) for b in random.choice(63, 2, False)))) for c in centres for _ in range(12)} | {0})
    near = [(i, j) for i, j in combinations(range(len(fps)), 2) if ((fps[i] ^ fps[j]) & (2**64 - 1)).bit_count() <= 3]
    table = spark.createDataFrame(list(enumerate(fps)), "id bigint, fp bigint")
    for crowded in (1000, 3):
        found = [(r.a, r.b) for r in fingerprint_links(table, 3, crowded).collect()]
        assert groups_of(range(len(fps)), found) == groups_of(range(len(fps)), near)


def test_near_duplicates_link_texts_without_words(spark):
    got = {r.doc_id: r.component_id for r in near_duplicates(texts(spark, [None, "b c d e", "", "B  C d\te"])).collect()}
    assert got == {0: 0, 1: 1, 2: 0, 3: 1}
    assert near_duplicates(texts(spark, [])).count() == 0


def test_repeated_lines_stay_in_the_last_document(spark):
    line = "A line that many documents repeat"
    docs = texts(spark, [f"one\n{line}", f"{line.upper()} \n{line}\ntwo", f" {line}", None, "short\nshort"]).selectExpr("*", "1 AS n_lines", "2 AS key")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in dedup_lines(docs).collect()}
    assert got == {0: ("one", 2, 1), 1: ("two", 3, 2), 2: (f" {line}", 1, 0), 3: ("", 1, 0), 4: ("short\nshort", 2, 0)}
    assert dedup_lines(docs.limit(0)).count() == 0


def test_vector_links_equal_all_pairs(spark):
    random = np.random.default_rng(5)
    base = random.normal(size=(30, 8))
    vectors = [v + random.normal(scale=0.06, size=8) for v in base for _ in range(10)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors + vectors[:20])]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [1.0, None] * 4, 1), (903, [float("nan")] * 8, 0), (904, rows[0][1], None), (905, [1.0, 2.0], 0), (906, [], 1)]
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.equal.outer(*[np.array([r[2] for r in rows])] * 2)) & ~np.eye(len(rows), dtype=bool)
    group = groups_of(range(len(rows)), np.argwhere(near).tolist())
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect()}
    assert near.sum() > 500
    assert got == {i: (int(near[i].sum()), group[i], group[i] == i) for i in range(len(rows))} | {r[0]: (0, r[0], True) for r in odd}
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_bin():
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    bins, offsets = best_fit_decreasing(lengths, 100)
    room = []  # plain search over all open bins
    for item in np.argsort(-lengths, kind="stable"):
        fitting = [r for r in room if r >= lengths[item]]
        tightest = min(fitting) if fitting else 100
        if fitting:
            room.remove(tightest)
        assert offsets[item] == 100 - tightest
        room.append(tightest - lengths[item])
    assert len(set(bins)) == len(room) and max(np.bincount(bins, lengths)) <= 100


def test_pack_keeps_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, 60)] * 3 + [(2, 40)] * 3, "doc_id bigint, length bigint")
    assert pack(rows, 100).select("sequence_id").distinct().count() == 3
    assert pack(rows.limit(0), 100).count() == 0


def test_wavelet_matrix_answers_like_the_array():
    ids = np.random.default_rng(1).integers(0, 300, 3000).astype(np.uint32)
    matrix = WaveletMatrix.build(ids, 9)
    assert (matrix.to_ids() == ids).all() and all(matrix.access(i) == ids[i] for i in range(0, 3000, 37))
    for token in (0, 5, 299):
        where = np.flatnonzero(ids == token)
        assert [matrix.select(token, k) for k in range(len(where))] == where.tolist()
        assert matrix.count(token, 100, 2000) == ((where >= 100) & (where < 2000)).sum()


def test_token_files_give_the_ids_back(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shards = write_token_shards(texts(spark, ODD), scratch, path, end_id=2, shard_tokens=10)
    whole, start = Tokenizer.from_file(path), 0
    for row, text in zip(sorted(read_token_shards(shards).collect()), ODD):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_archives_give_the_pages_back(spark, scratch):
    pages = [(1, "http://a b\n", "x\r\n\r\ny"), (2, None, None), (3, "u", "x\r\n\r\ny"), (4, "u", ""), (5, "u", "é" * 300_000)]
    frames = write_bundles(spark.createDataFrame(pages, "page_id bigint, url string, html string"), scratch, min_revisit_bytes=1)
    got = {r.page_id: (r.record_type, r.refers_to, bytes(r.payload).decode(), r.payload_bytes) for r in read_bundles(frames).collect()}
    size = [len((p[2] or "").encode()) for p in pages]
    assert got == {1: ("response", None, pages[0][2], size[0]), 2: ("response", None, "", 0), 3: ("revisit", 1, "", size[2]),
                   4: ("response", None, "", 0), 5: ("response", None, pages[4][2], size[4])}


def test_copied_and_edited_items_are_found(spark):
    words = [hashlib.md5(str(i).encode()).hexdigest()[:6] for i in range(400)]
    item = words[:40]
    edited = [w if i % 6 else "changed" for i, w in enumerate(item)]
    docs = [words[100:200] + item + words[200:250], words[100:150] + edited, words[100:300], item[:20] + words[100:150]]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (10, "?")], "item_id bigint, text string")
    found = {r.doc_id: r for r in find_contamination(texts(spark, [" ".join(d) for d in docs] + [None, ""]), benchmark).collect()}
    assert set(found) == {0, 1}
    assert (found[0].item_id, found[0].score, found[0].first_word, found[0].last_word) == (7, 1.0, 100, 139)
    assert find_contamination(texts(spark, ["a b c"]), benchmark.limit(0)).count() == 0
    for kind in ("int", "string"):
        other = benchmark.withColumn("item_id", benchmark["item_id"].cast(kind))
        assert {str(r.item_id) for r in find_contamination(texts(spark, [" ".join(docs[0])]), other).collect()} == {"7"}


def test_toxicity_learns_from_labels(spark):
    filler = "the of and to in is on by at it".split()
    docs = texts(spark, [f"{filler[i % 10]} {filler[i % 7]} {'moron' if i % 3 == 0 else 'friend'}" for i in range(300)] + [None])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    rows = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert all((r.toxicity >= 0.7) == (r.doc_id % 3 == 0) for r in rows if r.text)
    assert all(0 <= r.toxicity <= 1 for r in score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).collect())


def test_toxicity_learns_words_that_are_toxic_only_together(spark):
    # Made-up posts: "moron" is toxic alone, "vermin" only beside "martians".
    marks = {"moron": 5, "martians": 3, "vermin": 19}
    held = [{word for word, every in marks.items() if i % every == 0} for i in range(2000)]
    toxic = ["moron" in words or {"martians", "vermin"} <= words for words in held]
    docs = texts(spark, [" ".join(["some", "post", *sorted(words)]) for words in held])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id bigint, toxic int")
    assert [r.toxicity >= 0.7 for r in sorted(score_toxicity(docs, fit_toxicity(docs, labels)).collect())] == toxic


def test_unknown_words_are_told_by_their_letters(spark):
    known = spark.createDataFrame([(1, "the weather thing", "en"), (2, "über schöne mädchen", "de"), (3, "x", None)], "doc_id bigint, text string, lang string")
    rows = identify_language(texts(spark, ["the", "schönes", "weathering", None, "12 !"]), fit_languages(known)).collect()
    assert [r.lang_pred for r in sorted(rows)] == ["en", "de", "en", "und", "und"]


def test_quotations_lead_to_the_message_answered(spark):
    mails = [("c", 1, "Shall we meet?\nBring the plan."), ("c", 2, "Yes.\n\nAnn wrote:\n> shall  we meet?"), ("c", 3, "Fine\n> Yes.\n> > Shall we meet?"),
             ("c", 4, "Which plan?\n> Bring the plan."), ("c", 5, None), ("d", 6, "> Shall we meet?"), (None, 7, "alone"), ("c", 3, "Fine\n> Yes.")]
    rows = link_quotations(spark.createDataFrame(mails, "conv_id string, turn int, text string")).collect()
    got = {(r.turn, r.text, r.reply_to, r.thread, r.depth) for r in rows}
    assert len(rows) == 8
    assert got == {(1, mails[0][2], None, 1, 0), (2, "Yes.\n", 1, 1, 1), (3, "Fine", 2, 1, 2), (4, "Which plan?", 1, 1, 1),
                   (5, "", None, 5, 0), (6, "", None, 6, 0), (7, "alone", None, 7, 0)}


def test_a_repeated_passage_leads_to_its_latest_writer(spark):
    # Made-up thread; the last two numbers lie far from the others.
    mails = [(1, "Today?"), (2, "Yes.\n> Today?"), (3, "Good.\n> Yes."), (4, "Yes.\n> Good."), (5, "Fine.\n> Yes."), (6, "Yes.\n> Yes."), (5000, "Late.\n> Yes."), (9000, "> Good.")]
    rows = link_quotations(spark.createDataFrame([("c", *mail) for mail in mails], "conv_id string, turn int, text string")).collect()
    assert {r.turn: r.reply_to for r in rows} == {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 4, 5000: 6, 9000: 3}
