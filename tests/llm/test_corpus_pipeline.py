"""The stages from raw documents to packed sequences. All texts are made up for the tests."""
import hashlib

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars int"


def words(seed, n=60):
    return " ".join(hashlib.md5(f"{seed}-{i}".encode()).hexdigest()[:6] for i in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels for 300 short posts, every third an insult, and one benchmark item."""
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id bigint, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, words("item"))], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], COLUMNS)


def test_toxic_documents_go(spark, folder):
    docs = table(spark, [(i, f"{words(i, 9)} {'moron' if i % 3 == 0 else 'friend'}") for i in range(400)] + [(900, None), (901, ""), (None, "my friend")])
    left = pipeline.drop_toxic(spark, docs, folder)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i in range(400) if i % 3} | {900, 901, None}


def test_repeated_lines_stay_once(spark, folder):
    line = "a line that three documents hold"
    docs = table(spark, [(i, f"{words(i, 3)}\n{line}") for i in range(3)] + [(None, line)])
    left = {r.doc_id: (r.text, r.n_chars) for r in pipeline.drop_repeated_lines(spark, docs, folder).collect()}
    assert [line in left[i][0] for i in (0, 1, 2, None)] == [False, False, True, True]
    assert all(n == len(text) for text, n in left.values())


def test_one_of_each_group_of_copies_stays(spark, folder):
    docs = table(spark, [(5, words("a")), (3, words("a").upper()), (4, words("b")), (4, words("b")), (None, words("c")), (None, words("a"))])
    left = pipeline.keep_one_of_similar(spark, docs, folder).collect()
    assert sorted((r.doc_id or 0) for r in left) == [0, 0, 3, 4]


def test_documents_with_test_items_go(spark, folder):
    leaked = f"{words('x')} {words('item')} {words('y')}"
    docs = table(spark, [(1, leaked), (2, words("z")), (None, leaked), (None, words("w")), (3, None)])
    left = pipeline.drop_contaminated(spark, docs, folder).collect()
    assert sorted((r.doc_id or 0) for r in left) == [0, 2, 3]


def test_every_document_is_packed(spark, folder, tmp_path):
    docs = table(spark, [(i, f"{words(i)} kind friend") for i in range(40)] + [(50, None), (51, words("item"))])
    labels, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("labels", "benchmark"))
    for name, rows in (("documents", docs), ("labels", labels.where("toxic = 0")), ("benchmark", items)):
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    packed = pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*range(40), 50}
    assert len({r.sequence_id for r in packed}) == -(-sum(r.length for r in packed) // 2048)
