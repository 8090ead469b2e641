import pytest
from pyspark.sql import functions as F

from shoplytics.operators import cleaning as C
from shoplytics.operators import quality as Q

SCHEMA = ("id bigint, user_name string, fullname string, email string, age int, income double, "
          "gender string, purchase_history string, login_history string, file_path string, row_index bigint")


def table(spark):
    # Made-up user rows with repeats, null keys, NaN income and broken JSON.
    nan = float("nan")
    rows = [
        (1, "u1", "F1", "a@x", 20, 1.0, "女", '{"a": 1}', '{"login_count": 3}', "f1", 0),
        (2, "u1", "F1", "a@x", 30, 2.0, " 女", "{'a': 1}", "3", "f1", 1),
        (3, None, None, None, 150, 3.0, None, None, None, "f1", 2),
        (4, None, None, None, -1, 10.0, "M", '{"a": 1} x', "", "f2", 0),
        (5, "u2", "F2", "NOAT", None, nan, "女", "[]", None, "f2", 1),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_outlier_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "income double")
    r = Q.outlier_stats(df, ["income"]).first()
    assert (r.q1, r.q3, r.lower_fence, r.upper_fence, r.outlier_count, r.outlier_pct) == \
        (1.75, 4.75, -2.75, 9.25, 1, 20.0)


def test_checks(spark):
    df = table(spark)
    assert Q.duplicate_stats(df).first().duplicate_count == 2
    occ = {(r.id, r.occurrence) for r in Q.duplicate_rows(df).collect()}
    assert occ == {(2, 2), (4, 2)}
    assert Q.range_check(df).first().invalid_count == 2
    assert Q.email_check(df).first().invalid_count == 3
    assert {r.gender for r in Q.value_domain(df).collect()} == {"女", " 女", "M"}
    js = {r.column_name: r.invalid_count for r in Q.json_check(df).collect()}
    assert js == {"purchase_history": 2, "login_history": 1}
    miss = {r.column_name: r.null_count for r in Q.missing_values(df).collect()}
    assert miss["income"] == 1 and miss["user_name"] == 2 and "id" not in miss
    report = {(r["check"], r["column_name"]): r["count"] for r in Q.quality_report(df).collect()}
    assert report[("rows", None)] == 5 and report[("duplicate", None)] == 2
    assert report[("gender_values", None)] == 3


def test_dedupe_is_idempotent(spark):
    df = table(spark)
    once = C.dedupe(df)
    assert sorted(r.id for r in once.collect()) == [1, 3, 5]
    assert sorted(r.id for r in C.dedupe(once).collect()) == [1, 3, 5]


def test_missing_reasons(spark):
    df = table(spark)
    got = {r.reason: r.row_count for r in C.missing_required_rows(df).collect()}
    assert got == {"income": 1, "login_history": 1, "purchase_history": 0, "kept": 3}
    assert sum(got.values()) == 5


def test_sparse_threshold_is_strict(spark):
    rows = [(i, None if i == 0 else "x") for i in range(10)]
    df = spark.createDataFrame(rows, "id bigint, v string").withColumn("file_path", F.lit("f"))
    got = {r.column_name: r.dropped for r in C.sparse_columns(df, 0.1).collect()}
    assert got == {"id": False, "v": False}


def test_clean_audit_reconciles(spark):
    df = table(spark)
    rows, audit = C.clean(df)
    a = {(r.step, r.metric, r.column_name): r.value for r in audit.collect()}
    removed = sum(v for (s, m, c), v in a.items() if m == "rows_removed")
    assert a[("shape", "rows_before", None)] - removed == a[("shape", "rows_after", None)]
    assert a[("shape", "rows_after", None)] == rows.count()
    assert a[("deleted", "deleted", None)] == 1.0
