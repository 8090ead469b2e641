"""Pair counts and sequence numbers against a brute-force enumeration."""

import datetime as dt
import random

import pytest

from shoplytics.operators import sequences
from shoplytics.operators.sequences import ORDER, ordered_parts, pair_counts, top_sequences, user_sequence

SCHEMA = "user_id bigint, row_no bigint, pos int, ts timestamp_ntz, category string"


def make_items(seed):
    rnd = random.Random(seed)
    base = dt.datetime(2023, 1, 1)
    rows = []
    row_no = 0
    for _ in range(150):
        user = rnd.choice([1, 2, 3, None, 10])
        ts = base + dt.timedelta(days=rnd.randint(0, 120), seconds=rnd.choice([0, 3600, 86399]))
        for pos in range(rnd.randint(1, 4)):
            rows.append((user, row_no, pos, ts, rnd.choice(["a", "b", "c"])))
        row_no += 1
    # Edge pairs: exactly 31 days apart (excluded), 30 days 23 hours (included).
    t0 = dt.datetime(2024, 1, 1, 12)
    rows += [(7, 1000, 0, t0, "x"), (7, 1001, 0, t0 + dt.timedelta(days=31), "y"),
             (8, 1002, 0, t0, "x"), (8, 1003, 0, t0 + dt.timedelta(days=30, hours=23), "y")]
    return rows


def brute(rows, per_user):
    out = {}
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], []).append(r)
    for user, its in by_user.items():
        its.sort(key=lambda r: (r[3], r[1], r[2]))
        for i in range(len(its)):
            for j in range(i + 1, len(its)):
                if its[j][3] - its[i][3] < dt.timedelta(days=31):
                    key = (user, its[i][4], its[j][4]) if per_user else (its[i][4], its[j][4])
                    out[key] = out.get(key, 0) + 1
    return out


@pytest.mark.parametrize("parts", [None, 7])
def test_pairs_match_brute_force(spark, parts):
    rows = make_items(3)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.antecedent, r.consequent): r.pair_count for r in pair_counts(df, parts=parts).collect()}
    assert got == brute(rows, False)
    assert ("x", "y") in got and got[("x", "y")] == 1
    got_u = {(r.user_id, r.antecedent, r.consequent): r.pair_count
             for r in pair_counts(df, per_user=True, parts=parts).collect()}
    assert got_u == brute(rows, True)


def test_user_sequence(spark):
    rows = make_items(4)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.row_no, r.pos): r.seq_no for r in user_sequence(df).collect()}
    exp = {}
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], []).append(r)
    for its in by_user.values():
        its.sort(key=lambda r: (r[3], r[1], r[2]))
        for i, r in enumerate(its, 1):
            exp[(r[1], r[2])] = i
    assert got == exp


def test_one_user_of_one_moment_covers_several_parts(spark):
    midnight = dt.datetime(2023, 5, 1)
    rows = [(1, n, pos, midnight, "abc"[(n + pos) % 3]) for n in range(200) for pos in range(2)] + [(2, 900, 0, midnight, "a")]
    df = spark.createDataFrame(rows, SCHEMA)
    sizes = [r["count"] for r in ordered_parts(df, ["user_id", *ORDER], 6).groupBy("_part").count().collect()]
    assert len(sizes) >= 5 and max(sizes) < 150
    assert {(r.antecedent, r.consequent): r.pair_count for r in pair_counts(df, parts=6).collect()} == brute(rows, False)
    numbers = {(r.row_no, r.pos): r.seq_no for r in user_sequence(df, parts=6).collect()}
    assert numbers == {(900, 0): 1} | {(n, pos): 2 * n + pos + 1 for n in range(200) for pos in range(2)}


def test_top_sequences_break_ties_by_name(spark):
    pairs = spark.createDataFrame([("b", "a", 5), ("a", "c", 5), ("a", "b", 5), ("c", "c", 9), ("d", "d", 1)],
                                  "antecedent string, consequent string, pair_count bigint")
    assert [tuple(r) for r in top_sequences(pairs, 3).collect()] == [(1, "c", "c", 9), (2, "a", "b", 5), (3, "a", "c", 5)]


def test_numbering_never_broadcasts_the_items(spark):
    items = spark.createDataFrame(make_items(1), SCHEMA)
    plan = user_sequence(items, parts=5)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftOuter" in plan and "Join Inner" not in plan


def test_pairs_are_summed_before_they_become_rows(spark):
    plan = pair_counts(spark.createDataFrame(make_items(1), SCHEMA), per_user=True)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Aggregate")  # the last step comes first


def test_more_items_make_more_parts(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(sequences, "PART_ROWS", 50)
    monkeypatch.setattr(sequences, "ordered_parts", lambda rows, order, parts: asked.append(parts) or ordered_parts(rows, order, parts))
    rows = make_items(2)
    assert {(r.antecedent, r.consequent): r.pair_count for r in pair_counts(spark.createDataFrame(rows, SCHEMA)).collect()} == brute(rows, False)
    assert asked == [-(-2 * len(rows) // 50)]


def test_ordered_rows_are_kept_by_column(spark):
    rows = ordered_parts(spark.createDataFrame(make_items(1), SCHEMA), ["user_id", *ORDER], 3)
    assert all(name.endswith(".parquet") for name in rows.inputFiles()) and rows.inputFiles()
