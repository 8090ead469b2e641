"""Customer grades, next categories and related products against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

from shoplytics.operators import baskets as B
from shoplytics.operators import customers as C
from shoplytics.operators import purchases as P
from shoplytics.operators.ordering import late_rows, row_fingerprint

DAY = dt.datetime(2024, 1, 1)


def test_grades_count_the_strictly_worse(spark):
    rnd = random.Random(3)
    rows = []  # made-up items: (user, pos, ts, status, price)
    for user in range(37):
        for _ in range(rnd.choice([1, 1, 1, 2, 9])):
            ts = DAY + dt.timedelta(days=rnd.randrange(20))
            rows += [(user, pos, ts, C.PAID, float(rnd.randrange(4))) for pos in range(rnd.randint(1, 3))]
    rows += [(None, 0, DAY, C.PAID, 1.0), (99, 0, DAY, "已取消", 1.0)]
    items = spark.createDataFrame(rows, "user_id bigint, pos int, ts timestamp_ntz, payment_status string, price double")
    got = C.customer_value(items).collect()
    assert len(got) == 37
    for value, score in (("last_purchase", "recency_score"), ("purchase_count", "frequency_score"), ("spend", "spend_score")):
        for r in got:
            worse = sum(other[value] < r[value] for other in got)
            assert r[score] == 1 + 5 * worse // len(got)
    of_user = [r for r in rows if r[0] == 5]
    five = next(r for r in got if r.user_id == 5)
    assert (five.last_purchase, five.purchase_count, five.spend) == (
        max(r[2] for r in of_user), sum(r[1] == 0 for r in of_user), sum(r[4] for r in of_user))


def test_no_customers(spark):
    items = spark.createDataFrame([], "user_id bigint, pos int, ts timestamp_ntz, payment_status string, price double")
    assert C.customer_value(items).collect() == []


def test_repeated_rows_are_one_purchase(spark):
    doc = '{"purchase_date": "2024-01-01", "categories": "A,B", "items": [{"id": 1}]}'
    rows = [(0, 1, None, "x", float("nan"), doc), (1, 1, None, "x", float("nan"), doc),
            (2, 1, "x", None, float("nan"), doc), (3, 1, "null", "x", float("nan"), doc)]
    df = spark.createDataFrame(rows, "row_no bigint, id bigint, a string, b string, income double, purchase_history string")
    got = C.distinct_purchases(df, texts=("categories",))
    assert sorted((r.row_no, r.categories) for r in got.collect()) == [(0, "A,B"), (2, "A,B"), (3, "A,B")]


def test_fingerprint_keeps_microseconds(spark):
    times = [(dt.datetime(2024, 1, 1, 0, 0, 0, micro),) for micro in (1, 2)]
    df = spark.createDataFrame(times, "t timestamp_ntz")
    assert df.select(row_fingerprint(["t"])).distinct().count() == 2


def test_held_out_purchases_teach_nothing(spark):
    rows = [(1, 0, "A"), (1, 1, "A"), (1, 2, "B"), (1, 3, "B"), (1, 4, "C"), (2, 5, "B"), (2, 6, "D"), (3, 7, "E")]

    def predicted(rows):
        df = spark.createDataFrame([(u, DAY + dt.timedelta(days=n), n, c) for u, n, c in rows],
                                   "user_id bigint, ts timestamp_ntz, row_no bigint, category string")
        return {r.user_id: (r.actual_category, r.predicted_category) for r in C.tested_next_categories(df).collect()}

    assert predicted(rows) == {1: ("C", "B"), 2: ("D", "B")}
    changed = [(u, n, "A" if n in (4, 6, 7) else c) for u, n, c in rows]
    assert predicted(changed) == {1: ("A", "B"), 2: ("A", "B")}


def headers(spark, baskets):
    rows = [(i, "card" if i % 2 else "cash", "已退款" if i % 3 == 0 else C.PAID, [(x,) for x in b])
            for i, b in enumerate(baskets)]
    return spark.createDataFrame(rows, "row_no bigint, payment_method string, payment_status string, items array<struct<id:bigint>>")


def test_bought_together_equals_pair_count(spark):
    rnd = random.Random(4)
    baskets = [[rnd.choice([None, *range(9)]) for _ in range(rnd.randint(0, 6))] for _ in range(60)]
    known = set(range(8))
    pairs = Counter((a, b) for basket in baskets for a in set(basket) & known for b in set(basket) & known if a != b)
    partners = defaultdict(list)
    for (a, b), n in pairs.items():
        partners[a].append((-n, b))
    expected = {(a, rank, b, -n) for a, found in partners.items() for rank, (n, b) in enumerate(sorted(found)[:3], 1)}
    catalog = spark.createDataFrame([(i,) for i in known], "id bigint")
    got = P.bought_together(headers(spark, baskets), catalog, top=3)
    assert {tuple(r) for r in got.collect()} == expected


def test_method_refund_rates(spark):
    got = P.method_refund_rates(headers(spark, [[1, 2], [3], [], [4], [5, 6, 7]]))
    assert {tuple(r) for r in got.collect()} == {("cash", 2 / 5, 2, 5), ("card", 0.5, 1, 2)}


def test_pair_lift(spark):
    rows = [(DAY.date(), c) for c in (["A", "B"], ["A", "B"], ["A"], ["C"])] + [(dt.date(2024, 4, 1), ["A", "C"])]
    got = B.pair_lift_by_quarter(spark.createDataFrame(rows, "day date, categories array<string>"))
    assert {tuple(r) for r in got.collect()} == {("2024-Q1", "A", "B", 4, 3, 2, 2, 4 / 3), ("2024-Q2", "A", "C", 1, 1, 1, 1, 1.0)}


def test_late_rows_across_blocks(spark):
    rnd = random.Random(6)
    rows = [(n, n % 5, DAY + dt.timedelta(days=rnd.choice([0, 0, 0, -19, -20, -90, -401]), hours=rnd.randrange(24)))
            for n in sorted(rnd.sample(range(400), 150))]
    expected = set()
    for i, (n, user, ts) in enumerate(rows):
        later = max(t for _, _, t in rows[max(i - 1, 0):i] + rows[i + 1:i + 2])
        if 20 <= (later - ts).days <= 400:
            expected.add((n, user, ts, later, (later - ts).days))
    df = spark.createDataFrame(rows, "row_no bigint, user_id bigint, ts timestamp_ntz")
    assert {tuple(r) for r in late_rows(df, block_rows=7).collect()} == expected


def test_an_empty_column_or_another_order_makes_no_new_row(spark):
    rows = spark.createDataFrame([(1, "x", None)], "a int, b string, c string")
    assert rows.select(row_fingerprint(["a", "b"])).union(rows.select(row_fingerprint(["c", "b", "a"]))).distinct().count() == 1
