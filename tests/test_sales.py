"""Revenue with subtotals, best sellers and returning customers on made-up purchases."""

import datetime as dt
from collections import defaultdict

from shoplytics.operators import sales as S
from shoplytics.operators.customers import PAID, distinct_purchases

CATALOG = "id bigint, category string, price double"


def priced(spark, rows):
    """Purchases of made-up export rows (country, date, status, items as JSON), repeated rows counted once."""
    docs = [(n, 1, country, f'{{"purchase_date": "{day}", "payment_status": "{status}", "items": {items}}}')
            for n, (country, day, status, items) in enumerate(rows)]
    df = spark.createDataFrame(docs, "row_no bigint, id bigint, country string, purchase_history string")
    return distinct_purchases(df, keep=("country",), priced=True)


def test_revenue_adds_up_at_every_level(spark):
    rows = [("X", "2024-01-05", PAID, '[{"id": 7, "qty": 2, "unit_price": 3.5}, {"id": 8}]'),
            ("X", "2024-01-05", PAID, '[{"id": 7, "qty": 2, "unit_price": 3.5}, {"id": 8}]'),  # a double load
            ("X", "2024-02-01", PAID, '[{"id": 8, "qty": "3", "unit_price": "1"}, {"id": 8, "qty": 0}, {"id": 8, "qty": 2.5}]'),
            (None, "2024-02-01", PAID, '[{"id": "text", "qty": 4, "unit_price": 1}, {"id": 99}, {"id": null}, 5]'),
            ("X", "2024-02-01", "已取消", '[{"id": 8}]')]
    catalog = spark.createDataFrame([(7, "A", 1.0), (8, "B", 10.0)], CATALOG)
    items = [("X", "A", "2024-01", 2, 3.5), ("X", "B", "2024-01", 1, 10.0), *[("X", "B", "2024-02", 1, 10.0)] * 3,
             (None, "未知", "2024-02", 4, 1.0), (None, "未知", "2024-02", 1, 0.0)]
    expected = defaultdict(lambda: [0, 0, 0.0])
    for country, category, month, quantity, price in items:
        for key in (("month", country, category, month), ("category", country, category, None), ("country", country, None, None), ("all", None, None, None)):
            expected[key] = [a + b for a, b in zip(expected[key], (1, quantity, quantity * price))]
    got = S.revenue_report(priced(spark, rows), catalog).collect()
    assert len(got) == len(expected)
    assert {tuple(r)[:4]: list(r)[4:] for r in got} == expected


def test_no_revenue_is_one_row_of_zeros(spark):
    got = S.revenue_report(priced(spark, []), spark.createDataFrame([], CATALOG)).collect()
    assert [tuple(r) for r in got] == [("all", None, None, None, 0, 0, 0.0)]


def test_rank_before_counts_all_products_and_skips_no_quarter(spark):
    sold = {"2023-12-31": {1: 1, 2: 3, 3: 2}, "2024-01-01": {1: 5, 2: 1, 9: 7}, "2024-07-01": {1: 1}}  # 9 is in no catalog
    rows = [(dt.datetime.fromisoformat(day), [(item,)] * n) for day, counts in sold.items() for item, n in counts.items()]
    headers = spark.createDataFrame(rows, "ts timestamp_ntz, items array<struct<id:bigint>>")
    catalog = spark.createDataFrame([(1, "A", "one"), (2, "A", None), (3, "A", "three")], "id bigint, category string, name string")
    assert {tuple(r) for r in S.best_sellers(headers, catalog, top=2).collect()} == {
        ("2023-Q4", "A", 1, 2, None, 3, None), ("2023-Q4", "A", 2, 3, "three", 2, None),
        ("2024-Q1", "A", 1, 1, "one", 5, 3), ("2024-Q1", "A", 2, 2, None, 1, 1), ("2024-Q3", "A", 1, 1, "one", 1, None)}


def test_cohorts_count_calendar_months(spark):
    days = [(1, "2023-12-31"), (1, "2024-01-01"), (1, "2024-01-31"), (2, "2023-12-01"), (3, "2024-02-01"), (None, "2023-01-01")]
    purchases = spark.createDataFrame([(user, dt.datetime.fromisoformat(day)) for user, day in days], "user_id bigint, ts timestamp_ntz")
    assert {tuple(r) for r in S.cohort_retention(purchases).collect()} == {
        ("2023-12", 0, 2, 2, 1.0), ("2023-12", 1, 2, 1, 0.5), ("2024-02", 0, 1, 1, 1.0)}
