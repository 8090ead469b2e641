import datetime as dt

from pyspark.sql import functions as F

from shoplytics.operators import purchases as P

CATALOG = [(1, 10, "A", 100.0), (2, 11, "B", 6000.0), (3, 10, "C", None), (4, None, "D", 1.0),
           (5, 12, None, 5000.0)]


def catalog(spark):
    from shoplytics.sources.exports import UNKNOWN
    raw = spark.createDataFrame(CATALOG, "entry_no bigint, id bigint, category string, price double")
    return (raw.where("id is not null").groupBy("id")
               .agg(F.max_by(F.struct("category", "price"), "entry_no").alias("e"))
               .select("id", F.coalesce("e.category", F.lit(UNKNOWN)).alias("category"),
                       F.coalesce("e.price", F.lit(0.0)).alias("price")))


def shoppers(spark):
    # Made-up purchase documents with odd rows: bad JSON, missing dates,
    # non-object items, text ids and a null user id.
    rows = [
        (1, 0, '{"items": [{"id": 10}, {"id": 11, "qty": 2}, 7, {"sku": 1}, {"id": null}, {"id": "10"}],'
               ' "payment_method": "card", "payment_status": "已退款", "purchase_date": "2024-01-01 10:00:00"}'),
        (1, 1, '{"items": [{"id": 12}], "purchase_date": "2024/03/31"}'),
        (2, 2, '{"items": [{"id": 99}], "payment_method": null, "purchase_date": "2024-13-01"}'),
        (None, 3, '{"items": [{"id": 11}], "payment_method": 5, "purchase_date": "2024-07-01T00:00:00+08:00"}'),
        (3, 4, "{'items': [{'id': 10}], 'purchase_date': '2024-01-01'}"),
        (3, 5, '{"items": [{"id": 10}], "purchase_date": "2024-01-01"} x'),
        (4, 6, None),
    ]
    return spark.createDataFrame(rows, "id bigint, row_no bigint, purchase_history string")


def test_items(spark):
    items = P.purchase_items(P.purchase_headers(shoppers(spark)), catalog(spark))
    got = {(r.row_no, r.pos): (r.user_id, r.row_no, r.pos, r.item_id, r.category, r.price, r.payment_method,
                               r.payment_status) for r in items.collect()}
    assert got == {(t[1], t[2]): t for t in [
        (1, 0, 0, 10, "C", 0.0, "card", "已退款"), (1, 0, 1, 11, "B", 6000.0, "card", "已退款"),
        (1, 0, 2, None, "未知", 0.0, "card", "已退款"),
        (1, 1, 0, 12, "未知", 5000.0, "未知", "未知"),
        (None, 3, 0, 11, "B", 6000.0, "未知", "未知"),
    ]}
    ts = {r.row_no: r.ts for r in items.collect()}
    assert ts[3] == dt.datetime(2024, 7, 1) and ts[1] == dt.datetime(2024, 3, 31)


def test_counts(spark):
    items = P.purchase_items(P.purchase_headers(shoppers(spark)), catalog(spark))
    rates = {r.category: (r.refund_count, r.total_count) for r in P.refund_rates(items).collect()}
    assert rates == {"C": (1, 1), "B": (1, 2), "未知": (1, 2)}
    hv = {r.payment_method: r.item_count for r in P.high_value_payments(items).collect()}
    assert hv == {"card": 1, "未知": 1}
    q = {(r.quarter, r.category): r.item_count for r in P.quarterly_categories(items).collect()}
    assert q[("2024-Q1", "未知")] == 2 and q[("2024-Q3", "B")] == 1
    m = {(r.month, r.category) for r in P.monthly_categories(items).collect()}
    assert ("2024-3", "未知") in m
    wd = {r.weekday for r in P.weekday_categories(items).collect()}
    assert wd == {0, 6}  # 2024-01-01 is a Monday, 2024-03-31 a Sunday
    matrix = P.period_matrix(P.weekday_categories(items), "weekday", list(range(7)))
    row = {r.category: r for r in matrix.collect()}["B"]
    assert row["0"] == 2 and row["1"] is None


def test_counting_high_prices_never_broadcasts_the_items(spark):
    items = P.purchase_items(P.purchase_headers(shoppers(spark)), catalog(spark))
    plan = P.high_value_payments(items)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftOuter" in plan and "Join Inner" not in plan


def test_purchases_of_some_users_are_chosen_after_decoding(spark):
    users = spark.createDataFrame([(1,)], "user_id bigint")
    chosen = P.purchases_of(P.purchase_headers(shoppers(spark)), users)
    assert sorted(r.row_no for r in chosen.collect()) == [0, 1]
    plan = chosen._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftSemi") < plan.index("md5(")
