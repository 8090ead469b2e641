"""Costly inputs are computed once, however many steps read them."""

import datetime as dt

import pytest

from shoplytics.operators.baskets import pair_lift_by_quarter
from shoplytics.operators.purchases import purchase_headers, purchase_items
from shoplytics.operators.sequences import pair_counts
from shoplytics.plans import distributions, patterns, segments

DAY = dt.datetime(2024, 1, 1)
ITEMS = [(n % 4, n, 0, DAY + dt.timedelta(days=n), "card", "已退款", "ABC"[n % 3]) for n in range(24)]
ITEM_SCHEMA = "user_id bigint, row_no bigint, pos int, ts timestamp_ntz, payment_method string, payment_status string, category string"


def counted(df):
    """``df`` and an accumulator of how many of its rows were computed."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch
    return df.mapInArrow(count, df.schema), seen


def test_sequences_compute_items_once(spark):
    items, seen = counted(spark.createDataFrame(ITEMS, ITEM_SCHEMA))
    assert pair_counts(items, categories=["A", "B", "C"]).collect()
    assert seen.value == len(ITEMS)


def test_pair_lift_computes_baskets_once(spark):
    baskets, seen = counted(spark.createDataFrame([(DAY, ["A", "B"]), (DAY, ["A"])], "day timestamp_ntz, categories array<string>"))
    assert [r.lift for r in pair_lift_by_quarter(baskets).collect()] == [1.0]
    assert seen.value == 2


def test_items_decode_each_purchase_once(spark):
    # Made-up purchase.
    rows = spark.createDataFrame([(1, '{"purchase_date": "2024-01-02", "items": [{"id": 7}, {"id": "7"}, {"id": null}, 7]}')], "id bigint, purchase_history string")
    items = purchase_items(purchase_headers(rows), spark.createDataFrame([(7, "A", 1.0)], "id bigint, category string, price double"))
    assert sorted((r.pos, r.ts, r.category) for r in items.collect()) == [(0, dt.datetime(2024, 1, 2), "A"), (1, dt.datetime(2024, 1, 2), "未知")]
    plan = items._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("try_make_timestamp_ntz"), plan.count("isVariantNull")) == (1, 1)


@pytest.mark.parametrize("listing", [patterns.top_itemsets, patterns.itemset_listing, patterns.rule_listing])
def test_listings_compute_items_once(spark, monkeypatch, listing):
    items, seen = counted(spark.createDataFrame(ITEMS, ITEM_SCHEMA))
    monkeypatch.setattr(patterns.T, "items", lambda *args, **kwargs: items)
    listing(spark, "").collect()
    assert seen.value == len(ITEMS)


def made_up_shoppers(spark):
    rows = [(n, 20 + n, 1000.0 * n, "女", '{"items": [{"id": 1}], "avg_price": %d}' % n,
             '{"avg_session_duration": %d, "login_count": %d}' % (n, n)) for n in range(1, 9)]
    return counted(spark.createDataFrame(rows, "id bigint, age int, income double, gender string, purchase_history string, login_history string"))


def test_segment_share_reads_the_export_once(spark, monkeypatch):
    rows, seen = made_up_shoppers(spark)
    monkeypatch.setattr(segments.T, "shoppers", lambda *args, **kwargs: rows)
    assert segments.segment_share(spark, "").first().total_count == 8
    assert seen.value == 8


def test_distributions_read_the_export_once_for_measures_and_once_for_genders(spark, monkeypatch):
    rows, seen = made_up_shoppers(spark)
    monkeypatch.setattr(distributions.T, "shoppers", lambda *args, **kwargs: rows)
    monkeypatch.setattr(distributions.T, "legacy", lambda *args, **kwargs: rows.limit(0))
    assert distributions.distribution_job(spark, "").count() > 0
    assert seen.value <= 16
