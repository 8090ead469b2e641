"""Recommendations against plain Python on made-up purchases."""

import datetime as dt
import random
from collections import Counter, defaultdict

from shoplytics.operators import recommend as V

DAY = dt.datetime(2024, 1, 1)


def plain(bought, category, common, top):
    """Every product rated for every customer."""
    sold, of_category = Counter(i for _, i in bought), Counter(category[i] for _, i in bought)
    own = defaultdict(Counter)
    for user, item in bought:
        own[user][category[item]] += 1
    return {user: sorted(category, key=lambda i: (-sold[i] * (own[user][category[i]] / max(of_category[category[i]], 1) + common / len(bought)), i))[:top] for user in own}


def purchases(spark, rows):
    schema = "row_no bigint, user_id bigint, ts timestamp_ntz, items array<struct<id:bigint>>"
    return spark.createDataFrame([(n, user, DAY + dt.timedelta(days=day), [(i,) for i in items]) for n, (user, day, items) in enumerate(rows)], schema)


def listed(advice):
    found = defaultdict(list)
    for row in sorted(advice.collect(), key=lambda r: (r.user_id, r.rank)):
        found[row.user_id].append(row.item_id)
        assert row.rank == len(found[row.user_id])
    return found


def test_recommendations_equal_a_full_rating(spark):
    rnd = random.Random(2)
    category = {i: "ABCD"[i % 4] for i in range(1, 30)}
    rows = [(rnd.choice([None, *range(12)]), rnd.randrange(9), [rnd.choice([None, 99, *range(1, 26)]) for _ in range(rnd.randrange(5))]) for _ in range(70)]
    catalog = spark.createDataFrame(list(category.items()), "id bigint, category string")
    known = [(n, user, day, set(items) & set(category)) for n, (user, day, items) in enumerate(rows) if user is not None]
    of_user = defaultdict(list)
    for n, user, day, items in known:
        if items:
            of_user[user].append((day, n, items))
    last = {user: max(held, key=lambda p: p[:2]) for user, held in of_user.items() if len(held) > 1}
    learned = [(user, i) for user, held in of_user.items() for day, n, items in held for i in items if user not in last or n != last[user][1]]

    items = V.known_items(purchases(spark, rows), catalog)
    advice, hits = V.tested_recommendations(items, catalog)
    expected = plain(learned, category, V.COMMON_ITEMS, 10)
    assert listed(advice) == {user: expected[user] for user in last}
    assert {r.user_id: r.hit for r in hits.collect()} == {user: bool(set(expected[user]) & items) for user, (_, _, items) in last.items()}


def test_few_sales_are_filled_from_the_catalog(spark):
    catalog = spark.createDataFrame([(i, "A" if i < 3 else "B") for i in range(1, 15)], "id bigint, category string")
    items = V.known_items(purchases(spark, [(1, 0, [5, 5])]), catalog)
    assert listed(V.recommend(items, catalog)) == {1: [5, 1, 2, 3, 4, 6, 7, 8, 9, 10]}


def test_nothing_bought(spark):
    catalog = spark.createDataFrame([], "id bigint, category string")
    assert V.recommend(V.known_items(purchases(spark, []), catalog), catalog).collect() == []
