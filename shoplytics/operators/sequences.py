"""Item sequences per user and ordered category pairs within 30 whole days.

Each user's items are ordered by ``(ts, row_no, pos)``. A pair (i, j) with i
before j counts when the elapsed time, floored to whole days, is at most 30,
i.e. ``ts_j < ts_i + 31 days``.

Both are running totals over all items in the order of user and time. The rows
are dealt to range partitions of that order, so a user with very many items, even
of one moment, covers several partitions. Totals are run within each partition,
and what a user has in earlier partitions is added from their sums.

Pairs are never enumerated. Every item adds one to its category when it is
bought and takes it away 31 days later. The running count of a category at an
item is then the number of earlier items that pair with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.session import store

WINDOW_DAYS = 31  # pairs count while the elapsed time is under 31 whole days
PART_ROWS = 1 << 20  # rows in one range partition, about
ORDER = ["ts", "row_no", "pos"]

_USER = ["_user", "_no_user"]  # equi-join key in which a null id is one user of its own


def _keyed(items: DataFrame, *columns: str | Column) -> DataFrame:
    return items.select(F.coalesce("user_id", F.lit(0)).alias("_user"), F.col("user_id").isNull().alias("_no_user"), *columns)


def _user_id() -> Column:
    return F.when(~F.col("_no_user"), F.col("_user")).alias("user_id")


def ordered_parts(rows: DataFrame, order: list[str], parts: int | None = None) -> DataFrame:
    """Deal rows to range partitions of ``order``, whose number each gets as ``_part``; ``parts`` fixes how many."""
    dealt = rows.repartitionByRange(parts, *order) if parts else rows.repartitionByRange(*order)
    return store(dealt.withColumn("_part", F.spark_partition_id()), "ordered-rows")


def _before(order: str, *keys: str):
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def user_sequence(items: DataFrame, parts: int | None = None) -> DataFrame:
    """Number each user's items from 1 in (ts, row_no, pos) order."""
    rows = ordered_parts(_keyed(items, *ORDER, "category"), [*_USER, *ORDER], parts)
    counts = rows.groupBy(*_USER, "_part").agg(F.count("*").alias("_n"))
    # Only the first user of a partition can have items in earlier ones: at most one row per partition.
    offsets = counts.select(*_USER, "_part", F.sum("_n").over(_before("_part", *_USER)).alias("_earlier")).where("_earlier > 0")
    within = Window.partitionBy(*_USER, "_part").orderBy(*ORDER)
    number = F.row_number().over(within) + F.coalesce("_earlier", F.lit(0))
    return (rows.join(F.broadcast(offsets), [*_USER, "_part"], "left")
            .select(_user_id(), number.cast("bigint").alias("seq_no"), *ORDER, "category"))


def _category_index(items: DataFrame) -> list[str]:
    """Distinct categories of the items (bounded by the catalog's categories)."""
    return sorted(r[0] for r in items.select("category").distinct().collect())


def pair_counts(items: DataFrame, per_user: bool = False, categories: list[str] | None = None,
                order: list[str] = ORDER, parts: int | None = None) -> DataFrame:
    """Ordered category pairs within 31 days, summed over users or per user.

    ``order`` starts with ``ts`` and puts every two items of a user in order.
    """
    spark, group = items.sparkSession, _USER if per_user else []
    cats = categories if categories is not None else _category_index(items)
    if not cats:
        return spark.createDataFrame([], ("user_id bigint, " if per_user else "") + "antecedent string, consequent string, pair_count bigint")
    # One row per category: its size is bounded by the catalog's category list.
    lookup = spark.createDataFrame(list(enumerate(cats)), "category_no int, category string")
    # Written once: both kinds of change read the items, and so does the search for the bounds of the partitions.
    named = store(_keyed(items, *order, "category").join(F.broadcast(lookup), "category").drop("category"), "sequence-items")
    # An item ends before another is bought in the same moment: exactly 31 days apart is no pair.
    changes = named.withColumn("_change", F.lit(1)).unionByName(
        named.withColumns({"_change": F.lit(-1), "ts": F.col("ts") + F.expr(f"INTERVAL {WINDOW_DAYS} DAYS")}))
    in_time = ["ts", "_change", *order[1:]]
    # More items make more partitions, not larger ones.
    parts = parts or max(spark.sparkContext.defaultParallelism, -(-2 * named.count() // PART_ROWS))
    rows = ordered_parts(changes, [*_USER, *in_time], parts)

    def per_category(value, name: str) -> list[Column]:
        return [value(F.when(F.col("category_no") == i, F.col("_change"))).alias(f"{name}{i}") for i in range(len(cats))]

    earlier = Window.partitionBy(*_USER, "_part").orderBy(*in_time).rowsBetween(Window.unboundedPreceding, -1)
    running = rows.select(*_USER, "category_no", "_change", *per_category(lambda x: F.sum(x).over(earlier), "n"))
    within = running.where("_change = 1").select(*group, "category_no", *[f"n{i}" for i in range(len(cats))])

    # A user's partitions are few; what is open from earlier ones meets each item of a later one.
    bought = [F.count_if((F.col("category_no") == i) & (F.col("_change") == 1)).alias(f"b{i}") for i in range(len(cats))]
    totals = rows.groupBy(*_USER, "_part").agg(*per_category(F.sum, "t"), *bought)
    before = _before("_part", *_USER)
    carried = totals.select("*", F.count("*").over(before).alias("_earlier"), *[F.sum(f"t{i}").over(before).alias(f"n{i}") for i in range(len(cats))])
    met = carried.where("_earlier > 0").select(*_USER, *[f"n{i}" for i in range(len(cats))], F.inline(F.array(
        *[F.struct(F.lit(i).alias("category_no"), F.col(f"b{i}").alias("_bought")) for i in range(len(cats))])))
    across = met.where("_bought > 0").select(*group, "category_no", *[(F.col(f"n{i}") * F.col("_bought")).alias(f"n{i}") for i in range(len(cats))])

    # Summed with all first categories side by side, and only then made one row per pair: few groups, held in memory once.
    summed = within.unionByName(across).groupBy(*group, "category_no").agg(*[F.sum(f"n{i}").cast("bigint").alias(f"n{i}") for i in range(len(cats))])
    total = summed.select(*group, F.col("category_no").alias("b"), F.inline(F.array(
        *[F.struct(F.lit(i).alias("a"), F.col(f"n{i}").alias("pair_count")) for i in range(len(cats))]))).where("pair_count > 0")
    first, second = (F.broadcast(lookup.toDF(number, name)) for number, name in (("a", "antecedent"), ("b", "consequent")))
    return total.join(first, "a").join(second, "b").select(*([_user_id()] if per_user else []), "antecedent", "consequent", "pair_count")


def sequential_patterns(items: DataFrame) -> DataFrame:
    """(antecedent, consequent, pair_count) over all users."""
    return pair_counts(items)


def per_user_sequence_counts(items: DataFrame) -> DataFrame:
    """(user_id, antecedent, consequent, pair_count)."""
    return pair_counts(items, per_user=True)


def top_sequences(patterns: DataFrame, n: int = 10) -> DataFrame:
    w = Window.orderBy(F.desc("pair_count"), "antecedent", "consequent")
    return (patterns.orderBy(F.desc("pair_count"), "antecedent", "consequent").limit(n)
                    .withColumn("rank", F.row_number().over(w).cast("int"))
                    .select("rank", "antecedent", "consequent", "pair_count"))
