"""Baskets: the sets of items that itemset mining counts.

A basket is a key plus a sorted, duplicate-free ``array<string>``. Sorting is
by code point (Spark's binary string order), so equal sets are equal arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.operators.purchases import REFUND_STATUSES, quarter_key
from shoplytics.session import materialize


def _as_set(c):
    return F.array_sort(F.collect_set(c))


def category_baskets(items: DataFrame) -> DataFrame:
    """Categories per user and calendar day; purchases of one day merge."""
    return (items.groupBy("user_id", F.to_date("ts").alias("day"))
                 .agg(_as_set(F.col("category")).alias("categories")))


def payment_baskets(items: DataFrame) -> DataFrame:
    """``<payment method>_<category>`` tokens per user over all time."""
    token = F.concat(F.col("payment_method"), F.lit("_"), F.col("category"))
    return items.groupBy("user_id").agg(_as_set(token).alias("tokens"))


def refund_baskets(items: DataFrame, statuses=REFUND_STATUSES) -> DataFrame:
    """Refunded categories per user and calendar day."""
    return category_baskets(items.where(F.col("payment_status").isin(*statuses)))


def pair_lift_by_quarter(baskets: DataFrame) -> DataFrame:
    """How much more often two categories share a day's basket than chance, per quarter.

    Equal baskets of a quarter are counted first, so pairs are made once per
    different set of categories. Lift 1 means independent.
    """
    sets = materialize(baskets.groupBy(quarter_key(F.col("day")).alias("quarter"), "categories")
                       .agg(F.count(F.lit(1)).alias("n")))
    total = sets.groupBy("quarter").agg(F.sum("n").alias("basket_count"))
    single = (sets.select("quarter", F.explode("categories").alias("category"), "n")
                  .groupBy("quarter", "category").agg(F.sum("n").alias("count")))
    pairs = (sets.select("quarter", "n", "categories", F.posexplode("categories").alias("at", "category_a"))
                 .select("quarter", "n", "category_a",
                         F.explode(F.slice("categories", F.col("at") + 2, F.size("categories"))).alias("category_b"))
                 .groupBy("quarter", "category_a", "category_b").agg(F.sum("n").alias("pair_count")))
    for side in ("a", "b"):
        pairs = pairs.join(single.select("quarter", F.col("category").alias(f"category_{side}"),
                                         F.col("count").alias(f"{side}_count")), ["quarter", f"category_{side}"])
    lift = (F.col("pair_count").cast("double") * F.col("basket_count")
            / (F.col("a_count").cast("double") * F.col("b_count")))
    return pairs.join(total, "quarter").select("quarter", "category_a", "category_b", "basket_count", "a_count",
                                               "b_count", "pair_count", lift.alias("lift"))


def basket_vocabulary(baskets: dict[str, DataFrame]) -> DataFrame:
    """Per basket kind, each distinct item and the number of baskets holding it.

    ``baskets`` maps a kind to a DataFrame whose single array column holds the
    items (set semantics, so each basket counts an item once).
    """
    out = None
    for kind, df in baskets.items():
        arr = [f.name for f in df.schema.fields if f.dataType.typeName() == "array"][0]
        part = (df.select(F.explode(arr).alias("item"))
                  .groupBy("item").agg(F.count(F.lit(1)).alias("basket_count"))
                  .select(F.lit(kind).alias("kind"), "item", "basket_count"))
        out = part if out is None else out.unionByName(part)
    return out
