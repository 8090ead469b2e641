"""Products to recommend, from what a customer and all others bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.session import materialize

#: Items of an average customer that count beside a customer's own.
COMMON_ITEMS = 40


def known_items(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each different catalog product of each purchase, with its category; purchases without a customer are left out."""
    products = catalog.select(F.col("id").alias("item_id"), "category")
    return (purchases.where(F.col("user_id").isNotNull())
                     .select("user_id", "ts", "row_no", F.explode(F.array_distinct("items.id")).alias("item_id")).join(products, "item_id"))


def last_purchases(items: DataFrame) -> DataFrame:
    """``row_no`` and customer of the last purchase of everyone with two or more."""
    return (items.groupBy("user_id").agg(F.min("row_no").alias("one"), F.max("row_no").alias("two"), F.max(F.struct("ts", "row_no")).alias("last"))
                 .where("one < two").select("user_id", "last.row_no"))


def recommend(items: DataFrame, catalog: DataFrame, common: int = COMMON_ITEMS, top: int = 10) -> DataFrame:
    """The ``top`` products for every customer of ``items``: ``user_id``, ``rank`` and ``item_id``.

    A product's chance is that of its category for the customer times that of the product
    within it. The customer's own categories count beside ``common`` items bought as all
    customers do, so newcomers get what sells best. Within a category, and among all
    products of categories new to the customer, the order is that of sales, so the best
    of each list are all that can be recommended. Equal chances go by the smaller id.
    """
    sold = items.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    products = catalog.select(F.col("id").alias("item_id"), "category").join(sold, "item_id", "left").fillna(0, "n")
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("less"), "item_id", "category"))), 1, top)
    lists = materialize(products.groupBy("category").agg(F.sum("n").alias("of_category"), best.alias("best")))
    total, overall = lists.agg(F.sum("of_category"), F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, top)).first()
    usual = common / max(total or 0, 1)

    def rated(products: Column, weight: Column | float) -> Column:
        return F.transform(products, lambda p: F.struct((p["less"] * weight).alias("less"), p["item_id"].alias("item_id")))

    best_of_all = F.array(*[F.struct(*map(F.lit, product)) for product in overall]).cast(lists.schema["best"].dataType)
    chosen = (items.groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("own")).join(lists, "category")
                   .groupBy("user_id").agg(F.flatten(F.collect_list(rated(F.col("best"), F.col("own") / F.col("of_category") + usual))).alias("known"),
                                           F.collect_set("category").alias("categories")))
    new = F.filter(best_of_all, lambda p: ~F.array_contains("categories", p["category"]))
    ranked = F.slice(F.sort_array(F.concat("known", rated(new, usual))), 1, top)
    return (chosen.select("user_id", F.posexplode(ranked).alias("at", "product"))
                  .select("user_id", (F.col("at") + 1).alias("rank"), "product.item_id"))


def tested_recommendations(items: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Recommendations for everyone with two or more purchases, and whether the last one holds any of them.

    The last purchases are held out: nothing is learned from them. The second table has
    ``user_id`` and ``hit``.
    """
    last = materialize(last_purchases(items))
    advice = materialize(recommend(items.join(last.select("row_no"), "row_no", "left_anti"), catalog).join(last.select("user_id"), "user_id", "left_semi"))
    bought = items.join(last.select("row_no"), "row_no", "left_semi").select("user_id", "item_id")
    hits = bought.join(advice, ["user_id", "item_id"], "left").groupBy("user_id").agg(F.count("rank").cast("boolean").alias("hit"))
    return advice, hits
