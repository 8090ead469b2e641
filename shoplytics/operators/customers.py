"""What each customer is worth to the shop, and what category they buy next."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.dates import wallclock_seconds
from shoplytics.operators.ordering import row_fingerprint
from shoplytics.operators.purchases import purchase_headers
from shoplytics.operators.quantiles import order_statistics
from shoplytics.session import materialize

PAID = "已支付"  # "paid"
GRADES = 5


def distinct_purchases(df: DataFrame, texts: tuple[str, ...] = (), keep: tuple[str, ...] = (), priced: bool = False) -> DataFrame:
    """Purchases of an export; rows equal in all stored columns count once, as the first of them.

    ``df`` has ``row_no`` and the stored columns. Only the decoded purchase is
    shuffled, under the fingerprint of its row. ``texts``, ``keep`` and ``priced`` add
    what they add to :func:`purchase_headers`.
    """
    stored = [c for c in df.columns if c not in ("file_path", "row_index", "row_no")]
    headers = purchase_headers(df.withColumn("_row", row_fingerprint(stored)), keep=("row_no", "_row", *keep),
                               texts=texts, priced=priced)
    rest = [c for c in headers.columns if c not in ("row_no", "_row")]
    return (headers.groupBy("_row").agg(F.min("row_no").alias("row_no"), F.first(F.struct(*rest)).alias("_p"))
                   .select("row_no", "_p.*"))


def customer_value(items: DataFrame) -> DataFrame:
    """Last purchase, number of purchases, spend and their grades for each paying customer.

    A grade is 1 + floor(5 w / n), w being how many of the n customers are strictly
    worse. It follows from the four values at the fifths of all customers, so
    customers are not sorted.
    """
    paid = items.where((F.col("payment_status") == PAID) & F.col("user_id").isNotNull())
    customers = materialize(paid.groupBy("user_id").agg(
        F.max("ts").alias("last_purchase"),
        F.count_if(F.col("pos") == 0).alias("purchase_count"),  # every purchase with items has one at 0
        F.round(F.sum("price"), 2).alias("spend")))
    measures = {"recency_score": wallclock_seconds(F.col("last_purchase")),
                "frequency_score": F.col("purchase_count").cast("double"), "spend_score": F.col("spend")}
    fifths = [Fraction(k, GRADES) for k in range(1, GRADES)]
    limits = order_statistics(customers.select(*[v.alias(name) for name, v in measures.items()]), list(measures),
                              fifths, lambda n, share: [-int(-n * share // 1) - 1])

    def grade(name: str) -> Column:
        above = [F.when(measures[name] > limit, 1).otherwise(0) for f in fifths for limit in limits[name, f][1]]
        return sum(above, F.lit(1)).cast("int").alias(name)

    return customers.select("*", *[grade(name) for name in measures])


def _favourites(purchases: DataFrame) -> DataFrame:
    """Each customer's most frequent category; equal ones by how common they are among all customers."""
    counts = purchases.groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("n"))
    common = counts.groupBy("category").agg(F.sum("n").alias("of_all"))
    # The least (-n, -of_all, category) is the greatest count, ties as described, then by name.
    return (counts.join(common, "category").groupBy("user_id")
                  .agg(F.min(F.struct(-F.col("n"), -F.col("of_all"), F.col("category").alias("category"))).alias("best"))
                  .select("user_id", F.col("best.category").alias("predicted_category")))


def purchase_categories(purchases: DataFrame) -> DataFrame:
    """Customer, time, input order and main category (before the first comma) of each purchase that has one."""
    main = F.substring_index("categories", ",", 1)
    return (purchases.where(F.col("user_id").isNotNull()).select("user_id", "ts", "row_no", main.alias("category"))
                     .where(F.col("category") != ""))


def next_categories(purchases: DataFrame) -> DataFrame:
    """The expected next category of each customer, learned from all their purchases.

    People mostly return to the category they buy most. Where several are equally
    frequent, the one that all customers buy more often is likelier.
    """
    return _favourites(purchases)


def tested_next_categories(purchases: DataFrame) -> DataFrame:
    """Prediction and truth for the last purchase of each customer with two or more.

    The last purchases are held out: nothing is learned from them.
    """
    last = (purchases.groupBy("user_id").agg(F.max(F.struct("ts", "row_no", "category")).alias("last"))
                     .select("user_id", F.col("last.row_no").alias("last_row"), F.col("last.category").alias("actual_category")))
    earlier = purchases.join(last.select(F.col("last_row").alias("row_no")), "row_no", "left_anti")
    return last.join(_favourites(earlier), "user_id").select("user_id", "actual_category", "predicted_category")
