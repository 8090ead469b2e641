"""What sells, what it earns, and whether customers come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.operators.customers import PAID
from shoplytics.operators.purchases import quarter_key
from shoplytics.sources.exports import UNKNOWN

REPORT_KEYS = ["country", "category", "month"]


def year_month(ts: Column) -> Column:
    """Year and month as text that sorts by time, such as 2024-03."""
    return F.format_string("%04d-%02d", F.year(ts), F.month(ts))


def best_sellers(headers: DataFrame, catalog: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products of each category and quarter by items sold, with their rank in the quarter before.

    Items are counted per product and quarter before the catalog is joined, so a
    category that sells most is ranked from one row per product. ``previous_rank`` counts
    all products of the category and is null if the product had no sale in that quarter.
    Equal counts go by the smaller id.
    """
    ts = F.col("ts")
    sold = (headers.select(quarter_key(ts).alias("quarter"), (F.year(ts) * 4 + F.quarter(ts)).alias("quarter_no"), F.inline("items"))
                   .groupBy("quarter", "quarter_no", F.col("id").alias("item_id")).agg(F.count(F.lit(1)).alias("item_count")))
    products = catalog.select(F.col("id").alias("item_id"), "category", F.col("name").alias("product_name"))
    best = Window.partitionBy("quarter", "category").orderBy(F.desc("item_count"), "item_id")
    history = Window.partitionBy("category", "item_id").orderBy("quarter_no")
    follows = F.lag("quarter_no").over(history) == F.col("quarter_no") - 1
    return (sold.join(products, "item_id").withColumn("rank", F.row_number().over(best))
                .withColumn("previous_rank", F.when(follows, F.lag("rank").over(history)))
                .where(F.col("rank") <= top)
                .select("quarter", "category", "rank", "item_id", "product_name", "item_count", "previous_rank"))


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """How many customers of each first month buy again so many months later.

    ``purchases`` has ``user_id`` and ``ts``. A customer is reduced to the different
    months they bought in, however often they did.
    """
    month = (F.year("ts") * 12 + F.month("ts") - 1).alias("month")
    months = (purchases.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set(month).alias("months"))
                       .select(F.array_min("months").alias("first"), F.explode("months").alias("month")))
    active = months.groupBy("first", (F.col("month") - F.col("first")).alias("months_after")).agg(F.count(F.lit(1)).alias("active_count"))
    size = F.first("active_count").over(Window.partitionBy("first").orderBy("months_after"))  # all buy in their first month
    return (active.withColumn("cohort_size", size)
                  .select(F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
                          "months_after", "cohort_size", "active_count", (F.col("active_count") / F.col("cohort_size")).alias("retention")))


def revenue_report(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Items, quantities and revenue of paid purchases per country, category and month, with subtotals.

    ``purchases`` has ``country`` and priced items. An item without a price of its own
    has the catalog's. ``level`` names the last column a row groups by; the columns after it
    are null. The row for everything is there even without a sale.
    """
    items = (purchases.where(F.col("payment_status") == PAID)
                      .select("country", year_month(F.col("ts")).alias("month"), F.inline("items")).withColumnRenamed("id", "item_id"))
    products = catalog.select(F.col("id").alias("item_id"), "category", "price")
    price = F.coalesce("unit_price", "price", F.lit(0.0))
    monthly = (items.join(products, "item_id", "left").withColumn("category", F.coalesce("category", F.lit(UNKNOWN)))
                    .groupBy(*REPORT_KEYS).agg(F.count(F.lit(1)).alias("item_count"), F.sum("quantity").alias("quantity"),
                                               F.sum(F.col("quantity") * price).alias("revenue")))
    # A row without items gives the total something to add up; the other groups it makes are empty.
    nothing = monthly.sparkSession.range(1).select(*[F.lit(None).cast("string").alias(k) for k in REPORT_KEYS],
                                                   F.lit(0).cast("bigint"), F.lit(0).cast("bigint"), F.lit(0.0))
    names = F.array(*[F.lit(level) for level in ("all", *REPORT_KEYS)])
    grouped = F.lit(len(REPORT_KEYS)) - F.bit_count(F.grouping_id())
    return (monthly.union(nothing).rollup(*REPORT_KEYS)
                   .agg(F.element_at(names, (grouped + 1).cast("int")).alias("level"), *[F.sum(c).alias(c) for c in ("item_count", "quantity", "revenue")])
                   .where((F.col("item_count") > 0) | (F.col("level") == "all"))
                   .select("level", *REPORT_KEYS, "item_count", "quantity", "revenue"))
