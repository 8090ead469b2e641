"""Purchases flattened into catalog-enriched items, and the counts over them.

Every purchase analysis starts from one fact table with one row per purchased
item::

    items(user_id bigint, row_no bigint, pos int, ts timestamp_ntz,
          payment_method string, payment_status string,
          item_id bigint, category string, price double)

It is produced by one narrow stage (decode JSON, explode items) plus a join
with the catalog, and every count below is a map-side-combined aggregate of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.bind import let, select_once
from shoplytics.functions.dates import parse_wallclock
from shoplytics.functions.json import as_integer, as_number, as_text, strict_object, variant_is_null
from shoplytics.functions.stats import ratio
from shoplytics.session import materialize
from shoplytics.sources.exports import UNKNOWN

REFUND_STATUSES = ("已退款", "部分退款")  # "refunded", "partly refunded"
FOCUS_CATEGORY = "电子产品"  # "electronics": focus item of the rule filter
HIGH_PRICE = 5000.0


def purchase_headers(df: DataFrame, col: str = "purchase_history", user_col: str = "id",
                     unknown: str = UNKNOWN, keep: tuple[str, ...] = ("row_no",),
                     texts: tuple[str, ...] = (), priced: bool = False) -> DataFrame:
    """One row per valid purchase with method, status, time and its kept items.

    A purchase is a row whose purchase document is a strict JSON object (or a
    decoded struct) with a readable ``purchase_date``; other rows are dropped
    from every purchase analysis. ``items`` keeps the elements that are
    objects with a non-null id, as ``struct<id bigint>`` (null id when the id
    is not an integer); ``item_slots`` is the raw length of ``items``. Columns
    named in ``keep`` are carried along; ``texts`` names further text fields of
    the purchase document to return. With ``priced`` an item also has its
    ``quantity`` (1 unless a whole number above 0 is stated) and its
    ``unit_price`` (null unless stated as a number).
    """
    extra = [c for c in keep if c in df.columns]
    user = F.col(user_col).cast("bigint").alias("user_id")
    if df.schema[col].dataType.typeName() == "struct":
        s = F.col(col)
        raw_items = s["items"]
        unpriced = [F.lit(1).cast("bigint").alias("quantity"), F.lit(None).cast("double").alias("unit_price")] if priced else []
        kept = F.transform(F.filter(raw_items, lambda e: e.isNotNull() & e["id"].isNotNull()),
                           lambda e: F.struct(e["id"].cast("bigint").alias("id"), *unpriced))
        staged = df.select(user, *extra,
                           F.when(s.isNotNull(), s["purchase_date"].cast("string")).alias("_date"),
                           s["payment_method"].cast("string").alias("_method"),
                           s["payment_status"].cast("string").alias("_status"),
                           F.coalesce(F.size(raw_items), F.lit(0)).alias("_slots"),
                           kept.alias("_items"), *[s[t].cast("string").alias(t) for t in texts])
    else:
        # Parse once, then read fields from the materialized struct: each
        # stage is a separate projection so the JSON text is decoded once.
        # The validity filter below must not be pushed beneath the decode.
        wanted = ["id", "qty", "unit_price"] if priced else ["id"]
        kinds = dict.fromkeys(["purchase_date", "payment_method", "payment_status", *texts], "variant")
        kinds["items"] = f"array<struct<{', '.join(f'{w}: variant' for w in wanted)}>>"
        fields = select_once(df, [user, *extra], {"_obj": strict_object(col, kinds)})
        present = F.filter("_obj.items", lambda e: e["id"].isNotNull() & ~variant_is_null(e["id"]))

        def item(e: Column) -> Column:
            if not priced:
                return F.struct(as_integer(e["id"]).alias("id"))
            quantity = let(as_integer(e["qty"]), lambda n: F.when(n > 0, n).otherwise(1))
            return F.struct(as_integer(e["id"]).alias("id"), quantity.alias("quantity"), as_number(e["unit_price"]).alias("unit_price"))
        staged = fields.select("user_id", *extra, *[as_text(F.col(f"_obj.{t}")).alias(t) for t in texts],
                               as_text(F.col("_obj.purchase_date")).alias("_date"),
                               as_text(F.col("_obj.payment_method")).alias("_method"),
                               as_text(F.col("_obj.payment_status")).alias("_status"),
                               F.coalesce(F.size("_obj.items"), F.lit(0)).alias("_slots"),
                               F.transform(present, item).alias("_items"))
    # The filter on the time must not read it a second time.
    stamped = select_once(staged, [c for c in staged.columns if c != "_date"], {"ts": parse_wallclock("_date")})
    return (stamped.where(F.col("ts").isNotNull())
                   .select("user_id", *extra, *texts, "ts",
                           F.coalesce("_method", F.lit(unknown)).alias("payment_method"),
                           F.coalesce("_status", F.lit(unknown)).alias("payment_status"),
                           F.col("_slots").cast("int").alias("item_slots"),
                           F.coalesce("_items", F.array().cast(staged.schema["_items"].dataType)).alias("items")))


def purchases_of(headers: DataFrame, users: DataFrame) -> DataFrame:
    """The purchases whose ``user_id`` is one of ``users``.

    The id is a generated column, which the join cannot pass. Pushed below the
    decoding, it would shuffle the purchase documents instead of what is read from them.
    """
    decoded = select_once(headers, [c for c in headers.columns if c != "user_id"], {"user_id": F.col("user_id")})
    return decoded.join(users.select("user_id"), "user_id", "left_semi")


def enrich_items(items: DataFrame, catalog: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """Left join items to the catalog on item id; misses get 未知 and price 0.

    The catalog holds one row per product and does not grow with the number
    of users. The join strategy is left to the planner: with adaptive
    execution it becomes a broadcast hash join only when the measured catalog
    size is under ``spark.sql.autoBroadcastJoinThreshold``, and a (skew-split)
    sort-merge join otherwise.
    """
    cat = catalog.select(F.col("id").alias("item_id"), F.col("category").alias("_cat"),
                         F.col("price").alias("_price"))
    return (items.join(cat, "item_id", "left")
                 .withColumn("category", F.coalesce("_cat", F.lit(unknown)))
                 .withColumn("price", F.coalesce("_price", F.lit(0.0)))
                 .drop("_cat", "_price"))


def purchase_items(headers: DataFrame, catalog: DataFrame, unknown: str = UNKNOWN) -> DataFrame:
    """One row per kept item of each purchase, ``pos`` numbering them from 0."""
    keep = [c for c in ("user_id", "row_no", "ts", "payment_method", "payment_status")
            if c in headers.columns]
    # Purchases without items are filtered out before the explode, which must not decode the items a second time.
    decoded = select_once(headers, keep, {"items": F.col("items")})
    flat = (decoded.select(*keep, F.posexplode("items").alias("pos", "item"))
                   .select(*keep, F.col("pos").cast("int").alias("pos"),
                           F.col("item.id").alias("item_id")))
    out = enrich_items(flat, catalog, unknown)
    order = [c for c in ("user_id", "row_no", "pos", "ts", "payment_method", "payment_status",
                         "item_id", "category", "price") if c in out.columns]
    return out.select(*order)


# --- counts over items --------------------------------------------------------

def quarter_key(ts: Column) -> Column:
    return F.format_string("%d-Q%d", F.year(ts), F.quarter(ts))


def month_key(ts: Column) -> Column:
    return F.format_string("%d-%d", F.year(ts), F.month(ts))


def weekday_key(ts: Column) -> Column:
    """Day of the week of the wall-clock time, Monday 0 to Sunday 6."""
    return F.weekday(ts)


def quarterly_categories(items: DataFrame) -> DataFrame:
    return (items.groupBy(quarter_key(F.col("ts")).alias("quarter"), "category")
                 .agg(F.count(F.lit(1)).alias("item_count")))


def monthly_categories(items: DataFrame) -> DataFrame:
    return (items.groupBy(month_key(F.col("ts")).alias("month"), "category")
                 .agg(F.count(F.lit(1)).alias("item_count")))


def weekday_categories(items: DataFrame) -> DataFrame:
    return (items.groupBy(weekday_key(F.col("ts")).cast("int").alias("weekday"), "category")
                 .agg(F.count(F.lit(1)).alias("item_count")))


def period_counts(items: DataFrame) -> DataFrame:
    """Quarter, month and weekday counts in one pass (long form).

    Each item is expanded into its three period keys before one aggregate, so
    the item table is scanned once for all three groupings.
    """
    ts = F.col("ts")
    periods = F.array(
        F.struct(F.lit("quarter").alias("period_type"), quarter_key(ts).alias("period")),
        F.struct(F.lit("month").alias("period_type"), month_key(ts).alias("period")),
        F.struct(F.lit("weekday").alias("period_type"), weekday_key(ts).cast("string").alias("period")))
    return (items.select(F.inline(periods), "category")
                 .groupBy("period_type", "period", "category")
                 .agg(F.count(F.lit(1)).alias("item_count")))


def calendar_periods(counts: DataFrame, period_col: str) -> list:
    """Periods present in ``counts`` in calendar order (a small driver-side list)."""
    values = [r[0] for r in counts.select(period_col).distinct().collect()]
    if period_col == "weekday":
        return sorted(values)

    def key(v: str):
        year, rest = v.split("-", 1)
        return int(year), int(rest.lstrip("Q"))
    return sorted(values, key=key)


def period_matrix(counts: DataFrame, period_col: str, periods: list | None = None) -> DataFrame:
    """Category x period matrix of item counts; an unseen cell is null.

    ``periods`` fixes the columns; without it the periods present are looked
    up first (one small job) and put in calendar order.
    """
    if periods is None:
        # The counts are small (categories x periods): write them once and
        # read them for both the period list and the pivot.
        counts = materialize(counts)
        periods = calendar_periods(counts, period_col)
    wide = counts.groupBy("category").pivot(period_col, periods).agg(F.sum("item_count"))
    return wide.select("category", *[F.col(f"`{p}`").cast("bigint").alias(str(p)) for p in periods])


def refund_rates(items: DataFrame, statuses=REFUND_STATUSES, by: list[str] | None = None) -> DataFrame:
    """Share of a category's items whose purchase was (partly) refunded.

    Categories without any refund are omitted. ``by`` adds grouping columns
    (e.g. a quarter).
    """
    keys = (by or []) + ["category"]
    agg = (items.groupBy(*keys)
                .agg(F.count_if(F.col("payment_status").isin(*statuses)).alias("refund_count"),
                     F.count(F.lit(1)).alias("total_count"))
                .where(F.col("refund_count") > 0))
    return agg.select(*keys, ratio(F.col("refund_count"), F.col("total_count")).alias("refund_rate"),
                      F.col("refund_count").cast("bigint"), F.col("total_count").cast("bigint"))


def method_refund_rates(headers: DataFrame, statuses=REFUND_STATUSES) -> DataFrame:
    """Share of a payment method's items whose purchase was (partly) refunded.

    Counts the items of each purchase where they are, so neither the items nor the
    catalog are joined. Methods without any refund are omitted.
    """
    n = F.size("items").cast("bigint")
    agg = (headers.groupBy("payment_method")
                  .agg(F.sum(F.when(F.col("payment_status").isin(*statuses), n).otherwise(0)).alias("refund_count"),
                       F.sum(n).alias("total_count"))
                  .where(F.col("refund_count") > 0))
    return agg.select("payment_method", ratio(F.col("refund_count"), F.col("total_count")).alias("refund_rate"),
                      "refund_count", "total_count")


def bought_together(headers: DataFrame, catalog: DataFrame, top: int = 10) -> DataFrame:
    """For each catalog product, the ``top`` products most often in one purchase with it.

    A purchase counts a product once. Pairs are made inside each purchase and summed
    before they are shuffled; ties go to the smaller related id.
    """
    basket = F.array_sort(F.array_distinct(F.filter(F.col("items.id"), lambda i: i.isNotNull())))
    pairs = (headers.select(basket.alias("basket"))
             .select("basket", F.posexplode("basket").alias("at", "one"))
             .select("one", F.explode(F.slice("basket", F.col("at") + 2, F.size("basket"))).alias("two"))
             .groupBy("one", "two").agg(F.count(F.lit(1)).alias("pair_count")))
    known = catalog.select("id")
    pairs = (pairs.join(known.withColumnRenamed("id", "one"), "one", "left_semi")
                  .join(known.withColumnRenamed("id", "two"), "two", "left_semi"))
    sides = F.array(F.struct(F.col("one").alias("item_id"), F.col("two").alias("related_id")),
                    F.struct(F.col("two").alias("item_id"), F.col("one").alias("related_id")))
    best = Window.partitionBy("item_id").orderBy(F.desc("pair_count"), "related_id")
    return (pairs.select(F.inline(sides), "pair_count")
                 .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
                 .select("item_id", "rank", "related_id", "pair_count"))


def refund_counts(items: DataFrame, statuses=REFUND_STATUSES) -> DataFrame:
    """Refunded and total items per category, zero refunds included."""
    return (items.groupBy("category")
                 .agg(F.count_if(F.col("payment_status").isin(*statuses)).cast("bigint").alias("refund_count"),
                      F.count(F.lit(1)).alias("total_count")))


def high_value_payments(items: DataFrame, price_above: float = HIGH_PRICE) -> DataFrame:
    """Items priced strictly above ``price_above`` per payment method.

    The price is tested while counting. A filter on it would turn the catalog's left join
    into an inner one, for which the planner may broadcast the items.
    """
    return (items.groupBy("payment_method").agg(F.count_if(F.col("price") > F.lit(price_above)).alias("item_count"))
                 .where(F.col("item_count") > 0))


def item_total(items: DataFrame) -> DataFrame:
    return items.agg(F.count(F.lit(1)).alias("item_count"))
