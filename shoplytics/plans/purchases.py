"""Purchase-pattern queries over the item fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import purchases as P
from shoplytics.operators.ordering import late_rows as find_late_rows
from shoplytics.plans import tables as T


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lookup: one row per product id, the later entry winning."""
    return T.catalog(spark, data_dir)


def purchase_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Method, status and time of every valid purchase of the current export."""
    return P.purchase_headers(T.shoppers(spark, data_dir)).drop("items")


def purchase_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per purchased item with its catalog category and price."""
    return T.items(spark, data_dir)


def refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund rate per category, highest first."""
    return (P.refund_rates(T.items(spark, data_dir, row_no=False))
            .orderBy(F.desc("refund_rate"), "category"))


def refund_rates_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund rate per category in each calendar quarter."""
    it = T.items(spark, data_dir, row_no=False).withColumn("quarter", P.quarter_key(F.col("ts")))
    return P.refund_rates(it, by=["quarter"])


def payment_method_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund rate per payment method, highest first."""
    return (P.method_refund_rates(T.headers(spark, data_dir))
            .orderBy(F.desc("refund_rate"), "payment_method"))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases dated 20 to 400 days before a neighbour in input order."""
    return find_late_rows(T.headers(spark, data_dir, row_no=True))


def bought_together_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten products most often bought with it in one purchase."""
    return P.bought_together(T.headers(spark, data_dir), T.catalog(spark, data_dir))


def quarterly_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.quarterly_categories(T.items(spark, data_dir, row_no=False))


def monthly_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.monthly_categories(T.items(spark, data_dir, row_no=False))


def weekday_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.weekday_categories(T.items(spark, data_dir, row_no=False))


def weekday_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = P.weekday_categories(T.items(spark, data_dir, row_no=False))
    return P.period_matrix(counts, "weekday", periods=list(range(7)))


def quarterly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.period_matrix(P.quarterly_categories(T.items(spark, data_dir, row_no=False)), "quarter")


def monthly_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.period_matrix(P.monthly_categories(T.items(spark, data_dir, row_no=False)), "month")


def high_value_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return (P.high_value_payments(T.items(spark, data_dir, row_no=False))
            .orderBy(F.desc("item_count"), "payment_method"))


def item_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.item_total(T.items(spark, data_dir, row_no=False))


# --- reference SQL (DuckDB) stating what the item queries return ---------------
# Tables are visible under their own names: shoppers, shoppers_legacy,
# product_catalog. ITEMS_SQL is a WITH prefix ending in the ``items`` relation.

ITEMS_SQL = r"""
WITH valid_docs AS (
    SELECT id AS user_id, CASE WHEN json_valid(purchase_history) THEN purchase_history END AS ph FROM shoppers
), docs AS (
    SELECT user_id, ph FROM valid_docs WHERE json_type(ph) = 'OBJECT'
), heads AS (
    SELECT user_id,
           CASE WHEN json_type(ph, '$.purchase_date') = 'VARCHAR' THEN ph->>'$.purchase_date' END AS d,
           CASE WHEN json_type(ph, '$.payment_method') = 'VARCHAR' THEN ph->>'$.payment_method' ELSE '未知' END
               AS payment_method,
           CASE WHEN json_type(ph, '$.payment_status') = 'VARCHAR' THEN ph->>'$.payment_status' ELSE '未知' END
               AS payment_status,
           CASE WHEN json_type(ph, '$.items') = 'ARRAY' THEN json_extract(ph, '$.items[*]') END AS arr
    FROM docs
), stamped AS (
    SELECT *,
           CASE WHEN regexp_full_match(d, '(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2})([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?')
                THEN try_strptime(replace(substr(d, 1, 10), '/', '-') || ' ' ||
                                  CASE WHEN length(d) >= 19 THEN substr(d, 12, 8) ELSE '00:00:00' END,
                                  '%Y-%m-%d %H:%M:%S')
                     + to_microseconds(CAST(coalesce(nullif(rpad(substr(regexp_extract(d, '^.{19}\.(\d+)', 1), 1, 6), 6, '0'), '000000'), '0') AS BIGINT))
           END AS ts
    FROM heads
), purchases AS (
    SELECT * FROM stamped WHERE ts IS NOT NULL
), elems AS (
    SELECT user_id, ts, payment_method, payment_status, unnest(arr) AS el FROM purchases
), catalog AS (
    SELECT id, coalesce(category, '未知') AS category, coalesce(price, 0.0) AS price
    FROM product_catalog WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY entry_no DESC) = 1
), items AS (
    SELECT e.user_id, e.ts, e.payment_method, e.payment_status,
           CASE WHEN json_type(e.el, '$.id') IN ('UBIGINT', 'BIGINT') THEN try_cast(e.el->>'$.id' AS BIGINT) END
               AS item_id
    FROM elems e
    WHERE json_type(e.el) = 'OBJECT' AND json_type(e.el, '$.id') IS NOT NULL AND json_type(e.el, '$.id') <> 'NULL'
), enriched AS (
    SELECT i.*, coalesce(c.category, '未知') AS category, coalesce(c.price, 0.0) AS price
    FROM items i LEFT JOIN catalog c ON i.item_id = c.id
)
"""

PURCHASE_HEADERS_SQL = ITEMS_SQL + """
SELECT user_id, ts, payment_method, payment_status,
       CAST(coalesce(len(arr), 0) AS INTEGER) AS item_slots
FROM purchases
"""

LOAD_CATALOG_SQL = ITEMS_SQL + "SELECT id, category, price FROM catalog"

ITEM_TOTAL_SQL = ITEMS_SQL + "SELECT count(*) AS item_count FROM enriched"

REFUND_RATES_SQL = ITEMS_SQL + """
SELECT category, count(*) FILTER (WHERE payment_status IN ('已退款', '部分退款')) / count(*) AS refund_rate,
       count(*) FILTER (WHERE payment_status IN ('已退款', '部分退款')) AS refund_count, count(*) AS total_count
FROM enriched GROUP BY category HAVING refund_count > 0
ORDER BY refund_rate DESC, category
"""

REFUND_RATES_BY_QUARTER_SQL = ITEMS_SQL + """
SELECT year(ts) || '-Q' || quarter(ts) AS quarter, category,
       count(*) FILTER (WHERE payment_status IN ('已退款', '部分退款')) / count(*) AS refund_rate,
       count(*) FILTER (WHERE payment_status IN ('已退款', '部分退款')) AS refund_count, count(*) AS total_count
FROM enriched GROUP BY ALL HAVING refund_count > 0
"""

HIGH_VALUE_PAYMENTS_SQL = ITEMS_SQL + """
SELECT payment_method, count(*) AS item_count FROM enriched WHERE price > 5000
GROUP BY payment_method ORDER BY item_count DESC, payment_method
"""

QUARTERLY_CATEGORIES_SQL = ITEMS_SQL + """
SELECT year(ts) || '-Q' || quarter(ts) AS quarter, category, count(*) AS item_count FROM enriched GROUP BY ALL
"""

MONTHLY_CATEGORIES_SQL = ITEMS_SQL + """
SELECT year(ts) || '-' || month(ts) AS month, category, count(*) AS item_count FROM enriched GROUP BY ALL
"""

WEEKDAY_CATEGORIES_SQL = ITEMS_SQL + """
SELECT CAST(isodow(ts) - 1 AS INTEGER) AS weekday, category, count(*) AS item_count FROM enriched GROUP BY ALL
"""

CATEGORY_BASKETS_SQL = ITEMS_SQL + """
SELECT user_id, CAST(ts AS DATE) AS day, list_sort(list_distinct(list(category))) AS categories
FROM enriched GROUP BY ALL
"""

PAYMENT_BASKETS_SQL = ITEMS_SQL + """
SELECT user_id, list_sort(list_distinct(list(payment_method || '_' || category))) AS tokens
FROM enriched GROUP BY ALL
"""

REFUND_BASKETS_SQL = ITEMS_SQL + """
SELECT user_id, CAST(ts AS DATE) AS day, list_sort(list_distinct(list(category))) AS categories
FROM enriched WHERE payment_status IN ('已退款', '部分退款') GROUP BY ALL
"""

BASKET_VOCABULARY_SQL = ITEMS_SQL + """
, day_sets AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day, category AS item FROM enriched)
, token_sets AS (SELECT DISTINCT user_id, payment_method || '_' || category AS item FROM enriched)
, refund_sets AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day, category AS item FROM enriched
                  WHERE payment_status IN ('已退款', '部分退款'))
SELECT 'category' AS kind, item, count(*) AS basket_count FROM day_sets GROUP BY item
UNION ALL SELECT 'payment', item, count(*) FROM token_sets GROUP BY item
UNION ALL SELECT 'refund', item, count(*) FROM refund_sets GROUP BY item
"""
