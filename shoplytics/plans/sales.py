"""Best sellers, returning customers and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import customers as C
from shoplytics.operators import purchases as P
from shoplytics.operators import sales as S
from shoplytics.plans import tables as T
from shoplytics.plans.purchases import ITEMS_SQL


def best_sellers_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling products of each category in each quarter, with their rank in the quarter before."""
    return S.best_sellers(T.headers(spark, data_dir), T.catalog(spark, data_dir, names=True))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the customers who first bought in a month, in either export, buy again in each later one."""
    current, older = (P.purchase_headers(df).select("user_id", "ts") for df in (T.shoppers(spark, data_dir), T.legacy(spark, data_dir)))
    return S.cohort_retention(current.union(older))


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers of both exports paid, per country, category and month with subtotals; repeated rows count once."""
    exports = (T.shoppers(spark, data_dir), T.legacy(spark, data_dir))
    # Any order of the rows will do to tell a row from its repeats.
    current, older = (C.distinct_purchases(df.withColumn("row_no", F.col("row_index")), keep=("country",), priced=True) for df in exports)
    return S.revenue_report(current.unionByName(older), T.catalog(spark, data_dir))


# --- reference SQL (DuckDB) -----------------------------------------------------

BEST_SELLERS_BY_QUARTER_SQL = ITEMS_SQL + """
, sold AS (
    SELECT year(ts) || '-Q' || quarter(ts) AS quarter, year(ts) * 4 + quarter(ts) AS quarter_no, category, item_id, count(*) AS item_count
    FROM enriched WHERE item_id IN (SELECT id FROM catalog) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY quarter, category ORDER BY item_count DESC, item_id) AS rank FROM sold
), names AS (
    SELECT id, name FROM product_catalog WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY entry_no DESC) = 1
)
SELECT now.quarter, now.category, now.rank, now.item_id, names.name AS product_name, now.item_count, earlier.rank AS previous_rank
FROM ranked now JOIN names ON now.item_id = names.id
LEFT JOIN ranked earlier ON earlier.item_id = now.item_id AND earlier.quarter_no = now.quarter_no - 1
WHERE now.rank <= 10
"""

COHORT_RETENTION_SQL = ITEMS_SQL + r"""
, bought AS (
    SELECT user_id, year(ts) * 12 + month(ts) - 1 AS month FROM purchases
    UNION SELECT id, year(day) * 12 + month(day) - 1
    FROM (SELECT id, try_strptime(replace(substr(purchase_history.purchase_date, 1, 10), '/', '-'), '%Y-%m-%d') AS day
          FROM shoppers_legacy
          WHERE regexp_full_match(purchase_history.purchase_date,
                '(\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2})([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?'))
    WHERE day IS NOT NULL
), months AS (
    SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS first FROM bought WHERE user_id IS NOT NULL
), sizes AS (SELECT first, count(DISTINCT user_id) AS cohort_size FROM months GROUP BY first)
SELECT printf('%04d-%02d', first // 12, first % 12 + 1) AS cohort, month - first AS months_after, cohort_size,
       count(*) AS active_count, count(*) / cohort_size AS retention
FROM months JOIN sizes USING (first) GROUP BY first, month, cohort_size
"""
