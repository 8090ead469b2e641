"""High-value segment queries over the current user export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplytics.functions.stats import nan_to_null, pct
from shoplytics.operators import segments as G
from shoplytics.operators.cleaning import clean
from shoplytics.plans import tables as T
from shoplytics.session import materialize
from shoplytics.sources import exports as E

JSON_COLUMNS = ["purchase_history", "login_history"]


def summarized(df: DataFrame) -> DataFrame:
    """Stored columns without the JSON documents, plus the five metrics.

    Purchase and login documents are decoded once per row; income NaN
    becomes null.
    """
    cols = [c for c in E.shopper_columns(df) if c not in JSON_COLUMNS]
    keep = [nan_to_null(F.col(c)).alias(c) if c == "income" else F.col(c) for c in cols]
    return E.with_summaries(df, keep)


def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.with_summaries(T.shoppers(spark, data_dir), [F.col("id")], login=False)


def login_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.with_summaries(T.shoppers(spark, data_dir), [F.col("id")], purchase=False)


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarized(T.shoppers(spark, data_dir))


def mean_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.mean_thresholds(_metrics(spark, data_dir))


def high_value_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.high_value_users(_metrics(spark, data_dir))


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.segment_share(_narrow_metrics(_metrics(spark, data_dir)))


def _narrow_metrics(m: DataFrame) -> DataFrame:
    """Age and the five metrics, decoded once and written to the checkpoint folder.

    The report reads them in several passes (means, quantile brackets, the
    fused aggregate); the documents are not decoded again for each.
    """
    return materialize(m.select(*[c for c in G.DESCRIBE_COLUMNS if c in m.columns]))


def segment_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _narrow_metrics(_metrics(spark, data_dir))
    return G.describe(m, where=G.segment_condition(G.thresholds_of(m)))


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.segment_report(_narrow_metrics(_metrics(spark, data_dir)))


def segment_country_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _metrics(spark, data_dir)
    cond = G.segment_condition(G.thresholds_of(m))
    joined = (m.groupBy("country").agg(F.count_if(cond).alias("segment_count"),
                                       F.count(F.lit(1)).alias("total_count"))
               .where(F.col("segment_count") > 0))
    all_seg = F.sum("segment_count").over(Window.partitionBy())
    return joined.select("country", "segment_count", "total_count",
                         pct(F.col("segment_count"), all_seg).alias("segment_share_pct"),
                         pct(F.col("segment_count"), F.col("total_count")).alias("qualify_pct"))


def cleaned_high_value_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-value users of the cleaned table (cleaning runs first)."""
    rows, _ = clean(T.shoppers(spark, data_dir))
    return G.high_value_users(summarized(rows))


def _text_dates(df: DataFrame) -> DataFrame:
    """Legacy typed dates written as text, as in the current export."""
    out = df
    if "last_login" in df.columns and df.schema["last_login"].dataType.typeName() != "string":
        out = out.withColumn("last_login", F.left(F.col("last_login").cast("timestamp_ntz").cast("string"), F.lit(19)))
    if "registration_date" in df.columns and df.schema["registration_date"].dataType.typeName() != "string":
        out = out.withColumn("registration_date", F.date_format("registration_date", "yyyy-MM-dd"))
    return out


SELECTION_COLUMNS = ["id", "user_name", "age", "income", "gender", "country", "phone_number",
                     "is_active", "credit_score", "last_login", "registration_date",
                     "purchase_category", "purchase_items_count", "avg_price",
                     "avg_session_duration", "login_count"]
SELECTION_TYPES = {"id": "bigint", "age": "int", "income": "double", "is_active": "boolean",
                   "credit_score": "int", "purchase_items_count": "bigint", "avg_price": "double",
                   "avg_session_duration": "double", "login_count": "bigint"}


def both_exports_summarized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both exports with the five metrics, matched by column name."""
    parts = []
    for df in (T.shoppers(spark, data_dir), T.legacy(spark, data_dir)):
        s = summarized(_text_dates(df))
        parts.append(s.select(*[
            (F.col(c).cast(SELECTION_TYPES.get(c, "string")) if c in s.columns
             else F.lit(None).cast(SELECTION_TYPES.get(c, "string"))).alias(c)
            for c in SELECTION_COLUMNS]))
    return parts[0].unionByName(parts[1])


def high_value_selection(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(selected rows, segment report) over both exports."""
    m = both_exports_summarized(spark, data_dir)
    thresholds = G.thresholds_of(m)
    report = G.segment_report(_narrow_metrics(m), thresholds=thresholds)
    return G.high_value_users(m, thresholds=thresholds), report


def high_value_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users above all five means, over both exports, without name, email and address."""
    m = both_exports_summarized(spark, data_dir)
    return G.high_value_users(m, thresholds=G.thresholds_of(m))


# --- reference SQL (DuckDB) stating what the segment queries return -------------

METRICS_SQL = """
WITH j AS (
    SELECT s.*, CASE WHEN json_valid(purchase_history) THEN purchase_history END AS ph,
           CASE WHEN json_valid(login_history) THEN login_history END AS lh
    FROM shoppers s
), m AS (
    SELECT j.* EXCLUDE (purchase_history, login_history, income, ph, lh),
           CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
           coalesce(json_type(ph) = 'OBJECT' AND coalesce(json_type(ph, '$.items'), 'ARRAY') = 'ARRAY', false)
               AS p_ok,
           coalesce(json_type(lh) = 'OBJECT', false) AS l_ok,
           CASE WHEN json_type(ph) = 'OBJECT' THEN ph END AS ph,
           CASE WHEN json_type(lh) = 'OBJECT' THEN lh END AS lh
    FROM j
), metrics AS (
    SELECT m.* EXCLUDE (p_ok, l_ok, ph, lh),
           CASE WHEN p_ok AND json_type(ph, '$.categories') = 'VARCHAR' THEN ph->>'$.categories' END
               AS purchase_category,
           CASE WHEN p_ok THEN CAST(coalesce(json_array_length(ph, '$.items'), 0) AS BIGINT) END AS purchase_items_count,
           CASE WHEN p_ok AND json_type(ph, '$.avg_price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(ph->>'$.avg_price' AS DOUBLE) END AS avg_price,
           CASE WHEN l_ok AND json_type(lh, '$.avg_session_duration') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(lh->>'$.avg_session_duration' AS DOUBLE) END AS avg_session_duration,
           CASE WHEN l_ok AND json_type(lh, '$.login_count') IN ('UBIGINT', 'BIGINT')
                THEN try_cast(lh->>'$.login_count' AS BIGINT) END AS login_count
    FROM m
), means AS (
    SELECT avg(income) AS income_mean, avg(avg_session_duration) AS avg_session_duration_mean,
           avg(login_count) AS login_count_mean, avg(purchase_items_count) AS purchase_items_count_mean,
           avg(avg_price) AS avg_price_mean
    FROM metrics
), segment AS (
    SELECT metrics.* FROM metrics, means
    WHERE income > income_mean AND avg_session_duration > avg_session_duration_mean
      AND login_count > login_count_mean AND purchase_items_count > purchase_items_count_mean
      AND avg_price > avg_price_mean
)
"""

MEAN_THRESHOLDS_SQL = METRICS_SQL + "SELECT * FROM means"

HIGH_VALUE_USERS_SQL = METRICS_SQL + """
SELECT id, user_name, fullname, email, age, income, gender, country, address, phone_number, is_active,
       credit_score, last_login, registration_date, purchase_category, purchase_items_count, avg_price,
       avg_session_duration, login_count
FROM segment
"""

SEGMENT_SHARE_SQL = METRICS_SQL + """
SELECT (SELECT count(*) FROM segment) AS segment_count, (SELECT count(*) FROM metrics) AS total_count,
       CASE WHEN (SELECT count(*) FROM metrics) = 0 THEN 0.0
            ELSE 100.0 * (SELECT count(*) FROM segment) / (SELECT count(*) FROM metrics) END AS segment_pct
"""

SEGMENT_COUNTRY_SHARES_SQL = METRICS_SQL + """
, seg AS (SELECT country, count(*) AS segment_count FROM segment GROUP BY country)
, tot AS (SELECT country, count(*) AS total_count FROM metrics GROUP BY country)
SELECT seg.country, segment_count, total_count,
       100.0 * segment_count / sum(segment_count) OVER () AS segment_share_pct,
       100.0 * segment_count / total_count AS qualify_pct
FROM seg JOIN tot ON seg.country IS NOT DISTINCT FROM tot.country
"""

PURCHASE_SUMMARY_SQL = METRICS_SQL + """
SELECT id, purchase_category, purchase_items_count, avg_price FROM metrics
"""

LOGIN_SUMMARY_SQL = METRICS_SQL + "SELECT id, avg_session_duration, login_count FROM metrics"
