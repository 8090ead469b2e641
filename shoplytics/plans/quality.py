"""Data-quality profile and cleaning of the current user export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import cleaning as C
from shoplytics.operators import quality as Q
from shoplytics.plans import tables as T
from shoplytics.sources import exports as E


def _stored(df: DataFrame) -> DataFrame:
    return df.select(*E.shopper_columns(df))


def read_user_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both exports as one typed table with decoded purchase and login summaries."""
    return E.read_user_exports(spark, T.export_paths(data_dir))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.file_manifest(spark, T.export_paths(data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.table_shape(T.shoppers(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.missing_values(T.shoppers(spark, data_dir))


def missing_values_by_export(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [Q.null_counts(T.shoppers(spark, data_dir)).select(F.lit(T.SHOPPERS).alias("table_name"), "*"),
             Q.null_counts(T.legacy(spark, data_dir)).select(F.lit(T.LEGACY).alias("table_name"), "*")]
    return parts[0].unionByName(parts[1])


def duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_stats(T.shoppers(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_rows(T.shoppers(spark, data_dir))


def outlier_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.outlier_stats(T.shoppers(spark, data_dir))


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.approx_outlier_fences(T.shoppers(spark, data_dir))


def age_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.range_check(T.shoppers(spark, data_dir), "age", 0, 120)


def gender_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.value_domain(T.shoppers(spark, data_dir), "gender")


def email_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.email_check(T.shoppers(spark, data_dir))


def json_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.json_check(T.shoppers(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.quality_report(T.shoppers(spark, data_dir))


def dedupe_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(C.dedupe(T.shoppers(spark, data_dir)))


def sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.sparse_columns(T.shoppers(spark, data_dir))


def missing_required_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.missing_required_rows(T.shoppers(spark, data_dir))


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    df = T.shoppers(spark, data_dir)
    parsed = C.coerce_dates(df.select(F.col("last_login").alias("last_login_text"),
                                      F.col("registration_date").alias("registration_date_text"),
                                      "last_login", "registration_date"))
    return parsed.select("last_login_text", "last_login", "registration_date_text", "registration_date")


def null_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(C.null_outliers(T.shoppers(spark, data_dir)))


def drop_income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(C.drop_outliers(T.shoppers(spark, data_dir), "income"))


def cleaned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(cleaned rows with their stored columns, audit log)."""
    rows, audit = C.clean(T.shoppers(spark, data_dir))
    return _stored(rows), audit


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir)[1]


def quality_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = Q.quality_report(T.shoppers(spark, data_dir))
    rows, _ = C.clean(T.shoppers(spark, data_dir))
    after = Q.quality_report(rows)
    return (raw.select(F.lit("raw").alias("stage"), "*")
               .unionByName(after.select(F.lit("cleaned").alias("stage"), "*")))


# --- reference SQL (DuckDB) stating what the profile and cleaning queries return ---

_STORED = ["id", "user_name", "fullname", "email", "age", "income", "gender", "country", "address",
           "phone_number", "is_active", "credit_score", "last_login", "registration_date",
           "purchase_history", "login_history"]


def _null_test(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c == "income" else f"{c} IS NULL"


_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_null_test(c)}) AS null_count, count(*) AS n "
    f"FROM shoppers" for c in _STORED)

MISSING_VALUES_SQL = f"""
SELECT column_name, null_count, 100.0 * null_count / n AS null_pct FROM ({_NULL_COUNTS})
WHERE null_count > 0 ORDER BY null_count DESC, column_name
"""

SPARSE_COLUMNS_SQL = f"""
SELECT column_name, null_count, CASE WHEN n = 0 THEN 0.0 ELSE null_count / n END AS null_share,
       CASE WHEN n = 0 THEN false ELSE null_count / n > 0.1 END AS dropped
FROM ({_NULL_COUNTS})
"""

DUPLICATE_STATS_SQL = """
SELECT (SELECT count(*) FROM shoppers) - (SELECT count(*) FROM (SELECT DISTINCT user_name, fullname, email FROM shoppers))
           AS duplicate_count,
       CASE WHEN (SELECT count(*) FROM shoppers) = 0 THEN 0.0 ELSE
       100.0 * ((SELECT count(*) FROM shoppers) - (SELECT count(*) FROM (SELECT DISTINCT user_name, fullname, email FROM shoppers)))
           / (SELECT count(*) FROM shoppers) END AS duplicate_pct
"""

OUTLIER_STATS_SQL = """
WITH v AS (
    SELECT 'age' AS column_name, CAST(age AS DOUBLE) AS x FROM shoppers
    UNION ALL SELECT 'income', CASE WHEN isnan(income) THEN NULL ELSE income END FROM shoppers
), q AS (
    SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY column_name
)
SELECT q.column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outlier_count,
       100.0 * count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) / count(*) AS outlier_pct
FROM v JOIN q USING (column_name) GROUP BY ALL
"""

AGE_RANGE_CHECK_SQL = """
SELECT count(*) FILTER (WHERE age < 0 OR age > 120) AS invalid_count,
       100.0 * count(*) FILTER (WHERE age < 0 OR age > 120) / count(*) AS invalid_pct FROM shoppers
"""

GENDER_DOMAIN_SQL = "SELECT DISTINCT gender FROM shoppers WHERE gender IS NOT NULL"

EMAIL_CHECK_SQL = """
SELECT count(*) FILTER (WHERE email IS NULL OR NOT contains(email, '@')) AS invalid_count,
       100.0 * count(*) FILTER (WHERE email IS NULL OR NOT contains(email, '@')) / count(*) AS invalid_pct
FROM shoppers
"""

JSON_CHECK_SQL = """
SELECT 'purchase_history' AS column_name,
       count(*) FILTER (WHERE purchase_history IS NOT NULL AND NOT json_valid(purchase_history)) AS invalid_count,
       100.0 * count(*) FILTER (WHERE purchase_history IS NOT NULL AND NOT json_valid(purchase_history)) / count(*)
           AS invalid_pct
FROM shoppers
UNION ALL
SELECT 'login_history',
       count(*) FILTER (WHERE login_history IS NOT NULL AND NOT json_valid(login_history)),
       100.0 * count(*) FILTER (WHERE login_history IS NOT NULL AND NOT json_valid(login_history)) / count(*)
FROM shoppers
"""

MISSING_REQUIRED_ROWS_SQL = """
WITH r AS (
    SELECT CASE WHEN income IS NULL OR isnan(income) THEN 'income'
                WHEN login_history IS NULL THEN 'login_history'
                WHEN purchase_history IS NULL THEN 'purchase_history' ELSE 'kept' END AS reason
    FROM shoppers
)
SELECT k.reason, count(r.reason) AS row_count
FROM (VALUES ('income'), ('login_history'), ('purchase_history'), ('kept')) k(reason)
LEFT JOIN r USING (reason) GROUP BY k.reason
"""

_INCOME_FENCES = """
WITH f AS (
    SELECT quantile_cont(CASE WHEN isnan(income) THEN NULL ELSE income END, 0.25) AS q1,
           quantile_cont(CASE WHEN isnan(income) THEN NULL ELSE income END, 0.75) AS q3 FROM shoppers
)
"""

DROP_INCOME_OUTLIERS_SQL = _INCOME_FENCES + """
SELECT s.* FROM shoppers s, f
WHERE NOT coalesce((CASE WHEN isnan(s.income) THEN NULL ELSE s.income END) < f.q1 - 1.5 * (f.q3 - f.q1)
                   OR (CASE WHEN isnan(s.income) THEN NULL ELSE s.income END) > f.q3 + 1.5 * (f.q3 - f.q1), false)
"""

COERCE_DATES_SQL = """
SELECT last_login AS last_login_text,
       CASE WHEN regexp_full_match(last_login, '(\\d{4}-\\d{2}-\\d{2}|\\d{4}/\\d{2}/\\d{2})([T ]([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?)?')
            THEN try_strptime(replace(substr(last_login, 1, 10), '/', '-') || ' ' ||
                              CASE WHEN length(last_login) >= 19 THEN substr(last_login, 12, 8) ELSE '00:00:00' END,
                              '%Y-%m-%d %H:%M:%S')
                 + to_microseconds(CAST(coalesce(nullif(rpad(substr(regexp_extract(last_login, '^.{19}\\.(\\d+)', 1), 1, 6), 6, '0'), '000000'), '0') AS BIGINT))
       END AS last_login,
       registration_date AS registration_date_text,
       CASE WHEN regexp_full_match(registration_date, '(\\d{4}-\\d{2}-\\d{2}|\\d{4}/\\d{2}/\\d{2})([T ]([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?)?')
            THEN try_strptime(replace(substr(registration_date, 1, 10), '/', '-') || ' ' ||
                              CASE WHEN length(registration_date) >= 19 THEN substr(registration_date, 12, 8) ELSE '00:00:00' END,
                              '%Y-%m-%d %H:%M:%S')
                 + to_microseconds(CAST(coalesce(nullif(rpad(substr(regexp_extract(registration_date, '^.{19}\\.(\\d+)', 1), 1, 6), 6, '0'), '000000'), '0') AS BIGINT))
       END AS registration_date
FROM shoppers
"""
