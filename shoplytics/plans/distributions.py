"""Figures behind the distribution charts of the current user export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.functions.stats import nan_to_null
from shoplytics.operators import distributions as D
from shoplytics.plans import tables as T
from shoplytics.session import materialize
from shoplytics.sources import exports as E

# Column and bin count of each histogram.
HISTOGRAM_BINS = {"income": 30, "login_count": 25, "avg_session_duration": 25}
SUMMARY_COLUMNS = ["income", "login_count", "avg_session_duration"]
ACTIVITY_EDGES = (30, 60)
ACTIVITY_LABELS = ("<30", "30-59", ">=60")
SESSION_PRESETS = {"console": (60, 180), "chart": (50, 70)}
SESSION_LABELS = ("short", "medium", "long")


def measures(df: DataFrame) -> DataFrame:
    """income (NaN as null), login_count and avg_session_duration per row."""
    keep = [F.col(c) for c in ("file_path", "row_index") if c in df.columns]
    return E.with_summaries(df, [*keep, nan_to_null(F.col("income").cast("double")).alias("income")],
                            purchase=False)


def _m(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three measures, decoded once and written to the checkpoint folder.

    The figures read them several times (ranges, quantile brackets, counts),
    so the login documents are not decoded again for each pass.
    """
    return materialize(measures(T.shoppers(spark, data_dir)).drop("file_path", "row_index"))


def gender_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.value_shares(T.shoppers(spark, data_dir), "gender")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.numeric_summary(_m(spark, data_dir), SUMMARY_COLUMNS)


def histograms_of(m: DataFrame) -> DataFrame:
    return D.histograms(m, HISTOGRAM_BINS)


def density_of(m: DataFrame) -> DataFrame:
    return D.density_curves(m, HISTOGRAM_BINS)


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return histograms_of(_m(spark, data_dir))


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return density_of(_m(spark, data_dir))


def box_stats_of(m: DataFrame) -> DataFrame:
    return D.box_stats(m, "login_count").unionByName(D.box_stats(m, "avg_session_duration"))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_stats_of(_m(spark, data_dir))


def activity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.tiers(_m(spark, data_dir), "login_count", ACTIVITY_EDGES, ACTIVITY_LABELS)


def session_tiers_of(m: DataFrame) -> DataFrame:
    out = None
    for preset, edges in SESSION_PRESETS.items():
        t = D.tiers(m, "avg_session_duration", edges, SESSION_LABELS, preset=preset)
        out = t if out is None else out.unionByName(t)
    return out


def session_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_tiers_of(_m(spark, data_dir))


def chunk_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    df = T.shoppers(spark, data_dir)
    cols = E.shopper_columns(df)
    return D.chunk_sample(df).select(*cols, "file_path", "chunk_no")


def sampled_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary figures over the per-chunk sample (at most 1,000 of each 10,000 rows)."""
    sample = D.chunk_sample(T.shoppers(spark, data_dir))
    return D.numeric_summary(measures(sample), SUMMARY_COLUMNS)


def distribution_figures(m: DataFrame, genders: DataFrame) -> dict[str, DataFrame]:
    return {
        "gender_shares": D.value_shares(genders, "gender"),
        "numeric_summary": D.numeric_summary(m, SUMMARY_COLUMNS),
        "histograms": histograms_of(m),
        "density_curves": density_of(m),
        "box_stats": box_stats_of(m),
        "activity_tiers": D.tiers(m, "login_count", ACTIVITY_EDGES, ACTIVITY_LABELS),
        "session_tiers": session_tiers_of(m),
    }


def distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All chart figures over both exports in one long table.

    Rows are (figure, column_name, label, value): each figure's numbers under
    a text label such as ``bin 3 count`` or ``tier <30 row_count``.
    """
    m = None
    genders = None
    for df in (T.shoppers(spark, data_dir), T.legacy(spark, data_dir)):
        part = measures(df).drop("file_path", "row_index")
        g = df.select("gender")
        m = part if m is None else m.unionByName(part)
        genders = g if genders is None else genders.unionByName(g)
    return long_figures(distribution_figures(materialize(m), genders))


def long_figures(figures: dict[str, DataFrame]) -> DataFrame:
    """Stack figure tables as (figure, column_name, label, value)."""
    out = None
    for name, df in figures.items():
        key_cols = [f.name for f in df.schema.fields if f.dataType.typeName() in ("string", "integer")
                    and f.name != "column_name"]
        val_cols = [f.name for f in df.schema.fields if f.name not in key_cols and f.name != "column_name"]
        label_base = F.concat_ws(" ", *[F.concat(F.lit(k + " "), F.col(k).cast("string")) for k in key_cols]) \
            if key_cols else F.lit("")
        column = F.col("column_name") if "column_name" in df.columns else F.lit(None).cast("string")
        stack = F.array(*[F.struct(F.lit(v).alias("metric"), F.col(v).cast("double").alias("value"))
                          for v in val_cols])
        part = (df.select(F.lit(name).alias("figure"), column.alias("column_name"),
                          label_base.alias("_base"), F.inline(stack))
                  .select("figure", "column_name",
                          F.trim(F.concat_ws(" ", "_base", "metric")).alias("label"), "value"))
        out = part if out is None else out.unionByName(part)
    return out


# --- reference SQL (DuckDB) stating what the figure queries return --------------

MEASURES_SQL = """
WITH j AS (
    SELECT income, CASE WHEN json_valid(login_history) AND json_type(CASE WHEN json_valid(login_history)
                        THEN login_history END) = 'OBJECT' THEN login_history END AS login_history
    FROM shoppers
), v AS (
    SELECT CASE WHEN isnan(income) THEN NULL ELSE income END AS income,
           CASE WHEN json_valid(login_history) AND json_type(login_history) = 'OBJECT'
                     AND json_type(login_history, '$.login_count') IN ('UBIGINT', 'BIGINT')
                THEN try_cast(login_history->>'$.login_count' AS BIGINT) END AS login_count,
           CASE WHEN json_valid(login_history) AND json_type(login_history) = 'OBJECT'
                     AND json_type(login_history, '$.avg_session_duration') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(login_history->>'$.avg_session_duration' AS DOUBLE) END AS avg_session_duration
    FROM j
), long AS (
    SELECT 'income' AS column_name, income AS x FROM v
    UNION ALL SELECT 'login_count', CAST(login_count AS DOUBLE) FROM v
    UNION ALL SELECT 'avg_session_duration', avg_session_duration FROM v
)
"""

GENDER_SHARES_SQL = """
SELECT gender, count(*) AS row_count, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM shoppers WHERE gender IS NOT NULL GROUP BY gender
"""

NUMERIC_SUMMARY_SQL = MEASURES_SQL + """
SELECT column_name, avg(x) AS mean, quantile_cont(x, 0.5) AS median, min(x) AS min, max(x) AS max
FROM long GROUP BY column_name
"""

ACTIVITY_TIERS_SQL = MEASURES_SQL + """
, t AS (SELECT CASE WHEN login_count < 30 THEN '<30' WHEN login_count < 60 THEN '30-59' ELSE '>=60' END AS tier
        FROM v WHERE login_count IS NOT NULL)
SELECT k.tier, count(t.tier) AS row_count,
       coalesce(100.0 * count(t.tier) / nullif((SELECT count(*) FROM t), 0), 0.0) AS share_pct
FROM (VALUES ('<30'), ('30-59'), ('>=60')) k(tier) LEFT JOIN t USING (tier) GROUP BY k.tier
"""

SESSION_TIERS_SQL = MEASURES_SQL + """
, p AS (SELECT * FROM (VALUES ('console', 60.0, 180.0), ('chart', 50.0, 70.0)) p(preset, a, b))
, t AS (SELECT preset, CASE WHEN avg_session_duration < a THEN 'short' WHEN avg_session_duration < b THEN 'medium'
                            ELSE 'long' END AS tier
        FROM v, p WHERE avg_session_duration IS NOT NULL)
, k AS (SELECT preset, tier FROM p, (VALUES ('short'), ('medium'), ('long')) x(tier))
SELECT k.preset, k.tier, count(t.tier) AS row_count,
       coalesce(100.0 * count(t.tier) / nullif((SELECT count(*) FROM v WHERE avg_session_duration IS NOT NULL), 0), 0.0)
           AS share_pct
FROM k LEFT JOIN t ON k.preset = t.preset AND k.tier = t.tier GROUP BY k.preset, k.tier
"""

HISTOGRAMS_SQL = MEASURES_SQL + """
, b AS (SELECT * FROM (VALUES ('income', 30), ('login_count', 25), ('avg_session_duration', 25)) b(column_name, bins))
, r AS (
    SELECT column_name, bins,
           CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM long JOIN b USING (column_name) WHERE x IS NOT NULL GROUP BY column_name, bins
)
, grid AS (SELECT column_name, bins, lo, hi, CAST(g.i AS INTEGER) AS bin FROM r, range(1, 31) g(i) WHERE g.i <= bins)
, c AS (
    SELECT column_name, CAST(least(floor((x - lo) / ((hi - lo) / bins)) + 1, bins) AS INTEGER) AS bin, count(*) AS n
    FROM long JOIN r USING (column_name) WHERE x IS NOT NULL GROUP BY ALL
)
SELECT grid.column_name, grid.bin, lo + (grid.bin - 1) * ((hi - lo) / bins) AS lower,
       lo + grid.bin * ((hi - lo) / bins) AS upper, coalesce(c.n, 0) AS count
FROM grid LEFT JOIN c ON grid.column_name = c.column_name AND grid.bin = c.bin
"""

BOX_STATS_SQL = MEASURES_SQL + """
, q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
               quantile_cont(x, 0.75) AS q3 FROM long
        WHERE column_name IN ('login_count', 'avg_session_duration') GROUP BY column_name)
SELECT q.column_name, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM long JOIN q USING (column_name) GROUP BY ALL
"""
