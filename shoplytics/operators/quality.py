"""Data-quality profile of a user export.

Every percentage divides by all rows of the table, nulls and repeats
included. Checks are fused into as few aggregate passes as possible: one pass
for null counts and the simple value checks, one for quartiles, one for the
outlier counts that depend on them, and one grouping for duplicate keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.json import json_valid
from shoplytics.functions.stats import is_missing, nan_to_null, pct
from shoplytics.operators.ordering import occurrence
from shoplytics.operators.quantiles import exact_quantiles_multi
from shoplytics.sources.exports import shopper_columns

USER_KEY = ["user_name", "fullname", "email"]
OUTLIER_COLUMNS = ["age", "income"]
JSON_COLUMNS = ["purchase_history", "login_history"]
FINDING_SCHEMA = ("check string, column_name string, count bigint, pct double, "
                  "lower double, upper double")


def table_shape(df: DataFrame) -> DataFrame:
    cols = shopper_columns(df)
    types = [df.schema[c].dataType.simpleString() for c in cols]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(cols)).alias("column_count"),
        F.array(*[F.lit(c) for c in cols]).alias("column_names"),
        F.array(*[F.lit(t) for t in types]).alias("column_types"))


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, null_count, null_pct) for every column; NaN counts as null."""
    cols = columns or shopper_columns(df)
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                      for i, c in enumerate(cols)])
    return (wide.select("_rows", F.inline(pairs))
                .select("column_name", F.col("null_count").cast("bigint"),
                        pct(F.col("null_count"), F.col("_rows")).alias("null_pct")))


def missing_values(df: DataFrame) -> DataFrame:
    return (null_counts(df).where(F.col("null_count") > 0)
            .orderBy(F.desc("null_count"), "column_name"))


def duplicate_stats(df: DataFrame, keys=USER_KEY) -> DataFrame:
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    agg = per_key.agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_keys"))
    dup = F.coalesce(F.col("_rows") - F.col("_keys"), F.lit(0)).cast("bigint")
    return agg.select(dup.alias("duplicate_count"), pct(dup, F.col("_rows")).alias("duplicate_pct"))


def duplicate_rows(df: DataFrame, keys=USER_KEY) -> DataFrame:
    cols = shopper_columns(df)
    return occurrence(df, keys).where(F.col("occurrence") >= 2).select(*cols, "occurrence")


def quartiles(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Exact linear (p25, p75) per column over non-null values (NaN as null).

    Uses the bracketed order statistics of :mod:`shoplytics.operators.quantiles`,
    so no task holds all distinct values of a column.
    """
    found = exact_quantiles_multi(df, cols, [0.25, 0.75])
    return {c: (found[c][0], found[c][1]) for c in cols}


def outlier_stats(df: DataFrame, cols=OUTLIER_COLUMNS, k: float = 1.5,
                  quarts: dict | None = None) -> DataFrame:
    """Quartiles, fences and outliers strictly outside them, per column."""
    cols = [c for c in cols if c in df.columns]
    q = quarts or quartiles(df, cols)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        q1, q3 = q[c]
        if q1 is None:
            aggs.append(F.lit(0).cast("bigint").alias(f"_o{i}"))
            continue
        lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        v = nan_to_null(F.col(c).cast("double"))
        aggs.append(F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias(f"_o{i}"))
    rows = []
    for i, c in enumerate(cols):
        q1, q3 = q[c]
        lo = hi = None
        if q1 is not None:
            lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(q1).cast("double").alias("q1"),
                             F.lit(q3).cast("double").alias("q3"), F.lit(lo).cast("double").alias("lower_fence"),
                             F.lit(hi).cast("double").alias("upper_fence"),
                             F.col(f"_o{i}").cast("bigint").alias("outlier_count")))
    return (df.agg(*aggs).select("_rows", F.inline(F.array(*rows)))
              .select("column_name", "q1", "q3", "lower_fence", "upper_fence", "outlier_count",
                      pct(F.col("outlier_count"), F.col("_rows")).alias("outlier_pct")))


def approx_outlier_fences(df: DataFrame, cols=OUTLIER_COLUMNS, k: float = 1.5,
                          accuracy: int = 10000) -> DataFrame:
    """As :func:`outlier_stats` from approximate quartiles (rank error <= n / accuracy)."""
    cols = [c for c in cols if c in df.columns]
    row = df.agg(*[F.percentile_approx(nan_to_null(F.col(c).cast("double")), [0.25, 0.75], accuracy)
                   .alias(c) for c in cols]).first()
    q = {c: ((row[c][0], row[c][1]) if row[c] else (None, None)) for c in cols}
    return outlier_stats(df, cols, k, quarts=q)


def range_check(df: DataFrame, col: str = "age", lo: float = 0, hi: float = 120) -> DataFrame:
    """Rows whose value lies outside [lo, hi]; null is valid."""
    bad = F.count_if((F.col(col) < lo) | (F.col(col) > hi))
    return df.agg(bad.alias("invalid_count"), F.count(F.lit(1)).alias("_rows")).select(
        F.col("invalid_count").cast("bigint"), pct(F.col("invalid_count"), F.col("_rows")).alias("invalid_pct"))


def value_domain(df: DataFrame, col: str = "gender") -> DataFrame:
    return df.where(F.col(col).isNotNull()).select(col).distinct()


def email_check(df: DataFrame, col: str = "email") -> DataFrame:
    """Rows whose email is null or lacks an @."""
    bad = F.count_if(~F.coalesce(F.col(col).contains("@"), F.lit(False)))
    return df.agg(bad.alias("invalid_count"), F.count(F.lit(1)).alias("_rows")).select(
        F.col("invalid_count").cast("bigint"), pct(F.col("invalid_count"), F.col("_rows")).alias("invalid_pct"))


def json_check(df: DataFrame, cols=JSON_COLUMNS) -> DataFrame:
    """Non-null texts that are not one strict JSON value, per column."""
    cols = [c for c in cols if c in df.columns]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        if df.schema[c].dataType.typeName() == "string":
            aggs.append(F.count_if(~json_valid(c)).alias(f"_j{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_j{i}"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_j{i}").alias("invalid_count"))
                      for i, c in enumerate(cols)])
    return (df.agg(*aggs).select("_rows", F.inline(pairs))
              .select("column_name", F.col("invalid_count").cast("bigint"),
                      pct(F.col("invalid_count"), F.col("_rows")).alias("invalid_pct")))


def quality_report(df: DataFrame) -> DataFrame:
    """All findings with a non-zero count as (check, column_name, count, pct, lower, upper).

    Checks whose columns are absent are skipped.
    """
    spark = df.sparkSession
    cols = shopper_columns(df)
    has = set(cols)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(is_missing(df, c)).alias(f"missing:{c}") for c in cols]
    if "age" in has:
        aggs.append(F.count_if((F.col("age") < 0) | (F.col("age") > 120)).alias("age_range:age"))
    if "email" in has:
        aggs.append(F.count_if(~F.coalesce(F.col("email").contains("@"), F.lit(False))).alias("email:email"))
    for c in JSON_COLUMNS:
        if c in has and df.schema[c].dataType.typeName() == "string":
            aggs.append(F.count_if(~json_valid(c)).alias(f"json:{c}"))
    if "gender" in has:
        aggs.append(F.count_distinct("gender").alias("gender_values"))
    wide = df.agg(*aggs).first().asDict()
    total = wide.pop("rows")
    findings = [("rows", None, total, None, None, None)]
    for key, count in wide.items():
        if key == "gender_values":
            findings.append(("gender_values", None, count, None, None, None))
        else:
            check, col = key.split(":", 1)
            findings.append((check, col, count, None, None, None))
    if all(k in has for k in USER_KEY):
        dup = duplicate_stats(df).first()["duplicate_count"]
        findings.append(("duplicate", None, dup, None, None, None))
    for r in outlier_stats(df, [c for c in OUTLIER_COLUMNS if c in has]).collect():
        findings.append(("outlier", r["column_name"], r["outlier_count"], None,
                         r["lower_fence"], r["upper_fence"]))
    rows = []
    for check, col, count, _, lo, hi in findings:
        if not count:
            continue
        share = None if check in ("rows", "gender_values") else (100.0 * count / total if total else 0.0)
        rows.append((check, col, int(count), share, lo, hi))
    return spark.createDataFrame(rows, FINDING_SCHEMA)
