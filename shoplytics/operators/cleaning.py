"""The six ordered cleaning steps and their audit log.

1. dedupe: keep the first row of each (user_name, fullname, email).
2. sparse: drop columns whose null share is strictly above a threshold.
3. missing: drop rows lacking income, login_history or purchase_history.
4. dates: parse last_login and registration_date into wall-clock timestamps.
5. outliers: null age and income values outside their interquartile fences.
6. income_outliers: drop the rows whose income step 5 nulled.

Each step sees the previous step's output. The audit is a long table
``(step, metric, column_name, value)`` built from a few aggregate passes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.dates import parse_wallclock
from shoplytics.functions.stats import is_missing, nan_to_null, pct
from shoplytics.operators.ordering import first_of_key
from shoplytics.operators.quality import USER_KEY, quartiles
from shoplytics.session import materialize
from shoplytics.sources.exports import shopper_columns

REQUIRED = ["income", "login_history", "purchase_history"]
DATE_COLUMNS = ["last_login", "registration_date"]
OUTLIER_COLUMNS = ["age", "income"]
AUDIT_SCHEMA = "step string, metric string, column_name string, value double"


def dedupe(df: DataFrame, keys=USER_KEY) -> DataFrame:
    """First row of each key in input order; later rows of the key are removed."""
    return first_of_key(df, keys)


def sparse_columns(df: DataFrame, threshold: float = 0.1) -> DataFrame:
    """(column_name, null_count, null_share, dropped) for every stored column."""
    cols = shopper_columns(df)
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                      for i, c in enumerate(cols)])
    share = F.coalesce(F.try_divide(F.col("null_count").cast("double"), F.col("_rows").cast("double")),
                       F.lit(0.0))
    return (wide.select("_rows", F.inline(pairs))
                .select("column_name", F.col("null_count").cast("bigint"), share.alias("null_share"),
                        (share > F.lit(threshold)).alias("dropped")))


def missing_reason(df: DataFrame, required=REQUIRED):
    """The first null required column of a row (NaN income is null), or null."""
    expr = F.lit(None).cast("string")
    for c in reversed([c for c in required if c in df.columns]):
        expr = F.when(is_missing(df, c), F.lit(c)).otherwise(expr)
    return expr


def missing_required_rows(df: DataFrame, required=REQUIRED) -> DataFrame:
    """Rows per reason; every reason and ``kept`` always present."""
    reasons = list(required) + ["kept"]
    counts = df.agg(*[F.count_if(F.coalesce(missing_reason(df, required), F.lit("kept")) == r)
                      .alias(f"_r{i}") for i, r in enumerate(reasons)])
    pairs = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(f"_r{i}").cast("bigint").alias("row_count"))
                      for i, r in enumerate(reasons)])
    return counts.select(F.inline(pairs))


def coerce_dates(df: DataFrame, cols=DATE_COLUMNS) -> DataFrame:
    """Parse the date columns that are text; other columns are unchanged."""
    out = df
    for c in cols:
        if c in df.columns and df.schema[c].dataType.typeName() == "string":
            out = out.withColumn(c, parse_wallclock(F.col(c)))
    return out


def outlier_fences(df: DataFrame, cols=OUTLIER_COLUMNS, k: float = 1.5) -> dict:
    """{column: (lower, upper)} from exact linear quartiles; (None, None) without values."""
    q = quartiles(df, cols)
    out = {}
    for c, (q1, q3) in q.items():
        out[c] = (None, None) if q1 is None else (q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return out


def _outside(c: str, fence) -> F.Column:
    lo, hi = fence
    if lo is None:
        return F.lit(False)
    v = nan_to_null(F.col(c).cast("double"))
    return F.coalesce((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(False))


def null_outliers(df: DataFrame, cols=OUTLIER_COLUMNS, k: float = 1.5,
                  fences: dict | None = None) -> DataFrame:
    """Null values strictly outside their fences; NaN income becomes null too."""
    cols = [c for c in cols if c in df.columns]
    fences = fences or outlier_fences(df, cols, k)
    out = df
    for c in cols:
        base = nan_to_null(F.col(c)) if df.schema[c].dataType.typeName() in ("double", "float") else F.col(c)
        out = out.withColumn(c, F.when(_outside(c, fences[c]), F.lit(None)).otherwise(base)
                             .cast(df.schema[c].dataType))
    return out


def drop_outliers(df: DataFrame, col: str = "income", k: float = 1.5,
                  fences: dict | None = None) -> DataFrame:
    """Remove rows whose ``col`` lies strictly outside its fences."""
    fences = fences or outlier_fences(df, [col], k)
    return df.where(~_outside(col, fences[col]))


def clean(df: DataFrame, threshold: float = 0.1, k: float = 1.5) -> tuple[DataFrame, DataFrame]:
    """Run the six steps; returns (cleaned rows, audit log).

    ``df`` carries ``file_path`` and ``row_index`` for input order; the
    cleaned output keeps them so callers can drop them when writing.
    """
    spark = df.sparkSession
    audit: list[tuple] = []

    def removed(step: str, col, before: int, after: int):
        audit.append((step, "rows_removed", col, float(before - after)))
        audit.append((step, "share", col, 100.0 * (before - after) / before if before else 0.0))

    cols_before = len(shopper_columns(df))
    rows_before = df.count()

    # 1. dedupe
    step1 = materialize(dedupe(df))
    n1 = step1.count()
    removed("dedupe", None, rows_before, n1)

    # 2. sparse columns
    sparse = sparse_columns(step1, threshold).where("dropped").collect()
    dropped = [r["column_name"] for r in sparse]
    for r in sparse:
        audit.append(("sparse", "null_share", r["column_name"], float(r["null_share"])))
    step2 = step1.drop(*dropped)

    # 3. rows missing a required column, charged to the first one
    required = [c for c in REQUIRED if c in step2.columns]
    reason = missing_reason(step2, required)
    per_reason = step2.agg(*[F.count_if(reason == c).alias(c) for c in required]).first() if required else {}
    entering = n1
    for c in required:
        audit.append(("missing", "rows_removed", c, float(per_reason[c])))
        audit.append(("missing", "share", c, 100.0 * per_reason[c] / entering if entering else 0.0))
    step3 = step2.where(reason.isNull()) if required else step2
    n3 = n1 - sum(per_reason[c] for c in required) if required else n1

    # 4. dates
    step4 = coerce_dates(step3)
    date_cols = [c for c in DATE_COLUMNS if c in step4.columns]
    # 5. outliers (fences from step 4's output)
    out_cols = [c for c in OUTLIER_COLUMNS if c in step4.columns]
    fences = outlier_fences(step4, out_cols, k)
    flags = {c: _outside(c, fences[c]) for c in out_cols}
    stat_aggs = ([F.count_if(F.col(c).isNull()).alias(f"d:{c}") for c in date_cols]
                 + [F.count_if(flags[c]).alias(f"o:{c}") for c in out_cols])
    stats = step4.agg(*stat_aggs).first() if stat_aggs else {}
    for c in date_cols:
        audit.append(("dates", "null_after", c, float(stats[f"d:{c}"])))
    for c in out_cols:
        lo, hi = fences[c]
        audit.append(("outliers", "lower_fence", c, lo))
        audit.append(("outliers", "upper_fence", c, hi))
        audit.append(("outliers", "values_nulled", c, float(stats[f"o:{c}"])))
    step5 = null_outliers(step4, out_cols, k, fences=fences)

    # 6. rows whose income was an outlier
    if "income" in out_cols:
        step6 = step4.where(~flags["income"])
        step6 = null_outliers(step6, out_cols, k, fences=fences)
        n6 = n3 - stats["o:income"]
        removed("income_outliers", None, n3, n6)
    else:
        step6, n6 = step5, n3

    cols_after = len(shopper_columns(step6))
    audit += [("shape", "rows_before", None, float(rows_before)),
              ("shape", "rows_after", None, float(n6)),
              ("shape", "columns_before", None, float(cols_before)),
              ("shape", "columns_after", None, float(cols_after)),
              ("shape", "row_change_pct", None,
               100.0 * (n6 - rows_before) / rows_before if rows_before else 0.0),
              ("deleted", "deleted", None, 1.0 if (n6 < rows_before or cols_after < cols_before) else 0.0)]
    return step6, spark.createDataFrame(audit, AUDIT_SCHEMA)
