"""High-value segment: rows strictly above the mean on five metrics.

The means are one aggregate read back as five scalars; the segment is then a
narrow, code-generated filter, and its size, share and descriptive
statistics come from one more aggregate with the segment condition inside
(conditional aggregates), so the whole report costs two passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.stats import pct
from shoplytics.operators.quantiles import exact_quantiles_multi

METRICS = ["income", "avg_session_duration", "login_count", "purchase_items_count", "avg_price"]
DESCRIBE_COLUMNS = ["age", "income", "avg_session_duration", "login_count",
                    "purchase_items_count", "avg_price"]
STAT_NAMES = ["count", "mean", "stddev", "min", "q25", "q50", "q75", "max"]


def mean_thresholds(df: DataFrame, metrics=METRICS) -> DataFrame:
    """Mean of each metric over its own non-null values (one row)."""
    return df.agg(*[F.avg(F.col(m).cast("double")).alias(f"{m}_mean") for m in metrics])


def thresholds_of(df: DataFrame, metrics=METRICS) -> dict:
    """{metric: mean} of the metrics present in ``df``."""
    present = [m for m in metrics if m in df.columns]
    row = mean_thresholds(df, present).first()
    return {m: row[f"{m}_mean"] for m in present}


def segment_condition(thresholds: dict) -> Column:
    """Strictly above every threshold; a null metric (or no threshold) fails."""
    cond = F.lit(True)
    for m, t in thresholds.items():
        if t is None:
            return F.lit(False)
        cond = cond & F.coalesce(F.col(m).cast("double") > F.lit(float(t)), F.lit(False))
    return cond


def high_value_users(df: DataFrame, metrics=METRICS, thresholds: dict | None = None) -> DataFrame:
    """Rows strictly above the mean on every metric present."""
    thresholds = thresholds if thresholds is not None else thresholds_of(df, metrics)
    return df.where(segment_condition(thresholds))


def _share_aggs(cond: Column) -> list:
    return [F.count_if(cond).alias("segment_count"), F.count(F.lit(1)).alias("total_count")]


def segment_share(df: DataFrame, metrics=METRICS, thresholds: dict | None = None) -> DataFrame:
    """Segment size, all rows and the segment's percentage, in one aggregate."""
    thresholds = thresholds if thresholds is not None else thresholds_of(df, metrics)
    return df.agg(*_share_aggs(segment_condition(thresholds))).select(
        "segment_count", "total_count", pct(F.col("segment_count"), F.col("total_count")).alias("segment_pct"))


def _describe_aggs(df: DataFrame, cols: list[str], where: Column | None) -> list:
    """Moments per column; quartiles are exact bracketed order statistics."""
    quarts = exact_quantiles_multi(df, cols, [0.25, 0.5, 0.75], where=where)
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        if where is not None:
            v = F.when(where, v)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"),
                 F.array(*[F.lit(x).cast("double") for x in quarts[c]]).alias(f"q{i}"),
                 F.max(v).alias(f"hi{i}")]
    return aggs


def _describe_rows(cols: list[str]) -> Column:
    return F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("count"),
        F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"), F.col(f"lo{i}").alias("min"),
        F.col(f"q{i}")[0].alias("q25"), F.col(f"q{i}")[1].alias("q50"), F.col(f"q{i}")[2].alias("q75"),
        F.col(f"hi{i}").alias("max")) for i, c in enumerate(cols)])


def describe(df: DataFrame, cols=DESCRIBE_COLUMNS, where: Column | None = None) -> DataFrame:
    """count, mean, sample stddev, min, linear quartiles and max per column (long form).

    With ``where`` only the rows meeting it count, without filtering first.
    """
    cols = [c for c in cols if c in df.columns]
    return df.agg(*_describe_aggs(df, cols, where)).select(F.inline(_describe_rows(cols)))


def segment_report(df: DataFrame, metrics=METRICS, describe_cols=DESCRIBE_COLUMNS,
                   thresholds: dict | None = None) -> DataFrame:
    """(section, metric, column_name, value): size, share, thresholds and statistics."""
    thresholds = thresholds if thresholds is not None else thresholds_of(df, metrics)
    cond = segment_condition(thresholds)
    cols = [c for c in describe_cols if c in df.columns]
    wide = df.agg(*_share_aggs(cond), *_describe_aggs(df, cols, cond))
    size = [F.struct(F.lit("size").alias("section"), F.lit("segment_count").alias("metric"),
                     F.lit(None).cast("string").alias("column_name"),
                     F.col("segment_count").cast("double").alias("value")),
            F.struct(F.lit("size").alias("section"), F.lit("segment_pct").alias("metric"),
                     F.lit(None).cast("string").alias("column_name"),
                     pct(F.col("segment_count"), F.col("total_count")).alias("value"))]
    thr = [F.struct(F.lit("threshold").alias("section"), F.lit("mean").alias("metric"),
                    F.lit(m).alias("column_name"), F.lit(thresholds.get(m)).cast("double").alias("value"))
           for m in metrics]
    stats = wide.select(F.inline(_describe_rows(cols)))
    desc = stats.select(F.inline(F.array(*[
        F.struct(F.lit("describe").alias("section"), F.lit(n).alias("metric"), F.col("column_name"),
                 F.col(n).cast("double").alias("value")) for n in STAT_NAMES])))
    head = wide.select(F.inline(F.array(*size, *thr)))
    return head.unionByName(desc)
