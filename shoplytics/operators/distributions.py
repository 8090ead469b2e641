"""The figures behind the distribution charts: shares, summaries, histograms,
density curves, box statistics and tiers. Each returns the table a chart is
drawn from; all are aggregates over the full data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.stats import pct
from shoplytics.operators.quantiles import exact_quantiles_multi, exact_quantiles_of

ROW_POSITION = ["file_path", "row_index"]


def value_shares(df: DataFrame, col: str) -> DataFrame:
    """Count and percentage of each non-null value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select(col, "row_count", pct(F.col("row_count"), total).alias("share_pct"))


def chunk_sample(df: DataFrame, chunk: int = 10000, cap: int = 1000, seed: int = 0) -> DataFrame:
    """At most ``cap`` rows drawn uniformly from each run of ``chunk`` rows of each file.

    Rows are ranked inside their chunk by a seeded hash of their position, so
    the draw is repeatable and needs no driver-side state.
    """
    chunk_no = F.floor(F.col("row_index") / F.lit(chunk)).cast("bigint")
    w = Window.partitionBy("file_path", "_chunk").orderBy("_h", "row_index")
    return (df.withColumn("_chunk", chunk_no)
              .withColumn("_h", F.xxhash64(F.lit(seed), "file_path", "row_index"))
              .withColumn("_r", F.row_number().over(w))
              .where(F.col("_r") <= cap)
              .withColumnRenamed("_chunk", "chunk_no")
              .drop("_h", "_r"))


def numeric_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Mean, exact median, min and max per column."""
    medians = {c: v[0] for c, v in exact_quantiles_multi(df, cols, [0.5]).items()}
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"m{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("mean"),
                              F.lit(medians[c]).cast("double").alias("median"), F.col(f"lo{i}").alias("min"),
                              F.col(f"hi{i}").alias("max")) for i, c in enumerate(cols)])
    return df.agg(*aggs).select(F.inline(rows))


def _range(df: DataFrame, col: str):
    r = df.agg(F.min(F.col(col).cast("double")).alias("lo"), F.max(F.col(col).cast("double")).alias("hi"),
               F.count(F.col(col)).alias("n"), F.stddev_samp(F.col(col).cast("double")).alias("s")).first()
    return r["lo"], r["hi"], r["n"], r["s"]


def bin_edges(lo: float, hi: float, bins: int) -> tuple[float, float]:
    """(low edge, width); a constant column spans [x - 0.5, x + 0.5]."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, (hi - lo) / bins


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width bins over [min, max], the maximum in the last bin, empty bins kept."""
    spark = df.sparkSession
    lo, hi, n, _ = _range(df, col)
    if not n:
        return spark.createDataFrame([], "column_name string, bin int, lower double, upper double, count bigint")
    start, width = bin_edges(lo, hi, bins)
    v = F.col(col).cast("double")
    b = F.least(F.floor((v - F.lit(start)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = df.where(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
                .select(F.lit(col).alias("column_name"), "bin",
                        (F.lit(start) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                        (F.lit(start) + F.col("bin") * F.lit(width)).alias("upper"),
                        F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def column_ranges(df: DataFrame, cols: list[str]) -> dict:
    """{column: (min, max, non-null count, sample stddev)} in one aggregate."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"), F.count(v).alias(f"n{i}"),
                 F.stddev_samp(v).alias(f"s{i}")]
    r = df.agg(*aggs).first()
    return {c: (r[f"lo{i}"], r[f"hi{i}"], r[f"n{i}"], r[f"s{i}"]) for i, c in enumerate(cols)}


def _stacked(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, v) for every non-null value of the columns, in one pass."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
    return df.select(F.inline(pairs)).where(F.col("v").isNotNull())


def histograms(df: DataFrame, bins: dict[str, int]) -> DataFrame:
    """Histograms of several columns from one range pass and one counting pass."""
    spark = df.sparkSession
    ranges = column_ranges(df, list(bins))
    params = []
    for c, b in bins.items():
        lo, hi, n, _ = ranges[c]
        if n:
            start, width = bin_edges(lo, hi, b)
            params.append((c, b, start, width))
    schema = "column_name string, bin int, lower double, upper double, count bigint"
    if not params:
        return spark.createDataFrame([], schema)
    # One row per column: bounded by the number of histograms.
    p = F.broadcast(spark.createDataFrame(params, "column_name string, bins int, start double, width double"))
    b = F.least(F.floor((F.col("v") - F.col("start")) / F.col("width")) + 1, F.col("bins")).cast("int")
    counts = (_stacked(df, [c for c, *_ in params]).join(p, "column_name")
              .groupBy("column_name", b.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = p.select("column_name", "start", "width",
                    F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    return (grid.join(counts, ["column_name", "bin"], "left")
                .select("column_name", F.col("bin").cast("int").alias("bin"),
                        (F.col("start") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
                        (F.col("start") + F.col("bin") * F.col("width")).alias("upper"),
                        F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


KERNEL_REACH = 39  # bandwidths beyond which the normal density is 0 in double precision
BOXES_PER_BANDWIDTH = 16
MOMENTS = 15  # terms that give every density to ten digits with boxes of this size


def density_curves(df: DataFrame, bins: dict[str, int], points: int = 200) -> DataFrame:
    """Gaussian density curves (Scott's bandwidth) of several columns, scaled to bin counts.

    A fast Gauss transform: values are summed into boxes of a sixteenth of the
    bandwidth, each box as a few moments around its middle, and the moments give the
    box's share of the density at every point in reach. What is shuffled depends on
    the number of boxes, not on that of the values. Columns with under two values or
    without spread have no curve.
    """
    spark = df.sparkSession
    ranges = column_ranges(df, list(bins))
    params = []
    for c, b in bins.items():
        lo, hi, n, s = ranges[c]
        if n and n >= 2 and s and lo < hi:
            h = s * n ** (-0.2)
            _, width = bin_edges(lo, hi, b)
            params.append((c, lo, (hi - lo) / (points - 1), h, 1.0 / (n * h * math.sqrt(2 * math.pi)),
                           float(n * width)))
    schema = "column_name string, point int, x double, density double, scaled_count double"
    if not params:
        return spark.createDataFrame([], schema)
    # One row per column: bounded by the number of curves.
    p = F.broadcast(spark.createDataFrame(
        params, "column_name string, lo double, step double, h double, norm double, scale double"))
    place = (F.col("v") - F.col("lo")) / F.col("h") * BOXES_PER_BANDWIDTH
    boxed = (_stacked(df, [c for c, *_ in params]).join(p, "column_name")
             .select("column_name", F.floor(place).alias("box"), ((place - F.floor(place) - 0.5) / BOXES_PER_BANDWIDTH).alias("u")))
    # exp(-(t - u)^2 / 2) = exp(-t^2 / 2) * sum over k of t^k * (exp(-u^2 / 2) * u^k / k!)
    weight = F.exp(F.col("u") * F.col("u") * -0.5)
    moments = [F.sum(math.prod([F.col("u")] * k, start=weight)) / float(math.factorial(k)) for k in range(MOMENTS)]
    boxes = boxed.groupBy("column_name", "box").agg(*[m.alias(f"m{k}") for k, m in enumerate(moments)]).join(p, "column_name")
    middle, reach = (F.col("box") + 0.5) / BOXES_PER_BANDWIDTH * F.col("h"), F.col("h") * KERNEL_REACH
    first = F.greatest(F.lit(0), F.ceil((middle - reach) / F.col("step")))
    last = F.least(F.lit(points - 1), F.floor((middle + reach) / F.col("step")))
    near = F.when(first <= last, F.sequence(first.cast("int"), last.cast("int")))
    reached = (boxes.withColumn("p", F.explode(near))
               .withColumn("t", F.col("p") * F.col("step") / F.col("h") - (F.col("box") + 0.5) / BOXES_PER_BANDWIDTH))
    series = F.lit(0.0)
    for k in reversed(range(MOMENTS)):
        series = series * F.col("t") + F.col(f"m{k}")
    sums = (reached.select("column_name", "p", (F.exp(F.col("t") * F.col("t") * -0.5) * series * F.col("norm")).alias("share"))
            .groupBy("column_name", "p").agg(F.sum("share").alias("density")))
    grid = p.select("column_name", "lo", "step", "scale", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("p"))
    dens = grid.join(sums, ["column_name", "p"], "left").fillna(0.0, ["density"])
    return dens.select("column_name", (F.col("p") + 1).cast("int").alias("point"),
                       (F.col("lo") + F.col("p") * F.col("step")).alias("x"), "density",
                       (F.col("density") * F.col("scale")).alias("scaled_count"))


def box_stats(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    v = F.col(col).cast("double")
    q = exact_quantiles_of(df, col, [0.25, 0.5, 0.75])
    q = None if q[0] is None else q
    spark = df.sparkSession
    schema = ("column_name string, q1 double, median double, q3 double, lower_whisker double, "
              "upper_whisker double, outlier_count bigint")
    if not q:
        return spark.createDataFrame([(col, None, None, None, None, None, 0)], schema)
    q1, med, q3 = q
    lo, hi = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
    inside = (v >= F.lit(lo)) & (v <= F.lit(hi))
    return df.agg(
        F.lit(col).alias("column_name"), F.lit(q1).alias("q1"), F.lit(med).alias("median"),
        F.lit(q3).alias("q3"), F.min(F.when(inside, v)).alias("lower_whisker"),
        F.max(F.when(inside, v)).alias("upper_whisker"),
        F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).cast("bigint").alias("outlier_count"))


def tiers(df: DataFrame, col: str, edges: tuple[float, float], labels: tuple[str, str, str],
          preset: str | None = None) -> DataFrame:
    """Rows in (< a), [a, b) and (>= b), all three tiers always present."""
    a, b = edges
    v = F.col(col)
    counts = df.where(v.isNotNull()).agg(
        F.count_if(v < a).alias("t0"), F.count_if((v >= a) & (v < b)).alias("t1"),
        F.count_if(v >= b).alias("t2"), F.count(F.lit(1)).alias("n"))
    rows = F.array(*[F.struct(F.lit(label).alias("tier"), F.col(f"t{i}").cast("bigint").alias("row_count"))
                     for i, label in enumerate(labels)])
    out = counts.select("n", F.inline(rows)).select(
        "tier", "row_count", pct(F.col("row_count"), F.col("n")).alias("share_pct"))
    if preset is not None:
        out = out.select(F.lit(preset).alias("preset"), "*")
    return out
