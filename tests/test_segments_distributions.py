import math
import statistics

import pytest

from shoplytics.operators import distributions as D
from shoplytics.operators import segments as G
from shoplytics.plans.distributions import SESSION_PRESETS
from shoplytics.sources.exports import with_summaries


def test_high_value_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "income double")
    assert [r.income for r in G.high_value_users(df, ["income"]).collect()] == [3.0]


def test_summaries(spark):
    # Made-up documents.
    df = spark.createDataFrame([('{"avg_price":5}', '{"avg_session_duration": 12, "login_count": "7"}'),
                                ('{"items": null, "avg_price": 5}', "{'login_count': 3}"),
                                ('{"items": [1, {"id": 2}], "categories": "书"}', '{"login_count": 4}')],
                               "purchase_history string, login_history string")
    got = [tuple(r) for r in with_summaries(df, []).collect()]
    assert got == [(None, 0, 5.0, 12.0, None), (None, None, None, None, None), ("书", 2, None, None, 4)]


def test_histogram_example(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (4.0,), (10.0,)], "x double")
    assert [r["count"] for r in D.histogram(df, "x", 5).orderBy("bin").collect()] == [1, 1, 1, 0, 1]
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    h = D.histogram(const, "x", 4).orderBy("bin").collect()
    assert h[0].lower == 2.5 and h[-1].upper == 3.5 and sum(r["count"] for r in h) == 2


def test_tiers_examples(spark):
    df = spark.createDataFrame([(29,), (30,), (59,), (60,)], "x int")
    got = [r.row_count for r in D.tiers(df, "x", (30, 60), ("<30", "30-59", ">=60")).collect()]
    assert got == [1, 2, 1]
    s = spark.createDataFrame([(v,) for v in (49.0, 50.0, 60.0, 70.0, 179.0, 180.0)], "x double")
    chart = [r.row_count for r in D.tiers(s, "x", SESSION_PRESETS["chart"], ("s", "m", "l")).collect()]
    console = [r.row_count for r in D.tiers(s, "x", SESSION_PRESETS["console"], ("s", "m", "l")).collect()]
    assert chart == [1, 2, 3] and console == [2, 3, 1]


def direct_curve(values, bins, points):
    """(x, density, scaled count) by one kernel per value and point."""
    n, lo, hi = len(values), min(values), max(values)
    h = statistics.stdev(values) * n ** -0.2
    for p in range(points):
        x = lo + p * (hi - lo) / (points - 1)
        density = math.fsum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in values) / (n * h * math.sqrt(2 * math.pi))
        yield x, density, density * n * (hi - lo) / bins


@pytest.mark.parametrize("values", [[1.0, 2.0, 2.0, 5.0, 9.0],
                                    [float(i % 7) for i in range(2000)] + [1e6],
                                    [-1e3 * math.log(1 - i / 3000) for i in range(3000)]])
def test_density_equals_direct_sum(spark, values):
    df = spark.createDataFrame([(v, -v) for v in values] + [(None, None)], "x double, y double")
    rows = D.density_curves(df, {"x": 4, "y": 7}, points=40).orderBy("column_name", "point").collect()
    expected = [*direct_curve(values, 4, 40), *direct_curve([-v for v in values], 7, 40)]
    assert len(rows) == len(expected) == 80
    for r, wanted in zip(rows, expected):
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-300) for a, b in zip((r.x, r.density, r.scaled_count), wanted)), (r, wanted)


def test_no_density_without_spread(spark):
    df = spark.createDataFrame([(0.1, 1.0, None)] * 3 + [(0.1, None, None)], "same double, few double, none double")
    assert D.density_curves(df, {"same": 3, "few": 3, "none": 3}).count() == 0


def test_box_stats(spark):
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, 4.0, 100.0)], "x double")
    r = D.box_stats(df, "x").first()
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.outlier_count) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_chunk_sample_counts(spark):
    from pyspark.sql import functions as F
    df = spark.range(2500).select(F.lit("f").alias("file_path"), F.col("id").alias("row_index"))
    got = {r.chunk_no: r["count"] for r in D.chunk_sample(df, chunk=1000, cap=100).groupBy("chunk_no").count().collect()}
    assert got == {0: 100, 1: 100, 2: 100}


def test_conditional_describe_equals_filtered(spark):
    from pyspark.sql import functions as F
    rows = [(float(i), float(i % 7), i % 3) for i in range(50)]
    df = spark.createDataFrame(rows, "income double, avg_price double, age int")
    cond = F.col("income") > 20
    a = {r.column_name: tuple(r)[1:] for r in G.describe(df, ["age", "income", "avg_price"], where=cond).collect()}
    b = {r.column_name: tuple(r)[1:] for r in G.describe(df.where(cond), ["age", "income", "avg_price"]).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k])
    rep = {(r.section, r.metric, r.column_name): r.value
           for r in G.segment_report(df, ["income", "avg_price"], ["income"]).collect()}
    seg = df.where((F.col("income") > 24.5) & (F.col("avg_price") > sum(i % 7 for i in range(50)) / 50)).count()
    assert rep[("size", "segment_count", None)] == seg
    assert rep[("size", "segment_pct", None)] == pytest.approx(100.0 * seg / 50)
    assert rep[("threshold", "mean", "income")] == pytest.approx(24.5)


def test_fused_histograms_equal_single_column(spark):
    rows = [(float(i % 13), float((i * 7) % 31) if i % 5 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "a double, b double")
    bins = {"a": 6, "b": 4}
    fused = {(r.column_name, r.bin): (r.lower, r.upper, r["count"]) for r in D.histograms(df, bins).collect()}
    single = {(r.column_name, r.bin): (r.lower, r.upper, r["count"])
              for c, k in bins.items() for r in D.histogram(df, c, k).collect()}
    assert fused == single
