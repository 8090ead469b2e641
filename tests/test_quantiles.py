import random

import pytest

from shoplytics.operators.quantiles import exact_quantiles_of


def linear(values, q):
    v = sorted(values)
    r = (len(v) - 1) * q
    k = int(r)
    nxt = v[min(k + 1, len(v) - 1)]
    return v[k] + (nxt - v[k]) * (r - k)


@pytest.mark.parametrize("accuracy", [50, 100000])
def test_exact_quantiles_match_sorting(spark, accuracy):
    rnd = random.Random(5)
    values = [rnd.choice([rnd.gauss(50, 20), float(rnd.randint(0, 5))]) for _ in range(3000)]
    rows = [(v,) for v in values] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "x double").repartition(7)
    qs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantiles_of(df, "x", qs, accuracy=accuracy)
    assert got == pytest.approx([linear(values, q) for q in qs])


def test_small_and_empty(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert exact_quantiles_of(df, "x", [0.25, 0.75]) == pytest.approx([1.75, 4.75])
    empty = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles_of(empty, "x", [0.5]) == [None]


def test_multi_column_with_condition(spark):
    from pyspark.sql import functions as F
    from shoplytics.operators.quantiles import exact_quantiles_multi
    rnd = random.Random(9)
    rows = [(rnd.gauss(0, 1), float(rnd.randint(0, 9)), i % 3) for i in range(2000)]
    df = spark.createDataFrame(rows, "a double, b double, g int")
    got = exact_quantiles_multi(df, ["a", "b"], [0.1, 0.5, 0.9], accuracy=40, where=F.col("g") == 1)
    for j, c in enumerate(["a", "b"]):
        vals = [r[j] for r in rows if r[2] == 1]
        assert got[c] == pytest.approx([linear(vals, q) for q in (0.1, 0.5, 0.9)])
