"""Exact order statistics and quantiles without holding every value in one task.

Spark's ``percentile`` is exact but its final merge keeps one counter per
distinct value in a single task, which does not scale for continuous columns
such as income. Here two passes serve any number of columns:

1. per column, ``count`` and approximate quantiles on both sides of each wanted
   place (rank error at most n / accuracy), which bracket the wanted ranks;
2. the rows below each bracket, and for each value inside it, are counted.

The counts are then added up in order of value. A bracket holds about
4 n / accuracy different values at most, and a value that many rows share is one
of them. If a bracket does not hold its ranks, a wider one is tried.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from numbers import Rational

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.stats import nan_to_null


def order_statistics(df: DataFrame, cols: list[str], places: list[float | Rational],
                     ranks: Callable[[int, float | Rational], list[int]], accuracy: int = 100000,
                     where: Column | None = None) -> dict[tuple[str, float | Rational], tuple[int, list[float]]]:
    """{(column, place): (n, values at its ranks)}, ranks counting from 0 in sorted order.

    ``places`` are shares from 0 to 1, and ``ranks(n, place)`` gives the ranks near
    that share of n non-null values. A column without values has empty lists.
    """
    values = [nan_to_null(F.col(c).cast("double")) for c in cols]
    x = df.select(*[(v if where is None else F.when(where, v)).alias(f"x{i}") for i, v in enumerate(values)])
    found: dict = {}
    open_keys = [(i, p) for i in range(len(cols)) for p in places]
    width = 2.0 / accuracy
    while open_keys:
        probes = sorted({min(max(float(p) + s * width, 0.0), 1.0) for _, p in open_keys for s in (-1, 1)})
        columns = sorted({i for i, _ in open_keys})
        head = x.agg(*[F.count(f"x{i}").alias(f"n{i}") for i in columns],
                     *[F.percentile_approx(f"x{i}", probes, accuracy).alias(f"a{i}") for i in columns]).first()
        found.update({(cols[i], p): (0, []) for i, p in open_keys if not head[f"n{i}"]})
        open_keys = [(i, p) for i, p in open_keys if head[f"n{i}"]]
        if not open_keys:
            break
        inside, wanted = [], []
        for key, (i, p) in enumerate(open_keys):
            approx = dict(zip(probes, head[f"a{i}"]))
            low = approx.get(float(p) - width, -math.inf)
            high = approx.get(float(p) + width, math.inf)
            v = F.col(f"x{i}")
            inside.append(F.when(v <= high, F.struct(F.lit(key).alias("key"), F.when(v >= low, v).alias("x"))))
            wanted += [(key, k) for k in ranks(head[f"n{i}"], p)]
        upto = F.sum("n").over(Window.partitionBy("key").orderBy(F.asc_nulls_first("x")))
        counts = (x.select(F.inline(F.array_compact(F.array(*inside)))).groupBy("key", "x")
                   .agg(F.count(F.lit(1)).alias("n")).withColumn("upto", upto).where(F.col("x").isNotNull()))
        # One row per wanted rank: bounded by columns x places x ranks.
        targets = F.broadcast(x.sparkSession.createDataFrame(sorted(set(wanted)), "key int, k bigint"))
        at = {(r.key, r.k): r.x for r in counts.join(targets, "key")
              .where((F.col("upto") > F.col("k")) & (F.col("upto") - F.col("n") <= F.col("k"))).collect()}
        missed = {key for key, k in wanted if (key, k) not in at}
        found.update({(cols[i], p): (head[f"n{i}"], [at[key, k] for k in ranks(head[f"n{i}"], p)])
                      for key, (i, p) in enumerate(open_keys) if key not in missed})
        open_keys = [pair for key, pair in enumerate(open_keys) if key in missed]
        width *= 16
    return found


def exact_quantiles_multi(df: DataFrame, cols: list[str], qs: list[float], accuracy: int = 100000,
                          where: Column | None = None) -> dict[str, list]:
    """{column: quantiles at position (n - 1) * q of its sorted non-null values}.

    ``where`` restricts the rows (for example to a segment) without a
    separate filtered copy.
    """
    def around(n: int, q: float) -> list[int]:
        below = math.floor((n - 1) * q)
        return [below, min(below + 1, n - 1)]

    def between(n: int, values: list[float], q: float) -> float | None:
        return values[0] + (values[1] - values[0]) * ((n - 1) * q % 1) if n else None

    found = order_statistics(df, cols, qs, around, accuracy, where)
    return {c: [between(*found[c, q], q) for q in qs] for c in cols}


def exact_quantiles_of(df: DataFrame, col: str, qs: list[float], accuracy: int = 100000) -> list:
    """Quantiles of one column at position (n - 1) * q of its sorted non-null values."""
    return exact_quantiles_multi(df, [col], qs, accuracy)[col]
