"""Whitening of vectors by a bidiagonal qd solver.

The centred rows are reduced to one triangle block by block, the triangle to two
diagonals. The differential qd algorithm finds its singular values to full relative
accuracy, and twisted factorizations give the direction of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import store_once

TINY, EPS = np.finfo(float).tiny, np.finfo(float).eps

#: Triangles that one task stacks and reduces to one.
FAN_IN = 32

#: Neighbouring variances closer than this share count as one when directions are made orthogonal.
CLUSTER_GAP = 1e-5


def bidiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reflections from both sides; the diagonal, the one above it, and the right-hand side's product."""
    work, right = np.array(matrix, float), np.eye(len(matrix))

    def reflector(column: np.ndarray) -> np.ndarray:
        v = column / max(np.abs(column).max(), TINY)
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        return v / max(np.linalg.norm(v), TINY)

    for k in range(len(work) - 1):
        v = reflector(work[k:, k])
        work[k:, k:] -= 2 * np.outer(v, v @ work[k:, k:])
        if k < len(work) - 2:
            v = reflector(work[k, k + 1:])
            work[k:, k + 1:] -= 2 * np.outer(work[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _dqds_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One qd transform; None if the shift was above the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    least = d
    for i, off in enumerate(e):
        top = d + off
        if d < 0:
            return None
        ratio = q[i + 1] / top if top > 0 else 0.0
        new_q.append(top)
        new_e.append(off * ratio)
        d = d * ratio - shift if top > 0 else q[i + 1] - shift
        least = min(least, d)
    return None if d < 0 else ([*new_q, d], new_e, least)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first, by shifted qd transforms."""
    q, e = (np.square(x).tolist() for x in (diagonal, above))
    found, moved, shift = [], 0.0, 0.0
    while q:
        if len(q) == 1 or e[-1] <= EPS ** 2 * (moved + q[-1]):
            found.append(moved + q.pop())
            e = e[:-1]
            shift = 0.0
            continue
        step = _dqds_step(q, e, shift)
        while step is None:
            shift = shift / 4 if shift > EPS * moved else 0.0
            step = _dqds_step(q, e, shift)
        moved += shift
        q, e, least = step
        shift = max(0.0, least - np.sqrt(e[-1] * least)) * (1 - 1e-3) if e[-1] < 0.1 * least else least / 4
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float):
    """A solver for the bidiagonal matrix's square less ``value``, factored from both ends to meet where it is most singular."""
    n, pivots, links = len(diagonal), diagonal ** 2, above / np.where(diagonal[:-1] == 0, TINY, diagonal[:-1])
    floor = max(EPS ** 2 * value, TINY)
    safe = lambda x: x if abs(x) > floor else floor
    down, down_links, s = np.zeros(n), np.zeros(n - 1), np.zeros(n)
    up, up_links, p = np.zeros(n), np.zeros(n - 1), np.zeros(n)
    s[0], p[-1] = -value, pivots[-1] - value
    for i in range(n - 1):
        down[i] = safe(pivots[i] + s[i])
        down_links[i] = pivots[i] * links[i] / down[i]
        s[i + 1] = down_links[i] * links[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        rest = safe(p[i + 1])
        up[i + 1] = safe(pivots[i] * links[i] ** 2 + rest)
        up_links[i] = links[i] * pivots[i] / up[i + 1]
        p[i] = pivots[i] * (rest / up[i + 1]) - value
    middle = s + p + value
    k = int(np.argmin(np.abs(middle)))
    scale = np.concatenate([down[:k], [safe(middle[k])], up[k + 1:]])

    def solve(x: np.ndarray | None = None) -> np.ndarray:
        if x is None:  # the direction of the twist
            x = np.zeros(n)
            x[k] = 1.0
        else:
            x = x.copy()
            for i in range(k):
                x[i + 1] -= down_links[i] * x[i]
            for i in range(n - 1, k, -1):
                x[i - 1] -= up_links[i - 1] * x[i]
            x /= scale
            x /= np.abs(x).max()
        for i in range(k - 1, -1, -1):
            x[i] -= down_links[i] * x[i + 1]
        for i in range(k, n - 1):
            x[i + 1] -= up_links[i] * x[i]
        return x / np.linalg.norm(x)

    return solve


def principal_directions(triangle: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest squared singular values and, as columns, their right-hand directions.

    Values that rounding cannot tell from zero have no direction and are left out.
    """
    diagonal, above, right = bidiagonalize(triangle)
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if not scale:
        return np.empty(0), np.empty((len(triangle), 0))
    diagonal, above = diagonal / scale, above / scale
    values = squared_singular_values(diagonal, above)
    values = values[values > (len(values) * EPS) ** 2 * values[0]][:most]
    found, first, random = np.zeros((len(triangle), len(values))), 0, np.random.default_rng(1)
    for i, value in enumerate(values):
        solve = _twisted(diagonal, above, value)
        if i and values[i - 1] - value > CLUSTER_GAP * value:
            first = i
        if first == i:
            found[:, i] = solve()
            continue
        near = found[:, first:i]  # equal variances: any directions do that are orthogonal
        vector = random.normal(size=len(triangle))
        for _ in range(4):
            for _ in range(2):
                vector -= near @ (near.T @ vector)
            vector = solve(vector / np.linalg.norm(vector))
        vector -= near @ (near.T @ vector)
        found[:, i] = vector / np.linalg.norm(vector)
    return values * scale ** 2, right @ found


@dataclass
class Whitening:
    """What turns vectors into uncorrelated ones of variance one."""

    rows: int
    sums: np.ndarray
    variances: np.ndarray  # largest first
    directions: np.ndarray  # a column each
    total: float  # variance of all dimensions together


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _summed(rows: DataFrame, column: str, per_batch, kind: str) -> np.ndarray:
    """Sum over all batches of the numbers that ``per_batch`` makes of each."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                made = per_batch(_matrix(batch.column(0))).ravel()
                total = made if total is None else total + made
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total))), pa.array(total)], ["i", "x"])

    found = rows.select(column).mapInArrow(partial, f"i bigint, x {kind}").groupBy("i").agg(F.sum("x").alias("x")).orderBy("i").collect()
    return np.array([row.x for row in found])


def usable(vector: Column) -> Column:
    """Whether a vector is there, not empty, and holds finite numbers only."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def fit_whitening(vectors: DataFrame, vector_col: str = "vector", components: int = 32) -> Whitening:
    """Learn the ``components`` directions of largest variance from all vectors, which are usable and equally long.

    Sums of whole numbers are exact, and rows are centred before anything is
    multiplied. Tasks reduce their rows to triangles, which are stacked and reduced
    again until one is left. Without vectors, or where all are equal, no direction has variance.
    """
    kind = vectors.schema[vector_col].dataType.elementType.simpleString()
    rows, sums = vectors.count(), _summed(vectors, vector_col, lambda x: x.sum(0), kind)

    def triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                block = _matrix(batch.column(0))
                held = np.linalg.qr(block if held is None else np.vstack([held, block]), mode="r")
        if held is not None:
            yield pa.record_batch([pa.array(list(held), pa.list_(pa.float64()))], ["triangle"])

    def centred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([pa.array(list((_matrix(batch.column(0)) * rows - sums) / rows), pa.list_(pa.float64()))], ["row"])

    reduced = vectors.select(vector_col).mapInArrow(lambda batches: triangles(centred(batches)), "triangle array<double>")
    parts = reduced.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // FAN_IN)
        reduced = reduced.repartition(parts).mapInArrow(triangles, "triangle array<double>")
    triangle = np.zeros((len(sums), len(sums)))
    for at, row in enumerate(reduced.collect()):
        triangle[at] = row.triangle
    values, directions = principal_directions(triangle, components)
    return Whitening(rows, sums, values / max(rows, 1), directions, float((triangle ** 2).sum()) / max(rows, 1))


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "vector", out_col: str = "whitened") -> DataFrame:
    """Add the vectors in the model's directions, centred and divided by the deviation in each; a column of that name is replaced."""
    kept = vectors.drop(out_col)
    schema = kept.withColumn(out_col, F.array(F.lit(0.0))).schema
    turned = model.directions / np.sqrt(model.variances)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = (_matrix(batch.column(vector_col)) * model.rows - model.sums) / model.rows @ turned
                yield pa.record_batch([*batch.columns, pa.array(list(made), pa.list_(pa.float64()))], schema.names)

    return kept.mapInArrow(projected, schema)


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """How far the covariance of whitened vectors is from the identity, at its worst entry."""
    moments = _summed(whitened, column, lambda x: np.vstack([x.sum(0), x.T @ x]), "double")
    if not len(moments):
        return 0.0
    moments = moments.reshape(-1, int((np.sqrt(4 * len(moments) + 1) - 1) / 2)) / whitened.count()
    return float(np.abs(moments[1:] - np.outer(moments[0], moments[0]) - np.eye(len(moments) - 1)).max())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``embeddings`` in 32 uncorrelated directions, a row for each vector and direction.

    Entries are rounded down to 64ths and lifted by a million, as whole numbers, so
    that their sums and each vector's ``deviation`` from the mean are exact. Unusable vectors
    are left out.
    """
    source = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(usable(F.col("embedding")))
    vectors = source.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("vector"))
    model = fit_whitening(vectors)
    whitened = store_once(whiten(vectors, model), "whitened")
    exact = "decimal(38,0)"
    apart = F.zip_with("vector", F.array(*map(F.lit, model.sums.tolist())), lambda x, total: (x * model.rows - total).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast(exact), lambda sum_, x: (sum_ + x * x).cast(exact)).try_cast("bigint")
    shares = F.array(*map(F.lit, (model.variances / (model.total or 1)).tolist()))
    rows = whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.rows).cast("bigint").alias("n"), "deviation", "whitened",
                       F.element_at(shares, F.col("at") + 1).alias("explained"), F.lit(identity_error(whitened)).alias("identity_error"))
