"""Whitening against numpy's own decompositions."""
import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplytics.llm.whitening import fit_whitening, identity_error, principal_directions, usable, whiten

RANDOM = np.random.default_rng(2)
MATRICES = {
    "random": RANDOM.normal(size=(40, 40)),
    "graded": RANDOM.normal(size=(30, 30)) * 10.0 ** -np.arange(30),
    "equal values": np.eye(20) * 3,
    "groups of equal values": np.diag([3, 3, 3, 1, 1, 1, 0.5]),
    "orthogonal": np.linalg.qr(RANDOM.normal(size=(30, 30)))[0],
    "low rank": RANDOM.normal(size=(40, 5)) @ RANDOM.normal(size=(5, 40)),
    "zero": np.zeros((5, 5)),
    "single": np.array([[2.0]]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_directions_equal_a_full_decomposition(name):
    matrix = MATRICES[name]
    values, directions = principal_directions(np.linalg.qr(matrix, mode="r"), len(matrix))
    exact = np.linalg.svd(matrix, compute_uv=False)[: len(values)] ** 2
    assert np.allclose(values, exact, rtol=1e-11, atol=0)
    assert len(values) == {"low rank": 5, "zero": 0}.get(name, len(values))
    assert np.abs(directions.T @ directions - np.eye(len(values))).max(initial=0) < 1e-9
    assert np.abs(matrix.T @ (matrix @ directions) - directions * values).max(initial=0) < 1e-11 * max(values, default=1)


def test_whitened_vectors_are_uncorrelated(spark):
    mixed = RANDOM.normal(size=(500, 6)) @ RANDOM.normal(size=(6, 6)) + 1e6
    odd = [(900, None), (901, []), (902, [1.0, None]), (903, [float("nan")] * 6)]
    rows = [(i, x.tolist()) for i, x in enumerate(mixed)] + [(0, mixed[0].tolist())] + odd
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<double>").withColumn("whitened", F.lit("x")).where(usable(F.col("vector")))
    model = fit_whitening(table.repartition(7), components=4)
    result = whiten(table, model)
    used = np.vstack([mixed, mixed[:1]])
    covariance = np.cov(used.T, bias=True)
    assert model.rows == 501 and np.allclose(model.variances, np.linalg.eigvalsh(covariance)[::-1][:4], rtol=1e-7)
    assert np.isclose(model.total, np.trace(covariance))
    got = np.array([row.whitened for row in result.collect()])
    assert np.abs(got.T @ got / len(got) - np.eye(4)).max() < 1e-8
    assert identity_error(result) < 1e-8


def test_vectors_without_variance_have_no_directions(spark):
    table = spark.createDataFrame([(1, [1, 2])] * 3, "vec_id bigint, vector array<bigint>")
    for rows in (table, table.limit(0)):
        assert not len(fit_whitening(rows).variances)
        assert all(row.whitened == [] for row in whiten(rows, fit_whitening(rows)).collect())
