"""Near-duplicate embeddings by an epsilon grid order join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import Forest, connected_components
from .storage import store

#: Leading principal dimensions whose grid cells order the vectors.
CELLS = ["c0", "c1", "c2", "c3"]

#: Vectors in an interval that one task joins with another, and in one that is compared directly.
BLOCK_ROWS, LEAF_ROWS = 1024, 128


def _units(vectors: list, width: int) -> np.ndarray:
    """Vectors at length one in double precision, shorter ones filled with zeros."""
    full = np.zeros((len(vectors), width))
    for row, vector in zip(full, vectors):
        row[: len(vector)] = vector
    full /= np.abs(full).max(axis=1, keepdims=True)
    return full / np.sqrt((full * full).sum(axis=1, keepdims=True))


def _principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Directions in which the unit vectors spread most, from sums over all of them."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            units = _units(batch.column(0).to_pylist(), width)
            total += np.vstack([units.sum(0), units.T @ units])
        yield pa.record_batch([pa.array(range(total.size)), pa.array(total.ravel())], ["i", "x"])

    sums = vectors.mapInArrow(moments, "i bigint, x double").groupBy("i").agg(F.sum("x").alias("x")).orderBy("i").collect()
    total = np.array([row.x for row in sums]).reshape(width + 1, width)
    mean = total[0] / np.trace(total[1:])
    return np.linalg.eigh(total[1:] / np.trace(total[1:]) - np.outer(mean, mean))[1][:, ::-1][:, : len(CELLS)]


class _IntervalJoin:
    """Joins intervals of the grid order, halving them and skipping parts more than a cell apart."""

    def __init__(self, units: np.ndarray, cells: np.ndarray, rows: np.ndarray, min_cosine: float):
        self.units, self.cells, self.rows, self.min_cosine = units, cells, rows, min_cosine
        self.forest, self.links = Forest(len(units)), np.zeros(len(units))

    def join(self, a: slice, b: slice) -> None:
        one, two = self.cells[a], self.cells[b]
        if not len(one) or not len(two) or (one.min(0) > two.max(0) + 1).any() or (two.min(0) > one.max(0) + 1).any():
            return
        if max(len(one), len(two)) <= LEAF_ROWS:
            self.compare(a, b)
            return
        (a1, a2), (b1, b2) = ((slice(s.start, m := (s.start + s.stop) // 2), slice(m, s.stop)) for s in (a, b))
        for x, y in ((a1, b1), (a1, b2), (a2, b2)) if a == b else ((a1, b1), (a1, b2), (a2, b1), (a2, b2)):
            self.join(x, y)

    def compare(self, a: slice, b: slice) -> None:
        near = self.units[a] @ self.units[b].T >= self.min_cosine
        left, right = np.nonzero(np.triu(near, 1) if a == b else near)
        left, right = left + a.start, right + b.start
        for x, y in ((left, right), (right, left)):
            self.links += np.bincount(x, self.rows[y], len(self.links))
        self.forest.link(left, right)


def _class_links(classes: DataFrame, width: int, min_cosine: float) -> DataFrame:
    """Rows ``id``, ``other``, ``links``: from one pair of blocks, a linked vector's group and its number of links."""
    axes = _principal_axes(classes.select("vector"), width)
    side = math.sqrt(max(2 - 2 * min_cosine, 1e-12)) * (1 + 1e-9)
    columns = {**dict.fromkeys(["label", "width", "id", "n", "vector"]), **dict.fromkeys(CELLS[: axes.shape[1]])}
    cells = CELLS[: axes.shape[1]]

    def with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.floor(_units(batch.column("vector").to_pylist(), width) @ axes / side).astype(np.int32)
            yield pa.record_batch([*batch.columns, *(pa.array(c) for c in at.T.copy())], list(columns))

    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in classes.schema] + [f"{c} int" for c in cells])
    ordered = classes.mapInArrow(with_cells, schema).repartitionByRange("label", "width", *cells, "id")
    rows = store(ordered.sortWithinPartitions("label", "width", *cells, "id").withColumn(
        "block", F.floor(F.monotonically_increasing_id() / BLOCK_ROWS)), "grid-order")

    bounds = rows.groupBy("label", "width", "block").agg(*[f(c).alias(f"{n}_{c}") for c in cells for n, f in (("low", F.min), ("high", F.max))])
    left = bounds.select("*", F.explode(F.sequence(F.col("low_c0") - 1, F.col("high_c0") + 1)).alias("cell")).alias("a")
    right = bounds.select("*", F.explode(F.sequence("low_c0", "high_c0")).alias("cell")).alias("b")
    near = F.expr("a.block <= b.block AND a.cell = greatest(a.low_c0 - 1, b.low_c0)")  # the first cell they share
    for c in cells:
        near &= F.expr(f"a.low_{c} <= b.high_{c} + 1 AND b.low_{c} <= a.high_{c} + 1")
    same = F.expr("a.label = b.label AND a.width = b.width AND a.cell = b.cell")
    pairs = left.join(right, same & near).selectExpr("a.label", "a.width", "a.block AS one", "b.block AS two")
    sides = pairs.select("*", F.explode(F.array_distinct(F.array("one", "two"))).alias("block"))

    def join_blocks(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["block", *cells, "id"], ignore_index=True)
        join = _IntervalJoin(_units(part["vector"].tolist(), width), part[cells].to_numpy(), part["n"].to_numpy(), min_cosine)
        cut = int((part["block"] == part["one"]).sum())
        first, rest = slice(0, cut), slice(cut, len(part))
        join.join(first, rest if cut < len(part) else first)
        found = np.flatnonzero(join.links)
        ids = part["id"].to_numpy()
        return pd.DataFrame({"id": ids[found], "other": ids[join.forest.roots()[found]], "links": join.links[found].astype(np.int64)})

    return (rows.join(sides, ["label", "width", "block"]).groupBy("label", "width", "one", "two")
            .applyInPandas(join_blocks, "id bigint, other bigint, links bigint"))


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", min_cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine``, and group them.

    Equal vectors are first reduced to one. The rest are sorted by their grid
    cells on the leading principal dimensions, a cell being as wide as linked
    unit vectors can be apart, and cut into intervals. Intervals that lie more
    than a cell apart in any dimension are never compared.

    Returns ``id_col``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable, itself included) and ``kept``
    (whether that is its own id). A vector that is null, empty, zero, has a null
    or non-finite component, or has no label links with nothing; so do vectors of
    different lengths. Rows that repeat an id count as separate vectors.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    links = F.coalesce(F.col("label").isNotNull() & F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    usable, alone = rows.where(links), rows.where(~links)
    classes = store(usable.groupBy("label", F.size("vector").alias("width"), "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("n")).select("label", "width", "id", "n", "vector"), "vector-classes")
    width = classes.agg(F.max("width")).first()[0]
    if width is None:
        found = classes.selectExpr("id", "id AS other", "n AS links")
    else:
        found = store(_class_links(classes, width, min_cosine), "vector-links")
    groups = connected_components(found.select("id", "other"))
    linked = (classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(groups, F.col("id") == F.col("node"), "left")
              .select("label", "vector", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return (usable.join(linked, ["label", "vector"]).select("id", "n_links", "component_id")
            .union(alone.select("id", F.lit(0).cast("bigint"), "id"))
            .select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate groups of the ``embeddings`` with equal labels."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
