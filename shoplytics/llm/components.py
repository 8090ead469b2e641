"""Connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import store


class Forest:
    """Groups items 0 to ``size - 1`` of one task by the links it finds.

    A group of n items is passed on as n - 1 links, however many it had.
    """

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def _root(self, item: int) -> int:
        parent = self._parent
        while parent[item] != item:
            parent[item] = item = parent[parent[item]]
        return item

    def roots(self) -> np.ndarray:
        """The smallest item of every item's group."""
        while not np.array_equal(self._parent, up := self._parent[self._parent]):
            self._parent = up
        return self._parent

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        roots = self.roots()
        apart = roots[left] != roots[right]
        pairs = np.unique(np.stack([roots[left[apart]], roots[right[apart]]], 1), axis=0)
        for a, b in pairs.tolist():
            a, b = self._root(a), self._root(b)
            self._parent[max(a, b)] = min(a, b)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has two bigint columns, either order, repeats allowed; the result
    has ``node`` and ``component`` for every id but the smallest of its group. Each
    pass hangs the neighbours of an id onto the smallest of them, first the
    larger neighbours, then the smaller ones, until every group is a star. An
    id with very many neighbours is reduced by partial minima, never gathered.
    """
    left, right = links.columns
    edges = store(links.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).distinct(), "links")
    seen = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()) != seen:
        seen = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
        hung = edges.join(lowest, "a")
        edges = store(hung.select("a", F.col("m").alias("b"))
                      .union(hung.where("b > m").select("b", "m")).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
