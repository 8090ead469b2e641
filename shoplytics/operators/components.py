"""Groups of linked numbers, by contracting the links in a random order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.session import materialize

#: Bits of a number; the rest of a long holds its random priority.
NODE_BITS = 42


def _priority(node: str, turn: int) -> Column:
    """The number with random leading bits, so that a plain minimum picks one of several at random."""
    random = F.shiftrightunsigned(F.xxhash64(node, F.lit(turn)), NODE_BITS + 1)
    return F.shiftleft(random, NODE_BITS).bitwiseOR(F.col(node))


def smallest_linked(links: DataFrame) -> DataFrame:
    """The smallest number reachable from each linked one: ``node`` and ``smallest``.

    ``links`` has two columns of numbers from 0 to 2**42. In each turn every node joins the
    neighbour, or itself, that comes first in a new random order, and links are kept
    between the joined nodes only. A turn is expected to remove a quarter of the nodes or
    more whatever the graph's shape, so long chains need few turns. A node with very many
    links is reduced by partial minima.
    """
    one, two = links.columns
    nodes = links.select(F.col(one).alias("a"), F.col(two).alias("b"))
    edges, steps = materialize(nodes.where("a <> b").distinct()), []
    while not edges.isEmpty():
        turn = len(steps)
        both = edges.union(edges.select("b", "a"))
        first = F.least(F.min(_priority("b", turn)), F.min(_priority("a", turn)))
        step = materialize(both.groupBy("a").agg(first.bitwiseAND(F.lit((1 << NODE_BITS) - 1)).alias("into")))
        steps.append(step)
        joined = (edges.join(step, "a").select("b", F.col("into").alias("one"))
                       .join(step.withColumnRenamed("a", "b"), "b").select("one", F.col("into").alias("two")))
        edges = materialize(joined.where("one <> two").select(F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b")).distinct())
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("smallest"))
    groups = steps.pop()
    while steps:  # from the few nodes of the last turn back to all
        later = groups.select(F.col("a").alias("into"), F.col("into").alias("end"))
        groups = steps.pop().join(later, "into", "left").select("a", F.coalesce("end", "into").alias("into"))
    groups = materialize(groups)
    smallest = groups.groupBy("into").agg(F.min("a").alias("smallest"))
    return groups.join(smallest, "into").select(F.col("a").alias("node"), "smallest")
