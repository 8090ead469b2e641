"""Purchase patterns kept current while export files arrive, in any order.

Both patterns join what arrives with what is stored. Each batch writes its rows to a
folder with its number and the new result as a snapshot with that number. It starts
from the results of the batches before it, so a batch that is run again after a
failure changes nothing twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplytics.operators.baskets import category_baskets
from shoplytics.operators.purchases import purchase_headers, purchase_items
from shoplytics.operators.rules import itemsets_of_counted_sets
from shoplytics.operators.sequences import ORDER, WINDOW_DAYS, pair_counts
from shoplytics.session import materialize
from shoplytics.streaming.snapshots import Snapshots

RESULT = "result"


class _Arrived:
    """Rows of earlier and of this batch, in one table of a folder per batch."""

    def __init__(self, spark: SparkSession, folder: str, number: int):
        self._spark, self._folder, self._number = spark, folder, number

    def add(self, rows: DataFrame) -> DataFrame:
        path = f"{self._folder}/batch={self._number}"
        rows.write.mode("overwrite").parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def earlier(self, like: DataFrame) -> DataFrame:
        """What was stored before this batch; ``like`` has the columns and is stored already."""
        return self._spark.read.parquet(self._folder).where(F.col("batch") < self._number).select(like.columns)


def _same(one: DataFrame, two: DataFrame, columns: list[str]):
    condition = F.lit(True)
    for name in columns:
        condition &= one[name].eqNullSafe(two[name])
    return condition


def _run(stream: DataFrame, state_dir: str, add: Callable[[DataFrame, int], None]) -> StreamingQuery:
    placed = stream.withColumn("row_no", F.struct("_metadata.file_path", "_metadata.row_index"))
    return (placed.writeStream.option("checkpointLocation", os.path.join(state_dir, "progress"))
            .foreachBatch(add).trigger(availableNow=True).start())


def keep_sequential_patterns(stream: DataFrame, catalog: DataFrame, categories: list[str], state_dir: str) -> StreamingQuery:
    """Add the ordered category pairs of newly arrived files to the counts in ``state_dir``.

    New items pair with those of the same user that arrived before, bought earlier or
    later. Only stored items within a month's reach of a new one are read: pairs are
    counted over them with and without the new items, and the difference is added.
    """
    result = Snapshots(stream.sparkSession, os.path.join(state_dir, RESULT))

    def add(batch: DataFrame, number: int) -> None:
        arrived = _Arrived(batch.sparkSession, os.path.join(state_dir, "items"), number)
        period = F.floor(F.unix_date(F.to_date("ts")) / WINDOW_DAYS).alias("period")
        new = arrived.add(purchase_items(purchase_headers(batch), catalog).select("user_id", *ORDER, "category", period))
        reach = new.select("user_id", F.explode(F.sequence(F.col("period") - 1, F.col("period") + 1)).alias("period")).distinct()
        earlier = arrived.earlier(new)
        near = materialize(earlier.join(reach, _same(earlier, reach, ["user_id", "period"]), "left_semi"))
        counts = pair_counts(near.union(new), categories=categories).union(
            pair_counts(near, categories=categories).withColumn("pair_count", -F.col("pair_count")))
        before = result.read(before=number)
        counts = counts if before is None else counts.union(before)
        result.write(counts.groupBy("antecedent", "consequent").agg(F.sum("pair_count").alias("pair_count")).where("pair_count > 0"), number)

    return _run(stream, state_dir, add)


def keep_category_itemsets(stream: DataFrame, catalog: DataFrame, min_support: float, state_dir: str) -> StreamingQuery:
    """Bring the frequent sets of categories bought by one user on one day up to date with newly arrived files.

    The state holds how many day baskets there are of each different set. A basket
    that grows leaves the count of its old set and enters that of its new one.
    """
    sets, result = (Snapshots(stream.sparkSession, os.path.join(state_dir, name)) for name in ("sets", RESULT))

    def add(batch: DataFrame, number: int) -> None:
        arrived = _Arrived(batch.sparkSession, os.path.join(state_dir, "bought"), number)
        items = purchase_items(purchase_headers(batch), catalog)
        new = arrived.add(items.select("user_id", F.to_date("ts").alias("ts"), "category").distinct())
        days, earlier = new.select("user_id", "ts").distinct(), arrived.earlier(new)
        touched = materialize(earlier.join(days, _same(earlier, days, ["user_id", "ts"]), "left_semi"))
        changes = (category_baskets(touched.union(new)).select("categories", F.lit(1).alias("baskets"))
                   .union(category_baskets(touched).select("categories", F.lit(-1))))
        before = sets.read(before=number)
        changes = changes if before is None else changes.union(before)
        sets.write(changes.groupBy("categories").agg(F.sum("baskets").alias("baskets")).where("baskets > 0"), number)
        result.write(itemsets_of_counted_sets(sets.read(before=number + 1), "categories", "baskets", min_support), number)

    return _run(stream, state_dir, add)
