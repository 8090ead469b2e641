"""Input-order helpers: first row per key and occurrence numbers within a key.

Both avoid putting all rows of a key into one task. The first row of a key is
found with a map-side-combined ``min`` of the row position, then matched back
on the unique row position. Occurrence numbers are computed per (key, block
of input rows) and offset by the counts of the key's earlier blocks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_POSITION = ["file_path", "row_index"]
BLOCK_ROWS = 1 << 20


def row_fingerprint(cols: list[str]) -> Column:
    """A checksum that rows share only if equal in all ``cols``; nulls are equal, and so are NaNs.

    Repeated rows are then found without shuffling whole rows. Neither the order of the
    columns nor a column without a value changes it, so rows of files that differ in these still match.
    """
    return F.sha2(F.to_json(F.struct(*sorted(cols)), {"ignoreNullFields": "true",
                                                      "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}), 256)


def late_rows(purchases: DataFrame, least_days: int = 20, most_days: int = 400,
              block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Purchases dated ``least_days`` to ``most_days`` before a neighbour in input order.

    ``purchases`` has ``row_no``, ``user_id`` and ``ts``. Rows are compared within
    blocks of input rows; only the first and last purchase of each block are taken
    to the blocks beside it, so no task sees all rows.
    """
    blocks = purchases.select("row_no", "user_id", "ts", F.floor(F.col("row_no") / block_rows).alias("_blk"))
    order = Window.orderBy("_blk")
    edges = (blocks.groupBy("_blk").agg(F.min_by("ts", "row_no").alias("_first"), F.max_by("ts", "row_no").alias("_last"))
                   .select("_blk", F.lag("_last").over(order).alias("_before"), F.lead("_first").over(order).alias("_after")))
    near = Window.partitionBy("_blk").orderBy("row_no")
    later = F.greatest(F.coalesce(F.lag("ts").over(near), "_before"), F.coalesce(F.lead("ts").over(near), "_after"))
    return (blocks.join(edges, "_blk").withColumn("neighbour_ts", later)
                  .withColumn("days_late", F.extract(F.lit("DAY"), F.col("neighbour_ts") - F.col("ts")).cast("int"))
                  .where(F.col("days_late").between(least_days, most_days))
                  .select("row_no", "user_id", "ts", "neighbour_ts", "days_late"))


def first_of_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row (in file, row order) of each key; nulls are equal."""
    firsts = (df.groupBy(*keys)
                .agg(F.min(F.struct(*ROW_POSITION)).alias("_first"))
                .select(F.col("_first.file_path").alias("file_path"),
                        F.col("_first.row_index").alias("row_index")))
    return df.join(firsts, ROW_POSITION, "left_semi")


def occurrence(df: DataFrame, keys: list[str], name: str = "occurrence",
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Number the rows of each key from 1 in input order."""
    blk = df.withColumn("_blk", F.floor(F.col("row_index") / F.lit(block_rows)))
    counts = blk.groupBy(*keys, "file_path", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*keys).orderBy("file_path", "_blk")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                            F.col("file_path").alias("_fp"), F.col("_blk").alias("_b"),
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    cond = reduce(lambda a, b: a & b,
                  [blk[k].eqNullSafe(offsets[f"_k_{k}"]) for k in keys]
                  + [blk["file_path"] == offsets["_fp"], blk["_blk"] == offsets["_b"]])
    w = Window.partitionBy(*keys, "file_path", "_blk").orderBy("row_index")
    joined = blk.join(offsets, cond)
    return (joined.withColumn(name, (F.row_number().over(w) + F.col("_off")).cast("bigint"))
                  .drop("_blk", "_fp", "_b", "_off", *[f"_k_{k}" for k in keys]))
