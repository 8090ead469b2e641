"""One purchase table kept from export files as they arrive.

Each different export row counts once, however far apart its copies arrive: the
stream's state holds the fingerprint of every row seen. It grows with the rows, so
on large exports set ``spark.sql.streaming.stateStore.providerClass`` to Spark's
RocksDB provider, which keeps it on disk.

Every micro-batch writes folders of its own, named by its number. A batch that is
run again after a failure replaces them, so no purchase is lost or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplytics.functions.json import object_fields, strict_json
from shoplytics.operators.ordering import row_fingerprint
from shoplytics.operators.purchases import purchase_headers

PURCHASES = "purchases"
QUARANTINE = "quarantine"


def rejection_reason() -> Column:
    """Why a row that is no usable purchase is none."""
    document = F.col("purchase_history")
    return (F.when(document.isNull(), "no purchase document")
             .when(object_fields(strict_json(document), ["purchase_date"]).isNull(), "purchase document is not one JSON object")
             .otherwise("no readable purchase date"))


def unusable_rows(batch: DataFrame, purchases: DataFrame) -> DataFrame:
    """The rows of ``batch`` that are none of its ``purchases``, matched by ``_row``.

    Both lie dealt by ``_row`` already. There are about as many purchases as rows, so they are merged, never broadcast.
    """
    return batch.join(purchases.select("_row").hint("merge"), "_row", "left_anti")


def take_in(stream: DataFrame, state_dir: str) -> StreamingQuery:
    """Add the files that arrived since the last run with ``state_dir`` to its tables.

    ``purchases`` and ``quarantine`` below that folder together hold each different
    row once; quarantined rows keep all their columns and get a ``reason``.
    """
    stored = stream.columns

    def write(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        purchases = purchase_headers(batch, keep=("_row",), texts=("order_no",))
        (purchases.select("user_id", "order_no", "ts", "payment_method", "payment_status", "item_slots")
                  .write.mode("overwrite").parquet(os.path.join(state_dir, PURCHASES, f"batch={number}")))
        (unusable_rows(batch, purchases).select(*stored, rejection_reason().alias("reason"))
              .write.mode("overwrite").parquet(os.path.join(state_dir, QUARANTINE, f"batch={number}")))
        batch.unpersist()

    return (stream.withColumn("_row", row_fingerprint(stored)).dropDuplicates(["_row"])
                  .writeStream.option("checkpointLocation", os.path.join(state_dir, "progress"))
                  .foreachBatch(write).trigger(availableNow=True).start())
