"""Running counts over user-export files as they arrive.

A file stream over the export folder feeds the same item transforms as the
batch queries; a streaming aggregation keeps the counts in its state store,
and every micro-batch replaces the published table with the complete current
result (see :mod:`shoplytics.streaming.snapshots`). Counts are keyed by category, period, method or gender, so the state
is bounded by those domains and needs no watermark: late rows, whatever their
time, are counted in full. The checkpoint makes a stop and restart resume
without losing or double-counting files.
"""

from __future__ import annotations

from typing import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import purchases as P
from shoplytics.session import configure
from shoplytics.streaming.snapshots import Snapshots


def export_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of an export folder (or one export file), however old they are."""
    configure(spark)
    listed = spark.read.option("pathGlobFilter", "*.parquet").option("mergeSchema", "true").parquet(path)
    reader = spark.readStream.schema(listed.schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, _, name = path.rstrip("/").rpartition("/")
    if [unquote(f.rpartition("/")[2]) for f in listed.inputFiles()] == [name]:
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.option("pathGlobFilter", "*.parquet").parquet(path)


def run_counts(stream: DataFrame, aggregate: Callable[[DataFrame], DataFrame], output: str,
               checkpoint: str, available_now: bool = True):
    """Run ``aggregate`` over ``stream`` in complete mode, publishing snapshots below ``output``.

    Each micro-batch adds the full current result, so replaying a batch after a
    failure publishes the same table again. :func:`published` reads the latest.
    """
    snapshots = Snapshots(stream.sparkSession, output)

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshots.write(batch)

    writer = (aggregate(stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def published(spark: SparkSession, output: str) -> DataFrame:
    """The latest complete result of a stream."""
    result = Snapshots(spark, output).read()
    if result is None:
        raise FileNotFoundError(f"no result was published below {output}")
    return result


def stream_items(stream: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog-enriched items of a stream of export rows (stream-static join)."""
    return P.purchase_items(P.purchase_headers(stream), catalog)


def period_counts(stream: DataFrame, catalog: DataFrame) -> DataFrame:
    return P.period_counts(stream_items(stream, catalog))


def refund_counts(stream: DataFrame, catalog: DataFrame) -> DataFrame:
    return P.refund_counts(stream_items(stream, catalog))


def high_value_payments(stream: DataFrame, catalog: DataFrame) -> DataFrame:
    return P.high_value_payments(stream_items(stream, catalog))


def gender_counts(stream: DataFrame) -> DataFrame:
    return (stream.where(F.col("gender").isNotNull())
                  .groupBy("gender").agg(F.count(F.lit(1)).alias("row_count")))
