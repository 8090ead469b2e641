"""Streaming queries: run the stream over the export until all files present
are read, then return the published result.

Each query takes an optional ``state_dir``. A later call with the same folder reads
only files that arrived since; without one, every call starts anew.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplytics.plans import tables as T
from shoplytics.plans.patterns import RULE_SETTINGS
from shoplytics.session import scratch_root
from shoplytics.streaming import counts as S
from shoplytics.streaming import intake
from shoplytics.streaming import patterns as SP
from shoplytics.streaming import profile


def _run(spark: SparkSession, data_dir: str, name: str, aggregate, state_dir: str | None) -> DataFrame:
    root = state_dir or scratch_root(spark, name)
    stream = S.export_stream(spark, T.table_path(data_dir, T.SHOPPERS))
    out = os.path.join(root, "result")
    q = S.run_counts(stream, aggregate, out, os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return S.published(spark, out)


def stream_period_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    cat = T.catalog(spark, data_dir)
    return _run(spark, data_dir, "stream_period_counts", lambda s: S.period_counts(s, cat), state_dir)


def stream_refund_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    cat = T.catalog(spark, data_dir)
    return _run(spark, data_dir, "stream_refund_counts", lambda s: S.refund_counts(s, cat), state_dir)


def stream_high_value_payments(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    cat = T.catalog(spark, data_dir)
    return _run(spark, data_dir, "stream_high_value_payments", lambda s: S.high_value_payments(s, cat), state_dir)


def stream_gender_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return _run(spark, data_dir, "stream_gender_counts", S.gender_counts, state_dir)


def purchase_intake_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every purchase that has arrived, each different export row once."""
    root = state_dir or scratch_root(spark, "purchase_intake")
    intake.take_in(S.export_stream(spark, T.table_path(data_dir, T.SHOPPERS)), root).awaitTermination()
    return spark.read.parquet(os.path.join(root, intake.PURCHASES)).drop("batch")


def stream_sequential_patterns(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ordered category pairs within 30 days over all files that have arrived."""
    root = state_dir or scratch_root(spark, "stream_sequential_patterns")
    stream = S.export_stream(spark, T.table_path(data_dir, T.SHOPPERS))
    SP.keep_sequential_patterns(stream, T.catalog(spark, data_dir), T.category_domain(spark, data_dir), root).awaitTermination()
    return S.published(spark, os.path.join(root, SP.RESULT))


def stream_category_itemsets(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Frequent sets of categories of one user's day over all files that have arrived."""
    root = state_dir or scratch_root(spark, "stream_category_itemsets")
    stream = S.export_stream(spark, T.table_path(data_dir, T.SHOPPERS))
    SP.keep_category_itemsets(stream, T.catalog(spark, data_dir), RULE_SETTINGS["category"][2], root).awaitTermination()
    return S.published(spark, os.path.join(root, SP.RESULT))


def incremental_quality_profile(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Nulls, invalid and different values and quartiles of every column over all files that have arrived."""
    root = state_dir or scratch_root(spark, "incremental_quality_profile")
    profile.keep_profile(S.export_stream(spark, T.table_path(data_dir, T.SHOPPERS)), root).awaitTermination()
    return profile.profile(spark, root)
