"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame

from ..session import scratch_root, store

__all__ = ["as_uri", "discard", "new_file", "store", "store_once"]


def as_uri(folder: str) -> str:
    """A folder as the URI that tasks on any machine open."""
    return folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}"


@contextmanager
def new_file(uri: str) -> Iterator[fs.NativeFile]:
    """Write a file from a task; it is there under its name only once complete.

    A task that is run again, or twice at once, so leaves one good file.
    """
    files, place = fs.FileSystem.from_uri(uri)
    files.create_dir(os.path.dirname(place))
    partial = f"{place}.{uuid.uuid4().hex}"
    with files.open_output_stream(partial, compression=None) as out:
        yield out
    files.move(partial, place)


def store_once(df: DataFrame, purpose: str) -> DataFrame:
    """``store`` for a step among many: its shuffle files go as soon as it is written, and ``discard`` removes it."""
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, "false")
    conf.set(key, "true")
    try:
        path = scratch_root(df.sparkSession, purpose)
        df.write.parquet(path)
    finally:
        conf.set(key, before)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``store_once`` wrote and that nothing reads any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(table.stored_at)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
