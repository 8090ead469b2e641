"""Tables that are replaced while others read them.

Every version of a table is a folder of its own. Spark marks a folder complete when
all its files are written, and readers take the latest complete one, so they never
see a part of a table: not during a write, and not after one that broke off.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


class Snapshots:
    """The versions of one table below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, keep: int = 2):
        self._spark, self._folder, self._keep = spark, folder.rstrip("/"), keep
        self._written: list[int] = []

    def _path(self, name: str = ""):
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}" if name else self._folder)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path

    def _numbers(self) -> list[int]:
        files, folder = self._path()
        names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
        return sorted(int(found[1]) for found in (re.fullmatch(r"version-(\d+)", name) for name in names) if found)

    def complete(self) -> list[int]:
        """Numbers of the versions that are whole, oldest first."""
        def whole(number: int) -> bool:
            files, mark = self._path(f"version-{number}/_SUCCESS")
            return files.exists(mark)

        return [number for number in self._numbers() if whole(number)]

    def write(self, table: DataFrame, number: int | None = None) -> None:
        """Add a version, by default after all others; one that is whole already stays as it is.

        Versions that this object wrote before are deleted, but for the last ``keep``.
        """
        if number is None:
            number = max(self._numbers(), default=-1) + 1
        elif number in self.complete():
            return
        table.write.mode("overwrite").parquet(f"{self._folder}/version-{number}")
        self._written.append(number)
        while len(self._written) > self._keep:
            files, old = self._path(f"version-{self._written.pop(0)}")
            files.delete(old, True)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The latest whole version, of those numbered under ``before`` if given; None if there is none."""
        numbers = [n for n in self.complete() if before is None or n < before]
        return self._spark.read.parquet(f"{self._folder}/version-{numbers[-1]}") if numbers else None
