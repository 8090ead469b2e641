"""Writers for cleaned tables, CSV exports, JSON reports and text listings.

All writes are distributed: executors write part files under the given
folder, and only the written folder's path is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HELPER_COLUMNS = ("file_path", "row_index", "row_no")


def _flat(df: DataFrame) -> DataFrame:
    """Arrays joined with ', ' and input-order helpers dropped, for text formats."""
    cols = []
    for f in df.schema.fields:
        if f.name in HELPER_COLUMNS:
            continue
        if f.dataType.typeName() == "array":
            cols.append(F.array_join(F.col(f.name).cast("array<string>"), ", ").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_parquet(df: DataFrame, path: str) -> str:
    df.drop(*[c for c in HELPER_COLUMNS if c in df.columns]).write.mode("overwrite").parquet(path)
    return path


def write_csv(df: DataFrame, path: str, skip_empty: bool = True) -> str | None:
    """CSV with a header; an empty result writes nothing and returns None."""
    if skip_empty and df.isEmpty():
        return None
    _flat(df).write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)
    return path


def write_json(df: DataFrame, path: str) -> str:
    df.drop(*[c for c in HELPER_COLUMNS if c in df.columns]).write.mode("overwrite").json(path)
    return path


def write_listing(df: DataFrame, path: str, kind_col: str = "kind", order_col: str = "rank") -> str:
    """One UTF-8 text file per kind: the listing lines in rank order."""
    text_cols = [c for c in df.columns if c not in (kind_col, order_col)]
    lines = df.select(kind_col, order_col, F.concat_ws("  ", *text_cols).alias("value"))
    (lines.repartition(kind_col).sortWithinPartitions(kind_col, order_col)
          .select(kind_col, "value")
          .write.mode("overwrite").partitionBy(kind_col).text(path))
    return path
