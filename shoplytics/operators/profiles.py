"""A quality profile of a table whose parts can be merged.

Counts are exact. The number of different values and the quartiles come from
sketches, so the profile of a part is small and that of the whole needs no row again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.json import json_valid
from shoplytics.functions.stats import is_missing
from shoplytics.operators.quality import JSON_COLUMNS
from shoplytics.sources.exports import shopper_columns

QUARTILE_COLUMNS = ["age", "income", "credit_score"]
DISTINCT_BITS = 14  # standard error of the number of different values: 0.7 %
RANK_SIZE = 1000  # quartiles lie within 0.4 % of their rank


def _invalid(df: DataFrame, name: str) -> Column | None:
    """Whether a value breaks the rule of its column, if there is one."""
    if name == "age":
        return ~F.col(name).between(0, 120)
    if name == "email":
        return ~F.coalesce(F.col(name).contains("@"), F.lit(False))
    if name in JSON_COLUMNS:
        return ~json_valid(name) if df.schema[name].dataType.typeName() == "string" else F.lit(False)
    return None


def profile_part(df: DataFrame) -> DataFrame:
    """One row per column with its counts and sketches, from one pass."""
    aggregates, rows = [F.count(F.lit(1)).alias("row_count")], []
    for i, name in enumerate(shopper_columns(df)):
        missing, invalid = is_missing(df, name), _invalid(df, name)
        measures = {"null_count": F.count_if(missing),
                    "distinct": F.hll_sketch_agg(F.when(~missing, F.xxhash64(name)), DISTINCT_BITS)}
        if invalid is not None:
            measures["invalid_count"] = F.count_if(invalid)
        if name in QUARTILE_COLUMNS:
            measures["ranks"] = F.kll_sketch_agg_double(F.when(~missing, F.col(name).cast("double")), RANK_SIZE)
        aggregates += [measure.alias(f"{key}{i}") for key, measure in measures.items()]
        empty = {"invalid_count": F.lit(None).cast("bigint"), "ranks": F.lit(None).cast("binary")}
        rows.append(F.struct(F.lit(name).alias("column_name"), F.col("row_count"), *[
            (F.col(f"{key}{i}") if key in measures else empty[key]).alias(key)
            for key in ("null_count", "invalid_count", "distinct", "ranks")]))
    return df.agg(*aggregates).select(F.inline(F.array(*rows)))


def merge_parts(parts: DataFrame) -> DataFrame:
    """The profile of all rows whose profiles are in ``parts``."""
    return parts.groupBy("column_name").agg(
        *[F.sum(c).alias(c) for c in ("row_count", "null_count", "invalid_count")],
        F.hll_union_agg("distinct").alias("distinct"), F.kll_merge_agg_double("ranks", RANK_SIZE).alias("ranks"))


def read_profile(merged: DataFrame) -> DataFrame:
    """Counts, estimated number of different values and quartiles of every column.

    A column that came up only in later parts counts as null in the earlier ones.
    """
    all_rows = F.max("row_count").over(Window.partitionBy())
    quartiles = F.when(F.kll_sketch_get_n_double("ranks") > 0, F.kll_sketch_get_quantile_double(
        "ranks", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))))
    return (merged.select("*", all_rows.alias("all_rows"), quartiles.alias("quartiles"))
            .select("column_name", F.col("all_rows").alias("row_count"),
                    (F.col("null_count") + F.col("all_rows") - F.col("row_count")).alias("null_count"), "invalid_count",
                    F.hll_sketch_estimate("distinct").alias("distinct_count"),
                    *[F.col("quartiles")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))]))
