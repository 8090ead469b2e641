"""Numeric helpers: NaN handling, percentages and ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN is treated as missing everywhere in this package."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(df: DataFrame, name: str) -> Column:
    """Null test for column ``name`` that also counts NaN in floating columns."""
    dtype = df.schema[name].dataType.typeName()
    c = F.col(f"`{name}`")
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as double, 0 when whole is 0."""
    return F.coalesce(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), F.lit(0.0))


def ratio(part: Column, whole: Column) -> Column:
    """part / whole as double, null when whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))
