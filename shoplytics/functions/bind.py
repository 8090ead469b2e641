"""Evaluate a sub-expression once and reuse it inside a larger expression.

The optimizer inlines projected columns into later filters and projections
(for example when it pushes a filter below a projection). An expensive
sub-expression referenced several times - a JSON parse, a regular-expression
match - would then be computed once per reference. ``let`` binds the value to
a lambda variable so it is computed once per row wherever it ends up.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def select_once(df: DataFrame, keep: list, computed: dict[str, Column]) -> DataFrame:
    """``df.select(*keep, *computed)`` with the computed columns as generated columns.

    A filter on a projected column is normally pushed below the projection,
    with the column's expression substituted, so an expensive decode runs in
    the filter and again in the projection. Columns produced by ``inline``
    of a one-element array are outputs of a generator, which filters on them
    cannot pass; each expression is then evaluated once per row.
    """
    row = F.struct(*[v.alias(k) for k, v in computed.items()])
    return df.select(*keep, F.inline(F.array(row)))
