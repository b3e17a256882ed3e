"""Evaluate expensive columns exactly once per row.

The optimizer pushes a filter written above a projection down below it and
substitutes the projected expressions into the filter, so an expensive value
(an XML parse, a name choice over nested arrays) used by a filter and by the
output is computed several times per row. A generator's output cannot be pushed
through, so the values are produced by inlining a one-element array: they are
computed once, and everything above reads the stored result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(df: DataFrame, columns: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """``df``'s ``keep`` columns (all when None) plus ``columns``, each evaluated once per row."""
    base = df.columns if keep is None else keep
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*base, F.inline(F.array(packed)))
