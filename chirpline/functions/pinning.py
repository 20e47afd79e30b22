"""Computing an expensive per-row value once.

Catalyst pushes filters below projections and substitutes aliased expressions into
them.  For a value used by many checks (a split line, a parsed JSON document) that
would re-evaluate the expensive expression once per use.  Emitting the value
through a one-element ``explode`` creates a generator node that predicates cannot be
pushed through, so the value is computed once per row and later expressions read the
column.  Every input row yields exactly one output row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def pin(df: DataFrame, value: Column, name: str, *keep: str) -> DataFrame:
    """``df``'s ``keep`` columns (all when empty) plus ``name`` = ``value``, computed once per row."""
    cols = list(keep) if keep else df.columns
    return df.select(*cols, F.explode(F.array(value)).alias(name))
