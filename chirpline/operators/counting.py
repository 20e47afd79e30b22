"""Counting, thresholds, top-k and text rendering of per-key counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def count_by(df: DataFrame, key: str, count_name: str = "count") -> DataFrame:
    """Rows per distinct ``key`` value (a null key is its own group).

    Planned as a partial aggregate on every partition, one exchange on the key and a
    final aggregate, so a key holding a third of all rows is pre-combined per task.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def count_non_null_by(df: DataFrame, key: str, count_name: str = "count") -> DataFrame:
    """SQL ``COUNT(key) ... GROUP BY key``: a null key's group reports 0."""
    return df.groupBy(key).agg(F.count(F.col(key)).alias(count_name))


def filter_min_count(counts: DataFrame, min_count: int, count_col: str = "count") -> DataFrame:
    """Keep groups whose count is at least ``min_count``."""
    return counts.where(F.col(count_col) >= F.lit(min_count))


def top_k(counts: DataFrame, k: int, order_col: str, *tie_breakers: str) -> DataFrame:
    """The ``k`` rows with the largest ``order_col``; ties broken by the given columns, ascending.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: every task keeps only
    its own k best rows, so nothing unbounded reaches a single task.
    """
    ordering = [F.col(order_col).desc()] + [F.col(c).asc_nulls_first() for c in tie_breakers]
    return counts.orderBy(*ordering).limit(k)


def format_pairs(counts: DataFrame, key: str = "usr", count_col: str = "count") -> DataFrame:
    """Render ``key,count`` text lines, unquoted (the CSV writer would add quotes)."""
    return counts.select(F.concat_ws(",", F.col(key), F.col(count_col).cast("string")).alias("value"))
