"""Grouped counts, ranked top-k and limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotkit.operators.profile import conditional_count, distinct_count

__all__ = ["group_count", "conditional_count", "distinct_count", "top_k_per_group", "limit_rows"]


def group_count(df: DataFrame, keys: Sequence[str], column: str | None = None,
                name: str = "qty") -> DataFrame:
    """Non-NULL values of ``column`` per group (all rows when None)."""
    c = F.count(F.col(column)) if column else F.count(F.lit(1))
    return df.groupBy(*keys).agg(c.alias(name))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.
    Spark plans the ``row_number() <= k`` filter as a per-task group limit
    before the shuffle, so each task sends at most ``k`` rows per group."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(rank_name, rank.cast("int")).where(F.col(rank_name) <= k)


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` in ``order_by`` (repeatable); the
    ordered form is a bounded take-ordered, not a full sort."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
