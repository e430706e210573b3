"""Latest row per key: the collapse that a version-replacing table performs.

Both operators keep the *whole* row whose ordering tuple is greatest within
its key. They are written as an aggregation of ``max(struct(order..., row))``
rather than a window: the aggregation combines map-side, so a key that holds
a large share of all rows is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_by_key(df: DataFrame, keys: Sequence[str],
                  order: Sequence[str | Column],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` lists the version column first and then the tie breakers
    (an arrival sequence, a load id, a source rank). Rows equal in every
    order column are interchangeable only when they are copies; callers
    must give a tie breaker that separates distinct rows.
    ``columns`` picks the payload returned (default: all non-key columns).
    """
    keys = list(keys)
    payload = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    ordered = [_col(o).alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.max(F.struct(*ordered, F.struct(*[F.col(c) for c in payload]).alias("_row")))
    return (df.groupBy(*keys).agg(best.alias("_best"))
              .select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in payload]))


def read_final(df: DataFrame, keys: Sequence[str], version: str,
               tiebreak: Sequence[str | Column] = ()) -> DataFrame:
    """Collapse appended versions at read time: per key, the row of the
    highest ``version`` (a load id for append-per-run tables)."""
    return latest_by_key(df, keys, [version, *tiebreak])
