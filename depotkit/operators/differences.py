"""Find what differs between a table and its copy from hashes of key ranges.

Both sides hash their rows range by range, where they are. Only ranges whose
hashes differ are looked at again, in narrower ranges, and at last by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys in a range, level by level
WIDTHS = (1 << 20, 1 << 12)


def _range(key: str, width: int) -> Column:
    return F.floor(F.col(key) / F.lit(width)).alias("range")


def range_hashes(df: DataFrame, key: str, columns: Sequence[str], width: int) -> DataFrame:
    """Number of rows and one hash of all of them per range of ``width`` keys."""
    return df.groupBy(_range(key, width)).agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(key, *columns)).alias("hash"))


def differing_ranges(source: DataFrame, copy: DataFrame, key: str, columns: Sequence[str], width: int) -> DataFrame:
    """Ranges in which the two sides don't hold the same rows."""
    a, b = (range_hashes(df, key, columns, width) for df in (source, copy))
    return (a.withColumnsRenamed({"n": "n_a", "hash": "hash_a"}).join(b, "range", "full")
             .where(~(F.col("n").eqNullSafe(F.col("n_a")) & F.col("hash").eqNullSafe(F.col("hash_a")))).select("range"))


def in_differing_ranges(source: DataFrame, copy: DataFrame, key: str, columns: Sequence[str],
                        widths: Sequence[int] = WIDTHS) -> tuple[DataFrame, DataFrame]:
    """The rows of both sides that lie in ranges that differ at every level."""
    for width in widths:
        ranges = differing_ranges(source, copy, key, columns, width)
        source, copy = (df.withColumn("range", _range(key, width)).join(ranges, "range", "left_semi").drop("range")
                        for df in (source, copy))
    return source, copy


def changed_rows(source: DataFrame, copy: DataFrame, key: str, columns: Sequence[str],
                 widths: Sequence[int] = WIDTHS) -> DataFrame:
    """Rows of ``source`` that ``copy`` lacks or holds with other ``columns``.
    ``key`` is a whole number, unique on each side and never NULL."""
    source, copy = in_differing_ranges(source, copy, key, columns, widths)
    same = F.col(f"s.{key}") == F.col(f"c.{key}")
    for c in columns:
        same &= F.col(f"s.{c}").eqNullSafe(F.col(f"c.{c}"))
    return source.alias("s").join(copy.alias("c"), same, "left_anti")
