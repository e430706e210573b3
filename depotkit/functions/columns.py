"""Projection, filter, sentinel and time helpers.

All helpers return Spark ``Column`` expressions or apply built-in
projections, so they stay inside whole-stage code generation and reach the
Parquet scan as pushed filters where Spark can push them.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UTC = _dt.timezone.utc


def utc(ts: str) -> _dt.datetime:
    """Parse ``'YYYY-MM-DD[ HH:MM:SS]'`` as a UTC instant."""
    fmt = "%Y-%m-%d %H:%M:%S" if " " in ts else "%Y-%m-%d"
    return _dt.datetime.strptime(ts, fmt).replace(tzinfo=UTC)


def utc_day(c: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def utc_hour(c: str | Column) -> Column:
    """Timestamp truncated to its UTC hour, whatever the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_seconds(F.floor(F.unix_seconds(col) / 3600) * 3600)


to_day = utc_day


def stamp_load_time(df: DataFrame, name: str, at: _dt.datetime | None = None) -> DataFrame:
    """One whole-second load time on every row: ``at`` if given (repeatable
    across actions), else the query's start time."""
    ts = F.lit(at) if at is not None else F.date_trunc("second", F.current_timestamp())
    return df.withColumn(name, ts.cast("timestamp"))


def project_columns(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Pick, order and rename columns: a list keeps names, a mapping renames
    ``source -> target``."""
    if isinstance(columns, Mapping):
        return df.select(*[F.col(s).alias(t) for s, t in columns.items()])
    return df.select(*columns)


def flatten_struct(df: DataFrame, column: str, fields: Sequence[str],
                   keep: Sequence[str] = ()) -> DataFrame:
    """Lift the listed struct fields to top level and drop the struct."""
    return df.select(*keep, *[F.col(column).getField(f).alias(f) for f in fields])


def tag_source(df: DataFrame, column: str, value) -> DataFrame:
    """Write a constant origin tag, replacing any incoming value."""
    return df.withColumn(column, F.lit(value))


def date_range_filter(df: DataFrame, column: str, start: str, end: str) -> DataFrame:
    """Rows whose UTC day lies in ``[start, end)``.

    Written as a bound on the timestamp itself, so it reaches the Parquet
    scan as a pushed filter and row groups outside the range are skipped.
    """
    col = F.col(column)
    return df.where((col >= F.lit(utc(start))) & (col < F.lit(utc(end))))


def missing_predicate(column: str | Column, rule: str, null_is_missing: bool = False) -> Column:
    """Missing-value sentinel test.

    ``below_one``: ids stored as 0 or negative; ``zero``: 0; ``empty``: ''.
    By default a true NULL is not a sentinel (the test is false for it);
    with ``null_is_missing`` it counts as missing too.
    """
    c = F.col(column) if isinstance(column, str) else column
    if rule == "below_one":
        test = c < 1
    elif rule == "zero":
        test = c == 0
    elif rule == "empty":
        test = c == F.lit("")
    else:
        raise ValueError(f"unknown sentinel rule {rule!r}")
    return (c.isNull() | test) if null_is_missing else test


def conform_schema(df: DataFrame, spec: Mapping[str, tuple]) -> tuple[DataFrame, Column]:
    """Cast columns to target types and fill defaults.

    ``spec`` maps column -> (type, default, low, high); ``low``/``high`` bound
    the accepted range (None for open). Returns the conformed frame and a
    boolean column that is true when every value fits, so callers can route
    misfits to a quarantine table instead of failing or wrapping them.
    """
    fits = F.lit(True)
    cols = []
    for name, (dtype, default, low, high) in spec.items():
        src = F.col(name)
        ok = F.lit(True)
        if low is not None:
            ok = ok & (src.isNull() | (src >= low))
        if high is not None:
            ok = ok & (src.isNull() | (src <= high))
        fits = fits & ok
        filled = src if default is None else F.coalesce(src, F.lit(default))
        cols.append(F.when(ok, filled).cast(dtype).alias(name))
    others = [c for c in df.columns if c not in spec]
    return df.select(*others, *cols, fits.alias("_fits")), F.col("_fits")
