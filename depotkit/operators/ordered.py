"""Skew-safe ordered scans within a key: lead, lag and running aggregates.

A window partitioned by the key alone puts every row of a key into one task;
a key that holds a third of all rows would then run in a single task. Here a
heavy key is cut into consecutive slices of its order, each processed as its
own window partition, and the few values that cross a slice edge are carried
over from a small per-slice summary.

Slicing is deterministic: a key with more than ``slice_rows`` rows is split
into ``ceil(rows / slice_rows)`` equal-width ranges of its first order column
(numeric or timestamp). Light keys form one slice. Every step that reads the
slice id therefore agrees on it, whatever plan branch recomputes it.

The edge summaries have one row per slice of a heavy key. Heavy keys are
counted before anything is broadcast: up to ``broadcast_rows`` heavy keys
the heavy-key table and the summaries (about ``rows / slice_rows`` slices
in all, plus one per heavy key) are broadcast; beyond it they are joined by
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotkit.session import stored

SLICE = "_slice"
HEAVY = "_heavy"
DEFAULT_SLICE_ROWS = 4_000_000
DEFAULT_BROADCAST_ROWS = 1_000_000


def _order_number(c: str, df: DataFrame) -> Column:
    """Numeric image of an order column, monotone in the column's order."""
    dtype = df.schema[c].dataType.typeName()
    if dtype in ("timestamp", "timestamp_ntz"):
        return F.unix_micros(F.col(c).cast("timestamp"))
    if dtype == "date":
        return F.unix_date(F.col(c)).cast("long")
    return F.col(c).cast("long")


class Sliced:
    """Rows with a ``_slice`` column, whether any key was split, and whether
    the per-slice summaries are small enough to broadcast."""

    def __init__(self, df: DataFrame, heavy: bool, small: bool = True):
        self.df, self.heavy, self.small = df, heavy, small

    def with_df(self, df: DataFrame) -> "Sliced":
        return Sliced(df, self.heavy, self.small)

    def side(self, summary: DataFrame) -> DataFrame:
        return F.broadcast(summary) if self.small else summary


def slice_keys(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               slice_rows: int = DEFAULT_SLICE_ROWS,
               broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> Sliced:
    """Split keys with more than about ``slice_rows`` rows into ranges of
    their first order column (``_slice``); light keys get slice 0.

    Heavy keys are found on a sample that still holds about a hundred rows
    of any key at the threshold, so the extra pass shuffles almost nothing.
    A heavy key is cut at its sample's quantiles, so far-off times don't
    gather the rest in one range. The cuts are stored once and read by every
    use of the result, which therefore never depends on the sample. They are
    counted before they are broadcast; when no key is heavy, the scans below
    are plain windows with no edge work at all.
    """
    keys, first = list(keys), order[0]
    num = _order_number(first, df)
    fraction = min(1.0, 100.0 / slice_rows)
    sample = df.select(*keys, num.alias("_num"))
    if fraction < 1.0:
        sample = sample.sample(fraction=fraction, seed=17)
    parts = F.ceil(F.size("_nums") / F.lit(fraction * slice_rows))
    step = F.greatest(F.floor(F.size("_nums") / parts), F.lit(1))
    heavy = stored(sample.groupBy(*keys).agg(F.sort_array(F.collect_list("_num")).alias("_nums"))
                         .where(parts > 1)
                         .select(*keys, F.array_distinct(F.filter(
                             "_nums", lambda x, k: (k > 0) & (k % step == 0))).alias("_cuts")), "heavy-keys")
    n_cuts = heavy.agg(F.sum(F.size("_cuts") + 1)).first()[0]
    if not n_cuts:
        return Sliced(df.withColumn(SLICE, F.lit(0)).withColumn(HEAVY, F.lit(False)), False)
    small = n_cuts <= broadcast_rows
    out = df.join(F.broadcast(heavy) if small else heavy, keys, "left")
    sl = F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(F.size(F.filter("_cuts", lambda x: x <= num)))
    return Sliced(out.withColumn(SLICE, sl).withColumn(HEAVY, F.col("_cuts").isNotNull()).drop("_cuts"), True, small)


def _window(keys: Sequence[str], order: Sequence[str]) -> Window:
    return Window.partitionBy(*keys, SLICE).orderBy(*order)


def _slice_ends(sliced: DataFrame, keys: Sequence[str], order: Sequence[str],
                cols: Sequence[str], first: bool) -> DataFrame:
    """First (or last) row of every slice of a heavy key, as columns
    ``_v_<c>``; light keys have a single slice and need no summary."""
    pick = F.min if first else F.max
    row = F.struct(*[F.col(o) for o in order], *[F.col(c).alias("_v_" + c) for c in cols])
    heavy = sliced.where(F.col(HEAVY))
    return (heavy.groupBy(*keys, SLICE).agg(pick(row).alias("_r"))
                 .select(*keys, SLICE, *[F.col("_r._v_" + c).alias("_v_" + c) for c in cols]))


def lead_within(sliced: Sliced, keys: Sequence[str], order: Sequence[str],
                cols: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add ``next_<c>`` for each of ``cols`` (the value on the key's next row
    in ``order``, NULL on its last row) and ``_has_next``."""
    keys, cols = list(keys), list(cols)
    w = _window(keys, order)
    local = sliced.df.withColumn("_has_next", F.lead(F.lit(True)).over(w).isNotNull())
    for c in cols:
        local = local.withColumn(prefix + c, F.lead(c).over(w))
    if not sliced.heavy:
        return local
    firsts = _slice_ends(sliced.df, keys, order, cols, first=True)
    edges = (firsts.withColumn("_to", F.lag(SLICE).over(Window.partitionBy(*keys).orderBy(SLICE)))
                   .where(F.col("_to").isNotNull())
                   .select(*keys, F.col("_to").alias(SLICE), F.lit(True).alias("_e"),
                           *[F.col("_v_" + c).alias("_e_" + c) for c in cols]))
    joined = local.join(sliced.side(edges), [*keys, SLICE], "left")
    for c in cols:
        joined = joined.withColumn(
            prefix + c, F.when(F.col("_has_next"), F.col(prefix + c)).otherwise(F.col("_e_" + c)))
    joined = joined.withColumn("_has_next", F.col("_has_next") | F.col("_e").isNotNull())
    return joined.drop("_e", *["_e_" + c for c in cols])


def lag_within(sliced: Sliced, keys: Sequence[str], order: Sequence[str],
               cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each of ``cols`` (the value on the key's previous
    row in ``order``, NULL on its first row) and ``_has_prev``."""
    keys, cols = list(keys), list(cols)
    w = _window(keys, order)
    local = sliced.df.withColumn("_has_prev", F.lag(F.lit(True)).over(w).isNotNull())
    for c in cols:
        local = local.withColumn(prefix + c, F.lag(c).over(w))
    if not sliced.heavy:
        return local
    lasts = _slice_ends(sliced.df, keys, order, cols, first=False)
    edges = (lasts.withColumn("_to", F.lead(SLICE).over(Window.partitionBy(*keys).orderBy(SLICE)))
                  .where(F.col("_to").isNotNull())
                  .select(*keys, F.col("_to").alias(SLICE), F.lit(True).alias("_e"),
                          *[F.col("_v_" + c).alias("_e_" + c) for c in cols]))
    joined = local.join(sliced.side(edges), [*keys, SLICE], "left")
    for c in cols:
        joined = joined.withColumn(
            prefix + c, F.when(F.col("_has_prev"), F.col(prefix + c)).otherwise(F.col("_e_" + c)))
    joined = joined.withColumn("_has_prev", F.col("_has_prev") | F.col("_e").isNotNull())
    return joined.drop("_e", *["_e_" + c for c in cols])


def running_within(sliced: Sliced, keys: Sequence[str], order: Sequence[str],
                   value: str | Column, out: str, how: str = "max",
                   exclusive: bool = True) -> DataFrame:
    """Add ``out``: the running ``max`` or ``sum`` of ``value`` over the key's
    rows before the current one in ``order`` (``exclusive``) or up to and
    including it. ``max`` works on structs, which gives "latest row so far"."""
    keys = list(keys)
    fn = {"max": F.max, "sum": F.sum}[how]
    combine = {"max": lambda a, b: F.greatest(a, b),
               "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))}[how]
    v = F.col(value) if isinstance(value, str) else value
    base = sliced.df.withColumn("_val", v)
    frame = (_window(keys, order).rowsBetween(Window.unboundedPreceding, -1) if exclusive
             else _window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = base.withColumn(out, fn("_val").over(frame))
    if not sliced.heavy:
        return local.drop("_val")
    heavy = base.where(F.col(HEAVY))
    totals = heavy.groupBy(*keys, SLICE).agg(fn("_val").alias("_t"))
    carry = (totals.withColumn("_carry", fn("_t").over(
                Window.partitionBy(*keys).orderBy(SLICE)
                      .rowsBetween(Window.unboundedPreceding, -1)))
                   .where(F.col("_carry").isNotNull())
                   .select(*keys, SLICE, "_carry"))
    joined = local.join(sliced.side(carry), [*keys, SLICE], "left")
    if how == "sum":
        res = F.when(F.col("_carry").isNull(), F.col(out)).otherwise(combine(F.col(out), F.col("_carry")))
    else:
        res = combine(F.col(out), F.col("_carry"))
    return joined.withColumn(out, res).drop("_val", "_carry")
