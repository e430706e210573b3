"""Joins Spark lacks as one operator: the any-join and the as-of join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotkit.operators.ordered import DEFAULT_SLICE_ROWS, running_within, slice_keys


def one_per_key(right: DataFrame, on: Sequence[str], pick: Mapping[str, Column],
                count_as: str | None = None) -> DataFrame:
    """Reduce a lookup side to one row per key with aggregate picks (for
    example the earliest non-NULL date). Map-side partial aggregation keeps
    repeated keys cheap."""
    aggs = [expr.alias(name) for name, expr in pick.items()]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return right.groupBy(*on).agg(*aggs)


def left_any_join(left: DataFrame, right_one: DataFrame, on: Sequence[str],
                  defaults: Mapping[str, object] | None = None,
                  matched_as: str | None = None) -> DataFrame:
    """Attach at most one right row to every left row; the left row count is
    kept exactly.

    ``right_one`` must already hold one row per key (see :func:`one_per_key`).
    Unmatched rows get ``defaults`` per column (a type default, as a
    non-nullable target column would store) or NULL; a matched NULL stays
    NULL because the fill keys off a match marker, not off the value. NULL
    keys never match. The join strategy (broadcast for a small dimension,
    shuffle otherwise) is left to the planner's size check. Pass a stored
    lookup (:func:`depotkit.session.stored`) when one key may hold a large
    share of ``left``: Spark splits such a key over several tasks, but not
    next to an aggregation by the same key.
    """
    marked = right_one.withColumn("_matched", F.lit(True))
    out = left.join(marked, list(on), "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    for c, v in (defaults or {}).items():
        out = out.withColumn(c, F.when(matched, F.col(c)).otherwise(F.lit(v).cast(right_one.schema[c].dataType)))
    out = out.withColumn("_matched", matched)
    if matched_as:
        return out.withColumnRenamed("_matched", matched_as)
    return out.drop("_matched")


def asof_join(probes: DataFrame, versions: DataFrame, key: str, probe_time: str,
              version_time: str, version_cols: Sequence[str], tiebreak: str,
              prefix: str = "asof_", slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """For every probe row, the version row of the same key with the highest
    ``version_time`` not later than ``probe_time`` (ties: highest ``tiebreak``).

    Probes and versions are merged into one stream per key ordered by time,
    versions before probes at equal times, and the latest version so far is
    a running maximum of a struct (time, tiebreak, columns). The running
    scan is sliced by :mod:`depotkit.operators.ordered`, so a key with a
    large share of rows is spread over many tasks. Probes with a NULL key
    get NULLs; every probe row appears once.
    """
    vcols = list(version_cols)
    pcols = probes.columns
    best = F.struct(F.col("_t").alias("t"), F.col("_tb").alias("tb"),
                    *[F.col("_v_" + c).alias(c) for c in vcols])
    v = versions.select(F.col(key), F.col(version_time).alias("_t"), F.lit(0).alias("_kind"),
                        F.col(tiebreak).alias("_tb"),
                        *[F.col(c).alias("_v_" + c) for c in vcols],
                        *[F.lit(None).cast(probes.schema[c].dataType).alias("_p_" + c) for c in pcols])
    p = probes.select(F.col(key), F.col(probe_time).alias("_t"), F.lit(1).alias("_kind"),
                      F.lit(None).cast(versions.schema[tiebreak].dataType).alias("_tb"),
                      *[F.lit(None).cast(versions.schema[c].dataType).alias("_v_" + c) for c in vcols],
                      *[F.col(c).alias("_p_" + c) for c in pcols])
    merged = v.unionByName(p)
    keyed = merged.where(F.col(key).isNotNull())
    sliced = slice_keys(keyed, [key], ["_t", "_kind", "_tb"], slice_rows=slice_rows)
    run = running_within(sliced, [key], ["_t", "_kind", "_tb"],
                         F.when(F.col("_kind") == 0, best), "_best", how="max", exclusive=False)
    found = run.where(F.col("_kind") == 1).select(
        *[F.col("_p_" + c).alias(c) for c in pcols],
        F.col("_best.t").alias(prefix + version_time),
        *[F.col("_best." + c).alias(prefix + c) for c in vcols])
    unkeyed = (probes.where(F.col(key).isNull())
                     .select(*pcols, F.lit(None).cast(versions.schema[version_time].dataType)
                             .alias(prefix + version_time),
                             *[F.lit(None).cast(versions.schema[c].dataType).alias(prefix + c) for c in vcols]))
    return found.unionByName(unkeyed)
