"""Data-quality profile: count, distinct and missing-value metrics per period.

All metrics of one period come from a single ``groupBy(period).agg(...)``
over one scan. Missing values are *sentinels*, not NULLs: ids stored as 0 or
negative, reasons stored as 0, text stored as ''. A true NULL is counted by
no metric (it is not a value, and not a sentinel either).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotkit.functions.columns import missing_predicate

# The write-off profile, in report column order. Each entry is
# (column, kind): "id" gives qty_<c>, uniq_<c>, qty_null_<c> (values below 1);
# "code" gives qty_<c>, uniq_<c>, qty_none_<c> (value ''); "zero" gives
# qty_none_<c> (value 0); "text" gives qty_none_<c> (value '').
WRITEOFF_PROFILE = [
    ("shk_id", "id"), ("wbsticker_id", "id"), ("employee_id", "id"),
    ("state_id", "code"), ("place_cod", "id"), ("wh_id", "id"), ("tare_id", "id"),
    ("employee_id_writeoff", "id"), ("wh_id_writeoff", "id"),
    ("lostreason_id", "zero"),
    ("employee_name", "text"), ("place_name", "text"), ("wh_name", "text"),
    ("employee_name_writeoff", "text"), ("wh_name_writeoff", "text"),
]

# the count of shk_id is reported as qty_shk, every other count as qty_<column>
QTY_NAMES = {"shk_id": "qty_shk"}


def distinct_count(c: str | Column, exact: bool = True, lg_config_k: int = 16) -> Column:
    """Distinct non-NULL values: exact, or a mergeable HLL sketch estimate
    (lgConfigK 16: about 0.4% relative standard error).

    The sketch is fed a 64-bit hash of each non-NULL value: the sketch
    itself would skip empty strings, which are values here.
    """
    col = F.col(c) if isinstance(c, str) else c
    if exact:
        return F.count_distinct(col)
    hashed = F.when(col.isNotNull(), F.xxhash64(col))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_config_k)).cast("double")


def conditional_count(condition: Column) -> Column:
    """Rows where ``condition`` is true (NULL counts as false)."""
    return F.count(F.when(condition, F.lit(1)))


def profile_metrics(spec: Sequence[tuple[str, str]] = WRITEOFF_PROFILE,
                    exact: bool = True, null_is_missing: bool = False) -> list[Column]:
    """The aggregate expressions of a profile, in report column order.
    ``null_is_missing`` counts true NULLs in the missing-value metrics too."""
    def missing(c: str, rule: str) -> Column:
        return missing_predicate(c, rule, null_is_missing)

    out: list[Column] = []
    for c, kind in spec:
        if kind in ("id", "code"):
            out.append(F.count(c).alias(QTY_NAMES.get(c, f"qty_{c}")))
            uniq = distinct_count(c, exact)
            out.append(uniq.alias(f"uniq_{c}"))
            if kind == "id":
                out.append(conditional_count(missing(c, "below_one")).alias(f"qty_null_{c}"))
            else:
                out.append(conditional_count(missing(c, "empty")).alias(f"qty_none_{c}"))
        elif kind == "zero":
            out.append(conditional_count(missing(c, "zero")).alias(f"qty_none_{c}"))
        elif kind == "text":
            out.append(conditional_count(missing(c, "empty")).alias(f"qty_none_{c}"))
        else:
            raise ValueError(f"unknown profile kind {kind!r}")
    return out


def dq_profile(df: DataFrame, period: Column, period_name: str,
               spec: Sequence[tuple[str, str]] = WRITEOFF_PROFILE,
               exact: bool = True, null_is_missing: bool = False) -> DataFrame:
    """One row per period with every metric of ``spec``, from one scan."""
    return df.groupBy(period.alias(period_name)).agg(*profile_metrics(spec, exact, null_is_missing))


def profile_sql(period_sql: str, period_name: str, where: str = "",
                table: str = "shk_writeoffs",
                spec: Sequence[tuple[str, str]] = WRITEOFF_PROFILE) -> str:
    """The same profile as SQL, for checking the DataFrame plan."""
    parts = []
    for c, kind in spec:
        if kind in ("id", "code"):
            parts.append(f"count({c}) AS {QTY_NAMES.get(c, 'qty_' + c)}")
            parts.append(f"count(DISTINCT {c}) AS uniq_{c}")
            if kind == "id":
                parts.append(f"count(*) FILTER (WHERE {c} < 1) AS qty_null_{c}")
            else:
                parts.append(f"count(*) FILTER (WHERE {c} = '') AS qty_none_{c}")
        elif kind == "zero":
            parts.append(f"count(*) FILTER (WHERE {c} = 0) AS qty_none_{c}")
        else:
            parts.append(f"count(*) FILTER (WHERE {c} = '') AS qty_none_{c}")
    cols = ",\n       ".join(parts)
    return (f"SELECT {period_sql} AS {period_name},\n       {cols}\n"
            f"FROM {table} {where} GROUP BY 1")
