"""Write-off jobs: the data-quality profile and write-off analyses over
``shk_writeoffs`` (with ``shk_moves`` and ``lost_shk`` where named).

Missing values in write-off records are sentinels (0 or negative ids, 0
reasons, '' text); a true NULL is neither a value nor a sentinel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotkit.functions.columns import date_range_filter, utc_day, utc_hour
from depotkit.operators.bitmaps import DistinctStore
from depotkit.operators.graph import connected_components
from depotkit.operators.joins import asof_join
from depotkit.operators.ordered import DEFAULT_SLICE_ROWS
from depotkit.operators.profile import WRITEOFF_PROFILE, distinct_count, dq_profile, profile_sql
from depotkit.session import fresh_path
from depotkit.sources.tables import VersionedTable, read_table

REPORT_START, REPORT_END = "2024-06-01", "2024-07-01"


def writeoffs(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, f"{data_dir}/shk_writeoffs.parquet", columns)


def _profile_columns() -> list[str]:
    return ["dt_last", *[c for c, _ in WRITEOFF_PROFILE]]


def dq_report(df: DataFrame, start: str, end: str, grain: str = "day") -> DataFrame:
    """The profile of rows whose ``dt_last`` lies in ``[start, end)`` per UTC
    ``day`` (column ``dt_date``) or ``hour`` (column ``dt_hour``)."""
    rows = date_range_filter(df, "dt_last", start, end)
    if grain == "day":
        return dq_profile(rows, utc_day("dt_last"), "dt_date")
    if grain == "hour":
        return dq_profile(rows, utc_hour("dt_last"), "dt_hour")
    raise ValueError(f"grain must be day or hour, not {grain!r}")


def dq_report_job(spark: SparkSession, source: DataFrame, target_root: str, start: str, end: str,
                  grain: str = "day") -> DataFrame:
    """Profile ``[start, end)`` and replace the report table at
    ``target_root`` (a new version, stored in period order)."""
    report = dq_report(source, start, end, grain)
    table = VersionedTable(spark, target_root)
    table.write(report, order_by=["dt_date" if grain == "day" else "dt_hour"])
    return table.read()


def _store_report(spark: SparkSession, report: DataFrame, name: str, order: str, root: str | None) -> DataFrame:
    table = VersionedTable(spark, root or fresh_path(spark, name))
    table.write(report, order_by=[order])
    return table.read()


def dq_daily_report(spark: SparkSession, data_dir: str, start: str = REPORT_START,
                    end: str = REPORT_END, root: str | None = None) -> DataFrame:
    """Daily write-off profile over ``[start, end)``, stored in day order
    (the report stored at ``root`` is replaced as a whole, never appended to)."""
    report = dq_report(writeoffs(spark, data_dir, _profile_columns()), start, end, "day")
    return _store_report(spark, report, "dq_daily_report", "dt_date", root)


DQ_DAILY_REPORT_SQL = profile_sql(
    "CAST(timezone('UTC', dt_last) AS DATE)", "dt_date",
    "WHERE dt_last >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND dt_last < TIMESTAMPTZ '2024-07-01 00:00:00+00'")


def dq_hourly_profile(spark: SparkSession, data_dir: str, start: str = REPORT_START,
                      end: str = REPORT_END, root: str | None = None) -> DataFrame:
    """Hourly write-off profile over ``[start, end)``, stored in hour order
    (at ``root``, in place of an earlier report)."""
    report = dq_report(writeoffs(spark, data_dir, _profile_columns()), start, end, "hour")
    return _store_report(spark, report, "dq_hourly_profile", "dt_hour", root)


DQ_HOURLY_PROFILE_SQL = profile_sql(
    "timezone('UTC', date_trunc('hour', timezone('UTC', dt_last)))", "dt_hour",
    "WHERE dt_last >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND dt_last < TIMESTAMPTZ '2024-07-01 00:00:00+00'")

UNIQ_COLUMNS = [c for c, kind in WRITEOFF_PROFILE if kind in ("id", "code")]


def dq_daily_uniq_approx(spark: SparkSession, data_dir: str, start: str = REPORT_START,
                         end: str = REPORT_END) -> DataFrame:
    """Daily distinct-value estimates of the profile's nine id and code
    columns, from mergeable HLL sketches (no exact distinct shuffle)."""
    rows = date_range_filter(writeoffs(spark, data_dir, ["dt_last", *UNIQ_COLUMNS]), "dt_last", start, end)
    return rows.groupBy(utc_day("dt_last").alias("dt_date")).agg(
        *[distinct_count(c, exact=False).alias(f"uniq_{c}") for c in UNIQ_COLUMNS])


def dq_range_uniq(spark: SparkSession, data_dir: str, first: str = REPORT_START, last: str = "2024-06-30",
                  root: str | None = None) -> DataFrame:
    """Exact distinct counts of the profile's nine id and code columns for
    every range of days, from one stored bitmap per day and column. With a
    ``root`` that holds these already, no records are read."""
    store = DistinctStore(spark, root or fresh_path(spark, "dq_distinct"))
    if store.bitmaps.latest() is None:
        store.add(writeoffs(spark, data_dir, ["dt_last", *UNIQ_COLUMNS]), utc_day("dt_last"), UNIQ_COLUMNS)
    return store.count_ranges(first, last, UNIQ_COLUMNS)


DQ_RANGE_UNIQ_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT a.day AS from_date, b.day AS to_date, {", ".join(f"count(DISTINCT w.{c}) AS uniq_{c}" for c in UNIQ_COLUMNS)}
FROM days a JOIN days b ON a.day <= b.day
LEFT JOIN shk_writeoffs w ON CAST(timezone('UTC', w.dt_last) AS DATE) BETWEEN a.day AND b.day
GROUP BY 1, 2
"""


def dq_missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per write-off column: true NULLs, missing-value markers and present
    values, over all rows. One aggregation pass, then an unpivot."""
    w = writeoffs(spark, data_dir, [c for c, _ in WRITEOFF_PROFILE])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c, kind in WRITEOFF_PROFILE:
        marker = {"id": F.col(c) < 1, "zero": F.col(c) == 0}.get(kind, F.col(c) == F.lit(""))
        aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}"),
                 F.count(F.when(marker, 1)).alias(f"m_{c}")]
    totals = w.agg(*aggs)
    stack = ", ".join(f"'{c}', n_{c}, m_{c}" for c, _ in WRITEOFF_PROFILE)
    return (totals.selectExpr("_rows", f"stack({len(WRITEOFF_PROFILE)}, {stack}) AS (column_name, nulls, markers)")
                  .select("column_name", "nulls", "markers",
                          (F.col("_rows") - F.col("nulls") - F.col("markers")).alias("present")))


DQ_MISSING_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {m}) AS markers, "
    f"count(*) - count(*) FILTER (WHERE {c} IS NULL) - count(*) FILTER (WHERE {m}) AS present FROM shk_writeoffs"
    for c, m in [(c, {"id": f"{c} < 1", "zero": f"{c} = 0"}.get(k, f"{c} = ''")) for c, k in WRITEOFF_PROFILE])

ALL_COLUMNS = ["dt_last", "shk_id", "wbsticker_id", "employee_id", "state_id", "place_cod", "wh_id",
               "tare_id", "employee_id_writeoff", "wh_id_writeoff", "lostreason_id", "employee_name",
               "place_name", "wh_name", "employee_name_writeoff", "wh_name_writeoff"]


def writeoff_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write-off records that arrived more than once, equal in all sixteen
    columns (NULL equal to NULL, text byte for byte), with their count."""
    w = writeoffs(spark, data_dir, ALL_COLUMNS)
    return (w.groupBy(*ALL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
             .where(F.col("copies") > 1)
             .select("dt_last", "shk_id", "employee_id_writeoff", "copies"))


WRITEOFF_EXACT_COPIES_SQL = f"""
SELECT dt_last, shk_id, employee_id_writeoff, count(*) AS copies FROM shk_writeoffs
GROUP BY {", ".join(ALL_COLUMNS)} HAVING count(*) > 1
"""


def writeoff_employee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per writing-off employee: write-offs, distinct items, active days and
    the first and last write-off time."""
    w = writeoffs(spark, data_dir, ["employee_id_writeoff", "shk_id", "dt_last"]) \
        .where(F.col("employee_id_writeoff") > 0)
    return w.groupBy("employee_id_writeoff").agg(
        F.count(F.lit(1)).alias("writeoffs"),
        F.count_distinct(F.when(F.col("shk_id") > 0, F.col("shk_id"))).alias("items"),
        F.count_distinct(utc_day("dt_last")).alias("days"),
        F.min("dt_last").alias("first_at"), F.max("dt_last").alias("last_at"))


WRITEOFF_EMPLOYEE_SUMMARY_SQL = """
SELECT employee_id_writeoff, count(*) AS writeoffs,
       count(DISTINCT CASE WHEN shk_id > 0 THEN shk_id END) AS items,
       count(DISTINCT CAST(timezone('UTC', dt_last) AS DATE)) AS days,
       min(dt_last) AS first_at, max(dt_last) AS last_at
FROM shk_writeoffs WHERE employee_id_writeoff > 0 GROUP BY 1
"""


def clean_name(c: str) -> F.Column:
    """Name as compared by people: outer white space trimmed, case folded.

    Upper case first makes one of the letters that only lower case tells
    apart (``ß`` and ``ss``, both forms of final sigma); the capital ``ẞ`` counts
    as ``ß``. The dotless ``ı`` is set aside, as its upper case is that of ``i``.
    """
    trimmed = F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")
    return F.lower(F.translate(F.upper(F.translate(trimmed, "ıẞ", "\u0001ß")), "\u0001", "ı"))


def writeoff_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose name is spelled more than one way across write-offs,
    with how many spellings remain once trimmed and case-folded."""
    w = writeoffs(spark, data_dir, ["employee_id", "employee_name", "employee_id_writeoff",
                                    "employee_name_writeoff"])
    pairs = (w.select(F.col("employee_id").alias("employee_id"), F.col("employee_name").alias("name"))
              .unionByName(w.select(F.col("employee_id_writeoff").alias("employee_id"),
                                    F.col("employee_name_writeoff").alias("name")))
              .where((F.col("employee_id") > 0) & (F.col("name") != "")))
    return (pairs.groupBy("employee_id")
                 .agg(F.count_distinct("name").alias("raw_names"),
                      F.count_distinct(clean_name("name")).alias("clean_names"))
                 .where(F.col("raw_names") > 1))


WRITEOFF_NAME_VARIANTS_SQL = """
WITH p AS (SELECT employee_id, employee_name AS name FROM shk_writeoffs
           UNION ALL SELECT employee_id_writeoff, employee_name_writeoff FROM shk_writeoffs)
SELECT employee_id, count(DISTINCT name) AS raw_names, count(DISTINCT lower(trim(name))) AS clean_names
FROM p WHERE employee_id > 0 AND name <> '' GROUP BY 1 HAVING count(DISTINCT name) > 1
"""


def writeoff_top_wh_daily(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` warehouses with the most write-offs on each UTC day. The
    ranking window runs over per-(day, warehouse) counts, not raw rows."""
    w = writeoffs(spark, data_dir, ["dt_last", "wh_id_writeoff"]).where(F.col("wh_id_writeoff") > 0)
    counts = w.groupBy(utc_day("dt_last").alias("day"), "wh_id_writeoff").agg(
        F.count(F.lit(1)).alias("writeoffs"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("writeoffs"), F.asc("wh_id_writeoff")))
    return (counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)
                  .select("day", "rank", "wh_id_writeoff", "writeoffs"))


WRITEOFF_TOP_WH_DAILY_SQL = """
SELECT day, CAST(rank AS INTEGER) AS rank, wh_id_writeoff, writeoffs FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY writeoffs DESC, wh_id_writeoff) AS rank
  FROM (SELECT CAST(timezone('UTC', dt_last) AS DATE) AS day, wh_id_writeoff, count(*) AS writeoffs
        FROM shk_writeoffs WHERE wh_id_writeoff > 0 GROUP BY 1, 2))
WHERE rank <= 5
"""


def writeoff_item_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of items linked through shared tares in write-offs and lost
    items; each item gets the smallest item id of its cluster."""
    w = writeoffs(spark, data_dir, ["shk_id", "tare_id"])
    lost = read_table(spark, f"{data_dir}/lost_shk.parquet", ["shk_id", "tare_id"])
    pairs = w.unionByName(lost).where((F.col("shk_id") > 0) & (F.col("tare_id") > 0))
    return connected_components(pairs, "shk_id", "tare_id")


def writeoff_state_asof(spark: SparkSession, data_dir: str,
                        slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Every write-off with the item's state as it stood at the write-off
    time (latest move not after ``dt_last``; ties to the later arrival)."""
    w = writeoffs(spark, data_dir, ["dt_last", "shk_id", "state_id"])
    # ids below 1 are sentinels and look nothing up; the id is returned as stored
    probes = (w.withColumn("_id", F.col("shk_id"))
               .withColumn("shk_id", F.when(F.col("shk_id") >= 1, F.col("shk_id"))))
    m = read_table(spark, f"{data_dir}/shk_moves.parquet", ["shk_id", "dt", "state_id", "seq"])
    joined = asof_join(probes, m, "shk_id", "dt_last", "dt", ["state_id"], "seq",
                       slice_rows=slice_rows)
    return joined.select("dt_last", F.col("_id").alias("shk_id"), "state_id",
                         "asof_state_id", "asof_dt")


WRITEOFF_STATE_ASOF_SQL = """
WITH v AS (SELECT shk_id, dt, arg_max(state_id, seq) AS state_id FROM shk_moves GROUP BY 1, 2)
SELECT w.dt_last, w.shk_id, w.state_id,
       CASE WHEN w.shk_id >= 1 THEN v.state_id END AS asof_state_id,
       CASE WHEN w.shk_id >= 1 THEN v.dt END AS asof_dt
FROM shk_writeoffs w ASOF LEFT JOIN v ON w.shk_id = v.shk_id AND w.dt_last >= v.dt
"""
