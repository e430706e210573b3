"""Item state jobs over the item event log (``shk_moves``) and the stored
current-state table (``shk_current``).

Every job takes ``(spark, data_dir)``: ``data_dir`` is a folder holding the
tables as ``<name>.parquet``. Jobs that store results write under the shared
work folder (see :func:`depotkit.session.work_root`) and return what they
read back.

Conventions shared by the jobs:

* an item's version is its ``dt``; among rows with the same ``dt`` the one
  that arrived last (highest ``seq``) wins; rows that share ``seq`` are
  copies of one landed event;
* ``state_id`` is returned as stored (case, padding and '' kept);
* per-item ordered work (intervals, sessions, late rows) goes through
  :mod:`depotkit.operators.ordered`, which splits a very active item across
  tasks instead of loading it into one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from depotkit.functions.columns import utc, utc_day, utc_hour
from depotkit.operators.latest import latest_by_key
from depotkit.operators.profile import distinct_count
from depotkit.operators.ordered import (DEFAULT_SLICE_ROWS, SLICE, lead_within,
                                        running_within, slice_keys)
from depotkit.session import fresh_path
from depotkit.sources.tables import VersionedTable, log_append, read_outcome, read_table

KEY = "shk_id"
FINAL_STATES = ("DLV", "WOF", "LST")


def moves(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, f"{data_dir}/shk_moves.parquet", columns)


def dedup_events(df: DataFrame) -> DataFrame:
    """One row per landed event: rows sharing ``seq`` are copies."""
    return df.dropDuplicates(["seq"])


def current_state_of(df: DataFrame) -> DataFrame:
    """Newest row per item: highest ``dt``, then highest ``seq``."""
    return latest_by_key(df, [KEY], ["dt", "seq"], ["dt", "state_id"])


def item_versions(df: DataFrame) -> DataFrame:
    """An item's versions: one row per (item, dt), the last to arrive."""
    return latest_by_key(df, [KEY, "dt"], ["seq"], ["state_id"])


def sliced_events(df: DataFrame, order: list[str], slice_rows: int = DEFAULT_SLICE_ROWS):
    """Events sliced by item along ``order`` (which ends with ``seq``), with
    copies dropped inside the window: copies share ``seq`` and every order
    value, so they sit in one slice, next to each other, and only the first
    is kept. This spares a separate de-duplication shuffle."""
    sliced = slice_keys(df, [KEY], order, slice_rows=slice_rows)
    w = Window.partitionBy(KEY, SLICE).orderBy(*order)
    tagged = sliced.df.withColumn("_prev_seq", F.lag("seq").over(w))
    once = tagged.where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq"))).drop("_prev_seq")
    return sliced.with_df(once)


def versions_with_next(df: DataFrame, slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Versions with the item's next version time and state (NULL on the last).

    Events are sliced and ordered by (dt, seq) once: rows of one ``dt`` never
    straddle a slice, so the last row of each ``dt`` is that version, and
    the next-version scan reuses the same partitioning and order without a
    second shuffle.
    """
    raw = df.select(KEY, "dt", "state_id", "seq")
    sliced = slice_keys(raw, [KEY], ["dt", "seq"], slice_rows=slice_rows)
    w = Window.partitionBy(KEY, SLICE).orderBy("dt", "seq")
    tagged = sliced.df.withColumn("_next_row_dt", F.lead("dt").over(w))
    versions = tagged.where(F.col("_next_row_dt").isNull() | (F.col("_next_row_dt") != F.col("dt"))) \
                     .drop("_next_row_dt")
    return lead_within(sliced.with_df(versions), [KEY], ["dt"], ["dt", "state_id"]).select(
        KEY, "dt", "state_id", F.col("next_dt"), F.col("next_state_id"))


# --------------------------------------------------------------------------
# current state


def shk_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land events in the item log, then collapse the log to one current row
    per item and store it. A late, older row never replaces a newer one."""
    root = fresh_path(spark, "item_state")
    log = f"{root}/log"
    log_append(moves(spark, data_dir, ["shk_id", "dt", "state_id", "load_id", "seq"]), log, [KEY])
    current = VersionedTable(spark, f"{root}/current")
    current.write(current_state_of(read_table(spark, log)), sort_within=[KEY])
    return current.read()


CURRENT_STATE_SQL = """
SELECT shk_id, arg_max(dt, (dt, seq)) AS dt, arg_max(state_id, (dt, seq)) AS state_id
FROM shk_moves GROUP BY shk_id
"""


def shk_current_read_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored current-state table collapsed to one row per item; a tie on
    ``dt`` goes to the greater state code in binary order."""
    cur = read_table(spark, f"{data_dir}/shk_current.parquet", ["shk_id", "dt", "state_id"])
    return latest_by_key(cur, [KEY], ["dt", "state_id"], ["dt", "state_id"])


CURRENT_READ_FINAL_SQL = """
SELECT shk_id, max(dt) AS dt, arg_max(state_id, (dt, state_id)) AS state_id
FROM shk_current GROUP BY shk_id
"""


def merge_current(current: DataFrame, new_events: DataFrame) -> DataFrame:
    """Batch upsert: stored rows and new events compete per item; on a ``dt``
    tie a new event beats a stored row, a higher ``seq`` beats a lower one
    and, among stored rows, the greater state code wins."""
    stored = current.select(KEY, "dt", "state_id", F.lit(0).alias("_src"),
                            F.lit(None).cast("long").alias("seq"))
    landed = new_events.select(KEY, "dt", "state_id", F.lit(1).alias("_src"), "seq")
    return latest_by_key(stored.unionByName(landed), [KEY],
                         ["dt", "_src", "seq", "state_id"], ["dt", "state_id"])


def shk_current_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the current-state table with newly landed events in one batch
    and store the refreshed table."""
    cur = read_table(spark, f"{data_dir}/shk_current.parquet", ["shk_id", "dt", "state_id"])
    new = moves(spark, data_dir, ["shk_id", "dt", "state_id", "seq"])
    table = VersionedTable(spark, fresh_path(spark, "item_current"))
    table.write(merge_current(cur, new), sort_within=[KEY])
    return table.read()


CURRENT_MERGE_SQL = """
WITH c AS (
  SELECT shk_id, dt, state_id, 0 AS src, NULL::BIGINT AS seq FROM shk_current
  UNION ALL
  SELECT shk_id, dt, state_id, 1 AS src, seq FROM shk_moves)
SELECT shk_id, max(dt) AS dt, arg_max(state_id, (dt, src, coalesce(seq, -1), state_id)) AS state_id
FROM c GROUP BY shk_id
"""


def shk_current_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of items in each current state."""
    cur = current_state_of(moves(spark, data_dir, ["shk_id", "dt", "state_id", "seq"]))
    return cur.groupBy("state_id").agg(F.count(F.lit(1)).alias("items"))


CURRENT_COUNTS_SQL = f"""
SELECT state_id, count(*) AS items FROM ({CURRENT_STATE_SQL}) GROUP BY state_id
"""


def shk_state_asof(spark: SparkSession, data_dir: str, at: str = "2024-06-15 00:00:00") -> DataFrame:
    """Every item's state as it stood at ``at``: events after it are ignored,
    whenever they arrived. The bound reaches the Parquet scan."""
    m = moves(spark, data_dir, ["shk_id", "dt", "state_id", "seq"]).where(F.col("dt") <= F.lit(utc(at)))
    return current_state_of(m)


STATE_ASOF_SQL = """
SELECT shk_id, max(dt) AS dt, arg_max(state_id, (dt, seq)) AS state_id
FROM shk_moves WHERE dt <= TIMESTAMPTZ '2024-06-15 00:00:00+00' GROUP BY shk_id
"""


def whole_seconds(micros: F.Column, unit: int = 1) -> F.Column:
    """Microseconds as whole units of so many seconds, rounded down."""
    return F.floor(micros / F.lit(unit * 1_000_000)).cast("long")


def shk_stale_items(spark: SparkSession, data_dir: str, at: str = "2024-07-01 00:00:00",
                    idle_hours: int = 72) -> DataFrame:
    """Items whose current state is older than ``idle_hours`` at ``at`` and is
    not a final state (delivered, written off, lost)."""
    at_ts = F.lit(utc(at))
    cur = current_state_of(moves(spark, data_dir, ["shk_id", "dt", "state_id", "seq"]))
    norm = F.upper(F.trim(F.col("state_id")))
    return (cur.where((F.col("dt") < at_ts - F.expr(f"INTERVAL {idle_hours} HOURS"))
                      & ~norm.isin(*FINAL_STATES))
               .select(KEY, "state_id", "dt",
                       whole_seconds(F.unix_micros(at_ts) - F.unix_micros("dt"), 3600).alias("hours_idle")))


STALE_ITEMS_SQL = f"""
SELECT shk_id, state_id, dt,
       CAST(floor((epoch(TIMESTAMPTZ '2024-07-01 00:00:00+00') - epoch(dt)) / 3600) AS BIGINT) AS hours_idle
FROM ({CURRENT_STATE_SQL})
WHERE dt < TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 72 HOUR
  AND upper(trim(state_id)) NOT IN ('DLV', 'WOF', 'LST')
"""


# --------------------------------------------------------------------------
# event log hygiene


def shk_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop replayed copies (rows sharing ``seq``) and store the clean log."""
    out = fresh_path(spark, "item_log_dedup")
    log_append(dedup_events(moves(spark, data_dir)), out, [KEY])
    return read_table(spark, out)


LOG_DEDUP_SQL = """
SELECT DISTINCT ON (seq) shk_id, dt, state_id, load_id, loaded_at, seq FROM shk_moves
"""

STATE_CODE = r"^[A-Z]{3}\z"


def quarantine_events(df: DataFrame) -> DataFrame:
    """Tag each event with the first rule it breaks (NULL when it passes)."""
    return df.withColumn(
        "reason",
        F.when(~F.coalesce(F.col("state_id").rlike(STATE_CODE), F.lit(False)), F.lit("bad_state"))
         .when(F.col("dt") > F.col("loaded_at"), F.lit("future_dt")))


def shk_moves_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Validate landed events: passing rows go on to the log, failing rows
    to the quarantine table with their reason. Returns the quarantine. Run
    again on ``root``, the job replaces both."""
    table = VersionedTable(spark, root or fresh_path(spark, "item_checked"))
    checked = quarantine_events(dedup_events(moves(spark, data_dir)))
    # one pass: outcome=log holds the passing events, outcome=quarantine the rest
    routed = checked.withColumn("outcome", F.when(F.col("reason").isNull(), F.lit("log"))
                                              .otherwise(F.lit("quarantine")))
    version = table.write(routed, sort_within=["outcome", KEY], partition_by=["outcome"])
    return read_outcome(spark, table.path(version), "quarantine", QUARANTINE_SCHEMA)


QUARANTINE_SCHEMA = StructType([StructField("seq", LongType()), StructField("shk_id", LongType()),
                                StructField("dt", TimestampType()), StructField("state_id", StringType()),
                                StructField("reason", StringType())])


MOVES_QUARANTINE_SQL = """
SELECT seq, shk_id, dt, state_id,
       CASE WHEN NOT regexp_full_match(state_id, '[A-Z]{3}') THEN 'bad_state' ELSE 'future_dt' END AS reason
FROM (SELECT DISTINCT ON (seq) * FROM shk_moves)
WHERE NOT regexp_full_match(state_id, '[A-Z]{3}') OR dt > loaded_at
"""


def shk_load_lag_hourly(spark: SparkSession, data_dir: str, late_seconds: int = 3600) -> DataFrame:
    """How late events land, per UTC hour of arrival."""
    ev = dedup_events(moves(spark, data_dir, ["seq", "dt", "load_id", "loaded_at"]))
    lag = F.unix_micros("loaded_at") - F.unix_micros("dt")
    return (ev.withColumn("_lag", lag).groupBy(utc_hour("loaded_at").alias("hour"))
              .agg(F.count_distinct("load_id").alias("loads"),
                   F.count(F.lit(1)).alias("events"),
                   F.count(F.when(F.col("_lag") > late_seconds * 1_000_000, 1)).alias("late_events"),
                   F.floor(F.max("_lag") / 1_000_000).cast("long").alias("max_lag_seconds"),
                   (F.avg("_lag") / 1_000_000).alias("avg_lag_seconds")))


LOAD_LAG_HOURLY_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', loaded_at))) AS hour,
       count(DISTINCT load_id) AS loads, count(*) AS events,
       count(*) FILTER (WHERE epoch(loaded_at) - epoch(dt) > 3600) AS late_events,
       CAST(floor(max(epoch(loaded_at) - epoch(dt))) AS BIGINT) AS max_lag_seconds,
       avg(epoch(loaded_at) - epoch(dt)) AS avg_lag_seconds
FROM (SELECT DISTINCT ON (seq) * FROM shk_moves) GROUP BY 1
"""


def shk_late_rows(spark: SparkSession, data_dir: str,
                  slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Events that arrived after a newer event of the same item, with the
    newest earlier-arrived time (``ahead_dt``) and the lag behind it."""
    sliced = sliced_events(moves(spark, data_dir, ["shk_id", "seq", "dt", "load_id"]), ["seq"], slice_rows)
    run = running_within(sliced, [KEY], ["seq"], "dt", "ahead_dt", how="max", exclusive=True)
    return (run.where(F.col("ahead_dt") > F.col("dt"))
               .select(KEY, "seq", "dt", "load_id", "ahead_dt",
                       whole_seconds(F.unix_micros("ahead_dt") - F.unix_micros("dt")).alias("lag_seconds")))


LATE_ROWS_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM shk_moves),
r AS (SELECT *, max(dt) OVER (PARTITION BY shk_id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead_dt FROM e)
SELECT shk_id, seq, dt, load_id, ahead_dt, CAST(floor(epoch(ahead_dt) - epoch(dt)) AS BIGINT) AS lag_seconds
FROM r WHERE ahead_dt > dt
"""


# --------------------------------------------------------------------------
# daily counts and rankings


def shk_daily_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct items per UTC day and state, copies counted once."""
    ev = dedup_events(moves(spark, data_dir, ["seq", "shk_id", "dt", "state_id"]))
    return (ev.groupBy(utc_day("dt").alias("day"), "state_id")
              .agg(F.count(F.lit(1)).alias("events"), F.count_distinct(KEY).alias("items")))


DAILY_STATE_COUNTS_SQL = """
SELECT CAST(timezone('UTC', dt) AS DATE) AS day, state_id, count(*) AS events, count(DISTINCT shk_id) AS items
FROM (SELECT DISTINCT ON (seq) * FROM shk_moves) GROUP BY 1, 2
"""



def shk_daily_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct items per UTC day from mergeable sketches: each
    task sketches its rows and only sketches cross the shuffle."""
    m = moves(spark, data_dir, ["shk_id", "dt"])
    return (m.groupBy(utc_day("dt").alias("day"))
             .agg(distinct_count(KEY, exact=False).alias("items_est")))


def shk_top_items(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most active items by events (copies once), ties to the
    smaller id. The global top-n is a bounded take-ordered, not a sort."""
    ev = dedup_events(moves(spark, data_dir, ["seq", "shk_id", "dt"]))
    per_item = ev.groupBy(KEY).agg(F.count(F.lit(1)).alias("events"),
                                   F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    top = per_item.orderBy(F.desc("events"), F.asc(KEY)).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("events"), F.asc(KEY)))
                      .cast("int").alias("rank"), KEY, "events", "first_dt", "last_dt")


TOP_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY events DESC, shk_id) AS INTEGER) AS rank, shk_id, events, first_dt, last_dt
FROM (SELECT shk_id, count(*) AS events, min(dt) AS first_dt, max(dt) AS last_dt
      FROM (SELECT DISTINCT ON (seq) * FROM shk_moves) GROUP BY shk_id)
ORDER BY events DESC, shk_id LIMIT 100
"""


# --------------------------------------------------------------------------
# history: intervals, dwell, transitions, sessions, snapshots


def shk_state_intervals(spark: SparkSession, data_dir: str,
                        slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """State validity intervals, one per version: [dt, next version's dt)."""
    v = versions_with_next(moves(spark, data_dir), slice_rows)
    return v.select(KEY, "state_id", F.col("dt").alias("valid_from"), F.col("next_dt").alias("valid_to"))


VERSIONS_SQL = """
SELECT shk_id, dt, arg_max(state_id, seq) AS state_id FROM shk_moves GROUP BY shk_id, dt
"""

STATE_INTERVALS_SQL = f"""
SELECT shk_id, state_id, dt AS valid_from, lead(dt) OVER (PARTITION BY shk_id ORDER BY dt) AS valid_to
FROM ({VERSIONS_SQL})
"""


def closed_visits(df: DataFrame, slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Closed state intervals (the open last one dropped) with their length."""
    v = versions_with_next(df, slice_rows)
    return (v.where(F.col("next_dt").isNotNull())
             .select(KEY, "state_id",
                     (F.unix_micros("next_dt") - F.unix_micros("dt")).alias("micros")))


def shk_state_dwell(spark: SparkSession, data_dir: str,
                    slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Total whole seconds and visits per item and state over closed intervals."""
    return (closed_visits(moves(spark, data_dir), slice_rows)
            .groupBy(KEY, "state_id")
            .agg(whole_seconds(F.sum("micros")).alias("seconds"), F.count(F.lit(1)).alias("visits")))


STATE_DWELL_SQL = f"""
SELECT shk_id, state_id, CAST(floor(sum(epoch(valid_to) - epoch(valid_from))) AS BIGINT) AS seconds, count(*) AS visits
FROM ({STATE_INTERVALS_SQL}) WHERE valid_to IS NOT NULL GROUP BY 1, 2
"""


def transitions(df: DataFrame, slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Consecutive version pairs (from_state, to_state) per item."""
    v = versions_with_next(df, slice_rows)
    return (v.where(F.col("next_dt").isNotNull())
             .select(KEY, F.col("state_id").alias("from_state"),
                     F.col("next_state_id").alias("to_state")))


def shk_transition_counts(spark: SparkSession, data_dir: str,
                          slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """How often items move from one state to the next, and how many items do."""
    return (transitions(moves(spark, data_dir), slice_rows)
            .groupBy("from_state", "to_state")
            .agg(F.count(F.lit(1)).alias("pairs"), F.count_distinct(KEY).alias("items")))


TRANSITION_COUNTS_SQL = f"""
SELECT state_id AS from_state, to_state, count(*) AS pairs, count(DISTINCT shk_id) AS items
FROM (SELECT *, lead(state_id) OVER (PARTITION BY shk_id ORDER BY dt) AS to_state,
             lead(dt) OVER (PARTITION BY shk_id ORDER BY dt) AS next_dt FROM ({VERSIONS_SQL}))
WHERE next_dt IS NOT NULL GROUP BY 1, 2
"""

# rank error of the quantile sketch: 1 / accuracy of the visits of a state
QUANTILE_ACCURACY = 1000


def shk_dwell_quantiles_approx(spark: SparkSession, data_dir: str,
                               slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Median, 90th and 99th percentile visit length per state, from a
    mergeable quantile sketch; each result is an actual visit length."""
    visits = closed_visits(moves(spark, data_dir), slice_rows)
    q = F.percentile_approx("micros", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (visits.groupBy("state_id").agg(F.count(F.lit(1)).alias("visits"), q.alias("_q"))
                  .select("state_id", "visits", *[(F.col("_q")[i] / 1e6).alias(n)
                                                   for i, n in enumerate(["p50", "p90", "p99"])]))


def shk_sessions(spark: SparkSession, data_dir: str, gap_hours: int = 6,
                 slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Bursts of an item's activity separated by more than ``gap_hours``.

    Events are grouped where the slices put them, so they are shuffled once.
    Only sessions meet again, to join those that run on in the next slice.
    """
    def numbered(df: DataFrame, keys: list[str], order: list[str], start: str, end: str) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(*order)
        gap = F.unix_micros(start) - F.unix_micros(F.lag(end).over(w))
        return (df.withColumn("_new", F.when(gap > gap_hours * 3_600_000_000, 1).otherwise(0))
                  .withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))

    order = ["dt", "seq"]
    sliced = sliced_events(moves(spark, data_dir, ["seq", "shk_id", "dt", "state_id"]), order, slice_rows)
    found = (numbered(sliced.df, [KEY, SLICE], order, "dt", "dt").groupBy(KEY, SLICE, "_session")
             .agg(F.min("dt").alias("session_start"), F.max("dt").alias("session_end"),
                  F.count(F.lit(1)).alias("events"), F.collect_set("state_id").alias("_states")))
    if sliced.heavy:
        found = (numbered(found.drop("_session"), [KEY], ["session_start"], "session_start", "session_end")
                 .groupBy(KEY, "_session")
                 .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                      F.sum("events").alias("events"), F.array_distinct(F.flatten(F.collect_list("_states"))).alias("_states")))
    return found.select(KEY, "session_start", "session_end", "events", F.size("_states").cast("long").alias("states"))


SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT ON (seq) * FROM shk_moves),
l AS (SELECT *, CASE WHEN lag(dt) OVER w IS NULL OR epoch(dt) - epoch(lag(dt) OVER w) > 21600 THEN 1 ELSE 0 END AS nw
      FROM e WINDOW w AS (PARTITION BY shk_id ORDER BY dt, seq)),
s AS (SELECT *, sum(nw) OVER (PARTITION BY shk_id ORDER BY dt, seq ROWS UNBOUNDED PRECEDING) AS sid FROM l)
SELECT shk_id, min(dt) AS session_start, max(dt) AS session_end, count(*) AS events,
       count(DISTINCT state_id) AS states
FROM s GROUP BY shk_id, sid
"""


def shk_daily_snapshot(spark: SparkSession, data_dir: str, through: str = "2024-06-30") -> DataFrame:
    """Each item's state at the end of every UTC day from its first event's
    day through ``through``.

    The last version per (item, day) is an aggregation; each such day row
    then stands until the item's next day with events. A per-item window
    over day rows holds at most one row per day of the item's life, so even
    the busiest item stays small there.
    """
    end = F.lit(through).cast("date")
    m = moves(spark, data_dir, ["shk_id", "dt", "state_id", "seq"]).withColumn("day", utc_day("dt"))
    daily = (m.where(F.col("day") <= end)
              .groupBy(KEY, "day")
              .agg(F.max(F.struct("dt", "seq", "state_id")).alias("_last"))
              .select(KEY, "day", F.col("_last.state_id").alias("state_id"), F.col("_last.dt").alias("dt")))
    w = Window.partitionBy(KEY).orderBy("day")
    spans = daily.withColumn("_until", F.coalesce(F.date_sub(F.lead("day").over(w), 1), end))
    return spans.select(KEY, F.explode(F.sequence("day", "_until")).alias("day"), "state_id", "dt")


DAILY_SNAPSHOT_SQL = """
WITH d AS (
  SELECT shk_id, CAST(timezone('UTC', dt) AS DATE) AS day, max(dt) AS dt, arg_max(state_id, (dt, seq)) AS state_id
  FROM shk_moves WHERE CAST(timezone('UTC', dt) AS DATE) <= DATE '2024-06-30' GROUP BY 1, 2),
s AS (SELECT *, coalesce(lead(day) OVER (PARTITION BY shk_id ORDER BY day) - 1, DATE '2024-06-30') AS until FROM d)
SELECT shk_id, CAST(g.day AS DATE) AS day, state_id, dt
FROM s, LATERAL (SELECT unnest(generate_series(s.day, s.until, INTERVAL 1 DAY)) AS day) g
"""


def shk_transition_stationary(spark: SparkSession, data_dir: str, tol: float = 1e-12,
                              max_iterations: int = 100_000_000,
                              slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Long-run share of time in each state: the fixed point of the lazy
    state-transition chain L = (I + P) / 2, iterated from equal shares.

    Spark counts the transitions over all items; one count per pair of
    states that follow each other reaches the driver for the iteration,
    which keeps those pairs only, not a matrix of all states.
    """
    v = versions_with_next(moves(spark, data_dir), slice_rows)
    # one row per (state, next state); next state NULL marks states seen on
    # an item's last version, so states without outgoing pairs appear too
    counts = v.groupBy("state_id", "next_state_id").agg(F.count(F.lit(1)).alias("n")).collect()
    states = sorted({r["state_id"] for r in counts} |
                    {r["next_state_id"] for r in counts if r["next_state_id"] is not None})
    if not states:
        return spark.createDataFrame([], "state_id string, share double")
    index = {s: i for i, s in enumerate(states)}
    pairs = [(index[r["state_id"]], index[r["next_state_id"]], r["n"]) for r in counts if r["next_state_id"] is not None]
    left = {i for i, _, _ in pairs}
    pairs += [(i, i, 1) for i in range(len(states)) if i not in left]
    source, target, n = (np.array(x) for x in zip(*pairs))
    chance = n / np.bincount(source, n, len(states))[source]
    share = np.full(len(states), 1.0 / len(states))
    for _ in range(max_iterations):
        nxt = (share + np.bincount(target, share[source] * chance, len(states))) / 2
        done = np.max(np.abs(nxt - share)) < tol
        share = nxt
        if done:
            break
    else:
        raise RuntimeError(f"shares did not settle within {max_iterations} steps")
    return spark.createDataFrame([(s, float(v)) for s, v in zip(states, share)],
                                 "state_id string, share double")
