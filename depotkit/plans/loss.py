"""Loss mart jobs: lost items (``lost_shk``) counted per loss reason and last
state into an hourly-appended mart (``loss_mart_runs``), and the mart's copy
in another database (``loss_sync_target``).

The mart is append-only: every refresh appends the full count of each group
under a new, higher ``load_id``. Reading it *final* takes, per group, the row
of the highest load in which the group appears, so a group that vanished
from the source keeps its last count. Groups compare exactly: case, padding
and '' in ``state_id_last`` are kept apart.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotkit.functions.columns import stamp_load_time, utc, utc_day, utc_hour
from depotkit.functions.json import json_array, json_records, json_value
from depotkit.operators.latest import latest_by_key, read_final
from depotkit.plans.items import current_state_of
from depotkit.session import fresh_path, stored
from depotkit.sources import storage
from depotkit.sources.tables import VersionedTable, read_table

GROUP = ["lostreason_id", "state_id_last"]
RUN_AT = "2024-07-01 00:05:00"


def lost(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, f"{data_dir}/lost_shk.parquet", columns)


def mart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/loss_mart_runs.parquet",
                      ["load_id", "dt_load", "qty", "lostreason_id", "state_id_last"])


def loss_counts(lost_items: DataFrame) -> DataFrame:
    """Lost items per (reason, last state): rows with a non-NULL id, copies
    and repeated ids counted each time; groups of only NULL ids give 0."""
    return lost_items.groupBy(*GROUP).agg(F.count("shk_id").alias("qty")).select("qty", *GROUP)


def mart_read_final(mart: DataFrame) -> DataFrame:
    """Each group's row from the highest load in which it appears."""
    return read_final(mart, GROUP, "load_id")


class LossMart:
    """The append-only mart table: one folder per load, ``load=<id>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def load_ids(self) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in storage.list_children(self.spark, self.root)
                      if n.startswith("load=") and storage.exists(
                          self.spark, f"{self.root}/{n}/_SUCCESS"))

    def append(self, counts: DataFrame, dt_load: _dt.datetime) -> int:
        """Append ``counts`` as a new load with a higher id; returns the id."""
        ids = self.load_ids()
        load_id = (ids[-1] + 1) if ids else 1
        (counts.select(F.lit(load_id).cast("long").alias("load_id"),
                       F.lit(dt_load).cast("timestamp").alias("dt_load"), "qty", *GROUP)
               .write.mode("overwrite").parquet(f"{self.root}/load={load_id}"))
        return load_id

    def take_over(self, runs: DataFrame) -> None:
        """Start the mart with the loads of ``runs``, stored as one folder
        named by the highest load id, so that later loads get higher ones."""
        last = runs.agg(F.max("load_id")).first()[0]
        if last is not None:
            runs.select("load_id", "dt_load", "qty", *GROUP).write.mode("overwrite").parquet(f"{self.root}/load={last}")

    def read(self) -> DataFrame:
        ids = self.load_ids()
        if not ids:
            raise FileNotFoundError(f"empty mart at {self.root}")
        return self.spark.read.parquet(*[f"{self.root}/load={i}" for i in ids])


def loss_mart_refresh(spark: SparkSession, data_dir: str, run_at: str = RUN_AT, root: str | None = None) -> DataFrame:
    """Recount lost items and append the counts to the mart at ``root`` (a
    new mart without one) as a load with a higher id than any before. A rerun
    appends an equal load, so the final reading does not change."""
    mart = LossMart(spark, root or fresh_path(spark, "loss_mart"))
    mart.append(loss_counts(lost(spark, data_dir, ["shk_id", *GROUP])), utc(run_at))
    return mart_read_final(mart.read()).select("qty", *GROUP)


LOSS_MART_REFRESH_SQL = """
SELECT count(shk_id) AS qty, lostreason_id, state_id_last FROM lost_shk GROUP BY 2, 3
"""


def loss_mart_read_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart collapsed to each group's latest load."""
    return mart_read_final(mart_runs(spark, data_dir)).select("qty", *GROUP, "load_id", "dt_load")


READ_FINAL_SQL = """
SELECT arg_max(qty, load_id) AS qty, lostreason_id, state_id_last, max(load_id) AS load_id,
       arg_max(dt_load, load_id) AS dt_load
FROM loss_mart_runs GROUP BY lostreason_id, state_id_last
"""
LOSS_MART_READ_FINAL_SQL = READ_FINAL_SQL


def loss_mart_daily_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's count as of the last load of each UTC day."""
    runs = mart_runs(spark, data_dir).withColumn("day", utc_day("dt_load"))
    return read_final(runs, ["day", *GROUP], "load_id").select("day", *GROUP, "qty", "load_id")


LOSS_MART_DAILY_LAST_SQL = """
SELECT CAST(timezone('UTC', dt_load) AS DATE) AS day, lostreason_id, state_id_last,
       arg_max(qty, load_id) AS qty, max(load_id) AS load_id
FROM loss_mart_runs GROUP BY 1, 2, 3
"""


def loss_mart_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups that appeared, vanished or changed count between the two
    latest loads. The two load ids are a two-row table joined by broadcast."""
    runs = mart_runs(spark, data_dir)
    last_two = (runs.select("load_id").distinct().orderBy(F.desc("load_id")).limit(2)
                    .withColumn("_latest", F.col("load_id") == F.max("load_id").over(Window.partitionBy())))
    pair = runs.join(F.broadcast(last_two), "load_id")
    cmp = pair.groupBy(*GROUP).agg(
        F.max(F.when(~F.col("_latest"), F.col("qty"))).alias("qty_before"),
        F.max(F.when(F.col("_latest"), F.col("qty"))).alias("qty_after"),
        F.max(F.when(~F.col("_latest"), F.lit(True))).alias("_in_before"),
        F.max(F.when(F.col("_latest"), F.lit(True))).alias("_in_after"))
    change = (F.when(F.col("_in_before").isNull(), F.lit("added"))
               .when(F.col("_in_after").isNull(), F.lit("removed"))
               .when(F.col("qty_before") != F.col("qty_after"), F.lit("changed")))
    return (cmp.withColumn("change", change).where(F.col("change").isNotNull())
               .select(*GROUP, "qty_before", "qty_after", "change"))


LOSS_MART_CHANGES_SQL = """
WITH ids AS (SELECT DISTINCT load_id FROM loss_mart_runs ORDER BY load_id DESC LIMIT 2),
a AS (SELECT * FROM loss_mart_runs WHERE load_id = (SELECT max(load_id) FROM ids)),
b AS (SELECT * FROM loss_mart_runs WHERE load_id = (SELECT min(load_id) FROM ids)
      AND (SELECT count(*) FROM ids) = 2)
SELECT coalesce(a.lostreason_id, b.lostreason_id) AS lostreason_id,
       coalesce(a.state_id_last, b.state_id_last) AS state_id_last,
       b.qty AS qty_before, a.qty AS qty_after,
       CASE WHEN b.load_id IS NULL THEN 'added' WHEN a.load_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM a FULL OUTER JOIN b ON a.lostreason_id = b.lostreason_id AND a.state_id_last = b.state_id_last
WHERE a.load_id IS NULL OR b.load_id IS NULL OR a.qty <> b.qty
"""


def loss_mart_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly audit of mart loads: per UTC hour of the load time, the loads,
    the groups written, their total count, and whether the hour was run more
    than once (a retried run)."""
    runs = mart_runs(spark, data_dir)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("dt_load") / 3600) * 3600)
    return (runs.groupBy(hour.alias("hour"))
                .agg(F.count_distinct("load_id").alias("loads"), F.count(F.lit(1)).alias("rows"),
                     F.sum("qty").cast("long").alias("qty"))
                .withColumn("retried", F.col("loads") > 1))


LOSS_MART_RUN_AUDIT_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', dt_load))) AS hour, count(DISTINCT load_id) AS loads,
       count(*) AS rows, CAST(sum(qty) AS BIGINT) AS qty, count(DISTINCT load_id) > 1 AS retried
FROM loss_mart_runs GROUP BY 1
"""


def loss_mart_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of hours in which a group missed its hourly load, from the
    group's first load to the last hour of the whole mart. A retried run in
    the same hour makes up for a missed one.

    A group has one row per hour before the window, however many loads ran.
    """
    hours = mart_runs(spark, data_dir).select(*GROUP, utc_hour("dt_load").alias("hour")).distinct()
    end = mart_runs(spark, data_dir).agg(F.max(utc_hour("dt_load"))).first()[0]
    seconds = F.unix_seconds("hour")
    following = F.coalesce(F.lead(seconds).over(Window.partitionBy(*GROUP).orderBy("hour")),
                           F.unix_seconds(F.lit(end).cast("timestamp")) + 3600)
    missed = hours.withColumn("hours", F.floor((following - seconds) / 3600) - 1).where(F.col("hours") > 0)
    return missed.select(*GROUP, F.timestamp_seconds(seconds + 3600).alias("gap_start"),
                         F.timestamp_seconds(seconds + F.col("hours") * 3600).alias("gap_end"),
                         F.col("hours").cast("long").alias("hours"))


LOSS_MART_GAPS_SQL = """
WITH h AS (SELECT DISTINCT lostreason_id, state_id_last, date_trunc('hour', timezone('UTC', dt_load)) AS hour
           FROM loss_mart_runs),
due AS (SELECT lostreason_id, state_id_last,
               unnest(generate_series(min(hour), (SELECT max(hour) FROM h), INTERVAL 1 HOUR)) AS hour
        FROM h GROUP BY 1, 2),
missed AS (SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY lostreason_id, state_id_last ORDER BY hour)
                     AS run
           FROM (SELECT * FROM due EXCEPT SELECT * FROM h))
SELECT lostreason_id, state_id_last, timezone('UTC', min(hour)) AS gap_start, timezone('UTC', max(hour)) AS gap_end,
       count(*) AS hours
FROM missed GROUP BY lostreason_id, state_id_last, run
"""


def stamped_final(spark: SparkSession, data_dir: str, run_at: str) -> DataFrame:
    """The mart's latest counts with one load time on every row."""
    final = mart_read_final(mart_runs(spark, data_dir))
    return stamp_load_time(final, "dt_last_load", utc(run_at)).select("dt_last_load", "qty", *GROUP)


def loss_mart_json_records(spark: SparkSession, data_dir: str, run_at: str = RUN_AT) -> DataFrame:
    """The collapsed mart as JSON arrays of records, one array per loss
    reason, sorted by last state, for hand-off to another system."""
    return json_records(stamped_final(spark, data_dir, run_at), "lostreason_id", "state_id_last",
                        timestamp_format="yyyy-MM-dd'T'HH:mm:ss")


def upsert(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows with the same keys replaced by ``updates``; other target
    rows kept unchanged; new keys added."""
    kept = target.join(updates.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(updates.select(*target.columns))


def mart_refresh_and_sync(lost_items: DataFrame, mart: LossMart, target: VersionedTable,
                          run_at: _dt.datetime, jdbc: dict | None = None) -> DataFrame:
    """One hourly run: recount lost items into a new mart load, read the
    mart final, stamp the run time and upsert into the mart's copy.

    ``target`` is a versioned table holding the copy; with ``jdbc``
    (``url``, ``table``, ``properties``) the rows go to the database through
    :func:`depotkit.sources.jdbc.jdbc_sync` instead. Returns the copy.
    """
    mart.append(loss_counts(lost_items.select("shk_id", *GROUP)), run_at)
    final = mart_read_final(mart.read())
    stamped = stamp_load_time(final, "dt_last_load", run_at).select("dt_last_load", "qty", *GROUP)
    if jdbc:
        from depotkit.sources.jdbc import jdbc_sync
        jdbc_sync(stamped, jdbc["url"], jdbc["table"], GROUP, jdbc.get("properties", {}))
        return stamped
    current = target.read(stamped.schema)
    target.write(upsert(current, stamped, GROUP))
    return target.read()


def loss_mart_hourly_run(spark: SparkSession, data_dir: str, run_at: str = "2024-07-01 00:01:00",
                         root: str | None = None) -> DataFrame:
    """The hourly job end to end: a new load for the mart, then the mart's
    latest counts upserted into its copy, which is returned.

    The mart and the copy are kept under ``root``. Its first run takes over
    the loads and the copy found in ``data_dir``. The copy changes in one
    commit after the refresh, so a failed run leaves it as it was.
    """
    root = root or fresh_path(spark, "loss_hourly")
    mart, copy = LossMart(spark, f"{root}/mart"), VersionedTable(spark, f"{root}/copy")
    if not mart.load_ids():
        mart.take_over(mart_runs(spark, data_dir))
    if copy.latest() is None:
        copy.write(sync_target(spark, data_dir))
    return mart_refresh_and_sync(lost(spark, data_dir), mart, copy, utc(run_at))


LOSS_MART_HOURLY_RUN_SQL = f"""
WITH n AS ({LOSS_MART_REFRESH_SQL}),
f AS (SELECT qty, lostreason_id, state_id_last FROM ({READ_FINAL_SQL})),
m AS (SELECT * FROM n UNION ALL SELECT * FROM f ANTI JOIN n USING (lostreason_id, state_id_last))
SELECT TIMESTAMPTZ '2024-07-01 00:01:00+00' AS dt_last_load, * FROM m
UNION ALL
SELECT * FROM loss_sync_target ANTI JOIN m USING (lostreason_id, state_id_last)
"""


def sync_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart's copy as it stands in the other database."""
    return read_table(spark, f"{data_dir}/loss_sync_target.parquet", ["dt_last_load", "qty", *GROUP])


def loss_mart_sync(spark: SparkSession, data_dir: str, run_at: str = RUN_AT) -> DataFrame:
    """Upsert the stamped latest mart counts into the mart's copy.

    The copy's current content is the target table; the refreshed copy is
    committed as a new version in one step, so a failed sync leaves the
    previous version in place and running it twice gives the same table.
    For a JDBC database the same rows go through
    :func:`depotkit.sources.jdbc.jdbc_sync` (staging table, then one MERGE).
    """
    table = VersionedTable(spark, fresh_path(spark, "loss_sync"))
    table.write(upsert(sync_target(spark, data_dir), stamped_final(spark, data_dir, run_at), GROUP))
    return table.read()


LOSS_MART_SYNC_SQL = f"""
WITH f AS ({READ_FINAL_SQL})
SELECT TIMESTAMPTZ '2024-07-01 00:05:00+00' AS dt_last_load, qty, lostreason_id, state_id_last FROM f
UNION ALL
SELECT t.dt_last_load, t.qty, t.lostreason_id, t.state_id_last FROM loss_sync_target t
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.lostreason_id = t.lostreason_id AND f.state_id_last = t.state_id_last)
"""


def synced_records(calls: DataFrame) -> DataFrame:
    """The records of every call whose document is sound: ``call_id``, the
    record's place in its document and its typed fields.

    A document is one complete JSON array of objects that all hold a load
    time (``YYYY-MM-DDTHH:MM:SS``, UTC), a count, a loss reason and a last
    state of the right types. One bad record rejects the whole call.
    """
    listed = json_array(calls, "src", ["call_id"])

    def typed(item: Column) -> Column:
        time = json_value(item, "dt_last_load", "string")
        time = F.when(time.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"), F.concat(time, F.lit("Z")))
        reason = json_value(item, "lostreason_id", "integer")
        return F.struct(time.try_cast("timestamp").alias("dt_last_load"), json_value(item, "qty", "integer").alias("qty"),
                        reason.try_cast("int").alias("lostreason_id"),
                        json_value(item, "state_id_last", "string").alias("state_id_last"))

    records = listed.select("call_id", F.transform("items", typed).alias("_records"))
    sound = F.forall("_records", lambda r: reduce(lambda a, b: a & b, [r[c].isNotNull() for c in SYNCED]))
    return (records.where(sound).select("call_id", F.posexplode("_records").alias("_place", "_record"))
                   .select("call_id", "_place", *[F.col(f"_record.{c}").alias(c) for c in SYNCED]))


SYNCED = ["dt_last_load", "qty", *GROUP]


def loss_sync_receive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the documents handed over by the hourly job to the mart's copy,
    in the order of their calls; the last record of a group counts, whatever
    its load time. The copy is committed in one step."""
    calls = read_table(spark, f"{data_dir}/loss_sync_calls.parquet", ["call_id", "src"])
    last = latest_by_key(synced_records(calls), GROUP, ["call_id", "_place"], ["dt_last_load", "qty"])
    table = VersionedTable(spark, fresh_path(spark, "loss_sync_received"))
    table.write(upsert(sync_target(spark, data_dir), last, GROUP))
    return table.read()


LOSS_SYNC_RECEIVE_SQL = """
WITH docs AS (SELECT call_id, CASE WHEN json_valid(src) AND json_type(src::JSON) = 'ARRAY' THEN src::JSON END AS doc
              FROM loss_sync_calls),
items AS (SELECT call_id, i, json_extract(doc, '$[' || i || ']') AS o
          FROM (SELECT call_id, doc, unnest(range(CAST(json_array_length(doc) AS BIGINT))) AS i FROM docs)),
typed AS (
  SELECT call_id, i,
    CASE WHEN regexp_full_match(o->>'$.dt_last_load', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN timezone('UTC', TRY_CAST(o->>'$.dt_last_load' AS TIMESTAMP)) END AS dt_last_load,
    CASE WHEN json_type(o, '$.qty') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(o->>'$.qty' AS BIGINT) END AS qty,
    CASE WHEN json_type(o, '$.lostreason_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(o->>'$.lostreason_id' AS INTEGER) END AS lostreason_id,
    CASE WHEN json_type(o, '$.state_id_last') = 'VARCHAR' THEN o->>'$.state_id_last' END AS state_id_last
  FROM items),
good AS (SELECT * FROM typed WHERE call_id NOT IN (
  SELECT call_id FROM typed WHERE dt_last_load IS NULL OR qty IS NULL OR lostreason_id IS NULL OR state_id_last IS NULL)),
last AS (SELECT arg_max(dt_last_load, (call_id, i)) AS dt_last_load, arg_max(qty, (call_id, i)) AS qty,
                lostreason_id, state_id_last FROM good GROUP BY 3, 4)
SELECT * FROM last UNION ALL SELECT * FROM loss_sync_target ANTI JOIN last USING (lostreason_id, state_id_last)
"""


def loss_reason_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each loss reason among lost items of each last state. The
    share window runs over per-group counts, not over rows."""
    counts = (lost(spark, data_dir, ["shk_id", *GROUP]).where(F.col("shk_id").isNotNull())
              .groupBy("state_id_last", "lostreason_id").agg(F.count(F.lit(1)).alias("items")))
    total = F.sum("items").over(Window.partitionBy("state_id_last"))
    return counts.withColumn("share", F.col("items") / total)


LOSS_REASON_SHARE_SQL = """
SELECT state_id_last, lostreason_id, count(*) AS items,
       count(*) / sum(count(*)) OVER (PARTITION BY state_id_last) AS share
FROM lost_shk WHERE shk_id IS NOT NULL GROUP BY 1, 2
"""


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    m = read_table(spark, f"{data_dir}/shk_moves.parquet", ["shk_id", "dt", "state_id", "seq"])
    return current_state_of(m).select("shk_id", F.col("state_id").alias("last_state_id"),
                                      F.col("dt").alias("last_dt"))


def lost_with_last_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loss record with the item's current state from the item log.
    The current state has one row per item, so no record is multiplied. It
    is stored first: an id with very many records is then split over tasks,
    which Spark can't do next to an aggregation by the same key."""
    rows = lost(spark, data_dir, ["shk_id", "tare_id", *GROUP])
    return rows.join(stored(_current(spark, data_dir), "item-states"), "shk_id", "left") \
               .select("shk_id", "tare_id", *GROUP, "last_state_id", "last_dt")


CURRENT_SQL = """
SELECT shk_id, arg_max(state_id, (dt, seq)) AS last_state_id, max(dt) AS last_dt FROM shk_moves GROUP BY shk_id
"""

LOST_WITH_LAST_MOVE_SQL = f"""
SELECT l.shk_id, l.tare_id, l.lostreason_id, l.state_id_last, c.last_state_id, c.last_dt
FROM lost_shk l LEFT JOIN ({CURRENT_SQL}) c ON l.shk_id = c.shk_id
"""


def lost_state_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost items whose recorded last state disagrees with the item log once
    both codes are trimmed and upper-cased."""
    rows = (lost(spark, data_dir, ["shk_id", "state_id_last"]).where(F.col("shk_id") > 0)
            .dropDuplicates(["shk_id", "state_id_last"]))
    def norm(c: str):
        return F.upper(F.trim(F.col(c)))
    return (rows.join(_current(spark, data_dir), "shk_id")
                .where(norm("state_id_last") != norm("last_state_id"))
                .select("shk_id", "state_id_last", "last_state_id", "last_dt"))


LOST_STATE_MISMATCH_SQL = f"""
SELECT DISTINCT l.shk_id, l.state_id_last, c.last_state_id, c.last_dt
FROM lost_shk l JOIN ({CURRENT_SQL}) c ON l.shk_id = c.shk_id
WHERE l.shk_id > 0 AND upper(trim(l.state_id_last)) <> upper(trim(c.last_state_id))
"""


def lost_tare_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tare: distinct lost items, loss rows and distinct loss reasons."""
    rows = lost(spark, data_dir, ["tare_id", "shk_id", "lostreason_id"]) \
        .where((F.col("tare_id") > 0) & (F.col("shk_id") > 0))
    return rows.groupBy("tare_id").agg(F.count_distinct("shk_id").alias("items"),
                                       F.count(F.lit(1)).alias("lost_rows"),
                                       F.count_distinct("lostreason_id").alias("reasons"))


LOST_TARE_GROUPS_SQL = """
SELECT tare_id, count(DISTINCT shk_id) AS items, count(*) AS lost_rows, count(DISTINCT lostreason_id) AS reasons
FROM lost_shk WHERE tare_id > 0 AND shk_id > 0 GROUP BY 1
"""


def lost_writeoff_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loss reason: distinct lost items, how many of them were written
    off, and how many not."""
    items = (lost(spark, data_dir, ["shk_id", "lostreason_id"]).where(F.col("shk_id") > 0)
             .select("lostreason_id", "shk_id").distinct())
    written = (read_table(spark, f"{data_dir}/shk_writeoffs.parquet", ["shk_id"])
               .where(F.col("shk_id") > 0).distinct().withColumn("_w", F.lit(1)))
    flagged = items.join(written, "shk_id", "left")
    return (flagged.groupBy("lostreason_id")
                   .agg(F.count(F.lit(1)).alias("lost_items"), F.count("_w").alias("written_off"))
                   .withColumn("not_written_off", F.col("lost_items") - F.col("written_off")))


LOST_WRITEOFF_RECONCILE_SQL = """
WITH i AS (SELECT DISTINCT lostreason_id, shk_id FROM lost_shk WHERE shk_id > 0),
w AS (SELECT DISTINCT shk_id FROM shk_writeoffs WHERE shk_id > 0)
SELECT lostreason_id, count(*) AS lost_items, count(w.shk_id) AS written_off,
       count(*) - count(w.shk_id) AS not_written_off
FROM i LEFT JOIN w USING (shk_id) GROUP BY 1
"""
