"""Item jobs that bring several tables or moments together: states at many
moments, the audit of the current-state table, item cards, items that moved
after their write-off, and the log read together with pending loads.

The conventions of :mod:`depotkit.plans.items` hold here too. Each source is
reduced to one row per item before sources meet, so a busy item is combined
map-side and rows of one source never multiply those of another.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotkit.functions.columns import utc
from depotkit.plans.items import (CURRENT_READ_FINAL_SQL, CURRENT_STATE_SQL, KEY, current_state_of, moves,
                                  shk_current_read_final)
from depotkit.session import fresh_path, stored
from depotkit.sources.tables import read_table
from depotkit.streaming.batches import BatchAppendTable

MOMENTS = ("2024-06-01", "2024-06-08", "2024-06-15", "2024-06-22", "2024-06-29")
# before any arrival: year 1
NOTHING_FLUSHED = -62_135_596_800_000_000


def shk_state_asof_many(spark: SparkSession, data_dir: str, moments: Sequence[str] = MOMENTS) -> DataFrame:
    """Every item's state as it stood at each of ``moments`` (UTC), from one
    scan of the log. A moment listed twice counts once.

    An event counts from the first moment that isn't before it. The last
    event per item and such moment stands until the item's next one, so at
    most one row per item and moment is shuffled.
    """
    at = sorted({utc(m) for m in moments})
    first = reduce(lambda a, b: a + b, [(F.col("dt") > F.lit(m)).cast("int") for m in at])
    last = (moves(spark, data_dir, [KEY, "dt", "state_id", "seq"]).where(F.col("dt") <= F.lit(at[-1]))
            .groupBy(KEY, first.alias("_from")).agg(F.max(F.struct("dt", "seq", "state_id")).alias("_last")))
    until = F.coalesce(F.lead("_from").over(Window.partitionBy(KEY).orderBy("_from")), F.lit(len(at)))
    held = last.withColumn("_until", until)
    return held.select(
        F.explode(F.slice(F.array(*[F.lit(m) for m in at]), F.col("_from") + 1, F.col("_until") - F.col("_from")))
        .alias("at"), KEY, F.col("_last.dt").alias("dt"), F.col("_last.state_id").alias("state_id"))


STATE_ASOF_MANY_SQL = """
SELECT m.at, shk_id, max(dt) AS dt, arg_max(state_id, (dt, seq)) AS state_id
FROM shk_moves JOIN (SELECT unnest(generate_series(TIMESTAMPTZ '2024-06-01 00:00:00+00',
                                                   TIMESTAMPTZ '2024-06-29 00:00:00+00', INTERVAL 7 DAY)) AS at) m
  ON dt <= m.at
GROUP BY 1, 2
"""


def shk_current_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items on which the stored current-state table and the item log
    disagree: ``missing`` from the table, ``unlogged``, ``stale``, ``ahead``
    or, at the same time, in ``conflict`` over the state."""
    row = F.struct("dt", "state_id")
    stored_rows = shk_current_read_final(spark, data_dir).select(KEY, row.alias("_stored"), F.lit(None).alias("_log"))
    logged = current_state_of(moves(spark, data_dir, [KEY, "dt", "state_id", "seq"])).select(
        KEY, F.lit(None).alias("_stored"), row.alias("_log"))
    both = (stored_rows.unionByName(logged).groupBy(KEY)
            .agg(F.max("_stored").alias("_stored"), F.max("_log").alias("_log"))
            .select(KEY, F.col("_stored.dt").alias("stored_dt"), F.col("_stored.state_id").alias("stored_state_id"),
                    F.col("_log.dt").alias("log_dt"), F.col("_log.state_id").alias("log_state_id")))
    status = (F.when(F.col("stored_dt").isNull(), "missing").when(F.col("log_dt").isNull(), "unlogged")
               .when(F.col("stored_dt") < F.col("log_dt"), "stale").when(F.col("stored_dt") > F.col("log_dt"), "ahead")
               .when(F.col("stored_state_id") != F.col("log_state_id"), "conflict"))
    return (both.withColumn("status", status).where(F.col("status").isNotNull())
                .select(KEY, "status", "stored_dt", "stored_state_id", "log_dt", "log_state_id"))


CURRENT_AUDIT_SQL = f"""
SELECT shk_id, CASE WHEN c.dt IS NULL THEN 'missing' WHEN l.dt IS NULL THEN 'unlogged'
                    WHEN c.dt < l.dt THEN 'stale' WHEN c.dt > l.dt THEN 'ahead' ELSE 'conflict' END AS status,
       c.dt AS stored_dt, c.state_id AS stored_state_id, l.dt AS log_dt, l.state_id AS log_state_id
FROM ({CURRENT_READ_FINAL_SQL}) c FULL JOIN ({CURRENT_STATE_SQL}) l USING (shk_id)
WHERE c.dt IS DISTINCT FROM l.dt OR c.state_id IS DISTINCT FROM l.state_id
"""


def shk_item_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every source knows about an item, one row per item id above 0:
    current state, events, write-offs and distinct loss reasons. Copies of
    rows count once."""
    known = F.col(KEY) > 0
    events = (moves(spark, data_dir, [KEY, "dt", "state_id", "seq"]).where(known).groupBy(KEY)
              .agg(F.max(F.struct("dt", "seq", "state_id")).alias("_last"), F.count_distinct("seq").alias("events"))
              .select(KEY, F.col("_last.state_id").alias("state_id"), F.col("_last.dt").alias("dt"), "events"))
    writeoffs = (read_table(spark, f"{data_dir}/shk_writeoffs.parquet").where(known).distinct().groupBy(KEY)
                 .agg(F.count(F.lit(1)).alias("writeoffs"), F.max("dt_last").alias("last_writeoff_at")))
    lost = (read_table(spark, f"{data_dir}/lost_shk.parquet", [KEY, "lostreason_id"]).where(known).groupBy(KEY)
            .agg(F.count_distinct("lostreason_id").alias("lost_reasons")))
    merged = events.unionByName(writeoffs, allowMissingColumns=True).unionByName(lost, allowMissingColumns=True)
    # each source gives an item one row, so max picks its only value
    return merged.groupBy(KEY).agg(
        F.max("state_id").alias("state_id"), F.max("dt").alias("dt"),
        F.coalesce(F.max("events"), F.lit(0)).alias("events"),
        F.coalesce(F.max("writeoffs"), F.lit(0)).alias("writeoffs"),
        F.max("last_writeoff_at").alias("last_writeoff_at"),
        F.coalesce(F.max("lost_reasons"), F.lit(0)).alias("lost_reasons"))


ITEM_CARD_SQL = """
WITH e AS (SELECT shk_id, arg_max(state_id, (dt, seq)) AS state_id, max(dt) AS dt, count(DISTINCT seq) AS events
           FROM shk_moves GROUP BY 1),
w AS (SELECT shk_id, count(*) AS writeoffs, max(dt_last) AS last_writeoff_at
      FROM (SELECT DISTINCT * FROM shk_writeoffs) GROUP BY 1),
l AS (SELECT shk_id, count(DISTINCT lostreason_id) AS lost_reasons FROM lost_shk GROUP BY 1),
ids AS (SELECT shk_id FROM e UNION SELECT shk_id FROM w UNION SELECT shk_id FROM l)
SELECT shk_id, state_id, dt, coalesce(events, 0) AS events, coalesce(writeoffs, 0) AS writeoffs, last_writeoff_at,
       coalesce(lost_reasons, 0) AS lost_reasons
FROM ids LEFT JOIN e USING (shk_id) LEFT JOIN w USING (shk_id) LEFT JOIN l USING (shk_id) WHERE shk_id > 0
"""


def writeoff_revived_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with events later than their first write-off, and the state they
    moved to last: candidates for reversing the write-off.

    The join looks events up in the first write-offs, one row per item, so
    the log isn't sorted and a busy item takes no memory there. The later
    events are dealt out by item and event before they are counted. That
    leaves adaptive execution free to split a busy item in the join.
    """
    first = (read_table(spark, f"{data_dir}/shk_writeoffs.parquet", [KEY, "dt_last"]).where(F.col(KEY) > 0)
             .groupBy(KEY).agg(F.min("dt_last").alias("written_off_at")))
    later = (moves(spark, data_dir, [KEY, "dt", "state_id", "seq"])
             .join(stored(first, "first-writeoffs").hint("shuffle_hash"), KEY)
             .where(F.col("dt") > F.col("written_off_at")).repartition(KEY, "seq"))
    return (later.groupBy(KEY)
                 .agg(F.max("written_off_at").alias("written_off_at"), F.count_distinct("seq").alias("events_after"),
                      F.min("dt").alias("first_after"), F.max(F.struct("dt", "seq", "state_id")).alias("_last"))
                 .select(KEY, "written_off_at", "events_after", "first_after", F.col("_last.dt").alias("last_after"),
                         F.col("_last.state_id").alias("last_state_id")))


WRITEOFF_REVIVED_ITEMS_SQL = """
SELECT shk_id, any_value(w.at) AS written_off_at, count(DISTINCT seq) AS events_after, min(dt) AS first_after,
       max(dt) AS last_after, arg_max(state_id, (dt, seq)) AS last_state_id
FROM shk_moves JOIN (SELECT shk_id, min(dt_last) AS at FROM shk_writeoffs WHERE shk_id > 0 GROUP BY 1) w USING (shk_id)
WHERE dt > w.at GROUP BY 1
"""


def shk_log_read_through(spark: SparkSession, data_dir: str, flushed_to: str = "2024-06-15 00:00:00",
                         root: str | None = None) -> DataFrame:
    """Flush the loads that arrived up to ``flushed_to`` to the item log, then
    read the log together with the loads that still wait in the landing area.

    A flush is stored under the time it reaches to, which tells readers where
    the pending loads begin. So a load that stays in the landing area after
    its flush is read once, and a flush that failed halfway is not read. Run
    again on ``root`` with a later time, only the loads since are flushed.
    """
    columns = [KEY, "dt", "state_id", "load_id", "seq"]
    landing = moves(spark, data_dir, [*columns, "loaded_at"])
    log = BatchAppendTable(spark, root or fresh_path(spark, "item_log_flushed"))

    def waiting() -> DataFrame:
        return landing.where(F.col("loaded_at") > F.timestamp_micros(F.lit(_reach(log))))

    upto = int(utc(flushed_to).timestamp()) * 1_000_000
    if upto > _reach(log):
        log.write(waiting().where(F.col("loaded_at") <= F.lit(utc(flushed_to))).select(columns), upto, order_by=[KEY])
    return (log.read().select(*columns, F.lit(False).alias("pending"))
            .unionByName(waiting().select(*columns, F.lit(True).alias("pending"))))


def _reach(log: BatchAppendTable) -> int:
    """Arrival time (microseconds) up to which loads are in the log."""
    return max((int(name.split("=")[1]) for name in log.batches()), default=NOTHING_FLUSHED)


LOG_READ_THROUGH_SQL = """
SELECT shk_id, dt, state_id, load_id, seq, loaded_at > TIMESTAMPTZ '2024-06-15 00:00:00+00' AS pending FROM shk_moves
"""
