"""Tables derived from the item log that are kept up to date in part: the
daily report, day summaries, the copy in another database and the history.

``root`` names the folder that holds a job's tables; run again on it, a job
goes on from there. Without ``root`` it starts anew.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotkit.functions.columns import utc, utc_day
from depotkit.functions.json import json_documents
from depotkit.operators.clustering import clustered
from depotkit.operators.differences import changed_rows
from depotkit.operators.latest import latest_by_key
from depotkit.plans.items import CURRENT_MERGE_SQL, CURRENT_READ_FINAL_SQL, KEY, merge_current, moves
from depotkit.session import fresh_path, stored
from depotkit.sources import storage
from depotkit.sources.tables import VersionedTable, read_table
from depotkit.streaming.batches import BatchAppendTable


def daily_figures(events: DataFrame) -> DataFrame:
    return events.groupBy("day").agg(F.count(F.lit(1)).alias("events"), F.count_distinct(KEY).alias("items"))


def restate_days(report: str, events: DataFrame, since: _dt.datetime) -> DataFrame:
    """Bring the daily report at the folder ``report`` up to date after events
    that arrived later than ``since``: only their days are counted again, and
    only those days' files are replaced, in one commit. Returns the figures of
    these days before and after."""
    spark = events.sparkSession
    touched = events.where(F.col("loaded_at") > F.lit(since)).select("day").distinct()
    before = spark.read.schema("events long, items long, day date").parquet(report).withColumnsRenamed(
        {"events": "events_before", "items": "items_before"})
    changes = stored(daily_figures(events.join(touched, "day", "left_semi"))
                     .withColumnsRenamed({"events": "events_after", "items": "items_after"}).join(before, "day", "left")
                     .select("day", "events_before", "items_before", "events_after", "items_after"), "restated-days")
    (changes.select(F.col("events_after").alias("events"), F.col("items_after").alias("items"), "day")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(report))
    return changes


def shk_daily_restatement(spark: SparkSession, data_dir: str, published_at: str = "2024-06-25 00:00:00",
                          root: str | None = None) -> DataFrame:
    """Days of the published report that late loads change, with their event
    and item counts before and after."""
    report = f"{root or fresh_path(spark, 'item_daily_report')}/report"
    # a copy that came again later is no new event
    events = (moves(spark, data_dir, ["seq", KEY, "dt", "loaded_at"]).groupBy("seq")
              .agg(F.min(F.struct("loaded_at", KEY, "dt")).alias("e"))
              .select(f"e.{KEY}", "e.loaded_at", utc_day("e.dt").alias("day")))
    if not storage.exists(spark, f"{report}/_SUCCESS"):
        daily_figures(events.where(F.col("loaded_at") <= utc(published_at))).write.partitionBy("day").parquet(report)
    return restate_days(report, events, utc(published_at))


DAILY_RESTATEMENT_SQL = """
WITH e AS (SELECT seq, min(loaded_at) > TIMESTAMPTZ '2024-06-25 00:00:00+00' AS late, any_value(shk_id) AS shk_id,
                  CAST(timezone('UTC', any_value(dt)) AS DATE) AS day FROM shk_moves GROUP BY seq)
SELECT day, nullif(count(*) FILTER (WHERE NOT late), 0) AS events_before,
       nullif(count(DISTINCT shk_id) FILTER (WHERE NOT late), 0) AS items_before,
       count(*) AS events_after, count(DISTINCT shk_id) AS items_after
FROM e GROUP BY day HAVING bool_or(late)
"""


def shk_day_overlap(spark: SparkSession, data_dir: str, lg_entries: int = 16) -> DataFrame:
    """Estimated number of items seen on both of any two days, from one stored
    theta sketch per day. The error's standard deviation is 2^(-``lg_entries``
    / 2) of the items seen on either day: 0.4 percent by default. A sketch takes
    half a megabyte at most, and estimates below 2^``lg_entries`` items are exact."""
    days = stored(moves(spark, data_dir, ["dt", KEY]).groupBy(utc_day("dt").alias("day"))
                  .agg(F.theta_sketch_agg(KEY, lg_entries).alias("sketch")), "day-sketches")
    a, b = (days.select(F.col("day").alias(f"day_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    return a.join(b, F.col("day_a") < F.col("day_b")).select(
        "day_a", "day_b", F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).cast("double").alias("shared_est"))


def apply_documents(copy: DataFrame, documents: DataFrame) -> DataFrame:
    """``copy`` with the records of all ``documents`` in place of its own."""
    records = (documents.select(F.explode(F.from_json("records", "array<struct<shk_id: bigint, dt: string, state_id: string>>")).alias("r"))
                        .select("r.shk_id", F.to_timestamp(F.concat("r.dt", F.lit("Z"))).alias("dt"), "r.state_id"))
    return copy.join(records, KEY, "left_anti").select(*records.columns).unionByName(records)


def shk_copy_sync(spark: SparkSession, data_dir: str, doc_size: int = 1000, root: str | None = None) -> DataFrame:
    """Documents that bring the other database's copy of the current-state
    table up to date, with the items that differ alone.

    The copy takes all documents in one new version, so a sync that failed
    changes nothing and can be repeated. Times count to the whole second."""
    root = root or fresh_path(spark, "item_copy")
    copy = VersionedTable(spark, f"{root}/copy")
    current = read_table(spark, f"{data_dir}/shk_current.parquet", [KEY, "dt", "state_id"])
    if copy.latest() is None:
        copy.write(latest_by_key(current, [KEY], ["dt", "state_id"], ["dt", "state_id"]))
    refreshed = stored(merge_current(current, moves(spark, data_dir, [KEY, "dt", "state_id", "seq"])), "item-current")
    whole = F.date_trunc("second", "dt")
    changed = changed_rows(refreshed.withColumn("dt", whole), copy.read().withColumn("dt", whole), KEY, ["dt", "state_id"])
    documents = stored(json_documents(changed.select(KEY, "dt", "state_id"), doc_size, [KEY])
                       .withColumnsRenamed({"first": "first_shk_id", "last": "last_shk_id"}), "item-documents")
    copy.write(apply_documents(copy.read(), documents))
    return documents


COPY_SYNC_SQL = f"""
WITH changed AS (
  SELECT n.shk_id, date_trunc('second', n.dt) AS dt, n.state_id, row_number() OVER (ORDER BY n.shk_id) - 1 AS place
  FROM ({CURRENT_MERGE_SQL}) n LEFT JOIN ({CURRENT_READ_FINAL_SQL}) o ON n.shk_id = o.shk_id
   AND date_trunc('second', n.dt) = date_trunc('second', o.dt) AND n.state_id = o.state_id
  WHERE o.shk_id IS NULL)
SELECT place // 1000 + 1 AS doc_no, count(*) AS n_records, min(shk_id) AS first_shk_id, max(shk_id) AS last_shk_id,
       '[' || string_agg('{{"shk_id":' || shk_id || ',"dt":"' || strftime(timezone('UTC', dt), '%Y-%m-%dT%H:%M:%S')
                         || '","state_id":' || to_json(state_id) || '}}', ',' ORDER BY shk_id) || ']' AS records
FROM changed GROUP BY 1
"""


def shk_log_archive(spark: SparkSession, data_dir: str, before: str = "2024-06-15 00:00:00", files: int = 64,
                    root: str | None = None) -> DataFrame:
    """The history table after all events older than ``before`` moved there
    from the item log, laid out by item and time at once.

    The log's version names the part of the history that comes from it. It is
    written first, and the log's next version without these rows after it; a
    run that stops between the two writes the same part again."""
    root = root or fresh_path(spark, "item_archive")
    log, history = VersionedTable(spark, f"{root}/log"), BatchAppendTable(spark, f"{root}/history")
    if log.latest() is None:
        log.write(moves(spark, data_dir), sort_within=[KEY, "dt"])
    rows, limit = log.read(), F.lit(utc(before))
    old = rows.where(F.col("dt") < limit)
    if not old.isEmpty():
        history.write(clustered(old, KEY, "dt", files), log.latest())
        log.write(rows.where(~F.coalesce(F.col("dt") < limit, F.lit(False))), sort_within=[KEY, "dt"])
    return history.read(rows.schema)


LOG_ARCHIVE_SQL = "SELECT * FROM shk_moves WHERE dt < TIMESTAMPTZ '2024-06-15 00:00:00+00'"
