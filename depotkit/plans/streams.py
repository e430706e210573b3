"""Streaming jobs: the item log, the current-state table, running counts and
the office enrichment, each a checkpointed Structured Streaming query.

Each job reads its source folder as a file stream (a Kafka topic works the
same through :mod:`depotkit.sources.topics`), processes what is available in
capped micro-batches and returns the table it keeps, read back. The final
table does not depend on how the input is split into batches.

``root`` names the folder that holds a job's table and checkpoint. A job run
again on its folder reads only what has landed since and neither loses nor
doubles anything; without ``root`` it starts a new table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from depotkit.functions.columns import utc, utc_day
from depotkit.operators.joins import left_any_join
from depotkit.operators.latest import latest_by_key
from depotkit.plans import offices
from depotkit.plans.items import CURRENT_MERGE_SQL
from depotkit.plans.loss import GROUP, loss_counts
from depotkit.session import fresh_path
from depotkit.sources import storage
from depotkit.sources.tables import VersionedTable, read_table
from depotkit.sources.topics import topic_stream_source
from depotkit.streaming.batches import (BatchAppendTable, file_stream, run_until_done,
                                        state_on_disk, upsert_by_batch)
from depotkit.streaming.ingest import buffered_ingest, incremental_view, stream_enrich
from depotkit.streaming.running_counts import KeptCounts
from depotkit.streaming.upsert import LatestStateTable, stream_upsert_latest

# intake cap: bytes of landed files per micro-batch
MAX_BYTES = 128 * 1024 * 1024
# the same where a stream reads a long log at once: every task on a state store reports figures
# to the driver in each batch, so few large batches keep their sum small
CATCH_UP_BYTES = 1024 * 1024 * 1024


def _source(spark: SparkSession, path: str, max_bytes: int = MAX_BYTES) -> DataFrame:
    return file_stream(spark, path, spark.read.parquet(path).schema, max_bytes=max_bytes)


def shk_buffer_flush(spark: SparkSession, data_dir: str, max_bytes: int = MAX_BYTES,
                     root: str | None = None) -> DataFrame:
    """Gather landed loads of item events into few large appends to the log.

    Each flush is bounded by size (about ``max_bytes`` of landed files) and,
    when run continuously, by time (a processing-time trigger). Flushes are
    stored sorted by item under their batch id, so a flush replayed after a
    stop overwrites itself: no row is lost or doubled.
    """
    root = root or fresh_path(spark, "item_log")
    landing = f"{data_dir}/shk_moves.parquet"
    q = buffered_ingest(spark, landing, spark.read.parquet(landing).schema, f"{root}/log",
                        f"{root}/_checkpoint", ["shk_id"], max_bytes=max_bytes,
                        columns=["shk_id", "dt", "state_id", "load_id", "seq"])
    _finish(q)
    return BatchAppendTable(spark, f"{root}/log").read(LOG_SCHEMA).select(*LOG_SCHEMA.fieldNames())


LOG_SCHEMA = StructType([StructField("shk_id", LongType()), StructField("dt", TimestampType()),
                         StructField("state_id", StringType()), StructField("load_id", LongType()),
                         StructField("seq", LongType())])


def _finish(q) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def shk_incremental_view(spark: SparkSession, data_dir: str, max_bytes: int = MAX_BYTES,
                         created: str = "2024-06-15 00:00:00", root: str | None = None) -> DataFrame:
    """Current state maintained only from loads that arrive after the view
    was created; earlier loads are never read (no backfill)."""
    root = root or fresh_path(spark, "item_view")
    src = _source(spark, f"{data_dir}/shk_moves.parquet", max_bytes).select(
        "shk_id", "dt", "state_id", "seq", "loaded_at")

    def latest(batch: DataFrame) -> DataFrame:
        return latest_by_key(batch, ["shk_id"], ["dt", "seq"], ["dt", "state_id", "seq"])

    _finish(incremental_view(spark, src, latest, root, f"{root}/_checkpoint",
                             created_at=utc(created), arrival="loaded_at"))
    rows = BatchAppendTable(spark, f"{root}/rows").read("shk_id long, dt timestamp, state_id string, seq long")
    return latest_by_key(rows, ["shk_id"], ["dt", "seq"], ["dt", "state_id"])


def current_state_pipeline(spark: SparkSession, landing: str, root: str,
                           max_bytes: int = MAX_BYTES, compact_every: int = 20) -> DataFrame:
    """Landed item events -> item log -> current-state table, as two chained
    checkpointed streams; returns the current state read final.

    The log stream flushes landed files in large sorted appends; the
    current-state stream reads the log folder and keeps one row per item
    (newest ``dt``, then latest ``seq``), so a replayed or late row never
    rolls an item back.
    """
    schema = spark.read.parquet(landing).schema
    _finish(buffered_ingest(spark, landing, schema, f"{root}/log", f"{root}/_ck_log", ["shk_id"],
                            max_bytes=max_bytes, columns=["shk_id", "dt", "state_id", "load_id", "seq"]))
    if not storage.exists(spark, f"{root}/log"):
        return spark.createDataFrame([], "shk_id long, dt timestamp, state_id string")
    log_schema = spark.read.parquet(f"{root}/log").schema
    table = LatestStateTable(spark, f"{root}/current", ["shk_id"], ["dt", "seq"], ["state_id"])
    if table.base.latest() is None:
        table.seed(spark.createDataFrame([], "shk_id long, dt timestamp, seq long, state_id string"))
    src = file_stream(spark, f"{root}/log", log_schema, max_bytes=max_bytes)
    _finish(stream_upsert_latest(src, table, f"{root}/_ck_current", compact_every=compact_every))
    return table.read().select("shk_id", "dt", "state_id")


def _current_table(spark: SparkSession, data_dir: str, root: str) -> LatestStateTable:
    """The stored current-state table as a stream's starting content (rank 0).
    Streamed events rank 1, so on a ``dt`` tie an event beats a stored row, a
    later ``seq`` beats an earlier one and, among stored rows, the greater
    state code wins."""
    table = LatestStateTable(spark, f"{root}/table", ["shk_id"], ["dt", "_src", "seq", "state_id"], ["state_id"])
    if table.base.latest() is None:
        start = read_table(spark, f"{data_dir}/shk_current.parquet", ["shk_id", "dt", "state_id"])
        table.seed(start.select("shk_id", "dt", "state_id", F.lit(0).alias("_src"), F.lit(None).cast("long").alias("seq")))
    return table


def _item_events(spark: SparkSession, data_dir: str, max_bytes: int) -> DataFrame:
    return _source(spark, f"{data_dir}/shk_moves.parquet", max_bytes).select(
        "shk_id", "dt", "state_id", F.lit(1).alias("_src"), "seq")


def shk_current_stream_upsert(spark: SparkSession, data_dir: str,
                              compact_every: int = 20, max_bytes: int = MAX_BYTES,
                              root: str | None = None) -> DataFrame:
    """The current-state table kept up to date from the item log as a stream."""
    root = root or fresh_path(spark, "item_current_stream")
    table = _current_table(spark, data_dir, root)
    _finish(stream_upsert_latest(_item_events(spark, data_dir, max_bytes), table, f"{root}/_checkpoint",
                                 compact_every=compact_every))
    return table.read().select("shk_id", "dt", "state_id")


def shk_live_state_counts(spark: SparkSession, data_dir: str, compact_every: int = 20, max_bytes: int = MAX_BYTES,
                          root: str | None = None) -> DataFrame:
    """Number of items per current state, corrected after every batch of the
    item log by the items that it changed, never recounted."""
    root = root or fresh_path(spark, "item_state_counts")
    table = _current_table(spark, data_dir, root)
    counts = KeptCounts(table, f"{root}/counts", "state_id")
    counts.seed()
    _finish(stream_upsert_latest(_item_events(spark, data_dir, max_bytes), table, f"{root}/_checkpoint",
                                 compact_every=compact_every, after_batch=counts.apply))
    return counts.read()


def shk_landing_to_current(spark: SparkSession, data_dir: str, max_bytes: int = MAX_BYTES,
                           root: str | None = None) -> DataFrame:
    """Current state of every item after all landed loads went to the item
    log, and from there into the table."""
    return current_state_pipeline(spark, f"{data_dir}/shk_moves.parquet", root or fresh_path(spark, "item_chain"), max_bytes)


def _running_counts(spark: SparkSession, stream: DataFrame, keys: list[str], name: str,
                    root: str | None) -> DataFrame:
    """Run a streaming aggregation in update mode, upserting the updated
    groups into a versioned table after every batch; returns the table."""
    root = root or fresh_path(spark, name)
    table = VersionedTable(spark, f"{root}/table")
    with state_on_disk(spark):
        run_until_done(stream, lambda b, i: upsert_by_batch(table, b, keys, i), f"{root}/_checkpoint",
                       output_mode="update")
    return table.read(stream.schema)


def hourly_counts(events: DataFrame) -> DataFrame:
    """Events per UTC hour of event time and state. Copies (same ``seq``)
    count once; late events always count, so state is kept without a
    watermark: the de-duplication keys grow with the log, the counts with
    hours times states."""
    return (events.select("seq", "dt", "state_id").dropDuplicates(["seq"])
                  .groupBy(F.window("dt", "1 hour").alias("w"), "state_id")
                  .agg(F.count(F.lit(1)).alias("events"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "state_id", "events"))


def shk_stream_hourly_counts(spark: SparkSession, data_dir: str, max_bytes: int = MAX_BYTES,
                             root: str | None = None) -> DataFrame:
    """Events per UTC hour of event time and state, from the item log read
    as a stream."""
    counts = hourly_counts(_source(spark, f"{data_dir}/shk_moves.parquet", max_bytes))
    return _running_counts(spark, counts, ["window_start", "state_id"], "item_hourly_counts", root)


def counted_hours(spark: SparkSession, root: str) -> DataFrame:
    """The hourly counts that a stopped stream under ``root`` holds in its own
    checkpoint: ``window_start``, ``state_id`` and ``counted``. Reading them
    leaves the stream able to resume."""
    if not storage.exists(spark, f"{root}/_checkpoint/state"):  # nothing has been counted yet
        return spark.createDataFrame([], "window_start timestamp, state_id string, counted long")
    state = spark.read.format("statestore").load(f"{root}/_checkpoint")  # of the stream's last operator, the count
    return state.select(F.col("key.window.start").alias("window_start"), "key.state_id", F.col("value.count").alias("counted"))


def compare_hours(counted: DataFrame, log: DataFrame) -> DataFrame:
    """Hours and states in which a stream's counts differ from the log's."""
    logged = hourly_counts(log).select("window_start", "state_id", F.col("events").alias("logged"))
    # summed, not joined, so hours without a state meet too
    both = counted.withColumn("logged", F.lit(0).cast("long")).unionByName(logged.withColumn("counted", F.lit(0).cast("long")))
    return (both.groupBy("window_start", "state_id").agg(F.sum("counted").alias("counted"), F.sum("logged").alias("logged"))
                .withColumn("behind", F.col("logged") - F.col("counted")).where("behind != 0"))


def shk_stream_backlog(spark: SparkSession, data_dir: str, stopped_at: str = "2024-06-25 00:00:00",
                       root: str | None = None) -> DataFrame:
    """Where the hourly counts of a stream that stopped at ``stopped_at`` are
    behind the item log, or wrong.

    The loads that had landed by then are laid out as the stream's source, as
    the log itself holds later ones too. Once more loads land there, the stream
    goes on under the same ``root``."""
    root = root or fresh_path(spark, "item_backlog")
    log = read_table(spark, f"{data_dir}/shk_moves.parquet")
    landed = BatchAppendTable(spark, f"{root}/landed")
    if not landed.batches():
        landed.write(log.where(F.col("loaded_at") <= utc(stopped_at)), 0)
    counts = hourly_counts(file_stream(spark, f"{root}/landed/*", log.schema, max_bytes=CATCH_UP_BYTES))
    _running_counts(spark, counts, ["window_start", "state_id"], "item_hourly_counts", root)
    return compare_hours(counted_hours(spark, root), log)


def dq_stream_profile(spark: SparkSession, data_dir: str, max_bytes: int = MAX_BYTES,
                      root: str | None = None) -> DataFrame:
    """Daily write-off counts kept current from write-offs read as a stream;
    a late row updates its day."""
    src = _source(spark, f"{data_dir}/shk_writeoffs.parquet", max_bytes).select("dt_last", "shk_id", "employee_id")
    counts = src.groupBy(utc_day("dt_last").alias("dt_date")).agg(
        F.count("shk_id").alias("qty_shk"), F.count("employee_id").alias("qty_employee_id"),
        F.count(F.when(F.col("shk_id") < 1, 1)).alias("qty_null_shk_id"))
    return _running_counts(spark, counts, ["dt_date"], "dq_stream_profile", root)


def loss_mart_stream_counts(spark: SparkSession, data_dir: str, max_bytes: int = MAX_BYTES,
                            root: str | None = None) -> DataFrame:
    """Loss-mart counts kept current from lost items read as a stream."""
    src = _source(spark, f"{data_dir}/lost_shk.parquet", max_bytes).select("shk_id", *GROUP)
    return _running_counts(spark, loss_counts(src), GROUP, "loss_mart_stream", root).select("qty", *GROUP)


def enrich_batch(parsed: DataFrame, dimension: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conform and enrich one batch of parsed office messages against the
    dimension as it stands now. Returns (office rows, quarantined rows)."""
    good, held = offices.conform(parsed, keep=())
    dim = offices.dim_one_per_key(dimension).select("office_id", "open_date")
    enriched = left_any_join(good, dim, ["office_id"], defaults={"open_date": offices.EPOCH_DATE})
    rows = enriched.select("office_id", "wh_id", "open_date", "isdeleted", "entry")
    return rows, held.select("partition", "offset", F.lit("out_of_range").alias("reason"), "value")


def dimension_stream_pipeline(spark: SparkSession, topic, dimension_path: str, root: str,
                              max_messages: int = 100, max_bytes: int = MAX_BYTES,
                              every: str | None = None):
    """Office messages from the topic's earliest offset -> typed, conformed
    rows enriched with the dimension (re-read per batch) -> the office table,
    with out-of-range rows in a quarantine table. Returns the started query
    and the two tables."""
    table = BatchAppendTable(spark, f"{root}/offices")
    held = BatchAppendTable(spark, f"{root}/quarantine")
    src = topic_stream_source(spark, topic, max_messages=max_messages, max_bytes=max_bytes)

    def parse(batch: DataFrame) -> DataFrame:
        return offices.parse_offices(batch, keep=("partition", "offset", "value"))

    def enrich(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
        dim = spark.read.schema(offices.DIM_SCHEMA).parquet(dimension_path)
        return enrich_batch(parsed, dim)

    q = stream_enrich(src, parse, enrich, table, held, f"{root}/_checkpoint", every=every)
    return q, table, held


def office_stream_enrich(spark: SparkSession, data_dir: str, max_bytes: int = MAX_BYTES,
                         root: str | None = None) -> DataFrame:
    """Office change messages from the topic's earliest offset, typed,
    conformed, enriched with each office's open date and appended to the
    office table; out-of-range rows go to a quarantine table. The dimension
    is re-read for every batch, so a changed dimension applies from the
    next batch on."""
    from depotkit.plans.topics import office_topic
    root = root or fresh_path(spark, "office_stream")
    q, table, _ = dimension_stream_pipeline(spark, office_topic(data_dir), f"{data_dir}/office_dim.parquet",
                                            root, max_bytes=max_bytes)
    _finish(q)
    return table.read("office_id long, wh_id int, open_date date, isdeleted smallint, entry string")


# Reference SQL: what each stream's table holds once every row is read.
BUFFER_FLUSH_SQL = "SELECT shk_id, dt, state_id, load_id, seq FROM shk_moves"

INCREMENTAL_VIEW_SQL = """
SELECT shk_id, max(dt) AS dt, arg_max(state_id, (dt, seq)) AS state_id
FROM shk_moves WHERE loaded_at > TIMESTAMPTZ '2024-06-15 00:00:00+00' GROUP BY 1
"""

STREAM_HOURLY_COUNTS_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', dt))) AS window_start,
       timezone('UTC', date_trunc('hour', timezone('UTC', dt))) + INTERVAL 1 HOUR AS window_end,
       state_id, count(*) AS events
FROM (SELECT DISTINCT ON (seq) * FROM shk_moves) GROUP BY 1, 2, 3
"""

LIVE_STATE_COUNTS_SQL = f"SELECT state_id, count(*) AS items FROM ({CURRENT_MERGE_SQL}) GROUP BY state_id"

STREAM_BACKLOG_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', dt))) AS window_start, state_id,
       count(*) FILTER (WHERE loaded_at <= TIMESTAMPTZ '2024-06-25 00:00:00+00') AS counted, count(*) AS logged,
       count(*) FILTER (WHERE loaded_at > TIMESTAMPTZ '2024-06-25 00:00:00+00') AS behind
FROM (SELECT DISTINCT ON (seq) * FROM shk_moves ORDER BY seq, loaded_at) GROUP BY 1, 2 HAVING behind > 0
"""

DQ_STREAM_PROFILE_SQL = """
SELECT CAST(timezone('UTC', dt_last) AS DATE) AS dt_date, count(shk_id) AS qty_shk,
       count(employee_id) AS qty_employee_id, count(*) FILTER (WHERE shk_id < 1) AS qty_null_shk_id
FROM shk_writeoffs GROUP BY 1
"""

OFFICE_STREAM_ENRICH_SQL = f"""
SELECT c.office_id, c.wh_id, CASE WHEN d.office_id IS NULL THEN DATE '1970-01-01' ELSE d.open_date END AS open_date,
       c.isdeleted, c.entry
FROM ({offices.OFFICE_MSG_CONFORM_SQL}) c LEFT JOIN ({offices.OFFICE_DIM_ONE_PER_KEY_SQL}) d ON c.office_id = d.office_id
"""
