"""Topic jobs: partition statistics, offset gaps and repeated payloads of
the office topic, its replay, and the lost-item topic round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from depotkit.functions.json import decode_payload, encode_json
from depotkit.operators.ordered import DEFAULT_SLICE_ROWS, lead_within, slice_keys
from depotkit.session import fresh_path
from depotkit.sources.tables import read_table
from depotkit.sources.topics import Topic, topic_publish, topic_replay

ITEM_TOPIC = "lost_items"
ITEM_SCHEMA = StructType([StructField("shk_id", LongType(), True),
                          StructField("tare_id", LongType(), True)])


def office_topic(data_dir: str) -> Topic:
    """The office change topic as landed: a file topic of the messages."""
    return Topic("office_changes", kind="files", path=f"{data_dir}/office_msgs.parquet")


def topic_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, offset and time range, NULL and empty payloads."""
    m = read_table(spark, f"{data_dir}/office_msgs.parquet", ["topic", "partition", "offset", "timestamp", "value"])
    return m.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count(F.when(F.length("value") == 0, 1)).alias("empty_values"))


TOPIC_PARTITION_STATS_SQL = """
SELECT topic, partition, count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_at, max("timestamp") AS last_at,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values
FROM office_msgs GROUP BY 1, 2
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str,
                      slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Runs of offsets missing inside each partition's offset range.

    A topic has few partitions, each possibly huge; the next-offset scan is
    sliced along the offsets so one partition spreads over many tasks. A
    message read twice needs no de-duplication shuffle: its copy follows it
    at the same offset, which is never a gap.
    """
    m = read_table(spark, f"{data_dir}/office_msgs.parquet", ["partition", "offset"])
    sliced = slice_keys(m, ["partition"], ["offset"], slice_rows=slice_rows)
    nxt = lead_within(sliced, ["partition"], ["offset"], ["offset"])
    gaps = nxt.where(F.col("next_offset") > F.col("offset") + 1)
    return gaps.select("partition", (F.col("offset") + 1).alias("gap_start"),
                       (F.col("next_offset") - 1).alias("gap_end"),
                       (F.col("next_offset") - F.col("offset") - 1).alias("missing"))


TOPIC_OFFSET_GAPS_SQL = """
SELECT partition, "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM (SELECT partition, "offset", lead("offset") OVER (PARTITION BY partition ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT partition, "offset" FROM office_msgs))
WHERE nxt > "offset" + 1
"""


def topic_duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads (byte for byte, empty included) carried by more than one message."""
    m = read_table(spark, f"{data_dir}/office_msgs.parquet", ["value", "timestamp"]).where(F.col("value").isNotNull())
    return (m.groupBy("value").agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_at"),
                                   F.max("timestamp").alias("last_at"))
             .where(F.col("copies") > 1))


TOPIC_DUPLICATE_PAYLOADS_SQL = """
SELECT value, count(*) AS copies, min("timestamp") AS first_at, max("timestamp") AS last_at
FROM office_msgs WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
"""


def topic_replay_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every office message from the first offset, its payload decoded as
    UTF-8 text (NULL when NULL or not UTF-8) and flagged when missing."""
    msgs = topic_replay(spark, office_topic(data_dir))
    return decode_payload(msgs).select("partition", "offset", "timestamp", "payload", "is_empty")


TOPIC_REPLAY_DECODE_SQL = """
SELECT partition, "offset", "timestamp", try(decode(value)) AS payload, value IS NULL AS is_empty FROM office_msgs
"""


def publish_lost_items(spark: SparkSession, data_dir: str, topic: Topic) -> None:
    """One unkeyed JSON message ``{"shk_id", "tare_id"}`` per lost-item row."""
    rows = read_table(spark, f"{data_dir}/lost_shk.parquet", ["shk_id", "tare_id"])
    topic_publish(encode_json(rows, ["shk_id", "tare_id"]), topic)


def _item_topic(spark: SparkSession, topic: Topic | None) -> Topic:
    return topic or Topic(ITEM_TOPIC, kind="files", path=fresh_path(spark, "topic_lost_items"))


def tare_topic_publish(spark: SparkSession, data_dir: str, topic: Topic | None = None) -> DataFrame:
    """Publish every lost item's ids to the item topic; returns the messages
    as written (``key``, ``value``), read back from the topic."""
    t = _item_topic(spark, topic)
    publish_lost_items(spark, data_dir, t)
    return topic_replay(spark, t).select("key", "value")


def topic_round_trip(df: DataFrame, topic: Topic, schema: StructType) -> DataFrame:
    """Publish the rows of ``df`` (the fields of ``schema``) as unkeyed JSON
    messages, then read the topic from its first offset, committing nothing,
    and parse every message back into typed rows."""
    topic_publish(encode_json(df, schema.fieldNames()), topic)
    msgs = topic_replay(df.sparkSession, topic)
    parsed = msgs.select(F.from_json(F.col("value").cast("string"), schema).alias("m"))
    return parsed.select(*[F.col(f"m.{c}") for c in schema.fieldNames()])


def tare_topic_round_trip(spark: SparkSession, data_dir: str, topic: Topic | None = None) -> DataFrame:
    """Publish lost items' ids, then read the topic from its first offset
    and parse each message back into typed rows."""
    rows = read_table(spark, f"{data_dir}/lost_shk.parquet", ["shk_id", "tare_id"])
    return topic_round_trip(rows, _item_topic(spark, topic), ITEM_SCHEMA)


TARE_TOPIC_ROUND_TRIP_SQL = "SELECT shk_id, tare_id FROM lost_shk"
