"""Office jobs over the office change topic (``office_msgs``, with Kafka's
envelope columns) and the office dimension (``office_dim``).

A message's UTF-8 JSON payload carries ``office_id`` (integer), ``wh_id``
(integer), ``isdeleted`` (boolean) and ``entry`` (string). A field is
missing when it is absent, JSON null or of another JSON type; all fields
are missing when the payload is NULL, empty, not UTF-8 or not one complete
JSON object. Extra fields are ignored.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, LongType, ShortType, StringType, StructField,
                               StructType)

from depotkit.functions.columns import utc_day
from depotkit.functions.json import staged_field, staged_mistyped, with_json_fields
from depotkit.operators.joins import left_any_join, one_per_key
from depotkit.operators.latest import latest_by_key
from depotkit.operators.ordered import DEFAULT_SLICE_ROWS, lag_within, slice_keys
from depotkit.session import fresh_path, stored
from depotkit.sources.tables import VersionedTable, log_append, read_outcome, read_table

# payload fields and their JSON types
OFFICE_FIELDS = {"office_id": "integer", "wh_id": "integer", "isdeleted": "boolean", "entry": "string"}
# accepted ranges of the office table's unsigned columns
WH_ID_MAX = 65535
# origin tag written on every row of the office table
ENTRY_TAG = "kafka"
EPOCH_DATE = "1970-01-01"
DIM_SCHEMA = StructType([StructField("office_id", LongType(), True),
                         StructField("open_date", DateType(), True)])


def messages(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, f"{data_dir}/office_msgs.parquet", columns)


def dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DIM_SCHEMA).parquet(f"{data_dir}/office_dim.parquet")


def parse_offices(df: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Typed payload fields next to the ``keep`` envelope columns, plus
    ``_reason``: the first validation rule the message breaks (NULL if none).
    The payload is decoded and parsed once per message."""
    keep = list(keep)
    others = [c for c in keep if c != "value"]
    staged = with_json_fields(df, "value", OFFICE_FIELDS, others)
    fields = staged.select(*others, "_value", "_text", "_obj",
                           *[staged_field(n, t).alias(n) for n, t in OFFICE_FIELDS.items()],
                           reduce(lambda a, b: a | b,
                                  [staged_mistyped(n, t) for n, t in OFFICE_FIELDS.items()]).alias("_bad_type"))
    reason = (F.when(F.col("_value").isNull(), F.lit("null_value"))
               .when(F.length("_value") == 0, F.lit("empty_value"))
               .when(F.col("_text").isNull(), F.lit("bad_utf8"))
               .when(F.col("_obj").isNull(), F.lit("bad_json"))
               .when(F.col("_bad_type"), F.lit("bad_type"))
               .when(F.col("office_id").isNull(), F.lit("missing_key"))
               .when(~in_range(F.col("office_id"), F.col("wh_id")), F.lit("out_of_range")))
    value = [F.col("_value").alias("value")] if "value" in keep else []
    out = fields.select(*others, *value, *OFFICE_FIELDS, reason.alias("_reason"))
    # The observed counts (messages, failures) mark the end of the parse
    # stage: filters on the parsed fields stay above it instead of being
    # rewritten into the parse expressions, which would repeat the parse.
    return out.observe(f"office_messages_{uuid.uuid4().hex[:12]}",
                       F.count(F.lit(1)).alias("messages"), F.count("_reason").alias("failed"))


def in_range(office_id: Column, wh_id: Column) -> Column:
    """The unsigned office table columns accept these values (NULL fills 0)."""
    return ((office_id.isNull() | (office_id >= 0))
            & (wh_id.isNull() | wh_id.between(0, WH_ID_MAX)))


def office_msg_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's payload decoded into typed fields."""
    return parse_offices(messages(spark, data_dir, ["partition", "offset", "value"])).drop("_reason")


def quarantine(parsed_with_value: DataFrame) -> DataFrame:
    return (parsed_with_value.where(F.col("_reason").isNotNull())
            .select("partition", "offset", F.col("_reason").alias("reason"), "value"))


def office_msg_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that fail validation, with the first failing rule, stored as
    the quarantine table."""
    m = messages(spark, data_dir, ["partition", "offset", "value"])
    out = fresh_path(spark, "office_quarantine")
    log_append(quarantine(parse_offices(m, keep=("partition", "offset", "value"))),
               out, ["partition", "offset"])
    return read_table(spark, out)


def conform(parsed: DataFrame, keep=("partition", "offset")) -> tuple[DataFrame, DataFrame]:
    """Cast parsed messages to the office table's types: NULL ids become 0,
    ``isdeleted`` becomes 0/1 and ``entry`` the origin tag. Returns the
    conforming rows and the rows held back for out-of-range values."""
    ok = in_range(F.col("office_id"), F.col("wh_id"))
    good = parsed.where(ok).select(
        *keep,
        F.coalesce("office_id", F.lit(0)).cast("long").alias("office_id"),
        F.coalesce("wh_id", F.lit(0)).cast("int").alias("wh_id"),
        F.when(F.col("isdeleted"), 1).otherwise(0).cast("smallint").alias("isdeleted"),
        F.lit(ENTRY_TAG).alias("entry"))
    held = parsed.where(~ok)
    return good, held


CONFORMED_SCHEMA = StructType([StructField("partition", IntegerType()), StructField("offset", LongType()),
                               StructField("office_id", LongType()), StructField("wh_id", IntegerType()),
                               StructField("isdeleted", ShortType()), StructField("entry", StringType())])


def office_msg_conform(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Conforming office rows; rows with values outside the table's ranges
    go to a quarantine table instead. One pass routes each message to
    ``outcome=office`` (conformed columns) or ``outcome=quarantine`` (the
    raw value and the reason). Run again on ``root``, the job replaces both."""
    parsed = parse_offices(messages(spark, data_dir, ["partition", "offset", "value"]),
                           keep=("partition", "offset", "value"))
    ok = in_range(F.col("office_id"), F.col("wh_id"))
    routed = parsed.select(
        "partition", "offset",
        F.when(ok, F.coalesce("office_id", F.lit(0))).cast("long").alias("office_id"),
        F.when(ok, F.coalesce("wh_id", F.lit(0))).cast("int").alias("wh_id"),
        F.when(ok, F.when(F.col("isdeleted"), 1).otherwise(0)).cast("smallint").alias("isdeleted"),
        F.when(ok, F.lit(ENTRY_TAG)).alias("entry"),
        F.when(~ok, F.col("value")).alias("value"),
        F.when(~ok, F.lit("out_of_range")).alias("reason"),
        F.when(ok, F.lit("office")).otherwise(F.lit("quarantine")).alias("outcome"))
    table = VersionedTable(spark, root or fresh_path(spark, "office_conform"))
    version = table.write(routed, sort_within=["outcome", "partition", "offset"], partition_by=["outcome"])
    return read_outcome(spark, table.path(version), "office", CONFORMED_SCHEMA)


def dim_one_per_key(dim: DataFrame) -> DataFrame:
    """One row per office: earliest non-NULL open date (NULL if all are
    NULL) and the office's row count, copies included."""
    return one_per_key(dim, ["office_id"], {"open_date": F.min("open_date")}, count_as="dim_rows")


def office_dim_one_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The office dimension reduced to one row per office."""
    return dim_one_per_key(dimension(spark, data_dir))


OFFICE_DIM_ONE_PER_KEY_SQL = """
SELECT office_id, min(open_date) AS open_date, count(*) AS dim_rows FROM office_dim GROUP BY 1
"""


def office_dim_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offices whose dimension rows disagree: more than one distinct open
    date, or dates next to NULL dates. The enrichment join resolves these by
    taking the earliest date; this lists them for the dimension's owners."""
    dim = dimension(spark, data_dir)
    per = dim.groupBy("office_id").agg(
        F.count(F.lit(1)).alias("dim_rows"),
        F.count_distinct("open_date").alias("dates"),
        F.count(F.when(F.col("open_date").isNull(), 1)).alias("null_dates"),
        F.min("open_date").alias("first_date"), F.max("open_date").alias("last_date"))
    return per.where((F.col("dates") > 1) | ((F.col("dates") == 1) & (F.col("null_dates") > 0)))


OFFICE_DIM_CONFLICTS_SQL = """
SELECT office_id, count(*) AS dim_rows, count(DISTINCT open_date) AS dates,
       count(*) FILTER (WHERE open_date IS NULL) AS null_dates,
       min(open_date) AS first_date, max(open_date) AS last_date
FROM office_dim GROUP BY 1
HAVING count(DISTINCT open_date) > 1 OR (count(DISTINCT open_date) = 1 AND count(*) FILTER (WHERE open_date IS NULL) > 0)
"""


def office_any_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message once, with at most one open date from the dimension;
    unmatched messages get 1970-01-01, matched NULL dates stay NULL."""
    parsed = office_msg_parse(spark, data_dir).select("partition", "offset", "office_id")
    dim = stored(dim_one_per_key(dimension(spark, data_dir)).select("office_id", "open_date"), "office-dates")
    joined = left_any_join(parsed, dim, ["office_id"], defaults={"open_date": EPOCH_DATE},
                           matched_as="matched")
    return joined.select("partition", "offset", "office_id", "matched", "open_date")


def office_dim_load(spark: SparkSession, data_dir: str, fmt: str = "parquet", root: str | None = None) -> DataFrame:
    """Load the dimension file with its declared schema, inferring nothing,
    and write it as the dimension table at ``root``, replacing an earlier load."""
    from depotkit.sources.dimension import load_dimension
    return load_dimension(spark, f"{data_dir}/office_dim.parquet", DIM_SCHEMA,
                          root or fresh_path(spark, "office_dim"), fmt=fmt)


def office_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each office's latest reported warehouse, deletion flag and entry,
    latest by message time, then partition, then offset."""
    m = messages(spark, data_dir, ["partition", "offset", "timestamp", "value"])
    parsed = parse_offices(m, keep=("partition", "offset", "timestamp")).where(F.col("office_id").isNotNull())
    latest = latest_by_key(parsed, ["office_id"], ["timestamp", "partition", "offset"],
                           ["wh_id", "isdeleted", "entry", "timestamp"])
    return latest.select("office_id", "wh_id", "isdeleted", "entry", F.col("timestamp").alias("last_at"))


def office_wh_moves(spark: SparkSession, data_dir: str, slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """How often each office's reported warehouse changes between
    consecutive messages (ordered by time, partition, offset); a message
    without a warehouse breaks the comparison. Popular offices send many
    messages, so the scan is sliced and no office lands in one task."""
    m = messages(spark, data_dir, ["partition", "offset", "timestamp", "value"])
    parsed = parse_offices(m, keep=("partition", "offset", "timestamp")).where(F.col("office_id").isNotNull())
    order = ["timestamp", "partition", "offset"]
    sliced = slice_keys(parsed.select("office_id", *order, "wh_id"), ["office_id"], order, slice_rows=slice_rows)
    lagged = lag_within(sliced, ["office_id"], order, ["wh_id"])
    moved = F.col("prev_wh_id").isNotNull() & F.col("wh_id").isNotNull() & (F.col("wh_id") != F.col("prev_wh_id"))
    return lagged.groupBy("office_id").agg(F.count(F.lit(1)).alias("messages"),
                                          F.count(F.when(moved, 1)).alias("moves"))


def office_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offices named in messages that the dimension lacks, with how often
    and when they were named. Messages are counted per office before the
    dimension is looked at, so a popular office is one row there."""
    m = messages(spark, data_dir, ["timestamp", "value"])
    parsed = parse_offices(m, keep=("timestamp",)).where(F.col("office_id").isNotNull())
    named = parsed.groupBy("office_id").agg(F.count(F.lit(1)).alias("messages"),
                                            F.min("timestamp").alias("first_at"),
                                            F.max("timestamp").alias("last_at"))
    return named.join(dimension(spark, data_dir).select("office_id"), "office_id", "left_anti")


def office_daily_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, deletions and distinct offices per UTC day and warehouse."""
    m = messages(spark, data_dir, ["timestamp", "value"])
    parsed = parse_offices(m, keep=("timestamp",)).where(F.col("office_id").isNotNull())
    return parsed.groupBy(utc_day("timestamp").alias("day"), "wh_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("isdeleted"), 1)).alias("deleted"),
        F.count_distinct("office_id").alias("offices"))


# Reference SQL for the parsing rules; DuckDB's JSON functions name the
# types BIGINT/UBIGINT for integers, BOOLEAN, VARCHAR and NULL.
DECODED_SQL = """
WITH t AS (SELECT partition, "offset", "timestamp", value, try(decode(value)) AS txt FROM office_msgs)
SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS o FROM t
"""

PARSED_SQL = f"""
SELECT partition, "offset", "timestamp", value, txt, o,
  CASE WHEN json_type(o, '$.office_id') IN ('BIGINT', 'UBIGINT') THEN CAST(o->>'$.office_id' AS BIGINT) END AS office_id,
  CASE WHEN json_type(o, '$.wh_id') IN ('BIGINT', 'UBIGINT') THEN CAST(o->>'$.wh_id' AS BIGINT) END AS wh_id,
  CASE WHEN json_type(o, '$.isdeleted') = 'BOOLEAN' THEN CAST(o->>'$.isdeleted' AS BOOLEAN) END AS isdeleted,
  CASE WHEN json_type(o, '$.entry') = 'VARCHAR' THEN o->>'$.entry' END AS entry,
  coalesce(json_type(o, '$.office_id') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
  OR coalesce(json_type(o, '$.wh_id') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
  OR coalesce(json_type(o, '$.isdeleted') NOT IN ('BOOLEAN', 'NULL'), false)
  OR coalesce(json_type(o, '$.entry') NOT IN ('VARCHAR', 'NULL'), false) AS bad_type
FROM ({DECODED_SQL})
"""

OFFICE_MSG_QUARANTINE_SQL = f"""
SELECT partition, "offset", reason, value FROM (
  SELECT partition, "offset", value, CASE
    WHEN value IS NULL THEN 'null_value'
    WHEN octet_length(value) = 0 THEN 'empty_value'
    WHEN txt IS NULL THEN 'bad_utf8'
    WHEN o IS NULL THEN 'bad_json'
    WHEN bad_type THEN 'bad_type'
    WHEN office_id IS NULL THEN 'missing_key'
    WHEN office_id < 0 OR wh_id < 0 OR wh_id > 65535 THEN 'out_of_range' END AS reason
  FROM ({PARSED_SQL})) WHERE reason IS NOT NULL
"""

OFFICE_MSG_CONFORM_SQL = f"""
SELECT partition, "offset", coalesce(office_id, 0) AS office_id, CAST(coalesce(wh_id, 0) AS INTEGER) AS wh_id,
       CAST(CASE WHEN isdeleted THEN 1 ELSE 0 END AS SMALLINT) AS isdeleted, 'kafka' AS entry
FROM ({PARSED_SQL})
WHERE (office_id IS NULL OR office_id >= 0) AND (wh_id IS NULL OR wh_id BETWEEN 0 AND 65535)
"""

OFFICE_LATEST_STATUS_SQL = f"""
SELECT office_id, wh_id, isdeleted, entry, "timestamp" AS last_at FROM (
  SELECT *, row_number() OVER (PARTITION BY office_id ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS rn
  FROM ({PARSED_SQL}) WHERE office_id IS NOT NULL) WHERE rn = 1
"""

OFFICE_DIM_LOAD_SQL = "SELECT office_id, open_date FROM office_dim"

OFFICE_WH_MOVES_SQL = f"""
SELECT office_id, count(*) AS messages,
       count(*) FILTER (WHERE prev IS NOT NULL AND wh_id IS NOT NULL AND wh_id <> prev) AS moves
FROM (SELECT office_id, wh_id,
             lag(wh_id) OVER (PARTITION BY office_id ORDER BY "timestamp", partition, "offset") AS prev
      FROM ({PARSED_SQL}) WHERE office_id IS NOT NULL)
GROUP BY 1
"""

OFFICE_UNMATCHED_SQL = f"""
SELECT office_id, count(*) AS messages, min("timestamp") AS first_at, max("timestamp") AS last_at
FROM ({PARSED_SQL}) p WHERE office_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM office_dim d WHERE d.office_id = p.office_id) GROUP BY 1
"""

OFFICE_DAILY_DELETIONS_SQL = f"""
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, wh_id, count(*) AS messages,
       count(*) FILTER (WHERE isdeleted) AS deleted, count(DISTINCT office_id) AS offices
FROM ({PARSED_SQL}) WHERE office_id IS NOT NULL GROUP BY 1, 2
"""

OFFICE_ANY_JOIN_SQL = f"""
SELECT p.partition, p."offset", p.office_id, d.office_id IS NOT NULL AS matched,
       CASE WHEN d.office_id IS NULL THEN DATE '1970-01-01' ELSE d.open_date END AS open_date
FROM ({PARSED_SQL}) p LEFT JOIN ({OFFICE_DIM_ONE_PER_KEY_SQL}) d ON p.office_id = d.office_id
"""

OFFICE_MSG_PARSE_SQL = f"""
SELECT partition, "offset", office_id, wh_id, isdeleted, entry FROM ({PARSED_SQL})
"""
