"""Offices over time: the CSV export of the dimension, changes between its
successive full loads, messages matched with the load of their time, and the
history that the message topic tells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from depotkit.functions.columns import utc_day
from depotkit.operators.joins import left_any_join, one_per_key
from depotkit.operators.latest import latest_by_key
from depotkit.operators.ordered import DEFAULT_SLICE_ROWS, lag_within, lead_within, slice_keys
from depotkit.plans.offices import EPOCH_DATE, OFFICE_LATEST_STATUS_SQL, PARSED_SQL, dimension, messages, parse_offices
from depotkit.session import fresh_path, stored
from depotkit.sources.tables import VersionedTable, read_outcome, read_table

CSV_HEADER = "office_id,office_name,open_date"
CSV_SCHEMA = StructType([StructField("office_id", LongType()), StructField("office_name", StringType()),
                         StructField("open_date", DateType())])
# one field: quoted text with doubled quotes, or text without quotes and commas
CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
CSV_LINE = rf"^{CSV_FIELD},{CSV_FIELD},{CSV_FIELD}\z"


def csv_offices(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed office fields of CSV ``line`` texts and ``outcome``: ``office``,
    or ``quarantine`` for a line that doesn't fit, which keeps its raw text.
    Empty lines and headers are left out; columns to ``keep`` come first."""

    def field(i: int) -> Column:
        raw = F.regexp_extract("line", CSV_LINE, i)
        inner = F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
        return F.when(raw.startswith('"'), inner).otherwise(raw)

    texts = lines.where(~F.col("line").isin("", CSV_HEADER)).select(
        *keep, "line", F.col("line").rlike(CSV_LINE).alias("_whole"),
        field(1).alias("_id"), field(2).alias("office_name"), field(3).alias("_date"))
    typed = texts.select(
        *keep, "line", "_whole", "office_name", "_date",
        F.when(F.col("_id").rlike(r"^-?[0-9]+\z"), F.col("_id").try_cast("bigint")).alias("office_id"),
        F.when(F.col("_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("_date").try_cast("date")).alias("open_date"))
    fits = F.col("_whole") & F.col("office_id").isNotNull() & ((F.col("_date") == "") | F.col("open_date").isNotNull())
    return typed.select(*keep, *[F.when(fits, F.col(c)).alias(c) for c in CSV_SCHEMA.fieldNames()],
                        F.when(~fits, F.col("line")).alias("line"),
                        F.when(fits, F.lit("office")).otherwise(F.lit("quarantine")).alias("outcome"))


def office_csv_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the dimension's CSV export into a typed table at ``root``, which
    replaces an earlier load. Lines that don't fit the schema are stored
    beside it as raw text, in the same commit."""
    table = VersionedTable(spark, root or fresh_path(spark, "office_csv"))
    lines = read_table(spark, f"{data_dir}/office_csv.parquet", ["line"])
    version = table.write(csv_offices(lines), partition_by=["outcome"])
    return read_outcome(spark, table.path(version), "office", CSV_SCHEMA)


FITTING_LINES_SQL = r"""
WITH f AS (SELECT regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$',
                                 ['id', 'name', 'day']) AS f{kept} FROM office_csv),
u AS (SELECT CASE WHEN f.id LIKE '"%' THEN replace(f.id[2:-2], '""', '"') ELSE f.id END AS id,
             CASE WHEN f.name LIKE '"%' THEN replace(f.name[2:-2], '""', '"') ELSE f.name END AS name,
             CASE WHEN f.day LIKE '"%' THEN replace(f.day[2:-2], '""', '"') ELSE f.day END AS day{kept} FROM f)
SELECT CAST(id AS BIGINT) AS office_id, name AS office_name, TRY_CAST(nullif(day, '') AS DATE) AS open_date{kept} FROM u
WHERE regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL
  AND (day = '' OR (regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(day AS DATE) IS NOT NULL))
"""

OFFICE_CSV_LOAD_SQL = FITTING_LINES_SQL.replace("{kept}", "")


def office_directory(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One row per office that any source names, stored at ``root`` in place of
    an earlier directory: the name from its last line of the CSV export, the
    open date from the dimension or else that line, and the warehouse and
    deletion flag from its latest message."""
    lines = csv_offices(read_table(spark, f"{data_dir}/office_csv.parquet", ["line_no", "line"]), keep=["line_no"])
    named = latest_by_key(lines.where("outcome = 'office'"), ["office_id"], ["line_no"],
                          ["office_name", "open_date"]).withColumnRenamed("open_date", "csv_date")
    dated = one_per_key(dimension(spark, data_dir), ["office_id"], {"open_date": F.min("open_date")}).where("office_id IS NOT NULL")
    read = parse_offices(messages(spark, data_dir, ["topic", "partition", "offset", "timestamp", "value"]),
                         keep=("topic", "partition", "offset", "timestamp")).where("office_id IS NOT NULL")
    told = latest_by_key(read, ["office_id"], ["timestamp", "partition", "offset", "topic"], ["wh_id", "isdeleted"])
    table = VersionedTable(spark, root or fresh_path(spark, "office_directory"))
    table.write(named.join(dated, "office_id", "full").join(told, "office_id", "full").select(
        "office_id", "office_name", F.coalesce("open_date", "csv_date").alias("open_date"), "wh_id", "isdeleted"),
        order_by=["office_id"])
    return table.read()


OFFICE_DIRECTORY_SQL = f"""
WITH c AS (SELECT DISTINCT ON (office_id) * FROM ({FITTING_LINES_SQL.replace("{kept}", ", line_no")}) ORDER BY office_id, line_no DESC),
d AS (SELECT office_id, min(open_date) AS open_date FROM office_dim GROUP BY 1), m AS ({OFFICE_LATEST_STATUS_SQL}),
o AS (SELECT office_id FROM c UNION SELECT office_id FROM d UNION SELECT office_id FROM m)
SELECT office_id, c.office_name, coalesce(d.open_date, c.open_date) AS open_date, m.wh_id, m.isdeleted
FROM o LEFT JOIN c USING (office_id) LEFT JOIN d USING (office_id) LEFT JOIN m USING (office_id)
"""


def dim_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/office_dim_loads.parquet", ["load_id", "loaded_at", "office_id", "open_date"])


def office_dim_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offices that came, went or changed their open date (the earliest one)
    between each full load of the dimension and the load before.

    An office is compared with its own neighbouring rows, one per load, and
    with the list of loads, which tells a missing row from a first load.
    """
    dim = dim_loads(spark, data_dir)
    by_load = Window.orderBy("load_id")
    # one row per load of the dimension
    loads = dim.select("load_id").distinct().select(
        "load_id", F.lag("load_id").over(by_load).alias("_load_before"), F.lead("load_id").over(by_load).alias("_load_after"))
    mine = Window.partitionBy("office_id").orderBy("load_id")
    seen = (one_per_key(dim, ["load_id", "office_id"], {"open_date": F.min("open_date")}).join(loads, "load_id")
            .withColumn("_seen_before", F.lag("load_id").over(mine)).withColumn("_seen_after", F.lead("load_id").over(mine))
            .withColumn("_date_before", F.lag("open_date").over(mine)))
    no_date = F.lit(None).cast("date")

    def change(load: str, kind: str, before: Column, after: Column) -> Column:
        return F.struct(F.col(load).alias("load_id"), F.lit(kind).alias("change"),
                        before.alias("date_before"), after.alias("date_after"))

    date, date_before = F.col("open_date"), F.col("_date_before")
    stayed = F.col("_seen_before").eqNullSafe(F.col("_load_before"))
    came = F.when(~stayed, change("load_id", "added", no_date, date)) \
            .when(F.col("_load_before").isNotNull() & ~date.eqNullSafe(date_before),
                  change("load_id", "changed", date_before, date))
    went = F.when(~F.col("_seen_after").eqNullSafe(F.col("_load_after")), change("_load_after", "removed", date, no_date))
    return (seen.select("office_id", F.explode(F.array_compact(F.array(came, went))).alias("_c"))
                .select("_c.load_id", "office_id", "_c.change", "_c.date_before", "_c.date_after"))


DIM_PER_LOAD_SQL = """
SELECT load_id, office_id, min(open_date) AS open_date FROM office_dim_loads GROUP BY 1, 2
"""

OFFICE_DIM_CHANGES_SQL = f"""
WITH d AS ({DIM_PER_LOAD_SQL}),
l AS (SELECT load_id, lag(load_id) OVER (ORDER BY load_id) AS before FROM (SELECT DISTINCT load_id FROM d)),
a AS (SELECT l.load_id, office_id, open_date FROM d JOIN l USING (load_id) WHERE before IS NOT NULL),
b AS (SELECT l.load_id, office_id, open_date FROM d JOIN l ON d.load_id = l.before)
SELECT load_id, office_id,
       CASE WHEN b.rowid IS NULL THEN 'added' WHEN a.rowid IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.open_date AS date_before, a.open_date AS date_after
FROM (SELECT *, 1 AS rowid FROM a) a FULL JOIN (SELECT *, 1 AS rowid FROM b) b USING (load_id, office_id)
WHERE a.rowid IS NULL OR b.rowid IS NULL OR a.open_date IS DISTINCT FROM b.open_date
"""


def with_load_at(df: DataFrame, time: str, loads: DataFrame) -> DataFrame:
    """Add ``load_id``: the highest among the ``loads`` (``load_id``,
    ``at``) made not later than ``time``; NULL before the first.

    Loads are laid out by the days on which they were current, so rows meet
    them by day, and only those of their own day. Days after the last load
    count as its day.
    """
    by_time = Window.orderBy("at", "load_id")
    steps = (loads.withColumn("load_id", F.max("load_id").over(by_time))
                  .withColumn("_until", F.lead("at").over(by_time))
                  .where(F.col("_until").isNull() | (F.col("_until") > F.col("at"))))
    last_day = F.lit(loads.agg(F.max(utc_day("at"))).first()[0]).cast("date")
    days = F.sequence(utc_day("at"), F.coalesce(utc_day("_until"), last_day))
    steps = steps.select("load_id", "at", "_until", F.explode(days).alias("_day"))
    current = (F.col(time) >= F.col("at")) & (F.col("_until").isNull() | (F.col(time) < F.col("_until")))
    dated = df.withColumn("_on", F.least(utc_day(time), last_day))
    return dated.join(steps, (F.col("_on") == F.col("_day")) & current, "left").drop("_on", "_day", "at", "_until")


def office_enrich_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message once, with its office's open date in the dimension load
    that was current when the message arrived. An office that this load lacks
    gets 1970-01-01; later loads never change a message's row."""
    parsed = parse_offices(messages(spark, data_dir, ["topic", "partition", "offset", "timestamp", "value"]),
                           keep=("topic", "partition", "offset", "timestamp"))
    dim = dim_loads(spark, data_dir)
    loads = stored(dim.groupBy("load_id").agg(F.max("loaded_at").alias("at")), "office-loads")
    dates = stored(one_per_key(dim, ["load_id", "office_id"], {"open_date": F.min("open_date")}), "office-load-dates")
    joined = left_any_join(with_load_at(parsed, "timestamp", loads), dates, ["load_id", "office_id"],
                           defaults={"open_date": EPOCH_DATE}, matched_as="matched")
    return joined.select("topic", "partition", "offset", "office_id", "load_id", "matched", "open_date")


PARSED_WITH_TOPIC_SQL = f"""
SELECT m.topic, p.* FROM ({PARSED_SQL}) p JOIN office_msgs m USING (partition, "offset")
"""

OFFICE_ENRICH_ASOF_SQL = f"""
WITH l AS (SELECT load_id, max(loaded_at) AS at FROM office_dim_loads GROUP BY 1),
m AS (SELECT *, (SELECT max(load_id) FROM l WHERE l.at <= p."timestamp") AS load_id FROM ({PARSED_WITH_TOPIC_SQL}) p)
SELECT topic, partition, "offset", m.office_id, m.load_id, d.office_id IS NOT NULL AS matched,
       CASE WHEN d.office_id IS NULL THEN DATE '1970-01-01' ELSE d.open_date END AS open_date
FROM m LEFT JOIN ({DIM_PER_LOAD_SQL}) d ON m.load_id = d.load_id AND m.office_id = d.office_id
"""


def office_history(spark: SparkSession, data_dir: str, slice_rows: int = DEFAULT_SLICE_ROWS,
                   root: str | None = None) -> DataFrame:
    """Periods during which an office's warehouse and deletion flag held,
    stored as the history table at ``root``. Missing values are values of
    their own. Offices with very many messages are scanned in slices."""
    read = parse_offices(messages(spark, data_dir, ["topic", "partition", "offset", "timestamp", "value"]),
                         keep=("topic", "partition", "offset", "timestamp"))
    held = ["wh_id", "isdeleted"]
    versions = stored(latest_by_key(read.where(F.col("office_id").isNotNull()), ["office_id", "timestamp"],
                                    ["partition", "offset", "topic"], held), "office-versions")
    sliced = slice_keys(versions, ["office_id"], ["timestamp"], slice_rows=slice_rows)
    lagged = lag_within(sliced, ["office_id"], ["timestamp"], held)
    same = F.col("_has_prev") & F.col("wh_id").eqNullSafe(F.col("prev_wh_id")) \
        & F.col("isdeleted").eqNullSafe(F.col("prev_isdeleted"))
    periods = lead_within(sliced.with_df(lagged.where(~same)), ["office_id"], ["timestamp"], ["timestamp"])
    table = VersionedTable(spark, root or fresh_path(spark, "office_history"))
    table.write(periods.select("office_id", *held, F.col("timestamp").alias("valid_from"),
                               F.col("next_timestamp").alias("valid_to")), sort_within=["office_id", "valid_from"])
    return table.read()


OFFICE_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT ON (office_id, "timestamp") office_id, "timestamp" AS sent, wh_id, isdeleted
           FROM ({PARSED_WITH_TOPIC_SQL}) WHERE office_id IS NOT NULL
           ORDER BY office_id, "timestamp", partition DESC, "offset" DESC, topic DESC),
p AS (SELECT *, row_number() OVER w = 1 OR lag(wh_id) OVER w IS DISTINCT FROM wh_id
                OR lag(isdeleted) OVER w IS DISTINCT FROM isdeleted AS starts
      FROM v WINDOW w AS (PARTITION BY office_id ORDER BY sent))
SELECT office_id, wh_id, isdeleted, sent AS valid_from, lead(sent) OVER (PARTITION BY office_id ORDER BY sent) AS valid_to
FROM p WHERE starts
"""
