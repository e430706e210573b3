"""Office messages that wait for their office: messages and loads of the
dimension arrive as streams, and either may be ahead.

A message is answered by the load that is current at its time. If that load
lacks the office, the message waits for the first later load that has it, up
to a limit. Loads arrive in order of time, so what a load has is certain once
the next one has begun; until then messages of its time wait too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotkit.operators.joins import one_per_key
from depotkit.plans.office_loads import DIM_PER_LOAD_SQL, PARSED_WITH_TOPIC_SQL, with_load_at
from depotkit.plans.offices import EPOCH_DATE, parse_offices
from depotkit.session import fresh_path, stored
from depotkit.sources.tables import VersionedTable, read_table
from depotkit.streaming.batches import BatchAppendTable, file_stream, run_until_done

MESSAGE = ["topic", "partition", "offset"]
WAITING = "topic string, partition int, offset long, timestamp timestamp, office_id long"
LOAD_ROWS = "load_id long, loaded_at timestamp, office_id long, open_date date"
ANSWER = ["outcome", "load_id", "open_date"]


def answered(messages: DataFrame, load_rows: DataFrame, wait: Column, complete: bool = False) -> DataFrame:
    """``messages`` with ``outcome`` (known, waited or unmatched), the
    answering ``load_id`` and the ``open_date``. The outcome is NULL while a
    load that has yet to arrive may change it; with ``complete``, no more loads
    are expected."""
    at = load_rows.groupBy("load_id").agg(F.max("loaded_at").alias("at"))
    newest = at.agg(F.max("at").alias("at"), F.max("load_id").alias("load_id")).first()
    if newest["at"] is None:
        undecided = messages.select("*", *[F.lit(None).cast(t).alias(c) for c, t in zip(ANSWER, ("string", "long", "date"))])
        return undecided.withColumns({"outcome": F.lit("unmatched"), "open_date": F.lit(EPOCH_DATE).cast("date")}) if complete else undecided
    # the newest load may lack rows that are still to come
    loads = stored(at if complete else at.where(F.col("load_id") < newest["load_id"]), "wait-loads")
    dates = stored(one_per_key(load_rows, ["load_id", "office_id"], {"open_date": F.min("open_date")}).join(loads, "load_id"),
                   "wait-dates")

    dated = messages if loads.isEmpty() else with_load_at(messages, "timestamp", loads)
    dated = dated if "load_id" in dated.columns else dated.withColumn("load_id", F.lit(None).cast("long"))
    known = dated.join(dates.select("load_id", "office_id", F.col("open_date").alias("_date"), F.lit(True).alias("_known")),
                       ["load_id", "office_id"], "left")
    later = (messages.join(dates, "office_id").where((F.col("at") > F.col("timestamp")) & (F.col("at") <= F.col("timestamp") + wait))
                     .groupBy(*MESSAGE).agg(F.min(F.struct("load_id", "open_date")).alias("_later")))
    certain = F.lit(complete) | (F.col("timestamp") < F.lit(newest["at"]))
    outcome = (F.when(F.col("office_id").isNull(), "unmatched").when(~certain, F.lit(None))
                .when(F.col("_known"), "known").when(F.col("_later").isNotNull(), "waited")
                .when(F.lit(complete) | (F.col("timestamp") + wait < F.lit(newest["at"])), "unmatched"))
    return (known.join(later, MESSAGE, "left").withColumn("outcome", outcome)
                 .select(*messages.columns, "outcome",
                         F.when(F.col("outcome") == "known", F.col("load_id")).when(F.col("outcome") == "waited", F.col("_later.load_id")).alias("load_id"),
                         F.when(F.col("outcome") == "known", F.col("_date")).when(F.col("outcome") == "waited", F.col("_later.open_date"))
                          .when(F.col("outcome") == "unmatched", F.lit(EPOCH_DATE).cast("date")).alias("open_date")))


class WaitingMessages:
    """Answers each message once. Messages that wait are kept as one table
    version per batch, and leave it when they are answered or their wait is
    over. A replayed batch writes the same version and answers again."""

    def __init__(self, spark: SparkSession, root: str, days: int = 7):
        self.wait = F.expr(f"INTERVAL {days} DAYS")
        self.loads = BatchAppendTable(spark, f"{root}/loads")
        self.answers = BatchAppendTable(spark, f"{root}/answers")
        self.waiting = VersionedTable(spark, f"{root}/waiting")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """One batch of messages (``value`` and envelope) and load rows."""
        self.loads.write(batch.where("load_id IS NOT NULL").select("load_id", "loaded_at", "office_id", "open_date"), batch_id)
        new = parse_offices(batch.where("topic IS NOT NULL").select(*MESSAGE, "timestamp", "value"), keep=(*MESSAGE, "timestamp"))
        before = [v for v in self.waiting.versions() if v <= batch_id]
        spark = self.waiting.spark
        held = spark.read.parquet(self.waiting.path(before[-1])) if before else spark.createDataFrame([], WAITING)
        everything = stored(held.unionByName(new.select(*held.columns)), "wait-messages")
        decided = stored(answered(everything, self.loads.read(LOAD_ROWS), self.wait), "wait-answers")
        self.answers.write(decided.where("outcome IS NOT NULL"), batch_id)
        self.waiting.write(decided.where("outcome IS NULL").select(*held.columns), version=batch_id + 1)

    def read(self) -> DataFrame:
        """All answers, and those that waiting messages get if no more loads
        arrive. Messages go on waiting for the next run."""
        open_ones = answered(self.waiting.read(WAITING), self.loads.read(LOAD_ROWS), self.wait, complete=True)
        return self.answers.read(open_ones.schema).unionByName(open_ones).select(*MESSAGE, "office_id", *ANSWER)


def office_wait_enrich(spark: SparkSession, data_dir: str, max_bytes: int = 128 * 1024 * 1024, root: str | None = None) -> DataFrame:
    """Every office message once, with the open date from the load of its time
    or, if that lacks the office, from the first load of the next seven days
    that has it."""
    root = root or fresh_path(spark, "office_waits")

    def source(table: str, columns: list[str]) -> DataFrame:
        path = f"{data_dir}/{table}.parquet"
        return file_stream(spark, path, read_table(spark, path).schema, max_bytes=max_bytes).select(*columns)

    both = source("office_msgs", [*MESSAGE, "timestamp", "value"]).unionByName(
        source("office_dim_loads", ["load_id", "loaded_at", "office_id", "open_date"]), allowMissingColumns=True)
    waiting = WaitingMessages(spark, root)
    run_until_done(both, waiting.apply, f"{root}/_checkpoint")
    return waiting.read()


OFFICE_WAIT_ENRICH_SQL = f"""
WITH l AS (SELECT load_id, max(loaded_at) AS at FROM office_dim_loads GROUP BY 1),
d AS (SELECT d.*, l.at FROM ({DIM_PER_LOAD_SQL}) d JOIN l USING (load_id)),
m AS (SELECT *, (SELECT max(load_id) FROM l WHERE l.at <= p."timestamp") AS now_id FROM ({PARSED_WITH_TOPIC_SQL}) p),
w AS (SELECT m.topic, m.partition, m."offset", min(d.load_id) AS load_id
      FROM m JOIN d ON m.office_id = d.office_id AND d.at > m."timestamp" AND d.at <= m."timestamp" + INTERVAL 7 DAY GROUP BY ALL)
SELECT m.topic, m.partition, m."offset", m.office_id,
       CASE WHEN k.load_id IS NOT NULL THEN 'known' WHEN w.load_id IS NOT NULL THEN 'waited' ELSE 'unmatched' END AS outcome,
       coalesce(k.load_id, w.load_id) AS load_id,
       CASE WHEN k.load_id IS NOT NULL THEN k.open_date WHEN w.load_id IS NOT NULL THEN n.open_date ELSE DATE '1970-01-01' END AS open_date
FROM m LEFT JOIN d k ON m.now_id = k.load_id AND m.office_id = k.office_id
LEFT JOIN w ON m.topic = w.topic AND m.partition = w.partition AND m."offset" = w."offset"
LEFT JOIN d n ON w.load_id = n.load_id AND m.office_id = n.office_id
"""
