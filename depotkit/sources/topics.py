"""Message topics with Kafka's envelope columns.

A :class:`Topic` is either a Kafka topic (``kind="kafka"``, read and
written with Spark's Kafka connector, SASL options passed through) or a
*file topic* (``kind="files"``): a folder of Parquet files holding the same
columns ``key, value, topic, partition, offset, timestamp, timestampType``.
File topics let the same jobs run where no broker is reachable; offsets are
dense and increasing within each partition, as a broker assigns them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from depotkit.session import ensure_checkpoint_dir
from depotkit.sources import storage

ENVELOPE = StructType([
    StructField("key", BinaryType(), True), StructField("value", BinaryType(), True),
    StructField("topic", StringType(), True), StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True), StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True)])


@dataclass
class Topic:
    name: str
    kind: str = "files"
    path: str | None = None          # folder of a file topic
    partitions: int = 6              # partitions a file topic writes to
    options: dict = field(default_factory=dict)   # kafka.* options (servers, SASL)

    def kafka_options(self) -> dict:
        return {k: v for k, v in self.options.items()}


KAFKA_PROVIDER = "org.apache.spark.sql.kafka010.KafkaSourceProvider"


def require_kafka(spark: SparkSession) -> None:
    """Fail early, with the fix, when Spark's Kafka connector is missing."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(
            KAFKA_PROVIDER, False, spark.sparkContext._jvm.Thread.currentThread().getContextClassLoader())
    except Exception as exc:
        raise RuntimeError("Kafka topics need Spark's Kafka connector (spark-sql-kafka-0-10) on the "
                           "classpath, for example through spark.jars.packages") from exc


def sasl_plain_options(servers: str, user: str, password: str) -> dict:
    """Kafka client options for SASL/PLAIN over plaintext."""
    jaas = ('org.apache.kafka.common.security.plain.PlainLoginModule required '
            f'username="{user}" password="{password}";')
    return {"kafka.bootstrap.servers": servers, "kafka.security.protocol": "SASL_PLAINTEXT",
            "kafka.sasl.mechanism": "PLAIN", "kafka.sasl.jaas.config": jaas}


def topic_replay(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every message of the topic from its first offset, as a batch read;
    nothing is committed, so reading again returns the same messages."""
    if topic.kind == "kafka":
        require_kafka(spark)
        return (spark.read.format("kafka").options(**topic.kafka_options())
                .option("subscribe", topic.name).option("startingOffsets", "earliest")
                .option("endingOffsets", "latest").load())
    if not storage.exists(spark, topic.path):
        return spark.createDataFrame([], ENVELOPE)
    return spark.read.schema(ENVELOPE).parquet(topic.path).where(F.col("topic") == topic.name)


def topic_stream_source(spark: SparkSession, topic: Topic, max_messages: int | None = None,
                        max_bytes: int | None = None, start: str = "earliest") -> DataFrame:
    """The topic as a stream from ``start``; offsets that expired before they
    were read are skipped instead of failing the query. A micro-batch takes
    at most ``max_messages`` messages of a Kafka topic, or about
    ``max_bytes`` bytes of a file topic, whose files are read whole."""
    if topic.kind == "kafka":
        require_kafka(spark)
        r = (spark.readStream.format("kafka").options(**topic.kafka_options())
             .option("subscribe", topic.name).option("startingOffsets", start)
             .option("failOnDataLoss", "false"))
        if max_messages:
            r = r.option("maxOffsetsPerTrigger", str(max_messages))
        return r.load()
    from depotkit.streaming.batches import file_stream
    return file_stream(spark, topic.path, ENVELOPE, max_bytes=max_bytes).where(
        F.col("topic") == topic.name)


def topic_publish(df: DataFrame, topic: Topic, batch_time=None) -> None:
    """Send ``key``/``value`` rows as messages.

    Kafka: the connector's producer with ``acks=all`` and retries, so a
    failed send is retried and delivery is at least once. File topic: every
    Spark task writes its own rows, numbered after the highest offset
    already in its topic partition, so offsets stay dense without funnelling
    the data into one task per topic partition; a failed task is retried by
    Spark and the write commits as a whole.
    """
    if topic.kind == "kafka":
        require_kafka(df.sparkSession)
        (df.select("key", "value").write.format("kafka").options(**topic.kafka_options())
           .option("kafka.acks", "all").option("kafka.retries", "10")
           .option("topic", topic.name).save())
        return
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    existing = topic_replay(spark, topic).groupBy("partition").agg(F.max("offset").alias("_base"))
    # Number rows within each Spark partition; the rows are materialised
    # first so every later step sees the same partition ids and positions.
    pid = F.spark_partition_id()
    # monotonically_increasing_id holds the Spark partition in its upper bits
    # and the row's position within that partition in its lower 33 bits
    pos = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    staged = df.select("key", "value", pid.alias("_pid"), pos.alias("_pos")).checkpoint()
    # Spark partition p writes to topic partition p mod n, after the rows of
    # the lower Spark partitions that share it: a table of one row per Spark
    # partition, so it is broadcast.
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "partition", (F.col("_pid") % topic.partitions).cast("int"))
    before = F.sum("_n").over(Window.partitionBy("partition").orderBy("_pid")
                              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (counts.withColumn("_start", F.coalesce(before, F.lit(0)))
                    .join(existing, "partition", "left")
                    .select("_pid", "partition",
                            (F.coalesce(F.col("_base"), F.lit(-1)) + 1 + F.col("_start")).alias("_first")))
    ts = F.lit(batch_time).cast("timestamp") if batch_time is not None else F.current_timestamp()
    out = (staged.join(F.broadcast(starts), "_pid")
                 .select("key", "value", F.lit(topic.name).alias("topic"), "partition",
                         (F.col("_first") + F.col("_pos")).alias("offset"),
                         ts.alias("timestamp"), F.lit(0).alias("timestampType")))
    out.write.mode("append").parquet(topic.path)
