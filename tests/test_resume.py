"""Jobs that store a table go on with it when they run again on its folder."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from depotkit.operators.joins import left_any_join
from depotkit.plans import items, loss, offices, streams, writeoffs
from depotkit.session import stored
from depotkit.sources.dimension import load_dimension
from depotkit.sources.tables import VersionedTable
from tests.oracle import assert_same


@pytest.mark.parametrize("job,table,sql", [
    (streams.shk_buffer_flush, "shk_moves", streams.BUFFER_FLUSH_SQL),
    (streams.shk_current_stream_upsert, "shk_moves", items.CURRENT_MERGE_SQL),
    (streams.shk_incremental_view, "shk_moves", streams.INCREMENTAL_VIEW_SQL),
    (streams.shk_stream_hourly_counts, "shk_moves", streams.STREAM_HOURLY_COUNTS_SQL),
    (streams.dq_stream_profile, "shk_writeoffs", streams.DQ_STREAM_PROFILE_SQL),
    (streams.loss_mart_stream_counts, "lost_shk", loss.LOSS_MART_REFRESH_SQL),
    (streams.office_stream_enrich, "office_msgs", streams.OFFICE_STREAM_ENRICH_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_second_run_adds_what_landed_since(spark, odd, tmp_path, job, table, sql):
    early, late = spark.read.parquet(f"{odd}/{table}.parquet").randomSplit([0.5, 0.5], seed=3)
    for other in {"shk_current", "office_dim"}:
        spark.read.parquet(f"{odd}/{other}.parquet").write.parquet(f"{tmp_path}/{other}.parquet")
    landing = f"{tmp_path}/{table}.parquet"
    early.coalesce(2).write.parquet(landing)
    job(spark, str(tmp_path), root=f"{tmp_path}/kept")
    late.coalesce(2).write.mode("append").parquet(landing)
    assert_same(job(spark, str(tmp_path), root=f"{tmp_path}/kept"), sql, odd)


def test_mart_run_gets_a_higher_load_id(spark, odd, tmp_path):
    for _ in range(2):
        found = loss.loss_mart_refresh(spark, odd, root=f"{tmp_path}/mart")
    assert loss.LossMart(spark, f"{tmp_path}/mart").load_ids() == [1, 2]
    assert_same(found, loss.LOSS_MART_REFRESH_SQL, odd)


def test_report_and_dimension_replace_the_earlier_one(spark, odd, tmp_path):
    writeoffs.dq_daily_report(spark, odd, end="2024-06-02", root=f"{tmp_path}/report")
    assert_same(writeoffs.dq_daily_report(spark, odd, root=f"{tmp_path}/report"), writeoffs.DQ_DAILY_REPORT_SQL, odd)
    rows = spark.read.parquet(f"{odd}/office_dim.parquet").count()
    for _ in range(2):
        assert offices.office_dim_load(spark, odd, root=f"{tmp_path}/dim").count() == rows
    assert VersionedTable(spark, f"{tmp_path}/dim").versions() == [0, 1]


def test_dimension_from_csv(spark, tmp_path):
    (tmp_path / "dim.csv").write_text("id,opened\n7,2020-01-02\n7,2020-01-02\n8,\n")
    schema = spark.createDataFrame([], "id long, opened date").schema
    got = load_dimension(spark, f"{tmp_path}/dim.csv", schema, f"{tmp_path}/table")
    day = dt.date(2020, 1, 2)
    assert sorted(map(tuple, got.collect()), key=str) == [(7, day), (7, day), (8, None)]


def test_frequent_key_is_joined_in_many_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = spark.range(0, 200_000, 1, 32).select(
            F.when(F.col("id") % 10 < 9, 1).otherwise(F.col("id")).alias("k"), F.rand(1).alias("x"))
        lookup = spark.range(2000).select(F.col("id").alias("k")).groupBy("k").agg(F.max("k").alias("v"))
        joined = left_any_join(rows, stored(lookup, "lookup"), ["k"], matched_as="matched")
        tasks = [r["n"] for r in joined.groupBy(F.spark_partition_id().alias("task")).agg(
            F.count("*").alias("n"), F.sum("x"), F.max("v"), F.max("matched")).collect()]
        assert sum(tasks) == 200_000 and max(tasks) < 40_000
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_stationary_shares_of_many_states(spark, tmp_path):
    """A ring of 1,500 states, so every state has the same share."""
    start = dt.datetime(2024, 6, 1)
    spark.createDataFrame([(1, start + dt.timedelta(minutes=k), f"s{k % 1500:04}", 1, k, start) for k in range(1501)],
                          "shk_id long, dt timestamp, state_id string, load_id long, seq long, loaded_at timestamp"
                          ).write.parquet(f"{tmp_path}/shk_moves.parquet")
    got = items.shk_transition_stationary(spark, str(tmp_path)).collect()
    assert len(got) == 1500 and all(abs(r["share"] - 1 / 1500) < 1e-9 for r in got)
