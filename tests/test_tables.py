"""Table sources and sinks: versions, appends, loads, record hand-off."""

import datetime as dt
import json
import os
import tempfile
import time

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from depotkit.functions.json import encode_json, json_records
from depotkit.plans import loss
from depotkit.session import passing_tables, stored
from depotkit.sources.jdbc import merge_statement
from depotkit.sources.storage import exists
from depotkit.sources.tables import VersionedTable, insert_values, log_append, read_table
from depotkit.sources.topics import Topic, topic_publish, topic_replay


def test_versioned_table_reads_latest_committed(spark):
    t = VersionedTable(spark, tempfile.mkdtemp(prefix="depotkit-vt-"))
    t.write(spark.createDataFrame([(1,)], "a long"))
    t.write(spark.createDataFrame([(2,), (3,)], "a long"))
    assert sorted(r["a"] for r in t.read().collect()) == [2, 3]
    t.write(spark.createDataFrame([(4,)], "a long"), version=1)
    assert [r["a"] for r in t.read().collect()] == [4]


def test_log_append_keeps_duplicates(spark):
    path = tempfile.mkdtemp(prefix="depotkit-log-") + "/log"
    rows = spark.createDataFrame([(2, "a"), (1, "b"), (2, "a")], "k long, v string")
    log_append(rows, path, ["k"])
    log_append(rows, path, ["k"])
    assert read_table(spark, path).count() == 6


def test_insert_values_casts_text(spark):
    schema = StructType([StructField("shk_id", LongType()), StructField("dt", TimestampType()),
                         StructField("state_id", StringType())])
    df = insert_values(spark, [("3000000001", "2024-06-01 10:00:00", "WIJ"), (5, None, "")], schema)
    rows = df.collect()
    assert rows[0]["shk_id"] == 3000000001
    assert rows[0]["dt"] == dt.datetime(2024, 6, 1, 10, 0)
    assert rows[1]["dt"] is None and rows[1]["state_id"] == ""


def test_mart_refresh_rerun_does_not_double(spark, sf0001):
    mart = loss.LossMart(spark, tempfile.mkdtemp(prefix="depotkit-mart-"))
    rows = loss.lost(spark, sf0001, ["shk_id", *loss.GROUP])
    at = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    mart.append(loss.loss_counts(rows), at)
    once = sorted(map(tuple, loss.mart_read_final(mart.read()).select("qty", *loss.GROUP).collect()), key=repr)
    mart.append(loss.loss_counts(rows), at)
    twice = sorted(map(tuple, loss.mart_read_final(mart.read()).select("qty", *loss.GROUP).collect()), key=repr)
    assert once == twice and mart.load_ids() == [1, 2]


def test_json_records_round_trip(spark, odd):
    out = loss.loss_mart_json_records(spark, odd).collect()
    final = loss.mart_read_final(loss.mart_runs(spark, odd)).collect()
    want = {}
    for r in final:
        want.setdefault(r["lostreason_id"], []).append(r)
    for r in out:
        recs = json.loads(r["records"])
        assert r["n_records"] == len(recs) == len(want[r["lostreason_id"]])
        states = [x["state_id_last"] for x in recs]
        assert states == sorted(states, key=lambda s: s.encode("utf-8"))
        assert all(x["dt_last_load"] == "2024-07-01T00:05:00" for x in recs)
        assert {(x["state_id_last"], x["qty"]) for x in recs} == {
            (w["state_id_last"], w["qty"]) for w in want[r["lostreason_id"]]}


def test_file_topic_offsets_dense_and_replay_stable(spark):
    topic = Topic("t", path=tempfile.mkdtemp(prefix="depotkit-topic-") + "/t", partitions=3)
    rows = spark.createDataFrame([(i, None if i % 4 == 0 else i * 10) for i in range(50)],
                                 "shk_id long, tare_id long")
    topic_publish(encode_json(rows, ["shk_id", "tare_id"]), topic)
    topic_publish(encode_json(rows, ["shk_id", "tare_id"]), topic)
    msgs = topic_replay(spark, topic)
    assert msgs.count() == 100
    per = msgs.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                                        F.count(F.lit(1)).alias("n")).collect()
    assert all(r["lo"] == 0 and r["hi"] == r["n"] - 1 for r in per)
    first = sorted(bytes(r["value"]) for r in msgs.collect())
    assert first == sorted(bytes(r["value"]) for r in topic_replay(spark, topic).collect())
    assert json.loads(first[0].decode()).keys() == {"shk_id", "tare_id"}


def test_merge_statement_quotes_names():
    sql = merge_statement("mart", "mart_staging", ["lostreason_id", "state_id_last"],
                          ["dt_last_load", "qty", "lostreason_id", "state_id_last"])
    assert 'ON t."lostreason_id" = s."lostreason_id" AND t."state_id_last" = s."state_id_last"' in sql
    assert 'UPDATE SET "dt_last_load" = s."dt_last_load", "qty" = s."qty"' in sql


def test_mart_refresh_and_sync_is_repeatable(spark, sf0001):
    at = dt.datetime(2024, 7, 1, 0, 5, tzinfo=dt.timezone.utc)
    root = tempfile.mkdtemp(prefix="depotkit-sync-")
    mart = loss.LossMart(spark, f"{root}/mart")
    target = VersionedTable(spark, f"{root}/copy")
    target.write(read_table(spark, f"{sf0001}/loss_sync_target.parquet",
                            ["dt_last_load", "qty", "lostreason_id", "state_id_last"]))
    lost = loss.lost(spark, sf0001)
    once = sorted(map(tuple, loss.mart_refresh_and_sync(lost, mart, target, at).collect()), key=repr)
    twice = sorted(map(tuple, loss.mart_refresh_and_sync(lost, mart, target, at).collect()), key=repr)
    assert once == twice
    keys = {(r[2], r[3]) for r in once}
    assert len(keys) == len(once)


def test_aggregate_helpers(spark):
    from depotkit.operators.aggregates import group_count, limit_rows, top_k_per_group
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 3), ("a", 5)], "g string, v long")
    assert sorted(map(tuple, group_count(df, ["g"], "v").collect())) == [("a", 2), ("b", 1)]
    top = top_k_per_group(df, ["g"], [F.desc_nulls_last("v")], 1).collect()
    assert sorted((r["g"], r["v"]) for r in top) == [("a", 5), ("b", 3)]
    assert [r["v"] for r in limit_rows(df.where("v is not null"), 2, ["v"]).collect()] == [1, 3]


def test_json_records_are_utc_in_any_session_zone(spark, sf0001):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        out = loss.loss_mart_json_records(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert all(x["dt_last_load"] == "2024-07-01T00:05:00" for r in out for x in json.loads(r["records"]))


def test_conform_schema_and_table_writes(spark):
    from depotkit.functions.columns import conform_schema
    from depotkit.sources.tables import insert_select
    df = spark.createDataFrame([(1, None), (None, 70000), (-2, 5)], "office_id long, wh_id long")
    out, fits = conform_schema(df, {"office_id": ("long", 0, 0, None), "wh_id": ("int", 0, 0, 65535)})
    rows = sorted(map(tuple, out.where(fits).drop("_fits").collect()))
    assert rows == [(1, 0)]
    root = tempfile.mkdtemp(prefix="depotkit-write-")
    insert_select(df.select("wh_id", "office_id"), f"{root}/t", ["a", "b"])
    assert read_table(spark, f"{root}/t").columns == ["a", "b"]
    table = VersionedTable(spark, f"{root}/r")
    table.write(df, order_by=["office_id"])
    table.write(df.limit(1), order_by=["office_id"])
    assert table.read().count() == 1


def test_publish_messages_parse_back_to_lost_items(spark, odd):
    from depotkit.plans.topics import tare_topic_publish
    msgs = tare_topic_publish(spark, odd).collect()
    assert all(m["key"] is None for m in msgs)
    parsed = []
    for m in msgs:
        obj = json.loads(bytes(m["value"]).decode("utf-8"))
        assert set(obj) == {"shk_id", "tare_id"}
        parsed.append((obj["shk_id"], obj["tare_id"]))
    want = [(r["shk_id"], r["tare_id"]) for r in read_table(spark, f"{odd}/lost_shk.parquet").collect()]
    assert sorted(parsed, key=repr) == sorted(want, key=repr)


def test_kafka_topic_needs_connector(spark):
    import pytest
    from depotkit.sources.topics import KAFKA_PROVIDER
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(KAFKA_PROVIDER)
        pytest.skip("the Kafka connector is installed here")
    except Exception:
        pass
    with pytest.raises(RuntimeError, match="Kafka connector"):
        topic_replay(spark, Topic("t", kind="kafka", options={"kafka.bootstrap.servers": "unused:9092"}))


def test_json_escapes_quotes_and_keeps_big_ids(spark):
    # made-up state codes with a quote, padding and an empty code
    at = dt.datetime(2024, 7, 1, 0, 5, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(3, 1, 'a"b'), (2, 1, " sto "), (1, 1, ""), (7, 2, "WOF")],
                                 "qty long, lostreason_id int, state_id_last string")
    from depotkit.functions.columns import stamp_load_time
    stamped = stamp_load_time(rows, "dt_last_load", at).select("dt_last_load", "qty", "lostreason_id",
                                                               "state_id_last")
    out = {r["lostreason_id"]: json.loads(r["records"]) for r in json_records(
        stamped, "lostreason_id", "state_id_last").collect()}
    assert [x["state_id_last"] for x in out[1]] == ["", " sto ", 'a"b']
    big = spark.createDataFrame([(2 ** 62 + 7, None)], "shk_id long, tare_id long")
    value = encode_json(big, ["shk_id", "tare_id"]).collect()[0]["value"]
    assert json.loads(bytes(value)) == {"shk_id": 2 ** 62 + 7, "tare_id": None}


def test_sparing_disk_leaves_no_shuffle_files(spark):
    folders = [d.getPath() for d in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def shuffled():
        return {f for top in folders for _, _, names in os.walk(top) for f in names if f.startswith("shuffle_")}

    before = shuffled()
    df = spark.range(1000).repartition(5, "id")
    stored(df, "kept-files")
    assert shuffled() - before
    before = shuffled()
    table = stored(df, "no-files", spare_disk=True)
    until = time.time() + 20
    while (left := shuffled() - before) and time.time() < until:
        time.sleep(0.1)
    assert not left
    assert table.count() == 1000


def test_passing_tables_are_deleted_and_others_stay(spark):
    with passing_tables(spark) as passing:
        gone = passing(spark.range(5), "gone")
        stays = stored(gone.selectExpr("id * 2 AS id"), "stays")
        files = gone.inputFiles()
        assert gone.count() == 5 and all(exists(spark, f) for f in files)
    assert not any(exists(spark, f) for f in files)
    assert sorted(r.id for r in stays.collect()) == [0, 2, 4, 6, 8]
