"""Tables that are kept up to date in part equal a full recount, and leave the
rest alone."""

import hashlib
import hmac
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from depotkit.functions.columns import utc_day
from depotkit.functions.json import json_documents
from depotkit.operators.bitmaps import DistinctStore
from depotkit.operators.differences import changed_rows, in_differing_ranges
from depotkit.plans import item_tables, office_loads, office_waits, streams, writeoff_exports, writeoffs
from depotkit.plans.items import CURRENT_STATE_SQL
from depotkit.sources.tables import VersionedTable
from depotkit.streaming.running_counts import KeptCounts
from depotkit.streaming.upsert import LatestStateTable
from tests.oracle import assert_same


def folder():
    return tempfile.mkdtemp(prefix="depotkit-kept-")


@pytest.fixture(scope="module")
def split(spark, odd):
    """The odd tables in several files each, in order of arrival, so that
    streams take many batches."""
    root = folder()
    for table, order in (("shk_moves", "seq"), ("shk_current", "shk_id"), ("office_msgs", "timestamp"), ("office_dim_loads", "load_id")):
        path = f"{root}/{table}.parquet"
        spark.read.parquet(f"{odd}/{table}.parquet").repartitionByRange(4, order).write.parquet(path)
        for k, name in enumerate(sorted(f for f in os.listdir(path) if f.startswith("part-"))):
            os.utime(f"{path}/{name}", (1_700_000_000 + k,) * 2)  # streams read files in order of their time
    return root


@pytest.mark.parametrize("job,sql", [
    (writeoffs.dq_range_uniq, writeoffs.DQ_RANGE_UNIQ_SQL),
    (office_loads.office_directory, office_loads.OFFICE_DIRECTORY_SQL),
    (item_tables.shk_copy_sync, item_tables.COPY_SYNC_SQL),
    (item_tables.shk_daily_restatement, item_tables.DAILY_RESTATEMENT_SQL),
    (item_tables.shk_log_archive, item_tables.LOG_ARCHIVE_SQL),
    (streams.shk_stream_backlog, streams.STREAM_BACKLOG_SQL),
    (writeoff_exports.writeoff_dimensions, writeoff_exports.WRITEOFF_DIMENSIONS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_equals_sql(spark, odd, job, sql):
    assert assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("job,sql", [
    (streams.shk_live_state_counts, streams.LIVE_STATE_COUNTS_SQL),
    (streams.shk_landing_to_current, CURRENT_STATE_SQL),
    (office_waits.office_wait_enrich, office_waits.OFFICE_WAIT_ENRICH_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_streams_in_small_batches_and_run_again(spark, odd, split, job, sql):
    root = folder()
    assert assert_same(job(spark, split, max_bytes=1, root=root), sql, odd)
    assert assert_same(job(spark, split, max_bytes=1, root=root), sql, odd)


def test_distinct_values_added_day_by_day(spark):
    rows = spark.createDataFrame([("2024-06-01", 1, "a"), ("2024-06-01", 2, None), ("2024-06-02", 2, "a"), ("2024-06-04", 3, ""),
                                  (None, 9, "z")], "day string, n int, s string")
    store = DistinctStore(spark, folder())
    for day in ("2024-06-01", "2024-06-02", "2024-06-04", "2024-06-02"):
        store.add(rows.where(F.col("day") == day), F.col("day").cast("date"), ["n", "s"])
    got = {(str(r.from_date)[-1], str(r.to_date)[-1]): (r.uniq_n, r.uniq_s) for r in store.count_ranges("2024-06-01", "2024-06-04", ["n", "s"]).collect()}
    assert got == {("1", "1"): (2, 1), ("1", "2"): (2, 1), ("1", "3"): (2, 1), ("1", "4"): (3, 2), ("2", "2"): (1, 1),
                   ("2", "3"): (1, 1), ("2", "4"): (2, 2), ("3", "3"): (0, 0), ("3", "4"): (1, 1), ("4", "4"): (1, 1)}


def test_replayed_batch_leaves_counts(spark):
    table = LatestStateTable(spark, f"{folder()}/t", ["k"], ["v"], ["s"])
    counts = KeptCounts(table, f"{folder()}/c", "s")
    table.seed(spark.createDataFrame([(1, 1, "a"), (2, 1, "a")], "k int, v int, s string"))
    counts.seed()
    batches = [[(1, 2, "b"), (3, 1, "b")], [(1, 1, "c"), (2, 5, "b"), (2, 4, "c")], [(3, 2, "a")]]
    for number, rows in enumerate(batches):
        for _ in range(2):
            table.apply(spark.createDataFrame(rows, "k int, v int, s string"), number)
            counts.apply(number)
        table.compact(number)
    assert {r.s: r["items"] for r in counts.read().collect()} == {"a": 1, "b": 2}


def test_stopped_stream_goes_on_and_damage_shows(spark, odd):
    root = folder()
    behind = streams.shk_stream_backlog(spark, odd, root=root)
    assert behind.where("behind <= 0").isEmpty()
    log = spark.read.parquet(f"{odd}/shk_moves.parquet")
    damaged = streams.counted_hours(spark, root).withColumn("counted", F.expr("IF(window_start = '2024-06-10 10:00:00', counted + 1, counted)"))
    assert not streams.compare_hours(damaged, log).where("behind < 0").isEmpty()
    log.where("loaded_at > '2024-06-25'").write.parquet(f"{root}/landed/batch=1")
    assert streams.shk_stream_backlog(spark, odd, root=root).isEmpty()


def test_long_log_is_counted_in_few_batches(spark, odd, split, monkeypatch):
    monkeypatch.setattr(streams, "MAX_BYTES", 1)  # one file a batch
    root = folder()
    assert assert_same(streams.shk_stream_backlog(spark, split, root=root), streams.STREAM_BACKLOG_SQL, odd)
    assert len([f for f in os.listdir(f"{root}/landed/batch=000000000000") if f.startswith("part-")]) > 1
    assert [f for f in os.listdir(f"{root}/_checkpoint/commits") if f.isdigit()] == ["0"]


def test_restated_days_alone_are_rewritten(spark, odd):
    root = folder()
    log = spark.read.parquet(f"{odd}/shk_moves.parquet")
    events = log.dropDuplicates(["seq"]).select("shk_id", "loaded_at", utc_day("dt").alias("day"))
    item_tables.daily_figures(events.where("loaded_at <= '2024-06-25'")).write.partitionBy("day").parquet(f"{root}/report")

    def files():
        return {(d, f): os.stat(f"{root}/report/{d}/{f}").st_mtime_ns for d in os.listdir(f"{root}/report") if d.startswith("day=")
                for f in os.listdir(f"{root}/report/{d}") if f.endswith(".parquet")}

    before = files()
    changed = {f"day={r.day}" for r in item_tables.shk_daily_restatement(spark, odd, root=root).collect()}
    after = files()
    assert {k: v for k, v in before.items() if k[0] not in changed} == {k: v for k, v in after.items() if k[0] not in changed} != {}
    got = spark.read.parquet(f"{root}/report").select("day", "events", "items")
    assert sorted(got.collect()) == sorted(item_tables.daily_figures(events).collect())


def test_second_sync_hands_over_nothing(spark, odd):
    root = folder()
    assert item_tables.shk_copy_sync(spark, odd, root=root).count()
    assert item_tables.shk_copy_sync(spark, odd, root=root).count() == 0
    assert_same(VersionedTable(spark, f"{root}/copy").read().select("shk_id", "state_id"),
                f"SELECT shk_id, state_id FROM ({item_tables.CURRENT_MERGE_SQL})", odd)


def test_equal_ranges_are_not_compared_by_row(spark):
    source = spark.range(0, 10_000_000, 1000).withColumn("v", F.col("id") % 7)
    copy = source.withColumn("v", F.when(F.col("id") == 5_000_000, -1).otherwise(F.col("v"))).where("id != 9000000")
    rows, others = in_differing_ranges(source, copy, "id", ["v"])
    assert 2 <= rows.count() <= 10 and others.count() == rows.count() - 1
    assert sorted(r.id for r in changed_rows(source, copy, "id", ["v"]).collect()) == [5_000_000, 9_000_000]


def test_documents_of_one_large_group_stay_small(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 900, 1).alias("reason"), F.concat(F.lit("s"), F.lpad(F.col("id").cast("string"), 4, "0")).alias("state"))
    docs = json_documents(rows, 70, ["state"], ["reason"]).orderBy("first").collect()
    assert [(d.reason, d.doc_no) for d in docs] == [(1, k) for k in range(1, 14)] + [(None, 1), (None, 2)]
    assert [d.n_records for d in docs] == [70] * 12 + [60, 70, 30]
    assert [r["state"] for d in docs for r in json.loads(d.records)] == [f"s{k:04d}" for k in range(1000)]


def test_overlap_of_days(spark, sf001):
    days = {}
    for r in spark.read.parquet(f"{sf001}/shk_moves.parquet").select(utc_day("dt").alias("day"), "shk_id").distinct().collect():
        days.setdefault(r.day, set()).add(r.shk_id)
    exact = {(a, b): len(days[a] & days[b]) for a in days for b in days if a < b}
    # a small sketch, so that estimates are none of them exact
    got = {(r.day_a, r.day_b): r.shared_est for r in item_tables.shk_day_overlap(spark, sf001, lg_entries=8).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= 5 / 16 * len(days[k[0]] | days[k[1]]) for k, n in exact.items())
    got = {(r.day_a, r.day_b): r.shared_est for r in item_tables.shk_day_overlap(spark, sf001).collect()}
    assert got == exact


def test_archive_finds_items_and_hours_in_few_files(spark, sf001):
    root = folder()
    history = item_tables.shk_log_archive(spark, sf001, root=root)
    n = history.count()
    assert item_tables.shk_log_archive(spark, sf001, root=root).count() == n
    log = VersionedTable(spark, f"{root}/log").read()
    assert sorted(log.union(history).collect()) == sorted(spark.read.parquet(f"{sf001}/shk_moves.parquet").collect())
    placed = history.withColumn("file", F.input_file_name())
    total = placed.select("file").distinct().count()
    spans = placed.groupBy("file").agg(*[f(c).alias(f"{c}_{f.__name__}") for c in ("shk_id", "dt") for f in (F.min, F.max)]).collect()
    item = history.groupBy("shk_id").count().orderBy("count", "shk_id").first().shk_id
    moment = history.agg(F.expr("percentile_approx(dt, 0.5)").alias("m")).first().m
    assert sum(s.shk_id_min <= item <= s.shk_id_max for s in spans) <= total / 3
    assert sum(s.dt_min <= moment <= s.dt_max for s in spans) <= total / 3


def test_pseudonyms(spark, odd):
    rows = spark.read.parquet(f"{odd}/shk_writeoffs.parquet")
    out = writeoff_exports.writeoff_share_export(spark, odd, secret="made up for this test")
    assert out.count() == rows.count() and not [c for c in out.columns if c.startswith("employee") and "key" not in c]

    def key(i):
        return hmac.new(b"made up for this test", str(i).encode(), hashlib.sha256).hexdigest() if i is not None and i > 0 else None
    for column in ("employee_id", "employee_id_writeoff"):
        got = sorted((r[0] for r in out.select(column.replace("_id", "_key")).collect()), key=str)
        assert got == sorted((key(r[0]) for r in rows.select(column).collect()), key=str)
    other = writeoff_exports.writeoff_share_export(spark, odd)
    assert other.join(out, "employee_key", "left_semi").isEmpty()
