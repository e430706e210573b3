"""Streams equal the batch result however the input is split, and a restart
or a replayed batch changes nothing."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from depotkit.operators.latest import latest_by_key
from depotkit.plans import items, loss, streams
from depotkit.sources.tables import VersionedTable
from depotkit.streaming.batches import BatchAppendTable, file_stream, run_until_done, upsert_by_batch
from depotkit.streaming.upsert import LatestStateTable
from tests.oracle import assert_same

SPLIT_TABLES = ["shk_moves", "shk_current", "lost_shk", "shk_writeoffs", "office_msgs", "office_dim",
                "loss_mart_runs", "loss_sync_target"]


@pytest.fixture(scope="module")
def split_dir(spark, odd):
    """The odd tables rewritten as folders of several files each, so streams
    see many micro-batches."""
    root = tempfile.mkdtemp(prefix="depotkit-split-")
    for t in SPLIT_TABLES:
        spark.read.parquet(f"{odd}/{t}.parquet").repartition(7).write.parquet(f"{root}/{t}.parquet")
    return root


@pytest.mark.parametrize("job,sql", [
    (streams.shk_buffer_flush, streams.BUFFER_FLUSH_SQL),
    (streams.shk_current_stream_upsert, items.CURRENT_MERGE_SQL),
    (streams.shk_incremental_view, streams.INCREMENTAL_VIEW_SQL),
    (streams.shk_stream_hourly_counts, streams.STREAM_HOURLY_COUNTS_SQL),
    (streams.dq_stream_profile, streams.DQ_STREAM_PROFILE_SQL),
    (streams.loss_mart_stream_counts, loss.LOSS_MART_REFRESH_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_stream_equals_batch_in_small_batches(spark, split_dir, odd, job, sql):
    kwargs = {"max_bytes": 1}
    if job is streams.shk_current_stream_upsert:
        kwargs["compact_every"] = 3
    assert_same(job(spark, split_dir, **kwargs), sql, odd)


def test_restart_resumes_without_loss_or_double(spark, odd):
    root = tempfile.mkdtemp(prefix="depotkit-restart-")
    src_dir, ckpt = f"{root}/landing", f"{root}/ckpt"
    rows = spark.read.parquet(f"{odd}/lost_shk.parquet")
    parts = rows.randomSplit([1.0] * 5, seed=7)
    schema = rows.schema
    out = BatchAppendTable(spark, f"{root}/out")
    for i, p in enumerate(parts[:3]):
        p.write.parquet(f"{src_dir}/part{i}")
    stream = file_stream(spark, f"{src_dir}/*", schema, max_files=1)
    run_until_done(stream, lambda b, i: out.write(b, i), ckpt)
    for i, p in enumerate(parts[3:], start=3):
        p.write.parquet(f"{src_dir}/part{i}")
    run_until_done(file_stream(spark, f"{src_dir}/*", schema, max_files=1), lambda b, i: out.write(b, i), ckpt)
    got = sorted(map(tuple, out.read().collect()), key=repr)
    assert got == sorted(map(tuple, rows.collect()), key=repr)


def test_replayed_batches_change_nothing(spark):
    root = tempfile.mkdtemp(prefix="depotkit-replay-")
    table = LatestStateTable(spark, root, ["k"], ["t"], ["v"])
    table.seed(spark.createDataFrame([(1, 5, "a"), (2, 1, "b")], "k long, t long, v string"))
    b0 = spark.createDataFrame([(1, 6, "c"), (3, 2, "d")], "k long, t long, v string")
    b1 = spark.createDataFrame([(1, 4, "late"), (2, 3, "e")], "k long, t long, v string")
    table.apply(b0, 0)
    table.apply(b1, 1)
    first = sorted(map(tuple, table.read().collect()))
    table.apply(b1, 1)
    table.compact(1)
    table.apply(b1, 1)
    table.compact(1)
    assert sorted(map(tuple, table.read().collect())) == first == [(1, 6, "c"), (2, 3, "e"), (3, 2, "d")]

    counts = VersionedTable(spark, f"{root}/counts")
    upd = spark.createDataFrame([("a", 2)], "g string, n long")
    upsert_by_batch(counts, upd, ["g"], 0)
    upsert_by_batch(counts, spark.createDataFrame([("b", 1)], "g string, n long"), ["g"], 1)
    upsert_by_batch(counts, spark.createDataFrame([("b", 1)], "g string, n long"), ["g"], 1)
    assert sorted(map(tuple, counts.read().collect())) == [("a", 2), ("b", 1)]


def test_latest_ignores_row_order(spark, odd):
    m = spark.read.parquet(f"{odd}/shk_moves.parquet")
    a = latest_by_key(m, ["shk_id"], ["dt", "seq"], ["dt", "state_id"])
    b = latest_by_key(m.orderBy(F.rand(3)).repartition(13), ["shk_id"], ["dt", "seq"], ["dt", "state_id"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == m.select("shk_id").distinct().count()


def test_env_points_at_tables():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])


def test_current_state_pipeline_equals_batch(spark, split_dir, odd):
    root = tempfile.mkdtemp(prefix="depotkit-e2e-")
    got = streams.current_state_pipeline(spark, f"{split_dir}/shk_moves.parquet", root, max_bytes=1,
                                         compact_every=2)
    assert_same(got, items.CURRENT_STATE_SQL, odd)


def test_read_through_buffer_sees_pending_rows_once(spark, odd):
    from depotkit.operators.buffer import read_through_buffer
    from depotkit.streaming.ingest import buffered_ingest
    root = tempfile.mkdtemp(prefix="depotkit-buffer-")
    rows = spark.read.parquet(f"{odd}/lost_shk.parquet")
    parts = rows.randomSplit([1.0, 1.0, 1.0], seed=3)
    for i, p in enumerate(parts[:2]):
        p.write.mode("append").parquet(f"{root}/landing")
    q = buffered_ingest(spark, f"{root}/landing", rows.schema, f"{root}/log", f"{root}/ck", ["shk_id"])
    q.awaitTermination()
    parts[2].write.mode("append").parquet(f"{root}/landing")
    flushed = BatchAppendTable(spark, f"{root}/log").read()
    landing = spark.read.schema(rows.schema).parquet(f"{root}/landing")
    both = read_through_buffer(flushed, landing).drop("_source_file")
    assert sorted(map(tuple, both.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)


def test_office_enrichment_matches_sql(spark, split_dir, odd):
    assert_same(streams.office_stream_enrich(spark, split_dir, max_bytes=1),
                streams.OFFICE_STREAM_ENRICH_SQL, odd)


@pytest.mark.parametrize("sink", ["append", "counts"])
def test_failure_after_write_then_restart(spark, odd, sink):
    """A batch that fails after writing, before its commit, is replayed on
    restart and overwrites its own output."""
    root = tempfile.mkdtemp(prefix="depotkit-recover-")
    rows = spark.read.parquet(f"{odd}/lost_shk.parquet")
    for i, p in enumerate(rows.randomSplit([1.0] * 4, seed=11)):
        p.write.parquet(f"{root}/landing/part{i}")
    src = file_stream(spark, f"{root}/landing/*", rows.schema, max_files=1)
    failed = {"done": False}
    if sink == "append":
        out = BatchAppendTable(spark, f"{root}/out")

        def write(b, i):
            out.write(b, i)

        stream = src
        mode = "append"
    else:
        counts = VersionedTable(spark, f"{root}/counts")

        def write(b, i):
            upsert_by_batch(counts, b, loss.GROUP, i)

        stream = loss.loss_counts(src)
        mode = "update"

    def flaky(b, i):
        write(b, i)
        if i == 1 and not failed["done"]:
            failed["done"] = True
            raise RuntimeError("made-up failure after the write, for the test")

    with pytest.raises(Exception):
        run_until_done(stream, flaky, f"{root}/ck", output_mode=mode)
    run_until_done(stream, flaky, f"{root}/ck", output_mode=mode)
    if sink == "append":
        got = sorted(map(tuple, out.read().collect()), key=repr)
        assert got == sorted(map(tuple, rows.collect()), key=repr)
    else:
        want = sorted(map(tuple, loss.loss_counts(rows).collect()), key=repr)
        got = sorted(map(tuple, counts.read().select("qty", *loss.GROUP).collect()), key=repr)
        assert got == want


def test_processing_time_trigger_and_empty_batches(spark, odd):
    from depotkit.streaming.batches import checkpoint_location, micro_batch_sink
    root = tempfile.mkdtemp(prefix="depotkit-trigger-")
    rows = spark.read.parquet(f"{odd}/lost_shk.parquet")
    rows.write.parquet(f"{root}/landing/part0")
    seen = []
    out = BatchAppendTable(spark, f"{root}/out")

    def step(b, i):
        seen.append(i)
        out.write(b, i)

    ck = checkpoint_location(root, "lost-items", "landing", 1)
    q = micro_batch_sink(file_stream(spark, f"{root}/landing/*", rows.schema), step, ck, every="1 second")
    try:
        q.processAllAvailable()
        rows.limit(5).write.parquet(f"{root}/landing/part1")
        q.processAllAvailable()
    finally:
        q.stop()
    assert out.read().count() == rows.count() + 5
    assert len(seen) == len(set(seen)) == 2
