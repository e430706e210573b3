"""Skew-safe ordered scans give the same answer however heavy keys are cut."""

import pandas as pd
import pytest

from depotkit.operators.ordered import lag_within, lead_within, running_within, slice_keys
from depotkit.plans import items, offices, topics, writeoffs
from tests.oracle import assert_same


def _frame(spark):
    # one hot key with many rows, two light keys, ties in the order column
    rows = [(1, t, t % 3) for t in range(200)] + [(2, 5, 1), (2, 9, 2), (3, 1, 7)]
    rows += [(1, 50, 9)]  # a tie on the hot key's order column
    return spark.createDataFrame(rows, "k long, t long, v long")


@pytest.mark.parametrize("slice_rows", [1, 7, 1000, 10_000_000])
def test_lead_lag_running_match_pandas(spark, slice_rows):
    df = _frame(spark)
    sliced = slice_keys(df, ["k"], ["t", "v"], slice_rows=slice_rows)
    out = lead_within(sliced, ["k"], ["t", "v"], ["t", "v"])
    out = lag_within(sliced.with_df(out.drop("_has_next")), ["k"], ["t", "v"], ["t"])
    out = running_within(sliced.with_df(out.drop("_has_prev")), ["k"], ["t", "v"], "v", "run_max", how="max")
    out = running_within(sliced.with_df(out), ["k"], ["t", "v"], "v", "run_sum", how="sum", exclusive=False)
    got = out.select("k", "t", "v", "next_t", "next_v", "prev_t", "run_max", "run_sum").toPandas()
    pdf = df.toPandas().sort_values(["k", "t", "v"])
    g = pdf.groupby("k")
    pdf["next_t"], pdf["next_v"] = g["t"].shift(-1), g["v"].shift(-1)
    pdf["prev_t"] = g["t"].shift(1)
    pdf["run_max"] = g["v"].transform(lambda s: s.cummax().shift(1))
    pdf["run_sum"] = g["v"].cumsum()
    key = ["k", "t", "v"]
    a = got.sort_values(key).reset_index(drop=True)
    b = pdf.sort_values(key).reset_index(drop=True)[a.columns]
    pd.testing.assert_frame_equal(a.astype("float64"), b.astype("float64"))


def test_heavy_key_is_split(spark):
    sliced = slice_keys(_frame(spark), ["k"], ["t"], slice_rows=10).df
    slices = {r["_slice"] for r in sliced.where("k = 1").select("_slice").distinct().collect()}
    assert len(slices) > 10
    assert {r["_slice"] for r in sliced.where("k != 1").collect()} == {0}


@pytest.mark.parametrize("job,sql", [
    (items.shk_state_intervals, items.STATE_INTERVALS_SQL),
    (items.shk_transition_counts, items.TRANSITION_COUNTS_SQL),
    (items.shk_sessions, items.SESSIONS_SQL),
    (items.shk_late_rows, items.LATE_ROWS_SQL),
    (writeoffs.writeoff_state_asof, writeoffs.WRITEOFF_STATE_ASOF_SQL),
    (topics.topic_offset_gaps, topics.TOPIC_OFFSET_GAPS_SQL),
    (offices.office_wh_moves, offices.OFFICE_WH_MOVES_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_jobs_with_forced_slicing(spark, sf0001, job, sql):
    # a slice of 40 rows cuts the busiest item (and every topic partition)
    # into many slices, exercising every edge carry
    assert_same(job(spark, sf0001, slice_rows=40), sql, sf0001)


def test_offset_gaps_ignore_repeated_offsets(spark, tmp_path):
    import datetime as dt
    from depotkit.sources.topics import ENVELOPE
    ts = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    offsets = [(0, 0), (0, 1), (0, 1), (0, 4), (0, 4), (0, 5), (1, 7), (1, 9), (1, 9)]
    rows = [(None, b"{}", "office_changes", p, o, ts, 0) for p, o in offsets]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{tmp_path}/office_msgs.parquet")
    for slice_rows in (1, 1000):
        got = sorted(map(tuple, topics.topic_offset_gaps(spark, str(tmp_path), slice_rows=slice_rows).collect()))
        assert got == [(0, 2, 3, 2), (1, 8, 8, 1)]
