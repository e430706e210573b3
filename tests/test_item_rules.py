"""Current-state rules on a hand-made item log (ids, times and states are
made up for the test)."""

import datetime as dt

from depotkit.plans import items, streams
from depotkit.sources.tables import VersionedTable

T0 = dt.datetime(2024, 6, 10, 8, 0, tzinfo=dt.timezone.utc)
BIG = 3_000_000_000  # ids above 2^31


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _write(spark, root, moves, current):
    spark.createDataFrame(moves, "shk_id long, dt timestamp, state_id string, load_id long, "
                                 "loaded_at timestamp, seq long").write.parquet(f"{root}/shk_moves.parquet")
    spark.createDataFrame(current, "shk_id long, dt timestamp, state_id string") \
         .write.parquet(f"{root}/shk_current.parquet")


MOVES = [
    # item 1: tie on its newest dt, the later arrival (seq 3) wins
    (BIG + 1, at(0), "WIJ", 1, at(1), 1),
    (BIG + 1, at(5), "AIP", 1, at(6), 2),
    (BIG + 1, at(5), "WIJ", 2, at(7), 3),
    # item 2: a late, older row arrives last and must not win
    (BIG + 2, at(10), "SRT", 1, at(11), 4),
    (BIG + 2, at(3), "rcv", 3, at(60), 9),
    # item 3: a replayed copy (same seq) and a padded state code
    (BIG + 3, at(20), "PCK ", 2, at(21), 5),
    (BIG + 3, at(20), "PCK ", 4, at(21), 5),
    # item 4: only an empty state code
    (BIG + 4, at(30), "", 2, at(31), 6),
]
CURRENT = [
    (BIG + 1, at(5), "ZZZ"),          # same dt as item 1's newest: an event beats a stored row
    (BIG + 2, at(50), "DLV"),         # newer than every event of item 2: stays
    (BIG + 5, at(1), "STO"),          # only stored
    (BIG + 5, at(1), "AAA"),          # stored tie: the greater code wins
]


def test_current_state_rules(spark, tmp_path):
    root = str(tmp_path)
    _write(spark, root, MOVES, CURRENT)
    got = {r["shk_id"]: (r["dt"], r["state_id"]) for r in items.shk_current_state(spark, root).collect()}
    assert {k: v[1] for k, v in got.items()} == {BIG + 1: "WIJ", BIG + 2: "SRT", BIG + 3: "PCK ", BIG + 4: ""}
    counts = {r["state_id"]: r["items"] for r in items.shk_current_counts(spark, root).collect()}
    assert counts == {"WIJ": 1, "SRT": 1, "PCK ": 1, "": 1}


def test_merge_and_stream_upsert_agree(spark, tmp_path):
    root = str(tmp_path)
    _write(spark, root, MOVES, CURRENT)
    want = {BIG + 1: "WIJ", BIG + 2: "DLV", BIG + 3: "PCK ", BIG + 4: "", BIG + 5: "STO"}
    merged = {r["shk_id"]: r["state_id"] for r in items.shk_current_merge(spark, root).collect()}
    streamed = {r["shk_id"]: r["state_id"] for r in streams.shk_current_stream_upsert(spark, root).collect()}
    assert merged == streamed == want
    final = {r["shk_id"]: r["state_id"] for r in items.shk_current_read_final(spark, root).collect()}
    assert final == {BIG + 1: "ZZZ", BIG + 2: "DLV", BIG + 5: "STO"}


def test_late_rows_and_quarantine(spark, tmp_path):
    root = str(tmp_path)
    _write(spark, root, MOVES, CURRENT)
    late = [(r["shk_id"], r["seq"], r["lag_seconds"]) for r in items.shk_late_rows(spark, root).collect()]
    assert late == [(BIG + 2, 9, 7 * 60)]
    bad = {r["seq"]: r["reason"] for r in items.shk_moves_quarantine(spark, root).collect()}
    assert bad == {9: "bad_state", 5: "bad_state", 6: "bad_state"}


def test_quarantine_and_log_split_every_event_once(spark, odd, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for _ in range(2):  # a second run replaces the first one's rows
        bad = items.shk_moves_quarantine(spark, odd, root=table.root)
    log = table.read().where("outcome = 'log'")
    events = spark.read.parquet(f"{odd}/shk_moves.parquet").dropDuplicates(["seq"])
    assert log.count() + bad.count() == events.count()
    assert log.select("seq").intersect(bad.select("seq")).count() == 0
    assert log.where("state_id rlike '^[A-Z]{3}$' and dt <= loaded_at").count() == log.count()


def test_conform_holds_back_only_out_of_range(spark, odd, tmp_path):
    from depotkit.plans import offices
    table = VersionedTable(spark, str(tmp_path))
    for _ in range(2):  # a second run replaces the first one's rows
        good = offices.office_msg_conform(spark, odd, root=table.root)
    held = table.read().where("outcome = 'quarantine'")
    total = spark.read.parquet(f"{odd}/office_msgs.parquet").count()
    assert good.count() + held.count() == total
    assert {r["reason"] for r in held.select("reason").distinct().collect()} <= {"out_of_range"}


def test_sessions_snapshots_and_intervals(spark, tmp_path):
    base = dt.datetime(2024, 6, 28, 0, 0, tzinfo=dt.timezone.utc)
    h = dt.timedelta(hours=1)
    moves = [
        (BIG + 7, base, "RCV", 1, base, 1),
        (BIG + 7, base + 6 * h, "SRT", 1, base + 6 * h, 2),                             # exactly 6 h: same session
        (BIG + 7, base + 6 * h, "PCK", 1, base + 6 * h, 3),                             # equal dt: same version time
        (BIG + 7, base + 12 * h + dt.timedelta(seconds=1), "SHP", 2, base + 13 * h, 4),  # over 6 h: new session
        (BIG + 8, dt.datetime(2024, 7, 2, tzinfo=dt.timezone.utc), "RCV", 3, base, 5),   # after June: no snapshot
    ]
    _write(spark, str(tmp_path), moves, [(BIG + 9, base, "STO")])
    sessions = sorted((r["shk_id"], r["events"], r["states"])
                      for r in items.shk_sessions(spark, str(tmp_path)).collect())
    assert sessions == [(BIG + 7, 1, 1), (BIG + 7, 3, 3), (BIG + 8, 1, 1)]
    intervals = sorted((r["state_id"], r["valid_to"] is None)
                       for r in items.shk_state_intervals(spark, str(tmp_path)).where(f"shk_id = {BIG + 7}").collect())
    assert intervals == [("PCK", False), ("RCV", False), ("SHP", True)]
    snap = {(r["day"].isoformat(), r["state_id"]) for r in items.shk_daily_snapshot(spark, str(tmp_path)).collect()
            if r["shk_id"] == BIG + 7}
    assert snap == {("2024-06-28", "SHP"), ("2024-06-29", "SHP"), ("2024-06-30", "SHP")}
    assert items.shk_daily_snapshot(spark, str(tmp_path)).where(f"shk_id = {BIG + 8}").count() == 0


def test_fractions_of_a_second_count(spark, tmp_path):
    us = dt.timedelta(microseconds=1)
    start = T0 + 900_000 * us
    moves = [(BIG + 1, start, "RCV", 1, T0, 1),
             (BIG + 1, start + 200_000 * us, "SRT", 1, T0, 2),                                   # 0.2 s, over a full second
             (BIG + 1, start + dt.timedelta(hours=6) + 700_000 * us, "RCV", 1, T0, 4),           # 6 h 0.5 s later: new session
             (BIG + 1, start + dt.timedelta(hours=6) + 1_600_000 * us, "SHP", 1, T0, 5),         # 0.9 s
             (BIG + 2, T0 + dt.timedelta(seconds=2), "RCV", 1, T0, 6), (BIG + 2, T0 + 500_000 * us, "SRT", 1, T0, 7),
             (BIG + 3, dt.datetime(2024, 6, 27, 23, 0, 0, 1, dt.timezone.utc), "STO", 1, T0, 8)]  # 73 h less 1 microsecond
    root = str(tmp_path)
    _write(spark, root, moves, [(BIG + 9, T0, "STO")])
    assert items.shk_sessions(spark, root).where(f"shk_id = {BIG + 1}").count() == 2
    assert [r["lag_seconds"] for r in items.shk_late_rows(spark, root).collect()] == [1]
    dwell = {r["state_id"]: r["seconds"] for r in items.shk_state_dwell(spark, root).where(f"shk_id = {BIG + 1}").collect()}
    assert dwell == {"RCV": 1, "SRT": 6 * 3600}
    assert {r["hours_idle"] for r in items.shk_stale_items(spark, root).where(f"shk_id = {BIG + 3}").collect()} == {72}


def test_asof_and_stale_boundaries(spark, tmp_path):
    at_asof = dt.datetime(2024, 6, 15, tzinfo=dt.timezone.utc)
    at_stale = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    moves = [
        (BIG + 1, at_asof, "AAA", 1, at_asof, 1),                                      # exactly at: counts
        (BIG + 1, at_asof + dt.timedelta(seconds=1), "BBB", 1, at_asof, 2),            # after: ignored
        (BIG + 2, at_stale - dt.timedelta(hours=72), "STO", 1, at_asof, 3),            # exactly 72 h: not stale
        (BIG + 3, at_stale - dt.timedelta(hours=72, seconds=1), "STO", 1, at_asof, 4),  # stale, 72 h idle
        (BIG + 4, at_stale - dt.timedelta(hours=100), " dlv", 1, at_asof, 5),          # final state: never stale
    ]
    _write(spark, str(tmp_path), moves, [(BIG + 9, at_asof, "STO")])
    asof = {r["shk_id"]: r["state_id"] for r in items.shk_state_asof(spark, str(tmp_path)).collect()}
    assert asof[BIG + 1] == "AAA"
    stale = {r["shk_id"]: r["hours_idle"] for r in items.shk_stale_items(spark, str(tmp_path)).collect()}
    assert stale == {BIG + 1: 383, BIG + 3: 72}


def test_sessions_run_on_across_slices(spark, tmp_path, monkeypatch):
    minutes = [0, 10, 200, 559, 560, 921, 1500, 1501, 1502, 3000, 3001]  # quiet gaps before 921, 1500 and 3000
    states = ["WIJ", "AIP", "WIJ", None, "SRT", "AIP", "AIP", "wij", "AIP", "", "SRT"]
    rows = [(BIG, at(m), s, 1, at(m + 1), k) for k, (m, s) in enumerate(zip(minutes, states))]
    rows += [rows[1], (None, at(5), "WIJ", 1, at(6), 90), (None, at(6), "AIP", 1, at(7), 91), (7, at(5), "WIJ", 1, at(6), 92)]
    _write(spark, tmp_path, rows, CURRENT)
    want = {(BIG, 5, 3), (BIG, 1, 1), (BIG, 3, 2), (BIG, 2, 2), (None, 2, 2), (7, 1, 1)}
    for slice_rows in (2, 3, 1000):
        found = items.shk_sessions(spark, str(tmp_path), slice_rows=slice_rows)
        got = found.collect()
        assert {(r["shk_id"], r["events"], r["states"]) for r in got} == want and len(got) == len(want)
        assert {r["session_end"] - r["session_start"] for r in got if r["events"] == 5} == {dt.timedelta(minutes=560)}
        # the log itself is read once, however many slices there are
        leaves = found._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n").split("\n")
        assert sum("seq#" in leaf for leaf in leaves) == 1
