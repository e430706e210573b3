"""Loss-mart rules on hand-made loads (all values made up for the test)."""

import datetime as dt

from depotkit.plans import loss

UTC = dt.timezone.utc


def t(day, hour, minute=1):
    return dt.datetime(2024, 6, day, hour, minute, tzinfo=UTC)


RUNS = [
    (1, t(1, 10), 5, 1, "LST"), (1, t(1, 10), 2, 2, "lst "), (1, t(1, 10), 4, 3, "WOF"),
    (2, t(1, 11), 6, 1, "LST"), (2, t(1, 11), 2, 2, "lst "),                 # group (3, WOF) vanishes
    (3, t(1, 11, 2), 7, 1, "LST"), (3, t(1, 11, 2), 2, 2, "lst "),           # retried run 90 s later
    (4, t(2, 9), 7, 1, "LST"), (4, t(2, 9), 1, 4, ""),                       # next day: a new group
]
TARGET = [(t(1, 0), 9, 1, "LST"), (t(1, 0), 3, 9, "OLD")]


def _tables(spark, root):
    spark.createDataFrame(RUNS, "load_id long, dt_load timestamp, qty long, lostreason_id int, "
                                "state_id_last string").write.parquet(f"{root}/loss_mart_runs.parquet")
    spark.createDataFrame(TARGET, "dt_last_load timestamp, qty long, lostreason_id int, state_id_last string") \
         .write.parquet(f"{root}/loss_sync_target.parquet")


def test_read_final_daily_last_changes_and_sync(spark, tmp_path):
    root = str(tmp_path)
    _tables(spark, root)
    final = {(r["lostreason_id"], r["state_id_last"]): (r["qty"], r["load_id"])
             for r in loss.loss_mart_read_final(spark, root).collect()}
    assert final == {(1, "LST"): (7, 4), (2, "lst "): (2, 3), (3, "WOF"): (4, 1), (4, ""): (1, 4)}
    daily = {(r["day"].day, r["lostreason_id"], r["state_id_last"]): (r["qty"], r["load_id"])
             for r in loss.loss_mart_daily_last(spark, root).collect()}
    assert daily[(1, 1, "LST")] == (7, 3) and daily[(1, 3, "WOF")] == (4, 1) and daily[(2, 4, "")] == (1, 4)
    changes = {(r["lostreason_id"], r["state_id_last"]): (r["qty_before"], r["qty_after"], r["change"])
               for r in loss.loss_mart_changes(spark, root).collect()}
    assert changes == {(2, "lst "): (2, None, "removed"), (4, ""): (None, 1, "added")}
    synced = {(r["lostreason_id"], r["state_id_last"]): (r["qty"], r["dt_last_load"])
              for r in loss.loss_mart_sync(spark, root).collect()}
    stamp = dt.datetime(2024, 7, 1, 0, 5)
    assert synced[(1, "LST")] == (7, stamp)
    assert synced[(9, "OLD")] == (3, dt.datetime(2024, 6, 1, 0, 1))
    assert len(synced) == 5
