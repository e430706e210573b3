"""Documents and CSV lines from outside are taken whole or not at all, and
jobs that keep a table can be run again. All rows are made up for the tests."""

import datetime as dt
import json

import pytest

from depotkit.functions.columns import utc
from depotkit.plans import item_views, loss, office_loads
from depotkit.sources.tables import VersionedTable
from tests.oracle import assert_same

RECORD = {"dt_last_load": "2024-06-01T10:00:00", "qty": 5, "lostreason_id": 1, "state_id_last": "ABC"}


def received(spark, *documents: str) -> list[tuple]:
    calls = spark.createDataFrame(list(enumerate(documents)), "call_id long, src string")
    return sorted((r.call_id, r._place, r.qty) for r in loss.synced_records(calls).collect())


def test_sound_document_gives_its_records_in_order(spark):
    extra = {**RECORD, "qty": 7, "note": None}
    assert received(spark, json.dumps([RECORD, extra]), "[]") == [(0, 0, 5), (0, 1, 7)]


@pytest.mark.parametrize("document", [
    "", "null", "{}", json.dumps(RECORD), "[null]", "[[]]", "[1]",
    json.dumps([RECORD])[:-1], json.dumps([RECORD]) + "]", json.dumps([RECORD]) + " []",
    *[json.dumps([RECORD, {k: v for k, v in RECORD.items() if k != name}]) for name in RECORD],
    *[json.dumps([RECORD, {**RECORD, name: value}]) for name, value in [
        ("qty", "5"), ("qty", 5.5), ("qty", 2**63), ("qty", None), ("qty", True), ("lostreason_id", 2**31),
        ("state_id_last", 3), ("dt_last_load", "2024-06-01 10:00:00"), ("dt_last_load", "2024-02-30T10:00:00"),
        ("dt_last_load", "2024-06-01T24:00:00"), ("dt_last_load", "2024-06-01T10:00:00\n")]],
])
def test_one_fault_rejects_the_whole_document(spark, document):
    assert received(spark, document) == []


def test_csv_lines_fit_whole_or_are_set_aside(spark):
    long_name = 'a""' * 20_000
    good = {
        "1,Depot,2020-01-31": (1, "Depot", dt.date(2020, 1, 31)),
        '"-2"," A, ""B"" ","2020-02-29"': (-2, ' A, "B" ', dt.date(2020, 2, 29)),
        "3,,": (3, "", None),
        '4,"",""': (4, "", None),
        f'5,"{long_name}",': (5, 'a"' * 20_000, None),
        f"{2**63 - 1},Ä,": (2**63 - 1, "Ä", None),
    }
    bad = ["6,x", "7,x,,", ' 8,x,', f"{2**63},x,", "+9,x,", "١,x,", "10,x,2021-02-29", "11,x,31.01.2020", "12,x,2020-1-1",
           "13,x, ", '14,"x,', '15,x"y,', '16,"x"y,', ",x,", '"office_id",office_name,open_date', "17,x,2020-01-01\n"]
    lines = [*good, *bad, "", office_loads.CSV_HEADER]
    out = office_loads.csv_offices(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    loaded = [(r.office_id, r.office_name, r.open_date) for r in out if r.outcome == "office"]
    assert sorted(loaded) == sorted(good.values())
    assert sorted(r.line for r in out if r.outcome == "quarantine") == sorted(bad)


def test_csv_load_replaces_the_earlier_one(spark, odd, tmp_path):
    for _ in range(2):
        found = office_loads.office_csv_load(spark, odd, root=str(tmp_path))
    assert_same(found, office_loads.OFFICE_CSV_LOAD_SQL, odd)
    assert VersionedTable(spark, str(tmp_path)).versions() == [0, 1]


def test_hourly_run_can_be_repeated(spark, odd, tmp_path):
    before = loss.mart_runs(spark, odd).agg({"load_id": "max"}).first()[0]
    for _ in range(2):
        found = loss.loss_mart_hourly_run(spark, odd, root=str(tmp_path))
        assert_same(found, loss.LOSS_MART_HOURLY_RUN_SQL, odd)
    assert loss.LossMart(spark, f"{tmp_path}/mart").load_ids() == [before, before + 1, before + 2]


def test_later_flush_moves_only_the_loads_since(spark, odd, tmp_path):
    item_views.shk_log_read_through(spark, odd, flushed_to="2024-06-10 00:00:00", root=str(tmp_path))
    found = item_views.shk_log_read_through(spark, odd, root=str(tmp_path))
    assert_same(found, item_views.LOG_READ_THROUGH_SQL, odd)
    assert len(item_views.BatchAppendTable(spark, str(tmp_path)).batches()) == 2


def test_busy_offices_keep_their_history_across_slices(spark, odd):
    assert_same(office_loads.office_history(spark, odd, slice_rows=3), office_loads.OFFICE_HISTORY_SQL, odd)


def test_load_current_at_a_moment(spark):
    loads = [(1, "2024-06-01 10:00:00"), (3, "2024-06-03 10:00:00"), (2, "2024-06-03 10:00:00"),
             (4, "2024-06-03 12:00:00"), (0, "2024-06-04 00:00:00")]
    times = {"2024-06-01 09:59:59": None, "2024-06-01 10:00:00": 1, "2024-06-02 23:00:00": 1,
             "2024-06-03 09:00:00": 1, "2024-06-03 11:00:00": 3, "2024-06-03 12:00:00": 4,
             "2024-06-04 00:00:00": 4, "2025-01-01 00:00:00": 4}
    made = spark.createDataFrame([(i, utc(t)) for i, t in loads], "load_id long, at timestamp")
    asked = spark.createDataFrame([(t, utc(t)) for t in times], "name string, time timestamp")
    found = {r["name"]: r.load_id for r in office_loads.with_load_at(asked, "time", made).collect()}
    assert found == times


def test_states_at_one_moment_do_not_depend_on_the_others(spark, odd):
    alone = item_views.shk_state_asof_many(spark, odd, ["2024-06-15"])
    twice = item_views.shk_state_asof_many(spark, odd, ["2024-06-15", "2024-06-08", "2024-06-15"])
    assert alone.exceptAll(twice).isEmpty()
    assert alone.count() == twice.where("at = timestamp'2024-06-15 00:00:00'").count()
