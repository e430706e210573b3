"""Plan shape: no Python in any job, filters at the scan, one scan for the
profile, one shuffle for the per-item history."""

import re

import pytest

from depotkit.plans import item_views, items, loss, offices, topics, writeoffs

BATCH_JOBS = [
    items.shk_current_counts, items.shk_state_asof, items.shk_late_rows, items.shk_state_intervals,
    items.shk_sessions, items.shk_daily_snapshot, items.shk_top_items, items.shk_daily_items_approx,
    items.shk_dwell_quantiles_approx, writeoffs.dq_missing_summary, writeoffs.writeoff_state_asof,
    writeoffs.writeoff_name_variants, writeoffs.dq_daily_uniq_approx, loss.loss_mart_read_final,
    loss.loss_mart_changes, loss.loss_mart_json_records, loss.lost_with_last_move,
    offices.office_msg_parse, offices.office_any_join, offices.office_latest_status,
    offices.office_wh_moves, topics.topic_offset_gaps, topics.topic_replay_decode,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _nodes(explained: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", explained, re.M))


def test_profile_scans_once_with_bounds_pushed(spark, sf0001):
    df = writeoffs.dq_report(writeoffs.writeoffs(spark, sf0001), "2024-06-01", "2024-07-01")
    explained = _formatted(df)
    assert _nodes(explained, "Scan parquet") == 1
    assert "GreaterThanOrEqual(dt_last,2024-06-01" in explained
    assert "LessThan(dt_last,2024-07-01" in explained


def test_history_uses_one_exchange_without_heavy_keys(spark, sf0001):
    explained = _formatted(items.versions_with_next(items.moves(spark, sf0001)))
    assert _nodes(explained, "Exchange") == 1
    assert _nodes(explained, "BroadcastExchange") == 0


def test_events_are_not_sorted_to_meet_their_writeoff(spark, sf0001):
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables that are too large to broadcast
    try:
        explained = _formatted(item_views.writeoff_revived_items(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert _nodes(explained, "ShuffledHashJoin") == 1
    assert _nodes(explained, "SortMergeJoin") == 0
