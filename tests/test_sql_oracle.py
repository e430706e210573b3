"""Each job equals its reference SQL (DuckDB over the same Parquet files),
on the small tables and on the copy with NULLs, repeated rows and keys."""

import pytest

from depotkit.plans import item_views, items, loss, office_loads, offices, topics, writeoffs
from tests.oracle import assert_same

CASES = [
    (items.shk_current_state, items.CURRENT_STATE_SQL),
    (items.shk_current_read_final, items.CURRENT_READ_FINAL_SQL),
    (items.shk_current_merge, items.CURRENT_MERGE_SQL),
    (items.shk_current_counts, items.CURRENT_COUNTS_SQL),
    (items.shk_state_asof, items.STATE_ASOF_SQL),
    (items.shk_stale_items, items.STALE_ITEMS_SQL),
    (items.shk_log_dedup, items.LOG_DEDUP_SQL),
    (items.shk_moves_quarantine, items.MOVES_QUARANTINE_SQL),
    (items.shk_load_lag_hourly, items.LOAD_LAG_HOURLY_SQL),
    (items.shk_late_rows, items.LATE_ROWS_SQL),
    (items.shk_daily_state_counts, items.DAILY_STATE_COUNTS_SQL),
    (items.shk_top_items, items.TOP_ITEMS_SQL),
    (items.shk_state_intervals, items.STATE_INTERVALS_SQL),
    (items.shk_state_dwell, items.STATE_DWELL_SQL),
    (items.shk_transition_counts, items.TRANSITION_COUNTS_SQL),
    (items.shk_sessions, items.SESSIONS_SQL),
    (items.shk_daily_snapshot, items.DAILY_SNAPSHOT_SQL),
    (writeoffs.dq_daily_report, writeoffs.DQ_DAILY_REPORT_SQL),
    (writeoffs.dq_hourly_profile, writeoffs.DQ_HOURLY_PROFILE_SQL),
    (writeoffs.dq_missing_summary, writeoffs.DQ_MISSING_SUMMARY_SQL),
    (writeoffs.writeoff_exact_copies, writeoffs.WRITEOFF_EXACT_COPIES_SQL),
    (writeoffs.writeoff_employee_summary, writeoffs.WRITEOFF_EMPLOYEE_SUMMARY_SQL),
    (writeoffs.writeoff_name_variants, writeoffs.WRITEOFF_NAME_VARIANTS_SQL),
    (writeoffs.writeoff_top_wh_daily, writeoffs.WRITEOFF_TOP_WH_DAILY_SQL),
    (writeoffs.writeoff_state_asof, writeoffs.WRITEOFF_STATE_ASOF_SQL),
    (loss.loss_mart_refresh, loss.LOSS_MART_REFRESH_SQL),
    (loss.loss_mart_read_final, loss.LOSS_MART_READ_FINAL_SQL),
    (loss.loss_mart_daily_last, loss.LOSS_MART_DAILY_LAST_SQL),
    (loss.loss_mart_changes, loss.LOSS_MART_CHANGES_SQL),
    (loss.loss_mart_sync, loss.LOSS_MART_SYNC_SQL),
    (loss.loss_reason_share, loss.LOSS_REASON_SHARE_SQL),
    (loss.lost_with_last_move, loss.LOST_WITH_LAST_MOVE_SQL),
    (loss.lost_state_mismatch, loss.LOST_STATE_MISMATCH_SQL),
    (loss.lost_tare_groups, loss.LOST_TARE_GROUPS_SQL),
    (loss.lost_writeoff_reconcile, loss.LOST_WRITEOFF_RECONCILE_SQL),
    (offices.office_dim_one_per_key, offices.OFFICE_DIM_ONE_PER_KEY_SQL),
    (offices.office_dim_conflicts, offices.OFFICE_DIM_CONFLICTS_SQL),
    (loss.loss_mart_run_audit, loss.LOSS_MART_RUN_AUDIT_SQL),
    (offices.office_msg_parse, offices.OFFICE_MSG_PARSE_SQL),
    (offices.office_any_join, offices.OFFICE_ANY_JOIN_SQL),
    (offices.office_unmatched, offices.OFFICE_UNMATCHED_SQL),
    (offices.office_wh_moves, offices.OFFICE_WH_MOVES_SQL),
    (offices.office_daily_deletions, offices.OFFICE_DAILY_DELETIONS_SQL),
    (offices.office_latest_status, offices.OFFICE_LATEST_STATUS_SQL),
    (offices.office_msg_quarantine, offices.OFFICE_MSG_QUARANTINE_SQL),
    (offices.office_msg_conform, offices.OFFICE_MSG_CONFORM_SQL),
    (offices.office_dim_load, offices.OFFICE_DIM_LOAD_SQL),
    (topics.topic_partition_stats, topics.TOPIC_PARTITION_STATS_SQL),
    (topics.topic_offset_gaps, topics.TOPIC_OFFSET_GAPS_SQL),
    (topics.topic_duplicate_payloads, topics.TOPIC_DUPLICATE_PAYLOADS_SQL),
    (topics.topic_replay_decode, topics.TOPIC_REPLAY_DECODE_SQL),
    (topics.tare_topic_round_trip, topics.TARE_TOPIC_ROUND_TRIP_SQL),
    (item_views.shk_state_asof_many, item_views.STATE_ASOF_MANY_SQL),
    (item_views.shk_current_audit, item_views.CURRENT_AUDIT_SQL),
    (item_views.shk_item_card, item_views.ITEM_CARD_SQL),
    (item_views.shk_log_read_through, item_views.LOG_READ_THROUGH_SQL),
    (item_views.writeoff_revived_items, item_views.WRITEOFF_REVIVED_ITEMS_SQL),
    (loss.loss_mart_gaps, loss.LOSS_MART_GAPS_SQL),
    (loss.loss_mart_hourly_run, loss.LOSS_MART_HOURLY_RUN_SQL),
    (loss.loss_sync_receive, loss.LOSS_SYNC_RECEIVE_SQL),
    (office_loads.office_csv_load, office_loads.OFFICE_CSV_LOAD_SQL),
    (office_loads.office_dim_changes, office_loads.OFFICE_DIM_CHANGES_SQL),
    (office_loads.office_enrich_asof, office_loads.OFFICE_ENRICH_ASOF_SQL),
    (office_loads.office_history, office_loads.OFFICE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("tables", ["odd", "sf0001"])
def test_matches_sql(spark, job, sql, tables, request):
    data_dir = request.getfixturevalue(tables)
    assert_same(job(spark, data_dir), sql, data_dir)
