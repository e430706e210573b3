"""Profile sentinels on hand-made write-off rows (values made up for the test)."""

import datetime as dt

from depotkit.plans import writeoffs

UTC = dt.timezone.utc
COLS = ("dt_last timestamp, shk_id long, wbsticker_id long, employee_id long, state_id string, "
        "place_cod long, wh_id long, tare_id long, employee_id_writeoff long, wh_id_writeoff long, "
        "lostreason_id long, employee_name string, place_name string, wh_name string, "
        "employee_name_writeoff string, wh_name_writeoff string")


def row(ts, shk, state, reason, name):
    return (ts, shk, 1, 1, state, 1, 1, 1, 1, 1, reason, name, "p", "w", "e", "h")


def test_sentinels_nulls_copies_and_bounds(spark, tmp_path):
    d1 = dt.datetime(2024, 6, 3, 10, tzinfo=UTC)
    rows = [
        row(d1, 5, "WOF", 0, "Ann"),
        row(d1, 5, "WOF", 0, "Ann"),          # exact copy: counts again
        row(d1, 0, "", -1, ""),               # 0 id, '' state, -1 reason, '' name
        row(d1, -3, " ", None, " "),          # negative id, a space is not ''
        row(d1, None, None, 0, "Bo"),         # NULLs are neither values nor sentinels
        row(dt.datetime(2024, 6, 1, tzinfo=UTC), 7, "WOF", 1, "Cy"),     # first instant in range
        row(dt.datetime(2024, 7, 1, tzinfo=UTC), 8, "WOF", 1, "Di"),     # first instant out of range
        row(dt.datetime(2024, 5, 31, 23, 59, 59, tzinfo=UTC), 9, "WOF", 1, "Ed"),  # before the range
    ]
    spark.createDataFrame(rows, COLS).write.parquet(f"{tmp_path}/shk_writeoffs.parquet")
    got = {r["dt_date"]: r for r in writeoffs.dq_daily_report(spark, str(tmp_path)).collect()}
    assert set(got) == {dt.date(2024, 6, 1), dt.date(2024, 6, 3)}
    day = got[dt.date(2024, 6, 3)]
    assert (day["qty_shk"], day["uniq_shk_id"], day["qty_null_shk_id"]) == (4, 3, 2)
    assert (day["qty_state_id"], day["uniq_state_id"], day["qty_none_state_id"]) == (4, 3, 1)
    assert day["qty_none_lostreason_id"] == 3
    assert day["qty_none_employee_name"] == 1
    assert (day["qty_wh_id"], day["uniq_wh_id"], day["qty_null_wh_id"]) == (5, 1, 0)
    summary = {r["column_name"]: (r["nulls"], r["markers"], r["present"])
               for r in writeoffs.dq_missing_summary(spark, str(tmp_path)).collect()}
    assert summary["shk_id"] == (1, 2, 5)
    assert summary["state_id"] == (1, 1, 6)
    assert summary["lostreason_id"] == (1, 3, 4)
    assert summary["employee_name"] == (0, 1, 7)


def test_null_as_missing_option(spark):
    from pyspark.sql import functions as F

    from depotkit.operators.profile import dq_profile
    df = spark.createDataFrame([(1, None, None), (1, 0, ""), (1, 5, "x")], "d int, shk_id long, state_id string")
    spec = [("shk_id", "id"), ("state_id", "code")]
    plain = dq_profile(df, F.col("d"), "d", spec).collect()[0]
    with_nulls = dq_profile(df, F.col("d"), "d", spec, null_is_missing=True).collect()[0]
    assert (plain["qty_null_shk_id"], plain["qty_none_state_id"]) == (1, 1)
    assert (with_nulls["qty_null_shk_id"], with_nulls["qty_none_state_id"]) == (2, 2)
