"""Day and hour buckets are UTC whatever the session time zone."""

import pytest
from pyspark.sql import functions as F

from depotkit.plans import items, loss, offices, streams, writeoffs


def _canon(df):
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "timestamp"
            else F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("job", [items.shk_daily_state_counts, items.shk_load_lag_hourly,
                                 writeoffs.dq_hourly_profile, offices.office_daily_deletions,
                                 loss.loss_mart_daily_last, streams.dq_stream_profile])
def test_same_result_in_any_session_zone(spark, sf0001, job):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _canon(job(spark, sf0001))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        other = _canon(job(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == other
