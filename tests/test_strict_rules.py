"""Slicing of heavy keys and strict parsing, on rows made up to be awkward."""

import os
import time

from pyspark.sql import functions as F

from depotkit.functions.json import with_json_fields
from depotkit.operators.ordered import SLICE, slice_keys
from depotkit.plans.items import STATE_CODE
from depotkit.plans.writeoffs import clean_name
from depotkit.streaming.batches import file_stream


def test_far_off_times_do_not_gather_a_heavy_key_in_one_slice(spark):
    df = spark.range(50000).select(F.lit(1).alias("k"), F.when(F.col("id") < 5, F.col("id") * 10 ** 15)
                                   .otherwise(F.col("id")).alias("t"))
    sliced = slice_keys(df, ["k"], ["t"], slice_rows=5000)
    sizes = [r["count"] for r in sliced.df.groupBy(SLICE).count().collect()]
    assert sliced.heavy and sum(sizes) == 50000 and max(sizes) < 12000


def test_one_shared_time_and_a_far_row(spark):
    df = spark.range(3000).select(F.lit(1).alias("k"), F.when(F.col("id") == 0, F.lit(10 ** 17)).otherwise(5).alias("t"))
    assert slice_keys(df, ["k"], ["t"], slice_rows=1000).df.count() == 3000


def test_text_after_a_closed_object_is_not_one_document(spark):
    good = '{"a": 1}'
    texts = [good, good + ', "end"] junk', good + ', "␞-end-of-payload"] x', good + good, "[1]", '{"a": 1', good + ", 2"]
    df = spark.createDataFrame([(k, bytearray(t.encode())) for k, t in enumerate(texts)], "k int, value binary")
    rows = with_json_fields(df, "value", {"a": "integer"}, ["k"]).where("_obj IS NOT NULL").collect()
    assert [r["k"] for r in rows] == [0]


def test_state_codes_and_folded_names(spark):
    df = spark.createDataFrame([("ABC",), ("ABC\n",), ("ABCD",), ("abc",)], "s string")
    assert [r["s"] for r in df.where(F.col("s").rlike(STATE_CODE)).collect()] == ["ABC"]
    names = ["Straße", " STRASSE ", "ΟΔΟΣ", "οδος", "οδοσ", "ırmak", "irmak", "STRAẞE"]
    folded = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(clean_name("n")).collect()]
    assert folded[0] == folded[1] == folded[7] and folded[2] == folded[3] == folded[4] and folded[5] != folded[6]


def test_a_file_that_lands_late_is_read(spark, tmp_path):
    landing, found = tmp_path / "landing", []

    def run():
        query = (file_stream(spark, str(landing), spark.range(1).schema).writeStream
                 .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True)
                 .foreachBatch(lambda b, _: found.extend(r["id"] for r in b.collect())).start())
        query.awaitTermination()

    spark.range(0, 3).coalesce(1).write.parquet(str(landing))
    run()
    spark.range(3, 6).coalesce(1).write.mode("append").parquet(str(landing))
    newest = max(landing.glob("*.parquet"), key=os.path.getmtime)
    os.utime(newest, (time.time() - 10 * 86400,) * 2)
    run()
    assert sorted(found) == list(range(6))
