"""Office message parsing, validation and the any-join on hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from depotkit.operators.joins import left_any_join
from depotkit.plans import offices
from depotkit.sources.topics import ENVELOPE

# made-up payloads for the test, one per rule and edge case
PAYLOADS = [
    (b'{"office_id": 5, "wh_id": 7, "isdeleted": true, "entry": "x"}', (5, 7, True, "x"), None),
    (None, (None, None, None, None), "null_value"),
    (b"", (None, None, None, None), "empty_value"),
    (b'{"office_id": 1, "entry": "\xff\xfe"}', (None, None, None, None), "bad_utf8"),
    (b'{"office_id": 1, "wh_id": 2', (None, None, None, None), "bad_json"),
    (b'[1, 2]', (None, None, None, None), "bad_json"),
    (b'{"office_id": 1} {"office_id": 2}', (None, None, None, None), "bad_json"),
    (b'{"office_id": 3, "wh_id": "12", "isdeleted": false}', (3, None, False, None), "bad_type"),
    (b'{"office_id": 3, "isdeleted": "yes"}', (3, None, None, None), "bad_type"),
    (b'{"office_id": 3, "entry": 17}', (3, None, None, None), "bad_type"),
    (b'{"office_id": "3"}', (None, None, None, None), "bad_type"),
    (b'{"wh_id": 4}', (None, 4, None, None), "missing_key"),
    (b'{"office_id": null, "wh_id": 4}', (None, 4, None, None), "missing_key"),
    (b'{"office_id": -1}', (-1, None, None, None), "out_of_range"),
    (b'{"office_id": 9, "wh_id": 65536}', (9, 65536, None, None), "out_of_range"),
    (b'{"office_id": 9, "wh_id": -1}', (9, -1, None, None), "out_of_range"),
    (b'{"office_id": 9, "wh_id": 65535, "extra": {"a": 1}}', (9, 65535, None, None), None),
    (b'{"office_id": 3000000000, "entry": " Kaf\xc3\xa9 "}', (3000000000, None, None, " Kafé "), None),
]


def _messages(spark):
    ts = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(None, v, "office_changes", 0, i, ts, 0) for i, (v, _, _) in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_fields_and_reasons(spark):
    got = {r["offset"]: r for r in offices.parse_offices(_messages(spark)).collect()}
    for i, (_, fields, reason) in enumerate(PAYLOADS):
        r = got[i]
        assert (r["office_id"], r["wh_id"], r["isdeleted"], r["entry"]) == fields, i
        assert r["_reason"] == reason, i


def test_conform_fills_and_holds_back(spark):
    good, held = offices.conform(offices.parse_offices(_messages(spark)), keep=("offset",))
    rows = {r["offset"]: r for r in good.collect()}
    assert set(rows) == {i for i, (_, _, reason) in enumerate(PAYLOADS) if reason != "out_of_range"}
    assert rows[1]["office_id"] == 0 and rows[1]["wh_id"] == 0 and rows[1]["isdeleted"] == 0
    assert rows[0]["isdeleted"] == 1 and all(r["entry"] == "kafka" for r in rows.values())
    assert held.count() == 3


def test_any_join_keeps_rows_and_matched_nulls(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "office_id long")
    dim = spark.createDataFrame(
        [(1, dt.date(2020, 1, 2)), (1, dt.date(2020, 1, 1)), (1, None), (2, None), (2, None)],
        "office_id long, open_date date")
    one = offices.dim_one_per_key(dim).select("office_id", "open_date")
    out = left_any_join(left, one, ["office_id"], defaults={"open_date": "1970-01-01"}, matched_as="matched")
    rows = sorted(out.collect(), key=lambda r: (r["office_id"] is None, r["office_id"] or 0))
    assert len(rows) == 5
    assert [(r["office_id"], r["matched"], r["open_date"]) for r in rows] == [
        (1, True, dt.date(2020, 1, 1)), (1, True, dt.date(2020, 1, 1)), (2, True, None),
        (3, False, dt.date(1970, 1, 1)), (None, False, dt.date(1970, 1, 1))]


def test_enrichment_matches_batch_rules(spark, odd):
    from depotkit.plans.streams import office_stream_enrich
    got = office_stream_enrich(spark, odd, max_bytes=1)
    parsed = offices.parse_offices(offices.messages(spark, odd), keep=("partition", "offset"))
    good, _ = offices.conform(parsed)
    dim = offices.dim_one_per_key(offices.dimension(spark, odd)).select("office_id", "open_date")
    want = left_any_join(good, dim, ["office_id"], defaults={"open_date": "1970-01-01"}) \
        .select("office_id", "wh_id", "open_date", "isdeleted", "entry")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert got.where(F.col("entry") != "kafka").count() == 0


def test_latest_status_unmatched_and_replay(spark, tmp_path):
    from depotkit.plans import topics
    t1 = dt.datetime(2024, 6, 2, 9, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2024, 6, 2, 10, tzinfo=dt.timezone.utc)
    # made-up messages: office 1 has a timestamp tie broken by partition, then offset
    msgs = [
        (None, b'{"office_id": 1, "wh_id": 3, "isdeleted": false, "entry": "a"}', "office_changes", 0, 5, t1, 0),
        (None, b'{"office_id": 1, "wh_id": 4}', "office_changes", 1, 2, t2, 0),
        (None, b'{"office_id": 1, "wh_id": 5, "isdeleted": true}', "office_changes", 0, 9, t2, 0),
        (None, b'{"office_id": 2, "wh_id": 6}', "office_changes", 2, 1, t1, 0),
        (None, None, "office_changes", 2, 2, t1, 0),
        (None, b"", "office_changes", 2, 3, t2, 0),
        (None, b"\xff\xfe", "office_changes", 2, 4, t2, 0),
    ]
    spark.createDataFrame(msgs, ENVELOPE).write.parquet(f"{tmp_path}/office_msgs.parquet")
    spark.createDataFrame([(1, dt.date(2020, 1, 1))], "office_id long, open_date date") \
         .write.parquet(f"{tmp_path}/office_dim.parquet")
    status = {r["office_id"]: r for r in offices.office_latest_status(spark, str(tmp_path)).collect()}
    assert (status[1]["wh_id"], status[1]["isdeleted"], status[1]["entry"]) == (4, None, None)
    assert status[2]["wh_id"] == 6
    unmatched = [(r["office_id"], r["messages"]) for r in offices.office_unmatched(spark, str(tmp_path)).collect()]
    assert unmatched == [(2, 1)]
    replay = {r["offset"]: (r["payload"], r["is_empty"])
              for r in topics.topic_replay_decode(spark, str(tmp_path)).where("partition = 2").collect()}
    assert replay == {1: ('{"office_id": 2, "wh_id": 6}', False), 2: (None, True), 3: ("", False), 4: (None, False)}
