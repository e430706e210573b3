"""Property check of strict message parsing on generated JSON payloads
(all payloads are made up for the test)."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from depotkit.plans import offices
from depotkit.sources.topics import ENVELOPE

MISSING = object()
values = st.one_of(st.just(MISSING), st.none(), st.booleans(), st.integers(-2**40, 2**40),
                   st.floats(allow_nan=False, allow_infinity=False, width=32),
                   st.text(max_size=8), st.lists(st.integers(), max_size=2))
payloads = st.fixed_dictionaries({k: values for k in offices.OFFICE_FIELDS},
                                 optional={"extra": st.text(max_size=5)})


def expected(obj):
    def typed(v, kind):
        if kind == "integer":
            return v if isinstance(v, int) and not isinstance(v, bool) else None
        if kind == "boolean":
            return v if isinstance(v, bool) else None
        return v if isinstance(v, str) else None

    fields = {k: typed(obj.get(k), t) for k, t in offices.OFFICE_FIELDS.items()}
    bad = any(k in obj and obj[k] is not None and typed(obj[k], t) is None
              for k, t in offices.OFFICE_FIELDS.items())
    if bad:
        reason = "bad_type"
    elif fields["office_id"] is None:
        reason = "missing_key"
    elif fields["office_id"] < 0 or (fields["wh_id"] is not None and not 0 <= fields["wh_id"] <= 65535):
        reason = "out_of_range"
    else:
        reason = None
    return fields, reason


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(payloads, min_size=1, max_size=40))
def test_parsed_fields_follow_json_types(spark, objs):
    objs = [{k: v for k, v in o.items() if v is not MISSING} for o in objs]
    ts = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(None, json.dumps(o, ensure_ascii=False).encode("utf-8"), "office_changes", 0, i, ts, 0)
            for i, o in enumerate(objs)]
    got = {r["offset"]: r for r in offices.parse_offices(spark.createDataFrame(rows, ENVELOPE)).collect()}
    for i, o in enumerate(objs):
        fields, reason = expected(o)
        r = got[i]
        assert {k: r[k] for k in offices.OFFICE_FIELDS} == fields, o
        assert r["_reason"] == reason, o
