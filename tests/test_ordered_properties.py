"""Property check: sliced scans equal a plain per-key scan on random input
with skewed keys, ties and repeated rows."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from depotkit.operators.ordered import lead_within, running_within, slice_keys

rows = st.lists(st.tuples(st.sampled_from([1, 1, 1, 1, 2, 3]),   # key 1 is hot
                          st.integers(0, 30),                     # order value, ties likely
                          st.integers(-5, 5)),                    # payload
                min_size=1, max_size=60)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, slice_rows=st.sampled_from([1, 3, 10, 1000]))
def test_sliced_scans_match_pandas(spark, data, slice_rows):
    df = spark.createDataFrame([(k, t, v, i) for i, (k, t, v) in enumerate(data)],
                               "k long, t long, v long, i long")
    order = ["t", "i"]
    sliced = slice_keys(df, ["k"], order, slice_rows=slice_rows)
    out = lead_within(sliced, ["k"], order, ["v"])
    out = running_within(sliced.with_df(out.drop("_has_next")), ["k"], order, "v", "run", how="max")
    got = out.select("i", "next_v", "run").toPandas().set_index("i").sort_index()
    pdf = pd.DataFrame(data, columns=["k", "t", "v"]).rename_axis("i").reset_index()
    pdf = pdf.sort_values(["k", "t", "i"])
    g = pdf.groupby("k")
    pdf["next_v"] = g["v"].shift(-1)
    pdf["run"] = g["v"].transform(lambda s: s.cummax().shift(1))
    want = pdf.set_index("i").sort_index()[["next_v", "run"]]
    pd.testing.assert_frame_equal(got.astype("float64"), want.astype("float64"), check_names=False)
