"""Jobs without exact SQL: estimates within their stated error, the
stationary shares against a direct computation, components against a
union-find."""

import numpy as np
import pytest

from depotkit.plans import items, writeoffs
from tests.oracle import duck


def test_daily_items_within_two_percent(spark, sf001):
    got = {r["day"]: r["items_est"] for r in items.shk_daily_items_approx(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT CAST(timezone('UTC', dt) AS DATE), count(DISTINCT shk_id) FROM shk_moves GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.02 * n


def test_dq_uniq_within_two_percent(spark, sf001):
    got = writeoffs.dq_daily_uniq_approx(spark, sf001).toPandas().set_index("dt_date")
    cols = writeoffs.UNIQ_COLUMNS
    sql = ("SELECT CAST(timezone('UTC', dt_last) AS DATE) AS d, "
           + ", ".join(f"count(DISTINCT {c}) AS {c}" for c in cols)
           + " FROM shk_writeoffs WHERE dt_last >= TIMESTAMPTZ '2024-06-01 00:00:00+00'"
           " AND dt_last < TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY 1")
    exact = duck(sf001).execute(sql).df().set_index("d")
    assert len(got) == len(exact)
    for d, row in exact.iterrows():
        for c in cols:
            assert abs(got.loc[d.date() if hasattr(d, "date") else d, f"uniq_{c}"] - row[c]) <= 0.02 * row[c]


def test_dwell_quantiles_rank_error(spark, sf001):
    got = {r["state_id"]: r for r in items.shk_dwell_quantiles_approx(spark, sf001).collect()}
    visits = duck(sf001).execute(f"""
        SELECT state_id, epoch(valid_to) - epoch(valid_from) AS s FROM ({items.STATE_INTERVALS_SQL})
        WHERE valid_to IS NOT NULL""").df()
    for state, grp in visits.groupby("state_id"):
        v = np.sort(grp["s"].to_numpy())
        n = len(v)
        assert got[state]["visits"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            est = got[state][name]
            ranks = np.nonzero(v == est)[0] + 1
            assert len(ranks) > 0, "estimate must be an actual visit length"
            assert np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def test_stationary_shares(spark, sf0001):
    got = {r["state_id"]: r["share"] for r in items.shk_transition_stationary(spark, sf0001).collect()}
    con = duck(sf0001)
    pairs = con.execute(f"""SELECT state_id, to_state FROM (
        SELECT *, lead(state_id) OVER (PARTITION BY shk_id ORDER BY dt) AS to_state
        FROM ({items.VERSIONS_SQL}))""").fetchall()
    states = sorted({a for a, _ in pairs} | {b for _, b in pairs if b is not None})
    ix = {s: i for i, s in enumerate(states)}
    p = np.zeros((len(states), len(states)))
    for a, b in pairs:
        if b is not None:
            p[ix[a], ix[b]] += 1
    for i in range(len(states)):
        p[i] = p[i] / p[i].sum() if p[i].sum() else np.eye(len(states))[i]
    lazy = (np.eye(len(states)) + p) / 2
    share = np.full(len(states), 1 / len(states))
    for _ in range(1_000_000):
        nxt = share @ lazy
        done = np.max(np.abs(nxt - share)) < 1e-12
        share = nxt
        if done:
            break
    assert set(got) == set(states)
    assert abs(sum(got.values()) - 1) < 1e-9
    for s in states:
        assert got[s] == pytest.approx(share[ix[s]], abs=1e-9)


def test_components_match_union_find(spark, odd):
    got = {r["shk_id"]: r["component"] for r in writeoffs.writeoff_item_components(spark, odd).collect()}
    pairs = duck(odd).execute("""
        SELECT shk_id, tare_id FROM shk_writeoffs WHERE shk_id > 0 AND tare_id > 0
        UNION ALL SELECT shk_id, tare_id FROM lost_shk WHERE shk_id > 0 AND tare_id > 0""").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, t in pairs:
        a, b = find(("i", s)), find(("t", t))
        if a != b:
            parent[a] = b
    groups = {}
    for s, _ in pairs:
        groups.setdefault(find(("i", s)), set()).add(s)
    want = {s: min(g) for g in groups.values() for s in g}
    assert got == want


def test_empty_log_gives_empty_results(spark, sf0001, tmp_path):
    data = str(tmp_path)
    spark.read.parquet(f"{sf0001}/shk_moves.parquet").limit(0).write.parquet(f"{data}/shk_moves.parquet")
    assert items.shk_transition_stationary(spark, data).count() == 0
    assert items.shk_state_intervals(spark, data).count() == 0
    assert items.shk_sessions(spark, data).count() == 0
    assert items.shk_current_counts(spark, data).count() == 0


def test_empty_log_through_streams(spark, sf0001, tmp_path):
    from depotkit.plans import streams
    data = str(tmp_path)
    spark.read.parquet(f"{sf0001}/shk_moves.parquet").limit(0).write.parquet(f"{data}/shk_moves.parquet")
    assert streams.shk_buffer_flush(spark, data).count() == 0
    assert streams.shk_stream_hourly_counts(spark, data).count() == 0
    assert streams.shk_incremental_view(spark, data).count() == 0
