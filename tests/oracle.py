"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["shk_moves", "shk_current", "office_msgs", "office_dim", "lost_shk",
          "shk_writeoffs", "loss_mart_runs", "loss_sync_target", "loss_sync_calls", "office_dim_loads",
          "office_csv"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("ts", dt.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, bool):
        return ("n", float(v))
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if hasattr(v, "item"):
        return _cell(v.item())
    return ("s", str(v))


def rows(df: pd.DataFrame) -> list[tuple]:
    cols = list(df.columns)
    out = [tuple(_cell(r[c]) for c in cols) for r in df.to_dict("records")]
    return sorted(out, key=lambda t: tuple((x is None, repr(x)) for x in t))


def _close(a, b, rel: float) -> bool:
    if a == b:
        return True
    if a is None or b is None or a[0] != b[0]:
        return False
    if a[0] == "n":
        return abs(a[1] - b[1]) <= rel * max(1.0, abs(a[1]), abs(b[1]))
    return False


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-9) -> int:
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows
    (columns by name; numbers within ``rel``). Returns the row count."""
    got = spark_df.toPandas()
    con = duck(data_dir)
    want = con.execute(sql).df()
    missing = set(got.columns) - set(want.columns)
    assert not missing, f"columns absent from SQL result: {missing}"
    want = want[list(got.columns)]
    a, b = rows(got), rows(want)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    for x, y in zip(a, b):
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"row differs:\n spark {x}\n sql   {y}"
    return len(a)
