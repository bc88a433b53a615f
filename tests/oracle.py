"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("payments", "sensor_readings", "sensor_messages", "sprints", "risk_alerts", "agent_events", "staged_files")


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(v).value // 1000
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).value // 1000
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.floating):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    return v


def _normal(frame: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(frame)))
    for c in frame.columns:
        values = [_cell(v) for v in frame[c].astype(object).tolist()]
        if values and all(v is None or (isinstance(v, (int, float)) and not isinstance(v, bool)) for v in values) and any(isinstance(v, float) for v in values):
            out[c] = pd.Series([np.nan if v is None else float(v) for v in values], dtype="float64")
        else:
            out[c] = pd.Series(values, dtype="object")
    return out


def _key_cell(v) -> str:
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return "\x00"
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
        return repr(int(v))
    if isinstance(v, float):
        return format(v, ".6e")
    return repr(v)


def _sort_key(frame: pd.DataFrame) -> pd.DataFrame:
    keys = pd.DataFrame(index=frame.index)
    for c in frame.columns:
        keys[c] = frame[c].map(_key_cell)
    return keys


def assert_same(spark_df, expected: pd.DataFrame, columns: list[str] | None = None, rtol: float = 1e-9, atol: float = 1e-9):
    got = spark_df.toPandas()
    columns = columns or list(got.columns)
    assert list(got.columns) == columns, (list(got.columns), columns)
    assert sorted(expected.columns) == sorted(columns), (list(expected.columns), columns)
    g = _normal(got[columns])
    e = _normal(expected[columns])
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    g = g.iloc[_sort_key(g).sort_values(columns).index].reset_index(drop=True)
    e = e.iloc[_sort_key(e).sort_values(columns).index].reset_index(drop=True)
    for c in columns:
        a, b = g[c], e[c]
        if a.dtype == "float64" or b.dtype == "float64":
            af = pd.to_numeric(a, errors="coerce").astype(float)
            bf = pd.to_numeric(b, errors="coerce").astype(float)
            ok = np.isclose(af, bf, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"column {c}: first mismatch at {np.where(~ok)[0][:5]}: {af[~ok].head().tolist()} vs {bf[~ok].head().tolist()}"
        else:
            bad = [i for i in range(len(a)) if a[i] != b[i]]
            assert not bad, f"column {c}: {len(bad)} mismatches, first {[(a[i], b[i]) for i in bad[:5]]}"
