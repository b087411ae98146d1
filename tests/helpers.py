"""Shared test utilities: DuckDB reference runs and frame comparison."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb
import pandas as pd

from kestrel.schemas import TABLE_SCHEMAS

TABLES = list(TABLE_SCHEMAS)


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con.execute(sql).df()


def _cell(v):
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(v.tolist() if hasattr(v, "tolist") else v)
    return v


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, dt.date)).any():
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(_cell)
    cols = list(out.columns)
    return out.sort_values(cols, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)


def assert_same(spark_df: pd.DataFrame, ref: pd.DataFrame) -> None:
    ref = ref[list(spark_df.columns)]
    a, b = normalize(spark_df), normalize(ref)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from the reference"
    pd.testing.assert_frame_equal(a, b, check_dtype=False, check_exact=False, rtol=1e-9)


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)


def message_rows(payloads, start="2026-05-04T10:00:00", step_ms=1000, partition=0):
    """Event messages for payload dicts or raw strings, arriving in list order."""
    base = ts(start)
    rows = []
    for i, p in enumerate(payloads):
        text = p if (p is None or isinstance(p, str)) else json.dumps(p)
        rows.append((i, partition, base + dt.timedelta(milliseconds=i * step_ms), text))
    return rows


def tables_subdir(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, name)
