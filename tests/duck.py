"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["station_log", "call_lines", "login_events", "text_lines", "kafka_records", "phone_book",
          "pair_feeds", "sensor_readings"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[dict]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    return table.column_names, table.to_pylist()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def _sorted(rows, cols):
    out = [tuple(_norm(r[c]) for c in cols) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(df, sql: str, data_dir: str) -> None:
    cols = list(df.columns)
    want_cols, want = duck_rows(sql, data_dir)
    assert want_cols == cols
    got = _sorted([r.asDict() for r in df.collect()], cols)
    exp = _sorted(want, cols)
    if got != exp:
        only_got = set(got) - set(exp)
        only_exp = set(exp) - set(got)
        raise AssertionError(f"{len(got)} vs {len(exp)} rows; only Spark: {list(only_got)[:3]}; "
                             f"only DuckDB: {list(only_exp)[:3]}")
