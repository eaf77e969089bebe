"""Run check SQL in DuckDB over the same Parquet tables and compare
results with a Spark DataFrame as multisets of rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = ["colour_events", "choice_events", "hero_updates", "hero_colour_events",
          "hero_lines", "palette", "count_topic", "choice_topic", "sentence_topic"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def compare(df, data_dir: str, sql: str) -> str | None:
    """None when equal, else a short description of the difference."""
    want_cols, want = duck(data_dir, sql)
    got_cols = df.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        return f"columns {got_cols} != {want_cols}"
    got = Counter(spark_rows(df))
    exp = Counter(tuple(_norm(v) for v in r) for r in want)
    if got == exp:
        return None
    extra, missing = got - exp, exp - got
    return (f"{sum(got.values())} rows vs {sum(exp.values())}; "
            f"extra {list(extra.items())[:3]} missing {list(missing.items())[:3]}")
