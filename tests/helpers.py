"""Small helpers to build logs inside tests and compare results."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from keyflux.sources import LOG_SCHEMA

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def log(spark, rows, start=1, key=None):
    """A log from values (or (key, value) pairs), positions from ``start``."""
    out = []
    for i, r in enumerate(rows):
        k, v = (r if isinstance(r, tuple) else (key, r))
        out.append((start + i, T0 + dt.timedelta(minutes=i), k, v))
    return spark.createDataFrame(out, LOG_SCHEMA)


def keyed_log(spark, rows):
    """A log from explicit (seq, key, value) triples."""
    return spark.createDataFrame([(s, T0 + dt.timedelta(seconds=s), k, v) for s, k, v in rows], LOG_SCHEMA)


def bag(df_or_rows):
    rows = df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows
    return Counter(tuple(r) for r in rows)


def plan_text(df, mode: str = "formatted") -> str:
    """The text ``explain`` prints, as a string."""
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
