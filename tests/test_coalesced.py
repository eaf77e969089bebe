"""Coalesced daily counts against a direct replay of the log, day by day."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from keyflux.plans import colour_counts, favourite_colours
from keyflux.sources import read_log


def _pairs(value):
    if value is None or ":" not in value:
        return None
    fields = value.rstrip(":").split(":")
    return (fields[0], fields[1]) if len(fields) >= 2 else None


def _brute_favourites(rows):
    """Per day: users hold the colour of their highest-position record stamped
    that day or earlier; a day reports the colours it touched."""
    records = {}
    for seq, ts, value in rows:
        p = _pairs(value)
        if p:
            records[seq] = (ts.astimezone(dt.timezone.utc).date(), p[0], p[1])
    days = sorted({d for d, _, _ in records.values()})
    best, out, before = {}, {}, Counter()
    by_day = defaultdict(list)
    for seq, (d, u, c) in records.items():
        by_day[d].append((seq, u, c))
    for d in days:
        touched = set()
        for seq, u, c in by_day[d]:
            touched.add(c)
            if u not in best or seq > best[u][0]:
                best[u] = (seq, c)
        now = Counter(c for _, c in best.values())
        for c in set(now) | set(before):
            if now[c] != before[c]:
                touched.add(c)
        for c in touched:
            out[(d, c)] = now[c]
        before = now
    return out


def test_favourite_coalesced_daily_matches_replay(spark, data_root):
    path = os.path.join(data_root, "odd", "choice_events.parquet")
    table = pq.read_table(path, columns=["seq", "ts", "value"]).to_pylist()
    rows = {(r["seq"], r["ts"], r["value"]) for r in table}
    got = {(r.period, r.key): r.n for r in favourite_colours.coalesced(read_log(spark, path)).collect()}
    assert got == _brute_favourites(rows)


def test_colour_coalesced_daily_last_equals_totals(spark, data_root):
    log = read_log(spark, os.path.join(data_root, "sf0.001", "colour_events.parquet"))
    rows = colour_counts.coalesced(log).collect()
    last = {}
    for r in sorted(rows, key=lambda r: r.period):
        assert r.key not in last or r.n > last[r.key]
        last[r.key] = r.n
    assert last == {r.key: r.n for r in colour_counts.totals(log).collect()}


def test_coalescing_on_short_intervals(spark, data_root):
    """A five-second commit interval: per key, totals rise strictly from one
    interval to the next and end at the key's total."""
    from pyspark.sql import functions as F
    log = read_log(spark, os.path.join(data_root, "sf0.001", "colour_events.parquet"))
    rows = colour_counts.coalesced(log, period=F.window("ts", "5 seconds")).collect()
    last = {}
    for r in sorted(rows, key=lambda r: r.period.start):
        assert r.key not in last or r.n > last[r.key]
        last[r.key] = r.n
    assert last == {r.key: r.n for r in colour_counts.totals(log).collect()}
