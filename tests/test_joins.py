"""The as-of lookup against a direct scan of both logs."""

import random

import pytest

from keyflux.operators import heavy_keys, lookup_as_of, lookup_current, current_table
from tests.helpers import keyed_log, plan_text


def _brute(stream, updates):
    out = []
    for s, k, v in stream:
        best = None
        for us, uk, uv in updates:
            if uk is not None and uk == k and us <= s and (best is None or us > best[0]):
                best = (us, uv)
        out.append((s, k, v, best[1] if best and k is not None else None))
    return sorted(out, key=lambda r: r[0])


def _logs(seed):
    # made-up aliases and names for the test
    rnd = random.Random(seed)
    keys = ["Night Warden", "night warden", "Ada", "Ada ", "Bo", None]
    positions = rnd.sample(range(1, 3000), 600)
    updates = [(p, rnd.choice(keys[:-1] + [None]), rnd.choice(["N1", "N2", None, "n1"])) for p in positions[:150]]
    stream = [(p, rnd.choices(keys, weights=[8, 1, 2, 1, 1, 1])[0], rnd.choice(["Teal", None, ""]))
              for p in positions[150:]]
    # shared positions: an update and an event at the same position
    stream += [(p, k, "tie") for p, k, _ in updates[:10]]
    return stream, updates


@pytest.mark.parametrize("rows_per_slice", [1, 20, 10**9])
@pytest.mark.parametrize("seed", [5, 6])
def test_lookup_as_of_matches_direct(spark, rows_per_slice, seed):
    stream, updates = _logs(seed)
    events = keyed_log(spark, stream).select("seq", "key", "value")
    got = lookup_as_of(events, keyed_log(spark, updates), heavy=heavy_keys(events, "key", rows_per_slice=rows_per_slice))
    assert sorted(((r.seq, r.key, r.value, r.name) for r in got.collect()), key=lambda r: r[0]) == _brute(stream, updates)


def test_later_updates_revise_nothing_and_deletes_hide(spark):
    updates = keyed_log(spark, [(1, "u", "Ann"), (5, "u", "Anne"), (8, "u", None), (9, "u", "Ann B")])
    stream = keyed_log(spark, [(0, "u", "a"), (1, "u", "b"), (4, "u", "c"), (5, "u", "d"), (8, "u", "e"), (10, "u", "f")])
    got = {r.seq: r.name for r in lookup_as_of(stream, updates, heavy=heavy_keys(stream, "key", rows_per_slice=1)).collect()}
    assert got == {0: None, 1: "Ann", 4: "Ann", 5: "Anne", 8: None, 10: "Ann B"}


def test_lookup_current(spark):
    updates = keyed_log(spark, [(1, "u", "Ann"), (2, "v", "Vic"), (3, "v", None), (4, None, "x")])
    stream = keyed_log(spark, [(10, "u", "a"), (11, "v", "b"), (12, None, "c")])
    table = current_table(updates).withColumnRenamed("value", "name").drop("seq")
    got = lookup_current(stream.select("seq", "key", "value"), table, "key")
    assert [(r.seq, r.name) for r in got.collect()] == [(10, "Ann")]
    assert "SinglePartition" not in plan_text(lookup_current(stream, table, "key"))
