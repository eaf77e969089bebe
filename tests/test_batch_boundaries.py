"""Live counters read back after all input equal the batch replay, whatever
the batch boundaries and arrival order."""

import random

import pytest
from pyspark.sql import functions as F

from keyflux.functions import decode_long
from keyflux.plans import colour_counts, favourite_colours
from keyflux.sources import LOG_SCHEMA, stream_log
from keyflux.streaming import latest_updates, read_batches, start_colour_counter, start_favourite_counter
from tests.helpers import bag, keyed_log

# made-up users and colours for the test
USERS = ["Night Warden", "night warden", "Ada", "Ada ", "", "Bo"]
COLOURS = ["Teal", "teal", "Azure", " Azure", "", "Rosé"]


def _choices(rnd, n=250):
    rows = []
    for seq in rnd.sample(range(1, 10_000), n):
        kind = rnd.random()
        if kind < 0.05:
            value = None
        elif kind < 0.1:
            value = rnd.choice(["plain", "", "u:", "::", ":"])
        else:
            value = f"{rnd.choices(USERS, weights=[6, 1, 2, 1, 1, 1])[0]}:{rnd.choice(COLOURS)}"
            if rnd.random() < 0.1:
                value += ":extra"
        rows.append((seq, "k", value))
    rows += rnd.sample(rows, 12)  # copies, delivered again later
    rnd.shuffle(rows)
    return rows


def _run(spark, scratch, rows, batches, start):
    cuts = sorted(random.Random(len(rows)).sample(range(1, len(rows)), batches - 1))
    for part in (rows[i:j] for i, j in zip([0] + cuts, cuts + [len(rows)])):
        keyed_log(spark, part).write.mode("append").parquet(f"{scratch}/in")
    for q in start(stream_log(spark, f"{scratch}/in", LOG_SCHEMA, max_files_per_trigger=1)):
        q.awaitTermination()
    topic = read_batches(spark, f"{scratch}/topic").select("batch_id", "key", decode_long("value").alias("n"))
    return latest_updates(topic, "key", ["n"])


@pytest.mark.parametrize("seed,batches", [(1, 2), (2, 5)])
def test_live_member_counts_equal_replay(spark, scratch, seed, batches):
    rows = _choices(random.Random(seed))
    got = _run(spark, scratch, rows, batches, lambda s: list(
        start_favourite_counter(s, f"{scratch}/topic", f"{scratch}/q", f"{scratch}/cp")))
    assert bag(got) == bag(favourite_colours.totals(keyed_log(spark, rows)))
    assert all(r.n >= 0 for r in got.collect())


@pytest.mark.parametrize("seed,batches", [(3, 4)])
def test_live_occurrence_counts_equal_replay(spark, scratch, seed, batches):
    rnd = random.Random(seed)
    rows = [(s, None, c) for s, _, c in _choices(rnd)]
    rows = [(s, k, None if v is None else v.split(":")[-1]) for s, k, v in rows]
    got = _run(spark, scratch, rows, batches, lambda s: list(
        start_colour_counter(s, f"{scratch}/topic", f"{scratch}/q", f"{scratch}/cp")))
    assert bag(got) == bag(colour_counts.totals(keyed_log(spark, rows)))
    assert read_batches(spark, f"{scratch}/q").select("seq").distinct().count() == \
        keyed_log(spark, rows).filter(F.col("value").isNull()).select("seq").distinct().count()
