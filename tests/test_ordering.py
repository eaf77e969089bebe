"""The sliced running total and previous value against a direct computation."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyflux.operators import heavy_keys, previous_value, running_total
from keyflux.operators.ordering import SLICE, add_slice


def _rows(seed, n=400, hot_share=0.4):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(1, 50 * n), n)
    rows = []
    for s in seqs:
        k = "hot" if rnd.random() < hot_share else rnd.choice(["a", "b", "c", "d", " a", ""])
        rows.append((s, k, rnd.choice(["x", "y", "z"]), rnd.choice([1, 2, -1, 0])))
    # whole-row copies of some records
    rows += [r for r in rows if rnd.random() < 0.05]
    rnd.shuffle(rows)
    return rows


def _brute_running(rows, distinct):
    seen, out, total = set(), [], defaultdict(int)
    for s, k, v, a in sorted(set(rows) if distinct else rows):
        if distinct and (s, k) in seen:
            continue
        seen.add((s, k))
        total[k] += a
        out.append((s, k, total[k]))
    return sorted(out)


@pytest.mark.parametrize("rows_per_slice", [1, 7, 100, 10**9])
@pytest.mark.parametrize("seed", [1, 2])
def test_running_total_matches_direct(spark, rows_per_slice, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "seq long, key string, v string, a long")
    got = running_total(df, "key", "seq", amount="a", heavy=heavy_keys(df, "key", rows_per_slice=rows_per_slice), distinct_order=True)
    assert sorted((r.seq, r.key, r.n) for r in got.collect()) == _brute_running(rows, True)


def test_only_heavy_keys_are_cut(spark):
    """Slices follow from a key's own rows; other keys have none, and no extra rows."""
    rows = [(i * 10, "hot") for i in range(1000)] + [(i, "warm") for i in range(300)] + [(i, f"k{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "seq long, key string")
    heavy = heavy_keys(df, "key", rows_per_slice=100)
    assert {r.key: round(r._width, -2) for r in heavy.collect()} == {"hot": 1000, "warm": 100}
    sliced = add_slice(df, "key", "seq", heavy)
    slices = {r.key: r.n for r in sliced.filter(f"{SLICE} IS NOT NULL").groupBy("key").agg(F.countDistinct(SLICE).alias("n")).collect()}
    assert 10 <= slices.pop("hot") <= 11 and 3 <= slices.pop("warm") <= 4 and not slices
    assert heavy_keys(df, "key", rows_per_slice=1000) is None


def test_far_off_position_does_not_widen_slices(spark):
    near = spark.range(100_000).selectExpr("id AS seq", "'k' AS key")
    far = near.unionByName(near.limit(1).selectExpr("1L << 61 AS seq", "key"))
    assert all(900 <= heavy_keys(df, "key", rows_per_slice=1000).first()._width <= 1100 for df in (near, far))


@pytest.mark.parametrize("rows_per_slice", [1, 13, 10**9])
def test_previous_value_matches_direct(spark, rows_per_slice):
    rows = _rows(4)
    df = spark.createDataFrame(rows, "seq long, key string, v string, a long")
    got = previous_value(df, "key", "seq", "v", "prev", heavy=heavy_keys(df, "key", rows_per_slice=rows_per_slice), distinct_order=True, found="had")
    last, expected = {}, []
    for s, k, v, _ in sorted(set(rows)):
        expected.append((s, k, last.get(k), k in last))
        last[k] = v
    assert sorted((r.seq, r.key, r.prev, r.had) for r in got.collect()) == sorted(expected)


def test_previous_value_keeps_null_values_apart_from_first(spark):
    df = spark.createDataFrame([(1, "k", None), (2, "k", "a"), (3, "k", "b")], "seq long, key string, v string")
    got = previous_value(df, "key", "seq", "v", "prev", heavy=heavy_keys(df, "key", rows_per_slice=1), found="had")
    assert sorted((r.seq, r.prev, r.had) for r in got.collect()) == [(1, None, False), (2, None, True), (3, "a", True)]


def test_a_hot_key_is_spread_over_several_tasks(spark):
    """With 90% of the rows on one key, the sliced window still hands that
    key to several partitions, one per slice."""
    rows = [(i, "hot" if i % 10 else f"k{i}", 1) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "seq long, key string, a long")
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        heavy = heavy_keys(df, "key", rows_per_slice=100)
        out = running_total(df, "key", "seq", heavy=heavy).withColumn("pid", F.spark_partition_id())
        parts = {r.pid for r in out.filter("key = 'hot'").select("pid").distinct().collect()}
        prev = previous_value(df, "key", "seq", "a", "p", heavy=heavy).withColumn("pid", F.spark_partition_id())
        prev_parts = {r.pid for r in prev.filter("key = 'hot'").select("pid").distinct().collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    assert len(parts) > 1 and len(prev_parts) > 1
    assert out.filter("key = 'hot'").agg(F.max("n")).first()[0] == 1800
