"""Tables implied by logs: latest value per key, counts, and group membership.

A table is the latest value per key of a log.  These operators compute it
with aggregates that combine partially before the shuffle (``max_by`` per
key), so a hot key costs one partial row per task rather than a task of its
own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from keyflux.operators.ordering import previous_value


def count_by_key(df: DataFrame, key: str = "key", out: str = "n") -> DataFrame:
    """Records per key over the whole log (counts only grow)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def latest_by_key(df: DataFrame, key: str, order: str, values: Sequence[str],
                  order_out: str | None = None) -> DataFrame:
    """The row with the highest ``order`` per ``key``: the table a stream implies.

    Returns ``key``, ``values`` (possibly null) and, when ``order_out`` is
    given, the winning order value under that name.
    """
    boxed = F.struct(*[F.col(v) for v in values], F.col(order).alias("_order"))
    latest = df.groupBy(key).agg(F.max_by(boxed, F.col(order)).alias("_row"))
    cols = [F.col(key)] + [F.col("_row")[v].alias(v) for v in values]
    if order_out:
        cols.append(F.col("_row")["_order"].alias(order_out))
    return latest.select(*cols)


def current_table(log: DataFrame, key: str = "key", order: str = "seq", value: str = "value",
                  order_out: str | None = None) -> DataFrame:
    """Read a changelog as a table: rows with a null key are ignored, the
    latest row per key wins, and a null value there deletes the key.

    The latest row is chosen before deletes are dropped; the reverse order
    would bring a deleted key back with an older value.
    """
    latest = latest_by_key(log.filter(F.col(key).isNotNull()), key, order, [value], order_out)
    return latest.filter(F.col(value).isNotNull())


def current_members(df: DataFrame, member: str, group: str, order: str = "seq",
                    out: str = "n", key_out: str = "key") -> DataFrame:
    """How many members currently belong to each group, zeros included.

    A member's current group is its ``group`` value on its row with the
    highest ``order``; a null there means it belongs to none.  Every non-null
    group named by any row gets a row, so a group that lost all its members
    shows 0 rather than vanishing.  Both inputs of the final sum are combined
    partially before the shuffle.
    """
    # One pass over the log: the last position per (member, group) shrinks a
    # prolific member to one row per group it ever named.  Both the current
    # group of each member and the set of named groups come from that result.
    last = (df.filter(F.col(member).isNotNull())
              .groupBy(member, group).agg(F.max(order).alias("_last")))
    current = last.groupBy(member).agg(F.max_by(F.col(group), F.col("_last")).alias("_now"))
    named = (last.filter(F.col(group).isNotNull())
                 .select(F.col(group).alias(key_out), F.lit(0).cast("long").alias(out)))
    held = (current.filter(F.col("_now").isNotNull())
                   .select(F.col("_now").alias(key_out), F.lit(1).cast("long").alias(out)))
    return named.unionByName(held).groupBy(key_out).agg(F.sum(out).cast("long").alias(out))


def membership_deltas(df: DataFrame, member: str, group: str, order: str = "seq",
                      key_out: str = "key", delta: str = "delta", heavy: DataFrame | None = None,
                      distinct_order: bool = False, net: bool = False) -> DataFrame:
    """Regroup a member-to-group table by group as signed changes.

    Each row enters its group (+1) and, when the member had an earlier row,
    leaves that row's group (-1), also when both groups are equal.  Summing
    ``delta`` per group gives its current member count.  With ``net`` a
    re-choice of the same group yields a single row with delta 0 instead of
    a +1/-1 pair, which is the shape a changelog of counts needs.

    Returns ``order``, ``key_out`` (the group) and ``delta``.  The previous
    group comes from ``previous_value``, which stays parallel when one member
    owns a large part of the log; ``heavy`` is passed on to it.
    """
    prev = previous_value(df, member, order, group, "_prev_group", heavy=heavy,
                          distinct_order=distinct_order, found="_had_prev")
    new_g, old_g = F.col(group), F.col("_prev_group")
    had = F.col("_had_prev")

    def entry(g, d):
        return F.struct(g.alias("g"), F.lit(d).alias("d"))

    if net:
        entries = (F.when(~had, F.array(entry(new_g, 1)))
                    .when(new_g == old_g, F.array(entry(new_g, 0)))
                    .otherwise(F.array(entry(new_g, 1), entry(old_g, -1))))
    else:
        entries = F.when(~had, F.array(entry(new_g, 1))).otherwise(F.array(entry(new_g, 1), entry(old_g, -1)))
    return (prev.select(F.col(order), F.explode(entries).alias("_e"))
                .select(F.col(order), F.col("_e.g").alias(key_out), F.col("_e.d").cast("long").alias(delta)))
