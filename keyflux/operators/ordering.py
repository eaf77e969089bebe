"""Order-sensitive operators that stay parallel when a few keys are hot.

A running total or a "previous value" per key is naturally a window
partitioned by key.  When one key holds a large share of the log, that window
puts the share into a single task.  So the rows of such heavy keys are cut into
ranges of positions ("slices"), and the window is partitioned by key and slice:

1. ``heavy_keys`` finds the keys with too many rows for one task and how wide
   the slices of each must be, from the key's own rows;
2. a small aggregate per heavy key and slice says what each slice hands on to
   the next one (a subtotal, or the last value);
3. that value enters each slice as one extra row that sorts before the slice's
   own rows.  The big rows are never joined with a result.

All other keys have one slice, marked by null, and no extra rows or aggregates.

Key columns must not be null (callers filter or replace null keys first); the
order column must not be null either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# Rows of one key that a task can well sort.
ROWS_PER_SLICE = 4_000_000
# A key with less than this part of a large log is no burden among so many tasks.
SMALL_SHARE = 10_000

SLICE = "_slice"
_CARRY = "_is_carry"


def heavy_keys(df: DataFrame, key: str, order: str = "seq", rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame | None:
    """The keys with more than ``rows_per_slice`` rows, as ``(key, _width)``; None if there are none.

    Slices that are ``_width`` positions wide hold about ``rows_per_slice`` of the
    key's rows.  The width follows from the middle 98 % of them, so a few far-off
    positions don't matter.  A log that is small as a whole is only counted.
    There are never more than ``SMALL_SHARE`` such keys.
    """
    if rows_per_slice < 1:
        raise ValueError("rows_per_slice must be positive")
    n = df.count()
    most = max(rows_per_slice, n // SMALL_SHARE)
    if n <= most:
        return None
    heavy = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n")).filter(F.col("_n") > most)
    ends = df.join(F.broadcast(heavy), key).groupBy(key, "_n").agg(F.percentile_approx(order, [0.01, 0.99]).alias("_ends"))
    width = F.ceil((F.col("_ends")[1] - F.col("_ends")[0] + 1) / (0.98 * F.ceil(F.col("_n") / most)))
    found = ends.select(key, F.greatest(width, F.lit(1)).cast("long").alias("_width")).collect()
    return df.sparkSession.createDataFrame(found, f"`{key}` {df.schema[key].dataType.simpleString()}, _width long") if found else None


def add_slice(df: DataFrame, key: str, order: str, heavy: DataFrame | None) -> DataFrame:
    """``df`` with the slice of each row in column ``SLICE``: null if its key has only one."""
    if heavy is None:
        return df.withColumn(SLICE, F.lit(None).cast("long"))
    widths = F.broadcast(heavy.withColumnRenamed(heavy.columns[0], "_heavy"))  # at most SMALL_SHARE rows
    return df.join(widths, F.col(key) == F.col("_heavy"), "left").withColumn(
        SLICE, F.floor(F.col(order) / F.col("_width"))).drop("_heavy", "_width")


def _with_carry_rows(rows: DataFrame, carry: DataFrame | None) -> DataFrame:
    rows = rows.withColumn(_CARRY, F.lit(False))
    return rows if carry is None else rows.unionByName(carry.withColumn(_CARRY, F.lit(True)), allowMissingColumns=True)


def _in_slice(key: str, order: str):
    """Rows of one key and slice, the carry row first, then by order."""
    return Window.partitionBy(key, SLICE).orderBy(F.col(_CARRY).desc(), F.col(order))


def running_total(df: DataFrame, key: str, order: str = "seq", amount: str | None = None, out: str = "n",
                  heavy: DataFrame | None = None, distinct_order: bool = False) -> DataFrame:
    """Add ``out``: the sum of ``amount`` (1 per row when None) over the rows
    with the same ``key`` and an order at most this row's.

    With ``distinct_order`` rows that share ``key`` and ``order`` are copies
    of one record and count once.  ``heavy`` comes from ``heavy_keys``.
    """
    if distinct_order:
        df = df.dropDuplicates([key, order])
    amt = F.lit(1).cast("long") if amount is None else F.col(amount).cast("long")
    rows, carry = add_slice(df, key, order, heavy).withColumn("_amt", amt), None
    if heavy is not None:
        subtotals = rows.filter(F.col(SLICE).isNotNull()).groupBy(key, SLICE).agg(F.sum("_amt").alias("_sub"))
        earlier = Window.partitionBy(key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
        carry = subtotals.select(key, SLICE, F.sum("_sub").over(earlier).alias("_amt"))
    upto = _in_slice(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (_with_carry_rows(rows, carry)
            .withColumn(out, F.sum("_amt").over(upto).cast("long"))
            .filter(~F.col(_CARRY))
            .drop("_amt", _CARRY, SLICE))


def previous_value(df: DataFrame, key: str, order: str, value: str, out: str, heavy: DataFrame | None = None,
                   distinct_order: bool = False, found: str | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the row with the same ``key`` that comes
    just before this one in ``order`` (null for the first row).

    ``found`` names an optional boolean column that tells a first row (no
    previous row) apart from a previous row whose value is null.  With
    ``distinct_order`` rows sharing key and order are copies: one is kept.
    Copies always fall in the same slice and sort next to each other, so they
    are dropped inside the same window at no extra shuffle.  ``heavy`` comes
    from ``heavy_keys``.
    """
    boxed = F.struct(F.col(value).alias("v"))
    rows, carry = add_slice(df, key, order, heavy), None
    if heavy is not None:
        last = rows.filter(F.col(SLICE).isNotNull()).groupBy(key, SLICE).agg(F.max_by(boxed, F.col(order)).alias("_last"))
        carry = last.select(key, SLICE, F.lag("_last").over(Window.partitionBy(key).orderBy(SLICE)).alias("_box"))
    w = _in_slice(key, order)
    res = (_with_carry_rows(rows.withColumn("_box", boxed), carry)
           .withColumns({"_prev": F.lag("_box").over(w), "_prev_order": F.lag(order).over(w)})
           .filter(~F.col(_CARRY)))
    if distinct_order:
        res = res.filter(F.col("_prev_order").isNull() | (F.col("_prev_order") != F.col(order)))
    added = {out: F.col("_prev")["v"]}
    if found:
        added[found] = F.col("_prev").isNotNull()
    return res.withColumns(added).drop("_box", "_prev", "_prev_order", _CARRY, SLICE)
