"""Enriching a stream from a table that changes over time.

``lookup_as_of`` replays the join deterministically: each stream record sees
the table row for its key as it stood at that record.  ``lookup_current``
joins against the table's final state, as when the table is published once
before the stream starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from keyflux.operators.ordering import SLICE, add_slice

_SIDE_CARRY, _SIDE_TABLE, _SIDE_STREAM = 0, 1, 2


def lookup_as_of(stream: DataFrame, updates: DataFrame, key: str = "key", order: str = "seq",
                 value: str = "value", out: str = "name", heavy: DataFrame | None = None) -> DataFrame:
    """Add ``out`` to every stream row: the ``value`` of the ``updates`` row
    with the same key and the highest order not above the row's order (an
    update at the same position counts as earlier).  ``out`` is null when
    there is no such update or when it is a delete (null value); later
    updates revise nothing.  Stream rows with a null key get null.

    Both logs must share one order (a common sequence or clock).  The plan is
    a single shuffle of both logs by key and a running ``last(..., ignorenulls)``.
    The rows of ``heavy`` keys (see ``heavy_keys``, over the stream) are spread
    over slices; a small carry row brings in the version that was current when
    a slice began.  No log is broadcast.
    """
    version = F.struct(F.col(value).alias("v"))
    table = add_slice(updates.filter(F.col(key).isNotNull()).select(F.col(key), F.col(order), version.alias("_ver")), key, order, heavy)
    # Rows with a null key can match nothing; they bypass the window so that
    # however many there are, they never gather in one partition.
    keyless = stream.filter(F.col(key).isNull()).withColumn(out, F.lit(None).cast(updates.schema[value].dataType))
    rows = add_slice(stream.filter(F.col(key).isNotNull()), key, order, heavy)
    everything = rows.withColumn("_side", F.lit(_SIDE_STREAM)).unionByName(
        table.withColumn("_side", F.lit(_SIDE_TABLE)), allowMissingColumns=True)
    if heavy is not None:
        everything = everything.unionByName(_carried(rows, table, key, order).withColumn("_side", F.lit(_SIDE_CARRY)), allowMissingColumns=True)
    in_slice = (Window.partitionBy(key, SLICE)
                .orderBy(F.col("_side") != _SIDE_CARRY, F.col(order), F.col("_side"))
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = F.last("_ver", ignorenulls=True).over(in_slice)
    found = (everything.withColumn("_seen", seen)
                       .filter(F.col("_side") == _SIDE_STREAM)
                       .withColumn(out, F.col("_seen")["v"])
                       .drop("_seen", "_ver", "_side", SLICE))
    return found.unionByName(keyless)


def _carried(rows: DataFrame, table: DataFrame, key: str, order: str) -> DataFrame:
    """The version in force at the start of each slice of a heavy key: the last
    update of the latest earlier slice that has one.

    Slices of the table and the stream are interleaved with the stream's entry
    first, so a slice never carries its own updates.
    """
    cut = F.col(SLICE).isNotNull()
    last = table.filter(cut).groupBy(key, SLICE).agg(F.max_by("_ver", F.col(order)).alias("_ver"))
    slices = rows.filter(cut).select(key, SLICE).distinct()
    marks = last.withColumn("_turn", F.lit(1)).unionByName(slices.withColumn("_turn", F.lit(0)), allowMissingColumns=True)
    upto = Window.partitionBy(key).orderBy(SLICE, "_turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return marks.withColumn("_ver", F.last("_ver", ignorenulls=True).over(upto)).filter(
        (F.col("_turn") == 0) & F.col("_ver").isNotNull()).select(key, SLICE, "_ver")


def lookup_current(stream: DataFrame, table: DataFrame, key: str = "key") -> DataFrame:
    """Inner equi-join of a stream with a table's current rows on ``key``.

    Stream rows with a null key never match.  Spark chooses the strategy by
    the table's size in bytes: a broadcast when it is small, otherwise a
    sort-merge join in which adaptive execution splits skewed partitions.
    """
    return stream.join(table, key, "inner")
