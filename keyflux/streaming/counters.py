"""Live occurrence counter: follows a log and publishes each changed key's
new total once per micro-batch.

A record delivered again counts once, however late the copy comes.  To know
them, the job keeps which positions it has seen, as runs of consecutive ones.
A stretch without gaps takes one run for each block of 32,768 positions, so the
table grows with the gaps of the log and hardly with its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from keyflux.functions import fold_case
from keyflux.streaming.live_table import LiveTable
from keyflux.streaming.sinks import Writer, count_records, start_query, writer

BITS = 15  # positions in a block, as a power of two


def positions(seen: DataFrame) -> DataFrame:
    """``(block, runs)`` -> one row ``(block, at)`` for each position."""
    runs = seen.select("block", F.inline("runs"))
    return runs.select("block", F.explode(F.sequence("first", "last")).alias("at"))


def runs(places: DataFrame) -> DataFrame:
    """Distinct ``(block, at)`` -> ``(block, runs)``, the opposite of ``positions``."""
    # Along a run, the position and its rank rise together.
    rank = F.row_number().over(Window.partitionBy("block").orderBy("at"))
    ends = places.withColumn("run", F.col("at") - rank).groupBy("block", "run").agg(
        F.min("at").alias("first"), F.max("at").alias("last"))
    return ends.groupBy("block").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


class CountRecords:
    """Count each batch's new records by value and publish the keys whose totals changed."""

    def __init__(self, state: str, counts: Writer):
        self.seen = LiveTable(f"{state}/seen", "block long, runs array<struct<first: int, last: int>>, version long")
        self.totals = LiveTable(f"{state}/totals", "key string, n long, version long")
        self.counts = counts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        places = batch.select(fold_case("value").alias("key"), F.shiftright("seq", BITS).alias("block"),
                              F.pmod("seq", F.lit(1 << BITS)).cast("int").alias("at")).distinct()
        # Only the blocks that the batch touches are looked at.
        old = positions(self.seen.before(spark, batch_id).join(places.select("block"), "block", "left_semi"))
        new = places.join(old, ["block", "at"], "left_anti").persist()
        try:
            totals = new.groupBy("key").agg(F.count("*").alias("more")).join(
                self.totals.before(spark, batch_id), "key", "left").select(
                "key", (F.coalesce("n", F.lit(0)) + F.col("more")).alias("n"))
            self.counts(count_records(totals, batch_id), batch_id)
            self.totals.upsert(totals, batch_id)
            self.seen.upsert(runs(new.select("block", "at").unionByName(old)), batch_id)
        finally:
            new.unpersist()


def start_colour_counter(stream: DataFrame, counts: str | Writer, quarantine: str | Writer,
                         checkpoint: str, trigger: dict | None = None):
    """Start the counter and its quarantine.

    ``counts`` receives records of the counts topic (string key, 8-byte count):
    a batch writes only the keys it changed.  Records with a null value go to
    ``quarantine`` as ``(seq, ts)``.  Both may be folders or writers.  Returns
    both queries; each has its own checkpoint below ``checkpoint``, where the
    totals and the seen positions lie too.
    """
    counter = CountRecords(f"{checkpoint}/state", writer(counts))
    records = stream.filter(F.col("value").isNotNull()).select("seq", "value")
    rejects = stream.filter(F.col("value").isNull()).select("seq", "ts")
    return (start_query(records, "colour_counter", f"{checkpoint}/counts", counter, trigger),
            start_query(rejects, "colour_rejects", f"{checkpoint}/quarantine", writer(quarantine), trigger))
