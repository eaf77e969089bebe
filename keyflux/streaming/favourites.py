"""Live current-choice counter, latest-choice table and parse staging.

The member counter keeps a table of each user's latest choice.  A batch's newest
choices are joined with it, which gives signed changes: +1 for the colour a user
moves to, -1 for the one left, and 0 for every other colour named in the batch.
Their sums update the counts, and exactly the colours that a batch touched are
published, zeros included.  Because the latest choice wins, a late or repeated
record changes nothing, so the result does not depend on batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from keyflux.operators import MALFORMED, VALID, latest_by_key, parse_pairs
from keyflux.streaming.live_table import LiveTable
from keyflux.streaming.sinks import Writer, count_records, start_query, writer


def parsed_choices(stream: DataFrame) -> DataFrame:
    return parse_pairs(stream, "value", "user", "colour")


class CountMembers:
    """Apply each batch of ``(user, colour, <order>)`` and publish the members of the colours it touched."""

    def __init__(self, state: str, counts: Writer, order: str = "seq", order_type: str = "long"):
        self.choices = LiveTable(f"{state}/choices", f"user string, colour string, {order} {order_type}")
        self.members = LiveTable(f"{state}/members", "key string, n long, version long")
        self.named = f"{state}/named"
        self.counts, self.order = counts, order

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, order = batch.sparkSession, F.col(self.order)
        # The last choice of each user and colour is all that matters; a prolific user shrinks to a few rows.
        last = batch.groupBy("user", "colour").agg(F.max(order).alias(self.order))
        newest = F.lead(order).over(Window.partitionBy("user").orderBy(order)).isNull()
        held = self.choices.before(spark, batch_id).select(F.col("user").alias("holder"), F.col("colour").alias("left"), order.alias("since"))
        moved = F.col("newest") & (F.col("since").isNull() | (order > F.col("since")))
        named = last.withColumn("newest", newest).join(held, F.col("newest") & (F.col("user") == F.col("holder")), "left").select(
            "colour", F.when(moved, F.struct("user", self.order, "left")).alias("move"))
        # Stored and not cached: Spark fits the number of tasks to the rows of a file, but not to those of a cache.
        named.write.mode("overwrite").parquet(self.named)
        named = spark.read.schema(named.schema).parquet(self.named)
        change = lambda colour, n: F.struct(F.col(colour).alias("key"), n.alias("delta"))
        changes = named.select(F.inline(F.array(
            change("colour", F.col("move").isNotNull().cast("int")), change("move.left", F.lit(-1))))).filter(F.col("key").isNotNull())
        members = changes.groupBy("key").agg(F.sum("delta").alias("delta")).join(
            self.members.before(spark, batch_id), "key", "left").select(
            "key", (F.coalesce("n", F.lit(0)) + F.col("delta")).alias("n"))
        self.members.upsert(members, batch_id)
        self.counts(count_records(self.members.changed(spark), batch_id), batch_id)
        self.choices.upsert(named.filter(F.col("move").isNotNull()).select("move.user", "colour", f"move.{self.order}"), batch_id)


def start_favourite_counter(stream: DataFrame, counts: str | Writer, quarantine: str | Writer,
                            checkpoint: str, trigger: dict | None = None, order: str = "seq"):
    """Start the member counter and its quarantine.

    ``counts`` receives records of the counts topic for the colours that a batch
    touched; ``quarantine`` the malformed records as ``(<order>, value)``.  Both
    may be folders or writers.  ``order`` names the column by which the last
    choice of a user is told, a number or a struct of them.
    """
    kind = stream.schema[order].dataType.simpleString()
    parsed = parsed_choices(stream.select(order, "value"))
    valid = parsed.filter(F.col("status") == VALID).select("user", "colour", order)
    malformed = parsed.filter(F.col("status") == MALFORMED).select(order, "value")
    counter = CountMembers(f"{checkpoint}/state", writer(counts), order, kind)
    return (start_query(valid, "favourite_counter", f"{checkpoint}/counts", counter, trigger),
            start_query(malformed, "choice_rejects", f"{checkpoint}/quarantine", writer(quarantine), trigger))


def start_latest_choice(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Keep the live table ``(user, colour, seq)`` of each user's latest choice."""
    table = LiveTable(table_path, "user string, colour string, seq long")
    choices = parsed_choices(stream).filter(F.col("status") == VALID)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(latest_by_key(batch, "user", "seq", ["colour"], order_out="seq"), batch_id)
    return start_query(choices, "latest_choice", checkpoint, upsert, trigger)


def start_choice_parse(stream: DataFrame, staging: str | Writer, quarantine: str | Writer,
                       checkpoint: str, trigger: dict | None = None):
    """Start the staging job: parsed pairs and malformed records per batch."""
    stage, reject = writer(staging), writer(quarantine)

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            stage(batch.filter(F.col("status") == VALID).select("seq", "user", "colour"), batch_id)
            reject(batch.filter(F.col("status") == MALFORMED).select("seq", "value"), batch_id)
        finally:
            batch.unpersist()
    return start_query(parsed_choices(stream), "choice_parse", checkpoint, split, trigger)
