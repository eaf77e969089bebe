"""Writers for micro-batches that are safe to repeat, and their readers.

A writer is any function of a batch's rows and its number; a batch that is
repeated after a failure comes with the same number again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflux.functions import encode_long
from keyflux.operators import latest_by_key

BATCH = "batch_id"

Writer = Callable[[DataFrame, int], None]


class BatchFolders:
    """Each micro-batch's rows replace the folder ``<path>/batch_id=<n>``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")


def writer(target: str | Writer) -> Writer:
    """The writer itself, or ``BatchFolders`` for a folder."""
    return BatchFolders(target) if isinstance(target, str) else target


def count_records(counts: DataFrame, batch_id: int) -> DataFrame:
    """``(key, n)`` as records of a counts topic: the batch's number as
    position, the time of writing, and an 8-byte count."""
    return counts.select(F.lit(batch_id).cast("long").alias("seq"), F.current_timestamp().alias("ts"),
                         "key", encode_long("n").alias("value"))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Everything written by ``BatchFolders``, with the ``batch_id`` column."""
    return spark.read.parquet(path)


def latest_updates(changelog: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """The current table behind a changelog with a ``batch_id`` column: per
    key, the update from the last batch that touched it."""
    return latest_by_key(changelog, key, BATCH, list(values))


def start_query(df: DataFrame, name: str, checkpoint: str, write: Writer, trigger: dict | None):
    """Start ``df`` with a checkpoint and a ``foreachBatch`` writer."""
    w = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(write)
    return w.trigger(**(trigger or {"availableNow": True})).start()
