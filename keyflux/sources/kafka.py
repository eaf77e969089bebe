"""A thin adapter between Kafka topics and keyflux logs.

Spark's Kafka source yields ``key`` and ``value`` as bytes plus ``topic``,
``partition``, ``offset`` and ``timestamp``.  ``from_kafka`` turns those rows
into the log schema: offset and partition become the position ``seq`` and the bytes
are decoded as UTF-8.  Positions are unique across partitions and keep the order
within each.  Offsets of different partitions can't be compared, so a key whose
records are spread over partitions is ordered by the column ``arrived`` instead:
the time at which the topic took the record, then partition and offset.

Running it needs the ``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflux.functions import encode_long

# A topic may have 2 ** 16 partitions and 2 ** 47 records in each.
PARTITION_BITS = 16


def read_topic(spark: SparkSession, servers: str, topic: str, streaming: bool = True,
               starting_offsets: str = "earliest", binary: bool = False) -> DataFrame:
    """Read a topic from its first record (by default) as a log; ``binary`` leaves its values as bytes."""
    reader = spark.readStream if streaming else spark.read
    raw = (reader.format("kafka")
                 .option("kafka.bootstrap.servers", servers)
                 .option("subscribe", topic)
                 .option("startingOffsets", starting_offsets)
                 .load())
    return from_kafka(raw, binary)


def from_kafka(records: DataFrame, binary: bool = False) -> DataFrame:
    """Kafka rows -> ``(seq, ts, key, value, arrived)`` with string key and value."""
    return in_arrival_order(records.withColumn("ts", F.col("timestamp"))).select(
        F.shiftleft(F.col("offset").cast("long"), PARTITION_BITS).bitwiseOR(F.col("partition")).alias("seq"),
        "ts", F.col("key").cast("string").alias("key"), F.col("value").cast("binary" if binary else "string").alias("value"), "arrived")


def in_arrival_order(records: DataFrame) -> DataFrame:
    """Add ``arrived``, which orders the records of all partitions of a topic."""
    return records.withColumn("arrived", F.struct("ts", "partition", "offset"))


def counts_to_kafka(counts: DataFrame, key: str = "key", n: str = "n") -> DataFrame:
    """``(key, n)`` -> Kafka rows: UTF-8 key and the count as 8 bytes, big-endian."""
    return counts.select(F.col(key).cast("binary").alias("key"), encode_long(n).alias("value"))


def strings_to_kafka(records: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``(key, value)`` strings -> Kafka rows of UTF-8 bytes."""
    return records.select(F.col(key).cast("binary").alias("key"), F.col(value).cast("binary").alias("value"))


def write_topic(df: DataFrame, servers: str, topic: str) -> None:
    """Append Kafka-shaped rows (``key``, ``value`` bytes) to a topic."""
    (df.write.format("kafka").option("kafka.bootstrap.servers", servers)
       .option("topic", topic).save())


def topic_writer(servers: str, topic: str):
    """A writer for live jobs that appends each batch's records to a topic.

    The topic gets the records of a repeated batch again.  Counts and sentences
    are whole values, so a reader that keeps the latest one per key is not misled.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_topic(batch.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")), servers, topic)
    return write
