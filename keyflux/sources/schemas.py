"""The declared schemas of the logs and the check that input matches them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

# A keyed log as files land from a topic: position, producer stamp, key, value.
LOG_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("ts", TimestampType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
])

# The counts topic: string key, count as 8 raw bytes (or null for a tombstone).
COUNT_TOPIC_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("ts", TimestampType()),
    StructField("key", StringType()),
    StructField("value", BinaryType()),
])

# A topic with several partitions, as its records land.
TOPIC_SCHEMA = StructType([
    StructField("offset", LongType()),
    StructField("partition", LongType()),
    StructField("ts", TimestampType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
])

# A text file, one row per line.
LINES_SCHEMA = StructType([StructField("line", StringType())])


class SchemaMismatch(ValueError):
    """The input's columns or types differ from the declared schema."""


def check_schema(df: DataFrame, declared: StructType) -> DataFrame:
    """Return ``df`` with the declared column order, or raise SchemaMismatch.

    Names and data types must match; nullability is not compared because file
    formats do not preserve it.  Extra columns are an error as well, so a
    changed producer is noticed rather than silently projected away.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in declared.fields}
    problems = []
    for name, dtype in want.items():
        if name not in have:
            problems.append(f"missing column {name!r}")
        elif have[name] != dtype:
            problems.append(f"column {name!r} is {have[name].simpleString()}, "
                            f"declared {dtype.simpleString()}")
    problems += [f"unexpected column {name!r}" for name in have if name not in want]
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*want)
