"""Filter captured URLs by dated lists of domains.

Lists change, and a capture is judged by the list of its own day.  Dated entries
become intervals in which a domain is listed.  A capture is then joined as of
its fetch time with the intervals of its host and of every parent domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# The host ends where browsers end it, also at a backslash.  An IPv6 address stands in brackets.
HOST = r"^\s*[A-Za-z][A-Za-z0-9+.-]*:[/\\]{2}(?:[^/\\?#]*@)?(\[[^\]/\\?#\s]+\]|[^/\\?#:\s\[]+?)\.?(?:[:/\\?#\s]|$)"

# Listed domains are marked in a bitmap of this many bits, 16 MB at most.
MARKS = 1 << 27


def host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port and final dot; null if there is none."""
    found = F.regexp_extract(url, HOST, 1)
    return F.when(found != "", F.lower(found))


def maybe_listed(asked: DataFrame, listed: DataFrame) -> DataFrame:
    """The rows of ``asked`` whose domain may be in ``listed``; few others stay.

    Most rows have domains such as ``com`` that no list has.  They go before any
    shuffle.
    """
    mark = F.pmod(F.xxhash64("domain"), F.lit(MARKS)) + 1  # Spark's bitmaps number their bits from 1
    marks = listed.select(mark.alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"))
    bit = F.bitmap_bit_position(mark)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return asked.withColumn("bucket", F.bitmap_bucket_number(mark)).join(F.broadcast(marks), "bucket").where(
        F.getbit(byte, (bit % 8).cast("int")) == 1).select(*asked.columns)


def listed_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries (domain, at, listed) into intervals (domain, since, until).

    ``listed`` says whether the entry puts the domain on the list or takes it off.
    It holds until the next entry of the domain; the last one has no end.  Of
    entries with the same time, one that lists the domain prevails.  Entries with
    a null are ignored.
    """
    entries = entries.select(F.lower("domain").alias("domain"), "at", "listed").dropna()
    entries = entries.groupBy("domain", "at").agg(F.max("listed").alias("listed"))
    until = F.lead("at").over(Window.partitionBy("domain").orderBy("at"))
    return entries.select("domain", F.col("at").alias("since"), until.alias("until"), "listed").where("listed").drop("listed")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge ``captures`` (url, fetched_at) by the entries in force at fetch time.

    Returns all columns of ``captures`` in the struct ``capture``, and blocked,
    matched_domain and listed_since; the longest listed domain counts.  URLs
    without a host and captures without a time are not blocked.  Each host and
    time is looked up once, however many captures share them.
    """
    rows = captures.select(F.struct("*").alias("capture"), host(F.col("url")).alias("host"), F.col("fetched_at").alias("at"))
    asked = rows.select("host", "at").dropna().distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = asked.select("host", "at", F.explode(parents).alias("domain"))
    in_force = (F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    intervals = listed_intervals(entries)
    found = maybe_listed(asked, intervals).join(intervals, "domain").where(in_force).groupBy("host", "at").agg(
        F.max(F.struct(F.length("domain").alias("n"), "domain", "since")).alias("match"))
    return rows.join(found, ["host", "at"], "left").select(
        "capture", F.col("match").isNotNull().alias("blocked"), F.col("match.domain").alias("matched_domain"),
        F.col("match.since").alias("listed_since"))
