"""Document fingerprints by winnowing.

Every run of ``gram`` words is hashed.  Of each ``window`` consecutive hashes the
least is kept, the rightmost one of equals, with its position.  Two texts that
share ``gram + window - 1`` words in a row therefore share a hash.  All of it is
done with column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflux.llm.common import cut_lineage, identified, read_table

# Scripts without spaces between words are taken character by character.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
WORDS = rf"[{UNSPACED}]|[^\x20\x09-\x0D{UNSPACED}]+"

# A kept hash is one number: 40 bits of hash, then 24 bits that fall as the
# position rises, so that the least of equal hashes is the rightmost.
PLACES = (1 << 24) - 1


def fingerprint(text: Column, gram: int = 3, window: int = 8) -> Column:
    """The kept hashes with their positions, in order; none for a text without words.

    A text of fewer than ``gram`` words is one run.  More than 16.7 million words
    are an error, as their positions don't fit.
    """
    def once(value: Column, use) -> Column:
        """``use(value)``, with the value worked out once and not for every element."""
        return F.element_at(F.transform(F.array(value), use), 1)

    def up_to(last: Column) -> Column:
        return F.sequence(F.lit(0), F.greatest(last, F.lit(0)))

    def hashes(words: Column) -> Column:
        run = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(gram)])
        return F.transform(up_to(F.size(words) - gram), lambda i: run(i).bitwiseAND(~PLACES).bitwiseOR(
            (PLACES - i).cast("long")))

    def minima(found: Column) -> Column:
        return F.array_distinct(F.transform(
            up_to(F.size(found) - window), lambda i: F.array_min(F.slice(found, i + 1, F.lit(window)))))

    def kept(words: Column) -> Column:
        too_long = F.raise_error(F.lit(f"a text has more than {PLACES} words")).cast("array<long>")
        return F.when(F.size(words) > PLACES, too_long).when(F.size(words) > 0, once(hashes(words), minima)).otherwise(F.array().cast("array<long>"))

    return once(F.regexp_extract_all(text, F.lit(WORDS), F.lit(0)), kept)


def shown(prints: Column) -> Column:
    """A fingerprint as text: hash and position of each kept run."""
    one = lambda p: F.concat(F.hex(F.shiftrightunsigned(p, 24)), F.lit("@"), PLACES - p.bitwiseAND(PLACES))
    return F.array_join(F.transform(prints, one), " ")


def likeness(a: Column, b: Column) -> Column:
    """Twice the hashes in both fingerprints by the hashes in each, from 0 to 1; 1 for two empty ones."""
    hashes = lambda prints: F.array_distinct(F.transform(prints, lambda p: F.shiftright(p, 24)))
    x, y = hashes(a), hashes(b)
    total = F.size(x) + F.size(y)
    return F.when(total > 0, 2 * F.size(F.array_intersect(x, y)) / F.greatest(total, F.lit(1))).otherwise(1.0)


def next_rows(keys: DataFrame) -> DataFrame:
    """For each (row_id, row_hash), the next in descending order; the first follows the last.

    Rows are sorted in ranges, and each range takes its last successor from the
    next range.  Equal keys count once.
    """
    order = [F.col("row_id").desc(), F.col("row_hash").asc()]
    ranges = cut_lineage(keys.distinct().repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    key = F.struct("row_id", "row_hash")
    inside = ranges.withColumn("next", F.lead(key).over(Window.partitionBy("range").orderBy(*order)))
    first = ranges.groupBy("range").agg(F.min(F.struct((-F.col("row_id")).alias("at"), "row_hash", "row_id")).alias("head"))
    by_range = Window.partitionBy(F.lit(0)).orderBy("range")
    everything = by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    head = F.coalesce(F.lead("head").over(by_range), F.first("head").over(everything))
    first = first.select("range", F.struct(head["row_id"].alias("row_id"), head["row_hash"].alias("row_hash")).alias("after"))
    return inside.join(first, "range").select("row_id", "row_hash", F.coalesce("next", "after").alias("next"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``docs`` (doc_id, text), of edited texts and of the next documents.

    The edited text has its second half, ``floor(n_chars / 2)`` characters,
    replaced by as many from the start of the next document in descending order of
    doc_id, or by all of it if it is shorter.  Null texts count as empty, null ids
    as -1; repeated rows have the same next document.
    """
    rows = identified(docs, "doc_id")
    key = ["row_id", "row_hash"]
    pairs = cut_lineage(rows.select("doc_id", *key).join(next_rows(rows.select(key)), key))
    # Both joins read the texts in this form, so that they are shuffled by key once.
    texts = rows.select(*key, "row_text").repartition(*key).dropDuplicates(key)
    following = texts.select(
        F.col("row_id").alias("next_id"), F.col("row_hash").alias("next_hash"), F.col("row_text").alias("next_text"))
    rows = pairs.join(texts, key).select(
        "doc_id", "row_text", F.col("next.row_id").alias("next_id"), F.col("next.row_hash").alias("next_hash"))
    rows = rows.join(following, ["next_id", "next_hash"])
    n = F.length("row_text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("row_text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "row_text", "next_text")
    prints = F.transform(F.array("row_text", "edited", "next_text"), lambda text: fingerprint(text))
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), prints.alias("prints"))
    # One pass over an array keeps the fingerprints from being worked out for each use.
    results = F.transform(F.array("prints"), lambda p: F.struct(
        shown(p[0]).alias("fingerprint"), shown(p[1]).alias("edited_fingerprint"),
        likeness(p[0], p[1]).alias("near_edited"), likeness(p[0], p[2]).alias("near_next")))
    return rows.select("doc_id", "n_chars", "edited_sha256", F.explode(results).alias("r")).select(
        "doc_id", "n_chars", "edited_sha256", "r.*")


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the ``documents`` table."""
    return compare_with_next(read_table(spark, folder, "documents"))
