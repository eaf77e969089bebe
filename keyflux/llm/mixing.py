"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words.  How many copies of a document the mix
should have on average grows with the square root of its length, since longer
texts have more context to learn from.  The whole part of that number is certain;
the rest is the document's chance to get one more.  For this sample, documents are ranked by the odds of a random number divided by
the odds of their inclusion, and the lowest ranks are taken until the words
reach the target.  Random numbers are hashes of the documents, so a rerun takes
the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflux.llm.common import WORD, cut_lineage, identified, read_table, restored, uniform, with_key

# Ranks are first summed over this many slices of the range of ranks; only
# documents in the slice where a source reaches its target are sorted.
RANK_SLICES = 4096


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    Sources in order of their code points, null last, get the ``weights`` in
    turn.  They share the size of the whole corpus by weight.  No target exceeds
    ``max_copies`` times the size of its source; the excess goes to the others.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(by_name) - 1
    sources = sources.select(
        "source", "source_size",
        F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * max_copies).alias("most"))
    # In order of the share at which a source is full, every source is full up
    # to the first whose limit lies above its share of what the full ones leave.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    sources = sources.select(
        "*", F.sum("source_size").over(everything).alias("total"), F.row_number().over(filling).alias("place"),
        F.coalesce(F.sum("most").over(before), F.lit(0)).alias("full"), F.sum("weight").over(after).alias("open"))
    share = (F.col("total") - F.col("full")) / F.col("open")
    first_open = F.when(F.col("most") / F.col("weight") > share, F.struct("place", share.alias("share")))
    sources = sources.withColumn("unit", F.min(first_open).over(everything)["share"])
    target = F.least(F.col("most").cast("double"), F.coalesce(F.col("unit"), F.lit(0.0)) * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def expected_copies(sized: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """How often documents are taken on average: (of, class, whole, part, rest, source_size, target).

    Documents of a class have sizes between the same powers of two.  Within a
    source, copies are in proportion to the square root of that size, but never
    more than ``max_copies``, and add up to the target.  ``whole`` copies are
    certain and ``part`` is the chance of another; ``rest`` are the words of a
    source that the chances stand for.
    """
    classes = sized.groupBy("source", "class").agg(F.sum("size").alias("words")).withColumn("weight", F.pow(F.lit(2.0), F.col("class") / 2))
    classes = classes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    # The longest documents reach the limit first; the others share what is left.
    by_length = Window.partitionBy("of").orderBy(F.col("class").desc())
    full = F.coalesce(F.sum("words").over(by_length.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * max_copies
    open_words = F.sum(F.col("words") * F.col("weight")).over(by_length.rowsBetween(0, Window.unboundedFollowing))
    classes = classes.withColumn("unit", F.when(open_words > 0, (F.col("target") - full) / open_words))
    fits = F.when(F.col("unit") * F.col("weight") <= max_copies * (1 + 1e-9), F.struct(-F.col("class"), "unit"))
    unit = F.min(fits).over(Window.partitionBy("of"))["unit"]
    copies = F.when(F.col("target") > 0, F.least(F.lit(float(max_copies)), unit * F.col("weight"))).otherwise(0.0)
    # A number a rounding error below a whole one counts as that.
    whole = F.floor(copies + 1e-9)
    classes = classes.withColumn("whole", whole).withColumn("part", F.greatest(copies - whole, F.lit(0.0)))
    return classes.select("of", "class", "whole", "part", F.sum(F.col("part") * F.col("words")).over(Window.partitionBy("of")).alias("rest"),
                          "source_size", "target")


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3, seed: int = 0,
        keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has doc_id, text and source.  Returns the columns ``keep``, then
    size (words of the text), source_size, target and copies, with one row for
    each row of ``docs``.  Null texts and texts without words have size 0 and
    are sampled like others; they add nothing.  Repeated rows are separate
    documents.  An empty table gives an empty result.
    """
    kept = {f"kept_{i}": c for i, c in enumerate(keep)}
    sized = identified(docs.select("text", "source", F.xxhash64("doc_id").alias("doc_id"), *[
        F.col(c).alias(k) for k, c in kept.items()]), "source", *kept)
    sized = cut_lineage(sized.select(
        *kept, "source", "row_id", "row_hash", F.regexp_count("row_text", F.lit(WORD)).cast("long").alias("size"),
        uniform("row_id", "row_hash", seed=seed).alias("u")))

    sized = sized.withColumn("class", F.floor(F.log2(F.greatest("size", F.lit(1)) + 0.5)).cast("int"))
    copies = cut_lineage(expected_copies(sized, source_targets(sized, weights, max_copies), max_copies)).withColumnRenamed("class", "its_class")
    ranked = sized.join(copies, F.col("source").eqNullSafe(F.col("of")) & (F.col("class") == F.col("its_class"))).drop("of", "its_class")
    odds = F.col("u") / (1 - F.col("u"))
    inclusion = F.greatest(F.col("part"), F.lit(1e-12))
    ranked = ranked.withColumn("rank", odds / (inclusion / (1 - inclusion)))
    ranked = ranked.withColumn("slice", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_SLICES))

    in_order = Window.partitionBy("source").orderBy("slice")
    slices = ranked.groupBy("source", "slice", "rest").agg(F.sum("size").alias("words"))
    slices = slices.withColumn("before", F.sum("words").over(in_order) - F.col("words"))
    edge = slices.where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
    edge = edge.select(F.col("source").alias("of"), F.col("slice").alias("edge"), "before")
    ranked = ranked.join(edge, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")

    columns = [*kept, "size", "source_size", "target"]
    sure = ranked.where(F.col("edge").isNull() | (F.col("slice") != F.col("edge"))).select(
        *columns, (F.col("whole") + F.coalesce(F.col("slice") < F.col("edge"), F.lit(False)).cast("long")).alias("copies"))
    running = Window.partitionBy("source", "slice").orderBy("rank", "row_id", "row_hash").rowsBetween(
        Window.unboundedPreceding, 0)
    at_edge = ranked.where(F.col("slice") == F.col("edge")).withColumn(
        "reached", F.col("before") + F.sum("size").over(running))
    # The document that crosses the target is taken if that comes nearer to it.
    near = F.col("reached") - F.col("size") / 2 <= F.col("rest")
    crossing = near & (F.col("reached") - F.col("size") < F.col("rest"))
    at_edge = at_edge.select(*columns, (F.col("whole") + crossing.cast("long")).alias("copies"))
    return sure.unionByName(at_edge).select(*[F.col(k).alias(c) for k, c in kept.items()], *columns[len(kept):], "copies")


def in_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3, seed: int = 0) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; repeated rows count alike."""
    keyed = identified(docs, "source").select(
        "source", F.struct("row_id", "row_hash").alias("doc_id"), F.col("row_text").alias("text"))
    copies = mix(keyed, weights, max_copies, seed).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    taken = copies.where("copies > 0").select("doc_id.*", "copies")
    rows = with_key(docs).join(taken, ["row_id", "row_hash"])
    return restored(rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))), docs.columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the ``documents`` table: words taken from each document."""
    mixed = mix(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
