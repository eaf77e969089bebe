"""Audit how far the words of each source diverge from the rest of its language.

Only terms in enough documents of a language count.  They are found by iceberg
prefix refinement: documents are first counted for short byte prefixes of their
terms, and only prefixes in enough documents are extended, level by level, until
complete terms remain.  Rare terms fall away with their prefixes, before their
occurrences in each source are counted.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflux.llm.common import cut_lineage, read_table

# Letters A to Z in lower case; all other bytes below 128 but a to z separate terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))

TALLIES = "lang string, level int, term binary, documents long, sources array<string>, times array<int>"
COMPARED = "lang string, source string, part string, item string, value long"


class Tally:
    """Terms of many texts of one language: in how many texts each is, and how often it occurs in each source."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)
        self.sources: defaultdict[str, int] = defaultdict(itertools.count().__next__)
        self.texts: list[tuple[int, np.ndarray, np.ndarray]] = []

    def add(self, source: str, terms: list[bytes]) -> None:
        times = Counter(terms)
        self.texts.append((self.sources[source], np.fromiter(map(self.numbers.__getitem__, times), np.int64, len(times)),
                           np.fromiter(times.values(), np.int32, len(times))))

    def rows(self, lang: str, levels: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
        sources, terms, times = zip(*self.texts)
        sizes, term, times = [len(t) for t in terms], np.concatenate(terms), np.concatenate(times)
        key = term * len(self.sources) + np.repeat(sources, sizes)
        order = np.argsort(key)
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        used, source = np.divmod(key[order][first], len(self.sources))
        offsets = pa.array(np.append(0, np.cumsum(np.bincount(used))), pa.int32())
        yield self._batch(lang, 0, list(self.numbers), np.bincount(term),
                          pa.ListArray.from_arrays(offsets, pa.array(list(self.sources)).take(pa.array(source))),
                          pa.ListArray.from_arrays(offsets, pa.array(np.add.reduceat(times[order], first), pa.int32())))
        text = np.repeat(np.arange(len(sizes)), sizes)
        for level in levels:
            prefixes: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)
            prefix = np.array([prefixes[t[:level]] for t in self.numbers])
            pairs = np.sort(text * len(prefixes) + prefix[term])
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]
            nothing = [pa.nulls(len(prefixes), pa.list_(kind)) for kind in (pa.string(), pa.int32())]
            yield self._batch(lang, level, list(prefixes), np.bincount(pairs % len(prefixes)), *nothing)

    def _batch(self, lang: str, level: int, terms: list[bytes], documents: np.ndarray, sources: pa.Array, times: pa.Array) -> pa.RecordBatch:
        same = [pa.array([value] * len(terms), kind) for value, kind in ((lang, pa.string()), (level, pa.int32()))]
        return pa.record_batch([*same, pa.array(terms, pa.binary()), pa.array(documents), sources, times],
                               [c.split()[0] for c in TALLIES.split(", ")])


def _tally(levels: tuple[int, ...], most: int):
    """Tallies of terms and of their prefixes; they are passed on when the texts had ``most`` different terms in all."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs: defaultdict[str, Tally] = defaultdict(Tally)
        held = 0
        for texts in batches:
            for lang, source, text in zip(texts.column(0).to_pylist(), texts.column(1).to_pylist(), texts.column(2)):
                terms = text.as_buffer().to_pybytes().translate(TERM_BYTES).split()
                if terms:
                    langs[lang].add(source, terms)
                    held += len(langs[lang].texts[-1][1])
                if held > most:
                    yield from itertools.chain(*(tally.rows(lang, levels) for lang, tally in langs.items()))
                    langs.clear()
                    held = 0
        yield from itertools.chain(*(tally.rows(lang, levels) for lang, tally in langs.items()))
    return tally


def frequent_terms(tallies: DataFrame, least: int, levels: tuple[int, ...]) -> DataFrame:
    """The terms in at least ``least`` documents of a language: (lang, term, used), with occurrences by source in ``used``."""
    tallies = tallies.withColumnRenamed("term", "whole")
    prefix = lambda level: F.substring("whole", 1, level).alias("prefix")
    kept = None
    for level, shorter in zip(levels, (0, *levels)):
        counted = tallies.where(F.col("level") == level)
        if kept is not None:
            counted = counted.select("*", prefix(shorter)).join(kept, ["lang", "prefix"], "left_semi").drop("prefix")
        kept = counted.groupBy("lang", F.col("whole").alias("prefix")).agg(F.sum("documents").alias("documents")).where(
            F.col("documents") >= least).select("lang", "prefix")
    counted = tallies.where("level = 0").select("*", prefix(levels[-1])).join(kept, ["lang", "prefix"], "left_semi")
    # Grouping by the prefix too keeps the rows where the join has put them.
    by_source = counted.select("lang", "prefix", "whole", "documents", F.posexplode(F.arrays_zip("sources", "times"))).groupBy(
        "lang", "prefix", "whole", F.col("col.sources").alias("source")).agg(
        F.sum("col.times").alias("times"), F.sum(F.when(F.col("pos") == 0, F.col("documents"))).alias("documents"))
    terms = by_source.groupBy("lang", "prefix", "whole").agg(
        F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "times")).alias("used"))
    return terms.where(F.col("documents") >= least).select("lang", F.col("whole").alias("term"), "used")


def shares(times: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """One plus each smoothed share of the totals, in whole billionths, by long division so that nothing overflows."""
    rest, share = times + 1, np.zeros_like(times)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + digit
    return share + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compare(part: str):
    """Distances of sources from each other, summed over many terms, or those of single terms from the language."""
    def rows(lang: str, names: list[str], source: np.ndarray, items: pa.Array, item: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        same = [pa.array([value] * len(source), pa.string()) for value in (lang, part)]
        named = [pa.array(names, pa.string()).take(pa.array(source)), items.take(pa.array(item))]
        return pa.record_batch([same[0], named[0], same[1], named[1], pa.array(values[source, item])],
                               [c.split()[0] for c in COMPARED.split(", ")])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for lang in dict.fromkeys(langs):
                terms = batch.filter(pa.array([own == lang for own in langs]))
                names, totals, kept = terms["sources"][0].as_py(), np.array(terms["totals"][0].as_py()), terms["terms"][0].as_py()
                whole = totals.sum() - (len(names) - 1) * kept
                step = max(1, 500_000 // len(names))
                for block in (terms.slice(begin, step) for begin in range(0, terms.num_rows, step)):
                    used = block["used"]
                    entries = used.flatten()
                    times = np.zeros((len(used), len(names)), np.int64)
                    source = pc.index_in(pc.struct_field(entries, "source"), pa.array(names)).to_numpy()
                    times[np.repeat(np.arange(len(used)), pc.list_value_length(used)), source] = pc.struct_field(entries, "times")
                    p = shares(times, totals)
                    if part == "pair":
                        sums = np.array([distance(p[:, [s]], p).sum(0) for s in range(len(names))])
                        source, item = np.nonzero(~np.eye(len(names), dtype=bool))
                        yield rows(lang, names, source, pa.array(names), item, sums)
                    else:
                        q = shares(times.sum(1, keepdims=True), whole)
                        item, source = np.nonzero((times > 0) & (p > q))
                        yield rows(lang, names, source, block["term"].cast(pa.string()), item, distance(p, q).T)
    return compare


def audit_sources(docs: DataFrame, least: int = 3, top: int = 200, levels: tuple[int, ...] = (4, 8)) -> DataFrame:
    """How far each source of a language diverges from the others, and by which terms.

    ``docs`` has text, lang and source; null counts as an empty string.  Terms are
    runs of ASCII letters and non-ASCII characters, with A to Z in lower case; a
    language keeps those in at least ``least`` of its rows.  ``levels`` are the
    lengths of the prefixes in bytes.  ``p`` is one plus a term's smoothed share of
    a source's kept terms, in whole billionths.  Returns lang, source, part, item,
    value and rank:

    * part ``pair``: for each other source of the language, the sum over all kept
      terms of (p - q)^2 / q, rounded down for each term, with q from the other
      source; 0 if the language keeps no term.
    * part ``term``: the ``top`` terms that the source uses more than its language
      as a whole does, with the same measure.

    Ranks start at 1, by descending value, then by the bytes of the item.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    tallies = cut_lineage(docs.mapInArrow(_tally(levels, 2_000_000), TALLIES))
    terms = cut_lineage(frequent_terms(tallies, least, levels))

    # Smoothing adds one to each kept term, so totals grow by their number.
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    used = terms.select("lang", F.inline("used")).groupBy("lang", "source").agg(F.sum("times").alias("total"))
    sources = cut_lineage(docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(kept, "lang", "left").select(
        "lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"), (F.coalesce("total", F.lit(0)) + F.col("terms")).alias("total")))
    listed = cut_lineage(sources.where("terms > 0").groupBy("lang", "terms").agg(
        F.sort_array(F.collect_list(F.struct("source", "total"))).alias("all")).select(
        "lang", "terms", F.col("all.source").alias("sources"), F.col("all.total").alias("totals")))

    terms = terms.join(listed, "lang")
    pairs = terms.mapInArrow(_compare("pair"), COMPARED).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    silent = sources.where("terms = 0").select("lang", "source")
    silent = silent.join(silent.select("lang", F.col("source").alias("item")), "lang").where("source != item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item"))
    typical = terms.mapInArrow(_compare("term"), COMPARED).withColumn("rank", ranked).where(F.col("rank") <= top)
    return pairs.unionByName(silent).withColumn("rank", ranked).unionByName(typical)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of the ``documents`` table."""
    return audit_sources(read_table(spark, folder, "documents"))
