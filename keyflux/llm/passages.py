"""Find passages of a minimum length that occur more than once in a corpus.

Comparing all positions of all texts would move every text many times over.
Instead, each window of the minimum length is assigned to an anchor: the place
in its first part where a hash of the next few units is least.  Equal windows
have equal anchors, and one anchor serves many consecutive windows.  So only the
surroundings of anchors that occur more than once need a closer look:

* Equal surroundings are sent once, marked as copied if there are several.
* The surroundings of an anchor go to one task, which finds the repeated passages
  among them by the method that the caller chooses.
* Anchors with too many different surroundings for one task have their windows
  counted one by one across the cluster.

The unit is a byte or a word, depending on the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.llm.common import cut_lineage
from keyflux.llm.hashing import BYTE_VALUES, Spans, chunks, joined, window_minima, word_hashes

# Different surroundings of one anchor that a task compares.
TOGETHER = 50_000

PLACE_BITS = np.uint64((1 << 28) - 1)
ANCHORS = "row_id long, row_hash long, at int, before int, windows int, core long, whole long"
CONTEXTS = "core long, whole long, copied boolean, before binary, after binary"
WINDOWS = "core long, whole long, copied boolean, before int, content long"
COVERED = "core long, whole long, before int, after int"


def byte_units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of all bytes, and where each text begins and ends among them."""
    data, begins = joined(texts)
    return BYTE_VALUES[data], begins[:-1], begins[1:] - 1


def word_units(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of all words, and where each text begins and ends among them."""
    data, begins = joined(texts)
    starts, _, hashes = word_hashes(data)
    bounds = np.searchsorted(starts, begins)
    return hashes, bounds[:-1], bounds[1:]


@dataclass(frozen=True)
class Search:
    """What counts as a repeated passage, and how to compare surroundings.

    A window of ``length`` units has its anchor among its first ``reach`` units;
    the hash there covers ``gram`` units.  ``compare`` gets contexts sorted by
    core and returns the repeated part around the anchor of each; a copied
    context stands for two or more.
    """

    units: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray]]
    length: int
    reach: int
    gram: int
    compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

    def anchors(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Text, place, units before, windows, core and whole hash of each anchor."""
        values, begins, ends = self.units(texts)
        if len(values) > PLACE_BITS:
            raise ValueError(f"a text has more than {PLACE_BITS} units")
        spans, n = Spans(values), len(values) - self.length + 1
        if n <= 0:
            return (np.zeros(0, np.int64),) * 6
        at = np.arange(n + self.reach - 1)
        keys = spans.hash(at, at + self.gram) & ~PLACE_BITS | (PLACE_BITS - at.astype(np.uint64))
        anchor = (PLACE_BITS - (window_minima(keys, self.reach) & PLACE_BITS)).astype(np.int64)
        text = np.searchsorted(begins, np.arange(n), "right") - 1
        inside = np.flatnonzero(np.arange(n) + self.length <= ends[text])
        anchor, text = anchor[inside], text[inside]
        new = np.flatnonzero(np.diff(anchor, prepend=-1))
        first, windows = inside[new], np.diff(np.append(new, len(anchor)))
        anchor, text = anchor[new], text[new]
        core = spans.hash(anchor, anchor + self.length - self.reach + 1)
        whole = spans.hash(first, first + windows + self.length - 1)
        return text, anchor - begins[text], anchor - first, windows, core.view(np.int64), whole.view(np.int64)

    def find_anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in chunks((t.as_buffer().to_pybytes() for t in batch.column(2)), 500_000):
                text, at, before, windows, core, whole = self.anchors(texts)
                rows = pa.array(text + done)
                done += len(texts)
                small = [pa.array(x.astype(np.int32)) for x in (at, before, windows)]
                yield pa.record_batch([batch.column(0).take(rows), batch.column(1).take(rows), *small, pa.array(core),
                                       pa.array(whole)], ["row_id", "row_hash", "at", "before", "windows", "core", "whole"])

    def contexts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The units before and after each listed anchor."""
        for row, values in self._listed(batches):
            size = values.itemsize
            data = values.tobytes()
            rows = [(a["core"], a["whole"], a["copied"], data[(a["at"] - a["before"]) * size:a["at"] * size],
                     data[a["at"] * size:(a["at"] - a["before"] + a["windows"] - 1 + self.length) * size]) for a in row]
            types = [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["core", "whole", "copied", "before", "after"])

    def single_windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The hash of every window of each listed anchor."""
        for row, values in self._listed(batches):
            values = BYTE_VALUES[values] if values.itemsize == 1 else values
            counts = np.array([a["windows"] for a in row])
            which = np.repeat(np.arange(len(row)), counts)
            before = np.array([a["before"] for a in row])[which] - (np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts))
            starts = np.array([a["at"] for a in row])[which] - before
            content = Spans(values).hash(starts, starts + self.length).view(np.int64)
            keys = [pa.array(np.array([a[k] for a in row], np.int64)[which]) for k in ("core", "whole")]
            copied = pa.array(np.array([a["copied"] for a in row], bool)[which])
            yield pa.record_batch([*keys, copied, pa.array(before.astype(np.int32)), pa.array(content)],
                                  ["core", "whole", "copied", "before", "content"])

    def _listed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[dict], np.ndarray]]:
        for batch in batches:
            for anchors, text in zip(batch.column(0), batch.column(1), strict=True):
                data = text.as_buffer().to_pybytes()
                yield anchors.as_py(), np.frombuffer(data, np.uint8) if self.units is byte_units else self.units([data])[0]


def repeated_spans(docs: DataFrame, search: Search) -> DataFrame:
    """Where texts repeat: (row_id, row_hash, spans), for texts that do.

    ``docs`` comes from ``common.identified``; a text of more than 268 million units
    is an error.  ``spans`` lists pairs of start
    and end in units; they may overlap.  Together they cover exactly the windows
    of ``search.length`` units that start at two or more places of the corpus.
    """
    found = docs.select("row_id", "row_hash", "row_text").mapInArrow(search.find_anchors, ANCHORS)
    # Stored first: only then can the join split the rows of a very common core.
    common = cut_lineage(found.groupBy("core").count().where("count > 1").select("core"))
    anchors = cut_lineage(found.join(common, "core"))

    place = F.min(F.struct("row_id", "row_hash", "at", "before", "windows")).alias("place")
    wholes = anchors.groupBy("core", "whole").agg((F.count("*") > 1).alias("copied"), place)
    kinds = wholes.groupBy("core").agg(F.count("*").alias("kinds"))
    wholes = cut_lineage(wholes.join(kinds, "core").select("core", "whole", "copied", "kinds", "place.*"))

    def with_text(of: DataFrame) -> DataFrame:
        lists = of.groupBy("row_id", "row_hash").agg(
            F.collect_list(F.struct("core", "whole", "copied", "at", "before", "windows")).alias("anchors"))
        return docs.join(lists, ["row_id", "row_hash"]).select("anchors", "row_text")

    contexts = with_text(wholes.where(F.col("kinds") <= TOGETHER)).mapInArrow(search.contexts, CONTEXTS)
    covered = contexts.repartition("core").sortWithinPartitions("core", "after", "whole").mapInArrow(search.compare, COVERED)
    crowded = wholes.where(F.col("kinds") > TOGETHER)
    if not crowded.isEmpty():
        single = cut_lineage(with_text(crowded).mapInArrow(search.single_windows, WINDOWS).distinct())
        again = single.groupBy("core", "before", "content").agg(F.count("*").alias("n"), F.max("copied").alias("any")).where("n > 1 OR any")
        covered = covered.unionByName(single.join(again, ["core", "before", "content"]).select(
            "core", "whole", "before", (search.length - F.col("before")).alias("after")))

    covered = covered.withColumnRenamed("before", "back")
    spans = anchors.join(covered, ["core", "whole"]).groupBy("row_id", "row_hash").agg(F.collect_set(F.struct(
        (F.col("at") - F.col("back")).alias("start"), (F.col("at") + F.col("after")).alias("end"))).alias("spans"))
    return spans


def merged(spans: list[dict]) -> list[list[int]]:
    """The spans in order, with those that touch or overlap made one."""
    runs: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return runs


def groups(batches: Iterator[pa.RecordBatch], rows: int = 20_000, by: str = "core") -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that hold all rows of each key; input sorted by that key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        cores = table[by].to_numpy()
        cut = int(np.searchsorted(cores, cores[-1]))
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)
