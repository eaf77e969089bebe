"""Remove repeated byte strings, found with the interval tree of a suffix array.

The surroundings of an anchor are sorted by what follows the anchor, which makes
them a suffix array; the common prefixes of neighbours enhance it.  A scan with
a stack visits every interval of suffixes with a common prefix.  Within an
interval, suffixes whose preceding bytes also agree far enough back form a
repeat; the group of all its occurrences is reported, not only neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm.common import identified, read_table, restored, with_key
from keyflux.llm.passages import Search, byte_units, groups, merged, repeated_spans


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def prefix_intervals(prefixes: list[int]) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of every maximal run of suffixes with a common prefix.

    ``prefixes`` holds the common prefix of each suffix with the next one.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*prefixes, 0]):
        first = i
        while stack and stack[-1][0] > length:
            depth, first = stack.pop()
            yield depth, first, i
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def repeat_groups(before: list[bytes], after: list[bytes], length: int) -> Iterator[tuple[list[int], int, int]]:
    """Maximal repeats of at least ``length`` bytes across a common anchor.

    ``after`` is sorted and holds what follows the anchor of each occurrence,
    ``before`` what precedes it, last byte first.  Yields the occurrences with
    the bytes that all of them share before and after the anchor.
    """
    order = {i: rank for rank, i in enumerate(sorted(range(len(before)), key=before.__getitem__))}
    for depth, first, last in prefix_intervals([common_prefix(a, b) for a, b in zip(after, after[1:])]):
        # Neighbours by preceding bytes; where these agree too little, no repeat
        # spans both sides, so the interval falls apart there.
        members = sorted(range(first, last + 1), key=order.__getitem__)
        shared = [common_prefix(before[a], before[b]) for a, b in zip(members, members[1:])]
        need = max(0, length - depth)
        if need == 0:
            yield members, min(shared), depth
        for back, low, high in prefix_intervals(shared):
            if back >= need:
                yield members[low:high + 1], back, depth


def _compare(length: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches):
            cores, wholes = table["core"].to_numpy(), table["whole"].to_numpy()
            before = [b[::-1] for b in table["before"].to_pylist()]
            after, copied = table["after"].to_pylist(), table["copied"].to_pylist()
            covered = []
            edges = [0, *(np.flatnonzero(np.diff(cores)) + 1).tolist(), len(cores)]
            for begin, end in zip(edges, edges[1:]):
                # Repeated rows of a table bring the same surroundings again.
                rows = list({int(wholes[i]): i for i in range(begin, end)}.values())
                # Copied surroundings are two equal suffixes.
                rows = [i for i in rows for _ in range(2 if copied[i] else 1)]
                best: dict[int, list[int]] = {}
                for members, back, ahead in repeat_groups([before[i] for i in rows], [after[i] for i in rows], length):
                    for m in members:
                        reach = best.setdefault(rows[m], [0, 0])
                        reach[0], reach[1] = max(reach[0], back), max(reach[1], ahead)
                covered += [(int(cores[i]), int(wholes[i]), *reach) for i, reach in best.items()]
            if covered:
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*covered), types)],
                                      ["core", "whole", "before", "after"])
    return compare


REMOVED = "struct<n_bytes: long, n_removed: long, n_spans: long, kept_sha256: string, kept_text: string>"


def _removed(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, runs in zip(texts, spans.to_pylist(), strict=True):
        data, kept, at = text.as_buffer().to_pybytes(), [], 0
        runs = merged(runs or [])
        for start, end in runs:
            kept.append(data[at:start])
            at = end
        rest = b"".join([*kept, data[at:]])
        rows.append((len(data), len(data) - len(rest), len(runs), hashlib.sha256(rest).hexdigest(),
                     rest.decode("utf-8", "ignore")))
    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes found elsewhere too.

    ``docs`` has doc_id and text.  All copies go, the first included; strings are
    judged on the input, and none crosses from one text to the next.  Returns
    ``docs`` as ``common.with_key`` splits it, and a struct ``removed`` of n_bytes,
    n_removed, n_spans (maximal removed runs), kept_sha256 and kept_text.  In
    kept_text, characters of which only some bytes are left are dropped too.  A
    null text counts as empty; repeated rows are separate documents, so each makes
    the other a repeat.
    """
    reach = length * 3 // 4
    search = Search(byte_units, length, reach, min(32, length - reach + 1), _compare(length))
    spans = repeated_spans(identified(docs), search)
    rows = with_key(docs).join(spans, ["row_id", "row_hash"], "left")
    removed = F.arrow_udf(_removed, REMOVED)
    return rows.select("row", "row_id", "row_hash", removed(F.coalesce("row_text", F.lit("")), "spans").alias("removed"))


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with the repeated strings taken out of their texts; every row stays."""
    rows = remove_repeats(docs, length).withColumn("row_text", F.col("removed.kept_text"))
    return restored(rows, docs.columns)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated strings of 400 bytes removed from the ``documents`` table."""
    rows = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("row.doc_id", "removed.n_bytes", "removed.n_removed", "removed.n_spans", "removed.kept_sha256")
