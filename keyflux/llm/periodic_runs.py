"""Find stretches of words that repeat with a fixed period, and collapse them.

Each text is compressed to a grammar with Re-Pair: the most frequent pair of
neighbouring symbols becomes a new symbol until no pair repeats.  A periodic
stretch lies across the boundary between the two parts of some symbol, so each
symbol is searched once, however often the text derives it.  What is found is
carried to all places where the symbol stands, and overlapping finds of the same
period are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.llm.hashing import Spans, chunks, mix
from keyflux.llm.passages import word_units


class Grammar(NamedTuple):
    """Symbols below ``words`` are word ids; symbol ``words + i`` derives the pair ``rules[i]``."""

    words: int
    rules: list[tuple[int, int]]
    sequence: list[int]


def re_pair(ids: list[int]) -> Grammar:
    """Replace the most frequent pair of neighbours by a new symbol until no pair repeats.

    Of equally frequent pairs the one seen first goes first, which keeps the
    grammar of a periodic text shallow.
    """
    words, n = max(ids, default=-1) + 1, len(ids)
    symbols: list[int | None] = list(ids)
    following, preceding = list(range(1, n + 1)), list(range(-1, n - 1))
    places: dict[tuple[int, int], list[int]] = {}
    for i, pair in enumerate(zip(ids, ids[1:])):
        places.setdefault(pair, []).append(i)
    queue = [(-len(at), order, pair) for order, (pair, at) in enumerate(places.items()) if len(at) > 1]
    heapq.heapify(queue)
    made, rules = len(places), []
    while queue:
        count, order, pair = heapq.heappop(queue)
        left, right = pair
        current, free = [], 0
        for i in places[pair]:
            j = following[i]
            if i >= free and symbols[i] == left and j < n and symbols[j] == right:
                current.append(i)
                free = j + 1
        places[pair] = current
        if len(current) < 2:
            continue
        if queue and -len(current) > queue[0][0]:  # others are more frequent by now
            heapq.heappush(queue, (-len(current), order, pair))
            continue
        symbol = words + len(rules)
        rules.append(pair)
        new: dict[tuple[int, int], list[int]] = {}
        for i in current:
            j = following[i]
            symbols[i], symbols[j] = symbol, None
            after = following[i] = following[j]
            if after < n:
                preceding[after] = i
        for i in current:
            if preceding[i] >= 0:
                new.setdefault((symbols[preceding[i]], symbol), []).append(preceding[i])
            if following[i] < n and symbols[following[i]] != symbol:
                new.setdefault((symbol, symbols[following[i]]), []).append(i)
        for other, at in new.items():
            places[other] = at
            if len(at) > 1:
                heapq.heappush(queue, (-len(at), made, other))
            made += 1
    return Grammar(words, rules, [s for s in symbols if s is not None])


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays agree."""
    n, done, step = min(len(a), len(b)), 0, 16
    while done < n:
        end = min(done + step, n)
        same = a[done:end] == b[done:end]
        if not same.all():
            return done + int(same.argmin())
        done, step = end, step * 4
    return n


def runs_across(text: np.ndarray, middle: int, least: int, repeats: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of the periodic stretches of ``text`` that hold both sides of ``middle``.

    A stretch has at least ``least`` elements and ``repeats`` periods, so a whole
    period of it lies on one side of the boundary.  The element next to the
    boundary occurs again one period away, which leaves few periods to try.
    """
    most = len(text) // repeats
    ahead = np.flatnonzero(text[middle:middle + most] == text[middle - 1]) + 1
    first = max(0, middle - most)
    back = middle - first - np.flatnonzero(text[first:middle] == text[middle])
    found: list[tuple[int, int, int]] = []
    for period, at in sorted([*((q, middle) for q in ahead.tolist()), *((q, middle - q) for q in back.tolist())]):
        if any(period % q == 0 and start <= at and at + period <= end for start, end, q in found):
            continue  # part of a stretch that is known, or several of its periods
        start = at - agreement(text[:at][::-1], text[:at + period][::-1])
        end = at + period + agreement(text[at:], text[at + period:])
        if start < middle < end and end - start >= max(least, repeats * period):
            found.append((start, end, period))
    return found


def periodic_runs(ids: list[int], least: int = 24, repeats: int = 3) -> list[tuple[int, int, int]]:
    """(start, end, smallest period) of all maximal periodic stretches, in order."""
    words, rules, sequence = re_pair(ids)
    # What is left of the text is halved until every part is one symbol.
    rules = list(rules)
    level = sequence
    while len(level) > 1:
        pairs = list(zip(level[::2], level[1::2]))
        rest = level[len(pairs) * 2:]
        level = [*range(words + len(rules), words + len(rules) + len(pairs)), *rest]
        rules += pairs
    sizes = [1] * words
    for left, right in rules:
        sizes.append(sizes[left] + sizes[right])
    text = np.array(ids, np.int64)
    places: dict[int, list[np.ndarray]] = {level[0]: [np.zeros(1, np.int64)]} if level else {}
    stretches: set[tuple[int, int, int]] = set()
    for symbol in range(len(sizes) - 1, words - 1, -1):  # symbols come after their parts
        if sizes[symbol] < least or symbol not in places:
            continue
        at = np.concatenate(places.pop(symbol))
        left, right = rules[symbol - words]
        for part, shift in ((left, 0), (right, sizes[left])):
            if sizes[part] >= least:
                places.setdefault(part, []).append(at + shift)
        begin = int(at[0])
        for start, end, period in runs_across(text[begin:begin + sizes[symbol]], sizes[left], least, repeats):
            stretches.update((period, place + start, place + end) for place in at.tolist())
    merged: list[list[int]] = []
    for period, start, end in sorted(stretches):
        if merged and merged[-1][0] == period and start <= merged[-1][2] - period:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([period, start, end])
    return sorted((start, end, period) for period, start, end in merged)


def repetitive_parts(texts: list[bytes], window: int, least: int) -> Iterator[tuple[int, int, int]]:
    """(text, start, end) of the stretches of words in which every ``window`` words occur again in the text.

    With ``window`` a third of ``least``, each periodic run of three or more
    periods lies whole in one of them, so other words need no grammar.
    """
    values, begins, ends = word_units(texts)
    n = len(values) - window + 1
    if n <= 0:
        return
    at = np.arange(n)
    text = np.searchsorted(begins, at, "right") - 1
    keys = mix(Spans(values).hash(at, at + window) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    keys[at + window > ends[text]] = 0
    order = np.argsort(keys, kind="stable")
    same = np.diff(keys[order]) == 0
    again = np.zeros(n + 2, np.int8)
    again[order[1:][same] + 1] = again[order[:-1][same] + 1] = 1
    again[1:-1][at + window > ends[text]] = 0
    change = np.diff(again)
    for start, end in zip(np.flatnonzero(change == 1).tolist(), np.flatnonzero(change == -1).tolist()):
        if end - start + window - 1 >= least:
            yield int(text[start]), start - int(begins[text[start]]), end - int(begins[text[start]]) + window - 1


FOUND = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def _collapse(least: int, repeats: int):
    def collapse(texts: pa.Array) -> pa.Array:
        rows = []
        for part in chunks(t.as_buffer().to_pybytes() for t in texts):
            words = [t.split() for t in part]
            runs: list[list[tuple[int, int, int]]] = [[] for _ in part]
            for text, first, last in repetitive_parts(part, least // 3, least):
                numbers: dict[bytes, int] = {}
                ids = [numbers.setdefault(w, len(numbers)) for w in words[text][first:last]]
                runs[text] += [(first + start, first + end, q) for start, end, q in periodic_runs(ids, least, repeats)]
            for own, found in zip(words, runs, strict=True):
                kept, at = [], 0
                for start, end in sorted((start + q, end) for start, end, q in found):
                    kept += own[at:start]
                    at = max(at, end)
                rows.append((len(own), [(start, end - start, q) for start, end, q in sorted(found, key=lambda r: (r[0], r[2]))],
                             b" ".join(kept + own[at:]).decode()))
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        types = [pa.int64(), pa.list_(run), pa.string()]
        columns = zip(*rows, strict=True) if rows else [[]] * 3
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          ["n_words", "runs", "collapsed"])
    return collapse


def collapse_runs(docs: DataFrame, least: int = 24, repeats: int = 3, text_col: str = "text",
                  into: str = "periodic") -> DataFrame:
    """``docs`` with a struct column ``into`` that tells where words repeat periodically.

    The struct has n_words; ``runs``, the start, length and smallest period of
    every maximal run of at least ``least`` words (6 or more) and ``repeats``
    periods (3 or more), by start and period; and ``collapsed``, the words joined
    by single spaces without those that a run contains after its first period.
    A null text has no words.  Every row stays, also repeated ones, and keeps its
    columns; a column named ``into`` is replaced.  A text is held by one task, with
    some hundred bytes for each word of its repetitive parts.
    """
    if least < 6 or repeats < 3:
        raise ValueError("runs need at least 6 words and 3 periods")
    found = F.arrow_udf(_collapse(least, repeats), FOUND)
    return docs.withColumn(into, found(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))))


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, the one with most periods, and hashes of all runs and the collapsed text."""
    rows = collapse_runs(docs.select("doc_id", "text")).select("doc_id", "periodic.runs", "periodic.collapsed")
    more = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]
    order = lambda a, b: F.when(more(a, b) != 0, F.signum(more(a, b))).when(
        a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"])).cast("int")
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = rows.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.get(F.array_sort("runs", order), F.lit(0)).alias("run"),
                       F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
                       F.sha2("collapsed", 256).alias("collapsed_sha256"))
    exponent = F.floor(1000 * F.col("run.length") / F.col("run.period"))
    return rows.select("doc_id", "n_runs", "run.start", "run.length", "run.period", exponent.alias("exponent_milli"),
                       "runs_sha256", "collapsed_sha256")
