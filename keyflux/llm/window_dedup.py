"""Remove repeated runs of words, found with an FM-index.

The surroundings of common anchors are dealt to shards.  Each shard indexes its
words in an FM-index: the Burrows-Wheeler transform in a wavelet tree of packed
bits.  The same surroundings are then streamed against the index.  Backward
search extends a match word by word as long as it occurs twice, and intervals
that reach the minimum length are reported.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm.common import identified, read_table
from keyflux.llm.passages import Search, groups, merged, repeated_spans, word_units


class PackedBits:
    """Bits with the number of ones before any place, in a bit and a half each."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, low = at >> 6, (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class FmIndex:
    """An index of a sequence of small numbers that counts occurrences of any pattern."""

    def __init__(self, symbols: np.ndarray, depth: int, weights: np.ndarray):
        """``depth`` is the length of the longest pattern; suffixes are sorted that far.

        ``weights`` tells for how many occurrences what starts at a symbol stands.
        """
        n = len(symbols)
        rank, reach = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
        while True:
            ahead = np.zeros(n, np.int64)
            ahead[:max(0, n - reach)] = rank[reach:] + 1
            key = rank * (n + 2) + ahead
            order = np.argsort(key, kind="stable")
            if reach >= depth:
                break
            rank[order] = np.cumsum(np.append(0, np.diff(key[order]) != 0))
            reach *= 2
        self.weight = np.append(0, np.cumsum(weights[order]))
        transform = symbols[order - 1]
        self.levels = max(1, int(symbols.max()).bit_length())
        self.first = np.append(0, np.cumsum(np.bincount(symbols, minlength=1 << self.levels)))
        self.tree, self.zeros = [], []
        for level in range(self.levels - 1, -1, -1):
            bits = (transform >> level & 1).astype(np.uint8)
            self.tree.append(PackedBits(bits))
            self.zeros.append(int(n - bits.sum()))
            transform = np.concatenate([transform[bits == 0], transform[bits == 1]])
        everything = np.arange(1 << self.levels)
        self.origin = self._descend(everything, np.zeros(len(everything), np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for k, (bits, zeros) in enumerate(zip(self.tree, self.zeros, strict=True)):
            ones = bits.ones(at)
            at = np.where(symbols >> (self.levels - 1 - k) & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with a symbol followed by what an interval matched."""
        start = self.first[symbols] - self.origin[symbols]
        return start + self._descend(symbols, low), start + self._descend(symbols, high)

    def times(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """How often the text has what an interval matched."""
        return self.weight[high] - self.weight[low]


def repeated_wholes(index: FmIndex, text: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of the stretches of ``text`` between ``begins`` and ``ends`` the index has twice or more as a whole."""
    found, left, at = np.zeros(len(begins), bool), np.flatnonzero(ends > begins), ends.copy()
    low, high = np.zeros(len(begins), np.int64), np.full(len(begins), len(text), np.int64)
    while len(left):
        at[left] -= 1
        low[left], high[left] = index.extend(text[at[left]], low[left], high[left])
        left = left[index.times(low[left], high[left]) > 1]
        found[left[at[left] == begins[left]]] = True
        left = left[at[left] > begins[left]]
    return found


def repeated_windows(index: FmIndex, text: np.ndarray, begins: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Starts of the windows of ``text`` between ``begins`` and ``ends`` that the index has twice or more.

    Stretches that are repeated as a whole need one search each, and the others
    one for each window.  All are searched side by side.  A match that ends early, at some
    word, rules out every window that contains that word and the end.
    """
    begins, ends = begins[ends - begins >= length], ends[ends - begins >= length]
    whole = repeated_wholes(index, text, begins, ends)
    n = (ends - begins - length + 1)[whole]
    found = [np.repeat(begins[whole] - np.cumsum(n) + n, n) + np.arange(n.sum())]
    window, last = begins[~whole], (ends - length)[~whole]
    at = window + length
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(text), np.int64)
    while len(window):
        at = at - 1
        low, high = index.extend(text[at], low, high)
        missed = index.times(low, high) < 2
        matched = ~missed & (at == window)
        found.append(window[matched])
        over = missed | matched
        window = np.where(over, at + 1, window)
        at = np.where(over, window + length, at)
        low, high = np.where(over, 0, low), np.where(over, len(text), high)
        if (done := window > last).any():
            window, last, at, low, high = (x[~done] for x in (window, last, at, low, high))
    return np.concatenate(found)


def _compare(length: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches):
            cores, wholes = table["core"].to_numpy(), table["whole"].to_numpy()
            # Repeated rows of a table bring the same surroundings again.
            pairs = np.unique(np.stack([cores, wholes]), axis=1, return_index=True)[1]
            cores, wholes, shard = cores[pairs], wholes[pairs], table.take(pairs)
            parts = [b + a for b, a in zip(shard["before"].to_pylist(), shard["after"].to_pylist())]
            ends = np.cumsum([len(p) // 8 + 1 for p in parts]) - 1
            begins = np.append(0, ends[:-1] + 1)
            hashes = np.frombuffer(b"\0\0\0\0\0\0\0\0".join([*parts, b""]), np.uint64)
            symbols = np.unique(hashes, return_inverse=True)[1] + 1
            symbols[ends] = 0
            # Copied surroundings are indexed once and count as two.
            weights = np.repeat(shard["copied"].to_numpy().astype(np.int64) + 1, ends - begins + 1)
            index = FmIndex(symbols, int((ends - begins).max()), weights)
            starts = np.sort(repeated_windows(index, symbols, begins, ends, length))
            if len(starts):
                which = np.searchsorted(begins, starts, "right") - 1
                new = np.flatnonzero((np.diff(starts, prepend=-2) > 1) | (np.diff(which, prepend=-1) > 0))
                run_end = starts[np.append(new[1:], len(starts)) - 1] + length
                which, anchor = which[new], np.array([len(b) // 8 for b in shard["before"].to_pylist()])[which[new]] + begins[which[new]]
                yield pa.record_batch(
                    [pa.array(cores[which]), pa.array(wholes[which]), pa.array((anchor - starts[new]).astype(np.int32)),
                     pa.array((run_end - anchor).astype(np.int32))], ["core", "whole", "before", "after"])
    return compare


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
            data = text.as_buffer().to_pybytes()
            words, kept, at = data.split(), [], 0
            for start, end in merged(spans or []):
                kept += words[at:start]
                at = end
            kept += words[at:]
            rest = b" ".join(kept)
            rows.append((len(words), len(words) - len(kept), hashlib.sha256(rest).hexdigest(), rest.decode()))
        types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)]
        yield pa.record_batch([batch.column(0), *columns], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


REMOVED = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def remove_repeated_windows(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove every word that lies in a run of ``length`` words found elsewhere too.

    ``docs`` has doc_id and text.  All copies go, the first included; runs are
    judged on the input, and none crosses from one text to the next.  Returns for
    each row doc_id, n_words, n_removed, kept_sha256 and kept_text, which joins
    the other words by one space.  A null text has no words; repeated rows are
    separate documents, so each makes the other a repeat.
    """
    rows = identified(docs, "doc_id")
    reach = max(1, length * 6 // 7)
    search = Search(word_units, length, reach, min(4, length - reach + 1), _compare(length))
    spans = repeated_spans(rows, search)
    joined = rows.join(spans, ["row_id", "row_hash"], "left")
    return joined.select(F.col("doc_id").cast("long"), "row_text", "spans").mapInArrow(_remove, REMOVED)


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated runs of 35 words removed from the ``documents`` table."""
    return remove_repeated_windows(read_table(spark, folder, "documents")).drop("kept_text")
