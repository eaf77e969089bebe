"""Pack tokenized documents into sequences of a fixed length by best-two-fit.

Documents longer than a sequence are cut into pieces.  A sequence is filled
greedily with the longest piece that still fits; then its smallest piece gives
way to two others if they fill the space more tightly.  Only lengths are
shuffled, never tokens.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm.common import cut_lineage, identified, read_table, tokenizer_file
from keyflux.llm.hashing import chunks, joined, word_hashes

# Pieces that one task packs.  Each task leaves at most a few sequences with
# room, so larger groups waste less and smaller ones need less memory.
PIECES_PER_GROUP = 200_000
# Words whose tokens a task remembers before it starts anew.
REMEMBERED_WORDS = 250_000

PIECES = "doc_id long, row_hash long, piece int, start long, length long, ids_crc32 long"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class WordTokens:
    """Tokens of texts, worked out once for each word.

    The vocabulary never joins text across white space, so the tokens of a text
    are those of its words, one after another.
    """

    # What the vocabulary's own steps take apart, for words of Western letters.
    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    WESTERN = re.compile(r"[!-~\xa1-\xff]+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[int, bytes] = {}
        self.parts: dict[str, bytes] = {}
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in shown]
        self.symbols = {b: chr(256 + i) for i, b in enumerate(hidden)}

    def of_texts(self, texts: list[bytes], end: bytes) -> list[bytes]:
        """The tokens of each text as 32-bit numbers, followed by ``end``."""
        data, begins = joined(texts)
        starts, ends, hashes = word_hashes(data)
        codes, distinct = pd.factorize(hashes)
        first = np.zeros(len(distinct), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
            self.parts.clear()
        known, found = self.words, []
        for key, at in zip(distinct.tolist(), first.tolist(), strict=True):
            ids = known.get(key)
            if ids is None:
                ids = known[key] = self.of_word(data[starts[at]:ends[at]].tobytes().decode())
            found.append(ids)
        tokens = np.frombuffer(b"".join(found), "<u4")
        sizes = np.array([len(ids) // 4 for ids in found], np.int64)
        counts = sizes[codes]
        to = np.cumsum(np.append(0, counts))
        source = np.repeat((np.cumsum(sizes) - sizes)[codes] - to[:-1], counts) + np.arange(to[-1])
        ids, bounds = tokens[source], to[np.searchsorted(starts, begins)].tolist()
        return [ids[a:b].tobytes() + end for a, b in zip(bounds, bounds[1:])]

    def of_word(self, text: str) -> bytes:
        if text.isascii() and text.isalpha():
            return self.parts.get(lower := text.lower()) or self.of_part(lower)
        if self.WESTERN.fullmatch(text) and "<|" not in text:
            return b"".join([self.parts.get(p) or self.of_part(p) for p in self.PARTS.findall(text.lower())])
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def of_part(self, part: str) -> bytes:
        symbols = part if part.isascii() else part.encode().decode("latin-1").translate(self.symbols)
        ids = b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(symbols)])
        self.parts[part] = ids
        return ids


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One set of remembered words for all tasks of a Python worker."""
    return WordTokens(path)


def _pieces(tokenizer_path: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_path)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            keys = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            for texts in chunks(t.as_buffer().to_pybytes() for t in batch.column(2)):
                for ids, (doc_id, row_hash) in zip(tokens.of_texts(texts, end), keys):
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        rows.append((doc_id, row_hash, k, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                  ["doc_id", "row_hash", "piece", "start", "length", "ids_crc32"])
    return cut


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each length; no bin exceeds ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    first = np.searchsorted(lengths[order], np.arange(capacity + 2)).tolist()
    left = [b - a for a, b in zip(first, first[1:])]  # pieces left of each length
    there = sum(1 << n for n, count in enumerate(left) if count)  # a bit for each length that is left
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def longest(room: int) -> int:
        return (there & ((1 << (room + 1)) - 1)).bit_length() - 1 if room > 0 else -1

    def take(n: int) -> None:
        nonlocal there
        left[n] -= 1
        if not left[n]:
            there ^= 1 << n

    def put_back(n: int) -> None:
        nonlocal there
        left[n] += 1
        there |= 1 << n

    number = 0
    while there:
        room, inside = capacity, []
        while (n := longest(room)) > 0:
            take(n)
            inside.append(n)
            room -= n
        if room and there:
            smallest = inside.pop()
            gap, best = room + smallest, (smallest, smallest, 0)
            a = longest(gap - 1)
            while a > 0 and 2 * a > best[0]:
                take(a)
                b = longest(min(a, gap - a))
                put_back(a)
                if b > 0 and a + b > best[0]:
                    best = (a + b, a, b)
                if best[0] == gap:
                    break
                a = longest(a - 1)
            if best[2]:
                put_back(smallest)
                take(best[1])
                take(best[2])
            inside += [n for n in best[1:] if n]
        at = 0
        for n in inside:
            row = order[first[n]]
            first[n] += 1
            bins[row], offsets[row] = number, at
            at += n
        number += 1
    return bins, offsets


def _pack(capacity: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        # The order in which a shuffle delivers rows may change; the result may not.
        rows = rows.sort_by([(c, "ascending") for c in ("group", "doc_id", "row_hash", "piece")])
        groups = rows["group"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(groups)]
        for begin, end in zip(edges, edges[1:]):
            part = rows.slice(begin, end - begin)
            bins, offsets = best_two_fit(part["length"].to_numpy(), capacity)
            placed = part.drop_columns(["group", "row_hash"]).append_column(
                "sequence_id", pa.array((int(groups[begin]) << 32) + bins)).append_column("offset", pa.array(offsets))
            yield from placed.to_batches()
    return place


def pack(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences.

    Returns one row for each piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  Every document ends with ``end_id``; a null or
    empty text is that token alone.  Repeated rows are packed as often as they
    occur.  An empty table gives an empty result.
    """
    path = tokenizer_path or tokenizer_file("word_bpe_49k.json")
    rows = identified(docs, "doc_id").select(F.col("doc_id").cast("long"), "row_hash", "row_text")
    pieces = cut_lineage(rows.mapInArrow(_pieces(path, capacity, end_id), PIECES))
    groups = -(-pieces.count() // PIECES_PER_GROUP) or 1
    group = F.pmod(F.xxhash64("doc_id", "row_hash", "piece"), F.lit(groups))
    return pieces.withColumn("group", group).repartition(groups, "group").mapInArrow(_pack(capacity), PLACED)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens."""
    return pack(read_table(spark, folder, "documents"))
