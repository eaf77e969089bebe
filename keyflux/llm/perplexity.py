"""Quality rules: text statistics and bands of n-gram perplexity.

A modified Kneser-Ney model of words is counted over the whole corpus, one for
each language.  Words that no other text has are spelled out by a second model,
of the characters of words.  Documents are rejected if their words come in an
order that is too unlikely for their language, or if their spelling is outside
its band: above it is noise, below it are signs that repeat without end.

The n-grams grow in number with the corpus and are never in one place.  They are
kept as sorted arrays, in shards by a hash of their context.  Documents are put
into blocks; a block sends its n-grams of every order to the shards and gets
their counts back.  From the highest order down, the shards of one order tell
those of the next how many different units come before each shorter n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm.common import cut_lineage, read_table
from keyflux.llm.hashing import Spans, chunks, joined, mix, word_hashes

# The highest order of n-grams of each kind of unit.
ORDERS = {"word": 3, "character": 5}
# Bytes of text in a block, and for each shard.
BLOCK = 8_000_000
SHARD = 16_000_000
# Words or characters that are rated at a time: the arrays for so many fit a processor's cache.
TOGETHER = 1 << 13
# How hard texts are compressed, from 1 to 22.
PACKED = 5
# An n-gram is 32 bits of its context's hash, then 32 of its last unit's.
UNIT_BITS = np.uint64(32)
UNIT = np.uint64((1 << 32) - 1)
# Of a context's hash, the upper 32 bits tell contexts apart and the lower 16 choose the shard.
CONTEXT = ~np.uint64(0xFFFF0000)
SPACES = [9, 10, 11, 12, 13, 32]
# Scripts without spaces between words: Thai to Myanmar, Khmer, and the East Asian ones.
UNSPACED = np.array([0x0E00, 0x10A0, 0x1780, 0x1800, 0x2E80, 0xA4D0, 0xF900, 0xFB00, 0x20000, 0x40000])
CHARACTERS = 0x110000
# Spark's setting for the removal of shuffle files at the end of a query.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SIGNS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def stored_step(df: DataFrame) -> DataFrame:
    """``cut_lineage``, after which Spark removes the files of the shuffles on the way there.

    Each step sends about as much as all texts hold, so only one step's files are kept at a time.
    """
    conf = df.sparkSession.conf
    before = conf.get(REMOVE_SHUFFLES, None)
    conf.set(REMOVE_SHUFFLES, "true")
    try:
        return cut_lineage(df)
    finally:
        if before is None:
            conf.unset(REMOVE_SHUFFLES)
        else:
            conf.set(REMOVE_SHUFFLES, before)


def _ngrams(units: np.ndarray, before: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The n-gram that ends at each unit and the hash of its context, for every order from 1.

    ``before`` says how many units of the same text or word come before each.
    """
    context, found = np.zeros(len(units), np.uint64), []
    for k in range(order):
        if k:
            earlier = np.where(before >= k, np.roll(units, k), np.uint64(0))
            context = mix(context + mix(earlier + np.uint64(k))) & CONTEXT
        found.append((context & ~UNIT | units >> UNIT_BITS, context))
    return found


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys in ascending order, a place of each, and for every given key which one it is."""
    by_key = np.argsort(keys)
    found = keys[by_key]
    new = np.append(True, found[1:] != found[:-1])[:len(keys)]
    which = np.empty(len(keys), np.int64)
    which[by_key] = np.cumsum(new) - 1
    return found[new], by_key[new], which


class Sequences:
    """The words of texts, and the characters of all different words.

    In scripts without spaces every character is a word.  ``of`` has the text of
    each word and the word of each character, ``ngrams`` what ``_ngrams`` finds;
    ``word`` says for each word which spelling is its own, and ``spelled`` where
    spellings start.
    """

    def __init__(self, texts: list[bytes], below: int = 0):
        """All orders but the highest ``below`` ones of each kind."""
        decoded = [t.decode("utf-8", "replace") + "\n" for t in texts]
        points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
        begins = np.cumsum([0, *map(len, decoded)])
        space = np.isin(points, SPACES)
        alone = np.searchsorted(UNSPACED, points, "right") % 2 == 1
        new = ~space & (np.append(True, space[:-1]) | alone | np.append(False, alone[:-1]))
        starts = np.flatnonzero(new)
        ends = np.flatnonzero(~space & np.append(new[1:] | space[1:], True)) + 1
        values = mix(points.astype(np.uint64) + np.uint64(1))
        words = Spans(values).hash(starts, ends)
        text = np.searchsorted(begins, starts, "right") - 1
        before = np.arange(len(starts)) - np.searchsorted(starts, begins)[text]

        _, first, self.word = _groups(words)
        sizes = ends[first] - starts[first] + 1
        self.spelled = np.cumsum(sizes) - sizes
        inside = np.arange(sizes.sum()) - np.repeat(self.spelled, sizes)
        letters = values[np.minimum(np.repeat(starts[first], sizes) + inside, len(values) - 1)]
        letters[self.spelled + sizes - 1] = 0  # the end of the word
        self.sizes = np.bincount(text, ends - starts + 1, len(texts))
        self.of = {"word": text, "character": np.repeat(np.arange(len(first)), sizes)}
        self.ngrams = {"word": _ngrams(words, before, ORDERS["word"] - below),
                       "character": _ngrams(letters, inside, ORDERS["character"] - below)}


def discounts(n: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2, and 3 or more, if ``n`` n-grams occur 1, 2, 3 and 4 times."""
    n = [max(1, k) for k in n]
    y = n[0] / (n[0] + 2 * n[1])
    return np.append(0, np.clip([1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], 0.1, 0.9))


def log_chances(ngrams: list[np.ndarray], text: np.ndarray, counts: list[np.ndarray], taken: list[np.ndarray],
                unseen: np.ndarray | float) -> np.ndarray:
    """The log probability of each unit by the counts of all texts, or words, but its own.

    For every order from 1, ``ngrams`` has the n-gram that ends at each unit and
    ``counts`` five numbers for it: how often it occurs, how often its context
    does, and how many n-grams with this context occur once, twice and more.
    Below the highest order, an n-gram occurs as often as there are different
    units before it.  ``unseen`` is the log probability where no order knows more.
    """
    own_text, adds = mix(text.astype(np.uint64) + np.uint64(1)), np.ones(len(text))
    seen, left = np.zeros(len(text)), np.ones(len(text))
    for grams, (times, total, *followers), off in zip(reversed(ngrams), reversed(counts), reversed(taken), strict=True):
        # In ascending order, the n-grams of one text and context follow each other.
        found, first, which = _groups(mix(grams >> UNIT_BITS ^ own_text) & ~UNIT | grams & UNIT)
        _, context = _contexts(found)
        own = np.bincount(which, adds)
        others = np.maximum(0, times[first] - own).astype(np.int64)
        off_others = off[np.minimum(others, 3)]
        less = np.bincount(context, off[np.minimum(times[first], 3)] - off_others)
        total, context = total - np.bincount(context, own)[context][which], context[which]
        known = total > 0
        total = np.maximum(total, 1)
        seen += left * known * (others - off_others)[which] / total
        left *= np.where(known, (off[1:] @ followers - less[context]) / total, 1)
        # Only this text has these n-grams, so the next shorter ones owe it one unit before them.
        adds = np.zeros(len(text))
        adds[first[others == 0]] = 1
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(seen), np.log(np.maximum(left, 1e-12)) + unseen)


def _stored(values: np.ndarray) -> bytes:
    """Whole numbers in few bytes, small ones in the fewest."""
    return zstandard.compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes())


def _loaded(stored: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(stored), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _stored_hashes(hashes: np.ndarray) -> list[bytes]:
    """Hashes of which many are equal: the steps between the different ones, and which of these each is."""
    found, which = np.unique(hashes, return_inverse=True)
    return [_stored(np.diff(found, prepend=np.uint64(0))), _stored(which)]


def _loaded_hashes(stored: list[bytes]) -> np.ndarray:
    steps, which = map(_loaded, stored)
    return np.cumsum(steps.view(np.uint64))[which]


def _stored_grams(grams: np.ndarray) -> list[bytes]:
    """N-grams in ascending order: the steps between their contexts, and their last units."""
    return [_stored(np.diff(grams >> UNIT_BITS, prepend=np.uint64(0))), *_stored_hashes(grams & UNIT)]


def _loaded_grams(stored: list[bytes]) -> np.ndarray:
    return np.cumsum(_loaded(stored[0]).view(np.uint64)) << UNIT_BITS | _loaded_hashes(stored[1:])


def _contexts(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of n-grams in ascending order, the first with each context, and the number of each one's context."""
    new = np.diff(grams >> UNIT_BITS, prepend=~grams[:1] >> UNIT_BITS) != 0
    return np.flatnonzero(new), np.cumsum(new) - 1


def _shards(grams: np.ndarray, context: np.ndarray, order: int, n: int) -> list[np.ndarray]:
    """Where the n-grams of each of ``n`` shards are; those with one context are in one shard, but single units are spread."""
    shard = (mix(grams if order == 1 else context) % np.uint64(n)).astype(np.int64)
    narrow = shard.astype(np.uint16) if n <= 1 << 16 else shard  # sorts faster
    return np.split(np.argsort(narrow, kind="stable"), np.cumsum(np.bincount(shard, minlength=n))[:-1])


def _n_shards(kind: str, n: int) -> int:
    """Characters have far fewer n-grams than words."""
    return n if kind == "word" else n // 16 + 1


class Block:
    """The n-grams of texts of one language, and which of them end at each unit.

    ``grams`` has, by kind and order, all n-grams in ascending order and the unit
    where each is found first; ``which`` the number of the n-gram at each unit.
    """

    def __init__(self, texts: list[bytes], below: int | None = None):
        """All orders, or only the one that is ``below`` the highest of each kind by so much."""
        self.found, self.grams, self.which = Sequences(texts, below or 0), {}, {}
        for kind, ngrams in self.found.ngrams.items():
            for order, (grams, _) in enumerate(ngrams, 1):
                if below in (None, ORDERS[kind] - order):
                    found, first, self.which[kind, order] = _groups(grams)
                    self.grams[kind, order] = found, first

    def shards(self, n: int) -> Iterator[tuple[str, int, int, np.ndarray]]:
        """Kind, order and shard, and which n-grams are there."""
        for (kind, order), (grams, first) in self.grams.items():
            context = self.found.ngrams[kind][order - 1][1][first]
            for shard, at in enumerate(_shards(grams, context, order, _n_shards(kind, n))):
                if len(at):
                    yield kind, order, shard, at


def _unpacked(packs: pa.Table) -> tuple[pa.Table, list[bytes]]:
    """The documents of packs and their texts, as ``measured`` packed them."""
    docs = pa.concat_tables(pa.Table.from_struct_array(c.flatten()) for c in packs.column("docs").chunks)
    texts, sizes = [], iter(docs.column("n_bytes").to_pylist())
    for n, packed in zip(packs.column("docs").combine_chunks().value_lengths().to_pylist(),
                         packs.column("texts").to_pylist(), strict=True):
        data, at = zstandard.decompress(packed), 0
        for size in islice(sizes, n):
            texts.append(data[at:at + size])
            at += size
    return docs, texts


def vocabulary(texts: list[bytes]) -> bytes:
    """The different words of texts, with a space between them."""
    return b" ".join(sorted(set(b" ".join(texts).split())))


def _by_lang(langs: list[str]) -> dict[str, list[int]]:
    found: dict[str, list[int]] = {}
    for i, lang in enumerate(langs):
        found.setdefault(lang, []).append(i)
    return found


SENT = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("kind", pa.string()), ("ngram_order", pa.int32()),
                  ("shard", pa.int32()), ("grams", pa.list_(pa.binary())), ("times", pa.binary()), ("shorter", pa.list_(pa.binary()))])
SENT_COLUMNS = ("block long, lang string, kind string, ngram_order int, shard int, grams array<binary>, times binary, "
                "shorter array<binary>")
TALLIED = pa.schema([*SENT, ("counts", pa.list_(pa.binary())), ("sums", pa.list_(pa.int64()))])
TALLIED_COLUMNS = f"{SENT_COLUMNS}, counts array<binary>, sums array<long>"


def _requests(block: Block, number: int, lang: str, n_shards: int) -> list[dict]:
    """What a block sends to the shards; lower orders get their times from the order above."""
    rows = []
    for kind, order, shard, at in block.shards(n_shards):
        grams, first = (x[at] for x in block.grams[kind, order])
        shorter = block.found.ngrams[kind][max(0, order - 2)][1][first[_contexts(grams)[0]]]
        times = _stored(np.bincount(block.which[kind, order])[at]) if order == ORDERS[kind] else None
        rows.append({"block": number, "lang": lang, "kind": kind, "ngram_order": order, "shard": shard,
                     "grams": _stored_grams(grams), "times": times, "shorter": _stored_hashes(shorter)})
    return rows


def _tally(held: pa.Table, n_shards: int) -> pa.Table:
    """Add up the n-grams that a shard was sent, answer each block, and tell the shards of the next lower order.

    A block gets the times of its n-grams, and once for each of their contexts
    its times and how many n-grams with it occur once, twice and more.  The row
    with ``sums`` has how many n-grams occur once to four times, and the sums of
    the numbers for contexts.
    """
    rows = held.to_pylist()
    sent = [_loaded_grams(r["grams"]) for r in rows]
    grams, _, at = _groups(np.concatenate(sent))
    given = [_loaded(r["times"]) if r["times"] else np.zeros(len(g), np.int64) for r, g in zip(rows, sent, strict=True)]
    times = np.bincount(at, np.concatenate(given)).astype(np.int64)
    found, context = _contexts(grams)
    by_context = [np.bincount(context, x, len(found)).astype(np.int64) for x in (times, times == 1, times == 2, times > 2)]
    shorter, answers = np.zeros(len(found), np.uint64), []
    key = {k: rows[0][k] for k in ("lang", "kind", "ngram_order", "shard")}
    for r, own in zip(rows, np.split(at, np.cumsum([len(g) for g in sent])[:-1]), strict=True):
        if r["block"] is not None:
            contexts = context[own[_contexts(grams[own])[0]]]
            shorter[contexts] = _loaded_hashes(r["shorter"])
            answers.append(key | {"block": r["block"], "counts": [_stored(c) for c in (times[own], *(c[contexts] for c in by_context))]})
    answers.append(key | {"sums": [*(int((times == k).sum()) for k in (1, 2, 3, 4)), *(int(c.sum()) for c in by_context)]})
    if (order := key["ngram_order"] - 1):
        lower, first, which = _groups(shorter[context] & ~UNIT | grams & UNIT)
        before = np.bincount(which)
        for shard, to in enumerate(_shards(lower, shorter[context[first]], order, _n_shards(key["kind"], n_shards))):
            if len(to):
                answers.append(key | {"ngram_order": order, "shard": shard, "grams": _stored_grams(lower[to]), "times": _stored(before[to])})
    return pa.Table.from_pylist(answers, TALLIED)


def _losses(block: Block, n: int, counts: dict[tuple[str, int], np.ndarray], taken: dict[tuple[str, int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The mean negative log probability of a character in each of ``n`` texts: as part of its word's, and as spelled."""
    found = block.found

    def of(kind: str, unseen: np.ndarray | float) -> np.ndarray:
        keys, text = [(kind, order) for order in range(1, ORDERS[kind] + 1)], found.of[kind]
        # Only units of one text, or word, have to be rated together.
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        edges = np.unique(np.append(starts[np.searchsorted(starts, np.arange(0, starts[-1] + 1, TOGETHER))], len(text)))
        unseen = np.broadcast_to(unseen, len(text))
        return np.concatenate([
            log_chances([grams[a:b] for grams, _ in found.ngrams[kind]], text[a:b],
                        [counts[k][:, block.which[k][a:b]] for k in keys], [taken[k] for k in keys], unseen[a:b])
            for a, b in zip(edges, edges[1:])])

    spelled = np.add.reduceat(of("character", -np.log(CHARACTERS)), found.spelled)[found.word]
    return tuple(-np.bincount(found.of["word"], x, n) / np.maximum(found.sizes, 1) for x in (of("word", spelled), spelled))


def text_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Counts of words and repetition for each text, as ``rated`` describes them."""
    data, begins = joined(texts)
    starts, ends, hashes = word_hashes(data)
    n = len(texts)
    text_of = np.searchsorted(begins, starts, "right") - 1
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    words = np.bincount(text_of, minlength=n)

    window = np.arange(max(0, len(starts) - 7))
    window = window[text_of[window] == text_of[window + 7]]
    keys = Spans(hashes).hash(window, window + 8) ^ mix(text_of[window].astype(np.uint64))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    change = np.zeros(len(starts) + 1, np.int64)
    again = window[times[which] > 1]
    np.add.at(change, again, 1)
    np.add.at(change, again + 8, -1)
    repeated = np.cumsum(change)[:-1] > 0

    line_ends = np.flatnonzero(data == 10)
    line_starts = np.append(0, line_ends[:-1] + 1)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_text = np.searchsorted(begins, line_starts, "right") - 1
    lines = Spans(mix(data.astype(np.uint64) + np.uint64(1))).hash(line_starts, line_ends) ^ mix(line_text.astype(np.uint64))
    first = np.unique(lines, return_index=True)[1]
    count = lambda of, where=None: np.bincount(of if where is None else of[where], minlength=n)
    signs = np.append(0, np.cumsum(SIGNS[data]))
    return {
        "n_words": words,
        "word_chars": np.bincount(text_of, characters[ends] - characters[starts], minlength=n).astype(np.int64),
        "n_symbols": signs[begins[1:]] - signs[begins[:-1]],
        "n_dup_lines": count(line_text) - count(line_text[first]),
        "n_repeat_words": count(text_of, repeated),
    }


DOCUMENT = ("doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, n_bytes long")


def measured(docs: DataFrame) -> DataFrame:
    """Statistics of ``docs`` (doc_id, lang, text) and the texts, in packs of about a megabyte.

    A pack has its documents as an array of structs, their texts compressed
    together, and the block that it is in.

    ``n_words`` and ``word_chars`` count words and the characters in them,
    ``n_symbols`` the characters ``# * $ % & | < >``, ``n_dup_lines`` lines with
    a word that repeat an earlier line of the text, and ``n_repeat_words`` words
    in runs of eight that occur twice or more in the text.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, done = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            at = 0
            for texts in chunks((t.as_buffer().to_pybytes() for t in batch.column(2)), 1_000_000):
                sizes = np.array([len(t) for t in texts])
                ids = batch.slice(at, len(texts))
                columns = {"doc_id": ids.column(0), "lang": ids.column(1), **text_statistics(texts), "n_bytes": sizes}
                rows = pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns.values()], list(columns))
                yield pa.record_batch(
                    [pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), rows),
                     pa.array([zstandard.compress(b"".join(texts), PACKED)], pa.binary()), pa.array([first + done // BLOCK])],
                    ["docs", "texts", "block"])
                at, done = at + len(texts), done + int(sizes.sum())

    return docs.select(F.col("doc_id").cast("long"), "lang", "text").mapInArrow(
        measure, f"docs array<struct<{DOCUMENT}>>, texts binary, block long")


def shards_by_lang(rows: DataFrame) -> dict[str, int]:
    """How many shards the n-grams of each language get, for rows of ``measured``.

    Every block sends rows to all shards of its languages, so a language gets no
    more of them than its own texts need.
    """
    sizes = rows.select(F.inline("docs")).groupBy("lang").agg(F.sum("n_bytes")).collect()
    return {lang: n // SHARD + 1 for lang, n in sizes}


def rated(docs: DataFrame) -> DataFrame:
    """The statistics of ``measured``, ``log_perplexity`` and ``log_spelling``.

    These are mean negative log probabilities of a character: as part of a word
    after the words before it, and as part of a word that stands alone.

    A document is rated by what all the others hold, so that noise does not vouch for itself.
    """
    rows = cut_lineage(measured(docs))
    n_shards = shards_by_lang(rows)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, list[bytes]]]:
        packs = (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))
        for block, own in groupby(packs, lambda pack: pack.column("block")[0].as_py()):
            docs, texts = _unpacked(pa.Table.from_batches(own))
            for lang, which in _by_lang(docs.column("lang").to_pylist()).items():
                yield block, lang, [texts[i] for i in which]

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, lang, texts in blocks(batches):
            yield pa.record_batch([pa.array([block]), pa.array([lang]), pa.array([zstandard.compress(vocabulary(texts))])],
                                  ["block", "lang", "words"])

    # Single words and their characters are the same in a block's vocabulary as in its texts.
    words = cut_lineage(rows.mapInArrow(list_words, "block long, lang string, words binary"))

    def sent(below: int) -> DataFrame:
        whole = below < ORDERS["word"] - 1

        def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, list[bytes]]]:
            for batch in batches:
                for block, lang, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    yield block, lang, [zstandard.decompress(packed)]

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, lang, texts in (blocks if whole else listed)(batches):
                requests = _requests(Block(texts, below), block, lang, n_shards[lang])
                yield from pa.Table.from_pylist(requests, SENT).to_batches()

        return (rows if whole else words).mapInArrow(send, SENT_COLUMNS)

    tallied: list[DataFrame] = []
    for below in range(max(ORDERS.values())):
        # Reading the texts again for each order takes less than storing all n-grams.
        held = sent(below)
        if tallied:
            held = held.unionByName(tallied[-1].where("grams is not null").select(*held.columns))
        tallied.append(stored_step(held.groupBy("lang", "kind", "ngram_order", "shard").applyInArrow(
            lambda table: _tally(table, n_shards[table.column("lang")[0].as_py()]), TALLIED_COLUMNS)))
    answers = reduce(DataFrame.unionByName, tallied)
    # One row for each language, kind and order.
    sums = answers.where("sums is not null").groupBy("lang", "kind", "ngram_order").agg(
        F.array(*[F.sum(F.col("sums")[i]) for i in range(8)]).alias("sums")).collect()
    shared = rows.sparkSession.sparkContext.broadcast({(r[0], r[1], r[2]): r[3] for r in sums})

    def rate(packs: pa.Table, answers: pa.Table) -> pa.Table:
        docs, texts = _unpacked(packs)
        losses = np.zeros((2, len(texts)))
        places = {key: i for i, key in enumerate(zip(*(answers.column(c).to_pylist() for c in ("lang", "kind", "ngram_order", "shard")), strict=True))}
        for lang, which in _by_lang(docs.column("lang").to_pylist()).items():
            block, counts = Block([texts[i] for i in which]), {}
            for kind, order, shard, at in block.shards(n_shards[lang]):
                times, *by_context = map(_loaded, answers.column("counts")[places[lang, kind, order, shard]].as_py())
                _, context = _contexts(block.grams[kind, order][0][at])
                if order == 1:  # all shards have the one empty context
                    by_context = [np.array([n]) for n in shared.value[lang, kind, 1][4:]]
                own = counts.setdefault((kind, order), np.zeros((5, len(block.grams[kind, order][0])), np.int64))
                own[:, at] = [times, *(c[context] for c in by_context)]
            taken = {key: discounts(shared.value[lang, *key][:4]) for key in counts}
            if counts:
                losses[:, which] = _losses(block, len(which), counts, taken)
        return docs.append_column("log_perplexity", pa.array(losses[0])).append_column("log_spelling", pa.array(losses[1]))

    return rows.groupBy("block").cogroup(answers.where("block is not null").select(
        "block", "lang", "kind", "ngram_order", "shard", "counts").groupBy("block")).applyInArrow(
        rate, f"{DOCUMENT}, log_perplexity double, log_spelling double")


def judge(docs: DataFrame, below: float = 9.0, above: float = 5.0) -> DataFrame:
    """Apply the quality rules to ``docs`` (doc_id, lang, text).

    A document fails the base rules with fewer than 20 words or with more than
    30 % of its words in repeated runs.  The others are kept if their spelling
    lies in the band of their language: at most ``below`` times the usual
    deviation under the median and ``above`` times over it, where short texts
    are allowed to deviate more.  Their perplexity has the same upper bound but
    no lower one: others that quote a text make its words easy to foretell, which
    says nothing against it.  A null language is one of its own; a null text has
    no words and fails.
    """
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    rows = stored_step(rated(docs))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    median = lambda of, name: F.percentile_approx(of, 0.5, 1000).alias(name)
    # Each language has one row, so both tables are small, and no language has to fit in one task.
    usual = rows.where(~failed).groupBy("lang").agg(median("log_perplexity", "middle"), median("log_spelling", "spelling_middle"))
    allowed = 1 + 30 / F.sqrt(F.col("n_bytes") + 1)
    rows = rows.join(F.broadcast(usual), "lang", "left").withColumns({
        "off": (F.col("log_perplexity") - F.col("middle")) / allowed,
        "spelling_off": (F.col("log_spelling") - F.col("spelling_middle")) / allowed})
    spread = rows.where(~failed).groupBy("lang").agg(median(F.abs("off"), "spread"), median(F.abs("spelling_off"), "spelling_spread"))
    rows = rows.join(F.broadcast(spread), "lang", "left")
    inside = (F.col("off") <= above * F.col("spread")) & F.col("spelling_off").between(
        -below * F.col("spelling_spread"), above * F.col("spelling_spread"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"), "lang", "log_perplexity", "middle",
                       "spread", "off", "log_spelling", "spelling_middle", "spelling_spread", "spelling_off")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules applied to the ``documents`` table."""
    return judge(read_table(spark, folder, "documents"))
