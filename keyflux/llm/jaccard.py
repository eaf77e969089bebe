"""Join texts by the Jaccard similarity of their word n-grams, with signature trees.

A text is a set of shingles.  Two sets with a similarity of ``threshold`` differ
in so few shingles that, if the range of hashes is cut into more parts than
that, some part holds the same shingles in both.  Sets that share such a part, and
whose signatures allow the similarity, come into one cluster.  In a cluster, sets are the leaves of a tree whose nodes hold the
combined bitmap of their tokens and the range of their sizes.  The tree is
compared with itself; a pair of nodes is dropped as soon as the largest overlap
it allows is too small, or once all its sets are known to be connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm.common import cut_lineage, identified, read_table, restored, with_key
from keyflux.llm.components import components
from keyflux.llm.hashing import Spans, chunks, joined, mix, word_hashes
from keyflux.llm.passages import groups

# Bits enough to keep the tokens of a leaf apart.
SIGNATURE_BITS = 1 << 18
# Shingles of a cluster that a task compares, where every set counts as some more
# for its share of the tree; larger clusters are compared in pairs of blocks of this size.
BLOCK = 10_000_000
SET = 500
# Sets that share a key and are compared by their signatures.  A key with more of
# them, about, is spread over tasks, and all its sets come into one cluster.
TOGETHER = 50_000
# Keys are short, to save room in the first shuffle, and the ones that several
# sets share are marked in a bitmap of fixed size (16 MB).  A key marked by
# mistake costs a little time and changes no result.
KEY_BITS = 48
MARKS = 1 << 27
LEAF = 16
# Bytes of text that a task turns into arrays at a time.
CHUNK = 250_000
# Bytes of signatures that a task sends at a time: long texts have many keys and long signatures.
SENT = 4_000_000

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and the text that each belongs to.

    A text of fewer words than ``size`` has all of them as its only shingle.
    """
    data, begins = joined([t.translate(LOWER) for t in texts])
    starts, _, hashes = word_hashes(data)
    bounds = np.searchsorted(starts, begins)
    words = np.diff(bounds)
    counts = np.where(words >= size, words - size + 1, words > 0)
    text = np.repeat(np.arange(len(texts)), counts)
    first = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + bounds[text]
    shingles = Spans(hashes).hash(first, np.minimum(first + size, bounds[text + 1]))
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], text[new]


def _summed(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of the values between consecutive edges; empty stretches give 0."""
    sums = np.append(np.uint64(0), np.cumsum(mix(values), dtype=np.uint64))
    return sums[edges[1:]] - sums[edges[:-1]]


def set_names(shingles: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return mix(_summed(shingles, edges) + np.diff(edges).astype(np.uint64)).view(np.int64)


def _named_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of all texts, where those of each start, and the names of the sets."""
    shingles, text = shingle_sets(texts, size)
    edges = np.searchsorted(text, np.arange(len(texts) + 1))
    return shingles, edges, set_names(shingles, edges)


def part_keys(shingles: np.ndarray, edges: np.ndarray, names: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the parts of each set, and the name of the set that has each.

    Sizes fall into classes so wide that the sizes of similar sets lie in the same
    class or the next.  A set takes part in the comparisons of its class, and in
    those of the class below if similar sets may lie there.
    """
    sizes, found, width = np.diff(edges), [], max(1.5, 1 / threshold)
    apart = (1 - threshold) / threshold  # differing shingles for each one of the smaller set, at most
    kind = np.floor(np.log(np.maximum(sizes, 1)) / np.log(width) + 1e-12).astype(np.int64)
    near_below = (kind > 0) & (sizes * threshold <= width ** kind.astype(float) + 1e-6)
    for level, use in ((kind, np.flatnonzero(sizes > 0)), (kind - 1, np.flatnonzero(near_below))):
        most = width ** (level[use] + 1.0)  # no set of the class is as large
        parts = np.floor(most * apart * 1.15 + 1e-9).astype(np.int64) + 2
        which = np.repeat(np.arange(len(use)), parts)
        part = np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts)
        # Shingles are sorted, so those of a part are neighbours.
        member = np.repeat(np.arange(len(use)), sizes[use])
        at = np.arange(len(member)) - np.repeat(np.cumsum(sizes[use]) - sizes[use], sizes[use]) + edges[use][member]
        its_part = ((shingles[at] >> np.uint64(32)) * parts[member].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        counts = np.bincount(np.cumsum(parts)[member] - parts[member] + its_part, minlength=len(which))
        content = _summed(shingles[at], np.append(0, np.cumsum(counts)))
        # Empty parts say little.  They matter only to the few sets with so few
        # other parts that each of those could differ.
        filled = np.bincount(which, counts > 0, minlength=len(use))
        use_part = (counts > 0) | (filled <= np.floor(sizes[use] * apart + 1e-9))[which]
        key = mix(content ^ mix((level[use][which] << 32 | part).astype(np.uint64)))
        found.append((key[use_part], names[use][which][use_part]))
    return tuple(map(np.concatenate, zip(*found)))


def _members(size: int):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for texts in chunks((t.as_buffer().to_pybytes() for t in batch.column(3)), CHUNK):
                _, edges, found = _named_sets(texts, size)
                names.append(found)
                sizes.append(np.diff(edges))
            sizes = np.concatenate(sizes)
            yield pa.record_batch([*batch.columns[:3], pa.array(np.concatenate(names), mask=sizes == 0), pa.array(sizes)],
                                  ["doc_id", "row_id", "row_hash", "name", "n_shingles"])
    return name


def _parts(size: int, threshold: float, filled: np.ndarray | None = None, hot: np.ndarray | None = None):
    """Rows of key and name, once for equal sets of a task.

    With ``filled``, only those of keys marked there, and with signatures.  The
    marks in ``hot`` are of keys that very many sets share: these need none.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for texts in chunks((t.as_buffer().to_pybytes() for t in batch.column(0)), CHUNK):
                shingles, edges, names = _named_sets(texts, size)
                new = np.array([not (n in seen or seen.add(n)) for n in names.tolist()], bool)
                sizes = np.diff(edges)
                shingles, names, edges = shingles[np.repeat(new, sizes)], names[new], np.append(0, np.cumsum(sizes[new]))
                key, name = part_keys(shingles, edges, names, threshold)
                key = key >> np.uint64(64 - KEY_BITS)
                if filled is None:
                    short = (name & 0x7FFFFFFF).astype(np.int32)
                    yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(short)], ["key", "name"])
                    continue
                mark = key & np.uint64(MARKS - 1)
                use = filled[mark >> np.uint64(3)] >> (mark & np.uint64(7)).astype(np.uint8) & 1 > 0
                key, name, many = key[use], name[use], np.isin(mark[use], hot)
                by_name = np.argsort(names)
                which = by_name[np.searchsorted(names[by_name], name)]
                needed = np.unique(which[~many])
                signed = [parities(shingles[edges[i]:edges[i + 1]]) for i in needed]
                step = SENT // max(map(len, signed), default=1) + 1
                signed, of, sizes = pa.array(signed, pa.binary()), np.searchsorted(needed, which), np.diff(edges)[which]
                for rows in (slice(i, i + step) for i in range(0, len(key), step)):
                    yield pa.record_batch(
                        [pa.array(key[rows].view(np.int64)), pa.array(name[rows]), pa.array(sizes[rows]),
                         signed.take(pa.array(of[rows], mask=many[rows]))],
                        ["key", "name", "size", "signature"])
    return keys


def parities(shingles: np.ndarray) -> bytes:
    """A bit for each residue of the shingles: whether an odd number of them has it."""
    width = 1 << max(6, int(len(shingles)).bit_length())
    counts = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def _candidates(threshold: float):
    """Links between sets with a common part that may be similar by their signatures.

    Where two signatures differ, so do the sets: that bounds their overlap.  Sets
    without signatures are linked to their key.
    """
    limit = (1 - threshold) / (1 + threshold)

    def link(names: list[int], sizes: list[int], signatures: list[bytes]) -> Iterator[tuple[int, int]]:
        if len(names) == 2:
            (x, y), total = sorted(signatures, key=len), sum(sizes)
            if len(x) < len(y):  # a shorter signature is a longer one folded
                half = len(y) // 2
                y = (int.from_bytes(y[:half]) ^ int.from_bytes(y[half:])).to_bytes(half)
            if len(x) < len(y) or (int.from_bytes(x) ^ int.from_bytes(y)).bit_count() <= limit * total + 1e-6:
                yield names[0], names[1]
            return
        width = min(map(len, signatures))
        bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width // 8), axis=0) for s in signatures])
        total, left = np.array(sizes), np.arange(len(names))
        while len(left):
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                i = reached.pop()
                apart = np.bitwise_count(bits[left] ^ bits[i]).sum(axis=1)
                near = apart <= limit * (total[left] + total[i]) + 1e-6
                yield from ((names[i], names[j]) for j in left[near].tolist())
                reached += left[near].tolist()
                left = left[~near]

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, by="key"):
            keys = table["key"].to_numpy()
            names, sizes, signatures = (table[c].to_pylist() for c in ("name", "size", "signature"))
            edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            found = set()
            for a, b in zip(edges, edges[1:]):
                if signatures[a] is None:
                    found.update((name, int(keys[a])) for name in names[a:b])
                elif b - a > 1:
                    rows = list({names[i]: i for i in range(a, b)}.values())  # equal texts come more than once
                    if len(rows) > 1:
                        found.update(link(*([c[i] for i in rows] for c in (names, sizes, signatures))))
            columns = zip(*found) if found else ([], [])
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["a", "b"])
    return candidates


def _contents(size: int):
    def content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_sets([t.as_buffer().to_pybytes()], size)[0].tobytes() for t in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(sets, pa.binary())],
                                  ["cluster", "name", "shingles"])
    return content


class SignatureTree:
    """Connects the similar ones among some sets, given as sorted arrays."""

    def __init__(self, sets: list[np.ndarray], threshold: float):
        self.threshold = threshold
        # Sets with the same least shingles are probably similar: neighbours in the tree.
        self.order = sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i])))
        self.sets = [sets[i] for i in self.order]
        self.root = list(range(len(sets)))
        self.nodes: dict[tuple[int, int], tuple] = {}
        if len(sets) <= LEAF:
            self._verify((0, len(sets)), (0, len(sets)))
        else:
            self._build(0, len(sets))
            self._compare((0, len(sets)), (0, len(sets)))

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = i = self.root[self.root[i]]
        return i

    def labels(self) -> list[int]:
        """For each set, in the order given, one that stands for its component."""
        labels = [0] * len(self.order)
        for at, i in enumerate(self.order):
            labels[i] = self.order[self.find(at)]
        return labels

    def _build(self, a: int, b: int) -> tuple:
        """Bitmap, least and greatest size, and how many tokens may share a bit."""
        if b - a <= LEAF:
            bitmap, hidden = np.zeros(SIGNATURE_BITS, bool), 0
            for s in self.sets[a:b]:
                bits = np.unique(s % np.uint64(SIGNATURE_BITS)).astype(np.int64)
                bitmap[bits] = True
                hidden = max(hidden, len(s) - len(bits))
            sizes = [len(s) for s in self.sets[a:b]]
            node = np.packbits(bitmap).view(np.uint64), min(sizes), max(sizes), hidden
        else:
            x, y = self._build(a, (a + b) // 2), self._build((a + b) // 2, b)
            node = x[0] | y[0], min(x[1], y[1]), max(x[2], y[2]), max(x[3], y[3])
        self.nodes[a, b] = node
        return node

    def _connected(self, x: tuple[int, int], y: tuple[int, int]) -> bool:
        first = self.find(x[0])
        return all(self.find(i) == first for r in {x, y} for i in range(*r))

    def _compare(self, x: tuple[int, int], y: tuple[int, int]) -> None:
        if x != y:
            (bits, least, most, hidden), (bits_y, least_y, most_y, hidden_y) = self.nodes[x], self.nodes[y]
            overlap = min(int(np.bitwise_count(bits & bits_y).sum()) + min(hidden, hidden_y), most, most_y)
            needed = self.threshold / (1 + self.threshold) * (least + least_y)
            if overlap < needed - 1e-6 or most < self.threshold * least_y - 1e-6 or most_y < self.threshold * least - 1e-6:
                return
        if self._connected(x, y):
            return
        if x[1] - x[0] <= LEAF and y[1] - y[0] <= LEAF:
            self._verify(x, y)
            return
        halves = [[(a, (a + b) // 2), ((a + b) // 2, b)] if b - a > LEAF else [(a, b)] for a, b in (x, y)]
        for p in halves[0]:
            for q in halves[1]:
                if x != y or p <= q:
                    self._compare(p, q)

    def _verify(self, x: tuple[int, int], y: tuple[int, int]) -> None:
        """Count the shingles that each set of one leaf shares with each of the other."""
        left, right = self.sets[slice(*x)], self.sets[slice(*y)]
        words, codes = np.unique(np.concatenate(left + right), return_inverse=True)
        sizes = np.array([len(s) for s in left + right])
        there = np.zeros((len(sizes), len(words)), np.float32)
        there[np.repeat(np.arange(len(sizes)), sizes), codes] = 1
        shared = there[:len(left)] @ there[len(left):].T
        union = sizes[:len(left), None] + sizes[None, len(left):] - shared
        for i, j in np.argwhere(shared >= self.threshold * union - 1e-6).tolist():
            a, b = sorted((self.find(x[0] + i), self.find(y[0] + j)))
            self.root[b] = a


def _connect(threshold: float):
    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        cluster = None

        def links() -> pa.RecordBatch:
            names = np.fromiter(held, np.int64, len(held))
            labels = names[SignatureTree(list(held.values()), threshold).labels()] if len(held) > 1 else names
            return pa.record_batch([pa.array(names), pa.array(labels)], ["a", "b"])

        for batch in batches:
            for of, name, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if of != cluster and held:
                    yield links()
                    held = {}
                cluster = of
                held[name] = np.frombuffer(shingles.as_buffer().to_pybytes(), np.uint64)
        if held:
            yield links()
    return connect


def similar_texts(docs: DataFrame, size: int = 3, threshold: float = 0.9) -> DataFrame:
    """The group of similar texts that each row of ``docs`` (doc_id, text) belongs to.

    Texts whose sets of ``size``-word shingles have a Jaccard similarity of at
    least ``threshold`` are linked, A-Z in lower case.  Returns doc_id,
    n_shingles, component_id (the least doc_id that links reach), group (the same
    for all texts of a component), and row_id and row_hash as
    ``common.identified`` makes them.  Texts without words, null ones
    too, are linked to nothing.  Repeated rows have equal sets and are linked.
    """
    rows = identified(docs, "doc_id").select(F.col("doc_id").cast("long"), "row_id", "row_hash", "row_text")
    members = cut_lineage(rows.mapInArrow(
        _members(size), "doc_id long, row_id long, row_hash long, name long, n_shingles long"))

    texts = rows.select("row_text")
    shared = texts.mapInArrow(_parts(size, threshold), "key long, name int").groupBy("key").agg(
        F.min("name").alias("a"), F.max("name").alias("b")).where("a != b")
    mark = F.col("key").bitwiseAND(MARKS - 1) + 1  # Spark's bitmaps number their bits from 1
    # Names are spread evenly over 31 bits: the more sets, the closer the least and the greatest are to the ends.
    place, many = F.bitmap_bit_position(mark), F.lit(1 << 31) - F.col("b") + F.col("a") < (1 << 32) // TOGETHER
    marks = shared.groupBy(F.bitmap_bucket_number(mark).alias("bucket")).agg(
        F.bitmap_construct_agg(place).alias("bits"),
        F.when(F.bool_or(many), F.bitmap_construct_agg(F.when(many, place))).alias("hot"))
    filled, hot = np.zeros(MARKS // 8, np.uint8), [np.zeros(0, np.uint64)]
    for bucket, bits, hot_bits in marks.collect():
        filled[(bucket - 1) * len(bits):bucket * len(bits)] |= np.frombuffer(bits, np.uint8)
        if hot_bits:
            its = np.flatnonzero(np.unpackbits(np.frombuffer(hot_bits, np.uint8), bitorder="little"))
            hot.append((its + (bucket - 1) * len(bits) * 8).astype(np.uint64))
    parts = texts.mapInArrow(_parts(size, threshold, filled, np.concatenate(hot)), "key long, name long, size long, signature binary")
    clusters = components(parts.repartition("key", F.when(F.col("signature").isNull(), F.col("name"))).sortWithinPartitions("key").mapInArrow(
        _candidates(threshold), "a long, b long"))

    one_row = members.where("name is not null").groupBy("name").agg(
        F.min(F.struct("row_id", "row_hash")).alias("row"), F.max("n_shingles").alias("n_shingles"))
    sizes = one_row.join(clusters.withColumnRenamed("node", "name"), "name").groupBy("root").agg(
        F.sum(F.col("n_shingles") + SET).alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("name"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    placed = one_row.join(clusters.withColumnRenamed("node", "name"), "name").join(sizes, "root")
    placed = placed.select("name", "row.*", "root", block.alias("block"), other.alias("other"))
    cluster = F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other"))
    placed = placed.select("row_id", "row_hash", cluster.alias("cluster"), "name")
    sets = rows.join(placed, ["row_id", "row_hash"]).select("cluster", "name", "row_text").mapInArrow(
        _contents(size), "cluster long, name long, shingles binary")
    links = sets.repartition("cluster").sortWithinPartitions("cluster").mapInArrow(_connect(threshold), "a long, b long")
    roots = components(links).withColumnRenamed("node", "name")

    least = members.where("name is not null").groupBy("name").agg(F.min("doc_id").alias("least"))
    least = least.join(roots, "name", "left").withColumn("root", F.coalesce("root", "name"))
    of_root = least.groupBy("root").agg(F.min("least").alias("component_id"))
    names = cut_lineage(least.join(of_root, "root").select("name", "component_id", "root"))
    return members.join(names, "name", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("root", F.xxhash64("row_id", "row_hash")).alias("group"), "row_id", "row_hash")


def one_of_each(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of similar texts, that with the least doc_id.

    Texts without words stay, but repeated rows become one.
    """
    kept = similar_texts(docs, size, threshold).groupBy("group").agg(F.min(F.struct("row_id", "row_hash")).alias("kept"))
    rows = with_key(docs).join(kept.select("kept.*"), ["row_id", "row_hash"])
    return restored(rows.dropDuplicates(["row_id", "row_hash"]), docs.columns)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar texts in the ``documents`` table."""
    return similar_texts(read_table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id")
