"""Find secrets in texts with an inverted index of trigrams.

Every pattern is turned into a Boolean query over trigrams that a match can't do
without.  Each block of texts gets an index of the trigrams that the queries
name; intersecting and joining their postings leaves few texts in which the
pattern has to be looked for.  Patterns without such trigrams scan all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _constants as code, _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm.common import read_table
from keyflux.llm.hashing import chunks, joined


class Rule(NamedTuple):
    """A kind of secret.  Matches whose ``group`` has under ``least`` characters are dropped."""

    kind: str
    pattern: str
    either_case: bool = False
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
    # Published formats of keys and tokens.
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

MOST_STRINGS = 500  # an element that matches more strings than this counts as a gap

# All clauses hold for a matching text; one set of a clause has all its trigrams in the text.
Query = list[set[frozenset[bytes]]]


def _strings(op: object, arg: object) -> set[str] | None:
    """All strings that one element of a parsed pattern matches, or None if they are too many to list."""
    if op is code.LITERAL:
        return {chr(arg)}
    if op is code.AT:
        return {""}
    if op is code.IN:
        ranges = [a if o is code.RANGE else (a, a) for o, a in arg if o in (code.LITERAL, code.RANGE)]
        if len(ranges) < len(arg) or sum(high - low + 1 for low, high in ranges) > MOST_STRINGS:
            return None
        return {chr(c) for low, high in ranges for c in range(low, high + 1)}
    if op is code.SUBPATTERN:
        return _product(_strings(*item) for item in arg[3])
    if op is code.BRANCH:
        options = [_product(_strings(*item) for item in branch) for branch in arg[1]]
        return None if None in options else set().union(*options)
    if op in (code.MAX_REPEAT, code.MIN_REPEAT):
        least, most, body = arg
        once = _product(_strings(*item) for item in body)
        if once is None or most is code.MAXREPEAT or len(once) ** min(most, 10) > MOST_STRINGS or most > 100:
            return None
        return set().union(*(_product([once] * n) for n in range(least, most + 1)))
    return None


def _product(parts: Iterable[set[str] | None]) -> set[str] | None:
    whole = {""}
    for part in parts:
        if part is None or len(whole) * len(part) > MOST_STRINGS:
            return None
        whole = {a + b for a in whole for b in part}
    return whole


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, without which no text matches; an empty query excludes nothing."""
    query: Query = []

    def require(strings: set[str]) -> None:
        sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in (t.encode().lower() for t in strings)}
        if frozenset() not in sets:
            query.append({s for s in sets if not any(other < s for other in sets)})

    def walk(items: Iterable[tuple[object, object]]) -> None:
        run = {""}
        for op, arg in items:
            longer = _product([run, _strings(op, arg)])
            if longer is not None:
                run = longer
                continue
            require(run)
            run = _strings(op, arg) or {""}
            if run != {""}:
                continue
            if op is code.SUBPATTERN:
                walk(arg[3])
            elif op in (code.MAX_REPEAT, code.MIN_REPEAT) and arg[0]:
                walk(arg[2])
        require(run)

    walk(parser.parse(pattern))
    return query


class TrigramIndex:
    """Which texts of a block hold which of the ``wanted`` trigrams, whatever the case of A to Z."""

    def __init__(self, texts: list[bytes], numbers: np.ndarray, wanted: dict[bytes, int]):
        data, begins = joined([t.lower() for t in texts])
        grams = (data[:-2].astype(np.uint32) << 16) | (data[1:-1].astype(np.uint32) << 8) | data[2:]
        listed = numbers[grams]
        at = np.flatnonzero(listed)
        text = np.searchsorted(begins, at, "right") - 1
        pairs = np.unique(listed[at].astype(np.int64) * len(texts) + text)
        edges = np.searchsorted(pairs, np.arange(len(wanted) + 2) * len(texts))
        self.all = np.arange(len(texts))
        self.postings = {gram: pairs[edges[n]:edges[n + 1]] - n * len(texts) for gram, n in wanted.items()}

    def candidates(self, query: Query) -> np.ndarray:
        """The texts that hold all trigrams of some set of every clause."""
        left = self.all
        for clause in query:
            options = []
            for grams in clause:
                both = left
                for gram in sorted(grams, key=lambda g: len(self.postings[g])):
                    both = np.intersect1d(both, self.postings[gram], assume_unique=True)
                options.append(both)
            left = np.unique(np.concatenate(options))
        return left


FOUND = "array<struct<kind: string, start: long, end: long>>"


def _search(rules: tuple[Rule, ...]):
    queries = [trigram_query(rule.pattern) for rule in rules]
    wanted = {gram: n for n, gram in enumerate(sorted({g for q in queries for clause in q for s in clause for g in s}), 1)}

    def search(texts: pa.Array) -> pa.Array:
        numbers = np.zeros(1 << 24, np.uint16)
        for gram, n in wanted.items():
            numbers[int.from_bytes(gram, "big")] = n
        patterns = [re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.either_case else 0)) for r in rules]
        rows: list[list[tuple[str, int, int]]] = []
        for block in chunks(t.as_buffer().to_pybytes() for t in texts):
            index, found = TrigramIndex(block, numbers, wanted), [[] for _ in block]
            decoded: dict[int, str] = {}
            for order, (rule, pattern, query) in enumerate(zip(rules, patterns, queries, strict=True)):
                for text in index.candidates(query).tolist():
                    if text not in decoded:
                        decoded[text] = block[text].decode()
                    found[text] += [(m.start(), order, rule.kind, m.end()) for m in pattern.finditer(decoded[text])
                                    if m.end(rule.group) - m.start(rule.group) >= rule.least]
            rows += [[(kind, start, end) for start, _, kind, end in sorted(spans)] for spans in found]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
    return search


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with an array column ``into`` of the secrets in each text.

    An entry has the kind, the first character and the one after the last.
    Matches of a rule run from left to right and don't overlap; those of several
    rules may.  Entries are sorted by start, then in the order of the rules.  A
    null or empty text has none.  Every row stays, also repeated ones, and keeps
    its columns; a column named ``into`` is replaced.  Texts are searched whole.
    """
    found = F.arrow_udf(_search(rules), FOUND)
    return docs.withColumn(into, found(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the ``documents`` table: how many of three kinds, a hash of their places, and all places."""
    rows = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    kinds = ("assign", "access", "hex")
    of = lambda *wanted: F.filter("secrets", lambda s: s["kind"].isin(*wanted))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return rows.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed(of(*kinds)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
