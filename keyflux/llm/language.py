"""Language identification by error-correcting output codes.

Every language has a codeword of bits.  One binary classifier per bit, a naive
Bayes model of hashed byte n-grams, predicts that bit of a text's codeword.
Decoding sums the logistic loss of the predicted bits against each codeword and
chooses the language with the least; texts for which another language comes
close are flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm.common import read_table
from keyflux.llm.hashing import chunks, joined

UNDETERMINED = "und"
GRAM_SIZES = (2, 3, 4)
BUCKETS = 1 << 16
# Grams overlap, so their evidence is counted several times over.
OVERLAP = 2.0 * sum(GRAM_SIZES)
# White space for everything in ASCII but letters; letters in lower case.
FOLD = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))

RESULT = "struct<lang: string, score: double, ambiguous: boolean>"


def _grams(texts: list[bytes]) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """For each gram size, the bucket of the gram at every byte; and where texts begin."""
    data, begins = joined([t.translate(FOLD) for t in texts])
    data = np.append(data, np.zeros(max(GRAM_SIZES), np.uint8)).astype(np.uint32)
    n = begins[-1]

    def buckets() -> Iterator[np.ndarray]:
        for size in GRAM_SIZES:
            code = data[:n]
            for k in range(1, size):
                code = code << np.uint32(8) | data[k:n + k]
            yield (code + np.uint32(size)) * np.uint32(0x9E3779B1) >> np.uint32(16)
    return buckets(), begins


def codewords(n: int, seed: int = 0) -> np.ndarray:
    """A matrix of -1 and 1 with a row for each of ``n`` languages.

    Up to seven languages get the exhaustive code, in which all rows differ in
    more than half of the bits.  More get the best of several random codes.  No
    bit is the same for all languages, and no two bits split them alike.
    """
    if n <= 7:
        rest = [bits for bits in product((-1, 1), repeat=n - 1) if any(b < 0 for b in bits)]
        return np.array([(1, *bits) for bits in rest], np.float32).reshape(-1, n).T
    width, draw = int(np.ceil(10 * np.log2(n))), np.random.default_rng(seed)

    def code() -> np.ndarray:
        # The first language has 1 in every bit, so opposite splits are equal columns.
        columns = draw.choice(np.array([-1, 1], np.float32), (8 * width, n))
        columns = np.unique(columns * columns[:, :1], axis=0)
        return draw.permutation(columns[(columns < 0).any(axis=1)])[:width].T
    return max((code() for _ in range(50)), key=lambda m: width - np.max(m @ m.T - 2 * width * np.eye(n)))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits
    weights: np.ndarray  # buckets x bits: evidence of a gram for the bit

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the nearest language, its probability and that of the next."""
        buckets, begins = _grams(texts)
        bits = sum(np.add.reduceat(self.weights[b], begins[:-1], axis=0) for b in buckets) / OVERLAP
        loss = np.logaddexp(0, -bits[:, None, :] * self.code[None]).sum(axis=2)
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        odds /= odds.sum(axis=1, keepdims=True)
        second = np.sort(odds, axis=1)[:, -2] if odds.shape[1] > 1 else np.zeros(len(odds))
        return loss.argmin(axis=1), odds.max(axis=1), second


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in set(langs):
            total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            own = batch.column(1).filter(pa.array(langs == lang))
            for texts in chunks(t.as_buffer().to_pybytes() for t in own):
                for b in _grams(texts)[0]:
                    total += np.bincount(b, minlength=BUCKETS)
    for lang, total in counts.items():
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array([lang] * len(found)), pa.array(found.astype(np.int32)), pa.array(total[found])],
                              ["lang", "bucket", "n"])


def train(labelled: DataFrame) -> LanguageModel:
    """Fit the classifiers to all rows of ``labelled`` (lang, text) without nulls.

    The grams are counted in the cluster; the driver gets at most ``BUCKETS``
    sums for each language.
    """
    rows = labelled.select("lang", "text").dropna()
    counted = rows.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    share = np.full((len(languages), BUCKETS), 0.5)
    share[np.searchsorted(languages, counted["lang"]), counted["bucket"]] += counted["n"]
    share /= share.sum(axis=1, keepdims=True)
    code = codewords(len(languages)) if languages else np.zeros((0, 0), np.float32)
    positive, negative = (code > 0).astype(float), (code < 0).astype(float)
    weights = np.log((positive / positive.sum(0)).T @ share) - np.log((negative / negative.sum(0)).T @ share)
    return LanguageModel(languages, code, weights.T.astype(np.float32))


def identify(text: Column, model: LanguageModel, margin: float = 0.2) -> Column:
    """The language of ``text`` as a struct of lang, score and ambiguous.

    A null text or one without a letter gives ``und`` with score 0, as does a
    model that was trained on no text.  ``ambiguous`` says that the score of the
    next language comes within ``margin``.
    """
    @F.arrow_udf(RESULT)
    def nearest(texts: pa.Array) -> pa.Array:
        found = [model.predict(part) for part in chunks((t.as_buffer().to_pybytes() for t in texts), 500_000)]
        best, score, second = map(np.concatenate, zip(*found, strict=True)) if found else np.zeros((3, 0))
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[i] for i in best.astype(int)], pa.string()), pa.array(score.astype(float)),
             pa.array(score - second < margin)], ["lang", "score", "ambiguous"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if not model.languages:
        return unknown
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, nearest(F.when(has_letter, text).otherwise(""))).otherwise(unknown)


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that no model is trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def of_known_language(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose language can't be told or is ambiguous.

    The model is trained on the labels in ``docs`` itself.
    """
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return docs.where(~identify(F.col("text"), model)["ambiguous"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each row of ``documents``."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.ambiguous")
