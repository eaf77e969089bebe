"""Each operation against a brute-force version, on small tables made up for the test."""

import collections
import datetime
import hashlib
import pathlib
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyflux.llm import (html_text, jaccard, language, mixing, packing, passages, perplexity, suffix_dedup, url_filter,
                         window_dedup, winnowing)

SCHEMA = "doc_id long, text string, lang string, source string, size int, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts():
    """Invented words with exact and near copies, shared passages and odd rows."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdeéß", k=draw.randint(1, 7)))
    passage = " ".join(word() for _ in range(120))
    made = [" ".join(word() for _ in range(draw.randint(1, 300))) for _ in range(40)]
    made += [made[0], made[1] + " extra", passage, word() + " " + passage, passage + passage, "a" * 900, "x y " * 300]
    near = made[3].split()
    made += [" ".join(near[:-1]), " ".join([*near, "end"]), "", "   \n", "one", "123 !!", "日本語" * 60]
    return made


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "ab"[i % 2], f"s{i % 3}", 7, "x") for i, t in enumerate(texts())]
    rows += [rows[5], rows[5], (None, None, None, None, None, None), (None, "null id", None, None, None, None), (3, None, "a", "s1", 1, "y")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def held(docs, *columns):
    return [tuple(r) for r in docs.select(*columns).collect()]


def removed(units, length):
    """What is left of each sequence without the windows that occur twice."""
    windows = collections.Counter(u[i:i + length] for u in units for i in range(len(u) - length + 1))
    for u in units:
        gone = {j for i in range(len(u) - length + 1) if windows[u[i:i + length]] > 1 for j in range(i, i + length)}
        yield len(u), len(gone), [x for i, x in enumerate(u) if i not in gone]


@pytest.mark.parametrize("together", [50_000, 1])
def test_repeated_strings(docs, together, monkeypatch):
    monkeypatch.setattr(passages, "TOGETHER", together)
    found = suffix_dedup.remove_repeats(docs).select("removed.n_bytes", "removed.n_removed", "removed.kept_sha256")
    want = removed([(t or "").encode() for t, in held(docs, "text")], 400)
    assert collections.Counter(held(found, "*")) == collections.Counter(
        (n, gone, hashlib.sha256(bytes(rest)).hexdigest()) for n, gone, rest in want)


@pytest.mark.parametrize("together", [50_000, 1])
def test_repeated_words(docs, together, monkeypatch):
    monkeypatch.setattr(passages, "TOGETHER", together)
    found = window_dedup.remove_repeated_windows(docs).select("n_words", "n_removed", "kept_text")
    want = removed([tuple(WORD.findall(t or "")) for t, in held(docs, "text")], 35)
    assert collections.Counter(held(found, "*")) == collections.Counter((n, gone, " ".join(rest)) for n, gone, rest in want)


@pytest.mark.parametrize("module, job, column", [
    (suffix_dedup, suffix_dedup.remove_repeats, "removed.n_removed"), (window_dedup, window_dedup.remove_repeated_windows, "n_removed")])
def test_only_the_index_finds_repeats(docs, monkeypatch, module, job, column):
    assert job(docs).agg(F.sum(column)).first()[0] > 0
    nothing = pa.record_batch([pa.array([], kind) for kind in (pa.int64(), pa.int64(), pa.int32(), pa.int32())], ["core", "whole", "before", "after"])
    monkeypatch.setattr(module, "_compare", lambda length: lambda batches: (nothing for _ in batches))
    assert job(docs).agg(F.sum(column)).first()[0] == 0


@pytest.mark.parametrize(("size", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.6)])
@pytest.mark.parametrize(("together", "block"), [(jaccard.TOGETHER, jaccard.BLOCK), (1, 2000)])
def test_similar_texts(docs, size, threshold, together, block, monkeypatch):
    monkeypatch.setattr(jaccard, "TOGETHER", together)
    monkeypatch.setattr(jaccard, "BLOCK", block)
    rows = held(docs, "doc_id", "text")
    sets = []
    for _, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    groups = [{i} for i in range(len(rows))]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= threshold * len(a | b) - 1e-9 and groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[i]:
                    groups[k] = groups[i]
    least = [min((rows[k][0] for k in g if rows[k][0] is not None), default=None) for g in groups]
    want = collections.Counter((r[0], len(s), m) for r, s, m in zip(rows, sets, least))
    found = jaccard.similar_texts(docs, size, threshold)
    assert collections.Counter(held(found, "doc_id", "n_shingles", "component_id")) == want


def test_one_of_each_keeps_columns_and_one_row_of_a_group(docs):
    kept = jaccard.one_of_each(docs)
    assert kept.columns == docs.columns
    found = [r for r in held(kept, "text") if r[0] and WORD.search(r[0])]
    assert len(found) == len(set(found)) and ("null id",) in found


def first_fit_decreasing(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        at = next((i for i, room in enumerate(rooms) if room >= n), len(rooms))
        rooms[at:at + 1] = [(rooms[at] if at < len(rooms) else capacity) - n]
    return len(rooms)


def test_packing_round_trip(docs, spark):
    placed = packing.pack(docs, capacity=64).toPandas()
    assert placed.groupby("sequence_id")["length"].sum().max() <= 64
    for _, rows in placed.sort_values("offset").groupby("sequence_id"):
        assert (rows["offset"] == rows["length"].cumsum() - rows["length"]).all()
    assert placed["sequence_id"].nunique() <= first_fit_decreasing(placed["length"], 64)
    assert (placed["piece"] == 0).sum() == docs.count()


def test_word_tokens_equal_the_tokenizer():
    from tokenizers import Tokenizer
    path = packing.tokenizer_file("word_bpe_49k.json")
    odd = ["It's 12 o'clock, ÉTÉ\xa0und <|endoftext|> x", "ΣΣ é 中文\x1f.", "", *texts()]
    ids = packing.WordTokens(path).of_texts([t.encode() for t in odd], b"")
    whole = Tokenizer.from_file(path)
    for text, found in zip(odd, ids, strict=True):
        assert list(memoryview(found).cast("I")) == whole.encode(text, add_special_tokens=False).ids


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (i % 50 + 1), f"s{i % 4}" if i % 9 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs, keep=("doc_id", "source")).toPandas()
    assert found["copies"].between(0, 3).all() and len(found) == 4000
    targets = found.groupby("source", dropna=False)["target"].first()
    assert targets.sum() == pytest.approx(found["size"].sum())
    taken = (found["copies"] * found["size"]).groupby(found["source"], dropna=False).sum()
    assert (taken - targets).abs().max() <= 26


def test_statistics(docs):
    texts_ = [t or "" for t, in held(docs, "text")] + ["a b\na b\n\nc d #$", "1 2 3 4 5 6 7 8 " * 3]
    found = perplexity.text_statistics([t.encode() for t in texts_])
    for i, text in enumerate(texts_):
        words = WORD.findall(text)
        runs = collections.Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = {j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert tuple(int(found[k][i]) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


def test_chances_are_distributions_without_the_text_itself():
    grams, text = np.arange(1, 5, dtype=np.uint64), np.arange(4)
    taken = [perplexity.discounts([4, 2, 1, 1])]
    # Others have four units 1, 2, 3 and 6 times; each text adds one of its own, which moves it to the next count.
    counts = np.array([[2, 3, 4, 7], [13] * 4, [0, 1, 1, 1], [2, 0, 1, 1], [2, 3, 2, 2]])
    chances = np.exp(perplexity.log_chances([grams], text, [counts], taken, -np.log(4)))
    assert chances.sum() == pytest.approx(1)
    alone = [np.array([[1], [1], [1], [0], [0]])]
    assert perplexity.log_chances([grams[:1]], text[:1], alone, taken, -3.0) == pytest.approx(-3)


def test_stored_numbers_round_trip():
    for values in ([], [5], [3, 1 << 40, 0, -7]):
        assert perplexity._loaded(perplexity._stored(np.array(values, np.int64))).tolist() == values


def test_stored_n_grams_round_trip_in_few_bytes():
    draw = np.random.default_rng(6)
    words = [b"%x" % n for n in draw.integers(0, 1 << 40, 2000)]
    block = perplexity.Block([b" ".join(words[i] for i in draw.integers(0, 2000, 100_000))], 0)
    grams = block.grams["word", 3][0]
    requests = [r for r in perplexity._requests(block, 0, "x", 1) if r["kind"] == "word"]
    assert [perplexity._loaded_grams(r["grams"]).tolist() for r in requests] == [grams.tolist()]
    assert sum(len(b) for r in requests for b in [*r["grams"], *r["shorter"]]) < 8 * len(grams)
    assert perplexity._loaded_grams(perplexity._stored_grams(grams[:0])).tolist() == []


def test_a_stored_step_leaves_no_shuffle_files(spark):
    local = pathlib.Path(spark.sparkContext._temp_dir).parents[1]
    before = set(local.glob("blockmgr-*/*/shuffle_*"))
    perplexity.stored_step(spark.range(1000).repartition(3, "id"))
    until = time.monotonic() + 20  # Spark removes them in the background
    while (left := set(local.glob("blockmgr-*/*/shuffle_*")) - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert not left and spark.conf.get(perplexity.REMOVE_SHUFFLES, None) is None


def test_perplexity_rejects_noise(spark):
    draw = random.Random(2)
    common = ["the", "old", "house", "stands", "near", "river", "and", "trees"]
    rows = [(i, " ".join(draw.choices(common, k=60)), "en") for i in range(200)]
    rows.append((999, " ".join("".join(draw.choices("qxzjkvwp#%", k=7)) for _ in range(60)), "en"))
    judged = perplexity.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).toPandas()
    assert not judged.set_index("doc_id")["kept"][999] and judged["kept"].sum() >= 195


def test_a_language_gets_shards_for_its_own_texts_only(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "SHARD", 1000)
    docs = spark.createDataFrame([(1, "en", "word " * 1000), (2, "fr", "mot")], "doc_id long, lang string, text string")
    assert perplexity.shards_by_lang(perplexity.measured(docs)) == {"en": 6, "fr": 1}


def test_a_vocabulary_has_the_n_grams_of_the_words_it_lists():
    # The last bytes are no valid text, on purpose for the test.
    texts_ = ["to be or not to be".encode(), "\u0e01\u0e02 be\n\tor \xff".encode() + b"\xff"]
    whole = perplexity.Block(texts_, 2)
    listed = perplexity.Block([perplexity.vocabulary(texts_)], 2)
    assert {k: g.tolist() for k, (g, _) in whole.grams.items()} == {k: g.tolist() for k, (g, _) in listed.grams.items()}


def sentences(draw, n, words):
    """Invented prose: each word is followed by one of two others."""
    at, found = draw.randrange(len(words)), []
    for _ in range(n):
        found.append(words[at])
        at = (2 * at + draw.randint(0, 1)) % len(words)
    return found


def kept_of(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    judged = perplexity.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).toPandas()
    return judged.set_index("doc_id")["kept"].sort_index().tolist()


def test_perplexity_rejects_words_in_a_wrong_order(spark):
    draw = random.Random(3)
    # All words begin and end alike, so a few characters around a space don't show their order.
    words = ["pre" + "".join(draw.choices("abdeiklmnorstu", k=draw.randint(3, 8))) + "ingly" for _ in range(150)]
    prose = [sentences(draw, 150, words) for _ in range(200)]
    # Corrupted on purpose for the test: the same words, shuffled.
    shuffled = [" ".join(draw.sample(p, len(p))) for p in prose[:3]]
    kept = kept_of(spark, [" ".join(p) for p in prose] + shuffled)
    assert sum(kept[:200]) >= 195 and not any(kept[200:])


def test_perplexity_tells_letters_of_all_scripts_and_cases_apart(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("абвгдежз", k=draw.randint(3, 8))) for _ in range(150)]
    prose = [" ".join(sentences(draw, 150, words)) for _ in range(200)]
    # Corrupted on purpose for the test: other letters, whose last bytes are odd and even in the same places, and capitals.
    other = str.maketrans("абвгдежз", "ийклмноп")
    noise = [p.translate(other) for p in prose[:3]] + [p.upper() for p in prose[3:5]]
    kept = kept_of(spark, prose + noise)
    assert sum(kept[:200]) >= 195 and not any(kept[200:])


def test_languages_of_held_out_documents(spark, data_root):
    found = language.document_languages(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = found.join(labels, "doc_id").where("held_out").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_winnowing_guarantees_shared_runs(spark):
    shared = "one two three four five six seven eight nine ten"
    row = spark.createDataFrame([(f"a b c {shared} d e f", f"p {shared} q r s t u v w x y z k l")], "a string, b string")
    a, b = row.select(winnowing.fingerprint(F.col("a")), winnowing.fingerprint(F.col("b"))).first()
    assert {x >> 24 for x in a} & {x >> 24 for x in b}


def test_next_document(docs):
    rows = winnowing.compare_with_next(docs)
    assert rows.count() == docs.count()
    assert rows.where("near_edited not between 0 and 1 or near_next not between 0 and 1").count() == 0


def test_url_filter_uses_the_list_of_the_day(spark):
    day = lambda d: datetime.datetime(2026, 1, d)
    entries = spark.createDataFrame([("Bad.example", day(3), True), ("bad.example", day(6), False), (None, day(1), True)],
                                    "domain string, at timestamp, listed boolean")
    captures = spark.createDataFrame(
        [("http://a.bad.example:80/x", day(d)) for d in (2, 3, 5, 6)] + [("http://notbad.example/", day(4)), (None, day(4)), ("http://bad.example", None)],
        "url string, fetched_at timestamp")
    found = url_filter.filter_captures(captures, entries).where("blocked").select("capture.fetched_at")
    assert sorted(r[0] for r in found.collect()) == [day(3), day(5)]


def test_main_text_of_unseen_layouts():
    model, draw = html_text.standard_field(), random.Random(77)
    pages = [html_text.labelled_page(draw) for _ in range(100)]
    want = ["\n".join(b.text for b in html_text.Blocks(p).blocks if b.main) for p in pages]
    assert sum(model.main_text(p) == w for p, w in zip(pages, want)) >= 93
    assert model.main_text("<article><p>a &amp;\n b<br>c<script>x</script><p>d</article>") == "a & b c\nd"


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<body>", "", "<noscript>unseen<body>", "</head><body>"])
def test_pages_may_leave_out_the_end_of_the_head(start):
    page = f"<html><head><meta charset=utf-8><title>unseen</title><style>unseen</style>{start}The article.<p>More."
    assert [b.text for b in html_text.Blocks(page).blocks] == ["The article.", "More."]


def test_empty_tables(nothing):
    assert suffix_dedup.without_repeats(nothing).count() == 0
    assert window_dedup.remove_repeated_windows(nothing).count() == 0
    assert jaccard.one_of_each(nothing).count() == 0
    assert mixing.in_mix(nothing).count() == 0
    assert packing.pack(nothing).count() == 0
    assert perplexity.judge(nothing).count() == 0
    assert language.of_known_language(nothing).count() == 0
    assert winnowing.compare_with_next(nothing).count() == 0


def test_longer_documents_have_better_chances(spark):
    """Over many seeds, documents are taken as often as intended."""
    rows = [(i, "w " * (20 if i % 2 else 320), None, "ab"[i % 4 == 3], 0, "") for i in range(240)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(2)
    sized = docs.select("source", F.regexp_count("text", F.lit(r"\S+")).cast("long").alias("size"),
                        F.when(F.col("doc_id") % 2 == 1, 4).otherwise(8).alias("class"))
    want = {(r.of, r["class"]): r.whole + r.part for r in mixing.expected_copies(
        sized, mixing.source_targets(sized), 3).collect()}
    assert want["a", 8] == pytest.approx(4 * want["a", 4])
    taken = collections.Counter()
    for seed in range(12):
        taken.update((r.source, 4 if r.doc_id % 2 else 8) for r in mixing.mix(docs, seed=seed, keep=("doc_id",)).join(
            docs.select("doc_id", "source"), "doc_id").select("doc_id", docs.source, F.explode(F.expr("array_repeat(0, int(copies))"))).collect())
    counts = collections.Counter(("ab"[i % 4 == 3], 4 if i % 2 else 8) for i in range(240))
    for group, copies in want.items():
        assert taken[group] / 12 / counts[group] == pytest.approx(copies, abs=0.07)  # four standard deviations


@pytest.mark.parametrize("n", range(1, 41))
def test_codewords_tell_all_languages_apart(n):
    code = language.codewords(n)
    assert code.shape[0] == n and len({tuple(row) for row in code.tolist()}) == n or n == 1
    splits = {tuple(column * column[0]) for column in code.T}
    assert len(splits) == code.shape[1] and all(min(split) < 0 for split in splits)


def test_eight_languages(spark):
    """Languages made up for the test, each with its own letters."""
    draw = random.Random(8)
    text = lambda n: " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz"[n * 3:n * 3 + 5], k=5)) for _ in range(40))
    rows = [(i, text(i % 8), f"l{i % 8}", None, 0, "") for i in range(160)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = docs.select("lang", language.identify(F.col("text"), language.train(docs))["lang"].alias("is"))
    assert found.where("lang = is").count() == 160


def test_shards_beyond_16_bits():
    draw = np.random.default_rng(1)
    grams = np.unique(draw.integers(0, 1 << 63, 200_000, np.uint64))
    for order, context in ((1, grams), (3, grams & perplexity.CONTEXT)):
        shards = perplexity._shards(grams, context, order, 70_000)
        assert len(shards) == 70_000 and sorted(np.concatenate(shards)) == list(range(len(grams)))
        of = {int(context[i]): n for n, at in enumerate(shards) for i in at}
        assert all(of[int(context[i])] == n for n, at in enumerate(shards) for i in at) and max(of.values()) > 65_536


@pytest.mark.parametrize("url, host", [
    ("http://[::1]/x", "[::1]"), ("https://u:p@x@[2001:DB8::2]:8080", "[2001:db8::2]"), (r"http://bad.example\x", "bad.example"),
    ("HTTP://A.b.:80/", "a.b"), ("http:///x", None), ("no url", None), ("", None), (None, None), (" ftp://h?q@z", "h")])
def test_hosts(spark, url, host):
    row = spark.createDataFrame([(url,)], "url string").select(url_filter.host(F.col("url"))).first()
    assert row[0] == host


@pytest.mark.parametrize("n_entries", [0, 1, 60])
def test_url_filter_equals_a_look_at_all_entries(spark, n_entries):
    draw = random.Random(n_entries)
    day = lambda: datetime.datetime(2026, 1, draw.randint(1, 9))
    names = ["com", "a.com", "b.a.com", "org", "x.org", "[::1]", "A.com"]
    entries = [(draw.choice([*names, None]), day(), draw.random() < 0.6) for _ in range(n_entries)]
    captures = [(f"http://{draw.choice(['', 'w.'])}{draw.choice(names)}/" if draw.random() < 0.9 else None, day() if draw.random() < 0.9 else None)
                for _ in range(200)]
    made = spark.createDataFrame(entries, "domain string, at timestamp, listed boolean")
    found = url_filter.filter_captures(spark.createDataFrame(captures, "url string, fetched_at timestamp"), made)
    for row in found.collect():
        url, at = row.capture
        labels = url[7:-1].lower().split(".") if url and at else []
        match = None
        for i in range(len(labels)):
            domain = ".".join(labels[i:])
            past = [(when, listed) for name, when, listed in entries if name and name.lower() == domain and when <= at]
            if past and max(past)[1]:
                match = domain
                break
        assert (row.blocked, row.matched_domain) == (match is not None, match)
