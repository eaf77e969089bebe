"""Extract the main text of web pages with a linear-chain conditional random field.

A page is a sequence of leaf blocks: runs of text that no block element
interrupts.  Features of a block are its ancestors' tags and class names, and the
look of its text.  The field weighs them together with the label of the block
before, and the Viterbi algorithm finds the best labels of the whole page.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm.common import read_table

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("head title script style template noscript svg iframe object select option textarea button".split())
# Elements that end where the next one of the same kind starts.
SELF_ENDING = set("p li dt dd tr td th option".split())
# What can stand in a head.  Anything else ends it, as </head> may be left out.
HEAD = set("html head title base link meta noframes noscript script style template".split())


@dataclass
class Block:
    path: list[str]  # tags and names of the ancestors
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    main: bool = False

    @property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class Blocks(HTMLParser):
    """Takes a page apart into its leaf blocks.  Marks ``data-main`` are for training."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, list[str], str | None]] = []
        self.blocks: list[Block] = []
        self.fresh = True
        self.feed(html)
        self.close()
        self.blocks = [b for b in self.blocks if b.text]

    def end_head(self) -> None:
        self.open = self.open[:next((i for i, (tag, _, _) in enumerate(self.open) if tag == "head"), None)]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open and self.open[-1][0] == "head" and tag not in HEAD:
            self.end_head()
        if tag not in INLINE:
            self.fresh = True
            if tag in SELF_ENDING:
                for i in range(len(self.open) - 1, -1, -1):
                    if self.open[i][0] == tag:
                        del self.open[i:]
                        break
                    if self.open[i][0] not in INLINE:
                        break
        elif tag == "br":
            self.handle_data(" ")
        if tag not in VOID:
            known = dict(attrs)
            names = re.findall(r"[a-z]{2,}", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(
                known.get(k) or "" for k in ("class", "id", "role"))).lower())
            self.open.append((tag, names, known.get("data-main")))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.fresh = True
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.end_head()
        if any(tag in UNSEEN for tag, _, _ in self.open):
            return
        if self.fresh:
            self.fresh = False
            path = [x for tag, names, _ in self.open if tag not in INLINE for x in (tag, *(f".{n}" for n in names))]
            marks = [m for _, _, m in self.open if m]
            self.blocks.append(Block(path, main=bool(marks) and marks[-1] == "1"))
        self.blocks[-1].parts.append(data)
        if any(tag == "a" for tag, _, _ in self.open):
            self.blocks[-1].linked += len(data)


def features(block: Block) -> set[str]:
    text = block.text
    return {"any", *block.path, f"own {block.path[-1] if block.path else ''}", f"links {4 * block.linked // (len(text) + 1)}",
            f"length {min(4, len(text) // 40)}", f"ends {text[-1] in '.!?:;'}"}


# Places where pages keep their article, and parts that don't belong to it.
MAIN = ["article", "main", "div content", "div post-body", "section article-text", "div entry-content", "div story", "div text"]
OTHER = ["nav", "header", "footer", "aside", "form", "div menu", "ul breadcrumbs", "div sidebar", "div ad", "div advert-box",
         "div cookie-notice", "div notice", "div banner", "section comments", "div comment", "ol comment-list", "div related",
         "div share-links", "div newsletter signup", "div promo", "div login-form", "div site-header", "div site-footer",
         "div navbar", "div sponsored", "div consent popup", "div widget", "div reader-comments", "div disclaimer", "div alert"]


def labelled_page(draw: random.Random) -> str:
    """A page in which every part says whether it belongs to the main text."""
    words = lambda low, high: " ".join("".join(draw.choices("aeinorst", k=draw.randint(2, 9))) for _ in range(draw.randint(low, high)))
    sentence = lambda: words(*draw.choice([(1, 3), (8, 30), (30, 90)])).capitalize() + draw.choice([".", ".", ".", "", "!"])

    def element(name: str, inside: str, mark: int) -> str:
        tag, _, names = name.partition(" ")
        attribute = draw.choice(["class", "class", "id"])
        return f'<{tag} data-main="{mark}"{f" {attribute}={chr(34)}{names}{chr(34)}" if names else ""}>{inside}</{tag}>'

    def other() -> str:
        links = "".join(f"<li><a>{words(1, 3)}</a></li>" for _ in range(draw.randint(2, 7)))
        inside = draw.choice([f"<ul>{links}</ul>", f"<p>{sentence()}</p>" * draw.randint(1, 3), sentence(), f"<h3>{words(1, 4)}</h3><p>{sentence()}</p>"])
        return element(draw.choice(OTHER), inside, 0)

    parts = [draw.choice([f"<h1>{words(2, 9)}</h1>", f'<header data-main="1"><h1>{words(2, 9)}</h1></header>', ""])]
    for _ in range(draw.randint(1, 9)):
        kind = draw.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td", "div"])
        parts.append({"li": f"<ul><li>{sentence()}</li><li>{sentence()}</li></ul>", "td": f"<table><tr><td>{sentence()}</td></tr></table>"}.get(
            kind, f"<{kind}>{sentence()}</{kind}>"))
        if draw.random() < 0.15:
            parts.append(other())
    main = element(draw.choice(MAIN), "".join(parts), 1)
    if draw.random() < 0.4:
        main = f"<{(outer := draw.choice(['div', 'main', 'section']))}>{main}{other() if draw.random() < 0.5 else ''}</{outer}>"
    around = [other() for _ in range(draw.randint(1, 7))]
    cut = draw.randint(0, len(around))
    return f"<html><body>{''.join(around[:cut])}{main}{''.join(around[cut:])}</body></html>"


@dataclass(frozen=True)
class Field:
    """Weights of features for the main text, and of labels that follow each other."""

    weights: dict[str, float]
    steps: np.ndarray

    def main_text(self, html: str) -> str:
        blocks = Blocks(html).blocks
        scores, back = (0.0, 0.0), []
        (aa, ab), (ba, bb) = self.steps.tolist()
        for block in blocks:  # Viterbi: the best way to reach each label
            here = sum(self.weights.get(f, 0.0) for f in features(block))
            other, main = (scores[0] + aa, scores[1] + ba), (scores[0] + ab, scores[1] + bb)
            back.append((other[1] > other[0], main[1] > main[0]))
            scores = max(other), max(main) + here
        label, kept = scores[1] > scores[0], []
        for block, before in zip(reversed(blocks), reversed(back)):
            if label:
                kept.append(block.text)
            label = before[label]
        return "\n".join(reversed(kept))


def fit(pages: list[str], rounds: int = 150, penalty: float = 1e-3) -> Field:
    """Maximise the likelihood of the marked labels by gradient ascent."""
    parsed = [b for b in (Blocks(p).blocks for p in pages) if b]
    names = sorted({f for page in parsed for b in page for f in features(b)})
    number = {f: i for i, f in enumerate(names)}
    longest = max(map(len, parsed))
    x = np.zeros((len(parsed), longest, len(names)), np.float32)
    y, there = np.zeros((len(parsed), longest), int), np.zeros((len(parsed), longest), bool)
    for i, page in enumerate(parsed):
        for t, block in enumerate(page):
            x[i, t, [number[f] for f in features(block)]] = 1
            y[i, t], there[i, t] = block.main, True
    pairs = there[:, 1:]
    seen = np.array([[(pairs & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    w = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, rounds + 1):
        score, moves = np.zeros((len(parsed), longest, 2)), w[-4:].reshape(2, 2)
        score[..., 1] = np.where(there, x @ w[:-4].astype(np.float32), 0)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            come = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1)
            ahead[:, t] = np.where(there[:, t, None], come + score[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            go = np.logaddexp.reduce(moves + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(there[:, t + 1, None], go, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        chance = np.exp(ahead[..., 1] + behind[..., 1] - total[:, None]) * there
        both = np.exp(ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None, :] - total[:, None, None, None])
        slope = np.append(np.einsum("it,itf->f", (y - chance) * there, x), (seen - (both * pairs[..., None, None]).sum((0, 1))).ravel())
        slope = slope / len(parsed) - penalty * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w += 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Field(dict(zip(names, w[:-4].tolist())), w[-4:].reshape(2, 2))


@lru_cache(maxsize=2)
def standard_field(pages: int = 400, seed: int = 1) -> Field:
    """The field trained on ``pages`` labelled pages of many layouts."""
    draw = random.Random(seed)
    return fit([labelled_page(draw) for _ in range(pages)])


def extract(pages: DataFrame, model: Field | None = None) -> DataFrame:
    """``pages`` (page_id, url, html) with the main text of each: page_id, url, text, n_chars.

    Blocks are joined by a line feed.  A null or empty page has an empty text, as
    does one without main text.
    """
    model = model or standard_field()

    def texts(html: pa.Array) -> pa.Array:
        return pa.array([model.main_text(h) if h else "" for h in html.to_pylist()], pa.string())

    found = pages.select("page_id", "url", F.arrow_udf(texts, "string")("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main texts of the ``pages`` table."""
    return extract(read_table(spark, folder, "pages"))
