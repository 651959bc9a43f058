"""The main text of web pages, by a conditional random field over their text blocks.

A page is read as a row of leaf blocks: stretches of text that no block element interrupts. Each has features of the
elements around it and of its text. The field scores blocks by their features and neighbours by whether both belong
to the article; it is fitted to labelled pages and read out by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelake.functions.html import CLOSES_P, VOID
from estatelake.session import ship_code

LABELLED_PAGES = 2000  # the field is fitted to at most so many labelled pages
UNSEEN = {"script", "style", "head", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
P_BOUNDS = {"applet", "button", "caption", "marquee", "object", "table", "td", "template", "th"}  # a new <p> in these closes none outside
NAME = re.compile(r"[a-z]+")
SPACE = re.compile(r"\s+")


class Leaves(HTMLParser):
    """Collects the text blocks of a page: (text, characters inside links, features of the elements around)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Open elements: tag, features, how many of them are unseen, how many are links, whether a <p> is there to close
        self.open: list[tuple[str, frozenset, int, int, bool]] = [("", frozenset(), 0, 0, False)]
        self.blocks: list[tuple[str, int, frozenset]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.around: frozenset | None = None  # of the block's first piece that is not white space

    def finish_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.blocks.append((text, self.linked, self.around))
        self.parts, self.linked, self.around = [], 0, None

    def close_element(self, tag: str) -> None:
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
        if at:
            if any(x[0] not in INLINE for x in self.open[at:]):
                self.finish_block()
            del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
            return
        if tag in VOID:
            return
        if tag not in INLINE:
            self.finish_block()
        if tag == "body" and self.open[-1][2]:
            self.close_element("head")
        if tag in CLOSES_P and self.open[-1][4]:
            self.close_element("p")
        if tag == "li" and self.open[-1][0] == "li":
            self.close_element("li")
        _, features, unseen, links, paragraph = self.open[-1]
        own = {f"in {tag}"} if tag not in INLINE else set()
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                own |= {f"named {x}" for x in NAME.findall(value.lower())}
        features = features if own <= features else features | own
        paragraph = tag == "p" or paragraph and tag not in P_BOUNDS
        self.open.append((tag, features, unseen + (tag in UNSEEN), links + (tag == "a"), paragraph))

    def handle_endtag(self, tag: str) -> None:
        self.close_element(tag)

    def handle_data(self, data: str) -> None:
        tag, features, unseen, links, _ = self.open[-1]
        if unseen:
            return
        if self.around is None and data.strip():
            self.around = features | {f"leaf {tag}"}
        self.parts.append(data)
        self.linked += len(data) if links else 0


def leaf_blocks(html: str) -> tuple[list[str], list[list[str]]]:
    """Texts of a page's blocks in order, and the features of each."""
    parser = Leaves()
    parser.feed(html)
    parser.close()
    parser.finish_block()
    features = []
    for text, linked, around in parser.blocks:
        words = text.count(" ") + 1
        share = "links" if 2 * linked > len(text) else "some links" if linked else "no links"
        end = "sentence" if text[-1] in ".!?…。\"”" else "no sentence"
        features.append([*around, share, end, f"size {min(words.bit_length(), 6)}", f"{share} {end}",
                         *(["copyright"] if "©" in text or "copyright" in text.lower() else [])])
    return [x[0] for x in parser.blocks], features


@dataclass
class Field:
    """``weights``: how much a feature speaks for the article. ``steps[a][b]``: for going from a to b (1: article)."""

    weights: dict[str, float]
    steps: np.ndarray

    def decode(self, features: list[list[str]]) -> list[bool]:
        """The most likely labels of a page's blocks (Viterbi)."""
        (aa, ab), (ba, bb) = self.steps.tolist()
        out, inside, back = 0.0, 0.0, []
        for i, own in enumerate(features):
            score = sum(self.weights.get(f, 0.0) for f in own)
            if i:
                back.append((ba + inside > aa + out, bb + inside > ab + out))
                out, inside = max(aa + out, ba + inside), max(ab + out, bb + inside)
            inside += score
        labels = [inside > out] if features else []
        for from_out, from_in in reversed(back):
            labels.append(from_in if labels[-1] else from_out)
        return labels[::-1]


def fit_field(pages: list[tuple[list[list[str]], list[bool]]], rounds: int = 150, penalty: float = 0.01) -> Field:
    """Fit a field to labelled pages: gradient ascent on their likelihood, with a penalty on large weights."""
    pages = [p for p in pages if p[0]]
    names = {f: i for i, f in enumerate(sorted({f for features, _ in pages for own in features for f in own}))}
    n, longest = len(pages), max((len(y) for _, y in pages), default=0)
    truth, real = np.zeros((n, longest)), np.zeros((n, longest), bool)
    cell, feature = [], []
    for i, (features, labels) in enumerate(pages):
        truth[i, : len(labels)], real[i, : len(labels)] = labels, True
        for j, own in enumerate(features):
            feature += [names[f] for f in own]
            cell += [i * longest + j] * len(own)
    cell, feature = np.array(cell, np.int64), np.array(feature, np.int64)
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    seen_weights, seen_steps = np.full(len(names), 1e-8), np.full((2, 2), 1e-8)
    counted = np.zeros((2, 2))
    both = real[:, 1:] if longest else real
    for a in (0, 1):
        for b in (0, 1):
            counted[a, b] = np.sum((truth[:, :-1] == a) & (truth[:, 1:] == b) & both)
    for _ in range(rounds if n else 0):
        score = np.zeros((n, longest, 2))
        score[:, :, 1] = np.bincount(cell, weights[feature], n * longest).reshape(n, longest)
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0]
        for t in range(1, longest):
            reach = np.logaddexp(forward[:, t - 1, :1] + steps[0], forward[:, t - 1, 1:] + steps[1]) + score[:, t]
            forward[:, t] = np.where(real[:, t, None], reach, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            ahead = score[:, t + 1] + backward[:, t + 1]
            reach = np.logaddexp(steps[:, 0] + ahead[:, :1], steps[:, 1] + ahead[:, 1:])
            backward[:, t] = np.where(real[:, t + 1, None], reach, 0)
        whole = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
        inside = np.exp(forward[:, :, 1] + backward[:, :, 1] - whole[:, None]) * real
        expected = np.zeros((2, 2))
        for a in (0, 1):
            for b in (0, 1):
                pair = forward[:, :-1, a] + steps[a, b] + score[:, 1:, b] + backward[:, 1:, b] - whole[:, None]
                expected[a, b] = np.sum(np.exp(np.where(both, pair, -np.inf)))
        slope = np.bincount(feature, (truth - inside).reshape(-1)[cell], len(names)) - penalty * n * weights
        slope_steps = counted - expected - penalty * n * steps
        seen_weights += slope**2
        seen_steps += slope_steps**2
        weights += 0.5 * slope / np.sqrt(seen_weights)
        steps += 0.5 * slope_steps / np.sqrt(seen_steps)
    return Field({f: float(weights[i]) for f, i in names.items()}, steps)


def fit_pages(labelled: DataFrame, html_column: str = "html", article_column: str = "article",
              limit: int = LABELLED_PAGES) -> Field:
    """Fit a field to pages whose article is known as an array of block texts; at most ``limit`` pages are used."""
    pages = []
    for html, article in labelled.select(html_column, article_column).dropna().limit(limit).collect():
        texts, features = leaf_blocks(html)
        wanted = {SPACE.sub(" ", x).strip() for x in article}
        pages.append((features, [t in wanted for t in texts]))
    return fit_field(pages)


def extract_articles(pages: DataFrame, field: Field, html_column: str = "html") -> DataFrame:
    """Add ``article`` to ``pages``: the main text, blocks joined by one space, without any markup.

    White space inside a block becomes one space and character references are decoded. Null and empty pages, and
    pages without an article, give an empty text. Every row is read by itself.
    """
    ship_code()
    if "article" in pages.columns:
        raise ValueError("the input already has a column named article")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for html in batch.column("html"):
                texts, features = leaf_blocks(html.as_py() or "")
                out.append(" ".join(t for t, y in zip(texts, field.decode(features)) if y))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(out, pa.string())], ["row", "article"])

    packed = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("row"),
                          F.col(html_column).cast("string").alias("html"))
    schema = T.StructType([packed.schema["row"], T.StructField("article", T.StringType())])
    return packed.mapInArrow(read, schema).select("row.*", "article")


def page_texts(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """The main text of each page and its length, by a field fitted to ``labelled``."""
    out = extract_articles(pages.select("page_id", "url", "html"), fit_pages(labelled))
    return out.select("page_id", "url", F.col("article").alias("text"), F.length("article").cast("bigint").alias("n_chars"))
