"""Extracting the main text of web pages with a conditional random field over text blocks.

A page is read as a row of leaf blocks, which are the texts between block-level
tags. Each block is described by the tags and the class and id words around it and
by its own length, links and punctuation. A linear-chain field, trained on labelled
layouts, decides for all blocks of a page together which belong to the main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.llm.page_examples import labelled_pages

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*+)((?:[^\"'>]++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that end an open one of the same kind.
_SIBLINGS = frozenset("p li dt dd tr td th option".split())

#: Surrounding tags with a feature each.
TAGS = ("article", "main", "section", "nav", "header", "footer", "aside", "form", "ul", "ol", "li", "table", "p", "blockquote", "pre",
        "figure", "button", "address", "dialog", "h1", "h2", "h3", "div")
#: Groups of class, id and role words with a feature each.
WORDS = (
    ("nav", "navigation", "navbar", "menu", "breadcrumb", "breadcrumbs", "toc", "pagination", "pager"),
    ("header", "masthead", "banner", "topbar", "logo"),
    ("footer", "copyright", "legal", "colophon", "contentinfo"),
    ("sidebar", "side", "widget", "related", "recommended", "recommendations", "aside", "complementary", "more"),
    ("ad", "ads", "advert", "advertisement", "sponsored", "sponsor", "promo", "promotion"),
    ("comment", "comments", "reply", "replies", "respond", "disqus", "reviews", "discussion"),
    ("cookie", "cookies", "consent", "notice", "alert", "popup", "modal", "newsletter", "subscribe", "signup", "login", "gdpr", "disclaimer"),
    ("share", "social", "tags", "meta", "byline", "search"),
    ("content", "article", "post", "entry", "story", "body", "text", "main", "prose"),
)
_TAG_BIT = {t: 1 << i for i, t in enumerate(TAGS)}
_WORD_BIT = {w: 1 << (len(TAGS) + i) for i, g in enumerate(WORDS) for w in g}
_TEXT_BITS = len(TAGS) + len(WORDS)
#: Lengths in words from which a block counts as longer.
_LENGTHS = (2, 5, 10, 20, 40)
N_FEATURES = _TEXT_BITS + len(_LENGTHS) + 5


def text_blocks(html: str) -> list[tuple[str, int]]:
    """The text of every leaf block in page order, with its features as bits."""
    blocks: list[tuple[str, int]] = []
    # Each open tag carries the features of all tags around it.
    stack, counts, parts, linked, in_link, at = [("", 0)], {}, [], 0, 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            n = text.count(" ") + 1
            bits = sum(1 << i for i, size in enumerate(_LENGTHS) if n >= size) << _TEXT_BITS
            more = ((linked > 0.3 * len(text)), text[-1] in ".!?\"'”»", not blocks, "©" in text or "(c)" in text, text.isupper())
            blocks.append((text, stack[-1][1] | bits | sum(1 << i for i, x in enumerate(more) if x) << (_TEXT_BITS + len(_LENGTHS))))
        linked = 0

    def close(tag: str) -> None:
        while stack[-1][0] != tag:
            counts[stack.pop()[0]] -= 1
        stack.pop()
        counts[tag] -= 1

    for m in [*_TOKEN.finditer(html), None]:
        text = html[at:m.start() if m else None]
        if text:
            parts.append(text)
            linked += len(text) if in_link else 0
        if m is None:
            break
        at, tag = m.end(), (m[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            in_link = (not m[2]) if tag == "a" else in_link
            if tag == "br":
                parts.append(" ")
            continue
        flush()
        if m[2]:
            if counts.get(tag):
                close(tag)
        elif tag not in _VOID:
            if tag in _SIBLINGS and counts.get(tag) and stack[-1][0] == tag:
                close(tag)
            bits = stack[-1][1] | _TAG_BIT.get(tag, 0)
            for names in _NAMES.findall(m[4]):
                for word in re.split(r"[^a-z0-9]+", "".join(names).lower()):
                    bits |= _WORD_BIT.get(word, 0)
            stack.append((tag, bits))
            counts[tag] = counts.get(tag, 0) + 1
    flush()
    return blocks


def _bits(blocks: list[tuple[str, int]]) -> np.ndarray:
    masks = np.array([b for _, b in blocks], np.uint64)
    return ((masks[:, None] >> np.arange(N_FEATURES, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)


class Extractor:
    """The field's weights; tag 1 is main text."""

    def __init__(self):
        self.weights, self.bias, self.steps = np.zeros((N_FEATURES, 2)), np.zeros(2), np.zeros((2, 2))

    def main_blocks(self, blocks: list[tuple[str, int]]) -> list[str]:
        """The texts of the blocks on the best path."""
        if not blocks:
            return []
        (s00, s01), (s10, s11) = self.steps.tolist()
        scores = (_bits(blocks) @ self.weights + self.bias).tolist()
        a, b = scores[0]
        back = []
        for e0, e1 in scores[1:]:
            back.append((b + s10 > a + s00, b + s11 > a + s01))
            a, b = max(a + s00, b + s10) + e0, max(a + s01, b + s11) + e1
        tag, keep = int(b > a), []
        for (text, _), came in zip(reversed(blocks), [*reversed(back), None]):
            if tag:
                keep.append(text)
            tag = int(came[tag]) if came else 0
        return keep[::-1]


def train(pages: list[tuple[str, list[bool]]] | None = None, rounds: int = 120, rate: float = 0.1, decay: float = 2e-3) -> Extractor:
    """Fits the field to labelled pages by maximum likelihood with an L2 penalty."""
    model = Extractor()
    data = [(_bits(text_blocks(html)), np.array(labels, int)) for html, labels in (pages or labelled_pages())]
    params = [model.weights, model.bias, model.steps]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for i in range(1, rounds + 1):
        grads = [-decay * len(data) * p for p in params]
        move = np.exp(model.steps)
        for x, y in data:
            e = np.exp(x @ model.weights + model.bias)
            e /= e.sum(1, keepdims=True)
            ahead, behind = np.zeros_like(e), np.ones_like(e)
            ahead[0] = e[0]
            for t in range(1, len(e)):
                ahead[t] = ahead[t - 1] @ move * e[t]
                ahead[t] /= ahead[t].sum()
            for t in range(len(e) - 2, -1, -1):
                pair = ahead[t][:, None] * move * (e[t + 1] * behind[t + 1])
                grads[2] -= pair / pair.sum()
                grads[2][y[t], y[t + 1]] += 1
                behind[t] = move @ (e[t + 1] * behind[t + 1])
                behind[t] /= behind[t].sum()
            p = ahead * behind
            miss = np.eye(2)[y] - p / p.sum(1, keepdims=True)
            grads[0] += x.T @ miss
            grads[1] += miss.sum(0)
        for p, g, m, v in zip(params, grads, first, second):
            g /= len(data)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += rate * (m / (1 - 0.9 ** i)) / (np.sqrt(v / (1 - 0.99 ** i)) + 1e-8)
    return model


def extract_main_text(pages: DataFrame, extractor: Extractor | None = None) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    Character references are decoded, white space in a block becomes one space and
    the main blocks are joined by one. A page without main text, or with null or
    empty ``html``, gets an empty text. ``n_chars`` counts code points.
    """
    extractor = extractor or train()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [" ".join(extractor.main_blocks(text_blocks(h.as_py() or ""))) for h in batch["html"]]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                  names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html").mapInArrow(
        of, "page_id long, url string, text string, n_chars long")
