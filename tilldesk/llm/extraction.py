"""Main text of web pages by gradient-boosted trees over the nodes of the page.

Boosted trees judge every block element by its tag, its attributes' words, its depth, the density of text and links
below it, and its place among its siblings. The judgements are then settled for the page as a whole: reading from the
root down, a branch may enter the main text once and leave it once. So nothing below a rejected part of the article
can be kept, and no stray paragraph of a menu can be. Of all such choices the one with the best total is taken.

Pages carry no labels, so training lays the text of a bounded sample of pages out anew, in many common layouts with
menus, banners, sidebars, forms, notices, adverts and comments, where the main text is known.

Character references are decoded, white space inside a block becomes one space, and blocks are joined by line feeds.
Null and empty pages give an empty text. Repeated rows give equal texts.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from html import escape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilldesk.llm import dom

MAX_PAGES = 300
LAYOUTS_PER_PAGE = 4
PAGES_AT_ONCE = 200
TREES, DEPTH, RATE, BINS = 40, 4, 0.3, 32

#: Markup around the main text, and around everything else, in common sites.
MAIN = ("<article>", "<main>", '<div class="content">', '<div id="main-content">', '<div class="post entry">', '<section class="story">', '<article class="post">', "<div>")
BEFORE = ("<nav>", "<header>", '<div class="menu">', '<div class="header">', '<div class="cookie notice">', '<div class="ad">', '<form class="search">', '<div class="breadcrumbs">', '<div role="banner">', "<aside>")
AFTER = ("<footer>", '<div id="footer">', "<aside>", '<div class="sidebar">', '<section class="comments">', '<div id="comments">', '<form class="newsletter">', '<div class="related">', '<div class="ad">', '<div class="share">')
INSIDE = ('<div class="ad">', '<aside class="related">', '<form class="newsletter">', '<div class="share">', '<div class="notice">', '<section class="comments">', '<aside>', "<nav>", "<footer>")


def _closed(tag: str, body: str) -> str:
    return f"{tag}{body}</{tag[1:].split()[0].rstrip('>')}>"


def lay_out(texts: list[str], draw: random.Random) -> str:
    """A page around ``texts`` whose main and other parts are marked by ``data-part``."""
    mark = lambda tag, part: tag[:-1] + f' data-part="{part}">'
    words = " ".join(texts).split() or ["page"]

    def phrase(most: int) -> str:
        at, n = draw.randrange(len(words)), draw.randint(1, most)
        return escape(" ".join(words[at : at + n]))

    def other(tag: str) -> str:
        style = draw.random()
        if style < 0.4:
            body = "<ul>" + "".join(f'<li><a href="#">{phrase(3)}</a></li>' for _ in range(draw.randint(2, 8))) + "</ul>"
        elif style < 0.7:
            body = phrase(20)
        else:
            body = "".join(f"<p>{phrase(40)}</p>" for _ in range(draw.randint(1, 4)))
        return _closed(mark(tag, "xother"), body)

    article = [f"<h1>{phrase(12)}</h1>"] if draw.random() < 0.8 else []
    for text in texts:
        kind = draw.random()
        article.append(f"<p>{escape(text)}</p>" if kind < 0.8 else f"<ul><li>{escape(text)}</li></ul>" if kind < 0.9 else f"<h2>{phrase(8)}</h2><p>{escape(text)}</p>")
        if draw.random() < 0.06:
            article.append(other(draw.choice(INSIDE)))
    page = [other(t) for t in draw.sample(BEFORE, draw.randint(0, 4))]
    page.append(_closed(mark(draw.choice(MAIN), "xmain"), "".join(article)))
    page += [other(t) for t in draw.sample(AFTER, draw.randint(0, 4))]
    body = "".join(page)
    for _ in range(draw.randint(0, 2)):
        body = _closed(draw.choice(("<div>", '<div class="page">', '<div id="wrapper">')), body)
    return f"<html><body>{body}</body></html>"


def examples(html: str) -> tuple[list[list[float]], list[int]]:
    """Features and labels (main text or not) of the nodes of a page with marked parts."""
    nodes, labels = dom.parse(html), []
    for node in nodes:
        own = 1 if "xmain" in node.attributes else 0 if "xother" in node.attributes else None
        labels.append(own if own is not None else labels[node.parent] if node.parent >= 0 else 0)
        node.attributes = node.attributes.replace("xmain", "").replace("xother", "")
    return dom.features(nodes), labels


class BoostedTrees:
    """Logistic gradient boosting with complete trees of fixed depth over binned features."""

    def __init__(self, x: np.ndarray, y: np.ndarray) -> None:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for column in x.T]
        binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)])
        self.start = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
        self.splits, total = [], np.full(len(y), self.start)
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-total))
            slope, weight, leaf = y - chance, chance * (1 - chance), np.zeros(len(y), int)
            feature, threshold = np.zeros(2**DEPTH - 1, int), np.full(2**DEPTH - 1, np.inf)
            for level in range(DEPTH):
                size = 2**level
                best = np.full(size, 1e-6)
                chosen, at = np.zeros(size, int), np.full(size, BINS)
                for f, column in enumerate(binned):
                    key = leaf * BINS + column
                    g, h = (np.bincount(key, w, size * BINS).reshape(size, BINS).cumsum(axis=1) for w in (slope, weight))
                    value = lambda a, b: a * a / (b + 1.0)
                    gain = value(g, h) + value(g[:, -1:] - g, h[:, -1:] - h) - value(g[:, -1:], h[:, -1:])
                    cut = gain.argmax(axis=1)
                    better = gain[np.arange(size), cut] > best
                    best[better], chosen[better], at[better] = gain[np.arange(size), cut][better], f, cut[better]
                first = size - 1
                feature[first : first + size] = chosen
                threshold[first : first + size] = [cuts[f][b] if b < len(cuts[f]) else np.inf for f, b in zip(chosen, at)]
                leaf = 2 * leaf + (binned[chosen[leaf], np.arange(len(y))] > at[leaf])
            g, h = (np.bincount(leaf, w, 2**DEPTH) for w in (slope, weight))
            values = RATE * g / (h + 1.0)
            total += values[leaf]
            self.splits.append((feature, threshold, values))

    def logits(self, x: np.ndarray) -> np.ndarray:
        """Log odds that each row belongs to the main text."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, values in self.splits:
            node = np.zeros(len(x), int)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += values[node - (2**DEPTH - 1)]
        return total


def decode(parents: list[int], gains: np.ndarray) -> list[bool]:
    """Which nodes to keep so that the kept ones' gains add up to the most.

    On the way from the root to any node, kept nodes form one unbroken stretch: before it lie containers of the main
    text, after it parts that are cut out of it.
    """
    n = len(parents)
    outside, inside = np.zeros(n), np.array(gains, float)  # best totals below and at a node, given its choice
    for i in range(n - 1, 0, -1):
        outside[parents[i]] += max(outside[i], inside[i])
        inside[parents[i]] += max(inside[i], 0.0)
    state = [1 if inside[0] > outside[0] else 0]  # 0: not yet inside, 1: kept, 2: cut out
    for i in range(1, n):
        above = state[parents[i]]
        state.append(2 if above == 2 or above == 1 and inside[i] <= 0 else 1 if above == 1 or inside[i] > outside[i] else 0)
    return [s == 1 for s in state]


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """The main text of each page; the nodes of all pages are judged at once."""
    trees = [dom.parse(page) for page in pages]
    logits = model.logits(np.array([row for nodes in trees for row in dom.features(nodes)], float))
    found, start = [], 0
    for nodes in trees:
        own = np.array([sum(len(t) for _, t, _ in node.pieces) for node in nodes])
        gains = np.clip(logits[start : start + len(nodes)], -6, 6) * (0.2 + np.log1p(own))
        start += len(nodes)
        found.append("\n".join(dom.blocks(nodes, decode([node.parent for node in nodes], gains))))
    return found


def train(pages: DataFrame, max_pages: int = MAX_PAGES, seed: int = 5) -> BoostedTrees:
    """Fit on new layouts of the text of at most ``max_pages`` pages, chosen by a hash of their ids."""
    chosen = pages.where("html is not null").select("page_id", F.xxhash64("page_id").alias("h")).orderBy("h", "page_id").limit(max_pages)
    sample = pages.join(F.broadcast(chosen.select("page_id").distinct()), "page_id").select("page_id", "html").orderBy("page_id", "html").toPandas()
    draw, x, y = random.Random(seed), [], []
    for html in sample["html"].iloc[:max_pages] if len(sample) else ["<p>An empty table has no page to learn from.</p>"]:
        nodes = dom.parse(html)
        texts = [t for t in dom.blocks(nodes, [True] * len(nodes)) if len(t) > 40] or ["A page without text."]
        for _ in range(LAYOUTS_PER_PAGE):
            rows, labels = examples(lay_out(texts[: draw.randint(1, 30)], draw))
            x += rows
            y += labels
    return BoostedTrees(np.array(x, float), np.array(y, float))


def extract(html: Column, model: BoostedTrees) -> Column:
    """Text column with the main text of each page."""

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            parts = (pages.iloc[i : i + PAGES_AT_ONCE].tolist() for i in range(0, len(pages), PAGES_AT_ONCE))
            yield pd.Series([text for part in parts for text in main_texts(part, model)], dtype=object)

    return extracted(html)
