"""A small tree of the block elements of a web page, lenient with broken markup, and the features of its nodes."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is never shown as such.
HIDDEN = frozenset("script style head template svg iframe select textarea button canvas audio video datalist noscript".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that a new element ends, if they stand within the same container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr"}, "th": {"tr"}}
#: Words in class, id and role that tell content from its surroundings.
CONTENT_TOKENS = frozenset("article content entry main post story text body page blog news hentry prose".split())
OTHER_TOKENS = frozenset(
    "ad ads advert advertisement adsense aside author banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disqus footer form header hidden legal links login masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "pager popup promo recommended related reply respond rail search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe tags toolbar widget widgets".split()
)
TAG_GROUPS = ("article main", "nav menu", "header hgroup", "footer", "aside", "form fieldset dialog", "p pre blockquote", "h1 h2 h3 h4 h5 h6", "li dt dd", "ul ol dl", "div section center", "table tbody tr td th")
_GROUP = {tag: i for i, tags in enumerate(TAG_GROUPS) for tag in tags.split()}
_TOKEN = re.compile(r"[a-z]+")


@dataclass
class Node:
    """A block element: its own text comes as (order on the page, text, inside a link)."""

    tag: str
    attributes: str = ""
    parent: int = -1
    depth: int = 0
    pieces: list[tuple[int, str, bool]] = field(default_factory=list)


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html")]
        self.open: list[tuple[str, int]] = [("html", 0)]  # tag and its block
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of each tag among the open elements below the root
        self.open_blocks: list[int] = []
        self.hidden = self.links = self.breaks = 0

    def updatepos(self, i: int, j: int) -> int:
        """Lines are not counted."""
        return j

    def _close(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.places[tag].pop()
            if tag in BLOCKS:
                self.open_blocks.pop()
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
            self.breaks += tag in BLOCKS
        del self.open[at:]

    def _last(self, tags: set[str], within: set[str] = frozenset()) -> int | None:
        """The last open element with one of ``tags``, unless one of ``within`` was opened after it."""
        last = lambda kinds: max((self.places[t][-1] for t in kinds if self.places.get(t)), default=0)
        at = last(tags)
        limit = (self.open_blocks or [0])[-1] if within is BLOCKS else last(within)
        return at if at and at >= limit else None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and self.places.get(tag):
            return
        if tag == "body" and (at := self._last({"head"})):
            self._close(at)
        if tag in BLOCKS and not self.hidden:
            if at := self._last({"p"}, {"table", "td", "th", "li", "div", "article", "section"}):
                self._close(at)
            if tag in ENDS and (at := self._last(ENDS[tag], CONTAINERS[tag])):
                self._close(at)
        block = self.open[-1][1]
        if tag in BLOCKS:
            self.breaks += 1
            if tag not in VOID:
                names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop", "data-part"))
                self.nodes.append(Node(tag, names.lower(), block, self.nodes[block].depth + 1))
                block = len(self.nodes) - 1
        elif tag == "br":
            self.handle_data(" ")
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            if tag in BLOCKS:
                self.open_blocks.append(len(self.open))
            self.open.append((tag, block))
            self.hidden += tag in HIDDEN
            self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.open[-1][0] == tag and len(self.open) > 1:
            self._close(-1)
        elif at := self._last({tag}, frozenset() if tag in BLOCKS or tag in HIDDEN else BLOCKS):
            self._close(at)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.nodes[self.open[-1][1]].pieces.append((self.breaks, data, self.links > 0))


def parse(html: str | None) -> list[Node]:
    """Block elements in page order; the first is the root, and parents come before their children."""
    builder = _Builder()
    builder.feed(html or "")
    builder.close()
    return builder.nodes


FEATURES = len(TAG_GROUPS) + 17
#: By group of tags, and for other tags at last: which group it is, as numbers.
_IN_GROUP = [[float(kind == g) for g in range(len(TAG_GROUPS))] for kind in range(len(TAG_GROUPS) + 1)]


@lru_cache(maxsize=100_000)
def _token_counts(attributes: str) -> tuple[int, int]:
    """How many words of an element's attributes speak for main text, and how many against."""
    tokens = _TOKEN.findall(attributes)
    return sum(t in CONTENT_TOKENS for t in tokens), sum(t in OTHER_TOKENS for t in tokens)


def features(nodes: list[Node]) -> list[list[float]]:
    """Per node: tag, attribute tokens (own and inherited), depth, density of text and links below it, and siblings."""
    n = len(nodes)
    chars, linked, stops, below, children = [0] * n, [0] * n, [0] * n, [1] * n, [[] for _ in nodes]
    own = [0] * n
    for i in range(n - 1, -1, -1):
        for _, text, link in nodes[i].pieces:
            size = len(text.strip())
            own[i] += size
            linked[i] += size * link
            stops[i] += text.count(".") + text.count(",")
        chars[i] += own[i]
        if (p := nodes[i].parent) >= 0:
            children[p].append(i)
            chars[p] += chars[i]
            linked[p] += linked[i]
            stops[p] += stops[i]
            below[p] += below[i]
    rows: list[list[float]] = []
    good, bad, group = [0] * n, [0] * n, [0] * n
    before = 0
    place = {c: (k, len(cs)) for cs in children for k, c in enumerate(reversed(cs))}
    for i, node in enumerate(nodes):
        own_good, own_bad = _token_counts(node.attributes) if node.attributes else (0, 0)
        p = max(node.parent, 0)
        good[i], bad[i] = good[p] + own_good, bad[p] + own_bad
        kind = _GROUP.get(node.tag, -1)
        group[i] = group[p] | (1 << kind if kind >= 0 else 0)
        k, siblings = place.get(i, (0, 1))
        rows.append(
            _IN_GROUP[kind]
            + [
                own_good, own_bad, good[i], bad[i], node.depth, chars[i], chars[i] / below[i], linked[i] / (chars[i] + 1),
                stops[i] / (chars[i] + 1), chars[i] / (chars[p] + 1), chars[i] / (chars[0] + 1), k / siblings, siblings,
                len(children[i]), before / (chars[0] + 1), float(bool(group[i] & 1)), float(bool(group[i] & 0b111110)),
            ]
        )
        before += own[i]
    return rows


def blocks(nodes: list[Node], keep: list[bool]) -> list[str]:
    """Text of the kept nodes in page order, one entry for each stretch without a block boundary."""
    runs: dict[int, list[str]] = {}
    for node, kept in zip(nodes, keep):
        if kept:
            for at, text, _ in node.pieces:
                runs.setdefault(at, []).append(text)
    return [text for at in sorted(runs) if (text := " ".join("".join(runs[at]).split()))]
