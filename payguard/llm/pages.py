"""The main text of web pages, found with a probabilistic model of the page tree.

Every block element is a node that is main text, other text, or a frame around
both. Its markup and text speak for one of the three, and so does its parent:
what stands in an article is mostly part of it, what stands in a menu is not.
Messages passed up and down the tree (sum-product) give each node's exact
probabilities. All potentials are counts from labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from importlib.resources import files
from math import prod

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

STATES = ("frame", "main", "other")
MAIN = STATES.index("main")

# A quote opens a value only right after an equals sign, and only where it is closed again.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|"
    r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^=>]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>", re.S)
CUT_OFF = re.compile(r"<[a-zA-Z/!?]")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
LABEL = re.compile(r'data-label="(\w+)"')
SPACE = re.compile(r"\s+")

BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
# Elements whose content is never text of the page. All text of a head is in such elements, so
# a head needs no end tag: what else has text already belongs to the body.
UNSEEN = frozenset(
    "script style template noscript noframes iframe object svg annotation annotation-xml textarea select button "
    "title".split())
# Elements whose content is plain text up to their end tag, whatever looks like a tag in it.
RAW_ENDS = {t: re.compile(rf"</{t}(?=[\s/>])[^>]*>", re.I) for t in "script style noscript iframe textarea title".split()}
# Where such an element ends that has no end tag.
BODY_START = re.compile(r"(?=</head\s*>|<body[\s>])", re.I)
# Where other such elements end, or the next of their kind begins.
UNSEEN_TAGS = {t: re.compile(rf"<(/?){t}(?=[\s/>])[^>]*>", re.I) for t in UNSEEN - RAW_ENDS.keys()}
# An open element that the start of another of the same group ends.
SIBLINGS = {t: g for g in (("li",), ("dt", "dd"), ("tr",), ("td", "th")) for t in g}
HOLDERS = frozenset("ul ol menu dl table tbody thead tfoot body".split())

# Words in tags, classes and ids that name a role.
ROLES = {
    "text": "article main content post entry story body text",
    "menu": "nav menu navigation navbar breadcrumb breadcrumbs pagination pager tabs",
    "head": "header masthead topbar",
    "foot": "footer copyright colophon imprint",
    "side": "aside sidebar related widget recommended teaser",
    "notice": "notice cookie cookies consent banner alert popup modal warning gdpr",
    "advert": "ad ads advert adverts advertisement sponsored sponsor promo promotion",
    "form": "form newsletter subscribe signup login search share social",
    "comment": "comment comments reply replies discussion disqus respond",
}
ROLE_OF = {word: role for role, words in ROLES.items() for word in words.split()}


@dataclass
class Node:
    """A block element, its own text and the shares of it inside links."""

    tag: str
    parent: int
    role: str
    label: str | None = None
    size: int = 0
    linked: int = 0


@dataclass
class Page:
    nodes: list[Node] = field(default_factory=lambda: [Node("html", -1, "none")])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def _role(tag: str, attributes: str) -> str:
    names = " ".join(filter(None, sum(NAMES.findall(attributes), ()))).lower() if attributes else ""
    found = [ROLE_OF[w] for w in re.split(r"[^a-z]+", f"{names} {tag}") if w in ROLE_OF and w != "body"]
    return next((r for r in found if r != "text"), found[0] if found else "none")


class OpenElements:
    """The block elements that are open, outermost first."""

    def __init__(self, page: Page):
        self.page, self.stack, self.tags = page, [0], Counter()

    def open(self, tag: str, attributes: str) -> None:
        """Start a block, which ends a paragraph, and the former item of a list or table."""
        if self.tags["p"] and self.page.nodes[self.stack[-1]].tag == "p":
            self._end(len(self.stack) - 1)
        group = SIBLINGS.get(tag, ())
        if any(self.tags[t] for t in group):
            for depth in range(len(self.stack) - 1, 0, -1):
                held = self.page.nodes[self.stack[depth]].tag
                if held in group:
                    self._end(depth)
                if held in group or held in HOLDERS:
                    break
        label = LABEL.search(attributes)
        self.page.nodes.append(Node(tag, self.stack[-1], _role(tag, attributes), label[1] if label else None))
        if tag != "hr":
            self.stack.append(len(self.page.nodes) - 1)
            self.tags[tag] += 1

    def close(self, tag: str) -> None:
        """End the innermost element with this tag and all inside it."""
        if self.tags[tag]:
            depth = len(self.stack) - 1
            while self.page.nodes[self.stack[depth]].tag != tag:
                depth -= 1
            self._end(depth)

    def _end(self, depth: int) -> None:
        self.tags.subtract(self.page.nodes[at].tag for at in self.stack[depth:])
        del self.stack[depth:]


def read_page(html: str) -> Page:
    """The tree of block elements and the blocks of text in page order.

    An element that is never text, but has no end tag of its own, ends at the next
    block. A tag that the end of the page cuts off is left out. The time grows with
    the length of the page, whatever its markup.
    """
    page, parts = Page(), []
    opened = OpenElements(page)
    in_link, unseen, at = False, False, 0

    def text(raw: str) -> None:
        if raw and not unseen:
            parts.append(raw)
            if in_link:
                page.nodes[opened.stack[-1]].linked += len(raw)

    def end_block() -> None:
        found = SPACE.sub(" ", unescape("".join(parts))).strip()
        parts.clear()
        if found:
            page.nodes[opened.stack[-1]].size += len(found)
            page.blocks.append((opened.stack[-1], found))

    last = html.rfind(">") + 1  # no tag ends beyond, so none is looked for there
    while match := MARKUP.search(html, at, last):
        closes, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        start, after = match.span()
        text(html[at:start])
        at = after
        if not tag:
            if html.startswith("<!--", start) and not html.endswith("-->", start, after):
                at = len(html)
        elif tag in UNSEEN:
            if closes:
                unseen = False
            elif not attributes.endswith("/"):
                if tag in RAW_ENDS:
                    end = RAW_ENDS[tag].search(html, after) or BODY_START.search(html, after)
                    at = end.end() if end else len(html)
                else:
                    end = UNSEEN_TAGS[tag].search(html, after)
                    if end and end[1]:
                        at = end.end()
                    else:
                        unseen = True
        elif tag == "a":
            in_link = not closes
        elif tag == "br":
            text(" ")
        elif tag in BLOCKS:
            unseen = False
            end_block()
            if closes:
                opened.close(tag)
            else:
                opened.open(tag, attributes)
    text(CUT_OFF.split(html[at:], maxsplit=1)[0])
    end_block()
    return page


def _features(node: Node) -> tuple[tuple[str, str], ...]:
    share = node.linked / node.size if node.size else 0
    size = "none" if not node.size else "short" if node.size < 40 else "long"
    return (("role", node.role), ("links", "most" if share > 0.5 else "few"), ("size", size),
            ("heading", str(node.tag in ("h1", "h2", "h3"))))


class PageModel:
    """Potentials of nodes and of parent-child pairs, as smoothed shares."""

    def __init__(self, pages: Iterable[Page], smoothing: float = 0.1):
        seen: dict[tuple, list[float]] = {}
        pairs = [[smoothing] * 3 for _ in STATES]
        totals = [0.0] * 3
        for page in pages:
            states: list[int] = []
            for node in page.nodes:
                state = STATES.index(node.label) if node.label else states[node.parent] if states else 0
                states.append(state)
                totals[state] += 1
                for feature in _features(node):
                    seen.setdefault(feature, [smoothing] * 3)[state] += 1
                if node.parent >= 0:
                    pairs[states[node.parent]][state] += 1
        self.smoothing = smoothing
        self.fits = {f: [c / (t + 1) for c, t in zip(counts, totals)] for f, counts in seen.items()}
        self.follows = [[c / sum(row) for c in row] for row in pairs]

    def marginals(self, page: Page) -> list[list[float]]:
        """Each node's probabilities of the three states given the whole tree."""
        nodes = page.nodes
        below = [[prod(self.fits.get(f, (1, 1, 1))[s] for f in _features(n)) for s in range(3)] for n in nodes]
        sent: list[list[float]] = [[1.0] * 3 for _ in nodes]
        for at in range(len(nodes) - 1, 0, -1):  # children stand after their parents
            message = [sum(map(float.__mul__, row, below[at])) for row in self.follows]
            sent[at] = _scaled(message)
            parent = nodes[at].parent
            below[parent] = _scaled([*map(float.__mul__, below[parent], sent[at])])
        found = [_scaled([*map(float.__mul__, below[0], (1.0, 0.01, 0.01))])]
        for at in range(1, len(nodes)):
            rest = [p / m for p, m in zip(found[nodes[at].parent], sent[at])]
            above = [sum(rest[p] * self.follows[p][s] for p in range(3)) for s in range(3)]
            found.append(_scaled([*map(float.__mul__, above, below[at])]))
        return found

    def main_text(self, html: str) -> str:
        page = read_page(html)
        found = self.marginals(page)
        return "\n\n".join(text for node, text in page.blocks if found[node][MAIN] > 0.5)


def _scaled(values: list[float]) -> list[float]:
    total = sum(values)
    return [max(v / total, 1e-300) for v in values]


def labelled_pages() -> list[Page]:
    """The pages that come with the library, whose elements carry their labels."""
    source = files(__package__).joinpath("labelled_pages.html").read_text(encoding="utf-8")
    return [read_page(part) for part in source.split("\n-----\n")]


def main_text(html: Column, model: PageModel | None = None) -> Column:
    """The main text of an html column: blocks in page order, joined by an empty
    line; empty for null, for pages without text and for pages without main text.
    Pages are read whole, however long, and equal pages give equal texts."""
    model = model or PageModel(labelled_pages())

    @F.arrow_udf("string")
    def extracted(column: pa.Array) -> pa.Array:
        def found() -> Iterator[str]:
            for value in column:
                yield model.main_text(value.as_py() or "")
        return pa.array(found(), pa.string())

    return extracted(html)
