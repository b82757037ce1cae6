"""The main text of web pages, by a minimum cut between content and boilerplate.

A page is read into blocks of text.  A linear classifier over a block's tags,
its containers and its share of links gives the cost of calling it content or
boilerplate; these costs are the capacities from the source and to the sink.
Neighbouring blocks, and blocks with the same container, are joined by edges
that make differing labels costly.  The minimum cut is the cheapest labelling,
so a short line inside an article stays and a long one inside a menu goes.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose content is never shown as text.
HIDDEN = frozenset("script style noscript template head title svg iframe object canvas audio video".split())
# What can stand in a head; anything else ends it, as its end tag may be left out.
HEAD_TAGS = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
# Elements whose end tag may be left out: what the next one of its kind ends, and the element that it can't leave.
ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("option", "optgroup"), (("option",), ("select", "datalist"))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("tr", "table"))),
    "tr": (("tr",), ("table",)),
}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr td th "
    "math mrow mi mn mo ms mtext mspace msup msub msubsup mfrac msqrt mroot mover munder munderover semantics".split()
)
# Elements and words of class, id and role that mark what is not the article, or what is.
ASIDE_TAGS = frozenset("nav footer aside form button select textarea menu dialog fieldset".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent cookie "
    "cookies disclaimer disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices notification "
    "pagination popup promo promotion recommended related replies reply share sharing sidebar signup skip social sponsor "
    "sponsored subscribe subscription toolbar widget".split()
)
CONTENT_TAGS = frozenset("article main".split())
CONTENT_WORDS = frozenset("article articlebody body content entry main post story text".split())
_WORD = re.compile(r"[a-z]+")


# What it costs to call a block content inside an element that is marked as no article, or that is not shown.
ASIDE_COST, HIDDEN_COST = 6.5, 40.0


class Element(NamedTuple):
    tag: str
    number: int
    aside: float
    content: bool


class Block(NamedTuple):
    text: str
    link_share: float
    heading: bool
    path: tuple[Element, ...]


class BlockReader(HTMLParser):
    """Collects the blocks of text of a page, with the open elements around each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[Element] = []
        self.n_open: Counter[str] = Counter()
        self.text: list[str] = []
        self.linked = self.count = 0
        self.in_link = False

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            path = tuple(e for e in self.open if e.tag not in INLINE)
            heading = bool(path) and re.fullmatch("h[1-6]", path[-1].tag) is not None
            self.blocks.append(Block(text, min(self.linked / len(text), 1.0), heading, path))
        self.text, self.linked = [], 0

    def in_head(self) -> bool:
        return bool(self.open) and self.open[-1].tag == "head"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (tag not in HEAD_TAGS and self.in_head()):
            self.close_tag("head")
        if tag == "a":
            # Only an address makes a link, and links don't hold each other.
            self.in_link = any(k == "href" for k, _ in attrs)
            return
        if tag in VOID:
            self.text.append(" " if tag != "wbr" else "")
            if tag == "hr":
                self.flush()
            return
        if tag in ("td", "th"):
            self.text.append(" ")
        if tag not in INLINE:
            self.flush()
            self.close_tag("p")
        if tag in ENDS:
            self.close_tag(*ENDS[tag])
        values = [v for k, v in attrs if k in ("class", "id", "role") and v]
        words = set(_WORD.findall(" ".join(values).lower()))
        inside = any(e.content for e in self.open)
        hidden = any(k in ("hidden",) or (k == "aria-hidden" and v == "true") for k, v in attrs)
        aside = tag in ASIDE_TAGS or (tag == "header" and not inside) or bool(words & ASIDE_WORDS)
        cost = HIDDEN_COST if hidden else ASIDE_COST if aside else 0.0
        content = tag in CONTENT_TAGS or bool(words & CONTENT_WORDS)
        self.count += 1
        self.n_open[tag] += 1
        # Marks of the whole page describe its layout, not a part of it.
        self.open.append(Element(tag, self.count, *((0.0, False) if tag in ("html", "body") else (cost, content))))

    def close_tag(self, tags: str | tuple[str, ...], within: tuple[str, ...] = ()) -> None:
        """Close the innermost open element of these ``tags``, unless one of ``within`` lies inside it."""
        tags = (tags,) if isinstance(tags, str) else tags
        if not any(self.n_open[t] for t in tags):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag in tags:
                self.n_open.subtract(e.tag for e in self.open[i:])
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
            return
        if tag not in INLINE:
            self.flush()
        self.close_tag(tag)

    def handle_data(self, data: str) -> None:
        if self.in_head() and data.strip():
            self.close_tag("head")
        if any(self.n_open[t] > 0 for t in HIDDEN):
            return
        self.text.append(data)
        if self.in_link:
            self.linked += len(data)


def wrappers(blocks: list[Block]) -> set[int]:
    """Numbers of the elements marked as no article that hold the article all the same.

    Such an element holds over half of the page's text outside links, and at
    least ten times as much as stands in content elements outside it; so a long
    list of comments below an article is none.
    """
    sizes = [len(b.text) * (1 - b.link_share) for b in blocks]
    total, held = sum(sizes), dict[int, float]()
    for block, size in zip(blocks, sizes):
        for e in block.path:
            if e.aside:
                held[e.number] = held.get(e.number, 0.0) + size
    # Elements with over half of the text lie inside each other, the outermost first.
    large = sorted(number for number, size in held.items() if 2 * size > total)
    depth = {number: i for i, number in enumerate(large)}
    beside = [0.0] * (len(large) + 1)
    for block, size in zip(blocks, sizes):
        marked = [e.number in depth for e in block.path if e.aside]
        if all(marked) and any(e.content for e in block.path):
            beside[len(marked)] += size
    found, outside = set(), 0.0
    for i, number in enumerate(large):
        outside += beside[i]
        if 10 * outside > held[number]:
            break
        found.add(number)
    return found


def text_around(blocks: list[Block]) -> list[float]:
    """Characters outside links in the container of each block, the block itself included."""
    containers = [b.path[-2].number if len(b.path) > 1 else 0 for b in blocks]
    held: Counter[int] = Counter()
    for container, b in zip(containers, blocks):
        held[container] += len(b.text) * (1 - b.link_share)
    return [held[c] for c in containers]


def content_score(block: Block, around: float, ignored: set[int]) -> float:
    """Positive for content, negative for boilerplate; its size is the cost of the other label.

    ``around`` is the text of the block's container, so short paragraphs in a long text are
    content.  Elements whose number is ``ignored`` do not count as marked.
    """
    score = min(max(len(block.text) / 100, around / 300), 3.0) - 1.0 - 4.0 * block.link_share
    score += 4.0 * any(e.content for e in block.path) + 1.0 * block.heading
    return score - max((e.aside for e in block.path if e.number not in ignored), default=0.0)


def neighbour_edges(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Edges between consecutive blocks, heavier the nearer they are in the page's tree, and between
    consecutive blocks of one container."""
    edges, latest = [], {}
    for i, block in enumerate(blocks):
        if i:
            before = blocks[i - 1].path
            shared = sum(a.number == b.number for a, b in zip(before, block.path))
            edges.append((i - 1, i, 2.0 / (1 + len(before) + len(block.path) - 2 * shared)))
        container = block.path[-2].number if len(block.path) > 1 else 0
        if container in latest and latest[container] < i - 1:
            edges.append((latest[container], i, 0.5))
        latest[container] = i
    return edges


def source_side(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Nodes on the source's side of a minimum cut, found by maximum flow along shortest paths.

    Node ``i`` is tied to the source by ``scores[i]`` if positive, else to the
    sink by ``-scores[i]``; ``edges`` hold back flow in both directions.
    """
    n = len(scores)
    source, sink = n, n + 1
    near: list[list[int]] = [[] for _ in range(n + 2)]
    target, room = [], []

    def join(a: int, b: int, forth: float, back: float) -> None:
        near[a].append(len(target))
        near[b].append(len(target) + 1)
        target.extend((b, a))
        room.extend((forth, back))

    for i, score in enumerate(scores):
        join(source, i, score, 0.0) if score > 0 else join(i, sink, -score, 0.0)
    for a, b, weight in edges:
        join(a, b, weight, weight)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in near[a]:
                if room[e] > 1e-9 and level[target[e]] < 0:
                    level[target[e]] = level[a] + 1
                    queue.append(target[e])
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(n)]
        tried, path, at = [0] * (n + 2), [], source
        while True:
            if at == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path, at = [], source
            elif tried[at] < len(near[at]):
                e = near[at][tried[at]]
                if room[e] > 1e-9 and level[target[e]] == level[at] + 1:
                    path.append(e)
                    at = target[e]
                else:
                    tried[at] += 1
            elif path:
                at = target[path.pop() ^ 1]
                tried[at] += 1
            else:
                break


def main_text(html: str | None) -> str:
    """Content blocks in page order, joined by a blank line; empty if there is none."""
    if not html:
        return ""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.flush()
    ignored = wrappers(reader.blocks)
    scores = [content_score(b, around, ignored) for b, around in zip(reader.blocks, text_around(reader.blocks))]
    kept = source_side(scores, neighbour_edges(reader.blocks))
    return "\n\n".join(b.text for b, content in zip(reader.blocks, kept) if content)


def extract_text(html: Column) -> Column:
    """The main text of each page; a null page has an empty text.

    White space within a block becomes one space and character references are
    decoded.  Broken or cut pages are read as far as they go.
    """
    return F.arrow_udf(lambda pages: pa.array([main_text(p.as_py()) for p in pages], pa.string()), "string")(html)
