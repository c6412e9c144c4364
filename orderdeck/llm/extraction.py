"""Main text of web pages by a minimum cut.

A page is a sequence of text blocks. A linear classifier gives each block a
cost for being called content and one for being called boilerplate, from the
elements and class names around it, its links, length and punctuation. Blocks
that follow each other or share a parent element pay for being called
different things. The labelling of least total cost is a minimum cut between
the two terminals, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|object|textarea|select|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?>[^>\"']+|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_BLOCK = frozenset("p h1 h2 h3 h4 h5 h6".split())
_SIDE_TAGS = frozenset("nav footer aside button menu dialog head".split())
_SIDE_NAMES = frozenset(
    "banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer form header login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup search share sharing sidebar social subscribe toolbar widget".split())
# Texts of their own kind: what is called an article or content in them is a comment, a teaser or an advert.
_OTHER_TEXTS = frozenset(
    "ad ads adv advert advertisement advertising comment comments disqus promo promotion related replies reply sponsor sponsored".split())
_MAIN_NAMES = frozenset("article content entry main post story".split())
# Names with these tell of a layout, a state or a topic, as has-sidebar, comments-open and category-advertising do.
_ABOUT = frozenset("has with no without open closed category tag".split())
_SPLIT = re.compile(r"[^a-z]+")

# Weights of the classifier, in favour of content. A text's length, form and
# neighbours together add up to 8 at most: they decide where elements say
# nothing or contradict each other, but can't bring back what stands in an
# advert, a menu or the like.
MAIN, SIDE, LINKS, CLOSED, HEADING, LENGTH, BASE = 6.0, -9.0, -4.0, 1.0, 1.5, 0.8, -1.5
# What the elements around a text say about it, and what that weighs.
CONTENT, NOTHING, BESIDE, OUTSIDE = 1, 0, -1, -2
_AROUND = {CONTENT: MAIN, NOTHING: 0.0, BESIDE: SIDE, OUTSIDE: SIDE}
# What it costs to label two blocks differently: in sequence, and under one parent.
NEXT, SIBLING = 1.0, 0.5


@dataclass
class Block:
    text: str
    parent: int  # number of the element that holds the block's own
    side: int  # what the elements around it say: CONTENT to OUTSIDE
    heading: bool
    linked: int  # characters in links


def _around(tag: str, attributes: str, side: int) -> int:
    """What an element says about the text in it, given what its parents say.

    Names for content and names for something beside it count against each
    other, on one element as well as on one inside the other. Only a ``main``
    element counts in navigation and the like, and in texts of another kind.
    """
    if tag == "main":
        return CONTENT
    if side == OUTSIDE or tag in _SIDE_TAGS:
        return OUTSIDE
    if tag in ("html", "body"):
        return side
    names = [tag] if tag in ("article", "header", "form") else []
    if attributes:
        names += [n for m in _NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()]
    content, beside = False, NOTHING
    for name in names:
        words = set(_SPLIT.split(name))
        main = not words.isdisjoint(_MAIN_NAMES)
        if not words.isdisjoint(_ABOUT):
            content |= main
            continue
        if main or side == CONTENT:
            words.discard("header")  # the header of an article holds its headline
        if not words.isdisjoint(_OTHER_TEXTS):
            beside = OUTSIDE
        elif not words.isdisjoint(_SIDE_NAMES):
            beside = min(beside, BESIDE)
        else:
            content |= main
    if content and beside:
        return min(side, NOTHING)
    return beside or min(CONTENT, side + content)


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; tags may be unclosed or misplaced."""
    found: list[Block] = []
    stack = [("", 0, 0)]  # tag, number and side of the open elements
    count, links, at, linked = 0, 0, 0, 0
    pieces: list[str] = []

    def close() -> None:
        """End the block at hand."""
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            own = next(i for i in reversed(range(len(stack))) if stack[i][0] not in _INLINE)
            tag = stack[own][0]
            found.append(Block(text, stack[max(0, own - 1)][1], stack[-1][2], tag[:1] == "h" and tag[1:].isdigit(), linked))
        pieces.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            piece = html.unescape(page[at:token.start()])
            pieces.append(piece)
            linked += len(piece) if links else 0
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
        elif tag in _EMPTY:
            if tag not in _INLINE:
                close()
        elif token["end"]:
            opened = next((i for i in reversed(range(len(stack))) if stack[i][0] == tag), 0)
            if tag not in _INLINE or opened and stack[opened - 1][2] != stack[-1][2]:
                close()
            if opened:
                del stack[opened:]
                links = sum(x[0] == "a" for x in stack)
        else:
            if tag not in _INLINE:
                close()
                while stack[-1][0] in _INLINE or stack[-1][0] in _CLOSED_BY_BLOCK or stack[-1][0] == tag == "li":
                    stack.pop()
                links = 0
            side = _around(tag, token["attributes"], stack[-1][2])
            if tag in _INLINE and side != stack[-1][2]:
                close()  # such as an advert in a span
            count += 1
            stack.append((tag, count, side))
            links += tag == "a"
    pieces.append(html.unescape(page[at:]))
    close()
    return found


def evidence(block: Block) -> float:
    """The classifier: above 0 for content."""
    size = len(block.text)
    return (BASE + _AROUND[block.side] + LINKS * min(1.0, block.linked / size)
            + LENGTH * min(5.0, size / 40) + CLOSED * (block.text[-1] in ".!?:;\"'»”…") + HEADING * block.heading)


def cut(weights: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Labels of least cost: calling a block against its weight costs the weight, parting an edge costs the edge.

    A block whose weight outdoes all its edges keeps its label in any best
    solution, and its edges become weight of its neighbours. Only what then
    remains open needs a flow.
    """
    near: list[dict[int, float]] = [{} for _ in weights]
    for (a, b), cost in edges.items():
        near[a][b] = near[b][a] = near[a].get(b, 0) + cost
    weights, label = list(weights), [None] * len(weights)
    check = deque(range(len(weights)))
    while check:
        i = check.popleft()
        if label[i] is None and abs(weights[i]) >= sum(near[i].values()):
            label[i] = weights[i] > 0
            for j, cost in near[i].items():
                weights[j] += cost if label[i] else -cost
                del near[j][i]
                check.append(j)
            near[i] = {}
    left = [i for i, x in enumerate(label) if x is None]
    if left:
        for i, inside in zip(left, _max_flow(left, weights, near)):
            label[i] = inside
    return label


def _max_flow(nodes: list[int], weights: list[float], near: list[dict[int, float]]) -> list[bool]:
    """Which nodes stay on the content side when the flow between the terminals is at its maximum."""
    source, sink = -1, -2
    room = {i: dict(near[i]) for i in nodes} | {source: {}, sink: {}}
    for i in nodes:
        a, b = (source, i) if weights[i] > 0 else (i, sink)
        room[a][b] = abs(weights[i])
        room[b].setdefault(a, 0.0)
    while True:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            i = queue.popleft()
            for j, free in room[i].items():
                if free > 1e-9 and j not in came:
                    came[j] = i
                    queue.append(j)
        if sink not in came:
            return [i in came for i in nodes]
        path, j = [], sink
        while j != source:
            path.append((came[j], j))
            j = came[j]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] = room[b].get(a, 0.0) + flow


def main_text(page: str | None) -> str:
    """The page's content blocks in order, joined by a space; empty for null or if there are none."""
    found = blocks(page or "")
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        if i:
            edges[i - 1, i] = NEXT
        if block.parent in last:
            pair = last[block.parent], i
            edges[pair] = edges.get(pair, 0.0) + SIBLING
        last[block.parent] = i
    return " ".join(b.text for b, content in zip(found, cut([evidence(b) for b in found], edges)) if content)


def extract_text(page: Column) -> Column:
    """:func:`main_text` of a column of pages."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return extract(page)
