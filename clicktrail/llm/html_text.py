"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is cut into blocks of text at block-level tags. A small linear
classifier on tags, class names, links and length gives each block a cost for
the label "content" and one for "boilerplate". These costs are the capacities
to source and sink; blocks next to each other, or under the same element, are
joined by smoothness edges whose capacity falls with their distance in the
tree. The minimum cut is the labelling of the whole page with least cost, so a
short line within an article stays and a long notice within a menu goes.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.support import map_batches

SCHEMA = "page_id bigint, url string, text string"

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead title tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ASIDE_TAGS = frozenset("nav footer aside menu dialog head button select label fieldset".split())
MAIN_TAGS = frozenset(("article", "main"))
#: Class names, ids and roles that mark what surrounds the main text.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer form gdpr header login masthead menu menubar modal nav "
    "navbar navigation newsletter notice notification overlay pager pagination popup promo promotion related "
    "replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that leave the sense of a compound name as it is, as in "site-footer" but not in "with-sidebar".
PLAIN_WORDS = frozenset(
    "area bar block body bottom box button buttons container icons inner item items latest links list main page popular "
    "posts recent section site slot text top unit wrap wrapper".split())
#: What may hold articles of its own, which are not the page's.
HOLDER_TAGS = frozenset(("nav", "footer", "aside", "menu", "dialog"))
HOLDER_NAMES = frozenset("comment comments disqus related replies reply".split())

#: Name and value as browsers read them. A quoted value has any length; a quote that is never closed is a plain character.
_ATTRIBUTE = r"[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]++)?+)?+"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea|iframe|object|video|audio|canvas)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[\s/]++|" + _ATTRIBUTE + r")*+)(?:>|\Z)"
    r"|<[!?/][^>]*>", re.IGNORECASE | re.DOTALL)
_PARTS = re.compile(r"([^\s/>][^\s/>=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++))?+)?+")
_WORD = re.compile(r"[a-z]+")

SIBLING_EDGE, STEP_EDGE = 1.0, 0.5


@dataclass(slots=True)
class Element:
    """An open element and what its ancestors say about the text in it."""

    tag: str
    parent: Element | None
    depth: int
    aside: bool
    holder: bool  # aside, and so are articles in it
    main: bool
    link: bool
    form: Element | None = None  # the form around it, unless an article or the main element lies between


@dataclass(slots=True)
class Block:
    text: str
    linked: int  # characters inside links
    element: Element


def _aside_words(attributes: str, parent: Element) -> set[str]:
    """Words of the class names, id and role that mark an element as aside."""
    found: set[str] = set()
    for name, *values in _PARTS.findall(attributes):
        if name.lower() in ("class", "id", "role"):
            for value in "".join(values).lower().split():
                words = set(_WORD.findall(value)) - PLAIN_WORDS
                if words <= ASIDE_NAMES:
                    found |= words
    return found - {"header"} if parent.main else found


def _open(tag: str, attributes: str, parent: Element) -> Element:
    """A new element. Names of outer elements, often mere layout, say nothing on an article or the main element."""
    words = _aside_words(attributes, parent) if attributes and tag not in ("html", "body", "main") else set()
    holder = tag != "main" and (parent.holder or tag in HOLDER_TAGS or not HOLDER_NAMES.isdisjoint(words))
    aside = holder or bool(words) or tag in ASIDE_TAGS or tag == "header" and not parent.main
    made = Element(tag, parent, parent.depth + 1, aside or parent.aside and tag not in MAIN_TAGS, holder,
                   parent.main or tag in MAIN_TAGS, parent.link or tag == "a")
    made.form = None if tag in MAIN_TAGS else made if tag == "form" and not parent.form else parent.form
    return made


def blocks_of(html: str) -> list[Block]:
    """Text blocks in page order, with character references decoded and white space made single."""
    here = Element("", None, 0, False, False, False, False)
    found: list[Block] = []
    parts: list[str] = []
    linked = 0

    def close_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                element = here
                while element.parent and element.tag not in BLOCK_TAGS:
                    element = element.parent
                found.append(Block(text, linked, element))
            parts.clear()
            linked = 0

    at = 0
    for match in _MARKUP.finditer(html):
        if match.start() > at:
            parts.append(html[at:match.start()])
            linked += here.link * (match.start() - at)
        at = match.end()
        tag = (match["tag"] or "").lower()
        if tag in BLOCK_TAGS:
            close_block()
        elif tag == "br":
            parts.append(" ")
        if match["end"]:
            element = here
            while element.parent and element.tag != tag:
                element = element.parent
            if element.parent:
                here = element.parent
        elif tag and tag not in VOID_TAGS:
            if tag in BLOCK_TAGS:  # a paragraph, and what is open in it, ends where a block begins
                element = here
                while element.parent and element.tag not in BLOCK_TAGS:
                    element = element.parent
                if element.tag == "p" or element.tag == tag == "li":
                    here = element.parent
            here = _open(tag, match["attributes"], here)
    if at < len(html):
        parts.append(html[at:])
    close_block()
    return found


def page_form(blocks: list[Block]) -> Element | None:
    """The form that holds more than half of the text outside asides: layout that a server put around the page."""
    sizes: Counter[int] = Counter()
    forms: dict[int, Element | None] = {}
    for block in blocks:
        if not block.element.aside:
            sizes[id(block.element.form)] += len(block.text)
            forms[id(block.element.form)] = block.element.form
    most = max(sizes, key=sizes.__getitem__, default=None)
    return forms[most] if most is not None and 2 * sizes[most] > sizes.total() else None


def content_score(block: Block, layout: Element | None = None) -> float:
    """Positive if the block by itself looks like content. Forms other than ``layout`` are asides."""
    element, size = block.element, len(block.text)
    aside = element.aside or element.form is not None and element.form is not layout
    score = min(size / 80, 2.0) - 1.0 + 3.0 * element.main - 8.0 * aside
    if element.main and not aside:  # links are content here, such as a list of sources
        return score
    return score - 4.0 * min(1.0, block.linked / size)


def _distance(a: Element, b: Element) -> int:
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The side of each node in a minimum cut; True is the side of positive scores.

    Positive scores are capacities from the source, negative ones to the sink,
    and ``edges`` join two nodes in both directions. Every phase measures the
    steps from the source once and then fills all shortest paths.
    """
    source, sink = len(scores), len(scores) + 1
    ends: list[int] = []  # edge e leads to ends[e], and e ^ 1 back
    room: list[float] = []
    leaving: list[list[int]] = [[] for _ in range(len(scores) + 2)]
    terminal = [(source, i, s, 0.0) if s > 0 else (i, sink, -s, 0.0) for i, s in enumerate(scores)]
    for a, b, forth, back in terminal + [(a, b, c, c) for a, b, c in edges]:
        leaving[a].append(len(ends))
        leaving[b].append(len(ends) + 1)
        ends += (b, a)
        room += (forth, back)
    while True:
        steps = [-1] * len(leaving)
        steps[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in leaving[a]:
                if room[e] > 1e-9 and steps[ends[e]] < 0:
                    steps[ends[e]] = steps[a] + 1
                    queue.append(ends[e])
        if steps[sink] < 0:
            return [step >= 0 for step in steps[:source]]
        untried = [list(edges_out) for edges_out in leaving]
        path: list[int] = []
        here = source
        while here != source or untried[source]:
            if here == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                here = ends[path[full] ^ 1]
                del path[full:]
            elif not untried[here]:
                here = ends[path.pop() ^ 1]
                untried[here].pop()
            elif room[e := untried[here][-1]] > 1e-9 and steps[ends[e]] == steps[here] + 1:
                path.append(e)
                here = ends[e]
            else:
                untried[here].pop()


def main_text(html: str | None) -> str:
    """The content blocks of a page, joined by empty lines; empty for null and for pages without any."""
    blocks = blocks_of(html or "")
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, STEP_EDGE / (1 + _distance(blocks[i - 1].element, block.element))))
        parent = id(block.element.parent)
        if parent in last:
            edges.append((last[parent], i, SIBLING_EDGE / (i - last[parent])))
        last[parent] = i
    layout = page_form(blocks)
    kept = minimum_cut([content_score(b, layout) for b in blocks], edges)
    return "\n\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    The whole page is read. Null pages and pages without content have an
    empty text. Repeated rows give repeated results, null ids and addresses
    are carried along, an empty table gives no rows, and other columns are
    not read.
    """
    def task(batches):
        for batch in batches:
            text = pa.array([main_text(html) for html in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), text], names=["page_id", "url", "text"])

    return map_batches(pages.select(F.col("page_id").cast("bigint"), "url", "html"), task, SCHEMA)
