"""The main text of web pages, separated from boilerplate by minimum cuts.

A page is read as blocks: runs of text between block-level tags. Small integer costs say how much a
block looks like content (positive) or boilerplate (negative), judged by the elements it lies in, its
length, its links and its wording. Each cost is the capacity of the block's edge to one of two terminals.
Blocks that follow each other, or that share a container, are joined by edges too. The cheapest cut
between the terminals then labels all blocks of a page at once: clear blocks keep to their own evidence,
and unclear ones go with their neighbours.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "page_id long, url string, text string, n_chars long"

# Elements that hold raw text, none of which is prose.
RAW_TAGS = "script style title textarea noscript iframe xmp noembed noframes".split()
BOILERPLATE_TAGS = frozenset(
    "aside button canvas datalist dialog footer menu nav object search select svg template".split())
CONTENT_TAGS = frozenset({"article", "main"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Elements that hold one paragraph, row or item, and those that hold several.
LEAF_TAGS = HEADINGS | frozenset("caption dd dt figcaption legend li option p pre summary tr".split())
BLOCK_TAGS = LEAF_TAGS | BOILERPLATE_TAGS | CONTENT_TAGS | frozenset(
    "address blockquote body center details div dl fieldset figure form head header hgroup hr html ol section table "
    "tbody tfoot thead ul".split()) - {"button", "canvas", "object", "svg"}
SPACE_TAGS = frozenset({"br", "img", "input", "td", "th"})
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Open elements that a start tag ends, since authors may leave out the end tags of these.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset({"ul", "ol", "dl", "table", "select"})

# Words of class, id and role attributes that tell what an element is for.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disqus footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice notification pager pagination popup promo promotion related replies reply respond "
    "search share sharing sidebar signup skip social sponsor sponsored subscribe subscription tags toolbar widget "
    "widgets".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())
# An element named for its contents' layout, such as "content-sidebar-wrap" or "has-sidebar", is neither.
LAYOUT_NAMES = frozenset({"wrap", "wrapper"})
LAYOUT_PREFIXES = frozenset({"has", "is", "no", "with", "without"})
# Wording of short blocks that is typical of boilerplate.
BOILERPLATE_WORDING = re.compile(
    r"©|\(c\) *\d{4}|all rights reserved|copyright|cookies?\b|privacy policy|terms of (?:use|service)|subscribe|sign up|"
    r"log ?in\b|newsletter|advertisement|sponsored|click here|read more|share (?:this|on)|follow us|skip to", re.I)

# Costs of the region a block lies in.
IN_BOILERPLATE, IN_FORM, IN_CONTENT, OUTSIDE_CONTENT = -60, -20, 10, -14
# Costs of its own looks.
LONG_CHARS, SENTENCE_CHARS = 160, 40
LONG_TEXT, SENTENCE, SHORT_TEXT, MOSTLY_LINKS, TYPICAL_WORDING = 9, 5, 1, -12, -8
# Capacities between blocks of one container, of neighbouring containers, and of others in page order.
SIBLINGS, NEARBY, IN_ORDER = 6, 3, 1

_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*"|'[^']*')*+"""
_TOKEN = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<({'|'.join(RAW_TAGS)})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>|<[!?/][^>]*+>|<[a-z!?/][^>]*\Z", re.I | re.S)
_NAMING = re.compile(
    r"""(?<![\w-])(class|id|role|style|aria-hidden|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?![\w-])""", re.I)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A run of text, how much of it is links, and where it stands."""

    text: str
    link_chars: int
    heading: bool
    region: int
    container: int


class _Element(NamedTuple):
    tag: str
    region: int
    container: int
    drops_text: bool


def _named_region(attributes: str, in_content: bool) -> int:
    """What an element's attributes say: IN_BOILERPLATE, IN_CONTENT or 0."""
    region = 0
    for name, *values in _NAMING.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true" or (
                name == "style" and _HIDDEN_STYLE.search(value)):
            return IN_BOILERPLATE
        for part in value.split() if name in ("class", "id", "role") else ():
            words = [w.lower() for w in _WORD.findall(part)]
            content = not CONTENT_NAMES.isdisjoint(words)
            if not words or words[0] in LAYOUT_PREFIXES or content and not LAYOUT_NAMES.isdisjoint(words):
                continue
            if not BOILERPLATE_NAMES.isdisjoint(words) or "header" in words and not (content or in_content):
                return IN_BOILERPLATE
            region = IN_CONTENT if content else region
    return region


def _region(tag: str, attributes: str, outer: int) -> int:
    """The region cost of an element that lies in a region of cost ``outer``."""
    if outer == IN_BOILERPLATE or tag in BOILERPLATE_TAGS or tag == "header" and outer != IN_CONTENT:
        return IN_BOILERPLATE
    named = _named_region(attributes, outer == IN_CONTENT) if attributes and tag not in ("html", "body") else 0
    if named or tag in CONTENT_TAGS:
        return named or IN_CONTENT
    return IN_FORM if tag == "form" and not outer else outer


class _Reader:
    """Turns a page's tags and texts into blocks; ``parents`` holds the container around each container."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.parents = [0]
        self.stack = [_Element("", 0, 0, False)]
        self.open: dict[str, int] = defaultdict(int)
        self.parts: list[str] = []
        self.link_chars = 0
        self.in_link = self.heading = False

    def text(self, piece: str) -> None:
        if not self.stack[-1].drops_text:
            piece = unescape(piece) if "&" in piece else piece
            self.parts.append(piece)
            self.link_chars += len(piece) if self.in_link else 0

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                at = self.stack[-1]
                self.blocks.append(Block(text, min(self.link_chars, len(text)), self.heading, at.region, at.container))
            self.parts.clear()
            self.link_chars = 0

    def _close(self, tags: set[str], within: frozenset[str]) -> None:
        """End the innermost open element of ``tags``, with all in it, unless one of ``within`` is nearer."""
        for k in range(len(self.stack) - 1, 0, -1):
            if self.stack[k].tag in tags:
                for element in self.stack[k:]:
                    self.open[element.tag] -= 1
                del self.stack[k:]
                return
            if self.stack[k].tag in within:
                return

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if self.open["p"]:
                self._close({"p"}, BLOCK_TAGS)
            self.heading = tag in HEADINGS
        if tag in ENDS and any(self.open[t] for t in ENDS[tag]):
            self._close(ENDS[tag], LISTS)
        self.in_link = self.in_link or tag == "a"
        if tag in SPACE_TAGS:
            self.parts.append(" ")
        if tag in VOID_TAGS:
            return
        outer = self.stack[-1]
        region, container, drops = _region(tag, attributes, outer.region), outer.container, outer.drops_text
        if tag in BLOCK_TAGS:
            if tag not in LEAF_TAGS:
                self.parents.append(container)
                container = len(self.parents) - 1
        elif region == outer.region and not self.open[tag]:
            return
        elif tag in ("td", "th") and region != outer.region:
            self.end_block()
        else:
            drops = drops or region == IN_BOILERPLATE != outer.region
        self.stack.append(_Element(tag, region, container, drops))
        self.open[tag] += 1

    def end(self, tag: str) -> None:
        at = self.stack[-1]
        if tag in BLOCK_TAGS or tag in ("td", "th") and at.tag == tag and at.region != self.stack[-2].region:
            self.end_block()
            self.heading = False
        self.in_link = self.in_link and tag != "a"
        if self.open[tag]:
            self._close({tag}, frozenset())


def read_blocks(html: str) -> tuple[list[Block], list[int]]:
    """The text blocks of a page in order, boilerplate included, and the container around each container.

    Character references are decoded and white space is collapsed. Unclosed elements, comments and
    tags end with the page.
    """
    reader, at = _Reader(), 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            reader.text(html[at:token.start()])
        at = token.end()
        if token[3]:
            if token[2]:
                reader.end(token[3].lower())
            else:
                reader.start(token[3].lower(), token[4])
    reader.text(html[at:])
    reader.end_block()
    return reader.blocks, reader.parents


def content_costs(blocks: list[Block]) -> list[int]:
    """How much each block looks like content: above zero for content, below for boilerplate."""
    inside = sum(len(b.text) for b in blocks if b.region == IN_CONTENT)
    outside = sum(len(b.text) - b.link_chars for b in blocks if not b.region)
    costs = []
    for block in blocks:
        chars = len(block.text)
        cost = block.region or (OUTSIDE_CONTENT if inside > outside else 0)
        if 2 * block.link_chars > chars:
            cost += MOSTLY_LINKS
        elif chars >= LONG_CHARS:
            cost += LONG_TEXT
        elif chars >= SENTENCE_CHARS or block.heading:
            cost += SENTENCE
        else:
            cost += SHORT_TEXT
        if chars < LONG_CHARS and block.region != IN_BOILERPLATE and BOILERPLATE_WORDING.search(block.text):
            cost += TYPICAL_WORDING
        costs.append(cost)
    return costs


def neighbour_edges(blocks: list[Block], parents: list[int]) -> list[tuple[int, int, int]]:
    """Edges (block, block, capacity) between successive blocks and within containers."""
    edges, last_in = [], {}
    for k, block in enumerate(blocks):
        here = block.container
        if k:
            before = blocks[k - 1].container
            near = before in (parents[here], here) or parents[before] in (here, parents[here])
            edges.append((k - 1, k, SIBLINGS if before == here else NEARBY if near else IN_ORDER))
        if last_in.get(here, k - 1) != k - 1:
            edges.append((last_in[here], k, NEARBY))
        last_in[here] = k
    return edges


def minimum_cut(costs: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """For each node, whether the cheapest cut leaves it with the positive terminal.

    A node pays ``|cost|`` when it is cut from the terminal of its cost's sign, an edge its capacity
    when its ends are parted. Of several cheapest cuts the one with the fewest positive nodes is taken.

    Flow goes from each positive node to the nearest negative one with room, by breadth-first search.
    A search that finds none has reached exactly nodes on the positive side, which later searches pass by.
    """
    residual: list[dict[int, int]] = [{} for _ in costs]
    for a, b, capacity in edges:
        residual[a][b] = residual[a].get(b, 0) + capacity
        residual[b][a] = residual[b].get(a, 0) + capacity
    room, positive = [max(0, -c) for c in costs], [False] * len(costs)
    for source, excess in enumerate(costs):
        while excess > 0 and not positive[source]:
            came_from, queue, sink = {source: source}, deque([source]), None
            while queue and sink is None:
                node = queue.popleft()
                for other, capacity in residual[node].items():
                    if capacity and other not in came_from and not positive[other]:
                        came_from[other] = node
                        if room[other]:
                            sink = other
                            break
                        queue.append(other)
            if sink is None:
                for node in came_from:
                    positive[node] = True
                break
            flow, node = min(excess, room[sink]), sink
            while node != source:
                flow, node = min(flow, residual[came_from[node]][node]), came_from[node]
            excess, room[sink], node = excess - flow, room[sink] - flow, sink
            while node != source:
                before = came_from[node]
                residual[before][node] -= flow
                residual[node][before] += flow
                node = before
    return positive


def main_text(html: str | None) -> str:
    """The content blocks of one page, joined by line feeds; empty if there are none."""
    blocks, parents = read_blocks(html or "")
    kept = minimum_cut(content_costs(blocks), neighbour_edges(blocks, parents))
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every page and its length in characters.

    A null or empty html, or one without content, gives an empty text. Each row is taken by itself, so
    repeated rows and null ids stay as they are; other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch["html"]]
            yield pa.record_batch([batch["page_id"].cast(pa.int64()), batch["url"], pa.array(texts, pa.string()),
                                   pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, SCHEMA)
