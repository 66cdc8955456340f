"""The main text of web pages: blocks of text, labelled by a minimum cut.

A page's blocks are the nodes of a graph.  Each one is tied to "content" and to
"boilerplate" by how well it fits either, and to its neighbours on the page and
in the document tree by how close they are.  The cheapest cut between the two
sides labels all blocks at once, so a short sentence among paragraphs stays and a
long notice among menus goes.

How well a block fits comes from two sources.  What page authors call the
elements around it (``article``, ``nav``, ``class="sidebar"``) counts most.  The
other is a classifier of text features, learned from the blocks that such names
settle on about ``TRAINING_PAGES`` pages; it labels what has no names.

White space in a block becomes single spaces, and character references are
decoded.  Null and empty pages, and pages without main text, give an empty text.
Repeated rows are repeated results.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRAINING_PAGES = 4000

UNSEEN = set("audio button canvas datalist head iframe math noscript object script select style svg template textarea "
             "title video".split())
IN_HEAD = set("base head link meta noscript script style template title".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | set(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "header html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split())
CELLS = {"td", "th"}
# A new element ends an open one of these kinds, unless a list or table of its own lies between them.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": CELLS, "th": CELLS}
NESTS = {"table", "ul", "ol", "menu", "dl"}

# Words in the names of elements, whole or as a part of class and id.
ARTICLE = {"article", "main"}
STORY = set("content entry post story".split())
NEVER = set("aside comment commentlist comments contentinfo complementary disqus footer nav navigation replies".split())
AROUND = set("""
    ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies copyright dialog
    disclaimer form header login masthead menu modal navbar newsletter notice pagination popup promo promotion related
    search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget
    """.split())
NOT_SHOWN = re.compile(r"display\s*:\s*none").search
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall

NAMED = 8.0  # evidence of a name
LEAN = 1.0  # towards content: to lose text is worse than to keep a little too much
MOST_LEARNED = 3.0  # evidence of the text features, at most
TIE = 1.0  # between neighbours in one element, and less the more elements lie between them


class Block(NamedTuple):
    text: str
    tag: str
    linked: float  # share of the text that lies in links
    named: float  # 1 content, -1 boilerplate, 0 unknown
    apart: int  # elements to leave and enter since the block before
    parent: int  # number of the element that holds the block's own


class Page(HTMLParser):
    """Cuts a page into blocks; elements that are not closed end with what holds them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Tag, number and meaning of every open element, and whether it is not shown.
        self.open: list[tuple[str, int, float, bool]] = [("", 0, 0.0, False)]
        self.tags: Counter[str] = Counter()
        self.elements = self.hidden = self.linked = self.depth = 0
        self.least = 0  # how few elements were open since the last block
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            own = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] in BLOCKS), 0)
            self.least = min(self.least, own)
            self.blocks.append(Block(text, self.open[own][0], min(1.0, self.linked / len(text)), self.open[own][2],
                                     self.depth + own - 2 * self.least, self.open[max(own - 1, 0)][1]))
            self.depth = self.least = own
        self.parts, self.linked = [], 0

    def shut(self, at: int) -> None:
        """Ends the open elements from number ``at`` on."""
        if any(element[0] in BLOCKS for element in self.open[at:]):
            self.end_block()
        for tag, _, _, unseen in self.open[at:]:
            self.tags[tag] -= 1
            self.hidden -= unseen
        del self.open[at:]
        self.least = min(self.least, at - 1)

    def last(self, kinds: set[str], within: set[str]) -> int:
        """The last open element of these kinds, or 0 if there is none since the last of ``within``."""
        if any(self.tags[kind] for kind in kinds):
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in kinds:
                    return i
                if self.open[i][0] in within:
                    break
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.tags["head"] and tag not in IN_HEAD:
            self.shut(self.last({"head"}, set()))
        if tag in VOID:
            self.end_block() if tag == "hr" else self.parts.append(" ")
            return
        ended = self.last(ENDS[tag], NESTS) if tag in ENDS else self.last({"p"}, BLOCKS - {"p"}) if tag in BLOCKS else 0
        if ended:
            self.shut(ended)
        if tag in BLOCKS:
            self.end_block()
        elif tag in CELLS:
            self.parts.append(" ")
        self.elements += 1
        unseen = tag in UNSEEN or any(name == "hidden" or name == "style" and NOT_SHOWN(value or "") for name, value in attrs)
        self.open.append((tag, self.elements, meaning(tag, attrs, self.open[-1][2]), unseen))
        self.tags[tag] += 1
        self.hidden += unseen

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash means nothing in pages

    def handle_endtag(self, tag: str) -> None:
        at = self.last({tag}, CELLS | {"table"} if tag in BLOCKS - {"table"} else BLOCKS - {tag})
        if at:
            self.shut(at)
        elif tag == "br":
            self.parts.append(" ")

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.tags["a"]:
                self.linked += len(data)


def meaning(tag: str, attrs: list[tuple[str, str | None]], above: float) -> float:
    """What an element's names say about its text: 1 content, -1 boilerplate, in between if an article inside overrules it."""
    if above == -1 or tag in ("html", "body") or tag not in BLOCKS:
        return above
    words = [tag]
    for name, value in attrs:
        if value and (name == "role" or name in ("class", "id") and tag not in HEADINGS):
            words += [word.lower() for word in WORDS(value)]
    if above == 1:
        words = [word for word in words if word != "header"]  # an article's own header holds its title
    if not NEVER.isdisjoint(words):
        return -1
    if tag in ARTICLE or "main" in words and not AROUND & set(words):
        return 1
    if not AROUND.isdisjoint(words):
        return -0.9
    return 1 if above == 0 and not STORY.isdisjoint(words) else above


def features(block: Block) -> list[tuple[str, int]]:
    """What the classifier sees of a block, each in a few steps."""
    words = block.text.count(" ") + 1
    kind = ["p", "li", "div", "tr"].index(block.tag) if block.tag in ("p", "li", "div", "tr") else 4 + (block.tag in HEADINGS)
    return [("words", min(words.bit_length(), 8)), ("linked", round(4 * block.linked)),
            ("sentence", int(block.text[-1] in ".!?…\"'”。")), ("kind", kind)]


# What is believed before any page was seen, as (content, boilerplate) blocks; all other steps have one of each.
BELIEVED = {("linked", 3): (1, 20), ("linked", 4): (1, 50), ("words", 1): (1, 2),
            ("words", 5): (8, 1), ("words", 6): (20, 1), ("words", 7): (40, 1), ("words", 8): (40, 1)}


def learn(pages: DataFrame) -> dict[tuple[str, int], float]:
    """The evidence of every feature's steps, counted on the blocks that their elements' names settle."""
    total = max(1, pages.count())
    sample = pages.select("html").filter(F.pmod(F.xxhash64("html"), F.lit(total)) < TRAINING_PAGES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for html in batch.column(0):
                for block in Page(html.as_py() or "").blocks:
                    if block.named:
                        seen.update((*feature, block.named > 0) for feature in features(block))
        rows = [(*key, n) for key, n in seen.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["feature", "step", "content", "n"])

    counted = sample.mapInArrow(count, "feature string, step long, content boolean, n long")
    seen = {(row["feature"], row["step"], row["content"]): row["n"]
            for row in counted.groupBy("feature", "step", "content").agg(F.sum("n").alias("n")).collect()}
    sizes = {side: 50 + sum(n for (name, _, content), n in seen.items() if name == "kind" and content == side)
             for side in (True, False)}
    steps = BELIEVED.keys() | {(name, step) for name, step, _ in seen}
    out = {}
    for key in steps:
        believed = BELIEVED.get(key, (1, 1))
        out[key] = log((seen.get((*key, True), 0) + believed[0]) / sizes[True]
                       / ((seen.get((*key, False), 0) + believed[1]) / sizes[False]))
    return out


def cut(evidence: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """The sides of a minimum cut: True for content; undecided nodes count as content.

    ``evidence`` is what it costs to put a node on the other side: above 0 it
    stands for content, below 0 for boilerplate.  ``ties`` are (node, node, cost
    of parting them).  Content nodes send flow to boilerplate nodes along the ties.
    """
    left = list(evidence)
    near: list[dict[int, float]] = [{} for _ in left]
    for a, b, cost in ties:
        near[a][b] = near[a].get(b, 0) + cost
        near[b][a] = near[b].get(a, 0) + cost
    closed = [False] * len(left)  # no way leads from here to a node that still takes flow
    for source in range(len(left)):
        while left[source] > 0 and not closed[source]:
            came, queue, sink = {source: source}, deque([source]), -1
            while queue and sink < 0:
                a = queue.popleft()
                for b, room in near[a].items():
                    if room > 0 and b not in came and not closed[b]:
                        came[b] = a
                        if left[b] < 0:
                            sink = b
                            break
                        queue.append(b)
            if sink < 0:
                for a in came:
                    closed[a] = True
                break
            flow, b = min(left[source], -left[sink]), sink
            while b != source:
                flow, b = min(flow, near[came[b]][b]), came[b]
            left[source] -= flow
            left[sink] += flow
            b = sink
            while b != source:
                a = came[b]
                near[a][b] -= flow
                near[b][a] += flow
                b = a
    content = [x >= 0 for x in left]
    queue = deque(i for i, keep in enumerate(content) if not keep)
    while queue:
        b = queue.popleft()
        for a in near[b]:
            if content[a] and near[a][b] > 0:
                content[a] = False
                queue.append(a)
    return content


def main_blocks(html: str | None, weights: dict[tuple[str, int], float]) -> list[str]:
    """The texts of a page's content blocks, in order."""
    blocks = Page(html or "").blocks
    evidence, ties, last = [], [], {}
    for i, block in enumerate(blocks):
        learned = sum(weights.get(feature, 0) for feature in features(block))
        evidence.append(NAMED * block.named + LEAN + max(-MOST_LEARNED, min(MOST_LEARNED, learned)))
        if i:
            ties.append((i - 1, i, TIE * 2 / max(2, block.apart)))
        sibling = last.get(block.parent, i - 1)
        if sibling < i - 1:
            ties.append((sibling, i, TIE / 2))
        last[block.parent] = i
    return [block.text for block, keep in zip(blocks, cut(evidence, ties)) if keep]


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with the main ``text`` in place of ``html`` and any earlier ``text``.

    The text is that of all content blocks, with two line ends between them.
    """
    weights = learn(pages)
    names = [name for name in pages.columns if name not in ("html", "text")]
    rows = pages.select("html", *names)
    schema = T.StructType([*rows.schema.fields[1:], T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n\n".join(main_blocks(html.as_py(), weights)) for html in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], schema.names)

    return rows.mapInArrow(run, schema)
