"""Main text of web pages, by boosted trees over the nodes of the page.

Every block-level element is a node with features of its tag, class and id words, text
and link density, depth and siblings.  Trees give each node the odds that it holds main
text.  The decoding picks the most likely set of nodes in which no node is kept below a
dropped one, so a paragraph cannot survive inside a menu, nor a comment list be dropped
while its comments stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.boosting import Trees, fit_trees
from tickframe.llm.html_layouts import ROLE_WORDS, layout
from tickframe.llm.tables import read_table
from tickframe.llm.words import slices
from tickframe.session import ship_package

TRAINING_PAGES = 600
# Elements that run on within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# Elements whose content is not page text.  The first group runs on to its end tag whatever it holds.
RAW = frozenset("script style title textarea".split())
SILENT = frozenset("noscript template select button svg iframe object canvas".split())
# Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An open element of the second kind ends where one of the first kind begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}
TAGS = {name: i for i, group in enumerate((
    ("nav",), ("header",), ("footer",), ("aside",), ("form", "fieldset"), ("article", "main"), ("section",), ("div",),
    ("p", "blockquote", "pre"), ("h1", "h2", "h3", "h4", "h5", "h6"), ("ul", "ol", "dl"), ("li", "dt", "dd"),
    ("table", "tbody", "thead", "tr", "td", "th"))) for name in group}
_WORD_ROLE = {word: i for i, words in enumerate(ROLE_WORDS.values()) for word in words}
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Muted:
    """An open element without page text, and the state of the page where it began."""

    tag: str
    depth: int
    blocks: int
    nodes: int
    text: list[str]
    links: int
    elements: int
    linked: int


class Page(HTMLParser):
    """Block-level nodes in page order: parent, tag, roles of class words, and text blocks.

    What a button or another element of ``SILENT`` holds is taken back at its end tag.  If an
    element around it ends first, the end tag was forgotten, and the blocks after it stay.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.roles, self.main, self.elements = [-1], ["html"], [frozenset()], [True], [0]
        self.linked = [0]
        self.blocks: list[tuple[int, str]] = []
        self.stack, self.open_text, self.raw, self.links = [0], [], None, 0
        self.muted: list[Muted] = []
        self.open_tags: Counter[str] = Counter()
        self.feed(html)
        self.close()
        self._close_to(0)
        self.blocks = [b for b in self.blocks if b[1]]

    def _end_block(self) -> None:
        text = " ".join("".join(self.open_text).split())
        if text and not (self.muted and self.muted[-1].depth == len(self.stack)):
            self.blocks.append((self.stack[-1], text))
        self.open_text = []

    def _pop(self, depth: int) -> None:
        while len(self.stack) > depth:
            self.open_tags[self.tag[self.stack.pop()]] -= 1

    def _close_to(self, depth: int) -> None:
        """Close all elements from ``depth`` on; silent ones among them lack their end tag."""
        self._end_block()
        while self.muted and self.muted[-1].depth > depth:
            begun = self.muted.pop()
            self.open_tags[begun.tag] -= 1
            self.blocks[begun.blocks] = (self.blocks[begun.blocks][0], " ".join("".join(begun.text).split()))
        self._pop(depth)

    def _mute(self, tag: str) -> None:
        top = self.stack[-1]
        self.muted.append(Muted(tag, len(self.stack), len(self.blocks), len(self.tag), self.open_text, self.links,
                                self.elements[top], self.linked[top]))
        self.open_tags[tag] += 1
        self.blocks.append((top, ""))  # the place of the text before, should the end tag be missing
        self.open_text = []

    def _unmute(self, tag: str) -> None:
        while True:
            begun = self.muted.pop()
            self.open_tags[begun.tag] -= 1
            if begun.tag == tag:
                break
        self._pop(begun.depth)
        for nodes in (self.parent, self.tag, self.roles, self.main, self.elements, self.linked):
            del nodes[begun.nodes:]
        del self.blocks[begun.blocks:]
        top = self.stack[-1]
        self.open_text, self.links, self.elements[top], self.linked[top] = begun.text, begun.links, begun.elements, begun.linked

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.raw:
            return
        if tag in RAW:
            self.raw = tag
        elif tag in SILENT:
            self._mute(tag)
        elif tag in INLINE or tag == "br":
            self.elements[self.stack[-1]] += 1
            self.links += tag == "a"
            if tag == "br":
                self.open_text.append(" ")
        else:
            self._end_block()
            self.links = 0
            if tag in VOID or tag in ("html", "head", "body"):
                return
            ends = ENDS.get(tag, ()) if tag in ENDS else ("p",)
            floor = self.muted[-1].depth if self.muted else 1
            while len(self.stack) > floor and (self.tag[self.stack[-1]] in ends or self.tag[self.stack[-1]] == "p"):
                self._pop(len(self.stack) - 1)
            named = dict(attrs)
            names = f"{named.get('class') or ''} {named.get('id') or ''} {named.get('role') or ''}"
            parts = (p.lower() for p in _NAME_PARTS.findall(names)) if names != "  " else ()
            self.roles.append(frozenset(_WORD_ROLE[p] for p in parts if p in _WORD_ROLE))
            self.parent.append(self.stack[-1])
            self.tag.append(tag)
            self.main.append("data-main" in named)
            self.elements.append(1)
            self.linked.append(0)
            self.stack.append(len(self.tag) - 1)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.raw:
            self.raw = None if tag == self.raw else self.raw
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in SILENT:
            if self.open_tags[tag]:
                self._unmute(tag)
        elif tag not in INLINE and tag not in VOID:
            self._end_block()
            if self.open_tags[tag]:
                depth = len(self.stack) - 1
                while self.tag[self.stack[depth]] != tag:
                    depth -= 1
                self._close_to(depth)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag in SILENT or tag in RAW:
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        if not self.raw:
            self.open_text.append(data)
            if self.links:
                self.linked[self.stack[-1]] += len(data)


def node_features(page: Page) -> np.ndarray:
    """One row per node; parents come before their children in page order."""
    n = len(page.tag)
    parent = page.parent
    own, marks, blocks = [0] * n, [0] * n, [0] * n
    for node, text in page.blocks:
        own[node] += len(text)
        marks[node] += text.count(".") + text.count(",")
        blocks[node] += 1
    below = [list(v) for v in (own, page.linked, page.elements, marks, blocks)]
    for node in range(n - 1, 0, -1):
        up = parent[node]
        for total in below:
            total[up] += total[node]
    size, linked, elements, marks, blocks = below
    children, same, depth = [0] * n, {}, [0] * n
    place, above = [0] * n, [frozenset()] * n
    for node in range(1, n):
        up = parent[node]
        place[node] = children[up]
        children[up] += 1
        same[up, page.tag[node]] = same.get((up, page.tag[node]), 0) + 1
        depth[node] = depth[up] + 1
        kind = TAGS.get(page.tag[node])
        above[node] = above[up] | page.roles[node] | ({-1 - kind} if kind is not None and kind < 6 else frozenset())
    total, rows, before = max(size[0], 1), np.zeros((n, 15 + 3 + len(ROLE_WORDS) + 6), np.float32), 0
    for node in range(n):
        up = max(parent[node], 0)
        row = rows[node]
        row[:15] = (depth[node], own[node], size[node], size[node] / total, linked[node] / max(size[node], 1),
                    elements[node] / (size[node] + 10), marks[node] / (size[node] + 10), blocks[node], children[node],
                    place[node] / max(children[up], 1), same.get((up, page.tag[node]), 0), before / total,
                    size[node] / max(size[up], 1), linked[up] / max(size[up], 1), blocks[up])
        row[15:18] = TAGS.get(page.tag[node], -1), TAGS.get(page.tag[up], -1), len(page.roles[node])
        for role in above[node]:
            row[18 + role if role >= 0 else 17 + len(ROLE_WORDS) - role] = 1
        before += own[node]
    return rows


def kept_nodes(parent: list[int], odds: list[float]) -> list[bool]:
    """The likeliest choice of nodes in which every kept node's parent is kept too."""
    worth = list(odds)
    for node in range(len(worth) - 1, 0, -1):
        worth[parent[node]] += max(worth[node], 0.0)
    kept = [True] * len(worth)
    for node in range(1, len(worth)):
        kept[node] = kept[parent[node]] and worth[node] > 0
    return kept


@lru_cache(maxsize=2)
def fit_pages(pages: int = TRAINING_PAGES) -> Trees:
    """Fit the trees on ``pages`` generated layouts."""
    seen = [Page(layout(seed)) for seed in range(pages)]
    x = np.concatenate([node_features(p)[1:] for p in seen])
    return fit_trees(x, np.concatenate([p.main[1:] for p in seen]).astype(float), trees=50, depth=5)


def main_texts(pages: list[str], trees: Trees) -> list[str]:
    parsed = [Page(html) for html in pages]
    odds = trees.log_odds(np.concatenate([node_features(p) for p in parsed])).tolist() if parsed else []
    out, first = [], 0
    for page in parsed:
        kept = kept_nodes(page.parent, odds[first:first + len(page.tag)])
        first += len(page.tag)
        out.append("\n".join(text for node, text in page.blocks if kept[node]))
    return out


def extract(pages: DataFrame, trees: Trees) -> DataFrame:
    """Replace ``html`` by ``text``, the main text of each page, for all rows.

    Blocks come in page order, one per line, with white space reduced to single spaces and
    character references decoded.  Null or empty html gives an empty text.  An input
    column named text is replaced; the others stay.
    """
    ship_package(pages.sparkSession)
    names = [c for c in pages.columns if c not in ("html", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for row, end in slices(whole.column("html")):
                batch = whole.slice(row, end - row)
                texts = main_texts([h or "" for h in batch.column("html").to_pylist()], trees)
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(texts, pa.string())],
                                                 names=[*names, "text"])

    return pages.select(*names, "html").mapInArrow(run, pages.select(*names).withColumn("text", F.lit("")).schema)


def html_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract(pages, fit_pages()).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
