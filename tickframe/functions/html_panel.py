"""Reading the statistics panel of a quote page.

A page carries the panel when an element of any tag has a class attribute holding the
panel's class token; the first such element in document order is the panel.  Its rows
are the ``div`` elements inside it that have more than two ``div`` descendants: a row's
label is the full text of its first ``div`` descendant, its value the text of the third.

Spark has no HTML reader and its XPath functions reject HTML that is not well-formed
XML, so the page is parsed with the standard library's ``html.parser`` inside an
Arrow UDF, a few pages at a time.  Parsing stops at the end of the panel.  Text is kept as one list
of pieces, and an element as its range of pieces, so neither deep nesting nor long panels
cost recursion or repeated walks.  An end tag closes everything opened after the matching
start tag; without an open match it is ignored; unclosed elements end with the document.
Text inside ``script``, ``style`` and ``template`` and comments is not part of an
element's text.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.schemas import PANEL_CLASS
from tickframe.session import ship_package

PAIR = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("value", T.StringType()),
])
PAIRS = T.ArrayType(PAIR)
_ARROW_PAIRS = pa.list_(pa.struct([("label", pa.string()), ("value", pa.string())]))
PARSED_BYTES = 1 << 20  # of pages turned into Python text at a time

# The HTML standard's void elements: no content, and an end tag for one is ignored.
VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text is not part of the surrounding element's text.
HIDDEN_TEXT_ELEMENTS = frozenset(("script", "style", "template"))


class _PanelEnd(Exception):
    pass


class _PanelParser(HTMLParser):
    """Collects the panel's text pieces and its ``div`` elements in document order.

    A div is [first piece, end piece, divs seen when it closed]; the divs inside it are
    the ones that follow it in the list up to that number.
    """

    def __init__(self, panel_class: str):
        super().__init__(convert_charrefs=True)
        self.panel_class = panel_class
        self.open: list[tuple[str, int | None]] = []  # tag, and the index of a panel div
        self.open_tags: Counter[str] = Counter()
        self.panel_depth: int | None = None
        self.pieces: list[str] = []
        self.divs: list[list[int]] = []

    def handle_starttag(self, tag, attrs):
        div = None
        if self.panel_depth is None:
            if self.panel_class in (dict(attrs).get("class") or "").split():
                self.panel_depth = len(self.open)
        elif tag == "div":
            div = len(self.divs)
            self.divs.append([len(self.pieces), -1, -1])
        self.open.append((tag, div))
        self.open_tags[tag] += 1
        if tag in VOID_ELEMENTS:
            self._close_last()

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self._close_last()

    def handle_endtag(self, tag):
        if tag not in VOID_ELEMENTS and self.open_tags[tag]:
            while self._close_last() != tag:
                pass

    def _close_last(self) -> str:
        tag, div = self.open.pop()
        self.open_tags[tag] -= 1
        if div is not None:
            self.divs[div][1:] = len(self.pieces), len(self.divs)
        if len(self.open) == self.panel_depth:
            raise _PanelEnd
        return tag

    def handle_data(self, data):
        if self.panel_depth is not None and not any(self.open_tags[t] for t in HIDDEN_TEXT_ELEMENTS):
            self.pieces.append(data)

    def unknown_decl(self, data):
        if data.startswith("CDATA["):
            self.handle_data(data[6:])

    def text(self, div: int) -> str:
        first, end, _ = self.divs[div]
        return "".join(self.pieces[first:end])


def panel_pairs(html: str | None, panel_class: str = PANEL_CLASS) -> list[dict] | None:
    """Label/value pairs of the page's first panel, or None when it has no panel."""
    if html is None:
        return None
    parser = _PanelParser(panel_class)
    try:
        parser.feed(html)
        parser.close()
        while parser.open:
            parser._close_last()
    except _PanelEnd:
        pass
    if parser.panel_depth is None:
        return None
    return [{"label": parser.text(row + 1), "value": parser.text(row + 3)}
            for row, (_, _, last) in enumerate(parser.divs) if last - row - 1 > 2]


@F.arrow_udf(PAIRS)
def _panel_pairs_udf(html: pa.Array) -> pa.Array:
    # A batch can hold thousands of pages: only some at a time become Python text.
    rows = max(1, len(html) * PARSED_BYTES // max(1, html.nbytes))
    parts = [pa.array([panel_pairs(h) for h in html.slice(first, rows).to_pylist()], _ARROW_PAIRS)
             for first in range(0, len(html), rows)]
    return pa.concat_arrays(parts) if parts else pa.array([], _ARROW_PAIRS)


def may_have_panel(html: Column) -> Column:
    """Whether the page names the panel's class, plainly or with character references."""
    return html.contains(PANEL_CLASS) | html.contains("&#")


def stat_pairs(html: Column) -> Column:
    """``array<struct<label, value>>`` of the panel rows; null without a panel.

    Pages that cannot hold the panel token skip the Python parser: the cheap JVM-side
    test sends them to the UDF as nulls.
    """
    ship_package(SparkSession.active())
    return _panel_pairs_udf(F.when(may_have_panel(html), html))


def last_value(pairs: Column, label: str) -> Column:
    """Value of the last pair with exactly this label; null when there is none."""
    matches = F.filter(pairs, lambda p: p["label"] == F.lit(label))
    return F.try_element_at(matches, F.lit(-1))["value"]
