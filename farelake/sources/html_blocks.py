"""Candidate card blocks from raw result-page HTML.

Pages are read one at a time inside `mapInArrow`: plain markup with one regular expression, other markup with the
standard library's HTML parser. Two extraction rules:

* elements: the visible text of every `li`, `[role=listitem]`, `article` and `div[data-iata]` element, by
  selector in that priority, numbered within the page in that order;
* fallback, for pages whose elements give no parsed card: the outermost elements, from `body` inwards,
  whose text holds exactly one flight card: one price, two clock times and an hour duration.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators import cards

SELECTORS = {
    "li": lambda tag, attrs: tag == "li",
    "[role=listitem]": lambda tag, attrs: attrs.get("role") == "listitem",
    "article": lambda tag, attrs: tag == "article",
    "div[data-iata]": lambda tag, attrs: tag == "div" and "data-iata" in attrs,
}
HIDDEN = {"script", "style", "template", "noscript", "head", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCK = {"address", "article", "aside", "blockquote", "br", "dd", "div", "dl", "dt", "fieldset", "figcaption",
         "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav",
         "ol", "p", "pre", "section", "table", "tr", "ul"}
#: Elements whose end tag may be left out: which start tags end them, and the elements they end within.
_LISTS, _TABLES = {"ul", "ol", "menu"}, {"table"}
IMPLIED_ENDS = {"li": ({"li"}, _LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
                "tr": ({"tr", "tbody"}, _TABLES), "td": ({"td", "th", "tr", "tbody"}, _TABLES),
                "th": ({"td", "th", "tr", "tbody"}, _TABLES), "option": ({"option", "optgroup"}, {"select"}),
                "p": (BLOCK - {"br"}, BLOCK - {"p", "br"})}

PRICE = re.compile(r"₹\s?[\d,]+")
TIME = re.compile(r"\b\d{1,2}:\d{2}\s?[AP]M\b")
HOURS = re.compile(r"\d+\s?hr")
FIRST_DIGIT = re.compile(r"₹\s?[\d,]")

BLOCK_SCHEMA = "page_id long, rule string, selector string, ordinal int, text string"
BLOCK_NAMES = [column.split()[0] for column in BLOCK_SCHEMA.split(", ")]
BLOCK_TYPES = [pa.int64(), pa.string(), pa.string(), pa.int32(), pa.string()]


# start tags that end an element whose end tag was left out
_ENDS_OTHERS = set().union(*(ended_by for ended_by, _ in IMPLIED_ENDS.values()))

_SPACE, _NAME = r"[ \t\n\r\f]", r"[a-zA-Z][a-zA-Z0-9_:.-]*"
_VALUE = r"""(?:"[^"]*"|'[^']*'|[^\s"'=<>`/]+)"""
_ATTRIBUTES = rf"(?:{_SPACE}+{_NAME}(?:={_VALUE})?)*"
_RAW = [rf"(?i:{tag}){_ATTRIBUTES}>[^<]*(?:<(?!/\s*(?i:{tag}))[^<]*)*</(?i:{tag})>" for tag in ("script", "style")]
#: Markup that can be read in one way only: start tags, end tags, whole scripts and styles, comments and the document type.
PLAIN_MARKUP = re.compile(
    rf"(<(?:(?!(?i:script|style)\b)[a-zA-Z][a-zA-Z0-9]*{_ATTRIBUTES}{_SPACE}*/?>|/[a-zA-Z][a-zA-Z0-9]*{_SPACE}*>|{'|'.join(_RAW)}"
    r"|!--(?!-?>)[^-]*(?:-(?!-)[^-]*)*-->|!(?i:doctype)[^>]*>))")
TAG = re.compile(rf"<(/?)([a-zA-Z][a-zA-Z0-9]*)({_ATTRIBUTES})")
ATTRIBUTE = re.compile(rf"{_SPACE}+({_NAME})(?:=({_VALUE}))?")


# what a page is read as: texts, each with the tag after it as (slash of an end tag, name, attributes)
Tag = tuple[str, str, dict]
_NO_TAG: Tag = ("", "", {})


class _Page:
    """The visible text of a page as one list of pieces; each element is a span of that list."""

    def __init__(self, parts: Iterable[tuple[str, Tag]]):
        self.pieces: list[str] = []
        self.elements: list[list] = []  # [tag, attributes, first piece, end], in document order
        pieces, elements = self.pieces, self.elements
        stack: list[list] = []  # the open elements
        bounds: list[int] = []  # places in it of those that a start tag can end, or can't reach beyond
        tags: dict[str, int] = defaultdict(int)  # how many of each are open
        hidden = 0

        def close(at: int) -> None:
            """Ends the element at place `at` of the open ones and all within it."""
            nonlocal hidden
            while len(stack) > at:
                element = stack.pop()
                tag = element[0]
                element[3] = len(pieces)
                tags[tag] -= 1
                if tag in BLOCK:
                    pieces.append("\n")
                elif tag in HIDDEN:
                    hidden -= 1
            while bounds and bounds[-1] >= at:
                bounds.pop()

        for text, (slash, tag, attrs) in parts:
            if text and not hidden:
                pieces.append(text.replace("\n", " "))
            if slash:
                if tags[tag]:
                    at = len(stack) - 1
                    while stack[at][0] != tag:
                        at -= 1
                    close(at)
            elif tag:
                if tag in _ENDS_OTHERS:
                    for at in reversed(bounds):
                        inner = stack[at][0]
                        if inner in IMPLIED_ENDS and tag in IMPLIED_ENDS[inner][0]:
                            close(at)
                            break
                        if inner in BLOCK:
                            break
                if tag in BLOCK:
                    pieces.append("\n")
                    bounds.append(len(stack))
                elif tag in IMPLIED_ENDS:
                    bounds.append(len(stack))
                element = [tag, attrs, len(pieces), None]
                elements.append(element)
                stack.append(element)
                tags[tag] += 1
                if tag in HIDDEN:
                    hidden += 1
                elif tag in VOID:
                    close(len(stack) - 1)
        close(0)

    def text(self, element: list) -> str:
        lines = "".join(self.pieces[element[2]:element[3]]).split("\n")
        return "\n".join([line for line in [" ".join(x.split()) for x in lines] if line])


class _Parser(HTMLParser):
    """Reads any markup."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parts: list[tuple[str, Tag]] = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.parts.append(("", ("", tag, dict(attrs))))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)  # in HTML the slash means nothing

    def handle_endtag(self, tag):
        self.parts.append(("", ("/", tag, {})))

    def handle_data(self, data):
        self.parts.append((data, _NO_TAG))


def _tag(markup: str) -> Tag:
    tag = TAG.match(markup)
    if tag is None:  # a comment
        return _NO_TAG
    values = {name.lower(): unescape(value[1:-1] if value[:1] in ("'", '"') else value) for name, value in ATTRIBUTE.findall(tag[3])}
    return tag[1], tag[2].lower(), values


def plain_parts(html: str) -> list[tuple[str, Tag]] | None:
    """Reads markup that is plain throughout, several times faster than a full parser; None if some of it isn't."""
    parts = PLAIN_MARKUP.split(html)
    texts = parts[::2]
    if "<" in "".join(texts):
        return None
    tags = {markup: _tag(markup) for markup in {*parts[1::2], ""}}  # most pages repeat a few
    found = []
    for text, markup in zip(texts, [*parts[1::2], ""]):
        tag = tags[markup]
        found.append((unescape(text) if "&" in text else text, tag))
        if tag[1] in ("script", "style"):
            found.append(("", ("/", tag[1], {})))
    return found


def read_page(html: str | None) -> _Page:
    parts = plain_parts(html or "")
    return _Page(_Parser(html).parts if parts is None else parts)


def element_blocks(page: _Page) -> list[tuple]:
    """(selector, ordinal, text) of the elements that hold cards on most pages."""
    named = [e for e in page.elements if e[1] or e[0] in ("li", "article")]
    found = [(s, page.text(e)) for s, fits in SELECTORS.items() for e in named if fits(e[0], e[1])]
    return [(s, i, text) for i, (s, text) in enumerate(found)]


def _one_card(text: str) -> bool:
    return len(PRICE.findall(text)) == 1 and len(TIME.findall(text)) == 2 and HOURS.search(text) is not None


def card_like_blocks(page: _Page) -> list[tuple]:
    """(tag, ordinal, text) of the outermost elements that hold exactly one card.

    An element's text is made only if it can be one card: where the whole page's text shows more prices or times within
    the element, or where it adds nothing to an element that was no card, it is passed over. So deep nesting costs little.
    """
    whole = "".join(page.pieces)
    if "₹" not in whole:
        return []
    offsets = [0, *accumulate(map(len, page.pieces))]
    visible = [i for i, piece in enumerate(page.pieces) if not piece.isspace()]
    signs = [m.start() for m in re.finditer("₹", whole)]
    spans = [[(m.start(), m.end()) for m in found.finditer(whole)] for found in (FIRST_DIGIT, TIME)]
    starts, ends = ([[span[side] for span in kind] for kind in spans] for side in (0, 1))

    found, done, seen = [], -1, set()
    for tag, attrs, first, end in page.elements:
        if first < done or tag == "html" or tag in HIDDEN:
            continue
        a, b = offsets[first], offsets[end]
        if bisect_left(signs, a) == bisect_left(signs, b):
            continue
        prices, times = (bisect_right(ends[k], b) - bisect_left(starts[k], a) for k in (0, 1))
        content = bisect_left(visible, first), bisect_left(visible, end)
        if prices > 1 or times > 2 or content in seen:
            continue
        seen.add(content)
        text = page.text([tag, attrs, first, end])
        if _one_card(text):
            found.append((tag, len(found), text))
            done = end
    return found


#: Characters of blocks that a Python worker gathers before it hands them on.
CHARS_AT_ONCE = 4_000_000


def _extract(rule: str, blocks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0

        def batch() -> pa.RecordBatch:
            columns = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, BLOCK_TYPES)], BLOCK_NAMES)

        for pages in batches:
            for page_id, html in zip(pages.column("page_id"), pages.column("html")):
                found = [(page_id.as_py(), rule, *b) for b in blocks(read_page(html.as_py()))]
                rows += found
                chars += sum(len(b[-1]) for b in found)
                if chars > CHARS_AT_ONCE:
                    yield batch()
                    rows, chars = [], 0
        if rows:
            yield batch()
    return run


# The parser is shipped to Python workers by value, so executors need only the
# standard library and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _blocks(pages: DataFrame, rule: str, blocks) -> DataFrame:
    found = pages.where("page_id is not null").select("page_id", "html").mapInArrow(_extract(rule, blocks), BLOCK_SCHEMA)
    return found.select(F.xxhash64("page_id", "rule", "selector", "ordinal").alias("block_id"),
                        "page_id", "selector", "ordinal", "text")


def html_blocks(pages: DataFrame) -> DataFrame:
    """Element blocks of the pages: block_id, page_id, selector, ordinal, text."""
    return _blocks(pages, "elements", element_blocks)


def card_like(pages: DataFrame) -> DataFrame:
    """Fallback blocks of all given pages; of equal whole texts on a page the first stays."""
    found = _blocks(pages, "fallback", card_like_blocks)
    first = found.groupBy("page_id", "text").agg(F.min(F.struct("ordinal", "block_id", "selector")).alias("b"))
    return first.select("b.block_id", "page_id", "b.selector", "b.ordinal", "text")


def fallback_blocks(pages: DataFrame, carrier_list: list[str]) -> DataFrame:
    """Fallback blocks of the pages whose element blocks give no parsed card."""
    with_cards = cards.parse(cards.dedup_blocks(html_blocks(pages)), carrier_list).select("page_id").distinct()
    return card_like(pages.join(with_cards, "page_id", "left_anti"))
