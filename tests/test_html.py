"""Block extraction from made-up result-page HTML."""

import pyarrow as pa

from farelake.sources import html_blocks as reader
from farelake.sources.html_blocks import card_like_blocks, element_blocks, fallback_blocks, html_blocks, read_page

CARD = "Peakhop<br>6:05 AM – 8:15 AM<br>2 hr 10 min<br>₹4,100"
PAGE = f"""<html><head><title>t</title><script>var x = "<li>no</li>";</script></head><body>
<ul><li>Track prices</li><li>{CARD}</li></ul>
<div role="listitem">Ternway 7:00 AM – 9:00 AM</div>
<article><h2>News</h2><p>Plain text</p></article>
<div data-iata="AAA">code block</div>
</body></html>"""


def texts(html):
    return [b[2] for b in element_blocks(read_page(html))]


def test_elements_in_selector_order():
    rows = element_blocks(read_page(PAGE))
    assert [r[:2] for r in rows] == [("li", 0), ("li", 1), ("[role=listitem]", 2), ("article", 3), ("div[data-iata]", 4)]
    assert rows[1][2].splitlines() == ["Peakhop", "6:05 AM – 8:15 AM", "2 hr 10 min", "₹4,100"]
    assert rows[3][2] == "News\nPlain text"


def test_open_items_end_where_the_next_one_starts():
    assert texts("<ul><li>one<li>two<li>three</ul>after") == ["one", "two", "three"]
    assert texts("<ul><li>one<ul><li>inner</ul>more<li>two") == ["one\ninner\nmore", "inner", "two"]


def test_deep_markup():
    deep = "<div>" * 5000 + f"<li>{CARD}</li>"
    assert len(texts(deep)) == 1
    assert [b[0] for b in card_like_blocks(read_page(deep))] == ["div"]


def test_fallback_takes_outermost_elements_with_one_card():
    page = read_page(f"<body><section><div>{CARD}</div><div>{CARD.replace('4,100', '4,200')}</div></section><p>{'x' * 2000}</body>")
    assert [(b[0], b[1]) for b in card_like_blocks(page)] == [("div", 0), ("div", 1)]


def test_fallback_only_where_elements_give_no_card(spark):
    only = f"<body><div>{CARD}</div><div>{CARD}</div></body>"
    pages = spark.createDataFrame([(1, PAGE), (2, only), (3, None), (4, "")], "page_id long, html string")
    assert html_blocks(pages).count() == 5
    assert [r.page_id for r in fallback_blocks(pages, ["Peakhop"]).collect()] == [2]  # equal texts count once


def test_deep_nesting_around_several_cards_is_read_once(monkeypatch):
    """The text of the wrappers around the cards is not made anew at every depth."""
    made = []
    text = reader._Page.text
    monkeypatch.setattr(reader._Page, "text", lambda page, element: made.append(element[0]) or text(page, element))
    cards = "".join(f"<p>{CARD.replace('₹4,100', f'<span>&#8377;</span>4,{i}00')}</p>" for i in range(3))
    assert len(card_like_blocks(read_page("<div>" * 2000 + cards))) == 3 and len(made) < 10
    made.clear()
    assert card_like_blocks(read_page("<div>" * 2000 + "<p>from ₹900</p>")) == [] and len(made) < 10


def test_plain_markup_and_the_full_parser_agree():
    for html in (PAGE, f"<ul><li class=a>{CARD}<li>x &amp; y</ul>", "<DIV data-iata='A'>a<br/>b</DIV><style>p { }</style><!-- <li>no</li> -->c"):
        fast, full = reader._Page(reader.plain_parts(html)), reader._Page(reader._Parser(html).parts)
        assert element_blocks(fast) == element_blocks(full) and "".join(fast.pieces) == "".join(full.pieces)
    assert reader.plain_parts("<li>a < b") is None and texts("<li>a < b") == ["a < b"]


def test_blocks_are_handed_on_in_portions(monkeypatch):
    monkeypatch.setattr(reader, "CHARS_AT_ONCE", 1000)
    pages = pa.RecordBatch.from_pydict({"page_id": range(100), "html": [f"<li>{'x' * 100}"] * 100})
    sizes = [batch.num_rows for batch in reader._extract("elements", element_blocks)(iter([pages]))]
    assert sum(sizes) == 100 and max(sizes) <= 11
