"""Page reading checked against a brute-force HTML parse of every page.

The expected values come from Python's ``html.parser`` walking the element
tree (comments and script bodies are not text), the way a tolerant HTML
parser reads the page.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from placerank.plans import listings
from tests.conftest import folder

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class PageReader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.ids: list[str] = []
        self.blocks: list[list[str]] = []
        self.stack: list[dict] = []
        self.text: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        names = [k for k, _ in attrs]
        values = dict(attrs)
        if "data-id" in names:
            self.ids.append(values["data-id"] or "")
        classes = (values.get("class") or "").split()
        node = {"tag": tag, "housing": False}
        if "result-meta" in classes:
            self.blocks.append([])
        in_block = bool(self.blocks) and any(n.get("meta") for n in self.stack)
        node["meta"] = "result-meta" in classes
        if tag == "span" and "housing" in classes and (in_block or node["meta"]):
            node["housing"] = True
            self.text = []
        if tag not in VOID:
            self.stack.append(node)

    def handle_endtag(self, tag):
        while self.stack:
            node = self.stack.pop()
            if node["housing"] and self.text is not None:
                self.blocks[-1].extend("".join(self.text).split())
                self.text = None
            if node["tag"] == tag:
                break

    def handle_data(self, data):
        if self.text is not None:
            self.text.append(data)


def read_page(html: str) -> tuple[list[str], list[list[str]]]:
    p = PageReader()
    p.feed(html)
    p.close()
    return p.ids, p.blocks


def pages_of(name: str):
    t = pq.read_table(f"{folder(name)}/listing_pages.parquet").to_pylist()
    return [(r["url"], r["fetched_at"], r["html"]) for r in t]


def expected(name: str):
    ids, tokens, rejects, features = Counter(), Counter(), Counter(), Counter()
    for url, fetched, html in pages_of(name):
        page_ids, blocks = read_page(html)
        for i, v in enumerate(page_ids):
            ids[(url, fetched, i, v)] += 1
        for b, toks in enumerate(blocks):
            for k, tok in enumerate(toks):
                tokens[(url, fetched, b, k, tok)] += 1
        if len(page_ids) != len(blocks):
            rejects[(url, fetched, len(page_ids), len(blocks))] += 1
            continue
        for v, toks in zip(page_ids, blocks):
            br = next((t for t in toks if "br" in t), None)
            ft = next((t for t in toks if "ft2" in t and "br" not in t), None)
            features[(url, fetched, v, br[0] if br else None, ft[:-3] if ft else None)] += 1
    return ids, tokens, rejects, features


def rows(df):
    out = Counter()
    for r in df.collect():
        out[tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v for v in r)] += 1
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_page_reading_matches_parser(spark, name):
    ids, tokens, rejects, features = expected(name)
    root = folder(name)
    assert rows(listings.extract_listing_ids(spark, root)) == ids
    assert rows(listings.extract_housing_tokens(spark, root)) == tokens
    assert rows(listings.page_rejects(spark, root)) == rejects
    assert rows(listings.extract_page_features(spark, root)) == features


def test_template_page(spark):
    # A small page built for this test, with the quirks the reader must handle.
    html = (
        "<ul><!-- <span class='result-meta'><span class='housing'>9br</span></span> -->"
        '<li><a data-id="101">A</a><span class="result-meta"><span class="housing"> 2br - 900ft<sup>2</sup> - '
        "</span></span></li>"
        "<li><a data-id='102' data-pid='x'>B</a><span class='result-meta extra'><span class='housing tight'>"
        "450ft<sup>2</sup>&nbsp;-</span></span></li>"
        '<li><a data-ids="3:1" data-id="103">C</a><span class="result-meta"><span class="result-price">$700'
        "</span></span></li>"
        '<li><a data-id="104">D</a><span class="result-meta"><span class="housing"> 10br - </span></span></li>'
        "<script>var s = '<span class=\"result-meta\">';</script></ul>"
    )
    df = spark.createDataFrame([("u", None, html)], "url STRING, fetched_at TIMESTAMP, html STRING")
    got = sorted(tuple(r)[2:] for r in listings.extract_page_features_of(df).collect())
    assert got == [("101", "2", "900"), ("102", None, "450"), ("103", None, None), ("104", "1", None)]


ANCHOR = '<a data-id="1">A</a>'
BLOCK = '<span class="result-meta"><span class="housing">2br</span></span>'


# Markup made up for this test: the page, its ids, and each block's tokens.
@pytest.mark.parametrize(("html", "ids", "blocks"), [
    ('<span class="result-meta"><span class="housing">2br <span>-</span> 900ft<sup>2</sup></span></span>', [], [["2br", "-", "900ft2"]]),
    (BLOCK + '<span class="housing">9br</span>', [], [["2br"]]),
    ('<a title="3 > 2" data-id="1">', ["1"], []),
    (ANCHOR + """<b title='x data-id="9" '>""", ["1"], []),
    ('<SPAN CLASS="result-meta"><SPAN CLASS="housing">2br</SPAN></SPAN>', [], [["2br"]]),
    ('<p class="result-meta"><span class="sm:housing">2br</span><span class="HOUSING">3br</span></p>', [], [[]]),
    ('<p class="result-meta"><span class="housing">2br&ensp;900ft&#50; &#x20AC;5 &amp;lt; &none; a < b</span></p>', [],
     [["2br", "900ft2", "€5", "&lt;", "&none;", "a", "<", "b"]]),
    ('<img class="result-meta"><span class="housing">2br</span>' + BLOCK, [], [[], ["2br"]]),
    ("<a data-id=7 data-ids='8'><a data-id><a href=x/ data-id = '9'>", ["7", "", "9"], []),
    ('<div class="result-meta"><div>x</div><span class="housing">1br</span><span class="housing">2br</span></div>', [], [["1br", "2br"]]),
    ("<script>'<a data-id=\"5\">'</script><!-- <a data-id='6'> " + ANCHOR, [], []),
    ('<div class="result-meta">a<div class="result-meta"><span class="housing">1br</span></div><span class="housing">2br</span></div>' + BLOCK, [],
     [["2br"], ["1br"], ["2br"]]),
    ('<i class="result-meta"><b><span class="housing">1br<i>x</b>9br</i><span class="housing">8br</span>', [], [["1brx"]]),
    ("<title>" + ANCHOR + "</title><style>" + BLOCK + "</style>" + BLOCK.replace("2br", "2br&nbsp900ft2"), [], [["2br", "900ft2"]]),
    ("", [], []),
    (None, None, None),
])
def test_markup(spark, html, ids, blocks):
    df = spark.createDataFrame([("u", None, html)], "url STRING, fetched_at TIMESTAMP, html STRING")
    got = listings.page_parts_of(df).first()
    assert (got.ids, got.blocks) == (ids, blocks)
    rejects = [tuple(r)[2:] for r in listings.page_rejects_of(df).collect()]
    assert rejects == ([(len(ids), len(blocks))] if html and len(ids) != len(blocks) else [])
