"""Reading of fetched result pages: listing ids and the housing text of each result block.

A page is walked tag by tag with the elements that are open at each point, so that a
text belongs to the innermost result block around it.  Spark's built-in functions can
only do this as a fold over all pieces of a page, which takes ten times as long as this
walk over Arrow batches.

* Markup inside comments, scripts, styles, titles and quoted attribute values is text.
* Attribute and tag names match in any case; values may have either quote or none.
* Class tests look for a whole entry of the class list (``housing tight`` counts as
  ``housing``; ``result-meta-x`` doesn't count as ``result-meta``).
* A closing tag ends the innermost open element of its name and all within it; one
  without such an element is ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa

PARTS_SCHEMA = "url string, fetched_at timestamp, ids array<string>, blocks array<array<string>>"

#: A comment, another declaration, or a whole tag: closing slash, name, attributes.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*+)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+|[^>]*+)>""", re.I | re.S
)
_ATTRIBUTE = re.compile(r"""([^\s/=>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?""")

#: Elements without content or closing tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text up to their closing tag.
_TEXT_TAGS = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "title", "textarea")}


def _attributes(tag: str) -> dict[str, str]:
    """Attributes by lower-case name; the first of a name counts."""
    found: dict[str, str] = {}
    for name, double, single, bare in _ATTRIBUTE.findall(tag):
        found.setdefault(name.lower(), double or single or bare)
    return found


def read_page(html: str) -> tuple[list[str], list[list[str]]]:
    """The ``data-id`` values of a page, and the housing tokens of each result block.

    The text of a housing span has its tags removed (``900ft<sup>2</sup>`` reads
    ``900ft2``) and entities decoded (``&nbsp;`` is white space) before it is split.
    """
    ids: list[str] = []
    blocks: list[list[str]] = []
    open_tags: list[tuple[str, int | None, bool]] = []  # name, block begun here, housing span begun here
    names: Counter[str] = Counter()
    inside: list[int] = []  # open result blocks, innermost last
    text: list[str] | None = None
    at = 0
    while tag := _TAG.search(html, at):
        start, end = tag.span()
        if text is not None:
            text.append(unescape(html[at:start]))
        at = end
        closing, name, rest = tag.groups()
        if name is None:
            continue
        name = name.lower()
        if closing:
            while names[name]:
                ended, block, housing = open_tags.pop()
                names[ended] -= 1
                if housing:
                    blocks[inside[-1]].extend("".join(text).split())
                    text = None
                if block is not None:
                    inside.pop()
                if ended == name:
                    break
            continue
        block, housing = None, False
        if "data-id" in rest or "result-meta" in rest or "housing" in rest or "DATA-ID" in rest.upper():
            attributes = _attributes(rest)
            classes = attributes.get("class", "").split()
            if "data-id" in attributes:
                ids.append(attributes["data-id"])
            if "result-meta" in classes:
                block = len(blocks)
                blocks.append([])
            housing = name == "span" and "housing" in classes and text is None and (bool(inside) or block is not None)
        if name in VOID_TAGS:
            continue
        if name in _TEXT_TAGS:
            close = _TEXT_TAGS[name].search(html, at)
            at = close.end() if close else len(html)
            continue
        open_tags.append((name, block, housing))
        names[name] += 1
        if block is not None:
            inside.append(block)
        if housing:
            text = []
    if text is not None:
        blocks[inside[-1]].extend("".join([*text, unescape(html[at:])]).split())
    return ids, blocks


def read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read ``url, fetched_at, html``; a null page has null parts."""
    for batch in batches:
        parts = [(None, None) if not html.is_valid else read_page(html.as_py()) for html in batch.column(2)]
        yield pa.record_batch(
            [batch.column(0), batch.column(1), pa.array([p[0] for p in parts], pa.list_(pa.string())),
             pa.array([p[1] for p in parts], pa.list_(pa.list_(pa.string())))],
            names=["url", "fetched_at", "ids", "blocks"],
        )
