"""Main text of web pages by composite text density.

For every element of a whole page, the density is its characters per tag, lowered
where many of them stand in links.  The article is the element whose children
have the highest sum of densities.  The lowest density on the way from it up
to the body is the threshold from which neighbours on that way belong to the
article too.  Elements that say by their name or class that they are menus,
adverts, comments or the like are not chosen, unless they hold most of the
page's text: then density decides about them as about all others.  Headings and paragraphs of
an <article> tag around the densest element belong to it at any density.  (Sun, Song and Liao, "DOM based
content extraction via text density", SIGIR 2011.)
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linebatch.llm.texts import batch_slices

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|textarea|title|iframe|noframes|noembed|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>
      | <[!?/][^>]*>""", re.VERBOSE | re.DOTALL | re.IGNORECASE)
LABELS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr img".split())
NEVER_TEXT = frozenset("button select noscript template svg math object audio video canvas script style".split())
ASIDE = frozenset("head header nav footer aside menu dialog form".split())
STORY = frozenset("body main article p".split())
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p".split())
NOT_ARTICLE = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                        "consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice "
                        "popup promo related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe "
                        "toolbar widget complementary contentinfo search".split())
#: Parts of class names that tell how an element looks or what surrounds it, not what it is.
STATES = frozenset("has is with without no not open opened closed on off enabled disabled active hidden visible".split())
#: An element of the first kind ends when one of the second begins inside it.
ENDS = {"p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol "
                       "p pre section table ul".split()),
        "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
        "tr": frozenset(["tr", "tbody", "tfoot"]), "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
        "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]), "option": frozenset(["option"])}


class Element:
    """An element with the counts of its subtree and the range of its text in the page's text."""

    __slots__ = ("aside", "begin", "chars", "children", "density", "end", "hidden", "link_chars", "link_tags", "linked",
                 "parent", "tag", "tags")

    def __init__(self, tag: str, parent: Element | None, begin: int, hidden: bool = False, aside: bool = False):
        self.tag, self.parent, self.begin, self.end, self.hidden, self.aside = tag, parent, begin, begin, hidden, aside
        self.linked = tag == "a" or parent is not None and parent.linked
        self.tags, self.link_tags, self.chars, self.link_chars = 0, 0, 0, 0
        self.children: list[Element] = []
        self.density = 0.0


def _aside(tag: str, attributes: str, parent: Element) -> bool:
    """Whether an element says that it stands beside the article: by its tag, or by a class name, id or role.

    The first or last part of a name counts, as in ``comment-list`` and ``site-footer``.
    """
    if tag in ASIDE and (tag != "header" or not _enclosing(parent, ("article", "main"))):
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    return bool(attributes) and any(_names_aside(name) for found in LABELS.findall(attributes) for name in "".join(found).lower().split())


def _names_aside(name: str) -> bool:
    parts = [part for part in re.split("[-_]+", name) if part]
    return bool(parts) and STATES.isdisjoint((parts[0], parts[-1])) and not NOT_ARTICLE.isdisjoint((parts[0], parts[-1]))


def _enclosing(element: Element | None, tags: tuple[str, ...]) -> Element | None:
    while element is not None and element.tag not in tags:
        element = element.parent
    return element


def parse(html: str) -> tuple[Element, list[str]]:
    """The tree of a page and its visible text in pieces."""
    root = here = Element("", None, 0)
    pieces: list[str] = []
    at = 0

    def add(text: str) -> None:
        if text and not here.hidden:
            text = unescape(text)
            pieces.append(text)
            size = len(text) - sum(map(text.count, " \n\t\r"))
            here.chars += size
            if here.linked:
                here.link_chars += size

    def close(until: Element) -> None:
        nonlocal here
        while here is not until:
            if here.tag not in INLINE:
                pieces.append(" ")
            above = here.parent
            here.end = len(pieces)
            above.chars += here.chars
            above.link_chars += here.link_chars
            above.tags += here.tags + 1
            above.link_tags += here.link_tags + here.linked
            here = above

    opened: dict[str, int] = {}
    for token in TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if token["end"]:
            if opened.get(tag, 0):
                match = here
                while match.tag != tag:
                    opened[match.tag] -= 1
                    match = match.parent
                opened[tag] -= 1
                close(match.parent)
            continue
        if tag not in INLINE:
            pieces.append(" ")
        if tag in VOID:
            here.tags += 1
            continue
        while here.tag in ENDS and tag in ENDS[here.tag] or here.tag in INLINE and tag in ENDS["p"] and _in_paragraph(here):
            opened[here.tag] -= 1
            close(here.parent)
        hidden = here.hidden or tag in NEVER_TEXT
        child = Element(tag, here, len(pieces), hidden, not hidden and _aside(tag, token["attributes"], here))
        if not hidden:
            here.children.append(child)
        here = child
        opened[tag] = opened.get(tag, 0) + 1
    add(html[at:])
    close(root)
    root.end = len(pieces)
    return root, pieces


def _in_paragraph(element: Element) -> bool:
    while element.tag in INLINE:
        element = element.parent
    return element.tag == "p"


def _below(element: Element) -> list[Element]:
    """An element and all elements in it."""
    elements = [element]
    for some in elements:
        elements.extend(some.children)
    return elements


def _leave_out_asides(root: Element, pieces: list[str]) -> None:
    """Take out what stands beside the article, but never all text, nor an element with most of the text outside links.

    Where such an element is a footer, menu or the like by its tag, it stays only if it has paragraphs.
    """
    half = (root.chars - root.link_chars) / 2
    elements, found = [root], []
    for element in elements:
        for child in element.children:
            stays = not child.aside or child.chars - child.link_chars > half and (
                child.tag not in ASIDE or any(e.tag in STORY for e in _below(child)))
            (elements if stays else found).append(child)
    if sum(e.chars for e in found) == root.chars:
        return
    for aside in found:
        aside.hidden = True
        pieces[aside.begin:aside.end] = [""] * (aside.end - aside.begin)
    for element in elements:
        element.children = [c for c in element.children if not c.hidden]


def _density(element: Element, link_rate: float) -> float:
    """Characters per tag times the logarithm of how much text and tags stand outside links, to a base that links raise."""
    chars, links = element.chars, element.link_chars
    tags = max(element.tags, 1)
    outside = chars / max(links, 1) * tags / max(element.link_tags, 1)
    base = math.log(chars / max(chars - links, 1) * links + link_rate * chars + math.e)
    return chars / tags * math.log(max(outside, 1)) / max(math.log(base), 0.1)


def main_text(html: str | None) -> str:
    """The article of a page as one line of text; empty where the page has none."""
    if not html:
        return ""
    root, pieces = parse(html)
    if not root.chars:
        return ""
    elements = _below(root)
    body = next((e for e in elements if e.tag == "body"), root)
    if not body.chars:
        body = root
    link_rate = body.link_chars / max(body.chars, 1)
    for element in elements:
        element.density = _density(element, link_rate)
    _leave_out_asides(root, pieces)
    elements = _below(root)
    best = max(elements, key=lambda e: sum(c.density for c in e.children))
    if not best.children or best.parent is None:
        best = body
    way = [best]
    while way[-1] is not body and way[-1].parent is not None:
        way.append(way[-1].parent)
    threshold = min(e.density for e in way)
    article = _enclosing(best, ("article",))
    named = way.index(article) if article in way else 0
    ranges = [best, *(c for k, (below, above) in enumerate(pairwise(way)) for c in above.children
                      if c is not below and (c.density >= threshold or k < named and c.tag in PROSE))]
    ranges.sort(key=lambda e: e.begin)
    return " ".join(" ".join("".join(pieces[e.begin:e.end]).split()) for e in ranges).strip()


def extract_text(pages: DataFrame, *, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in the column ``into``, in place of ``html``.

    A null page or one without text gives the empty text.  A column that is
    already named ``into`` is replaced.
    """
    rows = pages.drop(into) if into != html else pages
    kept = [c for c in rows.columns if c != html]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, html):
            texts = [main_text(page.as_py()) for page in batch.column(html)]
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], names=[*kept, into])

    schema = rows.select(*(F.col(f"`{c}`") for c in kept), F.lit("").alias(into)).schema
    return rows.mapInArrow(extract, schema)
