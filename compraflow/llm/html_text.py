"""Main text of web pages, chosen by the tag paths that hold it.

Every piece of text belongs to the path of tags from the root to it. For each path
of a page, text length and punctuation per piece are added up; paths near each
other in the page lend each other part of their score (smoothing), both measures
are multiplied (fusing), and paths above a threshold mark the content. The
smallest element that holds nearly all marked text is the article, and all of
its text is returned except what menus, notices, adverts, forms and the like hold.
An element that is named like one of those but holds the page's headline and most of
the marked text wraps the page, so its name doesn't count.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*+))")
# The rest of a tag. Quoted values may hold its end sign; a quotation mark without a partner is a plain character.
_ATTRIBUTES = re.compile(r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>")
_LABEL = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?。，、！？…]")

# Elements whose content is never text of the page.
RAW = {"script", "style", "template", "textarea", "title", "noscript", "iframe", "svg", "xmp", "noembed", "noframes"}
# Elements that hold page furniture rather than the article.
FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "object", "label", "fieldset"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Start tags that end an open element of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"p": {"td", "th", "table"}, "li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
# Words in a class, id or role that name page furniture.
FURNITURE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo(?:tion)?s?|banner|cookies?|consent|notice|gdpr|popup|modal|overlay"
    r"|nav(?:bar|igation)?|menu|breadcrumbs?|sidebar|side|widget|footer|site-?header|page-?header|masthead|toolbar|pagination|pager"
    r"|comments?|disqus|replies|respond|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|search)(?=$|[\s_-])",
    re.IGNORECASE,
)

SMOOTHING = (0.25, 0.5, 0.25)
# A path is content when its fused score reaches this share of the page's mean score.
MIN_SHARE_OF_MEAN = 0.5
# The article is the smallest element with at least this share of all marked text.
ARTICLE_SHARE = 0.9


# A form or labelled element with this share of all marked text and the headline wraps the page.
WRAPPER_SHARE = 0.5
# Inline elements and paragraphs are parts of an article, never the whole of it.
PARTS = INLINE | {"p", "h1", "h2", "h3", "li", "pre", "blockquote"}


@dataclass(eq=False)
class _Element:
    tag: str
    # Elements with the same tags from the root on share a path number.
    path: int
    parent: "_Element | None"
    in_article: bool = False
    # Page furniture by its tag, which is certain, or by a label, which is not.
    certain: bool = False
    labelled: bool = False
    furniture: bool = False


class _Page:
    """The elements of a page, parents first, and its pieces of text."""

    def __init__(self, page: str):
        root = _Element("", 0, None)
        self.elements, self.pieces = [root], []
        self._stack, self._open, self._paths, self._block = [root], Counter(), {}, 0
        self._read(page)

    def _close(self, k: int) -> None:
        for element in self._stack[k:]:
            self._open[element.tag] -= 1
        del self._stack[k:]

    def _end(self, tag: str) -> None:
        if self._open[tag] <= 0:
            return
        for k in range(len(self._stack) - 1, 0, -1):
            if self._stack[k].tag == tag:
                return self._close(k)
            if self._stack[k].tag not in INLINE and tag in INLINE:
                return None

    def _start(self, tag: str, attributes: str) -> None:
        if tag in CLOSES or tag not in INLINE:
            # A paragraph also ends where any other block begins.
            closing, scope = CLOSES.get(tag, {"p"}), SCOPES.get(tag, SCOPES["p"])
            if any(self._open[t] > 0 for t in closing):
                for k in range(len(self._stack) - 1, 0, -1):
                    if self._stack[k].tag in closing:
                        self._close(k)
                        break
                    if self._stack[k].tag in scope or (self._stack[k].tag not in INLINE and tag == "p"):
                        break
        parent = self._stack[-1]
        path = self._paths.setdefault((parent.path, tag), len(self._paths) + 1)
        element = _Element(tag, path, parent, parent.in_article or tag in ("article", "main"))
        hidden = bool(attributes) and tag not in ("html", "body", "main", "article") and bool(_HIDDEN.search(attributes))
        element.certain = hidden or tag in FURNITURE - {"form"} or (tag == "header" and not parent.in_article)
        element.labelled = tag == "form" or _named_like_furniture(tag, attributes)
        self.elements.append(element)
        self._stack.append(element)
        self._open[tag] += 1

    def _text(self, text: str) -> None:
        if text:
            self.pieces.append((self._stack[-1], self._block, html.unescape(text)))

    def _read(self, page: str) -> None:
        """Go through the page once. Markup that never ends is text."""
        at = search_from = 0
        last_end, quotes = page.rfind(">"), True
        while (m := _MARKUP.search(page, search_from)) and (m.start() < last_end or m.group() == "<!--"):
            tag = (m[2] or "").lower()
            if m.group() == "<!--":
                end = page.find("-->", m.end()) + 3
                attributes, end = "", end if end > 2 else len(page)
            else:
                rest = _ATTRIBUTES.match(page, m.end()) if tag and quotes else None
                # Where quotation marks leave a tag open to the end of the page, they protect nothing from there on.
                quotes = quotes and (rest is not None or not tag)
                end = rest.end() if rest else page.find(">", m.end()) + 1
                if not end:
                    break
                attributes = page[m.end() : end - 1]
            self._text(page[at : m.start()])
            at = search_from = end
            if not tag:
                continue
            self._block += tag not in INLINE
            if m[1]:
                self._end(tag)
            elif tag in RAW:
                if not attributes.endswith("/") or tag != "svg":
                    raw_end = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(page, at)
                    at = search_from = page.find(">", raw_end.start()) + 1 or len(page) if raw_end else len(page)
            elif tag not in VOID:
                self._start(tag, attributes)
        self._text(page[at:])


def _named_like_furniture(tag: str, attributes: str) -> bool:
    if tag in ("html", "body", "main", "article") or not attributes:
        return False
    return bool(FURNITURE_WORDS.search(" ".join("".join(m.groups("")) for m in _LABEL.finditer(attributes))))


def content_paths(pieces: list[tuple[_Element, int, str]]) -> set[int]:
    """The tag paths whose smoothed and fused text and punctuation ratios mark content."""
    paths = list(dict.fromkeys(e.path for e, _, _ in pieces))
    at = {p: i for i, p in enumerate(paths)}
    count, chars, marks = np.zeros((3, len(paths)))
    for element, _, text in pieces:
        i = at[element.path]
        count[i] += 1
        chars[i] += len(text)
        marks[i] += len(_PUNCTUATION.findall(text))
    smooth = lambda x: np.convolve(np.pad(x, 1, mode="edge"), SMOOTHING, mode="valid")
    fused = np.sqrt(smooth(chars / count) * (1 + smooth(marks / count)))
    least = MIN_SHARE_OF_MEAN * fused.mean()
    return {p for p, s in zip(paths, fused, strict=True) if s >= least}


def _marked_text(elements: list[_Element], pieces: list[tuple[_Element, int, str]]) -> Counter:
    """The characters of marked text that each element holds, all below it included."""
    marked, held = content_paths(pieces), Counter()
    for element, _, text in pieces:
        if element.path in marked:
            held[element] += len(text)
    for element in reversed(elements[1:]):
        held[element.parent] += held[element]
    return held


def _within(elements: list[_Element], outer: _Element) -> set[_Element]:
    """An element and all below it."""
    inside = {outer}
    for element in elements:
        if element.parent in inside:
            inside.add(element)
    return inside


def _above(element: _Element | None) -> Iterator[_Element]:
    """An element and those that hold it, from the inside out."""
    while element:
        yield element
        element = element.parent


def _wrappers(elements: list[_Element], worded: list[tuple[_Element, int, str]]) -> set[_Element]:
    """The labelled elements that hold the page's headline and much of its marked text; without a headline, nearly all of it."""
    hidden: set[_Element] = set()
    for element in elements:
        if element.certain or element.parent in hidden:
            hidden.add(element)
    headline = next((e for e in elements if e.tag == "h1" and e not in hidden), None)
    candidates = [e for e in (_above(headline) if headline else elements) if e.labelled and e not in hidden]
    visible = [p for p in worded if p[0] not in hidden] if candidates else []
    if not visible:
        return set()
    held, share = _marked_text(elements, visible), WRAPPER_SHARE if headline else ARTICLE_SHARE
    return {e for e in candidates if held[e] >= share * held[elements[0]]}


def main_text(page: str) -> str:
    """The article of a page as one line: white space runs become one space, blocks are joined by one."""
    read = _Page(page)
    elements = read.elements
    wrappers = _wrappers(elements, [p for p in read.pieces if not p[2].isspace()])
    for element in elements[1:]:
        element.furniture = element.parent.furniture or element.certain or (element.labelled and element not in wrappers)
    pieces = [p for p in read.pieces if not p[0].furniture]
    worded = [p for p in pieces if not p[2].isspace()]
    if not worded:
        return ""
    held = _marked_text(elements, worded)
    # Elements with so large a share hold one another, so the last one is the smallest.
    smallest = [e for e in elements if held[e] >= ARTICLE_SHARE * held[elements[0]] and e.tag not in PARTS][-1]
    article = next((a for a in reversed(list(_above(smallest))) if a.tag in ("article", "main")), smallest)
    inside = _within(elements, article)
    out, last = [], None
    for element, block, text in pieces:
        if element in inside:
            out.append(text if block == last else " " + text)
            last = block
    return " ".join("".join(out).split())


def _extract(pages: pa.Array) -> pa.Array:
    return pa.array([main_text((p.as_py() or b"").decode("utf-8", "replace")) for p in pages], pa.string())


def article_text(page: Column) -> Column:
    """The main text of an HTML column; empty for null, empty or textless pages."""
    return F.arrow_udf(_extract, "string")(page.cast("binary"))


def extract_articles(pages: DataFrame) -> DataFrame:
    """page_id, url and text for every row of pages; repeated rows give repeated texts."""
    return pages.select("page_id", "url", article_text(F.col("html")).alias("text"))
