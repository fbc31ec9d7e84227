"""Main text of web pages, found by the density of text between tags.

The standard library's parser streams a page's events.  Block elements cut
its text into lines; each line has a ratio of text outside links to tags.
The ratios are smoothed with a Gaussian kernel, because articles hold short
lines between long ones, and those above a threshold (their standard
deviation) form the dense regions.  The ``main`` or ``article`` elements that
hold nearly all dense text are the article.  On pages without them it is the
smallest element beside which there is nothing but links.  Every line in it is
kept, however short.

Elements that are never part of an article are left out by their tag or role:
menus, headers, footers, sidebars, forms, scripts and styles.  A class or id can
also name an element as an advert, a notice or readers' comments, but the same
words name layouts around an article ("has-sidebar", "no-comments").  So such an
element goes only if it holds less dense text than the rest of the page and
isn't around the page's fullest ``main`` or ``article``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymetrics.sources.tables import read_table

SKIPPED_TAGS = frozenset("""
head title script style noscript template nav header footer aside button select textarea input label
fieldset iframe object svg canvas audio video dialog menu
""".split())

SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search form alert alertdialog dialog menu menubar".split())

# Words in an element's class or id that mark it as something beside the article.
SKIPPED_NAMES = frozenset("""
ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner
nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc header masthead footer sidebar aside
cookie cookies consent gdpr notice notices alert popup modal overlay paywall newsletter subscribe subscription signup login
comment comments disqus respond reply replies share sharing social related recommended widget
""".split())

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

BLOCK_TAGS = frozenset("""
address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol optgroup option p pre section summary table tbody td tfoot th
thead tr ul
""".split())

# An open element of the key ends where one of its value starts.
_CLOSED_BY = {"p": BLOCK_TAGS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
              "th": {"td", "th", "tr"}, "option": {"option", "optgroup"}, "head": {"body"}}
_CONTAINERS = frozenset("html body main article section div table tbody tr td center".split())
_WHOLE = frozenset(["main", "article"])
# Their end tags also end containers that are still open inside them.
_REACHING = _CONTAINERS | frozenset("nav header footer aside form dialog fieldset".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ARTICLE_HEADER = 2  # skipped but for its headings

# Share of the dense text that main or article elements must hold to be taken for the article.
MOST = 0.9
_KERNEL = np.exp(-0.5 * (np.arange(-2, 3) / 1.0) ** 2)
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CUT_OFF_TAG = re.compile(r"<[A-Za-z/!][^<>]*\Z")


def _is_skipped(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    if tag in SKIPPED_TAGS:
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    for name, value in attributes:
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in SKIPPED_ROLES:
            return True
    return False


def _aside_name(tag: str, attributes: list[tuple[str, str | None]]) -> str | None:
    """The class or id of an element that may mark it as something beside the article."""
    if tag in ("html", "body", "main", "article"):
        return None
    if tag == "form":  # a page may lie in one as a whole
        return tag
    names = (name for key, value in attributes if key in ("class", "id") and value for name in value.split())
    return next((name for name in names if any(word.lower() in SKIPPED_NAMES for word in _NAME.findall(name))), None)


class _Lines(HTMLParser):
    """Collects the lines of a page: parts of text, tags, and the elements around each."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts: list[list[tuple[str, int, bool]]] = []  # of each line: text, innermost named element, in a link
        self.tags: list[int] = []
        self.inside: list[int] = []  # the innermost container of each line
        self.containers: list[tuple[str, int, int]] = [("", -1, 0)]  # tag, number of the one around it, innermost named element
        self.named: list[tuple[str, int]] = [("", -1)]  # its class or id, number of the one around it; the first is the page
        self._open: list[tuple[str, int, int, int]] = []  # tag, skipped or inside a skipped one, container, named element
        self._parts: list[tuple[str, int, bool]] = []
        self._tags = self._links = 0

    def _end_line(self) -> None:
        if self._parts:
            self.parts.append(self._parts)
            self.tags.append(self._tags)
            self.inside.append(self._open[-1][2] if self._open else 0)
        self._parts = []
        self._tags = 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end_line()
            while self._open and tag in _CLOSED_BY.get(self._open[-1][0], ()):
                self._open.pop()
            if any(name == "p" for name, *_ in self._open[-8:]):  # unclosed inline tags in a paragraph
                self._close("p")
        self._tags += 1
        if tag in VOID_TAGS:
            if tag == "br":
                self._parts.append((" ", self._open[-1][3] if self._open else 0, True))
            return
        _, skipped, container, named = self._open[-1] if self._open else ("", False, 0, 0)
        if tag == "header" and not skipped and any(name in _WHOLE for name, *_ in self._open):
            skipped = _ARTICLE_HEADER
        elif skipped == _ARTICLE_HEADER and tag in _HEADINGS:
            skipped = False
        else:
            skipped = skipped or _is_skipped(tag, attrs)
        if not skipped and (name := _aside_name(tag, attrs)):
            self.named.append((f"form {len(self.named)}" if tag == "form" else name, named))  # forms have nothing in common
            named = len(self.named) - 1
        if tag in _CONTAINERS:
            self.containers.append((tag, container, named))
            container = len(self.containers) - 1
        self._links += tag == "a"
        self._open.append((tag, skipped, container, named))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def _close(self, tag: str) -> None:
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                self._links -= sum(name == "a" for name, *_ in self._open[i:])
                del self._open[i:]
                return
            if tag not in _REACHING and self._open[i][0] in _CONTAINERS:
                return  # a stray end tag doesn't reach out of its container

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._end_line()
        self._tags += 1
        self._close(tag)

    def handle_data(self, data):
        if self._open and self._open[-1][1]:
            return
        self._parts.append((data, self._open[-1][3] if self._open else 0, self._links > 0))

    def close(self):
        super().close()
        self._end_line()


def dense_lines(plain: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines lie in dense regions: smoothed text-to-tag ratios above their standard deviation."""
    ratios = np.convolve(plain / np.maximum(tags, 1), _KERNEL / _KERNEL.sum())[2:-2]
    return ratios >= min(ratios.std(), ratios.max())


def _held(own: np.ndarray, around: list[int]) -> np.ndarray:
    """What each element holds with all those inside it; elements come after those around them."""
    held = own.copy()
    for i in range(len(held) - 1, 0, -1):
        held[around[i]] += held[i]
    return held


def _outermost(chosen: list[bool], around: list[int]) -> list[int]:
    """The chosen elements that lie in no other chosen one."""
    covered, out = [False] * len(chosen), []
    for i in range(1, len(chosen)):
        covered[i] = covered[around[i]] or chosen[around[i]]
        if chosen[i] and not covered[i]:
            out.append(i)
    return out


def _asides(parser: _Lines) -> set[int]:
    """The named elements that density shows to lie beside the article."""
    if len(parser.named) == 1:
        return set()
    plain = np.array([sum(len(text) for text, _, link in parts if not link) for parts in parser.parts])
    dense = dense_lines(plain, np.array(parser.tags))
    own, within = np.zeros(len(parser.named)), np.zeros(len(parser.containers))
    for parts, container, is_dense in zip(parser.parts, parser.inside, dense, strict=True):
        for text, named, link in parts if is_dense else ():
            own[named] += 0 if link else len(text)
            within[container] += 0 if link else len(text)
    # what is around the fullest main and the fullest article is layout, whatever its name
    held = _held(within, [around for _, around, _ in parser.containers])
    layout = {i for i in range(1, len(own)) if own[i] > own.sum() / 2}
    shared = {parser.named[i][0] for i in layout}
    for tag in _WHOLE:
        fullest = max((i for i, c in enumerate(parser.containers) if c[0] == tag and held[i]), key=lambda i: held[i], default=0)
        named = parser.containers[fullest][2]
        while named > 0:
            layout.add(named)
            named = parser.named[named][1]
    rest = own[0] + sum(own[i] for i in layout)
    # an article may be built of many elements of one name, with hardly anything outside them
    if rest < (1 - MOST) * own.sum():
        by_name = dict.fromkeys((name for name, _ in parser.named[1:]), 0.0)
        for (name, _), held_by in zip(parser.named[1:], own[1:], strict=True):
            by_name[name] += held_by
        shared |= {name for name, held_by in by_name.items() if held_by > rest}
    return {i for i, (name, _) in enumerate(parser.named) if i and i not in layout and own[i] <= rest and name not in shared}


def main_text(html: str | None) -> str:
    """The article's lines joined by newlines; empty for null, empty and text-free pages."""
    parser = _Lines()
    parser.feed(_CUT_OFF_TAG.sub("", html or ""))
    parser.close()
    if not parser.parts:
        return ""
    asides = _asides(parser)
    texts, lines = [], []
    for parts, tags, container in zip(parser.parts, parser.tags, parser.inside, strict=True):
        left = [part for part in parts if part[1] not in asides]
        if text := " ".join("".join(part[0] for part in left).split()):
            texts.append(text)
            lines.append((sum(len(part[0]) for part in left if not part[2] and not part[0].isspace()), tags, container))
    if not texts:
        return ""
    plain, tags, inside = map(np.array, zip(*lines, strict=True))
    own = np.zeros(len(parser.containers))
    np.add.at(own, inside, np.where(dense_lines(plain, tags), plain, 0))
    around = [c[1] for c in parser.containers]
    held = _held(own, around)
    for tag in ("main", "article"):
        within = [c[0] == tag for c in parser.containers]
        outermost = _outermost(within, around)
        if outermost and held[outermost].sum() >= MOST * held[0]:
            break
    else:
        own[:] = 0
        np.add.at(own, inside, plain)
        held, chosen = _held(own, around), 0
        for i in range(1, len(held)):
            if around[i] == chosen and held[i] == held[0] > 0:
                chosen = i
        within = [i == chosen for i in range(len(held))]
    for i in range(1, len(within)):
        within[i] |= within[around[i]]
    return "\n".join(text for text, i in zip(texts, inside, strict=True) if within[i])


def extract_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``(id, url, text, n_chars)`` for every page; repeated pages give repeated rows."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"), F.col(html_column).cast("string"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(extract, f"id {kind}, url string, text string, n_chars long")
            .withColumnsRenamed({"id": id_column, "url": url_column}))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_pages(read_table(spark, base, "pages"))
