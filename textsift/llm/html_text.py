"""Extracts the main text of web pages by the density of text between tags.

A streaming parser turns a page into lines, one per block element, and counts
the tags and characters of each.  Their ratio is high in an article and low in
menus and link lists.  Gaussian smoothing carries short paragraphs along with
their long neighbours, and a threshold picks the dense lines.  The content
region is the article or main element around most of them, or else the
smallest element that holds them all.  Its lines are kept, but for parts that
announce themselves as something else: navigation, headers, footers, sidebars,
notices, adverts, forms and comments.  A name such as ``with-sidebar`` on an
element around the article itself announces nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.llm.tables import text_or_empty

SMOOTHING = 1.5
REGION_SHARE = 0.7
LEFT_SHARE = 0.05
LONG_LINE = 100
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var br wbr img".split()
)
ASIDE_TAGS = frozenset(
    "head nav header footer aside script style noscript template iframe object svg math canvas button select "
    "textarea dialog menu audio video title".split()
)
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer header masthead comment comments disqus reply replies respond cookie "
    "cookies consent gdpr notice notices alert popup modal newsletter subscribe signup login share sharing social "
    "related recommended pagination pager widget toolbar complementary contentinfo search".split()
)
# Words that say where or how an element is, not what it holds.
PLACE_NAMES = frozenset(
    "area bar block bottom box btn button buttons col container content custom fixed form global group html icon icons "
    "in inner item items left link links list main mobile outer page panel post posts primary right row secondary "
    "section site slot text title top unit up wrap wrapper articles".split()
)
REGION_TAGS = frozenset(["html", "body", "main", "article"])
CLOSED_BY_SAME = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
GROUPS = frozenset("ul ol dl table tbody thead tfoot select menu".split())
WORD = re.compile(r"[a-z]+")


def _is_named_aside(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    """Whether an element's names say that it is not part of the article.

    ``site-nav`` does, ``notice-periods`` is about something else.
    """
    if tag in REGION_TAGS:
        return False
    for name, value in attributes:
        if name in ("class", "id", "role"):
            for part in (value or "").lower().split():
                words = WORD.findall(part)
                if not ASIDE_NAMES.isdisjoint(words) and all(word in ASIDE_NAMES or word in PLACE_NAMES for word in words):
                    return True
    return False


def _is_aside(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    """Whether an element is hidden or of a kind that is never part of the article."""
    if tag in ASIDE_TAGS:
        return True
    if tag in REGION_TAGS or not attributes:
        return False
    for name, value in attributes:
        value = (value or "").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        elif name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return True
    return False


class Line(NamedTuple):
    text: str
    tags: int
    linked: int  # characters inside links
    element: int  # the innermost element around it


class PageLines(HTMLParser):
    """Collects a page's lines and the elements around them.

    Elements are numbered as they open, from 1, so element ``e`` holds those
    from ``e`` to ``last[e]``.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []
        self.open_tags: Counter[str] = Counter()
        self.asides = 0
        self.links = 0
        self.lines: list[Line] = []
        self.parent, self.last = [0], [0]
        self.semantic: set[int] = set()
        self.named_asides: set[int] = set()
        self.forms: set[int] = set()
        self.around_article: set[int] = set()
        self.open_named: list[int] = []
        self._start_line()

    def _start_line(self) -> None:
        self.text: list[str] = []
        self.tags, self.linked = 1, 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append(Line(text, self.tags, self.linked, self.open[-1][1] if self.open else 0))
        self._start_line()

    def _pop(self, at: int) -> None:
        for tag, number in self.open[at:]:
            self.asides -= number < 0
            self.open_tags[tag] -= 1
            self.last[abs(number)] = len(self.last) - 1
        while self.open_named and self.open_named[-1] >= abs(self.open[at][1]):
            self.open_named.pop()
        del self.open[at:]

    def _find(self, tags: set[str] | frozenset[str]) -> int:
        """Place of the innermost open element of these kinds within its list or table, or -1."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in tags:
                return at
            if self.open[at][0] in GROUPS:
                return -1
        return -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        inline = tag in INLINE
        if not inline:
            self._end_line()
            if self.open and self.open[-1][0] == "p":
                self._pop(len(self.open) - 1)
            if tag in CLOSED_BY_SAME and (at := self._find(CLOSED_BY_SAME[tag])) >= 0:
                self._pop(at)
        elif tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.links += 1
        aside = _is_aside(tag, attrs)
        named = not aside and (tag == "form" or bool(attrs) and _is_named_aside(tag, attrs))
        if named and inline:  # it shares its line with the text around it
            aside, named = True, False
        if tag in VOID or inline and not aside and not self.asides:
            return
        element = len(self.parent)
        self.parent.append(abs(self.open[-1][1]) if self.open else 0)
        self.last.append(element)
        if tag in ("article", "main"):
            self.semantic.add(element)
        if tag in ("article", "main", "h1") and not self.asides and self.open_named:
            if tag == "main":
                self.named_asides.difference_update(self.open_named)
            self.around_article.update(self.open_named)
            self.open_named = []
        if named:
            self.named_asides.add(element)
            self.open_named.append(element)
            if tag == "form":
                self.forms.add(element)
        self.open.append((tag, -element if aside else element))
        self.open_tags[tag] += 1
        self.asides += aside

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.links = max(0, self.links - 1)
        inline = tag in INLINE
        if not inline:
            self._end_line()
        for at in range(len(self.open) - 1, -1, -1) if self.open_tags[tag] else ():
            if self.open[at][0] == tag:
                self._pop(at)
                break
            if inline and self.open[at][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.asides:
            self.text.append(data)
            if self.links:
                self.linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_line()
        if self.open:
            self._pop(0)


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """``ratios`` under a Gaussian window, edges repeated."""
    reach = int(3 * SMOOTHING)
    window = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), window / window.sum(), mode="valid")


def summed(page: PageLines, lines: list[Line], values: Iterable[float]) -> list[float]:
    """For every element, the sum of the ``values`` of the lines in it; the whole page at 0."""
    sums = [0.0] * len(page.parent)
    for line, value in zip(lines, values):
        sums[line.element] += value
    for element in range(len(sums) - 1, 0, -1):
        sums[page.parent[element]] += sums[element]
    return sums


def without_asides(page: PageLines) -> list[Line]:
    """The page's lines outside forms and the elements that are named as asides.

    An element that holds most of the text is none if the article or its
    heading is in it too, or if next to nothing is left without it.  A form
    without any long line stays one.
    """
    asides = set(page.named_asides)
    if not asides:
        return page.lines
    plain = [max(0, len(line.text) - line.linked) for line in page.lines]
    inside = summed(page, page.lines, plain)
    own = [0] * len(page.parent)  # text in an element but in no aside further in
    for line, size in zip(page.lines, plain):
        own[line.element] += size
    for element in range(len(own) - 1, 0, -1):
        if element not in asides:
            own[page.parent[element]] += own[element]
    rest = own[0]
    for element in sorted(asides):  # from the outside in
        if 2 * inside[element] <= inside[0]:
            continue
        in_it = [line for line in page.lines if element <= line.element <= page.last[element]] if element in page.forms else []
        if in_it and element not in page.around_article and max(len(line.text) for line in in_it) < LONG_LINE:
            break
        if not (element in page.around_article and 2 * rest < inside[element] or rest < LEFT_SHARE * inside[element]):
            break
        asides.discard(element)
        rest += own[element]
    hidden = [False] * len(page.parent)
    for element in range(1, len(hidden)):
        hidden[element] = element in asides or hidden[page.parent[element]]
    return [line for line in page.lines if not hidden[line.element]]


def main_text(html: str) -> str:
    """The main text of one page, a line per block; empty if it has none."""
    page = PageLines()
    page.feed(html)
    page.close()
    lines = without_asides(page)
    if not lines:
        return ""
    sizes = np.array([len(line.text) for line in lines], dtype=float)
    density = smoothed((sizes - [line.linked for line in lines]).clip(0) / [line.tags for line in lines])
    dense = density >= min(density.std(), density.max())
    unlinked = np.array([2 * line.linked <= len(line.text) for line in lines])
    if (dense & unlinked).any():
        dense &= unlinked  # smoothing also lifts the menu entries next to an article
    weights = summed(page, lines, np.where(dense, sizes, 0).tolist())
    named = [element for element in page.semantic if weights[element] >= REGION_SHARE * weights[0]]
    if named:
        return "\n".join(line.text for line in lines if max(named) <= line.element <= page.last[max(named)])
    # The last element to open that holds all dense lines, and not only one line, is the innermost.
    blocks = summed(page, lines, [1] * len(lines))
    region = max(element for element, weight in enumerate(weights) if weight >= weights[0] and (not element or blocks[element] > 1))
    # Link lists before and after the article are menus; links among its paragraphs belong to it.
    places = np.flatnonzero(dense)
    beside = {page.parent[lines[at].element] for at in places.tolist()}
    kept = [
        line.text
        for at, line in enumerate(lines)
        if (not region or region <= line.element <= page.last[region])
        and (unlinked[at] or places[0] <= at <= places[-1] or page.parent[line.element] in beside)
    ]
    return "\n".join(kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages (page_id, url, html, ...)``.

    Null html counts as an empty page.  ``text`` is the empty string where a
    page has no main text, and ``n_chars`` counts its code points.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html) for html in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(text) for text in texts])

    chosen = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), text_or_empty("html"))
    return chosen.mapInPandas(run, "page_id bigint, url string, text string, n_chars bigint")
