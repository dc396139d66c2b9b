"""Main text of web pages by the text-to-tag ratio of their lines."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html.parser import HTMLParser
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.columns import map_batches

#: Elements that never hold article text.
LEFT_OUT = frozenset(
    "head script style noscript template svg math nav footer aside form button select textarea iframe object canvas "
    "audio video dialog menu".split()
)
#: Class names, ids and roles that mark what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar "
    "navigation breadcrumb breadcrumbs sidebar footer header masthead cookie cookies consent gdpr notice notices popup "
    "modal overlay newsletter subscribe subscription signup login search share sharing social related recommended "
    "trending comment comments reply replies disqus discussion widget toolbar pagination pager copyright disclaimer "
    "complementary contentinfo form hidden".split()
)
#: Of these, the ones that also count as a part of a name, such as ``ad-slot`` or ``commentList``.
PARTS = SURROUNDINGS - frozenset("header search share form hidden copyright discussion widget overlay promotion social".split())
#: Parts that make a name a statement about a page, such as ``has-sidebar`` or ``comments-open``.
STATES = frozenset("has with no without not is open closed enabled disabled".split())
#: Parts of the names of what readers write, which may be longer than the article.
READERS = frozenset("comment comments reply replies disqus".split())
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
MAIN = frozenset(("article", "main"))
#: Elements that hold text rather than other blocks. An id is a place to link to there.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre blockquote".split()) | INLINE
#: Elements whose beginning ends an open paragraph.
BLOCKS = frozenset(
    "address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
#: Open elements that the beginning of a sibling ends, unless one of LISTS lies between.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}
LISTS = ("ul", "ol", "menu", "dir", "dl", "table")
#: Weights of a line and its two neighbours on either side: a Gaussian with a deviation of one line.
KERNEL = np.exp(-np.arange(-2, 3) ** 2 / 2)


@lru_cache(maxsize=10_000)
def marks(names: str) -> int:
    """Whether class names, an id or a role mark surroundings (1) or what readers write (2), or neither (0)."""
    found = 0
    for name in names.split():
        parts = {p.lower() for p in NAME_PART.findall(name)}
        if name.lower() in SURROUNDINGS or not PARTS.isdisjoint(parts) and STATES.isdisjoint(parts):
            found = max(found, 1 if READERS.isdisjoint(parts) else 2)
    return found


class _Line(NamedTuple):
    text: str
    tags: int
    region: int  # number of the article that holds it, or 0
    within: tuple[int, ...]  # the elements that hold it, from the outermost
    linked: bool  # all of it is links
    title: bool


class _Lines(HTMLParser):
    """Collects the lines from the parser's events, leaving surroundings out.

    What a marked element holds is collected too. Inside an article it is dropped at the element's
    end; elsewhere it is noted in ``asides``, as the element may turn out to hold the article.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.asides: list[tuple[int, int]] = []  # first line of each, and the one after its last
        self.parts: list[str] = []
        self.tags = 0
        self.open: list[str] = []
        self.numbers: list[int] = []  # of the open elements
        self.begun = 0
        self.unlinked = 0  # characters of the line outside links
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.left_out = -1  # place of the open element that is left out, or -1
        self.marked: list[tuple[int, int, int, int, int]] = []  # place, lines, tags and regions before it, kind of mark
        self.main: list[int] = []
        self.regions = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            region = self.main[0] if self.main else 0
            within = () if region else tuple(n for n, tag in zip(self.numbers, self.open) if tag not in LEAVES)
            self.lines.append(_Line(text, self.tags, region, within, not self.unlinked, bool(self.places["h1"])))
            self.tags = 0
        self.parts.clear()
        self.unlinked = 0

    def end_from(self, place: int) -> bool:
        """End the open elements from ``place`` on; true if the first of them was a surrounding one."""
        dropped = self.left_out == place
        if self.left_out >= place:
            self.left_out = -1
        while self.marked and self.marked[-1][0] >= place:
            first, lines, tags, regions, kind = self.marked.pop()
            if kind == 2 or self.main[:regions]:
                self.parts.clear()
                del self.lines[lines:]
            else:
                self.end_line()
                self.asides.append((lines, len(self.lines)))
            self.tags = tags
            del self.main[regions:]
            dropped |= first == place
        while len(self.open) > place:
            self.places[self.open.pop()].pop()
            self.numbers.pop()
        return dropped

    def _last(self, tags: tuple[str, ...]) -> int:
        return max((self.places[t][-1] for t in tags if self.places[t]), default=-1)

    def _end_optional(self, tag: str) -> None:
        """End the paragraph or sibling that ``tag`` ends without an end tag."""
        if tag in BLOCKS and (place := self._last(("p",))) > self.left_out:
            self.end_from(place)
        if tag in SIBLINGS and (place := self._last(SIBLINGS[tag])) > max(self.left_out, self._last(LISTS)):
            self.end_from(place)

    def _mark(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        found = int(tag == "form")
        for name, value in attrs:
            if name in ("class", "role") or name == "id" and tag not in LEAVES:
                found = max(found, marks(value or ""))
            elif name == "hidden" or name == "style" and "display:none" in (value or "").replace(" ", ""):
                found = 2
        return found

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_optional(tag)
        if self.left_out >= 0:
            if tag in MAIN and self.open[self.left_out] in ("nav", "header", "head"):  # the end tag is missing
                self.end_from(self.left_out)
            else:
                if tag not in VOID:
                    self._begin(tag)
                return
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if tag in VOID:
            return
        nested = bool(self.places["article"])  # such as a reader's comment
        if tag in MAIN and not nested:
            self.marked.clear()
        self._begin(tag)
        if tag in LEFT_OUT and tag != "form" or tag == "header" and not self.main:
            self.end_line()
            self.left_out = len(self.open) - 1
            return
        if tag not in ("html", "body") and (nested or tag not in MAIN) and (kind := self._mark(tag, attrs)):
            self.end_line()
            self.marked.append((len(self.open) - 1, len(self.lines), self.tags, len(self.main), kind))
        if tag in MAIN:
            self.regions += 1
            self.main.append(self.regions)

    def _begin(self, tag: str) -> None:
        self.places[tag].append(len(self.open))
        self.open.append(tag)
        self.begun += 1
        self.numbers.append(self.begun)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        hidden = self.left_out >= 0
        if (place := self._last((tag,))) >= 0:
            if not hidden and tag not in INLINE:
                self.end_line()
            if self.end_from(place):
                return
        if self.left_out >= 0:
            return
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if tag in MAIN and self.main:
            self.main.pop()

    def handle_data(self, data: str) -> None:
        if self.left_out < 0:
            self.parts.append(data)
            if not self.places["a"]:
                self.unlinked += len(data.strip())


def main_text(html: str) -> str:
    """The article in ``html``: its blocks in page order, joined by a space; empty if there is none.

    The ratio of characters to tags is taken for each line, smoothed over its neighbours
    and split at the threshold between the two clusters of lines, the dense and the sparse.
    A marked-up article that has a dense line is taken whole, with its short lines. On a page
    without one, the innermost element that holds all dense lines is, but for lines of mere links
    before the first and after the last, and so is a title before it.

    Elements that a class, id or role marks as surroundings are left out, unless they hold the article
    or, on a page without one, more than half of the text; what is marked inside an article is left out with the
    articles in it, such as comments.
    """
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    parser.end_from(0)
    lines = _without_asides(parser.lines, parser.asides)
    if not lines:
        return ""
    ratio = np.array([len(line.text) / max(1, line.tags) for line in lines])
    weight = np.convolve(np.ones(len(ratio)), KERNEL)[2:-2]
    smooth = np.convolve(ratio, KERNEL)[2:-2] / weight
    threshold = smooth.mean()
    for _ in range(20):  # the middle between the means of the two clusters
        low, high = smooth[smooth < threshold], smooth[smooth >= threshold]
        if not len(low) or not len(high):
            break
        threshold = (low.mean() + high.mean()) / 2
    dense = np.flatnonzero(smooth >= min(threshold, smooth.max()))
    if chosen := {lines[i].region for i in dense} - {0}:
        return " ".join(line.text for line in lines if line.region in chosen)
    holder = commonprefix([lines[i].within for i in dense])
    kept = []
    for i, line in enumerate(lines):
        inside = line.within[: len(holder)] == holder and not line.linked
        if dense[0] <= i <= dense[-1] or inside or line.title and i < dense[0]:
            kept.append(line.text)
    return " ".join(kept)


def _without_asides(lines: list[_Line], asides: list[tuple[int, int]]) -> list[_Line]:
    """``lines`` without those of marked elements, unless there is no article and one holds more than half of the text."""
    if not asides:
        return lines
    ends = np.cumsum([0] + [len(line.text) for line in lines])
    kept = np.ones(len(lines), bool)
    known = any(line.region for line in lines)
    for first, last in asides:
        if known or 2 * (ends[last] - ends[first]) <= ends[-1]:
            kept[first:last] = False
    return [line for line, keep in zip(lines, kept) if keep]


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; see ``main_text``.

    A null or empty page has an empty text. Broken markup is read as far as it goes, repeated
    rows are each returned, and other columns are left out.
    """
    rows = pages.selectExpr("page_id", "url", "coalesce(html, '') AS html")

    def make(batch):
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        return {
            "page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts, "n_chars": list(map(len, texts))
        }

    return map_batches(rows, make, "page_id long, url string, text string, n_chars long")
