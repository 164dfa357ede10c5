"""Extracts the main text of web pages.

The standard library's parser streams tags and text.  Every block (paragraph,
heading, list item, ...) makes one line with a text-to-tag ratio.  The ratios
are smoothed with a Gaussian over neighbouring lines, and lines above a
threshold seed the content.  Lines belong to regions, the elements that hold
them; a region with enough text in seeding lines is content as a whole, so
short paragraphs between long ones stay.  So is every other region that does not
consist of links, as articles may lie in several sections of any length; next to
an <article> or <main> only further ones count, or regions of similar length.

Menus, footers, forms and the like never take part.  Elements that only their
class, id or role calls an advert, a comment, a widget and so on are judged when
the page has ended: such a name may also stand on the article itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seqlab.llm.textarrays import slices, utf8

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp small "
                    "span strike strong sub sup time tt u var wbr".split())
#: Elements whose text is never content.
_ASIDE = frozenset("head title script style noscript template nav footer aside form button select option textarea input label dialog iframe "
                   "object svg canvas audio video menu".split())
_MAIN = frozenset(("article", "main"))
_REGION = frozenset("article main section div body td".split())
#: Words of class, id and role that mark elements round the article; "no-sidebar" and the like describe the page instead.
_NAME = r"(?:^|\s|(?<!\bno)(?<!\bhas)(?<!\bwith)[_-])(?:{})(?:$|[\s_-])"
_ASIDE_NAMES = re.compile(_NAME.format(
    r"ads?|advert\w*|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|pagination|popup|promo|repl(?:y|ies)|sidebar|sponsor\w*|subscribe"), re.I)
#: Words that stand on parts of articles as well: these elements count as aside only if short or made of links.
_DOUBTFUL_NAMES = re.compile(_NAME.format(r"banner|form|header|notices?|related|search|share|sharing|social|toolbar|widget"), re.I)
_SHORT = 200
_OPEN_TAG = re.compile("</?[A-Za-z]")
_CLOSED_BY_BLOCK = frozenset(("p",))
_CLOSED_BY_SAME = frozenset("li dt dd tr td th option p".split())


@dataclass
class Line:
    text: str
    tags: int
    region: int
    links: int  # characters in links
    suspect: int


@dataclass
class Suspect:
    """An element that its names call aside."""

    doubtful: bool
    within: int  # the suspect round it
    chars: int = 0
    links: int = 0
    title: bool = False


class _Lines(HTMLParser):
    """Collects the lines of a page outside unwanted elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, bool, int, bool, int, int]] = []  # name, unwanted, region, inside main content, suspect, element
        self.names: Counter[str] = Counter()  # of open elements
        self.text: list[str] = []
        self.tags = self.links = 0
        self.in_link = False
        self.suspects = [Suspect(True, 0)]  # suspect 0 is the page
        self.extents = [[0, 0]]  # first line of each element and the one after its last; element 0 is the page
        self.parents = [0]  # of each element
        self.regions = [0]  # the element of each
        self.main: set[int] = set()  # regions that are main content by name

    def _state(self) -> tuple[bool, int, bool, int]:
        return self.open[-1][1:5] if self.open else (False, 0, False, 0)

    def _close(self) -> str:
        name, *_, element = self.open.pop()
        self.names[name] -= 1
        self.extents[element][1] = len(self.lines)
        return name

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            _, region, _, suspect = self._state()
            self.lines.append(Line(text, self.tags, region, min(self.links, len(text)), suspect))
            self.tags = 0
        self.text.clear()
        self.links = 0

    def end_page(self) -> None:
        self.end_line()
        while self.open:
            self._close()
        self.extents[0][1] = len(self.lines)

    def around(self, region: int) -> list[int]:
        """The lines of the nearest element that holds more than the region."""
        element = self.regions[region]
        own = self.extents[element]
        while element and self.extents[element] == own:
            element = self.parents[element]
        return self.extents[element]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in _INLINE:
            if tag == "br":
                self.text.append(" ")
            self.in_link |= tag == "a"
            if tag not in ("label",):
                return
        self.end_line()
        if self.open and (self.open[-1][0] in _CLOSED_BY_BLOCK or tag == self.open[-1][0] and tag in _CLOSED_BY_SAME):
            self._close()
        if tag in _VOID:
            return
        unwanted, region, inside, suspect = self._state()
        if tag not in ("html", "body"):
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            unwanted = unwanted or tag in _ASIDE or tag == "header" and not inside or any(k == "hidden" for k, _ in attrs)
            aside = bool(_ASIDE_NAMES.search(names))
            if (tag not in _MAIN or inside) and (aside or _DOUBTFUL_NAMES.search(names)):
                self.suspects.append(Suspect(not aside, suspect))
                suspect = len(self.suspects) - 1
        if tag == "h1" and not unwanted:
            self.suspects[suspect].title = True
        if tag not in ("html", "body"):
            if tag in _REGION and not inside:
                region = len(self.regions)
                self.regions.append(len(self.extents))
                if tag in _MAIN:
                    self.main.add(region)
        self.parents.append(self.open[-1][4] if self.open else 0)
        self.open.append((tag, unwanted, region, inside or tag in _MAIN, suspect, len(self.extents)))
        self.extents.append([len(self.lines), 0])
        self.names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE and tag != "label":
            self.in_link &= tag != "a"
            return
        self.end_line()
        while self.names[tag] and self._close() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self.text.append(data)
            self.links += len(data) * self.in_link

    def drop_asides(self) -> None:
        """Take out the lines of suspects, but for those that prove to be the article or a part of it.

        That is one with the page's only heading, and one without which nothing
        would be left; one with a doubtful name also if it is long and no list of links,
        or holds most of the text.
        """
        for line in self.lines:
            self.suspects[line.suspect].chars += len(line.text)
            self.suspects[line.suspect].links += line.links
        titled, own = self.suspects[0].title, self.suspects[0].chars
        for suspect in reversed(self.suspects[1:]):  # those within come after the one round them
            around = self.suspects[suspect.within]
            around.chars, around.links, around.title = around.chars + suspect.chars, around.links + suspect.links, around.title or suspect.title
        page = self.suspects[0]
        dropped = [False]
        for suspect in self.suspects[1:]:
            most = 2 * suspect.chars > page.chars
            part = suspect.title and not titled or most and not own and not page.title or suspect.doubtful and (
                most or suspect.chars >= _SHORT and 3 * suspect.links < suspect.chars)
            dropped.append(dropped[suspect.within] or not part)
        before = [0]
        for line in self.lines:
            before.append(before[-1] + (not dropped[line.suspect]))
        self.lines = [line for line in self.lines if not dropped[line.suspect]]
        self.extents = [[before[a], before[b]] for a, b in self.extents]


def smoothed_ratios(lines: list[Line], sigma: float = 1.0) -> np.ndarray:
    """Characters per tag of each line, blurred over its neighbours."""
    ratios = np.array([len(x.text) / max(1, x.tags) for x in lines], float)
    reach = np.arange(-int(3 * sigma), int(3 * sigma) + 1)
    weights = np.exp(-reach**2 / (2 * sigma**2))
    sums = np.convolve(ratios, weights)[int(3 * sigma):][:len(ratios)]
    return sums / np.convolve(np.ones(len(ratios)), weights)[int(3 * sigma):][:len(ratios)]


def extract(html: str) -> str:
    """The content lines of one page in order, joined by line ends."""
    parser = _Lines()
    parser.feed(html)
    if html.rfind("<!--") > html.rfind("-->"):
        parser.feed("<!---->")  # a comment left open reaches to the end of the page
    if _OPEN_TAG.match(parser.rawdata):
        parser.reset()  # the page ends inside a tag, which is no text
    parser.close()
    parser.end_page()
    parser.drop_asides()
    if not parser.lines:
        return ""
    ratios = smoothed_ratios(parser.lines)
    threshold = min(ratios.std(), ratios.max())
    seeding, whole, links = Counter(), Counter(), Counter()
    for line, ratio in zip(parser.lines, ratios, strict=True):
        whole[line.region] += len(line.text)
        links[line.region] += line.links
        seeding[line.region] += len(line.text) * bool(ratio >= threshold)
    largest = max(whole.values())
    chosen = {r for r in whole if 2 * seeding[r] >= whole[r] and 4 * whole[r] >= largest} or {max(whole, key=lambda r: (whole[r], -r))}
    main = chosen & parser.main
    beside = np.zeros(len(parser.lines) + 1, int)  # how many more elements round chosen regions begin than end at each line
    for region in main:
        first, end = parser.around(region)
        beside[first] += 1
        beside[end] -= 1
    return "\n".join(x.text for x, held in zip(parser.lines, np.cumsum(beside[:-1]), strict=True)
                     if x.region in chosen or (held or 2 * links[x.region] < whole[x.region]) and (not main or x.region in parser.main))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url and ``text``, which is empty for null or empty pages and pages without content.

    Repeated rows each give a row.
    """
    frame = pages.select(id_col, url_col, html_col)
    schema = frame.drop(html_col).schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = utf8(batch.column(2))
            for a, b in slices(offsets):
                rows = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], pa.array([extract(h or "") for h in rows.column(2).to_pylist()], pa.string())], names=schema.names)

    return frame.mapInArrow(run, schema)
