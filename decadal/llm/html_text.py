"""Extract the main text of web pages by the density of text between tags.

A page is read as a stream of parser events and cut into lines at block
elements. For each line the ratio of text to tags is taken and smoothed over its
neighbours with a Gaussian; lines that reach a share of what is usual for the
page's text are dense. Density decides wherever the page itself doesn't say what
an element is:

* Elements that are never main text (menus, forms, footers) go, and so do elements
  that are named for what surrounds an article, like ``comments`` or ``share-buttons``.
* A name that merely holds such a word, like ``has-comments`` or ``share-price``, is a
  hint. The element goes only if it is mostly links, or lies outside the page's
  regions (article, main, section) and has no dense line.
* Lines of nothing but links go unless they are dense or lie in a region, so that
  menus go on pages that mark neither menus nor articles.

All other lines are main text, however short.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from decadal.llm.text_arrays import schema_with

# Elements that are never main text.
_SKIPPED = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu".split()
)
# Elements that end a line. A line break or an inline element does not.
_BLOCKS = frozenset(
    "address article blockquote body dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_REGIONS = frozenset("article main section".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in a class, id or role that mark what surrounds an article.
_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted related replies respond search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
# Words that may stand beside these without changing what the element is.
_PARTS = frozenset(
    "area bar block blocks body box button buttons card cards column container content group icons inner item items left link links list panel "
    "post posts right row section slot stories story text thread top bottom unit wrap wrapper form site page main the".split()
)
_WORDS = regex.compile(r"[A-Za-z]+")
# Where a tag begins.
_TAG = regex.compile(r"<[A-Za-z/!?]")
# Open elements beyond this depth are read as if they were not nested.
MAX_DEPTH = 512

SMOOTHING_LINES = 1.0
THRESHOLD = 0.5


# Elements without a needed end tag: what a start tag ends, and the elements beyond which it ends nothing.
_LISTS = frozenset("ul ol menu dl table td th article main section aside nav form blockquote".split())
_TABLE = frozenset(["table"])
_GROUPS = frozenset("tbody thead tfoot".split())
_ENDS = (
    {"li": (frozenset(["li"]), _LISTS)}
    | dict.fromkeys(("dt", "dd"), (frozenset(["dt", "dd"]), _LISTS))
    | dict.fromkeys(("td", "th"), (frozenset(["td", "th"]), _TABLE | {"tr"}))
    | {"tr": (frozenset(["tr"]), _TABLE)}
    | dict.fromkeys(_GROUPS, (_GROUPS | {"tr"}, _TABLE))
)
_PARAGRAPH = frozenset(["p"])
_CELLS = frozenset("table td th caption button object template".split())
_ENDS_PARAGRAPH = (_BLOCKS | {"nav", "aside", "footer", "form", "menu", "dialog"}) - _GROUPS - {"td", "th", "tr"}
_ALL_BLOCKS = _BLOCKS | _ENDS_PARAGRAPH


@dataclass(slots=True)
class _Element:
    """An open element; ``before`` is what had been read when a marked one began, to which its end goes back.

    ``hint`` numbers the outermost element around it whose name may mark it, 0 if there is none.
    """

    tag: str
    region: int
    hint: int
    before: tuple[int, list[str], int, bool] | None = None


class Line(NamedTuple):
    """A line outside the skipped elements; ``links`` if all its text is linked."""

    region: int
    hint: int
    text: str
    tags: int
    links: bool


class _Lines(HTMLParser):
    """Collects the lines of a page.

    A marked element is read like any other and dropped at its end, unless it
    turned out to be a wrapper around the page's article or main element.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._text: list[str] = []
        self._tags = 0
        self._in_link = False
        self._links = True
        self._open: list[_Element] = []
        # place of the open element that is never main text
        self._skipping: int | None = None
        self._regions = 0
        self._hints = 0
        # open elements by tag, and those beyond the greatest depth, which aren't listed
        self._count: Counter[str] = Counter()
        self._unlisted: Counter[str] = Counter()

    def _within(self) -> tuple[int, int]:
        """The region and hint that what follows lies in."""
        return (self._open[-1].region, self._open[-1].hint) if self._open else (0, 0)

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append(Line(*self._within(), text, self._tags, self._links))
            self._tags = 0
        self._text = []
        self._links = True

    def _end_nearest(self, tags: frozenset[str], beyond: frozenset[str]) -> None:
        """End the innermost open element of ``tags`` with all in it, but none around an element of ``beyond``."""
        if not any(self._count[tag] for tag in tags):
            return
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i].tag in tags:
                self._end_from(i)
                return
            if self._open[i].tag in beyond:
                return

    def _end_from(self, place: int) -> None:
        before = next((element.before for element in self._open[place:] if element.before), None)
        if before:
            count, self._text, self._tags, self._links = before
            del self.lines[count:]
        if self._skipping is not None and self._skipping >= place:
            self._skipping = None
        for element in self._open[place:]:
            self._count[element.tag] -= 1
        del self._open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _ALL_BLOCKS and self._skipping is None:
            self._end_line()
        if tag == "body":
            self._end_nearest(frozenset(["head"]), frozenset())
        if tag in _ENDS:
            self._end_nearest(*_ENDS[tag])
        if tag in _ENDS_PARAGRAPH:
            self._end_nearest(_PARAGRAPH, _CELLS)
        if tag in _VOID:
            self._tags += self._skipping is None
            if tag == "br" and self._skipping is None:
                self._text.append(" ")
            return
        element = _Element(tag, *self._within())
        if self._skipping is None:
            self._tags += 1
            # a linked title is no menu
            self._links &= tag not in _HEADINGS
            self._in_link |= tag == "a"
            marked, hinted = self._marked(tag, attrs)
            if tag in _SKIPPED or (tag == "header" and not element.region):
                self._skipping = len(self._open)
            elif tag in ("article", "main"):
                if not marked and not any(outer.tag in ("article", "main") for outer in self._open):
                    for outer in self._open:
                        outer.before = None
            elif marked and tag not in ("html", "body"):
                element.before = (len(self.lines), self._text.copy(), self._tags - 1, self._links)
            if tag in _REGIONS and not element.region:
                self._regions += 1
                element.region = self._regions
            if hinted and not element.hint:
                self._hints += 1
                element.hint = self._hints
        if len(self._open) < MAX_DEPTH or self._skipping == len(self._open):
            self._open.append(element)
            self._count[tag] += 1
        else:
            self._unlisted[tag] += 1

    @staticmethod
    def _marked(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
        """Whether an element is named for what surrounds an article, and whether a name of it hints at that."""
        hinted = False
        for name, value in attrs:
            if name == "hidden" or (name == "aria-hidden" and value == "true"):
                return True, False
            if name not in ("class", "id", "role") or tag in _HEADINGS:
                continue
            for token in (value or "").lower().split():
                words = _WORDS.findall(token)
                if not _MARKS.isdisjoint(words):
                    if all(word in _MARKS or word in _PARTS for word in words):
                        return True, False
                    hinted = True
        return False, hinted and tag not in ("html", "body")

    def handle_endtag(self, tag: str) -> None:
        if self._skipping is None:
            self._tags += 1
            self._in_link &= tag != "a"
            if tag in _ALL_BLOCKS:
                self._end_line()
        if self._unlisted[tag]:
            self._unlisted[tag] -= 1
            return
        if tag == "li":
            beyond = _LISTS
        elif tag in _GROUPS or tag in ("table", "tr", "td", "th"):
            beyond = _TABLE
        else:
            beyond = _CELLS if tag in _ALL_BLOCKS else _ALL_BLOCKS
        self._end_nearest(frozenset([tag]), beyond)

    def handle_data(self, data: str) -> None:
        if self._skipping is None:
            self._text.append(data)
            # separators between links don't count
            self._links &= self._in_link or not any(map(str.isalnum, data))

    def close(self) -> None:
        super().close()
        self._end_line()
        self._end_from(0)


def dense_lines(lines: list[Line]) -> np.ndarray:
    """Which lines have a smoothed text-to-tag ratio above a share of what is usual for the page.

    Usual is the ratio that half of the page's characters reach, so that many
    short lines don't lower it. Higher ratios count as usual, so that one long
    paragraph doesn't lift the menu beside it.
    """
    lengths = np.array([len(line.text) for line in lines])
    ratios = lengths / np.maximum(1, [line.tags for line in lines])
    order = np.argsort(ratios)
    usual = ratios[order][np.searchsorted(np.cumsum(lengths[order]), lengths.sum() / 2)]
    reach = np.arange(-2, 3)
    kernel = np.exp(-(reach**2) / (2 * SMOOTHING_LINES**2))
    weights = np.convolve(np.ones(len(ratios)), kernel)[2:-2]
    smooth = np.convolve(np.minimum(ratios, usual), kernel)[2:-2] / weights
    return smooth >= THRESHOLD * usual


def _surroundings(lines: list[Line], dense: np.ndarray) -> set[int]:
    """The hints that hold: elements of mostly links, and those outside all regions without a dense line."""
    linked, total, kept = Counter(), Counter(), {0}
    for line, is_dense in zip(lines, dense):
        total[line.hint] += len(line.text)
        linked[line.hint] += len(line.text) * line.links
        if line.region or is_dense:
            kept.add(line.hint)
    return {hint for hint in total if hint and (hint not in kept or 2 * linked[hint] > total[hint])}


def _whole_tags(html: str) -> str:
    """The page without a tag that breaks off at its end, which would be read as text again and again."""
    begin = _TAG.search(html, html.rfind(">") + 1)
    return html[: begin.start()] if begin else html


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by line feeds; empty if there is none."""
    page = _Lines()
    page.feed(_whole_tags(html or ""))
    page.close()
    if not page.lines:
        return ""
    dense = dense_lines(page.lines)
    dropped = _surroundings(page.lines, dense)
    return "\n".join(
        line.text for line, is_dense in zip(page.lines, dense) if line.hint not in dropped and (line.region or is_dense or not line.links)
    )


def add_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace a page's HTML by ``text``, its main text, and ``n_chars``, the text's characters.

    Character references are decoded and white space within a block becomes one
    space. Null, empty and text-free pages have an empty text. A page that
    breaks off keeps its text up to there. Columns named ``text`` or ``n_chars``
    are replaced.
    """
    pages = pages.drop(*{"text", "n_chars"} - {html_col})
    at = pages.columns.index(html_col)
    rest = pages.drop(html_col)
    schema = schema_with(rest, "text string, n_chars long")

    def extract(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = [main_text(html.as_py()) for html in part.column(at)]
            others = [column for i, column in enumerate(part.columns) if i != at]
            arrays = [pa.array(texts, pa.string()), pa.array([len(text) for text in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays([*others, *arrays], schema.names)

    return pages.mapInArrow(extract, schema)
