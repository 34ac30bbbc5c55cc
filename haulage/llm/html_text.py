"""Extract the main text of web pages.

The standard library's parser streams a page's tags and text. They become lines, one for each block (heading,
paragraph, list item, cell, ...), each with its text, the tags in it and the containers it stands in. Text inside
elements that never hold the article (``SKIPPED``), or whose class or id marks them as such (``MARKS``), is left
out. A class or id never leaves out the page, its article, or an element around the article. Only readers' comments
and related texts, which can be articles too, stay out where they follow the page's own.

**Density** decides which of the remaining lines are the main text: characters for each tag of a line, smoothed over the
lines around it in the same element with a Gaussian. Lines from the page's mean on are dense.

- If most dense text stands in ``article`` elements, the main text is all that remains in those with a dense line. Short lines
  and headings so stay with the prose around them, and lists of teasers stay out.
- Elsewhere articles without a dense line are left out. The main text is what remains in ``main``, if that has dense text.
- Pages without either are judged by their outermost ``div`` elements, each whole: a line not
  more than half a standard deviation below the mean makes one content. So is all that stands between two such elements, and a
  heading right before the first.

Of an article's own ``header``, which may also hold a date or an author, only the headings belong to the text.

A null page is an empty one, and an empty page gives an empty text. Rows are independent, and repeated pages repeat.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.llm.texts import read_table

SKIPPED = frozenset("head script style template noscript nav header footer aside form button select textarea menu dialog "
                    "iframe object svg math canvas audio video".split())
#: Classes and ids, or their last words ("left-sidebar"), that mark menus, notices, adverts, comments and the like.
MARKS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer menu "
                  "modal nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsor "
                  "sponsored subscribe toolbar widget".split())
#: Last words that only say what form the marked thing has ("share-buttons").
FORMS = frozenset("area box buttons consent icons links list posts signup slot unit".split())
#: First words that tell what a page or an article has, not what the element is ("has-sidebar").
STATES = frozenset("has hide is no one show two with without".split())
#: The same as ``MARKS``, where they are the whole class or id: with more to it, they may mark the head of the article.
WHOLE_MARKS = frozenset(["header", "footer", "site-header", "site-footer", "page-header", "page-footer"])
#: Marks of elements that hold articles other than the page's.
OTHERS = frozenset(["comment", "comments", "related"])
BLOCKS = frozenset("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main "
                   "ol p pre section summary table tbody td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(["article", "main"])
UNMARKED = ARTICLE | {"html", "body"}

SMOOTHING_LINES = 1.5


class Line(NamedTuple):
    text: str
    tags: int
    within: tuple[int, ...]  # containers, from the outermost on
    article: int  # the outermost article element around it, or 0
    main: bool
    heading: bool
    marks: tuple[int, ...]


class Open(NamedTuple):
    """An element whose end has not come yet."""

    tag: str
    within: tuple[int, ...] = ()
    article: int = 0
    main: bool = False
    head: bool = False  # in the header of an article
    skipped: bool = False
    marks: tuple[int, ...] = ()  # the marked elements around it, and itself if it is one
    other: bool = False  # whether one of them holds articles other than the page's


class Lines(HTMLParser):
    """Collects a line for every block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.open = [Open("")]
        self.tags = self.elements = 0
        self.around_article: set[int] = set()
        self.article_seen = False

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            last = self.open[-1]
            if not last.head or last.tag in HEADINGS:
                self.lines.append(Line(text, self.tags, last.within, last.article, last.main, last.tag in HEADINGS, last.marks))
        self.parts, self.tags = [], 0

    def unmarked_lines(self) -> list[Line]:
        """The lines in no marked element, but for those around the article."""
        return [line for line in self.lines if self.around_article.issuperset(line.marks)]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        last = self.open[-1]
        if last.skipped:
            if tag not in VOID:
                self.open.append(last._replace(tag=tag))
            return
        if tag in BLOCKS:
            self.end_line()
            if tag == last.tag and tag in ("p", "li", "dt", "dd", "tr", "td", "th"):  # its end tag may be left out
                self.open.pop()
                last = self.open[-1]
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        self.elements += 1
        if tag in ARTICLE and not (last.other and self.article_seen):
            self.around_article.update(last.marks)
            self.article_seen |= tag == "article"
        found = set() if tag in UNMARKED else {mark for name, value in attrs if name in ("class", "id") and value for mark in marks(value)}
        head = tag == "header" and last.article > 0
        if found or tag in SKIPPED:
            self.end_line()
        self.open.append(Open(
            tag, (*last.within, self.elements) if tag == "div" else last.within, last.article or self.elements * (tag == "article"),
            last.main or tag == "main", last.head or head, tag in SKIPPED and not head,
            (*last.marks, self.elements) if found else last.marks, last.other or not OTHERS.isdisjoint(found)))

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag == tag:
                last = self.open[-1]
                if not last.skipped and (tag in BLOCKS or tag == "header" or last.marks != self.open[place - 1].marks):
                    self.end_line()
                del self.open[place:]
                break
        self.tags += 1

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skipped:
            self.parts.append(data)


def marks(value: str) -> set[str]:
    """What a class or id names other than the article, if anything."""
    found = set()
    for name in value.lower().split():
        words = re.findall("[a-z]+", name)
        if len(words) > 1 and words[-1] in FORMS:
            words.pop()
        if name in WHOLE_MARKS:
            found.add(name)
        elif words and words[-1] in MARKS and words[0] not in STATES:
            found.add(words[-1])
    return found


def smooth(values: np.ndarray, lines: float = SMOOTHING_LINES) -> np.ndarray:
    """Gaussian mean over neighbouring values; at the ends over those that exist."""
    reach = int(3 * lines)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / lines) ** 2)
    full = np.convolve(values, weights)[reach:reach + len(values)]
    return full / np.convolve(np.ones(len(values)), weights)[reach:reach + len(values)]


def densities(lines: list[Line]) -> np.ndarray:
    return smooth(np.array([len(line.text) / (line.tags + 1) for line in lines]))


def main_lines(lines: list[Line]) -> list[Line]:
    """The lines of the page's dense articles, or of its dense part where most dense text is in no article."""
    density = np.concatenate([densities(list(group)) for _, group in groupby(lines, lambda line: line.article)])
    dense = [line for line, value in zip(lines, density) if value >= density.mean()]
    articles = {line.article for line in dense if line.article}
    inside = sum(len(line.text) for line in dense if line.article)
    if articles and 2 * inside >= sum(len(line.text) for line in dense):
        return [line for line in lines if line.article in articles]
    lines = [line for line in lines if line.article in articles | {0}]
    if any(line.main for line in dense):
        return [line for line in lines if line.main]
    return lines[dense_part(lines)]


def dense_part(lines: list[Line]) -> slice:
    """The lines from the first dense container to the last, with the headings before them."""
    paths = [line.within for line in lines]
    shared = len(commonprefix([min(paths), max(paths)]))
    if shared and min(map(len, paths)) == shared:  # one container holds the page and has text of its own
        return slice(None)
    groups = [list(group) for _, group in groupby(lines, lambda line: line.within[shared:shared + 1])]
    density = [densities(group) for group in groups]
    every = np.concatenate(density)
    dense = np.repeat([x.max() >= every.mean() - every.std() / 2 for x in density], [len(x) for x in density]).nonzero()[0]
    first = int(dense[0])
    while first and lines[first - 1].heading:
        first -= 1
    return slice(first, int(dense[-1]) + 1)


def main_text(html: str | None) -> str:
    """The blocks of the main text, joined by line feeds."""
    page = Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = page.unmarked_lines()
    return "\n".join(line.text for line in main_lines(lines)) if lines else ""


def extract(html: Column) -> Column:
    """The main text of a page."""

    @F.arrow_udf("string")
    def extracted(column: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py()) for x in column], pa.string())

    return extracted(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """Every page's main text and its length in characters."""
    return (pages.select("page_id", "url", extract(F.col("html")).alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")))


def run_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    return page_texts(read_table(spark, folder, "pages"))
