"""The main text of a web page, from a stream of parser events and text-to-tag ratios.

The standard library's parser reports tags and text; block elements cut the text into
lines. Lines of menus, forms, adverts, comments and the like are left out by their element
or its labels, unless a form or labelled block (other than comments) has more text than all that
is unlabelled: some servers wrap whole pages in a form. Every other line has a ratio of characters to tags. The ratios are smoothed
along the page by a Gaussian, and regions (an article, or else the nearest section) whose
peak exceeds a threshold taken from the page's own ratios are the main text, as a whole, so
that short paragraphs between long ones stay. Headings right before such a region belong to it.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot thead "
    "tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
LEFT_OUT = frozenset(
    "aside button canvas dialog footer head iframe menu nav noscript object script select style svg template textarea "
    "title".split())
#: Names in a class, id or role that mark what isn't the article.
LABELS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer hidden masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promotion related replies search share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split())
#: Words that such a name may have besides ("left-sidebar"); any other word makes it another name ("no-sidebar").
PLACES = frozenset("area bar block bottom box container inner left list main outer page panel right section site top wrap wrapper".split())
_COMMENTS = frozenset("comment comments disqus replies".split())
_FORM = frozenset(("form",))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = frozenset(("article", "main"))
SECTIONS = frozenset(("section", "div", "td"))
SMOOTHING = 1.0


@lru_cache(maxsize=10_000)
def _labels(names: str) -> frozenset[str]:
    """The ``LABELS`` that a class, id or role consists of."""
    words = [frozenset(re.findall(r"[^\W\d_]+", name)) for name in names.lower().split()]
    return frozenset().union(*(name & LABELS for name in words if name <= LABELS | PLACES))


class Lines(HTMLParser):
    """Collects ``(text, tags, region, in an article, labelled block or 0, heading)`` for every line of the page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, bool, int, bool]] = []
        self.text: list[str] = []
        self.tags = self.regions = 0
        self.within: list[tuple[str, int]] = [("", 0)]
        self.article = 0
        self.left_out, self.depth, self.final = "", 0, False
        self.blocks = 0
        #: Labelled blocks around this place, as [number, tag, open elements of that tag]; only forms hold others.
        self.open: list[list] = []
        self.forms: set[int] = set()
        self.heading = False

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.within[-1][1], self.article > 0, self.open[-1][0] if self.open else 0,
                               self.heading))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        labels: set[str] = set()
        hidden = False
        for name, value in attrs:
            if name in ("class", "id", "role"):
                labels |= _labels(value or "")
            hidden |= name == "hidden" or name == "aria-hidden" and value == "true" or (
                name == "style" and "display:none" in (value or "").replace(" ", "").lower())
        if self.left_out:
            # an unclosed advert or menu doesn't swallow the article behind it
            if tag not in ARTICLES or self.final or labels:
                self.depth += tag == self.left_out and tag not in VOID
                return
            self.left_out = ""
        if tag in BLOCKS:
            self.end_line()
            self.heading = tag in HEADINGS
        elif tag == "br" or tag in ("td", "th"):
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in ("html", "body"):
            labels = set()
        is_block = tag in BLOCKS or tag in SECTIONS
        if tag in LEFT_OUT or hidden or labels and not is_block or labels & _COMMENTS or tag == "header" and not self.article:
            self.left_out, self.depth, self.final = tag, 1, bool(labels & _COMMENTS)
            return
        if self.open and tag in ARTICLES and not labels:
            self.open = []
        elif (labels or tag == "form") and (not self.open or labels and self.open[-1][0] in self.forms):
            self.end_line()
            self.blocks += 1
            self.open.append([self.blocks, tag, 1])
            if not labels:
                self.forms.add(self.blocks)
        elif self.open:
            self.open[-1][2] += tag == self.open[-1][1]
        if tag in ARTICLES:
            self.article += 1
            if self.article == 1:
                self.enter(tag)
        elif tag in SECTIONS and not self.article:
            self.enter(tag)

    def enter(self, tag: str) -> None:
        self.regions += 1
        self.within.append((tag, self.regions))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if self.left_out:
            self.depth -= tag == self.left_out
            if self.depth == 0 or tag == "body":
                self.left_out = ""
            return
        if tag in BLOCKS:
            self.end_line()
        self.heading = self.heading and tag not in BLOCKS
        if self.open:
            self.open[-1][2] -= tag == self.open[-1][1]
            if self.open[-1][2] == 0 or tag == "body":
                self.end_line()
                self.open = self.open[:-1] if tag != "body" else []
        if tag in ARTICLES and self.article:
            self.article -= 1
            if self.article:
                return
        if (tag in ARTICLES or tag in SECTIONS and not self.article) and any(t == tag for t, _ in self.within):
            while self.within.pop()[0] != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.left_out:
            self.text.append(data)


def _without_labelled(lines: list[tuple[str, int, int, bool, int, bool]], forms: set[int]) -> list[tuple[str, int, int, bool, bool]]:
    """The lines but for those of labelled blocks that have no more text than all unlabelled lines."""
    in_article = any(line[3] and not line[4] for line in lines)
    sizes: Counter[int] = Counter()
    for text, _, _, inside, block, _ in lines:
        if block or inside or not in_article:
            sizes[block] += len(text)
    # a form around the page's text is no label for it
    pages = {form for form in forms if sizes[form] > sizes[0]}
    size = sizes[0] + sum(sizes[form] for form in pages)
    kept, passed = [], 0
    for text, tags, region, inside, block, heading in lines:
        if block and block not in pages and sizes[block] <= size:
            passed += tags  # they stand before the next line
        else:
            kept.append((text, tags + passed, region, inside, heading))
            passed = 0
    return kept


def main_text(html: str | None) -> str:
    """The page's main text: one paragraph per block, with an empty line between them."""
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = _without_labelled(parser.lines, parser.forms)
    if not lines:
        return ""
    has_article = any(line[3] for line in lines)
    ratio = np.array([len(text) / max(1, tags) if inside or not has_article else 0.0 for text, tags, _, inside, _ in lines])
    reach = np.arange(-3, 4)
    weights = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    smooth = np.convolve(np.pad(ratio, 3, mode="edge"), weights / weights.sum(), mode="valid")
    region = np.array([line[2] for line in lines])
    peak = np.zeros(region.max() + 1)
    np.maximum.at(peak, region, np.where(ratio > 0, smooth, 0.0))
    # the spread of the ratios divides text from the rest; on a page without any spread all is text
    chosen = (peak >= min(smooth.std(), peak.max()))[region]
    for i in range(len(lines) - 2, -1, -1):
        chosen[i] |= lines[i][4] and chosen[i + 1]
    return "\n\n".join(line[0] for line, inside, r in zip(lines, chosen, ratio) if inside and r > 0)


def extracted(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page; a null or empty page has the empty text.

    A column that is called ``text_col`` already is replaced.
    """
    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn(text_col, text_of(F.coalesce(F.col(html_col), F.lit(""))))
