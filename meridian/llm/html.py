"""Main text of web pages by line-block distribution.

Markup is stripped into lines, one for each block element.  Text lengths are summed
over sliding windows of lines; a surge from nothing opens a stretch of text and a dive
back to nothing closes it.  The article is the stretch with the most text, and every other
one that holds at least ``LEAST_SHARE`` of that.

Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are left
out beforehand, so they tear no article apart.  On pages that mark their article or main
part, everything outside it counts as empty lines, and all stretches inside stay.  On other
pages blocks made of links count as empty, unless the text before and after them lies in
one element.  A paragraph or list item is judged with its neighbours, so one that is mostly
a link stays.

A class name says less than a tag: headings and headers of an article stay whatever their
name, and so does a form with much text for each of its fields.  Where nothing else is
left, parts stay that only their name or a form around them speaks against.

Null, empty and text-free pages give an empty text; cut-off pages give what they hold.
Other columns stay as they are, and repeated rows get equal results.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.sources.tables import read_table

WINDOW_LINES, LEAST_SHARE = 3, 0.1
FIELD_CHARACTERS = 200  # a form with more text than this for each field is more than a form
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
PARAGRAPHS = frozenset("p li dt dd h1 h2 h3 h4 h5 h6 blockquote".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol dl".split())
ARTICLE = frozenset(["article", "main"])
NO_ARTICLE = ("boilerplate", "named", "form", "link")  # what no article lies in
IN_HEAD = frozenset("base link meta title style script noscript template".split())
UNREAD = frozenset("head title script style noscript template iframe object svg math canvas audio video".split())
FIELDS = frozenset("input button select textarea".split())
BOILERPLATE = frozenset("nav footer aside button select textarea dialog menu".split())
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar".split())
# Class and id names of page parts that are not the article, and what may follow them.
PART_END = (r"(?:[-_]?(?:area|bar|block|body|box|btn|button|buttons|column|container|content|footer|form|group|header|icons?|inner|items?|"
            r"left|links?|list|main|modal|overlay|panel|popup|right|row|section|slot|text|title|top|bottom|unit|widget|wrap|wrapper|\d+))*")
PART_START = r"(?:(?:site|page|top|main|global|left|right|bottom|user|reader)[-_]?)?"
HEADER_NAME = re.compile(f"{PART_START}(?:header|masthead){PART_END}", re.IGNORECASE)
BOILERPLATE_NAME = re.compile(
    PART_START + r"(?:nav|navbar|navigation|menu|breadcrumbs?|footer|side-?bar|ads?|adverts?|advertisement|adsense|"
    r"sponsor(?:ed)?|promo|banner|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|comments?|disqus|replies|"
    r"share|sharing|social|related|recommended|newsletter|subscribe|subscription|signup|login|search|pagination|"
    r"pager|widget|toolbar|skip-?link)" + PART_END, re.IGNORECASE)


class Element(NamedTuple):
    """An open element: ``section`` and ``group`` number the innermost element around its children, without and with lists."""

    tag: str = ""
    kind: str = ""
    section: int = 0
    group: int = 0
    flow: int = 0  # section that its own lines belong to
    block: int = 0  # group that its own lines are judged with, 0 if each stands alone


class Line(NamedTuple):
    text: str
    linked: int
    article: bool
    boilerplate: bool
    named: bool  # only a name speaks against it
    form: int  # number of the form around it, 0 if none
    flow: int
    block: int


class LineReader(HTMLParser):
    """Collects the lines of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[Element] = []
        self.elements = 0
        self.parts: list[str] = []
        self.linked = 0
        self.counts = dict.fromkeys(("article", "unread", "boilerplate", "named", "form", "link"), 0)
        self.forms = [[0, 0]]  # characters and fields of each form; the first entry stands for none

    def _kind(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        if tag in UNREAD:
            return "unread"
        if tag in ARTICLE:
            return "article"
        if tag == "a":
            return "link"
        if tag == "body":
            return ""
        if tag == "form":
            return "form"
        values = dict(attrs)
        names = f"{values.get('class') or ''} {values.get('id') or ''}".split()
        if (tag in BOILERPLATE or tag == "header" and not self.counts["article"] or "hidden" in values
                or values.get("aria-hidden") == "true" or values.get("role") in BOILERPLATE_ROLES
                or "display:none" in (values.get("style") or "").replace(" ", "")):
            return "boilerplate"
        headed = self.counts["article"] and tag in HEADINGS
        if not headed and any(map(BOILERPLATE_NAME.fullmatch, names)) or not self.counts["article"] and any(map(HEADER_NAME.fullmatch, names)):
            return "named"
        return ""

    def _end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            around = self.open[-1] if self.open else Element()
            form = len(self.forms) - 1 if self.counts["form"] else 0
            self.forms[form][0] += len(text)
            self.lines.append(Line(text, self.linked, self.counts["article"] > 0, self.counts["boilerplate"] > 0,
                                   self.counts["named"] > 0, form, around.flow, around.block or -len(self.lines) - 1))
        self.parts, self.linked = [], 0

    def _element(self, tag: str, kind: str) -> Element:
        around = self.open[-1] if self.open else Element()
        if tag in INLINE:
            return around._replace(tag=tag, kind=kind)
        if tag in PARAGRAPHS:
            return Element(tag, kind, around.section, around.group, around.section, around.group)
        self.elements += 1
        return Element(tag, kind, around.section if tag in LISTS else self.elements, self.elements, around.section)

    def _leave_head(self, tag: str = "") -> None:
        """Close a head without an end tag once something stands in it that belongs to the body."""
        if tag == "body" or self.open and self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close_to(next((i for i, e in enumerate(self.open) if e.tag == "head"), len(self.open)))

    def _close_to(self, depth: int) -> None:
        for element in self.open[depth:]:
            if element.kind:
                self.counts[element.kind] -= 1
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and tag != "br":
            self._end_line()
        self._leave_head(tag)
        if tag == "br":
            self.parts.append(" ")
        if tag in FIELDS and self.counts["form"] and ("type", "hidden") not in attrs:
            self.forms[-1][1] += 1
        if tag in VOID:
            return
        if tag in ARTICLE and not self.counts["article"] and any(self.counts[kind] for kind in NO_ARTICLE):
            # An article never lies in an advert or a menu: the element around it was left unclosed.
            self._close_to(next(i for i, e in enumerate(self.open) if e.kind in NO_ARTICLE))
        kind = self._kind(tag, attrs)
        if kind == "form":
            self.forms.append([0, 0])
        if kind:
            self.counts[kind] += 1
        self.open.append(self._element(tag, kind))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag == tag:
                self._close_to(depth)
                return
            if tag in INLINE and self.open[depth].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._leave_head()
        if not self.counts["unread"]:
            self.parts.append(data)
            if self.counts["link"]:
                self.linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def stretches(lengths: np.ndarray, window: int = WINDOW_LINES, least_share: float = LEAST_SHARE) -> list[slice]:
    """Lines between each surge and the next dive, where they hold this share of the longest stretch's characters."""
    if not lengths.any():
        return []
    total = np.concatenate([np.zeros(1, "i8"), np.cumsum(lengths), np.full(window, lengths.sum())])
    filled = np.concatenate([[False], total[window:] - total[:-window] > 0, [False]])
    surges, dives = np.flatnonzero(~filled[:-1] & filled[1:]), np.flatnonzero(filled[:-1] & ~filled[1:])
    held = total[dives] - total[surges]
    return [slice(a, b) for a, b, n in zip(surges, dives, held, strict=True) if n >= least_share * held.max()]


def outside_links(lines: list[Line]) -> list[str]:
    """The texts of the lines; blocks made of links are empty lines, or left out between lines of one element."""
    surplus: dict[int, int] = {}
    for line in lines:
        surplus[line.block] = surplus.get(line.block, 0) + 2 * line.linked - len(line.text)
    texts, skipped, flow = [], 0, None
    for line in lines:
        if surplus[line.block] > 0:
            skipped += 1
            continue
        if line.flow != flow:
            texts += [""] * skipped
        texts.append(line.text)
        skipped, flow = 0, line.flow
    return texts


def article_text(lines: list[Line], window: int) -> str:
    marked = any(line.article for line in lines)
    texts = [line.text if line.article else "" for line in lines] if marked else outside_links(lines)
    found = stretches(np.array([len(text) for text in texts], "i8"), window, 0 if marked else LEAST_SHARE)
    return "\n".join(text for stretch in found for text in texts[stretch] if text)


def main_text(html: str | None, window: int = WINDOW_LINES) -> str:
    reader = LineReader()
    reader.feed(html or "")
    reader.close()
    marked = any(line.article for line in reader.lines)
    # Beside a marked article, boilerplate is as empty as anything else; inside it tears nothing apart.
    lines = [line._replace(text="") if marked and not line.article else line for line in reader.lines
             if not (line.boilerplate and (line.article or not marked))]
    forms = [number > 0 and characters < FIELD_CHARACTERS * max(fields, 1) for number, (characters, fields) in enumerate(reader.forms)]
    sure = [line for line in lines if not (line.named or forms[line.form]) or marked and not line.article]
    return article_text(sure, window) or article_text(lines, window)


def extracted(html: Column) -> Column:
    """The main text of each page as a column."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(F.coalesce(html, F.lit("")))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Article text of every page."""
    pages = read_table(spark, base, "pages").select("page_id", "url", extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
