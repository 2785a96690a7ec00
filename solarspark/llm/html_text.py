"""Main text of web pages from parser events and the density of text among tags."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
#: Elements whose content is never part of an article.
FURNITURE = frozenset("nav footer aside script style noscript template head title button select textarea svg iframe object dialog menu".split())
#: The same by the names in a class, id or role. A name counts if all its parts are such words or say where or in what
#: they stand: "site-footer" and "cookie-banner" do, "no-sidebar" and "has-banner" tell of the page and don't.
FURNITURE_WORD = (r"(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|newsletter|subscribe|sidebar|menu|nav|navbar|"
                  r"navigation|breadcrumbs?|comments?|replies|disqus|share|sharing|social|related|popup|modal|footer|masthead)")
PLACE_WORD = (r"(?:site|page|post|article|blog|main|global|primary|secondary|top|bottom|left|right|sticky|mobile|desktop|area|section|container|wrapper|wrap|"
              r"box|block|bar|list|item|items|links?|icons?|buttons?|posts|articles|stories|thread|form|widgets?|slot|unit|inner|outer|\d+)")
FURNITURE_NAME = re.compile(rf"(?<!\S)(?:{PLACE_WORD}[_-]+)*{FURNITURE_WORD}(?:[_-]+(?:{FURNITURE_WORD}|{PLACE_WORD}))*(?!\S)", re.I)
#: Names on these speak of the whole page or article.
WHOLE = frozenset("html body main article".split())
REGION = frozenset("article main".split())
#: An open element of these ends where the next one starts, unless one of the elements named here lies between.
CLOSED_WITHIN = {"li": "ul ol", "dt": "dl", "dd": "dl", "tr": "table", "td": "table tr", "th": "table tr", "option": "select",
                 "p": "ul ol li dl dd table td th div section article main body"}
#: A form that holds one of these may be wrapped around the whole page.
STRUCTURE = frozenset("p h1 h2 h3 section article main".split())


@dataclass
class Element:
    tag: str
    number: int = 0
    article: int = 0  # number of the outermost article or main element around it, if any
    part: int = 0  # number of the outermost container around it
    form: int = 0
    link: bool = False
    skip: bool = False


@dataclass
class Block:
    """A line of text: the elements it belongs to, the tags since the last one, and its characters within links."""
    element: Element
    text: str
    tags: int
    linked: int


class Blocks(HTMLParser):
    """Collects the page's blocks of text from parser events."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("")]
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.tags = self.count = self.linked = 0
        self.structured: set[int] = set()

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(Block(self.open[-1], text, self.tags, self.linked))
            self.tags = 0
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self._end_block()
        if tag in VOID:
            return
        if tag in CLOSED_WITHIN:
            self._close(tag, CLOSED_WITHIN[tag].split())
        around = self.open[-1]
        self.count += 1
        skip = around.skip or tag in FURNITURE or (tag == "header" and not around.article) or any(
            k == "hidden" or v and k in ("class", "id", "role") and tag not in WHOLE and FURNITURE_NAME.search(v) for k, v in attrs)
        if tag in STRUCTURE:
            self.structured.add(around.form)
        self.open.append(Element(tag, self.count, around.article or (self.count if tag in REGION else 0),
                                 around.part or (self.count if tag not in INLINE and tag not in ("html", "body", "form") else 0),
                                 around.form or (self.count if tag == "form" else 0), around.link or tag == "a", skip))

    def _close(self, tag: str, within: Sequence[str] = ()) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skip:
            self.text.append(data)
            self.linked += len(data) * self.open[-1].link


def dense(blocks: list[Block], spread: float = 1.0) -> np.ndarray:
    """Which blocks stand out by their smoothed text-to-tag ratio.

    Ratios are smoothed by a Gaussian over neighbouring blocks; those of at least one standard
    deviation (of all blocks) form the content cluster, and the densest block always does.
    """
    ratio = np.array([len(b.text) / max(1, b.tags) for b in blocks])
    reach = int(3 * spread)
    kernel = np.exp(-(np.arange(-reach, reach + 1) ** 2) / (2 * spread**2))
    smooth = np.convolve(np.pad(ratio, reach, mode="edge"), kernel / kernel.sum(), "valid")
    return smooth >= min(smooth.std(), smooth.max())


def content(blocks: list[Block]) -> list[Block]:
    """The blocks of the regions that the dense ones choose, short ones included.

    Where dense blocks lie in articles, the one with the most dense text is the region. Elsewhere it is the
    page, without those of its parts that have no dense block and are links for the most part.
    """
    weight: dict[int, int] = defaultdict(int)
    parts, chars, linked = set(), defaultdict(int), defaultdict(int)
    for b, is_dense in zip(blocks, dense(blocks)):
        chars[b.element.part] += len(b.text)
        linked[b.element.part] += b.linked
        if is_dense:
            weight[b.element.article] += len(b.text)
            parts.add(b.element.part)
    articles = {a: n for a, n in weight.items() if a}
    if articles:
        best = max(articles, key=articles.__getitem__)
        return [b for b in blocks if b.element.article == best]
    return [b for b in blocks if b.element.part in parts or 2 * linked[b.element.part] <= chars[b.element.part]]


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    inside: dict[int, int] = defaultdict(int)
    for b in parser.blocks:
        inside[b.element.form] += len(b.text)
    # A form with most of the text and the page's structure is wrapped around the page; others are furniture.
    wraps = {f for f, n in inside.items() if not f or f in parser.structured and 2 * n > sum(inside.values())}
    blocks = [b for b in parser.blocks if b.element.form in wraps]
    return "\n".join(b.text for b in content(blocks)) if blocks else ""


@F.pandas_udf(StringType())
def _main_text(html: pd.Series) -> pd.Series:
    return html.map(main_text, na_action=None)


def extract_text(pages: DataFrame, html: str = "html", to: str = "text") -> DataFrame:
    """``pages`` with the main text of each page instead of its source.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
    comments are left out; of the rest, all blocks of the region dense in text stay, however
    short. A null or empty page, or one without text, gives an empty text. Repeated rows all stay, and an empty table
    gives no rows.
    """
    return pages.select(*(c for c in pages.columns if c not in (html, to)), _main_text(F.col(html)).alias(to))
