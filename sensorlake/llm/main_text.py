"""Main text of web pages by two passes over their blocks.

A page is cut into blocks of text.  The first pass decides blocks by where they stand
(menus, footers, adverts), their length, the share of stop words and the share of text
inside links.  Short blocks say too little for that; the second pass gives them the
label of the nearest decided block, looking inside the same article first.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.tables import read

# A tag ends before the next one begins, so that broken pages are read in one go, too.  Only
# a quoted value may hold a "<"; a quote without a partner is a character like others.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)
    ((?:[^<>"']|"[^"<]*"|'[^'<]*'|"[^"]*"(?=[\s/>])|'[^']*'(?=[\s/>])|["'])*+)>""", re.S | re.X)
# <svg/> is empty, but the slash in <a href=/> belongs to the value.
EMPTY = re.compile(r"""(?:^|[\s"'])/\s*$""")
BLOCK_TAGS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table
    tbody td tfoot th thead title tr ul""".split())
VOID_TAGS = set("area base br col embed hr img input link meta source track wbr".split())
# Their content is not text of the page.
OPAQUE_TAGS = set("script style noscript template textarea iframe object svg math canvas audio video select title".split())
# Without an end tag they go on to the end of the page.
CODE_TAGS = {"script", "style"}
BOILERPLATE_TAGS = set("nav footer aside form dialog menu button head".split())
ARTICLE_TAGS = {"article", "main"}
# Parts of class names, unless the first part says that the name only describes the page.
BOILERPLATE_WORDS = set("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer login menu modal nav navbar navigation newsletter notice popup promo related replies share sharing
    sidebar signup social sponsored subscribe widget""".split())
DESCRIBING = set("has no is with without hide show".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
STOP_WORDS = set("""
    a an and are as at be by for from in is it of on or that the this to was with
    au aux avec dans de des du elle en est et la le les ne par pas pour que qui sur un une
    als auf aus das dem den der die ein eine für im ist mit nicht sich und von zu
    al con del el ella es las lo los no para por se su una y
""".split())
WORD = re.compile(r"[^\W\d_]+")
LONG_CHARS = 70
STOP_SHARE = 0.1
LINK_SHARE = 0.5


def is_boilerplate_name(name: str) -> bool:
    parts = name.lower().replace("_", "-").split("-")
    return parts[0] not in DESCRIBING and not BOILERPLATE_WORDS.isdisjoint(parts)


@dataclass
class Block:
    text: str
    linked_chars: int
    article: int
    boilerplate: bool


@dataclass
class Page:
    """What is open at one point of a page, and the blocks before it."""
    blocks: list[Block] = field(default_factory=list)
    stack: list[tuple[str, bool, bool]] = field(default_factory=list)
    names: Counter[str] = field(default_factory=Counter)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    links: int = 0
    boilerplate: int = 0
    articles: int = 0
    article: int = 0

    def add(self, text: str) -> None:
        if text:
            self.parts.append(text)
            self.linked += len(text) if self.links else 0

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            self.blocks.append(Block(text, self.linked, self.article if self.articles else 0, self.boilerplate > 0))
        self.parts, self.linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        names = " ".join("".join(found) for found in NAMES.findall(attributes))
        useless = tag in BOILERPLATE_TAGS or tag == "header" and not self.articles or (
            tag not in ("html", "body", *ARTICLE_TAGS) and any(map(is_boilerplate_name, names.split())))
        article = tag in ARTICLE_TAGS
        self.stack.append((tag, useless, article))
        self.names[tag] += 1
        self.links += tag == "a"
        self.boilerplate += useless
        if article:
            self.article += not self.articles
            self.articles += 1

    def close(self, tag: str) -> None:
        if self.names[tag]:
            name = ""
            while name != tag:
                name, useless, article = self.stack.pop()
                self.names[name] -= 1
                self.links -= name == "a"
                self.boilerplate -= useless
                self.articles -= article


def blocks(page: str, named: bool = True) -> list[Block]:
    """The blocks of text of a page, in order, without scripts, styles and comments.
    ``named`` tells whether class names count."""
    state, at, endless = Page(), 0, set()
    while found := TAG.search(page, at):
        state.add(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag, closes = found[2].lower(), bool(found[1])
        if tag in BLOCK_TAGS:
            state.end_block()
        elif tag == "br":
            state.add(" ")
        if closes:
            state.close(tag)
        elif EMPTY.search(found[3]):
            continue
        elif tag in OPAQUE_TAGS:
            end = None if tag in endless else re.compile(f"</{tag}[^<>]*>", re.I).search(page, at)
            if end:
                at = end.end()
            elif tag in CODE_TAGS:
                at = len(page)
            else:
                endless.add(tag)
        elif tag not in VOID_TAGS:
            if tag in ("p", "li", "option") and state.stack and state.stack[-1][0] == tag:
                state.close(tag)
            state.open(tag, found[3] if named else "")
    state.add(page[at:])
    state.end_block()
    return state.blocks


def first_pass(block: Block) -> bool | None:
    """True for main text, False for the rest, None where the block is too short to tell."""
    if block.boilerplate:
        return False
    if block.linked_chars > LINK_SHARE * len(block.text):
        return None if block.article else False
    words = WORD.findall(block.text.lower())
    if len(block.text) >= LONG_CHARS and sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words):
        return True
    return None


def nearest(labels: list[bool | None]) -> list[int | None]:
    """For each place the distance to the nearest main text less that to the nearest
    other block; None if nothing is decided."""
    far = 2 * len(labels) + 1
    distance = {}
    for label in (True, False):
        steps = [0 if x is label else far for x in labels]
        for order in (range(1, len(steps)), range(len(steps) - 2, -1, -1)):
            for i in order:
                steps[i] = min(steps[i], steps[i - order.step] + 1)
        distance[label] = steps
    return [None if good >= far and bad >= far else good - bad for good, bad in zip(distance[True], distance[False])]


def second_pass(found: list[Block], labels: list[bool | None]) -> list[bool]:
    """Decides what the first pass left open.

    Inside an article the nearest decided blocks of that article count, and without any
    the block is kept; elsewhere those of the page, adverts and menus apart.
    """
    decided = list(labels)
    for article in {b.article for b in found}:
        own = [i for i, b in enumerate(found) if b.article == article and not b.boilerplate]
        for i, lead in zip(own, nearest([labels[i] for i in own])):
            if labels[i] is None:
                decided[i] = lead is None and (article > 0 or len(own) == len(found)) or lead is not None and lead <= 0
    return decided


def main_text(page: str) -> str:
    """The main text: its blocks in page order, joined by blank lines."""
    found = blocks(page)
    if any(b.article for b in found) and all(b.boilerplate for b in found):
        # An article, but nothing outside menus and adverts: the names mean something else.
        found = blocks(page, named=False)
    kept = second_pass(found, [first_pass(b) for b in found])
    return "\n\n".join(b.text for b, good in zip(found, kept) if good)


def extract(page: Column) -> Column:
    """Main text of whole pages; empty for null, empty and text-free pages."""

    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(html_text or "") for html_text in pages], dtype=object)

    return F.pandas_udf(texts, "string")(page)


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return read(spark, root, "pages").select("page_id", "url", extract(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
