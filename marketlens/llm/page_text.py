"""Main text of web pages, by classifying their text blocks.

A page is read as a flat list of text blocks. Each block is described by its word count and
link density, those of the blocks before and after it, and the kind of element around it. A
decision tree trained on the labelled blocks below tells article text from the rest.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.decision_tree import Tree, grow_tree

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|title|textarea|select|iframe|object|button)\b"
    r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?:>(?:(?<=/>)|.*?(?:</(?P=raw)\s*>|\Z))|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"(?<![^\s\"'/])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

# Elements that begin a new text block.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An element that closes an open one of the same family, as page authors leave out end tags.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
FURNITURE = frozenset("nav header footer aside form menu dialog fieldset".split())
# Words in class, id or role that name the parts around an article.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer footer form header login menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promotion related replies reply search share sharing sidebar signup social sponsor "
    "sponsored subscribe subscription toolbar".split()
)
# Names that only count alone, and beginnings that turn a name into a remark on the layout.
WHOLE_NAMES = frozenset(["widget"])
LAYOUT_PREFIXES = frozenset("has no not with without".split())
COMMENT_NAMES = frozenset("comment comments replies reply".split())

FEATURES = ("words", "link_density", "words_before", "density_before", "words_after", "density_after",
            "in_furniture", "in_article", "heading")
# Blocks of invented pages, in the order of FEATURES, and whether they belong to the article.
LABELLED_BLOCKS = (
    # An <article> element: paragraphs of any length, headings, quotes and lists with some links.
    (45, 0.00, 7, 0.0, 60, 0.0, 0, 1, 0, 1), (1, 0.00, 40, 0.0, 30, 0.0, 0, 1, 0, 1), (3, 0.00, 1, 0.0, 2, 0.0, 0, 1, 0, 1),
    (7, 0.00, 12, 0.0, 50, 0.0, 0, 1, 1, 1), (1, 0.00, 9, 0.0, 4, 0.0, 0, 1, 1, 1), (25, 0.20, 30, 0.0, 8, 0.0, 0, 1, 0, 1),
    (5, 0.40, 30, 0.0, 40, 0.1, 0, 1, 0, 1), (6, 0.00, 1, 1.0, 1, 0.0, 0, 1, 1, 1), (2, 0.00, 2, 0.0, 9, 0.0, 0, 1, 0, 1),
    (4, 1.00, 22, 0.0, 35, 0.0, 0, 1, 0, 1), (120, 0.05, 3, 0.0, 9, 0.0, 0, 1, 0, 1), (1, 0.00, 1, 0.0, 9, 0.2, 0, 1, 0, 1),
    (8, 0.00, 8, 0.0, 1, 0.0, 0, 1, 0, 1), (1, 0.00, 10, 0.0, 1, 0.0, 0, 1, 1, 1), (37, 0.00, 17, 0.0, 1, 0.0, 0, 1, 0, 1),
    (25, 0.00, 35, 0.0, 1, 0.0, 0, 1, 0, 1), (2, 0.00, 45, 0.0, 0, 0.0, 0, 1, 0, 1), (60, 0.00, 70, 0.0, 0, 0.0, 0, 1, 0, 1),
    (30, 0.00, 25, 0.0, 4, 1.0, 0, 1, 0, 1), (5, 0.00, 60, 0.0, 3, 1.0, 0, 1, 0, 1), (1, 0.00, 3, 0.0, 2, 1.0, 0, 1, 0, 1),
    (9, 0.30, 6, 0.0, 2, 1.0, 0, 1, 0, 1), (12, 0.00, 2, 1.0, 5, 1.0, 0, 1, 0, 1), (3, 0.00, 0, 0.0, 1, 0.0, 0, 1, 1, 1),
    # Lists of links inside an article, such as its sources, belong to it.
    (4, 1.00, 5, 1.0, 6, 1.0, 0, 1, 0, 1), (3, 1.00, 4, 1.0, 3, 1.0, 0, 1, 0, 1), (1, 1.00, 1, 1.0, 1, 1.0, 0, 1, 0, 1),
    # Menus, adverts, notices, forms, sidebars, footers and comments, marked as such.
    (1, 1.00, 1, 1.0, 1, 1.0, 1, 0, 0, 0), (2, 1.00, 0, 0.0, 1, 1.0, 1, 0, 0, 0), (10, 0.00, 1, 1.0, 8, 0.0, 1, 0, 0, 0),
    (9, 0.00, 40, 0.0, 0, 0.0, 1, 0, 0, 0), (60, 0.00, 5, 0.0, 30, 0.0, 1, 0, 0, 0), (35, 0.00, 2, 0.0, 3, 0.0, 1, 0, 0, 0),
    (5, 0.00, 20, 0.0, 30, 0.0, 1, 0, 1, 0), (12, 0.10, 60, 0.0, 15, 0.0, 1, 1, 0, 0), (40, 0.00, 4, 0.0, 25, 0.0, 1, 1, 0, 0),
    (3, 0.00, 2, 0.0, 50, 0.0, 1, 1, 0, 0), (4, 1.00, 30, 0.0, 4, 1.0, 1, 1, 0, 0), (1, 0.00, 9, 0.0, 0, 0.0, 1, 1, 0, 0),
    # Pages that mark nothing: long blocks with few links, and short ones among them.
    (50, 0.00, 8, 0.0, 70, 0.0, 0, 0, 0, 1), (80, 0.10, 60, 0.0, 55, 0.0, 0, 0, 0, 1), (30, 0.00, 40, 0.0, 3, 0.5, 0, 0, 0, 1),
    (22, 0.05, 3, 1.0, 40, 0.0, 0, 0, 0, 1), (6, 0.00, 2, 1.0, 45, 0.0, 0, 0, 1, 1), (8, 0.00, 35, 0.0, 40, 0.0, 0, 0, 1, 1),
    (4, 0.00, 50, 0.0, 60, 0.0, 0, 0, 0, 1), (9, 0.00, 40, 0.0, 35, 0.1, 0, 0, 0, 1), (16, 0.00, 25, 0.0, 30, 0.0, 0, 0, 0, 1),
    (5, 0.00, 1, 1.0, 30, 0.0, 0, 0, 1, 1), (18, 0.00, 6, 0.0, 20, 0.0, 0, 0, 0, 1), (3, 0.00, 30, 0.0, 28, 0.0, 0, 0, 0, 1),
    (35, 0.00, 50, 0.0, 2, 1.0, 0, 0, 0, 1), (45, 0.05, 30, 0.0, 0, 0.0, 0, 0, 0, 1), (28, 0.00, 2, 1.0, 3, 1.0, 0, 0, 0, 1),
    (19, 0.00, 18, 0.0, 6, 0.0, 0, 0, 0, 1), (17, 0.00, 2, 1.0, 2, 0.0, 0, 0, 0, 1), (19, 0.00, 2, 0.0, 2, 1.0, 0, 0, 0, 1),
    (15, 0.00, 20, 0.0, 9, 0.0, 0, 0, 0, 1), (14, 0.10, 16, 0.0, 1, 1.0, 0, 0, 0, 1), (2, 0.00, 18, 0.0, 19, 0.0, 0, 0, 0, 1),
    (20, 0.00, 1, 0.0, 5, 0.0, 0, 0, 0, 1), (13, 0.00, 1, 1.0, 17, 0.0, 0, 0, 0, 1), (26, 0.20, 3, 0.0, 8, 0.5, 0, 0, 0, 1),
    # The same pages' menus, labels and imprints.
    (1, 1.00, 1, 1.0, 2, 1.0, 0, 0, 0, 0), (3, 1.00, 40, 0.0, 2, 1.0, 0, 0, 0, 0), (5, 0.80, 3, 1.0, 4, 0.9, 0, 0, 0, 0),
    (4, 0.00, 2, 1.0, 3, 1.0, 0, 0, 0, 0), (6, 0.00, 50, 0.0, 0, 0.0, 0, 0, 0, 0), (2, 0.00, 3, 0.0, 1, 0.0, 0, 0, 0, 0),
    (20, 0.90, 30, 0.0, 4, 1.0, 0, 0, 0, 0), (40, 0.80, 3, 1.0, 30, 0.9, 0, 0, 0, 0), (3, 0.00, 5, 1.0, 2, 1.0, 0, 0, 1, 0),
    (7, 0.50, 4, 1.0, 5, 0.5, 0, 0, 0, 0), (8, 0.00, 3, 1.0, 2, 1.0, 0, 0, 0, 0), (2, 0.00, 0, 0.0, 1, 1.0, 0, 0, 0, 0),
)


@dataclass
class Block:
    text: str
    words: int
    links: int
    part: int  # innermost marked part of the page, -1 outside of all
    article: bool
    heading: bool
    furniture: bool = False


@dataclass
class Part:
    """An element that looks like page furniture by its tag or name."""

    parent: int
    comments: bool
    words: int = 0  # plain words inside
    article_words: int = 0  # those of them in articles


def _furniture_names(attributes: str) -> set[str]:
    """Words in class, id and role that name furniture."""
    found: set[str] = set()
    if "=" in attributes:
        for m in _NAMES.finditer(attributes):
            for name in (m[1] or m[2] or m[3] or "").lower().split():
                words = _WORD.findall(name)
                if name in WHOLE_NAMES or words and words[0] not in LAYOUT_PREFIXES:
                    found.update(w for w in words if w in FURNITURE_NAMES or name in WHOLE_NAMES)
    return found


def _mark_furniture(blocks: list[Block], parts: list[Part]) -> None:
    """Set ``furniture`` on blocks inside marked parts, unless a part holds most of the content.

    Whole pages stand in forms, and wrappers are named after the sidebar beside their text. So a
    part with over half of the page's plain words in articles, or of all plain words if there
    is no article, is taken for a wrapper. Reader comments never are, however long.
    """
    for part in parts:
        part.comments = part.comments or part.parent >= 0 and parts[part.parent].comments
    plain = article = 0
    for b in blocks:
        own = b.words - min(b.links, b.words)
        if b.part >= 0:
            parts[b.part].words += own
            parts[b.part].article_words += own * b.article
        if b.part < 0 or not parts[b.part].comments:
            plain += own
            article += own * b.article
    for part in reversed(parts):
        if part.parent >= 0:
            parts[part.parent].words += part.words
            parts[part.parent].article_words += part.article_words
    marked: list[bool] = []
    for part in parts:
        wrapper = 2 * part.article_words > article if article else 2 * part.words > plain
        marked.append(part.comments or not wrapper or part.parent >= 0 and marked[part.parent])
    for b in blocks:
        b.furniture = b.part >= 0 and marked[b.part]


def text_blocks(page: str) -> list[Block]:
    """The page's text between block elements, without markup, scripts and styles."""
    blocks: list[Block] = []
    marks: list[Part] = []
    open_elements: list[tuple[str, int, bool]] = []  # tag, innermost marked part, inside an article
    parts: list[str] = []
    links, in_link, heading, at = 0, False, False, 0

    def finish() -> None:
        nonlocal links
        text = " ".join("".join(parts).split())
        if text:
            _, part, article = open_elements[-1] if open_elements else ("", -1, False)
            blocks.append(Block(text, text.count(" ") + 1, links, part, article, heading))
        parts.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        if text:
            text = html.unescape(text)
            parts.append(text)
            links += len(text.split()) if in_link else 0

    for mark in _MARKUP.finditer(page):
        add(page[at : mark.start()])
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif tag == "a":
            in_link = not mark["close"]
        if tag in BLOCKS:
            finish()
        if mark["close"]:
            depth = next((k for k in range(len(open_elements) - 1, -1, -1) if open_elements[k][0] == tag), None)
            if depth is not None:
                if tag not in BLOCKS and open_elements[-1][1] >= 0:
                    finish()
                del open_elements[depth:]
            heading = heading and tag not in HEADINGS
            continue
        if tag in EMPTY:
            continue
        names = _furniture_names(mark["attributes"])
        if tag not in BLOCKS and not names:
            continue
        closes = SIBLINGS.get(tag, {"p"}) | {"p"}
        while tag in BLOCKS and open_elements and open_elements[-1][0] in closes:
            open_elements.pop()
        _, part, article = open_elements[-1] if open_elements else ("", -1, False)
        # A header inside an article holds its headline.
        headline = article and (tag == "header" or tag in HEADINGS)
        if (names or tag in FURNITURE) and tag not in ("body", "html") and not headline:
            marks.append(Part(part, bool(names & COMMENT_NAMES)))
            part = len(marks) - 1
        if tag not in BLOCKS:
            finish()
        open_elements.append((tag, part, article or tag in ("article", "main")))
        heading = tag in HEADINGS or heading and tag not in BLOCKS
    add(page[at:])
    finish()
    _mark_furniture(blocks, marks)
    return blocks


def _features(blocks: list[Block]) -> np.ndarray:
    own = np.array([(b.words, min(1.0, b.links / b.words)) for b in blocks])
    around = np.zeros((len(blocks) + 2, 2))
    around[1:-1] = own
    marks = np.array([(b.furniture, b.article, b.heading) for b in blocks], dtype=float)
    return np.hstack([own, around[:-2], around[2:], marks])


@lru_cache(1)
def block_classifier() -> Tree:
    """The tree for ``LABELLED_BLOCKS``."""
    table = np.array(LABELLED_BLOCKS, dtype=float)
    return grow_tree(table[:, :-1], table[:, -1])


def main_text(page: str | None) -> str:
    """Article blocks in page order, joined by line breaks; empty if there are none."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    kept = block_classifier().predict(_features(blocks)) >= 0.5
    return "\n".join(b.text for b, k in zip(blocks, kept, strict=True) if k)


def extract_text(pages: DataFrame, markup: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in place of its markup.

    Null and empty pages, and pages without an article, give empty texts. Other columns and
    all rows stay; a column named like ``text`` is replaced.
    """

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in column.to_pylist()], pa.string())

    return pages.withColumn(text, extract(F.col(f"`{markup}`"))).drop(*({markup} - {text}))
