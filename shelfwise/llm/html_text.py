"""Main text of web pages: flat text blocks, judged by a small decision tree.

A page is read once from front to back and cut into blocks at its block-level tags.  Each
block is described by its number of words and link density, those of its neighbours, and
where it stands: in an article, in page furniture by its tags, or in an element that its
class, id or role names as furniture (not one that only mentions some, like "has-sidebar").  A decision tree over these numbers, fitted on the labelled pages of
``html_examples``, says which blocks are main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.html_examples import EXAMPLES

#: Elements whose content is never text of the page.  Raw ones hold no tags and reach to the end of the page
#: if they are not closed; of the others only the tag is skipped then.
RAW = "script|style|title|textarea|iframe"
SILENT = "noscript|template|svg|select|button|object|math"
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
FURNITURE = frozenset("nav header footer aside form menu dialog".split())
FURNITURE_NAMES = frozenset("ad ads advert adverts advertisement advertising banner sponsored promo nav navbar navigation menu breadcrumb "
                            "breadcrumbs sidebar footer header masthead cookie cookies consent notice notices alert gdpr popup modal "
                            "newsletter subscribe signup login search comment comments reply replies discussion disqus respond social "
                            "share sharing related recommended widget toolbar pagination copyright legal complementary contentinfo".split())
#: What may follow a furniture word in the name of the furniture itself: "sidebar-left", "ad-slot".
NAME_ENDINGS = frozenset("left right top bottom inner outer main primary secondary area list wrapper wrap container box section block slot unit "
                         "bar row column links buttons items form panel".split())
#: Elements that hold the page or its text, whatever their class mentions.
HOLDERS = frozenset("html body main article".split())
#: Elements without content of their own; all that a head may hold is silent or void itself.
VOID = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
#: Elements that end where one of the same kind, or their parent, begins or ends.
OPEN_ENDED = frozenset("p li dt dd tr td th option".split())

_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|math)\b[^>]*/>|<({RAW})\b[^>]*+(?:>.*?(?:</\1\s*>|\Z)|\Z)|<({SILENT})\b[^>]*+>.*?</\2\s*>|<[!?][^>]*+(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|</?[a-zA-Z][^>]*+(?:>|\Z)""", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")

MEASURES = ["words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after",
            "in_article", "in_furniture", "furniture_name"]


@dataclass
class Block:
    """A stretch of text between block-level tags, and what is known of its place."""

    text: str
    words: int
    link_density: float
    in_article: bool
    in_furniture: bool
    furniture_name: bool


def names_furniture(attributes: str) -> bool:
    """Whether a class, id or role is the name of page furniture: a furniture word with its endings, or a compound that ends in one."""
    for value in _NAMED.findall(attributes):
        for name in "".join(value).split():
            parts = [part.lower() for part in _NAME_PARTS.findall(name)]
            while len(parts) > 1 and parts[-1] in NAME_ENDINGS:
                parts.pop()
            if parts and parts[-1] in FURNITURE_NAMES and not set(parts[:-1]) & {"has", "no", "with", "without", "hide", "show", "is", "not", "after", "before"}:
                return True
    return False


def blocks(html: str) -> list[Block]:
    """The non-empty text blocks of a page in reading order."""
    found: list[Block] = []
    opened: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]  # element, article, furniture, named
    parts: list[str] = []
    linked, in_link = 0, False

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            found.append(Block(text, words, min(1.0, linked / words), *opened[-1][1:]))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if in_link:
            linked += len(text.split())

    last = 0
    for match in _TAG.finditer(html):
        if match.start() > last:
            add(html[last:match.start()])
        last = match.end()
        name = (match[4] or "").lower()
        if name == "a":
            in_link = not match[3]
        elif name == "br":
            parts.append(" ")
        if not name or name in INLINE or name == "br":
            continue
        close()
        if match[3]:
            for depth in range(len(opened) - 1, 0, -1):
                if opened[depth][0] == name:
                    del opened[depth:]
                    break
        elif name not in VOID:
            if name in OPEN_ENDED and opened[-1][0] == name:
                opened.pop()
            _, article, furniture, named = opened[-1]
            inside = article or name in ("article", "main")
            opened.append((name, inside, furniture or name in FURNITURE and not (name == "header" and article), named or name not in HOLDERS and names_furniture(match[5])))
    if last < len(html):
        add(html[last:])
    close()
    return found


def measures(found: list[Block]) -> np.ndarray:
    """One row of MEASURES per block; a page has empty blocks before and after its own."""
    own = np.array([[0, 0], *[[b.words, b.link_density] for b in found], [0, 0]], float)
    place = np.array([[b.in_article, b.in_furniture, b.furniture_name] for b in found], float).reshape(-1, 3)
    return np.hstack([own[1:-1], own[:-2], own[2:], place])


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 8) -> tuple | float:
    """A decision tree by the Gini index: ``(measure, limit, up to it, above it)`` or the share of main text."""
    share = float(labels.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = (share * (1 - share) * len(labels) - 1e-9, None, None)
    for k in reversed(range(rows.shape[1])):  # of equal splits the one by place is the more general
        values = np.unique(rows[:, k])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, k] <= limit
            impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (labels[low], labels[~low]))
            if impurity < best[0] - 1e-9:
                best = (impurity, k, limit)
    _, k, limit = best
    if k is None:
        return share
    low = rows[:, k] <= limit
    return k, float(limit), grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1)


def fit_tree(examples: list[tuple[str, list[str]]] = EXAMPLES) -> tuple | float:
    """The tree for labelled pages: each a page and the texts of its main blocks."""
    pages = [(blocks(html), set(main)) for html, main in examples]
    return grow(np.vstack([measures(found) for found, _ in pages]),
                np.array([b.text in main for found, main in pages for b in found], float))


def main_text(html: str | None, tree: tuple | float) -> str:
    """The blocks that the tree takes for main text, parted by blank lines."""
    found = blocks(html or "")
    kept = []
    for block, row in zip(found, measures(found).tolist()):
        node = tree
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node >= 0.5:
            kept.append(block.text)
    return "\n\n".join(kept)


def with_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of every page; a NULL or empty page has an empty one."""
    tree = fit_tree()

    @F.pandas_udf("string")
    def text(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([main_text(page, tree) for page in part], dtype=object)

    return pages.withColumn(name, text(html))
