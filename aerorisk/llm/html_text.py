"""Main text of web pages from flat text blocks.

A page is cut into blocks of text at its block-level tags. Each block is
described by its word count and link density, those of its neighbours, and the
kind of container around it; a decision tree says which blocks are content.
The tree is trained on the small labelled table below.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Comments, raw-text elements whole, tags, or text; a lone "<" is text.
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|[^<]+|<",
    re.S | re.I,
)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = frozenset("article aside body dialog div footer form header li main nav ol section table ul".split())

# What a container is, by its tag or by a name in its class, id or role.
# NAMED is boilerplate by name only, which an article inside may overrule.
CONTENT, NEUTRAL, BOILERPLATE, NAMED = 1, 0, -1, -2
TAG_ROLES = {"article": CONTENT, "main": CONTENT} | dict.fromkeys(("nav", "footer", "aside", "form", "dialog"), BOILERPLATE)

# A name counts as a whole: "site-footer" is a footer, but "has-sidebar" is not a sidebar.
PART = r"(?:ads?|advert\w*?|banner|breadcrumbs?|comments?|cookies?|disqus|footer|menu|nav[^\W_]*|newsletter|notice|popup|promo\w*?|related|replies|share|sidebar|social|sponsor\w*?|subscribe|widget)"
BESIDE = r"(?:area|article|bar|body|bottom|box|buttons?|entry|global|items?|links?|list|main|page|posts?|primary|secondary|site|top)"
NAMED_BOILERPLATE = re.compile(rf"(?<![^\s\"'])(?:{BESIDE}[_-]+)*{PART}(?:[_-]+(?:{PART}|{BESIDE}|\d+))*(?![^\s\"'])", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

# Labelled blocks of made-up pages: container role, words, linked words, and whether it is content.
# An empty row ends a page.
LABELLED = """
-1 6 6 0 / -1 3 3 0 / -1 12 0 0 / 1 8 0 1 / 1 64 2 1 / 1 1 0 1 / 1 120 0 1 / -1 9 1 0

0 5 5 0 / 0 4 4 0 / 0 9 0 1 / 0 80 3 1 / 0 45 0 1 / 0 6 6 0 / 0 7 6 0

-1 2 2 0 / 1 1 0 1 / 1 2 0 1 / 1 30 30 1 / -1 40 0 0 / -1 25 0 0

1 7 0 1 / 1 15 0 1 / -1 18 0 0 / 1 55 1 1 / -1 33 4 0 / -1 1 0 0

0 1 1 0 / 0 2 2 0 / 0 35 1 1 / 0 12 0 1 / 0 60 0 1 / -1 70 0 0 / -1 15 0 0

-1 14 0 0 / 0 22 0 1 / 0 90 5 1 / 0 3 3 0 / -1 5 0 0
"""


@dataclass
class Block:
    role: int
    text: str
    words: int
    linked: int


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order, white space made single and references decoded."""
    found: list[Block] = []
    open_tags: list[tuple[str, int]] = []
    parts: list[tuple[str, bool]] = []
    in_link = False

    def close() -> None:
        if parts:
            text = " ".join(html.unescape("".join(t for t, _ in parts)).split())
            if text:
                found.append(Block(max(open_tags[-1][1], BOILERPLATE) if open_tags else NEUTRAL, text, text.count(" ") + 1, sum(len(t.split()) for t, linked in parts if linked)))
            parts.clear()

    for token in TOKENS.finditer(page):
        tag = token["tag"]
        if tag is None:
            if token[0][0] != "<" or token[0] == "<":
                parts.append((token[0], in_link))
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not token["close"]
        if tag in INLINE:
            continue
        close()
        if tag not in CONTAINERS:
            continue
        if not token["close"]:
            open_tags.append((tag, role_of(tag, token["rest"], open_tags[-1][1] if open_tags else NEUTRAL)))
        elif any(tag == t for t, _ in open_tags):
            while open_tags.pop()[0] != tag:
                pass
    close()
    return found


def role_of(tag: str, attributes: str, outer: int) -> int:
    """Boilerplate stays so all the way down, except for an article in a container that only its name makes so.

    An article that is itself named so, such as a comment, stays with its container. A page's header is
    boilerplate, an article's is not.
    """
    if outer == BOILERPLATE:
        return BOILERPLATE
    named = any(NAMED_BOILERPLATE.search(m[1]) for m in NAMES.finditer(attributes))
    if tag in ("main", "article"):
        return NAMED if named and outer == NAMED else CONTENT
    if TAG_ROLES.get(tag) == BOILERPLATE:
        return BOILERPLATE
    if outer == NAMED or named and tag != "body":
        return NAMED
    return outer or BOILERPLATE if tag == "header" else outer


def features(page: list[tuple[int, int, int]]) -> np.ndarray:
    """Role, words and link density of each block, then words and density of the block before and after it."""
    role, words, linked = np.array(page, float).reshape(-1, 3).T
    own = np.stack([words, linked / np.maximum(words, 1)], axis=1)
    edge = np.zeros((1, 2))
    return np.hstack([role[:, None], own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])


@dataclass(frozen=True)
class Tree:
    """Rows up to ``limit`` in column ``column`` go to ``low``, others to ``high``; a leaf has only ``content``."""

    content: bool
    column: int = 0
    limit: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.low is None:
            return np.full(len(x), self.content)
        return np.where(x[:, self.column] <= self.limit, self.low.predict(x), self.high.predict(x))


def grow(x: np.ndarray, y: np.ndarray, depth: int = 4) -> Tree:
    """Split where the Gini impurity falls most; the first column wins ties."""
    share = y.mean()
    best = (2 * share * (1 - share) * len(y) - 1e-9, None, None)
    for column in range(x.shape[1]) if depth else ():
        values = np.unique(x[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, column] <= limit
            impurity = sum(2 * part.mean() * (1 - part.mean()) * len(part) for part in (y[low], y[~low]))
            if impurity < best[0] - 1e-9:
                best = impurity, column, limit
    _, column, limit = best
    if column is None:
        return Tree(bool(share >= 0.5))
    low = x[:, column] <= limit
    return Tree(bool(share >= 0.5), column, float(limit), grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1))


@cache
def trained_tree() -> Tree:
    pages = [[tuple(map(int, row.split())) for row in page.split("/")] for page in LABELLED.strip().split("\n\n")]
    x = np.vstack([features([row[:3] for row in page]) for page in pages])
    return grow(x, np.array([row[3] == 1 for page in pages for row in page]))


def main_text(page: str | None) -> str:
    """The content blocks, one a line; empty for a null or empty page."""
    found = blocks(page or "")
    if not found:
        return ""
    keep = trained_tree().predict(features([(b.role, b.words, b.linked) for b in found]))
    return "\n".join(b.text for b, kept in zip(found, keep, strict=True) if kept)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html), repeated rows included."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(page.as_py()) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())], ["page_id", "url", "text", "n_chars"]
            )

    return pages.select("page_id", "url", "html").mapInArrow(texts, "page_id long, url string, text string, n_chars long")
