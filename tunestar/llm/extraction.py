"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks: runs of text between block-level tags.  A naive
Bayes classifier gives each block the log odds of being content; they become
its capacities to the two terminals.  Edges between neighbouring blocks, and
stronger ones between blocks of the same parent element, make it costly to
label them differently.  The minimum cut is the cheapest labelling of the whole
page, so a short line amid an article stays and a long one amid a menu goes.

The classifier learns from all pages.  Blocks whose nearest telling ancestor
says what they are (``article``, ``nav``, a class such as ``sidebar``) are its
examples; it judges by tags, class words, length and share of link text.  A tag
is certain.  A class word is evidence that the classifier and the cut can
outweigh, and says nothing on the page's own frame: ``html``, ``body`` and what
holds all of its ``article`` and ``main`` elements.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tunestar.llm.text import portions, raw_texts

# Elements that hold a page's main text, and elements that never do.
CONTENT_TAGS = {"article", "main"}
OTHER_TAGS = {"aside", "button", "dialog", "footer", "form", "header", "menu", "nav", "select"}
# Words in class, id or role that mark menus, notices, adverts, forms and reader comments.
OTHER_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disclaimer", "footer", "header", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "promotion", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget",
}
# Elements whose content is not text of the page.
SILENT_TAGS = {"head", "iframe", "math", "noscript", "object", "script", "style", "svg", "template", "textarea", "title"}
RAW_TAGS = {"iframe", "script", "style", "textarea", "title"}
# Elements inside a line of text.
INLINE_TAGS = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
    "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

# A tag ends at the first ">" outside quotes, or at the first at all if its quotes
# never close.  Nothing is tried twice, however a page is cut off.
MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*+)(?=((?:"[^"]*+"|'[^']*+'|[^>"']|["'])*+>|[^>]*+>))\3)""", re.S
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
BESIDE, SIBLINGS = 1.0, 2.0
CERTAIN, WORDED = 12.0, 4.0
FEATURES = 50_000


@dataclass
class Block:
    text: str
    parent: int
    seed: int  # 1 content, -1 other, 0 not told
    weight: float  # how strongly the seed holds
    features: tuple[str, ...]


def blocks(page: str) -> list[Block]:
    """The page's blocks of text, in order.  Unclosed and stray tags are tolerated."""
    found: list[tuple[str, int, tuple[str, ...]]] = []  # text, parent, features
    open_tags = [("", 0, ())]  # tag, element number, class words
    elements = [("", 0, False)]  # tag, parent, whether a class word marks it
    holds = [0]  # number of content elements in each element
    parts: list[str] = []
    linked = silent = number = at = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            tag, parent, words = next(x for x in reversed(open_tags) if x[0] not in INLINE_TAGS)
            shape = (f"length {min(9, len(text).bit_length())}", f"links {min(4, 4 * linked // len(text))}", f"tag {tag}")
            found.append((text, parent, shape + words))
        parts.clear()
        linked = 0

    while at < len(page):
        mark = MARKUP.search(page, at)
        stop = mark.start() if mark else len(page)
        if stop > at and not silent:
            parts.append(page[at:stop])
            linked += (stop - at) * any(x[0] == "a" for x in open_tags[-3:])
        if not mark:
            break
        at, tag = mark.end(), (mark[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE_TAGS:
            finish()
        if mark[1]:
            depth = next((k for k in range(len(open_tags) - 1, 0, -1) if open_tags[k][0] == tag), 0)
            if depth:
                silent -= sum(x[0] in SILENT_TAGS for x in open_tags[depth:])
                del open_tags[depth:]
        elif tag in RAW_TAGS:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID_TAGS:
            if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and open_tags[-1][0] == tag:
                open_tags.pop()
            if tag == "body":
                silent = 0
            words = tuple(w for m in NAMED.finditer(mark[3]) for w in re.findall(r"[a-z]+", (m[1] or m[2] or m[3] or "").lower()))
            number += 1
            silent += tag in SILENT_TAGS
            if tag in CONTENT_TAGS:
                for _, holder, _ in open_tags:
                    holds[holder] += 1
            elements.append((tag, open_tags[-1][1], bool(OTHER_WORDS.intersection(words))))
            holds.append(0)
            open_tags.append((tag, number, words or open_tags[-1][2]))
    finish()
    told = [(0, 0.0)]
    for (tag, parent, worded), held in zip(elements[1:], holds[1:]):
        seed, weight = told[parent]
        frame = tag in ("html", "body") or 0 < held == holds[0]
        if tag in OTHER_TAGS and not (tag == "header" and seed > 0):
            seed, weight = -1, CERTAIN
        elif seed >= 0 and worded and not frame:
            seed, weight = -1, WORDED
        elif seed >= 0 and tag in CONTENT_TAGS:
            seed, weight = 1, CERTAIN
        # What is told to be a comment or advert stays so, whatever it holds.
        told.append((seed, weight))
    return [Block(text, parent, *told[parent], features) for text, parent, features in found]


def cut(odds: list[float], parents: list[int]) -> list[bool]:
    """Which blocks the minimum cut leaves on the content side.

    Flow is pushed from blocks that lean to content to the nearest ones that
    lean the other way.  Blocks from which nothing more can be pushed are cut
    off with all they reach: they are content.
    """
    n = len(odds)
    room: list[dict[int, float]] = [{} for _ in range(n)]
    last: dict[int, int] = {}
    for i, parent in enumerate(parents):
        for j, weight in ((i - 1, BESIDE), (last.get(parent, -1), SIBLINGS)):
            if j >= 0:
                room[i][j] = room[j][i] = room[i].get(j, 0.0) + weight
        last[parent] = i
    left, content = list(odds), [False] * n
    for start in range(n):
        while left[start] > 1e-9 and not content[start]:
            came, queue, goal = {start: start}, deque([start]), -1
            while queue and goal < 0:
                i = queue.popleft()
                for j, free in room[i].items():
                    if free > 1e-9 and j not in came and not content[j]:
                        came[j] = i
                        queue.append(j)
                        if left[j] < -1e-9:
                            goal = j
                            break
            if goal < 0:
                for i in came:
                    content[i] = True
                break
            path, i = [], goal
            while i != start:
                path.append((came[i], i))
                i = came[i]
            push = min(left[start], -left[goal], *(room[a][b] for a, b in path))
            for a, b in path:
                room[a][b] -= push
                room[b][a] += push
            left[start] -= push
            left[goal] += push
    return content


def fit(pages: DataFrame) -> dict[str, float]:
    """Log odds of content for each feature, from the told blocks of all pages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "html", limit=16 << 20):
            counts = Counter()
            for page in raw_texts(batch.column("html"), lower=False):
                for block in blocks(page.decode()):
                    if block.seed:
                        counts.update((f, block.seed) for f in set(block.features))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f for f, _ in counts], pa.string()), pa.array([s for _, s in counts], pa.int64()), pa.array(list(counts.values()), pa.int64())],
                names=["feature", "seed", "n"],
            )

    counts = pages.select("html").mapInArrow(run, "feature string, seed bigint, n bigint")
    is_content = F.col("seed") > 0
    sums = counts.groupBy("feature").agg(F.sum(F.when(is_content, F.col("n")).otherwise(0)).alias("yes"), F.sum(F.when(is_content, 0).otherwise(F.col("n"))).alias("no"))
    rows = sums.orderBy(F.desc(F.col("yes") + F.col("no")), "feature").limit(FEATURES).collect()
    shapes = [r for r in rows if r["feature"].startswith("tag ")]
    yes, no = 1 + sum(r["yes"] for r in shapes), 1 + sum(r["no"] for r in shapes)
    return {r["feature"]: float(np.log((r["yes"] + 1) / (yes + 2)) - np.log((r["no"] + 1) / (no + 2))) for r in rows}


def main_text(page: str, odds: dict[str, float]) -> str:
    """The page's content blocks, joined by one space."""
    found = blocks(page)
    lean = [b.weight * b.seed + max(-CERTAIN / 2, min(CERTAIN / 2, sum(odds.get(f, 0.0) for f in b.features))) for b in found]
    return " ".join(b.text for b, keep in zip(found, cut(lean, [b.parent for b in found])) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """Replace html by text, the page's main text, and n_chars, its length in code points.

    A null or empty page has an empty text.  Input columns named text or
    n_chars are replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(fit(pages))
    pages = pages.drop("text", "n_chars")
    kept = [c for c in pages.columns if c != "html"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "html"):
            texts = [main_text(page.decode(), shared.value) for page in raw_texts(batch.column("html"), lower=False)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=[*kept, "text", "n_chars"]
            )

    schema = StructType([*(pages.schema[c] for c in kept), StructField("text", StringType()), StructField("n_chars", LongType())])
    return pages.mapInArrow(run, schema)
