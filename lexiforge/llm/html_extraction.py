"""Extract the main text of web pages.

Gradient-boosted trees judge each block element of a page by its text and link
density, the words in its class and id, its depth and its siblings. The
verdicts are then made consistent from the top down: a block's text can only
stay if all blocks around it stay, so the most likely choice for the whole
tree is taken.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiforge.llm.arrays import slices

#: Pages to learn from, at most.
SAMPLE_PAGES = 400

PIECE_BYTES = 4 << 20

#: Comments, elements without prose, tags and declarations. A quoted value may hold >, but a quote that closes
#: nowhere sensible is a plain character. No part gives back what it took and what is left open ends with the
#: page, so that a page is read once, however broken it is.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|textarea|svg)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][\w:-]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')(?=[\s/>]|\Z)|[^>])*+)(?:>|\Z)
    |<(?:[!?]|/(?![a-z]))[^>]*+(?:>|\Z)""",
    re.S | re.I | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr input".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_TAGS = "p h1 h2 h3 li ul div section article main nav footer header aside form table head".split()
#: Words in class, id or role that hint at other things than the article, and at the article.
_OTHER = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|nav\w*|menu\w*|side\w*|foot\w*|header|masthead|banner|cookie\w*|consent|notice\w*|comment\w*|disqus|share|social|related|subscribe|newsletter|popup|modal|breadcrumb\w*|login|search)(?:$|[\s_-])", re.I)
_ARTICLE = re.compile(r"(?:^|[\s_-])(?:article\w*|content|main|post|entry|story|text|body)(?:$|[\s_-])", re.I)


@dataclass
class Block:
    """A block element: its own pieces of text with their place in the page, and its children."""

    tag: str
    names: str
    parent: int
    depth: int
    texts: list[tuple[int, str]] = field(default_factory=list)
    children: list[int] = field(default_factory=list)
    own: int = 0
    links: int = 0
    tags: int = 0


def parse(page: str) -> list[Block]:
    """The block elements of a page, parents before children."""
    blocks, stack, link, at, place = [Block("html", "", -1, 0)], [0], False, 0, 0
    words: list[str] = []
    opened: Counter[str] = Counter()  # open elements by tag, so that a stray end tag needs no search

    def flush() -> None:
        nonlocal place
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            blocks[stack[-1]].texts.append((place, text))
            place += 1

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            piece = page[at : token.start()]
            words.append(piece)
            size, block = len(piece.strip()), blocks[stack[-1]]
            block.own += size
            block.links += size * link
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        blocks[stack[-1]].tags += 1
        if tag == "br":
            words.append(" ")
        elif tag in _INLINE:
            link = not token[2] if tag == "a" else link
        elif token[2]:
            if opened[tag]:
                flush()
                while (last := blocks[stack.pop()].tag) != tag:
                    opened[last] -= 1
                opened[tag] -= 1
        else:
            flush()
            last = blocks[stack[-1]].tag
            if len(stack) > 1 and (last == "p" and tag in _ENDS_PARAGRAPH or last == tag and tag in ("li", "dt", "dd", "tr", "td", "option") or last == "head" and tag == "body"):
                opened[last] -= 1
                stack.pop()
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(token[4])) if token[4] else ""
            blocks[stack[-1]].children.append(len(blocks))
            blocks.append(Block(tag, names, stack[-1], len(stack)))
            if tag not in _EMPTY:
                stack.append(len(blocks) - 1)
                opened[tag] += 1
            else:
                blocks[-1].tags = 1
    words.append(page[at:])
    flush()
    return blocks


def _features(blocks: list[Block]) -> np.ndarray:
    """What the trees see of each block."""
    size = np.array([(b.own, b.links, b.tags + 1) for b in blocks], float)
    for k in range(len(blocks) - 1, 0, -1):
        size[blocks[k].parent] += size[k]
    out = np.zeros((len(blocks), 11 + len(_TAGS)), np.float32)
    for k, b in enumerate(blocks):
        text, links, tags = size[k]
        siblings = blocks[b.parent].children if k else [0]
        around = size[b.parent][0] if k else text
        out[k, :11] = (
            np.log1p(text), links / (text + 1), text / tags, b.depth, len(siblings), len(b.children), text / (around + 1), np.log1p(b.own),
            text / (size[0][0] + 1), bool(b.names) and bool(_OTHER.search(b.names)), bool(b.names) and bool(_ARTICLE.search(b.names)),
        )
        if b.tag in _TAGS:
            out[k, 11 + _TAGS.index(b.tag)] = 1
    # Children see their parent's density and names.
    parents = np.maximum([b.parent for b in blocks], 0)
    return np.hstack([out, out[parents]])


def _plain_labels(blocks: list[Block]) -> np.ndarray:
    """Labels from pages that mark their article: text inside article or main, but not in parts named otherwise."""
    inside, good = np.zeros(len(blocks), bool), np.zeros(len(blocks), bool)
    for k, b in enumerate(blocks[1:], 1):
        other = b.tag in ("nav", "footer", "aside", "form", "head", "button") or bool(_OTHER.search(b.names))
        inside[k] = (inside[b.parent] or b.tag in ("article", "main")) and not other
    for k in range(len(blocks) - 1, -1, -1):
        good[k] |= inside[k] and blocks[k].own > 0
        if k and good[k]:
            good[blocks[k].parent] = True
    return good


@dataclass(frozen=True)
class Trees:
    """Boosted trees as rows: feature (-1: leaf), threshold, left, right, value; and each tree's root and weight."""

    nodes: np.ndarray
    roots: list[tuple[int, float]]

    def odds(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(len(features))
        for root, weight in self.roots:
            at = np.full(len(features), root)
            while True:
                feature, threshold, left, right = self.nodes[at, :4].T
                if (feature < 0).all():
                    break
                goes = features[np.arange(len(at)), np.maximum(feature, 0).astype(int)] <= threshold
                at = np.where(feature < 0, at, np.where(goes, left, right)).astype(int)
            total += weight * self.nodes[at, 4]
        return 2 * total


def learn(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> Trees:
    """Fit trees on the blocks of SAMPLE_PAGES pages that mark their article."""
    marked = pages.where(pages[html_column].rlike(r"(?i)<(article|main)\b"))
    marked = marked.select(F.struct(F.xxhash64(marked[id_column]), F.xxhash64(marked[html_column])).alias("key"), marked[html_column].alias("html"))
    # Choose by hashes of a few bytes, so that only chosen pages are moved. Copies of a page count once.
    chosen = marked.select("key").distinct().orderBy("key").limit(SAMPLE_PAGES)
    sample = marked.join(F.broadcast(chosen), "key", "left_semi").dropDuplicates(["key"]).select("html")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.column("html").to_pylist():
                parsed = parse(page)
                yield pa.record_batch({"features": pa.array(_features(parsed).astype(float).tolist(), pa.list_(pa.float64())), "label": _plain_labels(parsed).astype(float)})

    rows = sample.mapInArrow(blocks, "features array<double>, label double").select(array_to_vector("features").alias("features"), "label").coalesce(2).checkpoint()
    if rows.agg(F.count_distinct("label")).first()[0] < 2:
        return Trees(np.array([[-1, 0, 0, 0, 1.0]]), [(0, 1.0)])
    model = GBTClassifier(maxDepth=4, maxIter=8, stepSize=0.3, seed=1).fit(rows)
    nodes: list[list[float]] = []

    def add(node) -> int:
        own = len(nodes)
        nodes.append([-1, 0, 0, 0, node.prediction()])
        if node.subtreeDepth():
            nodes[own][:4] = [node.split().featureIndex(), node.split().threshold(), add(node.leftChild()), add(node.rightChild())]
        return own

    roots = [(add(tree._call_java("rootNode")), weight) for tree, weight in zip(model.trees, model.treeWeights)]
    return Trees(np.array(nodes), roots)


def _text(blocks: list[Block], odds: np.ndarray) -> str:
    """Texts of the most likely set of blocks in which every block's parent is too."""
    keep = odds * 1.0  # gain of keeping a block and the best of what is below, over dropping all of it
    for k in range(len(blocks) - 1, 0, -1):
        if keep[k] > 0:
            keep[blocks[k].parent] += keep[k]
    kept, texts = np.zeros(len(blocks), bool), []
    for k, b in enumerate(blocks):
        kept[k] = keep[k] > 0 and (not k or kept[b.parent])
        if kept[k]:
            texts += b.texts
    return "\n\n".join(t for _, t in sorted(texts))


def extract(pages: DataFrame, trees: Trees, html_column: str = "html") -> DataFrame:
    """Replace the html column by text, the page's main text.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by a blank line in page order. Null, empty and
    markup-only pages have an empty text. Other columns pass through; one named
    text is replaced.
    """
    others = [pages[c] for c in pages.columns if c.lower() not in (html_column.lower(), "text")]
    rows = pages.select(F.struct(*others).alias("row"), pages[html_column].cast("string").alias("html"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", PIECE_BYTES):
            parsed = [parse(page or "") for page in batch.column("html").to_pylist()]
            odds = trees.odds(np.vstack([_features(p) for p in parsed]))
            parts = np.split(odds, np.cumsum([len(p) for p in parsed])[:-1])
            yield pa.record_batch([batch.column("row"), pa.array([_text(p, o) for p, o in zip(parsed, parts)], pa.string())], names=["row", "text"])

    return rows.mapInArrow(task, rows.select("row", F.lit("").alias("text")).schema).select("row.*", "text")
