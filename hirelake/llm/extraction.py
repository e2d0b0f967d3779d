"""Main text of web pages.

A page becomes a flat list of text blocks. Each is described by its own and its neighbours' word
count and link density and by the elements around it, and a decision tree says whether it belongs
to the article. The tree is trained on a small table of labelled blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .common import share_package
from .labelled_pages import PAGES
from .markup import Block, blocks

DEPTH = 6
# (feature, limit, node if at most the limit, node if above); (-1, share of article, 0, 0) is a leaf.
Tree = list[tuple[int, float, int, int]]


def features(found: Sequence[Block]) -> list[tuple[float, ...]]:
    """One row for each block: words and link density of the block, the one before and the one after, and its surroundings."""
    own = [(0, 0.0), *[(b.words, b.linked / b.words) for b in found], (0, 0.0)]
    marked = any(b.main for b in found)  # then text elsewhere is hardly the article's
    return [(*here, *before, *after, b.share, (-1 if b.main else 1) if marked else 0)
            for before, here, after, b in zip(own, own[1:], own[2:], found)]


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = DEPTH) -> Tree:
    """A decision tree that splits by Gini impurity."""
    tree: Tree = []

    def add(rows: np.ndarray, labels: np.ndarray, left: int) -> int:
        here = len(tree)
        tree.append((-1, float(labels.mean()), 0, 0))
        best = (len(labels) * labels.mean() * (1 - labels.mean()) - 1e-9, -1, 0.0)
        for f in range(rows.shape[1] if left else 0):
            values = np.unique(rows[:, f])
            for limit in (values[:-1] + values[1:]) / 2:
                low = rows[:, f] <= limit
                cost = sum(p.size * p.mean() * (1 - p.mean()) for p in (labels[low], labels[~low]))
                best = min(best, (cost, f, float(limit)))
        _, f, limit = best
        if f >= 0:
            low = rows[:, f] <= limit
            tree[here] = (f, limit, add(rows[low], labels[low], left - 1), add(rows[~low], labels[~low], left - 1))
        return here

    add(rows, labels.astype(float), depth)
    return tree


def in_article(tree: Tree, row: tuple[float, ...]) -> bool:
    """Whether the tree counts a block with these features to the article."""
    feature, limit, low, high = tree[0]
    while feature >= 0:
        feature, limit, low, high = tree[low if row[feature] <= limit else high]
    return limit >= 0.5


def trained(pages: Sequence[str] = PAGES, depth: int = DEPTH) -> Tree:
    """A tree trained on pages whose blocks begin with ``+`` (article) or ``-``."""
    found = [blocks(p) for p in pages]
    return grow(np.array([row for page in found for row in features(page)], dtype=float),
                np.array([b.text.startswith("+") for page in found for b in page]), depth)


def main_text(page: str, tree: Tree) -> str:
    """The article's blocks in page order, joined by an empty line."""
    found = blocks(page)
    return "\n\n".join(b.text for b, row in zip(found, features(found)) if in_article(tree, row))


def extract(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    A null or empty page, and one without an article, has the text ''. Repeated rows stay; cut-off
    and badly nested markup is read as far as it goes.
    """
    share_package(pages.sparkSession)
    tree = trained()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p or "", tree) for p in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
