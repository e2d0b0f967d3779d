"""Groups of documents whose sets of word shingles are alike (n-gram Jaccard join).

Two sets with a Jaccard similarity of ``t`` or more share a shingle among the first few of each,
when all are put in one order. Rare shingles come first, so that few documents meet there. Pairs
that meet pass a length, a positional and a suffix filter, and each is verified once on the texts.

What is wanted are groups, not all pairs in them. So the documents that share a prefix shingle are
first compared with one of them only, the one with the fewest rarer shingles. Then all pairs that
still lie in different groups are compared. No link between groups can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import share_package, written
from .components import components
from .words import U64, Words, mix, slices

SHINGLE_WORDS = 5
PERCENT = 80
# Shingles are counted in this many cells; those of a cell count as equally frequent.
CELL_BITS = 18
# Parts of the range of hashes for the suffix filter.
PARTS = 16


def shingles(texts: pa.Array, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Which text, and hash, of every ``n``-word shingle of the texts, repeats included.

    A-Z count as a-z. A text with fewer words has all of them as its only shingle.
    """
    words = Words(texts, lower=True)
    at = words.windows(n)
    sizes = np.diff(words.first)
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    return (np.concatenate([words.text_of[at], short]),
            np.concatenate([words.runs(at, at + n), words.runs(words.first[short], words.first[short + 1])]))


def _distinct(texts: pa.Array, rank: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles, text by text; rare ones first if ``rank`` has the cells' counts."""
    text, shingle = shingles(texts)
    order = np.lexsort((shingle, text) if rank is None else (shingle, rank[shingle >> U64(64 - CELL_BITS)], text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    return text[new], shingle[new]


def cell_counts(docs: DataFrame) -> np.ndarray:
    """In how many documents the shingles of each cell occur, summed over the cell."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                cells = _distinct(part.column("text"))[1] >> U64(64 - CELL_BITS)
                total += np.bincount(cells.view(np.int64), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            for row in batch.column("counts"):
                total += np.frombuffer(row.as_py(), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["counts"])

    counted = docs.select("text").mapInArrow(count, "counts binary")
    some = max(1, int(docs.rdd.getNumPartitions() ** 0.5))
    rows = counted.repartition(some).mapInArrow(add, "counts binary").coalesce(1).mapInArrow(add, "counts binary").collect()
    return np.frombuffer(rows[0][0], dtype=np.int64) if rows else np.zeros(1 << CELL_BITS, dtype=np.int64)


def prefixes(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``digest`` of the text, ``n`` distinct shingles, and what the join needs of them.

    ``node`` is a hash of the set, null for an empty one, so documents with equal sets are one node.
    ``prefix`` has its rarest shingles, ``parts`` how many fall into each part of the range of hashes.
    """
    rank = docs.sparkSession.sparkContext.broadcast(cell_counts(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = part.num_rows
                text, shingle = _distinct(part.column("text"), rank.value)
                first = np.searchsorted(text, np.arange(rows + 1))
                n = np.diff(first)
                sums = np.zeros(len(shingle) + 1, dtype=U64)
                np.cumsum(mix(shingle), out=sums[1:])
                node = mix(sums[first[1:]] - sums[first[:-1]] + n.astype(U64)).view(np.int64)
                size = np.where(n > 0, n - -(-n * percent // 100) + 1, 0)
                ends = np.cumsum(size)
                at = np.arange(ends[-1]) + np.repeat(first[:-1] - (ends - size), size)
                cells = text * PARTS + (shingle & U64(PARTS - 1)).astype(np.int64)
                counts = np.bincount(cells, minlength=rows * PARTS)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("digest"), pa.array(n), pa.array(node, mask=n == 0),
                     pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(shingle[at].view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * PARTS, pa.int32()), pa.array(counts, pa.int32()))],
                    names=["doc_id", "digest", "n", "node", "prefix", "parts"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("digest")).mapInArrow(
        run, "doc_id long, digest long, n long, node long, prefix array<long>, parts array<int>")


def _alike(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that the length and suffix filters let pass.

    Two sets can't share more shingles than the smaller of their counts in each part.
    """
    side = lambda s: nodes.select(F.col("node").alias(s), F.col("n").alias(f"n_{s}"), F.col("parts").alias(f"parts_{s}"))
    shared = F.aggregate(F.zip_with("parts_a", "parts_b", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return (both.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
                .where((100 + percent) * shared >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b"))


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose texts are as alike as wanted. One text stands for each node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_a"):
                sets = []
                for side in ("text_a", "text_b"):
                    text, shingle = _distinct(part.column(side))
                    sets.append(np.split(shingle, np.searchsorted(text, np.arange(1, part.num_rows))))
                common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)])
                either = np.array([len(x) + len(y) for x, y in zip(*sets)]) - common
                yield part.select(["a", "b"]).filter(pa.array(100 * common >= percent * either))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("node", "doc_id", "digest")
    texts = written(docs.select(F.col("doc_id").alias("id"), "text", F.xxhash64("text").alias("hash"))
                       .join(wanted, (F.col("hash") == F.col("digest")) & F.col("id").eqNullSafe(F.col("doc_id")))
                       .select("node", "text").dropDuplicates(["node"]))
    side = lambda s: texts.select(F.col("node").alias(s), F.col("text").alias(f"text_{s}"))
    return written(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long"))


def similar_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``digest`` (of the text), ``n_shingles``, ``component`` and ``component_id`` for each row.

    Rows are linked when ``percent`` of the distinct 5-word shingles of both are common to them;
    ``component`` names their group and ``component_id`` is its smallest ``doc_id``. Rows without
    words have no links and no ``component``. Nulls in ``doc_id`` count only where a group has nothing else; repeated rows are linked;
    an empty table gives an empty one.
    """
    share_package(docs.sparkSession)
    sets = written(prefixes(docs, percent))
    nodes = written(sets.where("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("doc_id", "digest", "n", "parts")).alias("one")).select("node", "one.*"))
    # One row for each set: copies would fill the lists of their shingles.
    # place: rarer shingles before this one, then the size of the set
    postings = (sets.where("node IS NOT NULL").select("node", "n", "prefix").dropDuplicates(["node"])
                    .select("node", "n", F.posexplode("prefix").alias("at", "shingle"))
                    .select("shingle", "node", (F.shiftleft(F.col("at").cast("long"), 32) + F.col("n")).alias("place")))
    # Windows find a list's centre and keep its rows in one shuffle; a grouping joined back takes two.
    same = Window.partitionBy("shingle")
    met = written(postings.select("*", F.count("*").over(same).alias("holders"), F.min(F.struct("place", "node")).over(same).alias("centre"))
                         .where("holders > 1").select("shingle", "node", "place", F.col("centre.node").alias("centre")))
    pairs = met.where("node <> centre").select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    compared = written(_alike(pairs, nodes, percent))
    links = _verified(compared, docs, nodes, percent)

    groups = components(links)
    grouped = met.join(groups, "node", "left").select(
        "shingle", "node", F.coalesce("component", "node").alias("group"), F.shiftright("place", 32).alias("at"), F.col("place").bitwiseAND((1 << 32) - 1).alias("n"))
    apart = written(grouped.select("*", F.min("group").over(same).alias("low"), F.max("group").over(same).alias("high"))
                          .where("low <> high").drop("low", "high"))
    x, y = apart.alias("x"), apart.alias("y")
    # Shingles that two sets have in common from here on, against those they need.
    room = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    across = (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.group") < F.col("y.group"))
                     & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
                     & ((100 + percent) * room >= percent * (F.col("x.n") + F.col("y.n"))))
               .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())
    more = _verified(written(_alike(across.join(compared, ["a", "b"], "left_anti"), nodes, percent)), docs, nodes, percent)
    if not more.isEmpty():
        groups = components(links.union(more))

    named = sets.select("doc_id", "digest", F.col("n").alias("n_shingles"), "node").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = named.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        "doc_id", "digest", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id"))
