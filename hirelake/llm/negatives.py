"""Hard negatives: for anchors and their positives, the rows of other labels that score just below.

Scores are exact inner products of whole numbers, found by table lookups (the method of the Four
Russians). For every eight dimensions of an anchor, a table holds the sums of all 256 subsets of its
entries. A candidate's entries are packed bit by bit, so that one byte holds one binary digit of eight
dimensions and picks the sum that digit adds; digits are then shifted and added.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from .common import share_package, stored
from .vectors import matrix, whole

# Larger entries make a vector unusable: scores times rows of a block have to fit 64 bits.
LARGEST = 1 << 19
CANDIDATES, ANCHORS = 4096, 512
_ROWS_AT_ONCE = 256


def quantized(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, whose entries are those of ``embedding`` times ``scale``, rounded down.

    Rows without a label or id take no part, nor do those whose vector is null or empty or has a null, infinite or
    overlarge entry. Of rows that share an id, that with the smallest label and vector stays.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    fits = whole(F.col("embedding")) & F.forall(scaled, lambda x: F.abs(x) <= LARGEST)
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fits)
                .select("vec_id", F.struct("label", F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector")).alias("one"))
                .groupBy("vec_id").agg(F.min("one").alias("one")).select("vec_id", "one.*"))


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Binary digits of the entries, lowest first: bytes by digit, group of eight dimensions and vector.

    The last digit is the sign's and counts negative (two's complement).
    """
    digits = int(max(vectors.max(initial=0), -1 - vectors.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((vectors >> d & 1).astype(bool), axis=1, bitorder="little").T for d in range(digits)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of every subset of each eight entries: by group of dimensions, subset and anchor."""
    count, wide = anchors.shape
    groups = -(-wide // 8)
    entries = np.zeros((groups * 8, count), dtype=np.int64)
    entries[:wide] = anchors.T
    small = np.abs(entries).sum(axis=0).max(initial=0) < 1 << 15
    entries = entries.astype(np.int16 if small else np.int64).reshape(groups, 8, count)
    sums = np.zeros((groups, 256, count), dtype=entries.dtype)
    for i in range(8):
        sums[:, 1 << i:2 << i] = sums[:, :1 << i] + entries[:, i, None]
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) and anchors (columns)."""
    digits, groups, count = planes.shape
    groups = min(groups, len(sums))  # what one side lacks is zero
    out = np.zeros((count, sums.shape[2]), dtype=np.int64)
    for at in range(0, count, _ROWS_AT_ONCE):
        total = out[at:at + _ROWS_AT_ONCE]
        for digit in reversed(range(digits)):
            plane = planes[digit, :, at:at + _ROWS_AT_ONCE]
            part = sums[0][plane[0]]
            for g in range(1, groups):
                part += sums[g][plane[g]]
            if digit == digits - 1:
                total -= part
            else:
                total <<= 1
                total += part
    return out


def _blocks(rows: DataFrame, most: int) -> DataFrame:
    """Rows gathered into arrays ``rows`` of at most ``most``, within their partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                part = batch.slice(at, most)
                entries = pa.StructArray.from_arrays([pa.concat_arrays([c]) for c in part.columns], names=part.schema.names)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(entries)], entries)], names=["rows"])

    return rows.mapInArrow(run, StructType().add("rows", ArrayType(rows.schema)))


def _pairs(candidates: DataFrame, anchors: DataFrame, compare, schema: str) -> DataFrame:
    """Rows that ``compare`` makes of every block of candidates with every block of anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield compare(*(batch.column(c).slice(i, 1).flatten() for c in ("candidates", "anchors")))

    both = candidates.select(F.col("rows").alias("candidates")).crossJoin(anchors.select(F.col("rows").alias("anchors")))
    return both.mapInArrow(run, schema)


def _by_id(rows: pa.StructArray) -> pa.StructArray:
    return rows.take(pa.array(np.argsort(rows.field("vec_id").to_numpy(), kind="stable")))


def nearest_alike(most: int):
    """Compare blocks: for each anchor, the ``most`` other rows of its label that score highest."""

    def run(candidates: pa.StructArray, anchors: pa.StructArray) -> pa.RecordBatch:
        candidates = _by_id(candidates)
        ids, labels = (candidates.field(c).to_numpy() for c in ("vec_id", "label"))
        own, own_labels = (anchors.field(c).to_numpy() for c in ("vec_id", "label"))
        vectors, own_vectors = matrix(candidates.field("vector"), np.int64), matrix(anchors.field("vector"), np.int64)
        found = [np.zeros((3, 0), dtype=np.int64)]
        for label in np.intersect1d(labels, own_labels):
            rows, columns = np.flatnonzero(labels == label), np.flatnonzero(own_labels == label)
            score = scores(bit_planes(vectors[rows]), subset_sums(own_vectors[columns]))
            # Equal scores: the smaller id, which is the earlier row, goes first.
            rank = np.arange(len(rows))[:, None] - score * len(rows)
            rank[ids[rows][:, None] == own[columns]] = np.iinfo(np.int64).max
            top = np.argpartition(rank, min(most, len(rows)) - 1, axis=0)[:most]
            anchor = np.broadcast_to(own[columns], top.shape)
            one = np.stack([anchor, ids[rows][top], np.take_along_axis(score, top, axis=0)]).reshape(3, -1)
            found.append(one[:, one[0] != one[1]])
        return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], names=["anchor_id", "positive_id", "positive_score"])

    return run


def below_positives(most: int, low: int, high: int):
    """Compare blocks: for each anchor and positive, the ``most`` best rows of other labels between ``low`` and ``high`` percent."""

    def run(candidates: pa.StructArray, anchors: pa.StructArray) -> pa.RecordBatch:
        candidates = _by_id(candidates)
        ids, labels = (candidates.field(c).to_numpy() for c in ("vec_id", "label"))
        own, own_labels = (anchors.field(c).to_numpy() for c in ("vec_id", "label"))
        positives = anchors.field("positives")
        of = np.repeat(np.arange(len(own)), np.asarray(positives.value_lengths()))
        positive, wanted = (positives.flatten().field(c).to_numpy() for c in ("positive_id", "positive_score"))
        least, largest = -(-low * wanted // 100), high * wanted // 100
        score = scores(bit_planes(matrix(candidates.field("vector"), np.int64)), subset_sums(matrix(anchors.field("vector"), np.int64)))
        floor, ceiling = np.full(len(own), np.iinfo(np.int64).max), np.full(len(own), np.iinfo(np.int64).min)
        np.minimum.at(floor, of, least)
        np.maximum.at(ceiling, of, largest)
        row, column = np.nonzero((score >= floor) & (score <= ceiling) & (labels[:, None] != own_labels))
        reached = score[row, column]
        order = np.lexsort((row, -reached, column))
        row, column, reached = row[order], column[order], reached[order]
        # Where each window begins among its anchor's rows, which fall in score.
        top, bottom = reached.max(initial=0), reached.min(initial=0)
        span = top - bottom + 2
        begin = np.searchsorted(column * span + (top - reached), of * span + (top - np.clip(largest, bottom - 1, top)))
        at = begin[:, None] + np.arange(most)
        inside = at < len(row)
        at = np.where(inside, at, 0)
        if len(row):
            inside &= (column[at] == of[:, None]) & (reached[at] >= least[:, None])
        window, place = np.nonzero(inside)
        pick = at[window, place]
        values = [own[of[window]], positive[window], wanted[window], ids[row[pick]], reached[pick]]
        return pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in values],
                                          names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return run


def _best(rows: DataFrame, groups: list[str], score: str, number: str, most: int) -> DataFrame:
    """The ``most`` rows of each group with the highest score, numbered from 1; equal ones by ``number``."""
    order = Window.partitionBy(*groups).orderBy(F.desc(score), number)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(rows: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives for all anchors, from all ``rows``.

    ``rows`` has ``vec_id`` (once each), ``label``, ``vector`` of whole numbers (as ``quantized`` gives it) and whether the
    row is an ``anchor``. An anchor's positives are the rows of its label that score highest with it;
    for each of them, the ``negatives`` best rows of other labels are returned, in ``rank``, that score between
    ``low`` and ``high`` percent of what the positive does. Equal scores rank by ``vec_id``. An anchor
    alone with its label, or a positive without such rows, gives none; nor does an empty table.

    Every block of rows meets every block of anchors, twice: each row counts, however many there are.
    """
    spark = rows.sparkSession
    share_package(spark)
    rows = stored(rows)
    anchors = rows.where("anchor").drop("anchor")
    parts = 1 + anchors.count() // ANCHORS
    candidates = stored(_blocks(rows.drop("anchor"), CANDIDATES))
    found = _pairs(candidates, _blocks(anchors.repartition(parts), ANCHORS), nearest_alike(positives), "anchor_id long, positive_id long, positive_score long")
    best = _best(found, ["anchor_id"], "positive_score", "positive_id", positives)
    windows = best.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    wanted = anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = _pairs(candidates, _blocks(stored(wanted).repartition(parts), ANCHORS), below_positives(negatives, low, high),
                   "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
