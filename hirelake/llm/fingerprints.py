"""Fingerprints of documents by consistent weighted sampling.

A document is a set of words, each with a weight that grows with its count. For every position of
the fingerprint, each word draws gamma-distributed numbers that depend on the word alone, and the
word that comes first for its weight is the sample. Two documents agree in a position with a
probability equal to their generalised Jaccard similarity: the sum over words of the smaller
weight, divided by that of the larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import share_package
from .words import U64, Words, mix, slices

SAMPLES = 128
_STEP, _ROWS = 16, 2048  # positions and words handled at a time, so that their numbers stay in the processor's cache
_last: dict[int, tuple[np.ndarray, list[np.ndarray]]] = {}
_SCHEMA = ("doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _uniform(bits: np.ndarray, shift: int) -> np.ndarray:
    """Numbers between 0 and 1 from 21 of the given bits."""
    return (((bits >> U64(shift)) & U64((1 << 21) - 1)).astype(np.float32) + np.float32(0.5)) / np.float32(1 << 21)


def _samples(words: np.ndarray, weights: np.ndarray, samples: int) -> np.ndarray:
    """For each word and position, when it comes (48 bits), then 16 bits that name word and level."""
    keys = mix(words[:, None] ^ mix(np.arange(1, samples + 1, dtype=U64))[None, :])
    more = mix(keys + U64(0x9E3779B97F4A7C15))
    r = -np.log(_uniform(keys, 0) * _uniform(keys, 21))
    late = np.log(-np.log(_uniform(more, 0) * _uniform(more, 21)))
    shift = _uniform(keys ^ (more >> U64(7)), 42)
    level = np.floor(np.log(weights.astype(np.float32))[:, None] / r + shift)
    when = late - r * (level - shift) - r
    name = mix(keys + level.astype(np.int64).view(U64)) >> U64(48)
    return ((np.clip(when, -8000, 8000) + 8192).astype(np.float64) * (1 << 34)).astype(U64) << U64(16) | name


def fingerprints(texts: list[str], samples: int = SAMPLES) -> np.ndarray:
    """One row of ``samples`` 16-bit numbers for each text; a text without words has zeros.

    Words are lower-cased (A-Z) and weigh 1 + ln(count).
    """
    found = Words(pa.array(texts, pa.string()), lower=True)
    out = np.zeros((len(texts), samples), dtype=np.uint16)
    if not len(found.hashes):
        return out
    order = np.lexsort((found.hashes, found.text_of))
    word, text = found.hashes[order], found.text_of[order]
    first = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (text[1:] != text[:-1])])
    count = np.diff(np.r_[first, len(word)])
    word, text = word[first], text[first]
    # The same word with the same count gives the same samples in every text.
    keys, one, back = np.unique(mix(word + count.astype(U64)), return_index=True, return_inverse=True)
    table = _sample_table(keys, word[one], count[one], samples)
    begin = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    # A few whole texts at a time, or one long text.
    cuts = begin[np.unique(np.searchsorted(begin, np.arange(0, len(text), _ROWS)).clip(max=len(begin) - 1))]
    for low, high in zip(cuts, [*cuts[1:], len(text)]):
        starts = begin[np.searchsorted(begin, low):np.searchsorted(begin, high)]
        for at in range(0, samples, _STEP):
            out[text[starts], at:at + _STEP] = np.minimum.reduceat(table[at // _STEP][back[low:high]], starts - low, axis=0).astype(np.uint16)
    return out


def _sample_table(keys: np.ndarray, word: np.ndarray, count: np.ndarray, samples: int) -> list[np.ndarray]:
    """Samples of words with their counts, in parts of ``_STEP`` positions.

    Most words of one call come again in the next, so the last call's table is kept and looked up.
    """
    known, tables = _last.get(samples, (np.zeros(0, dtype=U64), None))
    at = np.minimum(np.searchsorted(known, keys), max(len(known) - 1, 0))
    old = known[at] == keys if len(known) else np.zeros(len(keys), dtype=bool)
    new, made = np.flatnonzero(~old), []
    for i, begin in enumerate(range(0, samples, _STEP)):
        step = min(_STEP, samples - begin)
        table = np.empty((len(keys), step), dtype=U64)
        if old.any():
            table[old] = tables[i][at[old]]
        for part in np.array_split(new, len(new) // _ROWS + 1):
            table[part] = _samples(mix(word[part] + U64(begin + 1)), 1 + np.log(count[part]), step)
        made.append(table)
    _last[samples] = keys, made
    return made


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal positions, row by row: an estimate of generalised Jaccard similarity."""
    return (a == b).mean(axis=1)


def _hex(prints: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in prints]


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many characters from the start of ``following``."""
    n = len(text) // 3
    return text[:len(text) - n] + following[:n]


def in_turn(docs: DataFrame, ranges: int) -> DataFrame:
    """Rows in descending order of ``doc_id``, cut into ranges, with what follows each range.

    Adds ``range``, and ``follows``: 1 for a copy of the row that comes after the range's last (after
    the last of all comes the first). Each partition holds one range in order. Nulls come last.
    """
    # Doubles only cut the ranges; within one, ids are compared exactly.
    number = F.coalesce(F.col("doc_id").cast("double"), F.lit(-float(1 << 63)))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), (-number).alias("number"))
    cuts = set(rows.approxQuantile("number", [i / ranges for i in range(1, max(2, ranges))], 0.25 / ranges)) or {0.0}
    splits = [-float("inf"), *sorted(cuts), float("inf")]
    placed = Bucketizer(splits=splits, inputCol="number", outputCol="range").transform(rows).drop("number")
    placed = placed.withColumn("range", F.col("range").cast("int"))
    order = [F.col("doc_id").isNull().alias("unnamed"), F.bitwise_not(F.coalesce("doc_id", F.lit(0))).alias("turn"), F.xxhash64("text").alias("tie")]
    # One row for each range: its first, wanted again at the end of the range before.
    heads = sorted(placed.groupBy("range").agg(F.min(F.struct(*order)).alias("head")).collect())
    before = [(h["range"], h["head"], heads[i - 1]["range"]) for i, h in enumerate(heads)]
    if not before:
        return placed.withColumn("follows", F.lit(0))
    heads = docs.sparkSession.createDataFrame(before, "range int, head struct<unnamed: boolean, turn: long, tie: long>, before int")
    copies = (placed.join(F.broadcast(heads), "range").where(F.struct(*order) == F.col("head"))
                    .select("doc_id", "text", F.col("before").alias("range"), F.lit(1).alias("follows")))
    return (placed.withColumn("follows", F.lit(0)).unionByName(copies)
                  .repartitionById(len(splits) - 1, "range").sortWithinPartitions("follows", *order))


def compare_with_edits(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of every text and of its edited text, and how alike they are.

    The next document, in descending order of ``doc_id``, lends the edited text its end;
    ``near_edited`` and ``near_next`` compare a text's fingerprint with those of its edited text and
    of the next document. A null text is empty; empty texts are alike. Repeated rows follow each
    other; a single document follows itself; an empty table gives an empty one.
    """
    share_package(docs.sparkSession)

    def judged(held: list[tuple]) -> pa.RecordBatch:
        """Results of all held rows that have a successor."""
        texts = [text for _, text, _, _ in held]
        own = [i for i in range(len(held) - 1) if held[i][2] == held[i + 1][2] and not held[i][3]]
        changed = [edited(texts[i], texts[i + 1]) for i in own]
        prints = fingerprints(texts + changed, samples)
        at = np.array(own, dtype=int)
        mine, after, other = prints[at], prints[at + 1], prints[len(texts):]
        return pa.RecordBatch.from_arrays(
            [pa.array([held[i][0] for i in own], pa.int64()), pa.array([len(texts[i]) for i in own], pa.int64()),
             pa.array(changed, pa.string()), pa.array(_hex(mine), pa.string()), pa.array(_hex(other), pa.string()),
             pa.array(likeness(mine, other)), pa.array(likeness(mine, after))],
            names=["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for part in slices(batch, "text"):
                held += zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "range", "follows")))
                if len(held) > 1:
                    yield judged(held)
                    held = held[-1:]

    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return in_turn(docs, ranges).select("doc_id", "text", "range", "follows").mapInArrow(run, _SCHEMA)
