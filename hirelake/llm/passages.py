"""Remove passages that an earlier document has too (substring deduplication).

A passage counts from ``WINDOW`` words on. To find where texts agree without hashing every window,
shorter windows (anchors) are hashed at few positions, those whose remainder by 31 lies in a
difference cover: two texts with a passage in common, wherever it stands in each, have an anchor at
the same place of it. Around anchors that different texts share, the full windows are then hashed
one by one, and each finds the first document that has it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .common import share_package, written
from .words import Words, joined, per_text, slices

WINDOW = 50
# Every difference of two numbers modulo 31 is that of two members of this set.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)
_NO_ID = (1 << 63) - 1
# Places carry so many bits of their text's hash, which tell texts with the same doc_id apart.
_TEXT_BITS = 24
# Hashes of anchors and their texts are shuffled with so many bits. Where two are equal by chance,
# some windows are looked at in vain.
_SHORT = (1 << 48) - 1


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = WINDOW - PERIOD + 1
    for batch in batches:
        for part in slices(batch, "text"):
            words = Words(part.column("text"))
            at = words.windows(size)
            place = at - words.first[words.text_of[at]]
            chosen = np.isin(place % PERIOD, COVER)
            at, place = at[chosen], place[chosen]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.runs(at, at + size).view(np.int64) & _SHORT),
                 pa.array(np.asarray(part.column("digest"))[words.text_of[at]] & _SHORT), pa.array(place)],
                names=["anchor", "short", "place"])


def _flags(lists: pa.Array, words: Words) -> np.ndarray:
    """One flag for each word, set at the places that the texts' lists name."""
    lists = lists.fill_null([]) if lists.null_count else lists
    flags = np.zeros(len(words.hashes) + 1, dtype=np.int32)
    text = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
    at = np.asarray(lists.flatten()) + words.first[text]
    flags[at[at < words.first[text + 1]]] = 1
    return flags


def _spread(flags: np.ndarray, before: int, after: int) -> np.ndarray:
    """Whether a flag is set from ``before`` places earlier to ``after`` places later."""
    total = np.concatenate([[0], np.cumsum(flags)])
    at = np.arange(len(flags) - 1)
    return total[np.minimum(at + after + 1, len(flags))] > total[np.maximum(at - before, 0)]


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = Words(part.column("text"))
            at = words.windows(WINDOW)
            at = at[_spread(_flags(part.column("places"), words), 0, PERIOD - 1)[at]]
            text = words.text_of[at]
            which = np.asarray(part.column("digest"))[text] & ((1 << _TEXT_BITS) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.runs(at, at + WINDOW).view(np.int64)), part.column("id").take(pa.array(text)),
                 pa.array((at - words.first[text]) << _TEXT_BITS | which)], names=["window", "id", "place"])


def _without(part: pa.RecordBatch) -> pa.RecordBatch:
    """Cut the named windows out of the texts; of copies long enough nothing is left."""
    words = Words(part.column("text"))
    sizes = np.diff(words.first)
    copy = np.asarray(part.column("copy").cast(pa.int8())).astype(bool) & (sizes >= WINDOW)
    gone = _spread(_flags(part.column("places"), words), WINDOW - 1, 0) | copy[words.text_of]
    removed = per_text(gone, words.first)
    texts = part.column("text").to_pylist()
    raw, bounds = joined(part.column("text"))
    data = raw.tobytes()
    for i in np.flatnonzero(removed):
        first, last = words.first[i], words.first[i + 1]
        # A removed word goes with the white space up to the next word.
        begin = np.append(words.begin[first:last], bounds[i + 1])
        edges = np.flatnonzero(np.diff(np.r_[True, gone[first:last], True].astype(np.int8)))
        texts[i] = b"".join(data[begin[a]:begin[b]] for a, b in zip(edges[::2], edges[1::2])).decode()
    return pa.RecordBatch.from_arrays(
        [part.column("rest"), pa.array(texts, pa.string()), pa.array(sizes), pa.array(removed)],
        names=["rest", "text", "n_words", "n_removed"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield _without(part)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with what is left of ``text``, the words it had and those removed, one row for each.

    The columns are ``rest``, a struct of all columns of ``docs`` but ``text``, then ``text``,
    ``n_words`` and ``n_removed``. ``text`` lacks every word that lies in a window of 50 words which also stands in a document with
    a smaller ``doc_id``; what is left keeps its spacing. Windows are judged on the texts as given.
    A null ``doc_id`` is larger than all others and equal to itself; a null text is empty; repeated
    rows leave each other alone; an empty table gives an empty one.
    """
    share_package(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rest = F.struct(*[c for c in docs.columns if c != "text"])
    rows = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), F.xxhash64(text).alias("digest"),
                       text.alias("text"), rest.alias("rest"))
    ids = rows.select("id", "digest", F.crc32(F.col("text").cast("binary")).alias("sum")).distinct()
    first = ids.groupBy("digest", "sum").agg(F.min("id").alias("first"))

    # Equal texts share all anchors; they are settled by their ids, and only the first is looked at.
    anchors = rows.select("digest", "text").mapInArrow(_anchors, "anchor long, short long, place long")
    shared = (anchors.groupBy("anchor").agg(F.min("short").alias("low"), F.max("short").alias("high"))
                     .where("low <> high").select("anchor"))
    places = anchors.join(shared, "anchor").groupBy("short").agg(F.collect_set("place").alias("places"))
    # Written, so that the shuffled anchors are gone before the texts are shuffled.
    near = written(places.join(first.withColumn("short", F.col("digest").bitwiseAND(_SHORT)), "short")
                         .select(F.col("first").alias("id"), "digest", "places"))
    # All columns of ``rows`` are asked for, so that both joins with the texts can share one shuffle.
    windows = rows.join(near, ["id", "digest"]).select(*rows.columns, "places").mapInArrow(_windows, "window long, id long, place long")
    holders = (windows.groupBy("window").agg(F.min("id").alias("holder"), F.max("id").alias("last"))
                      .where("holder < last").select("window", "holder"))
    repeats = (windows.join(holders, "window").where("id > holder")
                      .groupBy("id").agg(F.collect_set("place").alias("places")))

    which = F.lit((1 << _TEXT_BITS) - 1)
    own = F.filter("places", lambda p: p.bitwiseAND(which) == F.col("digest").bitwiseAND(which))
    marks = (ids.join(first, ["digest", "sum"]).select("id", "digest", (F.col("id") > F.col("first")).alias("copy"))
                .join(repeats, "id", "left")
                .select("id", "digest", "copy", F.when(~F.col("copy"), F.transform(own, lambda p: F.shiftright(p, _TEXT_BITS))).alias("places")))
    kept = StructType().add(rows.schema["rest"]).add("text", "string").add("n_words", "long").add("n_removed", "long")
    return rows.join(marks, ["id", "digest"]).select("rest", "text", "copy", "places").mapInArrow(_cut, kept)
