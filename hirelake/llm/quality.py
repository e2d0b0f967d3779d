"""Quality rules for documents, with lines that many documents of a host share taken out.

A document fails at once when it is short or repeats itself. For the others, every line is
normalised (case and spacing) and hashed, and the distinct documents that hold it are counted
for each host. Lines over the limit are furniture of the site: they are cut from the texts, and
documents that have too little left without them fail.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import broadcast_if_few
from .common import share_package, stored
from .words import U64, Words, mix, per_text, slices

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line belongs to the host when it stands in this share of the host's documents, and in so
# many at least.
LINE_SHARE = 0.1
LINE_DOCUMENTS = 10
# Share of a document's words that other lines must hold.
LEFT_SHARE = 0.5

SYMBOLS = b"#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Lines(NamedTuple):
    """Lines that have words: hash, text, number within the text, bytes and count of words of each."""

    hashes: np.ndarray
    text_of: np.ndarray
    number: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    words: np.ndarray


def _lines(words: Words) -> Lines:
    bounds = words.bounds
    breaks = np.flatnonzero(words.data == 10)
    begin = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, bounds[1:]]))
    sizes = np.diff(np.searchsorted(breaks, bounds)) + 1
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    number = np.arange(len(begin)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    from_word, to_word = np.searchsorted(words.begin, begin), np.searchsorted(words.begin, end)
    full = to_word > from_word
    return Lines(words.runs(from_word[full], to_word[full]), *(x[full] for x in (text_of, number, begin, end, to_word - from_word)))


def _hold(part: pa.RecordBatch) -> pa.RecordBatch:
    """Hashes of each text's lines, and of all its words as ``copy``."""
    folded = Words(part.column("text"), lower=True)
    lines = _lines(folded)
    first = pa.array(np.searchsorted(lines.text_of, np.arange(part.num_rows + 1)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [part.column("source"), pa.array(folded.runs(folded.first[:-1], folded.first[1:]).view(np.int64)),
         pa.ListArray.from_arrays(first, pa.array(lines.hashes.view(np.int64)))], names=["source", "copy", "lines"])


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys together, first occurrence first, and where groups begin."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return order, new


def _measure(part: pa.RecordBatch) -> pa.RecordBatch:
    texts = part.column("text")
    words, folded = Words(texts), Words(texts, lower=True)
    data, bounds, n = words.data, words.bounds, len(texts)
    salt = mix(np.arange(n, dtype=U64) + U64(1))

    solid = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=solid[1:])
    chars = solid[words.end] - solid[words.begin]

    at = words.windows(3)
    order, new = _groups(mix(words.runs(at, at + 3) ^ salt[words.text_of[at]]))
    again = np.zeros(len(words.hashes) + 2, dtype=bool)
    last = np.append(new[1:], True)
    again[at[order[~(new & last)]]] = True
    repeated = again[:-2].copy()
    repeated[1:] |= again[:-3]
    repeated[2:] |= again[:-4]

    lines = _lines(folded)
    order, new = _groups(mix(words.spans(lines.begin, lines.end) ^ salt[lines.text_of]))
    doubles = np.zeros(len(order), dtype=bool)
    doubles[order[~new]] = True
    first_line = np.searchsorted(lines.text_of, np.arange(n + 1))

    common = part.column("common").fill_null([])
    holder = np.repeat(np.arange(n), np.asarray(common.value_lengths()))
    gone = np.isin(mix(lines.hashes ^ salt[lines.text_of]), mix(np.asarray(common.flatten()).view(U64) ^ salt[holder]))
    host_words = per_text(lines.words * gone, first_line)
    if gone.any():
        left = texts.to_pylist()
        for i in np.flatnonzero(host_words):
            own = slice(first_line[i], first_line[i + 1])
            cut = set(lines.number[own][gone[own]].tolist())
            left[i] = "\n".join(x for k, x in enumerate(left[i].split("\n")) if k not in cut)
        texts = pa.array(left, pa.string())

    symbols = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))
    counts = [np.diff(words.first), per_text(chars, words.first), per_text(symbols, bounds),
              per_text(doubles, first_line), per_text(repeated, words.first)]
    return pa.RecordBatch.from_arrays([part.column("rest"), texts, *map(pa.array, counts), pa.array(host_words)],
                                      names=["rest", "text", *_COUNTS, "host_words"])


def _hold_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield _hold(part)


def _measure_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield _measure(part)


def common_lines(docs: DataFrame, line_share: float = LINE_SHARE, line_documents: int = LINE_DOCUMENTS) -> DataFrame:
    """``(host, common)``: hashes of the lines that many distinct documents of a host hold.

    Copies of a document, which have the same words but for case and spacing, are one document, of
    the host and of those that hold a line. Hosts without such lines are left out.
    """
    share_package(docs.sparkSession)
    held = docs.select("source", "text").mapInArrow(_hold_all, "source string, copy long, lines array<long>")
    # Every document also holds the line null, which thus counts the documents of the host.
    lines = held.select("source", "copy", F.explode(F.array_append("lines", F.lit(None).cast("long"))).alias("line"))
    counts = stored(lines.groupBy("source", "line").agg(F.countDistinct("copy").alias("holders"))
                         .where(F.col("line").isNull() | (F.col("holders") >= line_documents)))
    hosts = counts.where("line IS NULL").select(F.col("source").alias("host"), F.col("holders").alias("documents"))
    return (counts.where("line IS NOT NULL").join(hosts, F.col("source").eqNullSafe(F.col("host")))
                  .where(F.col("holders") >= line_share * F.col("documents"))
                  .groupBy("host").agg(F.collect_list("line").alias("common")))


def judge(docs: DataFrame, line_share: float = LINE_SHARE, line_documents: int = LINE_DOCUMENTS,
          left_share: float = LEFT_SHARE) -> DataFrame:
    """``docs`` without the lines common to each host (``source``), with counts and a verdict for each row.

    The columns are ``doc_id``, ``rest``, a struct of all columns of ``docs`` but ``text``, then
    ``text`` without the common lines, the counts of the text as given, ``host_words``, the words in
    common lines, ``base_failed`` and ``kept``. ``base_failed`` marks documents under 50 words or
    with over half their words in repeated three-word windows. ``kept`` is false for those, and
    where the common lines leave less than ``left_share`` of the words.

    A null text stays null and fails; null hosts form one host; repeated rows stay and get the same
    verdict; an empty table gives an empty one.
    """
    common = broadcast_if_few(stored(common_lines(docs, line_share, line_documents)))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"), "text")
    schema = StructType().add(rows.schema["rest"]).add("text", "string")
    for count in (*_COUNTS, "host_words"):
        schema.add(count, "long")
    measured = (rows.join(common, F.col("rest.source").eqNullSafe(F.col("host")), "left")
                    .select("rest", "text", "common").mapInArrow(_measure_all, schema))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.col("host_words")
    return (measured.select(F.col("rest.doc_id").alias("doc_id"), "*")
                    .withColumn("base_failed", failed)
                    .withColumn("kept", ~F.col("base_failed") & (left >= left_share * F.col("n_words"))))
