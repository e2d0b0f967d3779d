"""Mix sources of text to target weights.

A van der Corput sequence, mapped through the cumulated target shares, says which source each
slot of the mix belongs to, so that every stretch of the mix holds the sources in proportion.
Each source's documents are shuffled, laid end to end and cut into blocks of equally many words;
the n-th slot of a source takes its n-th block. A source whose target exceeds its size is passed
through again. Everything is a DataFrame plan without Python code in the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .common import blocks_for, stored, word_count

BLOCK_WORDS = 2048
MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
_CELLS = 1024
_CHUNK = 1 << 16


def sized(docs: DataFrame, *more: Column) -> DataFrame:
    """``(doc_id, source, size)`` and ``more`` columns: every document with its number of words."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *more)


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: ``(source_no, source, source_size, target)``.

    Sources in code-point order, null last, get the weights in turn and share the size of the
    whole collection by them. No source exceeds ``max_repeats`` times its size; what it can't
    take goes to the others by weight. There is one row per source, and the table of sources is
    sorted in one task.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    by_room = W.orderBy((F.col("cap") / F.col("weight")).asc(), "source_no")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                 .withColumn("source_no", F.row_number().over(by_name) - 1)
                 .withColumn("weight", F.element_at(cycle, (F.col("source_no") % len(weights) + 1).cast("int")))
                 .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats))))
    before = by_room.rowsBetween(W.unboundedPreceding, -1)
    after = by_room.rowsBetween(0, W.unboundedFollowing)
    everything = by_room.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    # Words for each unit of weight if exactly the sources with less room were full. It is
    # largest where that is true.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (rows.withColumn("level", level).withColumn("level", F.max("level").over(everything))
                .select("source_no", "source", "source_size",
                        F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def van_der_corput(n: Column) -> Column:
    """The n-th point of the base-2 van der Corput sequence in [0, 1)."""
    return F.conv(F.reverse(F.lpad(F.bin(n), 48, "0")), 2, 10).cast("double") / F.lit(float(1 << 48))


def schedule(shares: DataFrame, n_slots: int) -> DataFrame:
    """``(source_no, block, slot)``: which source's next block each slot of the mix takes."""
    total = W.orderBy("source_no")
    high = F.sum("target").over(total.rowsBetween(W.unboundedPreceding, 0))
    whole = F.sum("target").over(total.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    spans = (shares.where("target > 0")
                   .select("source_no", ((high - F.col("target")) / whole).alias("low"), (high / whole).alias("high"))
                   .withColumn("cell", F.explode(F.sequence((F.col("low") * _CELLS).cast("int"),
                                                            (F.col("high") * _CELLS).cast("int")))))
    slots = (shares.sparkSession.range(n_slots).withColumnRenamed("id", "slot")
                   .withColumn("point", van_der_corput(F.col("slot")))
                   .withColumn("cell", (F.col("point") * _CELLS).cast("int"))
                   .join(spans, "cell").where("point >= low AND point < high")
                   .select("source_no", "slot", F.floor(F.col("slot") / _CHUNK).alias("chunk")))
    # Rank within chunks of slots, plus the slots of all chunks before: no source is one task's work.
    inside = F.row_number().over(W.partitionBy("source_no", "chunk").orderBy("slot")) - 1
    earlier = W.partitionBy("source_no").orderBy("chunk").rowsBetween(W.unboundedPreceding, -1)
    counts = (slots.groupBy("source_no", "chunk").count()
                   .select("source_no", "chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier")))
    return (slots.withColumn("inside", inside).join(counts, ["source_no", "chunk"])
                 .select("source_no", (F.col("inside") + F.col("earlier")).alias("block"), "slot"))


def laid_out(rows: DataFrame, shares: DataFrame, n_rows: int, seed: int = 0) -> DataFrame:
    """Shuffle each source's rows and add ``begin``, the words before a row in its source.

    ``rows`` has ``doc_id``, ``source`` and ``size`` and may have more columns, which stay. Rows
    are ordered by a hash; its leading bits form the blocks in which sums are run.
    """
    hashed = (rows.withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "size"))
                  .withColumn("part", F.shiftright("order", 64 - blocks_for(n_rows))))
    same = hashed["source"].eqNullSafe(shares["source"])
    numbered = hashed.join(shares, same).drop(shares["source"])
    to_here = W.partitionBy("source_no", "part").orderBy("order", "doc_id", "size")
    earlier = W.partitionBy("source_no").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = (numbered.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
                     .select("source_no", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier")))
    return (numbered.withColumn("row", F.row_number().over(to_here))
                    .withColumn("inside", F.sum("size").over(to_here.rowsBetween(W.unboundedPreceding, 0)) - F.col("size"))
                    .join(parts, ["source_no", "part"])
                    .withColumn("begin", F.col("inside") + F.col("earlier"))
                    .drop("order", "inside", "earlier"))


def passes(rows: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row for each time the mix takes words of a row of ``laid_out``.

    ``repeat`` counts the passes through the source, ``at`` is the position in the source's part
    of the mix and ``words`` the words taken. A row of which nothing is taken has one row with
    ``words`` 0.
    """
    wanted = F.round("target").cast("long")
    each = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda p: F.struct(
        p.alias("repeat"), (p * F.col("source_size") + F.col("begin")).alias("at"),
        F.greatest(F.lit(0), F.least(F.col("size"), wanted - p * F.col("source_size") - F.col("begin"))).alias("words")))
    return (rows.withColumn("take", F.explode(F.filter(each, lambda t: (t["words"] > 0) | (t["repeat"] == 0))))
                .select("*", "take.*").drop("take"))


def mix(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
        block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix, as the pieces of documents that fill its slots.

    ``sizes`` has ``doc_id``, ``source``, ``size`` and any further columns, which stay. Each row
    returned is a run of words of one document: ``slot`` of the mix, ``repeat`` (0 for the first
    pass), ``first_word`` within the document and ``words``. ``source_size`` and ``target`` repeat
    those of its source; ``source_no``, ``part`` and ``row`` together name the input row. A
    document of which nothing is taken has one row with ``words`` 0 and no slot. Nulls in
    ``source`` form a source of their own; null sizes count as 0; repeated rows are separate
    documents; an empty table gives an empty mix. The same input gives the same mix.
    """
    sizes = stored(sizes.withColumn("size", F.coalesce("size", F.lit(0)).cast("long")))
    shares = stored(targets(sizes, weights, max_repeats))
    n_rows, n_words = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    taken = passes(laid_out(sizes, shares, n_rows, seed), max_repeats)
    last = F.greatest("at", F.col("at") + F.col("words") - 1)
    pieces = (taken.withColumn("block", F.explode(F.sequence(F.floor(F.col("at") / block_words),
                                                             F.floor(last / block_words))))
                   .withColumn("from", F.greatest("at", F.col("block") * block_words))
                   .withColumn("to", F.least(F.col("at") + F.col("words"), (F.col("block") + 1) * block_words)))
    slots = schedule(shares, -(-n_words // block_words))
    # Blocks that the sequence has no slot left for, a few for each source, come last.
    return (pieces.join(slots, ["source_no", "block"], "left")
                  .withColumn("slot", F.when(F.col("words") > 0, F.coalesce("slot", F.lit(n_words) + F.col("block"))))
                  .withColumn("first_word", F.col("from") - F.col("at"))
                  .withColumn("words", F.col("to") - F.col("from"))
                  .drop("block", "from", "to", "at", "begin"))


def words_taken(pieces: DataFrame) -> DataFrame:
    """How many words the mix takes of each document, repeats counted."""
    return (pieces.groupBy("source_no", "part", "row")
                  .agg(*[F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")],
                       F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
                  .drop("source_no", "part", "row"))
