"""Write a collection's token ids as compressed files, and read documents back from them.

Every text is encoded once, and the ids are stored and counted. With that one table of counts,
blocks of whole documents are coded in the order of ``doc_id``. Under the given path, ``frequencies`` has the table and ``blocks`` one
row for each block, with its documents' ids and lengths beside the coded ids (see ``codec``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .codec import Block, Frequencies, decode, encode
from .common import share_package, stored
from .tokens import encoded, id_type

BLOCK_TOKENS = 1 << 20
_BLOCKS = ("part int, block int, start_in_part long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
           "lanes int, states binary, offsets array<long>, words binary, crc32 long")


def text_ids(docs: DataFrame, tokenizer: str, end_id: int, kind: str) -> DataFrame:
    """``doc_id``, ``tie`` (a hash of the text) and ``ids``, numbers of the type ``kind``, of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.astype(kind).tobytes() for x in encoded(batch.column("text"), tokenizer, end_id)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("tie"), pa.array(ids, pa.binary())],
                                             names=["doc_id", "tie", "ids"])

    share_package(docs.sparkSession)
    return (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
                .mapInArrow(run, "doc_id long, tie long, ids binary"))


def count_ids(texts: DataFrame, kind: str) -> DataFrame:
    """``(id, n)``: how often each token id occurs in the result of ``text_ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                seen = np.bincount(np.frombuffer(ids.as_buffer(), dtype=kind), minlength=len(total))
                seen[:len(total)] += total
                total = seen
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])

    return texts.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _table(frequencies: DataFrame) -> Frequencies:
    """The table on the driver: one number for each id of the vocabulary."""
    rows = frequencies.toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, dtype=np.int64)
    counts[rows["id"]] = rows["n"]
    return Frequencies(counts)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, block_tokens: int = BLOCK_TOKENS) -> None:
    """Write the ids of every text of ``docs`` (``doc_id``, ``text``), each followed by ``end_id``.

    Order: ``doc_id``, nulls first, then a hash of the text. A null text is empty, repeated rows
    are separate documents, and an empty table gives files without blocks. ``path`` must not exist.
    """
    spark = docs.sparkSession
    kind = id_type(tokenizer, end_id)
    texts = stored(text_ids(docs, tokenizer, end_id, kind))
    count_ids(texts, kind).coalesce(1).write.parquet(f"{path}/frequencies")
    table = spark.sparkContext.broadcast(_table(spark.read.parquet(f"{path}/frequencies")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, start = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        waiting: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            nonlocal number, start
            made = encode(np.concatenate(waiting), table.value)
            row = {"part": part, "block": number, "start_in_part": start, "n_tokens": made.n_ids, "doc_ids": doc_ids[:],
                   "doc_tokens": [len(x) for x in waiting], "lanes": made.lanes, "states": made.states,
                   "offsets": made.offsets, "words": made.words, "crc32": made.crc32}
            number, start = number + 1, start + made.n_ids
            doc_ids.clear()
            waiting.clear()
            return pa.RecordBatch.from_pylist([row], schema=schema)

        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                doc_ids.append(doc_id)
                waiting.append(np.frombuffer(ids.as_py(), dtype=kind))
                size += len(waiting[-1])
                if size >= block_tokens:
                    yield block()
                    size = 0
        if waiting:
            yield block()

    longs = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("start_in_part", pa.int64()), ("n_tokens", pa.int64()),
                        ("doc_ids", longs), ("doc_tokens", longs), ("lanes", pa.int32()), ("states", pa.binary()),
                        ("offsets", longs), ("words", pa.binary()), ("crc32", pa.int64())])
    (texts.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
          .mapInArrow(run, _BLOCKS).write.parquet(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents from the files at ``path``: ``doc_id``, ``start`` (ids before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. Damaged blocks raise an error.
    """
    share_package(spark)
    table = spark.sparkContext.broadcast(_table(spark.read.parquet(f"{path}/frequencies")))
    blocks = spark.read.parquet(f"{path}/blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode(Block(row["n_tokens"], row["lanes"], row["states"], row["offsets"], row["words"], row["crc32"]), table.value)
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                data = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(starts + row["start_in_part"]),
                     pa.array([data[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())],
                    names=["part", "doc_id", "start_in_part", "ids"])

    earlier = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row for each task that wrote
                   .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return (blocks.mapInArrow(run, "part int, doc_id long, start_in_part long, ids binary")
                  .join(F.broadcast(parts), "part")
                  .select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "ids"))
