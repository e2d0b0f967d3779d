"""Cut a collection into contiguous shards of nearly equal bytes.

Documents are put in order over many partitions; the partitions' totals give each one the bytes
before it, and so every document its place in the whole. The whole is cut at equal distances.
Everything is a DataFrame plan without Python code in the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from .common import stored

ROW_BYTES = 16


def measured(docs: DataFrame, row_bytes: int = ROW_BYTES) -> DataFrame:
    """``(doc_id, size, text_crc32)``: bytes that a document needs, and its text's checksum."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select("doc_id", (F.octet_length(data) + F.lit(row_bytes)).cast("long").alias("size"),
                       F.crc32(data).alias("text_crc32"))


def shard_by_bytes(rows: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot``, the place in the shard from 0.

    ``rows`` has ``doc_id``, ``size`` and ``text_crc32``. Shards follow the order of ``doc_id``,
    nulls first. A document lies in the shard that holds its middle byte, so a shard's total
    differs from an equal share by at most the documents at its two cuts. Repeated rows are
    separate documents; an empty table gives an empty one.
    """
    # The row number tells equal rows apart, so that no value of doc_id has to fit one partition.
    keyed = rows.withColumn("tie", F.monotonically_increasing_id())
    ordered = stored(keyed.repartitionByRange("doc_id", "text_crc32", "tie").withColumn("part", F.spark_partition_id()))
    parts = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    earlier = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    everything = W.orderBy("part").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    parts = parts.select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                         F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
                         F.sum("bytes").over(everything).alias("total"))
    to_here = W.partitionBy("part").orderBy("doc_id", "text_crc32", "tie")
    middle = (F.col("bytes_before") + F.sum("size").over(to_here.rowsBetween(W.unboundedPreceding, 0))
              - F.col("size") / 2)
    placed = stored(ordered.join(parts, "part")
                           .withColumn("place", F.col("rows_before") + F.row_number().over(to_here) - 1)
                           .withColumn("shard", F.least(F.lit(n_shards - 1), F.floor(middle * n_shards / F.col("total"))).cast("int"))
                           .select(*rows.columns, "shard", "place"))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))  # one row for each shard
    return (placed.join(F.broadcast(first), "shard")
                  .select(*rows.columns, "shard", (F.col("place") - F.col("first")).alias("slot")))
