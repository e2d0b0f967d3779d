"""Exact per-group hire counts and fact-row means, kept current while staged hires stream in.

Structured Streaming cannot run distinct aggregations, so each micro-batch is folded into
state tables with ``foreachBatch``:

* ``sums/batch_id=N``: per group, the weighted sum of durations and the fact-row count of
  batch N (additive across batches);
* ``keys/batch_id=N/year=Y``: the (group, rental_id) keys first seen in batch N, found by an
  anti join with the keys of earlier batches (pruned to the years present in the batch);
* ``counts/batch_id=N``: per group, the number of those new keys (distinct hires added).

Every write of batch N replaces only batch N's own folders and compares only with batches
before N, so replaying a batch after a restart gives the same state: nothing is lost or
counted twice. The published result sums the small per-batch tables. Late rows need no
special handling, because no state is ever dropped by a watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


class ExactGroupState:
    """State tables under ``root`` for groups ``group_cols`` with a ``year`` pruning column."""

    def __init__(self, root: str, group_cols: list[str]):
        self.root = root.rstrip("/")
        self.group_cols = group_cols

    def fold(self, rows: DataFrame, batch_id: int) -> None:
        """Fold one batch of ``(group_cols..., year, rental_id, duration, weight)`` rows into the state."""
        spark = rows.sparkSession
        g = self.group_cols
        sums = rows.groupBy(*g).agg(
            F.sum(F.col("duration") * F.col("weight")).cast("long").alias("sum_duration"),
            F.sum("weight").cast("long").alias("fact_rows"))
        sums.write.mode("overwrite").parquet(f"{self.root}/sums/batch_id={batch_id}")
        kc = [*g, "rental_id"] if "year" in g else [*g, "year", "rental_id"]
        keys = rows.select(*kc).distinct()
        keys_path = f"{self.root}/keys"
        if _exists(spark, keys_path):
            years = [r["year"] for r in keys.select("year").distinct().collect()]
            if years:
                earlier = (spark.read.schema(keys.schema.add("batch_id", T.LongType()))
                           .parquet(keys_path)
                           .where((F.col("batch_id") < batch_id) & F.col("year").isin(years))
                           .select(*kc))
                # NULL is a group value here, so keys compare NULL-safely
                keys = null_safe_join(keys, earlier, kc, "left_anti")
        out = f"{keys_path}/batch_id={batch_id}"
        keys.write.mode("overwrite").partitionBy("year").parquet(out)
        fresh = spark.read.schema(keys.schema).parquet(out)
        counts = fresh.groupBy(*g).agg(F.count(F.lit(1)).cast("long").alias("hires"))
        counts.write.mode("overwrite").parquet(f"{self.root}/counts/batch_id={batch_id}")

    def groups(self, spark: SparkSession, committed: int | None = None) -> DataFrame:
        """Current ``(group_cols..., hires, fact_rows, avg_duration)`` over all folded batches."""
        g = self.group_cols
        sums = spark.read.parquet(f"{self.root}/sums")
        counts = spark.read.parquet(f"{self.root}/counts")
        if committed is not None:
            sums = sums.where(F.col("batch_id") <= committed)
            counts = counts.where(F.col("batch_id") <= committed)
        s = sums.groupBy(*g).agg(F.sum("sum_duration").alias("_sd"), F.sum("fact_rows").alias("fact_rows"))
        c = counts.groupBy(*g).agg(F.sum("hires").cast("long").alias("hires"))
        return (null_safe_join(s, c, g, "left")
                 .select(*g, F.coalesce("hires", F.lit(0)).cast("long").alias("hires"),
                         F.col("fact_rows").cast("long").alias("fact_rows"),
                         (F.col("_sd") / F.col("fact_rows")).cast("double").alias("avg_duration")))


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str) -> DataFrame:
    """Join on ``cols`` where NULL equals NULL, keeping one copy of the key columns."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


def run_stream(source: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               once: bool = True):
    """Start ``source`` through ``handler`` with a checkpoint; with ``once`` process what is there and stop."""
    w = source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w
    q = w.start()
    if once:
        q.awaitTermination()
    return q
