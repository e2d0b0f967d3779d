"""Streaming extract staging: fetched bodies are staged as their lines land.

The lines of a fetch, a (url, fetched_at), may arrive in several micro-batches. Each batch stages
the fetches it has lines of, with all their lines so far, by the batch rules of ``plans.staging``:

* ``lines/batch_id=N``: the lines of batch N by day of fetch, so that later batches read few of them;
* ``fetches/batch_id=N``: one row per fetch of batch N with its extract id and verdict;
* ``rows/batch_id=N``: the staged rows of the accepted fetches, tagged with url and fetch time.

The current staging result is derived, not rewritten: per url the latest fetch seen wins (an
older fetch arriving late loses), as its last batch has staged it, urls sharing an extract id are skipped, and only rows of
winning accepted fetches count. A replayed batch rewrites only its own folders, so a restart
neither loses nor repeats a fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.catalog import extract_id
from ..operators.harmonize import ExtractSet, file_stats, timed_rows, verdicts
from ..plans.staging import STAGING_COLUMNS
from ..session import broadcast_if_few, small_table
from .exact_groups import run_stream

FETCH_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("extract_id", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("bad_rows", T.LongType()),
])


def landed_fetches(lines: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Store the lines of one batch; all lines so far of the fetches that it has lines of."""
    spark, path = lines.sparkSession, f"{root}/lines"
    (lines.withColumn("fetch_day", F.to_date("fetched_at")).write.mode("overwrite")
          .option("partitionOverwriteMode", "static").partitionBy("fetch_day").parquet(f"{path}/batch_id={batch_id}"))
    stored = T.StructType([*lines.schema.fields, T.StructField("fetch_day", T.DateType())])
    batch = spark.read.schema(stored).parquet(f"{path}/batch_id={batch_id}")
    fetches = small_table(batch.select("url", "fetched_at").distinct())
    days = [r["day"] for r in fetches.select(F.to_date("fetched_at").alias("day")).distinct().collect()]
    so_far = spark.read.schema(stored).parquet(path).where((F.col("batch_id") <= batch_id) & F.col("fetch_day").isin(days))
    return so_far.join(fetches, ["url", "fetched_at"], "left_semi").select(*lines.columns)


def stage_batch(lines: DataFrame, root: str, batch_id: int) -> None:
    """Stage the fetches of one batch into ``fetches/`` and ``rows/``."""
    x = ExtractSet(landed_fetches(lines, root, batch_id))
    typed = x.typed()
    # one row per fetch, from all its records: computed once for the verdicts and for the rows
    v = small_table(verdicts(x.layout, file_stats(typed)).withColumn("extract_id", extract_id("url")))
    v.select("url", "fetched_at", "extract_id", "reason", F.col("bad_rows").cast("long")).write.mode(
        "overwrite").parquet(f"{root}/fetches/batch_id={batch_id}")
    ok = broadcast_if_few(v.where(F.col("reason").isNull()).select("url", "fetched_at", "extract_id"))
    rows = timed_rows(typed.join(ok, ["url", "fetched_at"]),
                      "url", "fetched_at", "rental_id", "start_date", "end_date",
                      F.nullif(F.col("start_name"), F.lit("")).alias("startstation_name"),
                      F.nullif(F.col("end_name"), F.lit("")).alias("endstation_name"),
                      F.concat("extract_id", F.lit(".parquet")).alias("export_id"))
    rows.write.mode("overwrite").parquet(f"{root}/rows/batch_id={batch_id}")


def seen_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Every fetch seen so far, as the last batch with lines of it has staged it."""
    f = spark.read.schema(FETCH_SCHEMA).parquet(f"{root}/fetches")
    last = f.groupBy("url", "fetched_at").agg(
        F.max_by(F.struct("extract_id", "reason", "bad_rows", "batch_id"), "batch_id").alias("f"))
    return last.select("url", "fetched_at", "f.*")


def current_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Per url its latest fetch seen so far, with verdict and whether its id is usable."""
    latest = seen_fetches(spark, root).groupBy("url").agg(
        F.max_by(F.struct("fetched_at", "extract_id", "reason", "batch_id"), "fetched_at").alias("c"))
    cur = latest.select("url", "c.*")
    shared = F.count(F.lit(1)).over(Window.partitionBy("extract_id"))
    return cur.withColumn("usable", (F.col("extract_id") != "") & (shared == 1))


def staged_result(spark: SparkSession, root: str) -> DataFrame:
    """The staging rows of all fetches seen so far, as batch staging over all dates would give."""
    cur = current_fetches(spark, root).where(F.col("usable") & F.col("reason").isNull())
    rows, key = spark.read.parquet(f"{root}/rows"), ["url", "fetched_at", "batch_id"]
    return rows.join(cur.select(*key), key, "left_semi").select(*STAGING_COLUMNS)


def rejected_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Every fetch seen with a failing verdict (or skipped for a missing or shared id)."""
    return seen_fetches(spark, root).where(F.col("reason").isNotNull() | (F.col("extract_id") == ""))


def stream_extract_ingest(lines: DataFrame, root: str, once: bool = True):
    """Stage fetched extract bodies continuously from a stream of their lines."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        stage_batch(batch, root, batch_id)

    return run_stream(lines, handle, f"{root}/checkpoint", once)
