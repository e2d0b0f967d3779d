"""Refresh jobs: reload a window of extracts and bring the fact and mart up to date.

``incremental_mart_refresh`` touches only what changed: the staging partitions of the
reloaded exports, the fact's day partitions whose rows changed and the mart's year
partitions of those days. Affected days are found before the staging table changes (the
old rows of reloaded exports) and from the new rows, both tiny per-day tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import broadcast_if_few, materialize
from ..sources.warehouse import exists, replace_table, store_day_partitioned
from . import models
from .staging import read_staging, replace_staging, stage_trips, upsert_exports, write_staging

MART_SCHEMA = T.StructType([
    T.StructField("borough", T.StringType()), T.StructField("avg_duration", T.DoubleType()),
    T.StructField("hires", T.LongType()), T.StructField("geometry", T.StringType()),
    T.StructField("population", T.LongType()), T.StructField("year", T.LongType()),
])
FACT_SCHEMA = T.StructType([
    T.StructField("rental_id", T.LongType()), T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("end_date", T.TimestampNTZType()), T.StructField("duration", T.LongType()),
    T.StructField("startstation_name", T.StringType()), T.StructField("endstation_name", T.StringType()),
    T.StructField("startstation_borough", T.StringType()), T.StructField("endstation_borough", T.StringType()),
    T.StructField("start_day", T.DateType()),
])


def store_mart_by_year(mart: DataFrame, path: str, mode: str) -> None:
    (mart.write.mode("overwrite").option("partitionOverwriteMode", mode)
         .partitionBy("year").parquet(path))


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MART_SCHEMA).parquet(path).select(*models.MART_COLUMNS)


def _recorded(spark: SparkSession, path: str, column: str, kind: str) -> DataFrame:
    """Values that an earlier refresh recorded at ``path``; kept apart, since the record is about to be replaced."""
    if exists(spark, f"{path}/_SUCCESS"):
        return materialize(spark.read.schema(f"{column} {kind}").parquet(path))
    return spark.createDataFrame([], f"{column} {kind}")


def incremental_mart_refresh(lines: DataFrame, stations: DataFrame, geo: DataFrame, source: DataFrame, root: str,
                             lo: str, hi: str) -> DataFrame:
    """Bring staging, fact and mart under ``root`` to ``source`` with the extracts of [lo, hi] reloaded.

    Only exports, fact days and mart years that change are rewritten. Exports that a refresh of another
    window reloaded get their rows of ``source`` back. Reloaded exports and affected days are recorded
    before staging changes, so a refresh that stopped is completed by the next one.
    """
    spark = lines.sparkSession
    staging_path, fact_path, mart_path = (f"{root}/{name}" for name in ("staged_trips", "bh_fact", "bh_core_agg"))
    new_rows = materialize(stage_trips(lines, lo, hi).rows())
    fresh = new_rows.select("export_id").distinct()
    earlier = _recorded(spark, f"{root}/reloaded", "export_id", "string")
    back = earlier.join(fresh, "export_id", "left_anti")
    rows = new_rows
    if not back.isEmpty():
        rows = materialize(new_rows.unionByName(source.join(broadcast_if_few(back), "export_id", "left_semi").select(*new_rows.columns)))
    changed = materialize(earlier.union(fresh).distinct())
    replace_table(changed, f"{root}/reloaded")

    def finish() -> DataFrame:
        replace_table(fresh, f"{root}/reloaded")
        replace_table(spark.createDataFrame([], "day date"), f"{root}/days")
        return read_mart(spark, mart_path)

    def replace_whole(staged: DataFrame) -> DataFrame:
        store_day_partitioned(models.trip_fact(staged, stations), fact_path)
        store_mart_by_year(models.borough_year_mart(models.trip_fact(staged, stations), geo), mart_path, "static")
        return finish()

    stored = all(exists(spark, f"{path}/_SUCCESS") for path in (staging_path, fact_path, mart_path))
    # Spark's dynamic overwrite cannot empty a partition: where an export or a day has no rows left,
    # tables are replaced whole instead.
    if not stored or not changed.join(rows, "export_id", "left_anti").isEmpty():
        return replace_whole(replace_staging(upsert_exports(source, new_rows), staging_path))
    old_days = read_staging(spark, staging_path).join(broadcast_if_few(changed), "export_id", "left_semi").select(F.to_date("start_date").alias("day"))
    days = old_days.unionByName(rows.select(F.to_date("start_date").alias("day"))).unionByName(_recorded(spark, f"{root}/days", "day", "date"))
    days = materialize(days.distinct())
    replace_table(days, f"{root}/days")
    write_staging(rows, staging_path)
    staged = read_staging(spark, staging_path)
    touched = staged.join(broadcast_if_few(days), F.to_date("start_date") == F.col("day"), "left_semi")
    if not days.join(touched.select(F.to_date("start_date").alias("day")).distinct(), "day", "left_anti").isEmpty():
        return replace_whole(staged)
    store_day_partitioned(models.trip_fact(touched, stations), fact_path, mode="dynamic")
    # the affected years are a handful of values: a literal filter prunes fact partitions
    years = [r["y"] for r in days.select(F.year("day").alias("y")).distinct().collect()]
    fact = spark.read.schema(FACT_SCHEMA).parquet(fact_path)
    in_years = fact.where(F.year("start_day").isin(years)).drop("start_day")
    store_mart_by_year(models.borough_year_mart(in_years, geo), mart_path, "dynamic")
    return finish()
