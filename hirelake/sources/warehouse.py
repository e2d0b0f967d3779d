"""Writers for stored tables: whole replacement, day-partitioned facts and views.

A stored table is a Parquet folder. Every writer states its overwrite mode explicitly, so a
session-wide ``partitionOverwriteMode`` never changes what a write replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def replace_table(df: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Replace the table at ``path`` whole with ``df`` and return the stored rows."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
       .option("compression", compression).parquet(path))
    return df.sparkSession.read.parquet(path).select(*df.columns)


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str],
                       compression: str = "snappy", max_records_per_file: int = 0) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for (dynamic overwrite)."""
    w = (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .option("compression", compression).partitionBy(*partition_cols))
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.parquet(path)


def day_partitioned(fact: DataFrame, day_col: str = "start_day", time_col: str = "start_date",
                    cluster_col: str = "startstation_borough") -> DataFrame:
    """Lay out fact rows for a per-day partitioned write, ordered by ``cluster_col`` within each file.

    Rebalancing by day keeps each day in one file, while adaptive execution splits a hot day over
    several tasks and merges small ones. Unlike ranges, it needs no sample, for which the fact would be
    computed twice.
    """
    out = fact.withColumn(day_col, F.to_date(F.col(time_col)))
    return out.hint("rebalance", day_col).sortWithinPartitions(day_col, cluster_col)


def store_day_partitioned(fact: DataFrame, path: str, day_col: str = "start_day",
                          time_col: str = "start_date", cluster_col: str = "startstation_borough",
                          mode: str = "static", observation=None, metrics: list | None = None) -> None:
    """Store a fact partitioned by day and ordered by ``cluster_col`` within each day.

    ``mode='static'`` replaces the whole table; ``'dynamic'`` replaces only the days present.
    With ``observation``, the ``metrics`` are observed during the write itself.
    """
    laid = day_partitioned(fact, day_col, time_col, cluster_col)
    if observation is not None:
        laid = laid.observe(observation, *metrics)
    (laid.write.mode("overwrite").option("partitionOverwriteMode", mode)
         .partitionBy(day_col).parquet(path))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view without storing rows."""
    df.createOrReplaceTempView(name)
    return df
