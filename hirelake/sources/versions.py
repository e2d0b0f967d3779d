"""Published tables of which readers always see one whole version.

Under the table's folder, ``versions`` holds the stored versions and ``published`` an empty file for
each publication, numbered and named after its version. The last one counts, and creating it is a
single step. Versions stay, so an earlier one can be published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .warehouse import exists


def store_version(table: DataFrame, root: str) -> str:
    """Store ``table`` whole, unless that was done before, and return the version's name, which depends on its rows alone."""
    row = F.xxhash64(*table.columns).cast("decimal(20,0)")
    other = F.hash(*table.columns).cast("decimal(20,0)") * F.col("_count")
    repeated = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_count"))
    count, first, second = repeated.agg(F.coalesce(F.sum("_count"), F.lit(0)), F.sum(row * F.col("_count")), F.sum(other)).first()
    version = f"{count}_{int(first or 0) % (1 << 64):016x}{int(second or 0) % (1 << 64):016x}"
    path = f"{root}/versions/{version}"
    if not exists(table.sparkSession, f"{path}/_SUCCESS"):
        table.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return version


def _publications(spark: SparkSession, root: str) -> list[str]:
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/published")
    if not exists(spark, f"{root}/published"):
        return []
    return sorted(f.getPath().getName() for f in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder))


def published_version(spark: SparkSession, root: str) -> str | None:
    """Name of the version that readers see, or None before the first publication."""
    all_ = _publications(spark, root)
    return all_[-1].partition("-")[2] if all_ else None


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Let readers see a stored version from now on; nothing happens if they see it already."""
    if published_version(spark, root) == version:
        return
    if not exists(spark, f"{root}/versions/{version}/_SUCCESS"):
        raise ValueError(f"version {version} is not stored whole")
    last = _publications(spark, root)
    number = int(last[-1].partition("-")[0]) + 1 if last else 1
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/published/{number:09d}-{version}")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark, False).close()


def read_version(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Rows of a stored version, by default of the one published."""
    return spark.read.parquet(f"{root}/versions/{version or published_version(spark, root)}")
