"""Readers for the source tables, one Parquet file or folder per table under a data folder.

Each reader projects the declared columns so that Parquet column pruning and predicate
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared columns of each source table, in order.
COLUMNS = {
    "index_pages": ["page_id", "fetched_at", "html"],
    "url_catalog": ["line_no", "url"],
    "extract_lines": ["url", "fetched_at", "line_no", "line"],
    "manifest_files": ["manifest_id", "written_at", "body"],
    "staged_trips": [
        "rental_id", "start_date", "end_date", "startstation_name", "endstation_name", "export_id",
    ],
    "lake_rows": ["extract_id", "row_no", "names", "fields"],
    "lake_manifest": ["extract_id", "date_from", "date_to", "row_count"],
    "station_boroughs": ["station_name", "borough"],
    "borough_outlines": ["District", "Geometry"],
    "borough_population": ["id", "borough", "population", "coordinates"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry heavy per-row parsing: a scan with fewer splits than the
# cluster has cores is spread over all cores first.
SPREAD = {"extract_lines"}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when its scan yields fewer partitions than cores.

    A large input already has many splits and is returned unchanged (no shuffle); a table
    stored as one row group would otherwise be parsed by a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``data_dir`` with its declared columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    cols = COLUMNS.get(name)
    df = df.select(*cols) if cols else df
    return spread(df) if name in SPREAD else df


class Tables:
    """Lazy access to the source tables of one data folder: ``Tables(spark, d).staged_trips``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in COLUMNS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
