"""One window through every stage, each reading what the one before has stored.

Listing pages give the saved catalog, its extracts go to the lake, and the lake's manifest chooses
what is staged from there for the checked models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.catalog import extract_links, read_url_catalog, write_url_catalog
from ..sources.manifest import select_extracts_by_manifest
from ..sources.seeds import load_boundaries, load_population_seed, load_station_seed
from ..sources.tables import Tables
from . import models
from .ingest import ingest_to_lake, manifest_files
from .staging import read_staging, stage_from_lake, write_staging

STEP_SCHEMA = T.StructType([T.StructField("step", T.StringType()),
                            T.StructField("rows", T.LongType())])


def end_to_end_refresh(spark: SparkSession, tables: Tables, root: str, lo: str, hi: str,
                       on_failure: str = "warn") -> DataFrame:
    """Run the stages in order for [lo, hi] under ``root``; returns (step, rows) per stage."""
    steps = []
    links = extract_links(tables.index_pages)
    write_url_catalog(links, f"{root}/url_catalog")
    steps.append(("listing", links.count()))
    catalog = read_url_catalog(spark, f"{root}/url_catalog")
    steps.append(("catalog", catalog.count()))
    statuses = ingest_to_lake(catalog, tables.extract_lines, lo, hi, f"{root}/lake")
    steps.append(("ingest_loaded", statuses.where(F.col("status") == "loaded").count()))
    chosen = manifest_files(spark, f"{root}/lake")
    run = stage_from_lake(spark, f"{root}/lake", select_extracts_by_manifest(chosen, lo, hi))
    staging = f"{root}/staged_trips"
    if not _has(spark, staging):
        write_staging(tables.staged_trips, staging)
    write_staging(run.rows(), staging)
    staged = read_staging(spark, staging)
    steps.append(("staging", staged.count()))
    outlines = load_boundaries(tables.borough_outlines, f"{root}/dim_geospatial")
    stations = load_station_seed(tables.station_boroughs, f"{root}/dim_boroughs")
    population = load_population_seed(tables.borough_population, f"{root}/dim_population")
    steps.append(("seeds", outlines.count() + stations.count() + population.count()))
    report = models.checked_build(staged, stations, outlines, population, f"{root}/models", on_failure)
    failures = report.agg(F.sum(F.coalesce("failures", F.lit(0)))).collect()[0][0]
    steps.append(("check_failures", int(failures or 0)))
    return spark.createDataFrame(steps, STEP_SCHEMA)


def _has(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)
