"""Seeds and outlines: small dimension tables stored under declared schemas, replaced whole.

Each loader accepts parsed rows (a DataFrame) or, through ``read_*_csv``, the CSV file the
rows come from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .warehouse import replace_table

STATION_SCHEMA = T.StructType([T.StructField("station_name", T.StringType()),
                               T.StructField("borough", T.StringType())])
POPULATION_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("borough", T.StringType()),
                                  T.StructField("population", T.LongType()),
                                  T.StructField("coordinates", T.StringType())])
OUTLINE_SCHEMA = T.StructType([T.StructField("District", T.StringType()),
                               T.StructField("Geometry", T.StringType())])


def read_seed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A seed CSV with a header row, read as UTF-8 under ``schema``."""
    return spark.read.schema(schema).option("header", True).option("encoding", "UTF-8").csv(path)


def read_outlines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Outline CSV: quoted values may span lines; both columns stay text."""
    return (spark.read.schema(OUTLINE_SCHEMA).option("header", True).option("multiLine", True)
                 .option("escape", '"').csv(path))


def load_station_seed(rows: DataFrame, path: str) -> DataFrame:
    return replace_table(rows.to(STATION_SCHEMA), path)


def load_population_seed(rows: DataFrame, path: str) -> DataFrame:
    return replace_table(rows.to(POPULATION_SCHEMA), path)


def load_boundaries(rows: DataFrame, path: str) -> DataFrame:
    return replace_table(rows.to(OUTLINE_SCHEMA), path)
