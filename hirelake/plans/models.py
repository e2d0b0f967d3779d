"""The warehouse models: borough dimension, hire fact, borough-year mart and the checked build.

* ``geo_dimension``: each outline with its population, ``District`` renamed to ``borough``.
* ``trip_fact``: each staged hire with its whole-minute duration and start and end boroughs.
* ``borough_year_mart``: hires and mean duration per start year and start borough, with the
  borough's outline and population. Aggregation happens before the outline join, so the
  (possibly large) outline text never travels with hire rows.
* ``checked_build``: stores dimension and fact, runs the thirteen data checks and stores the
  mart only when the fact checks pass (or when failures are only to be warned about).

Station lookups are exact: the trip-side name with commas removed must equal the seed's
``station_name``. A seed name listed k times yields k fact rows per matching hire, which is
plain left-join semantics and is kept on purpose (``duplicate_station_mappings`` reports it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.trips import duration_minutes, station_key, trip_year
from ..operators.quality import check_report, unique_failures
from ..session import broadcast_if_few, broadcast_if_small
from ..sources.warehouse import publish_view, replace_table, store_day_partitioned

FACT_COLUMNS = [
    "rental_id", "start_date", "end_date", "duration", "startstation_name",
    "endstation_name", "startstation_borough", "endstation_borough",
]
MART_COLUMNS = ["year", "borough", "avg_duration", "hires", "geometry", "population"]
# Largest borough dimension broadcast to the aggregated groups (outlines carry long WKT text).
DIMENSION_MAX_ROWS = 100_000


def geo_dimension(outlines: DataFrame, population: DataFrame) -> DataFrame:
    """Outline rows (repeats kept) left-joined to population rows on ``borough = District``."""
    pop = broadcast_if_small(population.select(
        F.col("borough").alias("_pop_borough"), F.col("population").cast("long").alias("population")))
    return (outlines.join(pop, F.col("District") == F.col("_pop_borough"), "left")
                    .select(F.col("District").alias("borough"),
                            F.col("Geometry").alias("geometry"), "population"))


def _seed_side(stations: DataFrame, key: str, borough: str) -> DataFrame:
    return broadcast_if_small(stations.select(
        F.col("station_name").alias(key), F.col("borough").alias(borough)))


def trip_fact(trips: DataFrame, stations: DataFrame, end_borough: str = "end") -> DataFrame:
    """Build hire fact rows.

    ``end_borough='end'`` looks the end station up; ``'start'`` reproduces the original model,
    whose second lookup reused the start station (both borough columns then hold the start
    borough, and a start name listed m times yields m*m rows).
    """
    t = (trips.select("rental_id", "start_date", "end_date", "startstation_name", "endstation_name")
              .withColumn("_skey", station_key("startstation_name")))
    f = t.join(_seed_side(stations, "_skey", "startstation_borough"), "_skey", "left")
    if end_borough == "end":
        f = (f.withColumn("_ekey", station_key("endstation_name"))
              .join(_seed_side(stations, "_ekey", "endstation_borough"), "_ekey", "left"))
        end_col = F.col("endstation_borough")
    elif end_borough == "start":
        f = f.join(_seed_side(stations, "_skey", "_second_borough"), "_skey", "left")
        end_col = F.col("startstation_borough")
    else:
        raise ValueError("end_borough must be 'end' or 'start'")
    return f.select(
        "rental_id", "start_date", "end_date",
        duration_minutes("start_date", "end_date").alias("duration"),
        "startstation_name", "endstation_name", "startstation_borough",
        end_col.alias("endstation_borough"))


def mart_groups(fact: DataFrame) -> DataFrame:
    """Per (start year, start borough): mean duration over fact rows and exact distinct hires.

    The distinct count is planned as a two-level aggregation whose first shuffle is keyed by
    (year, borough, rental_id), so a borough holding most hires is still spread over tasks.
    """
    return (fact.groupBy(trip_year("start_date").alias("year"),
                         F.col("startstation_borough").alias("borough"))
                .agg(F.avg("duration").alias("avg_duration"),
                     F.count_distinct("rental_id").cast("long").alias("hires")))


def hire_groups(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """(year, start borough, rental_id) of every fact row, without materialising the end lookup.

    Distinct hire counts only depend on the start lookup, so reports that count distinct
    hires per start borough read this narrower relation instead of the full fact.
    """
    t = trips.select("rental_id", "start_date", station_key("startstation_name").alias("_skey"))
    return (t.join(_seed_side(stations, "_skey", "borough"), "_skey", "left")
             .select(trip_year("start_date").alias("year"), "borough", "rental_id"))


def weighted_start_fact(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Start-borough fact rows, each carrying ``weight`` = max(1, end-station matches).

    A fact row set of trip_fact collapses to one row per start match with this weight; sums
    and means over fact rows become weighted sums, avoiding the end-lookup fan-out.
    """
    ends = broadcast_if_small(stations.groupBy(F.col("station_name").alias("_ekey"))
                                      .agg(F.count(F.lit(1)).alias("_ematches")))
    t = (trips.select("rental_id", "start_date", "end_date", "startstation_name", "endstation_name")
              .withColumn("_skey", station_key("startstation_name"))
              .withColumn("_ekey", station_key("endstation_name")))
    return (t.join(_seed_side(stations, "_skey", "startstation_borough"), "_skey", "left")
             .join(ends, "_ekey", "left")
             .withColumn("weight", F.coalesce(F.col("_ematches"), F.lit(1)).cast("long"))
             .withColumn("duration", duration_minutes("start_date", "end_date"))
             .drop("_skey", "_ekey", "_ematches"))


def mart_groups_from_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Same rows as ``mart_groups(trip_fact(trips, stations))``, computed from weighted rows."""
    w = weighted_start_fact(trips, stations)
    return (w.groupBy(trip_year("start_date").alias("year"),
                      F.col("startstation_borough").alias("borough"))
             .agg((F.sum(F.col("duration") * F.col("weight")) / F.sum("weight"))
                  .cast("double").alias("avg_duration"),
                  F.count_distinct("rental_id").cast("long").alias("hires")))


def attach_geo(groups: DataFrame, geo: DataFrame) -> DataFrame:
    """Left-join aggregated groups to the borough dimension; the NULL borough matches nothing."""
    # the dimension is built from the outline and population tables only, so a bounded
    # row count is cheap and proves it small; the estimate of a join would overstate it
    g = broadcast_if_few(geo.select(F.col("borough").alias("_geo_borough"), "geometry", "population"),
                         DIMENSION_MAX_ROWS)
    return (groups.join(g, F.col("borough") == F.col("_geo_borough"), "left")
                  .select(*MART_COLUMNS))


def borough_year_mart(fact: DataFrame, geo: DataFrame) -> DataFrame:
    """The flagship mart from a fact table and the borough dimension."""
    return attach_geo(mart_groups(fact), geo)


def borough_year_mart_from_sources(trips: DataFrame, stations: DataFrame, outlines: DataFrame,
                                   population: DataFrame) -> DataFrame:
    """The flagship mart straight from staged hires and the three dimension tables."""
    return attach_geo(mart_groups_from_trips(trips, stations), geo_dimension(outlines, population))


FACT_CHECK_COLUMNS = FACT_COLUMNS
MART_CHECK_COLUMNS = ["year", "borough", "avg_duration", "hires"]
CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()), T.StructField("failures", T.LongType()),
])


def checked_build(trips: DataFrame, stations: DataFrame, outlines: DataFrame,
                  population: DataFrame, warehouse: str, on_failure: str = "error") -> DataFrame:
    """Store dimension and fact, run the thirteen checks, and store the mart if allowed.

    Returns one row per check: ``(table_name, column_name, check_name, failures)``. With
    ``on_failure='error'`` a failing fact check withholds the mart and its four checks
    report NULL failures; with ``'warn'`` the mart is always built and checked.

    The fact's not-null counts are observed while the fact is written (no second scan of
    the stored day partitions); the unique check is one extra aggregation on rental_id.
    """
    if on_failure not in ("error", "warn"):
        raise ValueError("on_failure must be 'error' or 'warn'")
    spark = trips.sparkSession
    geo = replace_table(geo_dimension(outlines, population), f"{warehouse}/stg_dim_geo")
    publish_view(geo, "stg_dim_geo")
    fact = trip_fact(trips, stations)
    observed = Observation("bh_fact_not_null")
    store_day_partitioned(fact, f"{warehouse}/bh_fact", observation=observed, metrics=[
        F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in FACT_CHECK_COLUMNS])
    nulls = observed.get
    unique = unique_failures(fact.select("rental_id"), "rental_id").collect()[0]["failures"]
    rows = [("bh_fact", "rental_id", "unique", unique)]
    rows += [("bh_fact", c, "not_null", nulls[c]) for c in FACT_CHECK_COLUMNS]
    fact_failed = any((r[3] or 0) > 0 for r in rows)
    if fact_failed and on_failure == "error":
        rows += [("bh_core_agg", c, "not_null", None) for c in MART_CHECK_COLUMNS]
    else:
        mart = replace_table(attach_geo(mart_groups_from_trips(trips, stations), geo),
                             f"{warehouse}/bh_core_agg")
        publish_view(mart, "bh_core_agg")
        rows += [tuple(r) for r in check_report("bh_core_agg", mart, [], MART_CHECK_COLUMNS).collect()]
    return spark.createDataFrame(rows, CHECK_SCHEMA)
