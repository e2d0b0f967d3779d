"""Approximate reports for interactive use: sketches instead of exact distinct sets and sorts.

* distinct hires per (year, borough) from HyperLogLog++ (``approx_count_distinct``);
* duration quantiles from Spark's Greenwald-Khanna ``percentile_approx``;
* heavy-hitter start stations from Spark's frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.trips import trip_year
from ..plans.models import hire_groups, trip_fact


def approx_distinct_hires(trips: DataFrame, stations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct hires per (year, start borough); the set of groups is exact."""
    return (hire_groups(trips, stations).groupBy("year", "borough")
            .agg(F.approx_count_distinct("rental_id", rsd).cast("long").alias("hires_estimate")))


def approx_duration_quantiles(trips: DataFrame, stations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of fact-row durations per (year, start borough)."""
    f = trip_fact(trips, stations)
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    g = f.groupBy(trip_year("start_date").alias("year"), F.col("startstation_borough").alias("borough")).agg(
        F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
    return g.select("year", "borough", "n", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"))


def approx_top_stations(trips: DataFrame, tracked: int = 16384, support: float = 0.01) -> DataFrame:
    """Start stations holding at least ``support`` of the rows, with estimated counts.

    Spark's frequent-items sketch keeps at most ``tracked`` stations and its estimates are off by
    a few rows in ``tracked`` at most. A station is returned when its estimate reaches
    ``0.9 * support`` of all rows, which keeps every station at ``support`` or above.
    """
    name = F.struct(F.col("startstation_name").alias("name")).alias("station")  # a missing name counts as one, too
    most = int(1 / (0.8 * support)) + 1
    top = trips.select(F.to_json(name).alias("station")).agg(
        F.expr(f"approx_top_k(station, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    found = top.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= F.lit(0.9 * support) * F.col("total"))
    return found.select(F.from_json("t.item", "name string")["name"].alias("startstation_name"),
                        F.col("t.count").alias("count_estimate"))
