"""A fact and a station mapping fit for publication, and the mart built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold_station_name
from ..functions.trips import station_key
from ..session import broadcast_if_few, broadcast_if_small, materialize
from ..sources.versions import publish, published_version, read_version, store_version
from .models import FACT_COLUMNS, borough_year_mart_from_sources, trip_fact


def judged_hires(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per hire: its fact columns, and in ``reasons`` why it cannot be published.

    Fact rows of a hire that agree in every column are one. 'conflicting' hires have several
    different rows; 'incomplete' ones lack a value in any of them.
    """
    rest = F.struct(*[c for c in FACT_COLUMNS if c != "rental_id"])
    lacking = F.greatest(*[F.col(c).isNull() for c in FACT_COLUMNS])
    hires = trip_fact(trips, stations).groupBy("rental_id").agg(
        F.min(rest).alias("fact"), F.max(rest).alias("_last"), F.max(lacking).alias("_lacking"))
    reasons = F.array_compact(F.array(F.when(~F.col("fact").eqNullSafe(F.col("_last")), F.lit("conflicting")),
                                      F.when(F.col("_lacking"), F.lit("incomplete"))))
    return hires.select("rental_id", "fact.*", reasons.alias("reasons")).select(*FACT_COLUMNS, "reasons")


def publishable_fact(trips: DataFrame, stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fact's hires that pass every check, one row each, and ``(rental_id, reason)`` of the others."""
    hires = materialize(judged_hires(trips, stations))
    published = hires.where(F.size("reasons") == 0).select(*FACT_COLUMNS)
    return published, hires.select("rental_id", F.explode("reasons").alias("reason"))


def _borough(name: str) -> Column:
    return fold_station_name(F.replace(F.col(name), F.lit("&"), F.lit("and")))


def repair_station_mapping(trips: DataFrame, stations: DataFrame, outlines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A borough for each station name in use, matched by folded names, and ``(station_name, reason)`` of names without one.

    Boroughs are written as the outlines write them, where those have them. Names that no mapped
    station is like are 'unknown'; names whose mapped stations lie in several boroughs 'conflicting'.
    Folding runs on distinct names only.
    """
    used = trips.select(F.explode(F.array("startstation_name", "endstation_name")).alias("name"))
    keys = used.select(station_key("name").alias("station_name")).where("station_name is not null").distinct()
    keys = materialize(keys.withColumn("like", fold_station_name("station_name")))
    seed = stations.select(fold_station_name("station_name").alias("like"), "borough", _borough("borough").alias("area"))
    seed = seed.groupBy("like").agg(F.min("borough").alias("borough"), F.min("area").alias("area"), F.max("area").alias("_other"))
    written = outlines.select("District", _borough("District").alias("area")).groupBy("area").agg(F.min("District").alias("district"))
    found = (keys.join(broadcast_if_small(seed), "like", "left").join(broadcast_if_small(written), "area", "left"))
    reason = F.when(F.col("area").isNull(), "unknown").when(F.col("area") != F.col("_other"), "conflicting")
    found = materialize(found.select("station_name", F.coalesce("district", "borough").alias("borough"), reason.alias("reason")))
    return found.where("reason is null").drop("reason"), found.where("reason is not null").select("station_name", "reason")


def publish_mart_version(trips: DataFrame, stations: DataFrame, outlines: DataFrame, population: DataFrame, root: str) -> DataFrame:
    """Publish the mart built on the repaired station mapping in place of that on the given one; returns both, side by side.

    Readers of ``root`` (see ``hirelake.sources.versions``) go from one whole version to the other.
    """
    spark = trips.sparkSession
    old = store_version(borough_year_mart_from_sources(trips, stations, outlines, population), root)
    if published_version(spark, root) is None:
        publish(spark, root, old)
    repaired, _ = repair_station_mapping(trips, stations, outlines)
    new = store_version(borough_year_mart_from_sources(trips, broadcast_if_few(repaired), outlines, population), root)
    publish(spark, root, new)

    def groups(version: str, name: str) -> DataFrame:
        mart = read_version(spark, root, version).select("year", "borough", "hires", "avg_duration").distinct()
        return mart.withColumnsRenamed({"hires": f"hires_{name}", "avg_duration": f"avg_duration_{name}", "year": f"_year_{name}", "borough": f"_borough_{name}"})

    same = F.col("_year_before").eqNullSafe(F.col("_year_after")) & F.col("_borough_before").eqNullSafe(F.col("_borough_after"))
    return groups(old, "before").join(groups(new, "after"), same, "full").select(
        F.coalesce("_year_before", "_year_after").alias("year"), F.coalesce("_borough_before", "_borough_after").alias("borough"),
        "hires_before", "hires_after", "avg_duration_before", "avg_duration_after")
