"""Where bikes are, move and are needed, from the start and end of every hire.

Hires become changes at a moment, summed per moment (and station) before anything is put in order.
Running totals then only see sums: per day, at most one for each moment of that day, and across days one
for each day of the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold_station_name
from ..functions.times import is_blank
from ..functions.trips import station_key
from ..session import broadcast_if_few, broadcast_if_small, dealt, materialize
from .harmonize import SYNONYMS
from .lake_records import BIKE, typed_lake_records

# Folded names that stand for no station.
UNKNOWN = ["", "nan", "none"]


def fold_names(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Replace station names in ``columns`` by their folded form, which spelling variants share.

    Only distinct names are folded; there are few of them.
    """
    names = rows.select(F.explode(F.array(*columns)).alias("_name")).distinct()
    table = broadcast_if_few(materialize(names.withColumn("_folded", fold_station_name("_name"))))
    for c in columns:
        rows = rows.join(table, F.col(c) == F.col("_name"), "left").withColumn(c, F.col("_folded")).drop("_name", "_folded")
    return rows


def _changes(start: Column, end: Column) -> Column:
    """The changes of a hire, one row each."""
    return F.inline(F.array(start, end))


def peak_bikes_in_use(trips: DataFrame) -> DataFrame:
    """Per day with a hire under way: the most hires under way at one moment, and the first such moment.

    A hire is under way from its start up to, but not including, its end. Copies count once.
    """
    rows = trips.count()
    valid = trips.where("end_date > start_date").select("rental_id", "start_date", "end_date")
    hires = dealt(valid, rows, "rental_id", "start_date", "end_date").distinct()
    changes = hires.select(_changes(
        F.struct(F.col("start_date").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end_date").alias("at"), F.lit(-1).alias("change"))))
    # Every day begins with a moment of its own, which may carry hires over from the day before.
    span = valid.agg(F.sequence(F.to_date(F.min("start_date")), F.to_date(F.max("end_date"))).alias("days")).select(F.explode("days").alias("day"))
    midnights = span.select(F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"))
    moments = materialize(dealt(changes.unionByName(midnights), 2 * rows, "at").groupBy("at").agg(F.sum("change").alias("change"))
                          .withColumn("day", F.to_date("at")))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row for each calendar day
    days = moments.groupBy("day").agg(F.sum("change").alias("sum")).select("day", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("day").orderBy("at")
    under_way = dealt(moments, 2 * rows, "day").withColumn("so_far", F.sum("change").over(within)).join(broadcast_if_few(materialize(days)), "day").select(
        "day", "at", (F.col("carried") + F.col("so_far")).alias("hires"))
    return (under_way.groupBy("day").agg(F.max("hires").alias("peak_hires"), F.min_by("at", F.struct(-F.col("hires"), "at")).alias("peak_at"))
                     .where("peak_hires > 0"))


def station_stock_needed(trips: DataFrame) -> DataFrame:
    """Per station and day: bikes and free docks needed at midnight so that nobody is turned away.

    Bikes taken and brought at the same moment offset each other. Copies of a hire and spelling
    variants of a station count once; hires that end before they start do not count.
    """
    hires = fold_names(trips.where("end_date >= start_date"), ["startstation_name", "endstation_name"])
    hires = hires.select("rental_id", "start_date", "end_date", "startstation_name", "endstation_name").distinct()
    changes = hires.select(_changes(
        F.struct(F.col("startstation_name").alias("station"), F.col("start_date").alias("at"), F.lit(1).alias("taken")),
        F.struct(F.col("endstation_name").alias("station"), F.col("end_date").alias("at"), F.lit(-1).alias("taken"))))
    moments = changes.where(~F.col("station").isin(UNKNOWN)).groupBy("station", "at").agg(F.sum("taken").alias("taken"))
    within = Window.partitionBy("station", "day").orderBy("at")
    missing = moments.withColumn("day", F.to_date("at")).withColumn("missing", F.sum("taken").over(within))
    zero = F.lit(0).cast("long")
    return missing.groupBy("station", "day").agg(
        F.greatest(F.max("missing"), zero).alias("bikes_needed"), F.greatest(-F.min("missing"), zero).alias("docks_needed"))


def station_demand_features(trips: DataFrame) -> DataFrame:
    """Per station and day, from its first to its last start: hires that start there, and what was known before.

    Features are NULL where they would reach back before the station's first day.
    """
    starts = fold_names(trips.select("rental_id", "start_date", "startstation_name"), ["startstation_name"])
    daily = (starts.where(~F.col("startstation_name").isin(UNKNOWN))
                   .groupBy(F.col("startstation_name").alias("station"), F.to_date("start_date").alias("day"))
                   .agg(F.count_distinct("rental_id").alias("starts")))
    daily = materialize(daily)
    calendar = daily.groupBy("station").agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select("station", F.explode("days").alias("day"))
    full = calendar.join(daily, ["station", "day"], "left").withColumn("starts", F.coalesce("starts", F.lit(0)))
    days = Window.partitionBy("station").orderBy("day")  # at most one row for each calendar day
    month = days.rowsBetween(-28, -1)
    return full.select(
        "station", "day", (F.weekday("day") + 1).alias("weekday"), "starts",
        F.lag("starts", 1).over(days).alias("starts_day_before"), F.lag("starts", 7).over(days).alias("starts_week_before"),
        F.when(F.count("starts").over(month) == 28, F.avg("starts").over(month)).alias("mean_4_weeks"))


def station_usage_by_hour_and_borough(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct hires that start and end per borough and hour of the day; unmapped stations are the NULL borough."""
    seed = broadcast_if_small(stations.select(F.col("station_name").alias("_key"), "borough").distinct())
    uses = trips.select("rental_id", _changes(
        F.struct(station_key("startstation_name").alias("_key"), F.hour("start_date").alias("hour"), F.lit(True).alias("starts")),
        F.struct(station_key("endstation_name").alias("_key"), F.hour("end_date").alias("hour"), F.lit(False).alias("starts"))))
    once = uses.join(seed, "_key", "left").select("borough", "hour", "starts", "rental_id").distinct()
    counts = once.groupBy("borough", "hour").agg(
        F.count_if(F.col("starts") & F.col("rental_id").isNotNull()).alias("starts"),
        F.count_if(~F.col("starts") & F.col("rental_id").isNotNull()).alias("ends"))
    return counts.withColumn("net", F.col("ends") - F.col("starts"))


def bike_relocations(lake: DataFrame) -> DataFrame:
    """Station pairs between which bikes moved without a hire: how often, and how many bikes.

    A bike was moved when its next hire starts elsewhere than its last one ended. Hires are compared
    within a bike's day, then the last of each day with the first of its next one, so a number shared
    by very many hires is still spread over tasks.
    """
    records = typed_lake_records(lake, SYNONYMS | BIKE)
    hires = records.where((F.col("bike") != "") & ~is_blank("start_name") & ~is_blank("end_name")
                          & F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
    hires = fold_names(hires.select("bike", "start_date", "end_date", "start_name", "end_name"), ["start_name", "end_name"]).distinct()
    hires = hires.withColumn("day", F.to_date("start_date"))
    order = ["start_date", "end_date", "start_name", "end_name"]
    last = F.lag("end_name").over(Window.partitionBy("bike", "day").orderBy(*order))
    within = hires.select("bike", last.alias("from_station"), F.col("start_name").alias("to_station"))
    days = hires.groupBy("bike", "day").agg(F.min(F.struct(*order)).alias("first"), F.max(F.struct(*order)).alias("last"))
    last = F.lag("last.end_name").over(Window.partitionBy("bike").orderBy("day"))
    between = days.select("bike", last.alias("from_station"), F.col("first.start_name").alias("to_station"))
    moves = within.unionByName(between).where("from_station <> to_station")
    return moves.groupBy("from_station", "to_station").agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("bike").alias("bikes"))
