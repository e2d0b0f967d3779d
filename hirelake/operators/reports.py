"""Reports over staged hires and the station seed: dashboard findings and station analytics.

Every report aggregates before anything is ranked, so windows and global orderings only ever
see aggregated rows (one per year, borough, station or route), never hire rows. Distinct hire
counts use Spark's two-level distinct aggregation, whose first shuffle includes ``rental_id``
and therefore spreads a hot station or borough over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.trips import duration_minutes, station_key, trip_year
from ..plans.models import hire_groups, trip_fact, geo_dimension
from ..session import broadcast_if_small


def _year_borough_hires(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """(year, borough, hires) exactly as the mart counts them, NULL borough included."""
    return (hire_groups(trips, stations).groupBy("year", "borough")
            .agg(F.count_distinct("rental_id").cast("long").alias("hires")))


def top_boroughs(trips: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """Boroughs with the most hires over all years (sum of per-year distinct hires)."""
    per = (_year_borough_hires(trips, stations).where(F.col("borough").isNotNull())
           .groupBy("borough").agg(F.sum("hires").cast("long").alias("hires")))
    top = per.orderBy(F.desc("hires"), F.asc("borough")).limit(k)
    w = Window.orderBy(F.desc("hires"), F.asc("borough"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "borough", "hires")


def start_boroughs(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct non-null start boroughs of fact rows (a semi join; no fan-out)."""
    keys = trips.select(station_key("startstation_name").alias("station_name")).distinct()
    return (stations.join(keys, "station_name", "left_semi").select("borough")
            .where(F.col("borough").isNotNull()).distinct())


def boroughs_without_hires(trips: DataFrame, stations: DataFrame, outlines: DataFrame,
                           population: DataFrame) -> DataFrame:
    """Dimension boroughs (with population) in which no hire starts."""
    geo = geo_dimension(outlines, population).select("borough", "population").distinct()
    used = broadcast_if_small(start_boroughs(trips, stations))
    return geo.join(used, "borough", "left_anti")


def yearly_hire_trend(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Hires per year and the change on the nearest earlier year present."""
    per_year = (_year_borough_hires(trips, stations).groupBy("year")
                .agg(F.sum("hires").cast("long").alias("hires")))
    w = Window.orderBy("year")
    prev = F.lag("hires").over(w)
    return per_year.select(
        "year", "hires", (F.col("hires") - prev).cast("long").alias("change"),
        ((F.col("hires") - prev) / prev).cast("double").alias("pct_change"))


def hires_per_capita(trips: DataFrame, stations: DataFrame, population: DataFrame) -> DataFrame:
    """Hires per thousand residents per (year, borough); unmatched or non-positive populations left out."""
    g = _year_borough_hires(trips, stations).where(F.col("borough").isNotNull())
    pop = broadcast_if_small(population.where(F.col("population") > 0)
                             .select("borough", F.col("population").cast("long").alias("population")))
    return g.join(pop, "borough").select(
        "year", "borough", "hires", "population",
        (F.col("hires") * F.lit(1000) / F.col("population")).cast("double").alias("hires_per_1000"))


def borough_share_by_year(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Each start borough's share of its year's hires, NULL borough as its own group."""
    g = _year_borough_hires(trips, stations)
    total = F.sum("hires").over(Window.partitionBy("year"))
    return g.select("year", "borough", "hires", (F.col("hires") / total).cast("double").alias("share"))


def yoy_borough_growth(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Hires per (year, borough) against the same borough in the calendar year before."""
    g = _year_borough_hires(trips, stations).where(F.col("borough").isNotNull())
    prev = g.select((F.col("year") + 1).alias("year"), "borough", F.col("hires").alias("prev_hires"))
    return g.join(prev, ["year", "borough"], "left").select(
        "year", "borough", "hires", "prev_hires",
        ((F.col("hires") - F.col("prev_hires")) / F.col("prev_hires")).cast("double").alias("growth"))


def station_borough_coverage(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Per year: distinct hires, and those with at least one start mapped by the seed."""
    names = broadcast_if_small(stations.select(F.col("station_name").alias("_skey"))
                               .distinct().withColumn("_mapped", F.lit(True)))
    t = (trips.select("rental_id", trip_year("start_date").alias("year"),
                      station_key("startstation_name").alias("_skey"))
              .join(names, "_skey", "left"))
    g = t.groupBy("year").agg(
        F.count_distinct("rental_id").cast("long").alias("hires"),
        F.count_distinct(F.when(F.col("_mapped"), F.col("rental_id"))).cast("long").alias("mapped_hires"))
    return g.select("year", "hires", "mapped_hires",
                    (F.col("hires") - F.col("mapped_hires")).alias("unmapped_hires"),
                    (F.col("mapped_hires") / F.col("hires")).cast("double").alias("mapped_share"))


def busiest_station_per_borough(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Per start borough, the start station with the most distinct hires (ties: smaller name)."""
    t = trips.select("rental_id", "startstation_name",
                     station_key("startstation_name").alias("_skey"))
    seed = broadcast_if_small(stations.select(F.col("station_name").alias("_skey"), "borough"))
    per = (t.join(seed, "_skey").groupBy("borough", "startstation_name")
            .agg(F.count_distinct("rental_id").cast("long").alias("hires")))
    best = per.groupBy("borough").agg(
        F.min(F.struct((-F.col("hires")).alias("neg"), F.col("startstation_name").alias("name"))).alias("b"))
    return best.select("borough", F.col("b.name").alias("startstation_name"),
                       (-F.col("b.neg")).cast("long").alias("hires"))


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Per start year: distinct hires, distinct hires returning to their start station, share."""
    g = trips.groupBy(trip_year("start_date").alias("year")).agg(
        F.count_distinct("rental_id").cast("long").alias("hires"),
        F.count_distinct(F.when(F.col("startstation_name") == F.col("endstation_name"),
                                F.col("rental_id"))).cast("long").alias("round_trips"))
    return g.select("year", "hires", "round_trips",
                    (F.col("round_trips") / F.col("hires")).cast("double").alias("share"))


def nearest_rank_quantiles(values: DataFrame, group_cols: list[str], value_col: str,
                           quantiles: dict[str, float], weight_col: str | None = None) -> DataFrame:
    """Exact nearest-rank quantiles per group: the value at position ceil(q * n), sorted ascending.

    Values are first counted per (group, value) with map-side combining, so the per-group
    window below only sees one row per distinct value, never one row per input row.
    """
    w_expr = F.col(weight_col) if weight_col else F.lit(1)
    counts = values.groupBy(*group_cols, value_col).agg(F.sum(w_expr).cast("long").alias("_c"))
    win = Window.partitionBy(*group_cols).orderBy(value_col)
    cum = (counts.withColumn("_cum", F.sum("_c").over(win.rowsBetween(Window.unboundedPreceding, 0)))
                 .withColumn("_n", F.sum("_c").over(Window.partitionBy(*group_cols))))
    aggs = [F.sum("_c").cast("long").alias("n"), F.min(value_col).alias(f"min_{value_col}"),
            F.max(value_col).alias(f"max_{value_col}")]
    for name, q in quantiles.items():
        rank = F.ceil(F.lit(q) * F.col("_n"))
        aggs.append(F.min(F.when(F.col("_cum") >= F.greatest(rank, F.lit(1)), F.col(value_col))).alias(name))
    return cum.groupBy(*group_cols).agg(*aggs)


def duration_quantiles(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Exact min, median, 90th percentile and max duration per start year and start borough."""
    from ..plans.models import weighted_start_fact
    w = weighted_start_fact(trips, stations).select(
        trip_year("start_date").alias("year"), F.col("startstation_borough").alias("borough"),
        "duration", "weight")
    q = nearest_rank_quantiles(w, ["year", "borough"], "duration", {"p50": 0.5, "p90": 0.9}, "weight")
    return q.select("year", "borough", "n", F.col("min_duration"), "p50", "p90", F.col("max_duration"))


def daily_borough_hires(trips: DataFrame, stations: DataFrame, lo: str, hi: str) -> DataFrame:
    """Hires, fact rows and mean duration per start day and start borough in [lo, hi].

    The window becomes a start-time range predicate that Parquet can push down.
    """
    lo_ts = F.to_timestamp_ntz(F.lit(f"{lo} 00:00:00"))
    hi_ts = F.to_timestamp_ntz(F.lit(f"{hi} 00:00:00")) + F.expr("INTERVAL 1 DAY")
    t = trips.where((F.col("start_date") >= lo_ts) & (F.col("start_date") < hi_ts))
    return daily_groups(trip_fact(t, stations))


def daily_groups(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(F.to_date("start_date").alias("day"),
                         F.col("startstation_borough").alias("borough"))
                .agg(F.count_distinct("rental_id").cast("long").alias("hires"),
                     F.count(F.lit(1)).cast("long").alias("fact_rows"),
                     F.avg("duration").cast("double").alias("avg_duration")))


def hourly_weekday_profile(trips: DataFrame) -> DataFrame:
    """Distinct hires (rental_id, start, end) by weekday (1 = Monday) and hour of start."""
    hires = trips.select("rental_id", "start_date", "end_date").distinct()
    g = hires.groupBy((F.weekday("start_date") + 1).cast("int").alias("weekday"),
                      F.hour("start_date").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("hires"),
        F.avg(duration_minutes("start_date", "end_date")).cast("double").alias("avg_duration"))
    total = F.sum("hires").over(Window.partitionBy())
    return g.select("weekday", "hour", "hires", "avg_duration",
                    (F.col("hires") / total).cast("double").alias("share"))


def borough_od_matrix(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Hires, fact rows and mean duration per (start borough, end borough), NULLs as values."""
    f = trip_fact(trips, stations)
    return (f.groupBy(F.col("startstation_borough").alias("start_borough"),
                      F.col("endstation_borough").alias("end_borough"))
             .agg(F.count_distinct("rental_id").cast("long").alias("hires"),
                  F.count(F.lit(1)).cast("long").alias("fact_rows"),
                  F.avg("duration").cast("double").alias("avg_duration")))


def station_daily_balance(trips: DataFrame) -> DataFrame:
    """Departures, arrivals (distinct hires) and net flow per station and day."""
    dep = (trips.groupBy(F.col("startstation_name").alias("station_name"),
                         F.to_date("start_date").alias("day"))
                .agg(F.count_distinct("rental_id").cast("long").alias("departures")))
    arr = (trips.groupBy(F.col("endstation_name").alias("station_name"),
                         F.to_date("end_date").alias("day"))
                .agg(F.count_distinct("rental_id").cast("long").alias("arrivals")))
    j = dep.join(arr, ["station_name", "day"], "full")
    d = F.coalesce(F.col("departures"), F.lit(0)).cast("long")
    a = F.coalesce(F.col("arrivals"), F.lit(0)).cast("long")
    return (j.select("station_name", "day", d.alias("departures"), a.alias("arrivals"))
             .where((F.col("departures") > 0) | (F.col("arrivals") > 0))
             .withColumn("net", F.col("arrivals") - F.col("departures")))


def top_routes_per_station(trips: DataFrame, k: int = 5) -> DataFrame:
    """For each start station, its k end stations with the most distinct hires."""
    routes = (trips.groupBy("startstation_name", "endstation_name")
                   .agg(F.count_distinct("rental_id").cast("long").alias("hires")))
    w = Window.partitionBy("startstation_name").orderBy(F.desc("hires"), F.asc("endstation_name"))
    return (routes.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= k)
                  .select("startstation_name", "rank", "endstation_name", "hires"))


def station_activity_span(trips: DataFrame) -> DataFrame:
    """Per start station: first and last start, active days and distinct hires."""
    return trips.groupBy("startstation_name").agg(
        F.min("start_date").alias("first_start"), F.max("start_date").alias("last_start"),
        F.count_distinct(F.to_date("start_date")).cast("long").alias("active_days"),
        F.count_distinct("rental_id").cast("long").alias("hires"))


def export_load_order(export_id: str = "export_id"):
    """Load order of an export: the integer value of its leading digits (NULL without any)."""
    digits = F.regexp_extract(F.col(export_id), r"^[0-9]+", 0)
    return F.when(digits != "", digits.cast("decimal(38,0)"))


def late_rows_by_export(trips: DataFrame) -> DataFrame:
    """Per export: rows, rows starting before the latest start of earlier exports, and how late."""
    t = trips.select("export_id", "start_date").withColumn("_order", export_load_order())
    t = t.where(F.col("_order").isNotNull())
    per_order = t.groupBy("_order").agg(F.max("start_date").alias("_max_start"))
    w = Window.orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    horizons = broadcast_if_small(per_order.select("_order", F.max("_max_start").over(w).alias("_horizon")))
    j = t.join(horizons, "_order", "left")
    late = F.col("start_date") < F.col("_horizon")
    secs = F.expr("timestampdiff(SECOND, start_date, _horizon)")
    return j.groupBy("export_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(late).cast("long").alias("late_rows"),
        F.max(F.when(late, F.floor(secs / F.lit(86400)))).cast("long").alias("max_late_days"))


def duplicate_hires(trips: DataFrame) -> DataFrame:
    """Rental ids staged more than once, their exports, and whether all copies agree."""
    trip = F.struct("start_date", "end_date", "startstation_name", "endstation_name")
    g = trips.groupBy("rental_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.array_sort(F.collect_set("export_id")).alias("exports"),
        F.min(trip).alias("_lo"), F.max(trip).alias("_hi"))
    return (g.where(F.col("rows") > 1)
             .select("rental_id", "rows", "exports",
                     (F.col("_lo") == F.col("_hi")).alias("identical_copies")))


def trip_duration(trips: DataFrame) -> DataFrame:
    """Each staged row with its duration in whole minute boundaries crossed."""
    return trips.select("rental_id", "start_date", "end_date", "export_id",
                        duration_minutes("start_date", "end_date").alias("duration"))


def duration_anomalies(trips: DataFrame) -> DataFrame:
    """Staged rows with negative, zero or over-a-day durations."""
    d = trip_duration(trips)
    kind = (F.when(F.col("duration") < 0, "negative").when(F.col("duration") == 0, "zero")
             .when(F.col("duration") > 1440, "over_day"))
    return (d.withColumn("kind", kind).where(F.col("kind").isNotNull())
             .select("rental_id", "export_id", "start_date", "end_date", "duration", "kind"))


def station_uses(trips: DataFrame) -> DataFrame:
    """(station_name, starts, ends) for every raw name used as a start or end, repeats counted."""
    both = trips.select(F.explode(F.array(
        F.struct(F.col("startstation_name").alias("n"), F.lit(1).alias("s"), F.lit(0).alias("e")),
        F.struct(F.col("endstation_name").alias("n"), F.lit(0).alias("s"), F.lit(1).alias("e")))).alias("u"))
    return both.groupBy(F.col("u.n").alias("station_name")).agg(
        F.sum("u.s").cast("long").alias("starts"), F.sum("u.e").cast("long").alias("ends"))


def station_key_matches(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Each used station name with its lookup key, seed matches and matched boroughs."""
    seed = broadcast_if_small(stations.groupBy(F.col("station_name").alias("station_key")).agg(
        F.count(F.lit(1)).cast("long").alias("matches"),
        F.array_sort(F.collect_set("borough")).alias("boroughs")))
    u = station_uses(trips).withColumn("station_key", station_key("station_name"))
    return u.join(seed, "station_key", "left").select(
        "station_name", "station_key", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
        F.coalesce("boroughs", F.array().cast("array<string>")).alias("boroughs"), "starts", "ends")


def unmapped_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Used station names whose key matches no seed row, with start and end counts."""
    seed = broadcast_if_small(stations.select(F.col("station_name").alias("_key")).distinct())
    u = station_uses(trips).withColumn("_key", station_key("station_name"))
    return u.join(seed, "_key", "left_anti").select("station_name", "starts", "ends")


def duplicate_station_mappings(stations: DataFrame) -> DataFrame:
    """Seed station names listed more than once, with their boroughs and whether they conflict."""
    g = stations.groupBy("station_name").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.array_sort(F.collect_set("borough")).alias("boroughs"))
    return (g.where(F.col("rows") > 1)
             .withColumn("conflicting", F.size("boroughs") > 1))


def fact_fanout_reconcile(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Per export: staged rows against fact rows, and fact rows lacking a start or end borough.

    Uses per-key match counts instead of building the fanned-out fact: a staged row with s
    start and e end matches makes max(1, s) * max(1, e) fact rows.
    """
    counts = broadcast_if_small(stations.groupBy(F.col("station_name").alias("_key"))
                                        .agg(F.count(F.lit(1)).alias("_m")))
    s = counts.select(F.col("_key").alias("_skey"), F.col("_m").alias("_sm"))
    e = counts.select(F.col("_key").alias("_ekey"), F.col("_m").alias("_em"))
    t = (trips.select("export_id", "rental_id",
                      station_key("startstation_name").alias("_skey"),
                      station_key("endstation_name").alias("_ekey"))
              .join(s, "_skey", "left").join(e, "_ekey", "left"))
    sm = F.coalesce("_sm", F.lit(0)).cast("long")
    em = F.coalesce("_em", F.lit(0)).cast("long")
    g = t.groupBy("export_id").agg(
        F.count(F.lit(1)).cast("long").alias("staged_rows"),
        F.sum(F.greatest(sm, F.lit(1)) * F.greatest(em, F.lit(1))).cast("long").alias("fact_rows"),
        F.sum(F.when(sm == 0, F.greatest(em, F.lit(1))).otherwise(0)).cast("long").alias("null_start_borough"),
        F.sum(F.when(em == 0, F.greatest(sm, F.lit(1))).otherwise(0)).cast("long").alias("null_end_borough"),
        F.count_distinct("rental_id").cast("long").alias("distinct_hires"))
    return g.select("export_id", "staged_rows", "fact_rows",
                    (F.col("fact_rows") - F.col("staged_rows")).alias("extra_rows"),
                    "null_start_borough", "null_end_borough", "distinct_hires")


def _near_key(c):
    return F.replace(F.lower(F.trim(c)), F.lit("&"), F.lit("and"))


def outline_population_mismatch(outlines: DataFrame, population: DataFrame) -> DataFrame:
    """Borough names present on one side only, with a near match from the other side."""
    o = outlines.select(F.col("District").alias("name")).distinct()
    p = population.select(F.col("borough").alias("name")).distinct()

    def one_side(mine: DataFrame, other: DataFrame, side: str) -> DataFrame:
        only = mine.join(other, "name", "left_anti")
        near = other.groupBy(_near_key(F.col("name")).alias("_k")).agg(F.min("name").alias("near_match"))
        return (only.withColumn("_k", _near_key(F.col("name")))
                    .join(broadcast_if_small(near), "_k", "left")
                    .select("name", F.lit(side).alias("side"), "near_match"))

    return one_side(o, p, "outline_only").unionByName(one_side(p, o, "population_only"))


def station_name_variants(trips: DataFrame) -> DataFrame:
    """Groups of raw station names that fold to the same text, with their total uses.

    Folding runs on the distinct names only (a small set), after uses are aggregated.
    """
    from ..functions.text import fold_station_name
    u = station_uses(trips).withColumn("folded", fold_station_name("station_name"))
    g = u.groupBy("folded").agg(
        F.array_sort(F.collect_set("station_name")).alias("variants"),
        F.sum(F.col("starts") + F.col("ends")).cast("long").alias("uses"))
    return g.where(F.size("variants") >= 2).select("folded", "variants", "uses")
