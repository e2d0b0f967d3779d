"""Worked examples for the fact, dimension and mart models, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelake.functions.wkt import boundary_geometry
from hirelake.plans import models

TRIPS = "rental_id bigint, start_date timestamp_ntz, end_date timestamp_ntz, startstation_name string, endstation_name string, export_id string"


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture
def example(spark):
    trips = spark.createDataFrame([
        (1, ts("2020-12-31 23:59:50"), ts("2021-01-01 00:00:10"), "Mill Lane, North", "Quay Road, South", "1.parquet"),
        (2, ts("2021-03-14 08:00:00"), ts("2021-03-14 08:10:00"), "Mill Lane, North", "Quay Road, South", "1.parquet"),
        (2, ts("2021-03-14 08:00:00"), ts("2021-03-14 08:10:00"), "Mill Lane, North", "Quay Road, South", "1.parquet"),
        (3, ts("2021-03-15 09:00:00"), ts("2021-03-15 09:40:59"), "Mill Lane, North", "Mill Lane, North", "2.parquet"),
        (4, ts("2021-03-28 00:50:00"), ts("2021-03-28 02:10:00"), "Quay Road, South", "Mill Lane, North", "2.parquet"),
        (5, ts("2021-04-20 10:00:00"), ts("2021-04-20 09:56:00"), "Quay Road, South", "Quay Road, South", "2.parquet"),
        (6, ts("2021-05-20 10:00:00"), ts("2021-05-20 10:07:00"), "Mill Lane , North", "Quay Road, South", "3.parquet"),
    ], TRIPS)
    stations = spark.createDataFrame(
        [("Mill Lane North", "Northfield"), ("Quay Road South", "Southgate")],
        "station_name string, borough string")
    outlines = spark.createDataFrame(
        [("Northfield", "POLYGON((0 0, 1 0, 1 1, 0 0))"), ("Southgate", "POLYGON EMPTY")],
        "District string, Geometry string")
    population = spark.createDataFrame([(1, "Northfield", 1000, "51°N")],
                                       "id bigint, borough string, population bigint, coordinates string")
    return trips, stations, outlines, population


def test_durations_count_minute_boundaries(example):
    trips, stations, _, _ = example
    fact = models.trip_fact(trips, stations)
    got = {r.rental_id: r.duration for r in fact.collect()}
    assert got == {1: 1, 2: 10, 3: 40, 4: 80, 5: -4, 6: 7}


def test_end_borough_fixed_and_legacy(example):
    trips, stations, _, _ = example
    fixed = {r.rental_id: r.endstation_borough for r in models.trip_fact(trips, stations).collect()}
    legacy = {r.rental_id: r.endstation_borough
              for r in models.trip_fact(trips, stations, end_borough="start").collect()}
    assert fixed[1] == "Southgate" and legacy[1] == "Northfield"
    assert fixed[6] == "Southgate" and legacy[6] is None


def test_mart_worked_example(example):
    trips, stations, outlines, population = example
    mart = models.borough_year_mart_from_sources(trips, stations, outlines, population)
    got = {(r.year, r.borough): (r.avg_duration, r.hires, r.population) for r in mart.collect()}
    assert got == {
        (2020, "Northfield"): (1.0, 1, 1000),
        (2021, "Northfield"): (20.0, 2, 1000),
        (2021, "Southgate"): (38.0, 2, None),
        (2021, None): (7.0, 1, None),
    }
    via_fact = models.borough_year_mart(models.trip_fact(trips, stations),
                                        models.geo_dimension(outlines, population))
    assert sorted(map(tuple, via_fact.collect()), key=str) == sorted(map(tuple, mart.collect()), key=str)


def test_duplicate_seed_rows_fan_out(spark, example):
    trips, stations, _, _ = example
    doubled = stations.unionByName(stations.where(F.col("borough") == "Northfield"))
    fact = models.trip_fact(trips, doubled)
    # rental 3 starts and ends at the doubled station: 2 x 2 rows
    assert fact.where("rental_id = 3").count() == 4
    legacy = models.trip_fact(trips, doubled, end_borough="start")
    assert legacy.where("rental_id = 1").count() == 4


def test_checked_build_withholds_mart(spark, example, scratch_dir):
    trips, stations, outlines, population = example
    report = models.checked_build(trips, stations, outlines, population, scratch_dir)
    rows = {(r.table_name, r.column_name, r.check_name): r.failures for r in report.collect()}
    assert rows[("bh_fact", "rental_id", "unique")] == 1
    assert rows[("bh_fact", "startstation_borough", "not_null")] == 1
    assert rows[("bh_core_agg", "borough", "not_null")] is None
    warned = models.checked_build(trips, stations, outlines, population, scratch_dir, on_failure="warn")
    rows = {(r.table_name, r.column_name, r.check_name): r.failures for r in warned.collect()}
    assert rows[("bh_core_agg", "borough", "not_null")] == 1
    assert len(rows) == 13


def test_wkt_examples(spark):
    rows = [
        ("a", "POLYGON((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 1 2, 2 2, 1 1))"),
        ("b", "MULTIPOLYGON (((5 0, 6 0, 6 1, 5 0)), ((-.5 51.5, 8 0, 8 1, -.5 51.5)))"),
        ("c", "POLYGON EMPTY"),
        ("d", "POLYGON((0 0, 1"),
        ("e", "polygon ((0 0,\n 1 0, 1 1, 0 1))"),
        ("f", "POLYGON((0 0, 1 0, 1 1, 0 0))((2 2, 3 3, 4 4, 2 2))"),
        ("g", "POLYGON((200 0, 1 0, 1 1, 200 0))"),
    ]
    df = spark.createDataFrame(rows, "District string, Geometry string")
    got = {r.district: (r.kind, r.polygons, r.rings, r.points, r.valid)
           for r in boundary_geometry(df).collect()}
    assert got["a"] == ("POLYGON", 1, 2, 9, True)
    assert got["b"] == ("MULTIPOLYGON", 2, 2, 8, True)
    assert got["c"] == ("EMPTY", 0, 0, 0, True)
    assert got["d"] == (None, None, None, None, False)
    assert got["e"] == ("POLYGON", 1, 1, 4, False)   # unclosed ring
    assert got["f"][0] is None                          # trailing text
    assert got["g"] == ("POLYGON", 1, 1, 4, False)    # longitude out of range
