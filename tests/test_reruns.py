"""Stored results depend on the input and the window alone, not on earlier calls or on how files are cut."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from hirelake import jobs
from hirelake.plans import models, refresh
from hirelake.plans.staging import STAGING_SCHEMA, StagedExtracts, upsert_exports
from hirelake.session import warehouse_root
from hirelake.sources.catalog import page_links
from hirelake.sources.tables import Tables
from oracle_compare import data_dir, rows_of_spark

YEAR = ("2019-01-01", "2019-12-31")
HEADER = "Rental Id,Start Date,End Date,StartStation Name,EndStation Name"
LINES = "url string, fetched_at timestamp, line_no long, line string"


def test_reload_ignores_earlier_windows(spark):
    src = data_dir("sf0.001")
    first = rows_of_spark(jobs.replace_export_partitions(spark, src, *YEAR))
    jobs.replace_export_partitions(spark, src)
    assert rows_of_spark(jobs.replace_export_partitions(spark, src, *YEAR)) == first


def test_refresh_ignores_other_reloads(spark):
    src = data_dir("sf0.001")
    first = rows_of_spark(jobs.incremental_mart_refresh(spark, src, *YEAR))
    jobs.stage_trips(spark, src)
    assert rows_of_spark(jobs.incremental_mart_refresh(spark, src, *YEAR)) == first


def test_rejects_without_dates_are_reported_and_empty_files_replace_nothing(spark):
    # Made up for the test: a good extract, a page in place of an extract, and a header alone.
    at = dt.datetime(2020, 1, 1)
    texts = {"https://x.org/01good.csv": [HEADER, "1,01/02/2019 10:00,01/02/2019 10:20,A,B"],
             "https://x.org/02page.csv": ["<html>", "<p>Not found</p>"],
             "https://x.org/03bare.csv": [HEADER]}
    rows = [(url, at, n, line) for url, lines in texts.items() for n, line in enumerate(lines, 1)]
    run = StagedExtracts(spark.createDataFrame(rows, LINES), *YEAR)
    assert [(r.url[-10:], r.reason) for r in run.rejects.collect()] == [("02page.csv", "missing_column")]
    assert run.accepted.count() == run.rows().count() == 1


def test_anchor_with_a_bracket_inside_quotes(spark):
    page = """<a title="a>b" href="one">1</a> <a href='two' title=it's>2</a> <a class=x>3</a><a data-x="=" href = "three">"""
    links = page_links(spark.createDataFrame([(1, page)], "page_id long, html string"))
    assert [r.url for r in links.orderBy("position").collect()] == ["one", "two", "three"]


def test_streams_read_tables_stored_as_folders(spark, scratch_dir):
    src = data_dir("sf0.001")
    for name in ("station_boroughs", "borough_outlines", "borough_population"):
        shutil.copy(f"{src}/{name}.parquet", scratch_dir)
    t = Tables(spark, src)
    t.staged_trips.repartition(3).write.parquet(f"{scratch_dir}/staged_trips.parquet")
    # Lines dealt at random: every longer fetch lies in several files.
    whole = spark.read.parquet(f"{src}/extract_lines.parquet")
    first, second = (whole.where(F.expr(f"pmod(xxhash64(url, line_no), 2) = {k}")) for k in (0, 1))
    first.repartition(2).write.parquet(f"{scratch_dir}/extract_lines.parquet")
    jobs.stream_extract_ingest(spark, scratch_dir)
    second.repartition(2).write.mode("append").parquet(f"{scratch_dir}/extract_lines.parquet")
    assert rows_of_spark(jobs.stream_extract_ingest(spark, scratch_dir)) == rows_of_spark(jobs.stage_trips(spark, src))
    assert rows_of_spark(jobs.stream_trips_to_mart(spark, scratch_dir)) == rows_of_spark(jobs.borough_year_mart(spark, src))


def test_storage_folder_is_the_same_for_every_application(spark):
    active = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    assert os.path.basename(active) not in warehouse_root(spark, "/data")


def test_refresh_keeps_its_promise_after_other_windows_and_stops(spark, scratch_dir, monkeypatch):
    # Made up for the test: two exports, each fetched again with other days; one new export; and a stop.
    at = dt.datetime(2024, 1, 1)
    trip = lambda n, day, export: (n, dt.datetime(2019 + n % 3, 2, day, 10), dt.datetime(2019 + n % 3, 2, day, 10, n), "A", "B", export)
    source = spark.createDataFrame([trip(n, n, f"{1 + n // 5}.parquet") for n in range(1, 10)] + [trip(3, 20, "9.parquet")], STAGING_SCHEMA)
    bodies = {"1": ["11,02/02/2019 10:00,02/02/2019 10:09,A,B", "12,03/02/2020 10:00,03/02/2020 10:05,B,A"],
              "2": ["13,05/03/2020 10:00,05/03/2020 10:01,A,B"], "3": ["14,06/04/2021 10:00,06/04/2021 10:20,A,B"]}
    lines = spark.createDataFrame([(f"https://x.org/{i}x.csv", at, n, line) for i, body in bodies.items() for n, line in enumerate([HEADER, *body], 1)], LINES)
    stations = spark.createDataFrame([("A", "North"), ("B", "South")], "station_name string, borough string")
    geo = spark.createDataFrame([("North", "g", 5)], "borough string, geometry string, population long")

    def check(lo, hi):
        new = StagedExtracts(lines, lo, hi).rows()
        want = rows_of_spark(models.borough_year_mart(models.trip_fact(upsert_exports(source, new), stations), geo))
        assert rows_of_spark(refresh.incremental_mart_refresh(lines, stations, geo, source, scratch_dir, lo, hi)) == want

    check("2019-01-01", "2019-12-31")
    check("2019-01-01", "2020-12-31")
    check("2020-01-01", "2020-12-31")

    def stop(*args, **options):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(refresh, "store_day_partitioned", stop)
        with pytest.raises(InterruptedError):
            refresh.incremental_mart_refresh(lines, stations, geo, source, scratch_dir, "2019-01-01", "2019-12-31")
    check("2020-01-01", "2020-12-31")
    check("2019-01-01", "2021-12-31")
    check("2019-01-01", "2019-12-31")  # the third export is gone again
