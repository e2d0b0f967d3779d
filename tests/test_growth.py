"""Work that must stay in proportion to the input: how often records are parsed and how many rows a task gets."""

import datetime as dt
import re

import pytest

from hirelake import session
from hirelake.operators import movements, reconcile
from hirelake.plans import ingest, models, staging
from hirelake.session import small_table
from hirelake.sources.warehouse import store_day_partitioned
from hirelake.streaming import extracts

URL = "https://example.org/usage-stats/{}CycleHireExtract01Jan2020-07Jan2020.csv"
HEADER = "Rental Id,Duration,Bike Id,End Date,EndStation Name,Start Date,StartStation Name"
STAGED = "rental_id long, start_date timestamp_ntz, end_date timestamp_ntz, startstation_name string, endstation_name string, export_id string"


@pytest.fixture
def lines(spark):
    """Two extracts made up for the tests; one record lacks its end."""
    bodies = {URL.format(n): [HEADER, f'{n},60,1,01/01/2020 10:05,"Mill, East",01/01/2020 10:00,Dock', f"{n}0,,1,,,01/01/2020 11:00,Dock"] for n in (1, 2)}
    at = dt.datetime(2020, 2, 1)
    return spark.createDataFrame([(u, at, i, line) for u, body in bodies.items() for i, line in enumerate(body, 1)],
                                 "url string, fetched_at timestamp, line_no long, line string")


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_staged_records_are_split_once(lines):
    rows = staging.stage_trips(lines, "1900-01-01", "2999-12-31").rows()
    assert sorted((r.rental_id, r.endstation_name) for r in rows.collect()) == [(1, "Mill, East"), (2, "Mill, East")]
    assert plan(rows).count("regexp_extract_all") == 1


def test_streamed_fetches_are_judged_once(spark, lines, scratch_dir, monkeypatch):
    judged = []
    monkeypatch.setattr(extracts, "small_table", lambda df: judged.append(df.columns) or small_table(df))
    extracts.stage_batch(lines, scratch_dir, 0)
    assert [c for c in judged if "reason" in c]
    assert extracts.staged_result(spark, scratch_dir).count() == 2


def test_lake_columns_are_found_once_per_extract(spark, lines):
    catalog = spark.createDataFrame([(1, URL.format(1)), (2, URL.format(2))], "line_no long, url string")
    _, profiles = ingest.ingest_plan(catalog, lines, "1900-01-01", "2999-12-31")
    records = ingest.lake_records(lines, profiles, ["rental id", "endstation name", "bike number"])
    assert sorted(tuple(r)[3:] for r in records.collect()) == [("1", "Mill, East", None), ("10", "", None), ("2", "Mill, East", None), ("20", "", None)]
    assert "array_position" not in plan(records)


def staged(spark, days):
    """One hire of five minutes for each (id, day of January 2020)."""
    start = lambda day: dt.datetime(2020, 1, day, 9)
    return spark.createDataFrame([(n, start(d), start(d) + dt.timedelta(minutes=5), "Dock", "Mill", "9.parquet") for n, d in days], STAGED)


def test_backlog_counts_hires_of_several_days_once(spark, lines, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 1)
    catalog = spark.createDataFrame([(1, URL.format(1)), (2, URL.format(3).replace("01Jan2020", "05Jan2020"))], "line_no long, url string")
    lake = spark.createDataFrame([], "extract_id string, row_no long, names array<string>, fields array<string>")
    hires = staged(spark, [(1, 1), (1, 6), (1, 6), (2, 3), (3, 6), (3, 7), (4, 20), (None, 6)])
    found = reconcile.load_backlog(catalog, lines, lake, hires)
    assert sorted((r.extract_id, r.period_hires) for r in found.collect()) == [("1", 3), ("3", 2)]
    assert "Repartition" in plan(found)


def test_tasks_get_a_bounded_number_of_hires(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 2)
    hires = staged(spark, [(n, 1 + n % 9) for n in range(60)])
    assert session.dealt(hires, 60, "rental_id").rdd.getNumPartitions() == 30
    peaks = movements.peak_bikes_in_use(hires)
    assert "Repartition" in plan(peaks)
    assert {r.day.day: r.peak_hires for r in peaks.collect()} == {d: 7 if d <= 6 else 6 for d in range(1, 10)}


def test_code_for_a_record_is_small_enough_to_be_compiled(spark, lines, capsys):
    rows = staging.stage_trips(lines, "1900-01-01", "2999-12-31").rows()
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows its code before it runs
    try:
        rows.select("*").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_fact_is_computed_once_for_its_days(spark, scratch_dir):
    seen = spark.sparkContext.accumulator(0)
    hires = staged(spark, [(n, 1 + n % 9) for n in range(60)])
    counted = spark.createDataFrame(hires.rdd.map(lambda r: seen.add(1) or r), hires.schema)
    stations = spark.createDataFrame([("Dock", "North")], "station_name string, borough string")
    store_day_partitioned(models.trip_fact(counted, stations), scratch_dir)
    assert seen.value == spark.read.parquet(scratch_dir).count() == 60
