"""Lake ingest and what is staged from the lake; a rerun leaves lake files and manifest as they were."""

import datetime as dt
import glob
import os

from hirelake import jobs
from hirelake.plans import ingest, staging
from hirelake.sources.manifest import select_extracts_by_manifest
from hirelake.sources.tables import Tables
from oracle_compare import data_dir, rows_of_spark


def _files(lake):
    found = glob.glob(f"{lake}/extracts/*/*.parquet") + glob.glob(f"{lake}/manifest/*/*")
    return sorted((p, os.path.getmtime(p)) for p in found)


def test_rerun_changes_nothing(spark, scratch_dir):
    t = Tables(spark, data_dir("sf0.001"))
    lake = os.path.join(scratch_dir, "lake")
    first = rows_of_spark(ingest.ingest_to_lake(t.url_catalog, t.extract_lines, "1900-01-01", "2999-12-31", lake))
    files, manifest = _files(lake), rows_of_spark(ingest.current_manifest(spark, lake))
    second = rows_of_spark(ingest.ingest_to_lake(t.url_catalog, t.extract_lines, "1900-01-01", "2999-12-31", lake))
    assert first == second
    assert _files(lake) == files          # complete extracts and an equal manifest are not rewritten
    assert rows_of_spark(ingest.current_manifest(spark, lake)) == manifest
    loaded = {r[1]: r[3] for r in first if r[2] == "loaded"}
    counts = {r["extract_id"]: r["count"] for r in
              ingest.lake_extracts(spark, lake).groupBy("extract_id").count().collect()}
    assert counts == loaded


def test_window_selects_by_file_name_date(spark, scratch_dir):
    t = Tables(spark, data_dir("sf0.001"))
    lake = os.path.join(scratch_dir, "lake")
    rows = ingest.ingest_to_lake(t.url_catalog, t.extract_lines, "2019-01-01", "2019-12-31", lake).collect()
    from hirelake.sources.catalog import catalog_entries
    dates = {r.url: r.first_date for r in catalog_entries(t.url_catalog).collect()}
    for r in rows:
        d = dates[r.url]
        assert d is None or d.year == 2019
        assert (r.status == "bad_token") == (d is None)


def test_staging_from_the_lake_equals_staging_from_bodies(spark, scratch_dir):
    t, lake, years = Tables(spark, data_dir("sf0.001")), os.path.join(scratch_dir, "lake"), ("2018-01-01", "2020-12-31")
    ingest.ingest_to_lake(t.url_catalog, t.extract_lines, *years, lake)
    chosen = select_extracts_by_manifest(ingest.manifest_files(spark, lake), *years)
    stored, direct = staging.stage_from_lake(spark, lake, chosen), staging.stage_trips_by_manifest(t.extract_lines, chosen)
    assert rows_of_spark(stored.rows()) == rows_of_spark(direct.rows()) != []
    rejects = ["extract_id", "reason", "bad_rows"]
    assert rows_of_spark(stored.rejects.select(rejects)) == rows_of_spark(direct.rejects.select(rejects))


def test_lake_keeps_ids_as_text_and_tells_absent_columns(spark, scratch_dir):
    # Made up for the test: two layouts, one without an end station, in extracts whose ids are numbers.
    at, lake = dt.datetime(2020, 1, 1), os.path.join(scratch_dir, "lake")
    urls = [f"https://x.org/usage-stats/{n}JourneyDataExtract01Feb2019-07Feb2019.csv" for n in ("01", "02")]
    texts = [["Number,Start date,End date,Start station,End station", '1,02/01/2019 10:00,02/01/2019 10:20,"A, B",'],
             ["Rental Id,Start Date,End Date,StartStation Name", "2,03/01/2019 10:00,03/01/2019 10:20,C"]]
    lines = spark.createDataFrame([(u, at, n, x) for u, body in zip(urls, texts) for n, x in enumerate(body, 1)],
                                  "url string, fetched_at timestamp, line_no long, line string")
    ingest.ingest_to_lake(spark.createDataFrame([(u,) for u in urls], "url string"), lines, "2019-01-01", "2019-12-31", lake)
    chosen = ingest.lake_extracts(spark, lake).select("extract_id").distinct()
    assert sorted(r.extract_id for r in chosen.collect()) == ["01", "02"]
    run = staging.stage_from_lake(spark, lake, chosen)
    assert [(r.extract_id, r.reason) for r in run.rejects.collect()] == [("02", "missing_column")]
    assert [tuple(r) for r in run.rows().collect()] == [
        (1, dt.datetime(2019, 1, 2, 10), dt.datetime(2019, 1, 2, 10, 20), "A, B", None, "01.parquet")]


def test_refresh_ingests_the_catalog_it_saved(spark):
    steps = {r.step: r.rows for r in jobs.end_to_end_refresh(spark, data_dir("sf0.001")).collect()}
    assert steps["catalog"] == steps["listing"] > 0 < steps["ingest_loaded"]


def test_links_are_matched_by_path(spark, scratch_dir):
    # Made up for the test: one file linked three ways and fetched from two mirrors.
    name = "usage-stats/7JourneyDataExtract01Feb2019-07Feb2019.csv"
    links = [f"https://x.org/{name}", f"/{name}", name, f"//y.org/{name}", "/usage-stats/8JourneyDataExtract01Feb2019.csv", "/usage-stats/9Extract.csv"]
    header, record = "Number,Start date,End date,Start station,End station", "{},01/02/2019 10:00,01/02/2019 10:20,A,B"
    fetched = {("https://x.org/", 1): 1, ("https://z.org/", 2): 3, ("https://y.org/", 2): 2}
    rows = [(host + name, dt.datetime(2020, 1, day), n, header if n == 1 else record.format(n)) for (host, day), count in fetched.items() for n in range(1, count + 2)]
    lines = spark.createDataFrame(rows, "url string, fetched_at timestamp, line_no long, line string")
    catalog = spark.createDataFrame([(u,) for u in links], "url string")
    for _ in range(2):
        found = ingest.ingest_by_path(catalog, lines, "2019-01-01", "2019-12-31", scratch_dir).collect()
        assert sorted((r.path, r.status, r.row_count) for r in found) == [
            (name, "loaded", 2), ("usage-stats/8JourneyDataExtract01Feb2019.csv", "not_fetched", None), ("usage-stats/9Extract.csv", "bad_token", None)]
        assert ingest.lake_extracts(spark, scratch_dir).count() == 2
