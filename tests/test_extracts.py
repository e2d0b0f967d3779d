"""Extract, catalog and staging jobs against plain-Python versions of the same rules."""

from collections import Counter

import pandas as pd
import pytest

import brute
from hirelake import jobs
from oracle_compare import data_dir, rows_of_spark, _norm

SCALES = ["sf0.001", "odd"]


def lines_of(scale):
    return pd.read_parquet(f"{data_dir(scale)}/extract_lines.parquet")


def as_counter(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_catalog_entries(spark, scale):
    cat = pd.read_parquet(f"{data_dir(scale)}/url_catalog.parquet")
    want = []
    for ln, url in zip(cat.line_no, cat.url):
        r = brute.catalog_row(url)
        want.append((ln, r["url"], r["passes"], r["tokens"], r["first_date"], r["extract_id"]))
    got = jobs.catalog_entries(spark, data_dir(scale))
    assert rows_of_spark(got) == as_counter(want)


@pytest.mark.parametrize("scale", SCALES)
def test_read_csv_extracts(spark, scale):
    x = brute.Extracts(lines_of(scale))
    want = []
    for url, (header, recs) in x.files.items():
        for k, rec in enumerate(recs, 1):
            want.append((url, k, brute.split_csv(header), brute.split_csv(rec)))
    assert rows_of_spark(jobs.read_csv_extracts(spark, data_dir(scale))) == as_counter(want)


@pytest.mark.parametrize("scale", SCALES)
def test_isolate_bad_extracts(spark, scale):
    x = brute.Extracts(lines_of(scale))
    want = []
    for url in x.files:
        reason, n = x.verdict(url)
        if reason:
            want.append((url, brute.catalog_row(url)["extract_id"], reason, n))
    assert rows_of_spark(jobs.isolate_bad_extracts(spark, data_dir(scale))) == as_counter(want)


@pytest.mark.parametrize("scale", SCALES)
def test_parse_and_coerce(spark, scale):
    x = brute.Extracts(lines_of(scale))
    times, ids = [], []
    for url in x.files:
        _, pos = x.layout(url)
        for r in x.typed(url):
            if "start_date" in pos and "end_date" in pos:
                times.append((url, r["record_no"], r["start_text"], r["end_text"], r["start_date"], r["end_date"]))
            if "rental_id" in pos:
                ids.append((url, r["record_no"], r["id_text"], r["rental_id"]))
    assert rows_of_spark(jobs.parse_trip_times(spark, data_dir(scale))) == as_counter(times)
    assert rows_of_spark(jobs.coerce_trip_types(spark, data_dir(scale))) == as_counter(ids)


@pytest.mark.parametrize("scale", SCALES)
def test_stage_trips(spark, scale):
    want = brute.stage_trips(lines_of(scale), "1900-01-01", "2999-12-31")
    assert rows_of_spark(jobs.stage_trips(spark, data_dir(scale))) == as_counter(want)
    window = brute.stage_trips(lines_of(scale), "2019-01-01", "2021-12-31")
    got = jobs.stage_trips(spark, data_dir(scale), "2019-01-01", "2021-12-31")
    assert rows_of_spark(got) == as_counter(window)


@pytest.mark.parametrize("scale", SCALES)
def test_save_url_catalog(spark, scale):
    pages = pd.read_parquet(f"{data_dir(scale)}/index_pages.parquet")
    want = [r for pid, h in zip(pages.page_id, pages.html) for r in brute.page_links(pid, h)
            if brute.catalog_row(r[2])["passes"]]
    assert rows_of_spark(jobs.save_url_catalog(spark, data_dir(scale))) == as_counter(want)


@pytest.mark.parametrize("scale", SCALES)
def test_station_name_variants(spark, scale):
    from hirelake.functions.text import fold
    t = pd.read_parquet(f"{data_dir(scale)}/staged_trips.parquet")
    uses = pd.concat([t.startstation_name, t.endstation_name]).value_counts()
    groups = {}
    for name, n in uses.items():
        g = groups.setdefault(fold(name), [set(), 0])
        g[0].add(name)
        g[1] += int(n)
    want = [(k, sorted(v[0]), v[1]) for k, v in groups.items() if len(v[0]) >= 2]
    assert rows_of_spark(jobs.station_name_variants(spark, data_dir(scale))) == as_counter(want)


@pytest.mark.parametrize("scale", SCALES)
def test_extract_quality_report(spark, scale):
    want = brute.quality_report(lines_of(scale))
    assert rows_of_spark(jobs.extract_quality_report(spark, data_dir(scale))) == as_counter(want)


@pytest.mark.parametrize("scale", SCALES)
def test_header_layouts(spark, scale):
    want = brute.header_layouts(lines_of(scale))
    assert rows_of_spark(jobs.header_layouts(spark, data_dir(scale))) == as_counter(want)


@pytest.mark.parametrize("scale", SCALES)
def test_manifests(spark, scale):
    m = pd.read_parquet(f"{data_dir(scale)}/manifest_files.parquet")
    entries = brute.read_manifest(m)
    assert rows_of_spark(jobs.read_manifest(spark, data_dir(scale))) == as_counter(entries)
    latest = {}
    for mid, wat, k, f, t, d in entries:
        if k not in latest or (wat, mid) > latest[k][0]:
            latest[k] = ((wat, mid), (k, f, t, d, mid))
    assert rows_of_spark(jobs.merge_manifests(spark, data_dir(scale))) == as_counter(v[1] for v in latest.values())
    chosen = [(k, f) for (_, (k, f, t, d, mid)) in latest.values()
              if f is not None and "2018-01-01" <= f.isoformat() <= "2021-12-31"]
    got = jobs.select_extracts_by_manifest(spark, data_dir(scale), "2018-01-01", "2021-12-31")
    assert rows_of_spark(got) == as_counter(chosen)


@pytest.mark.parametrize("scale", SCALES)
def test_write_manifest_round_trip(spark, scale):
    import json
    body = jobs.write_manifest(spark, data_dir(scale)).collect()
    assert len(body) == 1
    obj = json.loads(body[0].body)
    prof = [r for r in jobs.extract_profile(spark, data_dir(scale)).collect()]
    ids = [r.extract_id for r in prof]
    kept = {r.extract_id: r for r in prof if ids.count(r.extract_id) == 1}
    assert set(obj) == set(kept)
    for k, v in obj.items():
        r = kept[k]
        assert v["date_from"] == (r.date_from.isoformat() if r.date_from else None)
        assert v["date_to"] == (r.date_to.isoformat() if r.date_to else None)
        assert v["row_count"] == r.row_count
        assert v["dtypes"] == dict(r.dtypes)


def test_missing_names_as_text(spark):
    from hirelake.plans.staging import stage_trips
    from pyspark.sql import functions as F
    lines = spark.read.parquet(f"{data_dir('odd')}/extract_lines.parquet")
    run = stage_trips(lines, "1900-01-01", "2999-12-31")
    plain = run.rows()
    texted = run.rows(null_text="None")
    nulls = plain.where(F.col("startstation_name").isNull() | F.col("endstation_name").isNull()).count()
    assert texted.where(F.col("startstation_name").isNull() | F.col("endstation_name").isNull()).count() == 0
    assert texted.where((F.col("startstation_name") == "None") | (F.col("endstation_name") == "None")).count() >= nulls
    assert texted.count() == plain.count()


def minutes(start, end):
    if start is None or end is None:
        return None
    return int((end.replace(second=0) - start.replace(second=0)).total_seconds() // 60)


@pytest.mark.parametrize("scale", SCALES)
def test_date_reading_impact(spark, scale):
    x, want = brute.Extracts(lines_of(scale)), []
    for url, (_, records) in x.files.items():
        typed = x.typed(url)
        if not typed or typed[0]["start_text"] is None or typed[0]["end_text"] is None:
            continue
        old = [[brute.parse_time(r[c], True) or brute.parse_time(r[c]) for c in ("start_text", "end_text")] for r in typed]
        span = lambda times: [f(t for t in times if t).date() if any(times) else None for f in (min, max)]
        want.append((url, len(records), sum(r["start_date"] != o[0] for r, o in zip(typed, old)),
                     sum(minutes(r["start_date"], r["end_date"]) != minutes(*o) for r, o in zip(typed, old)),
                     *span([r["start_date"] for r in typed]), *span([o[0] for o in old])))
    assert rows_of_spark(jobs.date_reading_impact(spark, data_dir(scale))) == as_counter(want)


@pytest.mark.parametrize("scale", SCALES)
def test_recover_dropped_hires(spark, scale):
    x, want = brute.Extracts(lines_of(scale)), []
    ids = {u: brute.catalog_row(u)["extract_id"] for u in x.files}
    for url, (header, records) in x.files.items():
        if not ids[url] or list(ids.values()).count(ids[url]) > 1:
            continue
        names, accepted = [n.lower() for n in header.split(",")], x.verdict(url)[0] is None
        for r, record in zip(x.typed(url), records):
            if accepted and r["start_date"] and r["end_date"]:
                continue
            fields, end = dict(reversed(list(zip(names, brute.split_csv(record))))), r["end_date"]
            seconds, ms = brute.coerce_id(fields.get("duration", "")), brute.coerce_id(fields.get("total duration (ms)", ""))
            if end is None and r["start_date"] and (seconds is not None or ms is not None):
                end = r["start_date"] + pd.Timedelta(milliseconds=ms if seconds is None else seconds * 1000).to_pytimedelta()
            if r["rental_id"] is not None and r["start_date"] and end:
                want.append((r["rental_id"], r["start_date"], end, r["start_name"] or None, r["end_name"] or None, ids[url] + ".parquet", r["end_date"] is None))
    assert want and rows_of_spark(jobs.recover_dropped_hires(spark, data_dir(scale))) == as_counter(want)


@pytest.mark.parametrize("scale", SCALES)
def test_load_backlog(spark, scale):
    read = lambda name, *columns: pd.read_parquet(f"{data_dir(scale)}/{name}.parquet", columns=list(columns))
    x, staged = brute.Extracts(lines_of(scale)), read("staged_trips", "rental_id", "start_date", "export_id")
    exports, lake, days = set(staged.export_id), set(read("lake_rows", "extract_id").extract_id), staged.start_date.dt.date
    rows = {r["url"]: r for r in map(brute.catalog_row, read("url_catalog", "url").url) if r["passes"]}
    ids, want = [r["extract_id"] for r in rows.values()], []
    for url, r in rows.items():
        if r["first_date"] is None or not r["extract_id"] or ids.count(r["extract_id"]) > 1 or r["extract_id"] + ".parquet" in exports:
            continue
        until = brute.token_date(r["tokens"][1]) if len(r["tokens"]) > 1 else None
        status = ("in_lake" if r["extract_id"] in lake else "not_fetched" if url not in x.files else "empty" if not x.files[url][1]
                  else "rejected" if x.verdict(url)[0] else "ready")
        want.append((url, r["extract_id"], r["first_date"], until, status,
                     None if until is None else staged.rental_id[(days >= r["first_date"]) & (days <= until)].nunique()))
    assert want and rows_of_spark(jobs.load_backlog(spark, data_dir(scale))) == as_counter(want)
