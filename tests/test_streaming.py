"""Streaming jobs: any batch split and a restart give the batch result exactly."""

import os
import random

import pandas as pd
from pyspark.sql import functions as F

from hirelake.plans import models
from hirelake.plans.staging import stage_trips
from hirelake.operators.reports import daily_borough_hires
from hirelake.sources.tables import Tables
from hirelake.streaming.extracts import stream_extract_ingest, staged_result, rejected_fetches
from hirelake.streaming.hires import stream_daily_hires, stream_trips_to_mart
from oracle_compare import data_dir, rows_of_spark


def _split(df: pd.DataFrame, parts: int, seed: int) -> list[pd.DataFrame]:
    idx = list(range(len(df)))
    random.Random(seed).shuffle(idx)
    return [df.iloc[sorted(idx[i::parts])] for i in range(parts)]


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_mart_and_daily_stream_restart(spark, scratch_dir):
    src = data_dir("odd")
    t = Tables(spark, src)
    trips = pd.read_parquet(f"{src}/staged_trips.parquet")
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    parts = _split(trips, 5, seed=7)
    schema = t.staged_trips.schema
    geo = models.geo_dimension(t.borough_outlines, t.borough_population)
    root_m, root_d = os.path.join(scratch_dir, "m"), os.path.join(scratch_dir, "d")
    for step, chunk in enumerate([parts[:3], parts[3:]]):
        for i, p in enumerate(chunk):
            p.to_parquet(os.path.join(incoming, f"part-{step}-{i}.parquet"), index=False)
        # each run stops once the files present are consumed; the next run resumes
        stream_trips_to_mart(_stream(spark, incoming, schema), t.station_boroughs, geo, root_m)
        stream_daily_hires(_stream(spark, incoming, schema), t.station_boroughs, root_d)
    got = spark.read.parquet(f"{root_m}/mart").select(*models.MART_COLUMNS)
    want = models.borough_year_mart_from_sources(t.staged_trips, t.station_boroughs,
                                                 t.borough_outlines, t.borough_population)
    assert rows_of_spark(got) == rows_of_spark(want)
    daily = spark.read.parquet(f"{root_d}/daily")
    want_d = daily_borough_hires(t.staged_trips, t.station_boroughs, "1900-01-01", "2999-12-31")
    assert rows_of_spark(daily.select(*want_d.columns)) == rows_of_spark(want_d)


def test_extract_stream_replaces_refetches(spark, scratch_dir):
    src = data_dir("sf0.001")
    lines = pd.read_parquet(f"{src}/extract_lines.parquet")
    incoming = os.path.join(scratch_dir, "fetches")
    os.makedirs(incoming)
    fetches = [g for _, g in lines.groupby(["url", "fetched_at"])]
    # later fetches first, so an older fetch arrives after the newer one and must lose
    fetches.sort(key=lambda g: g.fetched_at.iloc[0], reverse=True)
    schema = spark.read.parquet(f"{src}/extract_lines.parquet").schema
    root = os.path.join(scratch_dir, "x")
    half = len(fetches) // 2
    for step, chunk in enumerate([fetches[:half], fetches[half:]]):
        for i, g in enumerate(chunk):
            g.to_parquet(os.path.join(incoming, f"fetch-{step}-{i:03d}.parquet"), index=False)
        stream_extract_ingest(_stream(spark, incoming, schema), root)
    got = staged_result(spark, root)
    want = stage_trips(spark.read.parquet(f"{src}/extract_lines.parquet"), "1900-01-01", "2999-12-31").rows()
    assert rows_of_spark(got) == rows_of_spark(want)
    assert rejected_fetches(spark, root).count() > 0
