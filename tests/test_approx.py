"""Approximate jobs stay within their stated error of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from hirelake import jobs
from hirelake.operators.reports import nearest_rank_quantiles
from hirelake.plans.models import hire_groups, weighted_start_fact
from hirelake.sources.tables import Tables
from oracle_compare import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_hires(spark, scale):
    t = Tables(spark, data_dir(scale))
    exact = {(r.year, r.borough): r.n for r in hire_groups(t.staged_trips, t.station_boroughs)
             .groupBy("year", "borough").agg(F.count_distinct("rental_id").alias("n")).collect()}
    got = {(r.year, r.borough): r.hires_estimate for r in jobs.approx_distinct_hires(spark, data_dir(scale)).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= (5 if n < 100 else 0.05 * n), (key, n, got[key])


@pytest.mark.parametrize("scale", SCALES)
def test_approx_duration_quantiles(spark, scale):
    t = Tables(spark, data_dir(scale))
    w = weighted_start_fact(t.staged_trips, t.station_boroughs).select(
        F.year("start_date").cast("long").alias("year"), F.col("startstation_borough").alias("borough"),
        "duration", "weight")
    # sorted durations per group, expanded by weight (small test data)
    exact = {}
    for r in w.groupBy("year", "borough").agg(F.collect_list(F.struct("duration", "weight")).alias("v")).collect():
        vals = sorted(d for d, k in r.v for _ in range(k))
        exact[(r.year, r.borough)] = vals
    for r in jobs.approx_duration_quantiles(spark, data_dir(scale)).collect():
        vals = exact[(r.year, r.borough)]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack, (q, v, target)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_top_stations(spark, scale):
    t = Tables(spark, data_dir(scale)).staged_trips
    total = t.count()
    exact = {r.startstation_name: r["count"] for r in t.groupBy("startstation_name").count().collect()}
    got = {r.startstation_name: r.count_estimate for r in jobs.approx_top_stations(spark, data_dir(scale)).collect()}
    for name, c in exact.items():
        if c >= 0.01 * total:
            assert name in got
        if c < 0.005 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.001 * total
