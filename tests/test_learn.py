"""Learning jobs: the forecast beats the weekly naive forecast; the classifier beats guessing."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hirelake import jobs
from hirelake.operators.learn import _daily, unmapped_station_classifier
from hirelake.sources.tables import Tables
from oracle_compare import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_weekly_naive(spark, scale):
    t = Tables(spark, data_dir(scale))
    pred = jobs.demand_forecast_by_borough(spark, data_dir(scale)).toPandas()
    daily = _daily(t.staged_trips, t.station_boroughs).toPandas()
    cutoff = pred.day.min()
    actual = daily.set_index(["borough", "day"]).hires
    last7 = {}
    for b in pred.borough.unique():
        for k in range(7):
            d = cutoff - pd.Timedelta(days=7 - k)
            last7[(b, d.weekday())] = actual.get((b, d), 0)
    err_model = err_naive = 0.0
    for r in pred.itertuples():
        a = actual.get((r.borough, r.day), 0)
        err_model += abs(r.predicted - a)
        err_naive += abs(last7[(r.borough, pd.Timestamp(r.day).weekday())] - a)
    assert (pred.predicted >= 0).all()
    assert len(pred) == 28 * pred.borough.nunique()
    assert err_model <= err_naive, (err_model, err_naive)


def test_classifier_holdout_accuracy(spark):
    t = Tables(spark, data_dir("sf0.01"))
    pred, acc = unmapped_station_classifier(t.staged_trips, t.station_boroughs)
    seed = t.station_boroughs.toPandas()
    majority = seed.borough.value_counts(normalize=True).iloc[0]
    assert acc > majority
    assert pred.where(F.col("borough").isNull()).count() == 0


def test_every_unmapped_station_gets_a_borough(spark):
    t = Tables(spark, data_dir("sf0.001"))
    # Made up for the test: a station with round trips only.
    lonely = t.staged_trips.limit(1).withColumns({"startstation_name": F.lit("Nowhere"), "endstation_name": F.lit("Nowhere")})
    found, _ = unmapped_station_classifier(t.staged_trips.unionByName(lonely), t.station_boroughs)
    rows = {r.station_key: r.borough for r in found.collect()}
    assert all(rows.values()) and [k for k in rows if k.lower().startswith("nowhere")]
