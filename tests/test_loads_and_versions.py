"""Loads that are repeated, stopped or retried, and readers of a published table while it changes."""

import datetime as dt
import os

import pytest

from hirelake.plans.lake_load import LakeLoad
from hirelake.plans.publishing import publishable_fact
from hirelake.operators.quality import check_report
from hirelake.sources.loads import append_load, read_loads
from hirelake.sources.versions import publish, published_version, read_version, store_version
from hirelake.sources.tables import Tables
from hirelake.plans.models import FACT_COLUMNS
from oracle_compare import data_dir, rows_of_spark

NAMES = ["number", "start date", "end date", "start station", "End Station"]


def test_each_load_adds_its_rows_once(spark, scratch_dir):
    rows, path = spark.createDataFrame([(1, "a"), (1, "a")], "n long, t string"), f"{scratch_dir}/table"
    assert append_load(rows, path, "one").count() == 2
    append_load(rows, path, "one")  # a retry
    assert read_loads(spark, path, rows.schema).count() == 2
    append_load(rows, path, "two")  # a second load
    assert read_loads(spark, path, rows.schema).count() == 4
    os.remove(f"{path}/load=two/_SUCCESS")  # as if it had stopped midway
    assert read_loads(spark, path, rows.schema).count() == 2
    append_load(rows, path, "two")
    assert read_loads(spark, path, rows.schema).count() == 4


def test_lake_extracts_are_chosen_by_date_and_rejected_whole(spark):
    # Made up for the test: files with a bad id, a bad time, a record without a column, and sound ones.
    good = ["12.0", "01/02/2019 10:00", "2019-02-01 10:20:05", "A, B", ""]
    records = {"1": [(NAMES, good), (NAMES, ["13", "", "x", "", ""][:2] + [" ", "C", "D"])], "01": [(NAMES, good)], "2": [(NAMES, good), (NAMES, ["x", *good[1:]])],
               "3": [(NAMES, [*good[:2], "junk", "", ""])], "4": [(NAMES, good), (NAMES[:4], good[:4])], "5": [(NAMES, good)], "6": [(NAMES, good)],
               "7": [(NAMES + ["Rental ID"], ["1", good[1], good[2], None])]}
    lake = spark.createDataFrame([(i, n, *r) for i, rs in records.items() for n, r in enumerate(rs)], "extract_id string, row_no long, names array<string>, fields array<string>")
    day = dt.date(2019, 2, 1)
    manifest = spark.createDataFrame([(i, day if i != "5" else dt.date(2020, 1, 1)) for i in records if i != "6"] + [("8", day)], "extract_id string, date_from date")
    load = LakeLoad(manifest, lake, "2019-02-01", "2019-02-28")
    at = (dt.datetime(2019, 2, 1, 10), dt.datetime(2019, 2, 1, 10, 20, 5))
    assert sorted(map(tuple, load.rows.collect()), key=str) == sorted(
        [(12, *at, "A, B", None, "1.parquet"), (12, *at, "A, B", None, "01.parquet"), (1, *at, None, None, "7.parquet")], key=str)
    assert sorted(map(tuple, load.rejects.collect())) == [("2", "bad_id", 1), ("3", "bad_time", 1), ("4", "missing_column", 1)]


def test_readers_see_one_whole_version(spark, scratch_dir):
    root, schema = f"{scratch_dir}/mart", "n long, t string"
    first, second = (spark.createDataFrame(rows, schema) for rows in ([(1, "a"), (2, None)], [(1, "b"), (1, "b"), (2, None)]))
    old, new = store_version(first, root), store_version(second, root)
    assert published_version(spark, root) is None
    publish(spark, root, old)
    assert rows_of_spark(read_version(spark, root)) == rows_of_spark(first)
    os.remove(f"{root}/versions/{new}/_SUCCESS")  # as if storing it had stopped midway
    with pytest.raises(ValueError):
        publish(spark, root, new)
    assert rows_of_spark(read_version(spark, root)) == rows_of_spark(first)
    assert store_version(second.repartition(3), root) == new
    publish(spark, root, new)
    publish(spark, root, new)
    assert len(os.listdir(f"{root}/published")) == 2 and rows_of_spark(read_version(spark, root)) == rows_of_spark(second)
    publish(spark, root, old)
    assert rows_of_spark(read_version(spark, root)) == rows_of_spark(first)


def test_every_hire_is_published_or_held_back(spark):
    t = Tables(spark, data_dir("odd"))
    published, held_back = publishable_fact(t.staged_trips, t.station_boroughs)
    assert {r.failures for r in check_report("bh_fact", published, ["rental_id"], FACT_COLUMNS).collect()} == {0}
    ids, held = {r.rental_id for r in published.collect()}, {r.rental_id for r in held_back.collect()}
    assert not ids & held and ids | held == {r.rental_id for r in t.staged_trips.select("rental_id").distinct().collect()}
    assert {r.reason for r in held_back.collect()} == {"conflicting", "incomplete"}
