"""Line ends, empty outlines and storage folders at the edges of what is accepted."""

from pyspark.sql import functions as F

from hirelake.functions.catalog import clean_url
from hirelake.functions.csv import strip_line_end
from hirelake.functions.times import parse_trip_time
from hirelake.functions.wkt import parse_outline
from hirelake.session import warehouse_root


def test_one_carriage_return_is_removed(spark):
    row = spark.range(1).select(clean_url(F.lit("abc\r\r")), strip_line_end(F.lit("abc\r\r")), clean_url(F.lit("abc\r"))).first()
    assert tuple(row) == ("abc\r", "abc\r", "abc")


def test_storage_folder_of_a_remote_input_ignores_the_working_directory(spark, tmp_path, monkeypatch):
    before = warehouse_root(spark, "hdfs:///landing/x")
    monkeypatch.chdir(tmp_path)
    assert warehouse_root(spark, "hdfs:///landing/x") == before


def test_only_polygon_may_be_empty(spark):
    rows = spark.createDataFrame([("POLYGON EMPTY",), ("MULTIPOLYGON EMPTY",)], "g string")
    one, other = (r[0] for r in rows.select(parse_outline("g")).collect())
    assert one != other


def test_slash_dates_month_first_where_possible(spark):
    times = spark.createDataFrame([("02/03/2019 10:00",), ("25/03/2019 10:00",), ("31/02/2019 10:00",)], "t string")
    got = [r[0] and (r[0].month, r[0].day) for r in times.select(parse_trip_time("t", "if possible")).collect()]
    assert got == [(2, 3), (3, 25), None]
