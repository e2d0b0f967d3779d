"""Fetched extract bodies stored one physical line per row: current fetches, headers, records.

Input rows are ``(url, fetched_at, line_no, line)``. Only the latest fetch of each URL is
current. Line 1 is the CSV header; every later non-empty line is a data record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.csv import csv_fields, header_names, strip_bom, strip_line_end
from ..operators.positions import number_within
from ..session import broadcast_if_small, small_table


def latest_fetches(lines: DataFrame) -> DataFrame:
    """One row per url: its latest ``fetched_at`` and its number of distinct fetches.

    The per-(url, fetch) pre-aggregation runs map-side, so only one row per fetch and task
    is shuffled however large a body is.
    """
    per_fetch = lines.groupBy("url", "fetched_at").agg(F.count(F.lit(1)).alias("_lines"))
    return per_fetch.groupBy("url").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.count(F.lit(1)).cast("long").alias("fetches"))


def current_lines(lines: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Lines of each url's latest fetch only (a semi join against the small fetch table).

    ``latest`` (``url``, ``fetched_at``) names the fetches where they are known already.
    """
    if latest is None:
        latest = small_table(latest_fetches(lines).select("url", "fetched_at"))
    return lines.join(latest, ["url", "fetched_at"], "left_semi")


def current_headers(current: DataFrame) -> DataFrame:
    """``(url, fetched_at, header_line, names)`` from line 1: BOM and trailing CR removed, split on commas."""
    h = (current.where(F.col("line_no") == 1)
                .select("url", "fetched_at", strip_bom(strip_line_end("line")).alias("header_line")))
    return h.withColumn("names", header_names("header_line"))


def record_lines(current: DataFrame) -> DataFrame:
    """Data lines of current fetches: after line 1, trailing CR removed, empty lines skipped."""
    return (current.where(F.col("line_no") > 1)
                   .select("url", "fetched_at", "line_no", strip_line_end("line").alias("text"))
                   .where(F.col("text") != ""))


def numbered_records(current: DataFrame) -> DataFrame:
    """Data lines with ``record_no``, the 1-based position among the url's data records."""
    d = (current.where(F.col("line_no") > 1)
                .select("url", "fetched_at", "line_no", strip_line_end("line").alias("text")))
    n = number_within(d, ["url", "fetched_at"], "line_no", F.col("text") != "", "record_no")
    return n.where(F.col("record_no").isNotNull())


def read_csv_extracts(lines: DataFrame) -> DataFrame:
    """One row per data record of current fetches: url, record_no, header names, fields."""
    cur = current_lines(lines)
    headers = broadcast_if_small(current_headers(cur).select(
        "url", "fetched_at", csv_fields("header_line").alias("header")))
    recs = numbered_records(cur)
    return (recs.join(headers, ["url", "fetched_at"])
                .select("url", "record_no", "header", csv_fields("text").alias("fields")))
