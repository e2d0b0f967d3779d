"""Ingest: catalog extracts chosen by the date in their file name, landed in a Parquet lake.

Layout under ``lake_root``:

* ``extracts/extract_id=<id>/``: one partition per extract. Columns are the lower-cased
  header names of all loaded layouts (every value as text), plus ``line_no`` and
  ``fetched_at`` of the source line. A column a layout lacks is NULL there, so layouts can
  change between loads without rewriting older partitions (all columns are strings, so
  schema merging never meets a type conflict).
* ``manifest/v=<millis>/``: the manifest, one JSON object keyed by extract id, written after
  all extract partitions. Each run writes a new version merged by id with the previous one;
  readers take the latest version.

A rerun, or a restart after a stop, first compares each chosen extract with its lake
partition (row count, fetch time and a checksum of line numbers). Complete partitions are
kept; missing or partial ones are rewritten with dynamic partition overwrite, so the lake
never holds an extract twice.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.catalog import clean_url, extract_id, first_period_date, is_extract_url, url_path
from ..functions.csv import csv_fields
from ..operators.harmonize import extract_profile
from ..session import broadcast_if_small, materialize, small_table
from ..sources.extracts import current_headers, current_lines, latest_fetches, record_lines
from ..sources.manifest import manifest_body, read_manifest
from ..sources.warehouse import exists

STATUS_COLUMNS = ["url", "extract_id", "status", "row_count", "date_from", "date_to"]


def candidates(catalog: DataFrame, lines: DataFrame, lo: str, hi: str) -> DataFrame:
    """One row per catalog extract URL in the window (or without a readable date), with its status."""
    # one row per catalog URL: parsed once and kept, so later plans reuse the values
    c = small_table(catalog.select(clean_url("url").alias("url")).where(is_extract_url("url")).distinct()
                           .withColumn("named_date", first_period_date("url"))
                           .withColumn("_id", extract_id("url")))
    in_window = F.col("named_date").between(F.to_date(F.lit(lo)), F.to_date(F.lit(hi)))
    c = c.where(F.col("named_date").isNull() | in_window)
    shared = (c.where(F.col("named_date").isNotNull() & (F.col("_id") != ""))
               .groupBy("_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    fetched = latest_fetches(lines).select("url", "fetched_at")
    c = (c.join(broadcast_if_small(shared), "_id", "left")
          .join(broadcast_if_small(fetched), "url", "left"))
    status = (F.when(F.col("named_date").isNull(), "bad_token").when(F.col("_id") == "", "no_id")
               .when(F.col("_n").isNotNull(), "duplicate_id")
               .when(F.col("fetched_at").isNull(), "not_fetched"))
    return small_table(c.select("url", F.nullif(F.col("_id"), F.lit("")).alias("extract_id"),
                                "fetched_at", status.alias("pre_status")))


def profile_bodies(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """Per chosen current body: record count, start-date range and column types."""
    return extract_profile(lines, latest=broadcast_if_small(chosen.select("url", "fetched_at")))


def ingest_plan(catalog: DataFrame, lines: DataFrame, lo: str, hi: str) -> tuple[DataFrame, DataFrame]:
    """(statuses, profiles of loaded extracts) for a window; nothing is written."""
    cand = candidates(catalog, lines, lo, hi)
    fetchable = cand.where(F.col("pre_status").isNull())
    # Both results need it, and it reads every record: computed once.
    prof = small_table(profile_bodies(lines, fetchable).select("url", "date_from", "date_to", "row_count", "dtypes"))
    j = cand.join(prof, "url", "left")
    status = F.coalesce(F.col("pre_status"),
                        F.when(F.col("date_from").isNull(), F.lit("empty")).otherwise(F.lit("loaded")))
    loaded = status == "loaded"
    statuses = j.select("url", "extract_id", status.alias("status"),
                        F.when(loaded, F.col("row_count")).cast("long").alias("row_count"),
                        F.when(loaded, F.col("date_from")).alias("date_from"),
                        F.when(loaded, F.col("date_to")).alias("date_to"))
    profiles = (j.where(loaded)
                 .select("url", "extract_id", "fetched_at", "date_from", "date_to", "row_count", "dtypes"))
    return statuses, profiles


def lake_column_name(name: Column, position: Column) -> Column:
    """Lake column of a header field: its lower-cased name, or ``_c<position>`` when empty."""
    low = F.lower(name)
    return F.when(low == "", F.concat(F.lit("_c"), position.cast("string"))).otherwise(low)


def lake_headers(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """``url``, ``fetched_at`` and lake column names in header order (``_names``) of the profiled extracts."""
    headers = current_headers(current_lines(lines, small_table(profiles.select("url", "fetched_at"))))
    return small_table(headers.select(
        "url", "fetched_at", F.transform("names", lambda n, i: lake_column_name(n, i + 1)).alias("_names")))


def lake_records(lines: DataFrame, profiles: DataFrame, columns: list[str]) -> DataFrame:
    """Records of the profiled extracts as lake rows: one text column per name in ``columns``."""
    # one row per extract, measured: records then meet it where they are read and are never gathered by extract
    places = F.array(*[F.array_position("_names", F.lit(c)).cast("int") for c in columns])
    heads = small_table(lake_headers(lines, profiles).join(profiles.select("url", "extract_id"), "url")
                        .select("url", "fetched_at", "extract_id", places.alias("_places")))
    recs = record_lines(lines).join(heads, ["url", "fetched_at"]).withColumn("_f", csv_fields("text"))
    cols = []
    for i, c in enumerate(columns):
        pos = F.get("_places", F.lit(i))
        cols.append(F.when(pos > 0, F.coalesce(F.try_element_at("_f", pos), F.lit("")))
                     .alias(c))
    return recs.select("extract_id", "line_no", "fetched_at", *cols)


def header_columns(lines: DataFrame, profiles: DataFrame) -> list[str]:
    """Distinct lake column names over the headers of the profiled extracts (layout metadata)."""
    rows = lake_headers(lines, profiles).select(F.explode("_names").alias("n")).distinct().collect()
    return sorted(r["n"] for r in rows if r["n"] not in ("extract_id", "line_no", "fetched_at"))


def lake_extracts(spark: SparkSession, lake_root: str, ids: DataFrame | None = None,
                  columns: list[str] | None = None) -> DataFrame | None:
    """Stored records of all extracts, or of those in ``ids`` (``extract_id``); None before the first load.

    Only the partitions of ``ids`` are read. Ids are text, so '01' keeps its form. ``columns`` names
    the text columns wanted, NULL where an extract has none; by default, all that any extract has.
    """
    path = f"{lake_root}/extracts"
    if not exists(spark, path):
        return None
    if columns is None:
        fixed = ("extract_id", "line_no", "fetched_at")
        columns = [c for c in spark.read.option("mergeSchema", "true").parquet(path).columns if c not in fixed]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns]
                          + [T.StructField("line_no", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
                             T.StructField("extract_id", T.StringType())])
    lake = spark.read.schema(schema).parquet(path)
    if ids is not None:  # one value for each chosen extract; literals prune partitions
        lake = lake.where(F.col("extract_id").isin([r["extract_id"] for r in ids.select("extract_id").distinct().collect()]))
    return lake


def expected_fingerprints(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per loaded extract: records, fetch time and a checksum of record line numbers."""
    cur = lines.join(broadcast_if_small(profiles.select("url", "fetched_at", "extract_id")),
                     ["url", "fetched_at"])
    recs = record_lines(cur.select("url", "fetched_at", "line_no", "line")).join(
        broadcast_if_small(profiles.select("url", "extract_id")), "url")
    return recs.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("_n"), F.bit_xor(F.xxhash64("line_no")).alias("_h"))


def complete_in_lake(spark: SparkSession, lake_root: str, lines: DataFrame,
                     profiles: DataFrame) -> DataFrame:
    """Extract ids whose lake partition already equals the current body (count, fetch, checksum).

    Only the partitions of the chosen extracts are read, and only the columns the check
    needs.
    """
    lake = lake_extracts(spark, lake_root, profiles, [])
    if lake is None:
        return profiles.select("extract_id").where(F.lit(False))
    have = lake.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("_n"), F.bit_xor(F.xxhash64("line_no")).alias("_h"),
        F.min("fetched_at").alias("_f0"), F.max("fetched_at").alias("_f1"))
    want = expected_fingerprints(lines, profiles).join(profiles.select("extract_id", "fetched_at"), "extract_id")
    same = ((want["_n"] == have["_n"]) & want["_h"].eqNullSafe(have["_h"])
            & (have["_f0"] == want["fetched_at"]) & (have["_f1"] == want["fetched_at"]))
    return want.join(have, "extract_id").where(same).select("extract_id")


def write_extracts(lines: DataFrame, profiles: DataFrame, lake_root: str,
                   compression: str = "zstd") -> None:
    """Write (or rewrite) the lake partitions of the profiled extracts; others stay untouched."""
    cols = header_columns(lines, profiles)
    recs = lake_records(lines, profiles, cols)
    # No shuffle: each scan task writes the extracts whose lines it read, and dynamic
    # overwrite replaces exactly the partitions of the extracts written here.
    (recs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", compression).partitionBy("extract_id")
         .parquet(f"{lake_root}/extracts"))


def current_manifest(spark: SparkSession, lake_root: str) -> DataFrame | None:
    """Entries of the latest manifest version, or None before the first load."""
    path = f"{lake_root}/manifest"
    if not exists(spark, path):
        return None
    versions = spark.read.text(path)
    latest = versions.agg(F.max("v").alias("v"))
    body = versions.join(latest, "v", "left_semi").select(
        F.col("v").cast("long").alias("manifest_id"), F.current_timestamp().alias("written_at"),
        F.col("value").alias("body"))
    entries = read_manifest(body)
    rows = (body.select("manifest_id", "written_at", F.from_json("body", "map<string,string>").alias("m"))
                .select(F.explode("m").alias("extract_id", "_v")))
    counts = rows.select("extract_id", F.from_json("_v", "struct<row_count:bigint>")["row_count"].alias("row_count"))
    return entries.join(counts, "extract_id", "left").select(
        "extract_id", "date_from", "date_to", "row_count", "dtypes")


def write_manifest_version(spark: SparkSession, lake_root: str, profiles: DataFrame) -> str | None:
    """Merge this run's entries by id into the latest manifest and write it as a new version.

    Nothing is written, and None returned, when the latest manifest has all entries already.
    """
    new = profiles.select("extract_id", "date_from", "date_to", "row_count", "dtypes")
    old = current_manifest(spark, lake_root)
    if old is not None:
        def entries(rows: DataFrame) -> DataFrame:
            return rows.select("extract_id", F.to_json(F.struct("date_from", "date_to", "row_count", "dtypes")))
        if entries(new).exceptAll(entries(old)).isEmpty():
            return None
    merged = new if old is None else old.join(new.select("extract_id"), "extract_id", "left_anti").unionByName(new)
    version = int(time.time() * 1000)
    path = f"{lake_root}/manifest/v={version}"
    manifest_body(merged).coalesce(1).write.mode("errorifexists").text(path)
    return path


def ingest_to_lake(catalog: DataFrame, lines: DataFrame, lo: str, hi: str, lake_root: str,
                   compression: str = "zstd") -> DataFrame:
    """Load the window's extracts into the lake, then the manifest; returns one status row per URL.

    Rejected URLs (bad or missing date token, missing or shared id, not fetched, no
    parseable start) are part of the returned rows and are not written.
    """
    spark = catalog.sparkSession
    statuses, profiles = ingest_plan(catalog, lines, lo, hi)
    statuses = materialize(statuses)
    profiles = small_table(profiles)
    done = complete_in_lake(spark, lake_root, lines, profiles)
    todo = profiles.join(done, "extract_id", "left_anti")
    if todo.limit(1).count() > 0:
        write_extracts(lines, todo, lake_root, compression)
    write_manifest_version(spark, lake_root, profiles)
    return statuses


def ingest_by_path(catalog: DataFrame, lines: DataFrame, lo: str, hi: str, lake_root: str) -> DataFrame:
    """``ingest_to_lake`` for a catalog of relative and absolute links; returns one status row per ``path``.

    Links and bodies belong together if their paths are equal. Of several bodies, the latest counts,
    then that with the smaller url.
    """
    paths = small_table(catalog.select(url_path(clean_url("url")).alias("url")).distinct())
    fetches = latest_fetches(lines).select(url_path("url").alias("path"), "url", "fetched_at")
    latest = fetches.join(paths.select(F.col("url").alias("path")), "path", "left_semi").groupBy("path").agg(
        F.min_by(F.struct("url", "fetched_at"), F.struct(-F.unix_micros("fetched_at"), "url")).alias("_of"))
    bodies = lines.join(small_table(latest.select("path", "_of.*")), ["url", "fetched_at"])
    bodies = bodies.select(F.col("path").alias("url"), "fetched_at", "line_no", "line")
    return ingest_to_lake(paths, bodies, lo, hi, lake_root).withColumnRenamed("url", "path")


def manifest_files(spark: SparkSession, lake_root: str) -> DataFrame:
    """The lake's manifest versions as ``(manifest_id, written_at, body)`` rows (id = version)."""
    versions = spark.read.text(f"{lake_root}/manifest")
    return versions.select(F.col("v").cast("long").alias("manifest_id"),
                           F.timestamp_millis(F.col("v").cast("long")).alias("written_at"),
                           F.col("value").alias("body"))
