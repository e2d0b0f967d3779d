"""Lake manifests: JSON objects from extract id to date range, row count and column types.

Stored manifests are parsed with ``from_json`` (malformed bodies give NULL and are reported,
not raised), merged by extract id with later writes winning, and written as one object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENTRY_JSON = "struct<date_from:string,date_to:string,row_count:bigint,dtypes:map<string,string>>"


def _iso_date(c: Column) -> Column:
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def parsed_bodies(manifests: DataFrame) -> DataFrame:
    """Manifest rows with ``entries``: the body as a map from extract id to entry JSON (NULL if it does not parse)."""
    return manifests.withColumn("entries", F.from_json("body", "map<string,string>"))


def read_manifest(manifests: DataFrame) -> DataFrame:
    """One row per entry of every parseable manifest body."""
    p = parsed_bodies(manifests).where(F.col("entries").isNotNull())
    e = p.select("manifest_id", "written_at", F.explode("entries").alias("extract_id", "_v"))
    v = F.from_json("_v", ENTRY_JSON)
    return e.select("manifest_id", "written_at", "extract_id",
                    _iso_date(v["date_from"]).alias("date_from"),
                    _iso_date(v["date_to"]).alias("date_to"),
                    v["dtypes"].alias("dtypes"))


def unparsed_manifests(manifests: DataFrame) -> DataFrame:
    """``manifest_id`` and ``written_at`` of bodies that do not parse as a JSON object."""
    return (parsed_bodies(manifests).where(F.col("entries").isNull())
            .select("manifest_id", "written_at"))


def merge_manifests(manifests: DataFrame, mode: str = "merge") -> DataFrame:
    """The current manifest: per extract id, the entry of the latest write (ties: larger manifest_id).

    ``mode='overwrite'`` returns only the entries of the latest parseable manifest instead.
    """
    entries = read_manifest(manifests)
    order = F.struct("written_at", "manifest_id")
    if mode == "merge":
        best = entries.groupBy("extract_id").agg(
            F.max_by(F.struct("date_from", "date_to", "dtypes", "manifest_id"), order).alias("e"))
        return best.select("extract_id", "e.date_from", "e.date_to", "e.dtypes", "e.manifest_id")
    if mode == "overwrite":
        latest = (parsed_bodies(manifests).where(F.col("entries").isNotNull())
                  .agg(F.max(order).alias("_o")))
        return (entries.join(latest, order == F.col("_o"), "left_semi")
                .select("extract_id", "date_from", "date_to", "dtypes", "manifest_id"))
    raise ValueError("mode must be 'merge' or 'overwrite'")


def select_extracts_by_manifest(manifests: DataFrame, lo: str, hi: str) -> DataFrame:
    """Extract ids whose recorded ``date_from`` lies in [lo, hi]; ``date_to`` is ignored."""
    m = merge_manifests(manifests)
    return (m.where(F.col("date_from").between(F.to_date(F.lit(lo)), F.to_date(F.lit(hi))))
             .select("extract_id", "date_from"))


def manifest_body(profile: DataFrame) -> DataFrame:
    """One row ``body``: the profile rows as one JSON object keyed by extract id.

    Dates are written as 'YYYY-MM-DD' and missing values as JSON null. Manifests hold one
    entry per extract file, so the object is metadata-sized.
    """
    entry = F.struct(F.date_format("date_from", "yyyy-MM-dd").alias("date_from"),
                     F.date_format("date_to", "yyyy-MM-dd").alias("date_to"),
                     F.col("row_count").cast("long").alias("row_count"), "dtypes")
    obj = F.map_from_entries(F.collect_list(F.struct("extract_id", entry)))
    return profile.agg(F.to_json(obj, {"ignoreNullFields": "false"}).alias("body"))


def write_manifest(body: DataFrame, path: str) -> None:
    """Replace the manifest file at ``path`` with the single JSON body."""
    body.coalesce(1).write.mode("overwrite").text(path)


def read_manifest_file(spark, path: str) -> DataFrame:
    """Entries of a manifest file written by ``write_manifest``."""
    text = spark.read.text(path).select(F.col("value").alias("body"))
    m = text.select(F.lit(0).cast("long").alias("manifest_id"),
                    F.current_timestamp().alias("written_at"), "body")
    return read_manifest(m)


def unique_profile(profile: DataFrame) -> DataFrame:
    """Profile rows whose extract id belongs to exactly one url."""
    n = F.count(F.lit(1)).over(Window.partitionBy("extract_id"))
    return profile.withColumn("_n", n).where(F.col("_n") == 1).drop("_n")


def manifest_reconcile(manifests: DataFrame, profile: DataFrame) -> DataFrame:
    """Merged manifest against the data's own profile, per extract id, with a status."""
    m = merge_manifests(manifests).select(
        "extract_id", F.col("date_from").alias("manifest_date_from"),
        F.col("date_to").alias("manifest_date_to"), F.lit(True).alias("_m"))
    d = unique_profile(profile).select(
        "extract_id", F.col("date_from").alias("data_date_from"),
        F.col("date_to").alias("data_date_to"), F.lit(True).alias("_d"))
    j = m.join(d, "extract_id", "full")
    in_m = F.coalesce("_m", F.lit(False))
    in_d = F.coalesce("_d", F.lit(False))
    differ = ~(F.col("manifest_date_from").eqNullSafe(F.col("data_date_from"))
               & F.col("manifest_date_to").eqNullSafe(F.col("data_date_to")))
    status = (F.when(~in_d, "manifest_only").when(~in_m, "extract_only")
               .when(differ, "dates_differ").otherwise("match"))
    return j.select("extract_id", in_m.alias("in_manifest"), in_d.alias("in_extracts"),
                    "manifest_date_from", "manifest_date_to", "data_date_from", "data_date_to",
                    status.alias("status"))
