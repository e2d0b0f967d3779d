"""Comparing what each stage of the warehouse holds of an export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.catalog import clean_url, extract_id, is_extract_url, period_tokens, token_date
from ..functions.ids import coerce_rental_id
from ..functions.times import parse_trip_time
from ..functions.trips import duration_minutes
from ..session import broadcast_if_few, broadcast_if_small, dealt, materialize
from ..sources.catalog import catalog_rejects
from .harmonize import ExtractSet, typed_records
from .lake_records import record_texts


def lake_staging_reconcile(lake: DataFrame, manifest: DataFrame, staged: DataFrame) -> DataFrame:
    """Per export: rows in the lake, in staging and by the manifest, and hires that only one side has.

    Rows are first counted per export and rental id, so neither side's ids are gathered anywhere.
    """
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    ids = record_texts(lake, {"rental_id": ["rental id", "number"]})
    both = ids.select("extract_id", coerce_rental_id("id_text").alias("rental_id"), one.alias("_lake"), none.alias("_staged")).unionByName(
        staged.select(F.regexp_replace("export_id", r"\.parquet\z", "").alias("extract_id"), "rental_id", none.alias("_lake"), one.alias("_staged")))
    hires = both.groupBy("extract_id", "rental_id").agg(F.sum("_lake").alias("_lake"), F.sum("_staged").alias("_staged"))
    known = F.col("rental_id").isNotNull()
    exports = hires.groupBy("extract_id").agg(
        F.sum("_lake").alias("lake_rows"), F.sum("_staged").alias("staged_rows"),
        F.count_if(known & (F.col("_staged") == 0)).alias("missing_hires"), F.count_if(known & (F.col("_lake") == 0)).alias("extra_hires"))
    all_ = exports.join(manifest.select("extract_id", F.col("row_count").alias("manifest_rows")), "extract_id", "full")
    counts = {c: F.coalesce(c, none) for c in ("lake_rows", "staged_rows", "missing_hires", "extra_hires")}
    agrees = ((F.col("lake_rows") == F.col("staged_rows")) & (F.col("lake_rows") == F.col("manifest_rows"))
              & (F.col("missing_hires") == 0) & (F.col("extra_hires") == 0))
    return all_.withColumns(counts).select("extract_id", "lake_rows", "staged_rows", "manifest_rows", "missing_hires", "extra_hires",
                                           F.coalesce(agrees, F.lit(False)).alias("agrees"))


def date_reading_impact(lines: DataFrame) -> DataFrame:
    """Per current extract: what changes when slash dates are read month first wherever that gives a date.

    Counts records with another start or duration, and compares the ranges of start dates, by which
    windows choose extracts. Both readings are made in one pass over the records.
    """
    extracts = ExtractSet(lines)
    layout = extracts.layout.where((F.col("pos_start_date") > 0) & (F.col("pos_end_date") > 0))
    both = typed_records(extracts.records(), layout).withColumns({
        "old_start": parse_trip_time("start_text", "if possible"), "old_end": parse_trip_time("end_text", "if possible")})
    same_duration = duration_minutes("start_date", "end_date").eqNullSafe(duration_minutes("old_start", "old_end"))
    return both.groupBy("url").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("start_date").eqNullSafe(F.col("old_start"))).alias("changed_starts"),
        F.count_if(~same_duration).alias("changed_durations"),
        F.to_date(F.min("start_date")).alias("date_from"), F.to_date(F.max("start_date")).alias("date_to"),
        F.to_date(F.min("old_start")).alias("original_date_from"), F.to_date(F.max("old_start")).alias("original_date_to"))


def load_backlog(catalog: DataFrame, lines: DataFrame, lake: DataFrame, staged: DataFrame) -> DataFrame:
    """Published extracts without staged rows: how far each has come, and the hires already staged for its period."""
    urls = (catalog.select(F.lit(0).alias("line_no"), clean_url("url").alias("url")).where(is_extract_url("url")).distinct())
    good = urls.join(catalog_rejects(urls).select("url").distinct(), "url", "left_anti").withColumn("extract_id", extract_id("url"))
    exports = staged.select(F.col("export_id")).distinct()
    waiting = good.join(exports, F.concat("extract_id", F.lit(".parquet")) == F.col("export_id"), "left_anti")
    tokens = period_tokens("url")
    waiting = broadcast_if_few(materialize(waiting.select(
        "url", "extract_id", token_date(F.get(tokens, 0)).alias("period_from"), token_date(F.get(tokens, 1)).alias("period_to"))))

    in_lake = lake.select("extract_id", F.lit(True).alias("_lake")).distinct()
    extracts = ExtractSet(lines)
    # Every latest fetch has a line; one without a header line counts as empty.
    fetched = extracts.current.select("url").distinct().join(
        extracts.verdicts().select("url", "records", F.col("reason").isNotNull().alias("_bad")), "url", "left")
    # A hire with several days counts on the first that lies in a period: the one whose day before is earlier
    # than the period. So periods meet counts per pair of days, however many of them share their hires.
    days = waiting.where("period_to >= period_from").select("url", "period_from", F.explode(F.sequence("period_from", "period_to")).alias("day"))
    hires = dealt(staged.where("rental_id is not null").select(F.to_date("start_date").alias("day"), "rental_id"), staged.count(), "rental_id")
    before = F.lag("day").over(Window.partitionBy("rental_id").orderBy("day"))
    counts = (hires.withColumn("before", before).where("day is not null and (before is null or before < day)")
                   .groupBy("day", "before").agg(F.count(F.lit(1)).alias("n")))
    covered = (counts.join(broadcast_if_small(days), "day").where("before is null or before < period_from")
                     .groupBy("url").agg(F.sum("n").alias("_hires")))
    status = (F.when(F.col("_lake"), "in_lake").when(F.col("_fetched").isNull(), "not_fetched")
               .when(F.coalesce("records", F.lit(0)) == 0, "empty").when(F.col("_bad"), "rejected").otherwise("ready"))
    return (waiting.join(in_lake, "extract_id", "left").join(fetched.withColumn("_fetched", F.lit(True)), "url", "left").join(covered, "url", "left")
                   .select("url", "extract_id", "period_from", "period_to", status.alias("status"),
                           F.when(F.col("period_to").isNotNull(), F.coalesce("_hires", F.lit(0))).cast("long").alias("period_hires")))
