"""Hires that staging loses although their records are sound, or can be mended from the duration they report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.catalog import extract_id
from ..functions.ids import coerce_rental_id
from ..operators.harmonize import SYNONYMS, ExtractSet, header_layout, typed_records
from ..session import materialize, small_table
from .staging import STAGING_SCHEMA

REPORTED = {"seconds": ["duration"], "milliseconds": ["total duration (ms)"]}
LONGEST_MS = 10**14  # some 3,000 years; a longer report is no duration


def recover_dropped_hires(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Recovered staging rows with ``end_derived``, and ``(url, line_no, reason)`` of lost records that stay lost.

    Staging loses all records of an extract that it rejects, and single records that lack a time. A
    record is sound with a whole-number id, a start and an end; a missing end is the start plus the
    reported duration. Extracts that share an id or have none are left to staging's own report.
    """
    extracts = ExtractSet(lines)
    files = extracts.verdicts().withColumn("extract_id", extract_id("url"))
    single = files.where("extract_id <> ''").groupBy("extract_id").agg(F.count(F.lit(1)).alias("_urls")).where("_urls = 1")
    files = small_table(files.join(single, "extract_id").select(
        "url", "fetched_at", F.col("reason").isNotNull().alias("rejected"), F.concat("extract_id", F.lit(".parquet")).alias("export_id")))
    layout = header_layout(extracts.headers, SYNONYMS | REPORTED)
    records = typed_records(extracts.records(), layout, also=REPORTED).join(files, ["url", "fetched_at"])
    lost = records.where(F.col("rejected") | F.col("start_date").isNull() | F.col("end_date").isNull())
    length = F.coalesce(F.try_multiply(coerce_rental_id("seconds"), F.lit(1000)), coerce_rental_id("milliseconds"))
    length = F.when(length.between(-LONGEST_MS, LONGEST_MS), F.make_dt_interval(secs=(length / 1000).cast("decimal(18,6)")))
    lost = lost.select(
        "url", "line_no", "rental_id", "start_date", F.coalesce("end_date", F.col("start_date") + length).alias("end_date"),
        F.nullif("start_name", F.lit("")).alias("startstation_name"), F.nullif("end_name", F.lit("")).alias("endstation_name"),
        "export_id", F.col("end_date").isNull().alias("end_derived"))
    reason = (F.when(F.col("rental_id").isNull(), "bad_id").when(F.col("start_date").isNull(), "no_start")
               .when(F.col("end_date").isNull(), "no_end"))
    lost = materialize(lost.withColumn("reason", reason))
    return (lost.where("reason is null").select(*STAGING_SCHEMA.names, "end_derived"),
            lost.where("reason is not null").select("url", "line_no", "reason"))
