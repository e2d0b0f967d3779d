"""Staging: unify current extract bodies into the six-column trip table, rejecting bad files whole.

A file is chosen by the earliest start time in its data (``stage_trips``) or by the date its
manifest entry records (``stage_trips_by_manifest``). It is rejected whole when a canonical
column is missing, a rental id is not integral, or a non-empty time does not parse; rows of
kept files that lack a time are dropped one by one. Files whose id is shared by another url,
or that have no id, are skipped.

Verdicts are one row per file, so the join that keeps the rows of accepted files is a
broadcast semi join; record rows are never grouped by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.catalog import extract_id
from ..operators.harmonize import SYNONYMS, ExtractSet, file_stats, record_flags, timed_rows, typed_texts, verdicts
from ..session import broadcast_if_few, broadcast_if_small, materialize
from ..sources.warehouse import replace_partitions
from .ingest import lake_extracts

STAGING_SCHEMA = T.StructType([
    T.StructField("rental_id", T.LongType()),
    T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("end_date", T.TimestampNTZType()),
    T.StructField("startstation_name", T.StringType()),
    T.StructField("endstation_name", T.StringType()),
    T.StructField("export_id", T.StringType()),
])
STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]


class StagedExtracts:
    """Rows and rejects of one staging run over extract lines, or over the ``lake`` they were stored in."""

    def __init__(self, lines: DataFrame | None, lo: str | None = None, hi: str | None = None,
                 chosen_ids: DataFrame | None = None, month_first: bool | str = False, lake: DataFrame | None = None):
        if lake is None:
            x = ExtractSet(lines, month_first)
            self.typed, layout, named = x.typed(), x.layout, extract_id("url")
        else:  # the lake knows an extract by its id, not by its url
            self.typed = lake_typed(lake, month_first)
            layout, named = lake_layout(self.typed), F.col("url")
        files = verdicts(layout, file_stats(self.typed)).withColumn("extract_id", named)
        shared = (files.groupBy("extract_id").agg(F.count(F.lit(1)).alias("_urls")))
        files = files.join(shared, "extract_id")
        if lo is not None or hi is not None:
            day = F.to_date("min_start")
            # Files without any readable start date stay, so that they are reported.
            files = files.where(day.isNull() | day.between(F.to_date(F.lit(lo or "0001-01-01")),
                                                           F.to_date(F.lit(hi or "9999-12-31"))))
        if chosen_ids is not None:
            files = files.join(broadcast_if_small(chosen_ids.select("extract_id").distinct()),
                               "extract_id", "left_semi")
        skipped = (F.col("extract_id") == "") | (F.col("_urls") > 1)
        files = materialize(files)
        self.files = files
        self.rejects = (files.where(skipped | F.col("reason").isNotNull())
                        .select("url", "extract_id",
                                F.when(F.col("extract_id") == "", F.lit("no_id"))
                                 .when(F.col("_urls") > 1, F.lit("duplicate_id"))
                                 .otherwise(F.col("reason")).alias("reason"),
                                F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows")))
        # A file without a complete record gives no rows, so it replaces no export either.
        self.accepted = (files.where(~skipped & F.col("reason").isNull() & (F.col("timed") > 0))
                         .select("url", "fetched_at",
                                 F.concat("extract_id", F.lit(".parquet")).alias("export_id")))

    def rows(self, null_text: str | None = None) -> DataFrame:
        """Records of accepted files that have both times, under the staging schema.

        Empty station names become NULL; ``null_text`` (such as 'None') stores that text
        instead, as loads that turned missing values into text did.
        """
        t = self.typed.join(broadcast_if_few(self.accepted), ["url", "fetched_at"])

        def name(c: str) -> Column:
            missing = F.nullif(F.col(c), F.lit(""))
            return missing if null_text is None else F.coalesce(missing, F.lit(null_text))

        return timed_rows(
            t, "rental_id", "start_date", "end_date",
            name("start_name").alias("startstation_name"),
            name("end_name").alias("endstation_name"),
            "export_id").to(STAGING_SCHEMA)


def stage_trips(lines: DataFrame, lo: str, hi: str, month_first: bool = False) -> StagedExtracts:
    """Stage the extracts whose earliest parsed start date lies in [lo, hi]."""
    return StagedExtracts(lines, lo, hi, month_first=month_first)


def stage_trips_by_manifest(lines: DataFrame, chosen_ids: DataFrame,
                            month_first: bool = False) -> StagedExtracts:
    """Stage the extracts whose ids were chosen from the manifest, with no date filter."""
    return StagedExtracts(lines, chosen_ids=chosen_ids, month_first=month_first)


# Text columns that typed records have for the canonical ones, in the same order.
_TEXTS = dict(zip(SYNONYMS, ("id_text", "start_text", "end_text", "start_name", "end_name")))


def lake_typed(lake: DataFrame, month_first: bool | str = False) -> DataFrame:
    """Lake records as typed trip records; ``url`` is the extract's id.

    A text is NULL where the extract has no column under any of the known spellings.
    """
    texts = [F.coalesce(*[F.col(f"`{c}`") for c in SYNONYMS[name]]).alias(text) for name, text in _TEXTS.items()]
    return record_flags(typed_texts(lake.select(F.col("extract_id").alias("url"), "fetched_at", "line_no", *texts), month_first))


def lake_layout(typed: DataFrame) -> DataFrame:
    """Per lake extract: the sorted names of canonical columns that none of its records has."""
    absent = F.array(*[F.when(F.count(text) == 0, F.lit(name)) for name, text in _TEXTS.items()])
    return typed.groupBy("url", "fetched_at").agg(F.array_sort(F.array_compact(absent)).alias("missing"))


def stage_from_lake(spark: SparkSession, lake_root: str, chosen_ids: DataFrame,
                    month_first: bool | str = False) -> StagedExtracts:
    """Stage the chosen extracts from what the lake under ``lake_root`` has stored of them."""
    spellings = [s for names in SYNONYMS.values() for s in names]
    lake = lake_extracts(spark, lake_root, chosen_ids, spellings)
    if lake is None:
        raise ValueError(f"no extracts are stored under {lake_root}")
    return StagedExtracts(None, month_first=month_first, lake=lake)


# Rows per stored file of the staging table (the load chunk of the warehouse staging step).
STAGING_FILE_ROWS = 500_000


def write_staging(rows: DataFrame, path: str) -> None:
    """Write rows into the staging table at ``path``, replacing only the exports they belong to."""
    replace_partitions(rows.to(STAGING_SCHEMA), path, ["export_id"],
                       max_records_per_file=STAGING_FILE_ROWS)


def replace_staging(rows: DataFrame, path: str) -> DataFrame:
    """Replace the staging table at ``path`` whole and return the stored rows."""
    (rows.to(STAGING_SCHEMA).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .option("maxRecordsPerFile", STAGING_FILE_ROWS).partitionBy("export_id").parquet(path))
    return read_staging(rows.sparkSession, path)


def read_staging(spark, path: str) -> DataFrame:
    return spark.read.schema(STAGING_SCHEMA).parquet(path).select(*STAGING_COLUMNS)


def upsert_exports(staged: DataFrame, new_rows: DataFrame, mode: str = "replace") -> DataFrame:
    """Staged rows with the exports of ``new_rows`` replaced whole (or, with 'append', added)."""
    if mode == "append":
        return staged.select(*STAGING_COLUMNS).unionByName(new_rows.select(*STAGING_COLUMNS))
    if mode != "replace":
        raise ValueError("mode must be 'replace' or 'append'")
    reloaded = broadcast_if_small(new_rows.select("export_id").distinct())
    kept = staged.select(*STAGING_COLUMNS).join(reloaded, "export_id", "left_anti")
    return kept.select(*STAGING_COLUMNS).unionByName(new_rows.select(*STAGING_COLUMNS))
