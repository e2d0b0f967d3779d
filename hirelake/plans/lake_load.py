"""Loading the warehouse from what the ingest stored: the lake's records and its manifest.

The manifest chooses extracts by the first date it records. An extract with a record that lacks a
column, has an id that is no whole number or a time that cannot be read is left out whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.lake_records import TEXTS, typed_lake_records
from ..operators.harmonize import CANONICAL
from ..session import broadcast_if_small, small_table
from .staging import STAGING_SCHEMA


class LakeLoad:
    """``rows`` for the staging table and ``rejects`` (extract, reason, offending records) of one load.

    Records are parsed for the verdicts and again for the rows; keeping them in between would write
    as much as the load itself.
    """

    def __init__(self, manifest: DataFrame, lake: DataFrame, lo: str | None = None, hi: str | None = None,
                 month_first: bool | str = False):
        if lo is not None or hi is not None:
            manifest = manifest.where(F.col("date_from").between(F.to_date(F.lit(lo or "0001-01-01")), F.to_date(F.lit(hi or "9999-12-31"))))
        chosen = broadcast_if_small(manifest.select("extract_id").distinct())
        records = typed_lake_records(lake.join(chosen, "extract_id", "left_semi"), month_first=month_first)
        lacking = F.greatest(*[F.col(TEXTS[c]).isNull() for c in CANONICAL])
        faults = records.groupBy("extract_id").agg(
            *[F.count_if(bad).alias(reason) for reason, bad in (("missing_column", lacking), ("bad_id", F.col("bad_id")), ("bad_time", F.col("bad_time")))])
        reasons = [F.when(F.col(r) > 0, F.struct(F.lit(r).alias("reason"), F.col(r).alias("bad_rows"))) for r in ("missing_column", "bad_id", "bad_time")]
        self.rejects = small_table(faults.select("extract_id", F.coalesce(*reasons).alias("first")).where("first is not null")
                                         .select("extract_id", "first.reason", "first.bad_rows"))
        kept = records.join(self.rejects, "extract_id", "left_anti").where("start_date is not null and end_date is not null")
        self.rows = kept.select(
            "rental_id", "start_date", "end_date", F.nullif("start_name", F.lit("")).alias("startstation_name"),
            F.nullif("end_name", F.lit("")).alias("endstation_name"),
            F.concat("extract_id", F.lit(".parquet")).alias("export_id")).to(STAGING_SCHEMA)
