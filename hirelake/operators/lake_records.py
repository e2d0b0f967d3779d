"""Records of the lake as stored: field texts with the column names of their file beside them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .harmonize import SYNONYMS, canonical_name, record_flags, typed_texts

BIKE = {"bike": ["bike id", "bike number"]}
# Names of the record texts that typed records are made from.
TEXTS = {"rental_id": "id_text", "start_date": "start_text", "end_date": "end_text",
         "startstation_name": "start_name", "endstation_name": "end_name", "bike": "bike"}


def record_texts(lake: DataFrame, synonyms: dict[str, list[str]] = SYNONYMS) -> DataFrame:
    """``extract_id`` and one text per canonical column: the field below its first matching name.

    A missing field is empty; a column that the record's file lacks is NULL.
    """
    named = lake.select("extract_id", "fields", F.transform("names", lambda n: canonical_name(n, synonyms)).alias("_canon"))

    def text(column: str) -> Column:
        at = F.array_position("_canon", F.lit(column))
        return F.when(at > 0, F.coalesce(F.try_element_at("fields", at.cast("int")), F.lit(""))).alias(TEXTS[column])

    return named.select("extract_id", *[text(c) for c in synonyms])


def typed_lake_records(lake: DataFrame, synonyms: dict[str, list[str]] = SYNONYMS, month_first: bool | str = False) -> DataFrame:
    """Record texts with their typed values and the flags ``bad_id`` and ``bad_time``."""
    return record_flags(typed_texts(record_texts(lake, synonyms), month_first))
