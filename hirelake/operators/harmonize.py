"""Unifying extract layouts: header mapping, typed trip columns and whole-file verdicts.

Headers differ between extracts (renamed, reordered and missing columns), so each current
fetch's header is mapped once to positions of the five canonical trip columns. That map has
one row per file and is broadcast to the record rows, whose fields are then picked by
position. Verdicts per file are partial aggregations, so no file's rows meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.catalog import extract_id, first_period_date
from ..functions.csv import raw_fields, unquote
from ..functions.ids import coerce_rental_id
from ..functions.times import is_blank, parse_trip_time
from ..session import broadcast_if_small, small_table
from ..sources.extracts import (current_headers, current_lines, latest_fetches,
                                numbered_records, record_lines)

# Canonical trip columns and the lower-cased header spellings that map to them.
SYNONYMS = {
    "rental_id": ["rental id", "number"],
    "start_date": ["start date"],
    "end_date": ["end date"],
    "startstation_name": ["startstation name", "start station", "start station name"],
    "endstation_name": ["endstation name", "end station", "end station name"],
}
CANONICAL = list(SYNONYMS)


def canonical_name(name: Column, synonyms: dict[str, list[str]] = SYNONYMS) -> Column:
    """Canonical column for a header field (compared after lower-casing only), else NULL."""
    low = F.lower(name)
    expr = None
    for canon, spellings in synonyms.items():
        cond = low.isin(*spellings)
        expr = F.when(cond, F.lit(canon)) if expr is None else expr.when(cond, F.lit(canon))
    return expr


def header_layout(headers: DataFrame, synonyms: dict[str, list[str]] = SYNONYMS) -> DataFrame:
    """Per current fetch: ``pos_<canonical>`` (1-based, 0 if absent) and the sorted ``missing`` names."""
    canon = F.transform("names", lambda n: canonical_name(n, synonyms))
    out = headers.withColumn("_canon", canon)
    for c in synonyms:
        out = out.withColumn(f"pos_{c}", F.array_position("_canon", F.lit(c)).cast("int"))
    missing = F.array_sort(F.filter(
        F.array(*[F.lit(c) for c in synonyms]),
        lambda c: ~F.array_contains(F.array_compact(F.col("_canon")), c)))
    return out.withColumn("missing", missing).drop("_canon")


def _field(column: str) -> Column:
    """The canonical column's field as written; '' past the record's end, NULL when the column is absent."""
    pos = F.col(f"pos_{column}")
    return F.when(pos > 0, F.coalesce(F.try_element_at("fields", pos), F.lit("")))


def typed_records(records: DataFrame, layout: DataFrame, month_first: bool = False, also: Iterable[str] = ()) -> DataFrame:
    """Records with raw texts and typed canonical columns, from the broadcast header layout.

    ``also`` names further columns of the layout, whose texts are added under those names.
    """
    lay = broadcast_if_small(layout.select(
        "url", "fetched_at", "missing", *[f"pos_{c}" for c in [*CANONICAL, *also]]))
    r = records.join(lay, ["url", "fetched_at"]).withColumn("fields", raw_fields("text"))
    kept = ["url", "fetched_at", "line_no", *[c for c in records.columns if c == "record_no"], "missing"]
    # The JVM only interprets methods above 8,000 bytes, so the code generated for a record must stay
    # small: one lambda unquotes all fields that were picked.
    r = r.select(*kept, F.transform(F.array(*[_field(c) for c in [*CANONICAL, *also]]), unquote).alias("texts"))
    names = ["id_text", "start_text", "end_text", "start_name", "end_name", *also]
    return typed_texts(r.select(*kept, *[F.get("texts", F.lit(i)).alias(name) for i, name in enumerate(names)]), month_first)


def typed_texts(texts: DataFrame, month_first: bool | str = False) -> DataFrame:
    """Adds the typed values of ``id_text``, ``start_text`` and ``end_text``."""
    return (texts.withColumn("rental_id", coerce_rental_id("id_text"))
                 .withColumn("start_date", parse_trip_time("start_text", month_first))
                 .withColumn("end_date", parse_trip_time("end_text", month_first)))


def _bad_time(text: str, parsed: str) -> Column:
    return F.col(parsed).isNull() & ~is_blank(F.col(text))


def _empty_time(text: str, parsed: str) -> Column:
    return F.col(parsed).isNull() & F.col(text).isNotNull() & is_blank(text)


def record_flags(typed: DataFrame) -> DataFrame:
    """Adds ``bad_id`` and ``bad_time`` flags to typed records."""
    return (typed.withColumn("bad_id", F.col("id_text").isNotNull() & F.col("rental_id").isNull())
                 .withColumn("bad_time", _bad_time("start_text", "start_date") | _bad_time("end_text", "end_date")))


def timed_rows(typed: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of the typed records that have both times.

    A filter on parsed times would be moved below the parsing, which then reads the record's fields
    again for every use of a time. A generator stays above it, so each record is parsed once.
    """
    both = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    return typed.select(F.inline(F.when(both, F.array(F.struct(*columns)))))


def file_stats(flagged: DataFrame) -> DataFrame:
    """Per url: record counts, bad ids and times, records with both times, earliest and latest start (partial aggregation)."""
    return flagged.groupBy("url").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count_if(F.col("bad_id")).cast("long").alias("bad_ids"),
        F.count_if(F.col("bad_time")).cast("long").alias("bad_times"),
        F.count_if(_empty_time("start_text", "start_date")).cast("long").alias("empty_start"),
        F.count_if(_empty_time("end_text", "end_date")).cast("long").alias("empty_end"),
        F.count_if(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()).cast("long").alias("timed"),
        F.min("start_date").alias("min_start"), F.max("start_date").alias("max_start"))


def verdicts(layout: DataFrame, stats: DataFrame) -> DataFrame:
    """Per current fetch: ``reason`` ('missing_column', 'bad_id', 'bad_time' or NULL) and ``bad_rows``."""
    j = layout.select("url", "fetched_at", "missing").join(stats, "url", "left")
    bad_ids = F.coalesce("bad_ids", F.lit(0))
    bad_times = F.coalesce("bad_times", F.lit(0))
    reason = (F.when(F.size("missing") > 0, F.lit("missing_column"))
               .when(bad_ids > 0, F.lit("bad_id")).when(bad_times > 0, F.lit("bad_time")))
    rows = (F.when(F.size("missing") > 0, F.lit(0)).when(bad_ids > 0, bad_ids)
             .when(bad_times > 0, bad_times))
    return j.withColumn("reason", reason).withColumn("bad_rows", rows.cast("long"))


class ExtractSet:
    """The current fetches of a set of extract lines, with their layouts and typed records."""

    def __init__(self, lines: DataFrame, month_first: bool = False,
                 synonyms: dict[str, list[str]] = SYNONYMS, latest: DataFrame | None = None):
        self.lines = lines
        self.current = current_lines(lines, latest)
        # one row per current fetch: computed once, then broadcast to the record rows
        self.headers = small_table(current_headers(self.current))
        self.layout = small_table(header_layout(self.headers, synonyms))
        self.month_first = month_first

    def records(self) -> DataFrame:
        return record_lines(self.current)

    def typed(self, numbered: bool = False) -> DataFrame:
        recs = numbered_records(self.current) if numbered else self.records()
        return record_flags(typed_records(recs, self.layout, self.month_first))

    def stats(self) -> DataFrame:
        return file_stats(self.typed())

    def verdicts(self) -> DataFrame:
        return verdicts(self.layout, self.stats())


def harmonize_headers(lines: DataFrame) -> DataFrame:
    """One row per header field of each current fetch: position, name as written, canonical name."""
    h = current_headers(current_lines(lines))
    return (h.select("url", F.posexplode("names").alias("p", "source_name"))
             .select("url", (F.col("p") + 1).cast("int").alias("position"), "source_name",
                     canonical_name(F.col("source_name")).alias("canonical")))


def header_layouts(lines: DataFrame) -> DataFrame:
    """Distinct lower-cased headers of current fetches, with file counts and missing canonical columns."""
    lay = header_layout(current_headers(current_lines(lines))
                        .withColumn("names", F.transform("names", lambda n: F.lower(n))))
    return lay.groupBy(F.col("names").alias("header")).agg(
        F.count(F.lit(1)).cast("long").alias("files"), F.first("missing").alias("missing"))


def parse_trip_times(lines: DataFrame, month_first: bool = False) -> DataFrame:
    """Start and end texts of current records with both columns, parsed to wall-clock timestamps."""
    x = ExtractSet(lines, month_first)
    lay = x.layout.where((F.col("pos_start_date") > 0) & (F.col("pos_end_date") > 0))
    t = typed_records(numbered_records(x.current), lay, month_first)
    return t.select("url", "record_no", "start_text", "end_text", "start_date", "end_date")


def coerce_trip_types(lines: DataFrame) -> DataFrame:
    """Rental id text of current records (files with an id column) and its integer value."""
    x = ExtractSet(lines)
    lay = x.layout.where(F.col("pos_rental_id") > 0)
    t = typed_records(numbered_records(x.current), lay)
    return t.select("url", "record_no", "id_text", "rental_id")


def isolate_bad_extracts(lines: DataFrame, month_first: bool = False) -> DataFrame:
    """Current fetches that must be skipped whole, with the first failing reason and offending records."""
    v = ExtractSet(lines, month_first).verdicts()
    return (v.where(F.col("reason").isNotNull())
             .select("url", extract_id("url").alias("extract_id"), "reason", "bad_rows"))


def extract_quality_report(lines: DataFrame, month_first: bool = False) -> DataFrame:
    """Per url: fetches, records, empty and bad values, repeated ids, early starts, acceptance."""
    x = ExtractSet(lines, month_first)
    typed = x.typed()
    named = F.to_timestamp_ntz(F.date_format(first_period_date("url"), "yyyy-MM-dd"))
    per_id = (typed.groupBy("url", "rental_id")
                   .agg(F.count(F.lit(1)).alias("_c"), F.count_if(F.col("start_date") < named).alias("_early"))
                   .groupBy("url").agg(
                       F.sum(F.when(F.col("rental_id").isNotNull(), F.col("_c") - 1)).cast("long").alias("repeated_ids"),
                       F.sum("_early").cast("long").alias("early_starts")))
    stats = file_stats(typed)
    v = verdicts(x.layout, stats)
    fetches = latest_fetches(x.lines).select("url", "fetches")
    zero = F.lit(0).cast("long")
    return (fetches.join(v, "url", "left").join(per_id, "url", "left")
            .select("url", "fetches",
                    F.coalesce("records", zero).alias("records"),
                    F.coalesce("empty_start", zero).alias("empty_start"),
                    F.coalesce("empty_end", zero).alias("empty_end"),
                    F.coalesce("bad_ids", zero).alias("bad_ids"),
                    F.coalesce("bad_times", zero).alias("bad_times"),
                    F.coalesce("repeated_ids", zero).alias("repeated_ids"),
                    F.coalesce("early_starts", zero).alias("early_starts"),
                    F.col("reason").isNull().alias("accepted")))


INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def extract_profile(lines: DataFrame, month_first: bool = False, latest: DataFrame | None = None) -> DataFrame:
    """Per current extract with records and an id: start-date range, record count, column types."""
    x = ExtractSet(lines, month_first, latest=latest)
    recs = record_lines(x.current)
    stats = file_stats(record_flags(typed_records(recs, x.layout, month_first)))
    names = x.headers.select("url", F.posexplode(F.transform("names", lambda n: F.lower(n))).alias("p", "name"))
    cells = (recs.join(broadcast_if_small(x.headers.select("url", F.size("names").alias("_w"))), "url")
                 .select("url", F.posexplode(F.slice(raw_fields("text"), 1, F.col("_w"))).alias("p", "v"))
                 .withColumn("v", F.btrim(unquote(F.col("v")), F.lit(" \t\n\x0b\f\r"))))
    # The narrowest type that holds a value; every whole number is a decimal one, and neither is a time.
    v = F.col("v")
    kind = (F.when(v == "", None).when(v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull(), 1)
             .when(v.rlike(DECIMAL_TEXT), 2).when(parse_trip_time(v, month_first).isNotNull(), 3).otherwise(4))
    per_col = cells.select("url", "p", kind.alias("kind")).groupBy("url", "p").agg(
        F.min("kind").alias("_least"), F.max("kind").alias("_most"))
    typ = (F.when(F.col("_most") == 1, "bigint").when(F.col("_most") == 2, "double")
            .when((F.col("_least") == 3) & (F.col("_most") == 3), "timestamp").otherwise("string"))
    cols = names.join(per_col, ["url", "p"], "left").withColumn("type", typ)
    entries = cols.groupBy("url").agg(F.array_sort(F.collect_list(F.struct("p", "name", "type"))).alias("_e"))
    keys = F.transform("_e", lambda e: e["name"])
    dedup = F.filter("_e", lambda e, i: F.array_position(keys, e["name"]) == i + 1)
    dtypes = F.map_from_entries(F.transform(dedup, lambda e: F.struct(e["name"], e["type"])))
    prof = (stats.where(F.col("records") > 0)
                 .select("url", extract_id("url").alias("extract_id"),
                         F.to_date("min_start").alias("date_from"), F.to_date("max_start").alias("date_to"),
                         F.col("records").alias("row_count"))
                 .where(F.col("extract_id") != ""))
    return prof.join(entries.select("url", dtypes.alias("dtypes")), "url", "left")
