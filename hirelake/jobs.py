"""One entry point per job: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the source tables as ``<name>.parquet``. Jobs that store tables write
them under ``warehouse_root(spark, data_dir)`` (see ``hirelake.session``), a shared folder
taken from the session, and return what they stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import movements, reconcile, reports
from .plans import models
from .session import materialize, warehouse_root
from .sources.tables import Tables
from .sources.warehouse import publish_view, replace_table, store_day_partitioned

# Default window of the windowed jobs: every hire of the data set starts inside it.
ALL_DAYS = ("1900-01-01", "2999-12-31")


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# ---- models -------------------------------------------------------------------------------

def trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hire fact, stored by start day (ordered by start borough within a day), replaced whole."""
    t = _t(spark, data_dir)
    fact = models.trip_fact(t.staged_trips, t.station_boroughs)
    path = f"{warehouse_root(spark, data_dir)}/bh_fact"
    store_day_partitioned(fact, path)
    return spark.read.schema(fact.schema).parquet(path).select(*fact.columns)


def trip_fact_legacy_end_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hire fact as the original model produced it: the end borough repeats the start borough."""
    t = _t(spark, data_dir)
    return models.trip_fact(t.staged_trips, t.station_boroughs, end_borough="start")


def geo_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough dimension, stored and published as ``stg_dim_geo``; invalid outlines are reported."""
    t = _t(spark, data_dir)
    wh = warehouse_root(spark, data_dir)
    from .functions.wkt import invalid_outlines
    replace_table(invalid_outlines(t.borough_outlines), f"{wh}/stg_dim_geo_invalid")
    dim = replace_table(models.geo_dimension(t.borough_outlines, t.borough_population),
                        f"{wh}/stg_dim_geo")
    return publish_view(dim, "stg_dim_geo")


def borough_year_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship mart: hires and mean duration per start year and borough, stored whole."""
    t = _t(spark, data_dir)
    mart = models.borough_year_mart_from_sources(
        t.staged_trips, t.station_boroughs, t.borough_outlines, t.borough_population)
    return replace_table(mart, f"{warehouse_root(spark, data_dir)}/bh_core_agg")


def checked_build(spark: SparkSession, data_dir: str, on_failure: str = "error") -> DataFrame:
    """Store dimension and fact, run the thirteen checks, store the mart when allowed."""
    t = _t(spark, data_dir)
    return models.checked_build(t.staged_trips, t.station_boroughs, t.borough_outlines,
                                t.borough_population, warehouse_root(spark, data_dir), on_failure)


def publishable_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires that pass every fact check, stored with the checks' report; held-back hires are stored with their reasons."""
    from .operators.quality import check_report
    from .plans.publishing import publishable_fact as split
    t = _t(spark, data_dir)
    root = f"{warehouse_root(spark, data_dir)}/published_fact"
    published, held_back = split(t.staged_trips, t.station_boroughs)
    replace_table(held_back, f"{root}/held_back")
    fact = replace_table(published, f"{root}/bh_fact")
    replace_table(check_report("bh_fact", fact, ["rental_id"], models.FACT_CHECK_COLUMNS), f"{root}/checks")
    return fact


def repair_station_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected station seed for the names in use, stored apart from the original; names left out are stored with the reason."""
    from .plans.publishing import repair_station_mapping as repair
    t = _t(spark, data_dir)
    wh = warehouse_root(spark, data_dir)
    repaired, left_out = repair(t.staged_trips, t.station_boroughs, t.borough_outlines)
    replace_table(left_out, f"{wh}/dim_boroughs_left_out")
    return replace_table(repaired, f"{wh}/dim_boroughs_repaired")


def publish_mart_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart on the repaired station mapping in one step and report what changed."""
    from .plans.publishing import publish_mart_version as publish
    t = _t(spark, data_dir)
    return publish(t.staged_trips, t.station_boroughs, t.borough_outlines, t.borough_population,
                   f"{warehouse_root(spark, data_dir)}/published_mart")


# ---- reports ------------------------------------------------------------------------------

def top_boroughs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.top_boroughs(t.staged_trips, t.station_boroughs, k)


def boroughs_without_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.boroughs_without_hires(t.staged_trips, t.station_boroughs,
                                          t.borough_outlines, t.borough_population)


def yearly_hire_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.yearly_hire_trend(t.staged_trips, t.station_boroughs)


def hires_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.hires_per_capita(t.staged_trips, t.station_boroughs, t.borough_population)


def borough_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.borough_share_by_year(t.staged_trips, t.station_boroughs)


def yoy_borough_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.yoy_borough_growth(t.staged_trips, t.station_boroughs)


def station_borough_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.station_borough_coverage(t.staged_trips, t.station_boroughs)


def busiest_station_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.busiest_station_per_borough(t.staged_trips, t.station_boroughs)


def round_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.round_trip_share(_t(spark, data_dir).staged_trips)


def duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.duration_quantiles(t.staged_trips, t.station_boroughs)


def daily_borough_hires(spark: SparkSession, data_dir: str, lo: str = ALL_DAYS[0],
                        hi: str = ALL_DAYS[1]) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.daily_borough_hires(t.staged_trips, t.station_boroughs, lo, hi)


def hourly_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_weekday_profile(_t(spark, data_dir).staged_trips)


def borough_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.borough_od_matrix(t.staged_trips, t.station_boroughs)


def station_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.station_daily_balance(_t(spark, data_dir).staged_trips)


def top_routes_per_station(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return reports.top_routes_per_station(_t(spark, data_dir).staged_trips, k)


def station_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.station_activity_span(_t(spark, data_dir).staged_trips)


def late_rows_by_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_rows_by_export(_t(spark, data_dir).staged_trips)


def duplicate_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_hires(_t(spark, data_dir).staged_trips)


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trip_duration(_t(spark, data_dir).staged_trips)


def duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duration_anomalies(_t(spark, data_dir).staged_trips)


def station_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.station_key_matches(t.staged_trips, t.station_boroughs)


def unmapped_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.unmapped_stations(t.staged_trips, t.station_boroughs)


def duplicate_station_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_station_mappings(_t(spark, data_dir).station_boroughs)


def fact_fanout_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.fact_fanout_reconcile(t.staged_trips, t.station_boroughs)


def outline_population_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return reports.outline_population_mismatch(t.borough_outlines, t.borough_population)


def boundary_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outline parsed into nested coordinates with counts and a validity flag."""
    from .functions.wkt import boundary_geometry as parse
    return parse(_t(spark, data_dir).borough_outlines)


# ---- movements ----------------------------------------------------------------------------

def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.peak_bikes_in_use(_t(spark, data_dir).staged_trips)


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.bike_relocations(_t(spark, data_dir).lake_rows)


def station_stock_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.station_stock_needed(_t(spark, data_dir).staged_trips)


def station_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training table for demand models, stored whole."""
    features = movements.station_demand_features(_t(spark, data_dir).staged_trips)
    return replace_table(features, f"{warehouse_root(spark, data_dir)}/station_demand")


def station_usage_by_hour_and_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return movements.station_usage_by_hour_and_borough(t.staged_trips, t.station_boroughs)


# ---- catalog ------------------------------------------------------------------------------

def catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every catalog line: pattern pass, period tokens, first date, extract id."""
    from .sources.catalog import catalog_entries as entries
    return entries(_t(spark, data_dir).url_catalog)


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract URLs that cannot be loaded by name, one row per reason."""
    from .sources.catalog import catalog_rejects as rejects
    return rejects(_t(spark, data_dir).url_catalog)


def save_url_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links of the listing pages, in page order; the text catalog is replaced."""
    from .sources.catalog import extract_links, write_url_catalog
    links = extract_links(_t(spark, data_dir).index_pages)
    write_url_catalog(links, f"{warehouse_root(spark, data_dir)}/url_catalog")
    return links


# ---- extracts -----------------------------------------------------------------------------

def read_csv_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header names and record fields of every current extract body."""
    from .sources.extracts import read_csv_extracts as read
    return read(_t(spark, data_dir).extract_lines)


def header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    from .operators.harmonize import header_layouts as layouts
    return layouts(_t(spark, data_dir).extract_lines)


def harmonize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    from .operators.harmonize import harmonize_headers as harmonize
    return harmonize(_t(spark, data_dir).extract_lines)


def parse_trip_times(spark: SparkSession, data_dir: str, month_first: bool = False) -> DataFrame:
    from .operators.harmonize import parse_trip_times as parse
    return parse(_t(spark, data_dir).extract_lines, month_first)


def coerce_trip_types(spark: SparkSession, data_dir: str) -> DataFrame:
    from .operators.harmonize import coerce_trip_types as coerce
    return coerce(_t(spark, data_dir).extract_lines)


def isolate_bad_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    from .operators.harmonize import isolate_bad_extracts as isolate
    return isolate(_t(spark, data_dir).extract_lines)


def extract_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from .operators.harmonize import extract_quality_report as report
    return report(_t(spark, data_dir).extract_lines)


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from .operators.harmonize import extract_profile as profile
    return profile(_t(spark, data_dir).extract_lines)


# ---- manifests ----------------------------------------------------------------------------

def write_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of current extracts as one JSON object, written to the warehouse."""
    from .operators.harmonize import extract_profile as profile
    from .sources.manifest import manifest_body, unique_profile, write_manifest as write
    body = manifest_body(unique_profile(profile(_t(spark, data_dir).extract_lines)))
    path = f"{warehouse_root(spark, data_dir)}/manifest.json"
    write(body, path)
    return spark.read.text(path).select(F.col("value").alias("body"))


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of every stored manifest body; unparseable bodies are reported to the warehouse."""
    from .sources.manifest import read_manifest as read, unparsed_manifests
    m = _t(spark, data_dir).manifest_files
    replace_table(unparsed_manifests(m), f"{warehouse_root(spark, data_dir)}/manifest_unparsed")
    return read(m)


def merge_manifests(spark: SparkSession, data_dir: str, mode: str = "merge") -> DataFrame:
    from .sources.manifest import merge_manifests as merge
    return merge(_t(spark, data_dir).manifest_files, mode)


def select_extracts_by_manifest(spark: SparkSession, data_dir: str, lo: str = ALL_DAYS[0],
                                hi: str = ALL_DAYS[1]) -> DataFrame:
    from .sources.manifest import select_extracts_by_manifest as select
    return select(_t(spark, data_dir).manifest_files, lo, hi)


def manifest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    from .operators.harmonize import extract_profile as profile
    from .sources.manifest import manifest_reconcile as compare
    t = _t(spark, data_dir)
    return compare(t.manifest_files, profile(t.extract_lines))


def lake_staging_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return reconcile.lake_staging_reconcile(t.lake_rows, t.lake_manifest, t.staged_trips)


def date_reading_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.date_reading_impact(_t(spark, data_dir).extract_lines)


def load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return reconcile.load_backlog(t.url_catalog, t.extract_lines, t.lake_rows, t.staged_trips)


# ---- staging ------------------------------------------------------------------------------

def _staging_table(spark: SparkSession, data_dir: str) -> str:
    """A managed staging table, seeded once from the source staging rows, by export."""
    from .plans.staging import write_staging
    path = f"{warehouse_root(spark, data_dir)}/staged_trips"
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(spark._jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")):
        write_staging(_t(spark, data_dir).staged_trips, path)
    return path


def _write_and_read_exports(spark: SparkSession, data_dir: str, run) -> DataFrame:
    """Write a staging run's rows by export and return the stored rows of those exports."""
    from .plans.staging import read_staging, write_staging
    path = _staging_table(spark, data_dir)
    write_staging(run.rows(), path)
    # export ids are per-file metadata; a literal filter prunes the stored partitions
    ids = [r["export_id"] for r in run.accepted.select("export_id").distinct().collect()]
    return read_staging(spark, path).where(F.col("export_id").isin(ids))


def stage_trips(spark: SparkSession, data_dir: str, lo: str = ALL_DAYS[0],
                hi: str = ALL_DAYS[1]) -> DataFrame:
    """Stage extracts by their earliest start date; their exports replace any earlier copy."""
    from .plans.staging import stage_trips as stage, write_staging
    run = stage(_t(spark, data_dir).extract_lines, lo, hi)
    wh = warehouse_root(spark, data_dir)
    replace_table(run.rejects, f"{wh}/stage_rejects")
    return _write_and_read_exports(spark, data_dir, run)


def stage_trips_by_manifest(spark: SparkSession, data_dir: str, lo: str = ALL_DAYS[0],
                            hi: str = ALL_DAYS[1]) -> DataFrame:
    """Stage the extracts the merged manifest dates in [lo, hi], as the warehouse load chooses them."""
    from .plans.staging import stage_trips_by_manifest as stage, write_staging
    from .sources.manifest import select_extracts_by_manifest as select
    t = _t(spark, data_dir)
    run = stage(t.extract_lines, select(t.manifest_files, lo, hi))
    replace_table(run.rejects, f"{warehouse_root(spark, data_dir)}/stage_rejects")
    return _write_and_read_exports(spark, data_dir, run)


def replace_export_partitions(spark: SparkSession, data_dir: str, lo: str = ALL_DAYS[0],
                              hi: str = ALL_DAYS[1], mode: str = "replace") -> DataFrame:
    """Source staging rows after reloading [lo, hi], stored whole.

    Reloaded exports replace their earlier rows; with ``mode='append'`` they are added to them.
    Windows of earlier calls have no effect.
    """
    from .plans.staging import stage_trips as stage, upsert_exports
    t = _t(spark, data_dir)
    new_rows = materialize(stage(t.extract_lines, lo, hi).rows())
    return replace_table(upsert_exports(t.staged_trips, new_rows, mode),
                         f"{warehouse_root(spark, data_dir)}/reloaded_trips")


def load_lake_window(spark: SparkSession, data_dir: str, lo: str = ALL_DAYS[0], hi: str = ALL_DAYS[1],
                     load: str | None = None) -> DataFrame:
    """Append the lake's extracts that the manifest dates in [lo, hi] to a staging table; returns the rows added.

    Nothing is replaced: every call adds its rows. To repeat a call that stopped, give it a ``load``
    id and repeat it with the same one; its rows are then stored once.
    """
    from .plans.lake_load import LakeLoad
    from .plans.staging import STAGING_SCHEMA
    from .sources.loads import append_load
    t = _t(spark, data_dir)
    root = f"{warehouse_root(spark, data_dir)}/lake_loads"
    append_load(t.staged_trips.to(STAGING_SCHEMA), f"{root}/staged_trips", "before")
    load = load or uuid.uuid4().hex
    run = LakeLoad(t.lake_manifest, t.lake_rows, lo, hi)
    append_load(run.rejects, f"{root}/rejects", load)
    return append_load(run.rows, f"{root}/staged_trips", load)


def rebuild_mart_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored staging table, fact and mart by what the lake and its manifest alone give; returns the mart."""
    from .plans.lake_load import LakeLoad
    from .plans.staging import replace_staging
    t = _t(spark, data_dir)
    wh = warehouse_root(spark, data_dir)
    run = LakeLoad(t.lake_manifest, t.lake_rows)
    replace_table(run.rejects, f"{wh}/rebuild_rejects")
    fact = models.trip_fact(replace_staging(run.rows, f"{wh}/staged_trips"), t.station_boroughs)
    store_day_partitioned(fact, f"{wh}/bh_fact")
    stored = spark.read.schema(fact.schema).parquet(f"{wh}/bh_fact")
    geo = models.geo_dimension(t.borough_outlines, t.borough_population)
    return replace_table(models.borough_year_mart(stored, geo), f"{wh}/bh_core_agg")


def recover_dropped_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sound records that staging loses, stored whole; lost records that cannot be mended are stored with the reason."""
    from .plans.recovery import recover_dropped_hires as recover
    wh = warehouse_root(spark, data_dir)
    recovered, lost = recover(_t(spark, data_dir).extract_lines)
    replace_table(lost, f"{wh}/unrecovered_records")
    return replace_table(recovered, f"{wh}/recovered_trips")


# ---- seeds and outlines -------------------------------------------------------------------

def load_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored outline table from the outline rows, both columns as text."""
    from .sources.seeds import load_boundaries as load
    return load(_t(spark, data_dir).borough_outlines, f"{warehouse_root(spark, data_dir)}/dim_geospatial")


def load_station_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    from .sources.seeds import load_station_seed as load
    return load(_t(spark, data_dir).station_boroughs, f"{warehouse_root(spark, data_dir)}/dim_boroughs")


def load_population_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    from .sources.seeds import load_population_seed as load
    return load(_t(spark, data_dir).borough_population, f"{warehouse_root(spark, data_dir)}/dim_population")


# ---- lake ---------------------------------------------------------------------------------

def ingest_to_lake(spark: SparkSession, data_dir: str, lo: str = ALL_DAYS[0],
                   hi: str = ALL_DAYS[1]) -> DataFrame:
    """Load catalog extracts named in [lo, hi] into the lake and record the manifest.

    Rejected URLs are also stored as a report next to the lake.
    """
    from .plans.ingest import ingest_to_lake as ingest
    t = _t(spark, data_dir)
    lake = f"{warehouse_root(spark, data_dir)}/lake"
    statuses = ingest(t.url_catalog, t.extract_lines, lo, hi, lake)
    stored = replace_table(statuses, f"{lake}/_ingest_status")
    return stored


def ingest_from_listing(spark: SparkSession, data_dir: str, lo: str = ALL_DAYS[0], hi: str = ALL_DAYS[1]) -> DataFrame:
    """Save the listing's catalog, then load its extracts named in [lo, hi] into a lake; returns a status per path."""
    from .plans.ingest import ingest_by_path
    from .sources.catalog import extract_links, read_url_catalog, write_url_catalog
    t = _t(spark, data_dir)
    root = f"{warehouse_root(spark, data_dir)}/listed"
    write_url_catalog(extract_links(t.index_pages), f"{root}/url_catalog")
    statuses = ingest_by_path(read_url_catalog(spark, f"{root}/url_catalog"), t.extract_lines, lo, hi, f"{root}/lake")
    return replace_table(statuses, f"{root}/ingest_status")


# ---- refreshes ----------------------------------------------------------------------------

def incremental_mart_refresh(spark: SparkSession, data_dir: str, lo: str = ALL_DAYS[0],
                             hi: str = ALL_DAYS[1]) -> DataFrame:
    """Reload extracts of [lo, hi] into staging and refresh only the affected fact days and mart years."""
    from .plans.refresh import incremental_mart_refresh as refresh
    t = _t(spark, data_dir)
    wh = warehouse_root(spark, data_dir)
    geo = models.geo_dimension(t.borough_outlines, t.borough_population)
    return refresh(t.extract_lines, t.station_boroughs, geo, t.staged_trips, f"{wh}/refresh", lo, hi)


def end_to_end_refresh(spark: SparkSession, data_dir: str, lo: str = ALL_DAYS[0],
                       hi: str = ALL_DAYS[1]) -> DataFrame:
    """Listing, catalog, lake ingest, staging, seed and outline loads, then the checked build.

    Returns one row per step with the number of rows it produced or stored.
    """
    from .plans.e2e import end_to_end_refresh as run
    return run(spark, _t(spark, data_dir), f"{warehouse_root(spark, data_dir)}/e2e", lo, hi)


# ---- streaming ----------------------------------------------------------------------------

def _stream_of(spark: SparkSession, data_dir: str, name: str, max_files: int = 1000) -> DataFrame:
    """A file stream over one source table of ``data_dir`` (its Parquet file or folder).

    The path is a pattern because Spark streams a single file only when a pattern finds it.
    """
    from .sources.tables import table_path
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
                 .parquet(f"{data_dir.rstrip('/')}/{name}[.]parquet"))


def stream_trips_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged hires into an always-current borough-year mart; returns the mart once caught up."""
    from .streaming.hires import stream_trips_to_mart as run
    t = _t(spark, data_dir)
    root = f"{warehouse_root(spark, data_dir)}/stream_mart"
    run(_stream_of(spark, data_dir, "staged_trips"), t.station_boroughs,
        models.geo_dimension(t.borough_outlines, t.borough_population), root)
    return spark.read.parquet(f"{root}/mart").select(*models.MART_COLUMNS)


def stream_daily_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged hires into exact daily hires per start borough; returns the table once caught up."""
    from .streaming.hires import stream_daily_hires as run
    t = _t(spark, data_dir)
    root = f"{warehouse_root(spark, data_dir)}/stream_daily"
    run(_stream_of(spark, data_dir, "staged_trips"), t.station_boroughs, root)
    return spark.read.parquet(f"{root}/daily")


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage extract bodies from a stream of fetches; returns the staged rows once caught up."""
    from .streaming.extracts import stream_extract_ingest as run, staged_result
    root = f"{warehouse_root(spark, data_dir)}/stream_extracts"
    run(_stream_of(spark, data_dir, "extract_lines"), root)
    return staged_result(spark, root)


# ---- approximate --------------------------------------------------------------------------

def approx_distinct_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    from .operators.approx import approx_distinct_hires as run
    t = _t(spark, data_dir)
    return run(t.staged_trips, t.station_boroughs)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from .operators.approx import approx_duration_quantiles as run
    t = _t(spark, data_dir)
    return run(t.staged_trips, t.station_boroughs)


def approx_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    from .operators.approx import approx_top_stations as run
    return run(_t(spark, data_dir).staged_trips)


# ---- graph --------------------------------------------------------------------------------

def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    from .operators.graph import station_flow_rank as run
    return run(_t(spark, data_dir).staged_trips)


def station_borough_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    from .operators.graph import station_borough_propagation as run
    t = _t(spark, data_dir)
    return run(t.staged_trips, t.station_boroughs)


# ---- learning -----------------------------------------------------------------------------

def demand_forecast_by_borough(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    from .operators.learn import demand_forecast_by_borough as run
    t = _t(spark, data_dir)
    return run(t.staged_trips, t.station_boroughs, cutoff)


def unmapped_station_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boroughs predicted for station keys the seed does not map, from their trip links."""
    from .operators.learn import unmapped_station_classifier as run
    t = _t(spark, data_dir)
    predictions, _accuracy = run(t.staged_trips, t.station_boroughs)
    return predictions


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.station_name_variants(_t(spark, data_dir).staged_trips)
