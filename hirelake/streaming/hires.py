"""Streaming versions of the borough-year mart and the daily borough hires.

Staged hires arrive as an append-only stream in any order and split; the station seed,
outlines and population are static. Each micro-batch is joined to the (broadcast) seed and
folded into exact per-group state (see ``exact_groups``); after each batch the current
result is published as a small table. Restarting from the checkpoint resumes without loss
or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.trips import trip_year
from ..plans.models import MART_COLUMNS, attach_geo, weighted_start_fact
from .exact_groups import ExactGroupState, run_stream


def _fact_rows(batch: DataFrame, stations: DataFrame) -> DataFrame:
    w = weighted_start_fact(batch, stations)
    return w.select(trip_year("start_date").alias("year"),
                    F.to_date("start_date").alias("day"),
                    F.col("startstation_borough").alias("borough"),
                    "rental_id", "duration", "weight")


def mart_from_state(spark: SparkSession, state: ExactGroupState, geo: DataFrame) -> DataFrame:
    g = state.groups(spark).select("year", "borough", "avg_duration", "hires")
    return attach_geo(g, geo).select(*MART_COLUMNS)


def stream_trips_to_mart(trips: DataFrame, stations: DataFrame, geo: DataFrame, root: str,
                         once: bool = True):
    """Keep ``<root>/mart`` equal to the borough-year mart of all hires streamed so far."""
    state = ExactGroupState(f"{root}/state", ["year", "borough"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.fold(_fact_rows(batch, stations).drop("day"), batch_id)
        mart = mart_from_state(batch.sparkSession, state, geo)
        mart.write.mode("overwrite").parquet(f"{root}/mart")

    return run_stream(trips, handle, f"{root}/checkpoint", once)


def stream_daily_hires(trips: DataFrame, stations: DataFrame, root: str, once: bool = True):
    """Keep ``<root>/daily`` equal to hires, fact rows and mean duration per start day and borough."""
    state = ExactGroupState(f"{root}/state", ["day", "borough"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        state.fold(_fact_rows(batch, stations), batch_id)
        daily = state.groups(batch.sparkSession).select("day", "borough", "hires", "fact_rows", "avg_duration")
        daily.write.mode("overwrite").parquet(f"{root}/daily")

    return run_stream(trips, handle, f"{root}/checkpoint", once)
