"""Column expressions over hire rows.

All time arithmetic is wall-clock arithmetic on ``TIMESTAMP_NTZ`` values, so results do
not depend on the session time zone and clock changes are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def station_key(name: Column | str) -> Column:
    """Lookup key of a station name: every comma removed, nothing else changed."""
    c = F.col(name) if isinstance(name, str) else name
    return F.replace(c, F.lit(","), F.lit(""))


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minute boundaries crossed from ``start`` to ``end`` (seconds ignored; may be negative).

    Equal to (end truncated to the minute - start truncated to the minute) in minutes,
    computed from calendar day, hour and minute fields.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (
        F.datediff(F.to_date(e), F.to_date(s)).cast("long") * F.lit(1440)
        + (F.hour(e) - F.hour(s)).cast("long") * F.lit(60)
        + (F.minute(e) - F.minute(s)).cast("long")
    )


def trip_year(start: Column | str) -> Column:
    """Calendar year of the start time, as bigint."""
    s = F.col(start) if isinstance(start, str) else start
    return F.year(s).cast("long")
