"""Parsing trip time text into wall-clock ``TIMESTAMP_NTZ`` values.

Accepted shapes: ``d/M/yyyy H:mm[:ss]`` (day first unless ``month_first``) and
``yyyy-M-d H:mm[:ss]``, after removing surrounding blanks. With ``month_first='if possible'`` a
slash date is read month first, and day first where no such month or day exists. A slash date is rewritten into
the ISO order and the text is then cast with ``try_cast(... AS TIMESTAMP_NTZ)``: impossible
dates and times give NULL instead of rolling over, and no session time zone is involved.
Each text takes one rewrite and one shape test, without branches, which keeps the generated
code small where many columns are parsed in one stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLASH_TIME = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:[0-9]{2})?$"
ISO_TIME = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$"


def is_blank(text: Column | str) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return t.isNull() | ~t.rlike(r"\S")


def parse_trip_time(text: Column | str, month_first: bool | str = False) -> Column:
    """Timestamp of a trip time text, NULL when blank or not a valid time of an accepted shape."""
    if month_first == "if possible":
        return F.coalesce(parse_trip_time(text, True), parse_trip_time(text, False))
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    order = "$3-$1-$2 $4:$5$6" if month_first else "$3-$2-$1 $4:$5$6"
    # A text of another shape is extracted as '', which is no time.
    return F.regexp_extract(F.regexp_replace(t, SLASH_TIME, order), ISO_TIME, 0).try_cast("timestamp_ntz")
