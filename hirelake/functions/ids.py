"""Coercing rental id text to integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal number whose fractional part is all zeros ('12', '12.0', '-3.00'), blanks around it.
INTEGRAL_TEXT = r"^\s*([+-]?[0-9]+)(?:\.0*)?\s*$"


def coerce_rental_id(text: Column | str) -> Column:
    """The id as bigint when the trimmed text is integral and fits 64 bits, else NULL."""
    # Other texts are extracted as '', which is no number.
    return F.regexp_extract(F.col(text) if isinstance(text, str) else text, INTEGRAL_TEXT, 1).try_cast("bigint")
