"""Column expressions over extract URLs: pattern filter, period tokens and dates, extract ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extract URLs: 'usage-stats/', one or more characters, any one character, 'csv' (unanchored).
EXTRACT_URL_PATTERN = r"usage-stats/.+.csv"
# A period token in a file name, such as 04Jan2017, 5July16, 12July2016 or 10Jan16.
PERIOD_TOKEN = r"[0-9]{1,2}[a-zA-Z]{3,9}[0-9]{2,4}"
# English month names; a three-letter token is a short name, four to nine letters a full name.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_url(url: Column | str) -> Column:
    """The catalog line with one trailing carriage return removed."""
    return F.regexp_replace(_c(url), r"\r\z", "")


def is_extract_url(url: Column | str, pattern: str = EXTRACT_URL_PATTERN) -> Column:
    return _c(url).rlike(pattern)


def period_tokens(url: Column | str) -> Column:
    """All non-overlapping period tokens of the URL, left to right."""
    return F.regexp_extract_all(_c(url), F.lit(PERIOD_TOKEN), F.lit(0))


def token_date(token: Column | str) -> Column:
    """Date of one period token: day, English month name, year; NULL if not a real date.

    Three letters read as a short month name and four to nine as a full name, in any case.
    Two-digit years 69-99 mean 19xx and 00-68 mean 20xx; a year needs two or four digits.
    The token's parts are bound once through a lambda so that no part is re-derived.
    """
    parts = F.array(F.struct(
        F.regexp_extract(_c(token), r"^([0-9]{1,2})", 1).alias("d"),
        F.lower(F.regexp_extract(_c(token), r"^[0-9]{1,2}([a-zA-Z]{3,9})", 1)).alias("m"),
        F.regexp_extract(_c(token), r"([0-9]{2,4})$", 1).alias("y")))
    short = F.lit([m[:3] for m in MONTH_NAMES])
    full = F.lit(MONTH_NAMES)

    def to_date(p: Column) -> Column:
        pos = F.when(F.length(p["m"]) == 3, F.array_position(short, p["m"])).otherwise(
            F.array_position(full, p["m"]))
        y = p["y"].try_cast("int")
        year = (F.when(F.length(p["y"]) == 4, y).when(F.length(p["y"]) == 2,
                                                      y + F.when(y >= 69, 1900).otherwise(2000)))
        text = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), pos.cast("string"), p["d"])
        return F.when((pos > 0) & year.isNotNull(), text.try_cast("date"))

    return F.transform(parts, to_date)[0]


def first_period_date(url: Column | str) -> Column:
    """Date of the first period token of the URL (NULL without a token or for a bad one)."""
    return token_date(F.get(period_tokens(url), 0))


def extract_id(url: Column | str) -> Column:
    """Leading digits of the last path segment plus the lower-case letters after them ('' if none)."""
    return F.regexp_extract(F.substring_index(_c(url), "/", -1), r"^[0-9]+[a-z]*", 0)


def url_path(url: Column | str) -> Column:
    """The URL without scheme, host and leading slashes, so that relative and absolute links are equal."""
    return F.regexp_replace(_c(url), r"^(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//[^/]*)?/*", "")
