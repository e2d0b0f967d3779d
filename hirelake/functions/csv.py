"""Splitting CSV text lines into fields with built-in regular expressions.

Fields are separated by commas. A field starting with a double quote runs to its closing
quote (two quotes inside stand for one; without a closing quote it runs to the end of the
line); text between the closing quote and the next comma is kept. The regular expression
uses the unrolled form ``"[^"]*(""[^"]*)*`` so that long fields do not recurse in the
regex engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"[^"]*(?:""[^"]*)*'
FIELD_PATTERN = r',(' + _QUOTED + r'(?:"[^,]*|$)|[^,]*)'
BYTE_ORDER_MARK = "﻿"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_end(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    line = _c(line)
    return F.when(F.endswith(line, F.lit("\r")), F.substring(line, F.lit(1), F.char_length(line) - 1)).otherwise(line)


def strip_bom(line: Column | str) -> Column:
    """The line without a leading byte-order mark."""
    return F.regexp_replace(_c(line), "^" + BYTE_ORDER_MARK, "")


def unquote(field: Column) -> Column:
    """The field without the quotes around it; only fields with further quotes need the regular expressions."""
    body = F.substring(field, F.lit(2), F.char_length(field) - 2)
    inner = F.replace(F.regexp_extract(field, "^" + "\"([^\"]*(?:\"\"[^\"]*)*)", 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(field, "^" + _QUOTED + "\"(.*)$", 1)
    plain = F.endswith(field, F.lit('"')) & ~F.contains(body, F.lit('"'))
    return F.when(~F.startswith(field, F.lit('"')), field).when(plain, body).otherwise(F.concat(inner, tail))


def raw_fields(line: Column | str) -> Column:
    """The line's fields as written (quotes kept), as ``array<string>``.

    Each field is matched together with the comma before it (one is put in front of the
    line), so no match is empty and no field is skipped after an empty one.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), _c(line)), F.lit(FIELD_PATTERN), F.lit(1))


def csv_fields(line: Column | str) -> Column:
    """The line's fields as ``array<string>``, quotes removed, empty fields as ''."""
    return F.transform(raw_fields(line), unquote)


def header_names(line: Column | str) -> Column:
    """Header field names: the line split on commas, as written."""
    return F.split(_c(line), ",", -1)

