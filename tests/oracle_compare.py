"""Compare a Spark job's rows with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

SOURCE_TABLES = [
    "index_pages", "url_catalog", "extract_lines", "manifest_files", "staged_trips", "lake_rows", "lake_manifest",
    "station_boroughs", "borough_outlines", "borough_population",
]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``odd`` ...) under $TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(data: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(data, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 9)) if not math.isnan(v) else ("f", "nan")
    if isinstance(v, decimal.Decimal):
        return ("f", round(float(v), 9))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> tuple[list[str], Counter]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, Counter(tuple(_norm(x) for x in r) for r in res.fetchall())


def assert_same(df, sql: str, data: str) -> None:
    cols, expected = rows_of_duck(duck(data), sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of_spark(df)
    if got != expected:
        missing = expected - got
        extra = got - expected
        raise AssertionError(
            f"rows differ: {sum(missing.values())} missing, {sum(extra.values())} extra\n"
            f"missing sample: {list(missing)[:5]}\nextra sample: {list(extra)[:5]}")
