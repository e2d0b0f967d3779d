"""Fetching extract files in parallel and landing their bodies as line rows.

URLs are spread over tasks; each task downloads its URLs with the given request headers
(``urllib``; ``http(s)://`` and ``file://`` URLs). Bodies are split into physical lines on
the JVM side and appended to a Parquet table with the columns of the fetched-bodies table
(``url, fetched_at, line_no, line``), which the staging and lake jobs read. The per-URL
result says where the lines went, how many bytes came and any error; a failed download is
reported, never raised.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

import datetime as dt
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Header sent with every request unless the caller gives others.
DEFAULT_HEADERS = {"User-Agent": "hirelake-fetch/1.0"}

FETCH_SCHEMA = "url string, fetched_at timestamp, bytes long, error string, body binary"


def http_get(url: str, headers: dict[str, str], timeout: float) -> bytes:
    req = urllib.request.Request(url, headers=headers)
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return resp.read()


def _fetch_batches(headers: dict[str, str], timeout: float,
                   get: Callable[[str, dict[str, str], float], bytes]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for url in b["url"]:
                now = dt.datetime.now(dt.timezone.utc)
                try:
                    body, err = get(url, headers, timeout), None
                except Exception as e:
                    body, err = None, f"{type(e).__name__}: {e}"
                yield pd.DataFrame({"url": [url], "fetched_at": [now],
                                    "bytes": [len(body) if body is not None else None],
                                    "error": [err], "body": [body]})
    return run


def fetch_bodies(urls: DataFrame, headers: dict[str, str] | None = None, timeout: float = 60.0,
                 partitions: int | None = None,
                 get: Callable[[str, dict[str, str], float], bytes] = http_get) -> DataFrame:
    """One row per distinct URL: ``(url, fetched_at, bytes, error, body)``, downloaded in parallel."""
    hdr = dict(DEFAULT_HEADERS if headers is None else headers)
    u = urls.select("url").distinct()
    n = partitions or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return u.repartition(n, "url").mapInPandas(_fetch_batches(hdr, timeout, get), FETCH_SCHEMA)


def body_lines(bodies: DataFrame) -> DataFrame:
    """Fetched bodies as ``(url, fetched_at, line_no, line)`` rows, split on newlines (UTF-8)."""
    ok = bodies.where(F.col("body").isNotNull())
    text = F.decode(F.col("body"), "UTF-8")
    return ok.select("url", "fetched_at", F.posexplode(F.split(text, "\n", -1)).alias("p", "line")).select(
        "url", "fetched_at", (F.col("p") + 1).cast("long").alias("line_no"), "line")


def fetch_extracts(urls: DataFrame, dest: str, headers: dict[str, str] | None = None,
                   timeout: float = 60.0, partitions: int | None = None,
                   get: Callable[[str, dict[str, str], float], bytes] = http_get) -> DataFrame:
    """Download the URLs, append their lines under ``dest``, and return ``(url, path, bytes, error)``."""
    from ..session import materialize
    bodies = materialize(fetch_bodies(urls, headers, timeout, partitions, get))
    body_lines(bodies).write.mode("append").parquet(dest)
    return bodies.select("url", F.when(F.col("error").isNull(), F.lit(dest)).alias("path"),
                         "bytes", "error")


# Functions of this module run in Python workers; shipping them by value means workers
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
