"""The URL catalog: links of rendered listing pages, the saved catalog, and per-line profiles."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

import html

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ..session import broadcast_if_small
from ..functions.catalog import (EXTRACT_URL_PATTERN, clean_url, extract_id, is_extract_url,
                                 period_tokens, token_date)

# HTML comments and script elements, removed before anchors are looked for.
HIDDEN_HTML = r"(?is)<!--.*?-->|<script\b.*?</script\s*>"
# An <a> start tag, whose quoted values may hold '>', and the href attribute inside it (single or double quotes).
ANCHOR_TAG = r"""(?is)<a\s(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
HREF_ATTR = r"""(?is)\shref\s*=\s*(?:"([^"]*)"|'([^']*)')"""


@pandas_udf(T.StringType())
def decode_references(s: pd.Series) -> pd.Series:
    """Decode HTML character references (``&amp;`` -> ``&``, numeric references and the rest)."""
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) and "&" in v else v)


def page_links(pages: DataFrame) -> DataFrame:
    """Every anchor's href of each page, in page order: ``(page_id, position, url)``.

    Anchors inside comments or scripts, and anchors without href, do not count.
    """
    visible = F.regexp_replace("html", HIDDEN_HTML, " ")
    tags = F.regexp_extract_all(visible, F.lit(ANCHOR_TAG), F.lit(0))
    with_href = F.filter(tags, lambda t: t.rlike(HREF_ATTR))
    hrefs = F.transform(with_href, lambda t: F.concat(
        F.regexp_extract(t, HREF_ATTR, 1), F.regexp_extract(t, HREF_ATTR, 2)))
    links = pages.select("page_id", F.posexplode(hrefs).alias("p", "href"))
    return links.select("page_id", (F.col("p") + 1).cast("int").alias("position"),
                        F.when(F.col("href").contains("&"), decode_references("href"))
                         .otherwise(F.col("href")).alias("url"))


def extract_links(pages: DataFrame, pattern: str = EXTRACT_URL_PATTERN) -> DataFrame:
    """Links of the pages that match the extract pattern, repeats kept."""
    return page_links(pages).where(is_extract_url("url", pattern))


def write_url_catalog(links: DataFrame, path: str) -> None:
    """Replace the text catalog at ``path``: one URL per line, in page and link order."""
    (links.orderBy("page_id", "position").select("url")
          .write.mode("overwrite").text(path))


def read_url_catalog(spark, path: str) -> DataFrame:
    """The saved catalog lines back as ``url`` (newlines removed)."""
    return spark.read.text(path).select(F.col("value").alias("url"))


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """One row per catalog line: cleaned url, pattern pass, period tokens, first date, extract id."""
    c = catalog.select("line_no", clean_url("url").alias("url"))
    return c.select("line_no", "url", is_extract_url("url").alias("passes"),
                    period_tokens("url").alias("tokens"),
                    token_date(F.get(period_tokens("url"), 0)).alias("first_date"),
                    extract_id("url").alias("extract_id"))


def catalog_rejects(catalog: DataFrame) -> DataFrame:
    """Extract URLs that cannot be loaded by name: no date token, a bad date, no id or a shared id."""
    c = (catalog_entries(catalog).where("passes")
         .select("url", "tokens", "first_date", "extract_id").dropDuplicates(["url"]))
    shared = (c.where(F.col("extract_id") != "").groupBy("extract_id")
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    c = c.join(broadcast_if_small(shared), "extract_id", "left")
    reasons = F.array_compact(F.array(
        F.when(F.size("tokens") == 0, F.lit("no_date")),
        F.when((F.size("tokens") > 0) & F.col("first_date").isNull(), F.lit("bad_date")),
        F.when(F.col("extract_id") == "", F.lit("no_id")),
        F.when(F.col("_n").isNotNull(), F.lit("duplicate_id"))))
    return c.select("url", "extract_id", F.explode(reasons).alias("reason"))


# Functions of this module run in Python workers; shipping them by value means workers
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
