"""Judge web addresses by explicit rules, else by the reputation of their host.

Reputation comes from pages with known outcomes. A host with few of them says little, so its rate
of bad pages is drawn towards that of the other pages of its registered domain, the domain's towards
its suffix and the suffix's towards all pages. How strongly is read off the data, once for each level:
a beta distribution is fitted by moments to how far all hosts, domains or suffixes lie from the rates
they are drawn towards (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

# Public suffixes of two labels; any other suffix is the last label.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "com.br", "co.in", "co.za")
BLOCK_ABOVE = 0.5
DEVIATIONS = 1.645
# Weight of a level's own prior, in pages, where the data show no spread or too much.
LEAST_PAGES, MOST_PAGES = 1.0, 1000.0


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains, and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def domains(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host; a port is left out."""
    labels = F.split(F.regexp_replace(host, r":\d*$", ""), r"\.")
    two = F.concat_ws(".", F.slice(labels, -2, 2))
    two = F.when(F.size(labels) >= 2, two).otherwise(F.element_at(labels, -1))
    double = two.isin(*TWO_LABEL_SUFFIXES) & (F.size(labels) >= 3)
    return (F.when(double, F.concat_ws(".", F.slice(labels, -3, 3))).otherwise(two),
            F.when(double, two).otherwise(F.element_at(labels, -1)))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _drawn(rows: DataFrame, above: DataFrame, by: list[str]) -> DataFrame:
    """Posteriors of ``rows`` (``pages`` and ``bad`` ones of each), drawn towards the posterior of the level ``above``.

    A row's own pages are taken out of its prior, so they count once. The prior weighs as many pages as
    the scatter of all rows beyond chance allows.
    """
    others = (F.col("alpha") - F.col("bad")) / (F.col("alpha") + F.col("beta") - F.col("pages"))
    rows = rows.join(above.select(*by, "alpha", "beta"), by).withColumn("rate", others)
    rate, pages = F.col("rate"), F.col("pages")
    chance = rate * (1 - rate)
    found = rows.agg(F.sum(pages * (F.col("bad") / pages - rate) ** 2 - chance) / F.sum(pages), F.sum(pages * chance) / F.sum(pages)).first()
    extra, usual = found[0] or 0.0, found[1] or 0.0
    weight = min(max(usual / extra - 1, LEAST_PAGES), MOST_PAGES) if extra > 0 else MOST_PAGES
    return (rows.withColumn("alpha", rate * weight + F.col("bad"))
                .withColumn("beta", (1 - rate) * weight + pages - F.col("bad")).drop("rate", "pages", "bad"))


def reputations(outcomes: DataFrame) -> tuple[DataFrame, float]:
    """Posterior rates of bad pages, for hosts, domains and suffixes, and the rate of all pages.

    ``outcomes`` has ``host`` and ``bad`` (boolean); rows with a null or an empty host are left
    out. Returned rows have ``host``, ``domain`` and ``suffix`` (null above their level) and the
    posterior's ``alpha`` and ``beta``.
    """
    domain, suffix = domains(F.col("host"))
    hosts = stored(outcomes.where("host <> '' AND bad IS NOT NULL").groupBy("host")
                           .agg(F.count(F.lit(1)).alias("pages"), F.sum(F.col("bad").cast("long")).alias("bad"))
                           .withColumn("domain", domain).withColumn("suffix", suffix))
    counts = F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
    by_domain = hosts.groupBy("suffix", "domain").agg(*counts)
    by_suffix = by_domain.groupBy("suffix").agg(*counts)
    pages, bad = (n or 0 for n in hosts.agg(*counts).first())
    # Half a good and half a bad page stand for what was known before.
    alpha, beta = bad + 0.5, pages - bad + 0.5
    every = by_suffix.select("suffix", F.lit(alpha).alias("alpha"), F.lit(beta).alias("beta"))
    suffixes = _drawn(by_suffix, every, ["suffix"])
    of_domains = _drawn(by_domain, suffixes, ["suffix"])
    of_hosts = _drawn(hosts, of_domains, ["suffix", "domain"])
    return stored(of_hosts.unionByName(of_domains, allowMissingColumns=True)
                          .unionByName(suffixes, allowMissingColumns=True)), alpha / (alpha + beta)


def judge(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule], block_above: float = BLOCK_ABOVE,
          deviations: float = DEVIATIONS) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``bad_rate`` to ``page_id`` of ``pages``.

    The longest fitting rule decides. Elsewhere a page is blocked when its host's rate of bad
    pages is above ``block_above`` even ``deviations`` standard deviations below its estimate; an
    unseen host has the estimate of its domain or suffix, and one of an unseen suffix isn't blocked. ``rules`` is a short list
    and part of the plan. A null address has an empty host, gets the estimate of all pages and
    matches no rule. Repeated rows stay; without outcomes nothing is blocked but by rule.
    """
    known, overall = reputations(outcomes)
    rate = F.col("alpha") / (F.col("alpha") + F.col("beta"))
    sure = rate - deviations * F.sqrt(rate * (1 - rate) / (F.col("alpha") + F.col("beta") + 1))
    of_all = F.struct(F.lit(0.0).alias("least"), F.lit(overall).alias("rate"))

    def level(key: str, where: str) -> DataFrame:
        return known.where(where).select(F.col(key).alias(f"known_{key}"),
                                         F.struct(sure.alias("least"), rate.alias("rate")).alias(f"of_{key}"))

    host, path = address(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    domain, suffix = domains(F.col("host"))
    # One row for each host is looked up; only the last join meets a busy host's many pages.
    hosts = (split.select("host").distinct().withColumn("domain", domain).withColumn("suffix", suffix)
                  .join(level("host", "host IS NOT NULL"), F.col("host") == F.col("known_host"), "left")
                  .join(level("domain", "host IS NULL AND domain IS NOT NULL"), F.col("domain") == F.col("known_domain"), "left")
                  .join(level("suffix", "domain IS NULL AND suffix IS NOT NULL"), F.col("suffix") == F.col("known_suffix"), "left")
                  .select("host", F.coalesce("of_host", "of_domain", "of_suffix", of_all).alias("found")))
    return (split.join(hosts, "host")
                 .withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
                 .select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                         F.coalesce("match.verdict", F.when(F.col("found.least") > block_above, "block").otherwise("allow")).alias("verdict"),
                         F.col("found.rate").alias("bad_rate")))
