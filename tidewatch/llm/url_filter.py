"""Which web pages to take, by the reputation of their hosts and by fixed rules.

A host's reputation is the share of bad pages to expect from it.  Few hosts have
many labelled pages, so the estimate leans on what lies above: the share of a
suffix such as ``org`` starts from that of all pages, a registered domain's from
its suffix, and a host's from its domain.  How strongly a level leans on the one
above is learned from how much its members differ (a beta-binomial prior fitted
by moments).  A host is blocked only if its share is surely over the limit, that
is, if the lower bound of the posterior is.  Rules for hosts and paths come first.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.session import materialize

# Suffixes of two labels under which domains are registered; all others have one.
DOUBLE_SUFFIXES = ("ac.uk", "co.jp", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.uk")
# Standard deviations between the posterior mean and its lower bound: 95 of 100 hosts lie above it.
BOUND_DEVIATIONS = 1.645
LEVELS = ("suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, ``A`` to ``Z`` lower-cased; empty if there is none."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What lies between the host and the query or fragment; empty if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (``host/path`` texts) that fits, null if none does.

    A rule fits its host and all subdomains, for paths that begin with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _with_levels(hosts: DataFrame) -> DataFrame:
    """Add the registered ``domain`` and the ``suffix`` of every ``host``."""
    last_two = F.substring_index("host", ".", -2)
    double = last_two.isin(*DOUBLE_SUFFIXES)
    return hosts.withColumns({
        "suffix": F.when(double, last_two).otherwise(F.substring_index("host", ".", -1)),
        "domain": F.when(double, F.substring_index("host", ".", -3)).otherwise(last_two),
    })


def host_reputation(labelled: DataFrame) -> DataFrame:
    """The posterior share of bad pages of every host in ``labelled``.

    ``labelled`` has ``host`` and ``bad``, null for a page without a label.
    Returns ``host``, ``pages`` and ``bad_pages`` (labelled ones), ``share`` and
    ``lower``, the bound that the true share exceeds in 95 of 100 cases.  A host
    without labelled pages has its domain's share and a wide bound.
    """
    counts = labelled.filter(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("bad").alias("pages"), F.coalesce(F.sum(F.col("bad").cast("bigint")), F.lit(0)).alias("bad_pages")
    )
    members = materialize(_with_levels(counts), "host-counts")
    overall = members.agg(F.sum("pages").alias("n"), F.sum("bad_pages").alias("k")).first()
    share = (float(overall["k"] or 0) + 0.5) / (float(overall["n"] or 0) + 1.0)  # never 0 or 1
    above, upper = None, None
    for level in LEVELS:
        known = members if level == "host" else members.groupBy(level, *([upper] if upper else [])).agg(
            F.sum("pages").alias("pages"), F.sum("bad_pages").alias("bad_pages"))
        with_prior = known.withColumn("prior", F.lit(share)) if above is None else known.join(above, upper)
        with_prior = materialize(with_prior, f"{level}-priors")
        strength = _prior_strength(with_prior)
        weight = F.lit(strength) + F.col("pages")
        mean = (F.lit(strength) * F.col("prior") + F.col("bad_pages")) / weight
        posterior = with_prior.withColumn("share", mean).withColumn(
            "lower", F.greatest(F.lit(0.0), mean - BOUND_DEVIATIONS * F.sqrt(mean * (1 - mean) / (weight + 1))))
        above, upper = posterior.select(level, F.col("share").alias("prior")), level
    return posterior.select("host", "pages", "bad_pages", "share", "lower")


def _prior_strength(members: DataFrame) -> float:
    """How many pages the prior is worth, from how far members stray from it beyond chance."""
    n, k, p = F.col("pages"), F.col("bad_pages"), F.col("prior")
    chance = p * (1 - p)
    sums = members.agg(
        F.sum((k - n * p) ** 2 - n * chance).alias("beyond"), F.sum(n * (n - 1) * chance).alias("pairs")
    ).first()
    correlation = sums["beyond"] / sums["pairs"] if sums["pairs"] else 0.0
    correlation = min(max(correlation, 0.001), 0.999)  # between one thousand pages and almost none
    return 1 / correlation - 1


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], limit: float = 0.5, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every page.

    ``rules`` maps ``host/path`` texts to verdicts.  Pages that no rule fits go by
    their host's reputation in ``labelled`` (``host`` and ``bad``): ``block`` if
    surely more than ``limit`` of its pages are bad.  A null URL, or one without
    ``://``, has an empty host and path.  Hosts without labelled pages are allowed
    unless their domain is known to be bad.  Existing columns of these names are replaced.
    """
    hosts = pages.select(url_host(F.col(url_col)).alias("host")).distinct().withColumn("bad", F.lit(None).cast("boolean"))
    known = labelled.select("host", F.col("bad").cast("boolean").alias("bad"))
    bad = host_reputation(hosts.unionByName(known)).filter(F.col("lower") > limit)
    blocked = bad.select(F.col("host").alias("_host"), F.lit("block").alias("_verdict"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    placed = pages.select(F.struct(*kept).alias("page"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    placed = placed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    judged = placed.join(blocked, F.col("host") == F.col("_host"), "left")
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    verdict = F.coalesce(by_rule, "_verdict", F.lit("allow")).alias("verdict")
    return judged.select("page.*", "host", "path", "rule", verdict)
