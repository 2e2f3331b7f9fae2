"""URL parts, rules and host reputation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewatch.llm import url_filter

RULES = {"net/": "block", "good.net/en/": "allow", "shop.com": "block"}


@pytest.mark.parametrize("url, host, path", [
    ("https://WWW.A.net/en/1?q=/x#y", "www.a.net", "/en/1"), ("http://a.net", "a.net", ""), ("http://a.net?x=/1", "a.net", ""),
    ("x://a://b/c", "a:", "//b/c"), ("\u00c4.net/a", "", ""), ("http://\u00c4A.net/", "\u00c4a.net", "/"), (None, "", ""), ("", "", ""),
    ("a\nb://c/d\ne", "c", "/d\ne"), ("http://a.net/" + "x" * 100_000, "a.net", "/" + "x" * 100_000),
])
def test_host_and_path(spark, url, host, path):
    row = spark.createDataFrame([(url,)], "url string").select(url_filter.url_host(F.col("url")), url_filter.url_path(F.col("url"))).first()
    assert tuple(row) == (host, path)


@pytest.mark.parametrize("url, rule", [
    ("http://good.net/en/1", "good.net/en/"), ("http://m.good.net/en/", "good.net/en/"), ("http://good.net/en", "net/"),
    ("http://notgood.net/en/1", "net/"), ("http://net/", "net/"), ("http://a.net", None), ("http://a.network/", None), (None, None),
])
def test_the_longest_rule_wins(spark, url, rule):
    rules = {r: v for r, v in RULES.items() if "/" in r}
    row = url_filter.filter_urls(spark.createDataFrame([(url, 1)], "url string, _host int"), _labelled(spark, []), rules).first()
    assert (row["rule"], row["verdict"], row["_host"]) == (rule, rules.get(rule, "allow"), 1)


def _labelled(spark, counts):
    rows = [(host, i < bad) for host, pages, bad in counts for i in range(pages)]
    return spark.createDataFrame(rows, "host string, bad boolean")


def test_only_hosts_that_are_surely_bad_are_blocked(spark):
    good = [(f"h{i}.fine.org", 50, 2) for i in range(8)]
    counts = [*good, ("spam.farm.com", 60, 58), ("once.fine.org", 1, 1), ("a.den.co.uk", 40, 39), ("b.den.co.uk", 40, 40)]
    pages = [(f"http://{h}/1",) for h in ("h0.fine.org", "spam.farm.com", "once.fine.org", "new.fine.org", "a.den.co.uk", "never.seen")]
    table = spark.createDataFrame([*pages, pages[1]], "url string")
    verdicts = url_filter.filter_urls(table, _labelled(spark, counts), {}).select("host", "verdict").collect()
    assert sorted(r["host"] for r in verdicts if r["verdict"] == "block") == ["a.den.co.uk", "spam.farm.com", "spam.farm.com"]
    assert len(verdicts) == 7


def test_hosts_with_few_pages_lean_on_their_domain(spark):
    counts = [*[(f"h{i}.bad.com", 40, 36) for i in range(6)], *[(f"h{i}.good.com", 40, 2) for i in range(6)], ("x.bad.com", 1, 0), ("x.good.com", 1, 0)]
    share = {r["host"]: r for r in url_filter.host_reputation(_labelled(spark, counts)).collect()}
    assert share["x.bad.com"]["share"] > 0.5 > 0.2 > share["x.good.com"]["share"]
    assert all(0 <= r["lower"] <= r["share"] <= 1 for r in share.values())
    assert share["h0.bad.com"]["share"] == pytest.approx(0.9, abs=0.05)
