"""URL rules against a plain reading of them, also where many rules share a digest's first bytes."""

import itertools

import pytest

from vigil.llm import urls


def plainly(url, rules):
    """The longest rule whose host is the URL's or above it and whose path begins the URL's."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.index(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(rule), rule, verdict) for rule, verdict in rules
            if (host == rule.split("/")[0] or host.endswith("." + rule.split("/")[0])) and path.startswith(rule[rule.index("/"):])]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


@pytest.mark.parametrize("digits", [8, 1])
def test_matches_a_plain_reading(spark, monkeypatch, digits):
    monkeypatch.setattr(urls, "PREFIX_DIGITS", digits)
    rules = [*urls.RULES, *[(f"{name}.org/", "block") for name in "abcdefghijklmnopqrstuvwxyz"]]
    hosts = ["example.com", "WWW.Example.com", "a.www.example.com", "badexample.com", "x.net", "net", "a.org", "b.a.org", "org", ""]
    paths = ["", "/", "/en/", "/en/x?y", "/en", "/es/#z", "?/en/", "/fr/a/b"]
    table = [f"https://{h}{p}" for h, p in itertools.product(hosts, paths)] + [None, "", "no scheme", "a://b://com/", "http://com/"] * 2
    pages = spark.createDataFrame(list(enumerate(table)), "host long, url string")  # a column name that clashes
    found = urls.judge(pages, spark.createDataFrame(rules, urls.RULE_FIELDS)).collect()
    assert len(found) == len(table)
    for row in found:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == plainly(row["row"]["url"], rules), row["row"]["url"]
    assert urls.judge(pages.limit(0), spark.createDataFrame(rules, urls.RULE_FIELDS)).isEmpty()
