"""Allow and block rules for URLs by host and path, matched through hashes, in DataFrame functions only.

A rule names a host and the start of a path, and fits the host's subdomains too.
Each URL is expanded into its host suffixes combined with its path prefixes.  The
expressions meet the rules on the first four bytes of their SHA-256 alone, where a
list holds all rules with these bytes; the full digest picks the right one from
it, and the longest rule decides.

A null URL, or one without ``://``, has an empty host and path and fits no rule.
Every row gives one row.  Of two rules for one host and path, a block wins.
Without rules every URL gets the default verdict, and an empty table gives an
empty result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block")]
RULE_FIELDS = "rule string, verdict string"
DEFAULT = "allow"
PREFIX_DIGITS = 8  # hexadecimal digits of a digest that URLs and rules meet on


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def expressions(host: Column, path: Column, labels: list[int], lengths: list[int]) -> Column:
    """Every suffix of the host joined with every prefix of the path, for the sizes that rules have."""
    return F.array_compact(F.array(*[
        F.when((F.size(F.split(host, r"\.")) >= n) & (F.length(path) >= size),
               F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, size)))
        for n in labels for size in lengths]))


def judge(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT) -> DataFrame:
    """The input's columns in a struct ``row``, with host, path, rule and verdict.

    Equal hosts and paths are judged once, whatever their number.
    """
    rules = rules.filter(F.col("rule").contains("/")).groupBy("rule").agg(F.max("verdict").alias("verdict"))
    host, path = F.substring_index("rule", "/", 1), F.expr("substr(rule, instr(rule, '/'))")
    sizes = rules.agg(F.array_sort(F.collect_set(F.size(F.split(host, r"\.")))).alias("labels"),
                      F.array_sort(F.collect_set(F.length(path))).alias("lengths")).first()
    rows = urls.select(F.struct(*[F.col(f"`{c}`") for c in urls.columns]).alias("row"),
                       host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    prefix = lambda found: F.substring(found, 1, PREFIX_DIGITS)
    expanded = (rows.groupBy("host", "path").count()
                .select("host", "path", F.explode(expressions(F.col("host"), F.col("path"), *sizes)).alias("expression"))
                .select("host", "path", digest(F.col("expression")).alias("found")))
    listed = (rules.select(F.struct(digest(F.col("rule")).alias("digest"), "rule", "verdict").alias("entry"))
              .groupBy(prefix(F.col("entry.digest")).alias("prefix")).agg(F.collect_list("entry").alias("entries")))
    confirmed = F.filter("entries", lambda entry: entry["digest"] == F.col("found"))
    best = (expanded.join(listed, prefix(F.col("found")) == F.col("prefix"))
            .select("host", "path", F.inline(confirmed))
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("best")))
    return rows.join(best, ["host", "path"], "left").select(
        "row", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
