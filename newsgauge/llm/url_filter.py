"""URL filtering with fixed site rules and mined association rules.

A fixed rule names a site and the start of a path; the longest one that fits
decides.  Other URLs are judged by rules mined from labelled pages: FP-growth
finds combinations of URL tokens that go with bad pages, and those with enough
support and confidence block.  Rules are matched through an inverted index
from a rule's tokens to the rule.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.session import materialize

BAD = "label=bad"


class SiteRule(NamedTuple):
    """A verdict for a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


DEFAULT_RULES = (SiteRule("block", "net", "/"), SiteRule("allow", "example.net", "/en/"),
                 SiteRule("block", "example.com", "/de/"), SiteRule("allow", "org", "/fr/"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = F.regexp_extract(url, pattern, 1), F.regexp_extract(url, pattern, 2)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def site_rule(rules: tuple[SiteRule, ...]) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, as (verdict, rule), or null.

    Of two rules that fit, the one with more of the host wins, then the one with the longer path.
    """
    fit = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.host), len(r.path))):
        on_host = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        value = F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))
        fit = F.when(on_host & F.col("path").startswith(rule.path), value).otherwise(fit)
    return fit


def url_tokens() -> Column:
    """The distinct tokens of columns ``host`` and ``path``: host labels and path words, but no numbers."""
    labels = F.transform(F.split("host", r"\."), lambda t: F.concat(F.lit("host="), t))
    words = F.transform(F.filter(F.split("path", r"[/._-]+"), lambda t: t.rlike(r"\D")), lambda t: F.concat(F.lit("path="), t))
    return F.array_distinct(F.concat(labels, words))


def mine_rules(labelled: DataFrame, support: float = 0.005, confidence: float = 0.8) -> DataFrame:
    """Token combinations that go with bad pages: ``tokens``, one row per rule.

    ``labelled`` has ``tokens`` and ``bad``.  A combination must come with bad
    pages in ``support`` of all labelled pages, and be bad in ``confidence`` of
    the pages that have it.  Rules that hold another rule are left out.
    """
    baskets = labelled.select(F.when(F.col("bad"), F.concat("tokens", F.array(F.lit(BAD)))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(minSupport=support, minConfidence=confidence).fit(baskets)
    rules = materialize(model.associationRules.where(F.array_contains("consequent", BAD)).select(
        F.array_sort("antecedent").alias("tokens")), "url_rules")
    wider = rules.select(F.explode("tokens").alias("token"), F.col("tokens").alias("wide"))
    narrow = rules.select(F.col("tokens")[0].alias("token"), F.col("tokens").alias("slim"))
    covered = wider.join(narrow, "token").where(
        (F.size("slim") < F.size("wide")) & (F.size(F.array_except("slim", "wide")) == 0)).select(F.col("wide").alias("tokens"))
    return rules.join(covered, "tokens", "left_anti")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: tuple[SiteRule, ...] = DEFAULT_RULES,
               support: float = 0.005, confidence: float = 0.8) -> DataFrame:
    """Every page's ``page_id``, ``host``, ``path``, the fixed ``rule`` that decides (or null)
    and the ``verdict``, allow or block.

    ``pages`` has ``page_id`` and ``url``; ``labels`` has ``doc_id`` (the page's
    id), ``quality`` and ``toxic``; a page of quality 0 or toxic 1 is bad.  A
    null URL has no host and is allowed.  Every input row gives one row.
    """
    host, path = url_parts(F.col("url"))
    parts = materialize(pages.select("page_id", host.alias("host"), path.alias("path")), "url_parts")
    judged = parts.withColumn("fixed", site_rule(rules))
    bad = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    marks = labels.groupBy(F.col("doc_id").alias("page_id")).agg(F.max(bad).alias("bad"))
    mined = mine_rules(parts.join(marks, "page_id").select(url_tokens().alias("tokens"), "bad"), support, confidence)
    # The inverted index: a rule is posted under each of its tokens and fits where all of them are found.
    index = mined.select(F.xxhash64("tokens").alias("mined"), F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    open_urls = judged.where("fixed IS NULL").select("host", "path").distinct()
    blocked = (open_urls.select("host", "path", F.explode(url_tokens()).alias("token")).join(index, "token")
               .groupBy("host", "path", "mined", "size").agg(F.count("*").alias("n")).where("n = size")
               .select("host", "path", F.lit("block").alias("mined_verdict")).distinct())
    return judged.join(blocked, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("fixed.rule").alias("rule"),
        F.coalesce("fixed.verdict", "mined_verdict", F.lit("allow")).alias("verdict"))
