"""Allow and block decisions for web pages, from rules and from the link graph between hosts.

A rule decides about the pages it fits. For all others, trust spreads from hosts
along their links and distrust spreads backwards, to hosts that link to blocked
ones: two personalised PageRanks over host edges, all in Spark SQL. As a blocked
host's distrust is divided among all that link to it, it ranks hosts but can't judge
one, and neither can a trusted host's trust, which is divided among all it links to. That
takes two ranks that links don't thin out: the risk, or how likely walks along a host's links
end at blocked pages, and the support, or how likely walks back along the links to it end at
allowed ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageflow.llm.tables import stored

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """A verdict for the pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty without ``://`` or URL."""
    return F.coalesce(_ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://`` or URL."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``name`` and ``verdict``; NULL if none does."""
    chosen = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.name)):  # a longer rule is asked first
        fits = ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        found = F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(fits, found).otherwise(chosen)
    return chosen


def host_links(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """(source, target, path, n): how many links of ``pages`` (with their ``host``) lead to a path of another host."""
    link = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""
    target = F.explode(F.regexp_extract_all(html_col, F.lit(link), F.lit(1))).alias("link")
    found = pages.where("host <> ''").select(F.col("host").alias("source"), target)
    link = F.regexp_replace("link", "^//", "http://")
    path = F.when(url_path(link) == "", "/").otherwise(url_path(link))  # a bare host means its first page
    found = found.select("source", url_host(link).alias("target"), path.alias("path"))
    return found.where("target <> '' AND target <> source").groupBy("source", "target", "path").agg(F.count("*").alias("n"))


def own_shares(judged: DataFrame, weight: Column) -> DataFrame:
    """(host, trust, distrust): the shares of each host's rows, by ``weight``, whose ``found`` rule allows and blocks."""
    shares = {
        kind: F.sum(F.when(F.col("found.verdict") == verdict, weight).otherwise(0)) / F.sum(weight)
        for kind, verdict in (("trust", ALLOW), ("distrust", BLOCK))
    }
    return judged.groupBy("host").agg(*[share.alias(kind) for kind, share in shares.items()])


def spread(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Trust, distrust, risk and support of each host: (host, trust, distrust, risk, support).

    ``seeds`` has every host's own (host, trust, distrust). A host passes ``damping``
    of its trust on to the hosts it links to and of its distrust to those that link
    to it, in proportion to the links. Its risk is its own distrust and, for the rest
    of its pages, ``damping`` of the mean risk of what it links to; its support likewise
    comes from its own trust and the mean support of what links to it. Rounds end when no host's
    values change by more than ``tolerance``; changes shrink by ``damping`` each time, so they do end.
    """
    kinds = ("trust", "distrust", "risk", "support")
    # Links count by their share of all links of the host ``of``.
    ways = (
        ("trust", "source", "target", "source"),
        ("distrust", "target", "source", "target"),
        ("risk", "target", "source", "source"),
        ("support", "source", "target", "target"),
    )
    way = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(a).alias("from"), F.col(b).alias("to"), F.col(c).alias("of")) for k, a, b, c in ways]))
    edges = links.select("n", way.alias("way")).select("n", "way.*")
    total = edges.groupBy("of", "kind").agg(F.sum("n").alias("total"))
    edges = stored(edges.join(total, ["of", "kind"]).select("from", "to", "kind", (F.col("n") / F.col("total")).alias("share")), "host-edges")
    scores = seeds = seeds.withColumn("risk", F.col("distrust")).withColumn("support", F.col("trust"))
    change = math.inf if edges.take(1) else 0.0
    while change > tolerance:
        value = F.coalesce(*[F.when(F.col("kind") == kind, F.col(kind)) for kind in kinds]) * F.col("share") * damping
        passed = edges.join(scores, F.col("from") == F.col("host")).where(value > 0)
        gained = passed.groupBy(F.col("to").alias("host")).agg(*[F.sum(F.when(F.col("kind") == kind, value)).alias(f"more_{kind}") for kind in kinds])
        rest = {kind: 1 - F.col(f"seed.{kind}") for kind in ("risk", "support")}
        new = {kind: F.col(f"seed.{kind}") + rest.get(kind, F.lit(1.0)) * F.coalesce(f"more_{kind}", F.lit(0.0)) for kind in kinds}
        old = scores.select("host", *[F.col(kind).alias(f"old_{kind}") for kind in kinds])
        changed = F.greatest(*[F.abs(F.col(kind) - F.col(f"old_{kind}")) for kind in kinds])
        updated = seeds.alias("seed").join(gained, "host", "left").join(old, "host")
        updated = updated.select("host", *[v.alias(k) for k, v in new.items()], *[f"old_{kind}" for kind in kinds]).withColumn("change", changed)
        updated = stored(updated.select("host", *kinds, "change"), "host-scores")
        scores = updated.drop("change")
        change = updated.agg(F.max("change")).first()[0] or 0.0
    return scores


def judge_pages(
    pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", html_col: str = "html", threshold: float = 0.5
) -> DataFrame:
    """Each page's (page_id, host, path, rule, verdict, trust, distrust, risk, support).

    The share of a host's pages that rules allow is its own trust, the share they
    block its own distrust; of a host without pages here, the links to it count. A
    page without a rule is blocked if its host's risk exceeds the support by more than
    ``threshold``. Pages without a host are judged by no rule and allowed.
    """
    url = F.col(url_col)
    read = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"), F.col(html_col).alias("html"))
    judged = read.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    own = own_shares(judged.where("host <> ''"), F.lit(1))
    links = stored(host_links(read), "host-links")
    linked = links.withColumn("found", matching_rule(F.col("target"), F.col("path"), rules)).withColumnRenamed("target", "host")
    seeds = own.unionByName(own_shares(linked, F.col("n")).join(own, "host", "left_anti"))
    scores = spread(stored(seeds, "host-seeds"), links.groupBy("source", "target").agg(F.sum("n").alias("n")))
    bad = F.coalesce(F.col("risk") - F.col("support") > threshold, F.lit(False))
    return judged.drop("html").join(scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.name").alias("rule"),
        F.coalesce("found.verdict", F.when(bad, BLOCK).otherwise(ALLOW)).alias("verdict"),
        "trust",
        "distrust",
        "risk",
        "support",
    )
