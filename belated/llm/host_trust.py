"""URL rules, and verdicts for the rest from trust and distrust spread over the links between hosts.

Trust starts at hosts whose pages an allow rule covers and follows links forward, as a personalised PageRank;
distrust starts at hosts with blocked pages and follows links backward, to the hosts that link to them. A host
is blocked where distrust makes up more than a given share of both.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from belated.llm.common import lower_ascii, stored

_LINK = r"(?i)<a\s[^>]*?href\s*=\s*[\x22']?\s*(?:https?:)?//([^/?#\x22'\s>]+)"


@dataclass(frozen=True)
class Rule:
    """``action`` (allow or block) for urls of ``where``'s host and subdomains whose path starts as it does."""

    action: str
    where: str

    def fits(self, host: Column, path: Column) -> Column:
        own_host, slash, own_path = self.where.partition("/")
        return ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)


@dataclass(frozen=True)
class Spread:
    """``damping`` is the share of a host's score that links pass on in each round; hosts with more than
    ``max_distrust`` of their score as distrust are blocked. Ranks are written out every ``cut`` rounds, until no
    host's score has grown by more than the share ``tolerance`` of it since the last time."""

    damping: float = 0.85
    tolerance: float = 1e-4
    max_distrust: float = 0.6
    cut: int = 4


def host_of(url: Column) -> Column:
    """The lower-cased host after the first ``://``; empty for a null url or one without it."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """The path after the host, without query and fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source``, ``target``, ``links``: how often pages of one host link to another one."""
    found = F.regexp_extract_all(F.col(html), F.lit(_LINK), F.lit(1))
    return (pages.select(host_of(F.col(url)).alias("source"), F.explode(found).alias("target"))
            .select("source", lower_ascii(F.col("target")).alias("target"))
            .where("source <> target AND source <> ''")
            .groupBy("source", "target").agg(F.count("*").alias("links")))


def spread_score(links: DataFrame, seeds: DataFrame, how: Spread = Spread()) -> DataFrame:
    """``host``, ``score``: each seed's score, passed along ``links`` (source, target, links) by their number.

    Hosts without outgoing links keep what reaches them. Without seeds, the result is empty. Growth is measured
    host by host, as verdicts compare the scores of one host: far from the seeds, small scores count as well.
    """
    out = links.groupBy("source").agg(F.sum("links").alias("all_links"))
    shares = stored(links.join(out, "source").select(
        "source", "target", (F.col("links") / F.col("all_links")).alias("share")), "host-links")
    start = seeds.select("host", (F.col("score") * (1 - how.damping)).alias("score"))
    scores = start
    while True:
        before = scores.select(F.col("host").alias("known"), F.col("score").alias("old"))
        for _ in range(how.cut):
            passed = scores.join(shares, scores.host == shares.source).select(
                F.col("target").alias("host"), (F.col("score") * F.col("share") * how.damping).alias("score"))
            scores = start.unionByName(passed).groupBy("host").agg(F.sum("score").alias("score"))
        scores = stored(scores, "host-scores")
        growth = F.col("score") - F.coalesce("old", F.lit(0.0))
        if scores.join(before, scores.host == before.known, "left").where(growth > how.tolerance * F.col("score")).isEmpty():
            return scores


def judge_urls(pages: DataFrame, rules: Sequence[Rule], page_id: str = "page_id", url: str = "url",
               html: str = "html", how: Spread = Spread()) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust``.

    The longest fitting rule decides; without one, the host's scores do, and a host without scores is allowed.
    Null or malformed urls have an empty host, repeated rows are judged alike, an empty table gives no rows, and
    other columns are ignored.
    """
    longest_first = sorted(rules, key=lambda r: (-len(r.where), r.where))
    host, path = F.col("host"), F.col("path")
    urls = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"),
                        path_of(F.col(url)).alias("path"))
    nothing = F.lit(None).cast("string")
    urls = urls.select("*", F.coalesce(nothing, *(F.when(r.fits(host, path), F.lit(r.where)) for r in longest_first))
                       .alias("rule"))
    actions = F.coalesce(nothing, *(F.when(F.col("rule") == r.where, F.lit(r.action)) for r in longest_first))
    urls = urls.withColumn("action", actions)
    seeds = stored(urls.where("action IS NOT NULL").groupBy("host", "action")
                   .agg(F.count("*").cast("double").alias("score")), "host-seeds")
    links = stored(host_links(pages, url, html), "links")
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    trust = spread_score(links, seeds.where("action = 'allow'"), how).withColumnRenamed("score", "trust")
    distrust = spread_score(back, seeds.where("action = 'block'"), how).withColumnRenamed("score", "distrust")
    hosts = stored(trust.join(distrust, "host", "full_outer").select(
        "host", F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")),
        "host-verdicts")
    bad = F.col("distrust") > how.max_distrust * (F.col("trust") + F.col("distrust"))
    judged = F.when(bad, "block").otherwise("allow")
    return urls.join(hosts, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("action", judged).alias("verdict"), "trust", "distrust")
