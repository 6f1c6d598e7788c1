"""Verdicts on page addresses: by rules, and by trust and distrust that spread over links between hosts."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landform.sources.writers import stored as written

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)href\s*=\s*["']?\s*[a-z][a-z0-9+.-]*://([^/?#"'>\s]*)"""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path of an address; both empty for null or an address without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return _lower(F.regexp_extract(url, ADDRESS, 1)), F.regexp_extract(url, ADDRESS, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """Longest rule (a host, then the start of a path, like ``org/a``) that fits the host or one above it; else null."""
    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)

    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))), F.lit(None).cast("string"))


def host_links(pages: DataFrame, html_column: str) -> DataFrame:
    """Different links (a to b, ``weight``) between hosts: from pages, and both ways between a host and a known host above it.

    ``pages`` has ``host`` and the page source; links within a host don't count.
    """
    linked = (pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all(F.coalesce(html_column, F.lit("")), F.lit(LINK), F.lit(1)))).alias("to"))
              .select(F.col("host").alias("a"), _lower(F.col("to")).alias("b")).groupBy("a", "b").agg(F.count("*").cast("double").alias("weight")))
    hosts = pages.select("host").distinct()
    above = hosts.select(F.col("host").alias("a"), F.regexp_replace("host", r"^[^.]*\.", "").alias("b")).join(hosts.select(F.col("host").alias("b")), "b", "left_semi")
    family = above.select("a", "b").union(above.select("b", "a")).withColumn("weight", F.lit(1.0))
    return linked.unionByName(family).where("a <> b and a <> '' and b <> ''").groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def host_distrust(links: DataFrame, seeds: DataFrame, damping: float = 0.7, settled: float = 1e-6) -> DataFrame:
    """``host`` and ``distrust``, its part (0 to 1) in all that reaches the host from seeds.

    ``seeds`` has host, ``trusted`` and ``blocked`` (numbers of pages). Trust follows links, as personalised PageRank from
    trusted seeds; distrust goes from blocked seeds against the links, to hosts that link to bad ones. Both spread until no
    new host is reached and no host's part moves by more than ``settled`` in four steps.
    """
    ways = links.select(F.lit(False).alias("bad"), "a", "b", "weight").union(links.select(F.lit(True), "b", "a", "weight"))
    ways = ways.join(ways.groupBy("bad", "a").agg(F.sum("weight").alias("all")), ["bad", "a"]).select("bad", "a", "b", (F.col("weight") / F.col("all")).alias("part"))
    ways = written(ways, "host-links")
    start = seeds.select("host", F.inline(F.array(F.struct(F.lit(False).alias("bad"), F.col("trusted").cast("double").alias("score")), F.struct(F.lit(True).alias("bad"), F.col("blocked").cast("double").alias("score"))))).where("score > 0")
    start = written(start, "host-seeds")

    def parts(scores: DataFrame) -> DataFrame:
        return scores.groupBy("host").agg((F.sum(F.when(F.col("bad"), F.col("score")).otherwise(0.0)) / F.sum("score")).alias("distrust"), F.count("*").alias("kinds"))

    scores, now = start, parts(start)
    while True:
        before = now
        for _ in range(4):
            moved = scores.withColumnRenamed("host", "a").join(ways, ["bad", "a"]).select(F.col("b").alias("host"), "bad", (damping * F.col("part") * F.col("score")).alias("score"))
            scores = moved.unionByName(start.withColumn("score", (1 - damping) * F.col("score"))).groupBy("host", "bad").agg(F.sum("score").alias("score"))
            scores = scores.where("score > 0")  # what is too small for a double has faded out
        scores = written(scores, "host-scores")
        now = parts(scores)
        same = (F.col("n.host") == F.col("o.host")) & (F.col("n.kinds") == F.col("o.kinds")) & (F.abs(F.col("n.distrust") - F.col("o.distrust")) <= settled)
        if now.alias("n").join(before.alias("o"), same, "left_anti").isEmpty():
            return now.select("host", "distrust")


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], url_column: str = "url", html_column: str = "html", most_distrust: float = 0.8) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the longest that fits, or null) and ``verdict`` (allow or block).

    Without a rule, a page is blocked if its host's distrust is over ``most_distrust``; hosts that nothing reaches are
    allowed. Pages judged by rules are the seeds. Columns of ``pages`` with the added names are replaced.
    """
    host, path = host_and_path(F.col(url_column))
    added = ("host", "path", "rule", "verdict")
    kept = [F.col(c) for c in pages.columns if c not in added]
    named = pages.select(*kept, host.alias("host"), path.alias("path")).withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    blocked = F.col("rule").isin(list(block))
    seeds = named.where("rule is not null").groupBy("host").agg(F.count_if(~blocked).alias("trusted"), F.count_if(blocked).alias("blocked"))
    bad = host_distrust(host_links(pages.select(host.alias("host"), F.col(html_column).alias("html")), "html"), seeds).where(F.col("distrust") > most_distrust)
    bad = bad.select("host", F.lit(True).alias("_bad"))
    verdict = F.when(F.col("rule").isNotNull(), F.when(blocked, "block").otherwise("allow")).otherwise(F.when(F.col("_bad"), "block").otherwise("allow"))
    joined = named.join(bad, "host", "left")
    return joined.select(*kept, "host", "path", "rule", verdict.alias("verdict"))
