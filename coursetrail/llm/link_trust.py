"""URL filter: written rules first, then trust and distrust spread over the links between hosts.

Trust starts at the hosts with allowed pages and follows links (a personalised PageRank).
Distrust starts at the hosts with blocked pages and runs against the links: a host that
links to blocked ones shares their standing. A host is blocked where distrust outweighs trust.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursetrail.llm.scratch import written

DAMPING = 0.85
#: Mass that may still move, summed over all hosts, when the spreading ends.
TOLERANCE = 1e-6
#: Steps between two looks at how much has moved.
STEPS = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z in lower case, else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, written ``host/path``, that fits the host or a parent of it and begins the path."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """(src, dst): links in the pages' html to other hosts, and each host with its parent domain where pages has both."""
    linked = (pages.where(F.col("html").contains("://"))
              .select(url_host(F.col("url")).alias("src"),
                      F.explode(F.expr(r"""regexp_extract_all(html, '(?i)<a\\s[^>]*?href\\s*=\\s*["\']?(https?://[^"\'\\s>]+)', 1)"""))
                      .alias("url"))
              .select("src", url_host(F.col("url")).alias("dst")))
    hosts = pages.select(url_host(F.col("url")).alias("src")).distinct()
    parents = (hosts.select("src", F.regexp_extract("src", r"^[^.]+\.(.+\..+)$", 1).alias("dst"))
               .join(hosts.select(F.col("src").alias("dst")), "dst", "left_semi"))
    family = parents.select("src", "dst").unionByName(parents.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return linked.unionByName(family).where("src <> '' and dst <> '' and src <> dst").distinct()


def host_standing(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(host, standing): trust less distrust, spread from ``seeds`` (host, trust, distrust) until it settles."""
    both = links.select(F.lit("trust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("to")).unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("host"), F.col("src").alias("to")))
    fan_out = both.groupBy("kind", "host").agg(F.count("*").alias("fan_out"))
    edges = written(both.join(fan_out, ["kind", "host"]), "host-links")
    start = written(reduce(DataFrame.unionByName, [
        seeds.where(F.col(k) > 0).select(F.lit(k).alias("kind"), "host", F.col(k).cast("double").alias("mass"))
        for k in ("trust", "distrust")]), "host-seeds")
    state, change = start, 1.0
    while change > TOLERANCE:
        before = state
        for _ in range(STEPS):
            moved = (state.join(edges, ["kind", "host"])
                     .select("kind", F.col("to").alias("host"), (F.col("mass") * DAMPING / F.col("fan_out")).alias("mass")))
            state = (start.withColumn("mass", F.col("mass") * (1 - DAMPING)).unionByName(moved)
                     .groupBy("kind", "host").agg(F.sum("mass").alias("mass")))
        state = written(state, "host-mass")
        moves = state.unionByName(before.withColumn("mass", -F.col("mass"))).groupBy("kind", "host").agg(F.sum("mass").alias("mass"))
        change = moves.agg(F.sum(F.abs("mass"))).first()[0] or 0.0
    return state.groupBy("host").agg(F.sum(F.when(F.col("kind") == "trust", F.col("mass")).otherwise(-F.col("mass"))).alias("standing"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """(page_id, url, host, path, rule, verdict, standing) for every row of ``pages``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. Where a rule fits, it decides. The
    others follow their host's standing: below zero is blocked, and a host that neither
    kind of seed reaches stands at zero. A null url, or one without ``://``, has an empty host and path
    and is allowed.
    """
    url = F.col("url")
    rows = pages.select(F.col("page_id"), url.cast("string").alias("url")).withColumns({"host": url_host(url), "path": url_path(url)})
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    said = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    judged = rows.withColumn("said", said)
    seeds = (judged.where("host <> ''").groupBy("host")
             .agg(F.avg(F.when(F.col("said") == "allow", 1.0).otherwise(0.0)).alias("trust"),
                  F.avg(F.when(F.col("said") == "block", 1.0).otherwise(0.0)).alias("distrust")))
    standing = host_standing(host_links(pages.select("url", F.col("html").cast("string").alias("html"))), seeds)
    decided = F.coalesce("said", F.when(F.col("standing") < 0, "block").otherwise("allow"))
    return (judged.join(standing, "host", "left")
            .select("page_id", "url", "host", "path", "rule", decided.alias("verdict"), F.coalesce("standing", F.lit(0.0)).alias("standing")))
