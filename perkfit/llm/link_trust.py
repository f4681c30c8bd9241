"""Allow or block web pages by address rules and by the company their hosts keep.

Rules decide first.  Hosts without a rule are judged by links: trust flows
from allowed hosts to the hosts they link to, and distrust flows from blocked
hosts back to the hosts that link to them.  Both are personalised PageRanks
over links between hosts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkfit.functions.stored import StoredTables

DAMPING = 0.7
# Share of trust that may be left unspread.
TOLERANCE = 0.01
# Steps that are planned together before their result is stored.
STORED_STEPS = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, and ``rule`` and ``rule_verdict`` of the longest rule that fits, or NULL.

    ``pages`` has ``url``; ``rules`` has ``rule`` (a host, then a path) and ``verdict``. A rule fits its host and
    all subdomains, for paths that start with its own. Rules are looked up once for each host, by its endings.
    """
    located = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    split = rules.select("rule", "verdict", F.substring_index("rule", "/", 1).alias("ending"),
                         F.expr("substr(rule, length(substring_index(rule, '/', 1)) + 1)").alias("start"))
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = located.select("host").distinct().select("host", F.explode(endings).alias("ending")).join(split, "ending")
    of_host = fitting.groupBy("host").agg(F.sort_array(F.collect_list(F.struct(
        F.length("rule").alias("length"), "rule", "start", "verdict")), asc=False).alias("rules"))
    best = F.filter("rules", lambda r: F.col("path").startswith(r["start"]))
    return located.join(of_host, "host", "left").withColumn("best", F.get(best, F.lit(0))).withColumns(
        {"rule": F.col("best.rule"), "rule_verdict": F.col("best.verdict")}).drop("rules", "best")


def spread_trust(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``host, trust, distrust`` of every host that either reaches.

    ``links`` has ``source`` and ``target`` hosts, repeats counting as weight; ``seeds`` has ``host`` and
    ``trusted``. Each kind of seed shares a total of 1, a host passes on ``damping`` of what it gets, and what
    reaches a host without further links ends there. Links within a host and NULL hosts count for nothing.
    """
    tables = StoredTables(links.sparkSession, "trust")
    weighed = links.filter("source != target AND source != '' AND target != ''").groupBy("source", "target").agg(
        F.count("*").alias("links"))
    ways = weighed.select(F.lit(True).alias("trusted"), F.col("source").alias("host"), F.col("target").alias("next"), "links").union(
        weighed.select(F.lit(False), "target", "source", "links"))
    totals = ways.groupBy("trusted", "host").agg(F.sum("links").alias("all"))
    ways = tables.store(ways.join(totals, ["trusted", "host"]).select("trusted", "host", "next", (F.col("links") / F.col("all")).alias("share")))

    seeds = seeds.filter("host != ''").select("trusted", "host").distinct()
    sizes = seeds.groupBy("trusted").agg(F.count("*").alias("seeds"))
    start = seeds.join(F.broadcast(sizes), "trusted").select("trusted", "host", (1 / F.col("seeds")).alias("mass"))
    # The rank is a sum over walks from the seeds. Far hosts get little, but their share of distrust counts as much as any,
    # so steps go on until no host is new and what still moves is within the tolerance.
    state, hosts = tables.next_round(start.withColumn("rank", F.col("mass"))), 0  # mass: what the last step brought
    while True:
        for _ in range(STORED_STEPS):
            moved = state.filter("mass > 0").join(ways, ["trusted", "host"]).select(
                "trusted", F.col("next").alias("host"), (damping * F.col("mass") * F.col("share")).alias("mass"), F.lit(0.0).alias("rank"))
            kept = state.select("trusted", "host", F.lit(0.0).alias("mass"), "rank")
            state = kept.union(moved).groupBy("trusted", "host").agg(F.sum("mass").alias("mass"), F.sum("rank").alias("rank")).select(
                "trusted", "host", "mass", (F.col("rank") + F.col("mass")).alias("rank"))
        state = tables.next_round(state)
        now = state.agg(F.count("*").alias("hosts"), F.coalesce(F.sum("mass"), F.lit(0.0)).alias("mass")).first()
        if now.hosts == hosts and now.mass <= tolerance:
            break
        hosts = now.hosts
    return state.groupBy("host").agg(*(F.coalesce(F.sum(F.when(F.col("trusted") == kind, F.col("rank"))), F.lit(0.0)).alias(name)
                                       for kind, name in ((True, "trust"), (False, "distrust"))))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], links: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, distrust`` of every page.

    ``rules`` are pairs of a rule and ``allow`` or ``block``. Where no rule fits, a host is blocked if distrust is
    more than ``threshold`` of what reaches it, and allowed otherwise; so are pages without a host. ``links`` has
    ``source`` and ``target`` hosts.
    """
    table = pages.sparkSession.createDataFrame(list(rules), "rule string, verdict string")
    ruled = match_rules(pages.select("page_id", "url"), table)
    seeds = ruled.filter("rule IS NOT NULL").select("host", (F.col("rule_verdict") == "allow").alias("trusted"))
    reached = spread_trust(links, seeds).select("host", (F.col("distrust") / (F.col("trust") + F.col("distrust"))).alias("distrust"))
    judged = ruled.join(reached, "host", "left")
    by_links = F.when(F.col("distrust") > threshold, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", by_links).alias("verdict"), "distrust")
