"""URL filter: rules first, then trust and distrust spread over the graph of hosts.

The longest rule that fits a url decides. A host is a seed of trust by the share of its pages that a rule
allows, and a seed of distrust by the share that a rule blocks. Trust flows along links by personalised PageRank;
distrust flows against them, so a host that links to blocked ones is suspected.
Pages without a rule are blocked if their host has more distrust than trust.

Edges are absolute links in a page's ``href`` and ``src`` attributes, and the ties of each host to its parent
domain and on up to the domain of two labels. A domain needs no pages to connect the hosts below it. Suffixes open to
everyone, such as ``co.uk``, are domains like others. All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.scratch import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINKS = r"""(?i)\b(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
DAMPING = 0.85
STEPS = 12
LONGEST_HOST = 253  # characters in a valid host name


@dataclass(frozen=True)
class Rule:
    """``where`` is a host and the start of a path, such as ``example.com/en/``."""

    verdict: str
    where: str


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for a null or a url without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, or null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r.where), r.where)):
        host, slash, path = rule.where.partition("/")
        same = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fits.append(F.when(same & F.col("path").startswith(slash + path), F.struct(F.lit(rule.where).alias("where"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<where:string,verdict:string>"))


def domain_ties(hosts: DataFrame) -> DataFrame:
    """(source, target): every host and domain with its parent domain, once; numeric addresses have none."""
    labels, size = F.split("host", r"\."), F.size(F.split("host", r"\."))
    name = lambda i: F.array_join(F.slice(labels, i, size), ".")
    named = hosts.where((F.length("host") <= LONGEST_HOST) & (size > 2) & ~F.col("host").rlike(r"\.[0-9]+(:[0-9]*)?$"))
    ties = named.select(F.explode(F.transform(F.sequence(F.lit(1), size - 2), lambda i: F.struct(name(i).alias("source"), name(i + 1).alias("target")))).alias("tie"))
    return ties.select("tie.*").distinct()


def host_edges(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """(source, target, share): each host's outgoing links to other hosts, with shares that add up to 1."""
    links = pages.where("host != ''").select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINKS), F.lit(1)))).alias("target"))
    links = links.select(F.col("host").alias("source"), F.translate("target", UPPER, LOWER).alias("target"))
    parents = domain_ties(hosts)
    edges = links.union(parents).union(parents.select("target", "source")).where("source != target").groupBy("source", "target").agg(F.count("*").alias("n"))
    out = edges.groupBy("source").agg(F.sum("n").alias("all"))
    return edges.join(out, "source").select("source", "target", (F.col("n") / F.col("all")).alias("share"))


def judge(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) of every page."""
    scratch = Scratch(pages.sparkSession)
    host, path = host_and_path("url")
    located = pages.select("page_id", "html", host.alias("host"), path.alias("path")).withColumn("rule", matching_rule(rules))
    share = lambda verdict: F.avg(F.coalesce(F.col("rule.verdict") == verdict, F.lit(False)).cast("double"))
    hosts = scratch.save("hosts", located.where("host != ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")))
    edges = host_edges(located, hosts)
    forward = edges.select(F.lit("trust").alias("kind"), "source", "target", "share")
    back = edges.join(edges.groupBy("target").agg(F.sum("share").alias("all")), "target")
    back = back.select(F.lit("distrust"), F.col("target"), F.col("source"), F.col("share") / F.col("all"))
    edges = scratch.save("edges", forward.union(back))
    shares = F.explode(F.create_map(F.lit("trust"), "allowed", F.lit("distrust"), "blocked")).alias("kind", "part")
    seeds = hosts.select("host", shares).where("part > 0")
    seeds = scratch.save("seeds", seeds.join(seeds.groupBy("kind").agg(F.sum("part").alias("all")), "kind").select("kind", "host", (F.col("part") / F.col("all")).alias("rank")))
    ranks = seeds
    for step in range(STEPS if not edges.isEmpty() else 0):
        moved = ranks.join(edges.withColumnRenamed("source", "host"), ["kind", "host"]).select("kind", F.col("target").alias("host"), (F.col("rank") * F.col("share") * DAMPING).alias("rank"))
        start = seeds.withColumn("rank", F.col("rank") * (1 - DAMPING))
        ranks = scratch.save(f"ranks-{step}", moved.union(start).groupBy("kind", "host").agg(F.sum("rank").alias("rank")))
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    known = ranks.groupBy("host").agg(of("trust"), of("distrust"))
    spread = F.when(F.coalesce(F.col("distrust") > F.col("trust"), F.lit(False)), "block").otherwise("allow")
    return located.drop("html").join(known, "host", "left").select(
        "page_id", "host", "path", F.col("rule.where").alias("rule"), F.coalesce("rule.verdict", spread).alias("verdict"), "trust", "distrust"
    )
