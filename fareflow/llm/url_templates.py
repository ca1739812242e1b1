"""URL filter: rules for known sites, and path templates learned from them for all other pages.

Pages that a rule decides are the labelled ones. From the paths of each host a tree is
grown, one segment at a time. Segments that hold few of their branch's pages are
variable, such as titles and numbers, and become one wildcard. Branches of which about
the same share of labelled pages is blocked are merged. What remains are templates, and
a page without a rule is blocked if its template mostly stands for blocked pages.

A template with few labelled pages is judged by its parent too, and a host by all
hosts: each share is smoothed towards that of the level above.

Paths are counted before the tree is grown, so its levels work on distinct paths with
their numbers left out. A branch passes on at most ``1 / VARIABLE`` segments of its own.
"""

from __future__ import annotations

from math import sqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.tables import read_table, spread_join
from fareflow.session import checkpoint_root

# Segments that templates tell apart; what follows counts as one more segment.
DEPTH = 3
# A segment of a smaller share of its branch's pages is variable.
VARIABLE = 0.05
# Standard errors by which blocked shares must differ for branches to stay apart.
APART = 2.0
# Labelled pages that the share of the level above counts for.
PRIOR = 4.0
# Share of blocked pages from which a template is rejected.
IMPURE = 0.5

WILDCARD = "*"
BRANCHES_TYPE = "array<struct<segment: string, name: string, purity: double>>"


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and all paths that start with ``path``."""

    host: str
    path: str
    verdict: str


RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, with A-Z in lower case, and ``path``; both are empty for a null URL or one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns({"host": F.translate(part(1), upper, upper.lower()), "path": part(2)})


def ruled(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct of the longest ``rule`` that fits and its ``verdict``; null where none does."""
    fits = lambda r: ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
    longest = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    found = [F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest]
    return F.coalesce(*found, F.lit(None).cast("struct<rule: string, verdict: string>"))


def segments(path: Column, depth: int = DEPTH) -> Column:
    """The first segments of a path, numbers left out, and the rest of it as one more."""
    own = F.split(F.regexp_replace(path, r"[0-9]+", "#"), "/")
    start, rest = F.slice(own, 2, depth), F.greatest(F.size(own) - depth - 1, F.lit(0))
    return F.when(rest > 0, F.concat(start, F.array(F.lit("...")))).otherwise(start)


def merged_branches(purity: float, seen: int, blocked: int, own: list[tuple[str, int, int]]) -> list[tuple[str | None, str, float]]:
    """The branches below a node as ``segment``, the ``name`` of what it was merged into, and the blocked share.

    ``purity`` is the node's own share, ``seen`` and ``blocked`` count its labelled
    pages, and ``own`` lists segments that are not variable, with theirs. The segment
    None stands for all others.
    """
    rest = (None, seen - sum(s for _, s, _ in own), blocked - sum(b for _, _, b in own))
    groups: list[tuple[list[str | None], int, int]] = [([rest[0], *(name for name, s, _ in own if not s)], rest[1], rest[2])]
    labelled = sorted((b for b in own if b[1]), key=lambda b: (b[2] / b[1], b[0]))
    for name, s, b in labelled:
        for i, (names, all_s, all_b) in enumerate(groups):
            mean = (b + all_b) / (s + all_s)
            if all_s and abs(b / s - all_b / all_s) <= APART * sqrt(mean * (1 - mean) * (1 / s + 1 / all_s)):
                groups[i] = ([*names, name], all_s + s, all_b + b)
                break
        else:
            groups.append(([name], s, b))
    found = []
    for names, s, b in groups:
        title = WILDCARD if None in names else "|".join(sorted(names))
        found += [(name, title, (b + PRIOR * purity) / (s + PRIOR)) for name in names]
    return found


def path_templates(paths: DataFrame, depth: int = DEPTH) -> DataFrame:
    """The ``template`` and its blocked share ``purity`` for each row of ``paths``.

    ``paths`` has ``host``, ``shape`` (its segments), and the numbers of pages ``n``, of
    labelled pages ``seen`` and of blocked ones ``blocked``.
    """
    checkpoint_root(paths.sparkSession)
    merge = F.udf(merged_branches, BRANCHES_TYPE, useArrow=True)
    smooth = lambda above: (F.col("blocked") + PRIOR * above) / (F.col("seen") + PRIOR)
    sums = [F.sum(c).alias(c) for c in ("n", "seen", "blocked")]
    overall = paths.agg(*sums).select(smooth(F.lit(IMPURE)).alias("overall"))
    hosts = paths.groupBy("host").agg(*sums).join(F.broadcast(overall)).select("host", "n", smooth(F.col("overall")).alias("purity"))
    grown = spread_join(paths, hosts.withColumnRenamed("n", "pages"), ["host"], "pages")
    grown = grown.drop("pages").withColumn("template", F.lit("")).checkpoint()
    for level in range(1, depth + 2):
        grown = grown.withColumn("segment", F.get("shape", F.lit(level - 1)))
        open_ = grown.where("segment is not null")
        branches = open_.groupBy("host", "template", "purity", "segment").agg(*sums)
        nodes = branches.groupBy("host", "template").agg(F.sum("n").alias("pages"), *[F.sum(c).alias(f"all_{c}") for c in ("seen", "blocked")]).checkpoint()
        steady = spread_join(branches, nodes.select("host", "template", "pages"), ["host", "template"], "pages").where(F.col("n") >= VARIABLE * F.col("pages"))
        own = steady.groupBy("host", "template").agg(F.sort_array(F.collect_list(F.struct("segment", "seen", "blocked"))).alias("own"))
        purities = branches.groupBy("host", "template").agg(F.first("purity").alias("purity"))
        known = nodes.join(own, ["host", "template"], "left").join(purities, ["host", "template"])
        known = known.withColumn("own", F.coalesce("own", F.array().cast("array<struct<segment: string, seen: bigint, blocked: bigint>>")))
        known = known.select("host", "template", "pages", merge("purity", "all_seen", "all_blocked", "own").alias("below"))
        met = spread_join(grown, known, ["host", "template"], "pages", "left")
        fits = F.get(F.filter("below", lambda b: b["segment"] == F.col("segment")), F.lit(0))
        other = F.get(F.filter("below", lambda b: b["segment"].isNull()), F.lit(0))
        branch = F.when(F.col("segment").isNotNull(), F.coalesce(fits, other))
        met = met.withColumn("branch", branch)
        grown = met.select(
            *paths.columns, F.coalesce("branch.purity", "purity").alias("purity"), F.concat("template", F.coalesce(F.concat(F.lit("/"), "branch.name"), F.lit(""))).alias("template")
        ).checkpoint()
    return grown


def judged_urls(pages: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``pages`` (``page_id``, ``url``) with ``host``, ``path``, the ``rule`` that decides it, if any, and the ``verdict``.

    ``template`` and ``purity`` tell what the page's path was taken for and the share of
    blocked pages there. Without any page that a rule decides, pages are allowed or
    blocked by ``IMPURE`` alone, and so blocked.
    """
    read = with_host_and_path(pages.select("page_id", "url")).withColumn("ruled", ruled(F.col("host"), F.col("path"), rules))
    read = read.select("page_id", "host", "path", "ruled.rule", "ruled.verdict", segments(F.col("path")).alias("shape"))
    blocked = F.count_if(F.col("verdict") == "block").alias("blocked")
    paths = read.groupBy("host", "shape").agg(F.count("*").alias("n"), F.count("verdict").alias("seen"), blocked)
    templates = path_templates(paths.checkpoint()).select("host", "shape", "n", "template", "purity")
    met = spread_join(read, templates, ["host", "shape"], "n")
    learned = F.when(F.col("purity") >= IMPURE, "block").otherwise("allow")
    return met.select("page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"), "template", "purity")


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every crawled page's URL."""
    return judged_urls(read_table(spark, tables_dir, "pages"))
