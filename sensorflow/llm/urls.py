"""URL filters: allow and block rules, and trust that flows over the links between hosts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import checkpoint, read_corpus, small_side
from sensorflow.llm.lines import UPPER

# (verdict, host, path): holds for the host and its subdomains, for paths that start so.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
# Names under which anyone can get a domain or a site of their own, besides the top-level domains.
PUBLIC_ENDINGS = (
    "co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "edu.au", "co.nz", "co.jp", "ne.jp", "or.jp", "ac.jp",
    "co.kr", "com.br", "com.mx", "com.ar", "com.cn", "com.hk", "com.sg", "com.tw", "com.tr", "co.in", "co.za", "co.il",
    "github.io", "gitlab.io", "blogspot.com", "wordpress.com", "tumblr.com", "pages.dev", "netlify.app", "vercel.app", "web.app",
)
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(https?://[^"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a null or one without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, UPPER.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null if none does."""
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        chosen = F.when(fits, rule).otherwise(chosen)
    return chosen


def host_links(pages: DataFrame, hosts: DataFrame, public_endings: tuple[str, ...] = PUBLIC_ENDINGS) -> DataFrame:
    """Edges (src, dst, n) between hosts: links in the pages, and each domain to its parent and back.

    ``pages`` has host and html; each pair of hosts is one row, however many links it stands for.
    All domains above a host are nodes, also those without a page, so that the hosts of a site
    are linked through them. Top-level domains and ``public_endings`` are none, as they would join unrelated sites.
    """
    target, _ = host_and_path(F.col("link"))
    links = (pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("link"))
             .groupBy(F.col("host").alias("src"), target.alias("dst")).agg(F.count(F.lit(1)).alias("n"))
             .where("src <> dst and src <> '' and dst <> ''"))
    labels = F.split("host", r"\.")
    above = lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    # Names of three parts or more; no addresses such as 10.0.0.1, and nothing longer than a host name can be.
    named = F.when(F.length("host") <= 253, F.col("host").rlike(r"^([^.]+\.){2,}[^.]*[^.0-9:][^.]*$"))
    steps = F.when(named, F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 2, F.lit(1))),
                                      lambda k: F.struct(above(k).alias("src"), above(k + 1).alias("dst"))))
    family = hosts.select(F.inline(steps)).where(~F.col("dst").isin(*public_endings) & ~F.col("src").isin(*public_endings)).distinct()
    return (links.union(family.select("src", "dst", F.lit(1))).union(family.select("dst", "src", F.lit(1)))
            .groupBy("src", "dst").agg(F.sum("n").alias("n")))


def spread_trust(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, settled: float = 0.01) -> DataFrame:
    """Trust and distrust of each host: personalised PageRank from ``seeds`` (host, trust, distrust).

    Trust follows the links from trusted hosts. Distrust follows them backwards,
    as a host that links to blocked ones is suspect itself. Both start from
    seeds that sum to one. Each round is a join and a sum over edges; every
    four are written to the checkpoint folder, and the ranks are never gathered.
    Rounds go on until all changes of four together are below ``settled``.
    """
    both = (edges.select(F.lit("trust").alias("kind"), "src", "dst", "n")
            .union(edges.select(F.lit("distrust"), F.col("dst"), F.col("src"), "n")))
    out = both.groupBy("kind", "src").agg(F.sum("n").alias("total"))
    shares = checkpoint(both.join(out, ["kind", "src"]).select("kind", F.col("src").alias("host"), "dst",
                                                               (F.col("n") / F.col("total")).alias("share")))
    start = seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("trust").cast("double"), F.lit("distrust"), F.col("distrust").cast("double"))).alias("kind", "seed"))
    sums = start.groupBy("kind").agg(F.sum("seed").alias("total")).where("total > 0")
    start = checkpoint(start.where("seed > 0").join(sums, "kind").select("kind", "host", (F.col("seed") / F.col("total")).alias("rank")))
    ranks, change = start, 0.0 if shares.isEmpty() else 1.0
    while change >= settled:
        new = ranks
        for _ in range(4):  # in one plan, which reads and broadcasts the edges once
            moved = new.join(shares, ["kind", "host"]).select("kind", F.col("dst").alias("host"),
                                                              (F.col("rank") * F.col("share") * damping).alias("rank"))
            new = (moved.union(start.select("kind", "host", F.col("rank") * (1 - damping)))
                   .groupBy("kind", "host").agg(F.sum("rank").alias("rank")))
        new = checkpoint(new.select("kind", "host", "rank", F.lit(0.0).alias("old"))
                         .union(ranks.select("kind", "host", F.lit(0.0), "rank"))
                         .groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("old").alias("old")))
        change = new.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0] or 0.0
        ranks = new.drop("old")
    rank = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(rank("trust"), rank("distrust"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, url_col: str = "url",
               html_col: str = "html", threshold: float = 1.0, public_endings: tuple[str, ...] = PUBLIC_ENDINGS) -> DataFrame:
    """Add the struct ``judged`` to each page: host, path, rule, verdict, trust, distrust.

    The longest fitting rule decides. Pages without one follow their host: it is
    blocked if its distrust is over ``threshold`` times its trust. Blocked seeds
    are hosts with half of their pages blocked by rules, trusted ones those with
    allowed pages otherwise. A host that neither reaches is allowed. Null and
    malformed urls have an empty host, no rule and are allowed. A column
    ``judged`` is replaced.
    """
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(html_col).alias("html"), host.alias("host"), path.alias("path"))
    ruled = parts.select("host", matching_rule(F.col("host"), F.col("path"), rules)["verdict"].alias("verdict"))
    hosts = checkpoint(ruled.where("host <> ''").groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("verdict") == "allow").alias("allowed"),
        F.count_if(F.col("verdict") == "block").alias("blocked")))
    distrusted = 2 * F.col("blocked") >= F.col("pages")
    seeds = hosts.select("host", F.when(~distrusted, F.col("allowed")).otherwise(0).alias("trust"),
                         F.when(distrusted, F.col("blocked")).otherwise(0).alias("distrust"))
    ranks = checkpoint(spread_trust(checkpoint(host_links(parts.select("host", "html"), hosts.select("host"), public_endings)), seeds))
    row = F.struct("*").dropFields("judged").alias("row")
    joined = (pages.select(row, host.alias("host"), path.alias("path"))
              .join(small_side(ranks.withColumnRenamed("host", "h")), F.col("host") == F.col("h"), "left"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.col("distrust") > F.col("trust") * threshold, "block").otherwise("allow")
    return joined.select("row.*", F.struct(
        "host", "path", rule["rule"].alias("rule"), F.coalesce(rule["verdict"], by_host).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")).alias("judged"))


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its host and path, the rule that fits, and whether to keep it."""
    return judge_urls(read_corpus(spark, data_dir, "pages")).select("page_id", "judged.*")
