"""URL filter: rules for hosts and paths, and for the other hosts trust that follows links.

Trust starts at hosts whose pages a rule allows and follows their links; distrust starts
at hosts whose pages a rule blocks and goes back to the hosts that link there, each in
proportion to its links.  Both are personalised PageRank over host edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.llm.common import stored, table

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def host_of(url: Column) -> Column:
    """After the first :// up to /, ?, # or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule that fits: of this host or one above it, with a path that starts so."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        same = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(same & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def host_links(pages: DataFrame) -> DataFrame:
    """host, target, n: how many absolute links in the html of a host's pages lead to another host."""
    links = pages.select(host_of(F.col("url")).alias("host"), F.explode(F.regexp_extract_all(
        "html", F.lit(r"(?i)href\s*=\s*[\"']?\s*([a-z]+://[^\"'\s>]+)"), F.lit(1))).alias("link"))
    return links.select("host", host_of(F.col("link")).alias("target")).where("host <> target and host <> '' and target <> ''").groupBy("host", "target").agg(F.count("*").alias("n"))


def shared_out(links: DataFrame) -> DataFrame:
    """links: host, target, n.  Returns host, target, part: the parts of a host add up to 1."""
    total = links.groupBy("host").agg(F.sum("n").alias("total"))
    return links.join(total, "host").select("host", "target", (F.col("n") / F.col("total")).alias("part"))


def propagate(seeds: DataFrame, edges: DataFrame, follow: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """seeds: host, seed.  edges: host, target, part.  Returns host, rank.

    Ranks start without links and only grow, by a smaller part each round.  They are final
    once all hosts together gain less than `tolerance`."""
    own = seeds.select("host", (F.col("seed") * (1 - follow)).alias("rank"))
    ranks, total = own, None
    while True:
        moved = ranks.join(edges, "host").select(F.col("target").alias("host"), (F.col("rank") * F.col("part") * follow).alias("rank"))
        ranks = moved.union(own).groupBy("host").agg(F.sum("rank").alias("rank")).checkpoint()
        before, total = total, ranks.agg(F.sum("rank")).first()[0] or 0.0
        if before is not None and total - before < tolerance:
            return ranks


def judge_pages(pages: DataFrame, rules: dict[str, str] = RULES, limit: float = 0.075) -> DataFrame:
    """pages: page_id, url, html.  Returns page_id, host, path, rule, verdict, trust, distrust.

    The longest fitting rule decides.  Else a page is blocked if its host has over `limit`
    more distrust than trust; half as much as a host gets with all of its pages blocked.  A url that is null or has no :// has an
    empty host and path, no links, and is allowed."""
    host, path = F.col("host"), F.col("path")
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).withColumn("rule", longest_rule(rules, host, path))
    verdict = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()]) if rules else F.lit(None).cast("string")
    judged = judged.withColumn("by_rule", verdict)
    share = lambda v: F.avg(F.coalesce((F.col("by_rule") == v).cast("double"), F.lit(0.0)))
    hosts = stored(judged.where("host <> ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")), "hosts")
    links = stored(host_links(pages), "links")
    edges = stored(shared_out(links), "forward")
    back = stored(shared_out(links.select(F.col("target").alias("host"), F.col("host").alias("target"), "n")), "back")
    trust = propagate(hosts.where("allowed > 0").select("host", F.col("allowed").alias("seed")), edges)
    distrust = propagate(hosts.where("blocked > 0").select("host", F.col("blocked").alias("seed")), back)
    known = trust.withColumnRenamed("rank", "trust").join(distrust.withColumnRenamed("rank", "distrust"), "host", "full")
    return (judged.join(known, "host", "left").na.fill(0.0, ["trust", "distrust"])
            .select("page_id", "host", "path", "rule", F.coalesce("by_rule", F.when(F.col("distrust") - F.col("trust") > limit, "block").otherwise("allow")).alias("verdict"), "trust", "distrust"))


def page_verdicts(spark, folder: str) -> DataFrame:
    """Verdict on every page's url."""
    return judge_pages(table(spark, folder, "pages"))
