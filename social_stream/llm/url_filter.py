"""Accept or reject urls by rules, and by the record of their host's path templates.

Urls that a rule decides are the labelled examples. For every host a tree of path templates is grown from
them and from all other urls, one path segment at a time:

- a segment that holds a digit, or that only few urls of its place share, becomes a wildcard;
- sibling branches whose shares of rejected urls don't differ significantly are merged into one;
- a template's risk is its share of rejected urls, smoothed towards the risk of the template above it, and
  in the end towards that of the host and of all urls.

The tree is grown over counts for each distinct host and path shape, all hosts together, with one table of
counts for each level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from social_stream.llm.exact_dedup import fold_ascii
from social_stream.llm.skew import join_weighted
from social_stream.session import materialize, release

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, in lower case (A-Z); empty where there is none."""
    return fold_ascii(F.regexp_extract(url, PARTS, 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty for a url without ``://``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    A rule such as ``example.org/news/`` fits that host and its subdomains where the path starts with
    ``/news/``. Rules are part of the query plan, so keep them to some hundreds.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        named = (host == domain) | host.endswith(f".{domain}")
        fits = F.when(named & path.startswith(f"/{start}"), F.lit(rule)).otherwise(fits)
    return fits


def path_shape(path: Column) -> Column:
    """The path without empty segments, and with a wildcard for every segment that holds a digit."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.array_join(F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s)), "/")


def template_risks(urls: DataFrame, least_urls: int = 20, least_share: float = 0.02, prior: float = 4.0,
                   significance: float = 1.96) -> DataFrame:
    """``host, shape, template, risk, n`` for every distinct host and path shape of ``urls``.

    ``urls`` has the columns host, shape and rejected (1, 0, or null where unknown). A template is only
    divided if it has ``least_urls`` urls; a segment becomes a branch of its own if that many urls and a
    ``least_share`` of the template's have it. ``prior`` is the number of urls that the template above
    counts for. Without any known url, every risk is 0.5.
    """
    sums = [F.sum(c).alias(c) for c in ("n", "known", "bad")]

    def smoothed(parent: Column) -> Column:
        return (F.col("bad") + prior * parent) / (F.col("known") + prior)

    counts = materialize(urls.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("n"), F.count("rejected").alias("known"),
        F.coalesce(F.sum("rejected"), F.lit(0)).alias("bad")), "url-shapes")
    known, bad = counts.agg(F.coalesce(F.sum("known"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    hosts = counts.groupBy("host").agg(*sums, F.count(F.lit(1)).alias("rows")).select(
        "host", F.col("n").alias("urls"), smoothed(F.lit((bad + 1) / (known + 2))).alias("risk"), "rows")
    left = F.filter(F.split("shape", "/"), lambda s: s != "")
    state = materialize(join_weighted(counts, hosts, ["host"], "rows").select(
        *counts.columns, F.lit("").alias("template"), left.alias("left"), "urls", "risk"), "url-templates")
    release(counts)

    place = ["host", "template"]
    share_bad = F.try_divide("bad", "known")
    siblings = Window.partitionBy(*place).orderBy(share_bad, "branch")
    while True:
        divided = (F.size("left") > 0) & (F.col("urls") >= least_urls)
        growing = state.where(divided).withColumn("segment", F.element_at("left", 1))
        if growing.isEmpty():
            return state.select("host", "shape", "template", "risk", "n")
        segments = growing.groupBy(*place, "segment").agg(
            *sums, F.max("urls").alias("urls"), F.max("risk").alias("above"), F.count(F.lit(1)).alias("rows"))
        common = F.col("n") >= F.greatest(F.lit(least_urls), F.col("urls") * least_share)
        # A template has 1 / least_share branches at most, and the wildcard.
        branches = segments.groupBy(*place, F.when(common, F.col("segment")).otherwise("*").alias("branch")).agg(
            *sums, F.max("above").alias("above"), F.sum("rows").alias("rows"))
        known, before = F.col("known"), F.lag("known").over(siblings)
        rate = F.try_divide(F.col("bad") + F.lag("bad").over(siblings), known + before)
        spread = F.sqrt(rate * (1 - rate) * (F.try_divide(F.lit(1), known) + F.try_divide(F.lit(1), before)))
        # Branches without a known url have no record to compare, and stay alone.
        alone = F.coalesce(share_bad - F.lag(share_bad).over(siblings) > significance * spread, F.lit(True))
        merged = (branches.withColumn("starts", alone.cast("int"))
                  .withColumn("group", F.sum("starts").over(siblings))
                  .groupBy(*place, "group").agg(*sums, F.max("above").alias("above"), F.sum("rows").alias("rows"),
                                                F.array_sort(F.collect_list("branch")).alias("names")))
        entry = F.struct(F.concat("template", F.lit("/"), F.array_join("names", "|")).alias("template"),
                         F.col("n").alias("urls"), smoothed(F.col("above")).alias("risk"))
        entries = merged.withColumn("entry", entry).select(
            *place, F.transform("names", lambda name: F.struct(name, "entry")).alias("entries"), "rows")
        below = entries.groupBy(*place).agg(
            F.map_from_entries(F.flatten(F.collect_list("entries"))).alias("below"), F.sum("rows").alias("rows"))
        placed = join_weighted(growing, below, place, "rows")
        node = F.coalesce(F.col("below")[F.col("segment")], F.col("below")["*"])
        grown = placed.select(
            "host", "shape", "n", "known", "bad", node["template"].alias("template"),
            F.slice("left", 2, F.size("left")).alias("left"), node["urls"].alias("urls"),
            node["risk"].alias("risk"))
        following = materialize(state.where(~divided).unionByName(grown), "url-templates")
        release(state)
        state = following


def judge_urls(pages: DataFrame, rules: dict[str, str], url_column: str = "url", reject_from: float = 0.5,
               **tree: float) -> DataFrame:
    """``pages`` with ``host, path, rule, template, risk, verdict``.

    ``rules`` maps rules (see ``matching_rule``) to ``allow`` or ``block``. The longest one that fits gives the
    verdict; other urls are blocked if their template's risk is at least ``reject_from``. ``tree`` holds
    settings of ``template_risks``.

    A null url, or one without ``://``, has an empty host and path, which are judged like any other. Repeated
    rows get equal results, and an empty table gives an empty one. Input columns named like a result column
    are replaced.
    """
    added = ("host", "path", "rule", "template", "risk", "verdict")
    parts = pages.select(F.struct("*").alias("row"), host_of(F.col(url_column)).alias("host"),
                         path_of(F.col(url_column)).alias("path"))
    parts = parts.withColumn("host", F.coalesce("host", F.lit("")))
    ruled = parts.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("rule"),
                         path_shape(F.col("path")).alias("shape"))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    ruled = ruled.withColumn("by_rule", by_rule)
    risks = template_risks(ruled.select("host", "shape", (F.col("by_rule") == BLOCK).cast("int").alias("rejected")),
                           **tree)
    judged = join_weighted(ruled, risks, ["host", "shape"], "n")
    own = F.when(F.col("risk") >= reject_from, BLOCK).otherwise(ALLOW)
    kept = [F.col("row").getField(c).alias(c) for c in pages.columns if c not in added]
    return judged.select(*kept, "host", "path", "rule", "template", "risk",
                         F.coalesce("by_rule", own).alias("verdict"))
