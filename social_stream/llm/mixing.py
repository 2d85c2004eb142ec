"""Sampling rates that bring a corpus to target weights per domain, with soft domain membership.

A document's domain label may be missing, wrong or only partly right, so its membership comes from its
words: a naive Bayes classifier, learned from a sample of the labelled rows, gives the posterior of
each domain. Non-negative document rates are then fitted by projected gradient steps on the squared
gap between the expected tokens of each domain and their targets. All steps start from rate 1 and
depend on the membership only, so documents of equal membership share a rate, and each step is one
aggregation over the table of distinct memberships.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from social_stream.llm.labelled_sample import sample_per_label
from social_stream.session import materialize

BUCKETS = 4096


def _bucketed(docs: DataFrame, text: str, *columns: Column) -> DataFrame:
    """One row per word with its hash bucket; null where a text has no words at all."""
    words = F.split(F.replace(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit("\n"), F.lit(" ")),
                    " ")
    word = docs.select(*columns, F.explode(words).alias("word"))
    bucket = F.when(F.col("word") != "", F.pmod(F.hash("word"), F.lit(BUCKETS)))
    return word.select(*[c for c in word.columns if c != "word"], bucket.alias("bucket"))


def memberships(docs: DataFrame, domains: list[str], domain: str, text: str = "text",
                key: str = "doc_id", per_domain: int = 1000) -> DataFrame:
    """``id, tokens, p0, p1, ...``: words and posterior of each of ``domains`` for every id.

    The classifier learns from about ``per_domain`` rows of each domain, with whole texts. Rows with
    the same id count as one text. A text without words belongs to all domains alike. Posteriors are
    rounded to thousandths.
    """
    labelled = docs.where(F.col(domain).isin(domains))
    sample = sample_per_label(labelled, domain, per_domain, key)
    seen = _bucketed(sample, text, F.col(domain).alias("domain")).where("bucket is not null")
    counts = materialize(seen.groupBy("bucket").agg(
        *[F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)]),
        "domain-words")
    totals = counts.agg(*[F.coalesce(F.sum(f"n{i}"), F.lit(0)) for i in range(len(domains))]).first()
    model = counts.select("bucket", *[F.log((F.col(f"n{i}") + 1) / float(n + BUCKETS)).alias(f"l{i}")
                                      for i, n in enumerate(totals)])
    # At most BUCKETS rows, so the model always fits a broadcast.
    rows = _bucketed(docs, text, F.col(key).alias("id")).join(F.broadcast(model), "bucket", "left")
    known = F.col("bucket").isNotNull()
    summed = rows.groupBy("id").agg(
        F.count_if(known).alias("tokens"),
        *[F.sum(F.when(known, F.coalesce(F.col(f"l{i}"), F.log(F.lit(1.0 / (n + BUCKETS))))))
          .alias(f"s{i}") for i, n in enumerate(totals)])
    # Words of a text are not independent: the evidence grows with the root of their number.
    scaled = [F.coalesce(F.col(f"s{i}") / F.sqrt("tokens"), F.lit(0.0)) for i in range(len(domains))]
    top = F.greatest(*scaled) if len(scaled) > 1 else scaled[0]
    weights = summed.select("id", "tokens", *[F.exp(s - top).alias(f"e{i}")
                                              for i, s in enumerate(scaled)])
    total = sum((F.col(f"e{i}") for i in range(1, len(domains))), F.col("e0"))
    return weights.select("id", "tokens", *[F.round(F.col(f"e{i}") / total, 3).alias(f"p{i}")
                                            for i in range(len(domains))])


def _rate(steps: list[float]) -> Column:
    """Rate after steps that add up to ``steps`` per domain, projected to non-negative numbers."""
    moved = sum((F.col(f"p{i}") * F.lit(s) for i, s in enumerate(steps)), F.lit(1.0))
    return F.greatest(F.lit(0.0), moved)


def fit_rates(docs: DataFrame, targets: dict[str, float], domain: str, text: str = "text",
              key: str = "doc_id", tolerance: float = 1e-6, most_steps: int = 200) -> DataFrame:
    """``key, tokens, membership, rate`` for every id.

    ``rate`` is how often the document is drawn on average, so that the expected tokens of each domain
    are the ``targets``' share of all tokens, as nearly as any rates allow. ``membership`` maps each
    domain to its posterior. Targets need not sum to 1. Fitting ends when all shares are within
    ``tolerance`` or no longer come nearer.
    """
    domains = sorted(targets)
    n = len(domains)
    members = materialize(memberships(docs, domains, domain, text, key), "memberships")
    columns = [f"p{i}" for i in range(n)]
    profiles = materialize(members.groupBy(*columns).agg(F.sum("tokens").alias("tokens")),
                           "membership-profiles")

    def expected(rate: Column) -> list[float]:
        row = profiles.agg(F.sum("tokens"), *[F.sum(F.col("tokens") * F.col(c) * rate)
                                              for c in columns]).first()
        return [(x or 0.0) / row[0] if row[0] else 0.0 for x in row[1:]]

    wanted = [targets[d] / sum(targets.values()) for d in domains]
    steps, gap = [0.0] * n, float("inf")
    own = now = expected(F.lit(1.0))
    for _ in range(most_steps):
        missing = [w - x for w, x in zip(wanted, now)]
        worst = max(map(abs, missing))
        if worst <= tolerance or worst > gap * (1 - 1e-6):
            break
        gap = worst
        # Dividing by a domain's own share bounds the curvature by 1, so that full steps are safe.
        steps = [s + (m / x if x > 0 else 0.0) for s, m, x in zip(steps, missing, own)]
        now = expected(_rate(steps))
    named = F.create_map(*[x for d, c in zip(domains, columns) for x in (F.lit(d), F.col(c))])
    return members.select(F.col("id").alias(key), "tokens", named.alias("membership"),
                          _rate(steps).alias("rate"))


def draw(docs: DataFrame, targets: dict[str, float], domain: str, text: str = "text",
         key: str = "doc_id") -> DataFrame:
    """``docs`` drawn at the fitted rates: a rate of 1.3 gives one copy, and a second for 3 in 10.

    A hash of the id decides on the fraction, so the draw is the same on every run."""
    rates = fit_rates(docs, targets, domain, text, key).select(F.col(key).alias("id"), "rate")
    chance = F.pmod(F.xxhash64("id", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    copies = (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    drawn = rates.select("id", copies.alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("doc"))
    # The rates grow with the corpus, so they are never broadcast, however few they are today.
    drawn = drawn.hint("merge")
    return (rows.join(drawn, rows["doc"][key].eqNullSafe(drawn["id"]))
            .select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*"))
