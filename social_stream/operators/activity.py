"""Post activity and the statistics of recently active posts.

Activity is every like and every linked comment or reply, at its event second ``t``. At tick
``T`` (a multiple of ``step``) only activity with ``t < T`` is seen, and a post is active when its
latest seen activity ``m`` satisfies ``T - period < m < T``. The reported numbers are lifetime
totals, not windowed ones.

Batch plan: aggregate per (post, first tick that sees the event), which bounds the rows per post
by the number of ticks in the data rather than by its activity; take running totals over those
buckets; and emit each bucket's totals for the ticks from its own up to the next bucket or the end
of the activity period, whichever is first. A hot post is reduced by the partial aggregation
before any shuffle, and each window partition holds at most one row per tick of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from social_stream.functions.timeutil import (as_timestamp, ceil_to_step, epoch_second,
                                              first_tick, period_floor)

LIKE, COMMENT, REPLY = "like", "comment", "reply"


def post_activity(linked: DataFrame, likes: DataFrame) -> DataFrame:
    """Union of likes and linked comments: ``post_id, person_id, t, kind``.

    ``linked`` is the output of ``threads.link_replies``; ``likes`` has ``post_id, person_id,
    creation_date``. A like's post need not be known. ``t`` is the epoch second.
    """
    comments = linked.select(
        "post_id", "person_id", epoch_second("creation_date").alias("t"),
        F.when(F.col("is_reply"), F.lit(REPLY)).otherwise(F.lit(COMMENT)).alias("kind"))
    liked = likes.select("post_id", "person_id", epoch_second("creation_date").alias("t"),
                         F.lit(LIKE).alias("kind"))
    return comments.unionByName(liked)


def last_activity(activity: DataFrame) -> DataFrame:
    """Per post: ``last_activity`` (latest ``t``) and ``n_activity`` (rows)."""
    return activity.groupBy("post_id").agg(F.max("t").alias("last_activity"),
                                           F.count("*").alias("n_activity"))


def first_touches(activity: DataFrame) -> DataFrame:
    """Per (post, person): ``first_t``, the first time the person engaged with the post."""
    return activity.groupBy("post_id", "person_id").agg(F.min("t").alias("first_t"))


def tick_rows(per_bucket: DataFrame, period: int, step: int,
               measures: Sequence[str] = (), running: Sequence[str] = ()) -> DataFrame:
    """Expand per-(post, bucket) rows into one row per tick at which the post is active.

    ``per_bucket`` has ``post_id``, ``b`` (a tick), ``m`` (latest ``t`` among the events first
    counted at ``b``) and ``measures``; ``running`` names measures to total from the start. Returns
    ``post_id, tick, m`` (the latest ``t`` so far) and the measures, ``tick`` in epoch seconds.
    """
    w = Window.partitionBy("post_id").orderBy("b")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [F.sum(c).over(upto).alias(c) if c in running else F.col(c) for c in measures]
    cum = per_bucket.select("post_id", "b", F.max("m").over(upto).alias("m"), *cols, F.lead("b").over(w).alias("next_b"))
    last_active = F.col("m") + F.lit(period - 1)
    hi = F.when(F.col("next_b").isNull(), last_active).otherwise(
        F.least(F.col("next_b") - F.lit(step), last_active))
    ticks = F.when(hi >= F.col("b"), F.sequence(F.col("b"), hi, F.lit(step).cast("long")))
    return cum.select("post_id", F.explode(ticks).alias("tick"), "m", *measures)


def _bucketed(activity: DataFrame, step: int, origin: int) -> DataFrame:
    return activity.withColumn("b", first_tick("t", step, origin))


def expiry_times(activity: DataFrame, period: int, expiry_step: int = 300,
                 origin: int = 0) -> DataFrame:
    """When each post expires for good, as the no-revival rule decides: ``post_id, dies_at``.

    Expiry is checked at every multiple ``c`` of ``expiry_step``, before the activity of
    ``[c - expiry_step, c)`` is applied: the post dies at the first ``c`` at which it has earlier
    activity and the latest of it is at most ``c - period``. For consecutive activity times
    ``a < a'`` that is ``c = ceil(a + period)`` provided ``a' >= c - expiry_step``; times within
    one expiry step can never produce it, so per-step minima and maxima suffice.
    """
    per = activity.groupBy("post_id", period_floor("t", expiry_step, origin).alias("k")).agg(
        F.max("t").alias("hi_t"), F.min("t").alias("lo_t"))
    w = Window.partitionBy("post_id").orderBy("k")
    death = ceil_to_step(F.col("hi_t") + F.lit(period), expiry_step, origin)
    following = F.lead("lo_t").over(w)
    candidate = F.when(following.isNull() | (following >= death - F.lit(expiry_step)), death)
    return (per.select("post_id", candidate.alias("dies_at"))
            .groupBy("post_id").agg(F.min("dies_at").alias("dies_at")))


def _drop_expired(rows: DataFrame, activity: DataFrame, period: int, expiry_step: int,
                  origin: int) -> DataFrame:
    deaths = expiry_times(activity, period, expiry_step, origin)
    kept = rows.join(deaths, "post_id", "left")
    return kept.where(F.col("dies_at").isNull() | (F.col("tick") < F.col("dies_at"))).drop(
        "dies_at")


def active_posts(activity: DataFrame, period: int = 43200, step: int = 1800,
                 revive: bool = True, expiry_step: int = 300, origin: int = 0) -> DataFrame:
    """Posts active at each tick: ``tick, post_id, last_activity`` (epoch seconds).

    With ``revive=False`` a post that has expired is never reported again (see
    ``expiry_times``).
    """
    per_bucket = _bucketed(activity, step, origin).groupBy("post_id", "b").agg(
        F.max("t").alias("m"))
    rows = tick_rows(per_bucket, period, step)
    if not revive:
        rows = _drop_expired(rows, activity, period, expiry_step, origin)
    return rows.select("tick", "post_id", F.col("m").alias("last_activity"))


def comment_counts(activity: DataFrame, period: int = 43200, step: int = 1800,
                   revive: bool = True, expiry_step: int = 300, origin: int = 0) -> DataFrame:
    """Lifetime comment and reply counts of each active post at each tick.

    Returns ``tick, post_id, comments, replies`` (tick in epoch seconds). A post with only likes
    reports 0 and 0.
    """
    kind = F.col("kind")
    per_bucket = _bucketed(activity, step, origin).groupBy("post_id", "b").agg(
        F.max("t").alias("m"),
        F.count_if(kind == COMMENT).alias("comments"),
        F.count_if(kind == REPLY).alias("replies"))
    rows = tick_rows(per_bucket, period, step, ["comments", "replies"], ["comments", "replies"])
    if not revive:
        rows = _drop_expired(rows, activity, period, expiry_step, origin)
    return rows.select("tick", "post_id", "comments", "replies")


def engaged_user_counts(activity: DataFrame, period: int = 43200, step: int = 3600,
                        origin: int = 0) -> DataFrame:
    """Lifetime number of distinct engaged people of each active post at each tick.

    People are counted at their first touch of the post, so the distinct count becomes a
    running sum: ``tick, post_id, engaged_users``.
    """
    latest = _bucketed(activity, step, origin).groupBy("post_id", "b").agg(F.max("t").alias("m"))
    newcomers = (first_touches(activity)
                 .groupBy("post_id", first_tick("first_t", step, origin).alias("b"))
                 .agg(F.count("*").alias("engaged_users")))
    per_bucket = latest.join(newcomers, ["post_id", "b"], "left").fillna(0, ["engaged_users"])
    rows = tick_rows(per_bucket, period, step, ["engaged_users"], ["engaged_users"])
    return rows.select("tick", "post_id", "engaged_users")


def approx_engaged_user_counts(activity: DataFrame, period: int = 43200, step: int = 3600,
                               lg_config_k: int = 14, origin: int = 0) -> DataFrame:
    """Like ``engaged_user_counts`` but estimated from mergeable HLL sketches.

    One aggregation per (post, bucket) builds a sketch of the people seen; running unions over
    the buckets give the lifetime estimate, with no shuffle by (post, person). With
    ``lg_config_k=14`` the relative standard error is below 1%.
    """
    per_bucket = _bucketed(activity, step, origin).groupBy("post_id", "b").agg(
        F.max("t").alias("m"), F.hll_sketch_agg("person_id", lg_config_k).alias("sketch"))
    w = Window.partitionBy("post_id").orderBy("b")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = per_bucket.select(
        "post_id", "b", "m",
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(upto)).cast("double")
        .alias("engaged_users"))
    rows = tick_rows(merged, period, step, ["engaged_users"])
    return rows.select("tick", "post_id", "engaged_users")


def engaged_people(activity: DataFrame, period: int = 14400, step: int = 3600,
                   origin: int = 0) -> DataFrame:
    """Sorted list of everyone ever engaged with each active post: ``tick, post_id, people``.

    A post's people are gathered once, and each tick takes those who came before it."""
    active = active_posts(activity, period, step, origin=origin)
    person = F.when(F.col("person_id").isNotNull(), F.struct("person_id", "first_t"))
    everyone = first_touches(activity).groupBy("post_id").agg(F.sort_array(F.collect_list(person)).alias("_all"))
    return active.join(everyone, "post_id").select("tick", "post_id", F.transform(
        F.filter("_all", lambda p: p["first_t"] < F.col("tick")), lambda p: p["person_id"]).alias("people"))


def engagement_at_ticks(activity: DataFrame, period: int = 14400, step: int = 3600,
                        origin: int = 0) -> DataFrame:
    """(tick, person, post) for every post active at the tick that the person engaged with
    before it: ``tick, person_id, post_id``."""
    active = active_posts(activity, period, step, origin=origin)
    touched = first_touches(activity)
    return (active.join(touched, "post_id").where(F.col("first_t") < F.col("tick"))
            .select("tick", "person_id", "post_id"))


def with_timestamps(df: DataFrame, *columns: str) -> DataFrame:
    """Turn epoch-second columns into timestamps."""
    return df.select(*[as_timestamp(c).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def tick_col(name: str = "tick") -> Column:
    return as_timestamp(name).alias(name)


def active_ranges(activity: DataFrame, period: int, step: int, origin: int = 0) -> DataFrame:
    """Runs of consecutive ticks at which each post is active: ``post_id, lo, hi`` (inclusive
    ticks, epoch seconds). One row per bucket of activity, before any tick expansion."""
    per_bucket = _bucketed(activity, step, origin).groupBy("post_id", "b").agg(
        F.max("t").alias("m"))
    w = Window.partitionBy("post_id").orderBy("b")
    nxt = F.lead("b").over(w)
    last_active = F.col("m") + F.lit(period - 1)
    hi = F.when(nxt.isNull(), last_active).otherwise(F.least(nxt - F.lit(step), last_active))
    ranges = per_bucket.select("post_id", F.col("b").alias("lo"), hi.alias("hi"))
    on_grid = F.col("lo") + F.floor((F.col("hi") - F.col("lo")) / F.lit(step)).cast("long") * step
    return ranges.where(F.col("hi") >= F.col("lo")).select("post_id", "lo", on_grid.alias("hi"))


def merge_runs(ranges: DataFrame, keys: Sequence[str], step: int) -> DataFrame:
    """Union of tick ranges per key as disjoint runs: ``*keys, lo, hi``. Overlapping and adjacent ranges
    become one run."""
    k = list(keys)
    w = Window.partitionBy(*k).orderBy("lo", "hi")
    reach = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reach.isNull() | (F.col("lo") > reach + F.lit(step)), 1).otherwise(0)
    marked = ranges.withColumn("_start", starts)
    grouped = marked.withColumn("_run", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return grouped.groupBy(*k, "_run").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("_run")


def run_ticks(runs: DataFrame, step: int) -> DataFrame:
    """One row per tick of each run from ``lo`` to ``hi``, with ``tick`` in their place."""
    ticks = F.sequence("lo", "hi", F.lit(step).cast("long"))
    return runs.select(*[c for c in runs.columns if c not in ("lo", "hi")], F.explode(ticks).alias("tick"))
