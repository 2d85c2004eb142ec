"""Post statistics: which posts are active and their lifetime comment, reply and people counts.

Ticks every half hour report lifetime comment and reply counts of each post active in the last
12 hours; ticks every hour report its lifetime number of distinct engaged people. Variants give
the active set itself, the no-revival expiry rule, the sets of people, an HLL estimate of the
people count and the top posts per tick.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from social_stream.operators import activity as act
from social_stream.operators import quality
from social_stream.plans.common import activity_of, events_from, load_activity
from social_stream.plans.sql_common import ACTIVITY_CTES, ticks_cte
from social_stream.session import materialize, release
from social_stream.sources.tables import read_tables

PERIOD = 43200          # activity period of the statistics, seconds
COUNT_STEP = 1800       # comment and reply counts every half hour
PEOPLE_STEP = 3600      # engaged people every hour
PEOPLE_PERIOD = 14400   # period of the people sets that feed recommendations


def _ts(df: DataFrame, *names: str) -> DataFrame:
    return act.with_timestamps(df, *names)


def post_comment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime comment and reply counts of each post active at each half-hour tick."""
    counts = act.comment_counts(load_activity(spark, root), PERIOD, COUNT_STEP)
    return _ts(counts, "tick")


def post_comment_counts_no_revival(spark: SparkSession, root: str) -> DataFrame:
    """As ``post_comment_counts``, but a post that has expired is never reported again."""
    counts = act.comment_counts(load_activity(spark, root), PERIOD, COUNT_STEP, revive=False)
    return _ts(counts, "tick")


def post_engaged_users(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime distinct engaged people of each post active at each hourly tick."""
    people = act.engaged_user_counts(load_activity(spark, root), PERIOD, PEOPLE_STEP)
    return _ts(people, "tick")


def approx_engaged_users(spark: SparkSession, root: str) -> DataFrame:
    """Hourly engaged-people estimates from HLL sketches, same rows as ``post_engaged_users``."""
    people = act.approx_engaged_user_counts(load_activity(spark, root), PERIOD, PEOPLE_STEP)
    return _ts(people, "tick")


def stats_union(counts: DataFrame, people: DataFrame) -> DataFrame:
    """The two statistics tables as one, tagged ``counts`` and ``people``."""
    null = F.lit(None).cast("long")
    a = counts.select(F.lit("counts").alias("kind"), "tick", "post_id", "comments", "replies",
                      null.alias("engaged_users"))
    b = people.select(F.lit("people").alias("kind"), "tick", "post_id", null.alias("comments"),
                      null.alias("replies"), "engaged_users")
    return a.unionByName(b)


def post_stats(spark: SparkSession, root: str) -> DataFrame:
    """The whole statistics job: half-hourly counts and hourly people, as one table."""
    activity = load_activity(spark, root)
    counts = act.comment_counts(activity, PERIOD, COUNT_STEP)
    people = act.engaged_user_counts(activity, PERIOD, PEOPLE_STEP)
    return _ts(stats_union(counts, people), "tick")


def write_post_stats(spark: SparkSession, root: str, out: str) -> None:
    """Write ``<out>/counts`` and ``<out>/people`` from one pass over the inputs."""
    activity = materialize(load_activity(spark, root), "activity")
    _ts(act.comment_counts(activity, PERIOD, COUNT_STEP), "tick").write.mode(
        "overwrite").parquet(f"{out}/counts")
    _ts(act.engaged_user_counts(activity, PERIOD, PEOPLE_STEP), "tick").write.mode(
        "overwrite").parquet(f"{out}/people")
    release(activity)


def corrections(live: DataFrame, full: DataFrame, period: int = PERIOD, step: int = COUNT_STEP) -> DataFrame:
    """Where the comment and reply counts over the activity ``full`` differ from those over ``live``.

    ``tick, post_id, live_comments, live_replies, full_comments, full_replies``; both values of a side are null
    where it doesn't report the post. Counts are worked out anew only for posts whose activity differs."""
    sides = live.withColumn("side", F.lit(-1)).unionByName(full.withColumn("side", F.lit(1)))
    changed = (sides.where("post_id is not null").groupBy("post_id", "t", "kind").agg(F.sum("side").alias("change"))
               .where("change <> 0").select("post_id").distinct())
    changed = materialize(changed, "changed-posts")

    def counts(activity: DataFrame, side: str) -> DataFrame:
        rows = act.comment_counts(activity.join(changed, "post_id", "left_semi"), period, step)
        return rows.select("tick", "post_id", F.col("comments").alias(f"{side}_comments"),
                           F.col("replies").alias(f"{side}_replies"))

    both = counts(live, "live").join(counts(full, "full"), ["tick", "post_id"], "full")
    same = F.col("live_comments").eqNullSafe(F.col("full_comments")) & F.col("live_replies").eqNullSafe(
        F.col("full_replies"))
    return both.where(~same)


def late_event_corrections(spark: SparkSession, root: str) -> DataFrame:
    """What late events change in the half-hourly comment and reply counts that were reported without them.

    Comments are linked anew, so replies below a late comment count too."""
    tables = read_tables(spark, root, "post_events", "comment_events", "like_events")
    full = materialize(activity_of(events_from(*tables)), "activity")
    live = materialize(activity_of(events_from(*[quality.on_time(t) for t in tables])), "activity")
    return _ts(corrections(live, full), "tick")


def write_late_event_corrections(spark: SparkSession, root: str, out: str) -> None:
    late_event_corrections(spark, root).write.mode("overwrite").parquet(out)


def active_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts with activity in the last 12 hours at each half-hour tick."""
    rows = act.active_posts(load_activity(spark, root), PERIOD, COUNT_STEP)
    return _ts(rows, "tick", "last_activity")


def active_posts_no_revival(spark: SparkSession, root: str) -> DataFrame:
    """Active posts per half-hour tick when an expired post never becomes active again."""
    rows = act.active_posts(load_activity(spark, root), PERIOD, COUNT_STEP, revive=False)
    return _ts(rows, "tick", "last_activity")


def active_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of active posts at each half-hour tick."""
    rows = act.active_posts(load_activity(spark, root), PERIOD, COUNT_STEP)
    return _ts(rows.groupBy("tick").agg(F.count("*").alias("active_posts")), "tick")


def engaged_people(spark: SparkSession, root: str) -> DataFrame:
    """Everyone ever engaged with each post active in the last 4 hours, hourly."""
    rows = act.engaged_people(load_activity(spark, root), PEOPLE_PERIOD, PEOPLE_STEP)
    return _ts(rows, "tick")


def top_posts(people_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` posts with the most engaged people per tick: ``tick, rank, post_id,
    engaged_users``. The rank filter becomes a per-partition limit before the shuffle."""
    w = Window.partitionBy("tick").orderBy(F.col("engaged_users").desc(), F.col("post_id"))
    ranked = people_counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("tick", "rank", "post_id", "engaged_users")


def top_posts_per_tick(spark: SparkSession, root: str) -> DataFrame:
    """Hourly, the ten active posts with the most engaged people."""
    people = act.engaged_user_counts(load_activity(spark, root), PERIOD, PEOPLE_STEP)
    return _ts(top_posts(people, 10), "tick")


# Reference SQL: lifetime counts per post active at each half-hour tick, by a range join.
POST_COMMENT_COUNTS_SQL = ACTIVITY_CTES + ticks_cte(COUNT_STEP) + f"""
SELECT to_timestamp(tick) AS tick, post_id,
       count(*) FILTER (WHERE kind = 'comment') AS comments,
       count(*) FILTER (WHERE kind = 'reply') AS replies
FROM ticks JOIN activity ON t < tick
GROUP BY tick, post_id
HAVING max(t) > tick - {PERIOD}
"""

# Reference SQL: lifetime distinct people per post active at each hourly tick.
POST_ENGAGED_USERS_SQL = ACTIVITY_CTES + ticks_cte(PEOPLE_STEP) + f"""
SELECT to_timestamp(tick) AS tick, post_id, count(DISTINCT person_id) AS engaged_users
FROM ticks JOIN activity ON t < tick
GROUP BY tick, post_id
HAVING max(t) > tick - {PERIOD}
"""

# Reference SQL: both statistics tables in one.
POST_STATS_SQL = ACTIVITY_CTES + ticks_cte(COUNT_STEP) + f"""
SELECT 'counts' AS kind, to_timestamp(tick) AS tick, post_id,
       count(*) FILTER (WHERE kind = 'comment') AS comments,
       count(*) FILTER (WHERE kind = 'reply') AS replies, CAST(NULL AS BIGINT) AS engaged_users
FROM ticks JOIN activity ON t < tick
GROUP BY tick, post_id
HAVING max(t) > tick - {PERIOD}
UNION ALL
SELECT 'people', to_timestamp(tick), post_id, NULL, NULL, count(DISTINCT person_id)
FROM ticks JOIN activity ON t < tick
WHERE tick % {PEOPLE_STEP} = 0
GROUP BY tick, post_id
HAVING max(t) > tick - {PERIOD}
"""

# Reference SQL: posts active at each half-hour tick with their latest activity.
ACTIVE_POSTS_SQL = ACTIVITY_CTES + ticks_cte(COUNT_STEP) + f"""
SELECT to_timestamp(tick) AS tick, post_id, to_timestamp(max(t)) AS last_activity
FROM ticks JOIN activity ON t < tick
GROUP BY tick, post_id
HAVING max(t) > tick - {PERIOD}
"""

# Reference SQL: number of active posts per half-hour tick.
ACTIVE_POST_COUNTS_SQL = ACTIVITY_CTES + ticks_cte(COUNT_STEP) + f"""
SELECT to_timestamp(tick) AS tick, count(*) AS active_posts FROM (
  SELECT tick, post_id FROM ticks JOIN activity ON t < tick
  GROUP BY tick, post_id HAVING max(t) > tick - {PERIOD})
GROUP BY tick
"""

# Reference SQL: sorted people of each post active in the last 4 hours, hourly.
ENGAGED_PEOPLE_SQL = ACTIVITY_CTES + ticks_cte(PEOPLE_STEP) + f"""
SELECT to_timestamp(tick) AS tick, post_id, list_sort(list_distinct(list(person_id))) AS people
FROM ticks JOIN activity ON t < tick
GROUP BY tick, post_id
HAVING max(t) > tick - {PEOPLE_PERIOD}
"""

# Reference SQL: the ten posts with most engaged people per hourly tick.
TOP_POSTS_PER_TICK_SQL = ACTIVITY_CTES + ticks_cte(PEOPLE_STEP) + f"""
SELECT to_timestamp(tick) AS tick, rank, post_id, engaged_users FROM (
  SELECT tick, post_id, engaged_users,
         CAST(row_number() OVER (PARTITION BY tick ORDER BY engaged_users DESC, post_id)
              AS INTEGER) AS rank
  FROM (SELECT tick, post_id, count(DISTINCT person_id) AS engaged_users
        FROM ticks JOIN activity ON t < tick
        GROUP BY tick, post_id HAVING max(t) > tick - {PERIOD}))
WHERE rank <= 10
"""

# Reference SQL for the no-revival rule: step through every 300 s expiry check per post.
_EXPIRY_CTE = f"""
, checks AS (
  SELECT unnest(range(lo, hi, 300)) AS c
  FROM (SELECT (min(t) // 300) * 300 AS lo, max(t) + 86400 AS hi FROM activity)
), deaths AS (
  SELECT post_id, min(c) AS dies_at FROM (
    SELECT c, post_id FROM checks JOIN activity ON t < c - 300
    GROUP BY c, post_id HAVING max(t) <= c - {PERIOD})
  GROUP BY post_id
)
"""

POST_COMMENT_COUNTS_NO_REVIVAL_SQL = ACTIVITY_CTES + ticks_cte(COUNT_STEP) + _EXPIRY_CTE + f"""
SELECT to_timestamp(tick) AS tick, a.post_id,
       count(*) FILTER (WHERE kind = 'comment') AS comments,
       count(*) FILTER (WHERE kind = 'reply') AS replies
FROM ticks JOIN activity a ON t < tick
LEFT JOIN deaths d ON d.post_id = a.post_id
WHERE d.dies_at IS NULL OR tick < d.dies_at
GROUP BY tick, a.post_id
HAVING max(t) > tick - {PERIOD}
"""

ACTIVE_POSTS_NO_REVIVAL_SQL = ACTIVITY_CTES + ticks_cte(COUNT_STEP) + _EXPIRY_CTE + f"""
SELECT to_timestamp(tick) AS tick, a.post_id, to_timestamp(max(t)) AS last_activity
FROM ticks JOIN activity a ON t < tick
LEFT JOIN deaths d ON d.post_id = a.post_id
WHERE d.dies_at IS NULL OR tick < d.dies_at
GROUP BY tick, a.post_id
HAVING max(t) > tick - {PERIOD}
"""


def _on_time_sql(sql: str) -> str:
    for table in ("post_events", "comment_events", "like_events"):
        sql = sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE received_at <= creation_date + "
                                           "INTERVAL 300 SECOND)")
    return sql


# Reference SQL: both results in full, compared row by row.
LATE_EVENT_CORRECTIONS_SQL = f"""
SELECT tick, post_id, l.comments AS live_comments, l.replies AS live_replies,
       f.comments AS full_comments, f.replies AS full_replies
FROM ({_on_time_sql(POST_COMMENT_COUNTS_SQL)}) l
FULL JOIN ({POST_COMMENT_COUNTS_SQL}) f USING (tick, post_id)
WHERE l.comments IS DISTINCT FROM f.comments OR l.replies IS DISTINCT FROM f.replies
"""
