"""Reply threads: linked comments, orphans, depths and thread sizes, and the activity table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from social_stream.operators import activity as act
from social_stream.operators import dedup, threads
from social_stream.plans.common import activity_of, linked_comments, load_events
from social_stream.plans.sql_common import ACTIVITY_CTES
from social_stream.sources.tables import read_table


def distinct_comments(spark: SparkSession, root: str) -> DataFrame:
    """Redelivered comments reduced to one row per comment_id."""
    comments = read_table(spark, root, "comment_events").select(
        "comment_id", "person_id", "creation_date", "content", "reply_to_post_id",
        "reply_to_comment_id", "received_at")
    return dedup.distinct_comments(comments)


def link_replies(spark: SparkSession, root: str) -> DataFrame:
    """Every linkable comment with the root post of its thread."""
    linked = linked_comments(load_events(spark, root))
    return linked.select("comment_id", "post_id", "is_reply", "creation_date")


def orphan_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comments that reach no known post, with the reason."""
    ev = load_events(spark, root)
    return threads.orphan_comments(ev.comments, ev.posts.select("post_id"))


def reply_depths(spark: SparkSession, root: str) -> DataFrame:
    """Depth of every linked comment in its thread (1 for a comment on the post)."""
    linked = linked_comments(load_events(spark, root))
    return linked.select("comment_id", "post_id", F.col("depth").cast("int").alias("depth"))


def thread_depth_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per root post, the number of linked comments at each depth."""
    return reply_depths(spark, root).groupBy("post_id", "depth").agg(
        F.count(F.lit(1)).alias("comments"))


def thread_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per root post: comments, replies, distinct commenters, first and last comment."""
    activity = activity_of(load_events(spark, root)).where(F.col("kind") != act.LIKE)
    # Pre-aggregate per (post, person) so a hot thread reaches the final shuffle as one
    # partial row per person and map task.
    per_person = activity.groupBy("post_id", "person_id").agg(
        F.count_if(F.col("kind") == act.COMMENT).alias("comments"),
        F.count_if(F.col("kind") == act.REPLY).alias("replies"),
        F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    sizes = per_person.groupBy("post_id").agg(
        F.sum("comments").alias("comments"), F.sum("replies").alias("replies"),
        F.count("*").alias("commenters"),
        F.min("first_t").alias("first_comment"), F.max("last_t").alias("last_comment"))
    return act.with_timestamps(sizes, "first_comment", "last_comment")


def post_activity(spark: SparkSession, root: str) -> DataFrame:
    """Every like and linked comment or reply as one table: ``post_id, person_id, ts, kind``."""
    rows = activity_of(load_events(spark, root))
    return rows.select("post_id", "person_id", F.timestamp_seconds("t").alias("ts"), "kind")


def last_activity(spark: SparkSession, root: str) -> DataFrame:
    """Latest activity time and number of activity rows of each post."""
    return act.with_timestamps(act.last_activity(activity_of(load_events(spark, root))),
                               "last_activity")


# Reference SQL: comments reduced to one row each.
DISTINCT_COMMENTS_SQL = ACTIVITY_CTES + """
SELECT comment_id, person_id, creation_date, content, reply_to_post_id, reply_to_comment_id,
       received_at
FROM comments
"""

# Reference SQL: linked comments by a recursive walk down from the posts.
LINK_REPLIES_SQL = ACTIVITY_CTES + """
SELECT comment_id, post_id, is_reply, creation_date FROM linked
"""

REPLY_DEPTHS_SQL = ACTIVITY_CTES + """
SELECT comment_id, post_id, CAST(depth AS INTEGER) AS depth FROM linked
"""

THREAD_SIZES_SQL = ACTIVITY_CTES + """
SELECT post_id,
       count(*) FILTER (WHERE kind = 'comment') AS comments,
       count(*) FILTER (WHERE kind = 'reply') AS replies,
       count(DISTINCT person_id) AS commenters,
       to_timestamp(min(t)) AS first_comment, to_timestamp(max(t)) AS last_comment
FROM activity WHERE kind <> 'like'
GROUP BY post_id
"""

POST_ACTIVITY_SQL = ACTIVITY_CTES + """
SELECT post_id, person_id, to_timestamp(t) AS ts, kind FROM activity
"""

LAST_ACTIVITY_SQL = ACTIVITY_CTES + """
SELECT post_id, to_timestamp(max(t)) AS last_activity, count(*) AS n_activity
FROM activity GROUP BY post_id
"""

# Reference SQL: walk each unlinked comment's own chain, remembering the path, and classify
# where the walk stops.
ORPHAN_COMMENTS_SQL = ACTIVITY_CTES + """
, unlinked AS (
  SELECT * FROM comments WHERE comment_id NOT IN (SELECT comment_id FROM linked)
), walk AS (
  SELECT comment_id AS origin, comment_id AS cur, [comment_id] AS path, 0 AS steps
  FROM unlinked
  UNION ALL
  SELECT w.origin, p.comment_id, list_append(w.path, p.comment_id), w.steps + 1
  FROM walk w
  JOIN comments c ON c.comment_id = w.cur
  JOIN comments p ON p.comment_id = c.reply_to_comment_id
  WHERE NOT list_contains(w.path, p.comment_id)
), ends AS (
  SELECT origin, arg_max(cur, steps) AS cur, max(steps) AS steps,
         arg_max(path, steps) AS path
  FROM walk GROUP BY origin
)
SELECT e.origin AS comment_id,
  CASE
    WHEN c.reply_to_post_id IS NULL AND c.reply_to_comment_id IS NULL
      THEN CASE WHEN e.steps = 0 THEN 'no_parent' ELSE 'orphan_parent' END
    WHEN c.reply_to_comment_id IS NULL
      THEN CASE WHEN e.steps = 0 THEN 'unknown_post' ELSE 'orphan_parent' END
    WHEN c.reply_to_comment_id NOT IN (SELECT comment_id FROM comments) THEN 'unknown_comment'
    WHEN list_contains(e.path, c.reply_to_comment_id) THEN 'cycle'
  END AS reason
FROM ends e JOIN comments c ON c.comment_id = e.cur
"""
