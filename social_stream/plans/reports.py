"""Reports over the event tables: per-forum daily activity, per-person engagement, like
statistics, redeliveries, dangling references, lateness and event-time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from social_stream.functions.timeutil import as_timestamp, epoch_second
from social_stream.operators import activity as act
from social_stream.operators import dedup, quality
from social_stream.plans.common import activity_of, events_from
from social_stream.plans.sql_common import ACTIVITY_CTES
from social_stream.sources.tables import read_table

DELAY = 300        # allowed disorder of an event stream, seconds
ORDER_STEP = 300   # release periods of the ordered streams
FIRST_N = 1000     # rows per stream in the first-events report


def _events(spark: SparkSession, root: str):
    return events_from(read_table(spark, root, "post_events"),
                       read_table(spark, root, "comment_events"),
                       read_table(spark, root, "like_events"))


def _day(t: str = "t") -> F.Column:
    return F.date_from_unix_date(F.floor(F.col(t) / F.lit(86400)).cast("int"))


def forum_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per forum and UTC day: posts created, comments on its posts and likes of its posts.

    Likes and comments are counted per (post, day) before they meet the posts, so a hot post
    reaches the join as one row per day."""
    ev = _events(spark, root)
    posts = ev.posts.select("post_id", "forum_id", epoch_second("creation_date").alias("t"))
    activity = activity_of(ev)
    per_post_day = activity.groupBy("post_id", _day().alias("day")).agg(
        F.count_if(F.col("kind") != act.LIKE).alias("comments"),
        F.count_if(F.col("kind") == act.LIKE).alias("likes"))
    engaged = per_post_day.join(posts.select("post_id", "forum_id"), "post_id").groupBy(
        "forum_id", "day").agg(F.sum("comments").alias("comments"), F.sum("likes").alias("likes"))
    created = posts.groupBy("forum_id", _day().alias("day")).agg(F.count("*").alias("posts"))
    out = created.join(engaged, ["forum_id", "day"], "full").fillna(0, ["posts", "comments",
                                                                        "likes"])
    return out.where((F.col("posts") + F.col("comments") + F.col("likes")) > 0).select(
        "forum_id", "day", "posts", "comments", "likes")


def person_engagement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per person: posts written, comments written, likes given, distinct posts engaged with.
    Every distinct count is reduced per (person, id) before the per-person count."""
    ev = _events(spark, root)
    posts = ev.posts.groupBy("person_id").agg(F.count("*").alias("posts"))
    comments = ev.comments.groupBy("person_id").agg(F.count("*").alias("comments"))
    likes = (ev.likes.select("person_id", "post_id").distinct()
             .groupBy("person_id").agg(F.count("*").alias("likes")))
    engaged = (activity_of(ev).select("person_id", "post_id").distinct()
               .groupBy("person_id").agg(F.count("*").alias("engaged_posts")))
    out = posts.join(comments, "person_id", "full").join(likes, "person_id", "full").join(
        engaged, "person_id", "full")
    return out.fillna(0, ["posts", "comments", "likes", "engaged_posts"]).select(
        "person_id", "posts", "comments", "likes", "engaged_posts")


def interactions(posts: DataFrame, comments: DataFrame, likes: DataFrame) -> DataFrame:
    """``person_id, other_id, likes, comments, replies``: what each person gave to whose posts and comments.

    Only the comment or post that is answered counts, not the thread above it."""
    post_authors = posts.select("post_id", F.col("person_id").alias("other_id"))
    comment_authors = comments.select(F.col("comment_id").alias("reply_to_comment_id"),
                                      F.col("person_id").alias("other_id"))
    pair = ["person_id", "other_id"]
    # Each step is counted before the next, so a post that everyone likes sends one row per person.
    liked = likes.select("person_id", "post_id").distinct().join(post_authors, "post_id")
    on_posts = comments.where("reply_to_comment_id is null").groupBy(
        "person_id", F.col("reply_to_post_id").alias("post_id")).agg(F.count("*").alias("n")).join(
        post_authors, "post_id")
    on_comments = comments.groupBy("person_id", "reply_to_comment_id").agg(F.count("*").alias("n")).join(
        comment_authors, "reply_to_comment_id")
    zero = F.lit(0).cast("long")
    return (liked.select(*pair, F.lit(1).cast("long").alias("likes"), zero.alias("comments"), zero.alias("replies"))
            .unionByName(on_posts.select(*pair, zero.alias("likes"), F.col("n").alias("comments"), zero.alias("replies")))
            .unionByName(on_comments.select(*pair, zero.alias("likes"), zero.alias("comments"), F.col("n").alias("replies")))
            .groupBy(*pair).agg(*[F.sum(c).alias(c) for c in ("likes", "comments", "replies")]))


def person_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Who engages with whom: distinct posts liked, comments on posts and replies to comments."""
    ev = _events(spark, root)
    return interactions(ev.posts, ev.comments, ev.likes)


def like_counts_per_post(spark: SparkSession, root: str) -> DataFrame:
    """Per liked post: like rows, distinct likers, first and last like."""
    likes = read_table(spark, root, "like_events").select(
        "post_id", "person_id", epoch_second("creation_date").alias("t"))
    per_person = likes.groupBy("post_id", "person_id").agg(
        F.count("*").alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi"))
    out = per_person.groupBy("post_id").agg(
        F.sum("n").alias("likes"), F.count("*").alias("likers"),
        F.min("lo").alias("first_like"), F.max("hi").alias("last_like"))
    return act.with_timestamps(out, "first_like", "last_like")


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Posts and comments delivered more than once, with copies and differing versions."""
    posts = quality.duplicates(read_table(spark, root, "post_events"), "post_id")
    comments = quality.duplicates(read_table(spark, root, "comment_events"), "comment_id")
    return (posts.select(F.lit("post").alias("kind"), F.col("post_id").alias("event_id"),
                         "copies", "versions")
            .unionByName(comments.select(F.lit("comment").alias("kind"),
                                         F.col("comment_id").alias("event_id"), "copies",
                                         "versions")))


# Checked references: (table, column, referenced table, referenced column).
REFERENCES = [
    ("post_events", "person_id", "persons", "person_id"),
    ("post_events", "forum_id", "forums", "forum_id"),
    ("comment_events", "person_id", "persons", "person_id"),
    ("comment_events", "reply_to_post_id", "post_events", "post_id"),
    ("comment_events", "reply_to_comment_id", "comment_events", "comment_id"),
    ("like_events", "person_id", "persons", "person_id"),
    ("like_events", "post_id", "post_events", "post_id"),
    ("forum_members", "forum_id", "forums", "forum_id"),
    ("forum_members", "person_id", "persons", "person_id"),
    ("person_knows", "person_id", "persons", "person_id"),
    ("person_knows", "friend_id", "persons", "person_id"),
]


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose ids point at nothing listed, per checked table and column (report only)."""
    out = None
    for table, column, ref_table, ref_column in REFERENCES:
        counts = quality.dangling(read_table(spark, root, table), column,
                                  read_table(spark, root, ref_table), ref_column)
        row = counts.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                            "dangling", "distinct_ids")
        out = row if out is None else out.unionByName(row)
    return out


def _tagged(spark: SparkSession, root: str) -> DataFrame:
    cols = ["person_id", "creation_date", "received_at"]
    posts = read_table(spark, root, "post_events").select(
        F.lit("post").alias("kind"), F.col("post_id").alias("event_id"), *cols)
    comments = read_table(spark, root, "comment_events").select(
        F.lit("comment").alias("kind"), F.col("comment_id").alias("event_id"), *cols)
    likes = read_table(spark, root, "like_events").select(
        F.lit("like").alias("kind"), F.col("post_id").alias("event_id"), *cols)
    return posts.unionByName(comments).unionByName(likes)


def on_time_events(spark: SparkSession, root: str) -> DataFrame:
    """Event rows that arrived within 300 s of their event time."""
    return quality.on_time(_tagged(spark, root), DELAY)


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Event rows that arrived more than 300 s after their event time, with the delay."""
    return quality.late(_tagged(spark, root), DELAY)


def write_late_events(spark: SparkSession, root: str, out: str) -> None:
    late_events(spark, root).write.mode("overwrite").parquet(out)


def first_events(spark: SparkSession, root: str) -> DataFrame:
    """The first 1000 rows of each stream by event time, then id, then person."""
    tagged = _tagged(spark, root)
    out = None
    for kind in ("post", "comment", "like"):
        top = quality.first_rows(tagged.where(F.col("kind") == kind), FIRST_N,
                                 ["creation_date", "event_id", "person_id"])
        top = top.select("kind", "seq", "event_id", "person_id", "creation_date")
        out = top if out is None else out.unionByName(top)
    return out


def order_events(spark: SparkSession, root: str) -> DataFrame:
    """Posts and comments numbered in event-time order within each 5-minute period."""
    ev = _events(spark, root)
    posts = ev.posts.select(F.lit("post").alias("kind"), F.col("post_id").alias("event_id"),
                            "creation_date")
    comments = ev.comments.select(F.lit("comment").alias("kind"),
                                  F.col("comment_id").alias("event_id"), "creation_date")
    numbered = quality.number_in_periods(posts.unionByName(comments), ORDER_STEP)
    return numbered.select("kind", "event_id", as_timestamp("tick").alias("tick"), "seq")


FORUM_DAILY_ACTIVITY_SQL = ACTIVITY_CTES + """
, created AS (
  SELECT forum_id, CAST(to_timestamp(floor(epoch(creation_date))) AS DATE) AS day,
         count(*) AS posts
  FROM posts GROUP BY 1, 2
), engaged AS (
  SELECT p.forum_id, CAST(to_timestamp(a.t) AS DATE) AS day,
         count(*) FILTER (WHERE a.kind <> 'like') AS comments,
         count(*) FILTER (WHERE a.kind = 'like') AS likes
  FROM activity a JOIN posts p ON p.post_id = a.post_id GROUP BY 1, 2
)
SELECT coalesce(c.forum_id, e.forum_id) AS forum_id, coalesce(c.day, e.day) AS day,
       coalesce(c.posts, 0) AS posts, coalesce(e.comments, 0) AS comments,
       coalesce(e.likes, 0) AS likes
FROM created c FULL JOIN engaged e ON c.forum_id = e.forum_id AND c.day = e.day
"""

PERSON_ENGAGEMENT_SUMMARY_SQL = ACTIVITY_CTES + """
, people AS (
  SELECT person_id FROM posts UNION SELECT person_id FROM comments
  UNION SELECT person_id FROM like_events
)
SELECT x.person_id,
  (SELECT count(*) FROM posts p WHERE p.person_id = x.person_id) AS posts,
  (SELECT count(*) FROM comments c WHERE c.person_id = x.person_id) AS comments,
  (SELECT count(DISTINCT post_id) FROM like_events l WHERE l.person_id = x.person_id) AS likes,
  (SELECT count(DISTINCT post_id) FROM activity a WHERE a.person_id = x.person_id)
    AS engaged_posts
FROM people x
"""

LIKE_COUNTS_PER_POST_SQL = """
SELECT post_id, count(*) AS likes, count(DISTINCT person_id) AS likers,
       to_timestamp(min(floor(epoch(creation_date)))) AS first_like,
       to_timestamp(max(floor(epoch(creation_date)))) AS last_like
FROM like_events GROUP BY post_id
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT 'post' AS kind, post_id AS event_id, count(*) AS copies,
       count(DISTINCT (person_id, creation_date, image_file, location_ip, browser_used, language,
                       content, tags, forum_id, place_id)) AS versions
FROM post_events GROUP BY post_id HAVING count(*) > 1
UNION ALL
SELECT 'comment', comment_id, count(*),
       count(DISTINCT (person_id, creation_date, location_ip, browser_used, content,
                       reply_to_post_id, reply_to_comment_id, place_id))
FROM comment_events GROUP BY comment_id HAVING count(*) > 1
"""

DANGLING_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS dangling,
       count(DISTINCT {c}) AS distinct_ids
FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {rc} FROM {rt} WHERE {rc} IS NOT NULL)"""
    for t, c, rt, rc in REFERENCES)

_TAGGED = """
WITH tagged AS (
  SELECT 'post' AS kind, post_id AS event_id, person_id, creation_date, received_at
  FROM post_events
  UNION ALL
  SELECT 'comment', comment_id, person_id, creation_date, received_at FROM comment_events
  UNION ALL
  SELECT 'like', post_id, person_id, creation_date, received_at FROM like_events
)
"""

ON_TIME_EVENTS_SQL = _TAGGED + """
SELECT * FROM tagged WHERE received_at <= creation_date + INTERVAL 300 SECOND
"""

LATE_EVENTS_SQL = _TAGGED + """
SELECT *, (epoch_us(received_at) - epoch_us(creation_date)) / 1e6 AS delay_seconds
FROM tagged WHERE received_at > creation_date + INTERVAL 300 SECOND
"""

FIRST_EVENTS_SQL = _TAGGED + """
SELECT kind, seq, event_id, person_id, creation_date FROM (
  SELECT *, row_number() OVER (PARTITION BY kind ORDER BY creation_date, event_id, person_id)
    AS seq
  FROM tagged)
WHERE seq <= 1000
"""

ORDER_EVENTS_SQL = ACTIVITY_CTES + """
, tagged AS (
  SELECT 'post' AS kind, post_id AS event_id, CAST(floor(epoch(creation_date)) AS BIGINT) AS t
  FROM posts
  UNION ALL
  SELECT 'comment', comment_id, CAST(floor(epoch(creation_date)) AS BIGINT) FROM comments
)
SELECT kind, event_id, to_timestamp((t // 300) * 300 + 300) AS tick,
       row_number() OVER (PARTITION BY kind, t // 300 ORDER BY t, event_id) AS seq
FROM tagged
"""

PERSON_INTERACTIONS_SQL = ACTIVITY_CTES + """
, given AS (
  SELECT DISTINCT l.person_id, p.person_id AS other_id, 'like' AS kind, p.post_id AS id
  FROM like_events l JOIN posts p USING (post_id)
  UNION ALL
  SELECT c.person_id, p.person_id, 'comment', c.comment_id
  FROM comments c JOIN posts p ON p.post_id = c.reply_to_post_id WHERE c.reply_to_comment_id IS NULL
  UNION ALL
  SELECT c.person_id, o.person_id, 'reply', c.comment_id
  FROM comments c JOIN comments o ON o.comment_id = c.reply_to_comment_id
)
SELECT person_id, other_id, count(*) FILTER (kind = 'like') AS likes,
       count(*) FILTER (kind = 'comment') AS comments, count(*) FILTER (kind = 'reply') AS replies
FROM given GROUP BY person_id, other_id
"""
