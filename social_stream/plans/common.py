"""Inputs shared by the jobs: deduplicated events, linked comments and post activity."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from social_stream.operators import activity as act
from social_stream.operators import dedup, threads
from social_stream.sources.tables import read_table


@dataclass
class Events:
    posts: DataFrame      # one row per post_id
    comments: DataFrame   # one row per comment_id
    likes: DataFrame      # every like row


# Columns the analyses use; narrowing before deduplication keeps long texts out of the shuffle.
POST_COLUMNS = ["post_id", "person_id", "creation_date", "content", "forum_id", "received_at"]
COMMENT_COLUMNS = ["comment_id", "person_id", "creation_date", "reply_to_post_id",
                   "reply_to_comment_id", "received_at"]
LIKE_COLUMNS = ["person_id", "post_id", "creation_date", "received_at"]


def events_from(posts: DataFrame, comments: DataFrame, likes: DataFrame) -> Events:
    return Events(dedup.distinct_posts(posts.select(*POST_COLUMNS)),
                  dedup.distinct_comments(comments.select(*COMMENT_COLUMNS)),
                  likes.select(*LIKE_COLUMNS))


def load_events(spark: SparkSession, root: str) -> Events:
    return events_from(read_table(spark, root, "post_events"),
                       read_table(spark, root, "comment_events"),
                       read_table(spark, root, "like_events"))


def known_posts(ev: Events) -> DataFrame:
    return ev.posts.select("post_id")


def linked_comments(ev: Events) -> DataFrame:
    """Comments with their root post (see ``threads.link_replies``)."""
    return threads.link_replies(ev.comments, known_posts(ev))


def activity_of(ev: Events) -> DataFrame:
    """``post_id, person_id, t, kind`` for every like and linked comment."""
    return act.post_activity(linked_comments(ev), ev.likes)


def load_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity_of(load_events(spark, root))
