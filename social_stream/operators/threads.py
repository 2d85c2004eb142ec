"""Reply threads: the root post of every comment, at any depth.

A comment answers a post (``reply_to_post_id``) or another comment (``reply_to_comment_id``). Its
root is its own post when that post is known, otherwise the root of its parent comment. Depth is
unbounded, so the roots are found by pointer doubling: every unresolved comment points at an
ancestor, and each round replaces that pointer by the ancestor's own, doubling the distance
covered. A chain of depth ``d`` resolves in about ``log2(d)`` rounds of one join each, and each
round's state is materialised to cut the lineage. Comments whose chain never reaches a post
(no parent, unknown post, unknown comment, a cycle, or below such) end up with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from social_stream.session import materialize, release

LINKED = "linked"
NO_PARENT = "no_parent"
UNKNOWN_POST = "unknown_post"
UNKNOWN_COMMENT = "unknown_comment"
CYCLE = "cycle"
ORPHAN_PARENT = "orphan_parent"

STATE_COLUMNS = ["comment_id", "status", "post_id", "depth", "nxt", "dist"]


def _initial_state(comments: DataFrame, posts: DataFrame) -> DataFrame:
    known = posts.select(F.col("post_id").alias("_known_post")).distinct()
    c = comments.select("comment_id", "reply_to_post_id", "reply_to_comment_id")
    j = c.join(known, c["reply_to_post_id"] == known["_known_post"], "left")
    rtp, rtc = F.col("reply_to_post_id"), F.col("reply_to_comment_id")
    direct = F.col("_known_post").isNotNull()
    status = (F.when(direct, F.lit(LINKED))
              .when(rtp.isNull() & rtc.isNull(), F.lit(NO_PARENT))
              .when(rtc.isNull(), F.lit(UNKNOWN_POST)))
    open_ = status.isNull()
    return j.select(
        "comment_id",
        status.alias("status"),
        F.when(direct, F.col("_known_post")).alias("post_id"),
        F.when(direct, F.lit(1)).alias("depth"),
        F.when(open_, rtc).alias("nxt"),
        F.when(open_, F.lit(1)).alias("dist"),
    )


def _double_pointers(state: DataFrame) -> DataFrame:
    """One round: every open comment looks at the comment it points to."""
    open_rows = state.where(F.col("status").isNull())
    target = state.select(*[F.col(c).alias("t_" + c) for c in STATE_COLUMNS])
    j = open_rows.join(target, open_rows["nxt"] == target["t_comment_id"], "left")
    missing = F.col("t_comment_id").isNull()
    t_status = F.col("t_status")
    inherited = (F.when(missing, F.lit(UNKNOWN_COMMENT))
                 .when(t_status == LINKED, F.lit(LINKED))
                 .when(t_status.isin(NO_PARENT, UNKNOWN_POST, ORPHAN_PARENT), F.lit(ORPHAN_PARENT))
                 .otherwise(t_status))
    still_open = ~missing & t_status.isNull()
    stepped = j.select(
        "comment_id",
        inherited.alias("status"),
        F.when(t_status == LINKED, F.col("t_post_id")).alias("post_id"),
        F.when(t_status == LINKED, F.col("dist") + F.col("t_depth")).alias("depth"),
        F.when(still_open, F.col("t_nxt")).alias("nxt"),
        F.when(still_open, F.col("dist") + F.col("t_dist")).alias("dist"),
    )
    return state.where(F.col("status").isNotNull()).unionByName(stepped)


def resolve_threads(comments: DataFrame, posts: DataFrame, max_rounds: int = 32,
                    jumps_per_round: int = 1) -> DataFrame:
    """Status of every comment: its root post and depth, or why it has none.

    ``comments`` must hold one row per comment_id (see ``dedup.distinct_comments``) with
    ``reply_to_post_id`` and ``reply_to_comment_id``; ``posts`` gives the known ``post_id``.
    Returns ``comment_id, status, post_id, depth``; status is ``linked`` or one of
    ``no_parent, unknown_post, unknown_comment, cycle, orphan_parent``. Times play no part.

    Each materialised round takes ``jumps_per_round`` pointer jumps, so a chain of depth ``d``
    needs about ``log2(d) / jumps_per_round`` rounds. Should comments that can still be linked be
    left after ``max_rounds``, an error is raised.
    """
    state = materialize(_initial_state(comments, posts), "threads")
    n_open = state.where(F.col("status").isNull()).count()
    for _ in range(max_rounds):
        if n_open == 0:
            break
        stepped = state
        for _ in range(jumps_per_round):
            stepped = _double_pointers(stepped)
        nxt_state = materialize(stepped, "threads")
        release(state)
        state = nxt_state
        remaining = state.where(F.col("status").isNull()).count()
        if remaining == n_open:
            break  # nothing resolved this round: the rest circle without reaching a post
        n_open = remaining
    else:
        raise RuntimeError(f"{n_open} comments are still open after {max_rounds} rounds")
    return state.select(
        "comment_id",
        F.coalesce(F.col("status"), F.lit(CYCLE)).alias("status"),
        "post_id",
        "depth",
    )


def link_replies(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Linked comments with their root post.

    Returns the columns of ``comments`` plus ``post_id`` (the root), ``is_reply`` (the comment
    names a parent comment) and ``depth`` (1 for a comment on its own known post).
    """
    resolved = resolve_threads(comments, posts).where(F.col("status") == LINKED)
    return (comments.join(resolved.select("comment_id", "post_id", "depth"), "comment_id")
            .withColumn("is_reply", F.col("reply_to_comment_id").isNotNull()))


def orphan_comments(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Comments without a root post and the reason: ``comment_id, reason``."""
    resolved = resolve_threads(comments, posts)
    return resolved.where(F.col("status") != LINKED).select(
        "comment_id", F.col("status").alias("reason"))
