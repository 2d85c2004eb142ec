"""One row per key from redelivered or relisted rows.

Each reduction is a grouped ``min``/``max`` over a struct whose leading fields are the ordering,
so it runs as a partial (map-side) aggregate followed by one shuffle of at most one row per key
and map task; a key with many copies never gathers them in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reduce(df: DataFrame, keys: Sequence[str], order: Sequence[str], pick) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in [*order, *rest]])
    reduced = df.groupBy(*keys).agg(pick(packed).alias("_row"))
    return reduced.select(*keys, *[F.col("_row")[c].alias(c) for c in [*order, *rest]]).select(
        *df.columns)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row smallest in ``order`` (nulls first); further columns break ties."""
    return _reduce(df, keys, order, F.min)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row greatest in ``order``; further columns break ties."""
    return _reduce(df, keys, order, F.max)


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id: earliest ``received_at``, then smallest content."""
    return keep_first(posts, ["post_id"], ["received_at", "content"])


def distinct_comments(comments: DataFrame) -> DataFrame:
    """One row per comment_id: earliest ``received_at``, then smallest parents, nulls first."""
    return keep_first(comments, ["comment_id"],
                      ["received_at", "reply_to_post_id", "reply_to_comment_id"])


def latest_listing(df: DataFrame, key: str, order: str = "file_line") -> DataFrame:
    """One row per ``key``: the one listed last (greatest ``order``)."""
    return keep_last(df, [key], [order])
