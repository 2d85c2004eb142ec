"""Reference SQL pieces (DuckDB dialect) used to check the jobs.

They are written the naive way, independent of the Spark plans: a recursive CTE walks reply
chains and ticks are a range join against the activity. Tables are views under their names.
"""

# Deduplicated posts and comments, linked comments, and all post activity in epoch seconds.
ACTIVITY_CTES = """
WITH RECURSIVE
posts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at, content) AS rn
    FROM post_events) WHERE rn = 1
),
comments AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY comment_id
      ORDER BY received_at, reply_to_post_id NULLS FIRST, reply_to_comment_id NULLS FIRST) AS rn
    FROM comment_events) WHERE rn = 1
),
linked AS (
  SELECT c.comment_id, p.post_id, c.reply_to_comment_id IS NOT NULL AS is_reply,
         c.person_id, c.creation_date, 1 AS depth
  FROM comments c JOIN posts p ON c.reply_to_post_id = p.post_id
  UNION ALL
  SELECT c.comment_id, l.post_id, true, c.person_id, c.creation_date, l.depth + 1
  FROM comments c JOIN linked l ON c.reply_to_comment_id = l.comment_id
  WHERE c.reply_to_post_id IS NULL
     OR c.reply_to_post_id NOT IN (SELECT post_id FROM posts)
),
activity AS (
  SELECT post_id, person_id, CAST(floor(epoch(creation_date)) AS BIGINT) AS t,
         CASE WHEN is_reply THEN 'reply' ELSE 'comment' END AS kind
  FROM linked
  UNION ALL
  SELECT post_id, person_id, CAST(floor(epoch(creation_date)) AS BIGINT) AS t, 'like'
  FROM like_events
)
"""


def ticks_cte(step: int) -> str:
    """Every multiple of ``step`` from the first activity to the end of the last period."""
    return f"""
, ticks AS (
  SELECT unnest(range(lo, hi, {step})) AS tick
  FROM (SELECT (min(t) // {step}) * {step} AS lo, max(t) + 86400 + {step} AS hi FROM activity)
)
"""
