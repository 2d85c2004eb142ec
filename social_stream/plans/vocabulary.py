"""Unusual activity: vocabulary features of posts, clusters of those features, and the authors
of posts whose features lie far from every cluster.

Features are the distinct word count and distinct bigram count of a post, each capped at 64 and
divided by 64. Every 12 hours the clusters are refitted on all history, warm-started from the
previous period's centres, small clusters are pruned, and the posts of the period at or beyond
the knee of the sorted distances are reported by author. Fixed-centre variants give the same
steps with a known model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from social_stream.functions import text
from social_stream.functions.timeutil import as_timestamp, epoch_second, first_tick
from social_stream.operators import cluster, dedup, refits
from social_stream.session import materialize
from social_stream.sources.tables import read_table

STEP = 43200            # refit every 12 hours
MIN_COVERAGE = 30       # a centre must cover this many points to survive
MIN_POINTS = 2000       # no output until the history holds more points than this
PERCENTILE = 0.99       # the knee is searched from this rank upward
FIXED_CENTRES = cluster.grid_centres(3)


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return dedup.distinct_posts(read_table(spark, root, "post_events").select(
        "post_id", "person_id", "creation_date", "content", "received_at"))


def features(spark: SparkSession, root: str) -> DataFrame:
    return cluster.text_features(_posts(spark, root))


def post_words(spark: SparkSession, root: str) -> DataFrame:
    """Every post's content split into lower-case words, in text order."""
    return _posts(spark, root).select("post_id", text.tokenize("content").alias("words"))


def text_features(spark: SparkSession, root: str) -> DataFrame:
    """The two capped vocabulary features of every post with at least two words."""
    return features(spark, root).drop("point")


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return cluster.assign_clusters(features(spark, root), FIXED_CENTRES)


def assign_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Nearest of the nine fixed grid centres for each post's feature point."""
    return _scored(spark, root).select("post_id", F.col("cluster").cast("int"), "d2")


def outlier_scores(spark: SparkSession, root: str) -> DataFrame:
    """Squared distance of each post's point to its nearest fixed centre."""
    return _scored(spark, root).select("post_id", "x", "y", "d2")


def knee_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The knee threshold over all posts' distances to the fixed centres (one row or none)."""
    return cluster.knee_threshold(_scored(spark, root), PERCENTILE)


def flag_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Posts at or beyond the knee threshold of the fixed-centre distances.

    Texts are read and scored once, for the threshold and the posts alike."""
    scored = materialize(_scored(spark, root).select("post_id", "person_id", "d2"), "scored")
    row = cluster.knee_threshold(scored, PERCENTILE).first()
    flagged = cluster.flag_outliers(scored, row["threshold"] if row else None)
    return flagged.select("post_id", "person_id", "d2")


def event_periods(spark: SparkSession, root: str) -> DataFrame:
    """The 12-hour period ``[T - 12h, T)`` of each post, reported as its end ``T``."""
    t = epoch_second("creation_date")
    return _posts(spark, root).select(
        "post_id", as_timestamp(t).alias("t"), as_timestamp(first_tick(t, STEP)).alias("tick"))


def history_thresholds(scored: DataFrame, step: int = STEP, min_points: int = MIN_POINTS,
                       percentile: float = PERCENTILE) -> DataFrame:
    """Per period tick ``T``: the knee threshold over all points before ``T``.

    Distances are counted per (period, value), totalled per value across periods, and each
    total is carried to the following reporting ticks until the value gains points again. Rows
    per tick are bounded by the distinct distances, not by the posts. Returns ``tick,
    threshold, n_points`` for ticks whose history holds more than ``min_points`` points.
    """
    per = scored.groupBy("tick", "d2").agg(F.count("*").alias("w"))
    w_value = Window.partitionBy("d2").orderBy("tick")
    running = per.select(
        "d2", "tick",
        F.sum("w").over(w_value.rowsBetween(Window.unboundedPreceding, 0)).alias("w"),
        F.lead("tick").over(w_value).alias("next_tick"))
    last = scored.agg(F.max("tick")).first()[0]
    if last is None:
        return scored.sparkSession.createDataFrame([], "tick long, threshold double, n_points long")
    until = F.coalesce(F.col("next_tick") - F.lit(step), F.lit(last))
    carried = running.select(
        F.explode(F.sequence("tick", until, F.lit(step).cast("long"))).alias("tick"), "d2", "w")
    reporting = scored.select("tick").distinct()
    history = carried.join(reporting, "tick", "left_semi")
    found = cluster.knee_from_counts(history, ["tick"], percentile)
    return found.where(F.col("n_points") > min_points)


def outlier_authors_fixed_centres(spark: SparkSession, root: str) -> DataFrame:
    """Every 12 hours, authors of that period's posts at or beyond the knee of all history,
    with distances to the fixed centres."""
    # The scored points feed the histogram, the reporting ticks and the final filter; compute
    # them once.
    scored = materialize(_scored(spark, root).withColumn(
        "tick", first_tick(epoch_second("creation_date"), STEP)).select(
        "post_id", "person_id", "tick", "d2"))
    limits = history_thresholds(scored)
    flagged = cluster.flag_outliers_by(scored, limits, ["tick"])
    return flagged.select(as_timestamp("tick").alias("tick"), "person_id").distinct()


def _fit_all(spark: SparkSession, root: str) -> list[tuple[list[float], int]]:
    points = features(spark, root).groupBy("point").agg(F.count("*").alias("n"))
    return cluster.kmeans(points, FIXED_CENTRES, weight="n")


def _centre_frame(spark: SparkSession, rows: list[tuple[int, list[float], int]]) -> DataFrame:
    return spark.createDataFrame(
        [(i, float(c[0]), float(c[1]), int(n)) for i, c, n in rows],
        "position int, x double, y double, n_points long")


def kmeans_centres(spark: SparkSession, root: str) -> DataFrame:
    """Lloyd clusters of all posts' feature points from the nine fixed starting centres."""
    fitted = _fit_all(spark, root)
    return _centre_frame(spark, [(i, c, n) for i, (c, n) in enumerate(fitted)])


def prune_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The fitted centres that cover at least 30 points, positions kept."""
    return _centre_frame(spark, cluster.prune(_fit_all(spark, root), MIN_COVERAGE))


def _history(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, list[refits.Fit]]:
    """The posts' grid points, the running histogram of their cells and every period's fit."""
    points = materialize(refits.grid_points(features(spark, root), STEP), "points")
    histogram = materialize(refits.running_histogram(refits.cell_counts(points)), "histogram")
    return points, histogram, refits.fit_periods(histogram)


def refit_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Every 12 hours once history exceeds 2,000 points: the remaining refitted centres.

    Returns ``tick, position, x, y, n_points, n_history``."""
    return refits.centre_rows(spark, _history(spark, root)[2]).withColumn("tick", as_timestamp("tick"))


def cluster_history(spark: SparkSession, root: str) -> DataFrame:
    """The clusters as stored after each 12-hour refit, to follow how they move and grow."""
    return refit_outliers(spark, root).drop("n_history")


def unusual_activity(spark: SparkSession, root: str) -> DataFrame:
    """Every 12 hours, the authors of that period's posts far from every refitted cluster."""
    authors = refits.outlier_authors(*_history(spark, root))
    return authors.select(as_timestamp("tick").alias("tick"), "person_id")


# Reference SQL pieces: the same features in DuckDB's dialect; letters are \p{L} and \p{Nl}
# there, and word-final capital sigma is lowered to its final form as in the Spark job.
_FEATURE_CTES = """
WITH posts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at, content) AS rn
    FROM post_events) WHERE rn = 1
), words AS (
  SELECT post_id, person_id, creation_date,
    list_transform(
      list_filter(string_split_regex(
        regexp_replace(regexp_replace(coalesce(content, ''), '[?!.,;:]', ' ', 'g'),
                       '[^\\p{L}\\p{Nl}\\s]', '', 'g'), '\\s+'), lambda w: w <> ''),
      lambda w: lower(regexp_replace(w, '([\\p{Lu}\\p{Ll}\\p{Lt}])Σ$', '\\1ς'))) AS words
  FROM posts
), feats AS (
  SELECT post_id, person_id, creation_date,
    CAST(len(list_distinct(words)) AS BIGINT) AS unique_words,
    CAST(CASE WHEN len(words) > 2 THEN len(list_distinct(list_transform(
      range(1, len(words) - 1), lambda i: words[i] || ' ' || words[i + 1]))) ELSE 0 END AS BIGINT)
      AS unique_bigrams
  FROM words WHERE len(words) >= 2
), points AS (
  SELECT *, least(unique_words, 64) / 64.0 AS x, least(unique_bigrams, 64) / 64.0 AS y
  FROM feats
), centres AS (
  SELECT 3 * a + b AS k, (2 * a + 1) / 6.0 AS cx, (2 * b + 1) / 6.0 AS cy
  FROM range(3) ra(a), range(3) rb(b)
), scored AS (
  SELECT p.post_id, p.person_id, p.creation_date, p.x, p.y,
         arg_min(c.k, ((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) * 100 + c.k * 1e-9)
           AS cluster,
         min((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy)) AS d2
  FROM points p, centres c
  GROUP BY ALL
)
"""

POST_WORDS_SQL = _FEATURE_CTES + "SELECT post_id, words FROM words"

TEXT_FEATURES_SQL = _FEATURE_CTES + """
SELECT post_id, person_id, creation_date, unique_words, unique_bigrams, x, y FROM points
"""

ASSIGN_CLUSTERS_SQL = _FEATURE_CTES + """
SELECT post_id, CAST(cluster AS INTEGER) AS cluster, d2 FROM scored
"""

OUTLIER_SCORES_SQL = _FEATURE_CTES + "SELECT post_id, x, y, d2 FROM scored"

# Reference SQL: the knee of the sorted distances, scanning ranks from the percentile upward.
_KNEE_CTES = _FEATURE_CTES + """
, sorted AS (
  SELECT d2, row_number() OVER (ORDER BY d2) - 1 AS i, count(*) OVER () AS n FROM scored
), gaps AS (
  SELECT i, n, lead(d2) OVER (ORDER BY i) AS nxt, d2, lag(d2) OVER (ORDER BY i) AS prv
  FROM sorted
), knee AS (
  SELECT arg_min(nxt, i) AS threshold, any_value(n) AS n_points FROM gaps
  WHERE i >= greatest(1, floor(0.99 * n)) AND i <= n - 2 AND nxt - d2 > 2 * (d2 - prv)
  HAVING count(*) > 0
)
"""

KNEE_THRESHOLD_SQL = _KNEE_CTES + "SELECT threshold, CAST(n_points AS BIGINT) AS n_points FROM knee"

FLAG_OUTLIERS_SQL = _KNEE_CTES + """
SELECT post_id, person_id, d2 FROM scored, knee WHERE d2 >= threshold
"""

EVENT_PERIODS_SQL = """
WITH posts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at, content) AS rn
    FROM post_events) WHERE rn = 1
)
SELECT post_id, to_timestamp(floor(epoch(creation_date))) AS t,
       to_timestamp((CAST(floor(epoch(creation_date)) AS BIGINT) // 43200) * 43200 + 43200) AS tick
FROM posts
"""

# Reference SQL: per 12-hour tick, the knee over all earlier points, by a self range join.
OUTLIER_AUTHORS_FIXED_CENTRES_SQL = _FEATURE_CTES + """
, ticked AS (
  SELECT *, (CAST(floor(epoch(creation_date)) AS BIGINT) // 43200) * 43200 + 43200 AS tick FROM scored
), hist AS (
  SELECT r.tick, h.d2, row_number() OVER (PARTITION BY r.tick ORDER BY h.d2) - 1 AS i,
         count(*) OVER (PARTITION BY r.tick) AS n
  FROM (SELECT DISTINCT tick FROM ticked) r JOIN ticked h ON h.tick <= r.tick
), gaps AS (
  SELECT tick, i, n, d2, lead(d2) OVER (PARTITION BY tick ORDER BY i) AS nxt,
         lag(d2) OVER (PARTITION BY tick ORDER BY i) AS prv
  FROM hist
), limits AS (
  SELECT tick, arg_min(nxt, i) AS threshold FROM gaps
  WHERE n > 2000 AND i >= greatest(1, floor(0.99 * n)) AND i <= n - 2
    AND nxt - d2 > 2 * (d2 - prv)
  GROUP BY tick
)
SELECT DISTINCT to_timestamp(t.tick) AS tick, t.person_id
FROM ticked t JOIN limits l ON l.tick = t.tick
WHERE t.d2 >= l.threshold
"""
