"""Vocabulary features, k-means with warm starts, and knee-based outlier thresholds.

Feature points are arrays of doubles. Centres always number at most ``k``; they are passed into
the plans as literal arrays, like broadcast model parameters, so assigning a point to its nearest
centre is one expression per row, never a join of points with centres. Lloyd iterations run as
one aggregation per iteration in which only the ``k`` new means reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from social_stream.functions import text
from social_stream.functions.vectors import sq_dist
from social_stream.session import materialize, release

CAP = 64                # features are distinct counts capped at 64, divided by 64
TOLERANCE = 1e-5        # Lloyd stops once the summed squared movement is below this


def text_features(posts: DataFrame, cap: int = CAP, drop_last: bool = True) -> DataFrame:
    """One 2-D point per post with at least two words.

    ``posts`` holds one row per post with ``post_id, person_id, creation_date, content``.
    Returns those ids, ``unique_words``, ``unique_bigrams``, ``x``, ``y`` and ``point``.
    """
    # Exploding a one-element array evaluates the tokenizer once per post: the optimizer
    # cannot inline a generated column into the several expressions (and pushed-down
    # filters) that use the word list.
    words = posts.select("post_id", "person_id", "creation_date",
                         F.explode(F.array(text.tokenize("content"))).alias("words"))
    feats = words.where(F.size("words") >= 2).select(
        "post_id", "person_id", "creation_date",
        text.unique_words("words").alias("unique_words"),
        text.unique_bigrams("words", drop_last).alias("unique_bigrams"))
    return feats.select(
        "*", text.capped_ratio("unique_words", cap).alias("x"),
        text.capped_ratio("unique_bigrams", cap).alias("y"),
    ).withColumn("point", F.array("x", "y"))


def grid_centres(per_axis: int = 3) -> list[list[float]]:
    """Fixed centres at the middles of a ``per_axis`` x ``per_axis`` split of the unit square,
    numbered ``k = per_axis * a + b`` with ``x`` from ``a`` and ``y`` from ``b``."""
    half = 1.0 / (2 * per_axis)
    return [[(2 * a + 1) * half, (2 * b + 1) * half]
            for a in range(per_axis) for b in range(per_axis)]


def _centre_literal(centres: Sequence[Sequence[float]]) -> Column:
    return F.array(*[F.struct(F.lit(i).alias("position"),
                              F.array(*[F.lit(float(v)) for v in c]).alias("vec"))
                     for i, c in enumerate(centres)])


def nearest(point: Column | str, centres: Sequence[Sequence[float]]) -> Column:
    """Struct ``(d2, position)`` of the nearest centre; ties go to the lowest position.

    With no centres the distance is infinite and the position null."""
    p = F.col(point) if isinstance(point, str) else point
    if not centres:
        return F.struct(F.lit(math.inf).alias("d2"), F.lit(None).cast("int").alias("position"))
    scored = F.transform(_centre_literal(centres), lambda c: F.struct(
        sq_dist(p, c["vec"]).alias("d2"), c["position"].alias("position")))
    return F.array_min(scored)


def assign_clusters(points: DataFrame, centres: Sequence[Sequence[float]],
                    point: str = "point") -> DataFrame:
    """Adds ``cluster`` (position of the nearest centre) and ``d2`` (its squared distance)."""
    near = nearest(point, centres)
    return points.withColumn("_near", near).select(
        *points.columns, F.col("_near.position").alias("cluster"),
        F.col("_near.d2").alias("d2"))


Means = dict[int, tuple[list[float], int]]   # mean and number of the points nearest to each centre


def nearest_means(points: DataFrame, centres: Sequence[Sequence[float]], point: str = "point",
                  weight: str | None = None, group: str | None = None) -> dict[object, Means]:
    """Mean and number of the points nearest to each centre, for every value of ``group``.

    At most one row per group and centre reaches the driver. Centres without points are missing."""
    w = F.col(weight) if weight else F.lit(1)
    key = F.col(group) if group else F.lit(0)
    assigned = points.select(key.alias("_g"), nearest(point, centres)["position"].alias("position"),
                             F.col(point).alias("_p"), w.cast("long").alias("_w"))
    sums = assigned.groupBy("_g", "position").agg(
        F.sum("_w").alias("n"),
        *[F.sum(F.get("_p", i) * F.col("_w")).alias(f"s{i}") for i in range(len(centres[0]))])
    out: dict[object, Means] = {}
    for r in sums.collect():
        mean = [r[f"s{i}"] / r["n"] for i in range(len(centres[0]))]
        out.setdefault(r["_g"], {})[r["position"]] = (mean, r["n"])
    return out


def lloyd_step(centres: list[list[float]], means: Means, tol: float = TOLERANCE
               ) -> tuple[list[list[float]], list[int] | None]:
    """The centres after one step, and how many points each has if that was the last step.

    If a centre got no points it is dropped and the others move (keeping their order) without a
    convergence test. Otherwise, when the summed squared movement is below ``tol``, the centres from
    before that move are kept."""
    moved = [means[i][0] for i in range(len(centres)) if i in means]
    if len(moved) == len(centres):
        distance = sum(sum((a - b) ** 2 for a, b in zip(m, c)) for m, c in zip(moved, centres))
        if distance < tol:
            return centres, [means[i][1] for i in range(len(centres))]
    return moved, None


def kmeans(points: DataFrame, init: Sequence[Sequence[float]], point: str = "point",
           weight: str | None = None, tol: float = TOLERANCE,
           max_iter: int = 1000) -> list[tuple[list[float], int]]:
    """Lloyd's k-means from the given starting centres; returns ``[(centre, n_points)]``.

    Each iteration assigns every point to its nearest centre (lowest position on ties) and moves
    each centre to the mean of its points (see ``lloyd_step``). ``weight`` names an optional count
    column for pre-aggregated points.
    """
    centres = [list(map(float, c)) for c in init]
    points = materialize(points.select(point, *([weight] if weight else [])))
    for _ in range(max_iter):
        if not centres:
            return []
        means = nearest_means(points, centres, point, weight).get(0, {})
        centres, counts = lloyd_step(centres, means, tol)
        if counts is not None:
            release(points)
            return list(zip(centres, counts))
    raise RuntimeError(f"k-means still moves after {max_iter} iterations")


def prune(fitted: Sequence[tuple[list[float], int]], min_coverage: int) -> list[tuple[int, list[float], int]]:
    """Centres covering at least ``min_coverage`` points, with their original positions."""
    return [(i, c, n) for i, (c, n) in enumerate(fitted) if n >= min_coverage]


def knee_from_counts(values: DataFrame, group: Sequence[str] = (), percentile: float = 0.99,
                     factor: float = 2.0) -> DataFrame:
    """Outlier threshold per group from distinct distances ``d2`` with counts ``w``.

    With the distances of a group sorted as ``d[0..n)``, the first ``i`` from
    ``max(1, floor(percentile * n))`` to ``n - 2`` with ``d[i+1] - d[i] > factor * (d[i] -
    d[i-1])`` sets the threshold ``d[i+1]``; there is none otherwise. Only the last copy of a
    repeated value can qualify, so per distinct value ``v`` (count ``w``, running count ``c``)
    the test is ``c - 1 >= i0`` and ``next - v > factor * (0 if w > 1 else v - prev)``.
    Returns the group columns, ``threshold`` and ``n_points``, one row per group that has one.
    """
    g = list(group)
    # Values are dealt out by range. A part's place in the order follows from the sums of the parts before it,
    # so no window has to hold a whole group.
    parts = materialize(values.select(*g, "d2", "w").repartitionByRange(*g, "d2").withColumn(
        "_part", F.spark_partition_id()), "distances")
    sums = parts.groupBy(*g, "_part").agg(F.sum("w").alias("_sum"), F.min("d2").alias("_low"), F.max("d2").alias("_high"))
    by_part = Window.partitionBy(*(g or [F.lit(0)])).orderBy("_part")  # one row per part
    everything = by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    places = sums.select(*g, "_part", F.sum("_sum").over(everything).alias("n"),
                         (F.sum("_sum").over(by_part) - F.col("_sum")).alias("_before"),
                         F.lag("_high").over(by_part).alias("_below"), F.lead("_low").over(by_part).alias("_above"))
    ordered = Window.partitionBy(*g, "_part").orderBy("d2")
    ranked = parts.join(places, [*g, "_part"]).select(
        *g, "d2", "w", "n", (F.sum("w").over(ordered) + F.col("_before")).alias("c"),
        F.coalesce(F.lag("d2").over(ordered), "_below").alias("prev"),
        F.coalesce(F.lead("d2").over(ordered), "_above").alias("next"))
    start = F.greatest(F.lit(1), F.floor(F.col("n") * F.lit(percentile)).cast("long"))
    left_gap = F.when(F.col("w") > 1, F.lit(0.0)).otherwise(F.col("d2") - F.col("prev"))
    knee = (F.col("c") - 1 >= start) & F.col("next").isNotNull() & \
        ((F.col("next") - F.col("d2")) > F.lit(factor) * left_gap)
    found = ranked.where(knee).groupBy(*g).agg(
        F.min("next").alias("threshold"), F.first("n").alias("n_points"))
    # Without groups the aggregate yields one row even when no value qualifies.
    return found.where(F.col("threshold").isNotNull())


def knee_threshold(scored: DataFrame, percentile: float = 0.99, factor: float = 2.0,
                   group: Sequence[str] = ()) -> DataFrame:
    """``knee_from_counts`` over the ``d2`` column of scored points (repeats counted)."""
    counts = scored.where(F.col("d2") < F.lit(math.inf)).groupBy(*group, "d2").agg(
        F.count("*").alias("w"))
    return knee_from_counts(counts, group, percentile, factor)


def flag_outliers(scored: DataFrame, threshold: float | None) -> DataFrame:
    """Points with ``d2`` at or beyond the threshold; none when there is no threshold."""
    if threshold is None:
        return scored.where(F.lit(False))
    return scored.where(F.col("d2") >= F.lit(float(threshold)))


def flag_outliers_by(scored: DataFrame, thresholds: DataFrame, group: Sequence[str]) -> DataFrame:
    """Points with ``d2`` at or beyond the threshold of their group (one row per group)."""
    joined = scored.join(thresholds.select(*group, "threshold"), list(group))
    return joined.where(F.col("d2") >= F.col("threshold")).drop("threshold")
