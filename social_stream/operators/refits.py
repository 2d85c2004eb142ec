"""Clusters that are refitted after every period, on all history, from the centres of the last fit.

Both vocabulary features are counts capped at 64 and divided by 64, so every point lies on a 65 x 65 grid,
and the whole history of a period is a histogram of at most 4,225 cells. A stored model is that histogram
and the centres. Fits that go on from it cost the same however long the history behind it is.

Each Lloyd step is one Spark aggregation. It covers the next periods too: as long as a period leaves the
centres as they are, its fit is done with the same aggregation, so a quiet time takes one job, not one for
every period.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from social_stream.functions.timeutil import epoch_second, first_tick
from social_stream.functions.vectors import sq_dist
from social_stream.operators import cluster

CELL_SCHEMA = "tick long, ix int, iy int, n long"
CENTRE_SCHEMA = "tick long, position int, x double, y double, n_points long, n_history long"


@dataclass(frozen=True)
class Rules:
    clusters: int = 10          # centres per fit, before small ones go
    min_coverage: int = 30      # a centre nearest to fewer points goes
    min_points: int = 2000      # no fit until the history holds more points than this
    percentile: float = 0.99    # outliers are looked for from this rank of the distances upward
    step: int = 43200           # seconds per period
    together: int = 16          # periods that one aggregation covers

    def start(self, stored: Sequence[Sequence[float]]) -> list[list[float]]:
        """The stored centres, topped up by fixed points on the diagonal."""
        return [*map(list, stored), *[[(3 * j + 2) / 32] * 2 for j in range(len(stored), self.clusters)]]


class Fit(NamedTuple):
    tick: int
    centres: list[list[float]]
    n_points: list[int]
    n_history: int


def grid_points(features: DataFrame, step: int = 43200) -> DataFrame:
    """``post_id, person_id, tick, ix, iy``: the period and grid cell of every row of ``text_features``."""
    cap = F.lit(cluster.CAP)
    return features.select(
        "post_id", "person_id", first_tick(epoch_second("creation_date"), step).alias("tick"),
        F.least("unique_words", cap).cast("int").alias("ix"),
        F.least("unique_bigrams", cap).cast("int").alias("iy"))


def cell_counts(points: DataFrame) -> DataFrame:
    return points.groupBy("tick", "ix", "iy").agg(F.count("*").alias("n"))


def running_histogram(cells: DataFrame) -> DataFrame:
    """For every tick of ``cells`` (tick, ix, iy, n): the points per cell of all periods up to it."""
    spark = cells.sparkSession
    ticks = sorted(r.tick for r in cells.select("tick").distinct().collect())  # one per period
    order = spark.createDataFrame(list(enumerate(ticks)), "at int, tick long")
    cell = Window.partitionBy("ix", "iy").orderBy("at")
    running = cells.join(F.broadcast(order), "tick").select(
        "ix", "iy", "at", F.sum("n").over(cell).alias("n"), F.lead("at").over(cell).alias("next"))
    # A count holds until the cell gains points again.
    held = F.sequence("at", F.coalesce("next", F.lit(len(ticks))) - 1)
    return running.select("ix", "iy", "n", F.explode(held).alias("at")).join(
        F.broadcast(order), "at").select("tick", "ix", "iy", "n")


def _with_points(histogram: DataFrame) -> DataFrame:
    return histogram.withColumn("point", F.array(*[F.col(c) / F.lit(float(cluster.CAP)) for c in ("ix", "iy")]))


def fit_periods(histogram: DataFrame, stored: Sequence[Sequence[float]] = (), rules: Rules = Rules(),
                max_iter: int = 1000) -> list[Fit]:
    """The fit of every tick of a running histogram, in order, each from the centres left by the last.

    ``stored`` are the centres left before the first tick. Centres nearest to fewer than ``min_coverage``
    points are removed after a fit, without refitting. Ticks with too little history have no fit."""
    points = _with_points(histogram)
    history = {r.tick: r.n for r in histogram.groupBy("tick").agg(F.sum("n").alias("n")).collect()}
    ticks = sorted(t for t, n in history.items() if n > rules.min_points)
    centres, fits, steps = rules.start(stored), [], 0
    while len(fits) < len(ticks):
        ahead = ticks[len(fits):len(fits) + rules.together]
        means = cluster.nearest_means(points.where(F.col("tick").between(ahead[0], ahead[-1])), centres,
                                      weight="n", group="tick")
        for tick in ahead:
            following, counts = cluster.lloyd_step(centres, means[tick])
            if counts is None:
                steps += 1
                if steps > max_iter:
                    raise RuntimeError(f"k-means still moves after {max_iter} iterations")
            else:
                steps = 0
                kept = [(c, n) for c, n in zip(centres, counts) if n >= rules.min_coverage]
                fits.append(Fit(tick, [c for c, _ in kept], [n for _, n in kept], history[tick]))
                following = rules.start(fits[-1].centres)
            if following != centres:  # what follows needs another aggregation
                centres = following
                break
    return fits


def centre_rows(spark: SparkSession, fits: Sequence[Fit]) -> DataFrame:
    """One row per tick and remaining centre (``CENTRE_SCHEMA``)."""
    return spark.createDataFrame([
        (f.tick, i, c[0], c[1], n, f.n_history)
        for f in fits for i, (c, n) in enumerate(zip(f.centres, f.n_points))], CENTRE_SCHEMA)


def outlier_cells(histogram: DataFrame, fits: Sequence[Fit], rules: Rules = Rules()) -> DataFrame:
    """``tick, ix, iy``: cells at or beyond the knee of all distances to that tick's centres."""
    models = histogram.sparkSession.createDataFrame(
        [(f.tick, f.centres) for f in fits if f.centres], "tick long, centres array<array<double>>")
    distance = F.array_min(F.transform("centres", lambda c: sq_dist(F.col("point"), c)))
    scored = _with_points(histogram).join(F.broadcast(models), "tick").withColumn("d2", distance)
    counts = scored.groupBy("tick", "d2").agg(F.sum("n").alias("w"))
    thresholds = cluster.knee_from_counts(counts, ["tick"], rules.percentile)
    return cluster.flag_outliers_by(scored, thresholds, ["tick"]).select("tick", "ix", "iy")


def outlier_authors(points: DataFrame, histogram: DataFrame, fits: Sequence[Fit], rules: Rules = Rules()
                    ) -> DataFrame:
    """``tick, person_id``: who wrote one of the period's posts that lie far from every centre."""
    cells = outlier_cells(histogram, fits, rules)
    return points.join(cells, ["tick", "ix", "iy"], "left_semi").select("tick", "person_id").distinct()
