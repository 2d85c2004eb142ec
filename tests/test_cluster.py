import math
import random

import pytest

from social_stream.operators import cluster
from social_stream.plans import vocabulary

BASE = [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (1.0, 1.0), (5.0, 5.0), (5.0, 6.0), (6.0, 5.0),
        (6.0, 6.0)]


def points(spark, pts):
    return spark.createDataFrame([(i, [x, y]) for i, (x, y) in enumerate(pts)],
                                 "id int, point array<double>")


def test_assign(spark):
    got = cluster.assign_clusters(points(spark, BASE), [[0.5, 0.5], [5.5, 5.5]]).collect()
    assert [r.cluster for r in sorted(got, key=lambda r: r.id)] == [0, 0, 0, 0, 1, 1, 1, 1]


def test_kmeans_and_pruning(spark):
    fitted = cluster.kmeans(points(spark, BASE), [[0.0, 0.0], [1.0, 1.0]])
    assert [c for c, _ in fitted] == [[0.5, 0.5], [5.5, 5.5]]
    assert len(cluster.prune(fitted, 4)) == 2
    assert cluster.prune(fitted, 5) == []


def test_knee_threshold(spark):
    scored = cluster.assign_clusters(points(spark, BASE + [(7.5, 7.5), (-10.0, -2.0)]),
                                     [[0.5, 0.5], [5.5, 5.5]])
    row = cluster.knee_threshold(scored, 0.8).first()
    assert row.threshold == pytest.approx(116.5)
    flagged = cluster.flag_outliers(scored, row.threshold).collect()
    assert [(r.point[0], r.point[1]) for r in flagged] == [(-10.0, -2.0)]


def test_knee_none_when_equal(spark):
    scored = spark.createDataFrame([(float(1),)] * 50, "d2 double")
    assert cluster.knee_threshold(scored, 0.5).count() == 0


@pytest.mark.parametrize("grouped", [False, True])
def test_knee_over_many_parts(spark, grouped):
    rng = random.Random(3)
    values = [(g, round(rng.random() ** 4 * 90, 1)) for g in range(3) for _ in range(300)]
    scored = spark.createDataFrame(values, "g int, d2 double")

    def knee(d):
        d = sorted(d)
        for i in range(max(1, math.floor(0.9 * len(d))), len(d) - 1):
            if d[i + 1] - d[i] > 2 * (d[i] - d[i - 1]):
                return d[i + 1], len(d)
    got = cluster.knee_threshold(scored, 0.9, group=["g"] if grouped else []).collect()
    if grouped:
        assert {r.g: (r.threshold, r.n_points) for r in got} == {
            k: knee([d for g, d in values if g == k]) for k in range(3)}
    else:
        assert [tuple(r) for r in got] == [knee([d for _, d in values])]


def test_no_centres_no_outliers(spark):
    scored = cluster.assign_clusters(points(spark, BASE), [])
    assert scored.first().d2 == math.inf
    assert cluster.knee_threshold(scored).count() == 0


def test_text_features(spark):
    texts = ["hello", "", "Hello, world!", "a b c d", "spam spam spam spam",
             "don't re-use 42 it.Now", "Été été ÉTÉ",
             "\u039f\u0394\u039f\u03a3 \u03bf\u03b4\u03bf\u03c2"]
    posts = spark.createDataFrame([(i, 1, None, t) for i, t in enumerate(texts)],
                                  "post_id long, person_id long, creation_date timestamp, "
                                  "content string")
    got = {r.post_id: (r.unique_words, r.unique_bigrams)
           for r in cluster.text_features(posts).collect()}
    assert got == {2: (2, 0), 3: (4, 2), 4: (1, 1), 5: (4, 2), 6: (1, 1), 7: (1, 0)}


def test_outliers_are_flagged_without_reading_the_texts_again(spark, data_dir):
    flagged = vocabulary.flag_outliers(spark, f"{data_dir}/sf0.001")
    assert not [path for path in flagged.inputFiles() if "post_events" in path]
