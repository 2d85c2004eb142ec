"""Periodic refits, in batch and as a stream, against a plain version."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from social_stream.operators import cluster, refits
from social_stream.plans import vocabulary
from social_stream.sources.tables import read_table
from social_stream.streaming.unusual import AUTHOR_SCHEMA, unusual_stream

DAY = 86_400
RULES = refits.Rules(clusters=4, min_coverage=5, min_points=60, percentile=0.9, together=3)


def plain_fits(points, rules):
    """Fits of single points, all history anew each time; ``points`` are (tick, x, y)."""
    points, centres, result = np.array(points, float), np.zeros((0, 2)), {}
    for tick in np.unique(points[:, 0]):
        history = points[points[:, 0] <= tick][:, 1:]
        if len(history) <= rules.min_points:
            continue
        centres = np.array(rules.start(centres))
        while True:
            owner = ((history[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
            used = [i for i in range(len(centres)) if (owner == i).any()]
            means = np.array([history[owner == i].mean(axis=0) for i in used])
            if len(used) == len(centres) and ((means - centres) ** 2).sum() < cluster.TOLERANCE:
                break
            centres = means
        counts = np.bincount(owner)
        centres = centres[counts >= rules.min_coverage]
        result[int(tick)] = (centres, counts[counts >= rules.min_coverage].tolist())
    return result


def same_fits(rows, expected):
    found = {}
    for r in sorted(rows, key=lambda r: (r.tick, r.position)):
        found.setdefault(r.tick, []).append((r.x, r.y, r.n_points))
    assert found.keys() == {t for t, (c, _) in expected.items() if len(c)}
    for tick, fitted in found.items():
        centres, counts = expected[tick]
        assert [f[2] for f in fitted] == counts
        assert np.allclose([f[:2] for f in fitted], centres, atol=1e-9)


@pytest.fixture(scope="module")
def posts(spark):
    """Made-up posts of ten days with two usual lengths and some odd ones, in order of arrival."""
    rng = random.Random(2)
    rows = []
    for i in range(400):
        at = rng.randrange(10 * DAY)
        size = rng.choice([4, 5, 6, 30, 31, 33]) if rng.random() < 0.97 else 60
        rows.append((i, i % 23, at, " ".join(rng.choice("abcdefgh") * (1 + rng.randrange(9)) for _ in range(size)),
                     at + rng.randrange(300)))
    rows += [(i, 99, at + 100, "another text altogether", arrived + 150) for i, _, at, _, arrived in rows[:40]]
    rows.append((7000, 1, 400 * DAY, "a post dated far in the future", 2 * DAY))
    rows.append((7001, 1, 3 * DAY, "a post that comes late", 4 * DAY))
    rows.sort(key=lambda r: r[4])
    table = spark.createDataFrame(rows, "post_id long, person_id long, t long, content string, r long")
    return table.select("post_id", "person_id", F.timestamp_seconds("t").alias("creation_date"), "content",
                        F.timestamp_seconds("r").alias("received_at"))


def start(spark, posts, folder, files):
    end = 12 * DAY
    rows = posts.orderBy("received_at").collect()
    for i in range(files):
        part = rows[i * len(rows) // files:(i + 1) * len(rows) // files]
        if i == files - 1:
            part.append((None, None, *[spark.sql(f"select timestamp_seconds({end})").first()[0]], None,
                         spark.sql(f"select timestamp_seconds({end})").first()[0]))
        spark.createDataFrame(part, posts.schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    stream = spark.readStream.schema(posts.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
    return unusual_stream(stream, f"{folder}/store", f"{folder}/checkpoint", RULES, trigger={"availableNow": True})


def test_stored_clusters_of_all_posts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    features = vocabulary.text_features(spark, root)
    ticks = refits.grid_points(features).select("post_id", "tick")
    rows = [(r.tick, r.x, r.y) for r in features.join(ticks, "post_id").collect()]
    got = vocabulary.cluster_history(spark, root).withColumn("tick", F.unix_seconds("tick")).collect()
    same_fits(got, plain_fits(rows, refits.Rules()))
    assert len(got) > 10 and vocabulary.unusual_activity(spark, root).count() > 0
    assert read_table(spark, root, "post_events").count() > len(rows)
