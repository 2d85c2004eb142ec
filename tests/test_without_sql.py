"""Jobs without reference SQL, checked against exact or brute-force versions."""

import numpy as np

from social_stream.plans import post_stats, vocabulary


def test_approx_engaged_users_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    exact = {(r.tick, r.post_id): r.engaged_users
             for r in post_stats.post_engaged_users(spark, root).collect()}
    approx = {(r.tick, r.post_id): r.engaged_users
              for r in post_stats.approx_engaged_users(spark, root).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def _lloyd(points, centres, tol=1e-5):
    while True:
        d2 = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        owner = d2.argmin(axis=1)
        used = [i for i in range(len(centres)) if (owner == i).any()]
        means = np.array([points[owner == i].mean(axis=0) for i in used])
        if len(used) < len(centres):
            centres = means
            continue
        if ((means - centres) ** 2).sum() < tol:
            return centres, np.bincount(owner, minlength=len(centres))
        centres = means


def test_kmeans_centres_match_brute_force(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    pts = np.array([(r.x, r.y) for r in vocabulary.text_features(spark, root).collect()])
    centres, counts = _lloyd(pts, np.array(vocabulary.FIXED_CENTRES))
    got = sorted(vocabulary.kmeans_centres(spark, root).collect(), key=lambda r: r.position)
    assert [r.n_points for r in got] == counts.tolist()
    assert np.allclose([(r.x, r.y) for r in got], centres, atol=1e-12)
    pruned = vocabulary.prune_clusters(spark, root).collect()
    assert sorted(r.position for r in pruned) == [i for i, n in enumerate(counts) if n >= 30]


def test_publish_parses_back(spark, data_dir):
    from pyspark.sql import functions as F

    from social_stream.operators import ingest
    from social_stream.plans import ingest as ingest_jobs
    from social_stream.sources.tables import read_table

    root = f"{data_dir}/sf0.001"
    records = ingest_jobs.publish_events(spark, root)
    for kind, table in ingest_jobs.EVENT_TABLE.items():
        topic = ingest_jobs.TOPIC[kind]
        parsed = ingest.PARSERS[kind](
            records.where(F.col("topic") == topic).select(F.col("value").alias("line")))
        assert parsed.where(F.col("reject_reason").isNotNull()).count() == 0
        back = ingest.valid(parsed).select(*ingest.FIELDS[kind])
        src = read_table(spark, root, table).select(*ingest.FIELDS[kind]).withColumn(
            "creation_date", F.date_trunc("second", "creation_date"))
        if kind == "post":
            src = src.withColumn("tags", F.coalesce("tags", F.array().cast("array<bigint>")))
            src = src.withColumn("image_file", F.when(F.col("image_file") != "",
                                                      F.col("image_file")))
        assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
