"""Streaming unusual activity: every 12-hour period, once complete, refits the vocabulary clusters and
reports the authors of that period's outlier posts.

The tables under ``store`` hold the results (``clusters``, ``authors``) and the model that the next fit starts
from: the centres and the histogram of all history, at most 4,225 cells. A micro-batch reads these, the
posts of periods still open and the ids of posts already counted, so it costs the same however long the
history is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from social_stream.operators import cluster, dedup, quality, refits
from social_stream.streaming.batches import BatchStore

DELAY = 300
POINT_SCHEMA = "post_id long, person_id long, tick long, ix int, iy int"
AUTHOR_SCHEMA = "tick long, person_id long"


def close_periods(store: BatchStore, arrived: DataFrame, complete: int, rules: refits.Rules) -> None:
    """Write clusters and authors of the periods that end by ``complete`` (microseconds)."""
    spark = store.spark
    arrived = arrived.where("post_id is not null")
    ids = store.write("posts", arrived.select("post_id").distinct().join(
        store.earlier("posts", "post_id long"), "post_id", "left_anti"))
    # Texts are read once; all that follows works on their grid points.
    new = dedup.distinct_posts(arrived.join(ids, "post_id", "left_semi"))
    points = store.previous("waiting", POINT_SCHEMA).unionByName(
        store.write("points", refits.grid_points(cluster.text_features(new), rules.step)))
    ended = F.col("tick") <= complete // (rules.step * 1_000_000) * rules.step
    store.write("waiting", points.where(~ended))
    points = store.write("closed", points.where(ended))

    before = store.previous("histogram", refits.CELL_SCHEMA)
    histogram = store.write("histograms", refits.running_histogram(
        before.unionByName(refits.cell_counts(points))))
    latest = histogram.agg(F.max("tick")).first()[0]
    store.write("histogram", histogram.where(F.col("tick") == latest).coalesce(1))
    seen = before.agg(F.max("tick")).first()[0]
    model = store.previous("model", refits.CENTRE_SCHEMA)
    stored = [[r.x, r.y] for r in model.orderBy("position").collect()]
    fits = refits.fit_periods(histogram if seen is None else histogram.where(F.col("tick") > seen), stored, rules)
    store.write("model", refits.centre_rows(spark, fits[-1:]) if fits else model)
    store.write("clusters", refits.centre_rows(spark, fits))
    store.write("authors", refits.outlier_authors(points, histogram, fits, rules))


def unusual_stream(posts: DataFrame, store: str, checkpoint: str, rules: refits.Rules = refits.Rules(),
                   delay: int = DELAY, trigger: dict | None = None) -> StreamingQuery:
    """Write ``<store>/authors`` (``AUTHOR_SCHEMA``) and ``<store>/clusters`` (``refits.CENTRE_SCHEMA``).

    ``posts`` must come in order of arrival. A period is complete once posts arrive ``delay`` seconds after
    its end; the times at which they say they were written don't matter. Rows without an id only tell that
    the stream has got so far."""
    on_time = quality.on_time(posts, delay).select("post_id", "person_id", "creation_date", "content",
                                                   "received_at")
    spark = posts.sparkSession
    made: set[str] = set()

    def run(batch: DataFrame, batch_id: int) -> None:
        tables = BatchStore(spark, store, batch_id, made)
        arrived = tables.write("arrived", batch)
        complete = tables.complete_until(arrived.select(
            F.lit("post").alias("kind"), F.unix_micros("received_at").alias("received_at")), ["post"], delay)
        if complete is not None:
            close_periods(tables, arrived, complete, rules)
        tables.forget("arrived", "points", "closed", "histograms", "histogram", "model", "waiting", "progress")

    writer = on_time.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
