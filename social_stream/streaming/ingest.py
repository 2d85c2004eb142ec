"""Continuous typed ingest of the raw topics, exactly once across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from social_stream.operators import ingest
from social_stream.streaming.batches import write_batch

TOPICS = {"post": "posts", "comment": "comments", "like": "likes"}


def typed_batches(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
                  ) -> StreamingQuery:
    """Parse each micro-batch of raw records into ``<out>/<kind>`` tables, the rejected ones
    into ``<out>/rejected``, and a tagged union into ``<out>/events``.

    Progress is checkpointed and each batch rewrites only its own folders, so a restart neither
    loses nor duplicates a record."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        tagged = None
        for kind, topic in TOPICS.items():
            parsed = ingest.parse_topic(batch.where(F.col("topic") == topic), kind)
            good = ingest.valid(parsed)
            write_batch(good.drop("decode_reason", "line"), f"{out}/{kind}", batch_id)
            write_batch(ingest.rejected(parsed).select(
                "topic", "topic_partition", "record_offset", "received_at", "reject_reason"),
                f"{out}/rejected_{kind}", batch_id)
            rows = good.select("topic", "topic_partition", "record_offset",
                               F.lit(kind).alias("kind"),
                               F.col(ingest.KEY_FIELD[kind]).alias("event_id"),
                               "person_id", "creation_date", "received_at")
            tagged = rows if tagged is None else tagged.unionByName(rows)
        write_batch(tagged, f"{out}/events", batch_id)
        batch.unpersist()

    writer = records.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
