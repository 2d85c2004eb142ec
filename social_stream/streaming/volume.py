"""Streaming counts of on-time and late events per stream and hour.

No watermark drops anything here: a late row still updates its hour's late count. The state is
one row per (stream, hour), bounded by the time span rather than by the events, and every
micro-batch rewrites the whole result table, so a rerun after a failure converges to the same
table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from social_stream.functions.timeutil import epoch_second, first_tick

DELAY = 300
STEP = 3600


def tagged(posts: DataFrame, comments: DataFrame, likes: DataFrame) -> DataFrame:
    cols = ["creation_date", "received_at"]
    return (posts.select(F.lit("post").alias("kind"), *cols)
            .unionByName(comments.select(F.lit("comment").alias("kind"), *cols))
            .unionByName(likes.select(F.lit("like").alias("kind"), *cols)))


def volume(events: DataFrame, step: int = STEP, delay: int = DELAY) -> DataFrame:
    """``kind, tick, on_time, late`` (tick in epoch seconds) for tagged event rows."""
    on_time = F.col("received_at") <= F.col("creation_date") + F.expr(f"INTERVAL {delay} SECONDS")
    return events.groupBy("kind", first_tick(epoch_second("creation_date"), step).alias("tick")) \
        .agg(F.count_if(on_time).alias("on_time"), F.count_if(~on_time).alias("late"))


def volume_stream(events: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
                  ) -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = (volume(events).writeStream.outputMode("complete").foreachBatch(run)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
