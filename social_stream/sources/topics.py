"""Event topics of a Kafka cluster, as the raw records that the parsers take."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPICS = ("posts", "comments", "likes")


def raw_records(rows: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source as ``topic, topic_partition, record_offset, record_key, payload,
    received_at``."""
    return rows.select("topic", F.col("partition").alias("topic_partition"), F.col("offset").alias("record_offset"),
                       F.col("key").cast("string").alias("record_key"), F.col("value").alias("payload"),
                       F.col("timestamp").alias("received_at"))


def read_topics(spark: SparkSession, servers: str, topics: Sequence[str] = TOPICS, stream: bool = False,
                **options: str) -> DataFrame:
    """All records of ``topics`` from the earliest offset on, once or as a stream.

    Needs the Kafka connector on the classpath. ``options`` are passed on to it and can change where reading
    starts (``startingOffsets``)."""
    reader = (spark.readStream if stream else spark.read).format("kafka").option(
        "kafka.bootstrap.servers", servers).option("subscribe", ",".join(topics)).option(
        "startingOffsets", "earliest")
    return raw_records(reader.options(**options).load())
