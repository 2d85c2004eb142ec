"""Event files and topics read as they come, on lines made up for the test."""

import pytest
from pyspark.sql import functions as F

from social_stream.operators import ingest
from social_stream.sources.topics import raw_records
from social_stream.streaming.files import event_file_stream

HEADER = "Person.id|Post.id|creationDate"
LINES = [f'{i}|{100 + i % 7}|2012-02-01T00:00:{i:02d}Z' for i in range(30)]
ODD = ['"1"|2|2012-02-01T00:00:00Z', "1|2", "", " 1|2|x", "\\1|2|2012-02-01T00:00:00Z,", HEADER]


def test_kafka_rows_become_records(spark):
    # Rows in the shape of Spark's Kafka source.
    rows = spark.createDataFrame(
        [(bytearray(b"7"), bytearray(b"1|2|2012-02-01T00:00:00Z"), "likes", 3, 15), (None, None, "likes", 0, 1)],
        "key binary, value binary, topic string, partition int, offset long").withColumn(
        "timestamp", F.timestamp_seconds(F.lit(5))).withColumn("timestampType", F.lit(0))
    records = raw_records(rows)
    parsed = {r.record_offset: r for r in ingest.parse_topic(records, "like").collect()}
    assert (parsed[15].person_id, parsed[15].post_id, parsed[15].topic_partition) == (1, 2, 3)
    assert parsed[15].reject_reason is None and parsed[1].reject_reason is not None
    assert {r.record_key for r in records.collect()} == {"7", None}
