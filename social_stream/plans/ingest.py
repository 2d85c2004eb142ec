"""Typed ingest: raw topic records and event files to typed events, the static listings to
validated tables, typed events back to topic records, and the idempotent post upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from social_stream.operators import dedup, ingest
from social_stream.sources import files
from social_stream.sources.tables import read_table

TOPIC = {"post": "posts", "comment": "comments", "like": "likes"}
EVENT_TABLE = {"post": "post_events", "comment": "comment_events", "like": "like_events"}


def parsed_topic(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Records of one topic, read from the earliest offset, parsed with ``reject_reason``."""
    records = read_table(spark, root, "feed_records").where(F.col("topic") == TOPIC[kind])
    return ingest.parse_topic(records, kind)


def _typed(spark: SparkSession, root: str, kind: str) -> DataFrame:
    ok = ingest.valid(parsed_topic(spark, root, kind))
    return ok.select(*ingest.FIELDS[kind], "received_at")


def ingest_post_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid post records as typed posts, redeliveries included."""
    return _typed(spark, root, "post")


def ingest_comment_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid comment records as typed comments, redeliveries included."""
    return _typed(spark, root, "comment")


def ingest_like_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid like records as typed likes, redeliveries included."""
    return _typed(spark, root, "like")


def write_topic_ingest(spark: SparkSession, root: str, kind: str, out: str) -> None:
    """Write ``<out>/<kind>`` (typed rows) and ``<out>/<kind>_rejected`` (quarantine with
    topic, partition, offset and reason) from one parse."""
    parsed = parsed_topic(spark, root, kind).persist()
    ingest.valid(parsed).write.mode("overwrite").parquet(f"{out}/{kind}")
    ingest.rejected(parsed).select("topic", "topic_partition", "record_offset", "received_at",
                                   "reject_reason").write.mode("overwrite").parquet(
        f"{out}/{kind}_rejected")
    parsed.unpersist()


def ingest_persons(spark: SparkSession, root: str) -> DataFrame:
    """Valid people, the latest listing of each."""
    return ingest.latest_persons(read_table(spark, root, "persons"))


def person_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return ingest.rejected(ingest.validate_persons(read_table(spark, root, "persons")))


def ingest_forums(spark: SparkSession, root: str) -> DataFrame:
    """The latest listing of each forum."""
    return ingest.latest_forums(read_table(spark, root, "forums"))


def ingest_places(spark: SparkSession, root: str) -> DataFrame:
    """Places with a known place type."""
    return ingest.valid(ingest.validate_places(read_table(spark, root, "places")))


def place_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return ingest.rejected(ingest.validate_places(read_table(spark, root, "places")))


def encode_tables(posts: DataFrame, comments: DataFrame, likes: DataFrame) -> DataFrame:
    """All three event tables as topic records ``topic, key, value``."""
    return (ingest.encode_events(posts, "post")
            .unionByName(ingest.encode_events(comments, "comment"))
            .unionByName(ingest.encode_events(likes, "like")))


def publish_events(spark: SparkSession, root: str) -> DataFrame:
    """Every typed event row as a keyed pipe-delimited record of its topic."""
    return encode_tables(*[read_table(spark, root, EVENT_TABLE[k]) for k in ("post", "comment",
                                                                          "like")])


def write_to_topics(records: DataFrame, servers: str) -> None:
    """Publish ``topic, key, value`` records to Kafka (needs the Kafka connector on the
    classpath)."""
    (records.selectExpr("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).save())


def load_event_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Parse one folder of event files per kind (``post``, ``comment``, ``like``):
    ``kind, event_id, person_id, creation_date`` for every valid line."""
    out = None
    for kind, path in paths.items():
        typed = ingest.valid(files.read_event_file(spark, path, kind)).select(
            F.lit(kind).alias("kind"), F.col(ingest.KEY_FIELD[kind]).alias("event_id"),
            "person_id", "creation_date")
        out = typed if out is None else out.unionByName(typed)
    return out


def event_file_quarantine(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rejected lines of the event files with file, line number and reason."""
    out = None
    for kind, path in paths.items():
        bad = ingest.rejected(files.read_event_file(spark, path, kind)).select(
            F.lit(kind).alias("kind"), "file", "line_no", "reject_reason")
        out = bad if out is None else out.unionByName(bad)
    return out


MERGED_POST_COLUMNS = ["post_id", "person_id", "creation_date", "content", "forum_id",
                       "received_at"]


def merge_posts(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: one row per post_id over both inputs, the earliest arrival winning, then the
    smallest content. Merging the same rows again changes nothing."""
    both = current.select(*MERGED_POST_COLUMNS).unionByName(incoming.select(*MERGED_POST_COLUMNS))
    return dedup.keep_first(both, ["post_id"], ["received_at", "content"])


def merge_ingested_posts(spark: SparkSession, root: str) -> DataFrame:
    """The posts table with the newly ingested post records merged in."""
    return merge_posts(read_table(spark, root, "post_events"), ingest_post_events(spark, root))


def upsert_posts(spark: SparkSession, table: str, incoming: DataFrame) -> str:
    """Merge ``incoming`` into the versioned posts table under ``table`` and return the folder
    of the new version. Each version is a complete table in ``<table>/v=<n>``; a reader takes
    the highest. The previous version is never rewritten, so a failed run leaves it intact."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    if fs.exists(jvm_path):
        for status in fs.listStatus(jvm_path):
            name = status.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit() and fs.exists(
                    spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                        status.getPath(), "_SUCCESS")):
                versions.append(int(name[2:]))
    if versions:
        current = spark.read.parquet(f"{table}/v={max(versions)}")
        merged = merge_posts(current, incoming)
    else:
        merged = dedup.keep_first(incoming.select(*MERGED_POST_COLUMNS), ["post_id"],
                                  ["received_at", "content"])
    target = f"{table}/v={max(versions, default=0) + 1}"
    merged.write.mode("errorifexists").parquet(target)
    return target
