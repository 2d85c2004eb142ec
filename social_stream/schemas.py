"""Typed schemas of the event streams and static tables."""

from pyspark.sql.types import (ArrayType, BinaryType, DateType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


POST = _schema(
    ("post_id", LongType()), ("person_id", LongType()), ("creation_date", TimestampType()),
    ("image_file", StringType()), ("location_ip", StringType()), ("browser_used", StringType()),
    ("language", StringType()), ("content", StringType()), ("tags", ArrayType(LongType())),
    ("forum_id", LongType()), ("place_id", LongType()),
)
COMMENT = _schema(
    ("comment_id", LongType()), ("person_id", LongType()), ("creation_date", TimestampType()),
    ("location_ip", StringType()), ("browser_used", StringType()), ("content", StringType()),
    ("reply_to_post_id", LongType()), ("reply_to_comment_id", LongType()),
    ("place_id", LongType()),
)
LIKE = _schema(("person_id", LongType()), ("post_id", LongType()),
               ("creation_date", TimestampType()))

# Event streams as stored, with the instant each row reached the stream.
POST_EVENT = StructType(POST.fields + [StructField("received_at", TimestampType(), True)])
COMMENT_EVENT = StructType(COMMENT.fields + [StructField("received_at", TimestampType(), True)])
LIKE_EVENT = StructType(LIKE.fields + [StructField("received_at", TimestampType(), True)])

PERSON = _schema(
    ("person_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
    ("gender", StringType()), ("birthday", DateType()), ("creation_date", TimestampType()),
    ("location_ip", StringType()), ("browser_used", StringType()),
)
FORUM = _schema(("forum_id", LongType()), ("title", StringType()),
                ("creation_date", TimestampType()))
PLACE = _schema(("place_id", LongType()), ("name", StringType()), ("url", StringType()),
                ("place_type", StringType()))

# Raw records of a topic: one pipe-delimited payload per record.
FEED_RECORD = _schema(
    ("topic", StringType()), ("topic_partition", IntegerType()), ("record_offset", LongType()),
    ("record_key", StringType()), ("payload", BinaryType()), ("received_at", TimestampType()),
)

# Topic of each event kind, and the kind named in tagged outputs.
TOPICS = {"post": "posts", "comment": "comments", "like": "likes"}
EVENT_SCHEMAS = {"post": POST, "comment": COMMENT, "like": LIKE}
