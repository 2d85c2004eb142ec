from pyspark.sql import functions as F

from social_stream.operators import ingest
from social_stream.sources import files

# Made-up records in the topic format: a post, a comment, a reply, a like, and broken ones.
POST = "1|7|2012-02-02T02:45:14Z||10.0.0.1|Chrome|en|Hello there, world|[3, 8]|20|5"
COMMENT = "1|8|2012-02-02T02:50:00+02:00|10.0.0.2|Firefox|Nice post|1||5"
REPLY = "2|7|2012-02-02T02:55:00.123Z|10.0.0.1|Safari|Thanks|x|1|5"
LIKE = "9|1|2012-02-02T03:00:00.000Z"


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_valid_records(spark):
    post = ingest.valid(ingest.parse_posts(lines(spark, [POST]))).first()
    assert post.post_id == 1 and post.image_file is None and post.tags == [3, 8]
    assert post.creation_date.isoformat() == "2012-02-02T02:45:14"
    comments = ingest.valid(ingest.parse_comments(lines(spark, [COMMENT, REPLY]))).collect()
    by_id = {r.comment_id: r for r in comments}
    assert by_id[1].creation_date.isoformat() == "2012-02-02T00:50:00"
    assert by_id[1].reply_to_post_id == 1 and by_id[1].reply_to_comment_id is None
    assert by_id[2].reply_to_post_id is None and by_id[2].reply_to_comment_id == 1
    like = ingest.valid(ingest.parse_likes(lines(spark, [LIKE]))).first()
    assert (like.person_id, like.post_id) == (9, 1)


def test_rejections(spark):
    bad_posts = [POST.replace("|Chrome|", "|Lynx|"), POST.replace("1|7|", "-1|7|", 1),
                 POST.replace("2012-02-02T02:45:14Z", "2012-02-02"), "1|7|2012-02-02T02:45:14Z",
                 POST.replace("[3, 8]", "[3,8]"), POST.replace("10.0.0.1", "10.0.0.256"),
                 POST.replace("[3, 8]", "[]")]
    reasons = [r.reject_reason for r in ingest.parse_posts(lines(spark, bad_posts)).collect()]
    assert reasons == [None, "bad_id", "bad_time", "field_count", "bad_tags", "bad_ip", None]
    lynx = ingest.parse_comments(lines(spark, [COMMENT.replace("Firefox", "Lynx")])).first()
    assert lynx.reject_reason == "bad_browser"


def test_decode_invalid_bytes(spark):
    # Made-up payloads: one not valid UTF-8, one missing.
    records = spark.createDataFrame(
        [("likes", 0, 1, None, bytearray(b"\xff\xfe|1|x"), None),
         ("likes", 0, 2, None, None, None),
         ("likes", 0, 3, None, bytearray(LIKE.encode()), None)],
        "topic string, topic_partition int, record_offset long, record_key string, "
        "payload binary, received_at timestamp")
    got = {r.record_offset: r.reject_reason for r in ingest.parse_topic(records, "like").collect()}
    assert got == {1: "invalid_utf8", 2: "null_payload", 3: None}


def test_publish_round_trip(spark):
    posts = ingest.valid(ingest.parse_posts(lines(spark, [POST, POST.replace("[3, 8]", "")])))
    encoded = ingest.encode_events(posts, "post")
    back = ingest.valid(ingest.parse_posts(encoded.select(F.col("value").alias("line"))))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, posts.collect()))
    assert {r.key for r in encoded.collect()} == {"1"}


def test_event_file_line_numbers(spark, tmp_path):
    path = str(tmp_path / "likes")
    body = lines(spark, [LIKE, "9|x|2012-02-02T03:00:00Z", LIKE]).coalesce(1)
    files.write_event_file(body, path, "Person.id|Post.id|creationDate")
    parsed = files.read_event_file(spark, path, "like").collect()
    assert sorted((r.line_no, r.reject_reason) for r in parsed) == [
        (2, None), (3, "bad_id"), (4, None)]
