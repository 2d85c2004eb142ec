"""Typed ingest of raw event records and static listings.

Each parser takes a DataFrame with a ``line`` text column (plus any columns to carry along) and
returns the typed fields and ``reject_reason``: null for a valid record, otherwise the first rule
the record breaks. ``valid`` and ``rejected`` split the result; rejected rows keep their carried
columns (topic, partition and offset, or file and line) for the quarantine table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from social_stream.functions import parsing as p
from social_stream.operators import dedup

POST_FIELDS = ("post_id", "person_id", "creation_date", "image_file", "location_ip",
               "browser_used", "language", "content", "tags", "forum_id", "place_id")
COMMENT_FIELDS = ("comment_id", "person_id", "creation_date", "location_ip", "browser_used",
                  "content", "reply_to_post_id", "reply_to_comment_id", "place_id")
LIKE_FIELDS = ("person_id", "post_id", "creation_date")
FIELDS = {"post": POST_FIELDS, "comment": COMMENT_FIELDS, "like": LIKE_FIELDS}
KEY_FIELD = {"post": "post_id", "comment": "comment_id", "like": "post_id"}


def decode_records(records: DataFrame) -> DataFrame:
    """Raw topic records to text lines: adds ``line`` and ``decode_reason``.

    A null payload and one that is not valid UTF-8 get a reason and a null line."""
    text = F.col("payload").cast("string")
    reason = (F.when(F.col("payload").isNull(), F.lit("null_payload"))
              .when(~F.is_valid_utf8(text), F.lit("invalid_utf8")))
    return records.withColumn("decode_reason", reason).withColumn(
        "line", F.when(reason.isNull(), text))


def _first_reason(checks: Sequence[tuple[Column, str]]) -> Column:
    expr = None
    for broken, reason in checks:
        expr = F.when(broken, F.lit(reason)) if expr is None else expr.when(broken, F.lit(reason))
    return expr


def _parse(df: DataFrame, kind: str, typed: dict[str, Column],
           checks: Sequence[tuple[Column, str]], carry: Sequence[str]) -> DataFrame:
    n = len(FIELDS[kind])
    with_fields = df.withColumn("_f", p.fields("line"))
    prior = F.col("decode_reason") if "decode_reason" in df.columns else F.lit(None).cast("string")
    reason = F.coalesce(prior, _first_reason(
        [(F.col("line").isNull(), "null_line"), (F.size("_f") != n, "field_count"), *checks]))
    return with_fields.select(*carry, *[typed[c].alias(c) for c in FIELDS[kind]],
                              reason.alias("reject_reason"))


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i)


def parse_posts(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Post records: 11 fields; ids, time and IP are checked, tags parsed, any browser text."""
    typed = {
        "post_id": p.as_id(_field(0)), "person_id": p.as_id(_field(1)),
        "creation_date": p.event_time(_field(2)), "image_file": p.empty_as_null(_field(3)),
        "location_ip": _field(4), "browser_used": _field(5), "language": _field(6),
        "content": _field(7), "tags": p.id_list(_field(8)), "forum_id": p.as_id(_field(9)),
        "place_id": p.as_id(_field(10)),
    }
    checks = [
        (typed["post_id"].isNull() | typed["person_id"].isNull() | typed["forum_id"].isNull()
         | typed["place_id"].isNull(), "bad_id"),
        (typed["creation_date"].isNull(), "bad_time"),
        (~p.is_ipv4(_field(4)), "bad_ip"),
        (typed["tags"].isNull(), "bad_tags"),
    ]
    return _parse(lines, "post", typed, checks, carry)


def parse_comments(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Comment records: 9 fields; the browser must be a known one; a bad parent is absent."""
    typed = {
        "comment_id": p.as_id(_field(0)), "person_id": p.as_id(_field(1)),
        "creation_date": p.event_time(_field(2)), "location_ip": _field(3),
        "browser_used": _field(4), "content": _field(5),
        "reply_to_post_id": p.optional_id(_field(6)),
        "reply_to_comment_id": p.optional_id(_field(7)), "place_id": p.as_id(_field(8)),
    }
    checks = [
        (typed["comment_id"].isNull() | typed["person_id"].isNull()
         | typed["place_id"].isNull(), "bad_id"),
        (typed["creation_date"].isNull(), "bad_time"),
        (~p.is_ipv4(_field(3)), "bad_ip"),
        (~p.in_domain(_field(4), p.BROWSERS), "bad_browser"),
    ]
    return _parse(lines, "comment", typed, checks, carry)


def parse_likes(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Like records: person, post and time."""
    typed = {"person_id": p.as_id(_field(0)), "post_id": p.as_id(_field(1)),
             "creation_date": p.event_time(_field(2))}
    checks = [(typed["person_id"].isNull() | typed["post_id"].isNull(), "bad_id"),
              (typed["creation_date"].isNull(), "bad_time")]
    return _parse(lines, "like", typed, checks, carry)


PARSERS = {"post": parse_posts, "comment": parse_comments, "like": parse_likes}


def valid(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNotNull())


def parse_topic(records: DataFrame, kind: str) -> DataFrame:
    """Parse the decoded records of one kind, carrying topic, partition, offset and arrival."""
    carry = ["topic", "topic_partition", "record_offset", "received_at"]
    return PARSERS[kind](decode_records(records), carry)


def validate_persons(persons: DataFrame) -> DataFrame:
    """People with ``reject_reason``: gender, birthday, IP and browser are checked."""
    birthday = p.as_date("birthday")
    reason = _first_reason([
        (~p.in_domain("gender", p.GENDERS), "bad_gender"),
        (birthday.isNull(), "bad_birthday"),
        (~p.is_ipv4("location_ip"), "bad_ip"),
        (~p.in_domain("browser_used", p.BROWSERS), "bad_browser"),
    ])
    return persons.withColumn("birthday", birthday).withColumn("reject_reason", reason)


def latest_persons(persons: DataFrame) -> DataFrame:
    """Valid people, the latest listing (greatest ``file_line``) of each."""
    kept = valid(validate_persons(persons))
    return dedup.latest_listing(kept, "person_id").drop("file_line")


def latest_forums(forums: DataFrame) -> DataFrame:
    """The latest listing of each forum; its title is kept as written."""
    return dedup.latest_listing(forums, "forum_id").drop("file_line")


def validate_places(places: DataFrame) -> DataFrame:
    reason = F.when(~p.in_domain("place_type", p.PLACE_TYPES), F.lit("bad_place_type"))
    return places.withColumn("reject_reason", reason)


def encode_events(events: DataFrame, kind: str) -> DataFrame:
    """Typed events as topic records ``topic, key, value``: fields joined with ``|`` in record
    order, nulls as empty text, times as RFC 3339 UTC, tags as ``[1, 2]``."""
    topic = {"post": "posts", "comment": "comments", "like": "likes"}[kind]

    def text(name: str) -> Column:
        c = F.col(name)
        if name == "creation_date":
            out = p.rfc3339_utc(c)
        elif name == "tags":
            out = p.id_list_text(c)
        else:
            out = c.cast("string")
        return F.coalesce(out, F.lit(""))

    value = F.concat_ws("|", *[text(c) for c in FIELDS[kind]])
    return events.select(F.lit(topic).alias("topic"),
                         F.col(KEY_FIELD[kind]).cast("string").alias("key"),
                         value.alias("value"))
