"""Pipe-delimited files of people, forums, places, memberships and friendships.

Each file has a header line that is never read; fields count by position. Fields that hold a pipe, a
quote or a line break are quoted, with quotes doubled. Because of such line breaks a file is read by
one task, so large tables should come as several files, whose names give the order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from social_stream.functions import parsing as p
from social_stream.operators import dedup, ingest

COLUMNS = {
    "persons": ["person_id", "first_name", "last_name", "gender", "birthday", "creation_date",
                "location_ip", "browser_used"],
    "forums": ["forum_id", "title", "creation_date"],
    "places": ["place_id", "name", "url", "place_type"],
    "forum_members": ["forum_id", "person_id", "join_date"],
    "person_knows": ["person_id", "friend_id", "creation_date"],
}


def _exact_time(text: str) -> Column:
    fraction = F.rpad(F.substring(F.regexp_extract(text, r"\.([0-9]+)", 1), 1, 6), 6, "0")
    return F.timestamp_micros(F.unix_micros(p.event_time(text)) + fraction.cast("long"))


def read_delimited(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The rows of a table whose ids and times are valid, typed, with their place in the files.

    Rows with too few or too many fields are dropped. Empty fields are null."""
    names = COLUMNS[table]
    schema = ", ".join(f"{name} string" for name in [*names, "_malformed"])
    rows = spark.read.schema(schema).csv(
        path, sep="|", header=True, quote='"', escape='"', multiLine=True, enforceSchema=True,
        columnNameOfCorruptRecord="_malformed", maxCharsPerColumn=-1)
    ids = [name for name in names if name.endswith("_id")]
    times = [name for name in names if name.endswith("_date")]
    typed = rows.where("_malformed is null").select(
        *[p.as_id(n).alias(n) if n in ids else _exact_time(n).alias(n) if n in times else F.col(n)
          for n in names],
        F.struct(F.col("_metadata.file_path").alias("file"),
                 F.monotonically_increasing_id().alias("row")).alias("file_line"))
    return typed.dropna(subset=[*ids, *times])


def load_static_files(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """The five typed tables from the files that ``paths`` names by table.

    Of several valid rows of an id the last one stays. Edges count once, and only if their first id
    is a loaded forum or person."""
    raw = {table: read_delimited(spark, paths[table], table) for table in COLUMNS}
    persons = ingest.latest_persons(raw["persons"]).drop("reject_reason")
    forums = ingest.latest_forums(raw["forums"])
    places = dedup.latest_listing(ingest.valid(ingest.validate_places(raw["places"])), "place_id")
    members = raw["forum_members"].select("forum_id", "person_id").distinct()
    friends = raw["person_knows"].select("person_id", "friend_id").distinct()
    return {"persons": persons, "forums": forums,
            "places": places.drop("reject_reason", "file_line"),
            "forum_members": members.join(forums.select("forum_id"), "forum_id", "left_semi"),
            "person_knows": friends.join(persons.select("person_id"), "person_id", "left_semi")}


def static_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """All loaded rows in one table: ``kind, id, other_id, name, created``."""
    layout = [("person", "persons", "person_id", None, F.col("first_name"), F.col("creation_date")),
              ("forum", "forums", "forum_id", None, F.coalesce("title", F.lit("")),
               F.col("creation_date")),
              ("place", "places", "place_id", None, F.col("name"), None),
              ("member", "forum_members", "forum_id", "person_id", None, None),
              ("friend", "person_knows", "person_id", "friend_id", None, None)]
    parts = [tables[table].select(
        F.lit(kind).alias("kind"), F.col(key).alias("id"),
        (F.col(other) if other else F.lit(None).cast("long")).alias("other_id"),
        (F.lit(None).cast("string") if name is None else name).alias("name"),
        (F.lit(None).cast("timestamp") if created is None else created).alias("created"))
        for kind, table, key, other, name, created in layout]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows
