"""Parquet tables of a dataset folder, read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EVENT_TABLES = ("post_events", "comment_events", "like_events")
STATIC_TABLES = ("persons", "forums", "forum_members", "person_knows", "places")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the dataset under ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(read_table(spark, root, name) for name in names)
