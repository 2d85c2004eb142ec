"""Pipe-delimited event files: one event per line after a header line that is never read.

Lines are numbered within their file without gathering a file in one task: each file block is
read by one task in order, so a line's number is its position in its block plus the lines of
the file's earlier blocks. Quotes are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from social_stream.operators import ingest


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``: ``file, line_no, line`` (numbered from 1)."""
    raw = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_seq"))
    in_block = Window.partitionBy("file", "block").orderBy("_seq")
    numbered = raw.withColumn("_pos", F.row_number().over(in_block))
    sizes = raw.groupBy("file", "block").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return numbered.join(offsets.select("file", "block", "_before"), ["file", "block"]).select(
        "file", (F.col("_before") + F.col("_pos")).alias("line_no"), "line")


def read_event_file(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Parse the event files of one kind under ``path``, skipping each file's header line.

    Returns the parser's typed columns with ``file``, ``line_no`` and ``reject_reason``."""
    lines = read_lines(spark, path).where(F.col("line_no") > 1)
    return ingest.PARSERS[kind](lines, ["file", "line_no"])


def write_event_file(lines: DataFrame, path: str, header: str) -> None:
    """Write ``line`` text rows as event files with a header line each, in the given order.

    Rows are range-ordered by ``sort`` columns the caller adds; each output file starts with
    ``header``. Values are written verbatim, with no quoting."""
    (lines.select(F.col("line").alias(header)).write.mode("overwrite")
     .option("header", True).option("quote", "\u0000").option("escapeQuotes", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("sep", "\u0001").option("emptyValue", "").option("nullValue", "")
     .csv(path))
