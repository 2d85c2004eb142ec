"""Event files read as they land in a folder, into typed tables and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from social_stream.operators import ingest
from social_stream.streaming.batches import BatchStore

#: Stands between the columns of a file that has only one. No text holds these characters.
NO_SEPARATOR = "￿￾￿"
EVENT_SCHEMA = "kind string, event_id long, person_id long, creation_date timestamp"


def new_lines(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """``file, line``: a stream of the lines of all files under ``path``, but for each file's first.

    Spark's CSV reader leaves out the header where a file begins, so lines need no numbers. With one column
    and no quotes it returns each line as it is."""
    reader = spark.readStream.schema("line string").options(
        header=True, sep=NO_SEPARATOR, quote="", nullValue=NO_SEPARATOR, emptyValue="")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(path).select(F.col("_metadata.file_path").alias("file"), "line")


def event_file_stream(spark: SparkSession, paths: dict[str, str], out: str, checkpoint: str,
                      files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Parse the event files that land in ``paths``, one folder per kind (``post``, ``comment``, ``like``).

    Writes the typed rows to ``<out>/<kind>``, all of them in short to ``<out>/events`` (``EVENT_SCHEMA``), and
    rejected lines with file and reason to ``<out>/rejected``. Each micro-batch writes folders of its own, so
    after a stop no line is lost or read twice."""
    lines = None
    for kind, path in paths.items():
        part = new_lines(spark, path, files_per_batch).withColumn("kind", F.lit(kind))
        lines = part if lines is None else lines.unionByName(part)

    def run(batch: DataFrame, batch_id: int) -> None:
        tables = BatchStore(batch.sparkSession, out, batch_id)
        batch = batch.persist()
        events = rejected = None
        for kind in paths:
            parsed = ingest.PARSERS[kind](batch.where(F.col("kind") == kind).drop("kind"), ["file", "line"])
            typed = tables.write(kind, ingest.valid(parsed).drop("line"))
            short = typed.select(F.lit(kind).alias("kind"), F.col(ingest.KEY_FIELD[kind]).alias("event_id"),
                                 "person_id", "creation_date")
            bad = ingest.rejected(parsed).select(F.lit(kind).alias("kind"), "file", "line", "reject_reason")
            events = short if events is None else events.unionByName(short)
            rejected = bad if rejected is None else rejected.unionByName(bad)
        tables.write("events", events)
        tables.write("rejected", rejected)
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
