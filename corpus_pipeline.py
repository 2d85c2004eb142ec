"""From raw documents to token ids: a training corpus in a few stages.

Each stage takes the documents that the one before it left, and its result is written before the next
one starts. All stages but the last return the columns of the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from social_stream.llm import jobs
from social_stream.session import materialize
from social_stream.sources.tables import read_table

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("exact dedup", jobs.drop_exact_copies),
    ("near-duplicate dedup", jobs.drop_near_copies),
    ("source mixing", jobs.apply_mix),
    ("token ids", jobs.tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
