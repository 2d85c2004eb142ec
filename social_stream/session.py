"""Session settings and lineage control shared by the jobs."""

from __future__ import annotations

import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: UTC event times, adaptive execution with skew-join
# splitting (hot posts and forums), and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Paths of the tables written by ``materialize``, by the DataFrame that reads them.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def build_session(app_name: str = "social_stream", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate tables, which every executor can read.

    It is the SparkContext's checkpoint folder, or else the ``spark.checkpoint.dir`` setting. A
    session with neither uses a folder inside its warehouse, which is shared as well.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = (sc.getConf().get("spark.checkpoint.dir", None)
                  or spark.conf.get("spark.checkpoint.dir", None)
                  or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def materialize(df: DataFrame, name: str = "step") -> DataFrame:
    """Compute ``df`` once and cut its lineage for the iterations that follow.

    The rows are written as a Parquet table under the shared checkpoint folder and read back,
    so later plans stay small, a lost executor costs no recomputation, and the optimizer sees
    the table's real size. (An eager ``checkpoint()`` would run the plan twice.)
    """
    base = checkpoint_dir(df.sparkSession)
    path = f"{base.rstrip('/')}/social_stream-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def release(df: DataFrame) -> None:
    """Delete the files of a table that ``materialize`` wrote in this process.

    Call it once nothing will read the table again; other DataFrames are left alone."""
    path = _written.pop(df, None)
    if path is not None:
        jvm = df.sparkSession._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(
            target, True)
