"""Joins to tables of which a few keys may match a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_weighted(rows: DataFrame, table: DataFrame, on: list[str], weight: str,
                  most: int = 1000) -> DataFrame:
    """``rows`` with the other columns of ``table``, null where it lacks the key (a left join).

    ``table`` has one row for each key, and ``weight`` says how many of ``rows`` have that key. Keys with
    at least 1/``most`` of all rows, of which there can be no more than ``most``, are broadcast. Their
    rows are dealt out evenly in the shuffle that joins the rest, so no key fills a task.
    """
    total = table.agg(F.sum(weight)).first()[0] or 0
    values = [c for c in table.columns if c not in (*on, weight)]
    packed = table.select(*on, F.struct(*values).alias("value"), weight)
    heavy = packed.where(F.col(weight) * most >= total).select(*on, F.col("value").alias("heavy"))
    light = packed.where(F.col(weight) * most < total).select(
        *on, F.col("value").alias("light"), F.lit(0).alias("spread"))
    first = rows.join(F.broadcast(heavy), on, "left")
    spread = F.when(F.col("heavy").isNotNull(), 1 + F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 20)))
    joined = (first.withColumn("spread", F.coalesce(spread, F.lit(0)).cast("int"))
              .join(light.hint("merge"), [*on, "spread"], "left"))
    value = F.coalesce("heavy", "light")
    return joined.select(*rows.columns, *[value.getField(c).alias(c) for c in values])
