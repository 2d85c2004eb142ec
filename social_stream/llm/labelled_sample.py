"""Bounded samples of labelled rows, for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_column: Column) -> Column:
    """True for a fixed fifth of the ids, which no model learns from."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def sample_per_label(rows: DataFrame, label: str, per_label: int, key: str) -> DataFrame:
    """About ``per_label`` rows of each label, or all of a label that has fewer.

    A hash of ``key`` decides, so the sample is the same on every run. Rows without a label are left
    out.
    """
    labelled = rows.where(F.col(label).isNotNull())
    counts = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    if not counts:
        return labelled
    shares = F.create_map(*[x for value, n in counts.items()
                            for x in (F.lit(value), F.lit(min(1.0, per_label / n)))])
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return labelled.where(draw < shares[F.col(label)])
