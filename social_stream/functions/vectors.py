"""Distances between feature points held as arrays of doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from social_stream.functions.timeutil import col_


def sq_dist(a: Column | str, b: Column | str) -> Column:
    """Squared Euclidean distance of two equally long arrays."""
    diffs = F.zip_with(col_(a), col_(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d)
