"""Event-time arithmetic on whole seconds.

Events are handled at whole-second resolution: ``t`` is the epoch second of the event time,
with the fraction dropped. A tick ``T`` is a multiple of a step since ``origin``; the result at
``T`` sees the events with ``t < T`` only, so an event is first seen at the tick right after it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_second(ts: Column | str) -> Column:
    """Epoch second of a timestamp, the fraction dropped."""
    return F.unix_seconds(col_(ts))


def as_timestamp(seconds: Column | str) -> Column:
    return F.timestamp_seconds(col_(seconds))


def period_floor(t: Column | str, step: int, origin: int = 0) -> Column:
    """Start of the step-long period holding epoch second ``t``."""
    t = col_(t)
    return t - F.pmod(t - F.lit(origin), F.lit(step))


def first_tick(t: Column | str, step: int, origin: int = 0) -> Column:
    """The first tick that sees an event at ``t``: the end of its half-open period ``[T - step, T)``."""
    return period_floor(t, step, origin) + F.lit(step)


def ceil_to_step(t: Column | str, step: int, origin: int = 0) -> Column:
    """Smallest multiple of ``step`` (since ``origin``) at or after ``t``."""
    t = col_(t)
    return t + F.pmod(F.lit(origin) - t, F.lit(step))
