"""Validating parsers for the fields of pipe-delimited event records.

Spark's casts are looser than the record format (they accept padded or signed numbers and bare
dates), so each parser checks the text's shape with a pattern before casting, and every cast is
a ``try_cast`` that yields null instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from social_stream.functions.timeutil import col_

# Browser names accepted for comments and people (case-sensitive).
BROWSERS = ("Chrome", "Firefox", "Internet Explorer", "Opera", "Safari")
# Genders accepted for people (case-sensitive).
GENDERS = ("male", "female")
# Place types accepted for places (case-sensitive).
PLACE_TYPES = ("continent", "country", "city")

# ``\z`` is the very end; ``$`` would let a final newline pass.
DIGITS = r"\A[0-9]+\z"
RFC3339 = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
           r"([Zz]|[+-]([01][0-9]|2[0-3]):[0-5][0-9])\z")
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
IPV4 = r"\A" + r"\.".join([_OCTET] * 4) + r"\z"
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def fields(line: Column | str) -> Column:
    """The pipe-separated fields of a line, empty ones kept."""
    return F.split(col_(line), r"\|", -1)


def as_id(s: Column | str) -> Column:
    """A non-negative 64-bit id written in ASCII digits only; null otherwise."""
    s = col_(s)
    return F.when(s.rlike(DIGITS), s.try_cast("bigint"))


def optional_id(s: Column | str) -> Column:
    """Like ``as_id``, for fields where a bad or empty value simply means absent."""
    return as_id(s)


def event_time(s: Column | str) -> Column:
    """An RFC 3339 date-time with ``Z`` or a ``+hh:mm`` offset, as an instant truncated to the
    whole second; null otherwise (including impossible dates)."""
    s = col_(s)
    # A cast takes offsets up to 18 hours only, so the offset is subtracted apart.
    local = F.concat(F.upper(F.substring(s, 1, 19)), F.lit("Z")).try_cast("timestamp")
    offset = F.right(s, F.lit(6))
    seconds = (F.substring(offset, 2, 2).try_cast("int") * 3600
               + F.substring(offset, 5, 2).try_cast("int") * 60)
    seconds = (F.when(F.lower(s).endswith("z"), 0).when(offset.startswith("-"), -seconds)
               .otherwise(seconds))
    return F.when(s.rlike(RFC3339), F.timestamp_seconds(F.unix_seconds(local) - seconds))


def id_list(s: Column | str) -> Column:
    """``[1, 2]`` as an array of ids; empty text and ``[]`` are the empty list; null when the
    text has another shape or an element is not a valid id."""
    s = col_(s)
    inner = F.split(F.substring(s, 2, F.length(s) - 2), ", ")
    ids = F.transform(inner, as_id)
    empty = F.array().cast("array<bigint>")
    return (F.when((s == "") | (s == "[]"), empty)
            .when(s.startswith("[") & s.endswith("]") & F.forall(ids, lambda x: x.isNotNull()), ids))


def is_ipv4(s: Column | str) -> Column:
    """Four dot-separated decimal numbers from 0 to 255."""
    return F.coalesce(col_(s).rlike(IPV4), F.lit(False))


def in_domain(s: Column | str, values: tuple[str, ...]) -> Column:
    """Exact, case-sensitive membership; null is outside."""
    return F.coalesce(col_(s).isin(*values), F.lit(False))


def as_date(s: Column | str) -> Column:
    """A real calendar date written ``YYYY-MM-DD``; null otherwise."""
    s = col_(s)
    return F.when(s.rlike(ISO_DATE), s.try_cast("date"))


def empty_as_null(s: Column | str) -> Column:
    s = col_(s)
    return F.when(s != "", s)


def rfc3339_utc(ts: Column | str) -> Column:
    """An instant as RFC 3339 text in UTC with a ``Z``, whole seconds."""
    utc = F.to_utc_timestamp(col_(ts), F.current_timezone())
    return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def id_list_text(ids: Column | str) -> Column:
    """An id array as ``[1, 2]``; an empty or null array as empty text."""
    ids = col_(ids)
    return F.when(F.coalesce(F.size(ids), F.lit(0)) > 0,
                  F.concat(F.lit("["), F.array_join(ids.cast("array<string>"), ", "), F.lit("]"))
                  ).otherwise(F.lit(""))
