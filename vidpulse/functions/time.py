"""Timestamp parsing, formatting and elapsed-time arithmetic (session zone UTC)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


ISO_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d([.]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$"


def ts_literal(value: datetime | str) -> Column:
    """A timestamp literal from a datetime or ISO-8601 text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")


def parse_iso_ts(c: Column) -> Column:
    """ISO-8601 text with ``Z`` or an offset -> UTC timestamp; NULL when
    anything else (never fails under ANSI mode)."""
    return F.try_to_timestamp(F.when(c.rlike(ISO_TIME), c))


def iso_utc(c: Column) -> Column:
    """Timestamp -> ISO-8601 text in UTC with an explicit offset."""
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def age_seconds(later: Column, earlier: Column) -> Column:
    """Elapsed seconds (fractional, exact to the microsecond) as a decimal."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("decimal(20,0)") / F.lit(1_000_000)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero;
    negative when ``start`` is in the future. Midnights are not counted."""
    return F.timestamp_diff("DAY", start, end).cast("int")


def day_of(c: Column) -> Column:
    """UTC calendar day of a timestamp."""
    return F.to_date(c)


def iso_offset(c: Column) -> Column:
    """Timestamp -> ISO-8601 text with a ``+00:00`` offset, microseconds only
    when present (``2025-12-01T00:00:00+00:00``)."""
    whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ssxxx")
    frac = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    return F.when(F.unix_micros(c) % 1_000_000 == 0, whole).otherwise(frac)
