"""Event-time expressions: instant parsing, millisecond precision, window stamps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant: a calendar date, optionally 'T' and hours[:minutes[:seconds
# [.fraction]]], optionally 'Z' or a numeric offset.  Spark's cast alone is
# looser (it takes a blank for 'T', one-digit months and a leading sign), so
# the text must match this pattern before it is cast.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}(:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z"
# Epoch milliseconds: digits only, up to the last one of the year 9999.
EPOCH_MILLIS_PATTERN = r"^\d{1,18}\z"
LAST_MILLIS = 253_402_300_799_999


def truncate_millis(ts: Column) -> Column:
    """Drop sub-millisecond digits; event times are kept to the millisecond."""
    return F.date_trunc("millisecond", ts)


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to a UTC timestamp in milliseconds, or null when invalid.

    No offset means UTC (the session time zone); impossible dates give null.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN), truncate_millis(text.try_cast("timestamp")))


def parse_instant_or_millis(text: Column) -> Column:
    """Like :func:`parse_instant`, also accepting epoch milliseconds as digits.

    Milliseconds after the year 9999 are invalid.
    """
    millis = text.try_cast("bigint")
    return F.when(
        text.rlike(EPOCH_MILLIS_PATTERN), F.timestamp_millis(F.when(millis <= LAST_MILLIS, millis))
    ).otherwise(parse_instant(text))


def format_instant(ts: Column) -> Column:
    """UTC instant as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` (three fraction digits, literal Z)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def stamp_before(end: Column) -> Column:
    """Result timestamp of a window: its end minus one millisecond."""
    return end - F.expr("INTERVAL 1 MILLISECOND")


def seconds(duration: timedelta | int | float) -> int:
    """Whole seconds of a duration given as a timedelta or a number of seconds."""
    if isinstance(duration, timedelta):
        return int(duration.total_seconds())
    return int(duration)


def interval(duration: timedelta | int | float) -> str:
    """Duration as a Spark interval string, e.g. ``'600 seconds'``."""
    return f"{seconds(duration)} seconds"


def tumbling_window(ts: Column, size: timedelta | int) -> Column:
    """Epoch-aligned tumbling window ``[start, end)`` holding ``ts``.

    Built on Spark's ``window`` so that streaming aggregates keep the
    watermark link they need for append mode.
    """
    return F.window(ts, interval(size))
