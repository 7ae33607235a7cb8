"""Instants and durations as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant in UTC: date, 'T', time with optional fraction, and a literal 'Z'.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$"

MILLIS_PER_DAY = 86_400_000


def parse_instant(text: Column) -> Column:
    """ISO-8601 UTC instant text to a TIMESTAMP truncated to milliseconds.

    Only a full date-time ending in 'Z' is accepted: a bare date, an offset or an
    impossible date gives null. Finer digits than milliseconds are truncated.
    """
    ts = F.when(F.regexp_like(text, F.lit(ISO_INSTANT)), F.try_to_timestamp(text))
    return F.timestamp_millis(F.unix_millis(ts))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (both TIMESTAMP), rounded down, in ms."""
    return F.floor((F.unix_millis(end) - F.unix_millis(start)) / F.lit(MILLIS_PER_DAY)).cast("bigint")


def time_bucket(ts: Column, width_seconds: int) -> Column:
    """Epoch-aligned bucket number of ``ts`` for buckets ``width_seconds`` wide."""
    return F.floor(F.unix_micros(ts) / F.lit(width_seconds * 1_000_000)).cast("bigint")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to the start of its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3_600)) * F.lit(3_600))
