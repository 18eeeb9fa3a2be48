"""Epoch-second arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Greatest epoch second that is still a calendar date: 9999-12-31 23:59:59 UTC.
MAX_EPOCH_SECONDS = 253402300799
SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def valid_epoch(seconds: Column) -> Column:
    """True for a non-null epoch second between 0 and 9999-12-31 UTC."""
    return seconds.isNotNull() & seconds.between(0, MAX_EPOCH_SECONDS)


def event_time(seconds: Column) -> Column:
    """The instant of an epoch second, null outside the calendar range."""
    return F.when(valid_epoch(seconds), F.timestamp_seconds(seconds))


def event_date(seconds: Column) -> Column:
    """UTC date of an epoch second, null outside the calendar range."""
    return F.when(valid_epoch(seconds), F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int")))


def floor_to(seconds: Column, width: int) -> Column:
    """Start (epoch seconds) of the ``width``-second bucket holding ``seconds``."""
    return F.floor(seconds / width).cast("long") * width


def bucket_start(seconds: Column, width: int) -> Column:
    """Start instant of the UTC-aligned ``width``-second window holding ``seconds``."""
    return F.when(valid_epoch(seconds), F.timestamp_seconds(floor_to(seconds, width)))



def micros_bucket_start(ts: Column, width_seconds: int) -> Column:
    """Start of the UTC-aligned window of a timestamp column."""
    w = width_seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / w).cast("long") * w)


def micros_date(ts: Column) -> Column:
    """UTC date of a timestamp column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / (SECONDS_PER_DAY * 1_000_000)).cast("int"))
