"""The silver layer: cleaned, validated and deduplicated events.

Cleaning trims every text field of Unicode white space and turns empty text
into null; zones (and ride status) are lower-cased, ids keep their case. A
row is rejected, for the first reason that applies, when it is malformed,
lacks an id, a zone or a usable timestamp, lies off the globe (pings) or has
an unknown status (rides). Deduplication then keeps one row per distinct
combination of all five payload fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.text import clean_fields
from fleetflow.functions.time import event_date, event_time, valid_epoch
from fleetflow.schemas import GPS_FIELDS, KNOWN_STATUSES, RIDE_FIELDS


def clean_gps(pings: DataFrame) -> DataFrame:
    """Trimmed ids, trimmed lower-case zones, empty text as null."""
    return clean_fields(pings, {"driver_id": False, "zone": True})


def clean_rides(rides: DataFrame) -> DataFrame:
    return clean_fields(rides, {"ride_id": False, "pickup_zone": True, "dropoff_zone": True, "status": True})


def _off_globe() -> Column:
    lat, lon = F.col("lat"), F.col("lon")
    return (lat.isNotNull() & ~lat.between(-90.0, 90.0)) | (lon.isNotNull() & ~lon.between(-180.0, 180.0))


def gps_rejection(malformed: Column | None = None) -> Column:
    """First reason a cleaned ping fails silver, or null when it is kept.

    A malformed payload reads with every field null, so ``malformed`` is only
    evaluated for rows without an id.
    """
    missing = F.lit("missing_id")
    if malformed is not None:
        missing = F.when(malformed, "malformed").otherwise(missing)
    return (
        F.when(F.col("driver_id").isNull(), missing)
        .when(F.col("zone").isNull(), "missing_zone")
        .when(~valid_epoch(F.col("timestamp")), "bad_timestamp")
        .when(_off_globe(), "off_globe")
    )


def ride_rejection(malformed: Column | None = None) -> Column:
    """First reason a cleaned ride event fails silver, or null when it is kept."""
    missing = F.lit("missing_id")
    if malformed is not None:
        missing = F.when(malformed, "malformed").otherwise(missing)
    return (
        F.when(F.col("ride_id").isNull(), missing)
        .when(F.col("pickup_zone").isNull(), "missing_zone")
        .when(~valid_epoch(F.col("timestamp")), "bad_timestamp")
        .when(~F.coalesce(F.col("status").isin(*KNOWN_STATUSES), F.lit(False)), "unknown_status")
    )


def valid_gps() -> Column:
    """True for a cleaned ping that silver keeps."""
    return (
        F.col("driver_id").isNotNull()
        & F.col("zone").isNotNull()
        & valid_epoch(F.col("timestamp"))
        & ~_off_globe()
    )


def valid_rides() -> Column:
    """True for a cleaned ride event that silver keeps."""
    return (
        F.col("ride_id").isNotNull()
        & F.col("pickup_zone").isNotNull()
        & valid_epoch(F.col("timestamp"))
        & F.coalesce(F.col("status").isin(*KNOWN_STATUSES), F.lit(False))
    )


def with_event_columns(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", event_time(F.col("timestamp"))).withColumn(
        "event_date", event_date(F.col("timestamp"))
    )


def normalize_gps(pings: DataFrame) -> DataFrame:
    """Cleaned, valid pings with ``event_time`` and ``event_date``; repeats kept."""
    return with_event_columns(clean_gps(pings).select(*GPS_FIELDS).filter(valid_gps()))


def normalize_rides(rides: DataFrame) -> DataFrame:
    """Cleaned, valid ride events with ``event_time`` and ``event_date``; repeats kept."""
    return with_event_columns(clean_rides(rides).select(*RIDE_FIELDS).filter(valid_rides()))


def dedup_events(events: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per distinct ``keys`` combination (nulls equal), event columns re-derived.

    The shuffle carries only the payload fields; partial aggregation removes
    repeats inside each input partition before it.
    """
    return with_event_columns(events.select(*keys).distinct())


def silver_gps(pings: DataFrame) -> DataFrame:
    """Silver pings: cleaned, valid, exact repeats removed."""
    return dedup_events(clean_gps(pings).select(*GPS_FIELDS).filter(valid_gps()), GPS_FIELDS)


def silver_rides(rides: DataFrame) -> DataFrame:
    """Silver ride events: cleaned, valid, exact repeats removed."""
    return dedup_events(clean_rides(rides).select(*RIDE_FIELDS).filter(valid_rides()), RIDE_FIELDS)
