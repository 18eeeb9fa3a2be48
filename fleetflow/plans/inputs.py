"""Decoded and silver inputs read from a folder of recorded topic tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.operators import silver
from fleetflow.sources import feeds
from fleetflow.sources.codec import decode_gps, decode_rides


def gps(spark: SparkSession, root: str, fields: Sequence[str] | None = None,
        keep: Sequence[str] | Mapping[str, str] = ()) -> DataFrame:
    """Decoded GPS payloads of every record, retries included, uncleaned."""
    return decode_gps(feeds.gps_records(spark, root), fields, keep)


def rides(spark: SparkSession, root: str, fields: Sequence[str] | None = None,
          keep: Sequence[str] | Mapping[str, str] = ()) -> DataFrame:
    """Decoded ride payloads of every record, retries included, uncleaned."""
    return decode_rides(feeds.ride_records(spark, root), fields, keep)


def silver_gps(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_gps(gps(spark, root))


def silver_rides(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_rides(rides(spark, root))


def as_requests(rides_df: DataFrame) -> DataFrame:
    """Ride requests in the matching layout ``ride_id, pickup_zone, dropoff_zone, ride_ts``."""
    return rides_df.filter(F.col("status") == "requested").select(
        "ride_id", "pickup_zone", "dropoff_zone", F.col("timestamp").alias("ride_ts")
    )


def as_pings(gps_df: DataFrame) -> DataFrame:
    """Pings in the matching layout ``driver_id, zone, lat, lon, ping_ts``."""
    return gps_df.select("driver_id", "zone", "lat", "lon", F.col("timestamp").alias("ping_ts"))
