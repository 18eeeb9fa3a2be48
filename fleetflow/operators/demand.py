"""Ride demand dashboards over silver ride events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.functions.time import SECONDS_PER_HOUR, bucket_start


def _status_counts():
    return [
        F.count_if(F.col("status") == s).alias(s) for s in ("requested", "accepted", "completed")
    ]


def ride_demand_by_zone(rides: DataFrame) -> DataFrame:
    """Per pickup zone: requested, accepted and completed event counts."""
    return rides.groupBy(F.col("pickup_zone").alias("zone")).agg(*_status_counts())


def ride_demand_hourly(rides: DataFrame) -> DataFrame:
    """Per UTC hour and pickup zone: requested, accepted and completed event counts."""
    hour = bucket_start(F.col("timestamp"), SECONDS_PER_HOUR).alias("hour_start")
    return rides.groupBy(hour, F.col("pickup_zone").alias("zone")).agg(*_status_counts())


def trip_flow_matrix(rides: DataFrame) -> DataFrame:
    """Per pickup and dropoff zone pair: distinct requested rides and request events."""
    req = rides.filter(F.col("status") == "requested")
    return req.groupBy("pickup_zone", "dropoff_zone").agg(
        F.count_distinct("ride_id").alias("rides"),
        F.count(F.lit(1)).alias("requests"),
    )
