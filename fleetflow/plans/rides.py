"""Gold tables of rides and trips, built from a folder of recorded topics.

Each build writes its table under a lake root and replaces what an earlier run
of it left there; without a root it makes a new lake in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow import schemas
from fleetflow.operators import trips
from fleetflow.plans import inputs
from fleetflow.session import new_run_folder
from fleetflow.sources import feeds
from fleetflow.sources.codec import decode


def _written(df: DataFrame, lake_root: str | None, table: str, by: str | None = None) -> DataFrame:
    spark = df.sparkSession
    path = f"{lake_root or new_run_folder(spark, 'gold')}/{table}"
    writer = df.write.mode("overwrite")
    (writer.partitionBy(by) if by else writer).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def driven_trips(spark: SparkSession, root: str) -> DataFrame:
    """The trips of assigned drivers, from the match and ride topics."""
    matches = decode(feeds.match_records(spark, root), schemas.MATCH, ("ride_id", "driver_id"), {"matched": "timestamp"})
    return trips.trips(matches, inputs.silver_rides(spark, root))


def ride_timeline_build(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """The gold ride table: request, acceptance and completion of every ride, partitioned by request date."""
    return _written(trips.ride_timeline(inputs.silver_rides(spark, root)), lake_root, "ride_timeline", "request_date")


def driver_trip_utilization(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """The gold table of how much of their online time drivers spend on rides assigned to them."""
    found = trips.driver_trip_utilization(inputs.silver_gps(spark, root), driven_trips(spark, root))
    return _written(found, lake_root, "driver_trip_utilization")


def trip_tracks_build(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """The gold trip table: pings and distance of every trip, partitioned by its date."""
    return _written(trips.trip_tracks(inputs.silver_gps(spark, root), driven_trips(spark, root)), lake_root, "trip_tracks", "trip_date")


def free_drivers_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Online and free drivers per zone at every full hour."""
    return trips.free_drivers_hourly(inputs.silver_gps(spark, root), driven_trips(spark, root))
