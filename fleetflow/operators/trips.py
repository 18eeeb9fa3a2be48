"""Rides as they went: their timeline, the trips of assigned drivers, and what those say of real supply.

A trip is a ride with the driver who was last matched to it, from that match to
the ride's first later completion. Trips last ``MAX_TRIP_S`` at most, so everything
that happens along them is found hour by hour: no task needs a driver's whole
history, however busy the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.geo import haversine_m
from fleetflow.functions.text import clean_text
from fleetflow.functions.time import MAX_EPOCH_SECONDS, SECONDS_PER_DAY, SECONDS_PER_HOUR, event_date

MAX_TRIP_S = 4 * SECONDS_PER_HOUR
# How old a driver's latest ping may be for the driver to count as online.
ONLINE_S = SECONDS_PER_HOUR


def _first_within(status: str, after: str, seconds: int) -> Column:
    """The ride's earliest event of a status from column ``after`` on, at most ``seconds`` later."""
    fits = (F.col("status") == status) & F.col("timestamp").between(F.col(after), F.col(after) + seconds)
    return F.min(F.when(fits, F.col("timestamp"))).over(Window.partitionBy("ride_id"))


def ride_timeline(silver_rides: DataFrame) -> DataFrame:
    """One row per requested ride: when it was requested, accepted and completed.

    Each step is the earliest event of its status in the day from the step before;
    a step that is missing leaves the later ones null. Zones are those of the first
    request (of equally early ones the least, null last). All steps read the same
    partitioning by ride, so the events are shuffled once.
    """
    requested = F.col("status") == "requested"
    whole = Window.partitionBy("ride_id")
    first = F.struct("timestamp", "pickup_zone", F.isnull("dropoff_zone").alias("open"), "dropoff_zone")
    steps = (
        silver_rides.withColumn("requested_ts", F.min(F.when(requested, F.col("timestamp"))).over(whole))
        .withColumn("accepted_ts", _first_within("accepted", "requested_ts", SECONDS_PER_DAY))
        .withColumn("completed_ts", _first_within("completed", "accepted_ts", SECONDS_PER_DAY))
    )
    rides = steps.filter(requested).groupBy("ride_id").agg(
        F.min(first).alias("first"), F.count("*").alias("requests"), *[F.first(c).alias(c) for c in ("accepted_ts", "completed_ts")]
    )
    return rides.select(
        "ride_id",
        "first.pickup_zone",
        "first.dropoff_zone",
        "requests",
        F.col("first.timestamp").alias("requested_ts"),
        "accepted_ts",
        "completed_ts",
        (F.col("accepted_ts") - F.col("first.timestamp")).alias("wait_s"),
        (F.col("completed_ts") - F.col("accepted_ts")).alias("trip_s"),
        event_date(F.col("first.timestamp")).alias("request_date"),
    )


def trips(matches: DataFrame, silver_rides: DataFrame) -> DataFrame:
    """``ride_id, driver_id, start_ts, end_ts`` of every ride that its assigned driver completed.

    ``matches(ride_id, driver_id, matched)`` are decoded match messages with their
    record time. The latest match of a ride counts, of equally late ones that of
    the greatest driver_id. The end itself is not part of the trip.
    """
    named = matches.select(clean_text(F.col("ride_id")).alias("ride_id"), clean_text(F.col("driver_id")).alias("driver_id"),
                           F.unix_seconds("matched").alias("start_ts")).dropna(subset=["ride_id", "driver_id"])
    last = named.groupBy("ride_id").agg(F.max(F.struct("start_ts", "driver_id")).alias("last"))
    completed = silver_rides.filter(F.col("status") == "completed").select("ride_id", F.col("timestamp").alias("end_ts"))
    later = F.col("end_ts") - F.col("last.start_ts")
    return (
        last.join(completed, "ride_id").filter((later > 0) & (later <= MAX_TRIP_S))
        .groupBy("ride_id", "last").agg(F.min("end_ts").alias("end_ts"))
        .select("ride_id", "last.driver_id", "last.start_ts", "end_ts")
    )


def _hour(seconds: Column) -> Column:
    return F.floor(seconds / SECONDS_PER_HOUR).cast("long")


def driver_trip_utilization(silver_gps: DataFrame, driven: DataFrame) -> DataFrame:
    """Per driver: online hours, trips, and the share of the online time spent on trips.

    An hour is online if the driver pinged in it. Overlapping trips count once:
    within an hour, each trip adds only what lies behind the end of all earlier ones.
    """
    hours = F.explode(F.sequence(_hour(F.col("start_ts")), _hour(F.col("end_ts") - 1))).alias("hour")
    start = F.greatest(F.col("start_ts"), F.col("hour") * SECONDS_PER_HOUR)
    end = F.least(F.col("end_ts"), (F.col("hour") + 1) * SECONDS_PER_HOUR)
    earlier = Window.partitionBy("driver_id", "hour").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))), F.lit(0))
    busy = (
        driven.select("driver_id", "start_ts", "end_ts", hours)
        .select("driver_id", "hour", start.alias("start"), end.alias("end"))
        .select("driver_id", "hour", covered.alias("busy"))
        .groupBy("driver_id", "hour").agg(F.sum("busy").alias("busy"))
    )
    online = silver_gps.select("driver_id", _hour(F.col("timestamp")).alias("hour")).distinct()
    hours_of = online.join(busy, ["driver_id", "hour"], "left").groupBy("driver_id").agg(
        F.count("*").alias("online_hours"), F.coalesce(F.sum("busy"), F.lit(0)).alias("busy_seconds"))
    counts = driven.groupBy("driver_id").agg(F.count("*").alias("trips"))
    return hours_of.join(counts, "driver_id", "left").select(
        "driver_id", "online_hours", F.coalesce("trips", F.lit(0)).alias("trips"), "busy_seconds",
        (F.col("busy_seconds") / (SECONDS_PER_HOUR * F.col("online_hours"))).alias("utilization"),
    )


def trip_tracks(silver_gps: DataFrame, driven: DataFrame) -> DataFrame:
    """Each trip with its driver's pings along the way and the distance between them.

    Both ends of the trip are included. Pings without a position (null or 0, 0) are
    no points. A trip without points has no distance, one with a single point has 0.
    """
    placed = silver_gps.filter("lat is not null and lon is not null and not (lat = 0 and lon = 0)").select(
        "driver_id", "timestamp", "lat", "lon", _hour(F.col("timestamp")).alias("hour"))
    hours = F.explode(F.sequence(_hour(F.col("start_ts")), _hour(F.col("end_ts")))).alias("hour")
    points = (
        driven.select("*", hours).join(placed, ["driver_id", "hour"])
        .filter(F.col("timestamp").between(F.col("start_ts"), F.col("end_ts")))
    )
    order = Window.partitionBy("ride_id").orderBy("timestamp", "lat", "lon")
    step = haversine_m(F.lag("lat").over(order), F.lag("lon").over(order), F.col("lat"), F.col("lon"))
    along = points.select("ride_id", step.alias("step")).groupBy("ride_id").agg(
        F.count("*").alias("pings"), F.coalesce(F.sum("step"), F.lit(0.0)).alias("distance_m"))
    return driven.join(along, "ride_id", "left").select(
        "ride_id", "driver_id", "start_ts", "end_ts", F.coalesce("pings", F.lit(0)).alias("pings"), "distance_m",
        event_date(F.col("start_ts")).alias("trip_date"),
    )


def free_drivers_hourly(silver_gps: DataFrame, driven: DataFrame) -> DataFrame:
    """Drivers online in each zone at every full hour, and how many of them are on no trip.

    A driver is where their latest ping was, if that is at most ``ONLINE_S`` old; of
    several zones in that second the greatest counts.
    """
    next_hour = F.ceil(F.col("timestamp") / SECONDS_PER_HOUR).cast("long")
    reach = _hour(F.col("timestamp") + ONLINE_S)
    seen = silver_gps.select("driver_id", "zone", "timestamp", F.explode(F.sequence(next_hour, reach)).alias("hour"))
    online = seen.filter(F.col("hour") * SECONDS_PER_HOUR <= MAX_EPOCH_SECONDS).groupBy("driver_id", "hour").agg(
        F.max(F.struct("timestamp", "zone")).alias("latest"))
    first, last = F.ceil(F.col("start_ts") / SECONDS_PER_HOUR).cast("long"), _hour(F.col("end_ts") - 1)
    busy = driven.filter(first <= last).select("driver_id", F.explode(F.sequence(first, last)).alias("hour"), F.lit(True).alias("busy"))
    return (
        online.join(busy.distinct(), ["driver_id", "hour"], "left").groupBy("hour", F.col("latest.zone").alias("zone"))
        .agg(F.count("*").alias("online_drivers"), F.count_if(F.isnull("busy")).alias("free_drivers"))
        .select(F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR).alias("snapshot_time"), "zone", "online_drivers", "free_drivers")
    )
