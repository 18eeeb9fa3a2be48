"""Driver-side views over silver pings: positions, distribution, activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.time import SECONDS_PER_HOUR, bucket_start, floor_to


def driver_last_position(pings: DataFrame) -> DataFrame:
    """Each driver's greatest ping by timestamp, then zone, lat, lon (nulls lowest)."""
    last = F.max(F.struct("timestamp", "zone", "lat", "lon")).alias("p")
    return pings.groupBy("driver_id").agg(last).select(
        "driver_id", F.col("p.zone").alias("zone"), F.col("p.lat").alias("lat"),
        F.col("p.lon").alias("lon"), F.col("p.timestamp").alias("timestamp"),
    )


def driver_distribution(pings: DataFrame) -> DataFrame:
    """Drivers per zone, each counted once in the zone of their latest ping.

    ``max(struct(timestamp, zone))`` is an ordinary aggregate, so each
    driver's latest ping is found with map-side partial aggregation and no
    sort, however many pings one driver sends.
    """
    latest = pings.groupBy("driver_id").agg(F.max(F.struct("timestamp", "zone")).alias("p"))
    return latest.groupBy(F.col("p.zone").alias("zone")).agg(F.count(F.lit(1)).alias("drivers"))


def driver_distribution_daily(pings: DataFrame) -> DataFrame:
    """Per UTC date: drivers per zone by the zone of each driver's last ping that day."""
    latest = pings.groupBy("event_date", "driver_id").agg(F.max(F.struct("timestamp", "zone")).alias("p"))
    return latest.groupBy("event_date", F.col("p.zone").alias("zone")).agg(F.count(F.lit(1)).alias("drivers"))


def approx_distinct_drivers_hourly(pings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct drivers per UTC hour and zone with mergeable HLL sketches.

    Small groups stay in the sketch's exact list mode; the sketches are a
    few bytes to a few KB each whatever the ping volume.
    """
    hour = bucket_start(F.col("timestamp"), SECONDS_PER_HOUR).alias("hour_start")
    return pings.groupBy(hour, "zone").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", lg_config_k)).alias("drivers")
    )


def hourly_driver_sketches(pings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per hour and zone HLL sketches, for rolling up to days or zones with ``hll_union_agg``."""
    hour = bucket_start(F.col("timestamp"), SECONDS_PER_HOUR).alias("hour_start")
    return pings.groupBy(hour, "zone").agg(F.hll_sketch_agg("driver_id", lg_config_k).alias("sketch"))


def driver_online_sessions(pings: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Runs of a driver's pings with no gap over ``gap_seconds``.

    Time is cut into chunks of ``gap_seconds``. Pings of one driver in one chunk
    always belong to one session, so they are first reduced to a row per zone with
    their first and last time. A session starts where such a row begins more than
    the gap after all earlier ones have ended. A driver's rows are bounded by the
    chunks and zones they were seen in, however many pings they send.
    """
    chunk = floor_to(F.col("timestamp"), gap_seconds).alias("chunk")
    known = pings.filter(F.col("driver_id").isNotNull() & F.col("timestamp").isNotNull())
    seen = known.groupBy("driver_id", chunk, "zone").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("pings")
    )
    w = Window.partitionBy("driver_id").orderBy("first")
    before = F.max("last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    seen = seen.withColumn("starts", F.when(F.col("first") - before <= gap_seconds, 0).otherwise(1))
    # Rows that begin in one second belong together, in whatever order they are sorted.
    seen = seen.withColumn("session", F.sum("starts").over(w.rangeBetween(Window.unboundedPreceding, 0)))

    return seen.groupBy("driver_id", "session").agg(
        F.timestamp_seconds(F.min("first")).alias("session_start"),
        F.timestamp_seconds(F.max("last")).alias("session_end"),
        F.sum("pings").alias("pings"),
        F.size(F.collect_set("zone")).cast("long").alias("zones"),
    ).drop("session")


def driver_utilization(pings: DataFrame, matches: DataFrame, bucket_seconds: int = SECONDS_PER_HOUR) -> DataFrame:
    """Share of a driver's online hours holding a ping that distance matching picked."""
    online = pings.groupBy("driver_id").agg(
        F.count_distinct(floor_to(F.col("timestamp"), bucket_seconds)).alias("online_buckets")
    )
    busy = matches.groupBy("driver_id").agg(
        F.count_distinct(floor_to(F.col("ping_ts"), bucket_seconds)).alias("busy_buckets")
    )
    out = online.join(busy, "driver_id", "left").withColumn(
        "busy_buckets", F.coalesce(F.col("busy_buckets"), F.lit(0)).cast("long")
    )
    return out.select(
        "driver_id", "online_buckets", "busy_buckets",
        (F.col("busy_buckets") / F.col("online_buckets")).cast("double").alias("utilization"),
    )
