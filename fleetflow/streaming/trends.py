"""Hourly surge trends that lose no event, whenever it comes and whatever its clock says.

Each micro-batch stores its events first and then recomputes the windows they
touch, from the stored events of those dates alone. Events whose time is far
from the create time of their record are set aside in the partitions
``late=true``, since a live batch would have to read old dates for them;
``repair_late`` recomputes the windows of all that were set aside since the last
repair.

A store has three tables: ``events`` with every cleaned ping and request,
``trends`` with each computed version of a window, and ``progress`` with the
batches and repairs that are done. A version takes in all events up to its batch
(``as_of``), so the newest one is right in whatever order batches and repairs end.
A batch or repair that runs again replaces its own rows by the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetflow.functions.time import SECONDS_PER_HOUR, floor_to
from fleetflow.operators import surge
from fleetflow.streaming.silver import cleaned_events, is_timely

EVENTS = (
    "driver_id string, lat double, lon double, ride_id string, dropoff_zone string, status string, "
    "zone string, timestamp long, batch_id long, late boolean, event_date date"
)
TRENDS = (
    "window_start timestamp, zone string, ride_requests long, active_drivers long, is_surge boolean, "
    "multiplier double, as_of long, repair int"
)


def trend_events(ride_records: DataFrame, gps_records: DataFrame) -> DataFrame:
    """Every cleaned ping and ride request of two record streams, repeats kept, in one layout."""
    late = (~is_timely()).alias("late")
    requests = surge.requested_rides(cleaned_events(ride_records, "rides")).withColumnRenamed("pickup_zone", "zone")
    pings = cleaned_events(gps_records, "gps")
    both = requests.select("*", late).unionByName(pings.select("*", late), allowMissingColumns=True)
    return both.drop("record_time", "event_time")


def stored_events(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(EVENTS).parquet(f"{store}/events")


def _hour() -> Column:
    return floor_to(F.col("timestamp"), SECONDS_PER_HOUR).alias("hour")


def _recompute(spark: SparkSession, store: str, came: DataFrame, as_of: int, repair: int) -> int:
    """Write a new version of each window that the events ``came`` fall into; returns how many events those are.

    The windows are found once and kept meanwhile: a row per hour and zone, however many
    events came. A repair without events writes nothing.
    """
    touched = came.groupBy("event_date", _hour(), "zone").agg(F.count(F.lit(1)).alias("events")).persist()
    try:
        dates = {r.event_date: r.events for r in touched.groupBy("event_date").agg(F.sum("events").alias("events")).collect()}
        if dates or not repair:
            _write_version(spark, store, touched, [*dates], as_of, repair)
        return sum(dates.values())
    finally:
        touched.unpersist()


def _write_version(spark: SparkSession, store: str, touched: DataFrame, dates: list, as_of: int, repair: int) -> None:
    """Compute the ``touched`` windows of these dates from all events up to ``as_of``."""
    held = stored_events(spark, store).filter(F.col("event_date").isin(dates) & (F.col("batch_id") <= as_of))
    held = held.select("*", _hour()).join(touched, ["event_date", "hour", "zone"], "left_semi")
    requests = held.filter("ride_id is not null").select(
        "ride_id", F.col("zone").alias("pickup_zone"), "dropoff_zone", "status", "timestamp")
    pings = held.filter("driver_id is not null").select("driver_id", "zone", "lat", "lon", "timestamp")
    trends = surge.surge_trends_hourly(requests.distinct(), pings.distinct())
    trends.write.mode("overwrite").parquet(f"{store}/trends/as_of={as_of}/repair={repair}")
    done = spark.range(1).select(F.lit(as_of).cast("long").alias("as_of"), F.lit(repair).alias("repair"))
    done.write.mode("append").parquet(f"{store}/progress")


def start_trends(events: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store the events of each micro-batch and bring the windows of the timely ones up to date."""

    def take(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").partitionBy("late", "event_date").parquet(f"{store}/events/batch_id={batch_id}")
        came = stored_events(spark, store).filter((F.col("batch_id") == batch_id) & ~F.col("late"))
        _recompute(spark, store, came, batch_id, 0)

    w = events.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 minutes")
    return w.start()


def repair_late(spark: SparkSession, store: str) -> int:
    """Correct the windows of events set aside since the last repair; returns how many events those are.

    It may run beside the stream, and running it again changes nothing.
    """
    progress = spark.read.schema("as_of long, repair int").parquet(f"{store}/progress")
    live, repaired = progress.agg(F.max(F.expr("if(repair = 0, as_of, null)")),
                                  F.max(F.expr("if(repair = 1, as_of, -1)"))).first()
    late = stored_events(spark, store).filter(F.col("late") & (F.col("batch_id") > repaired) & (F.col("batch_id") <= live))
    return _recompute(spark, store, late, live, 1)


def current_trends(spark: SparkSession, store: str) -> DataFrame:
    """The newest version of every window and zone."""
    versions = spark.read.schema(TRENDS).parquet(f"{store}/trends")
    values = ("ride_requests", "active_drivers", "is_surge", "multiplier")
    newest = F.max_by(F.struct(*values), F.struct("as_of", "repair")).alias("newest")
    return versions.groupBy("window_start", "zone").agg(newest).select("window_start", "zone", *[f"newest.{v}" for v in values])
