"""Streaming and lake jobs over a folder of recorded topic tables.

Each job replays ``gps_feed.parquet`` / ``ride_feed.parquet`` from ``root``
as topic streams with the file transport, runs its queries to completion
(``availableNow``) with one checkpoint per query in a new folder under the
session's shared checkpoint root, and returns what its sinks hold, read
back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow import schemas
from fleetflow.plans import lake
from fleetflow.session import new_run_folder
from fleetflow.sources import feeds
from fleetflow.sources.feeds import table_path, topic_stream
from fleetflow.streaming import archive, counters, runner
from fleetflow.streaming import matching as smatching
from fleetflow.streaming import silver as ssilver
from fleetflow.streaming import surge as ssurge
from fleetflow.streaming.topics import MESSAGE, message_stream, read_messages


def _sources(root: str) -> dict[str, str]:
    return {"gps": table_path(root, "gps_feed"), "rides": table_path(root, "ride_feed")}


def _streams(spark: SparkSession, root: str, max_files_per_trigger: int | None = None):
    s = _sources(root)
    return (topic_stream(spark, "files", schemas.RIDES_TOPIC, s["rides"], max_files_per_trigger),
            topic_stream(spark, "files", schemas.GPS_TOPIC, s["gps"], max_files_per_trigger))


# --- bronze archive ---------------------------------------------------------------


def archive_lake(spark: SparkSession, root: str, run: str, kinds=("gps", "rides")) -> str:
    """Archive the chosen topics into ``run/lake``; returns the lake root."""
    lake_root = f"{run}/lake"
    sources = {k: v for k, v in _sources(root).items() if k in kinds}
    qs = archive.start_lake_archive(spark, "files", sources, lake_root, f"{run}/checkpoints")
    runner.run_together(spark, list(qs.values()))
    return lake_root


def gps_archive_stream(spark: SparkSession, root: str) -> DataFrame:
    lake_root = archive_lake(spark, root, new_run_folder(spark, "gps-archive"), ("gps",))
    return spark.read.parquet(f"{lake_root}/gps_data")


def rides_archive_stream(spark: SparkSession, root: str) -> DataFrame:
    lake_root = archive_lake(spark, root, new_run_folder(spark, "rides-archive"), ("rides",))
    return spark.read.parquet(f"{lake_root}/rides_data")


def lake_archive_stream(spark: SparkSession, root: str) -> DataFrame:
    lake_root = archive_lake(spark, root, new_run_folder(spark, "lake-archive"))
    return lake.rows_per_date(spark, lake_root, lake.BRONZE)


def register_lake_tables(spark: SparkSession, root: str) -> DataFrame:
    lake_root = archive_lake(spark, root, new_run_folder(spark, "lake-register"))
    names = lake.register_tables(spark, lake_root, lake.BRONZE)
    return lake.table_row_counts(spark, names, list(lake.BRONZE))


def lake_requested_rides_sql(spark: SparkSession, root: str) -> DataFrame:
    lake_root = archive_lake(spark, root, new_run_folder(spark, "lake-sql"), ("rides",))
    (name,) = lake.register_tables(spark, lake_root, ("rides_data",))
    return lake.requested_rides_sql(spark, name)


def ingest_counters(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Counters observed by the archive queries themselves, summed over micro-batches."""
    run = new_run_folder(spark, "ingest-counters")
    reports = counters.CounterTotals()
    spark.streams.addListener(reports)
    try:
        qs = archive.start_lake_archive(spark, "files", _sources(root), f"{run}/lake", f"{run}/checkpoints",
                                        observe=True, max_files_per_trigger=max_files_per_trigger)
        runner.run_together(spark, list(qs.values()))
        reports.wait_for(qs.values())
    finally:
        spark.streams.removeListener(reports)
    rows = []
    for kind, topic in (("gps", schemas.GPS_TOPIC), ("rides", schemas.RIDES_TOPIC)):
        t = reports.totals.get(counters.observation_name(kind), {})
        rows.append((topic, int(t.get("processed_messages", 0)), int(t.get("decoded_rows", 0)),
                     int(t.get("requested_rides", 0)) if kind == "rides" else None))
    return spark.createDataFrame(
        rows, "topic STRING, processed_messages BIGINT, decoded_rows BIGINT, requested_rides BIGINT")


def ingest_counter_history(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records, decoded rows and ride requests of each topic and date, with running totals."""
    run = new_run_folder(spark, "counter-history")
    rides, gps = _streams(spark, root, max_files_per_trigger)
    logs = {"rides": f"{run}/counters/rides", "gps": f"{run}/counters/gps"}
    runner.run_together(spark, [
        counters.start_counter_log(records, kind, logs[kind], f"{run}/checkpoints/{kind}")
        for kind, records in (("rides", rides), ("gps", gps))
    ])
    return counters.counter_history(spark, *logs.values())


# --- silver and gold lake builds ------------------------------------------------------


def silver_lake_build(spark: SparkSession, root: str) -> DataFrame:
    lake_root = archive_lake(spark, root, new_run_folder(spark, "silver-build"))
    lake.build_silver(spark, lake_root)
    return lake.rows_per_date(spark, lake_root, lake.SILVER)


def gold_lake_build(spark: SparkSession, root: str) -> DataFrame:
    lake_root = archive_lake(spark, root, new_run_folder(spark, "gold-build"))
    lake.build_silver(spark, lake_root)
    names = lake.build_gold(spark, lake_root, feeds.zones(spark, root))
    return lake.table_row_counts(spark, names, list(lake.GOLD))


def malformed_message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    path = f"{new_run_folder(spark, 'quarantine')}/quarantine"
    lake.quarantine(feeds.gps_records(spark, root), feeds.ride_records(spark, root), path)
    return spark.read.parquet(path)


# --- surge detection and its consumers ------------------------------------------------


def publish_alerts(spark: SparkSession, root: str, run: str, max_files_per_trigger: int | None = None) -> str:
    """Run surge detection over both topics; returns the alert topic folder."""
    rides, gps = _streams(spark, root, max_files_per_trigger)
    topic = f"{run}/topics/{schemas.SURGE_ALERTS_TOPIC}"
    q = ssurge.start_surge_alerts(ssurge.stream_balance(rides, gps), "files", topic, f"{run}/checkpoints/surge")
    runner.run_together(spark, [q])
    return topic


def surge_detection_stream(spark: SparkSession, root: str) -> DataFrame:
    topic = publish_alerts(spark, root, new_run_folder(spark, "surge"))
    final = ssurge.latest_per_key(ssurge.decoded_alerts(read_messages(spark, topic)))
    return final.select("key", F.to_json(F.struct("zone", "ride_requests", "active_drivers")).alias("value"))


def _consume_alerts(spark: SparkSession, root: str, name: str, build, fmt: str = "parquet") -> tuple[str, str]:
    run = new_run_folder(spark, name)
    topic = publish_alerts(spark, root, run)
    alerts = ssurge.decoded_alerts(message_stream(spark, "files", topic, schemas.SURGE_ALERTS_TOPIC))
    sink = f"{run}/sinks/{name}"
    q = ssurge.start_consumer(build(alerts), sink, f"{run}/checkpoints/{name}", fmt)
    runner.run_together(spark, [q])
    return run, sink


def pricing_service_feed(spark: SparkSession, root: str) -> DataFrame:
    _, sink = _consume_alerts(spark, root, "pricing", ssurge.pricing_feed)
    return ssurge.latest_per_key(spark.read.parquet(sink)).select("zone", "multiplier", "message")


def notification_service_feed(spark: SparkSession, root: str) -> DataFrame:
    _, sink = _consume_alerts(spark, root, "notifications", ssurge.notification_feed)
    return ssurge.latest_per_key(spark.read.parquet(sink)).select("zone", "message")


def dashboard_service_log(spark: SparkSession, root: str) -> DataFrame:
    _, sink = _consume_alerts(spark, root, "dashboard", ssurge.dashboard_lines, fmt="text")
    return spark.read.text(sink).select(F.col("value").alias("line"))


# --- matching and dispatch ------------------------------------------------------------------


def _nearest(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    rides, gps = _streams(spark, root, max_files_per_trigger)
    return smatching.stream_nearest_driver(ssilver.timely_stream(rides, "rides"), ssilver.timely_stream(gps, "gps"),
                                           feeds.zones(spark, root))


def stream_nearest_driver(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Nearest recent ping per request, for the requests the watermark has closed."""
    run = new_run_folder(spark, "stream-nearest")
    q = ssurge.start_consumer(_nearest(spark, root, max_files_per_trigger), f"{run}/sinks/nearest",
                              f"{run}/checkpoints/nearest")
    runner.run_together(spark, [q])
    return spark.read.parquet(f"{run}/sinks/nearest")


def dispatch_nearest_driver(spark: SparkSession, root: str) -> DataFrame:
    """One dispatch instruction per published match of a request with its nearest driver."""
    run = new_run_folder(spark, "dispatch")
    topic = f"{run}/topics/{schemas.MATCHED_RIDES_TOPIC}"
    matching = smatching.start_publish_matches(smatching.match_messages(_nearest(spark, root)), topic,
                                               f"{run}/checkpoints/matching")
    runner.run_together(spark, [matching])
    lines = smatching.dispatch_feed(spark.readStream.schema(MESSAGE).parquet(topic))
    q = ssurge.start_consumer(lines, f"{run}/sinks/dispatch_log", f"{run}/checkpoints/dispatch")
    runner.run_together(spark, [q])
    return spark.read.schema(lines.schema).parquet(f"{run}/sinks/dispatch_log")


# --- streaming silver and gold ------------------------------------------------------------------


def stream_silver_dedup(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Silver pings and rides written continuously, deduplicated within the watermark."""
    run = new_run_folder(spark, "stream-silver")
    rides, gps = _streams(spark, root, max_files_per_trigger)
    qs = [
        ssilver.start_silver_sink(ssilver.silver_stream(gps, "gps"), f"{run}/lake/silver_gps", f"{run}/checkpoints/gps"),
        ssilver.start_silver_sink(ssilver.silver_stream(rides, "rides"), f"{run}/lake/silver_rides",
                                  f"{run}/checkpoints/rides"),
    ]
    runner.run_together(spark, qs)
    return lake.rows_per_date(spark, f"{run}/lake", lake.SILVER)


def stream_surge_trends(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly surge trends of the windows closed by the watermark."""
    run = new_run_folder(spark, "stream-trends")
    rides, gps = _streams(spark, root, max_files_per_trigger)
    trends = ssilver.stream_surge_trends(ssilver.timely_stream(rides, "rides"), ssilver.timely_stream(gps, "gps"))
    q = ssurge.start_consumer(trends, f"{run}/sinks/trends", f"{run}/checkpoints/trends")
    runner.run_together(spark, [q])
    return spark.read.parquet(f"{run}/sinks/trends")


def driver_online_sessions_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Closed driver sessions from the ping stream (session windows, append mode)."""
    run = new_run_folder(spark, "stream-sessions")
    _, gps = _streams(spark, root, max_files_per_trigger)
    sessions = ssilver.stream_online_sessions(ssilver.timely_stream(gps, "gps"))
    q = ssurge.start_consumer(sessions, f"{run}/sinks/sessions", f"{run}/checkpoints/sessions")
    runner.run_together(spark, [q])
    return spark.read.parquet(f"{run}/sinks/sessions")
