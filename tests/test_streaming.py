"""Streams against batch: restarts, several micro-batches and late rows.

Ids, zones and payloads written here are made up for the tests.
"""

import shutil
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from fleetflow import schemas
from fleetflow.operators import surge
from fleetflow.plans import batch, streams
from fleetflow.sources import feeds
from fleetflow.sources.codec import decode_rides
from fleetflow.streaming import archive, counters, runner
from records import records


def _split_copy(spark, src, dst, parts):
    """Copy a record table into ``parts`` files, split by offset order."""
    df = spark.read.parquet(src).withColumn("_part", F.ntile(parts).over(
        Window.orderBy("partition", "offset")))
    for i in range(1, parts + 1):
        df.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{dst}/part={i}")


def test_archive_restart_takes_only_new_records(spark, scratch):
    root = f"{data_dir()}/sf0.001"
    _split_copy(spark, feeds.table_path(root, "ride_feed"), f"{scratch}/all", 2)
    shutil.copytree(f"{scratch}/all/part=1", f"{scratch}/in/part=1")

    def run():
        recs = feeds.topic_stream(spark, "files", schemas.RIDES_TOPIC, f"{scratch}/in")
        q = archive.start_archive(archive.bronze_rows(recs, "rides"), f"{scratch}/lake", f"{scratch}/ck")
        runner.run_together(spark, [q])

    run()
    run()
    shutil.copytree(f"{scratch}/all/part=2", f"{scratch}/in/part=2")
    run()
    got = sorted(map(tuple, spark.read.parquet(f"{scratch}/lake").drop("event_date").collect()), key=repr)
    want = sorted(map(tuple, decode_rides(feeds.ride_records(spark, root)).collect()), key=repr)
    assert got == want


@pytest.fixture(scope="module")
def daily(spark):
    """Both feeds as five files in order of arrival; the first ones hold made-up times far in the future."""
    root, source = tempfile.mkdtemp(prefix="fleetflow-daily-"), f"{data_dir()}/sf0.01"
    ahead = (2147483648, 1772500000000)
    pings = [{"driver_id": "d1", "zone": "midtown", "lat": 1.0, "lon": 2.0, "timestamp": t} for t in ahead]
    events = [{"ride_id": "r1", "pickup_zone": "midtown", "status": "requested", "timestamp": t} for t in ahead]
    for name, topic, wrong in (("gps_feed", schemas.GPS_TOPIC, pings), ("ride_feed", schemas.RIDES_TOPIC, events)):
        rows = spark.read.parquet(feeds.table_path(source, name)).withColumn("part", F.ntile(5).over(Window.orderBy("timestamp")))
        for part in range(1, 6):
            taken = rows.filter(F.col("part") == part).drop("part")
            if part == 1:
                taken = taken.unionByName(records(spark, topic, wrong, 10**9))
            taken.coalesce(1).write.mode("append").parquet(feeds.table_path(root, name))
    feeds.zones(spark, source).write.parquet(feeds.table_path(root, "zones"))
    return root


FIRST, CLOSED = datetime(2026, 3, 1), datetime(2026, 3, 15)


def test_stream_silver_keeps_every_row_after_a_wrong_clock(spark, daily):
    got = streams.stream_silver_dedup(spark, daily, 1)
    want = streams.silver_lake_build(spark, daily)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


@pytest.mark.parametrize("stream, table, time", [
    (streams.stream_surge_trends, batch.surge_trends_hourly, "window_start"),
    (streams.driver_online_sessions_stream, batch.driver_online_sessions, "session_end"),
    (streams.stream_nearest_driver, batch.nearest_driver_match, "ride_ts"),
])
def test_windows_over_several_batches_equal_the_batch_answer(spark, daily, stream, table, time):
    want = table(spark, daily)
    at = F.timestamp_seconds(time) if time == "ride_ts" else F.col(time)
    closed = at.between(F.lit(FIRST), F.lit(CLOSED))
    got = stream(spark, daily, 1).select(*want.columns).filter(closed)
    assert got.count() > 500
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.filter(closed).collect()))


def test_counters_outlast_the_recent_reports(spark, daily):
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1")
    try:
        got = {r.topic: r.processed_messages for r in streams.ingest_counters(spark, daily, 1).collect()}
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert got == {schemas.GPS_TOPIC: feeds.gps_records(spark, daily).count(),
                   schemas.RIDES_TOPIC: feeds.ride_records(spark, daily).count()}


def test_ingest_counters_sum_over_batches_and_restart(spark, scratch):

    root = f"{data_dir()}/sf0.001"
    _split_copy(spark, feeds.table_path(root, "ride_feed"), f"{scratch}/all", 3)
    shutil.copytree(f"{scratch}/all/part=1", f"{scratch}/in/part=1")
    shutil.copytree(f"{scratch}/all/part=2", f"{scratch}/in/part=2")
    reports = counters.CounterTotals()
    spark.streams.addListener(reports)

    def run():
        recs = counters.observe_ingest(
            feeds.topic_stream(spark, "files", schemas.RIDES_TOPIC, f"{scratch}/in", 1), "rides")
        q = archive.start_archive(archive.bronze_rows(recs, "rides"), f"{scratch}/lake", f"{scratch}/ck")
        runner.run_together(spark, [q])
        reports.wait_for([q])

    run()
    shutil.copytree(f"{scratch}/all/part=3", f"{scratch}/in/part=3")
    run()
    spark.streams.removeListener(reports)
    totals = reports.totals[counters.observation_name("rides")]
    decoded = decode_rides(feeds.ride_records(spark, root))
    assert totals["processed_messages"] == decoded.count()
    assert totals["requested_rides"] == decoded.filter(F.col("status") == "requested").count()
    assert totals["decoded_rows"] == decoded.dropna(how="all").count()


def test_an_observed_archive_parses_each_payload_once(spark, scratch):
    source = {"rides": feeds.table_path(f"{data_dir()}/sf0.001", "ride_feed")}
    (q,) = archive.start_lake_archive(spark, "files", source, f"{scratch}/lake", f"{scratch}/ck", observe=True).values()
    runner.run_together(spark, [q])
    plan = q._jsq.explainInternal(False)
    assert "CollectMetrics" in plan and plan.count("from_json") == 1


def test_decoded_rows_give_the_counters_of_their_records(spark):
    payloads = ["", "{}", "{bad", '{"status": "requested"}', '{"status": "Requested"}', '{"status": ["requested"]}',
                '{"status": "requested"} x', '{"ride_id": 7}', '{"timestamp": "7"}', '{"timestamp": 7}', '{"other": 1}']
    recs = records(spark, schemas.RIDES_TOPIC, payloads)
    recs = recs.union(recs.limit(1).withColumn("value", F.lit(None).cast("binary"))).unionAll(recs.filter("offset = 3"))
    rows = archive.bronze_rows(recs, "rides")
    found = [tuple(df.agg(*counters._counters("rides", decoded)).first()) for df, decoded in ((recs, False), (rows, True))]
    assert found == [(13, 4, 2)] * 2
