"""Stores that streams keep up to date: repaired trends, counters and the alert log.

Ids, zones and times written here are made up for the tests.
"""

from datetime import datetime, timedelta, timezone

from fleetflow import schemas
from fleetflow.plans import batch
from fleetflow.sources import feeds
from fleetflow.streaming import counters, runner, trends
from records import records

START = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)
FEEDS = {schemas.RIDES_TOPIC: "ride_feed", schemas.GPS_TOPIC: "gps_feed"}


def ride(ride_id, at, zone="midtown", status="requested"):
    return {"ride_id": ride_id, "pickup_zone": zone, "status": status, "timestamp": int(at.timestamp())}


def ping(driver_id, at, zone="midtown"):
    return {"driver_id": driver_id, "zone": zone, "lat": 1.0, "lon": 2.0, "timestamp": int(at.timestamp())}


def arrive(spark, root, rides, pings, at):
    """Add one file of records to each feed."""
    for topic, payloads in ((schemas.RIDES_TOPIC, rides), (schemas.GPS_TOPIC, pings)):
        rows = records(spark, topic, payloads, record_ts=at)
        rows.coalesce(1).write.mode("append").parquet(feeds.table_path(root, FEEDS[topic]))


def streams(spark, root):
    return [feeds.topic_stream(spark, "files", topic, feeds.table_path(root, name), 1) for topic, name in FEEDS.items()]


def rows(df):
    return sorted(map(repr, df.collect()))


def test_repaired_trends_equal_the_batch_answer_for_all_clocks(spark, scratch):
    store = f"{scratch}/store"

    def run():
        runner.run_together(spark, [trends.start_trends(trends.trend_events(*streams(spark, scratch)), store, f"{scratch}/ck")])

    def want():
        return rows(batch.surge_trends_hourly(spark, scratch))

    odd = [datetime(1970, 1, 1, tzinfo=timezone.utc), datetime(2038, 1, 19, 4, tzinfo=timezone.utc)]
    arrive(spark, scratch, [ride("r1", START), ride("r2", START), ride("r3", START), *[ride("r4", t) for t in odd]],
           [ping("d1", START), ping("d1", odd[0])], START)
    arrive(spark, scratch, [ride("r5", START + timedelta(hours=3))], [], START + timedelta(hours=3))
    run()
    assert rows(trends.current_trends(spark, store)) != want()
    assert trends.repair_late(spark, store) == 3
    assert rows(trends.current_trends(spark, store)) == want()

    # A day later: copies of events that were taken in time, and one that comes only now.
    arrive(spark, scratch, [ride("r1", START), ride("r6", START)], [ping("d1", START), ping("d2", START)], START + timedelta(days=1))
    run()
    assert trends.repair_late(spark, store) == 4
    assert rows(trends.current_trends(spark, store)) == want()
    versions = spark.read.parquet(f"{store}/trends").count()
    assert trends.repair_late(spark, store) == 0
    assert spark.read.parquet(f"{store}/trends").count() == versions

    # A repaired window stays right when the stream touches it again.
    arrive(spark, scratch, [ride("r7", START)], [], START + timedelta(hours=1))
    run()
    assert rows(trends.current_trends(spark, store)) == want()


def test_live_batches_read_only_the_dates_they_touch(spark, scratch):
    for day in range(3):
        at = START + timedelta(days=day)
        arrive(spark, scratch, [ride(f"r{day}", at)], [ping("d1", at)], at)
    store = f"{scratch}/store"
    runner.run_together(spark, [trends.start_trends(trends.trend_events(*streams(spark, scratch)), store, f"{scratch}/ck")])
    versions = spark.read.schema(trends.TRENDS).parquet(f"{store}/trends").groupBy("as_of").count().collect()
    assert sorted(map(tuple, versions)) == [(0, 1), (1, 1), (2, 1)]
    held = trends.stored_events(spark, store).filter(f"event_date in (date'{START:%Y-%m-%d}')")
    assert "PartitionFilters: [isnotnull(event_date" in held._jdf.queryExecution().toString()


def test_touched_windows_are_found_once_per_batch(spark, scratch, monkeypatch):
    plans, compute = [], trends.surge.surge_trends_hourly

    def noted(requests, pings):
        plans.extend(df._jdf.queryExecution().optimizedPlan().toString() for df in (requests, pings))
        return compute(requests, pings)

    def kept():
        return spark.sparkContext._jsc.getPersistentRDDs().size()

    monkeypatch.setattr(trends.surge, "surge_trends_hourly", noted)
    before, store = kept(), f"{scratch}/store"
    arrive(spark, scratch, [ride("r1", START)], [ping("d1", START), ping("d1", START - timedelta(days=9))], START)
    runner.run_together(spark, [trends.start_trends(trends.trend_events(*streams(spark, scratch)), store, f"{scratch}/ck")])
    assert trends.repair_late(spark, store) == 1
    assert len(plans) == 4 and all("InMemoryRelation" in p for p in plans)
    assert kept() == before


def test_counters_continue_after_a_restart(spark, scratch):
    def run():
        rides, _ = streams(spark, scratch)
        runner.run_together(spark, [counters.start_counter_log(rides, "rides", f"{scratch}/log", f"{scratch}/ck")])
        got = counters.counter_history(spark, f"{scratch}/log").orderBy("batch_date").collect()
        return [tuple(r)[2:] for r in got]

    arrive(spark, scratch, [ride("r1", START), "no object"], [], START)
    assert run() == [(2, 1, 1, 2, 1, 1)]
    arrive(spark, scratch, [ride("r1", START, status="completed")], [], START + timedelta(days=1))
    arrive(spark, scratch, [ride("r2", START)], [], START + timedelta(days=2))
    assert run() == [(2, 1, 1, 2, 1, 1), (1, 1, 0, 3, 2, 1), (1, 1, 1, 4, 3, 2)]
    assert len(run()) == 3
