"""The lake's audit, trends brought up to date, and fares of single rides.

Rides and pings written here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fleetflow.operators import silver, surge
from fleetflow.plans import audit, lake, streams
from fleetflow.schemas import GPS_FIELDS, RIDE_FIELDS

DAY = 1_772_409_600  # 2026-03-02
RIDE, PING = "ride_id string, pickup_zone string, dropoff_zone string, status string, timestamp long", "driver_id string, zone string, lat double, lon double, timestamp long"


def events(spark, rides, pings):
    """Silver tables from (ride, zone, second) and (driver, zone, second)."""
    r = spark.createDataFrame([(i, z, None, "requested", DAY + t) for i, z, t in rides], RIDE)
    g = spark.createDataFrame([(i, z, None, None, DAY + t) for i, z, t in pings], PING)
    return silver.silver_rides(r), silver.silver_gps(g)


def test_a_missing_part_of_silver_fails_the_audit(spark, scratch):
    root = f"{data_dir()}/sf0.001"
    lake_root = streams.archive_lake(spark, root, scratch)
    lake.build_silver(spark, lake_root)
    assert audit.reconcile(spark, root, lake_root).filter("bronze_rows <> rejected + repeats + silver_rows").isEmpty()
    more = spark.read.parquet(f"{lake_root}/silver_rides").filter("event_date = date'2026-03-03'").limit(1)
    more.write.mode("append").partitionBy("event_date").parquet(f"{lake_root}/silver_rides")
    with pytest.raises(ValueError, match="silver_rides holds .* 2026-03-03"):
        audit.reconcile(spark, root, lake_root)


def test_fares_follow_the_hour_up_to_the_request(spark):
    rides = [("a", "x", 3600), ("b", "x", 7200), ("c", "x", 7200), ("d", "x", 7201), ("e", "y", 10), ("f", "x", 90_000)]
    pings = [("p", "x", 3600), ("p", "x", 7202), ("q", "y", 11)]
    found = {r.ride_id: (r.ride_requests, r.active_drivers, r.multiplier) for r in surge.ride_fares(*events(spark, rides, pings)).collect()}
    assert found == {"a": (1, 1, 1.0), "b": (3, 1, 3.0), "c": (3, 1, 3.0), "d": (3, None, 1.0), "e": (1, None, 1.0), "f": (1, None, 1.0)}


def test_only_touched_hours_are_computed_again(spark, scratch):
    old = events(spark, [("a", "x", 0), ("b", "y", 10), ("c", "x", 90_000)], [("p", "x", 5), ("p", "y", 5), ("p", "x", 90_001)])
    new = events(spark, [("d", "x", 20), ("a", "x", 0), ("e", "z", 20)], [("q", "x", 4000)])
    for table, rows in zip(("silver_rides", "silver_gps"), old, strict=True):
        rows.write.partitionBy("event_date").parquet(f"{scratch}/{table}")
    trends = surge.surge_trends_hourly(*old).withColumn("window_date", F.to_date("window_start"))
    trends.write.partitionBy("window_date").parquet(f"{scratch}/surge_trends_hourly")
    for run in range(2):  # a repeated run changes nothing
        lake.add_events(spark, scratch, *new, f"{scratch}/staging-{run}")
        both = (old[0].union(new[0]).dropDuplicates(list(RIDE_FIELDS)), old[1].union(new[1]).dropDuplicates(list(GPS_FIELDS)))
        due = sorted(map(str, surge.surge_trends_hourly(*both).collect()))
        assert sorted(map(str, spark.read.parquet(f"{scratch}/surge_trends_hourly").drop("window_date").collect())) == due
    touched = lake.touched_hourly_trends(spark, scratch, *new)
    assert {(r.zone, r.ride_requests) for r in touched.collect()} == {("x", 2), ("z", 1)}
    plan = touched._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "PartitionFilters" in line and "silver_" in line]
    assert scans and all("event_date" in s.split("PartitionFilters: [")[1].split("]")[0] for s in scans)


def test_new_events_are_read_once(spark, scratch):
    old = events(spark, [("a", "x", 0)], [("p", "x", 5)])
    for table, rows in zip(("silver_rides", "silver_gps"), old, strict=True):
        rows.write.partitionBy("event_date").parquet(f"{scratch}/{table}")
    trends = surge.surge_trends_hourly(*old).withColumn("window_date", F.to_date("window_start"))
    trends.write.partitionBy("window_date").parquet(f"{scratch}/surge_trends_hourly")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    new = events(spark, [("b", "x", 20), ("c", "y", 20)], [("q", "x", 4000)])
    lake.add_events(spark, scratch, *[e.mapInArrow(counted, e.schema) for e in new], f"{scratch}/staging")
    assert read.value == 3
