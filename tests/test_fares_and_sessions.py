"""Fare texts of very high multipliers, sessions with several pings in a second, and pruned merges."""

from pyspark.sql import functions as F

from fleetflow.operators import drivers, surge
from fleetflow.plans import lake


def test_high_multipliers_are_written_in_plain_digits(spark):
    alerts = spark.createDataFrame([("harbor", 12_345_678, 0)], "zone string, ride_requests long, active_drivers long")
    row = surge.surge_pricing(alerts).first()
    assert (row.multiplier, row.message) == (12345678.0, "Surge in harbor → 12345678.0x fares")


def test_pings_of_one_second_stay_in_one_session(spark):
    pings = spark.range(3000).select(
        F.lit("driver_1").alias("driver_id"),
        F.concat(F.lit("zone_"), F.col("id") % 7).alias("zone"),
        F.lit(0.0).alias("lat"),
        F.col("id").cast("double").alias("lon"),
        (F.col("id") % 3 * 1000).alias("timestamp"),
    )
    sessions = drivers.driver_online_sessions(pings).collect()
    assert sorted(s.pings for s in sessions) == [1000, 1000, 1000]


def test_sessions_break_only_after_the_gap(spark):
    # Made up for the test: gaps of 600 and 601 seconds, zones that overlap, repeats, and rows that lack a field.
    rows = [("d", z, t) for z, t in [("a", 599), ("b", 600), ("a", 1199), ("b", 1799), (None, 1799), ("a", 2400), ("a", 2400),
                                     ("c", 2999), ("b", 3599), ("a", 4200), ("a", -5)]]
    rows += [("e", None, 7), (None, "a", 600), (None, "a", 5000), ("d", "a", None), ("f", "a", None)]
    pings = spark.createDataFrame(rows, "driver_id string, zone string, timestamp long")
    found = drivers.driver_online_sessions(pings).select(
        "driver_id", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "pings", "zones").collect()
    assert sorted(map(tuple, found)) == [
        ("d", -5, -5, 1, 1), ("d", 599, 1799, 5, 2), ("d", 2400, 3599, 4, 3), ("d", 4200, 4200, 1, 1), ("e", 7, 7, 1, 0)]


def test_a_merge_adds_only_new_rows(spark, scratch):
    rows = spark.createDataFrame([("a", "2026-03-02"), ("b", "2026-03-03")], "k string, event_date string")
    rows = rows.withColumn("event_date", F.to_date("event_date"))
    path = f"{scratch}/table"
    rows.write.partitionBy("event_date").parquet(path)
    more = rows.filter("k = 'b'").union(rows.filter("k = 'b'").withColumn("k", F.lit("c")))
    lake.merge_new_rows(spark, path, more, ["k"])
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == ["a", "b", "c"]


def test_balance_counts_both_ends_of_the_span(spark):
    asked, pinged = [0, 9, 10, 19, 20, 20, 35], [0, 1, 9, 10, 11, 24, 25, 25, 36]
    rides = spark.createDataFrame([(f"r{i}", "dock", "requested", t) for i, t in enumerate(asked)],
                                  "ride_id string, pickup_zone string, status string, timestamp long")
    gps = spark.createDataFrame([("d", "dock", t) for t in pinged], "driver_id string, zone string, timestamp long")
    found = {r.timestamp: (r.ride_requests, r.active_drivers) for r in surge.trailing_balance(rides, gps, 10).collect()}
    assert found == {t: tuple(sum(t - 10 <= x <= t for x in of) for of in (asked, pinged)) for t in asked}
