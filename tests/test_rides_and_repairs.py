"""Trips and message repairs on small tables and against plain versions.

Drivers, rides and payloads written here are made up for the tests.
"""

import json
import re
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from conftest import data_dir
from fleetflow.operators import trips
from fleetflow.plans import replay, rides
from fleetflow.sources import feeds
from records import records

DAY = 1_772_409_600  # 2026-03-02
SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
FIELDS = {"gps_topic": ["driver_id", "zone", "lat", "lon", "timestamp"], "rides_topic": ["ride_id", "pickup_zone", "dropoff_zone", "status", "timestamp"]}


def test_overlapping_trips_count_once_and_only_in_online_hours(spark):
    driven = spark.createDataFrame(
        [("a", "d", DAY, DAY + 600), ("b", "d", DAY + 300, DAY + 900), ("c", "d", DAY + 100, DAY + 200), ("e", "d", DAY + 3500, DAY + 7300)],
        "ride_id string, driver_id string, start_ts long, end_ts long",
    )
    pings = spark.createDataFrame([("d", "x", 0.0, 0.0, DAY), ("d", "x", 1.0, 1.0, DAY + 7200), ("f", "x", 1.0, 1.0, DAY)], "driver_id string, zone string, lat double, lon double, timestamp long")
    found = {r.driver_id: (r.online_hours, r.trips, r.busy_seconds) for r in trips.driver_trip_utilization(pings, driven).collect()}
    assert found == {"d": (2, 4, 900 + 100 + 100), "f": (1, 0, 0)}
    tracks = {r.ride_id: (r.pings, r.distance_m) for r in trips.trip_tracks(pings, driven).collect()}
    assert tracks == {"a": (0, None), "b": (0, None), "c": (0, None), "e": (1, 0.0)}


def test_the_latest_match_names_the_driver(spark):
    at = lambda s: datetime.fromtimestamp(DAY + s, timezone.utc)
    matches = spark.createDataFrame(
        [("r", "d1", at(0)), ("r", " d2", at(9.5)), ("r", "d3", at(9.1)), ("r", None, at(20)), ("q", "d1", at(0)), ("late", "d1", at(0))],
        "ride_id string, driver_id string, matched timestamp",
    )
    events = [("r", DAY + 9), ("r", DAY + 50), ("r", DAY + 60), ("late", DAY + 14_401)]
    done = spark.createDataFrame([(r, "completed", t) for r, t in events], "ride_id string, status string, timestamp long")
    assert [tuple(r) for r in trips.trips(matches, done).collect()] == [("r", "d3", DAY + 9, DAY + 50)]


def test_a_rerun_replaces_the_ride_table(spark, scratch):
    root = f"{data_dir()}/sf0.001"
    first = rides.ride_timeline_build(spark, root, scratch).count()
    assert rides.ride_timeline_build(spark, root, scratch).count() == first == spark.read.parquet(f"{scratch}/ride_timeline").count()


def plain_repair(topic, value):
    """What silver holds of a payload once repaired, or None."""
    try:
        said = json.loads(value, parse_int=Decimal, parse_float=Decimal, parse_constant=lambda c: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return None
    if not isinstance(said, dict):
        return None
    row = {}
    for name in FIELDS[topic]:
        similar = [k for k in said if k.replace("_", "").lower() == name.replace("_", "")]
        v = said[name] if name in said else said[similar[0]] if len(similar) == 1 else None
        if name in ("lat", "lon", "timestamp"):
            if isinstance(v, str) and re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", v, re.ASCII):
                v = Decimal(v)
            row[name] = v if isinstance(v, Decimal) else None
        else:
            row[name] = (v.strip(SPACE) if isinstance(v, str) else "") or None
    seconds = row["timestamp"]
    if seconds is not None:
        seconds = seconds // 1 - (seconds % 1 < 0)
        seconds = seconds // 1000 if seconds > 253402300799 else seconds
    name, zone = row[FIELDS[topic][0]], row["zone" if topic == "gps_topic" else "pickup_zone"]
    if None in (name, zone, seconds) or not 0 <= seconds <= 253402300799:
        return None
    if topic == "gps_topic":
        if any(row[c] is not None and abs(row[c]) > most for c, most in (("lat", 90), ("lon", 180))):
            return None
    elif (row["status"] or "").lower() not in ("requested", "accepted", "completed"):
        return None
    return name, zone.lower(), int(seconds)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_sends_each_repaired_message_once(spark, scratch, folder):
    root = f"{data_dir()}/{folder}"
    want = {}
    for read, kind in ((feeds.gps_records, "gps"), (feeds.ride_records, "rides")):
        for r in replay._rejected(read(spark, root), kind).collect():
            if found := plain_repair(r.topic, (r.value or b"").decode(errors="replace")):
                want[r.topic, r.partition, r.offset] = found
    for _ in range(2):
        sent = replay.quarantine_replay(spark, root, scratch).collect()
        assert {(r.topic, r.partition, r.offset): (r.id, r.zone, r.timestamp) for r in sent} == want and len(sent) == len(want) > 0


def test_repaired_messages_have_the_producers_form(spark, scratch):
    gps = records(spark, "gps_topic", [
        {"driverId": " d", "Zone": "A", "lat": "1.5", "lon": 2, "timestamp": "1772409600123", "note": 1},
        {"driver_id": "d", "zone": "a", "lat": 1, "lon": 2, "timestamp": 1772409600},
        {"driver_id": "d", "ZONE": "a", "Zone": "b", "timestamp": 1772409600},
        {"driver_id": None, "Driver_ID": "d", "zone": "a", "timestamp": 1772409600},
        {"driver_id": "d", "zone": "a", "lat": "95", "timestamp": 1772409600.9},
        "{'driver_id': 'd'}",
    ])
    rides_sent = records(spark, "rides_topic", [{"RideID": "r", "pickup_zone": "a", "Status": "Requested", "timestamp": 1772409600.9}])
    sent = replay.replay(gps, rides_sent, scratch).collect()
    assert Counter((r.topic, r.offset) for r in sent) == Counter([("gps_topic", 0), ("rides_topic", 0)])
    values = {r.topic: json.loads(r.value) for r in sent}
    assert values["gps_topic"] == {"driver_id": " d", "zone": "A", "lat": 1.5, "lon": 2.0, "timestamp": 1772409600}
    assert values["rides_topic"] == {"ride_id": "r", "pickup_zone": "a", "status": "Requested", "timestamp": 1772409600}
