"""Hand-written cases for decoding, surge rules, rounding and messages.

All ids, zones and payloads below are made up for the tests.
"""

from pyspark.sql import functions as F

from fleetflow import schemas
from fleetflow.functions.fares import one_decimal
from fleetflow.functions.fares import fare_multiplier
from fleetflow.operators import surge
from fleetflow.sources.codec import decode_gps, decode_rides, is_strict_object
from records import records

GPS = [
    {"driver_id": "d1", "zone": "midtown", "lat": 40.75, "lon": -73.90, "timestamp": 100},
    {"driver_id": "d1", "zone": "midtown", "lat": 40.76, "lon": -73.91, "timestamp": 101},
    {"driver_id": "d2", "zone": "downtown", "lat": 40.71, "lon": -73.94, "timestamp": 102},
    {"driver_id": "d3", "zone": "uptown", "lat": 40.79, "lon": -73.92, "timestamp": 103},
    {"zone": "airport", "lat": 40.77, "lon": -73.86, "timestamp": 104},
    {"driver_id": "d4", "zone": "depot", "lat": 40.72, "lon": -73.87, "timestamp": 105},
    {"driver_id": "d5", "lat": 40.73, "lon": -73.88, "timestamp": 106},
]


def ride(rid, pickup, status="requested", ts=110, dropoff="uptown"):
    d = {"pickup_zone": pickup, "dropoff_zone": dropoff, "status": status, "timestamp": ts}
    if rid is not None:
        d["ride_id"] = rid
    if pickup is None:
        del d["pickup_zone"]
    return d


RIDES = [
    ride("r1", "midtown"), ride("r2", "midtown"), ride("r2", "midtown"),
    ride("r3", "downtown"), ride("r4", "downtown"), ride("r4", "downtown", "completed"),
    ride("r5", "downtown", "Requested"), ride("r6", "uptown"), ride("r7", "uptown"), ride("r8", "uptown"),
    ride(None, "uptown"), ride("r9", "airport"), ride("r10", "harbor"), ride("r11", None),
]


def _balance(spark):
    g = decode_gps(records(spark, schemas.GPS_TOPIC, GPS))
    r = decode_rides(records(spark, schemas.RIDES_TOPIC, RIDES))
    return g, r


def test_demand_supply_edge_table(spark):
    g, r = _balance(spark)
    two_pass = surge.demand_supply(surge.requests_per_zone(r), surge.drivers_per_zone(g))
    one_pass = surge.demand_supply_one_pass(r, g)
    expected = {("midtown", 3, 2), ("downtown", 2, 1), ("uptown", 3, 1), ("airport", 1, 0),
                ("harbor", 1, None), (None, 1, None)}
    assert set(map(tuple, two_pass.collect())) == expected
    assert set(map(tuple, one_pass.collect())) == expected


def test_alert_rules(spark):
    g, r = _balance(spark)
    bal = surge.demand_supply_one_pass(r, g)
    priced = surge.surge_pricing(surge.surge_alerts(bal))
    got = {(x.zone, x.multiplier, x.message) for x in priced.collect()}
    assert got == {("uptown", 3.0, "Surge in uptown → 3.0x fares"), ("airport", 1.0, "Surge in airport → 1.0x fares")}
    no_supply = {x.zone for x in surge.surge_alerts(bal, alert_on_no_supply=True).collect()}
    assert no_supply == {"uptown", "airport", "harbor"}
    distinct = surge.surge_alerts(surge.demand_supply(surge.requests_per_zone(r), surge.drivers_per_zone(g, True)))
    assert {x.zone for x in distinct.collect()} == {"midtown", "uptown", "airport"}


def test_decoding_cases(spark):
    payloads = [
        "{bad", "{}", "", "null", "[]", "{'driver_id': 'd1'}",
        '{"driver_id": "d1", "zone": "z", "timestamp": "7"}',
        '{"driver_id": "d1", "Zone": "z", "timestamp": 7}',
        '{"driver_id": "d1", "zone": "z", "timestamp": 2147483648, "extra": "x"}',
        '{"driver_id": "d1", "timestamp": 1772921540.5}',
        '{"driver_id": "d1", "timestamp": 123456789012345678901234567890}',
        '{"driver_id": "d1", "lat": NaN}',
    ]
    recs = records(spark, schemas.GPS_TOPIC, payloads)
    rows = decode_gps(recs, keep=("offset",)).orderBy("offset").collect()
    for i in range(6):
        assert all(rows[i][f] is None for f in schemas.GPS_FIELDS), payloads[i]
    assert (rows[6].driver_id, rows[6].zone, rows[6].timestamp) == ("d1", "z", None)
    assert (rows[7].zone, rows[7].timestamp) == (None, 7)
    assert rows[8].timestamp == 2147483648
    assert rows[9].timestamp is None and rows[9].driver_id == "d1"
    assert rows[10].timestamp is None and rows[10].driver_id == "d1"
    assert rows[11].driver_id is None
    strict = [r[0] for r in recs.select(is_strict_object(F.col("value"))).collect()]
    assert strict == [False, True, False, False, False, False, True, True, True, True, True, False]


def test_fare_rounding_matches_python_round(spark):
    df = spark.range(0, 1001).withColumnRenamed("id", "a").crossJoin(
        spark.range(1, 201).withColumnRenamed("id", "b"))
    got = df.select("a", "b", one_decimal(F.col("a") / F.col("b")).cast("double").alias("m")).collect()
    bad = [(r.a, r.b) for r in got if r.m != round(r.a / r.b, 1)]
    assert not bad, bad[:10]
    assert len(got) == 200_200


def test_fixture_rounding_cases(spark):
    df = spark.createDataFrame([(43, 20), (45, 20), (49, 20)], "r long, s long")
    got = [r[0] for r in df.select(fare_multiplier(F.col("r"), F.col("s"))).collect()]
    assert got == [2.1, 2.2, 2.5]
