"""One-to-one assignment against a plain sequential greedy."""

import pytest

from compare import duckdb_views
from conftest import data_dir
from fleetflow.plans import batch, reference

CANDIDATES = """
, c AS (
  SELECT r.ride_id, r.pickup_zone, r.dropoff_zone, r."timestamp" AS ride_ts,
         g.driver_id, g.lat, g.lon, g."timestamp" AS ping_ts,
         CAST(round(2 * 6371000.0 * asin(sqrt(
             pow(sin(radians(z.lat - g.lat) / 2), 2)
             + cos(radians(g.lat)) * cos(radians(z.lat)) * pow(sin(radians(z.lon - g.lon) / 2), 2)))) AS BIGINT) AS distance_m
  FROM silver_rides r JOIN zones z ON z.zone = r.pickup_zone
  JOIN silver_gps g ON g.zone = r.pickup_zone AND g.lat IS NOT NULL AND g.lon IS NOT NULL
   AND g."timestamp" BETWEEN r."timestamp" - 3600 AND r."timestamp"
  WHERE r.status = 'requested'
)
SELECT * FROM c
"""


def sequential_greedy(rows, busy_s=900):
    def req_key(r):
        return (r[3], r[0], r[1], r[2] is not None, r[2] or "")

    def rank(r):
        return (r[8], r[4], r[7], r[5], r[6])

    rows = sorted(rows, key=lambda r: (req_key(r), rank(r)))
    busy, out, current, taken = {}, [], None, False
    for r in rows:
        k = req_key(r)
        if k != current:
            current, taken = k, False
        if taken:
            continue
        last = busy.get(r[4])
        if last is not None and r[3] - last < busy_s:
            continue
        busy[r[4]] = r[3]
        taken = True
        out.append(r)
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_assignment_equals_sequential_greedy(spark, folder):
    root = f"{data_dir()}/{folder}"
    con = duckdb_views(root)
    sql = reference._read("decoded_feeds").rstrip() + "\n" + CANDIDATES
    want = sequential_greedy(con.sql(sql).fetchall())
    got = sorted(map(tuple, batch.one_to_one_ride_assignment(spark, root).collect()), key=repr)
    assert got == want
    drivers = {}
    for r in got:
        drivers.setdefault(r[4], []).append(r[3])
    for times in drivers.values():
        times.sort()
        assert all(b - a >= 900 for a, b in zip(times, times[1:]))
