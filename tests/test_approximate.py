"""Approximate answers against exact ones, within their stated error bounds."""

import math

from pyspark.sql import functions as F

from conftest import data_dir
from fleetflow.functions.time import SECONDS_PER_HOUR, bucket_start
from fleetflow.operators import quality
from fleetflow.plans import batch, inputs
from fleetflow.sources import feeds


def test_approx_distinct_drivers_within_bounds(spark):
    root = f"{data_dir()}/sf0.01"
    approx = {(r.hour_start, r.zone): r.drivers for r in batch.approx_distinct_drivers_hourly(spark, root).collect()}
    pings = inputs.silver_gps(spark, root)
    exact_df = pings.groupBy(bucket_start(F.col("timestamp"), SECONDS_PER_HOUR).alias("h"), "zone").agg(
        F.count_distinct("driver_id").alias("n"))
    exact = {(r.h, r.zone): r.n for r in exact_df.collect()}
    assert set(approx) == set(exact)
    within5 = 0
    for k, n in exact.items():
        err = abs(approx[k] - n) / n
        if n < 20:
            assert approx[k] == n
        assert err <= 0.15
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(exact)


def test_lag_quantiles_within_rank_error(spark):
    root = f"{data_dir()}/sf0.01"
    recs = feeds.gps_records(spark, root).unionByName(feeds.ride_records(spark, root))
    lags = quality.with_lag(recs).select("topic", F.to_date(F.col("record_ts")).alias("d"), "lag_s").collect()
    groups = {}
    for r in lags:
        groups.setdefault((r.topic, r.d), []).append(r.lag_s)
    got = batch.ingest_lag_quantiles(spark, root).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.topic, r.record_date)])
        n = len(vals)
        assert r.p50_lag_s <= r.p95_lag_s <= r.p99_lag_s
        for q, v in ((0.5, r.p50_lag_s), (0.95, r.p95_lag_s), (0.99, r.p99_lag_s)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n + 1e-9
