"""Plan shape: pruned and pushed-down scans, no Python UDFs, no pair-all joins."""

import pytest

from conftest import data_dir
from fleetflow.plans import batch, lake, reference


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in reference.names() if hasattr(batch, n)])
def test_no_python_udf_and_no_cartesian(spark, name):
    p = _plan(getattr(batch, name)(spark, f"{data_dir()}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, (name, bad)


def test_decoding_reads_only_the_payload_column(spark):
    df = batch.drivers_per_zone(spark, f"{data_dir()}/sf0.001")
    p = _plan(df)
    assert "ReadSchema: struct<value:binary>" in p


def test_nearest_driver_reduces_pings_before_its_windows(spark):
    p = _plan(batch.nearest_driver_match(spark, f"{data_dir()}/sf0.001"))
    below = p[p.rindex("Window ["):]
    assert "partial_min(best" in below


def test_lake_date_filter_prunes_partitions(spark, scratch):
    from fleetflow.sources import feeds
    root = f"{data_dir()}/sf0.001"
    lake.backfill_bronze(feeds.ride_records(spark, root), "rides", f"{scratch}/rides_data")
    df = spark.read.parquet(f"{scratch}/rides_data").filter("event_date = date'2026-03-03'").select("ride_id")
    p = _plan(df)
    assert "PartitionFilters: [isnotnull(event_date" in p
    assert "ReadSchema: struct<ride_id:string>" in p


@pytest.mark.parametrize("name", ["silver_dedup_gps", "silver_dedup_rides"])
def test_cleaning_parses_each_payload_once(spark, name):
    assert _plan(getattr(batch, name)(spark, f"{data_dir()}/sf0.001")).count("from_json") == 1


@pytest.mark.parametrize("name, texts", [("silver_dedup_gps", 2), ("silver_dedup_rides", 4)])
def test_cleaning_trims_each_text_once(spark, name, texts):
    assert _plan(getattr(batch, name)(spark, f"{data_dir()}/sf0.001")).count("regexp_replace") == texts


def test_fares_add_up_no_span_anew(spark):
    p = _plan(batch.ride_fare_multipliers(spark, f"{data_dir()}/sf0.001"))
    assert "unboundedpreceding$(), currentrow$()" in p and "RangeFrame, -" not in p


def test_sessions_read_and_shuffle_pings_once(spark):
    p = _plan(batch.driver_online_sessions(spark, f"{data_dir()}/sf0.001"))
    assert p.count("FileScan") == 1 and "Join" not in p
    assert p.count("Exchange hashpartitioning") == 3  # to drop repeats, per chunk of time, per driver
