"""Batch and streaming jobs against their DuckDB reference SQL."""

import pytest

from compare import duckdb_views, multiset_diff, rows_of_duckdb, rows_of_spark
from conftest import data_dir
from fleetflow.plans import audit, batch, reference, rides, streams

BATCH = [n for n in reference.names() if hasattr(batch, n)]
RIDES = [n for n in reference.names() if hasattr(rides, n)]
STREAMS = [n for n in reference.names() if hasattr(streams, n)]
JSON_VALUED = {"surge_detection_stream"}


def _check(spark, fn, name, folder):
    root = f"{data_dir()}/{folder}"
    con = duckdb_views(root)
    sc, sr = rows_of_spark(fn(spark, root))
    dc, dr = rows_of_duckdb(con, reference.reference_sql(name))
    if name in JSON_VALUED:
        import json
        sr = [(k, json.dumps(json.loads(v), sort_keys=True)) for k, v in sr]
        dr = [(k, json.dumps(json.loads(v), sort_keys=True)) for k, v in dr]
    only_spark, only_duck = multiset_diff(sc, sr, dc, dr)
    assert not only_spark and not only_duck, (only_spark[:5], only_duck[:5])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_batch_job_matches_reference_sql(spark, name, folder):
    _check(spark, getattr(batch, name), name, folder)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", RIDES)
def test_ride_table_matches_reference_sql(spark, name, folder):
    _check(spark, getattr(rides, name), name, folder)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_job_matches_reference_sql(spark, name):
    _check(spark, getattr(streams, name), name, "odd")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reconciliation_matches_reference_sql(spark, folder):
    _check(spark, audit.lake_reconciliation, "lake_reconciliation", folder)
