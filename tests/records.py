"""Building small topic record tables for tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from fleetflow import schemas


def records(spark, topic: str, payloads, start_offset: int = 0, partition: int = 0, record_ts=None):
    """Record rows from payloads (dicts become JSON, strings stay as written)."""
    rows = []
    for i, p in enumerate(payloads):
        text = p if isinstance(p, str) else json.dumps(p)
        ts = record_ts or datetime(2026, 3, 2, tzinfo=timezone.utc)
        rows.append((None, text.encode("utf-8"), topic, partition, start_offset + i, ts, 0))
    return spark.createDataFrame(rows, schemas.RECORD)


def write_records(spark, path: str, topic: str, payloads, start_offset: int = 0) -> None:
    records(spark, topic, payloads, start_offset).coalesce(1).write.mode("append").parquet(path)
