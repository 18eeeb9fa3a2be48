"""Running streaming queries to completion and reading what they wrote."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


def run_together(spark: SparkSession, queries: Sequence[StreamingQuery]) -> None:
    """Wait until every query ends; if one fails, stop the others and raise.

    Waiting on any query (rather than on each in turn) means a failure in
    one is noticed while the others still run.
    """
    active = list(queries)
    try:
        while any(q.isActive for q in active):
            spark.streams.awaitAnyTermination()
            spark.streams.resetTerminated()
            for q in active:
                if not q.isActive and q.exception() is not None:
                    raise q.exception()
    finally:
        for q in active:
            if q.isActive:
                q.stop()
    for q in active:
        if q.exception() is not None:
            raise q.exception()
