"""Named additive counters observed alongside a job's own output.

``DataFrame.observe`` computes the counters inside the job that writes the
output, so there is no second pass. A streaming query reports them per
micro-batch; ``CounterTotals`` adds them up while its process lives. A counter
log stores them with each micro-batch instead, so that totals outlast restarts.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from fleetflow import schemas
from fleetflow.functions.time import micros_date
from fleetflow.sources.codec import parse_payload, payload_field

COUNTER_NAMES = ("processed_messages", "decoded_rows", "requested_rides")


def _counters(kind: str, decoded: bool = False):
    """Counters over a topic's records, or over rows that hold their decoded fields."""
    sch = schemas.GPS_PING if kind == "gps" else schemas.RIDE_EVENT
    if decoded:
        fields = {f.name: F.col(f.name) for f in sch.fields}
    else:
        p = parse_payload(F.col("value"), sch)
        fields = {f.name: payload_field(F.col("value"), p, f) for f in sch.fields}
    any_field = F.greatest(*[c.isNotNull() for c in fields.values()])
    cols = [F.count(F.lit(1)).alias("processed_messages"), F.count_if(any_field).alias("decoded_rows")]
    if kind == "rides":
        cols.append(F.count_if(F.coalesce(fields["status"] == "requested", F.lit(False))).alias("requested_rides"))
    return cols


def observation_name(kind: str) -> str:
    return f"ingest_{kind}"


def observe_ingest(records: DataFrame, kind: str) -> DataFrame:
    """Attach the ingest counters of a topic to a table or stream of its records.

    Rows decoded from the records, one for each, give the same counters without
    reading the payloads again.
    """
    return records.observe(observation_name(kind), *_counters(kind, decoded="value" not in records.columns))


class CounterTotals(StreamingQueryListener):
    """Sums observed counters of every progress event, by observation name.

    A query's own ``recentProgress`` forgets all but its latest reports, so
    totals of a long run have to be kept as the reports come.
    """

    def __init__(self) -> None:
        self._changed = threading.Condition()
        self._ended: set[str] = set()
        self.totals: dict[str, dict[str, int]] = {}

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        metrics = event.progress.observedMetrics or {}
        with self._changed:
            for name, row in metrics.items():
                acc = self.totals.setdefault(name, {})
                for k, v in row.asDict().items():
                    acc[k] = acc.get(k, 0) + (v or 0)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._ended.add(str(event.runId))
            self._changed.notify_all()

    def wait_for(self, queries: Iterable[StreamingQuery], timeout: float = 300.0) -> None:
        """Return once the last report of every ended query is in; raise after ``timeout`` seconds."""
        runs = {str(q.runId) for q in queries}
        with self._changed:
            if not self._changed.wait_for(lambda: runs <= self._ended, timeout):
                raise TimeoutError("streaming queries have not reported their end")


COUNTER_LOG = ("topic string, batch_date date, processed_messages long, decoded_rows long, requested_rides long, "
               "batch_id long")


def start_counter_log(records: DataFrame, kind: str, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store the counters of each micro-batch, by UTC date of the records, under ``path``.

    A batch that runs again after a failure replaces its own counters.
    """
    topic = schemas.GPS_TOPIC if kind == "gps" else schemas.RIDES_TOPIC

    def store(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy(micros_date(F.col("timestamp")).alias("batch_date")).agg(*_counters(kind))
        counted = counted.withColumn("topic", F.lit(topic)).coalesce(1)
        counted.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    w = records.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def counter_history(spark: SparkSession, *paths: str) -> DataFrame:
    """Counters per topic and date from counter logs, with running totals over the dates so far."""
    totals = dict(zip(COUNTER_NAMES, ("total_messages", "total_decoded", "total_requested"), strict=True))
    logs = [spark.read.schema(COUNTER_LOG).parquet(path) for path in paths]
    daily = reduce(DataFrame.union, logs).groupBy("topic", "batch_date").agg(*[F.sum(c).alias(c) for c in COUNTER_NAMES])
    so_far = Window.partitionBy("topic").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("*", *[F.sum(c).over(so_far).alias(total) for c, total in totals.items()])
