"""Bronze archive: every decoded record appended to date-partitioned Parquet.

Each table has its own checkpoint, so a restarted query takes only records
it has not archived; the file sink commits each batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetflow import schemas
from fleetflow.functions.time import event_date
from fleetflow.sources.codec import decode_gps, decode_rides
from fleetflow.sources.feeds import topic_stream

BRONZE_TABLES = {"gps": "gps_data", "rides": "rides_data"}


def bronze_rows(records: DataFrame, kind: str) -> DataFrame:
    """Decoded payload fields of every record, unfiltered, with ``event_date``."""
    decoded = decode_gps(records) if kind == "gps" else decode_rides(records)
    return decoded.withColumn("event_date", event_date(F.col("timestamp")))


def start_archive(rows: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                  name: str | None = None) -> StreamingQuery:
    """Append bronze rows to ``path`` partitioned by ``event_date``."""
    w = (rows.writeStream.format("parquet").outputMode("append").partitionBy("event_date")
         .option("path", path).option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def start_lake_archive(spark: SparkSession, transport: str, sources: dict[str, str], lake_root: str,
                       checkpoint_root: str, available_now: bool = True,
                       observe: bool = False,
                       max_files_per_trigger: int | None = None) -> dict[str, StreamingQuery]:
    """Archive both topics at once, one query and checkpoint per table.

    ``sources`` maps ``gps`` / ``rides`` to a topic location (bootstrap
    servers for Kafka, a folder or file for the file transport). With
    ``observe`` each query also reports per-batch ingest counters.
    """
    from fleetflow.streaming.counters import observe_ingest

    topics = {"gps": schemas.GPS_TOPIC, "rides": schemas.RIDES_TOPIC}
    out = {}
    for kind, location in sources.items():
        records = topic_stream(spark, transport, topics[kind], location, max_files_per_trigger)
        rows = bronze_rows(records, kind)
        if observe:
            rows = observe_ingest(rows, kind)
        table = BRONZE_TABLES[kind]
        out[kind] = start_archive(rows, f"{lake_root}/{table}", f"{checkpoint_root}/{table}", available_now)
    return out
