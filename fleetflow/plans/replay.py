"""Sending repaired messages through their topics again, each of them once.

Under the lake root, ``replayed`` holds every message that was sent, in a folder per
topic that its consumers can subscribe to, with the place of the record that it
replaces. A run sends only what isn't there yet and publishes all of it in one commit,
so a rerun, also one after a failure, sends nothing twice. Rejected records are never
changed: those without a message in ``replayed`` are still in quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.operators import repair, silver
from fleetflow.session import new_run_folder
from fleetflow.sources import feeds
from fleetflow.sources.codec import decode_gps, decode_rides

SENT = "partition int, offset long, key string, value string, id string, zone string, timestamp long, topic string"
PLACE = ["topic", "partition", "offset"]


def _rejected(records: DataFrame, kind: str) -> DataFrame:
    keep = (*PLACE, "value")
    if kind == "gps":
        return silver.clean_gps(decode_gps(records, keep=keep)).filter(silver.gps_rejection().isNotNull()).select(*keep)
    return silver.clean_rides(decode_rides(records, keep=keep)).filter(silver.ride_rejection().isNotNull()).select(*keep)


def sent_messages(spark: SparkSession, lake_root: str) -> DataFrame:
    """All replayed messages; none before the first run."""
    path = f"{lake_root}/replayed"
    spark.createDataFrame([], SENT).write.mode("append").partitionBy("topic").parquet(path)
    return spark.read.schema(SENT).parquet(path)


def replay(gps_records: DataFrame, ride_records: DataFrame, lake_root: str) -> DataFrame:
    """Repair the rejected records, send those that now pass and weren't sent, and return all that were."""
    spark = gps_records.sparkSession
    fixed = repair.repairable(_rejected(gps_records, "gps"), "gps").union(repair.repairable(_rejected(ride_records, "rides"), "rides"))
    new = fixed.join(sent_messages(spark, lake_root).select(*PLACE), PLACE, "left_anti").dropDuplicates(PLACE)
    messages = new.select("partition", "offset", F.lit(None).cast("string").alias("key"), F.col("payload").alias("value"), "id", "zone", "timestamp", "topic")
    messages.write.mode("append").partitionBy("topic").parquet(f"{lake_root}/replayed")
    return sent_messages(spark, lake_root)


def quarantine_replay(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Replay the recorded topics' repairable messages; one row per message sent."""
    sent = replay(feeds.gps_records(spark, root), feeds.ride_records(spark, root), lake_root or new_run_folder(spark, "replay"))
    return sent.select(*PLACE, "id", "zone", "timestamp")
