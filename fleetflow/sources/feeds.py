"""Topic records as tables or streams, and the zones reference table.

Offline, a topic is a folder (or a single file) of Parquet records with the
Kafka source columns ``key, value, topic, partition, offset, timestamp,
timestampType``. Online, the same columns come from the Kafka source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetflow import schemas


def table_path(root: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of a recorded topic, as a batch table."""
    return spark.read.schema(schemas.RECORD).parquet(path)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zones table: one pickup point per zone."""
    return spark.read.schema(schemas.ZONE_POINT).parquet(path)


def gps_records(spark: SparkSession, root: str) -> DataFrame:
    return read_records(spark, table_path(root, "gps_feed"))


def ride_records(spark: SparkSession, root: str) -> DataFrame:
    return read_records(spark, table_path(root, "ride_feed"))


def match_records(spark: SparkSession, root: str) -> DataFrame:
    return read_records(spark, table_path(root, "match_feed"))


def zones(spark: SparkSession, root: str) -> DataFrame:
    return read_zones(spark, table_path(root, "zones"))


def topic_stream(
    spark: SparkSession,
    transport: str,
    topic: str,
    location: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one topic as a stream of records.

    ``transport="kafka"``: ``location`` is the bootstrap server list.
    ``transport="files"``: ``location`` is a folder of record files, or one
    file. Without stored offsets a Kafka query starts at the latest offset.
    """
    if transport == "kafka":
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", location)
            .option("subscribe", topic)
            .load()
        )
    if transport != "files":
        raise ValueError(f"unknown transport {transport!r}")
    reader = spark.readStream.schema(schemas.RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if location.endswith(".parquet"):
        # Given as a pattern, a recorded table may be one file as well as a folder of files.
        location = f"{location[:-1]}[t]"
    return reader.parquet(location)
