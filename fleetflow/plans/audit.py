"""Audit of the lake: every archived record is in silver, repeats a silver row, or was rejected.

The counts come from the topics themselves and are held against what the
written tables contain, so that a lost or doubled file shows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow import schemas
from fleetflow.functions.time import event_date
from fleetflow.operators import silver
from fleetflow.plans import inputs, lake, streams
from fleetflow.session import new_run_folder


def accounted(cleaned: DataFrame, valid, fields: tuple[str, ...]) -> DataFrame:
    """``event_date, bronze_rows, rejected, repeats, silver_rows`` of cleaned events.

    ``valid`` says which ones silver keeps. The others form one group per date,
    and copies of a row are counted before they are shuffled.
    """
    kept = cleaned.select(event_date(F.col("timestamp")).alias("event_date"), valid.alias("kept"), *fields)
    same = kept.groupBy("event_date", "kept", *[F.when(F.col("kept"), F.col(c)).alias(c) for c in fields])
    copies = same.agg(F.count(F.lit(1)).alias("copies"))
    total = lambda value, where: F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast("long")
    return copies.groupBy("event_date").agg(
        F.sum("copies").alias("bronze_rows"),
        total(F.col("copies"), ~F.col("kept")).alias("rejected"),
        total(F.col("copies") - 1, F.col("kept")).alias("repeats"),
        total(F.lit(1), F.col("kept")).alias("silver_rows"),
    )


def check_tables(spark: SparkSession, lake_root: str, report: DataFrame) -> None:
    """Raise if a bronze or silver table holds other row counts than ``report`` says, naming table and date."""
    said = []
    for topic, bronze, silver_table in zip((schemas.GPS_TOPIC, schemas.RIDES_TOPIC), lake.BRONZE, lake.SILVER, strict=True):
        for table, count in ((bronze, "bronze_rows"), (silver_table, "silver_rows")):
            rows = report.filter(F.col("topic") == topic)
            said.append(rows.select(F.lit(table).alias("table_name"), "event_date", F.col(count).alias("due"), F.lit(0).alias("held")))
    held = lake.rows_per_date(spark, lake_root, (*lake.BRONZE, *lake.SILVER))
    both = reduce(DataFrame.union, said).union(held.select("table_name", "event_date", F.lit(0), "rows"))
    sums = both.groupBy("table_name", "event_date").agg(F.sum("due").alias("due"), F.sum("held").alias("held"))
    wrong = sums.filter("due <> held").orderBy("table_name", "event_date").first()
    if wrong:
        raise ValueError(f"{wrong.table_name} holds {wrong.held} rows of {wrong.event_date}, but {wrong.due} are due")


def reconcile(spark: SparkSession, root: str, lake_root: str) -> DataFrame:
    """Write and return the lake's ``reconciliation`` table, once the written tables agree with it."""
    gps = accounted(silver.clean_gps(inputs.gps(spark, root)), silver.valid_gps(), schemas.GPS_FIELDS)
    rides = accounted(silver.clean_rides(inputs.rides(spark, root)), silver.valid_rides(), schemas.RIDE_FIELDS)
    report = gps.select(F.lit(schemas.GPS_TOPIC).alias("topic"), "*").union(rides.select(F.lit(schemas.RIDES_TOPIC), "*"))
    report = report.select("topic", "event_date", "bronze_rows", "rejected", "repeats", "silver_rows")
    path = f"{lake_root}/reconciliation"
    report.write.mode("overwrite").parquet(path)
    written = spark.read.schema(report.schema).parquet(path)
    check_tables(spark, lake_root, written)
    return written


def lake_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Archive both topics, build silver, and account for every record per topic and date."""
    lake_root = streams.archive_lake(spark, root, new_run_folder(spark, "reconciliation"))
    lake.build_silver(spark, lake_root)
    return reconcile(spark, root, lake_root)
