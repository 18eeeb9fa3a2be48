"""Merging the many small files that the archive streams leave into few large ones.

The archive's folders are only added to, and their streams never notice the merging. A
table in the catalog holds the merged rows, with a location for each event date. A
run takes the files archived since the last one and rewrites just the dates that they
fall into, to a new place; then it moves each date's location there. A date moves in
one step and each row has one date, so a reader sees every row once at any time.
Replaced files stay for the readers that still use them, until the lake's retention
removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.plans.lake import quoted

# Input bytes per merged file. Merged files can be a quarter of that and still be large.
FILE_BYTES = 512 << 20


def _partition(date) -> str:
    return f"PARTITION (event_date = {f"DATE'{date}'" if date else 'NULL'})"


def create_merged_table(spark: SparkSession, name: str, archive: str, root: str) -> None:
    """An empty external table for the merged rows of the folder ``archive``, which keeps its files under ``root``.

    It replaces an earlier external table of that name in the catalog, never another kind.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table")
    columns = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in spark.read.parquet(archive).schema)
    spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")
    spark.sql(f"CREATE TABLE {quoted(name)} ({columns}) USING parquet PARTITIONED BY (event_date) LOCATION '{root}/none'")


def _merge(name: str, root: str, batch: DataFrame, batch_id: int) -> None:
    """Add one batch of archived rows to the table; dates that already hold the batch are left alone."""
    spark = batch.sparkSession
    file = F.col("_metadata")
    spark.catalog.refreshTable(quoted(name))
    held = spark.table(quoted(name)).select("*", file["file_path"].alias("file"), file["file_size"].alias("bytes"))
    touched = batch.select("event_date").distinct()
    both = held.join(F.broadcast(touched.withColumnRenamed("event_date", "date")), F.col("event_date").eqNullSafe(F.col("date")), "left_semi")
    both = both.unionByName(batch)
    files = both.groupBy("event_date", "file", "bytes").agg(F.lit(1))
    dates = files.groupBy("event_date").agg(F.sum("bytes").alias("bytes"), F.max(F.contains("file", F.lit(f"/batch={batch_id}-"))).alias("done")).collect()
    dates = [d for d in dates if not d.done]
    if not dates:
        return
    parts = spark.createDataFrame([(d.event_date, 1 + d.bytes // FILE_BYTES) for d in dates], "date date, parts long")
    place = f"{root}/batch={batch_id}-{uuid.uuid4().hex[:12]}"
    rows = both.join(F.broadcast(parts), F.col("event_date").eqNullSafe(F.col("date")))
    rows = rows.withColumn("part", F.monotonically_increasing_id() % F.col("parts")).repartition("event_date", "part")
    rows.drop("file", "bytes", "date", "parts", "part").write.partitionBy("event_date").parquet(place)
    known = {r.partition for r in spark.sql(f"SHOW PARTITIONS {quoted(name)}").collect()}
    for d in dates:
        folder = f"event_date={d.event_date or '__HIVE_DEFAULT_PARTITION__'}"
        change = f"{_partition(d.event_date)} SET" if folder in known else f"ADD {_partition(d.event_date)}"
        spark.sql(f"ALTER TABLE {quoted(name)} {change} LOCATION '{place}/{folder}'")


def merge_new_files(spark: SparkSession, name: str, archive: str, root: str, checkpoint: str) -> None:
    """Merge what the archive stream has committed to ``archive`` since the last call into table ``name``.

    The checkpoint and the table belong together: the catalog must outlive the
    session for the next one to go on.
    """
    file = F.col("_metadata")
    new = spark.readStream.schema(spark.read.parquet(archive).schema).parquet(archive)
    new = new.select("*", file["file_path"].alias("file"), file["file_size"].alias("bytes"))
    query = (new.writeStream.foreachBatch(lambda batch, n: _merge(name, root, batch, n))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def files_per_date(spark: SparkSession, name: str) -> DataFrame:
    """``event_date, rows, files`` of a table, as SQL reads it."""
    rows = spark.table(quoted(name)).select("event_date", F.col("_metadata")["file_path"].alias("file"))
    return rows.groupBy("event_date").agg(F.count("*").alias("rows"), F.count_distinct("file").alias("files"))
