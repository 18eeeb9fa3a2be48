"""Merging archived files while the archive goes on."""

from collections import Counter

from pyspark.sql import functions as F

from conftest import data_dir
from fleetflow.sources import feeds
from fleetflow.streaming import archive, compaction, runner


def _archive(spark, scratch):
    streams = archive.start_lake_archive(spark, "files", {"gps": f"{scratch}/feed"}, f"{scratch}/lake", f"{scratch}/ck", max_files_per_trigger=1)
    runner.run_together(spark, list(streams.values()))


def _rows(df):
    return Counter(map(tuple, df.select("driver_id", "zone", "lat", "lon", "timestamp", "event_date").collect()))


def test_merged_table_follows_the_archive(spark, scratch):
    feed = feeds.gps_records(spark, f"{data_dir()}/odd").withColumn("n", F.pmod(F.xxhash64("offset", "partition"), F.lit(4)))
    bronze, merged = f"{scratch}/lake/gps_data", f"{scratch}/merged"
    for n in range(4):
        feed.filter(F.col("n") == n).drop("n").coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        if n == 1:
            _archive(spark, scratch)
            compaction.create_merged_table(spark, "merged_pings", bronze, merged)
            compaction.merge_new_files(spark, "merged_pings", bronze, merged, f"{scratch}/ck/merge")
            before = spark.table("merged_pings")
            held, files = _rows(before), before.inputFiles()
            assert held == _rows(spark.read.parquet(bronze)) and len(files) < len(spark.read.parquet(bronze).inputFiles())
    _archive(spark, scratch)
    compaction.merge_new_files(spark, "merged_pings", bronze, merged, f"{scratch}/ck/merge")
    # A reader that planned its scan before the change still finds its files.
    assert _rows(spark.read.option("basePath", merged).parquet(*files).drop("event_date").withColumn("event_date", F.lit(1))).total() == held.total()
    now = _rows(spark.table("merged_pings"))
    assert now == _rows(spark.read.parquet(bronze)) and now.total() == feed.count()
    assert {r.files for r in compaction.files_per_date(spark, "merged_pings").collect()} == {1}

    # A batch that is handed over again changes nothing.
    batch = max(int(f.split("/batch=")[1].split("-")[0]) for f in spark.table("merged_pings").inputFiles())
    rows = spark.table("merged_pings").select("*", F.col("_metadata")["file_path"].alias("file"), F.lit(1).cast("long").alias("bytes"))
    last = rows.filter(F.contains("file", F.lit(f"/batch={batch}-"))).limit(5)
    again = spark.createDataFrame(last.collect(), last.schema).withColumn("file", F.lit("x"))
    assert again.count() == 5
    compaction._merge("merged_pings", merged, again, batch)
    assert _rows(spark.table("merged_pings")) == now
    spark.sql("DROP TABLE merged_pings")
