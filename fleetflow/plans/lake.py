"""The bronze / silver / gold lake: builds, catalog registration and SQL.

Layout under a lake root: bronze ``gps_data`` and ``rides_data`` (decoded
records), silver ``silver_gps`` and ``silver_rides``, gold tables by name,
all Parquet and partitioned by date where they have one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.functions.time import SECONDS_PER_HOUR, floor_to, micros_date
from fleetflow.operators import demand, drivers, matching, silver, surge
from fleetflow.plans import inputs
from fleetflow.schemas import GPS_FIELDS, RIDE_FIELDS

BRONZE = ("gps_data", "rides_data")
SILVER = ("silver_gps", "silver_rides")
GOLD = ("surge_trends", "surge_trends_hourly", "zone_surge_stats", "driver_utilization",
        "driver_distribution", "ride_demand_by_zone")

# The lake's sample question: requested ride events per pickup zone.
REQUESTED_RIDES_SQL = """
SELECT pickup_zone AS zone, COUNT(*) AS total_rides
FROM {table}
WHERE status = 'requested'
GROUP BY pickup_zone
"""


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_tables(spark: SparkSession, root: str, tables: Sequence[str], database: str | None = None) -> list[str]:
    """Register each ``root/<table>`` Parquet folder as an external table, partitions included.

    Re-registering replaces the catalog entry only; the files stay. A table or
    view of that name that isn't external is never replaced: the call raises.
    """
    names = []
    for t in tables:
        name = f"{quoted(database)}.{quoted(t)}" if database else quoted(t)
        if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{root}/{t}'")
        cols = spark.table(name).columns
        if "event_date" in cols:
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        names.append(name)
    return names


def table_row_counts(spark: SparkSession, tables: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """``table_name, rows`` as SQL sees each registered table."""
    names = names or [t.strip("`") for t in tables]
    parts = [f"SELECT '{n}' AS table_name, COUNT(*) AS rows FROM {t}" for t, n in zip(tables, names)]
    return spark.sql(" UNION ALL ".join(parts))


def requested_rides_sql(spark: SparkSession, table: str = "rides_data") -> DataFrame:
    """The sample SQL over a registered bronze rides table."""
    return spark.sql(REQUESTED_RIDES_SQL.format(table=table))


def rows_per_date(spark: SparkSession, root: str, tables: Sequence[str]) -> DataFrame:
    """``table_name, event_date, rows`` read back from date-partitioned tables."""
    parts = [
        spark.read.parquet(f"{root}/{t}").groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), "event_date", "rows")
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def backfill_bronze(records: DataFrame, kind: str, path: str) -> None:
    """Batch load of a topic's recorded history into a new bronze folder."""
    from fleetflow.streaming.archive import bronze_rows

    bronze_rows(records, kind).write.mode("append").partitionBy("event_date").parquet(path)


def build_silver(spark: SparkSession, lake_root: str) -> None:
    """Silver tables from the bronze ones; a rerun replaces them."""
    g = spark.read.parquet(f"{lake_root}/gps_data")
    r = spark.read.parquet(f"{lake_root}/rides_data")
    silver.silver_gps(g).write.mode("overwrite").partitionBy("event_date").parquet(f"{lake_root}/silver_gps")
    silver.silver_rides(r).write.mode("overwrite").partitionBy("event_date").parquet(f"{lake_root}/silver_rides")


def gold_tables(spark: SparkSession, lake_root: str, zones: DataFrame) -> dict[str, DataFrame]:
    """The gold tables computed from the lake's silver tables."""
    sg = spark.read.parquet(f"{lake_root}/silver_gps")
    sr = spark.read.parquet(f"{lake_root}/silver_rides")
    daily = surge.surge_trends_daily(sr, sg)
    nearest = matching.nearest_driver(matching.nearest_candidates(
        inputs.as_requests(sr), inputs.as_pings(sg), zones))
    return {
        "surge_trends": daily,
        "surge_trends_hourly": surge.surge_trends_hourly(sr, sg),
        "zone_surge_stats": surge.zone_surge_stats(daily),
        "driver_utilization": drivers.driver_utilization(sg, nearest),
        "driver_distribution": drivers.driver_distribution(sg),
        "ride_demand_by_zone": demand.ride_demand_by_zone(sr),
    }


def build_gold(spark: SparkSession, lake_root: str, zones: DataFrame, database: str | None = None) -> list[str]:
    """Write every gold table (overwrite) and register it for SQL."""
    for name, df in gold_tables(spark, lake_root, zones).items():
        df.write.mode("overwrite").parquet(f"{lake_root}/{name}")
    return register_tables(spark, lake_root, GOLD, database)


def quarantine(gps_records: DataFrame, ride_records: DataFrame, path: str) -> None:
    """Write every record the silver layer rejects, with its first reason."""
    from fleetflow.sources.codec import decode_gps, decode_rides, is_strict_object

    keep = ("topic", "partition", "offset", "value")
    g = silver.clean_gps(decode_gps(gps_records, keep=keep))
    r = silver.clean_rides(decode_rides(ride_records, keep=keep))
    gr = g.select("topic", "partition", "offset",
                  silver.gps_rejection(~is_strict_object(F.col("value"))).alias("reason"))
    rr = r.select("topic", "partition", "offset",
                  silver.ride_rejection(~is_strict_object(F.col("value"))).alias("reason"))
    gr.unionByName(rr).filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(path)


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _in_partitions_of(rows: DataFrame, partition_col: str) -> Column:
    """True for a table's rows in the partitions that ``rows`` fall into; the others are not read."""
    touched = [r[0] for r in rows.select(partition_col).distinct().collect()]
    held = F.col(partition_col)
    return held.isin([t for t in touched if t is not None]) | (held.isNull() & F.lit(None in touched))


def merge_new_rows(spark: SparkSession, table_path: str, rows: DataFrame, keys: Sequence[str],
                   partition_col: str = "event_date") -> None:
    """Append to a partitioned table only the rows whose key it does not hold yet.

    Only the partitions that ``rows`` fall into are read from the table.
    """
    rows = rows.dropDuplicates(list(keys))
    existing = spark.read.parquet(table_path).select(partition_col, *keys).filter(_in_partitions_of(rows, partition_col))
    on = _null_safe_on(rows, existing, [partition_col, *keys])
    new = rows.join(existing, on, "left_anti")
    new.write.mode("append").partitionBy(partition_col).parquet(table_path)


def upsert_rows(spark: SparkSession, table_path: str, rows: DataFrame, keys: Sequence[str],
                partition_col: str, staging_path: str) -> None:
    """Insert new keys and replace changed rows; untouched partitions are neither read nor rewritten.

    Changed or new rows are found by comparing all columns null-safely. Only
    partitions holding such rows are rebuilt: their unchanged rows plus the
    incoming ones are staged in ``staging_path`` (a new folder), then written
    over those partitions with dynamic partition overwrite.
    """
    cols = rows.columns
    rows.write.parquet(f"{staging_path}/incoming")
    rows = spark.read.schema(rows.schema).parquet(f"{staging_path}/incoming")
    current = spark.read.parquet(table_path).filter(_in_partitions_of(rows, partition_col))
    changed = rows.join(current.select(*cols), _null_safe_on(rows, current, cols), "left_anti")
    touched = changed.select(partition_col).distinct()
    keep_old = (
        current.join(touched, partition_col, "left_semi")
        .join(rows.select(*keys), _null_safe_on(current, rows, keys), "left_anti")
        .select(*cols)
    )
    incoming = rows.join(touched, partition_col, "left_semi").select(*cols)
    keep_old.unionByName(incoming).write.mode("overwrite").partitionBy(partition_col).parquet(f"{staging_path}/partitions")
    staged = spark.read.schema(rows.schema).parquet(f"{staging_path}/partitions")
    replaced = staged.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    replaced.partitionBy(partition_col).parquet(table_path)


def touched_hourly_trends(spark: SparkSession, lake_root: str, new_rides: DataFrame, new_gps: DataFrame) -> DataFrame:
    """Hourly surge trends of only those hours and zones that new silver events fall into.

    They are computed from the silver partitions of those events' dates.
    """
    hour = floor_to(F.col("timestamp"), SECONDS_PER_HOUR).alias("hour")
    events = new_rides.select("event_date", hour, F.col("pickup_zone").alias("zone")).union(new_gps.select("event_date", hour, "zone"))
    touched = events.distinct()
    dates = _in_partitions_of(touched, "event_date")
    touched = touched.select("hour", F.col("zone").alias("touched_zone"))

    def affected(table: str, zone: str) -> DataFrame:
        held = spark.read.parquet(f"{lake_root}/{table}").filter(dates)
        return held.join(touched, (floor_to(held["timestamp"], SECONDS_PER_HOUR) == touched["hour"]) & (held[zone] == touched["touched_zone"]), "left_semi")

    return surge.surge_trends_hourly(affected("silver_rides", "pickup_zone"), affected("silver_gps", "zone"))


def add_events(spark: SparkSession, lake_root: str, new_rides: DataFrame, new_gps: DataFrame, staging_path: str) -> None:
    """Merge new silver events into the lake and bring ``surge_trends_hourly`` up to date with them.

    A run that was cut short can be repeated with the same events. They are first
    written to ``staging_path`` (a new folder), since every step reads them again.
    """
    new_rides.write.parquet(f"{staging_path}/rides")
    new_gps.write.parquet(f"{staging_path}/gps")
    new_rides = spark.read.schema(new_rides.schema).parquet(f"{staging_path}/rides")
    new_gps = spark.read.schema(new_gps.schema).parquet(f"{staging_path}/gps")
    merge_new_rows(spark, f"{lake_root}/silver_rides", new_rides, RIDE_FIELDS)
    merge_new_rows(spark, f"{lake_root}/silver_gps", new_gps, GPS_FIELDS)
    trends = touched_hourly_trends(spark, lake_root, new_rides, new_gps).withColumn("window_date", micros_date(F.col("window_start")))
    upsert_rows(spark, f"{lake_root}/surge_trends_hourly", trends, ("window_start", "zone"), "window_date", staging_path)
