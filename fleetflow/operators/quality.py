"""Ingest health: decode quality, repeated deliveries, arrival lag, id reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow import schemas
from fleetflow.functions.time import micros_bucket_start, micros_date, valid_epoch
from fleetflow.sources.codec import is_strict_object, parse_payload, payload_field, payload_schema

DELIVERY_KEY = ("topic", "partition", "value", "timestamp")


def delivery_groups(records: DataFrame) -> DataFrame:
    """Records grouped by topic, partition, exact payload bytes and create time.

    ``copies`` is the group size; map-side partial aggregation collapses
    retries before the shuffle.
    """
    return records.groupBy(*DELIVERY_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Groups of two or more records with the same payload and create time."""
    return delivery_groups(records).filter(F.col("copies") >= 2).select(
        "topic", "partition", "first_offset", "last_offset", "copies"
    )


def decode_quality(records: DataFrame, kind: str) -> DataFrame:
    """Per topic: records, malformed payloads, missing id / zone / timestamp, repeats.

    Payloads are decoded once per delivery group rather than once per record:
    every count is a function of the payload bytes, weighted by ``copies``.
    """
    if kind == "gps":
        sch = payload_schema(schemas.GPS_PING, ("driver_id", "zone", "timestamp"))
        id_col, zone_col = "driver_id", "zone"
    else:
        sch = payload_schema(schemas.RIDE_EVENT, ("ride_id", "pickup_zone", "timestamp"))
        id_col, zone_col = "ride_id", "pickup_zone"
    groups = delivery_groups(records)
    p = parse_payload(F.col("value"), sch)
    sender, zone = (payload_field(F.col("value"), p, sch[c]) for c in (id_col, zone_col))
    n = F.col("copies")
    per_group = groups.select(
        "topic", "copies",
        # Only a payload without an id can be malformed; the strict parse runs for those alone.
        F.when(sender.isNull(), ~is_strict_object(F.col("value"))).otherwise(F.lit(False)).alias("malformed"),
        sender.isNull().alias("no_id"),
        zone.isNull().alias("no_zone"),
        p["timestamp"].isNull().alias("no_ts"),
    )

    def weighted(flag: str):
        return F.sum(F.when(F.coalesce(F.col(flag), F.lit(True)), n).otherwise(0)).cast("long")

    return per_group.groupBy("topic").agg(
        F.sum(n).cast("long").alias("records"),
        weighted("malformed").alias("malformed"),
        weighted("no_id").alias("missing_id"),
        weighted("no_zone").alias("missing_zone"),
        weighted("no_ts").alias("missing_timestamp"),
        F.sum(n - 1).cast("long").alias("repeated"),
    )


def with_lag(records: DataFrame) -> DataFrame:
    """Records with a usable payload timestamp and ``lag_s`` = record time - event time."""
    sch = payload_schema(schemas.GPS_PING, ("timestamp",))
    ts = parse_payload(F.col("value"), sch)["timestamp"]
    d = records.select("topic", F.col("timestamp").alias("record_ts"), ts.alias("event_ts"))
    d = d.filter(valid_epoch(F.col("event_ts")))
    lag = (F.unix_micros("record_ts") - F.col("event_ts") * 1_000_000).cast("double") / 1e6
    return d.withColumn("lag_s", lag)


def ingest_lag_hourly(records: DataFrame, late_after_s: float = 60.0) -> DataFrame:
    """Per topic and UTC hour of record time: late / ahead counts, max and mean lag."""
    d = with_lag(records)
    return d.groupBy("topic", micros_bucket_start(F.col("record_ts"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag_s") > late_after_s).alias("late_records"),
        F.count_if(F.col("lag_s") < 0).alias("ahead_records"),
        F.max("lag_s").alias("max_lag_s"),
        F.avg("lag_s").alias("mean_lag_s"),
    )


def ingest_lag_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 / p95 / p99 of arrival lag per topic and UTC record date.

    ``percentile_approx`` keeps a bounded summary per group and returns
    observed values; rank error is at most ``n / accuracy``.
    """
    d = with_lag(records)
    q = F.percentile_approx("lag_s", [0.5, 0.95, 0.99], accuracy)
    return (
        d.groupBy("topic", micros_date(F.col("record_ts")).alias("record_date"))
        .agg(q.alias("q"))
        .select("topic", "record_date",
                F.col("q")[0].alias("p50_lag_s"), F.col("q")[1].alias("p95_lag_s"), F.col("q")[2].alias("p99_lag_s"))
    )


def ride_id_reuse(rides: DataFrame) -> DataFrame:
    """Ride ids requested at least twice: count, distinct times and time span."""
    req = rides.filter((F.col("status") == "requested") & F.col("ride_id").isNotNull())
    return (
        req.groupBy("ride_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("timestamp").alias("distinct_times"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .filter(F.col("requests") >= 2)
    )
