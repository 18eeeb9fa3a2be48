"""Record layouts of the two topics and of the messages the jobs publish."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

GPS_TOPIC = "gps_topic"
RIDES_TOPIC = "rides_topic"
SURGE_ALERTS_TOPIC = "surge_alerts_topic"
MATCHED_RIDES_TOPIC = "matched_rides_topic"

# A topic record as a subscriber receives it (the Kafka source layout).
RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Payload of one GPS ping. `timestamp` is epoch seconds, widened to 64 bits.
GPS_PING = StructType(
    [
        StructField("driver_id", StringType()),
        StructField("zone", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("timestamp", LongType()),
    ]
)

# Payload of one ride event.
RIDE_EVENT = StructType(
    [
        StructField("ride_id", StringType()),
        StructField("pickup_zone", StringType()),
        StructField("dropoff_zone", StringType()),
        StructField("status", StringType()),
        StructField("timestamp", LongType()),
    ]
)

# Value of a surge alert message, keyed by zone.
SURGE_ALERT = StructType(
    [
        StructField("zone", StringType()),
        StructField("ride_requests", LongType()),
        StructField("active_drivers", LongType()),
    ]
)

# Value of a match message, keyed by ride_id.
MATCH = StructType(
    [
        StructField("ride_id", StringType()),
        StructField("pickup_zone", StringType()),
        StructField("dropoff_zone", StringType()),
        StructField("driver_id", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
    ]
)

ZONE_POINT = StructType(
    [
        StructField("zone", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
    ]
)

GPS_FIELDS = tuple(f.name for f in GPS_PING.fields)
RIDE_FIELDS = tuple(f.name for f in RIDE_EVENT.fields)

# Ride statuses the silver layer keeps.
KNOWN_STATUSES = ("requested", "accepted", "completed")
