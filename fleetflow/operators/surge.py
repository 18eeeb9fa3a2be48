"""Demand, supply and surge detection per zone.

Supply counts pings that carry a driver id (pings, not drivers, unless
``distinct``); demand counts ride events with status exactly ``requested``
that carry a ride id. Zones compare as exact strings. A zone with demand but
no pings has null supply and, by default, never alerts; a zone whose pings
all lack a driver id has supply 0 and does alert.

Batch and streaming share one plan shape: both inputs are tagged and unioned,
then aggregated once by zone (or by window and zone), which is also the only
shape Spark accepts on two streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetflow.functions.fares import fare_message, fare_multiplier, fare_multiplier_text
from fleetflow.functions.time import SECONDS_PER_DAY, SECONDS_PER_HOUR, floor_to

SURGE_FACTOR = 2


def requested_rides(rides: DataFrame) -> DataFrame:
    """Ride events whose status is exactly ``requested``."""
    return rides.filter(F.col("status") == "requested")


def drivers_per_zone(gps: DataFrame, distinct: bool = False) -> DataFrame:
    """``zone, active_drivers``: pings with a driver id per zone, or distinct drivers."""
    counter = F.count_distinct if distinct else F.count
    return gps.groupBy("zone").agg(counter("driver_id").alias("active_drivers"))


def requests_per_zone(rides: DataFrame) -> DataFrame:
    """``zone, ride_requests``: requests with a ride id per pickup zone."""
    return (
        requested_rides(rides)
        .groupBy(F.col("pickup_zone").alias("zone"))
        .agg(F.count("ride_id").alias("ride_requests"))
    )


def demand_supply(demand: DataFrame, supply: DataFrame) -> DataFrame:
    """Every demand zone with its supply; null supply where the zone has no pings.

    Both sides are one row per zone, so the adaptive planner broadcasts
    whichever is small once their sizes are known.
    """
    return demand.join(supply, "zone", "left").select("zone", "ride_requests", "active_drivers")


def surge_alerts(balance: DataFrame, factor: int = SURGE_FACTOR, alert_on_no_supply: bool = False) -> DataFrame:
    """Zones whose requests exceed ``factor`` times the supply (strictly).

    With ``alert_on_no_supply`` a non-null zone without pings counts as zero
    supply; the null zone keeps null supply and never alerts.
    """
    supply = F.col("active_drivers")
    if alert_on_no_supply:
        supply = F.when(F.col("zone").isNotNull(), F.coalesce(supply, F.lit(0))).otherwise(supply)
    return (
        balance.withColumn("active_drivers", supply.cast("long"))
        .filter(F.col("ride_requests") > F.lit(factor) * F.col("active_drivers"))
        .select("zone", "ride_requests", "active_drivers")
    )


def surge_pricing(alerts: DataFrame) -> DataFrame:
    """Alerts with the fare ``multiplier`` and the pricing service's ``message``."""
    text = fare_multiplier_text(F.col("ride_requests"), F.col("active_drivers"))
    return alerts.withColumns({"multiplier": text.cast("double"), "message": fare_message(F.col("zone"), text)})


# --- one-pass balance over tagged inputs ------------------------------------

def tagged_balance_inputs(rides: DataFrame, gps: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Requests and pings as one table of per-row contributions to a zone's counts.

    ``req``/``req_rows`` count requests with a ride id / request rows,
    ``sup``/``ping_rows`` pings with a driver id / ping rows.
    """
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    demand = requested_rides(rides).select(
        *extra,
        F.col("pickup_zone").alias("zone"),
        F.when(F.col("ride_id").isNotNull(), one).otherwise(zero).alias("req"),
        one.alias("req_rows"), zero.alias("sup"), zero.alias("ping_rows"),
    )
    supply = gps.select(
        *extra,
        F.col("zone"),
        zero.alias("req"), zero.alias("req_rows"),
        F.when(F.col("driver_id").isNotNull(), one).otherwise(zero).alias("sup"),
        one.alias("ping_rows"),
    )
    return demand.unionByName(supply)


def balance_aggregates() -> list[Column]:
    return [
        F.sum("req").alias("ride_requests"),
        F.sum("req_rows").alias("request_rows"),
        F.sum("sup").alias("supply"),
        F.sum("ping_rows").alias("ping_rows"),
    ]


def finish_balance(agg: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Demand zones only; supply null for the null zone or a zone without pings."""
    supply = F.when(F.col("zone").isNotNull() & (F.col("ping_rows") > 0), F.col("supply"))
    return agg.filter(F.col("request_rows") > 0).select(
        *keys, "zone", "ride_requests", supply.cast("long").alias("active_drivers")
    )


def demand_supply_one_pass(rides: DataFrame, gps: DataFrame) -> DataFrame:
    """The same rows as ``demand_supply`` with a single aggregation over both inputs."""
    agg = tagged_balance_inputs(rides, gps).groupBy("zone").agg(*balance_aggregates())
    return finish_balance(agg)


# --- windowed trends ----------------------------------------------------------

def surge_flags(df: DataFrame, factor: int = SURGE_FACTOR) -> DataFrame:
    """Add ``is_surge`` (false for null supply) and ``multiplier`` (only in a surge)."""
    surge = F.coalesce(F.col("ride_requests") > F.lit(factor) * F.col("active_drivers"), F.lit(False))
    return df.withColumn("is_surge", surge).withColumn(
        "multiplier", F.when(F.col("is_surge"), fare_multiplier(F.col("ride_requests"), F.col("active_drivers")))
    )


def surge_trends(rides: DataFrame, gps: DataFrame, width_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Demand, supply, surge flag and multiplier per UTC window and zone.

    Inputs are silver rides and pings (``timestamp`` in epoch seconds). A row
    exists for each window and zone with at least one request.
    """
    start = floor_to(F.col("timestamp"), width_seconds).alias("window_epoch")
    r = rides.select("ride_id", "pickup_zone", "status", "timestamp").withColumn("window_epoch", start)
    g = gps.select("driver_id", "zone", "timestamp").withColumn("window_epoch", start)
    agg = tagged_balance_inputs(r, g, extra=("window_epoch",)).groupBy("window_epoch", "zone").agg(*balance_aggregates())
    out = finish_balance(agg, keys=("window_epoch",))
    out = out.select(F.timestamp_seconds("window_epoch").alias("window_start"), "zone", "ride_requests", "active_drivers")
    return surge_flags(out)


def surge_trends_daily(rides: DataFrame, gps: DataFrame) -> DataFrame:
    return surge_trends(rides, gps, SECONDS_PER_DAY)


def surge_trends_hourly(rides: DataFrame, gps: DataFrame) -> DataFrame:
    return surge_trends(rides, gps, SECONDS_PER_HOUR)


def trailing_balance(rides: DataFrame, gps: DataFrame, span_seconds: int = SECONDS_PER_HOUR) -> DataFrame:
    """``timestamp, zone, ride_requests, active_drivers`` of the span up to each second with a request.

    Both ends of the span count. Events are first counted per zone and second. Each
    second then adds its counts to its own block of time and to the next one, and takes
    them from that again once it is older than the span. So the balance of a second is
    the running total of its block: no span is added up anew, and a window partition
    holds at most two spans of seconds, however busy its zone is.
    """
    r = rides.select("ride_id", "pickup_zone", "status", "timestamp")
    g = gps.select("driver_id", "zone", "timestamp")
    seconds = tagged_balance_inputs(r, g, extra=("timestamp",)).groupBy("timestamp", "zone").agg(*balance_aggregates())
    counts = ("ride_requests", "supply", "ping_rows")

    def change(block: Column, at: Column, sign: int, request_rows: Column) -> Column:
        changed = [(sign * F.col(c)).alias(c) for c in counts]
        return F.struct(block.alias("block"), at.alias("timestamp"), request_rows.alias("request_rows"), *changed)

    at, none = F.col("timestamp"), F.lit(0).cast("long")
    own = floor_to(at, span_seconds)
    after = own + span_seconds
    changes = F.array(
        change(own, at, 1, F.col("request_rows")), change(after, after, 1, none), change(after, at + span_seconds + 1, -1, none))
    so_far = Window.partitionBy("zone", "block").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, 0)
    summed = seconds.select("zone", F.inline(changes)).withColumns({c: F.sum(c).over(so_far) for c in counts})
    return finish_balance(summed, keys=("timestamp",))


def ride_fares(rides: DataFrame, gps: DataFrame) -> DataFrame:
    """Every silver request with its zone's balance of the hour before it and the fare multiplier, 1.0 outside a surge."""
    rates = surge_flags(trailing_balance(rides, gps))
    requests = requested_rides(rides).select("ride_id", "pickup_zone", "dropoff_zone", F.col("timestamp").alias("ride_ts"))
    return requests.join(rates, (requests["pickup_zone"] == rates["zone"]) & (requests["ride_ts"] == rates["timestamp"])).select(
        *requests.columns, "ride_requests", "active_drivers", F.coalesce("multiplier", F.lit(1.0)).alias("multiplier")
    )


def zone_surge_stats(trends: DataFrame) -> DataFrame:
    """Per zone: windows with demand, surging windows, windows without supply,
    total requests and peak multiplier."""
    return trends.groupBy("zone").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(F.col("is_surge")).alias("surge_windows"),
        F.count_if(F.col("active_drivers").isNull()).alias("no_supply_windows"),
        F.sum("ride_requests").cast("long").alias("total_requests"),
        F.max("multiplier").alias("max_multiplier"),
    )


def surge_episodes(hourly: DataFrame) -> DataFrame:
    """Runs of consecutive surging hours per zone (gaps and islands).

    The hourly trends table has one row per zone and hour, so each zone's
    partition is bounded by the hours covered, not by the event volume.
    """
    s = hourly.filter(F.col("is_surge")).withColumn("h", (F.unix_seconds("window_start") / 3600).cast("long"))
    w = Window.partitionBy("zone").orderBy("h")
    s = s.withColumn("run", F.col("h") - F.row_number().over(w))
    return s.groupBy("zone", "run").agg(
        F.min("window_start").alias("episode_start"),
        (F.max("window_start") + F.expr("INTERVAL 1 HOUR")).alias("episode_end"),
        F.count(F.lit(1)).alias("hours"),
        F.sum("ride_requests").cast("long").alias("requests"),
        F.max("multiplier").alias("peak_multiplier"),
    ).drop("run")


def top_surge_zones_daily(hourly: DataFrame, top: int = 3) -> DataFrame:
    """For each UTC day the ``top`` zones by peak hourly multiplier (ties by zone)."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("window_start") / 86400).cast("int"))
    peaks = (
        hourly.filter(F.col("is_surge"))
        .groupBy(day.alias("event_date"), "zone")
        .agg(F.max("multiplier").alias("peak_multiplier"))
    )
    w = Window.partitionBy("event_date").orderBy(F.col("peak_multiplier").desc(), F.col("zone").asc())
    ranked = peaks.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top).select("event_date", "rank", "zone", "peak_multiplier")
