"""Batch jobs over a folder of recorded topic tables.

Each job takes ``(spark, root)``, where ``root`` holds ``gps_feed.parquet``,
``ride_feed.parquet`` and ``zones.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.operators import demand, drivers, matching, quality, silver, surge
from fleetflow.plans import inputs
from fleetflow.sources import feeds

# --- supply, demand and surge over the raw feeds -----------------------------


def drivers_per_zone(spark: SparkSession, root: str) -> DataFrame:
    return surge.drivers_per_zone(inputs.gps(spark, root, ("driver_id", "zone")))


def distinct_drivers_per_zone(spark: SparkSession, root: str) -> DataFrame:
    return surge.drivers_per_zone(inputs.gps(spark, root, ("driver_id", "zone")), distinct=True)


def requests_per_zone(spark: SparkSession, root: str) -> DataFrame:
    return surge.requests_per_zone(inputs.rides(spark, root, ("ride_id", "pickup_zone", "status")))


def demand_supply_by_zone(spark: SparkSession, root: str) -> DataFrame:
    r = inputs.rides(spark, root, ("ride_id", "pickup_zone", "status"))
    g = inputs.gps(spark, root, ("driver_id", "zone"))
    return surge.demand_supply_one_pass(r, g)


def surge_fares_batch(spark: SparkSession, root: str) -> DataFrame:
    alerts = surge.surge_alerts(demand_supply_by_zone(spark, root))
    return surge.surge_pricing(alerts).select("zone", "ride_requests", "active_drivers", "multiplier", "message")


def surge_alerts_with_no_supply(spark: SparkSession, root: str) -> DataFrame:
    return surge.surge_alerts(demand_supply_by_zone(spark, root), alert_on_no_supply=True)


def surge_alerts_distinct_supply(spark: SparkSession, root: str) -> DataFrame:
    balance = surge.demand_supply(requests_per_zone(spark, root), distinct_drivers_per_zone(spark, root))
    return surge.surge_alerts(balance)


# --- silver -------------------------------------------------------------------


def silver_normalize_gps(spark: SparkSession, root: str) -> DataFrame:
    return silver.normalize_gps(inputs.gps(spark, root))


def silver_normalize_rides(spark: SparkSession, root: str) -> DataFrame:
    return silver.normalize_rides(inputs.rides(spark, root))


def silver_dedup_gps(spark: SparkSession, root: str) -> DataFrame:
    return inputs.silver_gps(spark, root)


def silver_dedup_rides(spark: SparkSession, root: str) -> DataFrame:
    return inputs.silver_rides(spark, root)


# --- matching -----------------------------------------------------------------


def zone_match_recent(spark: SparkSession, root: str) -> DataFrame:
    req = inputs.as_requests(inputs.rides(spark, root))
    pings = inputs.as_pings(inputs.gps(spark, root))
    return matching.zone_match(req, pings, matching.MAX_PING_AGE_S)


def _nearest_candidates(spark: SparkSession, root: str) -> DataFrame:
    req = inputs.as_requests(inputs.silver_rides(spark, root))
    pings = inputs.as_pings(inputs.silver_gps(spark, root))
    return matching.nearest_candidates(req, pings, feeds.zones(spark, root))


def nearest_driver_match(spark: SparkSession, root: str) -> DataFrame:
    return matching.nearest_driver(_nearest_candidates(spark, root))


def unmatched_requests(spark: SparkSession, root: str) -> DataFrame:
    return matching.unmatched_requests(_nearest_candidates(spark, root))


def driver_utilization(spark: SparkSession, root: str) -> DataFrame:
    return drivers.driver_utilization(inputs.silver_gps(spark, root), nearest_driver_match(spark, root))


# --- drivers ------------------------------------------------------------------


def driver_distribution(spark: SparkSession, root: str) -> DataFrame:
    return drivers.driver_distribution(inputs.silver_gps(spark, root))


def driver_distribution_daily(spark: SparkSession, root: str) -> DataFrame:
    return drivers.driver_distribution_daily(inputs.silver_gps(spark, root))


def driver_last_position(spark: SparkSession, root: str) -> DataFrame:
    return drivers.driver_last_position(inputs.silver_gps(spark, root))


def approx_distinct_drivers_hourly(spark: SparkSession, root: str) -> DataFrame:
    return drivers.approx_distinct_drivers_hourly(inputs.silver_gps(spark, root))


def driver_online_sessions(spark: SparkSession, root: str) -> DataFrame:
    return drivers.driver_online_sessions(inputs.silver_gps(spark, root))


# --- demand and surge trends over silver ----------------------------------------


def ride_demand_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return demand.ride_demand_by_zone(inputs.silver_rides(spark, root))


def ride_demand_hourly(spark: SparkSession, root: str) -> DataFrame:
    return demand.ride_demand_hourly(inputs.silver_rides(spark, root))


def trip_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    return demand.trip_flow_matrix(inputs.silver_rides(spark, root))


def surge_trends_daily(spark: SparkSession, root: str) -> DataFrame:
    return surge.surge_trends_daily(inputs.silver_rides(spark, root), inputs.silver_gps(spark, root))


def surge_trends_hourly(spark: SparkSession, root: str) -> DataFrame:
    return surge.surge_trends_hourly(inputs.silver_rides(spark, root), inputs.silver_gps(spark, root))


def ride_fare_multipliers(spark: SparkSession, root: str) -> DataFrame:
    """What each ride request costs, from the demand and supply of its zone in the hour before."""
    return surge.ride_fares(inputs.silver_rides(spark, root), inputs.silver_gps(spark, root))


def zone_surge_stats(spark: SparkSession, root: str) -> DataFrame:
    return surge.zone_surge_stats(surge_trends_daily(spark, root))


def surge_episodes(spark: SparkSession, root: str) -> DataFrame:
    return surge.surge_episodes(surge_trends_hourly(spark, root))


def top_surge_zones_daily(spark: SparkSession, root: str) -> DataFrame:
    return surge.top_surge_zones_daily(surge_trends_hourly(spark, root))


# --- ingest health --------------------------------------------------------------


def _all_records(spark: SparkSession, root: str) -> DataFrame:
    return feeds.gps_records(spark, root).unionByName(feeds.ride_records(spark, root))


def decode_quality_report(spark: SparkSession, root: str) -> DataFrame:
    g = quality.decode_quality(feeds.gps_records(spark, root), "gps")
    r = quality.decode_quality(feeds.ride_records(spark, root), "rides")
    return g.unionByName(r)


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_deliveries(_all_records(spark, root))


def ingest_lag_hourly(spark: SparkSession, root: str) -> DataFrame:
    return quality.ingest_lag_hourly(_all_records(spark, root))


def ingest_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return quality.ingest_lag_quantiles(_all_records(spark, root))


def ride_id_reuse(spark: SparkSession, root: str) -> DataFrame:
    return quality.ride_id_reuse(inputs.rides(spark, root, ("ride_id", "status", "timestamp")))


def one_to_one_ride_assignment(spark: SparkSession, root: str) -> DataFrame:
    from fleetflow.operators import assignment
    from fleetflow.session import new_run_folder

    req = inputs.as_requests(inputs.silver_rides(spark, root))
    pings = inputs.as_pings(inputs.silver_gps(spark, root))
    out = assignment.assign_one_to_one(spark, req, pings, feeds.zones(spark, root), new_run_folder(spark, "assignment"))
    return out.select(*matching.REQUEST_KEY, "driver_id", "lat", "lon", "ping_ts", "distance_m")
