"""Fitting vehicle classes to zones and estimating trip cost.

Every function takes ``keys``: the columns that identify one zoning. A
plain plan zoning uses ``("plan_id",)``; the fleet-sizing sweep adds the
zone count ``k`` so all candidates of all plans are costed in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplan.config import COST_RADIUS_KM, SPREAD_FACTOR, STOP_LIMIT
from fleetplan.functions.catalogue import by_capacity, smallest_fitting
from fleetplan.functions.geo import haversine_km
from fleetplan.functions.joins import small

PLAN = ("plan_id",)


def fit_vehicle(profile: DataFrame, vehicle_types: DataFrame, keys: Sequence[str] = PLAN) -> DataFrame:
    """Smallest class whose capacity carries the zone's whole weight (price plays no part)."""
    zones = profile.select(*keys, "zone_id", "weight_kg", by_capacity(vehicle_types).alias("classes"))
    fitted = zones.withColumn("c", smallest_fitting("weight_kg", "classes"))
    return fitted.select(*keys, "zone_id", "weight_kg", "c.vehicle_type_id", "c.capacity_kg")


def spread_km(zoned: DataFrame, centres: DataFrame, keys: Sequence[str] = PLAN, radius: float = COST_RADIUS_KM,
              lat: str = "centre_lat", lon: str = "centre_lon") -> DataFrame:
    """Per zone: the sum of great-circle km from each order to the zone centre."""
    k = [*keys, "zone_id"]
    return (
        zoned.select(*k, "lat", "lon")
        .join(small(centres.select(*k, lat, lon)), k, "inner")
        .groupBy(*k)
        .agg(F.sum(haversine_km("lat", "lon", lat, lon, radius)).alias("spread_km"))
    )


def trip_cost(
    zoned: DataFrame,
    profile: DataFrame,
    fitted: DataFrame,
    plans: DataFrame,
    vehicle_types: DataFrame,
    keys: Sequence[str] = PLAN,
    radius: float = COST_RADIUS_KM,
    spread_factor: float = SPREAD_FACTOR,
) -> DataFrame:
    """Per zone with a fitted class: ``km = 2·d(hub, centre) + f·Σ d(order, centre)`` and its cost."""
    k = [*keys, "zone_id"]
    hubs = small(plans.select("plan_id", "hub_lat", "hub_lon"))
    rates = small(vehicle_types.select("vehicle_type_id", "fixed_cost_eur", "cost_per_km_eur"))
    zones = (
        profile.select(*k, "centre_lat", "centre_lon")
        .join(fitted.where(F.col("vehicle_type_id").isNotNull()).select(*k, "vehicle_type_id"), k, "inner")
        .join(hubs, "plan_id", "inner")
        .join(rates, "vehicle_type_id", "left")
    )
    spread = spread_km(zoned, profile, keys, radius)
    km = F.lit(2.0) * haversine_km("hub_lat", "hub_lon", "centre_lat", "centre_lon", radius) + F.lit(
        spread_factor
    ) * F.coalesce(F.col("spread_km"), F.lit(0.0))
    return zones.join(spread, k, "left").select(
        *k, "vehicle_type_id", km.alias("km"),
        (F.col("fixed_cost_eur") + km * F.col("cost_per_km_eur")).alias("cost_eur"),
    )


def score_zoning(fitted: DataFrame, profile: DataFrame, costs: DataFrame, keys: Sequence[str] = PLAN,
                 stop_limit: int = STOP_LIMIT) -> DataFrame:
    """Per zoning: zone and order counts, feasibility, and total cost when feasible."""
    k = [*keys, "zone_id"]
    z = (
        profile.select(*k, "stops")
        .join(fitted.select(*k, "vehicle_type_id"), k, "left")
        .join(costs.select(*k, "cost_eur"), k, "left")
    )
    ok = (F.col("stops") <= stop_limit) & F.col("vehicle_type_id").isNotNull()
    return z.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("zones"),
        F.sum("stops").cast("bigint").alias("orders"),
        F.bool_and(ok).alias("feasible"),
        F.sum("cost_eur").alias("_cost"),
    ).select(*keys, "zones", "orders", "feasible", F.when(F.col("feasible"), F.col("_cost")).alias("cost_eur"))


def fleet_mix(fitted: DataFrame, scores: DataFrame, keys: Sequence[str] = PLAN) -> DataFrame:
    """Vehicles of each class needed by the feasible zonings."""
    feasible = scores.where(F.col("feasible")).select(*keys)
    return (
        fitted.join(feasible, list(keys), "left_semi")
        .groupBy(*keys, "vehicle_type_id")
        .agg(F.count(F.lit(1)).alias("n_vehicles"))
    )
