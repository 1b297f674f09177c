"""Per-order measures and per-plan profiles of the master table.

All of these are one scan of the master table plus broadcast lookups of the
small plan and vehicle catalogues, and partial (map-side) aggregation by
plan; approximate quantiles use Spark's mergeable percentile sketch, so a
very large plan never sorts in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplan.config import LEG_RADIUS_KM, STOP_LIMIT
from fleetplan.functions.catalogue import largest_capacity
from fleetplan.functions.clock import departure_start, minutes_between
from fleetplan.functions.geo import haversine_km
from fleetplan.functions.joins import small
from fleetplan.operators.master import exact_sum

# Relative rank error 1/accuracy of the approximate quantiles.
QUANTILE_ACCURACY = 10_000


def plan_clock(plans: DataFrame) -> DataFrame:
    """Plans with ``start_at``: 08:00 on the departure day."""
    return plans.select("plan_id", departure_start("departure").alias("start_at"))


def hub_distances(master: DataFrame, plans: DataFrame, radius: float = LEG_RADIUS_KM) -> DataFrame:
    """Great-circle km from each order's plan hub to its point; null if either is unknown."""
    hubs = plans.select("plan_id", "hub_lat", "hub_lon")
    return master.select("order_id", "plan_id", "lat", "lon").join(small(hubs), "plan_id", "left").select(
        "order_id", "plan_id", "lat", "lon", "hub_lat", "hub_lon",
        haversine_km("hub_lat", "hub_lon", "lat", "lon", radius).alias("distance_km"),
    )


def minutes_to_deadline(master: DataFrame, plans: DataFrame) -> DataFrame:
    """Signed minutes from 08:00 of the departure day to each deadline; null means no limit."""
    return (
        master.select("order_id", "plan_id", "deadline")
        .join(small(plan_clock(plans)), "plan_id", "left")
        .select(
            "order_id", "plan_id", "deadline", "start_at",
            minutes_between("start_at", "deadline").alias("minutes_to_deadline"),
        )
    )


def min_vehicles(master: DataFrame, vehicle_types: DataFrame, stop_limit: int = STOP_LIMIT) -> DataFrame:
    """Vehicle lower bound per plan: ``max(⌈kg / largest capacity⌉, ⌈orders / stop limit⌉, 1)``."""
    per_plan = master.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum("weight_kg").alias("total_kg")
    )
    return per_plan.select(
        "plan_id", "orders", "total_kg",
        F.greatest(
            F.ceil(F.col("total_kg") / F.nullif(largest_capacity(vehicle_types), F.lit(0.0))),
            F.ceil(F.col("orders") / F.lit(stop_limit)),
            F.lit(1),
        ).cast("bigint").alias("min_vehicles"),
    )


def expired_at_departure(master: DataFrame, plans: DataFrame) -> DataFrame:
    """Per plan: orders, those already expired at departure, and those without a deadline."""
    j = master.select("plan_id", "deadline").join(small(plan_clock(plans)), "plan_id", "left")
    return j.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.when(
            F.max(F.col("start_at").isNotNull().cast("int")) == 1,
            F.count_if(F.col("deadline").isNotNull() & (F.col("deadline") < F.col("start_at"))),
        ).alias("expired_orders"),
        F.count_if(F.col("deadline").isNull()).alias("no_deadline_orders"),
    )


def located(master: DataFrame) -> DataFrame:
    return master.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def point_counts(master: DataFrame) -> DataFrame:
    """Located orders per plan and exact point, with their weight."""
    return located(master).groupBy("plan_id", "lat", "lon").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("weight_kg").alias("total_kg")
    )


def crowded_points(master: DataFrame, stop_limit: int = STOP_LIMIT) -> DataFrame:
    """Points holding more orders than one vehicle may stop for."""
    return point_counts(master).where(F.col("orders") > stop_limit).select(
        "plan_id", "lat", "lon", "orders", "total_kg"
    )


def plan_points(master: DataFrame, stop_limit: int = STOP_LIMIT) -> DataFrame:
    """Per plan: located orders, distinct points and the most orders at one point."""
    return point_counts(master).groupBy("plan_id").agg(
        F.sum("orders").cast("bigint").alias("located_orders"),
        F.count(F.lit(1)).alias("points"),
        F.max("orders").alias("max_orders_at_point"),
    ).withColumn("over_stop_limit", F.col("max_orders_at_point") > stop_limit)


def plan_weight_profile(master: DataFrame) -> DataFrame:
    """Per plan: order count, total, approximate median and largest order weight."""
    return master.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("weight_kg").alias("total_kg"),
        F.percentile_approx("weight_kg", 0.5, QUANTILE_ACCURACY).alias("median_kg"),
        F.max("weight_kg").alias("max_kg"),
    )


def deadline_slack_quantiles(minutes: DataFrame) -> DataFrame:
    """Approximate quartiles of minutes to deadline per plan (nulls left out)."""
    q = F.percentile_approx("minutes_to_deadline", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        minutes.where(F.col("minutes_to_deadline").isNotNull())
        .groupBy("plan_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("plan_id", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


def depot_dispatch_summary(bounds: DataFrame, plans: DataFrame) -> DataFrame:
    """Per depot and departure day: plans, orders, weight and summed vehicle bounds."""
    p = plans.select("plan_id", "depot_code", F.to_date("departure").alias("departure_day"))
    return (
        bounds.join(small(p), "plan_id", "inner")
        .groupBy("depot_code", "departure_day")
        .agg(
            F.count(F.lit(1)).alias("plans"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("total_kg").alias("total_kg"),
            F.sum("min_vehicles").cast("bigint").alias("min_vehicles"),
        )
    )


def fleet_capacity(fleets: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """Per plan: vehicles and total capacity of its known vehicle classes."""
    vt = vehicle_types.select("vehicle_type_id", "capacity_kg")
    return (
        fleets.join(small(vt), "vehicle_type_id", "inner")
        .groupBy("plan_id")
        .agg(
            F.sum("n_vehicles").cast("bigint").alias("fleet_vehicles"),
            F.sum(F.col("n_vehicles") * F.col("capacity_kg")).alias("fleet_capacity_kg"),
        )
    )


def fleet_shortfall(bounds: DataFrame, fleets: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """Flags plans whose given fleet has fewer vehicles than the bound or too little capacity."""
    cap = fleet_capacity(fleets, vehicle_types)
    j = bounds.join(cap, "plan_id", "left").select(
        "plan_id", "total_kg", "min_vehicles",
        F.coalesce("fleet_vehicles", F.lit(0)).cast("bigint").alias("fleet_vehicles"),
        F.coalesce("fleet_capacity_kg", F.lit(0.0)).alias("fleet_capacity_kg"),
    )
    return j.withColumn(
        "short",
        (F.col("fleet_vehicles") < F.col("min_vehicles"))
        | (F.col("fleet_capacity_kg") < F.coalesce(F.col("total_kg"), F.lit(0.0))),
    )
