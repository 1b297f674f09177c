"""Fleet sizing: sweep zone counts, cost each k-means zoning, recommend a fleet.

For each plan the sweep tries fifteen zone counts from the vehicle lower
bound upward (never more than the plan's distinct points). Every candidate
is zoned by k-means, each zone is fitted with the smallest class that
carries it and costed, and a candidate is feasible when every zone fits a
class and the stop limit. The cheapest feasible candidate (the smaller
count on ties) gives the recommended fleet: one vehicle of the fitted class
per zone. All plans and candidates run together, keyed by ``(plan_id, k)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplan.config import SWEEP_WIDTH
from fleetplan.functions.joins import small
from fleetplan.operators import costing, kmeans, profiles
from fleetplan.operators.master import exact_sum
from fleetplan.sources.book import OrderBook

KEYS = ("plan_id", "k")


@dataclass
class Sizing:
    sweep: DataFrame
    profile: DataFrame
    fitted: DataFrame
    costs: DataFrame
    scores: DataFrame
    best: DataFrame
    best_zones: DataFrame
    fleet: DataFrame


def sweep_zones(book: OrderBook, master: DataFrame, width: int = SWEEP_WIDTH, n_init: int = kmeans.STARTS) -> DataFrame:
    """K-means zonings of each plan for its candidate zone counts."""
    bounds = profiles.min_vehicles(master, book.vehicle_types)
    points = kmeans.distinct_points(master)
    cands = kmeans.sweep_candidates(bounds, points, width)
    return kmeans.kmeans_candidates(master, cands, n_init=n_init, points=points)


def kmeans_zones(book: OrderBook, master: DataFrame, n_init: int = kmeans.STARTS) -> DataFrame:
    """K-means zoning of each plan with ``k`` = its vehicle lower bound (capped at its points)."""
    bounds = profiles.min_vehicles(master, book.vehicle_types)
    cands = bounds.select("plan_id", F.col("min_vehicles").cast("int").alias("k"))
    return kmeans.kmeans_candidates(master, cands, n_init=n_init).drop("k")


def zone_candidates(sweep: DataFrame, master: DataFrame) -> DataFrame:
    """Sweep rows with each order's point and weight, as zonings keyed by ``(plan_id, k)``."""
    return sweep.join(master.select("order_id", "lat", "lon", "weight_kg"), "order_id", "inner")


def size_fleet(book: OrderBook, master: DataFrame, width: int = SWEEP_WIDTH, n_init: int = kmeans.STARTS) -> Sizing:
    """Sweep, cost and pick the recommended zoning and fleet of every plan."""
    book.require("plans", "vehicle_types")
    sweep = sweep_zones(book, master, width, n_init).persist(StorageLevel.MEMORY_AND_DISK)
    zoned = zone_candidates(sweep, master)
    profile = zoned.groupBy(*KEYS, "zone_id").agg(
        exact_sum("weight_kg").alias("weight_kg"), F.count(F.lit(1)).alias("stops"),
        F.avg("lat").alias("centre_lat"), F.avg("lon").alias("centre_lon"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    fitted = costing.fit_vehicle(profile, book.vehicle_types, KEYS)
    costs = costing.trip_cost(zoned, profile, fitted, book.plans, book.vehicle_types, KEYS)
    scores = costing.score_zoning(fitted, profile, costs, KEYS).persist(StorageLevel.MEMORY_AND_DISK)
    best = (
        scores.where(F.col("feasible"))
        .groupBy("plan_id")
        .agg(F.min_by(F.struct("k", "cost_eur", "zones", "orders"), F.struct(F.round("cost_eur", 6), "k")).alias("b"))
        .select("plan_id", "b.k", "b.cost_eur", "b.zones", "b.orders")
    )
    best_zones = sweep.join(best.select(*KEYS), list(KEYS), "left_semi")
    fleet = costing.fleet_mix(fitted.join(best.select(*KEYS), list(KEYS), "left_semi"), scores, KEYS)
    return Sizing(sweep, profile, fitted, costs, scores, best, best_zones, fleet)


def ideal_fleet(sizing: Sizing, master: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """Per plan: the recommended vehicles of each class and the plan's estimated cost.

    Plans with no feasible zone count appear once with ``status = 'infeasible'``.
    """
    plans = master.select("plan_id").distinct()
    vt = small(vehicle_types.select("vehicle_type_id", "type_name"))
    rec = sizing.fleet.join(sizing.best.select("plan_id", "k", "cost_eur"), ["plan_id", "k"], "inner").join(
        vt, "vehicle_type_id", "left"
    )
    rec = rec.select(
        "plan_id", F.lit("recommended").alias("status"), "k", "vehicle_type_id", "type_name", "n_vehicles", "cost_eur"
    )
    none = plans.join(sizing.best.select("plan_id"), "plan_id", "left_anti").select(
        "plan_id", F.lit("infeasible").alias("status"), F.lit(None).cast("int").alias("k"),
        F.lit(None).cast("bigint").alias("vehicle_type_id"), F.lit(None).cast("string").alias("type_name"),
        F.lit(None).cast("bigint").alias("n_vehicles"), F.lit(None).cast("double").alias("cost_eur"),
    )
    return rec.unionByName(none)


def recommended_fleets(sizing: Sizing) -> DataFrame:
    """The recommended fleet as a fleets table ``(plan_id, vehicle_type_id, n_vehicles)``."""
    return sizing.fleet.select("plan_id", "vehicle_type_id", F.col("n_vehicles").cast("int").alias("n_vehicles"))
