"""The cheapest fleet that could carry each plan: a price floor for the fleet that a planner proposes.

A fleet suffices when its capacities sum to the plan's weight and its stops to
the plan's orders; zones and routes play no part, so no real plan of the same
trip length costs less. Each plan becomes one row with its weight, its orders
and the distance to their centre, and a branch-and-bound search over the
vehicle classes solves it.
"""

from __future__ import annotations

from math import ceil, inf

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplan.config import COST_RADIUS_KM, STOP_LIMIT
from fleetplan.functions.geo import haversine_km
from fleetplan.functions.joins import small
from fleetplan.operators.master import exact_sum


def _price_corners(classes: list[tuple[float, float]], stops: int) -> np.ndarray:
    """Prices per kg and per stop at which no class costs less than what it carries.

    At such prices the value of a load is a lower bound on what any fleet for it costs.
    """
    lines = [(cap, float(stops), price) for cap, price in classes] + [(1.0, 0.0, 0.0), (0.0, 1.0, 0.0)]
    corners = [(0.0, 0.0)]
    for i, (a, b, p) in enumerate(lines):
        for c, d, q in lines[:i]:
            if a * d != b * c:
                per_kg, per_stop = (p * d - b * q) / (a * d - b * c), (a * q - p * c) / (a * d - b * c)
                if min(per_kg, per_stop) >= 0 and all(cap * per_kg + stops * per_stop <= price * (1 + 1e-12) for cap, price in classes):
                    corners.append((per_kg, per_stop))
    return np.array(corners)


def cheapest_counts(kg: float, orders: int, classes: list[tuple[float, float]], stops: int = STOP_LIMIT) -> list[int] | None:
    """How many vehicles of each ``(capacity, price)`` carry the load at the lowest price; None if no number does.

    Prices are compared at six decimals. Ties go to fewer vehicles, then to more
    of the first class, then of the next. Classes with a negative price stay unused.
    """
    usable = sorted((i for i, (_, price) in enumerate(classes) if price >= 0), key=lambda i: classes[i][0])
    corners = [_price_corners([classes[i] for i in usable[depth:]], stops) for depth in range(len(usable))]
    best: tuple = (inf,)
    counts = [0] * len(classes)

    def search(depth: int, kg: float, orders: int, spent: float) -> None:
        nonlocal best
        i = usable[depth]
        capacity, price = classes[i]
        by_weight = ceil(kg / capacity) if kg > 0 and capacity > 0 else 0
        most = max(by_weight, ceil(orders / stops), 0)
        if depth == len(usable) - 1:
            if kg <= most * capacity or kg <= 0:
                counts[i] = most
                total = sum(n * p for n, (_, p) in zip(counts, classes, strict=True))
                best = min(best, (round(total, 6), sum(counts), [-n for n in counts]))
            return
        n = np.arange(most + 1)
        left = np.stack([np.maximum(kg - n * capacity, 0), np.maximum(orders - n * stops, 0)])
        floor = spent + n * price + (corners[depth + 1] @ left).max(0)
        for k in np.argsort(floor, kind="stable").tolist():
            if floor[k] > best[0] + 1e-6 + 1e-9 * floor[k]:
                break
            counts[i] = k
            search(depth + 1, kg - k * capacity, orders - k * stops, spent + k * price)

    if usable:
        search(0, kg, max(orders, 1), 0.0)
    return None if best[0] == inf else [-n for n in best[2]]


def _fleet(kg, orders, km, classes):
    priced = [(c["capacity_kg"], c["fixed_cost_eur"] + c["cost_per_km_eur"] * 2 * km) for c in classes]
    counts = cheapest_counts(kg, orders, priced)
    total = None if counts is None else float(sum(n * price for n, (_, price) in zip(counts, priced, strict=True)))
    return [(c["vehicle_type_id"], counts and counts[i], total) for i, c in enumerate(classes)]


def cheapest_fleet(master: DataFrame, plans: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """Vehicles of every class in each plan's cheapest sufficient fleet, and the price of that fleet.

    A vehicle drives from the hub to the plain mean of the plan's located
    orders and back, or nowhere if none is located. The counts and the price
    are null if no fleet suffices.
    """
    known = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    loads = master.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(exact_sum("weight_kg"), F.lit(0.0)).alias("kg"),
        F.avg(F.when(known, F.col("lat"))).alias("lat"), F.avg(F.when(known, F.col("lon"))).alias("lon"),
    )
    classes = vehicle_types.select(F.struct("vehicle_type_id", "capacity_kg", "fixed_cost_eur", "cost_per_km_eur").alias("c"))
    km = F.coalesce(haversine_km("hub_lat", "hub_lon", "lat", "lon", COST_RADIUS_KM), F.lit(0.0))
    rows = loads.join(small(plans.select("plan_id", "hub_lat", "hub_lon")), "plan_id").select(
        "plan_id", "kg", "orders", km.alias("km"), classes.agg(F.array_sort(F.collect_list("c"))).scalar().alias("classes")
    )
    fleet = F.udf(_fleet, "array<struct<vehicle_type_id: bigint, n_vehicles: int, fleet_eur: double>>", useArrow=True)
    return rows.select("plan_id", F.inline(fleet("kg", "orders", "km", "classes")))
