"""Saving a plan: accepted orders, rejected orders and route loads.

Accepted orders keep eight columns (order, route, vehicle class and name,
point, weight, deadline), in a folder for each plan; rejected orders keep every master column plus
their zone, distance to the zone centre and outcome. Each table is saved as
a new version of its folder (see :mod:`fleetplan.sources.store`); an empty
result is saved as an empty dataset with its full schema.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetplan.schemas import MASTER_COLUMNS
from fleetplan.sources import store

ACCEPTED_COLUMNS = ["order_id", "route_id", "vehicle_type_id", "type_name", "lat", "lon", "weight_kg", "deadline"]


def plan_tables(result) -> dict:
    """The three output tables of a dispatch result."""
    o = result.outcomes
    accepted = (
        o.where(F.col("outcome") == "accepted")
        .select("plan_id", "order_id", "route_id", "vehicle_type_id")
        .join(result.master.select("order_id", "lat", "lon", "weight_kg", "deadline"), "order_id", "inner")
        .join(result.classes.select("plan_id", "route_id", "type_name"), ["plan_id", "route_id"], "left")
        .select("plan_id", *ACCEPTED_COLUMNS)
    )
    rejected = (
        o.where(F.col("outcome") != "accepted")
        .select("order_id", "outcome", "zone_id")
        .join(result.master.select(*MASTER_COLUMNS), "order_id", "inner")
        .join(result.ranked.select("order_id", "distance_deg"), "order_id", "left")
        .select(*MASTER_COLUMNS, "zone_id", "distance_deg", "outcome")
    )
    return {"accepted": accepted, "rejected": rejected, "loads": result.loads}


def write_plan(result, path: str, fmt: str = "parquet") -> dict[str, str]:
    """Save accepted orders, rejected orders and route loads below ``path``; return their folders."""
    tables = plan_tables(result)
    # Route numbers start anew in each plan, so accepted orders lie in a folder for each; a large one is split over tasks.
    tables["accepted"] = tables["accepted"].hint("rebalance", "plan_id")
    return {name: store.save(df, f"{path.rstrip('/')}/{name}", fmt, ("plan_id",) if name == "accepted" else ()) for name, df in tables.items()}
