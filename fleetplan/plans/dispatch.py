"""Planning a zoning with a given fleet: match, load, sequence and report.

``dispatch`` takes any zoning (sector zones, k-means zones, or the winning
candidate of the fleet sweep) and returns every intermediate table of the
plan as one :class:`DispatchResult`, so reports reuse them instead of
recomputing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplan.config import STOP_LIMIT
from fleetplan.functions.ranking import largest_group
from fleetplan.operators import kmeans, loading, reports, routing
from fleetplan.operators.profiles import minutes_to_deadline
from fleetplan.operators.zoning import zone_profile
from fleetplan.session import cut_lineage
from fleetplan.sources.book import OrderBook


@dataclass
class DispatchResult:
    """The tables of a plan. Those with a row for each order are made when they are first asked for.

    What later tables build on is saved with its lineage cut: over nested cached
    tables, Spark takes longer to plan a query than to run it.
    """

    master: DataFrame
    zoned: DataFrame
    profile: DataFrame
    vehicles: DataFrame
    ranked_zones: DataFrame
    matches: DataFrame
    ranked: DataFrame
    admissions: DataFrame
    plans: DataFrame
    vehicle_types: DataFrame

    @cached_property
    def minutes(self) -> DataFrame:
        return minutes_to_deadline(self.master, self.plans)

    @cached_property
    def stops(self) -> DataFrame:
        return routing.route_stops(self.admissions, self.master, self.matches, self.vehicle_types, self.minutes)

    @cached_property
    def sequence(self) -> DataFrame:
        return cut_lineage(routing.sequence_stops(self.stops))

    @cached_property
    def backlog(self) -> DataFrame:
        return routing.time_backlog(self.stops, self.sequence)

    @cached_property
    def loads(self) -> DataFrame:
        return reports.route_loads(self.admissions, self.master, self.matches, self.plans, self.vehicle_types)

    @cached_property
    def outcomes(self) -> DataFrame:
        return cut_lineage(reports.order_outcomes(self.master, self.plans, self.zoned, self.matches, self.admissions))

    @cached_property
    def classes(self) -> DataFrame:
        return reports.route_classes(self.matches, self.vehicle_types)

    def status(self, book: OrderBook) -> DataFrame:
        return reports.plan_status(self.outcomes, book.plans, self.vehicles)

    def service_level(self) -> DataFrame:
        return reports.service_level(self.outcomes, self.backlog)

    def kpis(self) -> DataFrame:
        return reports.plan_kpis(self.loads, self.admissions)

    def final_outcomes(self) -> DataFrame:
        """Each order's outcome with its stop position; unreached accepted orders become ``time_backlog``."""
        seq = self.sequence.where(~F.col("is_return")).select("plan_id", "route_id", "order_id", "stop_seq", "elapsed_min")
        j = self.outcomes.join(seq, ["plan_id", "route_id", "order_id"], "left")
        outcome = F.when(
            (F.col("outcome") == "accepted") & F.col("stop_seq").isNull(), F.lit("time_backlog")
        ).otherwise(F.col("outcome"))
        return j.select(
            "plan_id", "order_id", outcome.alias("outcome"), "zone_id", "route_id", "vehicle_type_id",
            "stop_seq", "elapsed_min",
        )


def fleet_zones(master: DataFrame, book: OrderBook, fleets: DataFrame | None = None) -> DataFrame:
    """K-means zones of the located orders, one for each vehicle of their plan (or for each point, if there are fewer).

    Unknown plans and plans without vehicles have no zones.
    """
    fleet = loading.rank_vehicles(fleets if fleets is not None else book.fleets, book.vehicle_types)
    vehicles = fleet.groupBy("plan_id").agg(F.count(F.lit(1)).cast("int").alias("k"))
    zones = kmeans.kmeans_candidates(master, vehicles.join(book.plans.select("plan_id"), "plan_id", "left_semi"))
    return zones.drop("k", "centre_lat", "centre_lon").join(master.drop("plan_id"), "order_id", "inner")


def dispatch(book: OrderBook, master: DataFrame, zoned: DataFrame, fleets: DataFrame | None = None,
             profile: DataFrame | None = None, stop_limit: int = STOP_LIMIT) -> DispatchResult:
    """Plan every plan of ``zoned`` with its fleet (``fleets`` or the book's)."""
    book.require("plans", "vehicle_types")
    fleets = fleets if fleets is not None else book.fleets
    vt = book.vehicle_types
    # The zoning may come from a long iterative plan (the k-means sweep); a
    # checkpoint keeps every later plan short.
    zoned = cut_lineage(zoned)
    profile = profile if profile is not None else zone_profile(zoned)
    vehicles = loading.rank_vehicles(fleets, vt)
    ranked_zones = loading.rank_zones(profile)
    matches = cut_lineage(loading.match_vehicles(ranked_zones, vehicles))
    largest = largest_group(zoned, ["plan_id", "zone_id"])
    ranked = loading.rank_orders(zoned, profile, largest)
    admissions = cut_lineage(loading.admit_orders(ranked, matches, stop_limit, largest=largest))
    return DispatchResult(
        master=master, zoned=zoned, profile=profile, vehicles=vehicles, ranked_zones=ranked_zones,
        matches=matches, ranked=ranked, admissions=admissions, plans=book.plans, vehicle_types=vt,
    )
