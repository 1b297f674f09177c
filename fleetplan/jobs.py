"""Runnable jobs: each takes a session and a folder holding the order book.

Every job reads the Parquet tables in ``folder`` (``<folder>/<table>.parquet``),
runs one operator or flow over the whole tables, and returns a DataFrame.
Jobs that must save results write them below the session's work folder
(``spark.fleetplan.work.dir``, or beside the checkpoint folder), as new
versions that replace earlier ones for readers.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.operators import costing, geocoding, loading, master as master_ops, profiles, quality, reports, routing, stop_order, vehicle_need, zoning
from fleetplan.operators.cheapest_fleet import cheapest_fleet as find_cheapest_fleet
from fleetplan.plans.balanced import plan_balanced
from fleetplan.plans.dispatch import DispatchResult, dispatch, fleet_zones
from fleetplan.schemas import MASTER_SCHEMA
from fleetplan.session import cut_lineage, ensure_checkpoint_dir, work_dir
from fleetplan.sources import store
from fleetplan.sources.book import OrderBook, read_parquet_book

log = logging.getLogger("fleetplan")


def book(spark: SparkSession, folder: str) -> OrderBook:
    ensure_checkpoint_dir(spark)
    return read_parquet_book(spark, folder)


def output_dir(spark: SparkSession, folder: str, name: str) -> str:
    """Where job ``name`` saves results for the book in ``folder``."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:10]
    return f"{work_dir(spark)}/{name}/{tag}"


def master_of(b: OrderBook) -> DataFrame:
    return master_ops.build_master(b).persist(StorageLevel.MEMORY_AND_DISK)


# ---------------------------------------------------------------- master table


def build_master(spark: SparkSession, folder: str) -> DataFrame:
    """Build the master table, save it, report unlocated orders, and return the saved rows."""
    b = book(spark, folder)
    path = store.save(master_ops.build_master(b), output_dir(spark, folder, "master"))
    saved = spark.read.schema(MASTER_SCHEMA).parquet(path)
    missing = saved.where(F.col("lat").isNull()).count()
    log.warning("master table saved at %s; %d orders have no coordinates", path, missing)
    return saved


def build_master_geocoded(spark: SparkSession, folder: str) -> DataFrame:
    """Master table with coordinates filled from the gazetteer by province name, saved."""
    b = book(spark, folder)
    filled = master_ops.fill_coordinates(master_ops.build_master(b), b.provinces, b.gazetteer)
    path = store.save(filled, output_dir(spark, folder, "master_geocoded"))
    return spark.read.parquet(path)


def reload_master(spark: SparkSession, folder: str) -> DataFrame:
    """Save the master table and read the newest saved copy back."""
    b = book(spark, folder)
    target = output_dir(spark, folder, "saved_master")
    store.save(master_ops.build_master(b), target)
    return store.load(spark, target, MASTER_SCHEMA)


def unlocated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Master orders without a latitude, with the province code that failed to match."""
    return master_ops.unlocated_orders(master_ops.build_master(book(spark, folder)))


def unresolved_provinces(spark: SparkSession, folder: str) -> DataFrame:
    """Province names of unlocated orders with their order counts, the geocoding list."""
    b = book(spark, folder)
    return master_ops.unresolved_provinces(master_ops.build_master(b), b.provinces)


# ---------------------------------------------------------------- profiles


def hub_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle km from each order's plan hub to its delivery point."""
    b = book(spark, folder)
    return profiles.hub_distances(master_ops.build_master(b), b.plans)


def minutes_to_deadline(spark: SparkSession, folder: str) -> DataFrame:
    """Signed minutes from 08:00 of the departure day to each order's deadline."""
    b = book(spark, folder)
    return profiles.minutes_to_deadline(master_ops.build_master(b), b.plans)


def min_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle lower bound per plan from total weight and the stop limit."""
    b = book(spark, folder)
    return profiles.min_vehicles(master_ops.build_master(b), b.vehicle_types)


def expired_at_departure(spark: SparkSession, folder: str) -> DataFrame:
    """Per plan: orders already past their deadline when vehicles leave."""
    b = book(spark, folder)
    return profiles.expired_at_departure(master_ops.build_master(b), b.plans)


def crowded_points(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery points holding more orders than one vehicle may stop for."""
    return profiles.crowded_points(master_ops.build_master(book(spark, folder)))


def plan_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per plan: distinct delivery points and the most orders at one point."""
    return profiles.plan_points(master_ops.build_master(book(spark, folder)))


def plan_weight_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per plan: order count, total, approximate median and largest order weight."""
    return profiles.plan_weight_profile(master_ops.build_master(book(spark, folder)))


def deadline_slack_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of minutes to deadline per plan."""
    b = book(spark, folder)
    return profiles.deadline_slack_quantiles(profiles.minutes_to_deadline(master_ops.build_master(b), b.plans))


def depot_dispatch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per depot and departure day: plans, orders, weight and vehicle bounds."""
    b = book(spark, folder)
    bounds = profiles.min_vehicles(master_ops.build_master(b), b.vehicle_types)
    return profiles.depot_dispatch_summary(bounds, b.plans)


def fleet_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Plans whose given fleet is below the vehicle bound or the total weight."""
    b = book(spark, folder)
    bounds = profiles.min_vehicles(master_ops.build_master(b), b.vehicle_types)
    return profiles.fleet_shortfall(bounds, b.fleets, b.vehicle_types)


# ---------------------------------------------------------------- book quality


def order_book_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each kind of order-book defect."""
    return quality.order_book_quality(book(spark, folder))


def dedupe_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with exact repeated rows collapsed."""
    return quality.dedupe_order_lines(book(spark, folder).order_lines)


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Save good and quarantined lines to separate folders; return the quarantined rows."""
    good, bad = quality.quarantine_bad_lines(book(spark, folder))
    store.save(good, output_dir(spark, folder, "lines_good"))
    path = store.save(bad, output_dir(spark, folder, "lines_quarantined"))
    return spark.read.parquet(path)


def unmatched_geo_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinate rows whose normalised key matches no province."""
    b = book(spark, folder)
    return quality.unmatched_geo_keys(b.province_geo, b.provinces)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per plan: orders and lines that arrived after departure."""
    return quality.late_arrivals(book(spark, folder))


# ---------------------------------------------------------------- sector zoning


def _sector(b: OrderBook) -> tuple[DataFrame, DataFrame, DataFrame]:
    m = master_of(b)
    z = zoning.sector_zones(m, b.plans).persist(StorageLevel.MEMORY_AND_DISK)
    return m, z, zoning.zone_profile(z)


def _sector_costs(b: OrderBook):
    m, z, prof = _sector(b)
    fitted = costing.fit_vehicle(prof, b.vehicle_types)
    costs = costing.trip_cost(z, prof, fitted, b.plans, b.vehicle_types)
    return m, z, prof, fitted, costs


def zone_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per plan and sector zone: weight, stops and plain centre."""
    return _sector(book(spark, folder))[2]


def fit_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest vehicle class carrying each sector zone's weight."""
    b = book(spark, folder)
    return costing.fit_vehicle(_sector(b)[2], b.vehicle_types)


def trip_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated trip km and cost of each sector zone with its fitted class."""
    return _sector_costs(book(spark, folder))[4]


def score_zoning(spark: SparkSession, folder: str) -> DataFrame:
    """Feasibility and total estimated cost of each plan's sector zoning."""
    _, _, prof, fitted, costs = _sector_costs(book(spark, folder))
    return costing.score_zoning(fitted, prof, costs)


def fleet_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles of each class needed by the feasible sector zonings."""
    _, _, prof, fitted, costs = _sector_costs(book(spark, folder))
    return costing.fleet_mix(fitted, costing.score_zoning(fitted, prof, costs))


def rank_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Each plan's fleet expanded into single vehicles, largest first."""
    b = book(spark, folder)
    return loading.rank_vehicles(b.fleets, b.vehicle_types)


def rank_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Each plan's sector zones ranked by weight, heaviest first."""
    return loading.rank_zones(_sector(book(spark, folder))[2])


def match_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """The i-th heaviest zone matched with the i-th largest vehicle."""
    b = book(spark, folder)
    ranked = loading.rank_zones(_sector(b)[2])
    return loading.match_vehicles(ranked, loading.rank_vehicles(b.fleets, b.vehicle_types))


def rank_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of each zone ranked by distance in degrees to its centre."""
    _, z, prof = _sector(book(spark, folder))
    return loading.rank_orders(z, prof)


def sector_dispatch(spark: SparkSession, folder: str) -> tuple[OrderBook, DispatchResult]:
    b = book(spark, folder)
    m = master_of(b)
    return b, dispatch(b, m, zoning.sector_zones(m, b.plans))


def admit_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Admission outcome of every order of a matched sector zone."""
    return sector_dispatch(spark, folder)[1].admissions


def route_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Per route: vehicle, load, stops, occupancy and estimated cost."""
    return sector_dispatch(spark, folder)[1].loads


def order_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly one outcome per master order under sector zoning."""
    return sector_dispatch(spark, folder)[1].outcomes


def plan_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per plan: whether it could be planned and its orders per outcome."""
    b, r = sector_dispatch(spark, folder)
    return r.status(b)


def sequence_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Each sector route's stops in visiting order under deadlines and rests."""
    return sector_dispatch(spark, folder)[1].sequence


def stop_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Driving, service and rest times along each route's admitted stops."""
    return routing.stop_timeline(sector_dispatch(spark, folder)[1].stops)


def leg_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle km and driving minutes for every ordered pair of a route's stops."""
    return routing.leg_matrix(sector_dispatch(spark, folder)[1].stops)


def route_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each sequenced stop with order details and vehicle class."""
    b, r = sector_dispatch(spark, folder)
    return routing.route_manifest(r.sequence, r.master, r.matches, b.vehicle_types)


def time_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted orders their route never reaches in time."""
    return sector_dispatch(spark, folder)[1].backlog


def service_level(spark: SparkSession, folder: str) -> DataFrame:
    """Per plan: delivered share and backlog by cause."""
    return sector_dispatch(spark, folder)[1].service_level()


def plan_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per plan: total trip cost, accepted orders, routes and efficiency label."""
    return sector_dispatch(spark, folder)[1].kpis()


def compare_fleets(spark: SparkSession, folder: str) -> DataFrame:
    """Given fleet's cost against the sector zoning's estimate, with a verdict."""
    b, r = sector_dispatch(spark, folder)
    fitted = costing.fit_vehicle(r.profile, b.vehicle_types)
    costs = costing.trip_cost(r.zoned, r.profile, fitted, b.plans, b.vehicle_types)
    scores = costing.score_zoning(fitted, r.profile, costs)
    return reports.compare_fleets(scores, r.kpis(), r.outcomes)


def route_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Visited stops of each route after every step."""
    return reports.route_progress(sector_dispatch(spark, folder)[1].sequence)


def align_progress(spark: SparkSession, folder: str) -> DataFrame:
    """All routes of a plan on one step axis, finished routes holding still."""
    r = sector_dispatch(spark, folder)[1]
    return reports.align_progress(reports.route_progress(r.sequence), r.master, r.classes)


def zone_points(spark: SparkSession, folder: str) -> DataFrame:
    """One map point per route entry with a zone label."""
    r = sector_dispatch(spark, folder)[1]
    return reports.zone_points(r.sequence, r.master, r.classes)


def route_waypoints(spark: SparkSession, folder: str) -> DataFrame:
    """Each route as a hub-to-hub path and as coordinate text."""
    b, r = sector_dispatch(spark, folder)
    return reports.route_waypoints(r.sequence, r.master, b.plans)


def depot_cost_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per depot and departure day: routes, orders, load and trip cost."""
    b, r = sector_dispatch(spark, folder)
    return reports.depot_cost_summary(r.loads, b.plans)


def route_sequence_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Driven km and cost along each sequenced sector route, next to the centre-based estimate."""
    b, r = sector_dispatch(spark, folder)
    return reports.route_sequence_cost(r.sequence, r.stops, r.loads, b.vehicle_types)


def improve_stop_order(spark: SparkSession, folder: str) -> DataFrame:
    """Shorter stop orders for the sector routes, with orders that they had missed."""
    r = sector_dispatch(spark, folder)[1]
    return stop_order.improve_stop_order(r.stops, r.sequence)


def route_loading_list(spark: SparkSession, folder: str) -> DataFrame:
    """Products and units to load on each vehicle, for the orders that its route reaches."""
    b, r = sector_dispatch(spark, folder)
    return reports.route_loading_list(r.sequence, b.order_lines, b.products)


def cost_to_serve(spark: SparkSession, folder: str) -> DataFrame:
    """Route costs by customer and depot, with subtotals: who costs most to serve."""
    b, r = sector_dispatch(spark, folder)
    return reports.cost_to_serve(r.loads, r.admissions, b.delivery_orders, b.plans)


def cheapest_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest mix of vehicle classes that could carry each plan, as a price floor for its fleet."""
    b = book(spark, folder)
    return find_cheapest_fleet(master_ops.build_master(b), b.plans, b.vehicle_types)


def depot_vehicle_need(spark: SparkSession, folder: str) -> DataFrame:
    """Every route as a trip of a real vehicle, and how many of each class a depot must own for all of them."""
    b, r = sector_dispatch(spark, folder)
    return vehicle_need.assign_vehicles(vehicle_need.trips(r.sequence, r.stops, r.classes, b.plans))


def plan_with_sector_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Plan all plans with sector zones and their fleets; save outputs; return final outcomes."""
    from fleetplan.sources.plan_outputs import write_plan

    b, r = sector_dispatch(spark, folder)
    write_plan(r, output_dir(spark, folder, "sector_plan"))
    return r.final_outcomes()


def geocode_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """The most similar entry of the address register for every destination."""
    b = book(spark, folder)
    b.require("destinations", "address_points")
    return geocoding.match_addresses(b.destinations, b.address_points)


def plan_balanced_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Plan at the orders' own addresses, with zones that keep to weight and stop limits; save and return the outcomes."""
    b = book(spark, folder)
    master = geocoding.at_addresses(master_ops.build_master(b), cut_lineage(geocode_destinations(spark, folder)))
    plan = plan_balanced(b, master.persist(StorageLevel.MEMORY_AND_DISK))
    plan.write(output_dir(spark, folder, "balanced_plan"))
    master.unpersist()
    return plan.outcomes.select("plan_id", "order_id", "lat", "lon", "outcome", "route_id", "vehicle_type_id", "centre_lat", "centre_lon", "stop_seq", "elapsed_min")


# ---------------------------------------------------------------- k-means and fleet sizing


def kmeans_zones(spark: SparkSession, folder: str) -> DataFrame:
    """K-means zones of each plan with ``k`` = its vehicle lower bound."""
    from fleetplan.plans import sizing

    b = book(spark, folder)
    return sizing.kmeans_zones(b, master_of(b))


def sweep_zones(spark: SparkSession, folder: str) -> DataFrame:
    """K-means zonings of each plan for fifteen zone counts from its bound."""
    from fleetplan.plans import sizing

    b = book(spark, folder)
    return sizing.sweep_zones(b, master_of(b))


def _sizing(spark: SparkSession, folder: str):
    from fleetplan.plans import sizing

    b = book(spark, folder)
    m = master_of(b)
    return b, m, sizing.size_fleet(b, m)


def score_sweep_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Feasibility and total zone cost of every ``(plan_id, k)`` candidate of the sweep."""
    return _sizing(spark, folder)[2].scores


def best_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Zones of each plan's cheapest feasible zone count, with that count and its cost."""
    s = _sizing(spark, folder)[2]
    return s.best_zones.join(s.best.select("plan_id", "cost_eur"), "plan_id", "inner")


def ideal_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Recommended vehicles per class and estimated cost of each plan."""
    from fleetplan.plans import sizing

    b, m, s = _sizing(spark, folder)
    return sizing.ideal_fleet(s, m, b.vehicle_types)


def fleet_dispatch(spark: SparkSession, folder: str, fleets: DataFrame | None = None,
                   master: DataFrame | None = None) -> tuple[OrderBook, DispatchResult]:
    b = book(spark, folder)
    m = master if master is not None else master_of(b)
    f = fleets if fleets is not None else b.fleets
    return b, dispatch(b, m, fleet_zones(m, b, f), fleets=f)


def plan_with_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """One k-means zone per vehicle of each plan's fleet; load, sequence; final outcome of every order."""
    result = fleet_dispatch(spark, folder)[1]
    centres = result.profile.select("plan_id", "zone_id", "centre_lat", "centre_lon")
    return result.final_outcomes().join(centres, ["plan_id", "zone_id"], "left").select(
        "plan_id", "order_id", "outcome", "zone_id", "centre_lat", "centre_lon", "route_id", "vehicle_type_id", "stop_seq", "elapsed_min"
    )


def roll_backlog_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Every depot's days in turn: which plans held each order, what became of it there, and where it went."""
    from fleetplan.plans.backlog import roll_forward

    b = book(spark, folder)
    return roll_forward(b, master_of(b))


def write_plan_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Plan with the given fleets and save accepted orders, rejected orders and loads; count what was saved."""
    from fleetplan.sources.plan_outputs import write_plan

    _, r = fleet_dispatch(spark, folder)
    paths = write_plan(r, output_dir(spark, folder, "fleet_plan"))
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def plan_auto(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save the master, size the ideal fleet, plan every plan with it on the winning zones, save all."""
    from fleetplan.plans import sizing
    from fleetplan.sources.plan_outputs import write_plan

    b = book(spark, folder)
    saved = store.save(master_ops.build_master(b), output_dir(spark, folder, "auto_master"))
    m = spark.read.schema(MASTER_SCHEMA).parquet(saved).persist(StorageLevel.MEMORY_AND_DISK)
    s = sizing.size_fleet(b, m)
    fleet = sizing.recommended_fleets(s)
    out = output_dir(spark, folder, "auto_plan")
    store.save(sizing.ideal_fleet(s, m, b.vehicle_types), f"{out}/ideal_fleet")
    zoned = s.best_zones.drop("k", "centre_lat", "centre_lon").join(m.drop("plan_id"), "order_id", "inner")
    r = dispatch(b, m, zoned, fleets=fleet)
    write_plan(r, out)
    return r.final_outcomes()


def replan_saved_master(spark: SparkSession, folder: str, fleets: DataFrame | None = None) -> DataFrame:
    """Re-plan the master table that ``build_master`` saved with new ``fleets`` (the book's, if null); replace outputs.

    Skips enrichment, so nothing saved is an error.
    """
    from fleetplan.sources.plan_outputs import write_plan

    m = store.load(spark, output_dir(spark, folder, "master"), MASTER_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)
    _, r = fleet_dispatch(spark, folder, fleets, m)
    write_plan(r, output_dir(spark, folder, "replan"))
    return r.final_outcomes()
