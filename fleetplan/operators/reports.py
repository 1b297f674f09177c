"""Plan outcomes, loads, service level and the tables behind maps and animations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplan.config import (
    COST_RADIUS_KM,
    EFFICIENCY_THRESHOLD_EUR,
    LEG_RADIUS_KM,
    SAVING_THRESHOLD_EUR,
    SPREAD_FACTOR,
)
from fleetplan.functions.geo import haversine_km
from fleetplan.functions.joins import small

OUTCOMES = ("accepted", "rejected_stops", "rejected_weight", "no_vehicle", "unlocated")
CAPACITY_OUTCOMES = ("rejected_stops", "rejected_weight", "no_vehicle")


def route_loads(admissions: DataFrame, master: DataFrame, matches: DataFrame, plans: DataFrame,
                vehicle_types: DataFrame, radius: float = COST_RADIUS_KM,
                spread_factor: float = SPREAD_FACTOR) -> DataFrame:
    """Per route with accepted orders: vehicle, load, stops, occupancy and estimated trip cost.

    The cost follows the zone costing rule over the accepted orders only,
    centred on their own plain mean, with the route's assigned class.
    """
    r = ["plan_id", "route_id"]
    acc = admissions.where(F.col("outcome") == "accepted").select(*r, "order_id", "weight_kg").join(
        master.select("order_id", "lat", "lon"), "order_id", "inner"
    )
    agg = acc.groupBy(*r).agg(
        F.sum("weight_kg").alias("load_kg"), F.count(F.lit(1)).alias("stops"),
        F.avg("lat").alias("c_lat"), F.avg("lon").alias("c_lon"),
    )
    spread = (
        acc.join(agg.select(*r, "c_lat", "c_lon"), r, "inner")
        .groupBy(*r)
        .agg(F.sum(haversine_km("lat", "lon", "c_lat", "c_lon", radius)).alias("spread_km"))
    )
    vt = small(vehicle_types.select("vehicle_type_id", "type_name", "capacity_kg", "fixed_cost_eur", "cost_per_km_eur"))
    cls = matches.where(F.col("route_id").isNotNull()).select(*r, "vehicle_type_id")
    hubs = small(plans.select("plan_id", "hub_lat", "hub_lon"))
    j = agg.join(spread, r, "left").join(cls, r, "inner").join(vt, "vehicle_type_id", "left").join(hubs, "plan_id", "left")
    km = F.lit(2.0) * haversine_km("hub_lat", "hub_lon", "c_lat", "c_lon", radius) + F.lit(spread_factor) * F.col(
        "spread_km"
    )
    return j.select(
        *r, "vehicle_type_id", "type_name", "load_kg", "stops", "capacity_kg",
        (F.lit(100.0) * F.try_divide(F.col("load_kg"), F.col("capacity_kg"))).alias("occupancy_pct"),
        km.alias("km"), (F.col("fixed_cost_eur") + km * F.col("cost_per_km_eur")).alias("cost_eur"),
    )


def order_outcomes(master: DataFrame, plans: DataFrame, zoned: DataFrame, matches: DataFrame,
                   admissions: DataFrame) -> DataFrame:
    """Exactly one outcome per master order, the first that applies.

    ``no_plan`` (plan unknown), ``unlocated`` (no point), ``no_vehicle`` (its
    zone got no vehicle), else the admission outcome.
    """
    known = small(plans.select("plan_id").distinct().withColumn("_known", F.lit(True)))
    base = master.select("plan_id", "order_id", "weight_kg", "lat", "lon").join(known, "plan_id", "left")
    z = zoned.select("order_id", "zone_id")
    m = matches.select("plan_id", "zone_id", "route_id", "vehicle_type_id")
    a = admissions.select("order_id", F.col("outcome").alias("_admit"))
    j = base.join(z, "order_id", "left").join(a, "order_id", "left").join(m, ["plan_id", "zone_id"], "left")
    outcome = (
        F.when(F.col("_known").isNull(), F.lit("no_plan"))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("unlocated"))
        .when(F.col("route_id").isNull(), F.lit("no_vehicle"))
        .otherwise(F.col("_admit"))
    )
    placed = F.col("_known").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return j.select(
        "plan_id", "order_id", outcome.alias("outcome"),
        F.when(placed, F.col("zone_id")).cast("int").alias("zone_id"),
        F.when(placed, F.col("route_id")).cast("int").alias("route_id"),
        F.when(placed & F.col("route_id").isNotNull(), F.col("vehicle_type_id")).alias("vehicle_type_id"),
        "weight_kg",
    )


def _outcome_counts(outcomes: DataFrame) -> list:
    return [F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]


def plan_status(outcomes: DataFrame, plans: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per plan: whether it could be planned, and its orders per outcome."""
    known = small(plans.select("plan_id").distinct().withColumn("_known", F.lit(True)))
    fleet = vehicles.select("plan_id").distinct().withColumn("_fleet", F.lit(True))
    counts = outcomes.groupBy("plan_id").agg(
        *_outcome_counts(outcomes), F.count(F.lit(1)).alias("_orders"),
        F.count_if(F.col("outcome") == "no_plan").alias("_no_plan"),
    )
    j = counts.join(known, "plan_id", "left").join(fleet, "plan_id", "left")
    status = (
        F.when(F.col("_known").isNull(), F.lit("no_plan"))
        .when(F.col("_fleet").isNull(), F.lit("no_vehicle"))
        .when(F.col("unlocated") == F.col("_orders"), F.lit("no_orders_located"))
        .otherwise(F.lit("planned"))
    )
    return j.select("plan_id", status.alias("status"), *OUTCOMES)


def service_level(outcomes: DataFrame, backlog: DataFrame) -> DataFrame:
    """Per plan: orders truly delivered, and the backlog split into capacity and time causes."""
    late = backlog.select("order_id").distinct().withColumn("_late", F.lit(True))
    j = outcomes.join(late, "order_id", "left")
    accepted = F.col("outcome") == "accepted"
    agg = j.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(accepted & F.col("_late").isNull()).alias("delivered"),
        F.count_if(accepted & F.col("_late").isNotNull()).alias("time_backlog"),
        F.count_if(F.col("outcome").isin(*CAPACITY_OUTCOMES)).alias("capacity_backlog"),
        F.count_if(F.col("outcome").isin("unlocated", "no_plan")).alias("unlocated"),
    )
    return agg.withColumn("delivered_pct", F.lit(100.0) * F.try_divide(F.col("delivered"), F.col("orders")))


def plan_kpis(loads: DataFrame, admissions: DataFrame, threshold: float = EFFICIENCY_THRESHOLD_EUR) -> DataFrame:
    """Per plan with a route: total trip cost, accepted orders, routes and an efficiency label."""
    acc = admissions.groupBy("plan_id").agg(F.count_if(F.col("outcome") == "accepted").alias("accepted_orders"))
    cost = loads.groupBy("plan_id").agg(F.sum("cost_eur").alias("total_cost_eur"), F.count(F.lit(1)).alias("routes"))
    return cost.join(acc, "plan_id", "left").select(
        "plan_id", "total_cost_eur", F.coalesce("accepted_orders", F.lit(0)).cast("bigint").alias("accepted_orders"),
        "routes",
        F.when(F.col("total_cost_eur") < F.lit(threshold), F.lit("high")).otherwise(F.lit("standard")).alias("efficiency"),
    )


def compare_fleets(scores: DataFrame, kpis: DataFrame, outcomes: DataFrame,
                   threshold: float = SAVING_THRESHOLD_EUR) -> DataFrame:
    """Given fleet's cost against the recommended zoning's, with a verdict."""
    rejected = outcomes.groupBy("plan_id").agg(F.count_if(F.col("outcome").isin(*CAPACITY_OUTCOMES)).alias("rejected"))
    j = (
        scores.where(F.col("feasible")).select("plan_id", F.col("cost_eur").alias("ideal_cost_eur"))
        .join(kpis.select("plan_id", "total_cost_eur"), "plan_id", "left")
        .join(rejected, "plan_id", "left")
    )
    user = F.coalesce(F.col("total_cost_eur"), F.lit(0.0))
    saving = user - F.col("ideal_cost_eur")
    rej = F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint")
    verdict = (
        F.when(rej > 0, F.lit("not_viable")).when(saving > F.lit(threshold), F.lit("wasteful")).otherwise(F.lit("efficient"))
    )
    return j.select(
        "plan_id", user.alias("user_cost_eur"), "ideal_cost_eur", saving.alias("saving_eur"), rej.alias("rejected"),
        verdict.alias("verdict"),
    )


def route_progress(sequence: DataFrame) -> DataFrame:
    """For each step of each route, the entries visited so far (a route of m entries gives m(m+1)/2 rows)."""
    r = ["plan_id", "route_id"]
    last = sequence.groupBy(*r).agg(F.max("stop_seq").alias("_last"))
    j = sequence.join(last, r, "inner")
    return j.select(
        *r, F.explode(F.sequence(F.col("stop_seq").cast("int"), F.col("_last").cast("int"))).alias("step"),
        "stop_seq", "order_id", "is_return",
    )


def route_classes(matches: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    vt = small(vehicle_types.select("vehicle_type_id", "type_name"))
    return matches.where(F.col("route_id").isNotNull()).select("plan_id", "route_id", "vehicle_type_id").join(
        vt, "vehicle_type_id", "left"
    )


def align_progress(progress: DataFrame, master: DataFrame, classes: DataFrame) -> DataFrame:
    """All routes of a plan on one step axis; a finished route repeats its last state."""
    r = ["plan_id", "route_id"]
    last = progress.groupBy(*r).agg(F.max("step").alias("last_step"))
    top = last.groupBy("plan_id").agg(F.max("last_step").alias("max_step"))
    ends = last.join(top, "plan_id", "inner")
    own = progress.select(*r, "step", "stop_seq", "order_id", "is_return")
    held = (
        progress.join(ends, r, "inner")
        .where((F.col("step") == F.col("last_step")) & (F.col("max_step") > F.col("last_step")))
        .select(
            *r, F.explode(F.sequence((F.col("last_step") + 1).cast("int"), F.col("max_step").cast("int"))).alias("step"),
            "stop_seq", "order_id", "is_return",
        )
    )
    pts = master.select("order_id", "lat", "lon")
    lab = classes.select(*r, F.concat(F.col("type_name"), F.lit(" #"), F.col("route_id").cast("string")).alias("label"))
    return own.unionByName(held).join(pts, "order_id", "left").join(lab, r, "left").select(
        *r, "step", "stop_seq", "order_id", "is_return", "lat", "lon", "label"
    )


def zone_points(sequence: DataFrame, master: DataFrame, classes: DataFrame) -> DataFrame:
    """One map point per route entry with its destination and a ``C{route} ({class})`` label."""
    r = ["plan_id", "route_id"]
    lab = classes.select(
        *r, F.format_string("C%d (%s)", F.col("route_id"), F.col("type_name")).alias("label")
    )
    return (
        sequence.select(*r, "stop_seq", "order_id")
        .join(master.select("order_id", "lat", "lon", "destination_name"), "order_id", "left")
        .join(lab, r, "left")
        .select(*r, "stop_seq", "order_id", "lat", "lon", "destination_name", "label")
    )


def route_waypoints(sequence: DataFrame, master: DataFrame, plans: DataFrame) -> DataFrame:
    """Each route as the path hub → entries → hub, also as ``lon,lat;…`` text with 6 decimals."""
    r = ["plan_id", "route_id"]
    pts = sequence.select(*r, "stop_seq", "order_id").join(master.select("order_id", "lat", "lon"), "order_id", "left")
    per_route = pts.groupBy(*r).agg(
        F.array_sort(F.collect_list(F.struct("stop_seq", F.concat(F.expr("format_number(lon, '0.000000')"), F.lit(","), F.expr("format_number(lat, '0.000000')")).alias("t")))).alias("p")
    )
    hubs = small(plans.select("plan_id", F.concat(F.expr("format_number(hub_lon, '0.000000')"), F.lit(","), F.expr("format_number(hub_lat, '0.000000')")).alias("hub")))
    j = per_route.join(hubs, "plan_id", "left")
    path = F.concat(F.array(F.col("hub")), F.transform("p", lambda e: e["t"]), F.array(F.col("hub")))
    return j.select(*r, F.size(path).cast("int").alias("points"), F.array_join(path, ";").alias("path_text"))


def depot_cost_summary(loads: DataFrame, plans: DataFrame) -> DataFrame:
    """Per depot and departure day: routes run, orders accepted, load and trip cost."""
    p = small(plans.select("plan_id", "depot_code", F.to_date("departure").alias("departure_day")))
    return (
        loads.join(p, "plan_id", "inner")
        .groupBy("depot_code", "departure_day")
        .agg(
            F.count(F.lit(1)).alias("routes"), F.sum("stops").cast("bigint").alias("accepted_orders"),
            F.sum("load_kg").alias("load_kg"), F.sum("cost_eur").alias("cost_eur"),
        )
    )


def route_sequence_cost(sequence: DataFrame, stops: DataFrame, loads: DataFrame, vehicle_types: DataFrame,
                        radius: float = LEG_RADIUS_KM) -> DataFrame:
    """Per sequenced route: km actually driven along the stop order, and its cost next to the estimate.

    Driven km is the sum of legs between visited stops plus the closing leg
    from the last visited stop back to the first; the cost uses the route's
    class rates, like the centre-based estimate of ``route_loads``.
    """
    r = ["plan_id", "route_id"]
    pts = stops.select(*r, "order_id", "lat", "lon")
    visits = sequence.where(~F.col("is_return"))
    legs = visits.groupBy(*r).agg(
        F.sum("km_from_prev").alias("legs_km"), F.count(F.lit(1)).alias("stops_visited"),
        F.max_by("order_id", "stop_seq").alias("last_id"), F.min_by("order_id", "stop_seq").alias("first_id"),
    )
    first = pts.select(*r, F.col("order_id").alias("first_id"), F.col("lat").alias("f_lat"), F.col("lon").alias("f_lon"))
    last = pts.select(*r, F.col("order_id").alias("last_id"), F.col("lat").alias("l_lat"), F.col("lon").alias("l_lon"))
    j = legs.join(first, [*r, "first_id"], "inner").join(last, [*r, "last_id"], "inner")
    driven = F.col("legs_km") + haversine_km("l_lat", "l_lon", "f_lat", "f_lon", radius)
    rates = small(vehicle_types.select("vehicle_type_id", "fixed_cost_eur", "cost_per_km_eur"))
    est = loads.select(*r, "vehicle_type_id", F.col("km").alias("estimated_km"), F.col("cost_eur").alias("estimated_cost_eur"))
    out = j.select(*r, "stops_visited", driven.alias("driven_km")).join(est, r, "inner").join(rates, "vehicle_type_id", "left")
    return out.select(
        *r, "vehicle_type_id", "stops_visited", "driven_km", "estimated_km",
        (F.col("fixed_cost_eur") + F.col("driven_km") * F.col("cost_per_km_eur")).alias("driven_cost_eur"),
        "estimated_cost_eur",
    )


def cost_to_serve(loads: DataFrame, admissions: DataFrame, orders: DataFrame, plans: DataFrame) -> DataFrame:
    """Each route's cost shared among its orders by weight, totalled by depot and customer, with subtotals.

    Orders of a route without any weight share equally. ``level`` names the
    total: ``depot_customer``, ``customer``, ``depot`` or ``all``; what a level
    sums over is null. Orders without a customer count as one unknown customer.
    """
    r = ["plan_id", "route_id"]
    routes = loads.select(*r, "load_kg", "stops", F.col("cost_eur").alias("route_eur"))
    share = F.when(F.col("load_kg") > 0, F.col("weight_kg") / F.col("load_kg")).otherwise(1 / F.col("stops"))
    served = admissions.where(F.col("outcome") == "accepted").select(*r, "order_id", "weight_kg").join(routes, r)
    served = served.join(orders.select("order_id", "customer_id"), "order_id").join(small(plans.select("plan_id", "depot_code")), "plan_id")
    served = served.withColumn("cost_eur", F.col("route_eur") * share)
    totals = served.cube("depot_code", "customer_id").agg(
        F.grouping_id().alias("summed"), F.count(F.lit(1)).alias("orders"), F.sum("weight_kg").alias("weight_kg"), F.sum("cost_eur").alias("cost_eur"),
    )
    names = F.array(*map(F.lit, ("depot_customer", "depot", "customer", "all")))
    totals = totals.where("orders > 0").select(F.get(names, F.col("summed").cast("int")).alias("level"), "depot_code", "customer_id", "orders", "weight_kg", "cost_eur")
    return totals


def route_loading_list(sequence: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units, orders and weight of each product on each route, over the orders that the route reaches.

    Lines that were sent twice count once. Unknown products and products
    without a weight have a null weight.
    """
    r = ["plan_id", "route_id"]
    reached = sequence.where(~F.col("is_return")).select(*r, "order_id")
    lines = reached.join(order_lines.select("line_id", "order_id", "product_id", "quantity"), "order_id").dropDuplicates(["line_id"])
    # Summed by order first, so that orders are counted without gathering them.
    by_order = lines.groupBy(*r, "product_id", "order_id").agg(F.sum("quantity").alias("units"))
    totals = by_order.groupBy(*r, "product_id").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"), F.count(F.lit(1)).alias("orders"))
    names = small(products.select("product_id", F.col("name").alias("product_name"), "unit_weight_kg"))
    return totals.join(names, "product_id", "left").select(*r, "product_id", "product_name", "units", "orders", (F.col("units") * F.col("unit_weight_kg")).alias("weight_kg"))
