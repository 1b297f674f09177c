"""Sequencing the stops of each route under deadlines and driving-rest rules.

A route holds at most the stop limit of orders, so each route is gathered
into one short array and sequenced by a higher-order ``aggregate`` fold
inside the JVM: no Python, and no shuffle per step. Millions of routes run
as millions of independent rows.

Driver clock (used by ``sequence_stops`` and ``stop_timeline``): state
``(driving, elapsed)`` starts at ``(0, 0)``; a leg of ``t`` minutes gives
``driving + t`` and ``elapsed + t + service``; if the new driving time is
strictly over the limit, ``elapsed`` gains a rest and ``driving`` restarts
at ``t``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplan.config import FALLBACK_VEHICLE_TYPE_ID, LEG_RADIUS_KM, ClockRules
from fleetplan.functions.geo import haversine_km, haversine_sql
from fleetplan.functions.joins import small
from fleetplan.session import on_all_cores


def route_stops(admissions: DataFrame, master: DataFrame, matches: DataFrame, vehicle_types: DataFrame,
                minutes: DataFrame) -> DataFrame:
    """Accepted orders with their point, deadline minutes and their vehicle's speed."""
    acc = admissions.where(F.col("outcome") == "accepted").select("plan_id", "route_id", "order_id", "stop_no")
    pts = master.select("order_id", "lat", "lon", "weight_kg")
    mtd = minutes.select("order_id", "minutes_to_deadline")
    cls = matches.where(F.col("route_id").isNotNull()).select("plan_id", "route_id", "vehicle_type_id")
    speeds = small(vehicle_types.select("vehicle_type_id", "speed_kmh"))
    return (
        acc.join(pts, "order_id", "inner")
        .join(mtd, "order_id", "left")
        .join(cls, ["plan_id", "route_id"], "inner")
        .join(speeds, "vehicle_type_id", "left")
    )


def _minutes_sql(km: str, speed: str) -> str:
    return f"(CASE WHEN {speed} > 0 THEN {km} / ({speed} / 60.0D) ELSE 0.0D END)"


def sequence_stops(stops: DataFrame, rules: ClockRules = ClockRules(), radius: float = LEG_RADIUS_KM,
                   origin: str = "first_stop", hubs: DataFrame | None = None) -> DataFrame:
    """Nearest feasible next stop from the route's origin; unreachable orders are left out.

    With ``origin="first_stop"`` stop 0 is the order with ``stop_no`` 1 (its
    deadline is not checked). With ``origin="hub"`` stop 0 is the plan's hub
    (from ``hubs``: ``plan_id, hub_lat, hub_lon``; its entries have a null
    ``order_id``) and every order's deadline is checked. At each step the
    unvisited order whose arrival clock meets its deadline and that is
    fewest km away (rounded to 9 decimals, ties to the smaller ``stop_no``)
    is visited next. The route ends when none qualifies, and stop 0 is
    repeated as the return entry, which is not timed.
    """
    item = F.struct("stop_no", "order_id", "lat", "lon", F.col("minutes_to_deadline").alias("mtd"))
    per_route = on_all_cores(stops, "plan_id", "route_id").groupBy("plan_id", "route_id").agg(
        F.array_sort(F.collect_list(item)).alias("s"), F.first("speed_kmh").alias("speed"),
    )
    if origin == "hub":
        if hubs is None:
            raise ValueError("origin='hub' needs the plans' hub coordinates")
        hub = F.struct(
            F.lit(0).alias("stop_no"), F.lit(None).cast("bigint").alias("order_id"), F.col("hub_lat").alias("lat"),
            F.col("hub_lon").alias("lon"), F.lit(None).cast("double").alias("mtd"),
        )
        per_route = per_route.join(small(hubs.select("plan_id", "hub_lat", "hub_lon")), "plan_id", "inner").select(
            "plan_id", "route_id", F.concat(F.array(hub), F.col("s")).alias("s"), "speed"
        )
    elif origin != "first_stop":
        raise ValueError(f"unknown origin {origin!r}")
    km = haversine_sql("element_at(s, st.cur).lat", "element_at(s, st.cur).lon",
                       "element_at(s, j).lat", "element_at(s, j).lon", radius)
    t = _minutes_sql("c.km", "speed")
    svc, lim, rest = rules.service_min, rules.driving_limit_min, rules.rest_min
    cand = f"""transform(
          transform(filter(sequence(1, size(s)), j -> NOT array_contains(st.seen, j)), j -> named_struct('j', j, 'km', {km})),
          c -> named_struct('kmr', round(c.km, 9), 'j', c.j, 'km', c.km,
                            'drv', st.driving + {t},
                            't', {t}))"""
    timed = f"""transform({cand}, c -> named_struct('kmr', c.kmr, 'j', c.j, 'km', c.km,
                 'drv', CASE WHEN c.drv > {lim}D THEN c.t ELSE c.drv END,
                 'el', st.elapsed + c.t + {svc}D + CASE WHEN c.drv > {lim}D THEN {rest}D ELSE 0.0D END))"""
    feasible = f"filter({timed}, c -> element_at(s, c.j).mtd IS NULL OR c.el <= element_at(s, c.j).mtd)"
    path_t = "array<struct<j:int,km:double,el:double>>"
    init = (
        "named_struct('cur', 1, 'driving', 0.0D, 'elapsed', 0.0D, 'seen', array(1), "
        f"'path', CAST(array(named_struct('j', 1, 'km', 0.0D, 'el', 0.0D)) AS {path_t}), 'done', false)"
    )
    step = f"""(st, z) -> CASE WHEN st.done THEN st ELSE element_at(transform(array(array_min({feasible})), b ->
        CASE WHEN b IS NULL THEN named_struct('cur', st.cur, 'driving', st.driving, 'elapsed', st.elapsed,
                                              'seen', st.seen, 'path', st.path, 'done', true)
        ELSE named_struct('cur', b.j, 'driving', b.drv, 'elapsed', b.el, 'seen', concat(st.seen, array(b.j)),
                          'path', concat(st.path, array(named_struct('j', b.j, 'km', b.km, 'el', b.el))),
                          'done', false) END), 1) END"""
    fold = F.expr(f"aggregate(array_repeat(0, size(s) - 1), {init}, {step})")
    routed = per_route.select("plan_id", "route_id", "s", fold.alias("f"))
    entries = """concat(transform(f.path, p -> named_struct('j', p.j, 'km', p.km, 'el', p.el, 'back', false)),
        array(named_struct('j', 1, 'km', CAST(NULL AS double), 'el', CAST(NULL AS double), 'back', true)))"""
    visits = routed.select("plan_id", "route_id", "s", F.posexplode(F.expr(entries)).alias("stop_seq", "p"))
    return visits.select(
        "plan_id", "route_id", F.col("stop_seq").cast("int").alias("stop_seq"),
        F.expr("element_at(s, p.j).order_id").alias("order_id"), F.col("p.back").alias("is_return"),
        F.col("p.km").alias("km_from_prev"), F.col("p.el").alias("elapsed_min"),
    )


def stop_timeline(stops: DataFrame, rules: ClockRules = ClockRules(), radius: float = LEG_RADIUS_KM,
                  order_col: str = "stop_no") -> DataFrame:
    """Driving, service and rest times along each route's stops in ``order_col`` order."""
    per_route = stops.groupBy("plan_id", "route_id").agg(
        F.array_sort(
            F.collect_list(F.struct(F.col(order_col).alias("seq"), "order_id", "lat", "lon",
                                    F.col("minutes_to_deadline").alias("mtd")))
        ).alias("s"),
        F.first("speed_kmh").alias("speed"),
    )
    svc, lim, rest = rules.service_min, rules.driving_limit_min, rules.rest_min
    km = haversine_sql("element_at(s, i - 1).lat", "element_at(s, i - 1).lon", "element_at(s, i).lat",
                       "element_at(s, i).lon", radius)
    legs = f"transform(sequence(1, size(s)), i -> CASE WHEN i = 1 THEN 0.0D ELSE {_minutes_sql(km, 'speed')} END)"
    out_t = "array<struct<leg:double,drv:double,el:double,rested:boolean>>"
    fold = f"""aggregate(slice({legs}, 2, size(s)),
        CAST(array(named_struct('leg', 0.0D, 'drv', 0.0D, 'el', 0.0D, 'rested', false)) AS {out_t}),
        (acc, t) -> concat(acc, array(CASE
            WHEN element_at(acc, -1).drv + t > {lim}D THEN
              named_struct('leg', t, 'drv', t, 'el', element_at(acc, -1).el + t + {svc}D + {rest}D, 'rested', true)
            ELSE named_struct('leg', t, 'drv', element_at(acc, -1).drv + t,
                              'el', element_at(acc, -1).el + t + {svc}D, 'rested', false) END)))"""
    timed = per_route.select("plan_id", "route_id", F.arrays_zip(F.col("s"), F.expr(fold).alias("tm")).alias("z"))
    return timed.select("plan_id", "route_id", F.explode("z").alias("e")).select(
        "plan_id", "route_id", F.col("e.s.seq").cast("int").alias(order_col), F.col("e.s.order_id").alias("order_id"),
        F.col("e.tm.leg").alias("leg_min"), F.col("e.tm.drv").alias("driving_min"), F.col("e.tm.el").alias("elapsed_min"),
        F.col("e.tm.rested").alias("rested"), (F.col("e.s.mtd") - F.col("e.tm.el")).alias("slack_min"),
    )


def leg_matrix(stops: DataFrame, radius: float = LEG_RADIUS_KM) -> DataFrame:
    """Every ordered pair of a route's stops with great-circle km and driving minutes."""
    a = stops.select("plan_id", "route_id", F.col("order_id").alias("from_order_id"), F.col("lat").alias("lat1"),
                     F.col("lon").alias("lon1"), "speed_kmh")
    b = stops.select("plan_id", "route_id", F.col("order_id").alias("to_order_id"), F.col("lat").alias("lat2"),
                     F.col("lon").alias("lon2"))
    j = a.join(b, ["plan_id", "route_id"], "inner")
    km = haversine_km("lat1", "lon1", "lat2", "lon2", radius)
    minutes = F.when(F.col("speed_kmh") > 0, km / (F.col("speed_kmh") / 60.0)).otherwise(F.lit(0.0))
    return j.select("plan_id", "route_id", "from_order_id", "to_order_id", km.alias("km"), minutes.alias("minutes"))


def route_manifest(sequence: DataFrame, master: DataFrame, matches: DataFrame, vehicle_types: DataFrame,
                   fallback_type_id: int = FALLBACK_VEHICLE_TYPE_ID) -> DataFrame:
    """Each sequenced entry with the order's details and its vehicle's class."""
    vt = vehicle_types.select("vehicle_type_id", "type_name", "capacity_kg", "speed_kmh")
    known = small(vt.withColumnRenamed("vehicle_type_id", "known_type_id"))
    cls = matches.where(F.col("route_id").isNotNull()).select("plan_id", "route_id", F.col("vehicle_type_id").alias("_t"))
    cls = cls.join(known.select("known_type_id"), F.col("_t") == F.col("known_type_id"), "left").select(
        "plan_id", "route_id",
        F.when(F.col("known_type_id").isNotNull(), F.col("_t")).otherwise(F.lit(fallback_type_id)).alias("vehicle_type_id"),
    )
    orders = master.select("order_id", "weight_kg", "deadline", "destination_name", "lat", "lon")
    return (
        sequence.select("plan_id", "route_id", "stop_seq", "order_id", "is_return")
        .join(orders, "order_id", "left")
        .join(cls, ["plan_id", "route_id"], "left")
        .join(small(vt), "vehicle_type_id", "left")
        .select(
            "plan_id", "route_id", "stop_seq", "order_id", "is_return", "weight_kg", "deadline", "destination_name",
            "lat", "lon", "vehicle_type_id", "type_name", "capacity_kg", "speed_kmh",
        )
    )


def time_backlog(stops: DataFrame, sequence: DataFrame) -> DataFrame:
    """Accepted orders their route never reaches: the time backlog."""
    seen = sequence.where(~F.col("is_return")).select("plan_id", "route_id", "order_id")
    return stops.join(seen, ["plan_id", "route_id", "order_id"], "left_anti").select(
        "plan_id", "route_id", "order_id", "weight_kg", "minutes_to_deadline"
    )
