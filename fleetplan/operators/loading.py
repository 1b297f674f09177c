"""Matching vehicles to zones and loading them under weight and stop limits.

Admission is sequential: an order is taken if the vehicle still has a free
stop and room for it, and a heavy order that does not fit is skipped while
later, lighter ones may still be taken. A running sum cannot express that,
so it is a fold. The fold never holds a whole zone: each round takes, per
route, the next ``chunk`` ranks starting at the first order that still
fits, folds that bounded slice, and carries (position, load, stops) to the
next round. Every round accepts at least one order on each open route and
no route takes more than the stop limit, so there are at most that many
rounds; in practice one. The outcome of every other order then follows from
its rank and the route's (at most stop-limit) accepted orders, without
another fold. Where the caller knows that no zone is larger than a slice,
one fold without any round does it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetplan.config import STOP_LIMIT
from fleetplan.functions.geo import euclid_deg
from fleetplan.functions.joins import small
from fleetplan.functions.ranking import rank_within
from fleetplan.session import cut_lineage, on_all_cores

# Ranks folded per route and round.
ADMIT_CHUNK = 4096


def rank_vehicles(fleets: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """One row per vehicle of each plan's fleet, ranked by capacity descending, then class id."""
    vt = small(vehicle_types.select("vehicle_type_id", "type_name", "capacity_kg", "speed_kmh"))
    per_class = (
        fleets.where(F.col("n_vehicles") > 0)
        .groupBy("plan_id", "vehicle_type_id")
        .agg(F.sum("n_vehicles").alias("n"))
        .join(vt, "vehicle_type_id", "inner")
    )
    order = Window.partitionBy("plan_id").orderBy(F.col("capacity_kg").desc(), F.col("vehicle_type_id"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    per_class = per_class.withColumn("_offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return per_class.select(
        "plan_id",
        F.explode(F.sequence((F.col("_offset") + 1).cast("int"), (F.col("_offset") + F.col("n")).cast("int"))).alias(
            "vehicle_rank"
        ),
        "vehicle_type_id", "type_name", "capacity_kg", "speed_kmh",
    )


def rank_zones(profile: DataFrame) -> DataFrame:
    """Zones of each plan ranked by total weight, heaviest first, ties to the smaller zone id."""
    w = Window.partitionBy("plan_id").orderBy(F.col("weight_kg").desc(), F.col("zone_id"))
    return profile.select(
        "plan_id", "zone_id", "weight_kg", "stops", F.row_number().over(w).cast("int").alias("zone_rank")
    )


def match_vehicles(ranked_zones: DataFrame, vehicles: DataFrame) -> DataFrame:
    """The i-th heaviest zone gets the i-th largest vehicle; zones beyond the fleet get none."""
    v = vehicles.select(
        "plan_id", F.col("vehicle_rank").alias("zone_rank"), "vehicle_type_id", "capacity_kg"
    )
    return ranked_zones.select("plan_id", "zone_id", "zone_rank").join(v, ["plan_id", "zone_rank"], "left").select(
        "plan_id", "zone_id", "zone_rank",
        F.when(F.col("vehicle_type_id").isNotNull(), F.col("zone_rank")).cast("int").alias("route_id"),
        "vehicle_type_id", "capacity_kg",
    )


def rank_orders(zoned: DataFrame, centres: DataFrame, largest: int | None = None) -> DataFrame:
    """Orders of each zone by straight distance in degrees to its centre, nearest first.

    ``largest`` is the number of orders of the largest zone, if that is known.
    """
    k = ["plan_id", "zone_id"]
    j = zoned.select(*k, "order_id", "weight_kg", "lat", "lon").join(
        centres.select(*k, "centre_lat", "centre_lon"), k, "inner"
    )
    j = j.select(
        *k, "order_id", "weight_kg",
        F.round(euclid_deg("lat", "lon", "centre_lat", "centre_lon"), 9).alias("distance_deg"),
    )
    return rank_within(j, k, ["distance_deg", "order_id"], "order_rank", largest).select(
        *k, "order_id", "weight_kg", "distance_deg", "order_rank"
    )


_ACC_TYPE = "array<struct<rank:int,order_id:bigint,w:double,stop_no:int,load:double>>"


def _in_order() -> Column:
    """A route's orders as an array by rank."""
    return F.array_sort(F.collect_list(F.struct(F.col("order_rank").alias("rank"), "order_id", F.col("weight_kg").alias("w"))))


def _load(stop_limit: int) -> Column:
    """Load ``items`` on a vehicle that holds ``load`` on ``stops`` stops; ``acc`` lists the orders it takes."""
    return F.expr(
        f"""aggregate(items,
              named_struct('load', load, 'stops', stops, 'acc', CAST(array() AS {_ACC_TYPE})),
              (s, x) -> CASE
                WHEN s.stops >= {stop_limit} THEN s
                WHEN x.w <= capacity_kg AND s.load + x.w <= capacity_kg THEN named_struct(
                    'load', s.load + x.w, 'stops', s.stops + 1,
                    'acc', concat(s.acc, array(named_struct('rank', x.rank, 'order_id', x.order_id, 'w', x.w,
                                                            'stop_no', s.stops + 1, 'load', s.load + x.w))))
                ELSE s END)"""
    )


def _fold_chunk(chunk: DataFrame, stop_limit: int) -> DataFrame:
    """Fold one bounded slice of ranks per route, from the route's carried state."""
    grouped = chunk.groupBy("plan_id", "route_id", "capacity_kg", "load", "stops", "s0").agg(_in_order().alias("items"))
    return grouped.select("plan_id", "route_id", "capacity_kg", "s0", _load(stop_limit).alias("f"))


def admitted(ranked: DataFrame, matches: DataFrame, stop_limit: int = STOP_LIMIT, chunk: int = ADMIT_CHUNK) -> DataFrame:
    """Accepted orders per route: ``plan_id, route_id, rank, order_id, w, stop_no, load``."""
    k = ["plan_id", "zone_id"]
    cand = ranked.join(
        matches.where(F.col("route_id").isNotNull()).select(*k, "route_id", "capacity_kg"), k, "inner"
    ).select("plan_id", "route_id", "capacity_kg", "order_id", "order_rank", "weight_kg")
    cand = cand.where(F.col("weight_kg") <= F.col("capacity_kg")).persist(StorageLevel.MEMORY_AND_DISK)
    r = ["plan_id", "route_id"]
    # Round one starts every route empty at its first order that fits; later
    # rounds start at the first order after the folded slice that still fits.
    state = cand.groupBy(*r).agg(F.max("order_rank").alias("last_rank"), F.min("order_rank").alias("s0")).select(
        *r, "last_rank", "s0", F.lit(0.0).alias("load"), F.lit(0).alias("stops")
    )
    accepted_parts: list[DataFrame] = []
    while True:
        slice_ = cand.join(state, r, "inner").where(
            (F.col("order_rank") >= F.col("s0"))
            & (F.col("order_rank") < F.col("s0") + F.lit(chunk))
            & (F.col("load") + F.col("weight_kg") <= F.col("capacity_kg"))
        )
        folded = cut_lineage(
            _fold_chunk(slice_, stop_limit).join(state.select(*r, "last_rank"), r, "inner")
        )
        accepted_parts.append(
            folded.select(*r, F.explode("f.acc").alias("a")).select(
                *r, "a.rank", "a.order_id", "a.w", "a.stop_no", "a.load"
            )
        )
        end = F.col("s0") + F.lit(chunk - 1)
        carried = folded.where((F.col("f.stops") < stop_limit) & (end < F.col("last_rank"))).select(
            *r, "last_rank", end.cast("int").alias("pos"), F.col("f.load").alias("load"),
            F.col("f.stops").alias("stops"),
        )
        if carried.isEmpty():
            break
        start = (
            cand.join(carried, r, "inner")
            .where((F.col("order_rank") > F.col("pos")) & (F.col("load") + F.col("weight_kg") <= F.col("capacity_kg")))
            .groupBy(*r)
            .agg(F.min("order_rank").alias("s0"))
        )
        state = cut_lineage(carried.join(start, r, "inner").select(*r, "last_rank", "s0", "load", "stops"))
    cand.unpersist()
    out = accepted_parts[0]
    for p in accepted_parts[1:]:
        out = out.unionByName(p)
    return out


def admit_orders(ranked: DataFrame, matches: DataFrame, stop_limit: int = STOP_LIMIT,
                 chunk: int = ADMIT_CHUNK, largest: int | None = None) -> DataFrame:
    """Outcome of every order of a matched zone: accepted, rejected_stops or rejected_weight.

    ``largest`` is the number of orders of the largest zone, if that is known.
    """
    k = ["plan_id", "zone_id"]
    routes = matches.where(F.col("route_id").isNotNull())
    if largest is not None and largest <= chunk:
        orders = on_all_cores(ranked.join(routes.select(*k, "route_id", "capacity_kg"), k, "inner"), *k)
        whole = orders.groupBy(*k, "route_id", "capacity_kg").agg(_in_order().alias("items")).withColumns({"load": F.lit(0.0), "stops": F.lit(0)})
        j = whole.select("plan_id", "route_id", "items", _load(stop_limit)["acc"].alias("acc")).select("plan_id", "route_id", F.explode("items").alias("o"), "acc")
        j = j.select("plan_id", "route_id", "o.order_id", F.col("o.rank").alias("order_rank"), F.col("o.w").alias("weight_kg"), "acc")
    else:
        per_route = admitted(ranked, matches, stop_limit, chunk).groupBy("plan_id", "route_id").agg(
            F.array_sort(F.collect_list(F.struct("rank", "order_id", "stop_no", "load"))).alias("acc")
        )
        j = ranked.join(routes.select(*k, "route_id"), k, "inner").join(per_route, ["plan_id", "route_id"], "left").withColumn(
            "acc", F.coalesce("acc", F.expr("CAST(array() AS array<struct<rank:int,order_id:bigint,stop_no:int,load:double>>)"))
        )
    upto = F.filter("acc", lambda a: a["rank"] <= F.col("order_rank"))
    mine = F.filter("acc", lambda a: a["order_id"] == F.col("order_id"))
    before = F.size(F.filter("acc", lambda a: a["rank"] < F.col("order_rank")))
    outcome = (
        F.when(F.size(mine) > 0, F.lit("accepted"))
        .when(before >= stop_limit, F.lit("rejected_stops"))
        .otherwise(F.lit("rejected_weight"))
    )
    load = F.when(F.size(upto) > 0, F.element_at(upto, -1)["load"]).otherwise(F.lit(0.0))
    return j.select(
        "plan_id", "route_id", "order_id", "order_rank", "weight_kg", outcome.alias("outcome"),
        F.when(F.size(mine) > 0, F.element_at(mine, 1)["stop_no"]).cast("int").alias("stop_no"),
        load.alias("load_kg"),
    )
