"""Sector-zone planning (costing, loading, routing, reports) against its reference SQL."""

import pytest

from fleetplan import jobs
from fleetplan.operators import costing, dispatch_sql, reports, routing
from oracle import compare


@pytest.fixture(scope="module", params=["odd", "tiny"])
def planned(request, spark):
    folder = request.getfixturevalue(request.param)
    b, r = jobs.sector_dispatch(spark, folder)
    fitted = costing.fit_vehicle(r.profile, b.vehicle_types)
    costs = costing.trip_cost(r.zoned, r.profile, fitted, b.plans, b.vehicle_types)
    scores = costing.score_zoning(fitted, r.profile, costs)
    progress = reports.route_progress(r.sequence)
    out = {
        "zone_profile": r.profile,
        "fit_vehicle": fitted,
        "trip_cost": costs,
        "score_zoning": scores,
        "fleet_mix": costing.fleet_mix(fitted, scores),
        "rank_vehicles": r.vehicles,
        "rank_zones": r.ranked_zones,
        "match_vehicles": r.matches,
        "rank_orders": r.ranked,
        "admit_orders": r.admissions,
        "route_loads": r.loads,
        "order_outcomes": r.outcomes,
        "plan_status": r.status(b),
        "sequence_stops": r.sequence,
        "time_backlog": r.backlog,
        "service_level": r.service_level(),
        "plan_kpis": r.kpis(),
        "compare_fleets": reports.compare_fleets(scores, r.kpis(), r.outcomes),
        "depot_cost_summary": reports.depot_cost_summary(r.loads, b.plans),
        "leg_matrix": routing.leg_matrix(r.stops),
        "stop_timeline": routing.stop_timeline(r.stops),
        "route_manifest": routing.route_manifest(r.sequence, r.master, r.matches, b.vehicle_types),
        "route_progress": progress,
        "align_progress": reports.align_progress(progress, r.master, r.classes),
        "zone_points": reports.zone_points(r.sequence, r.master, r.classes),
        "route_waypoints": reports.route_waypoints(r.sequence, r.master, b.plans),
        "plan_with_sector_zones": r.final_outcomes(),
    }
    return folder, out


CASES = [
    ("zone_profile", ["plan_id", "zone_id"]),
    ("fit_vehicle", ["plan_id", "zone_id"]),
    ("trip_cost", ["plan_id", "zone_id"]),
    ("score_zoning", ["plan_id"]),
    ("fleet_mix", ["plan_id", "vehicle_type_id"]),
    ("rank_vehicles", ["plan_id", "vehicle_rank"]),
    ("rank_zones", ["plan_id", "zone_id"]),
    ("match_vehicles", ["plan_id", "zone_id"]),
    ("rank_orders", ["order_id"]),
    ("admit_orders", ["order_id"]),
    ("route_loads", ["plan_id", "route_id"]),
    ("order_outcomes", ["order_id"]),
    ("plan_status", ["plan_id"]),
    ("sequence_stops", ["plan_id", "route_id", "stop_seq"]),
    ("time_backlog", ["order_id"]),
    ("service_level", ["plan_id"]),
    ("plan_kpis", ["plan_id"]),
    ("compare_fleets", ["plan_id"]),
    ("depot_cost_summary", ["depot_code", "departure_day"]),
    ("leg_matrix", ["plan_id", "route_id", "from_order_id", "to_order_id"]),
    ("stop_timeline", ["plan_id", "route_id", "stop_no"]),
    ("route_manifest", ["plan_id", "route_id", "stop_seq"]),
    ("route_progress", ["plan_id", "route_id", "step", "stop_seq"]),
    ("align_progress", ["plan_id", "route_id", "step", "stop_seq"]),
    ("zone_points", ["plan_id", "route_id", "stop_seq"]),
    ("route_waypoints", ["plan_id", "route_id"]),
    ("plan_with_sector_zones", ["order_id"]),
]


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(planned, name, key):
    folder, out = planned
    sql = getattr(dispatch_sql, name.upper() + "_SQL")
    assert compare(out[name], folder, sql, key) == []
