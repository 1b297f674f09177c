"""Properties of whole plans and brute-force checks of the sequential rules."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetplan import jobs
from fleetplan.config import STOP_LIMIT
from fleetplan.operators import loading, routing


def _admit_brute(weights, capacity):
    load, stops, out = 0.0, 0, []
    for w in weights:
        if stops >= STOP_LIMIT:
            out.append("rejected_stops")
        elif load + w <= capacity:
            load += w
            stops += 1
            out.append("accepted")
        else:
            out.append("rejected_weight")
    return out


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([1.0, 5.0, 50.0, 120.0, 400.0, 499.0, 500.0, 900.0]), min_size=1, max_size=40),
             min_size=1, max_size=4),
    st.sampled_from([2, 7, 4096]),
)
def test_admission_matches_a_sequential_walk(spark, zones, chunk):
    rows, matches = [], []
    for z, weights in enumerate(zones, start=1):
        matches.append((1, z, z, z, 1, 500.0))
        rows += [(1, z, z * 1000 + i, w, float(i), i + 1) for i, w in enumerate(weights)]
    ranked = spark.createDataFrame(rows, "plan_id long, zone_id int, order_id long, weight_kg double, "
                                         "distance_deg double, order_rank int")
    m = spark.createDataFrame(matches, "plan_id long, zone_id int, zone_rank int, route_id int, "
                                       "vehicle_type_id long, capacity_kg double")
    got = {r["order_id"]: r["outcome"] for r in loading.admit_orders(ranked, m, chunk=chunk).collect()}
    for z, weights in enumerate(zones, start=1):
        want = _admit_brute(weights, 500.0)
        assert [got[z * 1000 + i] for i in range(len(weights))] == want


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl = math.radians(b[1]) - math.radians(a[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


def _sequence_brute(points, deadlines, speed):
    cur, seen, drv, el, order = 0, {0}, 0.0, 0.0, [0]
    while True:
        best = None
        for j in range(len(points)):
            if j in seen:
                continue
            km = _hav(points[cur], points[j])
            t = km / (speed / 60)
            d2 = drv + t
            e2 = el + t + 10 + (720 if d2 > 480 else 0)
            d2 = t if d2 > 480 else d2
            if deadlines[j] is not None and e2 > deadlines[j]:
                continue
            key = (round(km, 9), j)
            if best is None or key < best[0]:
                best = (key, j, d2, e2)
        if best is None:
            return order + [0]
        _, cur, drv, el = best
        seen.add(cur)
        order.append(cur)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 20), st.one_of(st.none(), st.integers(0, 3000))),
                min_size=1, max_size=12))
def test_sequencing_matches_a_brute_force_walk(spark, stops):
    pts = [(40 + a * 0.1, -3 + b * 0.1) for a, b, _ in stops]
    dls = [None if d is None else float(d) for _, _, d in stops]
    rows = [(1, 1, 100 + i, i + 1, p[0], p[1], dls[i], 70.0, 1.0) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "plan_id long, route_id int, order_id long, stop_no int, lat double, lon double, "
                                     "minutes_to_deadline double, speed_kmh double, weight_kg double")
    got = [r["order_id"] - 100 for r in routing.sequence_stops(df).orderBy("stop_seq").collect()]
    assert got == _sequence_brute(pts, dls, 70.0)


@pytest.fixture(scope="module")
def fleet_plan(spark, odd):
    b, r = jobs.fleet_dispatch(spark, odd)
    return b, r


def test_every_order_has_one_outcome(fleet_plan):
    _, r = fleet_plan
    out = r.final_outcomes()
    assert out.count() == r.master.count()
    assert out.select("order_id").distinct().count() == out.count()


def test_routes_respect_capacity_stops_and_deadlines(fleet_plan):
    b, r = fleet_plan
    loads = r.loads.collect()
    assert all(x["load_kg"] <= x["capacity_kg"] + 1e-9 and x["stops"] <= STOP_LIMIT for x in loads)
    seq = r.sequence.where(~F.col("is_return") & (F.col("stop_seq") > 0)).join(
        r.minutes.select("order_id", "minutes_to_deadline"), "order_id")
    late = seq.where(F.col("minutes_to_deadline").isNotNull() & (F.col("elapsed_min") > F.col("minutes_to_deadline")))
    assert late.count() == 0


def test_timeline_over_the_sequence_reproduces_its_clock(fleet_plan):
    _, r = fleet_plan
    visits = r.sequence.where(~F.col("is_return")).join(
        r.stops.select("plan_id", "route_id", "order_id", "lat", "lon", "minutes_to_deadline", "speed_kmh"),
        ["plan_id", "route_id", "order_id"])
    tl = routing.stop_timeline(visits, order_col="stop_seq")
    j = tl.join(r.sequence.select("plan_id", "route_id", "stop_seq", F.col("elapsed_min").alias("e")),
                ["plan_id", "route_id", "stop_seq"])
    assert j.where(F.abs(F.col("elapsed_min") - F.col("e")) > 1e-6).count() == 0


def test_results_do_not_depend_on_partition_count(spark, odd):
    def run(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            b, r = jobs.sector_dispatch(spark, odd)
            return r.final_outcomes().join(r.admissions.select("order_id", "load_kg"), "order_id", "left").collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    a, b = run(3), run(11)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_auto_plan_serves_feasible_plans_at_the_predicted_cost(spark, tiny):
    from fleetplan.plans import sizing
    from fleetplan.plans.dispatch import dispatch

    b = jobs.book(spark, tiny)
    m = jobs.master_of(b)
    s = sizing.size_fleet(b, m)
    zoned = s.best_zones.drop("k", "centre_lat", "centre_lon").join(m.drop("plan_id"), "order_id", "inner")
    r = dispatch(b, m, zoned, fleets=sizing.recommended_fleets(s))
    best = {x["plan_id"]: x["cost_eur"] for x in s.best.collect()}
    assert best
    kpis = {x["plan_id"]: x["total_cost_eur"] for x in r.kpis().collect()}
    for plan, cost in best.items():
        assert math.isclose(kpis[plan], cost, rel_tol=1e-9)
    rejected = r.outcomes.where(F.col("outcome").isin("rejected_stops", "rejected_weight", "no_vehicle"))
    assert rejected.join(s.best.select("plan_id"), "plan_id", "left_semi").count() == 0
