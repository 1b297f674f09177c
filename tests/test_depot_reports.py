"""Vehicles that depots need, and what customers cost."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from fleetplan import jobs
from fleetplan.operators import reports, vehicle_need

START = datetime(2026, 1, 5, 8)


def test_vehicles_are_reused_and_never_in_two_places(spark):
    pick, rows = random.Random(6), [(1, 1, "A", 1, START, 1800.0), (2, 1, "A", 1, START, 1800.0), (3, 1, "A", 1, START + timedelta(days=1), 1800.0), (4, 1, "A", 1, START + timedelta(days=2), 1800.0)]
    rows += [(100 + i, i % 3, pick.choice("BC"), i % 2, START + timedelta(days=pick.randrange(9)), pick.choice([20.0, 1440.0, 2000.0, 5000.5])) for i in range(200)]
    got = vehicle_need.assign_vehicles(spark.createDataFrame(rows, "plan_id long, route_id int, depot_code string, vehicle_type_id long, starts_at timestamp_ntz, busy_min double")).collect()
    assert len(got) == len(rows)
    owners = defaultdict(list)
    for r in got:
        owners[r["depot_code"], r["vehicle_type_id"]].append((r["starts_at"], r["starts_at"] + timedelta(minutes=r["busy_min"]), r["vehicle_no"], r["vehicles_needed"]))
    for owner, trips in owners.items():
        most = max(sum(s <= t < e for s, e, *_ in trips) for t, *_ in trips)
        assert {n for *_, n in trips} == {most} and {v for *_, v, _ in trips} == set(range(1, most + 1)), owner
        for v in range(1, most + 1):
            own = sorted(t for t in trips if t[2] == v)
            assert all(a[1] <= b[0] for a, b in zip(own, own[1:], strict=False))
    assert max(r["vehicles_needed"] for r in got if r["depot_code"] == "A") == 3


def test_every_route_is_a_trip(spark, tiny):
    _, plan = jobs.sector_dispatch(spark, tiny)
    got = jobs.depot_vehicle_need(spark, tiny)
    assert got.count() == plan.sequence.select("plan_id", "route_id").distinct().count() > 0
    # From the hub through all stops and back takes longer than from the first stop to the last.
    last = plan.sequence.groupBy("plan_id", "route_id").agg(F.max("elapsed_min").alias("last"))
    assert got.join(last, ["plan_id", "route_id"]).where("busy_min < last + 10").isEmpty()


def test_cost_shares_add_up_on_every_level(spark, odd):
    _, plan = jobs.sector_dispatch(spark, odd)
    total = plan.loads.agg(F.sum("cost_eur")).first()[0]
    levels = {r["level"]: r for r in jobs.cost_to_serve(spark, odd).groupBy("level").agg(F.sum("cost_eur").alias("eur"), F.count("*").alias("n")).collect()}
    assert levels.keys() == {"depot_customer", "customer", "depot", "all"} and levels["all"]["n"] == 1
    assert all(abs(r["eur"] - total) < 1e-6 * total for r in levels.values())


def test_shares_follow_weight(spark):
    loads = spark.createDataFrame([(1, 1, 300.0, 2, 300.0), (1, 2, 0.0, 2, 50.0)], "plan_id long, route_id int, load_kg double, stops long, cost_eur double")
    admitted = [(1, 1, 1, 100.0, "accepted"), (1, 1, 2, 200.0, "accepted"), (1, 1, 3, 9.0, "rejected_stops"), (1, 2, 4, 0.0, "accepted"), (1, 2, 5, 0.0, "accepted")]
    admissions = spark.createDataFrame(admitted, "plan_id long, route_id int, order_id long, weight_kg double, outcome string")
    orders = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, None), (5, None)], "order_id long, customer_id long")
    plans = spark.createDataFrame([(1, "A")], "plan_id long, depot_code string")
    got = reports.cost_to_serve(loads, admissions, orders, plans)
    assert {r["customer_id"]: (r["orders"], round(r["cost_eur"], 6)) for r in got.where("level = 'customer'").collect()} == {10: (1, 100.0), 20: (1, 200.0), None: (2, 50.0)}
    assert reports.cost_to_serve(loads, admissions.limit(0), orders, plans).isEmpty()


def test_repeated_lines_are_loaded_once(spark):
    sequence = spark.createDataFrame([(1, 1, 0, 7, False), (1, 1, 1, 8, False), (1, 1, 2, 7, True)], "plan_id long, route_id int, stop_seq int, order_id long, is_return boolean")
    lines = spark.createDataFrame([(1, 7, 5, 10), (2, 7, 5, 20), (2, 7, 5, 20), (3, 8, 5, None), (4, 8, 6, 3), (5, 9, 5, 99)], "line_id long, order_id long, product_id long, quantity long")
    products = spark.createDataFrame([(5, "Cheese", 0.5)], "product_id long, name string, unit_weight_kg double")
    got = reports.route_loading_list(sequence, lines, products).orderBy("product_id").collect()
    assert [tuple(r) for r in got] == [(1, 1, 5, "Cheese", 30, 2, 15.0), (1, 1, 6, None, 3, 1, None)]
