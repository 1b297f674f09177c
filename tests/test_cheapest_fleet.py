"""The cheapest sufficient fleet, against all fleets of a few vehicles."""

import random
from itertools import product

from fleetplan import jobs
from fleetplan.operators.cheapest_fleet import cheapest_counts, cheapest_fleet


def test_counts_equal_exhaustive_search():
    pick = random.Random(4)
    for _ in range(150):
        classes = [(pick.choice([0.0, 5.0, 12.0, 80.0, 33.3]), pick.choice([-1.0, 0.0, 1.0, 1.5, 2.0, 3.25])) for _ in range(pick.randint(1, 3))]
        kg, orders = pick.choice([0.0, 7.0, 24.0, 60.5, 80.0]), pick.randint(0, 9)
        best = None
        for counts in product(*(range(18 if price >= 0 else 1) for _, price in classes)):
            if sum(counts) and sum(n * c for n, (c, _) in zip(counts, classes, strict=True)) >= kg and 2 * sum(counts) >= orders:
                key = round(sum(n * p for n, (_, p) in zip(counts, classes, strict=True)), 6), sum(counts), [-n for n in counts]
                best = min(best or key, key)
        assert cheapest_counts(kg, orders, classes, stops=2) == (best and [-n for n in best[2]]), (kg, orders, classes)


def test_a_large_plan_is_solved():
    counts = cheapest_counts(9_876_543.2, 60_000, [(500.0, 171.3), (1200.0, 221.9), (8000.0, 383.5), (25000.0, 544.7)])
    assert sum(counts) >= 3000 and sum(n * c for n, c in zip(counts, (500, 1200, 8000, 25000), strict=True)) >= 9_876_543.2


def test_one_heavy_trailer_and_plans_without_points(spark):
    types = spark.createDataFrame([(1, 500.0, 120.0, 0.25), (2, 1200.0, 150.0, 0.35), (3, 8000.0, 250.0, 0.65), (4, 25000.0, 350.0, 0.95)], "vehicle_type_id long, capacity_kg double, fixed_cost_eur double, cost_per_km_eur double")
    orders = [(1, 900.0, 40.0, -3.0)] * 10 + [(2, None, None, None)] * 21 + [(3, 1.0, 1.0, 1.0)]
    master = spark.createDataFrame(orders, "plan_id long, weight_kg double, lat double, lon double")
    plans = spark.createDataFrame([(1, 40.0, -3.0), (2, 40.0, -3.0), (4, 0.0, 0.0)], "plan_id long, hub_lat double, hub_lon double")
    got = {(r["plan_id"], r["vehicle_type_id"]): (r["n_vehicles"], r["fleet_eur"]) for r in cheapest_fleet(master, plans, types).collect()}
    assert got == {(1, 1): (0, 350.0), (1, 2): (0, 350.0), (1, 3): (0, 350.0), (1, 4): (1, 350.0), (2, 1): (2, 240.0), (2, 2): (0, 240.0), (2, 3): (0, 240.0), (2, 4): (0, 240.0)}
    assert cheapest_fleet(master.limit(0), plans, types).isEmpty()


def test_every_plan_has_a_row_for_every_class(spark, odd):
    got = jobs.cheapest_fleet(spark, odd)
    bounds = jobs.min_vehicles(spark, odd)
    assert got.count() == 4 * bounds.count() > 0 and got.where("n_vehicles is null or fleet_eur <= 0").isEmpty()
