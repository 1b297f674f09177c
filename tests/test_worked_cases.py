"""Boundary rules on small rows built in the test."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fleetplan.functions.clock import departure_start, minutes_between
from fleetplan.functions.geo import haversine_km
from fleetplan.functions.keys import normalize_province_key
from fleetplan.operators import costing, loading, master as master_ops, profiles, reports, routing
from fleetplan.schemas import TABLE_SCHEMAS
from fleetplan.sources.book import OrderBook

VT = [(1, "Eco van", 500.0, 90.0, 120.0, 0.25), (2, "Standard van", 1200.0, 80.0, 150.0, 0.35),
      (3, "Rigid truck", 8000.0, 70.0, 250.0, 0.65), (4, "Heavy trailer", 25000.0, 60.0, 350.0, 0.95)]


@pytest.fixture(scope="module")
def vehicle_types(spark):
    return spark.createDataFrame(VT, TABLE_SCHEMAS["vehicle_types"])


def test_province_key(spark):
    df = spark.createDataFrame([("9",), ("9.0",), ("28",), ("123",), (" 5",), (None,), ("09",)], "p string")
    got = [r[0] for r in df.select(normalize_province_key("p")).collect()]
    assert got == ["09", "09", "28", "123", " 5", None, "09"]


def _book(spark, orders, lines, products):
    return OrderBook(
        delivery_orders=spark.createDataFrame(orders, TABLE_SCHEMAS["delivery_orders"]),
        order_lines=spark.createDataFrame(lines, TABLE_SCHEMAS["order_lines"]),
        products=spark.createDataFrame(products, TABLE_SCHEMAS["products"]),
    )


def test_deadline_and_null_weights(spark):
    d = dt.datetime(2025, 12, 12)
    t = dt.datetime(2025, 12, 1)
    orders = [(1, 7, d, None, None, t), (2, 7, d, None, None, t), (3, 7, None, None, None, t), (4, 7, d, None, None, t)]
    lines = [
        (10, 1, 100, 5, t), (11, 1, 101, 5, t),   # production 10, shelf 3 -> 2025-12-26
        (12, 2, 102, 5, t),                       # both days null -> 2025-12-14; weight null -> 0
        (13, 3, 100, 5, t),                       # null order date -> null deadline
        (14, 4, 999, 5, t), (15, 4, 100, None, t),  # unknown product and null quantity -> 0 kg
        (16, 99, 100, 1, t),                      # orphan line
    ]
    products = [(100, "a", None, 10, 30, 2.0), (101, "b", None, 1, 3, None), (102, "c", None, None, None, None)]
    m = {r["order_id"]: r for r in master_ops.build_master(_book(spark, orders, lines, products)).collect()}
    assert set(m) == {1, 2, 3, 4}
    assert m[1]["deadline"] == dt.datetime(2025, 12, 26) and m[1]["weight_kg"] == 10.0
    assert m[1]["production_days"] == 10 and m[1]["shelf_life_days"] == 3
    assert m[2]["deadline"] == dt.datetime(2025, 12, 14) and m[2]["weight_kg"] == 0.0
    assert m[3]["deadline"] is None
    assert m[4]["weight_kg"] == 0.0


def test_haversine_and_minutes(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    km = df.select(haversine_km("a", "b", "c", "d", 6371.0)).first()[0]
    assert math.isclose(km, 111.1949, abs_tol=1e-4)
    df = spark.createDataFrame([(dt.datetime(2025, 12, 26), dt.datetime(2025, 12, 15, 13, 45))],
                               "deadline timestamp_ntz, departure timestamp_ntz")
    got = df.select(minutes_between(departure_start("departure"), "deadline")).first()[0]
    assert got == 15360.0


def test_min_vehicles_example(spark, vehicle_types):
    rows = [(7, i, 98240.0 / 90) for i in range(90)]
    m = spark.createDataFrame(rows, "plan_id long, order_id long, weight_kg double")
    assert profiles.min_vehicles(m, vehicle_types).first()["min_vehicles"] == 5


def test_fit_vehicle_boundaries(spark, vehicle_types):
    ws = [500.0, 500.5, 1200.0, 8000.0, 25000.0, 25000.5]
    prof = spark.createDataFrame([(1, i, w) for i, w in enumerate(ws)], "plan_id long, zone_id int, weight_kg double")
    got = {r["zone_id"]: r["vehicle_type_id"] for r in costing.fit_vehicle(prof, vehicle_types).collect()}
    assert [got[i] for i in range(6)] == [1, 2, 2, 3, 4, None]


def test_fit_vehicle_in_large_odd_and_empty_catalogues(spark):
    rows = [(i, "class", 10.0 * (i // 2), 1.0, 1.0, 1.0) for i in range(3000)] + [(None, "no id", 5.0, 1.0, 1.0, 1.0), (9000, "no capacity", None, 1.0, 1.0, 1.0)]
    many = spark.createDataFrame(rows, TABLE_SCHEMAS["vehicle_types"])
    prof = spark.createDataFrame([(1, 1, 5.0), (1, 2, 12345.0), (1, 3, None)], "plan_id long, zone_id int, weight_kg double")
    got = {r["zone_id"]: (r["vehicle_type_id"], r["capacity_kg"]) for r in costing.fit_vehicle(prof, many).collect()}
    assert got == {1: (2, 10.0), 2: (2470, 12350.0), 3: (None, None)}
    assert [r["vehicle_type_id"] for r in costing.fit_vehicle(prof, many.limit(0)).collect()] == [None] * 3
    assert profiles.min_vehicles(prof.withColumn("order_id", F.col("zone_id")), many.limit(0)).first()["min_vehicles"] == 1


def test_trip_cost_example(spark, vehicle_types):
    zoned = spark.createDataFrame([(1, 1, 10, 0.0, 1.0, 100.0), (1, 1, 11, 0.0, 3.0, 100.0)],
                                  "plan_id long, zone_id int, order_id long, lat double, lon double, weight_kg double")
    prof = spark.createDataFrame([(1, 1, 200.0, 2, 0.0, 2.0)],
                                 "plan_id long, zone_id int, weight_kg double, stops long, centre_lat double, centre_lon double")
    fitted = spark.createDataFrame([(1, 1, 200.0, 2, 1200.0)],
                                   "plan_id long, zone_id int, weight_kg double, vehicle_type_id long, capacity_kg double")
    plans = spark.createDataFrame([(1, 0.0, 0.0)], "plan_id long, hub_lat double, hub_lon double")
    r = costing.trip_cost(zoned, prof, fitted, plans, vehicle_types).first()
    assert round(r["km"], 2) == 622.69 and round(r["cost_eur"], 2) == 367.94


def _admit(spark, weights, capacity, chunk):
    ranked = spark.createDataFrame(
        [(1, 1, 100 + i, w, float(i), i + 1) for i, w in enumerate(weights)],
        "plan_id long, zone_id int, order_id long, weight_kg double, distance_deg double, order_rank int",
    )
    matches = spark.createDataFrame([(1, 1, 1, 1, 2, capacity)],
                                    "plan_id long, zone_id int, zone_rank int, route_id int, vehicle_type_id long, capacity_kg double")
    rows = loading.admit_orders(ranked, matches, chunk=chunk).orderBy("order_rank").collect()
    return [r["outcome"] for r in rows], rows


@pytest.mark.parametrize("chunk", [1, 2, 4096])
def test_admission_keeps_going_after_a_heavy_order(spark, chunk):
    out, rows = _admit(spark, [600.0, 700.0, 500.0], 1200.0, chunk)
    assert out == ["accepted", "rejected_weight", "accepted"]
    assert [r["load_kg"] for r in rows] == [600.0, 600.0, 1100.0]
    assert [r["stop_no"] for r in rows] == [1, None, 2]


@pytest.mark.parametrize("chunk", [3, 4096])
def test_admission_stop_limit(spark, chunk):
    out, _ = _admit(spark, [1.0] * 21, 500.0, chunk)
    assert out == ["accepted"] * 20 + ["rejected_stops"]


def _stops(spark, lons, deadlines, speed=60.0):
    rows = [(1, 1, 1 + i, i + 1, 0.0, lon, mtd, speed, 1.0) for i, (lon, mtd) in enumerate(zip(lons, deadlines))]
    return spark.createDataFrame(rows, "plan_id long, route_id int, order_id long, stop_no int, lat double, lon double, "
                                       "minutes_to_deadline double, speed_kmh double, weight_kg double")


def test_stop_timeline_rests(spark):
    # Legs of 300, 180, 1, 600 and 0 minutes at 60 km/h on the equator.
    km_per_deg = 6371.0 * math.pi / 180
    legs = [300, 180, 1, 600, 0]
    lons, x = [0.0], 0.0
    for leg in legs:
        x += leg / km_per_deg
        lons.append(x)
    got = routing.stop_timeline(_stops(spark, lons, [None] * 6)).orderBy("stop_no").collect()
    assert [round(r["elapsed_min"], 6) for r in got[1:]] == [310, 500, 1231, 2561, 3291]
    assert [r["rested"] for r in got[1:]] == [False, False, True, True, True]


def test_routes_of_few_bytes_are_folded_on_all_cores(spark):
    stops = _stops(spark, [0.0, 1.0, 2.0], [None] * 3)
    ranked = spark.createDataFrame([(1, 0, i, i, 5.0) for i in range(1, 4)], "plan_id long, zone_id int, order_id long, order_rank int, weight_kg double")
    matches = spark.createDataFrame([(1, 0, 1, 10.0)], "plan_id long, zone_id int, route_id int, capacity_kg double")
    for folded in (routing.sequence_stops(stops), loading.admit_orders(ranked, matches, largest=3)):
        assert folded.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_sequence_and_backlog_example(spark):
    stops = _stops(spark, [0.0, 1.0, 2.0, 6.0], [None, 100.0, 1000.0, 2000.0])
    seq = routing.sequence_stops(stops).orderBy("stop_seq").collect()
    assert [r["order_id"] for r in seq] == [1, 3, 4, 1]
    assert [r["is_return"] for r in seq] == [False, False, False, True]
    assert [round(r["elapsed_min"], 2) for r in seq[1:3]] == [232.39, 1407.17]
    backlog = routing.time_backlog(stops, routing.sequence_stops(stops)).collect()
    assert [r["order_id"] for r in backlog] == [2]
    progress = reports.route_progress(routing.sequence_stops(stops))
    assert progress.count() == 10
    assert sorted(r[0] for r in progress.select("step").distinct().collect()) == [0, 1, 2, 3]


def test_kpi_and_verdict_thresholds(spark):
    loads = spark.createDataFrame([(1, 1, 2499.99), (2, 1, 2500.0)], "plan_id long, route_id int, cost_eur double")
    adm = spark.createDataFrame([(1, "accepted"), (2, "accepted")], "plan_id long, outcome string")
    k = {r["plan_id"]: r["efficiency"] for r in reports.plan_kpis(loads, adm).collect()}
    assert k == {1: "high", 2: "standard"}
    scores = spark.createDataFrame([(1, True, 100.0), (2, True, 100.0), (3, True, 100.0)],
                                   "plan_id long, feasible boolean, cost_eur double")
    kpis = spark.createDataFrame([(1, 150.0), (2, 150.0), (3, 150.01)], "plan_id long, total_cost_eur double")
    outcomes = spark.createDataFrame([(1, "rejected_weight"), (2, "accepted"), (3, "accepted")],
                                     "plan_id long, outcome string")
    v = {r["plan_id"]: r["verdict"] for r in reports.compare_fleets(scores, kpis, outcomes).collect()}
    assert v == {1: "not_viable", 2: "efficient", 3: "wasteful"}


def test_route_sequence_cost(spark, vehicle_types):
    stops = _stops(spark, [0.0, 1.0, 2.0, 6.0], [None, 100.0, 1000.0, 2000.0])
    seq = routing.sequence_stops(stops)
    loads = spark.createDataFrame([(1, 1, 2, 10.0, 100.0)],
                                  "plan_id long, route_id int, vehicle_type_id long, km double, cost_eur double")
    r = reports.route_sequence_cost(seq, stops, loads, vehicle_types).first()
    km_per_deg = 6371.0 * math.pi / 180
    # Visits longitudes 0, 2, 6, then closes back to 0.
    assert math.isclose(r["driven_km"], 12 * km_per_deg, rel_tol=1e-9)
    assert r["stops_visited"] == 3
    assert math.isclose(r["driven_cost_eur"], 150.0 + 12 * km_per_deg * 0.35, rel_tol=1e-9)


def test_sequence_from_the_hub(spark):
    stops = _stops(spark, [1.0, 2.0, 6.0], [100.0, 1000.0, 2000.0])
    hubs = spark.createDataFrame([(1, 0.0, 0.0)], "plan_id long, hub_lat double, hub_lon double")
    seq = routing.sequence_stops(stops, origin="hub", hubs=hubs).orderBy("stop_seq").collect()
    assert [r["order_id"] for r in seq] == [None, 2, 3, None]
    assert [r["is_return"] for r in seq] == [False, False, False, True]
    assert [round(r["elapsed_min"], 2) for r in seq[1:3]] == [232.39, 1407.17]
