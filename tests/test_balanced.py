"""Address matching, zones within limits, and the plan built from both."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetplan import jobs


def likeness(a, b):
    def runs(t):
        return {t[i : i + 3] for i in range(max(len(t) - 2, 1))} if t else set()

    return len(runs(a) & runs(b)) / max(len(runs(a) | runs(b)), 1)


def violations(points, weight, capacity, zone):
    """What is wrong with a zoning, by trying every change."""
    used = [v for v in range(len(capacity)) if (zone == v).any()]
    load = np.array([weight[zone == v].sum() for v in range(len(capacity))])
    count = np.array([(zone == v).sum() for v in range(len(capacity))])
    centre = {v: points[zone == v].mean(0) for v in used}
    d = {(i, v): ((points[i] - centre[v]) ** 2).sum() for i in range(len(zone)) for v in used}
    out = ["overfull"] * int((load > capacity + 1e-9).any() or (count > 20).any())
    for i, a in enumerate(zone):
        for v in range(len(capacity)):
            if v != a and count[v] < 20 and load[v] + weight[i] <= capacity[v]:
                if a < 0 or count[v] == 0 and count[a] > 1:
                    out.append(f"{i} fits {v}")
                elif count[v] and d[i, v] < d[i, a] - 1e-9:
                    out.append(f"{i} would rather be in {v}")
        for j, b in enumerate(zone):
            if a >= 0 and b < 0 and load[a] - weight[i] + weight[j] <= capacity[a] and d[j, a] < d[i, a] - 1e-9:
                out.append(f"{j} should replace {i}")
            if 0 <= a < b and load[a] - weight[i] + weight[j] <= capacity[a] and load[b] - weight[j] + weight[i] <= capacity[b] and d[i, b] + d[j, a] < d[i, a] + d[j, b] - 1e-9:
                out.append(f"{i} and {j} should trade")
    return out


def test_the_plan_covers_every_order_once(spark, odd):
    got = jobs.plan_balanced_zones(spark, odd)
    master = jobs.master_of(jobs.book(spark, odd))
    assert got.count() == master.count() and got.select("order_id").distinct().count() == master.count()
    served = got.where("route_id is not null").join(master.select("order_id", "weight_kg"), "order_id")
    routes = served.groupBy("plan_id", "route_id").agg(F.count("*").alias("n"), F.avg("lat").alias("lat"), F.first("centre_lat").alias("centre"))
    assert routes.where("n > 20 or abs(lat - centre) > 1e-9").isEmpty() and not routes.isEmpty()
    assert set(r[0] for r in got.where("route_id is null").select("outcome").distinct().collect()) <= {"no_plan", "unlocated", "no_vehicle", "rejected_stops", "rejected_weight"}
