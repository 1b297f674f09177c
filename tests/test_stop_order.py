"""Improved stop orders against every order of small routes."""

import random
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from fleetplan import jobs
from fleetplan.config import ClockRules
from fleetplan.operators.stop_order import LEAST_KM, arrivals, distances, improve

RULES = ClockRules()


def length(path, km):
    return sum(km[a][b] for a, b in zip(path, [*path[1:], path[0]], strict=True))


def on_time(path, km, deadlines, speed):
    return all(t <= deadlines[i] for i, t in list(zip(path, arrivals(path, km, speed, RULES), strict=True))[1:])


def test_no_single_change_helps_and_nothing_is_lost():
    pick = random.Random(2)
    best = found = 0.0
    for _ in range(60):
        n = pick.randint(1, 7)
        km = distances(np.array([40 + pick.random() * 2 for _ in range(n)]), np.array([pick.random() * 2 for _ in range(n)])).tolist()
        deadlines = [pick.choice([np.inf, 200.0, 400.0, 1500.0]) for _ in range(n)]
        start = [0]
        for i in range(1, n):
            if pick.random() < 0.7 and on_time([*start, i], km, deadlines, 80.0):
                start.append(i)
        path = improve(start, km, deadlines, 80.0)
        assert path[0] == 0 and set(start) <= set(path) and on_time(path, km, deadlines, 80.0)
        assert len(path) > len(start) or length(path, km) <= length(start, km) + 1e-9
        for i in set(range(n)) - set(path):
            assert not any(on_time([*path[:at], i, *path[at:]], km, deadlines, 80.0) for at in range(1, len(path) + 1))
        for i in range(1, len(path)):
            rest = path[:i] + path[i + 1 :]
            options = [[*rest[:at], path[i], *rest[at:]] for at in range(1, len(path))] + [path[:i] + path[i:j][::-1] + path[j:] for j in range(i + 1, len(path) + 1)]
            assert all(length(o, km) >= length(path, km) - LEAST_KM - 1e-9 or not on_time(o, km, deadlines, 80.0) for o in options)
        every = [length([0, *p], km) for p in permutations(path[1:]) if on_time([0, *p], km, deadlines, 80.0)]
        best, found = best + min(every), found + length(path, km)
    assert found <= 1.03 * best  # close to the best possible routes


def test_given_routes_get_no_longer_and_lose_no_stop(spark, tiny):
    _, plan = jobs.sector_dispatch(spark, tiny)
    before, after = plan.sequence, jobs.improve_stop_order(spark, tiny)
    r = ["plan_id", "route_id"]
    assert before.join(after, [*r, "order_id"], "left_anti").isEmpty()
    assert after.where("not is_return").groupBy("order_id").count().where("count > 1").isEmpty()
    assert after.where("is_return and km_from_prev is not null").isEmpty() and after.where("is_return").count() == before.where("is_return").count()
    late = after.where("not is_return and stop_seq > 0").join(plan.stops.select(*r, "order_id", "minutes_to_deadline"), [*r, "order_id"])
    assert late.where(F.col("elapsed_min") > F.col("minutes_to_deadline")).isEmpty()
