"""Shortening sequenced routes, and fitting in the orders that they missed.

Going to the nearest stop each time is quick but leaves detours. Each route is
one row with its at most twenty orders. As long as something helps, an order that
was left out is put in where it adds the least way, or one stop moves, or a run of
stops is driven the other way round. Only changes that keep all deadlines count,
and the first stop stays first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetplan.config import LEG_RADIUS_KM, ClockRules

LEAST_KM = 0.0005  # changes that save less are not worth making
ROUTE = ["plan_id", "route_id"]
_VISIT = T.StructType().add("order_id", "long").add("km", "double").add("elapsed", "double").add("added", "boolean")


def distances(lat: np.ndarray, lon: np.ndarray, radius: float = LEG_RADIUS_KM) -> np.ndarray:
    """Great-circle km between all pairs of points."""
    p, q = np.radians(lat), np.radians(lon)
    h = np.sin((p[:, None] - p) / 2) ** 2 + np.cos(p[:, None]) * np.cos(p) * np.sin((q[:, None] - q) / 2) ** 2
    return 2 * radius * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def arrivals(path: list[int], km: list[list[float]], speed: float, rules: ClockRules) -> list[float]:
    """Minutes from departure to the end of each stop, rests included."""
    driving, elapsed, out = 0.0, 0.0, [0.0]
    for a, b in zip(path, path[1:], strict=False):
        t = km[a][b] / (speed / 60) if speed > 0 else 0.0
        driving, elapsed = driving + t, elapsed + t + rules.service_min
        if driving > rules.driving_limit_min:
            driving, elapsed = t, elapsed + rules.rest_min
        out.append(elapsed)
    return out


def improve(path: list[int], km: list[list[float]], deadlines: list[float], speed: float, rules: ClockRules = ClockRules()) -> list[int]:
    """A better order for ``path`` (places in ``km`` and ``deadlines``, infinite for none), with further places where they fit."""

    def length(p: list[int]) -> float:
        return sum(km[a][b] for a, b in zip(p, [*p[1:], p[0]], strict=True))

    def on_time(p: list[int]) -> bool:
        return all(t <= deadlines[i] for i, t in zip(p[1:], arrivals(p, km, speed, rules)[1:], strict=True))

    def first_on_time(options: list[list[int]], below: float) -> list[int] | None:
        """The shortest of the options under a length that keeps all deadlines."""
        ranked = sorted((n, p) for p in options if (n := length(p)) < below)
        return next((p for _, p in ranked if on_time(p)), None)

    while True:
        left = [i for i in range(len(deadlines)) if i not in path]
        better = first_on_time([[*path[:at], i, *path[at:]] for i in left for at in range(1, len(path) + 1)], np.inf)
        if better is None:
            moved = [[*rest[:at], path[i], *rest[at:]] for i in range(1, len(path)) for rest in [path[:i] + path[i + 1 :]] for at in range(1, len(path)) if at != i]
            turned = [path[:i] + path[i:j][::-1] + path[j:] for i in range(1, len(path)) for j in range(i + 2, len(path) + 1)]
            better = first_on_time(moved + turned, length(path) - LEAST_KM)
        if better is None:
            return path
        path = better


def _improver(rules: ClockRules, radius: float):
    @F.arrow_udf(T.ArrayType(_VISIT))
    def improved(orders: pa.Array, speeds: pa.Array) -> pa.Array:
        out = []
        for route, speed in zip(orders.to_pylist(), speeds.to_pylist(), strict=True):
            visited = sorted((o for o in route if o["seq"] is not None), key=lambda o: o["seq"])
            orders = [*visited, *(o for o in route if o["seq"] is None)]
            km = distances(*(np.array([o[c] for o in orders]) for c in ("lat", "lon")), radius).tolist()
            deadlines = [np.inf if o["deadline"] is None else o["deadline"] for o in orders]
            path = improve(list(range(len(visited))), km, deadlines, speed or 0.0, rules)
            legs = [0.0, *(km[a][b] for a, b in zip(path, path[1:], strict=False))]
            out.append([
                {"order_id": orders[i]["order_id"], "km": leg, "elapsed": t, "added": i >= len(visited)}
                for i, leg, t in zip(path, legs, arrivals(path, km, speed or 0.0, rules), strict=True)
            ])
        return pa.array(out, pa.list_(pa.struct([("order_id", pa.int64()), ("km", pa.float64()), ("elapsed", pa.float64()), ("added", pa.bool_())])))

    return improved


def improve_stop_order(stops: DataFrame, sequence: DataFrame, rules: ClockRules = ClockRules(), radius: float = LEG_RADIUS_KM) -> DataFrame:
    """``sequence`` in a better order, with ``added`` for orders of ``stops`` that it had missed.

    No single move, reversal or insertion that keeps all deadlines makes a
    returned route shorter or serves one more order. A route without added orders is
    never longer than before.
    """
    seq = sequence.where("not is_return").select(*ROUTE, "order_id", F.col("stop_seq").alias("seq"))
    orders = stops.join(seq, [*ROUTE, "order_id"], "left")
    item = F.struct("order_id", "lat", "lon", F.col("minutes_to_deadline").alias("deadline"), "seq")
    routes = orders.groupBy(*ROUTE).agg(F.array_sort(F.collect_list(item)).alias("orders"), F.first("speed_kmh").alias("speed"))
    better = routes.select(*ROUTE, _improver(rules, radius)("orders", "speed").alias("path"))
    back = F.struct(F.element_at("path", 1)["order_id"].alias("order_id"), F.lit(None).cast("double").alias("km"), F.lit(None).cast("double").alias("elapsed"), F.lit(False).alias("added"))
    entries = better.select(*ROUTE, F.size("path").alias("last"), F.posexplode(F.concat("path", F.array(back))).alias("stop_seq", "v"))
    return entries.select(*ROUTE, "stop_seq", "v.order_id", (F.col("stop_seq") == F.col("last")).alias("is_return"), F.col("v.km").alias("km_from_prev"), F.col("v.elapsed").alias("elapsed_min"), "v.added")
