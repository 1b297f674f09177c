"""Distances as Spark column expressions (no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetplan.config import LEG_RADIUS_KM


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def haversine_km(lat1, lon1, lat2, lon2, radius: float = LEG_RADIUS_KM) -> Column:
    """Great-circle distance ``2R·asin(√(sin²(Δφ/2) + cos φ1 cos φ2 sin²(Δλ/2)))``.

    Null when any coordinate is null. The inner term is clamped to 1 with
    ``when`` (``least`` would skip a null and hide it).
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlam = F.radians(_c(lon2)) - F.radians(_c(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(h))


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str, radius: float = LEG_RADIUS_KM) -> str:
    """The same distance as SQL text, for use inside higher-order lambdas."""
    h = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
        f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    return f"({2.0 * radius!r} * asin(sqrt(CASE WHEN {h} > 1.0D THEN 1.0D ELSE {h} END)))"


def euclid_deg(lat1, lon1, lat2, lon2) -> Column:
    """Straight-line distance in degrees, as the zone-loading order uses."""
    return F.sqrt(F.pow(_c(lat1) - _c(lat2), 2) + F.pow(_c(lon1) - _c(lon2), 2))
