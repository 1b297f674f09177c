"""Zonings: groups of a plan's located orders, one per vehicle.

``sector_zones`` splits the plane around each plan's hub into equal angular
sectors, a classic cluster-first step of sweep routing that needs no
iteration. ``zone_profile`` summarises any zoning (weight, stops and plain
centre per zone); every later step works from a zoning with columns
``plan_id, order_id, zone_id``. K-means zonings live in
:mod:`fleetplan.operators.kmeans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplan.config import N_SECTORS
from fleetplan.functions.joins import small
from fleetplan.operators.master import exact_sum


def sector_zones(master: DataFrame, plans: DataFrame, n_sectors: int = N_SECTORS) -> DataFrame:
    """Located orders of known plans with ``zone_id`` = 1 + their angular sector around the hub.

    The bearing is ``atan2(lon − hub_lon, lat − hub_lat)`` in degrees, taken
    modulo 360 and cut into ``n_sectors`` equal sectors; a point at the hub
    falls in sector 1.
    """
    width = 360.0 / n_sectors
    hubs = plans.select("plan_id", "hub_lat", "hub_lon")
    bearing = F.degrees(F.atan2(F.col("lon") - F.col("hub_lon"), F.col("lat") - F.col("hub_lat")))
    zone = (F.floor(F.pmod(bearing + F.lit(360.0), F.lit(360.0)) / F.lit(width)) + 1).cast("int")
    return (
        master.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .join(small(hubs), "plan_id", "inner")
        .withColumn("zone_id", zone)
        .drop("hub_lat", "hub_lon")
    )


def zone_profile(zoned: DataFrame) -> DataFrame:
    """Per plan and zone: total weight, stops and the plain (unweighted) centre."""
    return zoned.groupBy("plan_id", "zone_id").agg(
        exact_sum("weight_kg").alias("weight_kg"),
        F.count(F.lit(1)).alias("stops"),
        F.avg("lat").alias("centre_lat"),
        F.avg("lon").alias("centre_lon"),
    )
