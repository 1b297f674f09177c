"""Lookups in the vehicle catalogue by weight.

The catalogue reaches the rows as one value, a scalar subquery, so fitting a
class to a zone shuffles nothing, and nothing is collected to Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _known(vehicle_types: DataFrame) -> DataFrame:
    return vehicle_types.where(F.col("vehicle_type_id").isNotNull() & F.col("capacity_kg").isNotNull())


def largest_capacity(vehicle_types: DataFrame) -> Column:
    """The highest capacity of any class; null without one."""
    return _known(vehicle_types).agg(F.max("capacity_kg")).scalar()


def by_capacity(vehicle_types: DataFrame) -> Column:
    """All classes by rising capacity, as an array; of those with equal capacity, the one with the smallest id."""
    classes = _known(vehicle_types).groupBy("capacity_kg").agg(F.min("vehicle_type_id").alias("vehicle_type_id"))
    return classes.agg(F.array_sort(F.collect_list(F.struct("capacity_kg", "vehicle_type_id")))).scalar()


def smallest_fitting(weight: str, classes: str) -> Column:
    """The first of ``classes``, a column made by ``by_capacity``, that carries ``weight``; null if none does."""
    return F.get(F.filter(classes, lambda c: c["capacity_kg"] >= F.col(weight)), F.lit(0))
