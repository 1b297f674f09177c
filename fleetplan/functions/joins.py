"""Size-checked broadcast joins.

A side is broadcast only when it is known to be small: first by Spark's own
size estimate of its plan (file sizes for scans, an upper bound that costs
no job), else by counting its rows against a bound. Anything larger is left
to Catalyst and AQE, which shuffle both sides (and split skewed
partitions). The check is made anew for every join, so a table that has
grown since is judged by its present size.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplan.config import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS


def estimated_bytes(df: DataFrame) -> int:
    """Spark's size estimate of ``df``'s optimised plan, in bytes."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    except ValueError:  # estimates multiply over joins; this one has thousands of digits
        return sys.maxsize


def small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` if its estimate or its row count is within bounds, else ``df`` as is."""
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
