"""Dense row numbers within groups that may be very large.

A window ``row_number()`` sorts each group inside one task, so one hot group
(a plan or zone holding a large share of all rows) becomes a straggler.
``rank_within`` instead sorts globally with range partitioning, which splits
a hot group over many tasks, numbers rows inside each sorted partition with
``monotonically_increasing_id`` (consecutive within a partition), and adds
the count of the group's rows held by earlier partitions. The result equals
``row_number() OVER (PARTITION BY group ORDER BY order)`` whenever the order
columns break all ties. The sort costs several Spark jobs, so a caller who
knows that no group is large gets that window instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetplan.functions.joins import small

# Rows of one group that a single task may sort.
WINDOW_ROWS = 200_000


def largest_group(df: DataFrame, group: Sequence[str]) -> int:
    """The rows of the largest ``group``; ``df`` is read for it, so it should be saved or cached."""
    return df.groupBy(*group).count().agg(F.max("count")).first()[0] or 0


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "rank", largest: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1, 2, … within each ``group`` by ``order`` ascending.

    ``largest`` is the number of rows of the largest group, if that is known.
    """
    g = list(group)
    if largest is not None and largest <= WINDOW_ROWS:
        return df.withColumn(name, F.row_number().over(Window.partitionBy(*g).orderBy(*order)).cast("int"))
    tagged = (
        df.orderBy(*g, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # Kept for the two uses below. A lost block is recomputed identically:
    # the range bounds are fixed once sampled and the sort keys are unique.
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    stats = tagged.groupBy(*g, "_pid").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = tagged.join(small(stats.select(*g, "_pid", "_first", "_offset")), [*g, "_pid"], "inner")
    rank = (F.col("_mid") - F.col("_first") + F.col("_offset") + 1).cast("int")
    return out.withColumn(name, rank).drop("_pid", "_mid", "_first", "_offset")
