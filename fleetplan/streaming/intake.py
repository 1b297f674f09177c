"""Order-line intake counts kept current as lines stream in.

Lines are read as a file stream and joined to the order table; each
micro-batch saves its partial counts per ``(plan_id, order_day, order_id)``
under its batch id. The counts per plan and order day are the sum of all
saved partials, so a line counts once however late it arrives, and a batch
replayed after a restart replaces its own partials instead of adding to
them. Progress is recorded in the stream's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetplan.sources import store
from fleetplan.streaming import master_stream

PARTIAL_SCHEMA = T.StructType([
    T.StructField("plan_id", T.LongType()), T.StructField("order_day", T.DateType()),
    T.StructField("order_id", T.LongType()), T.StructField("line_rows", T.LongType()),
    T.StructField("units", T.LongType()),
])


def partial_counts(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Line rows and units per order of known orders, with the order's plan and day."""
    o = orders.select("order_id", "plan_id", F.to_date("order_date").alias("order_day"))
    return (
        lines.select("order_id", "quantity")
        .join(o, "order_id", "inner")
        .groupBy("plan_id", "order_day", "order_id")
        .agg(F.count(F.lit(1)).alias("line_rows"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"))
    )


def run_intake(spark: SparkSession, landing: str, orders: DataFrame, state: str, checkpoint: str,
               files_per_batch: int | None = None) -> None:
    """Process every line file now in ``landing`` and stop; resumes from ``checkpoint``.

    All of them are one micro-batch, or as many as ``files_per_batch`` asks for.
    """
    stream = master_stream.landed(spark, "order_lines", landing, files_per_batch)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store.save_batch(partial_counts(batch, orders), state, batch_id)

    q = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def intake_counts(spark: SparkSession, state: str) -> DataFrame:
    """Per plan and order day: orders with a line, line rows and units, over all saved batches."""
    parts = store.load_batches(spark, state, PARTIAL_SCHEMA)
    per_order = parts.groupBy("plan_id", "order_day", "order_id").agg(
        F.sum("line_rows").alias("line_rows"), F.sum("units").alias("units")
    )
    return per_order.groupBy("plan_id", "order_day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("line_rows").cast("long").alias("line_rows"),
        F.sum("units").cast("long").alias("units"),
    )
