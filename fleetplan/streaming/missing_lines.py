"""Orders that still have no line when their vehicles leave.

The master table holds only orders with lines, so planning would drop these in
silence. Orders and lines are read as one stream of arrivals; each micro-batch
saves its orders and the earliest arrival of a line of each order under its
batch id, so a batch replayed after a restart replaces its own rows. An order
is missing its lines if none had arrived by its departure. From then on
nothing can change that, so every order is reported once and for good.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetplan.functions.joins import small
from fleetplan.operators.profiles import plan_clock
from fleetplan.schemas import TABLE_SCHEMAS
from fleetplan.sources import store
from fleetplan.streaming.master_stream import arrivals

LINE_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("first_line_at", T.TimestampNTZType())])


def run_line_watch(spark: SparkSession, orders_landing: str, lines_landing: str, state: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Take in every order and line file now in the landing folders, then stop; resumes from ``checkpoint``."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        store.save_batch(batch.where("kind = 'order'").select("o.*"), f"{state}/orders", batch_id)
        lines = batch.where("kind = 'line'").groupBy("l.order_id").agg(F.min("l.ingested_at").alias("first_line_at"))
        store.save_batch(lines, f"{state}/lines", batch_id)
        batch.unpersist()

    query = (
        arrivals(spark, orders_landing, lines_landing, files_per_batch)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def missing_lines(spark: SparkSession, state: str, plans: DataFrame, now: datetime | None = None) -> DataFrame:
    """Orders of known plans that had arrived when their vehicles left, but none of their lines had.

    With ``now``, only departures up to then are judged: what a watch that has
    taken in all arrivals up to ``now`` can be sure of.
    """
    orders = store.load_batches(spark, f"{state}/orders", TABLE_SCHEMAS["delivery_orders"])
    lines = store.load_batches(spark, f"{state}/lines", LINE_SCHEMA)
    due = orders.join(small(plan_clock(plans)), "plan_id").where("ingested_at <= start_at")
    if now is not None:
        due = due.where(F.col("start_at") <= F.lit(now).cast("timestamp_ntz"))
    served = due.select("order_id", "start_at").join(lines, "order_id").where("first_line_at <= start_at").select("order_id")
    return due.join(served, "order_id", "left_anti").select("order_id", "plan_id", "order_date", "customer_id", "destination_id", "start_at")
