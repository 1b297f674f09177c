"""Keeping the master table and the plans current as orders and lines arrive.

Orders and lines are read as two file streams and unioned into one stream of
arrivals. Each micro-batch

1. saves its order rows, and its lines as mergeable per-order partials,
   under its batch id (a replayed batch replaces its own rows, so nothing
   counts twice);
2. rebuilds the master rows of every order it touched from everything seen
   so far, so lines that arrived before their order are picked up when the
   order comes, however late;
3. merges those rows into the saved master table by ``order_id``, rewriting
   only the buckets of the orders that it touched;
4. optionally re-plans only the plans whose orders changed, merging their
   outcomes into the saved plan outcomes by ``plan_id``.

Progress is recorded in the stream's checkpoint folder, so a stopped job
resumes at the first unfinished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetplan.operators import master as master_ops
from fleetplan.operators.zoning import sector_zones
from fleetplan.schemas import MASTER_SCHEMA, TABLE_SCHEMAS
from fleetplan.session import cut_lineage
from fleetplan.sources import store
from fleetplan.sources.book import OrderBook

ORDER_COLS = [f.name for f in TABLE_SCHEMAS["delivery_orders"].fields]
LINE_COLS = [f.name for f in TABLE_SCHEMAS["order_lines"].fields]


def landed(spark: SparkSession, table: str, landing: str, files_per_batch: int | None) -> DataFrame:
    """The files of ``table`` as a stream; a micro-batch takes all that are new, unless ``files_per_batch`` limits it.

    A micro-batch has a cost of its own, so their number should follow the
    arrivals and not the number of files that these were written in.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(landing)


def arrivals(spark: SparkSession, orders_landing: str, lines_landing: str, files_per_batch: int | None) -> DataFrame:
    orders = (
        landed(spark, "delivery_orders", orders_landing, files_per_batch)
        .select(F.lit("order").alias("kind"), F.struct(*ORDER_COLS).alias("o"),
                F.lit(None).cast(TABLE_SCHEMAS["order_lines"]).alias("l"))
    )
    lines = (
        landed(spark, "order_lines", lines_landing, files_per_batch)
        .select(F.lit("line").alias("kind"), F.lit(None).cast(TABLE_SCHEMAS["delivery_orders"]).alias("o"),
                F.struct(*LINE_COLS).alias("l"))
    )
    return orders.unionByName(lines)


OUTCOME_SCHEMA = T.StructType([
    T.StructField("plan_id", T.LongType()), T.StructField("order_id", T.LongType()), T.StructField("outcome", T.StringType()),
    T.StructField("zone_id", T.IntegerType()), T.StructField("route_id", T.IntegerType()), T.StructField("vehicle_type_id", T.LongType()),
    T.StructField("stop_seq", T.IntegerType()), T.StructField("elapsed_min", T.DoubleType()),
])

PARTIAL_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("kg", T.DecimalType(38, 12)),
    T.StructField("shelf_life_days", T.IntegerType()), T.StructField("production_days", T.IntegerType()),
])


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, lookups: OrderBook, work: str) -> DataFrame:
    """Apply one micro-batch of arrivals; return the master rows it rebuilt.

    Lines are kept only as mergeable per-order partials (weight sum, shelf
    life, production time), so rebuilding a touched order reads one small
    row per batch that touched it rather than its raw lines.
    """
    new_orders = store.save_batch(batch.where(F.col("kind") == "order").select("o.*"), f"{work}/seen_orders", batch_id)
    lines = batch.where(F.col("kind") == "line").select("l.*")
    partials = master_ops.line_partials(master_ops.line_weights(lines, lookups.products))
    new_partials = store.save_batch(partials, f"{work}/line_partials", batch_id)
    changed = cut_lineage(spark.read.schema("order_id long").parquet(new_orders, new_partials).distinct())
    seen_orders = store.load_batches(spark, f"{work}/seen_orders", TABLE_SCHEMAS["delivery_orders"])
    newest = seen_orders.join(changed, "order_id", "left_semi").groupBy("order_id").agg(
        F.max_by(F.struct(*seen_orders.columns), F.struct("ingested_at", "order_date", "plan_id", "destination_id")).alias("o")
    ).select("o.*")
    seen_partials = store.load_batches(spark, f"{work}/line_partials", PARTIAL_SCHEMA)
    rolled = master_ops.finish_partials(master_ops.merge_partials(seen_partials.join(changed, "order_id", "left_semi")))
    rebuilt = cut_lineage(
        master_ops.enrich_orders(
            newest, rolled, lookups.destinations, lookups.province_geo
        )
    )
    store.upsert(rebuilt, changed, f"{work}/master", "order_id")
    return rebuilt


def refresh_plans(spark: SparkSession, rebuilt: DataFrame, lookups: OrderBook, work: str) -> None:
    """Re-plan the plans whose orders changed and merge their outcomes by ``plan_id``."""
    from fleetplan.plans.dispatch import dispatch

    master = saved_master(spark, work)
    plans = cut_lineage(rebuilt.select("plan_id").distinct())
    m = cut_lineage(master.join(plans, "plan_id", "left_semi"))
    zoned = sector_zones(m, lookups.plans)
    planned = dispatch(lookups, m, zoned)
    store.upsert(planned.final_outcomes(), plans, f"{work}/plan_outcomes", "plan_id")


def run_master_stream(spark: SparkSession, orders_landing: str, lines_landing: str, lookups: OrderBook, work: str,
                      checkpoint: str, replan: bool = False, files_per_batch: int | None = None) -> None:
    """Process every order and line file now in the landing folders, then stop.

    ``lookups`` supplies products, destinations and province coordinates (and,
    with ``replan``, plans, fleets and vehicle types). Results are saved below
    ``work``: ``master`` and, with ``replan``, ``plan_outcomes``.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rebuilt = upsert_batch(spark, batch, batch_id, lookups, work)
        if replan:
            refresh_plans(spark, rebuilt, lookups, work)

    q = (
        arrivals(spark, orders_landing, lines_landing, files_per_batch)
        .writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def saved_master(spark: SparkSession, work: str) -> DataFrame:
    return store.load_buckets(spark, f"{work}/master", MASTER_SCHEMA)


def saved_plan_outcomes(spark: SparkSession, work: str) -> DataFrame:
    return store.load_buckets(spark, f"{work}/plan_outcomes", OUTCOME_SCHEMA)
