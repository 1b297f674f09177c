"""Saved plans on made-up orders."""

from types import SimpleNamespace

from pyspark.sql import functions as F

from fleetplan.schemas import MASTER_COLUMNS
from fleetplan.sources.plan_outputs import write_plan


def test_a_large_plan_is_written_by_several_tasks(spark, tmp_path):
    orders = spark.range(0, 200_000, 1, 8).select(F.col("id").alias("order_id"), F.lit(1).alias("plan_id"), F.lit(1).alias("route_id"), F.lit(1).alias("vehicle_type_id"), F.lit(0).alias("zone_id"), F.lit("accepted").alias("outcome"))
    numbers = [c for c in MASTER_COLUMNS if c != "order_id"]
    master = spark.range(200_000).select(F.col("id").alias("order_id"), *(F.rand(1).alias(c) for c in numbers))
    classes = spark.createDataFrame([(1, 1, "van")], "plan_id int, route_id int, type_name string")
    result = SimpleNamespace(outcomes=orders, master=master, classes=classes, ranked=master.select("order_id", F.lit(0.0).alias("distance_deg")), loads=classes)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "256k")
    try:
        folder = write_plan(result, str(tmp_path / "plan"))["accepted"]
    finally:
        spark.conf.unset(size)
    assert spark.read.parquet(folder).count() == 200_000
    assert len(list((tmp_path / "plan").rglob("accepted/**/part-*.parquet"))) > 1
