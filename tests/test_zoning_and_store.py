"""K-means laws, distributed ranking, fleet sizing and saved tables."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetplan import jobs
from fleetplan.functions.ranking import rank_within
from fleetplan.plans import sizing
from zoning_laws import kmeans_violations


def test_sweep_is_a_fixed_point(spark, tiny):
    b = jobs.book(spark, tiny)
    m = jobs.master_of(b)
    sweep = sizing.sweep_zones(b, m).toPandas()
    assert len(sweep) > 0
    assert kmeans_violations(sweep, m.toPandas()) == []


def test_rank_within_matches_row_number(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 3), rng.choice([0.0, 0.5, 1.0, rng.random()]), i) for i in range(3000)]
    # One hot group holding most rows.
    rows += [(9, rng.random(), 10_000 + i) for i in range(6000)]
    df = spark.createDataFrame(rows, "g long, d double, id long").repartition(7)
    got = rank_within(df, ["g"], ["d", "id"], "r")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("d", "id")))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert got.count() == len(rows)


def test_infeasible_when_a_point_holds_more_than_the_stop_limit(spark, tiny):
    b = jobs.book(spark, tiny)
    base = jobs.master_of(b).where(F.col("lat").isNotNull()).limit(1).collect()[0]
    rows = [(base["plan_id"], 900_000 + i, 10.0, base["lat"], base["lon"]) for i in range(21)]
    m = spark.createDataFrame(rows, "plan_id long, order_id long, weight_kg double, lat double, lon double")
    s = sizing.size_fleet(b, m)
    assert s.best.count() == 0
    assert s.scores.where(F.col("feasible")).count() == 0
