"""Orders handed on from day to day."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetplan import jobs
from fleetplan.plans.dispatch import dispatch, fleet_zones
from fleetplan.schemas import MASTER_SCHEMA
from fleetplan.session import cut_lineage

START = datetime(2026, 1, 5)
MOST_JOBS = 70


def order(i, plan, kg, days=30, lat=40.5):
    given = {"plan_id": plan, "order_id": i, "weight_kg": kg, "lat": lat, "lon": -3.5, "deadline": None if days is None else START + timedelta(days=days)}
    return tuple(given.get(f.name) for f in MASTER_SCHEMA)


def test_planning_a_day_takes_few_spark_jobs(spark, tiny):
    book = jobs.book(spark, tiny)
    master = cut_lineage(jobs.master_of(book))
    spark.sparkContext.setJobGroup("one day", "the plans of one day")
    dispatch(book, master, fleet_zones(master, book)).final_outcomes().collect()
    spark.sparkContext.setJobGroup("later", "everything else")
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("one day")) <= MOST_JOBS


def test_plans_without_vehicles_have_no_zones(spark, odd):
    got = jobs.plan_with_fleet(spark, odd)
    assert got.count() == jobs.master_of(jobs.book(spark, odd)).count()
    assert got.where("outcome = 'no_vehicle' and (zone_id is not null or centre_lat is not null)").isEmpty()
    placed = got.where("zone_id is not null")
    assert placed.where("centre_lat is null or route_id is null").isEmpty() and not placed.isEmpty()
    assert placed.groupBy("plan_id", "route_id").agg(F.count_if(F.col("stop_seq").isNotNull()).alias("n")).where("n > 20").isEmpty()
