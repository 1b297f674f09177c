"""Physical plans: no Python UDFs, no single-partition windows, pruned scans."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetplan import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _without_subqueries(plan: str) -> str:
    """The plan less its scalar subqueries, which end in one row and so in one partition."""
    out, depth = [], None
    for line in plan.splitlines():
        at = len(line) - len(line.lstrip(" :+-"))
        if depth is not None and at > depth:
            continue
        depth = at if re.match(r"(Subquery|ReusedSubquery)\b", line[at:]) else None
        if depth is None:
            out.append(line)
    return "\n".join(out)


@pytest.mark.parametrize("name", ["build_master", "route_loads", "sequence_stops", "order_outcomes",
                                  "min_vehicles", "late_arrivals"])
def test_no_python_and_no_single_partition(spark, tiny, name):
    plan = _plan(getattr(jobs, name)(spark, tiny))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in _without_subqueries(plan)


def test_a_single_partition_window_is_still_seen(spark, tiny):
    bounds = jobs.min_vehicles(spark, tiny)
    ranked = bounds.withColumn("r", F.row_number().over(Window.orderBy("plan_id")))
    assert "SinglePartition" in _without_subqueries(_plan(ranked))


def test_master_scans_read_only_needed_columns(spark, tiny):
    from fleetplan.operators import master as master_ops

    plan = _plan(master_ops.build_master(jobs.book(spark, tiny)))
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:bigint>" in plan
    assert "ingested_at" not in plan


def test_book_checks_only_merge_partial_counts_in_one_partition(spark, tiny):
    # Global counts end in one partition that receives one partial count per task.
    plan = _plan(jobs.order_book_quality(spark, tiny))
    assert "EvalPython" not in plan and "Window" not in plan


def test_each_route_is_sequenced_once(spark, tiny):
    from fleetplan.operators import routing

    stops = jobs.sector_dispatch(spark, tiny)[1].stops
    plan = routing.sequence_stops(stops)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(array_repeat") == 1
