"""Approximate quantiles must be values of the plan ranked near the exact rank."""

import math

from fleetplan import jobs


def _rank_ok(values, got, q):
    vals = sorted(values)
    n = len(vals)
    want = math.ceil(q * n)
    slack = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return bool(ranks) and any(abs(r - want) <= slack for r in ranks)


def test_weight_median(spark, odd):
    prof = jobs.plan_weight_profile(spark, odd).toPandas()
    m = jobs.master_of(jobs.book(spark, odd)).select("plan_id", "weight_kg").toPandas()
    for row in prof.itertuples():
        w = m[m.plan_id == row.plan_id].weight_kg.tolist()
        assert row.orders == len(w) and row.max_kg == max(w)
        assert _rank_ok(w, row.median_kg, 0.5)


def test_deadline_quartiles(spark, odd):
    got = jobs.deadline_slack_quantiles(spark, odd).toPandas()
    mins = jobs.minutes_to_deadline(spark, odd).toPandas().dropna(subset=["minutes_to_deadline"])
    for row in got.itertuples():
        v = mins[mins.plan_id == row.plan_id].minutes_to_deadline.tolist()
        assert row.n == len(v)
        for q, x in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert _rank_ok(v, x, q)
