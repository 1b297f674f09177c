"""The master table and the per-plan profiles against their reference SQL."""

import pytest

from fleetplan import jobs
from fleetplan.operators import master_sql, profiles_sql
from oracle import compare

CASES = [
    ("build_master", master_sql.BUILD_MASTER_SQL, ["order_id"]),
    ("build_master_geocoded", master_sql.BUILD_MASTER_GEOCODED_SQL, ["order_id"]),
    ("reload_master", master_sql.BUILD_MASTER_SQL, ["order_id"]),
    ("unlocated_orders", master_sql.UNLOCATED_ORDERS_SQL, ["order_id"]),
    ("unresolved_provinces", master_sql.UNRESOLVED_PROVINCES_SQL, ["province_name"]),
    ("hub_distances", profiles_sql.HUB_DISTANCES_SQL, ["order_id"]),
    ("minutes_to_deadline", profiles_sql.MINUTES_TO_DEADLINE_SQL, ["order_id"]),
    ("min_vehicles", profiles_sql.MIN_VEHICLES_SQL, ["plan_id"]),
    ("expired_at_departure", profiles_sql.EXPIRED_AT_DEPARTURE_SQL, ["plan_id"]),
    ("crowded_points", profiles_sql.CROWDED_POINTS_SQL, ["plan_id", "lat", "lon"]),
    ("plan_points", profiles_sql.PLAN_POINTS_SQL, ["plan_id"]),
    ("depot_dispatch_summary", profiles_sql.DEPOT_DISPATCH_SUMMARY_SQL, ["depot_code", "departure_day"]),
    ("fleet_shortfall", profiles_sql.FLEET_SHORTFALL_SQL, ["plan_id"]),
    ("order_book_quality", profiles_sql.ORDER_BOOK_QUALITY_SQL, ["check_name"]),
    ("dedupe_order_lines", profiles_sql.DEDUPE_ORDER_LINES_SQL, ["line_id"]),
    ("quarantine_bad_lines", profiles_sql.QUARANTINE_BAD_LINES_SQL, ["line_id"]),
    ("unmatched_geo_keys", profiles_sql.UNMATCHED_GEO_KEYS_SQL, ["province_id"]),
    ("late_arrivals", profiles_sql.LATE_ARRIVALS_SQL, ["plan_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd, name, sql, key):
    assert compare(getattr(jobs, name)(spark, odd), odd, sql, key) == []


@pytest.mark.parametrize("name,sql,key", CASES[:8], ids=[c[0] for c in CASES[:8]])
def test_matches_reference_on_tiny(spark, tiny, name, sql, key):
    assert compare(getattr(jobs, name)(spark, tiny), tiny, sql, key) == []
