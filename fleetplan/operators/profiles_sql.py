"""Reference SQL (DuckDB dialect) for per-order measures, plan profiles and book checks."""

from __future__ import annotations

from fleetplan.operators.master_sql import haversine_sql, province_key_sql, with_master

START_SQL = "(CAST(CAST(departure AS DATE) AS TIMESTAMP) + INTERVAL 8 HOUR)"

HUB_DISTANCES_SQL = with_master(f"""
SELECT m.order_id, m.plan_id, m.lat, m.lon, p.hub_lat, p.hub_lon,
       {haversine_sql('p.hub_lat', 'p.hub_lon', 'm.lat', 'm.lon')} AS distance_km
FROM master m LEFT JOIN plans p ON p.plan_id = m.plan_id
""")

MINUTES_TO_DEADLINE_SQL = with_master(f"""
SELECT m.order_id, m.plan_id, m.deadline, p.start_at,
       date_diff('microsecond', p.start_at, m.deadline) / 60000000.0 AS minutes_to_deadline
FROM master m LEFT JOIN (SELECT plan_id, {START_SQL} AS start_at FROM plans) p ON p.plan_id = m.plan_id
""")

MIN_VEHICLES_BODY = """
SELECT plan_id, CAST(count(*) AS BIGINT) AS orders, sum(weight_kg) AS total_kg,
       CAST(greatest(ceil(sum(weight_kg) / (SELECT max(capacity_kg) FROM vehicle_types)),
                     ceil(count(*) / 20.0), 1) AS BIGINT) AS min_vehicles
FROM master GROUP BY plan_id
"""

MIN_VEHICLES_SQL = with_master(MIN_VEHICLES_BODY)

EXPIRED_AT_DEPARTURE_SQL = with_master(f"""
SELECT m.plan_id, CAST(count(*) AS BIGINT) AS orders,
       CASE WHEN max(p.plan_id) IS NULL THEN NULL
            ELSE CAST(count(*) FILTER (WHERE m.deadline IS NOT NULL AND m.deadline < p.start_at) AS BIGINT) END
         AS expired_orders,
       CAST(count(*) FILTER (WHERE m.deadline IS NULL) AS BIGINT) AS no_deadline_orders
FROM master m LEFT JOIN (SELECT plan_id, {START_SQL} AS start_at FROM plans) p ON p.plan_id = m.plan_id
GROUP BY m.plan_id
""")

CROWDED_POINTS_SQL = with_master("""
SELECT plan_id, lat, lon, CAST(count(*) AS BIGINT) AS orders, sum(weight_kg) AS total_kg
FROM master WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY plan_id, lat, lon HAVING count(*) > 20
""")

PLAN_POINTS_SQL = with_master("""
, pts AS (
  SELECT plan_id, lat, lon, count(*) AS n FROM master
  WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY plan_id, lat, lon
)
SELECT plan_id, CAST(sum(n) AS BIGINT) AS located_orders, CAST(count(*) AS BIGINT) AS points,
       CAST(max(n) AS BIGINT) AS max_orders_at_point, max(n) > 20 AS over_stop_limit
FROM pts GROUP BY plan_id
""")

DEPOT_DISPATCH_SUMMARY_SQL = with_master(f"""
, mv AS ({MIN_VEHICLES_BODY})
SELECT p.depot_code, CAST(p.departure AS DATE) AS departure_day, CAST(count(*) AS BIGINT) AS plans,
       CAST(sum(mv.orders) AS BIGINT) AS orders, sum(mv.total_kg) AS total_kg,
       CAST(sum(mv.min_vehicles) AS BIGINT) AS min_vehicles
FROM mv JOIN plans p ON p.plan_id = mv.plan_id
GROUP BY p.depot_code, CAST(p.departure AS DATE)
""")

FLEET_SHORTFALL_SQL = with_master(f"""
, mv AS ({MIN_VEHICLES_BODY}),
fc AS (
  SELECT f.plan_id, sum(f.n_vehicles) AS fv, sum(f.n_vehicles * v.capacity_kg) AS fcap
  FROM fleets f JOIN vehicle_types v ON v.vehicle_type_id = f.vehicle_type_id GROUP BY f.plan_id
)
SELECT mv.plan_id, mv.total_kg, mv.min_vehicles, CAST(coalesce(fc.fv, 0) AS BIGINT) AS fleet_vehicles,
       CAST(coalesce(fc.fcap, 0) AS DOUBLE) AS fleet_capacity_kg,
       coalesce(fc.fv, 0) < mv.min_vehicles OR coalesce(fc.fcap, 0) < mv.total_kg AS short
FROM mv LEFT JOIN fc ON fc.plan_id = mv.plan_id
""")

ORDER_BOOK_QUALITY_SQL = """
SELECT 'orphan_lines' AS check_name,
       (SELECT count(*) FROM order_lines l WHERE NOT EXISTS (SELECT 1 FROM delivery_orders o WHERE o.order_id = l.order_id)) AS rows
UNION ALL SELECT 'unknown_product_lines',
       (SELECT count(*) FROM order_lines l WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id))
UNION ALL SELECT 'null_quantity_lines', (SELECT count(*) FROM order_lines WHERE quantity IS NULL)
UNION ALL SELECT 'repeated_line_rows',
       (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines))
UNION ALL SELECT 'orders_without_lines',
       (SELECT count(*) FROM delivery_orders o WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id))
UNION ALL SELECT 'orders_null_destination', (SELECT count(*) FROM delivery_orders WHERE destination_id IS NULL)
UNION ALL SELECT 'orders_unknown_destination',
       (SELECT count(*) FROM delivery_orders o WHERE destination_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM destinations d WHERE d.destination_id = o.destination_id))
UNION ALL SELECT 'orders_null_date', (SELECT count(*) FROM delivery_orders WHERE order_date IS NULL)
"""

DEDUPE_ORDER_LINES_SQL = "SELECT DISTINCT line_id, order_id, product_id, quantity, ingested_at FROM order_lines"

QUARANTINE_BAD_LINES_SQL = """
SELECT * FROM (
  SELECT l.*, CASE
      WHEN NOT EXISTS (SELECT 1 FROM delivery_orders o WHERE o.order_id = l.order_id) THEN 'orphan_order'
      WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) THEN 'unknown_product'
      WHEN l.quantity IS NULL THEN 'null_quantity' END AS reason
  FROM (SELECT DISTINCT line_id, order_id, product_id, quantity, ingested_at FROM order_lines) l
) WHERE reason IS NOT NULL
"""

UNMATCHED_GEO_KEYS_SQL = f"""
SELECT g.province_id, {province_key_sql('g.province_id')} AS province_key, g.province_name, g.lat, g.lon
FROM province_geo g
WHERE {province_key_sql('g.province_id')} IS NULL
   OR {province_key_sql('g.province_id')} NOT IN
      (SELECT {province_key_sql('province_id')} FROM provinces WHERE province_id IS NOT NULL)
"""

LATE_ARRIVALS_SQL = f"""
WITH p AS (SELECT plan_id, {START_SQL} AS start_at FROM plans),
o AS (SELECT d.order_id, d.plan_id, d.ingested_at, p.start_at FROM delivery_orders d JOIN p ON p.plan_id = d.plan_id),
ll AS (
  SELECT o.plan_id, count(*) AS late_line_rows, count(DISTINCT l.order_id) AS orders_with_late_lines
  FROM order_lines l JOIN o ON o.order_id = l.order_id WHERE l.ingested_at > o.start_at GROUP BY o.plan_id
)
SELECT o.plan_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE o.ingested_at > o.start_at) AS BIGINT) AS late_orders,
       CAST(coalesce(max(ll.late_line_rows), 0) AS BIGINT) AS late_line_rows,
       CAST(coalesce(max(ll.orders_with_late_lines), 0) AS BIGINT) AS orders_with_late_lines
FROM o LEFT JOIN ll ON ll.plan_id = o.plan_id
GROUP BY o.plan_id
"""
