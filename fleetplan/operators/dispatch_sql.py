"""Reference SQL (DuckDB dialect) for sector zoning, costing, loading, routing and reports.

The chain of common table expressions below restates each planning rule
row by row: admission and sequencing are recursive CTEs that walk one order
or one stop at a time, the way the rules are written, so they check the
array folds of the Spark operators.
"""

from __future__ import annotations

from fleetplan.operators.master_sql import BUILD_MASTER_SQL, haversine_sql

START_SQL = "(CAST(CAST(departure AS DATE) AS TIMESTAMP) + INTERVAL 8 HOUR)"

_COST_R = 6371.009

CHAIN = f"""
WITH RECURSIVE master AS ({BUILD_MASTER_SQL}),
zoned AS (
  SELECT m.*, CAST(1 + floor(((degrees(atan2(m.lon - p.hub_lon, m.lat - p.hub_lat)) + 360) % 360) / 45) AS INTEGER)
           AS zone_id
  FROM master m JOIN plans p ON p.plan_id = m.plan_id
  WHERE m.lat IS NOT NULL AND m.lon IS NOT NULL
),
profile AS (
  SELECT plan_id, zone_id, sum(weight_kg) AS weight_kg, CAST(count(*) AS BIGINT) AS stops,
         avg(lat) AS centre_lat, avg(lon) AS centre_lon
  FROM zoned GROUP BY plan_id, zone_id
),
fitted AS (
  SELECT pr.plan_id, pr.zone_id, pr.weight_kg,
         (SELECT v.vehicle_type_id FROM vehicle_types v WHERE v.capacity_kg >= pr.weight_kg
          ORDER BY v.capacity_kg, v.vehicle_type_id LIMIT 1) AS vehicle_type_id,
         (SELECT v.capacity_kg FROM vehicle_types v WHERE v.capacity_kg >= pr.weight_kg
          ORDER BY v.capacity_kg, v.vehicle_type_id LIMIT 1) AS capacity_kg
  FROM profile pr
),
spread AS (
  SELECT z.plan_id, z.zone_id,
         sum({haversine_sql('z.lat', 'z.lon', 'pr.centre_lat', 'pr.centre_lon', _COST_R)}) AS spread_km
  FROM zoned z JOIN profile pr ON pr.plan_id = z.plan_id AND pr.zone_id = z.zone_id
  GROUP BY z.plan_id, z.zone_id
),
trip AS (
  SELECT pr.plan_id, pr.zone_id, f.vehicle_type_id,
         2 * {haversine_sql('p.hub_lat', 'p.hub_lon', 'pr.centre_lat', 'pr.centre_lon', _COST_R)}
           + 0.8 * coalesce(s.spread_km, 0) AS km,
         v.fixed_cost_eur, v.cost_per_km_eur
  FROM profile pr
  JOIN fitted f ON f.plan_id = pr.plan_id AND f.zone_id = pr.zone_id AND f.vehicle_type_id IS NOT NULL
  JOIN plans p ON p.plan_id = pr.plan_id
  LEFT JOIN vehicle_types v ON v.vehicle_type_id = f.vehicle_type_id
  LEFT JOIN spread s ON s.plan_id = pr.plan_id AND s.zone_id = pr.zone_id
),
costs AS (
  SELECT plan_id, zone_id, vehicle_type_id, km, fixed_cost_eur + km * cost_per_km_eur AS cost_eur FROM trip
),
score AS (
  SELECT pr.plan_id, CAST(count(*) AS BIGINT) AS zones, CAST(sum(pr.stops) AS BIGINT) AS orders,
         bool_and(pr.stops <= 20 AND f.vehicle_type_id IS NOT NULL) AS feasible,
         CASE WHEN bool_and(pr.stops <= 20 AND f.vehicle_type_id IS NOT NULL) THEN sum(c.cost_eur) END AS cost_eur
  FROM profile pr
  LEFT JOIN fitted f ON f.plan_id = pr.plan_id AND f.zone_id = pr.zone_id
  LEFT JOIN costs c ON c.plan_id = pr.plan_id AND c.zone_id = pr.zone_id
  GROUP BY pr.plan_id
),
units AS (
  SELECT f.plan_id, f.vehicle_type_id, v.type_name, v.capacity_kg, v.speed_kmh,
         unnest(generate_series(1, CAST(f.n_vehicles AS BIGINT))) AS i
  FROM fleets f JOIN vehicle_types v ON v.vehicle_type_id = f.vehicle_type_id
  WHERE f.n_vehicles > 0
),
vehicles AS (
  SELECT plan_id,
         CAST(row_number() OVER (PARTITION BY plan_id ORDER BY capacity_kg DESC, vehicle_type_id, i) AS INTEGER)
           AS vehicle_rank,
         vehicle_type_id, type_name, capacity_kg, speed_kmh
  FROM units
),
rz AS (
  SELECT plan_id, zone_id, weight_kg, stops,
         CAST(row_number() OVER (PARTITION BY plan_id ORDER BY weight_kg DESC, zone_id) AS INTEGER) AS zone_rank
  FROM profile
),
mv AS (
  SELECT rz.plan_id, rz.zone_id, rz.zone_rank,
         CASE WHEN v.vehicle_type_id IS NOT NULL THEN rz.zone_rank END AS route_id,
         v.vehicle_type_id, v.capacity_kg
  FROM rz LEFT JOIN vehicles v ON v.plan_id = rz.plan_id AND v.vehicle_rank = rz.zone_rank
),
ro0 AS (
  SELECT z.plan_id, z.zone_id, z.order_id, z.weight_kg,
         round(sqrt(pow(z.lat - pr.centre_lat, 2) + pow(z.lon - pr.centre_lon, 2)), 9) AS distance_deg
  FROM zoned z JOIN profile pr ON pr.plan_id = z.plan_id AND pr.zone_id = z.zone_id
),
ro AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY plan_id, zone_id ORDER BY distance_deg, order_id) AS INTEGER)
              AS order_rank
  FROM ro0
),
cand AS (
  SELECT ro.plan_id, mv.route_id, ro.order_id, ro.order_rank, ro.weight_kg, mv.capacity_kg
  FROM ro JOIN mv ON mv.plan_id = ro.plan_id AND mv.zone_id = ro.zone_id WHERE mv.route_id IS NOT NULL
),
walk AS (
  SELECT plan_id, route_id, order_id, order_rank, weight_kg,
         CASE WHEN 0.0 + weight_kg <= capacity_kg THEN 'accepted' ELSE 'rejected_weight' END AS outcome,
         CASE WHEN 0.0 + weight_kg <= capacity_kg THEN 1 END AS stop_no,
         CASE WHEN 0.0 + weight_kg <= capacity_kg THEN 0.0 + weight_kg ELSE CAST(0 AS DOUBLE) END AS load_kg,
         CASE WHEN 0.0 + weight_kg <= capacity_kg THEN 1 ELSE 0 END AS n_stops
  FROM cand WHERE order_rank = 1
  UNION ALL
  SELECT c.plan_id, c.route_id, c.order_id, c.order_rank, c.weight_kg,
         CASE WHEN w.n_stops >= 20 THEN 'rejected_stops'
              WHEN w.load_kg + c.weight_kg <= c.capacity_kg THEN 'accepted' ELSE 'rejected_weight' END,
         CASE WHEN w.n_stops < 20 AND w.load_kg + c.weight_kg <= c.capacity_kg THEN w.n_stops + 1 END,
         CASE WHEN w.n_stops < 20 AND w.load_kg + c.weight_kg <= c.capacity_kg THEN w.load_kg + c.weight_kg
              ELSE w.load_kg END,
         CASE WHEN w.n_stops < 20 AND w.load_kg + c.weight_kg <= c.capacity_kg THEN w.n_stops + 1 ELSE w.n_stops END
  FROM walk w JOIN cand c ON c.plan_id = w.plan_id AND c.route_id = w.route_id AND c.order_rank = w.order_rank + 1
),
adm AS (
  SELECT plan_id, CAST(route_id AS INTEGER) AS route_id, order_id, order_rank, weight_kg, outcome,
         CAST(stop_no AS INTEGER) AS stop_no, load_kg
  FROM walk
),
mtd AS (
  SELECT m.order_id, date_diff('microsecond', {START_SQL}, m.deadline) / 60000000.0 AS minutes_to_deadline
  FROM master m JOIN plans p ON p.plan_id = m.plan_id
),
rs AS (
  SELECT a.plan_id, a.route_id, a.order_id, a.stop_no, m.lat, m.lon, m.weight_kg, t.minutes_to_deadline,
         v.speed_kmh
  FROM adm a
  JOIN master m ON m.order_id = a.order_id
  LEFT JOIN mtd t ON t.order_id = a.order_id
  JOIN mv ON mv.plan_id = a.plan_id AND mv.route_id = a.route_id
  LEFT JOIN vehicle_types v ON v.vehicle_type_id = mv.vehicle_type_id
  WHERE a.outcome = 'accepted'
),
seq AS (
  SELECT plan_id, route_id, 0 AS step, stop_no, lat, lon, CAST(0 AS DOUBLE) AS driving,
         CAST(0 AS DOUBLE) AS elapsed, [stop_no] AS seen, CAST(0 AS DOUBLE) AS km
  FROM rs WHERE stop_no = 1
  UNION ALL
  SELECT plan_id, route_id, step, stop_no, lat, lon, driving, elapsed, seen, km FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_id, route_id ORDER BY round(km, 9), stop_no) AS rn FROM (
      SELECT plan_id, route_id, step, stop_no, lat, lon,
             CASE WHEN drv > 480 THEN t ELSE drv END AS driving,
             prev_el + t + 10 + CASE WHEN drv > 480 THEN 720 ELSE 0 END AS elapsed,
             seen, km, mtd
      FROM (
        SELECT s.plan_id, s.route_id, s.step + 1 AS step, c.stop_no, c.lat, c.lon, s.elapsed AS prev_el,
               list_append(s.seen, c.stop_no) AS seen, c.minutes_to_deadline AS mtd,
               {haversine_sql('s.lat', 's.lon', 'c.lat', 'c.lon')} AS km,
               CASE WHEN c.speed_kmh > 0 THEN {haversine_sql('s.lat', 's.lon', 'c.lat', 'c.lon')} / (c.speed_kmh / 60.0)
                    ELSE 0.0 END AS t,
               s.driving + CASE WHEN c.speed_kmh > 0
                    THEN {haversine_sql('s.lat', 's.lon', 'c.lat', 'c.lon')} / (c.speed_kmh / 60.0) ELSE 0.0 END AS drv
        FROM seq s JOIN rs c ON c.plan_id = s.plan_id AND c.route_id = s.route_id
        WHERE NOT list_contains(s.seen, c.stop_no)
      )
    ) WHERE mtd IS NULL OR elapsed <= mtd
  ) WHERE rn = 1
),
sequence AS (
  SELECT s.plan_id, s.route_id, CAST(s.step AS INTEGER) AS stop_seq, r.order_id, false AS is_return,
         s.km AS km_from_prev, s.elapsed AS elapsed_min
  FROM seq s JOIN rs r ON r.plan_id = s.plan_id AND r.route_id = s.route_id AND r.stop_no = s.stop_no
  UNION ALL
  SELECT s.plan_id, s.route_id, CAST(max(s.step) + 1 AS INTEGER), any_value(r.order_id), true,
         CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
  FROM seq s JOIN rs r ON r.plan_id = s.plan_id AND r.route_id = s.route_id AND r.stop_no = 1
  GROUP BY s.plan_id, s.route_id
),
backlog AS (
  SELECT r.plan_id, r.route_id, r.order_id, r.weight_kg, r.minutes_to_deadline FROM rs r
  WHERE NOT EXISTS (SELECT 1 FROM sequence q WHERE NOT q.is_return AND q.plan_id = r.plan_id
                    AND q.route_id = r.route_id AND q.order_id = r.order_id)
),
acc AS (
  SELECT a.plan_id, a.route_id, a.order_id, a.weight_kg, m.lat, m.lon
  FROM adm a JOIN master m ON m.order_id = a.order_id WHERE a.outcome = 'accepted'
),
acc_c AS (
  SELECT plan_id, route_id, sum(weight_kg) AS load_kg, CAST(count(*) AS BIGINT) AS stops,
         avg(lat) AS c_lat, avg(lon) AS c_lon
  FROM acc GROUP BY plan_id, route_id
),
acc_s AS (
  SELECT a.plan_id, a.route_id, sum({haversine_sql('a.lat', 'a.lon', 'c.c_lat', 'c.c_lon', _COST_R)}) AS spread_km
  FROM acc a JOIN acc_c c ON c.plan_id = a.plan_id AND c.route_id = a.route_id
  GROUP BY a.plan_id, a.route_id
),
loads AS (
  SELECT c.plan_id, c.route_id, mv.vehicle_type_id, v.type_name, c.load_kg, c.stops, v.capacity_kg,
         100.0 * c.load_kg / v.capacity_kg AS occupancy_pct,
         2 * {haversine_sql('p.hub_lat', 'p.hub_lon', 'c.c_lat', 'c.c_lon', _COST_R)} + 0.8 * s.spread_km AS km,
         v.fixed_cost_eur + (2 * {haversine_sql('p.hub_lat', 'p.hub_lon', 'c.c_lat', 'c.c_lon', _COST_R)}
           + 0.8 * s.spread_km) * v.cost_per_km_eur AS cost_eur
  FROM acc_c c
  JOIN acc_s s ON s.plan_id = c.plan_id AND s.route_id = c.route_id
  JOIN mv ON mv.plan_id = c.plan_id AND mv.route_id = c.route_id
  LEFT JOIN vehicle_types v ON v.vehicle_type_id = mv.vehicle_type_id
  LEFT JOIN plans p ON p.plan_id = c.plan_id
),
outcomes AS (
  SELECT m.plan_id, m.order_id,
         CASE WHEN p.plan_id IS NULL THEN 'no_plan'
              WHEN m.lat IS NULL OR m.lon IS NULL THEN 'unlocated'
              WHEN mv.route_id IS NULL THEN 'no_vehicle'
              ELSE a.outcome END AS outcome,
         z.zone_id, CAST(mv.route_id AS INTEGER) AS route_id,
         CASE WHEN mv.route_id IS NOT NULL THEN mv.vehicle_type_id END AS vehicle_type_id,
         m.weight_kg
  FROM master m
  LEFT JOIN plans p ON p.plan_id = m.plan_id
  LEFT JOIN zoned z ON z.order_id = m.order_id
  LEFT JOIN mv ON mv.plan_id = z.plan_id AND mv.zone_id = z.zone_id
  LEFT JOIN adm a ON a.order_id = m.order_id
),
classes AS (
  SELECT mv.plan_id, mv.route_id, mv.vehicle_type_id, v.type_name
  FROM mv LEFT JOIN vehicle_types v ON v.vehicle_type_id = mv.vehicle_type_id WHERE mv.route_id IS NOT NULL
),
progress AS (
  SELECT q.plan_id, q.route_id, CAST(g.step AS INTEGER) AS step, q.stop_seq, q.order_id, q.is_return
  FROM sequence q
  JOIN (SELECT plan_id, route_id, max(stop_seq) AS last FROM sequence GROUP BY plan_id, route_id) l
    ON l.plan_id = q.plan_id AND l.route_id = q.route_id
  CROSS JOIN LATERAL (SELECT unnest(generate_series(q.stop_seq, l.last)) AS step) g
)
"""


def chain(body: str) -> str:
    return CHAIN + body


ZONE_PROFILE_SQL = chain("SELECT * FROM profile")
FIT_VEHICLE_SQL = chain("SELECT * FROM fitted")
TRIP_COST_SQL = chain("SELECT plan_id, zone_id, vehicle_type_id, km, cost_eur FROM costs")
SCORE_ZONING_SQL = chain("SELECT * FROM score")
FLEET_MIX_SQL = chain("""
SELECT f.plan_id, f.vehicle_type_id, CAST(count(*) AS BIGINT) AS n_vehicles
FROM fitted f JOIN score s ON s.plan_id = f.plan_id AND s.feasible
GROUP BY f.plan_id, f.vehicle_type_id
""")
RANK_VEHICLES_SQL = chain("SELECT * FROM vehicles")
RANK_ZONES_SQL = chain("SELECT * FROM rz")
MATCH_VEHICLES_SQL = chain("SELECT * FROM mv")
RANK_ORDERS_SQL = chain("SELECT plan_id, zone_id, order_id, weight_kg, distance_deg, order_rank FROM ro")
ADMIT_ORDERS_SQL = chain("SELECT * FROM adm")
ROUTE_LOADS_SQL = chain("SELECT * FROM loads")
ORDER_OUTCOMES_SQL = chain("SELECT * FROM outcomes")
PLAN_STATUS_SQL = chain("""
SELECT o.plan_id,
       CASE WHEN max(p.plan_id) IS NULL THEN 'no_plan'
            WHEN NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.plan_id = o.plan_id) THEN 'no_vehicle'
            WHEN count(*) FILTER (WHERE o.outcome = 'unlocated') = count(*) THEN 'no_orders_located'
            ELSE 'planned' END AS status,
       CAST(count(*) FILTER (WHERE o.outcome = 'accepted') AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE o.outcome = 'rejected_stops') AS BIGINT) AS rejected_stops,
       CAST(count(*) FILTER (WHERE o.outcome = 'rejected_weight') AS BIGINT) AS rejected_weight,
       CAST(count(*) FILTER (WHERE o.outcome = 'no_vehicle') AS BIGINT) AS no_vehicle,
       CAST(count(*) FILTER (WHERE o.outcome = 'unlocated') AS BIGINT) AS unlocated
FROM outcomes o LEFT JOIN plans p ON p.plan_id = o.plan_id
GROUP BY o.plan_id
""")
SEQUENCE_STOPS_SQL = chain("SELECT * FROM sequence")
TIME_BACKLOG_SQL = chain("SELECT * FROM backlog")
SERVICE_LEVEL_SQL = chain("""
SELECT o.plan_id, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE o.outcome = 'accepted' AND b.order_id IS NULL) AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE o.outcome = 'accepted' AND b.order_id IS NOT NULL) AS BIGINT) AS time_backlog,
       CAST(count(*) FILTER (WHERE o.outcome IN ('rejected_stops', 'rejected_weight', 'no_vehicle')) AS BIGINT)
         AS capacity_backlog,
       CAST(count(*) FILTER (WHERE o.outcome IN ('unlocated', 'no_plan')) AS BIGINT) AS unlocated,
       100.0 * count(*) FILTER (WHERE o.outcome = 'accepted' AND b.order_id IS NULL) / count(*) AS delivered_pct
FROM outcomes o LEFT JOIN backlog b ON b.order_id = o.order_id
GROUP BY o.plan_id
""")
PLAN_KPIS_SQL = chain("""
SELECT l.plan_id, l.total_cost_eur, CAST(coalesce(a.n, 0) AS BIGINT) AS accepted_orders, l.routes,
       CASE WHEN l.total_cost_eur < 2500 THEN 'high' ELSE 'standard' END AS efficiency
FROM (SELECT plan_id, sum(cost_eur) AS total_cost_eur, CAST(count(*) AS BIGINT) AS routes FROM loads GROUP BY plan_id) l
LEFT JOIN (SELECT plan_id, count(*) AS n FROM adm WHERE outcome = 'accepted' GROUP BY plan_id) a
  ON a.plan_id = l.plan_id
""")
COMPARE_FLEETS_SQL = chain("""
, k AS (SELECT plan_id, sum(cost_eur) AS total FROM loads GROUP BY plan_id),
r AS (SELECT plan_id, count(*) FILTER (WHERE outcome IN ('rejected_stops', 'rejected_weight', 'no_vehicle')) AS n
      FROM outcomes GROUP BY plan_id)
SELECT s.plan_id, coalesce(k.total, 0.0) AS user_cost_eur, s.cost_eur AS ideal_cost_eur,
       coalesce(k.total, 0.0) - s.cost_eur AS saving_eur, CAST(coalesce(r.n, 0) AS BIGINT) AS rejected,
       CASE WHEN coalesce(r.n, 0) > 0 THEN 'not_viable'
            WHEN coalesce(k.total, 0.0) - s.cost_eur > 50 THEN 'wasteful' ELSE 'efficient' END AS verdict
FROM score s LEFT JOIN k ON k.plan_id = s.plan_id LEFT JOIN r ON r.plan_id = s.plan_id
WHERE s.feasible
""")
DEPOT_COST_SUMMARY_SQL = chain("""
SELECT p.depot_code, CAST(p.departure AS DATE) AS departure_day, CAST(count(*) AS BIGINT) AS routes,
       CAST(sum(l.stops) AS BIGINT) AS accepted_orders, sum(l.load_kg) AS load_kg, sum(l.cost_eur) AS cost_eur
FROM loads l JOIN plans p ON p.plan_id = l.plan_id
GROUP BY p.depot_code, CAST(p.departure AS DATE)
""")
LEG_MATRIX_SQL = chain(f"""
SELECT a.plan_id, a.route_id, a.order_id AS from_order_id, b.order_id AS to_order_id,
       {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS km,
       CASE WHEN a.speed_kmh > 0 THEN {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon')} / (a.speed_kmh / 60.0)
            ELSE 0.0 END AS minutes
FROM rs a JOIN rs b ON b.plan_id = a.plan_id AND b.route_id = a.route_id
""")
STOP_TIMELINE_SQL = chain(f"""
, tl AS (
  SELECT plan_id, route_id, stop_no, order_id, lat, lon, CAST(0 AS DOUBLE) AS leg_min,
         CAST(0 AS DOUBLE) AS driving_min, CAST(0 AS DOUBLE) AS elapsed_min,
         false AS rested, minutes_to_deadline
  FROM rs WHERE stop_no = 1
  UNION ALL
  SELECT plan_id, route_id, stop_no, order_id, lat, lon, leg,
         CASE WHEN drv > 480 THEN leg ELSE drv END,
         prev_el + leg + 10 + CASE WHEN drv > 480 THEN 720 ELSE 0 END,
         drv > 480, minutes_to_deadline
  FROM (
    SELECT c.plan_id, c.route_id, c.stop_no, c.order_id, c.lat, c.lon, c.minutes_to_deadline, t.elapsed_min AS prev_el,
           CASE WHEN c.speed_kmh > 0 THEN {haversine_sql('t.lat', 't.lon', 'c.lat', 'c.lon')} / (c.speed_kmh / 60.0)
                ELSE 0.0 END AS leg,
           t.driving_min + CASE WHEN c.speed_kmh > 0
                THEN {haversine_sql('t.lat', 't.lon', 'c.lat', 'c.lon')} / (c.speed_kmh / 60.0) ELSE 0.0 END AS drv
    FROM tl t JOIN rs c ON c.plan_id = t.plan_id AND c.route_id = t.route_id AND c.stop_no = t.stop_no + 1
  )
)
SELECT plan_id, route_id, stop_no, order_id, leg_min, driving_min, elapsed_min, rested,
       minutes_to_deadline - elapsed_min AS slack_min
FROM tl
""")
ROUTE_MANIFEST_SQL = chain("""
SELECT q.plan_id, q.route_id, q.stop_seq, q.order_id, q.is_return, m.weight_kg, m.deadline, m.destination_name,
       m.lat, m.lon, v.vehicle_type_id, v.type_name, v.capacity_kg, v.speed_kmh
FROM sequence q
LEFT JOIN master m ON m.order_id = q.order_id
JOIN mv ON mv.plan_id = q.plan_id AND mv.route_id = q.route_id
LEFT JOIN vehicle_types v ON v.vehicle_type_id =
  CASE WHEN EXISTS (SELECT 1 FROM vehicle_types k WHERE k.vehicle_type_id = mv.vehicle_type_id)
       THEN mv.vehicle_type_id ELSE 1 END
""")
ROUTE_PROGRESS_SQL = chain("SELECT * FROM progress")
ALIGN_PROGRESS_SQL = chain("""
, last AS (SELECT plan_id, route_id, max(step) AS last_step FROM progress GROUP BY plan_id, route_id),
top AS (SELECT plan_id, max(last_step) AS max_step FROM last GROUP BY plan_id),
steps AS (
  SELECT l.plan_id, l.route_id, l.last_step, unnest(generate_series(0, t.max_step)) AS t
  FROM last l JOIN top t ON t.plan_id = l.plan_id
)
SELECT s.plan_id, s.route_id, CAST(s.t AS INTEGER) AS step, g.stop_seq, g.order_id, g.is_return, m.lat, m.lon,
       c.type_name || ' #' || CAST(s.route_id AS VARCHAR) AS label
FROM steps s
JOIN progress g ON g.plan_id = s.plan_id AND g.route_id = s.route_id AND g.step = least(s.t, s.last_step)
LEFT JOIN master m ON m.order_id = g.order_id
LEFT JOIN classes c ON c.plan_id = s.plan_id AND c.route_id = s.route_id
""")
ZONE_POINTS_SQL = chain("""
SELECT q.plan_id, q.route_id, q.stop_seq, q.order_id, m.lat, m.lon, m.destination_name,
       'C' || CAST(q.route_id AS VARCHAR) || ' (' || c.type_name || ')' AS label
FROM sequence q LEFT JOIN master m ON m.order_id = q.order_id
LEFT JOIN classes c ON c.plan_id = q.plan_id AND c.route_id = q.route_id
""")
ROUTE_WAYPOINTS_SQL = chain("""
SELECT q.plan_id, q.route_id, CAST(count(*) + 2 AS INTEGER) AS points,
       printf('%.6f,%.6f', any_value(p.hub_lon), any_value(p.hub_lat)) || ';' ||
       string_agg(printf('%.6f,%.6f', m.lon, m.lat), ';' ORDER BY q.stop_seq) || ';' ||
       printf('%.6f,%.6f', any_value(p.hub_lon), any_value(p.hub_lat)) AS path_text
FROM sequence q LEFT JOIN master m ON m.order_id = q.order_id LEFT JOIN plans p ON p.plan_id = q.plan_id
GROUP BY q.plan_id, q.route_id
""")
PLAN_WITH_SECTOR_ZONES_SQL = chain("""
SELECT o.plan_id, o.order_id,
       CASE WHEN o.outcome = 'accepted' AND q.stop_seq IS NULL THEN 'time_backlog' ELSE o.outcome END AS outcome,
       o.zone_id, o.route_id, o.vehicle_type_id, q.stop_seq, q.elapsed_min
FROM outcomes o
LEFT JOIN sequence q ON NOT q.is_return AND q.plan_id = o.plan_id AND q.route_id = o.route_id
  AND q.order_id = o.order_id
""")
