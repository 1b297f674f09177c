"""Reference SQL (DuckDB dialect) for the master table and its direct reports.

Each constant is a complete query over the raw order-book tables, registered
as views under their table names; the tests compare the Spark operators
against them.
"""

from __future__ import annotations


def province_key_sql(col: str) -> str:
    """The province-key normalisation: strip a trailing '.0', left-pad to 2 without truncating."""
    s = f"regexp_replace({col}, '\\.0$', '')"
    return f"(CASE WHEN {col} IS NULL THEN NULL ELSE lpad({s}, CAST(greatest(length({s}), 2) AS INTEGER), '0') END)"


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str, radius: float = 6371.0) -> str:
    h = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) * "
        f"pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    return f"(2 * {radius} * asin(sqrt(CASE WHEN {h} > 1 THEN 1 ELSE {h} END)))"


BUILD_MASTER_SQL = f"""
WITH geo AS (
  SELECT {province_key_sql('g.province_id')} AS gkey, g.lat, g.lon FROM province_geo g
),
rolled AS (
  SELECT l.order_id,
         coalesce(sum(CAST(l.quantity AS DOUBLE) * p.unit_weight_kg), 0.0) AS weight_kg,
         min(p.shelf_life_days) AS shelf_life_days,
         max(p.production_days) AS production_days
  FROM order_lines l LEFT JOIN products p ON p.product_id = l.product_id
  GROUP BY l.order_id
),
o AS (
  SELECT d.plan_id, d.order_id, d.order_date, d.destination_id, r.weight_kg,
         r.production_days, r.shelf_life_days,
         d.order_date + CAST(coalesce(r.production_days, 0) + 1 + coalesce(r.shelf_life_days, 1) AS INTEGER)
                        * INTERVAL 1 DAY AS deadline,
         t.destination_name, t.listed_km, t.gps_text, t.province_id,
         {province_key_sql('t.province_id')} AS province_key
  FROM delivery_orders d
  JOIN rolled r ON r.order_id = d.order_id
  LEFT JOIN destinations t ON t.destination_id = d.destination_id
)
SELECT o.plan_id, o.order_id, o.order_date, o.destination_id, o.weight_kg, o.production_days,
       o.shelf_life_days, o.deadline, o.destination_name, o.listed_km, o.gps_text, o.province_id,
       o.province_key, geo.lat, geo.lon
FROM o LEFT JOIN geo ON geo.gkey = o.province_key
"""


def with_master(body: str) -> str:
    """``body`` preceded by the master table as CTE ``master``."""
    return f"WITH master AS ({BUILD_MASTER_SQL})\n{body}"


PROVINCE_NAMES_SQL = f"SELECT {province_key_sql('province_id')} AS pkey, province_name FROM provinces"

BUILD_MASTER_GEOCODED_SQL = with_master(f"""
, named AS (
  SELECT m.*, pn.province_name FROM master m
  LEFT JOIN ({PROVINCE_NAMES_SQL}) pn ON pn.pkey = m.province_key
), gaz AS (
  SELECT place_name, min(lat) AS g_lat, min(lon) AS g_lon FROM gazetteer WHERE country = 'ESP' GROUP BY place_name
)
SELECT n.plan_id, n.order_id, n.order_date, n.destination_id, n.weight_kg, n.production_days,
       n.shelf_life_days, n.deadline, n.destination_name, n.listed_km, n.gps_text, n.province_id,
       n.province_key, n.province_name,
       CASE WHEN n.lat IS NULL AND g.g_lat IS NOT NULL THEN g.g_lat ELSE n.lat END AS lat,
       CASE WHEN n.lat IS NULL AND g.g_lat IS NOT NULL THEN g.g_lon ELSE n.lon END AS lon
FROM named n LEFT JOIN gaz g ON g.place_name = n.province_name
""")

UNLOCATED_ORDERS_SQL = with_master("""
SELECT order_id, plan_id, destination_id, province_id, province_key FROM master WHERE lat IS NULL
""")

UNRESOLVED_PROVINCES_SQL = with_master(f"""
SELECT pn.province_name, CAST(count(*) AS BIGINT) AS orders
FROM master m JOIN ({PROVINCE_NAMES_SQL}) pn ON pn.pkey = m.province_key
WHERE m.lat IS NULL AND pn.province_name IS NOT NULL
GROUP BY pn.province_name
""")
