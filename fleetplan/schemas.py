"""Declared schemas of the order-book tables and of the master table.

Readers bind columns by name and cast to these types, so a source with its
columns in another order, or with codes such as ``09`` written as text, reads
back the same.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "delivery_orders": _schema(
        ("order_id", L), ("plan_id", L), ("order_date", TS), ("customer_id", L),
        ("destination_id", L), ("ingested_at", TS),
    ),
    "order_lines": _schema(
        ("line_id", L), ("order_id", L), ("product_id", L), ("quantity", L), ("ingested_at", TS),
    ),
    "products": _schema(
        ("product_id", L), ("name", S), ("price", T.DecimalType(12, 2)), ("production_days", I),
        ("shelf_life_days", I), ("unit_weight_kg", D),
    ),
    "customers": _schema(("customer_id", L), ("name", S), ("email", S), ("registered_on", T.DateType())),
    "destinations": _schema(
        ("destination_id", L), ("destination_name", S), ("listed_km", D), ("gps_text", S),
        ("province_id", S),
    ),
    "provinces": _schema(("province_id", S), ("province_name", S), ("country", S)),
    "province_geo": _schema(
        ("province_id", S), ("province_name", S), ("country", S), ("lat", D), ("lon", D),
    ),
    "gazetteer": _schema(("place_name", S), ("country", S), ("lat", D), ("lon", D)),
    "address_points": _schema(("address_id", L), ("address_text", S), ("lat", D), ("lon", D)),
    "plans": _schema(
        ("plan_id", L), ("depot_code", S), ("plan_kind", S), ("hub_lat", D), ("hub_lon", D),
        ("departure", TS),
    ),
    "fleets": _schema(("plan_id", L), ("vehicle_type_id", L), ("n_vehicles", I)),
    "vehicle_types": _schema(
        ("vehicle_type_id", L), ("type_name", S), ("capacity_kg", D), ("speed_kmh", D),
        ("fixed_cost_eur", D), ("cost_per_km_eur", D),
    ),
}

# Tables an order book must have; the others are optional lookups.
REQUIRED_TABLES = ("delivery_orders", "order_lines", "products", "customers", "destinations")
OPTIONAL_TABLES = ("provinces", "province_geo")
PLANNING_TABLES = ("plans", "fleets", "vehicle_types", "gazetteer")

MASTER_SCHEMA = _schema(
    ("plan_id", L), ("order_id", L), ("order_date", TS), ("destination_id", L),
    ("weight_kg", D), ("production_days", I), ("shelf_life_days", I), ("deadline", TS),
    ("destination_name", S), ("listed_km", D), ("gps_text", S), ("province_id", S),
    ("province_key", S), ("lat", D), ("lon", D),
)

MASTER_COLUMNS = [f.name for f in MASTER_SCHEMA.fields]
