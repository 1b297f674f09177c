"""The master table: one row per order with its weight, point and deadline.

Lines are weighted and rolled up per order *before* the dimension joins, so
the wide joins run on one row per order rather than one per line. Catalogue
tables (products, province coordinates, the gazetteer) are broadcast behind
a size check; destinations grow with the data and are broadcast only while
small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplan.config import GAZETTEER_COUNTRY
from fleetplan.functions.clock import add_days
from fleetplan.functions.joins import small
from fleetplan.functions.keys import normalize_province_key
from fleetplan.schemas import MASTER_COLUMNS
from fleetplan.sources.book import OrderBook


# Exact type for summing line weights: 12 decimals, far beyond any scale.
WEIGHT_SUM_TYPE = "decimal(38,12)"


def exact_sum(weight: str) -> Column:
    """Sum of a weight column that does not depend on how the rows are partitioned."""
    return F.sum(F.col(weight).cast(WEIGHT_SUM_TYPE)).cast("double")


def line_weights(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with ``line_kg = quantity × unit_weight_kg`` and its product's days.

    Unknown products stay, with null weight and days. When the products
    table has no weight column at all, every unit weighs one kilogram.
    """
    cols = ["product_id", "production_days", "shelf_life_days"]
    has_weight = "unit_weight_kg" in products.columns
    if has_weight:
        cols.append("unit_weight_kg")
    joined = lines.select("order_id", "product_id", "quantity").join(
        small(products.select(*cols)), "product_id", "left"
    )
    factor = F.col("unit_weight_kg") if has_weight else F.lit(1.0)
    return joined.withColumn("line_kg", F.col("quantity").cast("double") * factor)


def line_partials(weighted_lines: DataFrame) -> DataFrame:
    """Per order: exact (decimal) sum of known line weights, shortest shelf life, longest production.

    These are mergeable: partials of the same order computed over different
    sets of lines combine with ``merge_partials`` to the result over all lines.
    """
    return weighted_lines.groupBy("order_id").agg(
        F.sum(F.col("line_kg").cast(WEIGHT_SUM_TYPE)).alias("kg"),
        F.min("shelf_life_days").alias("shelf_life_days"),
        F.max("production_days").alias("production_days"),
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine line partials of each order (sum, min and max are associative)."""
    return partials.groupBy("order_id").agg(
        F.sum("kg").alias("kg"), F.min("shelf_life_days").alias("shelf_life_days"),
        F.max("production_days").alias("production_days"),
    )


def finish_partials(partials: DataFrame) -> DataFrame:
    """``weight_kg`` as a double, 0 when no line weight was known."""
    return partials.select(
        "order_id", F.coalesce(F.col("kg").cast("double"), F.lit(0.0)).alias("weight_kg"),
        "shelf_life_days", "production_days",
    )


def rollup_orders(weighted_lines: DataFrame) -> DataFrame:
    """Per order: total weight (0 when no term is known), shortest shelf life, longest production.

    Line weights are summed as decimals, so an order's weight does not depend
    on the order in which its lines are added (partitioning, arrival order).
    """
    return finish_partials(line_partials(weighted_lines))


def with_deadline(orders: DataFrame) -> DataFrame:
    """``deadline = order_date + production + 1 + shelf life`` days (null days count 0 and 1)."""
    days = F.coalesce(F.col("production_days"), F.lit(0)) + 1 + F.coalesce(F.col("shelf_life_days"), F.lit(1))
    return orders.withColumn("deadline", add_days("order_date", days))


def province_points(province_geo: DataFrame | None) -> DataFrame | None:
    """Coordinates keyed by the normalised province code."""
    if province_geo is None:
        return None
    return province_geo.select(
        normalize_province_key("province_id").alias("province_key"), "lat", "lon"
    ).where(F.col("province_key").isNotNull())


def join_coordinates(orders: DataFrame, province_geo: DataFrame | None) -> DataFrame:
    """Attach ``lat``/``lon`` of the order's province; null without a match or a geo table."""
    pts = province_points(province_geo)
    if pts is None:
        return orders.withColumn("lat", F.lit(None).cast("double")).withColumn("lon", F.lit(None).cast("double"))
    return orders.join(small(pts), "province_key", "left")


def build_master(book: OrderBook) -> DataFrame:
    """One row per order that has at least one line, with weight, point and deadline.

    Orphan lines and orders without lines drop out (inner join). Repeated
    line rows all count, as delivered.
    """
    book.require("delivery_orders", "order_lines", "products")
    rolled = rollup_orders(line_weights(book.order_lines, book.products))
    return enrich_orders(book.delivery_orders, rolled, book.destinations, book.province_geo)


def enrich_orders(delivery_orders: DataFrame, rolled: DataFrame, destinations: DataFrame | None,
                  province_geo: DataFrame | None) -> DataFrame:
    """Orders joined to their rolled-up lines, with deadline, destination and coordinates."""
    orders = delivery_orders.select("plan_id", "order_id", "order_date", "destination_id")
    per_order = orders.join(rolled, "order_id", "inner")
    per_order = with_deadline(per_order)
    if destinations is not None:
        dest = destinations.select("destination_id", "destination_name", "listed_km", "gps_text", "province_id")
        per_order = per_order.join(small(dest), "destination_id", "left")
    else:
        for name in ("destination_name", "gps_text", "province_id"):
            per_order = per_order.withColumn(name, F.lit(None).cast("string"))
        per_order = per_order.withColumn("listed_km", F.lit(None).cast("double"))
    per_order = per_order.withColumn("province_key", normalize_province_key("province_id"))
    per_order = join_coordinates(per_order, province_geo)
    return per_order.select(*MASTER_COLUMNS)


def province_names(provinces: DataFrame) -> DataFrame:
    """Province names keyed by the normalised province code."""
    return provinces.select(
        normalize_province_key("province_id").alias("province_key"), "province_name"
    ).where(F.col("province_key").isNotNull())


def fill_coordinates(
    master: DataFrame, provinces: DataFrame | None, gazetteer: DataFrame | None, country: str = GAZETTEER_COUNTRY
) -> DataFrame:
    """Add ``province_name`` and fill missing coordinates from a place-name gazetteer.

    Only rows whose latitude is null change: when their province name equals
    a gazetteer place of ``country`` exactly, both coordinates take that
    place's values. Each distinct missing name is looked up once; the master
    then meets only the names that were found.
    """
    if provinces is None:
        out = master.withColumn("province_name", F.lit(None).cast("string"))
    else:
        out = master.join(small(province_names(provinces)), "province_key", "left")
    if gazetteer is not None:
        places = (
            gazetteer.where(F.col("country") == F.lit(country))
            .groupBy("place_name")
            .agg(F.min_by(F.struct("lat", "lon"), F.struct("lat", "lon")).alias("g"))
            .select(F.col("place_name").alias("province_name"), F.col("g.lat").alias("g_lat"), F.col("g.lon").alias("g_lon"))
        )
        missing = out.where(F.col("lat").isNull()).select("province_name").distinct()
        out = out.join(small(missing.join(small(places), "province_name")), "province_name", "left")
        fill = F.col("lat").isNull() & F.col("g_lat").isNotNull()
        out = out.select(
            *[c for c in out.columns if c not in ("lat", "lon", "g_lat", "g_lon")],
            F.when(fill, F.col("g_lat")).otherwise(F.col("lat")).alias("lat"),
            F.when(fill, F.col("g_lon")).otherwise(F.col("lon")).alias("lon"),
        )
    cols = MASTER_COLUMNS[:-2] + ["province_name", "lat", "lon"]
    return out.select(*cols)


def unlocated_orders(master: DataFrame) -> DataFrame:
    """Master orders without a latitude, with the province code that failed to match."""
    return master.where(F.col("lat").isNull()).select(
        "order_id", "plan_id", "destination_id", "province_id", "province_key"
    )


def unresolved_provinces(master: DataFrame, provinces: DataFrame) -> DataFrame:
    """Distinct province names of unlocated orders, with their order counts: the geocoding list."""
    return (
        master.where(F.col("lat").isNull())
        .select("province_key")
        .join(small(province_names(provinces)), "province_key", "inner")
        .groupBy("province_name")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
