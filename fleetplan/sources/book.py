"""The order book: the tables every planning job starts from.

``read_parquet_book`` reads a folder holding one Parquet dataset per table;
``read_csv_book`` reads comma-separated files with headers; ``read_jdbc_book``
reads the five required tables from a database. All of them bind columns by
name and cast to the declared schemas, and check that every required table is
present before anything runs.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.schemas import OPTIONAL_TABLES, REQUIRED_TABLES, TABLE_SCHEMAS


class MissingTableError(ValueError):
    """A required order-book table, or one of its columns, is absent."""


@dataclass
class OrderBook:
    """Order-book tables as DataFrames; planning tables are optional."""

    delivery_orders: DataFrame
    order_lines: DataFrame
    products: DataFrame
    customers: DataFrame | None = None
    destinations: DataFrame | None = None
    provinces: DataFrame | None = None
    province_geo: DataFrame | None = None
    gazetteer: DataFrame | None = None
    plans: DataFrame | None = None
    fleets: DataFrame | None = None
    vehicle_types: DataFrame | None = None
    address_points: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self) if getattr(self, f.name) is not None}

    def require(self, *names: str) -> None:
        missing = [n for n in names if getattr(self, n, None) is None]
        if missing:
            raise MissingTableError(f"order book lacks required tables: {', '.join(missing)}")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` by name and cast them.

    Fails when a declared column is absent, except ``unit_weight_kg`` of
    products, which is optional (lines then weigh one kilogram per unit).
    """
    schema = TABLE_SCHEMAS[table]
    have = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = have.get(f.name.lower())
        if src is None:
            if table == "products" and f.name == "unit_weight_kg":
                continue
            raise MissingTableError(f"table {table} lacks column {f.name}")
        cols.append(F.col(f"`{src}`").cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _book_from_frames(frames: Mapping[str, DataFrame]) -> OrderBook:
    missing = [t for t in REQUIRED_TABLES if t not in frames]
    if missing:
        raise MissingTableError(f"order book lacks required tables: {', '.join(missing)}")
    return OrderBook(**{t: conform(df, t) for t, df in frames.items()})


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_parquet_book(spark: SparkSession, folder: str, tables: tuple[str, ...] | None = None) -> OrderBook:
    """Read ``<folder>/<table>.parquet`` for every known table that exists.

    ``tables`` limits the read to the named tables (plus the required ones).
    """
    wanted = tables or tuple(TABLE_SCHEMAS)
    frames: dict[str, DataFrame] = {}
    for t in TABLE_SCHEMAS:
        if t not in wanted and t not in REQUIRED_TABLES:
            continue
        path = f"{folder.rstrip('/')}/{t}.parquet"
        if _exists(spark, path):
            frames[t] = spark.read.parquet(path)
    return _book_from_frames(frames)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One declared table of a Parquet book folder, conformed to its schema."""
    return conform(spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet"), table)


def read_csv_book(spark: SparkSession, paths: str | Mapping[str, str], null_value: str = "",
                  multi_line: bool = False) -> OrderBook:
    """Read an order book from comma-separated files with one header row.

    ``paths`` is a folder holding ``<table>.csv`` (a file or a folder of part
    files) or a mapping from table name to path. Every column is read as
    text and then cast by header name to its declared type, so codes such as
    ``09`` keep their zeros and no types are guessed. A missing required
    table fails the load; a missing optional table is skipped. A field equal
    to ``null_value`` reads as null; with a marker such as ``\\N`` a quoted
    empty field stays an empty string. ``multi_line`` allows line breaks
    inside quoted fields, at the price of one task per file.
    """
    if isinstance(paths, str):
        base = paths.rstrip("/")
        candidates = {t: f"{base}/{t}.csv" for t in TABLE_SCHEMAS}
        paths = {t: p for t, p in candidates.items() if _exists(spark, p)}
    frames = {}
    for table, path in paths.items():
        if table not in TABLE_SCHEMAS:
            continue
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", multi_line)
            .option("escape", '"')
            .option("nullValue", null_value)
            .csv(path)
        )
        frames[table] = raw
    return _book_from_frames(frames)


def book_inventory(spark: SparkSession, book: OrderBook) -> DataFrame:
    """One row per table read: its name, row count and whether it is required."""
    parts = []
    for table in REQUIRED_TABLES + OPTIONAL_TABLES:
        df = getattr(book, table)
        if df is None:
            continue
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("table_name"), "rows", F.lit(table in REQUIRED_TABLES).alias("required")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Columns of destinations taken from the database; the rest are not needed
# for planning.
JDBC_DESTINATION_COLUMNS = ("destination_id", "destination_name", "listed_km", "province_id")

# Fact tables read in parallel slices on their numeric key.
JDBC_PARTITION_KEYS = {"order_lines": "line_id", "delivery_orders": "order_id"}


def read_jdbc_book(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    coordinates: str | None = None,
    table_names: Mapping[str, str] | None = None,
    num_partitions: int = 64,
) -> OrderBook:
    """Read the five required tables from a relational database.

    The fact tables are split into ``num_partitions`` parallel range reads on
    their numeric key, whose bounds come from one ``min``/``max`` query each.
    Destinations contribute four columns only; province coordinates come from
    the Parquet or CSV folder ``coordinates``. Credentials are taken from
    ``properties`` and never stored.
    """
    names = dict(table_names or {})
    frames: dict[str, DataFrame] = {}
    for table in REQUIRED_TABLES:
        source = names.get(table, table)
        reader = spark.read.format("jdbc").option("url", url).options(**properties)
        key = JDBC_PARTITION_KEYS.get(table)
        if key:
            bounds = (
                reader.option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source}")
                .load()
                .first()
            )
            lo, hi = (bounds[0], bounds[1]) if bounds else (None, None)
            reader = spark.read.format("jdbc").option("url", url).options(**properties).option("dbtable", source)
            if lo is not None and hi is not None and hi > lo:
                reader = (
                    reader.option("partitionColumn", key)
                    .option("lowerBound", int(lo))
                    .option("upperBound", int(hi) + 1)
                    .option("numPartitions", num_partitions)
                )
            df = reader.load()
        else:
            df = reader.option("dbtable", source).load()
        if table == "destinations":
            have = {c.lower(): c for c in df.columns}
            df = df.select(*[F.col(have[c]).alias(c) for c in JDBC_DESTINATION_COLUMNS])
            df = df.withColumn("gps_text", F.lit(None).cast("string"))
        frames[table] = df
    book = _book_from_frames(frames)
    if coordinates:
        path = coordinates.rstrip("/")
        if _exists(spark, f"{path}/province_geo.parquet"):
            book.province_geo = read_table(spark, path, "province_geo")
        else:
            raw = spark.read.option("header", True).option("inferSchema", False).csv(f"{path}/province_geo.csv")
            book.province_geo = conform(raw, "province_geo")
    return book
