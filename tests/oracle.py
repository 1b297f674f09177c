"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = (
    "delivery_orders", "order_lines", "plans", "fleets", "vehicle_types", "products", "destinations",
    "provinces", "province_geo", "gazetteer", "customers",
)


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, str):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def compare(spark_df, folder: str, sql: str, key: list[str], rel: float = 1e-9, abs_: float = 1e-6) -> list[str]:
    """Problems found (empty when the results match row for row by ``key``)."""
    got = spark_df.toPandas()
    want = duck(folder, sql)
    problems = []
    cols = list(got.columns)
    missing = [c for c in cols if c not in want.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    g = {tuple(r[:len(key)]): r for r in _rows(got, key + [c for c in cols if c not in key])}
    w = {tuple(r[:len(key)]): r for r in _rows(want, key + [c for c in cols if c not in key])}
    if len(g) != len(got):
        problems.append("duplicate keys in result")
    allc = key + [c for c in cols if c not in key]
    for k in list(w)[:]:
        if k not in g:
            problems.append(f"missing key {k}")
            if len(problems) > 10:
                return problems
            continue
        for i, (a, b) in enumerate(zip(g[k], w[k])):
            if not _close(a, b, rel, abs_):
                problems.append(f"key {k} column {allc[i]}: {a!r} != {b!r}")
                if len(problems) > 10:
                    return problems
    for k in g:
        if k not in w:
            problems.append(f"extra key {k}")
            if len(problems) > 10:
                return problems
    return problems
