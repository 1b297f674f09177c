"""Checks that a k-means zoning is a fixed point of Lloyd's algorithm."""

from __future__ import annotations

import numpy as np
import pandas as pd


def kmeans_violations(zones: pd.DataFrame, master: pd.DataFrame, keys=("plan_id", "k"), tol: float = 1e-9) -> list[str]:
    """Problems with ``zones`` (plan_id[, k], order_id, zone_id, centre_lat, centre_lon)."""
    z = zones.merge(master[["order_id", "lat", "lon"]], on="order_id")
    out = []
    for key, g in z.groupby(list(keys)):
        k = int(key[1]) if len(keys) > 1 else int(g["k_expected"].iloc[0])
        ids = sorted(g["zone_id"].unique())
        if ids != list(range(1, k + 1)):
            out.append(f"{key}: zone ids {ids[:5]}... for k={k}")
            continue
        cen = g.groupby("zone_id")[["lat", "lon"]].mean()
        rep = g.groupby("zone_id")[["centre_lat", "centre_lon"]].first()
        if not np.allclose(cen.values, rep.values, atol=1e-9, rtol=0):
            out.append(f"{key}: centres are not the means")
        c = rep.values
        pts = g[["lat", "lon"]].values
        d2 = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        own = d2[np.arange(len(g)), g["zone_id"].values - 1]
        if (own > d2.min(axis=1) + tol).any():
            out.append(f"{key}: an order is nearer another centre")
        if len(out) > 10:
            break
    return out
