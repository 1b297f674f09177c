"""Small gradient-boosted trees whose scores are Spark SQL expressions.

Trees are fitted on Spark's driver to a bounded table of numbers, and then
scored inside Spark's own code, with no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    feature: str
    threshold: float
    below: Split | float
    above: Split | float


def _grow(x: np.ndarray, names: list[str], slope: np.ndarray, weight: np.ndarray, depth: int, rate: float) -> Split | float:
    """The split with the highest second-order gain, and its own best splits below it."""
    total, heavy = slope.sum(), weight.sum() + 1.0
    best, where = 1e-6, None
    for j in range(x.shape[1] if depth else 0):
        for t in np.unique(np.quantile(x[:, j], np.linspace(0, 1, 33)[1:-1], method="lower")):
            up = x[:, j] > t
            if 0 < up.sum() < len(up):
                s, w = slope[up].sum(), weight[up].sum()
                gain = s**2 / (w + 1) + (total - s) ** 2 / (heavy - w) - total**2 / heavy
                if gain > best:
                    best, where = gain, (j, float(t))
    if where is None:
        return float(rate * total / heavy)
    j, t = where
    up = x[:, j] > t
    return Split(names[j], t, *(_grow(x[k], names, slope[k], weight[k], depth - 1, rate) for k in (~up, up)))


def _value(tree: Split | float, x: np.ndarray, names: list[str]) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(x), tree)
    up = x[:, names.index(tree.feature)] > tree.threshold
    return np.where(up, _value(tree.above, x, names), _value(tree.below, x, names))


def fit_trees(x: np.ndarray, names: list[str], wanted: np.ndarray, rounds: int = 15, depth: int = 3, rate: float = 0.5) -> list[Split | float]:
    """Trees whose summed values are the log odds of ``wanted``."""
    share = (wanted.sum() + 0.5) / (len(wanted) + 1)
    trees: list[Split | float] = [float(np.log(share / (1 - share)))]
    odds = np.full(len(x), trees[0])
    for _ in range(rounds if len(x) else 0):
        p = 1 / (1 + np.exp(-odds))
        trees.append(_grow(x, names, wanted - p, p * (1 - p), depth, rate))
        odds += _value(trees[-1], x, names)
    return trees


def log_odds(trees: list[Split | float], x: np.ndarray, names: list[str]) -> np.ndarray:
    return sum((_value(t, x, names) for t in trees), np.zeros(len(x)))


def score_sql(trees: list[Split | float], row: str) -> str:
    """The log odds as SQL over the fields of the struct ``row``."""

    def one(tree: Split | float) -> str:
        if not isinstance(tree, Split):
            return f"{tree:.8g}D"
        return f"CASE WHEN {row}.{tree.feature} > {tree.threshold:.8g}D THEN {one(tree.above)} ELSE {one(tree.below)} END"

    return " + ".join(f"({one(t)})" for t in trees)
