"""A small gradient-boosted regression-tree model for one weekly demand series.

A series has one row per week (a few hundred rows at most, however many
order lines feed it), so each series is fitted inside one task of a grouped
``applyInPandas`` call.  Boosting follows the usual second-order recipe for
squared error: each tree is grown greedily to a fixed depth on a row and
column sample, leaf values are -G / (H + lambda), scaled by the learning
rate, and the start value is the mean target.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostingSettings:
    trees: int = 300
    depth: int = 4
    learning_rate: float = 0.05
    row_sample: float = 0.8
    column_sample: float = 0.8
    l2: float = 1.0
    min_child_weight: float = 1.0
    seed: int = 42


@dataclass
class BoostedTrees:
    base: float
    learning_rate: float
    # each tree: list of nodes (feature, threshold, left, right, value); leaves have feature -1
    trees: list = field(default_factory=list)

    def predict(self, x: np.ndarray) -> np.ndarray:
        x = np.asarray(x, dtype=float)
        out = np.full(x.shape[0], self.base, dtype=float)
        for nodes in self.trees:
            out += self.learning_rate * _predict_tree(nodes, x)
        return out

    def to_json(self) -> str:
        return json.dumps({"base": self.base, "learning_rate": self.learning_rate, "trees": self.trees})

    @classmethod
    def from_json(cls, text: str) -> "BoostedTrees":
        d = json.loads(text)
        return cls(base=d["base"], learning_rate=d["learning_rate"], trees=d["trees"])


def _as_arrays(nodes: list) -> tuple:
    a = np.asarray(nodes, dtype=float)
    return a[:, 0].astype(int), a[:, 1], a[:, 2].astype(int), a[:, 3].astype(int), a[:, 4]


def _predict_tree(nodes: list, x: np.ndarray) -> np.ndarray:
    feat, thr, left, right, value = _as_arrays(nodes)
    idx = np.zeros(x.shape[0], dtype=int)
    rows = np.arange(x.shape[0])
    for _ in range(64):
        f = feat[idx]
        inner = f >= 0
        if not inner.any():
            break
        go_left = x[rows, np.where(inner, f, 0)] < thr[idx]
        idx = np.where(inner, np.where(go_left, left[idx], right[idx]), idx)
    return value[idx]


def _best_split(x: np.ndarray, g: np.ndarray, features: np.ndarray, s: BoostingSettings):
    """Best (gain, feature, threshold) over the candidate features, or None.

    All candidate features are scanned at once: sort each column, take
    running gradient sums, and score every boundary between distinct values.
    """
    n = x.shape[0]
    xf = x[:, features]
    order = np.argsort(xf, axis=0, kind="mergesort")
    xs = np.take_along_axis(xf, order, axis=0)
    gl = np.cumsum(g[order], axis=0)[:-1]
    g_total = g.sum()
    h_total = float(n)
    hl = np.arange(1, n, dtype=float)[:, None]
    ok = (xs[1:] > xs[:-1]) & (hl >= s.min_child_weight) & ((h_total - hl) >= s.min_child_weight)
    if not ok.any():
        return None
    gr = g_total - gl
    parent = g_total * g_total / (h_total + s.l2)
    gain = gl * gl / (hl + s.l2) + gr * gr / (h_total - hl + s.l2) - parent
    gain = np.where(ok, gain, -np.inf)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    if not gain[i, j] > 1e-12:
        return None
    return float(gain[i, j]), int(features[j]), float((xs[i, j] + xs[i + 1, j]) / 2.0)


def _grow(x: np.ndarray, g: np.ndarray, features: np.ndarray, s: BoostingSettings) -> list:
    nodes: list = []

    def build(rows: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([-1, 0.0, -1, -1, float(-g[rows].sum() / (len(rows) + s.l2))])
        if depth >= s.depth or len(rows) < 2:
            return me
        split = _best_split(x[rows], g[rows], features, s)
        if split is None:
            return me
        _, f, thr = split
        mask = x[rows, f] < thr
        left = build(rows[mask], depth + 1)
        right = build(rows[~mask], depth + 1)
        nodes[me][0], nodes[me][1], nodes[me][2], nodes[me][3] = f, thr, left, right
        return me

    build(np.arange(x.shape[0]), 0)
    return nodes


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, settings: BoostingSettings | None = None) -> BoostedTrees:
    """Fit squared-error boosted trees on features ``x`` and target ``y``."""
    s = settings or BoostingSettings()
    rng = np.random.default_rng(s.seed)
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    n, k = x.shape
    if n == 0:
        raise ValueError("no training rows")
    model = BoostedTrees(base=float(y.mean()), learning_rate=s.learning_rate)
    pred = np.full(n, model.base)
    n_rows = max(1, int(round(s.row_sample * n)))
    n_cols = max(1, int(s.column_sample * k))
    for _ in range(s.trees):
        rows = np.sort(rng.choice(n, size=n_rows, replace=False)) if n_rows < n else np.arange(n)
        cols = np.sort(rng.choice(k, size=n_cols, replace=False)) if n_cols < k else np.arange(k)
        grad = pred - y
        nodes = _grow(x[rows], grad[rows], cols, s)
        model.trees.append(nodes)
        pred = pred + s.learning_rate * _predict_tree(nodes, x)
    return model
