"""Gradient-boosted trees for a 0/1 label, fitted on binned features.

One fit works on a bounded set of rows inside one task; many fits (folds, or
models of several products) run side by side as tasks of one Spark job.

Every feature is cut into at most ``max_bins`` bins.  A tree is full down to
its depth: inner node ``i`` has the children ``2i + 1`` and ``2i + 2``, and a
node that finds no useful split sends all its rows left.  Scoring therefore
needs no test for leaves.  It keeps one bit per row for each side of a split, so
one operation moves eight rows.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

import numpy as np


@dataclass
class TreeSettings:
    """Boosting settings; gains are those of log loss to second order."""

    trees: int = 500
    depth: int = 8
    learning_rate: float = 0.05
    row_sample: float = 0.8
    feature_sample: float = 0.8
    min_child_weight: float = 1.0
    min_gain: float = 0.0
    positive_weight: float = 1.0
    l2: float = 1.0
    max_bins: int = 64
    patience: int = 20
    seed: int = 42


@dataclass
class BinnedTrees:
    """A fitted ensemble: bin edges per feature, the start value, and per tree
    the split feature and last left bin of each inner node and the leaf values."""

    edges: list
    base: float
    depth: int
    features: list = field(default_factory=list)
    cuts: list = field(default_factory=list)
    leaves: list = field(default_factory=list)
    importances: list = field(default_factory=list)

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        sides, splits = _sides(x, self.edges), self._split_numbers()
        margin = np.full(len(x), self.base)
        # all trees use the same memory, as fresh memory takes longer to write
        levels = [np.empty((self.depth - i, 2**i, sides.shape[1]), dtype=np.uint8) for i in range(self.depth - 1)]
        for split, leaf in zip(splits, self.leaves):
            # every leaf number is in range, so "clip" only spares the check
            margin += np.take(leaf, _leaf_index(sides.take(split, axis=0), levels, len(x)), mode="clip")
        return _sigmoid(margin)

    def _split_numbers(self) -> np.ndarray:
        """Row of ``_sides`` that each inner node of each tree asks for.

        Within a level, all left children stand before all right ones."""
        sizes = np.array([len(e) for e in self.edges])
        shape = (-1, 2**self.depth - 1)
        feature, cut = (np.asarray(x, dtype=np.int64).reshape(shape) for x in (self.features, self.cuts))
        numbers = np.where(cut < sizes[feature], (sizes.cumsum() - sizes)[feature] + cut, sizes.sum())
        level = order = np.zeros(1, dtype=np.int64)
        for _ in range(self.depth - 1):
            level = np.concatenate([2 * level + 1, 2 * level + 2])
            order = np.concatenate([order, level])
        return numbers[:, order]

    def compact(self) -> "BinnedTrees":
        """The same model with its trees as small arrays, for scoring."""
        small = {"features": np.int16, "cuts": np.int16, "leaves": np.float64}
        return replace(self, **{name: np.array(getattr(self, name), kind) for name, kind in small.items()})

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @classmethod
    def from_json(cls, text: str) -> "BinnedTrees":
        return cls(**json.loads(text))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-margin))


def bin_edges(x: np.ndarray, max_bins: int) -> list:
    """Ascending cut points per feature: between all distinct values when they
    are few, else between quantiles."""
    edges = []
    for column in x.T:
        values = np.unique(column[np.isfinite(column)])
        if len(values) > max_bins:
            values = np.unique(np.quantile(column[np.isfinite(column)], np.linspace(0, 1, max_bins)))
        edges.append(((values[1:] + values[:-1]) / 2.0).tolist())
    return edges


def to_bins(x: np.ndarray, edges: list) -> np.ndarray:
    """Bin number of every cell, a row per feature; a missing value falls in the last bin."""
    bins = np.empty(x.shape[::-1], dtype=np.min_scalar_type(max(map(len, edges)) + 1))
    for row, column, cuts in zip(bins, x.T, edges):
        row[:] = np.searchsorted(cuts, column, side="left")
    return bins


def _sides(x: np.ndarray, edges: list) -> np.ndarray:
    """For every edge of every feature, a bit per row of ``x``: 1 when the row lies
    right of it, as missing values do.  The last line is all 0."""
    columns = np.ascontiguousarray(x.T, dtype=float)
    lines = [np.packbits(~(c <= np.reshape(e, (-1, 1))), axis=1) for c, e in zip(columns, edges) if len(e)]
    return np.concatenate([*lines, np.zeros((1, (len(x) + 7) // 8), dtype=np.uint8)])


def _leaf_index(right: np.ndarray, levels: list[np.ndarray], rows: int) -> np.ndarray:
    """Leaf of every row in one tree, from the sides at its inner nodes.

    From the lowest level up, each node takes over the turns of the child to
    which it sends a row.  ``levels`` has room for the turns of each level but
    the lowest."""
    depth = len(levels) + 1
    turns = right[None, 2 ** (depth - 1) - 1 :]
    for above in reversed(levels):
        nodes = above.shape[1]
        above[0] = right[nodes - 1 : 2 * nodes - 1]
        left, chosen = turns[:, :nodes], above[1:]
        np.bitwise_xor(left, turns[:, nodes:], out=chosen)
        chosen &= above[0]
        chosen ^= left
        turns = above
    leaf = np.zeros(rows, dtype=np.min_scalar_type(2**depth - 1))
    for turn in np.unpackbits(turns[:, 0], axis=1, count=rows):
        leaf += leaf  # a shift takes several times as long
        leaf |= turn
    return leaf


def _level_splits(hist_g: np.ndarray, hist_h: np.ndarray, s: TreeSettings):
    """Best split of every node of one level from its (node, feature, bin)
    sums: feature position, last left bin, and gain (0 where none helps)."""
    left_g, left_h = hist_g.cumsum(axis=2), hist_h.cumsum(axis=2)
    all_g, all_h = left_g[:, :1, -1:], left_h[:, :1, -1:]
    right_g, right_h = all_g - left_g, all_h - left_h
    gain = left_g**2 / (left_h + s.l2) + right_g**2 / (right_h + s.l2) - all_g**2 / (all_h + s.l2)
    gain[(left_h < s.min_child_weight) | (right_h < s.min_child_weight)] = 0.0
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(axis=1)
    top = flat[np.arange(len(flat)), best] / 2.0
    return best // gain.shape[2], best % gain.shape[2], np.where(top > max(s.min_gain, 1e-9), top, 0.0)


def _grow(bins, rows, columns, g, h, width: int, s: TreeSettings):
    """One tree from the gradients of the sampled ``rows`` and ``columns``.
    Returns its split features, cuts and gains and the leaf of every row."""
    inner = 2**s.depth - 1
    feature, cut, gains = np.zeros(inner, dtype=np.int64), np.full(inner, width, dtype=bins.dtype), np.zeros(inner)
    cells, weights = bins[columns].take(rows, axis=1), (g[rows], h[rows])
    place = np.zeros(bins.shape[1], dtype=np.int64)
    flat, each = bins.ravel(), np.arange(bins.shape[1])
    for level in range(s.depth):
        nodes = 2**level
        sums = np.empty((2, nodes, len(columns), width))
        start = place[rows] * width
        # feature by feature, as the cells of one fit in the processor's cache
        for j, column in enumerate(cells):
            keys = start + column
            for k in range(2):
                sums[k, :, j] = np.bincount(keys, weights[k], nodes * width).reshape(nodes, width)
        f, c, gain = _level_splits(*sums, s)
        here = slice(nodes - 1, 2 * nodes - 1)
        feature[here] = np.where(gain > 0, columns[f], 0)
        cut[here] = np.where(gain > 0, c, width)
        gains[here] = gain
        cell = (feature[here] * bins.shape[1])[place] + each
        place = 2 * place + (flat[cell] > cut[here][place])
    return feature, cut, gains, place


def fit_binned_trees(
    x: np.ndarray, y: np.ndarray, validation: np.ndarray | None = None, settings: TreeSettings | None = None
) -> BinnedTrees:
    """Fit on the rows where ``validation`` is false.

    With validation rows, boosting stops once ``patience`` trees in a row
    bring no lower log loss on them, and the trees up to the best are kept.
    ``positive_weight`` weighs label 1 in the fit, not in that loss.  The
    result depends only on the rows, their order and the settings.
    """
    s = settings or TreeSettings()
    x, y = np.asarray(x, dtype=float), np.asarray(y, dtype=float)
    held = np.zeros(len(y), dtype=bool) if validation is None else np.asarray(validation, dtype=bool)
    fit_rows = np.flatnonzero(~held)
    if not len(fit_rows):
        raise ValueError("no training rows")
    rng = np.random.default_rng(s.seed)
    weight = np.where(y == 1, s.positive_weight, 1.0)
    edges = bin_edges(x[fit_rows], s.max_bins)
    bins = to_bins(x, edges)
    width = max(len(e) for e in edges) + 1
    share = np.clip(np.average(y[fit_rows], weights=weight[fit_rows]), 1e-6, 1 - 1e-6)
    model = BinnedTrees(edges, float(np.log(share / (1 - share))), s.depth)
    margin = np.full(len(y), model.base)
    total, splits = np.zeros((0, x.shape[1])), np.zeros((0, x.shape[1]))
    take_rows = max(1, round(s.row_sample * len(fit_rows)))
    take_columns = max(1, int(s.feature_sample * x.shape[1]))
    best, best_loss = 0, np.inf
    for tree in range(1, s.trees + 1):
        p = _sigmoid(margin)
        g, h = weight * (p - y), weight * p * (1 - p)
        rows = np.sort(rng.choice(fit_rows, take_rows, replace=False))
        columns = np.sort(rng.choice(x.shape[1], take_columns, replace=False))
        feature, cut, gains, place = _grow(bins, rows, columns, g, h, width, s)
        leaf_g = np.bincount(place[rows], g[rows], 2**s.depth)
        leaf_h = np.bincount(place[rows], h[rows], 2**s.depth)
        leaf = -s.learning_rate * leaf_g / (leaf_h + s.l2)
        margin += leaf[place]
        model.features.append(feature.tolist())
        model.cuts.append(cut.tolist())
        model.leaves.append(leaf.tolist())
        total = np.vstack([total, np.bincount(feature, gains, x.shape[1])])
        splits = np.vstack([splits, np.bincount(feature, gains > 0, x.shape[1])])
        if held.any():
            loss = np.mean(np.logaddexp(0.0, np.where(y[held] == 1, -margin[held], margin[held])))
            if loss < best_loss:
                best, best_loss = tree, loss
            elif tree - best >= s.patience:
                break
        else:
            best = tree
    for part in (model.features, model.cuts, model.leaves):
        del part[best:]
    mean_gain = total[:best].sum(axis=0) / np.maximum(splits[:best].sum(axis=0), 1)
    model.importances = (mean_gain / (mean_gain.sum() or 1.0)).tolist()
    return model
