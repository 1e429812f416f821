"""Decision trees over binned features: growing one, and the class shares that many give to rows.

A row is a list of bin numbers, one for each feature. A split sends rows whose bin is
at most the split's to the left child, and the others to the next node, the right child.
"""

from __future__ import annotations

import dataclasses

import numpy as np

#: Most cells (nodes, bins and classes) of the histograms that are held at once.
HISTOGRAM_CELLS = 1 << 22
#: Levels of a tree that all rows go down before those in leaves are left behind.
LEVELS_AT_ONCE = 4


@dataclasses.dataclass(frozen=True)
class Tree:
    """``child`` is the number of a node's left child, or for a leaf -1 less its place in ``shares``."""

    feature: np.ndarray
    bin: np.ndarray
    child: np.ndarray
    shares: np.ndarray


@dataclasses.dataclass(frozen=True)
class Growth:
    """How to grow a tree; ``tries`` is the number of features drawn for each node."""

    n_classes: int
    n_bins: int
    max_depth: int
    tries: int


def _best_splits(
    columns: np.ndarray, rows: np.ndarray, node: np.ndarray, labels: np.ndarray, weights: np.ndarray, mass: np.ndarray, how: Growth, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node its best feature and bin by Gini impurity, and the decrease of weighted impurity (0 without a split).

    ``columns`` has a line for each feature, with the bins of all rows times the number of classes.
    """
    n, (n_bins, n_classes) = len(mass), (how.n_bins, how.n_classes)
    drawn = np.argpartition(rng.random((n, len(columns))), how.tries - 1, axis=1)[:, : how.tries]
    total = mass.sum(axis=1)
    before, least = (mass**2).sum(axis=1) / total, total[:, None] * 1e-10
    feature, cut, gain = np.zeros(n, np.int16), np.zeros(n, np.int16), np.zeros(n)
    own, flat = node * (n_bins * n_classes) + labels, columns.ravel()
    for tried in drawn.T:
        cell = own + flat.take((tried * columns.shape[1]).take(node) + rows)
        left = np.bincount(cell, weights, n * n_bins * n_classes).reshape(n, n_bins, n_classes).cumsum(axis=1)[:, :-1]
        right = mass[:, None] - left
        n_left, n_right = left.sum(axis=2), right.sum(axis=2)
        after = np.einsum("ijk,ijk->ij", left, left) / np.maximum(n_left, least) + np.einsum("ijk,ijk->ij", right, right) / np.maximum(n_right, least)
        after[(n_left <= least) | (n_right <= least)] = 0
        best = after.argmax(axis=1)
        found = after[np.arange(n), best] - before
        better = found > np.maximum(gain, least[:, 0])
        feature[better], cut[better], gain[better] = tried[better], best[better], found[better]
    return feature, cut, gain


def grow_tree(bins: np.ndarray, labels: np.ndarray, weights: np.ndarray, how: Growth, seed: list[int]) -> tuple[Tree, np.ndarray]:
    """A tree fitted to a bootstrap sample of the rows, level by level, and each feature's share in its decrease of impurity."""
    rng = np.random.default_rng(seed)
    times = rng.poisson(1.0, len(bins))
    if not times.any():
        times[:] = 1
    rows = np.flatnonzero(times)
    labels, weights = labels[rows], weights[rows] * times[rows]
    # Features lie one after another, and rows keep their order, so each feature is read from its start to its end.
    columns = np.multiply(bins.T, how.n_classes, dtype=np.min_scalar_type(how.n_bins * how.n_classes), order="C")
    node, n, n_nodes, n_leaves = np.zeros(len(rows), np.int64), 1, 1, 0
    importance = np.zeros(bins.shape[1])
    levels, shares = [], []
    for depth in range(how.max_depth + 1):
        mass = np.bincount(node * how.n_classes + labels, weights, n * how.n_classes).reshape(n, how.n_classes)
        feature, cut, gain = np.zeros(n, np.int16), np.zeros(n, np.int16), np.zeros(n)
        mixed = np.flatnonzero((mass > 0).sum(axis=1) > 1) if depth < how.max_depth else np.zeros(0, np.int64)
        step = max(1, HISTOGRAM_CELLS // (how.n_bins * how.n_classes))
        for some in (mixed[i : i + step] for i in range(0, len(mixed), step)):
            place = np.full(n, -1)
            place[some] = np.arange(len(some))
            inside = np.flatnonzero(place[node] >= 0)
            found = _best_splits(columns, rows[inside], place[node[inside]], labels[inside], weights[inside], mass[some], how, rng)
            feature[some], cut[some], gain[some] = found
        splits = gain > 0
        importance += np.bincount(feature, gain, len(importance))
        child = np.where(splits, n_nodes + 2 * (np.cumsum(splits) - 1), -n_leaves - np.cumsum(~splits)).astype(np.int32)
        levels.append((feature, cut, child))
        shares.append((mass[~splits] / mass[~splits].sum(axis=1, keepdims=True)).astype(np.float32))
        n_leaves += int((~splits).sum())
        if not splits.any():
            break
        stay = np.flatnonzero(splits[node])
        rows, labels, weights, node = rows[stay], labels[stay], weights[stay], node[stay]
        node = child[node] - n_nodes + (columns[feature[node], rows] > (cut * np.int64(how.n_classes))[node])
        n = 2 * int(splits.sum())
        n_nodes += n
    return Tree(*map(np.concatenate, zip(*levels)), np.concatenate(shares)), importance / max(importance.sum(), 1e-300)


def class_shares(trees: list[Tree], bins: np.ndarray) -> np.ndarray:
    """For each row the mean of the class shares in the leaves that it reaches."""
    total = np.zeros((len(bins), trees[0].shares.shape[1]))
    start, flat = np.arange(len(bins)) * bins.shape[1], bins.ravel()
    for tree in trees:
        # Rows stay in a leaf once they are there, so those that go on need to be picked out now and then only.
        is_leaf = tree.child < 0
        after = np.where(is_leaf, np.arange(len(is_leaf)), tree.child)
        feature, limit = tree.feature.astype(np.int64), np.where(is_leaf, np.iinfo(bins.dtype).max, tree.bin).astype(bins.dtype)
        leaf, live, node, place = np.zeros(len(bins), np.int64), np.arange(len(bins)), np.zeros(len(bins), np.int64), start
        while len(live):
            for _ in range(LEVELS_AT_ONCE):
                node = after.take(node) + (flat.take(place + feature.take(node)) > limit.take(node))
            child = tree.child.take(node)
            leaf[live] = -1 - child  # of rows that go on, this is written again
            inner = np.flatnonzero(child >= 0)
            live, place, node = live[inner], place[inner], node[inner]
        total += tree.shares.take(leaf, axis=0)
    return total / len(trees)
