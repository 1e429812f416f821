"""Trees over binned features."""

import numpy as np

from herdline.operators.trees import LEVELS_AT_ONCE, Growth, class_shares, grow_tree


def test_class_shares_are_those_of_the_leaves_reached():
    rng = np.random.default_rng(1)
    bins, labels = rng.integers(0, 32, (500, 4)).astype(np.uint8), rng.integers(0, 3, 500)
    trees = [grow_tree(bins, labels, np.ones(500), Growth(3, 32, depth, 2), [7, depth])[0] for depth in (0, 1, LEVELS_AT_ONCE, 30)]

    def leaf(tree, row):
        node = 0
        while tree.child[node] >= 0:
            node = tree.child[node] + (row[tree.feature[node]] > tree.bin[node])
        return tree.shares[-1 - tree.child[node]]

    want = [np.mean([leaf(tree, row) for tree in trees], axis=0) for row in bins]
    assert np.allclose(class_shares(trees, bins), want)
