"""Growing and walking decision trees, on made-up rows."""

import numpy as np


def _made_up(rows, seed=3):
    draw = np.random.default_rng(seed)
    codes = draw.integers(0, 16, (4, rows)).astype(np.uint8)
    return codes, draw.normal(size=rows) + (codes[1] > 7), draw.uniform(0.5, 1.0, rows)


def _path(node):
    return {node} | (_path((node - 1) // 2) if node else set())


def _strength(g, h, s):
    return max(abs(g.sum()) - s["l1"], 0.0) ** 2 / (h.sum() + s["l2"])


def test_leaves_are_those_of_a_walk_row_by_row():
    from riskloom.models.trees import leaves

    draw = np.random.default_rng(5)
    x, feature, cut = draw.integers(0, 5, (200, 3)).astype(float), draw.integers(-1, 3, (6, 15)), draw.integers(0, 5, (6, 15)).astype(float)
    feature[:, 7:] = -1
    left = np.tile(2 * np.arange(15) + 1, (6, 1))
    for compare in (np.greater, np.greater_equal):
        for tree, found in enumerate(leaves(x, feature, cut, left, left + 1, compare)):
            for row, leaf in zip(x, found):
                node = 0
                while feature[tree, node] >= 0:
                    node = left[tree, node] + compare(row[feature[tree, node]], cut[tree, node])
                assert leaf == node
