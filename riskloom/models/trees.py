"""Walk decision trees for a batch of rows at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np


def leaves(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, left: np.ndarray, right: np.ndarray, goes_right: Callable) -> Iterator[np.ndarray]:
    """Per tree (a row of each array of nodes), the leaf that each row of ``x`` reaches.

    ``goes_right`` compares values with cuts; feature -1 marks a leaf. One tree
    is walked at a time, so that what a step reads and writes stays small.
    """
    n, inner = len(x), feature >= 0
    values, rows, itself = np.ascontiguousarray(x.T).ravel(), np.arange(n), np.arange(feature.shape[1])
    start = np.where(inner, feature, 0) * n
    # A leaf leads to itself.
    children = np.stack([np.where(inner, side, itself) for side in (left, right)], axis=2).reshape(len(feature), -1)
    for first, cuts, child, split in zip(start, cut, children, inner):
        node = np.zeros(n, dtype=np.int64)
        while split.take(node).any():
            node = child.take(2 * node + goes_right(values.take(first.take(node) + rows), cuts.take(node)))
        yield node
