"""Grouping linked items within one task."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def local_roots(size: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` items the smallest item that the pairs connect it to."""
    root = np.arange(size)
    for a, b in pairs:
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            differ = low != high
            a, b = a[differ], b[differ]
            np.minimum.at(root, high[differ], low[differ])
            while not np.array_equal(up := root[root], root):
                root = up
    return root
