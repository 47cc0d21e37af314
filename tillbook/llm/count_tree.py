"""An R-tree over the count vectors of token sets, used to bound their overlap with a query set.

Tokens are hashed into buckets, and each set is represented by its vector of counts per bucket. The overlap of two sets
is at most the sum of their element-wise minima. The same sum against a bounding box's upper corner bounds the overlap
with every set in that box.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

FAN_OUT = 16


def count_vectors(token_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Convert sets of token hashes to count vectors. With about one bucket per token, few unshared tokens collide."""
    bucket_bits = (sum(map(len, token_sets)) // len(token_sets)).bit_length()
    points = np.empty(
        (len(token_sets), 1 << bucket_bits),
        np.min_scalar_type(max(map(len, token_sets))),
    )
    for point, tokens in zip(points, token_sets):
        point[:] = np.bincount(
            (tokens >> np.uint64(64 - bucket_bits)).view(np.int64), minlength=len(point)
        )
    return points


class CountTree:
    """A packed R-tree over the given rows of ``points``, bulk-loaded top-down along the highest-variance dimensions."""

    def __init__(self, points: np.ndarray, indices: np.ndarray):
        self._rows = _packing_order(points, indices)
        corners = points[self._rows]
        min_sizes = corners.sum(axis=1, dtype=np.int64)
        # Levels run from the top down to the leaves, and hold each box's upper corner and minimum set size.
        self._levels = [(corners, min_sizes)]
        while len(corners) > FAN_OUT:
            box_starts = np.arange(0, len(corners), FAN_OUT)
            corners = np.maximum.reduceat(corners, box_starts)
            min_sizes = np.minimum.reduceat(min_sizes, box_starts)
            self._levels.insert(0, (corners, min_sizes))

    def search(
        self, query: np.ndarray, threshold: Fraction, eligible: np.ndarray
    ) -> np.ndarray:
        """Return ``eligible`` rows whose Jaccard similarity with ``query`` may reach the threshold, likeliest first."""
        query_size = int(query.sum())
        leaves = np.flatnonzero(eligible[self._rows])
        for height, (corners, min_sizes) in zip(
            reversed(range(len(self._levels))), self._levels
        ):
            if not len(leaves):
                return leaves
            box_of_leaf = leaves // FAN_OUT**height
            boxes = np.flatnonzero(np.bincount(box_of_leaf))
            max_overlap = (
                np.minimum(corners[boxes], query)
                .sum(axis=1, dtype=query.dtype)
                .astype(np.int64)
            )
            min_union = query_size + np.maximum(min_sizes[boxes] - max_overlap, 0)
            margin = np.zeros(len(corners), np.int64)
            margin[boxes] = (
                max_overlap * threshold.denominator - min_union * threshold.numerator
            )
            leaves = leaves[margin[box_of_leaf] >= 0]
        return self._rows[leaves[np.argsort(-margin[leaves], kind="stable")]]


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order the row indices so that nearby points are packed into the same bounding box."""
    if len(indices) <= FAN_OUT:
        return indices
    subset = points[indices]
    indices = indices[
        np.argsort(
            subset[:, subset.var(axis=0, dtype=np.float32).argmax()], kind="stable"
        )
    ]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _packing_order(points, indices[:split]),
            _packing_order(points, indices[split:]),
        ]
    )
