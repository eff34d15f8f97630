"""An R-tree over count vectors for pruning candidates in set similarity search.

Tokens are hashed into groups, and each set is represented by a point holding its token count per
group. Two sets share at most the smaller count in each group, so the sum of the element-wise minima
is an upper bound on their overlap. Computed against the upper corner of a node's bounding box, the
same sum bounds the overlap with every set in that node's subtree.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from churnlight.llm.shingles import Similarity

FAN_OUT = 8
# The bound only prunes dissimilar sets if each set has few tokens per group.
TOKENS_PER_GROUP = 2
MIN_GROUPS, MAX_GROUPS = 16, 8_192


def count_vectors(
    hashes: np.ndarray, set_indices: np.ndarray, n_sets: int
) -> np.ndarray:
    """Build one count vector per set from token hashes and their set indices."""
    n_groups = int(
        np.clip(len(hashes) // (n_sets * TOKENS_PER_GROUP), MIN_GROUPS, MAX_GROUPS)
    )
    flat_indices = set_indices * n_groups + (hashes % np.uint64(n_groups)).astype(
        np.int64
    )
    return np.bincount(flat_indices, minlength=n_sets * n_groups).reshape(
        n_sets, n_groups
    )


class _TreeLevel(NamedTuple):
    """Bounding boxes of one level. Node ``i`` covers ``span`` points starting at ``i * span``."""

    span: int
    lower: np.ndarray
    upper: np.ndarray


class PackedRTree:
    """A packed R-tree, bulk-loaded top-down by sorting each node along its widest dimension."""

    def __init__(self, points: np.ndarray):
        spans = [1]
        while spans[0] * FAN_OUT < len(points):
            spans.insert(0, spans[0] * FAN_OUT)
        # Sets of very different sizes never match, so split the root by set size.
        self._order = np.argsort(points.sum(axis=1), kind="stable")
        for span in spans[:-2]:
            for node in np.split(self._order, range(span, len(points), span)):
                split_dim = np.ptp(points[node], axis=0).argmax()
                node[:] = node[np.argsort(points[node, split_dim], kind="stable")]
        sorted_points = points[self._order]
        self._levels = [_TreeLevel(1, sorted_points, sorted_points)]
        for span in reversed(spans[:-1]):
            _, lower, upper = self._levels[0]
            starts = np.arange(0, len(lower), FAN_OUT)
            boxes = np.minimum.reduceat(lower, starts), np.maximum.reduceat(
                upper, starts
            )
            self._levels.insert(0, _TreeLevel(span, *boxes))

    def search(
        self, point: np.ndarray, similarity: Similarity, is_candidate: np.ndarray
    ) -> np.ndarray:
        """Return the indices of candidates whose overlap bound allows a match with ``point``."""
        size = point.sum()
        positions = np.flatnonzero(is_candidate[self._order])
        for span, lower, upper in self._levels:
            nodes, node_indices = np.unique(positions // span, return_inverse=True)
            minima = np.minimum(point, upper[nodes])
            # The best-case point in a box has these minima, raised to the box's lower bounds.
            best_case_size = np.maximum(minima, lower[nodes]).sum(axis=1)
            can_match = similarity.is_met(minima.sum(axis=1), size, best_case_size)
            positions = positions[can_match[node_indices]]
        return self._order[positions]
