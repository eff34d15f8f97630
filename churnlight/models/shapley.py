"""Exact Shapley values for boosted trees, computed one batch of rows at a time.

The value of a coalition of columns is the expected margin when splits on those columns follow the
row and all other splits average their branches by cover (Lundberg, Erion and Lee, 2018). This game
is a sum over leaves, and each leaf's game is a product with one factor per column on its path:
``follows`` (0 or 1) if the column is in the coalition, and its ``share`` of the cover otherwise.
In such a game, the Shapley value of column i is (follows_i - share_i) times the integral over t
from 0 to 1 of the product of (share_j + t * (follows_j - share_j)) for all other j (Owen, 1972).
The integrand is a polynomial, so Gauss-Legendre quadrature is exact with only a few points.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from churnlight.models.classifiers import Leaf, Split

MAX_TABULATED_DEPTH = 6

Comparison = tuple[int, float]
"""An encoded column index and a split threshold."""


class PathStep(NamedTuple):
    """One branch on a path: a comparison, its required outcome and the branch's share of cover."""

    comparison: Comparison
    is_below: bool
    share: float


class Path(NamedTuple):
    """A root-to-leaf path and the leaf's value."""

    turns: tuple[PathStep, ...]
    value: float


def _paths(node: Leaf | Split, steps: tuple[PathStep, ...] = ()) -> Iterator[Path]:
    if isinstance(node, Leaf):
        yield Path(steps, node.value)
        return
    for is_below, child in ((True, node.yes), (False, node.no)):
        share = child.cover / (node.yes.cover + node.no.cover)
        yield from _paths(
            child, (*steps, PathStep((node.column, node.threshold), is_below, share))
        )


def expected_margin(trees: Sequence[Leaf | Split]) -> float:
    """Return the base value (that of the empty coalition), to which contributions are added."""
    paths = [path for tree in trees for path in _paths(tree)]
    return math.fsum(
        value * math.prod(step.share for step in steps) for steps, value in paths
    )


def _compute_shapley_values(
    paths: Sequence[Path], outcomes: Mapping[Comparison, np.ndarray]
) -> dict[int, np.ndarray]:
    """Compute each column's Shapley values over ``paths`` for the given comparison outcomes."""
    shap_values = defaultdict(float)
    for steps, value in paths:
        follows, shares = {}, {}
        for comparison, is_below, share in steps:
            column = comparison[0]
            follows[column] = follows.get(column, 1.0) * (
                outcomes[comparison] == is_below
            )
            shares[column] = shares.get(column, 1.0) * share
        points, weights = np.polynomial.legendre.leggauss((len(shares) + 1) // 2)
        for t, weight in zip((points + 1) / 2, weights / 2):
            factors = {j: shares[j] + t * (follows[j] - shares[j]) for j in shares}
            for i in shares:
                integrand = math.prod(factor for j, factor in factors.items() if j != i)
                shap_values[i] += value * weight * (follows[i] - shares[i]) * integrand
    return shap_values


class ShapleyTables:
    """Lookup tables of Shapley values for the columns in ``column_indices``.

    Leaves with the same comparisons share a table of their contributions for every combination of
    outcomes, so each row costs one lookup per table. Only very deep leaves are computed per row.
    """

    def __init__(self, trees: Sequence[Leaf | Split], column_indices: Sequence[int]):
        self._places = {
            column: position for position, column in enumerate(column_indices)
        }
        self._paths: dict[tuple[Comparison, ...], list[Path]] = defaultdict(list)
        for path in (path for tree in trees for path in _paths(tree)):
            comparisons = tuple(sorted({step.comparison for step in path.turns}))
            if any(column in self._places for column, _ in comparisons):
                self._paths[comparisons].append(path)
        self._tables = {}
        for comparisons, paths in self._paths.items():
            if len(comparisons) <= MAX_TABULATED_DEPTH:
                bitmasks = np.arange(1 << len(comparisons))
                outcomes = {
                    comparison: bitmasks >> bit & 1 == 1
                    for bit, comparison in enumerate(comparisons)
                }
                self._tables[comparisons] = _compute_shapley_values(paths, outcomes)

    def contributions(
        self, columns: Mapping[int, np.ndarray], n_rows: int
    ) -> np.ndarray:
        """Compute the contribution matrix from encoded column values, one row per input row."""
        totals = np.zeros((len(self._places), n_rows))
        for comparisons, paths in self._paths.items():
            outcomes = [
                columns[column] < threshold for column, threshold in comparisons
            ]
            if comparisons in self._tables:
                bits = [
                    outcome.view(np.uint8) * (1 << bit)
                    for bit, outcome in enumerate(outcomes)
                ]
                shap_values = self._tables[comparisons]
                indexer = sum(bits).astype(np.intp)
            else:
                shap_values = _compute_shapley_values(
                    paths, dict(zip(comparisons, outcomes))
                )
                indexer = slice(None)
            for column in shap_values.keys() & self._places.keys():
                totals[self._places[column]] += shap_values[column][indexer]
        return totals.T
