"""Similarity join over a cell's texts, either within one tile or between two tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from churnlight.llm import arrays
from churnlight.llm.arrays import column_to_numpy
from churnlight.llm.count_tree import PackedRTree, count_vectors
from churnlight.llm.shingles import Similarity, shingle_sets
from churnlight.llm.tiles import build_matches_table


def connect_in(similarity: Similarity, seated: pa.Table) -> pa.Table:
    """Find enough edges to span each component. Texts sharing a ``root`` are already connected."""
    seated = seated.sort_by([("tile", "ascending"), ("reach", "descending")])
    join = _SimilarityJoin(seated, similarity)
    max_overlap = column_to_numpy(seated["reach"])
    _, first_indices, labels = np.unique(
        column_to_numpy(seated["root"]), return_index=True, return_inverse=True
    )
    roots = first_indices[labels]
    n_edges = np.zeros(len(seated), np.int64)
    for probe, is_candidate in join.turns():
        can_match = similarity.is_met(
            np.minimum(max_overlap, max_overlap[probe]), join.sizes, join.sizes[probe]
        )
        matches = join.partners(
            probe, is_candidate & can_match & (roots != roots[probe])
        )
        if len(matches):
            n_edges[matches] += 1
            n_edges[probe] += len(matches)
            roots[np.isin(roots, roots[matches])] = roots[probe]
    return build_matches_table(seated["node"], roots, n_edges)


def count_links_in(similarity: Similarity, seated: pa.Table) -> pa.Table:
    """Count edges weighted by ``copies``, each only in the lowest of its shared ``cells``."""
    seated = seated.sort_by("tile")
    join = _SimilarityJoin(seated, similarity)
    copies = column_to_numpy(seated["copies"])
    cells = arrays.flatten_lists(seated["cells"])
    row_indices = arrays.lengths_to_parent_indices(arrays.list_lengths(seated["cells"]))
    is_current_or_lower = cells <= seated["cell"][0].as_py()
    cell_sets = _SetCollection(
        cells[is_current_or_lower], row_indices[is_current_or_lower]
    )
    roots = np.arange(len(seated))
    n_edges = np.zeros(len(seated), np.int64)
    for probe, is_candidate in join.turns():
        is_candidate[is_candidate] = (
            cell_sets.overlaps(probe, np.flatnonzero(is_candidate)) == 1
        )
        matches = join.partners(probe, is_candidate)
        n_edges[matches] += copies[probe]
        n_edges[probe] += copies[matches].sum()
        roots[np.isin(roots, roots[matches])] = roots[probe]
    return build_matches_table(seated["node"], roots, n_edges)


class _SetCollection:
    """Non-empty sets built from flat arrays: ``elements[i]`` belongs to set ``holders[i]``."""

    def __init__(self, elements: np.ndarray, holders: np.ndarray):
        distinct, tokens = np.unique(elements, return_inverse=True)
        self.sizes = np.bincount(holders)
        self._starts = arrays.lengths_to_offsets(self.sizes)
        self._tokens = tokens[np.argsort(holders)]
        self._is_marked = np.zeros(len(distinct), bool)

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_tokens = self._tokens[self._starts[probe] : self._starts[probe + 1]]
        sizes = self.sizes[candidates]
        self._is_marked[probe_tokens] = True
        is_shared = self._is_marked[
            self._tokens[arrays.concat_ranges(self._starts[candidates], sizes)]
        ]
        self._is_marked[probe_tokens] = False
        return np.add.reduceat(
            is_shared, arrays.lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )


class _SimilarityJoin:
    """Index of a task's texts as shingle sets and R-tree points. Input must be sorted by tile."""

    def __init__(self, seated: pa.Table, similarity: Similarity):
        hashes, set_indices = shingle_sets(seated["text"], similarity.width)
        self._similarity = similarity
        self._tile = column_to_numpy(seated["tile"])
        self._points = count_vectors(hashes, set_indices, len(seated))
        self._tree = PackedRTree(self._points)
        self._sets = _SetCollection(hashes, set_indices)
        self.sizes = self._sets.sizes

    def turns(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe index with its candidate mask, so that every pair is visited once."""
        side = (
            np.arange(len(self._tile))
            if self._tile[0] == self._tile[-1]
            else self._tile
        )
        return (
            (probe, side > side[probe]) for probe in np.flatnonzero(side < side[-1])
        )

    def partners(self, probe: int, is_candidate: np.ndarray) -> np.ndarray:
        """Return the candidates that match ``probe``: prune with the R-tree, then verify."""
        if not is_candidate.any():
            return np.empty(0, np.intp)
        candidates = self._tree.search(
            self._points[probe], self._similarity, is_candidate
        )
        overlaps = self._sets.overlaps(probe, candidates)
        return candidates[
            self._similarity.is_met(overlaps, self.sizes[probe], self.sizes[candidates])
        ]
