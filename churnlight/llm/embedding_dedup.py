"""Exact near-duplicate detection for embeddings, prefiltered by tiled int8 matrix products.

A unit vector u is represented as s * q + e, with int8 codes q and a residual e of known norm r. By
the Cauchy-Schwarz inequality, the dot product of two quantised vectors is within
(1 + r)(1 + r') - 1 of their cosine similarity. Only pairs whose upper bound reaches the threshold
are recomputed in double precision, so there are no false negatives or false positives. The
prefilter is quadratic in the number of distinct vectors per group, but the work is split into pairs
of bounded-size tiles, and row pairs are never materialised outside a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlight.errors import ConfigError
from churnlight.llm import tiles
from churnlight.llm.arrays import column_to_numpy
from churnlight.llm.components import merge_roots
from churnlight.llm.keyed import salted_join
from churnlight.llm.tiles import build_matches_table
from churnlight.llm.vectors import (
    fingerprint,
    is_valid_vector,
    to_matrix,
    paired_dot_products,
)
from churnlight.sources.scratch import Workspace, materialize

VECTORS_PER_TILE = 4_096
ROWS_PER_MATMUL = 256
MAX_INT8_CODE = 127
# Well above the double-precision rounding error of a bound or a cosine.
ROUNDING_TOLERANCE = 1e-9


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as int8 ``codes`` * ``scales``, with residual norms ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> QuantisedVectors:
        scales = np.abs(unit_vectors).max(axis=1) / MAX_INT8_CODE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    def upper_bounds(self, rows: slice, columns: slice) -> np.ndarray:
        """Return an upper bound on the cosine similarity of each (row, column) pair."""
        # NumPy's matmul is only fast for floats, which are exact while the sums fit the mantissa.
        dtype = (
            np.float32
            if self.codes.shape[1] * MAX_INT8_CODE**2 < 1 << 24
            else np.float64
        )
        products = self.codes[rows].astype(dtype) @ self.codes[columns].astype(dtype).T
        bounds = np.outer(self.scales[rows], self.scales[columns])
        bounds *= products
        bounds += np.outer(1 + self.errors[rows], 1 + self.errors[columns])
        return bounds - (1 - ROUNDING_TOLERANCE)


def embedding_components(
    vectors_df: DataFrame,
    threshold: float,
    within: Column | str | None = None,
    vectors_per_tile: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row. Other input
    columns are ignored, and an empty input gives an empty result.

    Two rows match if their cosine similarity is at least ``threshold`` and, if ``within`` is given,
    they share the same non-null value for it. ``component_id`` is the minimum ``vec_id`` in the
    component, and rows with that ID are marked ``kept``. A component whose IDs are all null has a
    null ``component_id`` and is kept.

    Vectors that are null, empty or zero, or contain a null or non-finite element, never match.
    Neither do vectors of different dimensions. Otherwise, identical vectors always match, so
    duplicate rows count towards each other's ``n_links``.
    """
    if not -1 <= threshold <= 1:
        raise ConfigError("threshold must be a cosine, from -1 to 1")
    labelled_df = vectors_df.select(
        "vec_id", "embedding", F.lit(0) if within is None else within
    )
    labelled_df = labelled_df.toDF("vec_id", "embedding", "label")
    group_key = fingerprint("label", F.size("embedding"))
    node_key = F.when(
        is_valid_vector() & F.col("label").isNotNull(),
        fingerprint(group_key, "embedding"),
    )
    keyed_df = labelled_df.select(
        "vec_id", "embedding", group_key.alias("group"), node_key.alias("node")
    )
    grouped = keyed_df.filter("node is not null").groupBy("group", "node")
    with Workspace(vectors_df.sparkSession) as workspace:
        nodes_df = workspace.store(
            grouped.agg(
                F.first("embedding").alias("embedding"),
                F.min("vec_id").alias("first_id"),
                F.count("*").alias("copies"),
            )
        )
        matches_df = workspace.store(
            _find_matches(nodes_df.drop("first_id"), threshold, vectors_per_tile)
        )
        counts_df = tiles.with_edge_counts(
            nodes_df.select("node", "first_id", "copies"), matches_df
        )
        components_df = tiles.label_components(
            counts_df, tiles.resolve_roots(matches_df, workspace), workspace
        )
        joined_df = salted_join(
            workspace.store(keyed_df.select("vec_id", "node")),
            components_df,
            "node",
            ["vec_id"],
        )
        component_id = F.coalesce("component_id", "vec_id")
        return materialize(
            joined_df.select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )


def _find_matches(
    nodes_df: DataFrame, threshold: float, vectors_per_tile: int
) -> DataFrame:
    tile_counts_df = nodes_df.groupBy("group").agg(
        F.ceil(F.count("*") / vectors_per_tile).alias("n_tiles")
    )
    tiled_df = salted_join(nodes_df, tile_counts_df, "group", ["node"])
    tiled_df = tiled_df.withColumn("tile", tiles.hash_to_tile("node", "n_tiles"))
    all_tiles = F.sequence(F.lit(0), F.col("n_tiles") - 1)
    return tiles.compare_tiles(
        tiled_df, ["group"], all_tiles, partial(_compare_tile_pair, threshold)
    )


def _compare_tile_pair(threshold: float, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("tile")
    tile_ids = column_to_numpy(rows["tile"])
    copies = column_to_numpy(rows["copies"])
    roots = np.arange(len(rows))
    n_edges = np.zeros(len(rows), np.int64)
    n_left = np.count_nonzero(tile_ids == tile_ids[0])
    for left, right in _iter_similar_pairs(
        to_matrix(rows["embedding"]), n_left, threshold
    ):
        np.add.at(n_edges, left, copies[right])
        np.add.at(n_edges, right, copies[left])
        roots = merge_roots(roots, left, right)
    return build_matches_table(rows["node"], roots, n_edges)


def _iter_similar_pairs(
    vectors: np.ndarray, n_left: int, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of matching index pairs between the first ``n_left`` vectors and the rest.

    If ``n_left`` covers all vectors, perform a self-join instead.
    """
    # Scaling by a power of two preserves cosines and prevents overflow or underflow when squaring.
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    quantised = QuantisedVectors.of(vectors / norms[:, None])
    for start in range(0, n_left, ROWS_PER_MATMUL):
        rows = slice(start, min(start + ROWS_PER_MATMUL, n_left))
        columns = slice(start if n_left == len(vectors) else n_left, None)
        left, right = np.nonzero(quantised.upper_bounds(rows, columns) >= threshold)
        left = left + rows.start
        right = right + columns.start
        left, right = left[left < right], right[left < right]
        cosines = paired_dot_products(vectors, left, vectors, right) / (
            norms[left] * norms[right]
        )
        yield left[cosines >= threshold], right[cosines >= threshold]
