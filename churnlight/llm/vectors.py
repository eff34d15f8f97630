"""Vector utilities shared by the embedding operators."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlight.llm.arrays import flatten_lists
from churnlight.llm.columns import digest

ELEMENTS_PER_CHUNK = 1 << 16


def is_valid_vector(vector: Column | str = "embedding") -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fingerprint(*values: Column | str) -> Column:
    """Compute a 128-bit hash of the values (e.g. a vector) without casting them to strings."""
    return digest(
        F.concat_ws(" ", *[F.xxhash64(F.lit(seed), *values) for seed in (1, 2)])
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    return flatten_lists(vectors).reshape(len(vectors), -1)


def paired_dot_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute ``left[left_indices[i]] @ right[right_indices[i]]`` for each ``i`` in float64."""
    products = np.empty(len(left_indices))
    chunk_size = max(1, ELEMENTS_PER_CHUNK // left.shape[1])
    for start in range(0, len(left_indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        terms = np.multiply(
            left[left_indices[chunk]], right[right_indices[chunk]], dtype=np.float64
        )
        products[chunk] = terms.sum(axis=1)
    return products
