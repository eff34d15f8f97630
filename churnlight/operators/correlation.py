"""Pairwise Pearson correlation of all features, using pairwise-complete observations.

Spark's built-in correlation matrix cannot skip missing values, and one ``corr`` aggregate per pair
means tens of thousands of expressions for a wide table. Instead, each partition is reduced to the
moments of all pairs using matrix products, and Spark merges those partial moments.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlight.functions.expressions import quoted
from churnlight.operators.features import lookup_feature_name
from churnlight.operators.sizing import repartition_for_parallelism

MOMENT_SCHEMA = (
    "a int, b int, n bigint, mean_a double, mean_b double, squares_a double, squares_b double, "
    "products double"
)
CANCELLATION_THRESHOLD = 1e-4


class PairMoments(NamedTuple):
    """Moment matrices where entry [a, b] describes feature a over the rows with both a and b."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _compute_batch_moments(batch: pa.RecordBatch) -> PairMoments:
    values = np.stack([array.to_numpy(zero_copy_only=False) for array in batch.columns])
    present = np.isfinite(values)
    # Shift each feature by one of its own values so that a constant feature becomes exactly zero.
    shift = np.where(
        present.any(1), values[np.arange(len(values)), present.argmax(1)], 0.0
    )
    shifted = np.where(present, values - shift[:, None], 0.0)
    weights = present.astype(float)
    n = weights @ weights.T
    sums = shifted @ weights.T
    raw_squares = shifted**2 @ weights.T
    offset = sums / np.maximum(n, 1)
    products = shifted @ shifted.T - sums * offset.T
    moments = PairMoments(
        n, shift[:, None] + offset, raw_squares - sums * offset, products
    )
    # Recompute pairs whose values are far enough from the shift to cause catastrophic cancellation.
    unstable = moments.squares < CANCELLATION_THRESHOLD * raw_squares
    for a, b in np.argwhere(np.triu(unstable | unstable.T)):
        pair = values[[a, b]][:, present[a] & present[b]]
        centred = pair - pair[:, :1]
        offset = centred.mean(1)
        centred -= offset[:, None]
        moments.mean[[a, b], [b, a]] = pair[:, 0] + offset
        moments.squares[[a, b], [b, a]] = (centred**2).sum(1)
        moments.products[[a, b], [b, a]] = centred[0] @ centred[1]
    return moments


def _merge_moments(first: PairMoments, second: PairMoments) -> PairMoments:
    n = first.n + second.n
    weight = second.n / np.maximum(n, 1)
    delta = second.mean - first.mean
    return PairMoments(
        n,
        np.where(first.n > 0, first.mean + delta * weight, second.mean),
        first.squares + second.squares + first.n * weight * delta * delta,
        first.products + second.products + first.n * weight * delta * delta.T,
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_moments = (
        _compute_batch_moments(batch) for batch in batches if batch.num_rows
    )
    if (first := next(batch_moments, None)) is not None:
        n, mean, squares, products = reduce(_merge_moments, batch_moments, first)
        a, b = np.argwhere(np.triu(n > 0)).astype(np.int32).T
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "n": n[a, b].astype(np.int64),
                "mean_a": mean[a, b],
                "mean_b": mean[b, a],
                "squares_a": squares[a, b],
                "squares_b": squares[b, a],
                "products": products[a, b],
            }
        )


def compute_correlations(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``feature_a``, ``feature_b``, ``n_rows`` and ``r`` for every ordered pair in one scan.

    ``r`` is null if either feature is constant over the pair's rows.
    """
    cast_exprs = [f"double({quoted(name)}) AS x{i}" for i, name in enumerate(names)]
    partial_moments = repartition_for_parallelism(
        df.selectExpr(*cast_exprs)
    ).mapInArrow(_compute_partition_moments, MOMENT_SCHEMA)

    # Each pair has one row per partition. Shifting by the largest one's mean keeps constants exact.
    pair_window = Window.partitionBy("a", "b").orderBy(F.desc("n"), "mean_a", "mean_b")
    deltas = {
        f"gap_{x}": F.col(f"mean_{x}") - F.first(f"mean_{x}").over(pair_window)
        for x in "ab"
    }

    def pooled_sql(moment: str, x: str, y: str) -> str:
        shifted_sum = f"sum({moment} + n * gap_{x} * gap_{y})"
        return f"({shifted_sum} - sum(n * gap_{x}) * sum(n * gap_{y}) / sum(n))"

    scale = f"sqrt({pooled_sql('squares_a', 'a', 'a')}) * sqrt({pooled_sql('squares_b', 'b', 'b')})"
    r = F.expr(f"try_divide({pooled_sql('products', 'a', 'b')}, {scale})")
    upper_triangle = (
        partial_moments.withColumns(deltas)
        .groupBy("a", "b")
        .agg(
            F.sum("n").alias("n_rows"),
            F.when(F.abs(r) > 1, F.signum(r)).otherwise(r).alias("r"),
        )
    )

    n_features = len(names)
    matrix_indices = df.sparkSession.range(n_features * n_features).selectExpr(
        f"int(id div {n_features}) AS row_no", f"int(id % {n_features}) AS column_no"
    )
    join_condition = F.expr(
        "a = least(row_no, column_no) AND b = greatest(row_no, column_no)"
    )
    return matrix_indices.join(upper_triangle, join_condition, "left").select(
        lookup_feature_name(names, "row_no").alias("feature_a"),
        lookup_feature_name(names, "column_no").alias("feature_b"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        "r",
    )


class CorrelatedGroup(NamedTuple):
    """A group's leader and each member's ``r`` with it, in feature order (None for the leader)."""

    leader: str
    members: dict[str, float | None]


def find_correlated_groups(
    df: DataFrame, names: Sequence[str], threshold: float
) -> list[CorrelatedGroup]:
    """Group features greedily in list order; each ungrouped feature becomes a new group's leader.

    A group contains all features with ``|r| >= threshold`` to its leader, so groups can overlap.
    Only pairs meeting the threshold are collected, so the feature count bounds driver memory.
    """
    correlations = {}
    if len(names) > 1:
        pairs = (
            compute_correlations(df, names)
            .filter(F.abs("r").between(threshold, 1.0))
            .collect()
        )
        correlations = {(pair.feature_a, pair.feature_b): pair.r for pair in pairs}
    correlations.update({(name, name): None for name in names})
    groups: list[CorrelatedGroup] = []
    for leader in names:
        if not any(leader in group.members for group in groups):
            members = {
                name: correlations[leader, name]
                for name in names
                if (leader, name) in correlations
            }
            groups.append(CorrelatedGroup(leader, members))
    return groups
