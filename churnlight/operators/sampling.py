"""Deterministic sampling: per-row sampling hashes, random ordering and exact-size samples.

Sampling uses a seeded hash instead of ``rand()``. The hash is stable across passes, partitionings
and retries, so a row cannot move between samples or splits when an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlight.functions.expressions import quoted
from churnlight.operators.ordered import SLICE, with_row_number
from churnlight.session import run_concurrently, get_shuffle_partitions

DRAW = "_draw"
RANDOM_SORT = "random_sort"
DRAW_BITS = 63
COPIES_PER_BLOCK = 50_000
BUCKET_BITS = 10
SORTABLE_DRAWS = 50_000


def sampling_hash(columns: Sequence[str], seed: int) -> Column:
    """Return a deterministic hash of the seed and column values, uniform in [0, 2**63)."""
    # xxhash64 skips nulls, so include null indicators to distinguish (null, 1) from (1, null).
    hash_args = ", ".join(f"{quoted(name)}, {quoted(name)} IS NULL" for name in columns)
    return F.expr(f"shiftrightunsigned(xxhash64({int(seed)}L, {hash_args}), 1)")


def with_draw(
    df: DataFrame, seed: int, key: Sequence[str] = (), blind_to: Sequence[str] = ()
) -> DataFrame:
    """Add ``DRAW``, a sampling hash that is independent from row to row.

    A unique ``key`` avoids any shuffle. Without one, duplicate rows are counted and each copy is
    hashed with its own index. The columns in ``blind_to`` are then excluded from the hash.
    """
    if key:
        return df.withColumn(DRAW, sampling_hash(key, seed))
    names = [quoted(name) for name in df.columns]
    block_starts_sql = (
        f"explode(sequence(0L, _copies - 1, {COPIES_PER_BLOCK})) AS _first"
    )
    copy_indices_sql = f"explode(sequence(_first, least(_first + {COPIES_PER_BLOCK}, _copies) - 1)) AS _copy"
    hash_cols = [name for name in df.columns if name not in blind_to]
    return (
        df.groupBy(*names)
        .agg(F.count("*").alias("_copies"))
        .selectExpr("*", block_starts_sql)
        # Explode heavily duplicated rows block by block across multiple tasks.
        .repartition(sampling_hash([*hash_cols, "_first"], seed))
        .selectExpr(*names, copy_indices_sql)
        .select(*names, sampling_hash([*hash_cols, "_copy"], seed).alias(DRAW))
    )


def sample_predicate(share: float, hash_col: Column | None = None) -> Column:
    """Return a predicate that samples ``share`` of the rows by ``hash_col`` (default ``DRAW``)."""
    return (F.col(DRAW) if hash_col is None else hash_col) <= int(
        share * 2**DRAW_BITS
    ) - 1


def with_hash_buckets(hashed_df: DataFrame) -> DataFrame:
    """Add ``SLICE`` for ordering by ``DRAW``. The hash is uniform, so its leading bits suffice."""
    bits = (16 * get_shuffle_partitions(hashed_df.sparkSession)).bit_length()
    return hashed_df.withColumn(SLICE, F.shiftright(DRAW, DRAW_BITS - bits))


def with_random_order(
    hashed_df: DataFrame, by: Sequence[str], name: str = RANDOM_SORT
) -> DataFrame:
    """Number each group's rows consecutively from 1, ordered by sampling hash."""
    numbered_df = with_row_number(with_hash_buckets(hashed_df), by, DRAW, name)
    return numbered_df.withColumn(name, F.col(name) + 1).drop("group_rows")


class SampleCutoffFinder:
    """Finds the hash cutoff that selects an exact number of rows, without shuffling them."""

    def __init__(self, hashed_df: DataFrame):
        self._draws = hashed_df.select(DRAW)
        self._buckets = self._count_buckets(self._draws, DRAW_BITS - BUCKET_BITS)
        self.n_rows = sum(n_rows for _, n_rows in self._buckets)

    def winners(self, size: int) -> Column:
        """Return a predicate for the ``size`` rows with the lowest hashes, or all rows if fewer."""
        if not 0 < size < self.n_rows:
            return F.lit(size > 0)
        buckets = self._buckets
        shift = DRAW_BITS - BUCKET_BITS
        while True:
            for bucket, n_rows in buckets:
                if size <= n_rows:
                    break
                size -= n_rows
            bucket_df = self._draws.filter(F.shiftright(DRAW, shift) == bucket)
            if n_rows <= SORTABLE_DRAWS or shift == 0:
                return (
                    F.col(DRAW)
                    <= bucket_df.orderBy(DRAW).offset(size - 1).first()[DRAW]
                )
            shift = max(shift - BUCKET_BITS, 0)
            buckets = self._count_buckets(bucket_df, shift)

    @staticmethod
    def _count_buckets(hashed_df: DataFrame, shift: int) -> list[tuple[int, int]]:
        return sorted(hashed_df.groupBy(F.shiftright(DRAW, shift)).count().collect())


def exact_sample(hashed_df: DataFrame, share: float) -> DataFrame:
    """Sample exactly floor(n * share) of the n rows, uniformly and without replacement."""
    cutoff_finder = SampleCutoffFinder(hashed_df)
    return hashed_df.filter(
        cutoff_finder.winners(int(cutoff_finder.n_rows * Fraction(str(share))))
    )


class BalancedSample(NamedTuple):
    """The predicate that selects a balanced sample, and the class sizes before sampling."""

    is_drawn: Column
    n_positive: int
    n_negative: int

    @property
    def positive_weight(self) -> float:
        """The weight for sampled positives that restores the original class ratio."""
        return (
            self.n_positive / self.n_negative
            if self.n_positive and self.n_negative
            else 1.0
        )


def balance_classes(
    hashed_df: DataFrame, is_positive: Column, is_negative: Column, rows_per_class: int
) -> BalancedSample:
    """Downsample both classes to the minority class size, capped at ``rows_per_class``."""
    positives, negatives = run_concurrently(
        hashed_df.sparkSession,
        [
            partial(SampleCutoffFinder, hashed_df.filter(in_class))
            for in_class in (is_positive, is_negative)
        ],
    )
    size = min(rows_per_class, positives.n_rows, negatives.n_rows)
    is_sampled = (is_positive & positives.winners(size)) | (
        is_negative & negatives.winners(size)
    )
    return BalancedSample(is_sampled, positives.n_rows, negatives.n_rows)
