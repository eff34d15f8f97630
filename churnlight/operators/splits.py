"""Training, evaluation and test splits, and folds for hyperparameter search.

The random splits expect the ``DRAW`` column from :func:`churnlight.operators.sampling.with_draw`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlight.functions.expressions import column
from churnlight.operators.joins import join_group_stats
from churnlight.operators.ordered import with_row_number, with_range_buckets
from churnlight.operators.sampling import (
    DRAW,
    sample_predicate,
    sampling_hash,
    with_hash_buckets,
)

TRAIN, EVAL, TEST = "train", "eval", "test"
TRAIN_ONLY_FOLD = -1

# Each additional random decision rehashes the row's sampling hash with its own seed.
EVAL_SEED = 2


def is_on_or_after(date_column: Column, start_date: date) -> Column:
    """Return a predicate for dates on or after ``start_date``. Null dates evaluate to false."""
    return date_column.isNotNull() & (date_column >= F.lit(start_date))


def split_name(is_test: Column, eval_share: float = 0.0) -> Column:
    """Assign ``test`` where ``is_test``, ``eval`` to a random share of the rest, else ``train``."""
    split = F.when(is_test, TEST)
    if eval_share:
        split = split.when(
            sample_predicate(eval_share, sampling_hash([DRAW], EVAL_SEED)), EVAL
        )
    return split.otherwise(TRAIN).alias("split_name")


def predefined_fold(split: Column) -> Column:
    """Return the fold for a search on one fixed evaluation set, or null for test rows."""
    return F.when(split == EVAL, 0).when(split == TRAIN, TRAIN_ONLY_FOLD).alias("fold")


def split_sizes(df: DataFrame) -> dict[str, int]:
    """Return the row count for each ``split_name``."""
    sizes = [
        F.count_if(F.col("split_name") == name).alias(name)
        for name in (TRAIN, EVAL, TEST)
    ]
    return df.agg(*sizes).first().asDict()


def with_fit_flag(
    df: DataFrame, target: str, order: str, rows_per_class: int | None
) -> DataFrame:
    """Add ``for_fit``, true for each class's first ``rows_per_class`` non-test rows by ``order``.

    No row is dropped or moved: only each class's cutoff is computed, on a narrow projection.
    """
    is_eligible = F.col("split_name") != TEST
    if rows_per_class is None:
        return df.withColumn("for_fit", is_eligible)
    projected_df = df.select(column(target), order, is_eligible.alias("_may_fit"))
    numbered_df = with_row_number(
        _with_order_buckets(projected_df, order), [target, "_may_fit"], order, "_place"
    )
    selected_sort_key = F.when(
        F.col("_may_fit") & (F.col("_place") < rows_per_class), F.col(order)
    )
    cutoffs = numbered_df.groupBy(column(target)).agg(
        F.max(selected_sort_key).alias("_cut_off")
    )
    for_fit = is_eligible & (F.col(order) <= F.col("_cut_off"))
    return (
        join_group_stats(df, cutoffs, [target])
        .withColumn("for_fit", for_fit)
        .drop("_cut_off")
    )


def _with_order_buckets(df: DataFrame, order: str) -> DataFrame:
    return with_hash_buckets(df) if order == DRAW else with_range_buckets(df, order)


def with_stratified_fold(
    df: DataFrame, label: str, n_folds: int, order: str = DRAW
) -> DataFrame:
    """Add ``fold`` by sorting each class by ``order`` and splitting it into contiguous folds.

    Within a class, fold sizes differ by at most one row, and the larger folds come first.
    """
    base_size = f"(group_rows div {n_folds})"
    remainder = f"(group_rows % {n_folds})"
    fold = F.expr(
        f"if(_place < {remainder} * ({base_size} + 1), "
        f"_place div ({base_size} + 1), (_place - {remainder}) div {base_size})"
    )
    numbered_df = with_row_number(
        _with_order_buckets(df, order), [label], order, "_place"
    )
    return numbered_df.withColumn("fold", fold.cast("int")).drop("_place", "group_rows")
