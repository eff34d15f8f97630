"""Churn statistics by category, computed for all categorical features in one scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlight.functions.expressions import column, decimal_literal
from churnlight.functions.missing import UNKNOWN_CATEGORY
from churnlight.functions.target import Target
from churnlight.operators.features import unpivot_categories, with_feature_names
from churnlight.operators.joins import equal_on, join_tables
from churnlight.sources.scratch import materialize

MIN_SUPPORT = 0.01


def count_by_category(
    df: DataFrame, feature_names: Sequence[str], target: Target
) -> DataFrame:
    """Compute ``n_rows``, ``yes_count`` and ``no_count`` per ``feature`` and ``category``.

    Nulls are reported as ``UNKNOWN``. No categories are filtered out, so this supports streaming.
    """
    counts_df = (
        unpivot_categories(df, feature_names, UNKNOWN_CATEGORY, target.class_flags())
        .groupBy("feature_no", "category")
        .agg(F.count("*").alias("n_rows"), *Target.class_counts())
    )
    return with_feature_names(counts_df, feature_names)


def filter_by_min_support(
    counts_df: DataFrame, support: Column, min_share: float
) -> DataFrame:
    """Keep the categories whose ``support`` is at least ``min_share`` of all rows.

    Every row belongs to one category per feature, so the total row count can be derived from
    ``counts_df``. It is read twice and should be materialized.
    """
    totals_df = counts_df.groupBy("feature").agg(F.sum("n_rows").alias("n_all"))
    joined_df = counts_df.join(F.broadcast(totals_df), "feature")
    return joined_df.filter(
        support >= F.col("n_all") * decimal_literal(min_share)
    ).drop("n_all")


def compute_class_rates(
    counts_df: DataFrame, min_share: float = MIN_SUPPORT, positive_weight: float = 1.0
) -> DataFrame:
    """Compute class percentages for each category that meets the minimum support.

    ``counts_df`` is the materialized output of :func:`count_by_category`. If positives were
    oversampled, ``positive_weight`` scales them back to their true share. Support is checked
    before weighting.
    """
    total = F.col("yes_count") + F.col("no_count")
    yes_weighted = F.col("yes_count") * float(positive_weight)
    total_weighted = yes_weighted + F.col("no_count")
    return filter_by_min_support(counts_df, total, min_share).select(
        "feature",
        "category",
        "yes_count",
        "no_count",
        total.alias("total"),
        yes_weighted.alias("yes_weighted"),
        total_weighted.alias("total_weighted"),
        F.try_divide(100 * yes_weighted, total_weighted).alias("yes_percent"),
        F.try_divide(100 * F.col("no_count"), total_weighted).alias("no_percent"),
    )


def compute_class_shares(
    df: DataFrame,
    feature_names: Sequence[str],
    target_col: str,
    min_share: float = MIN_SUPPORT,
) -> DataFrame:
    """Compute ``n_rows`` and ``percent`` per category for every observed target value.

    A category is kept if its rows with a non-null target make up at least ``min_share`` of all
    rows. Classes absent from a category are included with a count of zero.
    """
    unpivoted_df = unpivot_categories(
        df, feature_names, UNKNOWN_CATEGORY, [column(target_col).alias("outcome")]
    )
    counts_df = unpivoted_df.groupBy("feature_no", "category", "outcome").agg(
        F.count("*").alias("n_rows")
    )
    counts_df = materialize(with_feature_names(counts_df, feature_names))
    totals_df = counts_df.groupBy("feature", "category").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.when(F.col("outcome").isNotNull(), F.col("n_rows"))).alias("total"),
    )
    frequent_df = materialize(
        filter_by_min_support(totals_df, F.col("total"), min_share)
    )
    classes_df = counts_df.select("feature", "outcome").dropna().distinct()
    grid_df = join_tables(
        classes_df, frequent_df, equal_on("feature"), ["category", "total"], "inner"
    )
    dense_df = grid_df.join(
        counts_df, ["feature", "category", "outcome"], "left"
    ).fillna(0, "n_rows")
    percent = F.expr("100 * n_rows / total AS percent")
    return dense_df.select(
        "feature", "category", F.col("outcome").alias(target_col), "n_rows", percent
    )


def compute_predicted_rates(
    scored_df: DataFrame,
    feature_names: Sequence[str],
    target: Target,
    min_share: float = MIN_SUPPORT,
) -> DataFrame:
    """Compute mean ``probability`` and observed rate for categories meeting the minimum support."""
    rates_df = (
        unpivot_categories(
            scored_df,
            feature_names,
            UNKNOWN_CATEGORY,
            [target.label(), F.col("probability")],
        )
        .groupBy("feature_no", "category")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("probability").alias("predicted_rate"),
            F.avg("label").alias("observed_rate"),
        )
    )
    return filter_by_min_support(
        materialize(with_feature_names(rates_df, feature_names)),
        F.col("n_rows"),
        min_share,
    )
