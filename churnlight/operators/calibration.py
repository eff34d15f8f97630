"""Calibration (predicted versus observed rates by score bin) and score distributions by class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlight.functions.bins import bin_index, bin_range
from churnlight.functions.expressions import array_literal
from churnlight.operators.curves import SKETCH_ACCURACY
from churnlight.operators.distributions import build_dense_histograms
from churnlight.operators.joins import join_group_stats


def _group_sum_aggregates() -> list[Column]:
    return [
        F.expr("sum(positives + negatives) AS n_rows"),
        F.expr("sum(score * (positives + negatives)) AS score_sum"),
        F.expr("sum(positives) AS positives"),
    ]


def _group_rate_aggregates() -> list[Column]:
    return [
        F.expr("coalesce(sum(n_rows), 0) AS n_rows"),
        F.expr("sum(score_sum) / sum(n_rows) AS churn_score"),
        F.expr("sum(positives) / sum(n_rows) AS true_score"),
    ]


def compute_calibration_bins(
    ranked_df: DataFrame, group_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean score (``churn_score``) and observed rate (``true_score``) per quantile bin.

    The quantiles are exact: edge k lies at position k * (n - 1) / n_bins of the sorted scores, and
    duplicate edges are dropped. Bins include their upper edge, so tied scores stay together. Edges
    are compared with scores by rank alone, so rounding in interpolated edges cannot put a row in
    the wrong bin. A model whose scores are all equal produces no bins.
    """
    max_rank = "(n_positive + n_negative - 1)"
    first_rank = "(n_positive + n_negative - tp - fp)"
    last_rank = f"({first_rank} + positives + negatives - 1)"
    edges_below = f"({n_bins} * {first_rank} + {max_rank} - 1) div {max_rank}"
    edges_up_to = f"{n_bins} * {last_rank} div {max_rank} + 1"
    bins_df = (
        ranked_df.filter("positives + negatives < n_positive + n_negative")
        .groupBy(*group_cols, F.expr(edges_below).alias("edges_below"))
        .agg(
            *_group_sum_aggregates(), F.expr(f"max({edges_up_to})").alias("edges_up_to")
        )
    )
    # Only a bin's highest score can be an edge; if it matches several, all but one are duplicates.
    duplicates = F.expr("greatest(edges_up_to - edges_below - 1, 0)")
    duplicates_below = (
        F.sum(duplicates).over(Window.partitionBy(*group_cols).orderBy("edges_below"))
        - duplicates
    )
    score_group = F.greatest(
        F.col("edges_below") - duplicates_below - 1, F.lit(0)
    ).cast("int")
    numbered_df = bins_df.withColumn("score_group", score_group)
    return numbered_df.groupBy(*group_cols, "score_group").agg(
        *_group_rate_aggregates()
    )


def approx_calibration_bins(
    scored_df: DataFrame, group_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Approximate :func:`compute_calibration_bins` with a quantile sketch to avoid sorting.

    ``scored_df`` has one outcome per row. Each row goes to the first bin whose ``upper_edge`` is at
    least its score. Given the edges, all statistics are exact. Empty bins are included.
    """
    quantiles = array_literal([i / n_bins for i in range(1, n_bins)], "double")
    inner_edges = F.percentile_approx("score", quantiles, SKETCH_ACCURACY)
    edges_df = scored_df.groupBy(*group_cols).agg(
        F.array_append(inner_edges, F.max("score")).alias("edges")
    )
    edges_below = " + ".join(f"int(edges[{i}] < score)" for i in range(n_bins))
    nonempty_bins_df = (
        join_group_stats(scored_df, edges_df, group_cols)
        .groupBy(*group_cols, "edges", F.expr(edges_below).alias("filled_group"))
        .agg(F.struct(*_group_sum_aggregates()).alias("sums"))
    )
    return (
        nonempty_bins_df.select(
            "*", F.posexplode("edges").alias("score_group", "upper_edge")
        )
        .withColumn(
            "sums", F.when(F.col("score_group") == F.col("filled_group"), F.col("sums"))
        )
        .select(*group_cols, "score_group", "upper_edge", "sums.*")
        .groupBy(*group_cols, "score_group", "upper_edge")
        .agg(*_group_rate_aggregates())
    )


def compute_score_histograms(
    scored_df: DataFrame, group_cols: Sequence[str], n_bins: int = 100
) -> DataFrame:
    """Compute a score histogram per group and ``label``, each over its own score range."""
    unpivot_sql = "stack(2, 1, positives, 0, negatives) AS (label, n)"
    unpivoted_df = scored_df.selectExpr(*group_cols, "score", unpivot_sql).filter(
        "n > 0"
    )
    histogram_keys = [*group_cols, "label"]
    ranges_df = unpivoted_df.groupBy(*histogram_keys).agg(
        *bin_range(F.min("score"), F.max("score"))
    )
    binned_df = join_group_stats(unpivoted_df, ranges_df, histogram_keys).withColumns(
        {
            "n_bins": F.lit(n_bins),
            "bin_no": bin_index(
                F.col("score"), F.col("low"), F.col("high"), F.lit(n_bins)
            ),
        }
    )
    return build_dense_histograms(binned_df, histogram_keys, "n").select(
        *histogram_keys, "bin_no", "low", "high", "n_rows", "density"
    )
