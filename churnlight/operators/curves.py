"""Exact threshold metrics for any number of models: ROC, AUC, precision, recall and F1.

The operators share one input schema, *outcomes*: the grouping columns ``by``, a finite ``score``,
and the ``positives`` and ``negatives`` counts that the row represents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlight.functions.expressions import array_literal
from churnlight.functions.missing import is_finite
from churnlight.operators.joins import join_group_stats
from churnlight.operators.ordered import (
    RunningAggregate,
    with_bucket_index,
    with_running_aggregates,
    with_range_buckets,
)
from churnlight.sources.scratch import materialize

F1_EPSILON = 1e-8
SKETCH_ACCURACY = 4_000


def _outcome_columns(score: Column, label: Column) -> list[Column]:
    positives = label.cast("long")
    normalized_score = (score.cast("double") + 0.0).alias(
        "score"
    )  # Converts -0.0 to 0.0.
    return [
        normalized_score,
        positives.alias("positives"),
        (1 - positives).alias("negatives"),
    ]


def to_outcomes(
    df: DataFrame, by: Sequence[str], score: Column, label: Column
) -> DataFrame:
    """Convert each row with a finite score to one outcome row."""
    return df.filter(is_finite(score)).select(*by, *_outcome_columns(score, label))


def sum_class_counts() -> list[Column]:
    """Return aggregate expressions that sum ``positives`` and ``negatives``."""
    return [
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
    ]


def count_by_score(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate outcomes to one row per group and distinct score."""
    return outcomes.groupBy(*by, "score").agg(*sum_class_counts())


def materialize_score_counts(
    df: DataFrame, by: Sequence[str], score: Column, label: Column
) -> DataFrame:
    """Materialize class counts per distinct finite score, so each score is evaluated only once."""
    counts = materialize(
        count_by_score(df.select(*by, *_outcome_columns(score, label)), by)
    )
    return counts.filter(is_finite(F.col("score")))


def rank_scores(
    outcomes: DataFrame, by: Sequence[str], distinct: bool = False
) -> DataFrame:
    """Return one row per group and distinct score, with the cumulative counts the curves need.

    ``tp`` and ``fp`` count the rows at or above the score, ``n_positive`` and ``n_negative`` are
    the group totals, and ``next_lower`` is the outcome of the next lower score. Set ``distinct`` if
    the outcomes are already aggregated by score.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts = outcomes if distinct else count_by_score(outcomes, by)
    ranked = with_running_aggregates(
        with_range_buckets(counts, "score", like=outcomes),
        by,
        "score",
        positives_below=RunningAggregate(F.sum, positives, "before"),
        negatives_below=RunningAggregate(F.sum, negatives, "before"),
        n_positive=RunningAggregate(F.sum, positives, "all"),
        n_negative=RunningAggregate(F.sum, negatives, "all"),
        next_lower=RunningAggregate(
            F.max, F.struct("score", positives, negatives), "before"
        ),
    )
    return ranked.selectExpr(
        "* EXCEPT (positives_below, negatives_below)",
        "n_positive - coalesce(positives_below, 0) AS tp",
        "n_negative - coalesce(negatives_below, 0) AS fp",
    )


def compute_roc_auc(
    ranked: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative``, ``auc`` and any ``extra_aggs`` for each group.

    ``auc`` is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counting as half. It is null if either class is absent.
    """
    u_statistic = F.expr("sum(negatives * (tp - positives / 2))")
    n_positive = F.max("n_positive")
    n_negative = F.max("n_negative")
    return ranked.groupBy(*by).agg(
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        F.try_divide(u_statistic, n_positive.cast("double") * n_negative).alias("auc"),
        *extra_aggs,
    )


def compute_overall_auc(df: DataFrame, score: Column, label: Column) -> float | None:
    """Compute the exact ROC AUC over all rows, evaluating the score only once per row."""
    by = ["_everything"]
    counts = materialize_score_counts(
        df.withColumn("_everything", F.lit(0)), by, score, label
    )
    auc_row = compute_roc_auc(rank_scores(counts, by, distinct=True), by).first()
    return auc_row.auc if auc_row else None


def compute_metric_curve(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute accuracy, precision, recall and F1 with each distinct score as the threshold."""
    curve = ranked.selectExpr(
        *by,
        "score AS threshold",
        "tp",
        "fp",
        "(tp + n_negative - fp) / (n_positive + n_negative) AS accuracy",
        "tp / (tp + fp) AS precision",
        "try_divide(tp, n_positive) AS recall",
    )
    precision = F.col("precision")
    recall = F.col("recall")
    return curve.withColumn(
        "f1_score", 2 * precision * recall / (precision + recall + F1_EPSILON)
    )


def _roc_rate_columns() -> list[Column]:
    return [
        F.try_divide("tp", "n_positive").alias("true_positive_rate"),
        F.try_divide("fp", "n_negative").alias("false_positive_rate"),
    ]


def compute_roc_curve(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ROC curve, starting at the origin with a threshold above the highest score.

    An intermediate point is dropped as redundant if the next lower score has the same class counts.
    """
    is_highest = "tp = positives AND fp = negatives"
    is_redundant = (
        "positives <=> next_lower.positives AND negatives <=> next_lower.negatives"
    )
    point = "struct(score AS threshold, tp, fp)"
    origin = "struct(score + 1 AS threshold, 0L AS tp, 0L AS fp)"
    points = f"inline(if({is_highest}, array({origin}, {point}), array({point})))"
    return (
        ranked.filter(f"{is_highest} OR NOT ({is_redundant})")
        .selectExpr(*by, "n_positive", "n_negative", points)
        .select(*by, "threshold", *_roc_rate_columns())
    )


def find_youden_thresholds(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the ``threshold`` maximizing Youden's J (TPR - FPR) for each group with both classes.

    Ties resolve to the highest threshold, so a model that never beats chance gets the ROC origin.
    The result includes ``youden_j``, both rates, the class sizes, and the ``positives_above`` and
    ``negatives_above`` counts of rows that score strictly above the threshold.
    """
    # Compare integer numerators over a common denominator so that ties are detected exactly.
    j_numerator = (
        "cast(tp AS decimal(19)) * n_negative - cast(fp AS decimal(19)) * n_positive"
    )
    candidate = f"struct({j_numerator} AS gap, score AS threshold, tp, fp, positives, negatives)"
    origin = (
        "struct(0 AS gap, max(score) + 1 AS threshold, 0L AS tp, 0L AS fp, 0L AS positives, "
        "0L AS negatives)"
    )
    best = (
        ranked.filter("n_positive > 0 AND n_negative > 0")
        .groupBy(*by, "n_positive", "n_negative")
        .agg(F.expr(f"greatest(max({candidate}), {origin})").alias("best"))
        .select(*by, "n_positive", "n_negative", "best.*")
    )
    return best.select("*", *_roc_rate_columns()).selectExpr(
        *by,
        "threshold",
        "true_positive_rate - false_positive_rate AS youden_j",
        "true_positive_rate",
        "false_positive_rate",
        "n_positive",
        "n_negative",
        "tp - positives AS positives_above",
        "fp - negatives AS negatives_above",
    )


def compute_approx_roc_curve(
    outcomes: DataFrame, by: Sequence[str], max_points: int = 1_000
) -> DataFrame:
    """Approximate the ROC curve and its ``auc`` using at most ``max_points`` exact points.

    ``outcomes`` must be unaggregated; it is scanned twice and never sorted or shuffled. Scores are
    binned by approximate quantiles of the positives. A score equal to a bin edge gets its own bin,
    so heavily tied scores do not distort the curve. Any other bin holds at most about
    ``2 / max_points`` of the positives, which limits the AUC error to about ``1 / max_points``.
    """
    n_edges = (max_points - 1) // 2
    probabilities = array_literal(
        [i / (n_edges + 1) for i in range(1, n_edges + 1)], "double"
    )
    edges = (
        outcomes.filter("positives > 0")
        .groupBy(*by)
        .agg(
            F.percentile_approx("score", probabilities, SKETCH_ACCURACY).alias("edges")
        )
    )
    bins = (
        with_bucket_index(
            join_group_stats(outcomes, edges, by), "edge_no", "score", "edges", n_edges
        )
        .groupBy(*by, "edge_no", F.expr("get(edges, edge_no) <=> score"))
        .agg(F.min("score").alias("threshold"), *sum_class_counts())
    )
    window = Window.partitionBy(*by)
    cumulative_window = window.orderBy(F.desc("threshold"))
    points = bins.withColumns(
        {
            "tp": F.sum("positives").over(cumulative_window),
            "fp": F.sum("negatives").over(cumulative_window),
            "n_positive": F.sum("positives").over(window),
            "n_negative": F.sum("negatives").over(window),
        }
    ).filter("n_negative > 0")
    auc = F.sum(
        F.expr("negatives * (tp - positives / 2) / n_positive / n_negative")
    ).over(window)
    return points.select(*by, "threshold", *_roc_rate_columns(), auc.alias("auc"))
