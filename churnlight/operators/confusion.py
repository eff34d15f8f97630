"""Confusion matrices. A row is predicted positive if its score is strictly above the threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlight.functions.expressions import double_sql
from churnlight.operators.curves import find_youden_thresholds

# Confusion matrix cells, keyed by (true label, predicted label).
CONFUSION_CELLS = {(0, 0): "tn", (0, 1): "fp", (1, 0): "fn", (1, 1): "tp"}


def count_at_thresholds(
    scored_df: DataFrame, group_cols: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group at each given ``threshold``.

    All thresholds are computed in a single aggregation, so this supports streaming.
    """

    def build_matrix_sql(threshold: str) -> str:
        return (
            f"struct({threshold} AS threshold, "
            f"sum(if(score > {threshold}, positives, 0)) AS tp, "
            f"sum(if(score > {threshold}, negatives, 0)) AS fp, "
            f"sum(if(score > {threshold}, 0, positives)) AS fn, "
            f"sum(if(score > {threshold}, 0, negatives)) AS tn)"
        )

    matrices_sql = ", ".join(
        build_matrix_sql(double_sql(value)) for value in dict.fromkeys(thresholds)
    )
    counts_df = scored_df.groupBy(*group_cols).agg(
        F.expr(f"array({matrices_sql})").alias("matrices")
    )
    return counts_df.select(*group_cols, F.inline("matrices"))


def count_at_youden_threshold(
    ranked_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute confusion counts from ranked scores at each group's Youden threshold.

    Only groups that contain both classes are returned.
    """
    return find_youden_thresholds(ranked_df, group_cols).selectExpr(
        *group_cols,
        "threshold",
        "positives_above AS tp",
        "negatives_above AS fp",
        "n_positive - positives_above AS fn",
        "n_negative - negatives_above AS tn",
    )


def unpivot_confusion_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Unpivot each matrix to four rows, with ``n_rows`` and its share of column, row and total."""

    def build_cell_sql(true_label: int, predicted_label: int) -> str:
        n_rows = CONFUSION_CELLS[true_label, predicted_label]
        column_total = f"{CONFUSION_CELLS[0, predicted_label]} + {CONFUSION_CELLS[1, predicted_label]}"
        row_total = (
            f"{CONFUSION_CELLS[true_label, 0]} + {CONFUSION_CELLS[true_label, 1]}"
        )
        return (
            f"struct({true_label} AS true_label, {predicted_label} AS predicted_label, {n_rows} AS n_rows, "
            f"try_divide({n_rows}, {column_total}) AS share_of_pred, "
            f"try_divide({n_rows}, {row_total}) AS share_of_true, "
            f"try_divide({n_rows}, tp + fp + fn + tn) AS share_of_all)"
        )

    cells_sql = ", ".join(build_cell_sql(*labels) for labels in CONFUSION_CELLS)
    return counts_df.selectExpr(*group_cols, "threshold", f"inline(array({cells_sql}))")
