"""Streaming monitoring metrics. State size grows with the number of groups, not rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from churnlight.functions.target import Target
from churnlight.operators.categories import (
    MIN_SUPPORT,
    count_by_category,
    compute_class_rates,
)
from churnlight.operators.confusion import count_at_thresholds
from churnlight.operators.profile import compute_numeric_moments
from churnlight.streaming.base import RunningAggregate


class CategoryMonitor(RunningAggregate):
    """Tracks class counts per category. Rare categories are kept, since they may become common."""

    def __init__(
        self, rows: DataFrame, features: Sequence[str], target: Target, folder: str
    ):
        super().__init__(
            count_by_category(rows, features, target), ["feature", "category"], folder
        )

    def rates(self, min_support: float = MIN_SUPPORT) -> DataFrame:
        """Return class percentages for the categories that currently meet ``min_support``."""
        return compute_class_rates(self.stored(), min_support)


class NumericMonitor(RunningAggregate):
    """Tracks count, missing rate, mean and standard deviation per numeric feature and group."""

    def __init__(
        self, rows: DataFrame, features: Sequence[str], by: Sequence[str], folder: str
    ):
        super().__init__(
            compute_numeric_moments(rows, features, by), [*by, "feature"], folder
        )


class ConfusionMonitor(RunningAggregate):
    """Tracks confusion matrix counts and accuracy per group at a fixed threshold."""

    def __init__(
        self, outcomes: DataFrame, by: Sequence[str], threshold: float, folder: str
    ):
        counts = count_at_thresholds(outcomes, by, [threshold])
        accuracy = "(tp + tn) / (tp + fp + fn + tn) AS accuracy"
        super().__init__(
            counts.selectExpr(*by, "tp", "fp", "fn", "tn", accuracy), by, folder
        )
