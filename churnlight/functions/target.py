"""Expressions that convert target values to labels and weights, and margins to probabilities."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlight.errors import ConfigError
from churnlight.functions.expressions import column


@dataclass(frozen=True)
class Target:
    """The target column and its positive and negative class values, which are matched exactly."""

    name: str = "churn"
    positive: str | int | bool = "Yes"
    negative: str | int | bool = "No"

    def is_positive(self) -> Column:
        return column(self.name).eqNullSafe(self.positive)

    def is_negative(self) -> Column:
        return column(self.name).eqNullSafe(self.negative)

    def label(self) -> Column:
        """Return the label: 1 for the positive class, 0 for anything else, including null."""
        return self.is_positive().cast("int").alias("label")

    def class_flags(self) -> list[Column]:
        """Return profiling flags ``is_yes`` and ``is_no``, both false for unrecognized values."""
        return [self.is_positive().alias("is_yes"), self.is_negative().alias("is_no")]

    @staticmethod
    def class_counts() -> list[Column]:
        """Return the ``yes_count`` and ``no_count`` aggregates over :meth:`class_flags`."""
        return [
            F.count_if("is_yes").alias("yes_count"),
            F.count_if("is_no").alias("no_count"),
        ]


def class_weight(label: Column, positive_weight: float) -> Column:
    """Return the sample weight: ``positive_weight`` for label 1, otherwise 1."""
    if not positive_weight > 0:
        raise ConfigError(
            f"The weight of the positive class must be above 0: {positive_weight}"
        )
    return F.when(label == 1, float(positive_weight)).otherwise(1.0).alias("weight")


def probability(margin: Column) -> Column:
    """Convert log odds to a probability with the sigmoid. Extreme margins saturate at 0 or 1."""
    return 1.0 / (1.0 + F.exp(-margin))
