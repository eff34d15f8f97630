"""Outlier filtering using the narrowest interval around the mean that covers most values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlight.functions.expressions import decimal_literal

# An interval extends at most 3 units from the mean; a unit is the standard deviation plus 10.
MAX_UNITS = 3
DEVIATION_PADDING = 10


@dataclass(frozen=True)
class CoverageRule:
    """Widen the interval in steps of ``1 / steps_per_unit`` until coverage exceeds ``share``."""

    share: float = 0.9
    steps_per_unit: int = 100

    @property
    def last_step(self) -> int:
        return MAX_UNITS * self.steps_per_unit

    def bounds(self, step: Column) -> tuple[Column, Column]:
        """Return the lower and upper bounds at ``step``, from the ``mean`` and ``std`` columns."""
        half_width = step / self.steps_per_unit * (F.col("std") + DEVIATION_PADDING)
        return F.col("mean") - half_width, F.col("mean") + half_width


def compute_coverage_intervals(
    values: DataFrame, feature_stats: DataFrame, rule: CoverageRule, key: str
) -> DataFrame:
    """Compute each feature's coverage interval in a single pass instead of one pass per step.

    ``values`` holds the feature ``key``, a ``value`` and its ``n_rows``. ``feature_stats`` holds
    one row per feature with ``mean`` and ``std``; features with a null ``std`` are skipped.

    The result has ``step_no``, ``reached``, ``x_min`` and ``x_max``, plus the counts ``n_values``,
    ``n_missing`` and ``n_inside``. ``least_inside``, ``greatest_inside`` and ``n_entries_inside``
    are the minimum, maximum and unweighted row count of ``values`` within the interval.
    """
    value, step = F.col("value"), F.col("step")
    feature_stats = feature_stats.filter(F.col("std").isNotNull()).select(
        key, "mean", "std"
    )
    distance = F.abs(value - F.col("mean")) / (F.col("std") + DEVIATION_PADDING)
    estimated_step = F.greatest(
        F.ceil(F.least(distance, F.lit(MAX_UNITS)) * rule.steps_per_unit), F.lit(1)
    )
    # The division may have a rounding error, so check the estimate against the actual bounds.
    first_step = (
        F.when((step > 1) & value.between(*rule.bounds(step - 1)), step - 1)
        .when(value.between(*rule.bounds(step)), step)
        .when(value.isNotNull(), step + 1)
    )
    step_stats = (
        values.join(F.broadcast(feature_stats), key)
        .withColumn("step", estimated_step.cast("int"))
        .groupBy(key, first_step.alias("step"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_entries"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            F.first("mean").alias("mean"),
            F.first("std").alias("std"),
        )
    )

    window = Window.partitionBy(key)
    n_values = F.sum(F.when(step.isNotNull(), F.col("n_rows")))
    meets_coverage = n_values.over(window.orderBy(step)) > n_values.over(
        window
    ) * decimal_literal(rule.share)
    with_chosen_step = step_stats.withColumn(
        "suffices", meets_coverage & (step <= rule.last_step)
    ).withColumn("chosen", F.min(F.when(F.col("suffices"), step)).over(window))
    step_no = F.coalesce("chosen", F.lit(rule.last_step))

    def when_in_interval(name: str) -> Column:
        return F.when(step <= step_no, F.col(name))

    lower, upper = rule.bounds(step_no)
    return with_chosen_step.groupBy(key).agg(
        F.first(step_no).alias("step_no"),
        F.first("chosen").isNotNull().alias("reached"),
        F.greatest(F.first(lower), F.min("least") - 1).alias("x_min"),
        F.least(F.first(upper), F.max("greatest") + 1).alias("x_max"),
        n_values.alias("n_values"),
        (F.sum("n_rows") - n_values).alias("n_missing"),
        F.sum(when_in_interval("n_rows")).alias("n_inside"),
        F.sum(when_in_interval("n_entries")).alias("n_entries_inside"),
        F.min(when_in_interval("least")).alias("least_inside"),
        F.max(when_in_interval("greatest")).alias("greatest_inside"),
    )


def filter_outliers(
    values: DataFrame, feature_stats: DataFrame, rule: CoverageRule, key: str
) -> DataFrame:
    """Return the rows of ``values`` within their feature's interval, joined with its statistics."""
    intervals = compute_coverage_intervals(values, feature_stats, rule, key)
    in_interval = F.col("value").between(
        F.col("least_inside"), F.col("greatest_inside")
    )
    return values.join(F.broadcast(intervals), key).filter(in_interval)
