"""Feature effect reports, aggregated from attributions over any number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlight.functions.expressions import double_sql
from churnlight.models.attribution import Attributions
from churnlight.models.importance import with_sort_no
from churnlight.operators.coverage import CoverageRule, filter_outliers
from churnlight.operators.ordered import compute_exact_quantiles
from churnlight.sources.scratch import materialize

MIN_EFFECT = 0.01
WHISKER_IQR_FACTOR = 1.5
DEPENDENCE_COVERAGE = CoverageRule(share=0.95, steps_per_unit=10)


def mean_effects(explained: Attributions) -> DataFrame:
    """Return the names and mean contributions of each explained column.

    Includes the signed mean, the mean absolute value and the mean over missing values. A numeric
    value counts as missing if it equals the fill value. Means over zero rows are null.
    """
    is_missing = F.col("encoded_value") == explained.encoding.fill
    column_stats = (
        explained.cells()
        .groupBy("column_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("contribution").alias("mean_contribution"),
            F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
            F.count_if(is_missing).alias("n_missing"),
            F.avg(F.when(is_missing, F.col("contribution"))).alias("mean_when_missing"),
        )
    )
    return (
        explained.catalogue()
        .join(F.broadcast(column_stats), "column_no", "left")
        .withColumns(
            {
                "n_rows": F.expr("coalesce(n_rows, 0)"),
                "n_missing": F.expr("if(category IS NULL, coalesce(n_missing, 0), 0)"),
                "mean_when_missing": F.expr(
                    "if(category IS NULL, mean_when_missing, null)"
                ),
            }
        )
    )


def category_effects(means: DataFrame, min_effect: float = MIN_EFFECT) -> DataFrame:
    """Rank the categories from :func:`mean_effects` by mean contribution within each feature.

    Only categories with ``abs(mean_contribution) >= min_effect`` are included.
    """
    window = Window.partitionBy("raw_var").orderBy("mean_contribution", "category")
    is_relevant_category = F.col("category").isNotNull() & (
        F.abs("mean_contribution") >= min_effect
    )
    return means.filter(is_relevant_category).select(
        F.col("raw_var").alias("feature"),
        "category",
        "mean_contribution",
        (F.row_number().over(window) - 1).alias("sort_no"),
    )


def missing_effects(means: DataFrame) -> DataFrame:
    """Return the missing-value effect from :func:`mean_effects` for each affected numeric feature."""
    return means.filter("n_missing > 0").selectExpr(
        "raw_var AS feature", "n_missing", "mean_when_missing AS mean_contribution"
    )


def _contribution_counts(explained: Attributions) -> DataFrame:
    """Count rows per column and contribution value.

    Trees produce few distinct contributions, so pre-aggregating reduces the data to sort.
    """
    long_df = explained.cells()
    return materialize(
        long_df.groupBy("column_no", "contribution").agg(F.count("*").alias("n_rows"))
    )


def numeric_summary(explained: Attributions) -> DataFrame:
    """Rank numeric features by mean absolute contribution, with min, max and exact percentiles."""
    numeric = explained.only(explained.encoding.numeric_columns)
    counts = _contribution_counts(numeric)
    mean_abs = F.expr("sum(n_rows * abs(contribution)) / sum(n_rows) AS mean_abs")
    mean_abs_df = counts.groupBy("column_no").agg(mean_abs)
    quantile_levels = {
        "lowest": 0.0,
        "p05": 0.05,
        "p50": 0.5,
        "p95": 0.95,
        "highest": 1.0,
    }
    quantiles = compute_exact_quantiles(
        counts, ["column_no"], "contribution", **quantile_levels
    )
    summary = (
        numeric.catalogue()
        .join(F.broadcast(mean_abs_df), "column_no", "left")
        .join(F.broadcast(quantiles), "column_no", "left")
    )
    ranked = with_sort_no(summary, "mean_abs", "raw_var")
    return ranked.selectExpr(
        "raw_var AS feature", "sort_no", "mean_abs", *quantile_levels
    )


def category_boxes(
    explained: Attributions, min_effect: float = MIN_EFFECT
) -> DataFrame:
    """Compute exact box plot quartiles and whiskers for each category's contributions.

    Only categories whose mean contribution is at least ``min_effect`` in magnitude are included.
    """
    numeric_columns = explained.encoding.numeric_columns
    categorical = explained.only(
        [
            column_no
            for column_no in explained.columns
            if column_no not in numeric_columns
        ]
    )
    counts = _contribution_counts(categorical)
    mean = F.expr("sum(n_rows * contribution) / sum(n_rows) AS mean")
    means = counts.groupBy("column_no").agg(mean).collect()
    relevant_columns = [row.column_no for row in means if abs(row.mean) >= min_effect]
    counts = counts.filter(F.col("column_no").isin(relevant_columns))
    quartiles = compute_exact_quantiles(
        counts, ["column_no"], "contribution", q1=0.25, q2=0.5, q3=0.75
    )
    whisker_range = f"{double_sql(WHISKER_IQR_FACTOR)} * (q3 - q1)"
    return (
        counts.join(F.broadcast(quartiles), "column_no")
        .groupBy("column_no", "q1", "q2", "q3")
        .agg(
            F.expr(
                f"min(if(contribution >= q1 - {whisker_range}, contribution, null)) AS whisker_low"
            ),
            F.expr(
                f"max(if(contribution <= q3 + {whisker_range}, contribution, null)) AS whisker_high"
            ),
        )
        .join(F.broadcast(categorical.catalogue()), "column_no")
        .withColumnRenamed("raw_var", "feature")
        .select("feature", "category", "q1", "q2", "q3", "whisker_low", "whisker_high")
    )


def dependence(
    explained: Attributions, stats: DataFrame, rule: CoverageRule = DEPENDENCE_COVERAGE
) -> DataFrame:
    """Aggregate each numeric feature's contributions by feature value, excluding outliers.

    ``stats`` provides the ``mean`` and ``std`` of each ``feature``. Missing values are excluded.
    """
    numeric = explained.only(explained.encoding.numeric_columns)
    metric_cols = [
        "n_rows",
        "mean_contribution",
        "min_contribution",
        "max_contribution",
    ]
    value_stats = materialize(
        numeric.cells()
        .filter(F.col("encoded_value") != explained.encoding.fill)
        .groupBy("column_no", "encoded_value")
        .agg(
            F.count("*"),
            F.avg("contribution"),
            F.min("contribution"),
            F.max("contribution"),
        )
        .toDF("column_no", "value", *metric_cols)
    )
    feature_names = F.broadcast(
        numeric.catalogue().selectExpr("column_no", "raw_var AS feature")
    )
    return (
        filter_outliers(
            value_stats, stats.join(feature_names, "feature"), rule, "column_no"
        )
        .join(feature_names, "column_no")
        .select("feature", F.col("value").alias("feature_value"), *metric_cols)
    )
