"""Summary statistics for features and the target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlight.functions.bins import bin_count
from churnlight.functions.expressions import column, quoted
from churnlight.functions.missing import NUMERIC_FILL, finite_sql
from churnlight.operators.features import (
    NUMERIC,
    UNSUPPORTED,
    Features,
    infer_feature_kind,
    numeric_cells,
    text_cells,
    with_feature_names,
)
from churnlight.operators.joins import join_group_stats
from churnlight.operators.ordered import with_row_number, with_range_buckets
from churnlight.sources.scratch import materialize
from churnlight.sources.small import create_local_dataframe

PRESCAN_ROWS = 1_000
SKETCH_PRECISION_BITS = 15
SKETCHES_PER_SCAN = 100


def _moment_aggregates() -> list[Column]:
    return [
        F.count("value").alias("n_values"),
        ((F.count("*") - F.count("value")) / F.count("*")).alias("missing_share"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
    ]


def reindex_by_feature(
    stats_df: DataFrame, names: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Attach feature names, including features without statistics, whose counts default to 0."""
    features_df = create_local_dataframe(
        stats_df.sparkSession, enumerate(names), "feature_no int, feature string"
    )
    return features_df.join(F.broadcast(stats_df), "feature_no", "left").fillna(
        0, list(count_cols)
    )


def compute_numeric_moments(
    df: DataFrame, names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_values``, ``missing_share``, ``mean`` and sample ``std`` per group and feature.

    All four support partial aggregation, so this also works on streaming DataFrames.
    """
    unpivoted_df = numeric_cells(df, names, [column(name) for name in by])
    return with_feature_names(
        unpivoted_df.groupBy(*by, "feature_no").agg(*_moment_aggregates()), names
    )


def compute_numeric_stats(
    df: DataFrame, names: Sequence[str], fill: float = NUMERIC_FILL
) -> DataFrame:
    """Compute the ``std``, ``mean`` and ``imputer`` stored with a model per numeric feature."""
    stats_df = numeric_cells(df, names).groupBy("feature_no").agg(*_moment_aggregates())
    return reindex_by_feature(stats_df, names, ["n_values"]).select(
        "feature", "std", "mean", F.lit(float(fill)).alias("imputer")
    )


def profile_value_counts(counts: DataFrame) -> DataFrame:
    """Compute moments, range and distinct count per ``feature_no`` from ``n_rows`` per ``value``.

    This takes one pass and avoids catastrophic cancellation. Values with the same frequency have
    equal weight, so Spark's numerically stable variance applies to them. The resulting groups, at
    most about the square root of the row count, are then pooled.
    """
    frequency_groups = counts.groupBy("feature_no", "n_rows").agg(
        F.expr("count(*) * n_rows AS n_all"),
        F.expr("count(value) AS n_distinct"),
        F.expr("count(value) * n_rows AS size"),
        F.expr("sum(value) * n_rows AS total"),
        F.expr("var_pop(value) AS variance"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )
    feature_window = Window.partitionBy("feature_no")
    mean = F.try_divide(
        F.sum("total").over(feature_window), F.sum("size").over(feature_window)
    )
    sum_of_squares = "sum(size * (variance + pow(try_divide(total, size) - mean, 2)))"
    return (
        frequency_groups.withColumn("mean", mean)
        .groupBy("feature_no")
        .agg(
            F.expr("sum(size) AS n_values"),
            F.expr("sum(n_distinct) AS n_distinct"),
            F.expr("sum(n_all - size) / sum(n_all) AS missing_share"),
            F.expr("first(mean) AS mean"),
            F.expr(f"sqrt(try_divide({sum_of_squares}, sum(size) - 1)) AS std"),
            F.expr("min(min_value) AS min_value"),
            F.expr("max(max_value) AS max_value"),
        )
    )


def profile_numeric_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute each feature's moments, range and exact distinct count in one scan."""
    by_value = numeric_cells(df, names).groupBy("feature_no", "value")
    stats_df = profile_value_counts(by_value.agg(F.count("*").alias("n_rows")))
    count_cols = ["n_values", "n_distinct"]
    return reindex_by_feature(stats_df, names, count_cols).select(
        "feature", *count_cols, "missing_share", "mean", "std", "min_value", "max_value"
    )


def estimate_distinct(df: DataFrame, features: Features) -> DataFrame:
    """Return each feature's non-null count and approximate distinct count, accurate to about 1%.

    Only fixed-size HyperLogLog sketches are shuffled. ``n_bins`` is a suitable histogram bin count
    for a numeric feature.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("value"), SKETCH_PRECISION_BITS)
    schema = "feature_no int, n_values bigint, n_distinct bigint"
    stats_df = create_local_dataframe(df.sparkSession, [], schema)
    offset = 0
    for names, unpivot in (
        (features.numeric, numeric_cells),
        (features.categorical, text_cells),
    ):
        # Spark falls back to sort-based aggregation once a task holds more than 128 sketches.
        for start in range(0, len(names), SKETCHES_PER_SCAN):
            batch = names[start : start + SKETCHES_PER_SCAN]
            by_feature = (
                unpivot(df, batch).dropna().groupBy(F.col("feature_no") + offset)
            )
            stats_df = stats_df.union(
                by_feature.agg(F.count("*"), F.hll_sketch_estimate(sketch))
            )
            offset += len(batch)
    is_numeric = F.col("feature_no") < len(features.numeric)
    return reindex_by_feature(
        stats_df, features.names, ["n_values", "n_distinct"]
    ).select(
        "feature",
        "n_values",
        "n_distinct",
        F.when(is_numeric, bin_count(F.col("n_distinct"))).alias("n_bins"),
    )


def find_constant_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the columns with exactly one distinct value, counting all missing values as one.

    A prescan of the first rows rules out most columns. Only the rest need a full scan.
    """

    def value_sql(name: str) -> str:
        is_numeric = infer_feature_kind(df.schema[name].dataType) == NUMERIC
        return f"{finite_sql(quoted(name))} + 0" if is_numeric else quoted(name)

    hashes = [f"xxhash64({value_sql(name)})" for name in names]
    first_rows = df.selectExpr(*hashes).take(PRESCAN_ROWS)
    candidates = [
        name for name, seen in zip(names, zip(*first_rows)) if len(set(seen)) == 1
    ]
    if not candidates:
        return []
    checks = [
        f"count({expr}) = 0 OR count({expr}) = count(*) AND min({expr}) = max({expr})"
        for expr in map(value_sql, candidates)
    ]
    return [
        name
        for name, is_constant in zip(candidates, df.selectExpr(*checks).first())
        if is_constant
    ]


def screen_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each candidate's ``kind`` and whether it is ``single_valued`` and can be ``kept``."""
    constant_cols = set(find_constant_columns(df, names))
    kinds = {name: infer_feature_kind(df.schema[name].dataType) for name in names}
    return create_local_dataframe(
        df.sparkSession,
        [
            (
                name,
                kind,
                name in constant_cols,
                kind != UNSUPPORTED and name not in constant_cols,
            )
            for name, kind in kinds.items()
        ],
        "feature string, kind string, single_valued boolean, kept boolean",
    )


def compute_class_balance(df: DataFrame, target: str, by: str) -> DataFrame:
    """Compute the ``n_rows`` and ``share`` of every distinct target value in each ``by`` group.

    ``class_no`` is the value's zero-based rank among all non-null target values.
    """
    counts = materialize(df.groupBy(by, target).agg(F.count("*").alias("n_rows")))
    classes = counts.select(target).dropna().distinct()
    indexed_classes = with_row_number(
        with_range_buckets(classes, target, like=counts), [], target, "class_no"
    )
    totals = counts.groupBy(by).agg(F.sum("n_rows").alias("n_all"))
    return (
        join_group_stats(counts, totals, [by])
        .join(indexed_classes, target, "left")
        .select(
            by,
            target,
            F.col("class_no").cast("int"),
            "n_rows",
            (F.col("n_rows") / F.col("n_all")).alias("share"),
        )
    )
