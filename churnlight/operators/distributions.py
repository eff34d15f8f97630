"""Distributions of numeric features, overall and per class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlight.functions import bins
from churnlight.functions.bins import bin_count, bin_density, bin_index, bin_range
from churnlight.functions.expressions import column, array_literal
from churnlight.functions.target import Target
from churnlight.operators.coverage import CoverageRule, compute_coverage_intervals
from churnlight.operators.features import lookup_feature_name, numeric_cells

# Size of the bitmap sketch that gives a lower bound on a feature's cardinality.
SKETCH_BITS = 1 << 14


def _compute_intervals(long_df: DataFrame, rule: CoverageRule) -> DataFrame:
    feature_stats = long_df.groupBy("feature_no").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std")
    )
    return compute_coverage_intervals(
        long_df.withColumn("n_rows", F.lit(1)), feature_stats, rule, "feature_no"
    )


def compute_feature_intervals(
    df: DataFrame, names: Sequence[str], rule: CoverageRule
) -> DataFrame:
    """Compute each feature's coverage interval in two scans, shuffling only small aggregates."""
    return _compute_intervals(numeric_cells(df, names), rule).select(
        lookup_feature_name(names),
        "step_no",
        "reached",
        "x_min",
        "x_max",
        "n_values",
        "n_inside",
    )


class ClassDistributions:
    """Per-class means and histograms of numeric features, excluding outliers.

    The classes are the target's positive and negative labels or, with ``all_classes``, all observed
    target values. Rows with no class still contribute to the interval and bin edges. ``df`` is
    scanned several times, so it should be materialized. Shuffle size is bounded per feature and
    class, regardless of the row count.
    """

    def __init__(
        self,
        df: DataFrame,
        names: Sequence[str],
        target: Target,
        rule: CoverageRule = CoverageRule(),
        all_classes: bool = False,
    ):
        spark = df.sparkSession
        outcome = column(target.name)
        if all_classes:
            self._classes = df.select(outcome).toDF("outcome").dropna().distinct()
        else:
            outcome = F.when(target.is_positive(), target.positive)
            outcome = outcome.when(target.is_negative(), target.negative)
            class_labels = F.explode(F.lit([target.positive, target.negative]))
            self._classes = spark.range(0, 1, 1, 1).select(
                class_labels.alias("outcome")
            )
        self._names, self._target = names, target

        self._cells = numeric_cells(df, names, [outcome.alias("outcome")])
        min_value = F.col("least_inside")
        max_value = F.col("greatest_inside")
        missing_share = F.expr("n_missing / (n_missing + n_values) AS missing_share")
        intervals = _compute_intervals(self._cells, rule).filter(min_value.isNotNull())
        ranges = intervals.select(
            "feature_no",
            min_value,
            max_value,
            *bin_range(min_value, max_value),
            missing_share,
        )
        self._ranges = F.broadcast(
            spark.createDataFrame(ranges.toArrow(), ranges.schema)
        )

    def means(self) -> DataFrame:
        """Return ``n_rows``, ``mean`` and ``missing_share`` per feature and class with inliers."""
        return (
            self._kept(self._ranges)
            .dropna(subset="outcome")
            .groupBy("feature_no", "outcome", "missing_share")
            .agg(F.count("*").alias("n_rows"), F.avg("value").alias("mean"))
            .select(*self._labels(), "n_rows", "mean", "missing_share")
        )

    def histograms(self) -> DataFrame:
        """Return ``n_rows`` and ``density`` per feature, class and bin, including empty bins.

        High-cardinality features known to get ``MAX_BINS`` bins are counted by bin. The rest have
        only a few thousand distinct values and are counted by value to get their exact cardinality.
        """
        value = F.col("value")
        is_high_cardinality = F.col("is_fine")
        low = F.col("low")
        high = F.col("high")
        n_bins = F.col("n_bins")
        high_cardinality_expr = F.array_contains(
            array_literal(self._finely_graded(), "int"), F.col("feature_no")
        )
        ranges = self._ranges.withColumn("is_fine", high_cardinality_expr)
        precomputed_bin = bin_index(value, low, high, F.lit(bins.MAX_BINS))
        bin_or_value = (
            F.when(is_high_cardinality, precomputed_bin).otherwise(value).alias("value")
        )
        counts = (
            self._kept(ranges).groupBy("feature_no", "outcome", bin_or_value).count()
        )

        feature_indices = F.explode(array_literal(range(len(self._names)), "int"))
        zero_counts = self._classes.withColumns(
            {"feature_no": feature_indices, "count": F.lit(0)}
        )
        window = Window.partitionBy("feature_no")
        value_rank = F.dense_rank().over(window.orderBy(value.asc_nulls_last()))
        n_distinct = F.max(F.when(value.isNotNull(), F.col("place"))).over(window)
        bin_no = F.when(is_high_cardinality, value.cast("int")).otherwise(
            bin_index(value, low, high, n_bins)
        )
        binned = (
            counts.unionByName(zero_counts, allowMissingColumns=True)
            .withColumn("place", value_rank)
            .join(ranges, "feature_no")
            .withColumn(
                "n_bins",
                F.when(is_high_cardinality, bins.MAX_BINS).otherwise(
                    bin_count(n_distinct)
                ),
            )
            .withColumn("bin_no", F.coalesce(bin_no, F.lit(0)))
            .dropna(subset="outcome")
        )
        return build_dense_histograms(
            binned, ["feature_no", "outcome"], "count"
        ).select(
            *self._labels(), "bin_no", "n_bins", "low", "high", "n_rows", "density"
        )

    def _kept(self, ranges: DataFrame) -> DataFrame:
        in_interval = F.col("value").between(
            F.col("least_inside"), F.col("greatest_inside")
        )
        return self._cells.join(ranges, "feature_no").filter(in_interval)

    def _finely_graded(self) -> list[int]:
        """Return the indices of features guaranteed enough distinct inliers for ``MAX_BINS`` bins.

        Each value is hashed to one bit, so the number of set bits is a lower bound on cardinality.
        """
        bit = F.pmod(F.hash(F.col("value") + 0.0), F.lit(SKETCH_BITS)).alias("bit")
        bit_counts = (
            self._kept(self._ranges)
            .select("feature_no", bit)
            .groupBy("feature_no", F.expr("bit div 64"))
            .agg(F.expr("bit_count(bit_or(shiftleft(1L, bit % 64))) AS n_set"))
        )
        lower_bounds = bit_counts.groupBy("feature_no").agg(F.sum("n_set")).collect()
        min_distinct = bins.MAX_BINS * bins.DISTINCT_VALUES_PER_BIN
        return [
            feature_no for feature_no, n_set in lower_bounds if n_set >= min_distinct
        ]

    def _labels(self) -> list[Column]:
        return [
            lookup_feature_name(self._names),
            F.col("outcome").alias(self._target.name),
        ]


def build_dense_histograms(
    binned: DataFrame, by: Sequence[str], weight_col: str
) -> DataFrame:
    """Sum ``weight_col`` per ``bin_no`` and return all ``n_bins`` bins per group, zero-filled."""
    group_cols = [*by, "low", "high", "n_bins"]
    n_rows = F.coalesce(F.try_element_at("counts", F.col("bin_no")), F.lit(0))
    density = bin_density(
        n_rows, F.col("n_all"), F.col("low"), F.col("high"), F.col("n_bins")
    )
    return (
        binned.groupBy(*group_cols, "bin_no")
        .agg(F.sum(weight_col).alias("n_rows"))
        .groupBy(*group_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "n_rows"))).alias(
                "counts"
            ),
            F.sum("n_rows").alias("n_all"),
        )
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.col("n_bins") - 1)))
        .select(*group_cols, "bin_no", n_rows.alias("n_rows"), density.alias("density"))
    )
