"""Queries that describe features and the target before any model exists."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlight.configs import load_packaged_config
from churnlight.jobs.explore import CATEGORY_RATES, CLASS_MEANS, HISTOGRAMS, explore
from churnlight.jobs.extract import extract_training
from churnlight.jobs.train import STATS_TABLE
from churnlight.operators import profile
from churnlight.operators.categories import count_by_category, compute_class_rates
from churnlight.operators.coverage import CoverageRule
from churnlight.operators.dictionary import build_display_labels
from churnlight.operators.distributions import (
    ClassDistributions,
    compute_feature_intervals,
)
from churnlight.operators.features import CATEGORICAL, NUMERIC
from churnlight.plans.inputs import (
    BASE_IDENTIFIERS,
    CHURN,
    CHURNER_WEIGHT,
    contract_base,
    load_table,
    scratch_project,
    subscribers,
    join_contract_state,
)
from churnlight.sources.reports import read_report
from churnlight.sources.scratch import materialize, scratch_folder
from churnlight.sources.tables import write_table

LABEL_WIDTH = 35


def explore_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Both exploration reports of the flat export as one table of class counts per titled bucket.

    A bucket is a histogram bin of a numeric feature or a well-supported category.
    """
    with scratch_project(
        spark, load_packaged_config("subscribers", table_dir)
    ) as project:
        extract_training(project)
        folder = explore(project)
    bins = (
        read_report(spark, folder, HISTOGRAMS, "parquet")
        .groupBy("feature", F.col("bin_no").cast("string").alias("bucket"), "title")
        .agg(
            F.sum(F.when(CHURN.is_positive(), F.col("n_rows"))).alias("yes_count"),
            F.sum(F.when(CHURN.is_negative(), F.col("n_rows"))).alias("no_count"),
        )
    )
    rates = read_report(spark, folder, CATEGORY_RATES, "parquet")
    buckets = {
        NUMERIC: bins,
        CATEGORICAL: rates.withColumnRenamed("category", "bucket"),
    }
    numeric, categorical = (
        rows.selectExpr(
            "feature", "bucket", f"'{kind}' AS kind", "title", "yes_count", "no_count"
        )
        for kind, rows in buckets.items()
    )
    return numeric.union(categorical)


def explore_all_classes_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every warehouse feature's buckets, counted for every target value that occurs.

    ``class_mean`` is the mean of a numeric feature in the class, with outliers cut off.
    """
    config = load_packaged_config("contracts", table_dir).changed(
        "exploration", all_classes=True, report_format="parquet"
    )
    config = replace(config, features=contract_base(spark, table_dir).features.names)
    with scratch_project(spark, config) as project:
        extract_training(project)
        folder = explore(project)
    histograms, means, rates = (
        read_report(spark, folder, name, "parquet")
        for name in (HISTOGRAMS, CLASS_MEANS, CATEGORY_RATES)
    )
    numeric = histograms.join(
        means.drop("n_rows"), ["feature", CHURN.name], "left"
    ).selectExpr(
        "feature",
        "string(bin_no) AS bucket",
        CHURN.name,
        "n_rows",
        "mean AS class_mean",
    )
    return numeric.union(
        rates.select("feature", "category", CHURN.name, "n_rows", F.lit(None))
    )


def class_balance_by_date(spark: SparkSession, table_dir: str) -> DataFrame:
    """The size and share of every exact target value by date, to choose weights and a test date."""
    population = load_table(spark, table_dir, "population_train")
    return profile.compute_class_balance(population, CHURN.name, "full_dt")


def feature_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each base feature's English, German and raw label, plain and wrapped into lines."""
    names = contract_base(spark, table_dir).features.names
    return build_display_labels(
        names, load_table(spark, table_dir, "variable_dictionary"), LABEL_WIDTH
    )


def feature_screening(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each base column's kind, and whether it must be dropped as unsupported or single-valued."""
    base = load_table(spark, table_dir, "contract_base")
    return profile.screen_features(base, base.drop(*BASE_IDENTIFIERS).columns)


def numeric_feature_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each numeric feature's deviation, mean and fill value, as stored in a model folder."""
    base, features = contract_base(spark, table_dir)
    rows = join_contract_state(
        load_table(spark, table_dir, "population_train"), base, features.numeric
    )
    stats = profile.compute_numeric_stats(rows, features.numeric)
    return write_table(stats, f"{scratch_folder(spark)}/model", STATS_TABLE)


def numeric_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Missing share, moments, range and exact distinct count of each numeric base feature."""
    base, features = contract_base(spark, table_dir)
    return profile.profile_numeric_features(base, features.numeric)


def approx_distinct_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each base feature's estimated number of distinct values, to size histograms and encodings."""
    return profile.estimate_distinct(*contract_base(spark, table_dir))


def coverage_intervals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The narrowest interval around each numeric feature's mean with over 90% of its values."""
    base, features = contract_base(spark, table_dir)
    return compute_feature_intervals(base, features.numeric, CoverageRule())


def _build_class_distributions(
    spark: SparkSession, table_dir: str
) -> ClassDistributions:
    base, features = contract_base(spark, table_dir)
    rows = join_contract_state(
        load_table(spark, table_dir, "population_train"), base, features.numeric
    )
    stored = materialize(rows.select(CHURN.name, *features.numeric))
    return ClassDistributions(stored, features.numeric, CHURN)


def clipped_class_means(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each numeric feature's mean among leavers and among stayers, with outliers cut off."""
    return _build_class_distributions(spark, table_dir).means()


def class_histograms(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each numeric feature's histogram by class, on shared bins and with outliers cut off."""
    return _build_class_distributions(spark, table_dir).histograms()


def category_class_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """The churn rate of each warehouse category that holds at least 1% of the training rows."""
    base, features = contract_base(spark, table_dir)
    rows = join_contract_state(
        load_table(spark, table_dir, "population_train"), base, features.categorical
    )
    counts = materialize(count_by_category(rows, features.categorical, CHURN))
    return compute_class_rates(counts).drop("yes_weighted", "total_weighted")


def category_rates_rebalanced(spark: SparkSession, table_dir: str) -> DataFrame:
    """The subscribers' churn rates by category, with leavers scaled back to their true share."""
    rows, features = subscribers(spark, table_dir)
    counts = materialize(count_by_category(rows, features.categorical, CHURN))
    return compute_class_rates(counts, positive_weight=CHURNER_WEIGHT).drop(
        "total", "no_percent"
    )
