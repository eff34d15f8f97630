"""Queries for class weighting, train/test splitting and sampling."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlight.functions.target import class_weight
from churnlight.operators import splits
from churnlight.operators.sampling import (
    balance_classes,
    sample_predicate,
    exact_sample,
    with_random_order,
)
from churnlight.plans.inputs import (
    CHURN,
    CHURNER_WEIGHT,
    ROWS_PER_CLASS,
    STATE_KEY,
    load_subscribers_with_hash,
    load_table_with_hash,
    is_test_month,
    load_table,
)

log = logging.getLogger(__name__)


def class_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each training row's 0/1 label and a weight that restores the true churn rate."""
    label = CHURN.label()
    population = load_table(spark, table_dir, "population_train")
    return population.select(
        *STATE_KEY, CHURN.name, label, class_weight(label, CHURNER_WEIGHT)
    )


def split_random(spark: SparkSession, table_dir: str) -> DataFrame:
    """Assign subscribers to a reproducible random split of 80% training and 20% test."""
    split_col = splits.split_name(sample_predicate(0.2))
    return load_subscribers_with_hash(spark, table_dir).select(
        "subscriber_id", split_col
    )


def split_random_three_way(spark: SparkSession, table_dir: str) -> DataFrame:
    """Randomly split subscribers into 64% training, 16% evaluation and 20% test."""
    split_col = splits.split_name(sample_predicate(0.2), eval_share=0.2)
    return load_subscribers_with_hash(spark, table_dir).select(
        "subscriber_id", split_col
    )


def split_temporal(spark: SparkSession, table_dir: str) -> DataFrame:
    """Split the population chronologically into training and test sets and add the split sizes."""
    population = load_table(spark, table_dir, "population_train")
    split_df = population.select(
        *STATE_KEY, CHURN.name, splits.split_name(is_test_month())
    )
    sizes = splits.split_sizes(split_df)
    split_size = F.when(is_test_month(), sizes[splits.TEST]).otherwise(
        sizes[splits.TRAIN]
    )
    return split_df.withColumn("split_rows", split_size.cast("long"))


def split_temporal_predefined(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hold out later subscribers for test and a random 25% of the rest as a fixed tuning fold."""
    split_df = load_subscribers_with_hash(spark, table_dir).select(
        "subscriber_id",
        is_test_month().alias("is_test"),
        splits.split_name(is_test_month(), eval_share=0.25),
    )
    log.info("Rows per split: %s", splits.split_sizes(split_df))
    return split_df.withColumn("fold", splits.predefined_fold(F.col("split_name")))


def stratified_folds(spark: SparkSession, table_dir: str) -> DataFrame:
    """Assign five stratified folds by splitting each class into contiguous subscriber ID ranges."""
    labels_df = load_table(spark, table_dir, "subscribers").select(
        "subscriber_id", CHURN.label()
    )
    return splits.with_stratified_fold(labels_df, "label", 5, order="subscriber_id")


def balanced_class_sample(spark: SparkSession, table_dir: str) -> DataFrame:
    """Downsample both classes to equal size, at most 300,000 each, numbered in random order."""
    population = load_table_with_hash(spark, table_dir, "population_train")
    sample = balance_classes(
        population, CHURN.is_positive(), CHURN.is_negative(), ROWS_PER_CLASS
    )
    ranked_df = with_random_order(population.filter(sample.is_drawn), [CHURN.name])
    return ranked_df.select(CHURN.name, "random_sort", *STATE_KEY, "bpartner_id")


def row_sample(spark: SparkSession, table_dir: str) -> DataFrame:
    """Deterministically sample exactly 5% of subscribers for expensive model explanations."""
    sample_df = exact_sample(load_subscribers_with_hash(spark, table_dir), 0.05)
    return sample_df.select("subscriber_id", "full_dt", "contract", CHURN.name)
