"""Queries that choose the features of a model and encode them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from churnlight.models.encoding import (
    build_encoding_table,
    one_hot_rows,
    find_unknown_categories,
)
from churnlight.models.storage import load_encoding
from churnlight.operators.correlation import (
    find_correlated_groups,
    compute_correlations,
)
from churnlight.operators.features import impute
from churnlight.operators.sampling import with_draw
from churnlight.operators.selection import (
    CORRELATION_BOUND,
    select_features,
    compute_univariate_auc,
)
from churnlight.plans.inputs import (
    CHURN,
    SEED,
    contract_base,
    is_test_month,
    load_table,
    load_population,
    subscribers,
    join_contract_state,
)
from churnlight.sources.scratch import materialize
from churnlight.sources.small import create_local_dataframe
from churnlight.sources.tables import row_position


def correlation_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """The Pearson correlation of all pairs of numeric base features, despite missing values."""
    base, features = contract_base(spark, table_dir)
    return compute_correlations(base, features.numeric)


def correlated_feature_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """The groups of highly correlated base features that selection must thin out, by member."""
    base, features = contract_base(spark, table_dir)
    groups = find_correlated_groups(base, features.numeric, CORRELATION_BOUND)
    rows = [
        (group.leader, member, group_no, len(group.members), r)
        for group_no, group in enumerate(groups)
        for member, r in group.members.items()
    ]
    schema = "leader string, member string, group_no int, group_size int, r double"
    return create_local_dataframe(spark, rows, schema)


def _load_training_rows_with_hash(
    base: DataFrame, table_dir: str, columns: Sequence[str]
) -> DataFrame:
    """The joined training rows, each with a draw from where its two halves lie in their tables."""
    positions = ["_population_position", "_base_position"]
    population = load_table(base.sparkSession, table_dir, "population_train")
    joined = join_contract_state(
        population.withColumn(positions[0], row_position("population_train")),
        base.withColumn(positions[1], row_position("contract_base")),
        [*columns, positions[1]],
    ).select(CHURN.name, *columns, *positions)
    return with_draw(joined, SEED, positions).drop(*positions)


def univariate_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    """How well each numeric feature alone predicts churn on a held-out 40% of the training rows."""
    base, features = contract_base(spark, table_dir)
    rows = _load_training_rows_with_hash(base, table_dir, features.numeric)
    return compute_univariate_auc(rows, features.numeric, CHURN.label())


def select_uncorrelated_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which base features to train on: no constants, and the best of each correlated group."""
    base, features = contract_base(spark, table_dir)
    rows = materialize(_load_training_rows_with_hash(base, table_dir, features.names))
    return select_features(rows, features, CHURN.label()).report(spark)


def impute_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The subscriber features with -99999 for missing numbers and ``NaN`` for missing text."""
    return impute(*subscribers(spark, table_dir), keep=["subscriber_id"])


def feature_catalogue(spark: SparkSession, table_dir: str) -> DataFrame:
    """The columns of the encoded matrix of all base features, learnt on the training months."""
    base, features = contract_base(spark, table_dir)
    return build_encoding_table(base.filter(~is_test_month()), features)


def one_hot_encode(spark: SparkSession, table_dir: str) -> DataFrame:
    """All subscribers in the sparse encoding of the training months; new categories set nothing."""
    rows, features = subscribers(spark, table_dir)
    return one_hot_rows(
        rows, rows.filter(~is_test_month()), features, keep=["subscriber_id"]
    )


def unseen_categories(spark: SparkSession, table_dir: str) -> DataFrame:
    """The categories among the contracts to score that the stored model does not know."""
    encoding = load_encoding(spark, table_dir)
    rows = load_population(
        spark, table_dir, "population_score", encoding.features.categorical
    )
    return find_unknown_categories(rows, encoding)
