"""Feature selection: drop constants, and keep the best predictor of each correlated group."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlight.functions.missing import NUMERIC_FILL
from churnlight.operators.correlation import find_correlated_groups
from churnlight.operators.curves import count_by_score, rank_scores, compute_roc_auc
from churnlight.operators.features import Features, numeric_cells
from churnlight.operators.ordered import (
    RunningAggregate,
    with_running_aggregates,
    with_range_buckets,
)
from churnlight.operators.profile import reindex_by_feature, find_constant_columns
from churnlight.operators.sampling import DRAW, sample_predicate, sampling_hash
from churnlight.sources.scratch import materialize
from churnlight.sources.small import create_local_dataframe

log = logging.getLogger(__name__)

CORRELATION_BOUND = 0.8
HOLDOUT_FRACTION = 0.4
HOLDOUT_SEED = 42
MIN_USEFUL_AUC = 0.49


def compute_univariate_auc(
    hashed_df: DataFrame,
    names: Sequence[str],
    label: Column,
    fill: float = NUMERIC_FILL,
) -> DataFrame:
    """Compute the holdout ROC AUC of each numeric feature as the sole predictor of the label.

    A fully grown tree on one feature predicts the positive rate at the nearest training value, the
    lower one on a tie. That needs only counts per value and their neighbours in sort order, so no
    tree is trained and all features share one scan. ``hashed_df`` must have the ``DRAW`` column.
    """
    is_holdout = sample_predicate(
        HOLDOUT_FRACTION, sampling_hash([DRAW], HOLDOUT_SEED)
    ).alias("held_out")
    counts = materialize(
        numeric_cells(hashed_df, names, [is_holdout, (label == 1).alias("is_positive")])
        .groupBy("feature_no", F.coalesce("value", F.lit(float(fill))).alias("value"))
        .agg(
            F.expr("count_if(held_out AND is_positive) AS positives"),
            F.expr("count_if(held_out AND NOT is_positive) AS negatives"),
            F.expr("avg(if(held_out, null, int(is_positive))) AS training_rate"),
        )
    )
    training_point = F.when(
        F.col("training_rate").isNotNull(), F.struct("value", "training_rate")
    )
    neighbours = with_running_aggregates(
        with_range_buckets(counts, "value"),
        ["feature_no"],
        "value",
        below=RunningAggregate(F.max, training_point, "before"),
        above=RunningAggregate(F.min, training_point, "after"),
    )
    nearest = (
        "if(below IS NULL OR above.value - value < value - below.value, above, below)"
    )
    score = F.expr(f"coalesce(training_rate, {nearest}.training_rate, 0D)")
    scored_df = neighbours.filter("positives + negatives > 0").withColumn(
        "score", score
    )

    by = ["feature_no"]
    auc_df = compute_roc_auc(
        rank_scores(materialize(count_by_score(scored_df, by)), by, distinct=True), by
    )
    return reindex_by_feature(auc_df, names, ["n_positive", "n_negative"]).select(
        "feature", "auc", "n_positive", "n_negative"
    )


@dataclass(frozen=True)
class SelectionResult:
    """The ``candidates``, those ``kept``, and the AUC of each feature in a correlated group."""

    candidates: Features
    kept: Features
    contested: dict[str, float | None]

    @property
    def feature_list(self) -> list[str]:
        """The selected features without duplicates, categorical ones first."""
        return [*self.kept.categorical, *self.kept.numeric]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate feature with its selection outcome."""
        rows = [
            (
                name,
                self.candidates.kind(name),
                name in self.contested,
                self.contested.get(name),
                name in self.feature_list,
            )
            for name in self.candidates.names
        ]
        schema = (
            "feature string, kind string, contested boolean, auc double, kept boolean"
        )
        return create_local_dataframe(spark, rows, schema)


def select_features(
    hashed_df: DataFrame,
    candidates: Features,
    label: Column,
    bound: float | None = CORRELATION_BOUND,
    fill: float = NUMERIC_FILL,
) -> SelectionResult:
    """Drop constant features and, unless ``bound`` is None, prune correlated ones.

    Each group keeps the member with the highest AUC above ``MIN_USEFUL_AUC``, the first on a tie,
    or else its first member. ``hashed_df`` must have the ``DRAW`` column and is scanned up to
    three times.
    """
    non_constant = candidates.without(
        find_constant_columns(hashed_df, candidates.names)
    )
    all_groups = (
        []
        if bound is None
        else find_correlated_groups(hashed_df, non_constant.numeric, bound)
    )
    groups = [group.members for group in all_groups if len(group.members) > 1]
    correlated = [
        name for name in non_constant.numeric if any(name in group for group in groups)
    ]
    aucs = {}
    if correlated:
        auc_rows = compute_univariate_auc(hashed_df, correlated, label, fill).collect()
        aucs = {row.feature: row.auc for row in auc_rows}
    clipped_aucs = {name: max(auc or 0.0, MIN_USEFUL_AUC) for name, auc in aucs.items()}
    best_features = {max(group, key=clipped_aucs.get) for group in groups}
    selection = SelectionResult(
        candidates, non_constant.without(set(correlated) - best_features), aucs
    )
    log.info("Selected features: %s", ", ".join(selection.feature_list))
    return selection
