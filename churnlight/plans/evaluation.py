"""Model evaluation queries for the churn classifiers."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlight.configs import load_packaged_config
from churnlight.functions.target import probability
from churnlight.jobs.evaluate import MODEL_KEY_COLUMNS, evaluate
from churnlight.models.classifiers import LINEAR, TREES
from churnlight.models.storage import load_model
from churnlight.operators import calibration, confusion, curves
from churnlight.operators.categories import compute_predicted_rates
from churnlight.plans.inputs import (
    CHURN,
    contract_base,
    load_test_population,
    load_table,
    load_population,
    scratch_project,
)
from churnlight.sources.small import create_local_dataframe

THRESHOLDS = (0.1, 0.25, 0.5, 0.75)
SUMMARY_SCHEMA = (
    "n_rows bigint, n_positive bigint, auc double, best_f1 double, threshold double, tp bigint, "
    "fp bigint, fn bigint, tn bigint, top_decile_rate double, top_feature string"
)


def evaluate_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Evaluate the stored tree model on the test set, write all reports and return a summary."""
    config = load_packaged_config("contracts", table_dir)
    with scratch_project(spark, config, model_dir=table_dir) as project:
        project.test_set.replace(
            load_test_population(spark, table_dir, config.features)
        )
        return create_local_dataframe(
            spark, [astuple(evaluate(project))], SUMMARY_SCHEMA
        )


def _load_outcomes(spark: SparkSession, table_dir: str) -> DataFrame:
    backtest_df = load_table(spark, table_dir, "backtest")
    return curves.to_outcomes(
        backtest_df, MODEL_KEY_COLUMNS, F.col("score"), CHURN.label()
    )


def _load_ranked_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    return curves.rank_scores(_load_outcomes(spark, table_dir), MODEL_KEY_COLUMNS)


def metric_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 at every threshold for each backtest model."""
    return curves.compute_metric_curve(
        _load_ranked_scores(spark, table_dir), MODEL_KEY_COLUMNS
    )


def roc_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the ROC curve for each backtest model, dropping redundant points."""
    return curves.compute_roc_curve(
        _load_ranked_scores(spark, table_dir), MODEL_KEY_COLUMNS
    )


def roc_auc(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each backtest model."""
    return curves.compute_roc_auc(
        _load_ranked_scores(spark, table_dir), MODEL_KEY_COLUMNS
    )


def approx_roc_curve(spark: SparkSession, table_dir: str) -> DataFrame:
    """Downsample each backtest model's ROC curve to at most 1,000 plot points, preserving AUC."""
    return curves.compute_approx_roc_curve(
        _load_outcomes(spark, table_dir), MODEL_KEY_COLUMNS
    )


def youden_threshold(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the threshold that maximises Youden's J (TPR - FPR) for each backtest model."""
    return curves.find_youden_thresholds(
        _load_ranked_scores(spark, table_dir), MODEL_KEY_COLUMNS
    ).select(
        *MODEL_KEY_COLUMNS,
        "threshold",
        "youden_j",
        "true_positive_rate",
        "false_positive_rate",
    )


def confusion_matrix_youden(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute each backtest model's raw and normalised confusion matrix at its Youden threshold."""
    counts_df = confusion.count_at_youden_threshold(
        _load_ranked_scores(spark, table_dir), MODEL_KEY_COLUMNS
    )
    return confusion.unpivot_confusion_counts(counts_df, MODEL_KEY_COLUMNS)


def confusion_matrix_thresholds(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute each backtest model's confusion matrices at thresholds 0.1, 0.25, 0.5 and 0.75."""
    counts_df = confusion.count_at_thresholds(
        _load_outcomes(spark, table_dir), MODEL_KEY_COLUMNS, THRESHOLDS
    )
    return confusion.unpivot_confusion_counts(counts_df, MODEL_KEY_COLUMNS)


def score_deciles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare predicted and observed churn by exact score decile for each backtest model."""
    return calibration.compute_calibration_bins(
        _load_ranked_scores(spark, table_dir), MODEL_KEY_COLUMNS
    )


def approx_score_deciles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare predicted and observed churn by approximate score decile, avoiding a sort."""
    return calibration.approx_calibration_bins(
        _load_outcomes(spark, table_dir), MODEL_KEY_COLUMNS
    )


def score_distribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute a 100-bin score histogram per class for each backtest model."""
    return calibration.compute_score_histograms(
        _load_outcomes(spark, table_dir), MODEL_KEY_COLUMNS
    )


def stored_models_by_date(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute AUC and mean prediction by date for both stored models on the training population."""
    tree_model, linear_model = (
        load_model(spark, table_dir, booster) for booster in (TREES, LINEAR)
    )
    population_df = load_population(
        spark, table_dir, "population_train", tree_model.encoding.features.names
    )
    margins_df = (
        tree_model.encoding.with_slots(population_df)
        .select(
            "full_dt",
            CHURN.label(),
            *[m.margin().alias(m.booster) for m in (tree_model, linear_model)],
        )
        .unpivot(["full_dt", "label"], [TREES, LINEAR], "booster", "margin")
    )
    group_columns = ["booster", "full_dt"]
    counts_df = curves.materialize_score_counts(
        margins_df, group_columns, F.col("margin"), F.col("label")
    )
    n_rows = F.col("positives") + F.col("negatives")
    return curves.compute_roc_auc(
        curves.rank_scores(counts_df, group_columns, distinct=True),
        group_columns,
        F.sum(n_rows).alias("n_rows"),
        (F.sum(n_rows * probability(F.col("score"))) / F.sum(n_rows)).alias(
            "mean_probability"
        ),
    ).select(*group_columns, "n_rows", "n_positive", "mean_probability", "auc")


def predicted_rates_by_category(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare stored tree model predictions with observed test set churn by frequent category."""
    model = load_model(spark, table_dir, TREES)
    categorical = contract_base(spark, table_dir).features.categorical
    columns = list(dict.fromkeys(model.encoding.features.names + categorical))
    scored_df = model.predict(load_test_population(spark, table_dir, columns))
    return compute_predicted_rates(scored_df, categorical, CHURN)
