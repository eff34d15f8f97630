"""Queries that run batch inference with the saved models and export the scores."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlight.configs import load_packaged_config
from churnlight.functions.missing import is_finite
from churnlight.jobs.extract import extract_scoring
from churnlight.jobs.score import score, score_rows
from churnlight.models.classifiers import LINEAR, TREES
from churnlight.models.storage import load_model
from churnlight.plans.inputs import STATE_KEY, load_table, scratch_project
from churnlight.sources import score_file
from churnlight.sources.score_table import ScoreTable
from churnlight.sources.scratch import scratch_folder

FIRST_BATCH_CUTOFF = datetime(2018, 1, 1, tzinfo=UTC)


def _predict_base(spark: SparkSession, table_dir: str, booster: str) -> DataFrame:
    base_df = load_table(spark, table_dir, "contract_base")
    predictions = load_model(spark, table_dir, booster).predict(base_df)
    return predictions.select(*STATE_KEY, "margin", "probability")


def predict_probability(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predict the margin and probability of each base table row with the saved tree model."""
    return _predict_base(spark, table_dir, TREES)


def predict_linear(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predict the margin and probability of each base table row with the saved linear model."""
    return _predict_base(spark, table_dir, LINEAR)


def score_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score the current population with the saved tree model and read the score file back."""
    config = load_packaged_config("contracts", table_dir)
    with scratch_project(spark, config, model_dir=table_dir) as project:
        extract_scoring(project)
        return score_file.read_score_file(spark, score(project, datetime.now(UTC)).path)


def score_labelled_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score the labelled population and return summary statistics and the AUC."""
    config = load_packaged_config("contracts", table_dir)
    config = config.changed("score_source", query_file=config.train_source.query_file)
    with scratch_project(spark, config, model_dir=table_dir) as project:
        n_positive = (
            extract_scoring(project).filter(config.target.is_positive()).count()
        )
        score_result = score(project, datetime.now(UTC))
    return score_file.read_score_file(spark, score_result.path).agg(
        F.count("*").alias("n_rows"),
        F.lit(n_positive).cast("long").alias("n_positive"),
        F.avg("seg_scr_probability").alias("mean_probability"),
        F.lit(score_result.auc).cast("double").alias("auc"),
    )


def score_file_export(spark: SparkSession, table_dir: str) -> DataFrame:
    """Export the retired models' backtest scores to a score file and return its raw lines."""
    score_cols = score_file.build_score_columns(
        F.col("full_dt"),
        F.col("score_name"),
        "contract_id",
        F.col("contract_id"),
        F.col("score"),
    )
    backtest_df = load_table(spark, table_dir, "backtest")
    scores = backtest_df.filter(is_finite(F.col("score"))).select(*score_cols)
    path = score_file.write_score_file(scores, scratch_folder(spark), datetime.now(UTC))
    return score_file.read_score_lines(spark, path)


def score_table_write_back(spark: SparkSession, table_dir: str) -> DataFrame:
    """Upsert scores for base rows loaded before 2018, then the rest, then replay the first batch.

    The replay is idempotent: the table keeps the score of the latest load per contract and date.
    """
    base_df = load_table(spark, table_dir, "contract_base")
    model = load_model(spark, table_dir, TREES)
    scores = score_rows(base_df, model, load_packaged_config("contracts"), "load_ts")
    table = ScoreTable(spark, scratch_folder(spark))
    is_first_batch = F.col("load_ts") < FIRST_BATCH_CUTOFF
    for batch_filter in (is_first_batch, ~is_first_batch, is_first_batch):
        table.merge(scores.filter(batch_filter))
    return table.read()
