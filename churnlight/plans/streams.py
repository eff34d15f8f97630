"""Queries that stream a table, process all available data and return the persisted results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlight.configs import load_packaged_config
from churnlight.models.classifiers import TREES
from churnlight.models.storage import load_model
from churnlight.operators.curves import to_outcomes
from churnlight.operators.features import infer_features
from churnlight.plans.inputs import BASE_IDENTIFIERS, CHURN, load_table
from churnlight.sources.deliveries import parse_landing_table
from churnlight.sources.scratch import scratch_folder
from churnlight.sources.tables import stream_table
from churnlight.streaming.extract import StreamingExtract
from churnlight.streaming.monitors import (
    CategoryMonitor,
    ConfusionMonitor,
    NumericMonitor,
)
from churnlight.streaming.scoring import StreamingScorer


def stream_file_extract(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ingest landing table lines as a stream and return status and content counts per file."""
    source = load_packaged_config("deliveries").train_source
    lines = parse_landing_table(stream_table(spark, table_dir, source.table))
    job = StreamingExtract(
        lines, StructType.fromDDL(source.schema), scratch_folder(spark)
    )
    job.catch_up()
    return job.tally(
        n_total_missing=F.col("record.total_charges").isNull(),
        n_yes=F.col("record.churn") == CHURN.positive,
    )


def stream_scoring(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score contracts with the saved tree model as scoring requests arrive."""
    job = StreamingScorer(
        stream_table(spark, table_dir, "population_score"),
        load_table(spark, table_dir, "contract_base"),
        load_model(spark, table_dir, TREES),
        load_packaged_config("contracts"),
        scratch_folder(spark),
    )
    job.catch_up()
    return job.scores()


def stream_category_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Incrementally update churn rates by category from a stream of labelled subscribers."""
    stream_df = stream_table(spark, table_dir, "subscribers")
    categorical_cols = infer_features(
        stream_df, exclude=["total_charges", CHURN.name]
    ).categorical
    job = CategoryMonitor(stream_df, categorical_cols, CHURN, scratch_folder(spark))
    job.catch_up()
    return job.rates().select(
        "feature", "category", "yes_count", "no_count", "yes_percent"
    )


def stream_numeric_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Incrementally update base feature statistics by reporting date, including all late data."""
    stream_df = stream_table(spark, table_dir, "contract_base")
    numeric_cols = infer_features(stream_df, BASE_IDENTIFIERS).numeric
    job = NumericMonitor(stream_df, numeric_cols, ["full_dt"], scratch_folder(spark))
    job.catch_up()
    return job.stored().select(
        "full_dt", "feature", "n_values", "missing_share", "mean", "std"
    )


def stream_confusion_by_date(spark: SparkSession, table_dir: str) -> DataFrame:
    """Incrementally update the confusion matrix per model and reporting date at threshold 0.5."""
    group_cols = ["score_name", "full_dt"]
    outcomes = to_outcomes(
        stream_table(spark, table_dir, "backtest"),
        group_cols,
        F.col("score"),
        CHURN.label(),
    )
    job = ConfusionMonitor(outcomes, group_cols, 0.5, scratch_folder(spark))
    job.catch_up()
    return job.stored()
