"""Scoring job: apply the saved model to the scoring extract and write a score file."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlight.config import Config
from churnlight.functions.expressions import column
from churnlight.jobs.project import Project
from churnlight.models.classifiers import Classifier
from churnlight.models.storage import load_model
from churnlight.operators.curves import compute_overall_auc
from churnlight.operators.features import require_columns
from churnlight.sources.score_file import build_score_columns, write_score_file

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringResult:
    """The score file's path, and the AUC if the extract has a target with both classes."""

    path: str
    auc: float | None


def score_rows(
    df: DataFrame, model: Classifier, config: Config, *extra_cols: str
) -> DataFrame:
    """Score raw feature rows and project them to the score file schema, without a shuffle."""
    require_columns(df, [config.date_column, config.entity_column], "input to score")
    score_cols = build_score_columns(
        column(config.date_column),
        F.lit(config.score_name),
        config.entity_column,
        column(config.entity_column),
        F.col("probability"),
    )
    return model.predict(df).select(*score_cols, *extra_cols)


def score(project: Project, run_time: datetime) -> ScoringResult:
    """Score the stored extract and publish the score file, replacing the previous output."""
    config = project.config
    extract_df = project.score_extract.read()
    model = load_model(project.spark, project.model_folder())
    scores_df = score_rows(extract_df, model, config)
    auc = None
    if config.target.name in extract_df.columns:
        auc = compute_overall_auc(
            model.predict(extract_df), F.col("probability"), config.target.label()
        )
        log.info("AUC on the scoring extract: %s", auc)
    with project.output("scoring").publish() as output_dir:
        path = write_score_file(scores_df, output_dir, run_time)
    return ScoringResult(path, auc)
