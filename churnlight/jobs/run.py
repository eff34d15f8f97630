"""Pipeline entry point: run the enabled stages in order and archive their outputs."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from churnlight.config import FULL_SCORE, FULL_TRAIN, Config
from churnlight.errors import ConfigError
from churnlight.jobs.evaluate import evaluate
from churnlight.jobs.explain import explain
from churnlight.jobs.explore import explore
from churnlight.jobs.extract import extract_scoring, extract_training
from churnlight.jobs.project import Project
from churnlight.jobs.score import score
from churnlight.jobs.snapshot import archive_run
from churnlight.jobs.train import train
from churnlight.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageReport:
    """A stage's run status, ``output`` path and any applicable metrics."""

    ran: bool = True
    output: str | None = None
    n_rows: int | None = None
    n_test: int | None = None
    auc: float | None = None


def run(
    spark: SparkSession,
    config: Config,
    data_dir: str,
    model_dir: str | None = None,
    *,
    full_train: bool = False,
    full_score: bool = False,
    run_time: datetime | None = None,
) -> dict[str, StageReport]:
    """Run the pipeline for one score and return a report per stage, in execution order.

    ``full_train`` and ``full_score`` override all configured stage flags. Stages exchange data only
    through ``data_dir``, so an interrupted run can be resumed by enabling the remaining stages.
    Each stage cleans up its intermediate tables on exit.
    """
    if full_train and full_score:
        raise ConfigError("Choose either the full training run or the full scoring run")
    if full_train or full_score:
        config = replace(config, stages=FULL_TRAIN if full_train else FULL_SCORE)
    project = Project(spark, config, data_dir, model_dir)
    run_time = run_time or datetime.now(UTC)
    project.archive.free_folder(config.score_name, run_time)

    reports = {}
    for stage, enabled in asdict(config.stages).items():
        with scratch_scope(spark):
            reports[stage] = (
                _run_stage(stage, project, run_time) if enabled else StageReport(False)
            )
        log.info("%s: %s", stage, reports[stage].output or "switched off")
    return reports | {"snapshot": StageReport(output=archive_run(project, run_time))}


def _run_stage(stage: str, project: Project, run_time: datetime) -> StageReport:
    match stage:
        case "extract_train":
            n_rows = extract_training(project).count()
            return StageReport(output=project.train_extract.current(), n_rows=n_rows)
        case "extract_score":
            n_rows = extract_scoring(project).count()
            return StageReport(output=project.score_extract.current(), n_rows=n_rows)
        case "explore":
            return StageReport(
                output=explore(project), n_rows=project.train_extract.read().count()
            )
        case "train":
            train_result = train(project)
            return StageReport(
                output=project.model_folder(),
                n_rows=sum(train_result.split_sizes.values()),
                n_test=train_result.split_sizes["test"],
                auc=train_result.test_auc,
            )
        case "evaluate":
            metrics = evaluate(project)
            if project.config.explanation.enabled:
                explain(project)
            output_dir = project.output("evaluation").current()
            return StageReport(
                output=output_dir, n_test=metrics.n_rows, auc=metrics.auc
            )
        case _:
            score_result = score(project, run_time)
            return StageReport(output=score_result.path, auc=score_result.auc)
