"""Queries that run the pipeline end to end: training, scoring, resuming and archiving."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlight.config import Stages
from churnlight.configs import load_packaged_config
from churnlight.errors import MissingOutputError
from churnlight.functions.missing import finite
from churnlight.jobs.extract import extract_scoring
from churnlight.jobs.project import Project
from churnlight.jobs.run import run
from churnlight.jobs.snapshot import SCORES_TABLE, write_and_archive_scores
from churnlight.plans.inputs import load_table, scratch_project
from churnlight.sources.archive import Archive
from churnlight.sources.score_file import find_score_file, read_score_file
from churnlight.sources.scratch import scratch_folder
from churnlight.sources.small import create_local_dataframe
from churnlight.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


def full_train_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run training from file ingestion to evaluation and archiving; return one row per stage."""
    with scratch_project(
        spark, load_packaged_config("deliveries", table_dir)
    ) as project:
        reports = run(spark, project.config, project.data_dir, full_train=True)
    rows = [
        (stage, stage_no, report.ran, report.n_rows, report.n_test, report.auc)
        for stage_no, (stage, report) in enumerate(reports.items(), start=1)
    ]
    schema = "stage string, stage_no int, ran boolean, n_rows bigint, n_test bigint, auc double"
    return create_local_dataframe(spark, rows, schema)


def full_score_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run full scoring with the saved tree model and summarise the archived scores by date."""
    with scratch_project(
        spark, load_packaged_config("contracts", table_dir)
    ) as project:
        reports = run(
            spark,
            project.config,
            project.data_dir,
            model_dir=table_dir,
            full_score=True,
        )
    archived_path = find_score_file(spark, f"{reports['snapshot'].output}/scoring")
    scores = read_score_file(spark, archived_path)
    return scores.groupBy("full_dt").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("seg_scr_level_id").alias("n_contracts"),
        F.avg("seg_scr_probability").alias("mean_probability"),
        F.min("seg_scr_probability").alias("min_probability"),
        F.max("seg_scr_probability").alias("max_probability"),
    )


def train_and_score_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run all stages on the warehouse data and return the new model's scores with its test AUC."""
    with scratch_project(
        spark, load_packaged_config("contracts", table_dir)
    ) as project:
        reports = run(spark, project.config, project.data_dir)
    scores = read_score_file(spark, reports["score"].output)
    return scores.withColumn("test_auc", F.lit(reports["train"].auc).cast("double"))


def resume_run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Simulate failure recovery and return output statistics after each of four scoring attempts.

    The attempts share a data directory. The first fails on a missing extract, the second stops
    after extraction, and the last two resume from that extract. Scoring is idempotent.
    """
    config = replace(
        load_packaged_config("contracts", table_dir), stages=Stages(score=True)
    )
    start_time, rows = datetime.now(UTC), []
    with scratch_project(spark, config, model_dir=table_dir) as project:
        for attempt in (1, 2, 3, 4):
            if attempt == 2:
                extract_scoring(project)
                status = "stopped"
            else:
                status = _try_run(project, start_time + timedelta(minutes=attempt))
            rows.append((attempt, status, *_read_output_stats(project)))
    schema = "attempt int, status string, extract_rows bigint, score_rows bigint"
    return create_local_dataframe(spark, rows, f"{schema}, probability_sum double")


def _try_run(project: Project, run_time: datetime) -> str:
    try:
        run(
            project.spark,
            project.config,
            project.data_dir,
            project.model_dir,
            run_time=run_time,
        )
    except MissingOutputError as error:
        log.info("The run failed: %s", error)
        return "failed"
    return "done"


def _read_output_stats(project: Project) -> tuple[int, int, float]:
    """Return the scoring extract's row count and the score file's row count and probability sum."""
    extract = project.score_extract
    scoring_output = project.output("scoring")
    extract_count = extract.read().count() if extract.versions() else 0
    if not scoring_output.versions():
        return extract_count, 0, 0.0
    scores = read_score_file(
        project.spark, find_score_file(project.spark, scoring_output.current())
    )
    exact_sum_expr = (
        "double(coalesce(sum(cast(seg_scr_probability AS decimal(18, 4))), 0))"
    )
    return extract_count, *scores.selectExpr("count(*)", exact_sum_expr).first()


def run_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Archive a mid-year and a year-end run and summarise the archived scores by model and run.

    The first run writes the scores dated before July 2016 and the second writes all scores. The
    second overwrites the working output but leaves the first run's archive unchanged.
    """
    backtest_df = load_table(spark, table_dir, "backtest")
    scratch_dir = scratch_folder(spark)
    work_dir = VersionedFolder(spark, f"{scratch_dir}/work")
    archive = Archive(spark, f"{scratch_dir}/results")
    mid_year = datetime(2016, 7, 1, 6)
    year_end = datetime(2017, 1, 1, 6)
    write_and_archive_scores(
        backtest_df.filter(F.col("full_dt") < mid_year.date()),
        work_dir,
        archive,
        mid_year,
    )
    write_and_archive_scores(backtest_df, work_dir, archive, year_end)
    return (
        archive.history(SCORES_TABLE, backtest_df.schema)
        .groupBy("score_name", "run_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.max("full_dt").alias("last_dt"),
            F.avg(finite(F.col("score"))).alias("mean_score"),
        )
    )
