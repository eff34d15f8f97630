"""Tests for how pipeline stages validate inputs and write, overwrite and archive outputs."""

from __future__ import annotations

import json
import os
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from churnlight.__main__ import main
from churnlight.config import Config, FileSource, Stages, TableSource
from churnlight.configs import CONFIG_DIR, load_packaged_config
from churnlight.errors import ArchiveExistsError, ConfigError, MissingOutputError
from churnlight.functions.target import Target
from churnlight.jobs.evaluate import SummaryMetrics, evaluate
from churnlight.jobs.explore import explore
from churnlight.jobs.extract import extract_scoring, extract_training
from churnlight.jobs.project import Project
from churnlight.jobs.run import run
from churnlight.jobs.score import score
from churnlight.plans import extraction
from churnlight.plans.extraction_sql import EXTRACT_SCORE_JOB
from churnlight.plans.inputs import load_test_population
from churnlight.sources.reports import read_report
from churnlight.sources.score_file import read_score_file
from churnlight.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    read_frame,
    run_sql,
    to_pandas,
)

RUN_TIME = datetime(2018, 7, 1, 6)


def list_base_names(directory: str | Path) -> set[str]:
    paths = Path(str(directory).removeprefix("file:")).iterdir()
    return {path.name.partition(".")[0] for path in paths if path.name[0] not in "._"}


@pytest.fixture
def project(spark, small_tables, tmp_path) -> Project:
    """Return a project that uses the packaged contracts config and the saved tree model."""
    return Project(
        spark,
        load_packaged_config("contracts", small_tables),
        str(tmp_path),
        small_tables,
    )


@pytest.fixture(scope="module")
def finished(spark, small_tables, tmp_path_factory) -> tuple[Config, Path, dict]:
    """Run all stages with a small model and all optional reports enabled."""
    config = (
        load_packaged_config("contracts", small_tables)
        .changed("training", folds=2, grid={"n_estimators": [2, 5]})
        .changed("evaluation", thresholds=[0.5])
        .changed("explanation", enabled=True, share=0.5, boxes=True, interactions=True)
    )
    data_dir = tmp_path_factory.mktemp("finished")
    return config, data_dir, run(spark, config, str(data_dir), run_time=RUN_TIME)


def test_run_archives_model_and_all_reports(finished):
    _, data_dir, reports = finished
    archive_dir = data_dir / "results" / "General_Churn" / "2018.07.01_06.00"
    assert reports["snapshot"].output == str(archive_dir)
    expected = {
        "exploration": "numeric_histograms numeric_means category_rates",
        "model": "model model_columns model_nodes numeric_stats encoded_features feature_selection "
        "search_results best_parameters test_result",
        "evaluation": "headline feature_importance column_importance roc_curve metric_curve "
        "confusion_matrix score_deciles score_distribution",
        "explanation": "row_contributions column_effects numeric_summary numeric_dependence "
        "missing_effects category_effects category_boxes interaction_effects",
        "scoring": "seg_scr_model_20180701_0600",
    }
    assert list_base_names(archive_dir) == {"run", *expected}
    for stage, names in expected.items():
        assert list_base_names(archive_dir / stage) == set(names.split())
    assert (
        json.loads((archive_dir / "run.json").read_text())["settings"]["training"][
            "folds"
        ]
        == 2
    )


def test_downstream_stages_read_upstream_outputs(spark, finished):
    _, _, reports = finished
    train_report = reports["train"]
    eval_report = reports["evaluate"]
    archive_dir = reports["snapshot"].output
    assert (
        reports["extract_train"].n_rows
        == reports["explore"].n_rows
        == train_report.n_rows
    )
    assert (train_report.n_test, train_report.auc) == (
        eval_report.n_test,
        eval_report.auc,
    )
    scores_df = read_score_file(spark, reports["score"].output)
    assert scores_df.count() == reports["extract_score"].n_rows
    assert (
        len(read_frame(f"{archive_dir}/explanation", "row_contributions"))
        == train_report.n_test // 2
    )
    cells = read_report(spark, eval_report.output, "confusion_matrix").collect()
    assert (len(cells), sum(int(cell.n_rows) for cell in cells)) == (
        8,
        2 * train_report.n_test,
    )


def test_reports_include_titles_and_are_sorted_by_importance(spark, finished):
    archive_dir = finished[2]["snapshot"].output
    ranking = read_report(
        spark, f"{archive_dir}/evaluation", "feature_importance"
    ).collect()
    assert [int(row.sort_no) for row in ranking] == list(range(len(ranking)))
    summary = read_report(
        spark, f"{archive_dir}/explanation", "numeric_summary"
    ).collect()
    titles = {row.feature: row.title for row in summary}
    ranked_titles = [
        (row.raw_var, row.var_def_de) for row in ranking if row.raw_var in titles
    ]
    assert list(titles.items())[: len(ranked_titles)] == ranked_titles


def test_cli_scores_with_archived_model(spark, finished, tmp_path, capsys):
    config, _, reports = finished
    options = [
        "--config",
        f"{CONFIG_DIR}/contracts.toml",
        "--table-dir",
        config.table_dir,
    ]
    options += ["--data-dir", str(tmp_path), "--full-score"]
    assert main(options) == 1
    assert "No model is stored" in capsys.readouterr().err
    assert main([*options, "--model-dir", f"{reports['snapshot'].output}/model"]) == 0
    cli_reports = json.loads(capsys.readouterr().out)
    executed_stages = [name for name in cli_reports if cli_reports[name]["ran"]]
    assert executed_stages == ["extract_score", "score", "snapshot"]
    assert list_base_names(cli_reports["snapshot"]["output"]) == {
        "run",
        "model",
        "scoring",
    }
    score_paths = [cli_reports["score"]["output"], reports["score"].output]
    assert_same_rows(*[read_score_file(spark, path) for path in score_paths])


def test_run_fails_fast_on_existing_archive_or_conflicting_flags(spark, finished):
    config, data_dir, _ = finished
    with pytest.raises(ArchiveExistsError):
        run(spark, config, str(data_dir), run_time=RUN_TIME)
    with pytest.raises(ConfigError):
        run(spark, config, str(data_dir), full_train=True, full_score=True)
    assert list(Project(spark, config, str(data_dir)).train_extract.versions()) == [1]


def test_restart_requires_only_saved_extract(project):
    config = replace(
        project.config, stages=Stages(score=True), table_dir="/no/such/folder"
    )
    with pytest.raises(MissingOutputError, match="No scoring extract"):
        run(project.spark, config, project.data_dir, project.model_dir)
    n_rows = extract_scoring(project).count()
    reports = run(project.spark, config, project.data_dir, project.model_dir)
    assert read_score_file(project.spark, reports["score"].output).count() == n_rows
    assert reports["score"].auc is None


def test_extract_supports_relative_data_dir_and_special_characters_in_score_name(
    project,
):
    config = replace(project.config, score_name="Price rise 5%")
    relative_path_project = replace(
        project, config=config, data_dir=os.path.relpath(project.data_dir)
    )
    expected = run_sql(EXTRACT_SCORE_JOB, config.table_dir)
    project.spark.sql(f"DROP TABLE IF EXISTS {config.score_source.table}")
    for _ in ("create", "refresh"):
        assert_same_rows(extract_scoring(relative_path_project), expected)


def test_extracts_are_isolated_and_deterministic_and_shuffle_features_once(project):
    train_df = extract_training(project)
    extract_scoring(project)
    assert_same_rows(project.train_extract.read(), train_df)
    view_df = project.spark.table("training_population_features")
    assert_same_rows(view_df, train_df)
    # The other two exchanges only shuffle one count per range bucket of the random order.
    assert get_executed_plan(view_df).count("Exchange hashpartitioning") == 3
    assert_same_rows(extract_training(project), train_df)


def test_random_order_uses_row_content_when_base_is_a_view(project):
    for name in ("contract_base", "population_train"):
        project.input_table(name).distinct().createOrReplaceTempView(name)
    train_df = extract_training(
        replace(project, config=replace(project.config, table_dir=None))
    )
    row_numbers = sorted(
        row.random_sort for row in train_df.where("churn = 'Yes'").collect()
    )
    assert row_numbers and row_numbers == list(range(1, len(row_numbers) + 1))


def test_csv_columns_are_matched_by_header(spark, tmp_path, caplog):
    # These input files are synthetic test data.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.csv").write_text("a,b\n1,2\n")
    (tmp_path / "in" / "swapped.csv").write_text(
        '\ufeff"b",more,a\r\n4,"x,y",3\r\n5,6\r\n'
    )
    (tmp_path / "in" / "lacking.csv").write_text("a,B\n7,8\n")
    (tmp_path / "in" / "twice.csv").write_text("a,b,a\n7,8,9\n")
    source = FileSource(f"{tmp_path}/in", "a string, b string", name_column="origin")
    project = Project(spark, Config("s", ["a"], train_source=source), str(tmp_path))
    extract_df = extract_training(project)
    assert_same_rows(extract_df, [("1", "2", "plain.csv"), ("3", "4", "swapped.csv")])
    extract_dir = project.train_extract.current()
    rejected_files = [("lacking.csv", ["b"]), ("twice.csv", ["a"])]
    assert_same_rows(
        read_table(spark, extract_dir, "refused_deliveries"), rejected_files
    )
    assert read_table(spark, extract_dir, "quarantine").count() == 3
    assert "lacking.csv was refused; it lacks: b" in caplog.text


def test_disabled_reports_are_absent_from_output_dir(project):
    df = load_test_population(
        project.spark, project.config.table_dir, project.config.features
    )
    project.train_extract.replace(df)
    reports_by_disabled_option = {
        "categorical": "numeric_histograms numeric_means",
        "numeric": "category_rates",
    }
    for option, expected in reports_by_disabled_option.items():
        explore(
            replace(
                project, config=project.config.changed("exploration", **{option: False})
            )
        )
        assert list_base_names(project.output("exploration").current()) == set(
            expected.split()
        )


def test_evaluation_handles_single_class_and_empty_test_sets(project):
    df = load_test_population(
        project.spark, project.config.table_dir, project.config.features
    )
    n_rows = project.test_set.replace(df.where("churn = 'Yes'")).count()
    empty_metrics = SummaryMetrics(top_feature="ova_provider_movein")
    assert evaluate(project) == replace(
        empty_metrics, n_rows=n_rows, n_positive=n_rows, top_decile_rate=1
    )
    project.test_set.replace(df.limit(0))
    config = project.config.changed(
        "evaluation", importance=False, roc=False, metrics=False
    )
    assert evaluate(replace(project, config=config)) == empty_metrics
    expected_reports = {
        "headline",
        "confusion_matrix",
        "score_deciles",
        "score_distribution",
    }
    assert list_base_names(project.output("evaluation").current()) == expected_reports


def test_linear_model_runs_end_to_end_on_catalog_table(spark, tmp_path):
    spark.range(400).selectExpr(
        "concat('c', id) AS customer",
        "date_add(DATE '2020-01-01', int(id)) AS day",
        "id % 7 AS weight",
        "cast(id % 7 * 2 + id % 2 AS decimal(5, 1)) AS `value.twice`",
        "id % 3 = 0 AS fold",
        "int(id % 7 + id % 3 > 4) AS label",
    ).createOrReplaceTempView("customers")
    config = Config(
        "Other score",
        ["weight", "value.twice", "fold"],
        entity_column="customer",
        date_column="day",
        target=Target("label", 1, 0),
        stages=Stages(*[True] * 6),
        train_source=TableSource("customers"),
        score_source=TableSource("customers"),
    )
    config = config.changed("explanation", enabled=True, share=1.0, boxes=True).changed(
        "training",
        first_test_date=date(2020, 11, 1),
        eval_share=0.25,
        grid={"booster": "linear"},
    )
    reports = run(spark, config, str(tmp_path))
    assert reports["train"].n_test == 95
    assert reports["train"].auc == reports["evaluate"].auc > 0.9
    assert reports["score"].auc > 0.9
    selection_pdf = read_frame(
        reports["snapshot"].output + "/model", "feature_selection"
    )
    assert selection_pdf.kept.sum() == 2


def test_capped_extract_flags_rows_without_dropping_any(
    spark, small_tables, monkeypatch
):
    monkeypatch.setattr(extraction, "ROWS_PER_CLASS", 30)
    capped_df = extraction.capped_training_extract(spark, small_tables)
    full_df = extraction.extract_train_job(spark, small_tables)
    assert capped_df.columns == [*full_df.columns, "split_name", "for_fit"]
    assert_same_rows(capped_df.select(*full_df.columns), full_df)
    is_test = "coalesce(full_dt >= DATE '2018-01-31', false)"
    assert capped_df.where(
        f"{is_test} != (split_name = 'test') OR {is_test} AND for_fit"
    ).isEmpty()
    class_counts = dict(capped_df.where("for_fit").groupBy("churn").count().collect())
    assert (
        class_counts["Yes"] == class_counts["No"] == 30
        and capped_df.where("for_fit IS NULL").isEmpty()
    )
