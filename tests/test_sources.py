"""Test file ingestion, versioned outputs, catalog tables, score files and archiving."""

from __future__ import annotations

import gzip
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import permutations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlight.errors import ArchiveExistsError, ConfigError, MissingOutputError
from churnlight.jobs.snapshot import write_and_archive_scores
from churnlight.session import run_concurrently
from churnlight.sources import copying, deliveries, reports, score_file
from churnlight.sources.archive import Archive
from churnlight.sources.catalog import refresh_table, run_query_file
from churnlight.sources.dictionary_file import read_dictionary_file
from churnlight.sources.files import HadoopFileSystem, sanitize_folder_name
from churnlight.sources.score_table import ScoreTable
from churnlight.sources.scratch import (
    Workspace,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from churnlight.sources.versions import VersionedFolder
from tests.support import assert_same_rows, measure_execution

SCHEMA = StructType().add("id", "integer").add("note", "string")
RUN_TIME = datetime(2018, 7, 1, 6, 5)
DAY = date(2018, 6, 30)


def test_every_input_line_is_kept_skipped_or_quarantined(
    spark, tmp_path, session_settings
):
    # Synthetic files with deliberately malformed lines.
    valid_lines = "".join(f"{i},row\n" for i in range(100))
    (tmp_path / "long one+.csv").write_text(f'id,note\n{valid_lines}\n1,"open\n1,2,3\n')
    (tmp_path / "windows.csv").write_bytes(
        '﻿id,note\r\n7,"ü, ""x"""\r\nseven,NA'.encode()
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b'id,note\n8,st"ray\n'))
    session_settings({"spark.sql.files.maxPartitionBytes": "200"})
    session_settings({"spark.sql.files.openCostInBytes": "1"})
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})

    parsed_df = deliveries.parse_lines(
        deliveries.read_delivered_lines(spark, str(tmp_path)), SCHEMA
    )
    assert_same_rows(
        deliveries.get_valid_records(parsed_df),
        [*[(i, "row") for i in range(100)], (7, 'ü, "x"'), (None, None)],
    )
    assert_same_rows(
        deliveries.get_quarantined_lines(parsed_df),
        [
            ("long one+.csv", '1,"open'),
            ("long one+.csv", "1,2,3"),
            ("packed.csv.gz", '8,st"ray'),
        ],
    )
    assert_same_rows(
        deliveries.line_tally(parsed_df),
        [
            ("long one+.csv", 2, 2, 100),
            ("windows.csv", 1, 0, 2),
            ("packed.csv.gz", 1, 1, 0),
        ],
    )


def test_restore_splits_large_file_without_losing_rows(table, tmp_path, monkeypatch):
    monkeypatch.setattr(deliveries, "MAX_PART_LINES", 4)
    lines = [("01", 1, "id,note"), *[("01", i, f"{i},x") for i in range(2, 11)]]
    landing_df = table("file_name string, line_no int, line_text string", lines)
    deliveries.restore_files(landing_df, "id,note", f"{tmp_path}/files")
    assert len(list(tmp_path.glob("files/*/*/*.txt"))) == 3
    restored_df = deliveries.read_delivered_lines(
        landing_df.sparkSession, f"{tmp_path}/files"
    )
    valid_df = deliveries.parse_lines(restored_df, SCHEMA).filter("status = 'kept'")
    assert_same_rows(
        valid_df.select("file_name", "record.id"), [("01", i) for i in range(2, 11)]
    )


def test_repeated_headers_are_skipped_in_files_and_landing_table(
    spark, table, tmp_path
):
    lines = [("a", 1, "id,note")] * 3 + [
        ("a", 2, "5,x"),
        ("a", 2, "5,x"),
        ("a", 0, "4,early"),
    ]
    landing_df = table("file_name string, line_no int, line_text string", lines)
    deliveries.restore_files(landing_df, "id,note", f"{tmp_path}/files")
    restored_df = deliveries.read_delivered_lines(spark, f"{tmp_path}/files")
    for source_df in (restored_df, deliveries.parse_landing_table(landing_df)):
        parsed_df = deliveries.parse_lines(source_df, SCHEMA)
        assert_same_rows(
            deliveries.get_valid_records(parsed_df), [(4, "early"), (5, "x"), (5, "x")]
        )
        assert_same_rows(deliveries.line_tally(parsed_df), [("a", 3, 0, 3)])


def test_failed_write_preserves_current_version(spark, tmp_path):
    output = VersionedFolder(spark, str(tmp_path), "report")
    with pytest.raises(MissingOutputError, match="No report is stored"):
        output.current()
    with output.publish() as first_path:
        pass
    with pytest.raises(RuntimeError), output.publish() as failed_path:
        spark.range(1).write.parquet(f"{failed_path}/rows.parquet")
        raise RuntimeError("the application died")
    assert output.current() == first_path
    with output.publish() as second_path:
        pass
    assert output.current() == second_path and list(output.versions()) == [1, 2]
    assert output.superseded() == [output.versions()[1]]


def test_dictionary_entries_are_numbered_in_file_order(spark, tmp_path):
    text = 'RAW_VAR,VAR_DEF_DE,VAR_DEF_EN\nx,"Größe, grob",Size\nx,,"Two\nlines"\n'
    (tmp_path / "words.csv").write_text(text, encoding="utf-8")
    entries_df = read_dictionary_file(spark, f"{tmp_path}/words.csv")
    assert_same_rows(
        entries_df, [(1, "x", "Size", "Größe, grob"), (2, "x", "Two\nlines", "")]
    )


def test_failed_refresh_preserves_table_contents(spark, tmp_path):
    storage = VersionedFolder(spark, f"{tmp_path}/it's here")
    name = "default.refreshed_population"
    refresh_table(name, spark.range(5), storage)
    (tmp_path / "query.sql").write_text(
        "SELECT id FROM {refreshed_population} WHERE id < 2;"
    )
    refresh_table(name, run_query_file(spark, f"{tmp_path}/query.sql", None), storage)
    with pytest.raises(PySparkException):
        refresh_table(
            name, spark.range(3).filter("assert_true(id < 2) IS NULL"), storage
        )
    with pytest.raises(ConfigError, match="columns"):
        refresh_table(name, spark.range(3).toDF("other"), storage)
    assert_same_rows(spark.table(name), [(0,), (1,)])
    spark.sql(f"DROP TABLE {name}")


def test_refresh_rejects_tables_not_created_by_churnlight(spark, tmp_path):
    spark.range(1).write.saveAsTable("managed")
    spark.range(1).write.saveAsTable("elsewhere", path=f"{tmp_path}/elsewhere")
    for name in ("managed", "elsewhere"):
        with pytest.raises(ConfigError, match="not created by churnlight"):
            refresh_table(name, spark.range(5), VersionedFolder(spark, str(tmp_path)))
        assert spark.table(name).count() == 1


def test_score_files_use_fixed_layout_and_round_trip(spark, table, tmp_path):
    lines = {
        (DAY, "Süd", 1, 0.12345): "2018-06-30|Süd|id|1|0.1234",
        (None, " a|b ", None, 0.0001): '|" a|b "|id||0.0001',
        (
            DAY,
            'say "hi"\r\nnow',
            3,
            -0.00001,
        ): '2018-06-30|"say ""hi""\r\nnow"|id|3|0.0',
        (DAY, "#", 4, 0.99995): "2018-06-30|#|id|4|1.0",
    }
    columns = score_file.build_score_columns(
        F.col("day"), F.col("name"), "id", F.col("id"), F.col("p")
    )
    scores_df = table("day date, name string, id bigint, p double", lines).select(
        *columns
    )
    path = score_file.write_score_file(scores_df, str(tmp_path), RUN_TIME)
    assert path == f"{tmp_path}/seg_scr_model_20180701_0605"
    assert_same_rows(score_file.read_score_lines(spark, path), zip(lines.values()))
    assert_same_rows(score_file.read_score_file(spark, path), scores_df)


def test_five_digit_scores_use_decimal_half_even_rounding(spark, tmp_path):
    columns = score_file.build_score_columns(
        F.lit(None), F.lit(""), "", F.col("id"), F.col("id") / 100_000
    )
    scores_df = spark.range(100_001).select(*columns)
    path = score_file.write_score_file(scores_df, str(tmp_path), RUN_TIME)
    for (line,) in score_file.read_score_lines(spark, path).collect():
        *_, entity_id, written_score = line.split("|")
        assert Decimal(written_score) == round(Decimal(entity_id) / 100_000, 4)


def test_score_table_merge_is_independent_of_batch_order(spark, table, tmp_path):
    def make_row(
        entity_id: int, day: date | None, probability: float, load_hour: int
    ) -> tuple:
        return (
            day,
            "m",
            "id",
            entity_id,
            probability,
            datetime(2018, 7, 1, load_hour, tzinfo=UTC),
        )

    schema = score_file.SCORE_SCHEMA.format(id_type="bigint") + ", load_ts timestamp"
    early = [
        make_row(1, DAY, 0.9, 1),
        make_row(2, DAY, 0.4, 2),
        make_row(1, date(2018, 5, 31), 0.5, 1),
    ]
    late = [
        make_row(1, DAY, 0.1, 2),
        make_row(2, DAY, 0.3, 2),
        make_row(3, None, 0.7, 2),
    ]
    for i, batches in enumerate(permutations([early, late])):
        score_table = ScoreTable(spark, f"{tmp_path}/{i}")
        assert score_table.read().count() == 0
        for batch in [*batches, [], batches[0]]:
            score_table.merge(table(schema, batch))
        assert_same_rows(
            score_table.read(), [row[:5] for row in (late[0], *early[1:], late[2])]
        )


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    files = [path for path in folder.rglob("[!.]*") if path.is_file()]
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}


@pytest.mark.parametrize("job_bytes", [1 << 30, 0], ids=["from here", "by executors"])
def test_archive_preserves_file_names_order_and_bytes(
    spark, tmp_path, monkeypatch, job_bytes
):
    monkeypatch.setattr(copying, "WORTH_A_JOB_BYTES", job_bytes)
    work_folder = tmp_path / "work at 100%"
    df = spark.range(0, 200_000, 1, 8).withColumn("note", F.lit('two\n"lines" é \r\n'))
    for file_format in reports.REPORT_FORMATS:
        reports.write_report(df, str(work_folder), "report", file_format)
    (work_folder / "single.json").write_text("{}")
    outputs = {f"stage/{path.name}": str(path) for path in work_folder.iterdir()}
    archive = Archive(spark, f"{tmp_path}/results")
    run_folder = archive.store("General_Churn", RUN_TIME, outputs)
    assert run_folder == f"{tmp_path}/results/General_Churn/2018.07.01_06.05"
    assert (
        sum(map(len, read_folder_contents(work_folder / "report.csv").values()))
        > 4 << 20
    )
    assert read_folder_contents(Path(run_folder, "stage")) == read_folder_contents(
        work_folder
    )
    assert (
        reports.read_report(spark, f"{run_folder}/stage", "report").count() == 200_000
    )
    with pytest.raises(ArchiveExistsError):
        archive.store("General_Churn", RUN_TIME, {})


def test_archive_job_count_is_independent_of_score_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(copying, "WORTH_A_JOB_BYTES", 0)

    def count_jobs(n_scores: int) -> int:
        df = spark.range(100).selectExpr(f"concat('a/', id % {n_scores}) AS score_name")
        archive = Archive(spark, f"{tmp_path}/{n_scores}")
        output = VersionedFolder(spark, f"{tmp_path}/work")
        metrics = measure_execution(
            spark, lambda: write_and_archive_scores(df, output, archive, RUN_TIME)
        )
        assert_same_rows(
            archive.history("scoring/rows.parquet", df.schema).drop("run_id"), df
        )
        return metrics.jobs

    assert count_jobs(2) == count_jobs(20)


def test_scratch_cleanup_removes_only_scoped_intermediate_tables(spark, tmp_path):
    def get_first_file(df) -> str:
        return df.inputFiles()[0]

    fs = HadoopFileSystem(spark)
    unscoped_file = get_first_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, [lambda: get_first_file(materialize(spark.range(1)))]
        )
        with Workspace(spark) as workspace:
            workspace_file = get_first_file(workspace.store(spark.range(1)))
        assert (fs.exists(workspace_file), fs.exists(scoped_file)) == (False, True)
    fs.remove_temporary_folder(fs.qualified(str(tmp_path)))
    assert (fs.exists(scoped_file), fs.exists(unscoped_file), tmp_path.exists()) == (
        False,
        True,
        True,
    )


def test_small_table_materializes_to_few_files_without_aqe(spark, session_settings):
    session_settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "300"}
    )
    materialized_df = materialize(
        spark.range(3_000).distinct().groupBy(F.col("id") % 1_000).count()
    )
    assert materialized_df.count() == 1_000 and len(materialized_df.inputFiles()) < 150


def test_sanitized_folder_names_are_safe_and_unique():
    names = ["a", "a ", "a/b", "a%2Fb", "", ".", "..", "_a", "*", "x" * 500, "x" * 501]
    folders = {sanitize_folder_name(name) for name in names}
    assert len(folders) == len(names)
    assert all(
        name[0].isalnum() and len(name) < 256 and not {*name} & {*"/*"}
        for name in folders
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(settings: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=str, setCheckpointDir=str
        )
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_folder(make_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))
