"""Test that streaming results match batch results after restarts, new data and batch replays."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from churnlight.functions.target import Target
from churnlight.plans import streams, streams_sql
from churnlight.streaming import base
from churnlight.streaming.base import BatchStore
from churnlight.streaming.monitors import CategoryMonitor
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def deliver(small_tables, tmp_path, monkeypatch) -> Callable[[str, int], str]:
    """Return a function that lands a third of a table; pin the job folder so queries resume."""
    monkeypatch.setattr(streams, "scratch_folder", lambda spark: str(tmp_path / "job"))

    def write_part(table_name: str, part_index: int) -> str:
        source_table = pq.read_table(f"{small_tables}/{table_name}.parquet")
        (tmp_path / f"{table_name}.parquet").mkdir(exist_ok=True)
        part = source_table.take(list(range(part_index, source_table.num_rows, 3)))
        pq.write_table(
            part, tmp_path / f"{table_name}.parquet" / f"part-{part_index}.parquet"
        )
        for path in Path(small_tables).glob("*.parquet"):
            if not (tmp_path / path.name).exists():
                (tmp_path / path.name).write_bytes(path.read_bytes())
        return str(tmp_path)

    return write_part


@pytest.mark.parametrize(
    ("name", "table_name"),
    [
        ("stream_scoring", "population_score"),
        ("stream_category_rates", "subscribers"),
        ("stream_numeric_stats", "contract_base"),
        ("stream_confusion_by_date", "backtest"),
    ],
)
def test_crash_between_batch_write_and_commit_causes_no_data_loss_or_duplicates(
    spark, small_tables, deliver, monkeypatch, name, table_name
):
    query = getattr(streams, name)
    write_batch = BatchStore.__call__

    def write_and_crash(self, batch_df: DataFrame, batch_id: int) -> None:
        write_batch(self, batch_df, batch_id)
        raise RuntimeError("the application died before the batch was committed")

    query(spark, deliver(table_name, 0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchStore, "__call__", write_and_crash)
        query(spark, deliver(table_name, 1))
    resumed_df = query(spark, deliver(table_name, 2))
    assert_same_rows(
        resumed_df, run_sql(getattr(streams_sql, name.upper()), small_tables)
    )


def test_streaming_extract_resumes_from_checkpoint(spark, small_tables, deliver):
    for part_index in (2, 0, 1, 1):
        line_counts_df = streams.stream_file_extract(
            spark, deliver("subscriber_lines", part_index)
        )
    assert_same_rows(
        line_counts_df, run_sql(streams_sql.STREAM_FILE_EXTRACT, small_tables)
    )


def test_batches_write_only_changed_groups_between_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(base, "BATCHES_PER_SNAPSHOT", 2)
    (tmp_path / "in").mkdir()
    stream_df = spark.readStream.schema("kind string, churn string").parquet(
        f"{tmp_path}/in"
    )
    monitor = CategoryMonitor(stream_df, ["kind"], Target(), f"{tmp_path}/job")
    for batch_id, kinds in enumerate(["abc", "a", "d", "b"]):
        batch = pa.table({"kind": list(kinds), "churn": ["Yes"] * len(kinds)})
        pq.write_table(batch, tmp_path / "in" / f"{batch_id}.parquet")
        monitor.catch_up()
    batch_paths = sorted(tmp_path.glob("job/aggregate/*/rows.parquet"))
    assert [pq.read_table(path).num_rows for path in batch_paths] == [3, 1, 4, 1]
    assert_same_rows(
        monitor.stored().select("category", "n_rows"), zip("abcd", [2, 2, 1, 1])
    )
