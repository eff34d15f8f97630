"""Shared test helpers."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(sql: str, table_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(table_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def read_frame(table_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{table_dir}/{name}.parquet")


def to_pandas(frame: DataFrame) -> pd.DataFrame:
    return frame.toArrow().to_pandas()


def to_sorted_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a sort order that is robust to floating-point error."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*[column.to_pylist() for column in table.columns])

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        doubles = [value for value in row if isinstance(value, float)]
        # The offset shifts rounding boundaries away from the short decimals that are common in data.
        return exact_key, [round(value + 1.234e-8, 7) for value in doubles], doubles

    return sorted(map(tuple, table), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for doubles."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
        return left == right

    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(values_match, *pair))
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])
    assert {len(row) for row in actual} == {len(row) for row in expected}


def pairwise_auc(scores: Iterable[float], labels: Iterable[int]) -> float:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores, labels = np.asarray(scores, dtype=float), np.asarray(labels, dtype=bool)
    negatives = scores[~labels]
    return float(
        (np.mean([np.sign(score - negatives).mean() for score in scores[labels]]) + 1)
        / 2
    )


class ExecutionMetrics(NamedTuple):
    """Spark metrics aggregated across all jobs triggered by an action."""

    jobs: int
    rows_read: int
    rows_shuffled: int
    bytes_shuffled: int


def measure_execution(
    spark: SparkSession, action: Callable[[], object]
) -> ExecutionMetrics:
    """Run an action and return its job count, input row count and shuffle metrics."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = list(context._jsc.sc().statusTracker().getJobIdsForTag(tag))
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store early, so their info may be missing.
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    bytes_shuffled = sum(stage.shuffleWriteBytes() for stage in stages)
    rows_read = sum(stage.inputRecords() for stage in stages)
    return ExecutionMetrics(len(job_ids), rows_read, rows_shuffled, bytes_shuffled)


def get_executed_plan(frame: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
