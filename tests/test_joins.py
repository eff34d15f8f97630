"""Tests for configured joins against nested loops, forcing the large-table and skew code paths."""

from __future__ import annotations

import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from churnlight.errors import ConfigError, FeatureError
from churnlight.operators import joins, salting, sizing
from churnlight.operators.joins import (
    JoinCondition,
    join_group_stats,
    equal_on,
    join_tables,
)
from churnlight.sources.tables import write_table
from tests.support import assert_same_rows, get_executed_plan, measure_execution

RESIDUAL_CONDITIONS = {
    "equality only": ((), lambda day, start, end: True),
    "inequality": (
        (JoinCondition("day", ">", "start"),),
        lambda day, start, end: None not in (day, start) and day > start,
    ),
    "range": (
        (JoinCondition("day", "between", ("start", "end")),),
        lambda day, start, end: None not in (day, start, end) and start <= day <= end,
    ),
}


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_CELLS", -1)
    monkeypatch.setattr(joins, "BROADCAST_GROUPS", 0)
    monkeypatch.setattr(salting, "KEY_SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 8)


@pytest.mark.parametrize("residual", RESIDUAL_CONDITIONS)
@pytest.mark.parametrize("how", joins.JOIN_TYPES)
def test_salted_join_matches_nested_loop_join(table, nothing_is_small, how, residual):
    choice = random.Random(3).choice
    # Keys 1 and 5 are skewed on the left, 2 and 6 on the right, 3 and null on both sides.
    left_keys = [1] * 30 + [2] * 6 + [3] * 12 + [4, 7] + [5] * 10 + [None] * 20
    right_keys = [1] * 5 + [2] * 30 + [3] * 20 + [4, 8] + [6] * 10 + [None] * 12
    left_rows = [(key, choice([0, 2, 3, 9, None])) for key in left_keys]
    right_rows = [
        (key, choice([1, 2, 10, None]), choice([2, 4, None])) for key in right_keys
    ]
    conditions, predicate = RESIDUAL_CONDITIONS[residual]

    def is_match(a, b) -> bool:
        return a[0] is not None and a[0] == b[0] and predicate(a[1], b[1], b[2])

    expected = [(*a, *b[1:]) for a in left_rows for b in right_rows if is_match(a, b)]
    if how in ("left", "full"):
        expected += [
            (*a, None, None)
            for a in left_rows
            if not any(is_match(a, b) for b in right_rows)
        ]
    if how in ("right", "full"):
        expected += [
            (None, None, *b[1:])
            for b in right_rows
            if not any(is_match(a, b) for a in left_rows)
        ]
    joined_df = join_tables(
        table("key int, day int", left_rows),
        table("key bigint, start int, end int", right_rows),
        [*equal_on("key"), *conditions],
        ["start", "end"],
        how,
    )
    assert_same_rows(joined_df, expected)


def test_join_distributes_duplicate_rows_across_partitions(spark, session_settings):
    session_settings({"spark.sql.adaptive.enabled": "false"})
    left_df = spark.range(1_000).toDF("key")
    skewed_key_expr = "if(id % 3 = 0, id % 1000, 7) AS key"
    right_df = spark.range(0, 900_000, 1, 1).selectExpr(skewed_key_expr, "1 AS x")
    joined_df = join_tables(left_df, right_df, equal_on("key"), ["x"])
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 900_000
    assert max(partition_sizes) < 300_000


def get_broadcast_join_types(plan: str) -> list[str]:
    """Return the join type of each broadcast hash join in the plan.

    A semi join is the prefilter on the left keys, which are verified to be small enough to
    broadcast.
    """
    return re.findall(r"BroadcastHashJoin .*, (\w+), Build", plan)


def test_small_file_with_high_row_count_is_not_broadcast(spark, tmp_path):
    spark.range(4_000_000).selectExpr("7L AS key", "1 AS x").write.parquet(
        f"{tmp_path}/copies"
    )
    right_df = spark.read.parquet(f"{tmp_path}/copies")
    assert sizing.is_estimated_broadcastable(right_df)
    plan = get_executed_plan(
        join_tables(spark.range(3).toDF("key"), right_df, equal_on("key"), ["x"])
    )
    assert "BroadcastHashJoin" not in plan


def test_small_file_with_long_repeated_strings_is_not_broadcast(spark, tmp_path):
    strings_df = spark.range(2_000).selectExpr("id AS key", "repeat('x', 40000) AS x")
    right_df = write_table(strings_df, str(tmp_path), "texts")
    assert sizing.is_estimated_broadcastable(right_df) and sizing.is_broadcastable(
        right_df.drop("x")
    )
    assert not sizing.is_broadcastable(right_df) and not sizing.is_broadcastable(
        right_df.select(F.array("x").alias("x"))
    )
    plan = get_executed_plan(
        join_tables(spark.range(3).toDF("key"), right_df, equal_on("key"), ["x"])
    )
    assert get_broadcast_join_types(plan) == ["LeftSemi"]


def test_sparse_left_keys_filter_right_side_before_shuffle(spark):
    left_df = spark.range(0, 600_000, 6_000).toDF("key")
    right_df = spark.range(600_000).selectExpr("id AS key", "id AS x")
    metrics = measure_execution(
        spark, lambda: join_tables(left_df, right_df, equal_on("key"), ["x"]).collect()
    )
    assert metrics.rows_shuffled < 300


def test_salts_every_key_with_over_a_thousand_skewed_keys(
    spark, session_settings, nothing_is_small
):
    session_settings({"spark.sql.shuffle.partitions": "1500"})
    left_df = spark.range(1_300).toDF("key")
    right_df = spark.range(1_300 * 64).selectExpr("id % 1300 AS right_key")
    sides = [
        salting.JoinSide(name, df, df.columns, df.columns)
        for name, df in (("left", left_df), ("right", right_df))
    ]
    joined_df = salting.skew_aware_join(
        *sides, F.expr("key = right_key"), "inner", True
    )
    bucket_sizes = [
        row[2] for row in joined_df.groupBy("key", sides[1].salt).count().collect()
    ]
    assert sum(bucket_sizes) == 1_300 * 64 and max(bucket_sizes) < 32


def test_left_key_range_is_pushed_down_to_right_scan(
    table, spark, tmp_path, nothing_is_small
):
    months = [(date(2018, month, 1), month) for month in range(1, 13)]
    table("day date, x int", months).write.partitionBy("day").parquet(
        f"{tmp_path}/base"
    )
    left_df = table("day date", [(date(2018, 5, 1),), (date(2018, 6, 1),), (None,)])
    joined_df = join_tables(
        left_df, spark.read.parquet(f"{tmp_path}/base"), equal_on("day"), ["x"]
    )
    assert ">= 2018-05-01)" in get_executed_plan(joined_df).split("PartitionFilters")[1]
    assert_same_rows(joined_df, [*months[4:6], (None, None)])


def test_empty_left_side_returns_no_rows(table, nothing_is_small):
    joined_df = join_tables(
        table("k int", []), table("k int, x int", [(1, 2)]), equal_on("k"), ["x"]
    )
    assert joined_df.collect() == []


def test_group_stats_are_joined_when_too_large_to_broadcast(table, nothing_is_small):
    rows = [("a", 1)] * 20 + [(None, 2), ("b", 3)]
    group_stats = {"a": 10, None: 20, "b": 30}
    joined_df = join_group_stats(
        table("g string, x int", rows),
        table("g string, y int", group_stats.items()),
        ["g"],
    )
    assert_same_rows(joined_df, [(group, x, group_stats[group]) for group, x in rows])


def test_rejects_invalid_joins(table):
    df = table("k int", [(1,)])
    with pytest.raises(ConfigError, match="equality"):
        join_tables(df, df, [JoinCondition("k", "<", "k")], [])
    with pytest.raises(ConfigError, match="join type"):
        join_tables(df, df, equal_on("k"), [], "cross")
    with pytest.raises(ConfigError, match="Not a join condition"):
        JoinCondition("k", "between", "k")
    with pytest.raises(FeatureError, match="absent"):
        join_tables(df, df, equal_on("k"), ["absent"])
