"""Test that large joins losslessly dictionary-encode frequent strings for the shuffle."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from churnlight.operators import salting, sizing, text_codes
from churnlight.operators.joins import JOIN_TYPES, equal_on, join_tables
from churnlight.operators.text_codes import find_frequent_strings
from churnlight.plans import profiling, profiling_sql
from churnlight.session import get_shuffle_partitions
from tests.hostile import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    run_sql,
    measure_execution,
)


@pytest.fixture(autouse=True)
def nothing_is_broadcast(monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_CELLS", -1)


@pytest.fixture
def all_rows_are_sampled(monkeypatch):
    monkeypatch.setattr(text_codes, "TEXT_SAMPLE_SHARE", 1.0)


@pytest.fixture(params=["unsalted", "salted"])
def salted(request, monkeypatch) -> bool:
    if is_salted := request.param == "salted":
        monkeypatch.setattr(salting, "KEY_SAMPLE_SHARE", 1.0)
        monkeypatch.setattr(salting, "ROWS_PER_SALT", 8)
    return is_salted


def make_categorical_df(spark, n_rows: int):
    exprs = [
        f"substr(md5(string(pmod(hash(id, {i}), 9))), {i}, 20) AS c{i}"
        for i in range(8)
    ]
    return spark.range(0, n_rows, 1, 4).selectExpr("id AS key", *exprs)


def test_encoded_join_shuffles_fewer_bytes_than_plain_join(spark):
    left = spark.range(0, 200_000, 2).toDF("key")
    right = make_categorical_df(spark, 200_000)
    plain_metrics, encoded_metrics = (
        measure_execution(spark, joined.write.format("noop").mode("overwrite").save)
        for joined in (
            left.join(right.hint("merge"), "key", "left"),
            join_tables(left, right, equal_on("key"), right.columns[1:]),
        )
    )
    assert encoded_metrics.bytes_shuffled < 0.7 * plain_metrics.bytes_shuffled


def test_encoding_adds_no_shuffle_and_keeps_partition_count(
    spark, all_rows_are_sampled, salted
):
    left = spark.range(2_000).selectExpr("if(id % 5 = 0, 7, id) AS key")
    right = make_categorical_df(spark, 2_000)
    joined = join_tables(left, right, equal_on("key"), right.columns[1:])
    plan = get_executed_plan(joined)
    assert "_code_" in plan and ("_salt_" in plan) == salted
    assert plan.count("Exchange hashpartitioning") == 2
    assert joined.rdd.getNumPartitions() == get_shuffle_partitions(spark)


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_encoded_join_matches_plain_join_on_edge_cases(
    table, all_rows_are_sampled, how, salted
):
    # Synthetic edge cases; the last one is deliberately invalid UTF-8.
    edge_cases = [
        "",
        " ",
        "1",
        "null",
        "UNKNOWN",
        "Gas",
        "gas",
        "gas ",
        "é",
        "é",
        '"\\\0\n',
    ]
    edge_cases = [
        None,
        *map(str.encode, [*edge_cases, "\U0001f525", "x" * 5_000, "�"]),
        b"\xff",
    ]
    values = (
        [b"a long and frequent text"] * 60
        + edge_cases * 3
        + [b"rare %d" % i for i in range(9)]
    )
    choice = random.Random(3).choice
    rows = [
        (choice([1, 1, 1, 2, 3, 4, None]), value, choice(values)) for value in values
    ]
    right = table("key int, a binary, b binary", rows).selectExpr(
        "key", "string(a) AS a", "string(b) AS `b.c`"
    )
    left = table("key int", [(key,) for key in [0, 1, 1, 2, 4, 5, None, None]])
    joined = join_tables(left, right, equal_on("key"), ["a", "b.c"], how)
    expected = left.join(
        right.withColumnRenamed("key", "other"), F.expr("key = other"), how
    )
    assert (
        "_code_a" in get_executed_plan(joined)
        and joined.dtypes == expected.drop("other").dtypes
    )
    assert_same_rows(
        *[df.selectExpr("key", "hex(a)", "hex(`b.c`)") for df in (joined, expected)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "")] * 3])
def test_join_handles_empty_inputs_and_null_or_empty_strings(
    table, all_rows_are_sampled, rows
):
    right = table("key int, a string, b string", rows)
    joined = join_tables(table("key int", [(1,)]), right, equal_on("key"), ["a", "b"])
    assert_same_rows(joined, rows or [(1, None, None)])
    assert (
        join_tables(table("key int", []), right, equal_on("key"), ["a", "b"]).collect()
        == []
    )


def test_encoding_caps_dictionary_size_and_skips_unsuitable_columns(
    spark, all_rows_are_sampled
):
    df = spark.range(3_000).selectExpr(
        "concat('one of a hundred texts ', id % 100) AS repeated",
        "concat('a text of its own ', id) AS unique",
        "string(id % 3) AS short",
        "repeat('x', 1000) AS long",
        "collate(if(id % 2 = 0, 'direct debit', 'DIRECT DEBIT'), 'UTF8_LCASE') AS any_case",
    )
    frequent_strings = find_frequent_strings(df, df.columns)
    assert list(frequent_strings) == ["repeated"]
    assert len(frequent_strings["repeated"]) == text_codes.CODES_PER_COLUMN


def test_skips_scan_unless_columns_are_mostly_strings(spark):
    df = spark.range(10).selectExpr(
        "id", "id * 2 AS x", "'a long and frequent text' AS a"
    )
    assert (
        measure_execution(spark, lambda: find_frequent_strings(df, ["x", "a"])).jobs
        == 0
    )


def test_semi_join_prefilter_skips_encoding(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_CELLS", 10_000)
    left = spark.range(10_000).toDF("key")
    right = make_categorical_df(spark, 20_000)
    joined = join_tables(left, right, equal_on("key"), right.columns[1:])
    assert "LeftSemi" in (plan := get_executed_plan(joined)) and "_code_" not in plan


def test_mismatched_join_key_types_add_no_shuffle(spark, all_rows_are_sampled):
    left = spark.range(2_000).selectExpr("int(id) AS key")
    right = make_categorical_df(spark, 2_000)
    plan = get_executed_plan(
        join_tables(left, right, equal_on("key"), right.columns[1:])
    )
    assert plan.count("Exchange hashpartitioning") == 2


def test_category_rates_with_encoding_match_reference_sql(
    spark, small_tables, tmp_path, all_rows_are_sampled
):
    write_edge_case_tables(small_tables, tmp_path)
    assert_same_rows(
        profiling.category_class_rates(spark, str(tmp_path)),
        run_sql(profiling_sql.CATEGORY_CLASS_RATES, str(tmp_path)),
    )
