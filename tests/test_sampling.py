"""Tests that random splits and samples are correctly sized, unbiased and deterministic."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
import pytest

from churnlight.operators import sampling, splits
from churnlight.operators.sampling import DRAW, SampleCutoffFinder, with_draw
from churnlight.plans import extraction
from churnlight.plans import sampling as queries
from churnlight.plans.extraction_sql import EXTRACTED_FEATURES
from churnlight.plans.inputs_sql import TRAINING_ROWS
from tests.support import (
    assert_same_rows,
    read_frame,
    to_sorted_rows,
    run_sql,
    to_pandas,
)


@pytest.fixture(scope="module")
def reordered(spark, tables, tmp_path_factory) -> str:
    """Rewrite the subscribers table as multiple files with a different row order."""
    table_dir = tmp_path_factory.mktemp("reordered")
    df = spark.read.parquet(f"{tables}/subscribers.parquet")
    df.repartition(3).write.parquet(f"{table_dir}/subscribers.parquet")
    return str(table_dir)


def assert_shares_in_every_stratum(
    pdf: pd.DataFrame, fractions: dict[str, float]
) -> None:
    pdf = pdf.assign(everything=0, tenth=pd.qcut(pdf.subscriber_id, 10, labels=False))
    for stratum_column in ("everything", "full_dt", "churn", "tenth"):
        for _, stratum_pdf in pdf.groupby(stratum_column, dropna=False):
            for name, fraction in fractions.items():
                deviation = abs(
                    (stratum_pdf.split_name == name).sum() - fraction * len(stratum_pdf)
                )
                assert deviation <= 2 * math.sqrt(len(stratum_pdf))


@pytest.mark.parametrize(
    ("query", "shares"),
    [
        (queries.split_random, {"train": 0.8, "test": 0.2}),
        (queries.split_random_three_way, {"train": 0.64, "eval": 0.16, "test": 0.2}),
    ],
)
def test_random_splits_are_unbiased_and_independent_of_row_order(
    spark, tables, reordered, query, shares
):
    subscribers_pdf = read_frame(tables, "subscribers")
    merged_pdf = to_pandas(query(spark, tables)).merge(subscribers_pdf, validate="1:1")
    assert len(merged_pdf) == len(subscribers_pdf) and set(
        merged_pdf.split_name
    ) == set(shares)
    assert_shares_in_every_stratum(merged_pdf, shares)
    assert_same_rows(query(spark, reordered), query(spark, tables))


def test_temporal_split_holds_out_later_dates_and_uses_quarter_of_rest_for_eval(
    spark, tables
):
    split_pdf = to_pandas(queries.split_temporal_predefined(spark, tables))
    merged_pdf = split_pdf.merge(read_frame(tables, "subscribers"), validate="1:1")
    assert (
        merged_pdf.is_test == (pd.to_datetime(merged_pdf.full_dt) >= "2018-01-31")
    ).all()
    assignments = set(
        zip(merged_pdf.is_test, merged_pdf.split_name, merged_pdf.fold.fillna(99))
    )
    assert assignments == {(True, "test", 99), (False, "eval", 0), (False, "train", -1)}
    assert_shares_in_every_stratum(merged_pdf[~merged_pdf.is_test], {"eval": 0.25})


def test_class_with_fewer_rows_than_folds_is_assigned_to_first_folds(table):
    df = table("id int, label int", [(i, int(i > 6)) for i in range(9)])
    folds_df = splits.with_stratified_fold(df, "label", 5, order="id")
    assert [row.fold for row in folds_df.orderBy("id").collect()] == [
        0,
        0,
        1,
        1,
        2,
        3,
        4,
        0,
        1,
    ]


def test_row_sample_has_exact_size_and_is_unbiased_and_deterministic(
    spark, tables, reordered
):
    subscribers_pdf = read_frame(tables, "subscribers")
    sample_pdf = to_pandas(queries.row_sample(spark, tables))
    assert (
        len(sample_pdf.merge(subscribers_pdf, validate="1:1"))
        == len(sample_pdf)
        == len(subscribers_pdf) // 20
    )
    for name in ("full_dt", "contract", "churn"):
        fractions = [
            pdf[name].value_counts(normalize=True)
            for pdf in (sample_pdf, subscribers_pdf)
        ]
        assert fractions[0].sub(
            fractions[1], fill_value=0
        ).abs().max() < 2.5 / math.sqrt(len(sample_pdf))
    assert_same_rows(
        queries.row_sample(spark, reordered), queries.row_sample(spark, tables)
    )


def test_balanced_sample_has_equal_class_sizes_without_replacement(spark, tables):
    columns = "churn, contract_id, full_dt, bpartner_id"
    population = Counter(
        to_sorted_rows(run_sql(f"SELECT {columns} FROM population_train", tables))
    )
    sample = to_sorted_rows(queries.balanced_class_sample(spark, tables))
    n_positive = sum(n for row, n in population.items() if row[0] == "Yes")
    expected_ranks = [
        (churn, rank) for churn in ("No", "Yes") for rank in range(1, n_positive + 1)
    ]
    assert sorted(row[:2] for row in sample) == expected_ranks
    assert Counter((row[0], *row[2:]) for row in sample) <= population
    assert sample == to_sorted_rows(queries.balanced_class_sample(spark, tables))


def test_training_extract_assigns_random_row_numbers_per_class(spark, tables):
    extract_df = extraction.extract_train_job(spark, tables)
    columns = f"contract_id, full_dt, bpartner_id, churn, {EXTRACTED_FEATURES}"
    expected = run_sql(f"SELECT {columns} FROM {TRAINING_ROWS}", tables)
    assert_same_rows(extract_df.drop("random_sort"), expected)
    for _, class_pdf in to_pandas(extract_df).groupby("churn", dropna=False):
        assert sorted(class_pdf.random_sort) == list(range(1, len(class_pdf) + 1))
        for name in ("contract_id", "con_since_mon") if len(class_pdf) > 100 else ():
            assert abs(
                class_pdf.random_sort.corr(class_pdf[name].rank())
            ) < 4 / math.sqrt(len(class_pdf))


def test_duplicate_rows_get_distinct_draws_independent_of_row_order(table, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_BLOCK", 7)
    rows = [(1, None)] * 100 + [(None, 1)] * 7 + [(None, None), (2, 2)]
    rows_with_draw = to_sorted_rows(with_draw(table("a int, b int", rows), seed=1))
    assert_same_rows([row[:2] for row in rows_with_draw], rows)
    assert len({row[2] for row in rows_with_draw}) == len(rows)
    assert rows_with_draw == to_sorted_rows(
        with_draw(table("a int, b int", rows[::-1]).coalesce(1), seed=1)
    )
    assert rows_with_draw != to_sorted_rows(
        with_draw(table("a int, b int", rows), seed=2)
    )


def test_draw_can_exclude_target_column(table):
    df = table("x int, churn string", [(1, "Yes"), (1, "No")])
    assert (
        len({row[DRAW] for row in with_draw(df, 1, blind_to=["churn"]).collect()}) == 1
    )


def test_cutoff_finder_selects_exactly_the_lowest_draws(spark, monkeypatch):
    monkeypatch.setattr(sampling, "BUCKET_BITS", 3)
    monkeypatch.setattr(sampling, "SORTABLE_DRAWS", 10)
    draws_df = with_draw(spark.range(1_000), 1, ["id"])
    sorted_draws = sorted(row[DRAW] for row in draws_df.collect())
    cutoff_finder = SampleCutoffFinder(draws_df)
    for size in (0, 1, 333, 1_000, 2_000):
        sampled_rows = draws_df.where(cutoff_finder.winners(size)).collect()
        assert sorted(row[DRAW] for row in sampled_rows) == sorted_draws[:size]
