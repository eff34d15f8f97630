"""Test correlation and feature selection against brute-force reference implementations."""

from __future__ import annotations

import math
import statistics
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlight.operators import selection
from churnlight.operators.correlation import (
    find_correlated_groups,
    compute_correlations,
)
from churnlight.operators.features import Features
from churnlight.operators.sampling import (
    DRAW,
    sample_predicate,
    sampling_hash,
    with_draw,
)
from churnlight.plans import selection as queries
from churnlight.plans.inputs_sql import TRAINING_ROWS
from tests.support import assert_same_rows, pairwise_auc, read_frame, run_sql, to_pandas


def get_numeric_features(pdf: pd.DataFrame) -> pd.DataFrame:
    numeric_pdf = pdf.select_dtypes("number").drop(
        columns=["contract_id", "bpartner_id"]
    )
    return numeric_pdf.replace([np.inf, -np.inf], np.nan)


def group_correlated_features(pdf: pd.DataFrame) -> dict[str, list[str]]:
    correlated, groups = pdf.corr().abs() >= 0.8, {}
    for leader in pdf:
        if not any(leader in members for members in groups.values()):
            groups[leader] = [
                name for name in pdf if name == leader or correlated[leader][name]
            ]
    return groups


def nearest_neighbour_auc(values: pd.Series, labels: pd.Series, is_holdout) -> float:
    values = values.replace([np.inf, -np.inf], np.nan).fillna(-99999)
    rates = labels[~is_holdout].groupby(values[~is_holdout]).mean()
    distances = np.abs(values[is_holdout].to_numpy()[:, None] - rates.index.to_numpy())
    return pairwise_auc(rates.to_numpy()[distances.argmin(axis=1)], labels[is_holdout])


def test_correlations_handle_offsets_outliers_and_locally_constant_pairs(
    table, session_settings
):
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    noise = np.random.default_rng(0).normal(size=(3, 240))
    row_index = np.arange(240)
    columns = {
        "plain": noise[0],
        "far_from_zero": 1e9 + np.round(64 * (noise[0] + noise[1])),
        "with_gaps": np.where(row_index % 3 == 0, np.nan, noise[2] - noise[0]),
        "huge_in_the_gaps": np.where(row_index % 3 == 0, 1e13, noise[2]),
        "constant_outside_the_gaps": np.where(row_index % 3 == 0, noise[1], 0.1),
        "one_value": np.where(row_index == 5, 1.0, np.inf),
        "never": np.full(240, np.nan),
    }
    expected = []
    for a, b in product(columns, repeat=2):
        both_finite = np.isfinite(columns[a]) & np.isfinite(columns[b])
        x = columns[a][both_finite].tolist()
        y = columns[b][both_finite].tolist()
        corr = (
            statistics.correlation(x, y)
            if len(set(x)) > 1 and len(set(y)) > 1
            else None
        )
        expected.append((a, b, len(x), corr))
    df = table(", ".join(f"{name} double" for name in columns), zip(*columns.values()))
    assert_same_rows(compute_correlations(df, list(columns)), expected)


def test_correlated_groups_follow_column_order_and_are_not_transitive(table):
    signal, noise_a, noise_c = np.random.default_rng(1).normal(size=(3, 2_000))
    rows = zip(signal + 0.6 * noise_a, signal, 0.6 * noise_c - signal)
    df = table("a double, b double, c double", rows)
    members = [
        list(group.members)
        for group in find_correlated_groups(df, ["a", "b", "c"], 0.8)
    ]
    assert members == [["a", "b"], ["b", "c"]]
    assert len(find_correlated_groups(df, ["b", "a", "c"], 0.8)) == 1


def test_contract_base_correlated_groups_match_pandas_reference(spark, small_tables):
    numeric_pdf = get_numeric_features(read_frame(small_tables, "contract_base"))
    corr = numeric_pdf.corr().to_dict()
    expected = [
        (
            leader,
            member,
            group_id,
            len(members),
            None if member == leader else corr[leader][member],
        )
        for group_id, (leader, members) in enumerate(
            group_correlated_features(numeric_pdf).items()
        )
        for member in members
    ]
    assert_same_rows(queries.correlated_feature_groups(spark, small_tables), expected)


def test_univariate_auc_matches_nearest_neighbour_reference(table, tiny_slices):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 300)
    columns = {
        "gappy": 2.0 * rng.integers(0, 150, 300) + 40 * labels,
        "often_missing": rng.choice([np.nan, np.inf, 1.0, 2.0], 300) + labels,
        "constant": np.ones(300),
    }
    schema = "id int, label int, " + ", ".join(f"{name} double" for name in columns)
    df = with_draw(table(schema, zip(range(300), labels, *columns.values())), 1, ["id"])
    is_holdout = sample_predicate(
        selection.HOLDOUT_FRACTION, sampling_hash([DRAW], selection.HOLDOUT_SEED)
    )
    pdf = to_pandas(df.withColumn("held_out", is_holdout))
    class_counts = [
        int((pdf.held_out & (pdf.label == label)).sum()) for label in (1, 0)
    ]
    aucs = {
        name: nearest_neighbour_auc(pdf[name], pdf.label, pdf.held_out)
        for name in columns
    }
    assert_same_rows(
        selection.compute_univariate_auc(df, list(columns), F.col("label")),
        [(name, auc, *class_counts) for name, auc in aucs.items()],
    )


def test_univariate_auc_is_consistent_across_random_splits(spark, tables):
    pdf = run_sql(f"FROM {TRAINING_ROWS}", tables).to_pandas()
    is_holdout = np.random.default_rng(3).random(len(pdf)) < 0.4
    results = queries.univariate_auc(spark, tables).collect()
    assert len(results) == 50
    for feature, auc, n_positive, n_negative in results:
        assert abs(n_positive + n_negative - 0.4 * len(pdf)) < 2.5 * math.sqrt(len(pdf))
        reference_auc = nearest_neighbour_auc(
            pdf[feature], pdf.churn == "Yes", is_holdout
        )
        assert auc == pytest.approx(reference_auc, abs=2 / math.sqrt(n_positive))


def test_selection_keeps_categorical_uncorrelated_and_best_in_group_features(
    spark, tables
):
    pdf = (
        run_sql(f"FROM {TRAINING_ROWS}", tables)
        .to_pandas()
        .replace([np.inf, -np.inf], np.nan)
    )
    report = to_pandas(queries.select_uncorrelated_features(spark, tables)).set_index(
        "feature"
    )
    non_constant_pdf = pdf.loc[:, pdf.nunique(dropna=False) > 1]
    groups = group_correlated_features(get_numeric_features(non_constant_pdf)).values()
    correlated = {name for members in groups if len(members) > 1 for name in members}
    best_per_group = {
        report.auc[members].fillna(1).clip(lower=0.49).idxmax() for members in groups
    }
    categorical = set(report.index[report.kind == "categorical"]) & set(
        non_constant_pdf
    )
    assert len(report) == 62
    assert (
        set(report.index[report.contested])
        == set(report.index[report.auc.notna()])
        == correlated
    )
    assert set(report.index[report.kept]) == best_per_group | categorical


def test_selection_falls_back_to_first_group_member_without_usable_auc(table):
    rows = [(i, -2.0 * i, 1, "ab"[i % 2], "same") for i in range(40)]
    df = with_draw(
        table("x int, y double, one int, text string, flat string", rows), 1, ["x"]
    )
    candidates = Features(("one", "y", "x"), ("flat", "text"))
    assert selection.select_features(df, candidates, F.lit(0)).feature_list == [
        "text",
        "y",
    ]
    unpruned = selection.select_features(df, candidates, F.lit(0), bound=None)
    assert unpruned.feature_list == ["text", "y", "x"]
