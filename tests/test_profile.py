"""Tests for feature classification and profiling on small tables with edge-case columns."""

from __future__ import annotations

import math
import statistics

import numpy as np
import pytest

from churnlight.errors import FeatureError
from churnlight.functions.target import Target
from churnlight.operators import profile
from churnlight.operators.categories import count_by_category, compute_class_rates
from churnlight.operators.coverage import CoverageRule
from churnlight.operators.dictionary import FeatureTitles
from churnlight.operators.distributions import (
    ClassDistributions,
    compute_feature_intervals,
)
from churnlight.operators.features import Features, classify_features
from churnlight.plans import profiling
from churnlight.sources.dictionary_file import DICTIONARY_SCHEMA
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    read_frame,
    measure_execution,
)


def test_classifies_features_by_type_and_rejects_invalid_lists(table):
    df = table(
        "a string, b decimal(5, 2), c boolean, d int, day date, churn string", []
    )
    assert classify_features(df, ["d", "c", "b", "a"]) == Features(
        ("d", "b"), ("c", "a")
    )
    for names, error_pattern in [
        (["churn"], "target"),
        (["x", "a", "y"], "x, y"),
        (["day"], "day"),
    ]:
        with pytest.raises(FeatureError, match=error_pattern):
            classify_features(df, names, target="churn")


def test_numeric_stats_exclude_missing_values(table):
    values = [1.0, 1.0, 1.0, 2.0, 3.0, 6.0]
    rows = [(value, None, None) for value in values] + [
        (math.nan, 4, None),
        (math.inf, None, None),
    ]
    df = table("`a.b` double, once int, never int", rows)
    assert_same_rows(
        profile.compute_numeric_stats(df, df.columns),
        [
            ("a.b", statistics.stdev(values), statistics.mean(values), -99999.0),
            ("once", None, 4.0, -99999.0),
            ("never", None, None, -99999.0),
        ],
    )


def test_numeric_profile_scans_once_and_builds_feature_array_once(spark, small_tables):
    plan = get_executed_plan(profiling.numeric_profile(spark, small_tables))
    assert plan.count("FileScan") == plan.count("array(cast(con_since_mon") == 1


def test_profile_of_empty_table_lists_all_features(table):
    empty_df = table("x double", [])
    assert_same_rows(
        profile.profile_numeric_features(empty_df, ["x"]), [("x", 0, 0, *[None] * 5)]
    )
    assert_same_rows(
        profile.estimate_distinct(empty_df, Features(("x",))), [("x", 0, 0, 10)]
    )
    assert profile.find_constant_columns(empty_df, ["x"]) == []


def test_column_differing_only_in_last_row_is_not_constant(spark):
    df = spark.range(0, 5_000, 1, 2).selectExpr(
        "'a' AS constant",
        "if(id % 2 = 0, double('nan'), null) AS all_missing",
        "if(id % 2 = 0, 0D, -0D) AS signed_zeros",
        "if(id = 4999, null, 'a') AS late_null",
        "if(id = 4999, 'a ', 'a') AS late_space",
        "id",
    )
    assert profile.find_constant_columns(df, df.columns) == [
        "constant",
        "all_missing",
        "signed_zeros",
    ]


def test_intervals_are_inclusive_and_must_exceed_coverage_threshold(table):
    columns = {
        "on_the_edge": [0.0, 10.0, 20.0] + [None] * 17,
        "out_of_reach": [0.0] * 18 + [-1e6, 1e6],
        "one_value": [5.0] + [None] * 19,
    }
    df = table(", ".join(f"{name} double" for name in columns), zip(*columns.values()))
    intervals_df = compute_feature_intervals(df, list(columns), CoverageRule())
    assert_same_rows(
        intervals_df.select("feature", "step_no", "reached", "n_values", "n_inside"),
        [("on_the_edge", 50, True, 3, 3), ("out_of_reach", 300, False, 20, 18)],
    )


def test_constant_feature_has_widened_range_and_empty_class_has_null_density(table):
    df = table(
        "x int, churn string", [(7, "No"), (7, "No"), (7, "maybe"), (None, "Yes")]
    )
    distributions = ClassDistributions(df, ["x"], Target())
    assert_same_rows(distributions.means(), [("x", "No", 2, 7.0, 0.25)])
    assert_same_rows(
        distributions.histograms(),
        [("x", "No", i, 10, 6.5, 7.5, 2 * (i == 5), 10.0 * (i == 5)) for i in range(10)]
        + [("x", "Yes", i, 10, 6.5, 7.5, 0, None) for i in range(10)],
    )


def test_bin_count_uses_exact_distinct_count_without_shuffling_values(spark):
    def summarise_histograms(n_rows: int) -> list:
        feature_exprs = [
            f"id % {n} / {n} AS of_{n}" for n in (1_299, 4_999, 5_000, 10**9)
        ]
        df = spark.range(0, n_rows, 1, 2).selectExpr(*feature_exprs, "'No' AS churn")
        histograms_df = ClassDistributions(df, df.columns[:-1], Target()).histograms()
        return sorted(
            histograms_df.groupBy("feature", "n_bins").sum("n_rows").collect()
        )

    expected_bins = {"of_1000000000": 50, "of_1299": 12, "of_4999": 49, "of_5000": 50}
    assert summarise_histograms(30_000) == [
        (name, n_bins, 30_000) for name, n_bins in expected_bins.items()
    ]
    n_shuffled_small, n_shuffled_large = (
        measure_execution(spark, lambda n=n: summarise_histograms(n)).rows_shuffled
        for n in (15_000, 30_000)
    )
    assert n_shuffled_large < n_shuffled_small + 500


def test_keeps_category_with_exactly_minimum_support(table):
    rows = [("enough", "Yes")] * 7 + [("short", "No")] * 6 + [("short", None)] * 687
    counts_df = count_by_category(
        table("x string, churn string", rows), ["x"], Target()
    )
    assert [row.category for row in compute_class_rates(counts_df).collect()] == [
        "enough"
    ]


def test_titles_use_selected_language_or_literal_value(table):
    entries = [(1, "a", "old", "alt"), (2, "a", "new", "")]
    dictionary_df = table(DICTIONARY_SCHEMA, entries)
    report_df = table("feature string", [("a",), ("b",)])
    expected = {
        "EN": ["new", "b"],
        "DE": ["a", "b"],
        "RF": ["a", "b"],
        "Churn": ["Churn"] * 2,
    }
    for language, titles in expected.items():
        titled_df = FeatureTitles(["a", "b"], dictionary_df, language, 35).add(
            report_df
        )
        assert [row.title for row in titled_df.collect()] == titles


def test_estimate_distinct_handles_wide_tables_and_signed_zeros(spark):
    numeric_exprs = {f"x{i}": f"id % {i}" for i in range(1, 131)} | {
        "zero": "if(id < 9, 0D, -0D)"
    }
    df = spark.range(200).selectExpr(
        *[f"{v} AS {k}" for k, v in numeric_exprs.items()], "'' AS text"
    )
    estimates_df = profile.estimate_distinct(
        df, Features(tuple(numeric_exprs), ("text",))
    )
    expected = [(f"x{i}", i) for i in range(1, 131)] + [("zero", 1), ("text", 1)]
    assert_same_rows(estimates_df.select("feature", "n_distinct"), expected)


def test_approx_distinct_counts_are_close_to_exact_counts(spark, tables):
    base_pdf = read_frame(tables, "contract_base").replace([np.inf, -np.inf], np.nan)
    estimates = profiling.approx_distinct_counts(spark, tables).collect()
    assert len(estimates) == 62
    for feature, n_values, n_distinct, n_bins in estimates:
        assert n_values == base_pdf[feature].count()
        assert n_distinct == pytest.approx(base_pdf[feature].nunique(), rel=0.02)
        is_string = base_pdf[feature].dtype == object
        assert n_bins == (None if is_string else min(max(n_distinct // 100, 10), 50))
