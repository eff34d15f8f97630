"""Test exact and approximate evaluation curves against brute-force references."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlight.operators import calibration, curves
from churnlight.plans import evaluation
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    pairwise_auc,
    read_frame,
    to_pandas,
    measure_execution,
)


@pytest.fixture(scope="module")
def models() -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Generate small samples of scores and labels for many models, with frequent tied scores."""
    rng = np.random.default_rng(4)
    sizes = rng.integers(1, 40, 60)
    return {
        f"m{i}": (rng.integers(0, 1 + i % 12, n) ** 2 / 128, rng.integers(0, 2, n))
        for i, n in enumerate(sizes)
    }


@pytest.fixture
def ranked(table, models, tiny_slices):
    rows = [(name, *outcome) for name in models for outcome in zip(*models[name])]
    df = table("model string, score double, label int", rows)
    outcomes_df = curves.to_outcomes(df, ["model"], F.col("score"), F.col("label"))
    return curves.rank_scores(outcomes_df, ["model"])


@pytest.fixture(scope="module")
def logged(tables, tmp_path_factory) -> tuple[str, pd.DataFrame]:
    """Write a score log that includes heavy ties and tiny samples; return its directory and valid rows."""
    rng = np.random.default_rng(5)
    table_dir = tmp_path_factory.mktemp("logged")
    scores = np.where(rng.random(30_000) < 0.4, 0.5, rng.random(30_000))
    churned = (rng.random(30_000) < scores) & (scores != 0.5)
    edge_cases = [
        {
            "score_name": "huge tie",
            "score": scores,
            "churn": np.where(churned, "Yes", "No"),
        },
        {
            "score_name": "two rows",
            "score": [0.2, 0.1, np.inf],
            "churn": [None, "Yes", "No"],
        },
    ]
    rows = pd.concat(
        [
            read_frame(tables, "backtest")[list(edge_cases[0])],
            *map(pd.DataFrame, edge_cases),
        ]
    )
    rows.to_parquet(table_dir / "backtest.parquet", index=False)
    return (
        str(table_dir),
        rows.assign(label=rows.churn == "Yes")[np.isfinite(rows.score)],
    )


def test_roc_auc_matches_pairwise_auc(ranked, models):
    expected = [
        (name, pairwise_auc(scores, labels) if len(set(labels)) == 2 else None)
        for name, (scores, labels) in models.items()
    ]
    assert_same_rows(
        curves.compute_roc_auc(ranked, ["model"]).select("model", "auc"), expected
    )


def test_selects_highest_threshold_maximizing_youden_index(ranked, models):
    def youden_index(
        threshold: float, scores: np.ndarray, labels: np.ndarray
    ) -> Fraction:
        predictions_by_class = [
            (scores[labels == label] >= threshold).tolist() for label in (1, 0)
        ]
        tpr, fpr = (
            Fraction(sum(predictions), len(predictions))
            for predictions in predictions_by_class
        )
        return tpr - fpr

    expected = [
        (
            name,
            float(
                max(
                    [*scores, max(scores) + 1],
                    key=lambda t: (youden_index(t, scores, labels), t),
                )
            ),
        )
        for name, (scores, labels) in models.items()
        if len(set(labels)) == 2
    ]
    assert_same_rows(
        curves.find_youden_thresholds(ranked, ["model"]).select("model", "threshold"),
        expected,
    )


def test_deciles_match_exact_arithmetic_reference(ranked, models):
    expected = []
    for name, (scores, labels) in models.items():
        sorted_scores = [*map(Fraction, sorted(scores)), 0]
        positions = [divmod(Fraction(k * (len(scores) - 1), 10), 1) for k in range(11)]
        edges = {
            (1 - weight) * sorted_scores[i] + weight * sorted_scores[i + 1]
            for i, weight in positions
        }
        bin_indices = np.array(
            [max(sum(edge < score for edge in edges) - 1, 0) for score in scores]
        )
        for bin_index in set(bin_indices.tolist()) if len(edges) > 1 else ():
            in_bin = bin_indices == bin_index
            means = float(scores[in_bin].mean()), float(labels[in_bin].mean())
            expected.append((name, bin_index, int(in_bin.sum()), *means))
    assert_same_rows(calibration.compute_calibration_bins(ranked, ["model"]), expected)


def test_auc_is_none_for_empty_input(table):
    empty_df = table("score double, label int", [])
    assert curves.compute_overall_auc(empty_df, F.col("score"), F.col("label")) is None


def test_approx_roc_curve_has_exact_points_and_auc_within_tolerance(spark, logged):
    table_dir, rows = logged
    approx_curves = to_pandas(evaluation.approx_roc_curve(spark, table_dir))
    two_class_rows = rows[rows.groupby("score_name").label.transform("nunique") == 2]
    assert set(approx_curves.score_name) == set(two_class_rows.score_name)
    for name, model_rows in two_class_rows.groupby("score_name"):
        points = approx_curves[approx_curves.score_name == name].sort_values(
            "threshold", ascending=False
        )
        assert len(points) <= 1_000 and points.threshold.is_unique
        assert points.threshold.isin(model_rows.score).all()
        assert points.threshold.min() == model_rows.score.min()
        rates = [
            [0, *[(scores >= threshold).mean() for threshold in points.threshold]]
            for scores in (
                model_rows.score[model_rows.label],
                model_rows.score[~model_rows.label],
            )
        ]
        assert [0, *points.true_positive_rate] == pytest.approx(rates[0])
        assert [0, *points.false_positive_rate] == pytest.approx(rates[1])
        assert set(points.auc.round(12)) == {round(np.trapezoid(*rates), 12)}
        assert (
            abs(points.auc.iloc[0] - pairwise_auc(model_rows.score, model_rows.label))
            <= 0.002
        )


def test_approx_deciles_have_bounded_rank_error_and_exact_bin_stats(spark, logged):
    table_dir, rows = logged
    approx_deciles = to_pandas(evaluation.approx_score_deciles(spark, table_dir))
    for name, model_rows in rows.groupby("score_name"):
        deciles = approx_deciles[approx_deciles.score_name == name].sort_values(
            "score_group"
        )
        assert list(deciles.score_group) == list(range(10))
        assert deciles.upper_edge.iloc[-1] == model_rows.score.max()
        bin_indices = np.searchsorted(deciles.upper_edge, model_rows.score)
        rank_tolerance = 0.001 * len(model_rows) + 1
        for decile in deciles.itertuples():
            target_rank = (decile.score_group + 1) * len(model_rows) / 10
            assert (
                model_rows.score < decile.upper_edge
            ).sum() <= target_rank + rank_tolerance
            assert (
                model_rows.score <= decile.upper_edge
            ).sum() >= target_rank - rank_tolerance
            bin_rows = model_rows[bin_indices == decile.score_group]
            assert [
                decile.n_rows,
                decile.churn_score,
                decile.true_score,
            ] == pytest.approx(
                [len(bin_rows), bin_rows.score.mean(), bin_rows.label.mean()],
                nan_ok=True,
            )


def test_roc_curve_aggregates_score_log_once_and_prunes_columns(spark, tables):
    plan = get_executed_plan(evaluation.roc_curve(spark, tables))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    assert "ReadSchema: struct<score_name:string,score:double,churn:string>" in plan


def test_roc_auc_scans_score_log_twice_including_range_boundary_pass(spark, tables):
    metrics = measure_execution(
        spark, lambda: evaluation.roc_auc(spark, tables).collect()
    )
    assert metrics.rows_read == 2 * len(read_frame(tables, "backtest"))
