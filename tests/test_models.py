"""Tests for feature encoding, model persistence and model fitting."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from churnlight.errors import ConfigError, FeatureError, ModelMismatchError
from churnlight.models import encoding as encodings
from churnlight.models.classifiers import (
    LINEAR,
    TREES,
    Leaf,
    LinearModel,
    Split,
    TreeEnsemble,
)
from churnlight.models.encoding import (
    EncodedColumn,
    Encoding,
    fit_encoding,
    one_hot_rows,
)
from churnlight.models.parameters import expand_grid
from churnlight.models.storage import load_model, build_model_tables, save_model
from churnlight.operators.features import Features
from churnlight.operators.sampling import with_draw
from churnlight.sources.small import create_local_dataframe
from churnlight.sources.tables import write_tables
from tests.support import assert_same_rows, get_executed_plan, to_pandas

FEATURES = Features(("x",), ("kind",))
SCHEMA = "id int, x double, kind string, label int"
ENCODING = Encoding(
    tuple(map(EncodedColumn.named, ["x", "kind§§", "kind§§NaN", "kind§§a§§b"]))
)
STUMPS = TreeEnsemble(
    ENCODING,
    (
        Split(0, 2.0, Leaf(-1.0, 3.0), Leaf(1.0, 1.0), 4.0),
        Split(
            3,
            0.5,
            Leaf(0.0, 2.0),
            Split(2, 0.5, Leaf(10.0, 1.0), Leaf(7.0, 1.0), 2.0),
            4.0,
        ),
        Leaf(0.25, 4.0),
    ),
)
LINEAR_MODEL = LinearModel(
    replace(ENCODING, fill=-1.0), (2.0, 10.0, 20.0, 30.0), intercept=0.5
)
ROWS = [
    (1, 1.0, "a§§b", 0),
    (2, 2.0, None, 0),
    (3, math.nan, "", 0),
    (4, -math.inf, "new", 0),
]


@pytest.fixture(scope="module")
def learnable(spark):
    """Return a DataFrame whose label depends on a numeric feature with NaNs and a category."""
    rng = np.random.default_rng(6)
    x = rng.normal(size=600)
    kind = rng.choice(["a", "b", "", None], 600)
    label = rng.random(600) < 1 / (1 + np.exp(-2 * x - 2 * (kind == "a") + 1))
    x[::20] = np.nan
    df = create_local_dataframe(
        spark, zip(range(600), x, kind, label.astype(int)), SCHEMA
    )
    return with_draw(df, 1, ["id"])


def predict_margins(model, df) -> list[float]:
    return [row.margin for row in model.predict(df).collect()]


def test_models_fill_missing_values_and_ignore_unknown_categories(table):
    assert predict_margins(STUMPS, table(SCHEMA, ROWS)) == [9.25, 1.25, -0.75, -0.75]
    assert predict_margins(LINEAR_MODEL, table(SCHEMA, ROWS)) == [32.5, 24.5, 8.5, -1.5]


def test_high_cardinality_join_matches_inline_lookup(table, monkeypatch):
    monkeypatch.setattr(encodings, "MAX_INLINE_CATEGORIES", 1)
    assert predict_margins(LINEAR_MODEL, table(SCHEMA, ROWS)) == [32.5, 24.5, 8.5, -1.5]


def test_large_ensemble_predicts_without_python_udfs_or_shuffle(spark):
    df = spark.range(1, 3).selectExpr("id AS x", "'a§§b' AS kind")
    predictions_df = TreeEnsemble(ENCODING, STUMPS.trees * 350).predict(df)
    plan = get_executed_plan(predictions_df)
    assert "Python" not in plan and "Exchange" not in plan
    assert [row.margin for row in predictions_df.collect()] == [350 * 9.25, 350 * 11.25]


def test_predict_reports_missing_and_mistyped_columns(table):
    with pytest.raises(FeatureError, match="x, kind"):
        STUMPS.predict(table("id int", []))
    with pytest.raises(FeatureError, match="numbers in: x"):
        STUMPS.predict(table("x string, kind string", []))


@pytest.mark.parametrize("model", [STUMPS, LINEAR_MODEL], ids=[TREES, LINEAR])
def test_model_save_load_round_trip(spark, tmp_path, model):
    save_model(spark, model, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == model
    with pytest.raises(ModelMismatchError):
        load_model(spark, str(tmp_path), TREES if model is LINEAR_MODEL else LINEAR)


@pytest.mark.parametrize(
    ("name", "condition", "complaint"),
    [
        ("model_columns", "column_key != 'f3'", "unlisted columns"),
        ("model_nodes", "node_key != '1-5'", "absent"),
        ("model_nodes", "node_key != '0-0'", "No tree reaches"),
    ],
)
def test_load_model_rejects_inconsistent_tables(
    spark, tmp_path, name, condition, complaint
):
    tables = build_model_tables(spark, STUMPS)
    write_tables(spark, tables | {name: tables[name].where(condition)}, str(tmp_path))
    with pytest.raises(ModelMismatchError, match=complaint):
        load_model(spark, str(tmp_path))


def test_encoding_too_large_to_broadcast_falls_back_to_joins(table, monkeypatch):
    df = table(SCHEMA, ROWS)
    expected = [
        (1, 1.0, 4, [3]),
        (2, 2.0, 4, [2]),
        (3, -99999.0, 4, [1]),
        (4, -99999.0, 4, []),
    ]
    assert fit_encoding(df.where("id < 4"), FEATURES) == ENCODING
    monkeypatch.setattr(encodings, "BROADCAST_CATEGORIES", 2)
    assert_same_rows(one_hot_rows(df, df.where("id < 4"), FEATURES, ["id"]), expected)
    assert fit_encoding(df.where("id < 4"), FEATURES) == ENCODING
    with pytest.raises(FeatureError, match="too many"):
        fit_encoding(df, FEATURES, max_categories=3)


def test_empty_training_set_encodes_no_categories(table):
    df = table(SCHEMA, ROWS[:1])
    assert_same_rows(one_hot_rows(df, df.limit(0), FEATURES, ["id"]), [(1, 1.0, 1, [])])


def test_grid_expands_lists_and_keeps_scalars_fixed():
    grid = expand_grid(
        {"n_estimators": [5, 9], "max_depth": 3, "booster": [TREES, LINEAR]}
    )
    assert [
        (params.booster, params.n_estimators, params.max_depth) for params in grid
    ] == [
        (booster, n_estimators, 3)
        for booster in (TREES, LINEAR)
        for n_estimators in (5, 9)
    ]
    for invalid_grid in (
        {"depth": 2},
        {"booster": "forest"},
        {"learning_rate": []},
        {"subsample": 0},
    ):
        with pytest.raises(ConfigError):
            expand_grid(invalid_grid)


def compute_log_loss_gradient(model: LinearModel, df, penalty: float) -> np.ndarray:
    """Return the gradient of the L2-regularised weighted mean log loss, with the intercept last."""
    df = to_pandas(
        df.select("label", "weight", vector_to_array("features").alias("columns"))
    )
    design_matrix = np.column_stack([np.stack(df["columns"]), np.ones(len(df))])
    error = (
        1 / (1 + np.exp(-design_matrix @ [*model.weights, model.intercept])) - df.label
    )
    return (
        design_matrix.T @ (df.weight * error) / df.weight.sum()
        + penalty * np.r_[model.weights, 0]
    )


def test_grid_warns_about_regularisation_ignored_by_trees():
    with pytest.warns(UserWarning, match="reg_lambda"):
        expand_grid({"reg_lambda": [1.0, 3.0]})
