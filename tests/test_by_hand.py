"""Test named queries on small tables against hand-calculated expected values.

The first tree adds 4 if x >= 2 and kind is a; each condition held for half of its training rows.
The second adds -1 if x is negative or null (a quarter of its training rows) and 1 otherwise.

    contract  x     kind  margin  Shapley value of x  of kind a
    1, 5      3     a      5       2                   1.5
    2         3     b      1       1                  -1.5
    3         1     a      1      -1                   0.5
    4         null  new   -1      -2                  -0.5
"""

from __future__ import annotations

import logging
import math
from datetime import date
from statistics import fmean

import pytest

from churnlight.models.classifiers import Leaf, LinearModel, Split, TreeEnsemble
from churnlight.models.encoding import EncodedColumn, Encoding
from churnlight.models.storage import build_model_tables
from churnlight.operators.categories import compute_class_rates
from churnlight.plans import (
    evaluation,
    inputs,
    runs,
    sampling,
)
from churnlight.sources.reports import read_report
from churnlight.sources.small import create_local_dataframe
from churnlight.sources.tables import write_tables
from tests.support import assert_same_rows

DAY = date(2018, 1, 31)
JUNE = date(2016, 6, 30)
JULY = date(2016, 7, 1)
ENCODING = Encoding(tuple(map(EncodedColumn.named, ["x", "kind§§a", "kind§§b"])))
TWO_FEATURE_TREE = Split(
    0, 2.0, Leaf(0.0, 2.0), Split(1, 0.5, Leaf(0.0, 1.0), Leaf(4.0, 1.0), 2.0), 4.0
)
TREES = TreeEnsemble(
    ENCODING, (TWO_FEATURE_TREE, Split(0, 0.0, Leaf(-1.0, 1.0), Leaf(1.0, 3.0), 4.0))
)
FEATURE_ROWS = [
    (1, 3.0, "a"),
    (2, 3.0, "b"),
    (3, 1.0, "a"),
    (4, None, "new"),
    (5, 3.0, "a"),
]
OUTCOMES = {1: "Yes", 2: "Yes", 3: "No", 4: "No", 9: "yes"}
LOGGED_SCORES = [
    (JUNE, "m", 0.9, "Yes"),
    (JUNE, "m", 0.75, "No"),
    (JULY, "m", 0.1, "No"),
]
LOGGED_SCORES += [(JULY, "m", 0.5, "Yes")] * 2
LOGGED_SCORES += [
    (None, "line", tenths / 10, "Yes" if tenths > 1 else "No")
    for tenths in (1, 2, 3, 4)
]


def mean_probability(*margins: float) -> float:
    return fmean(math.exp(margin) / (1 + math.exp(margin)) for margin in margins)


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    """Return a function that runs a query against the small test tables."""
    rows_by_table = {
        "contract_base": [
            (contract_id, DAY, x, kind) for contract_id, x, kind in FEATURE_ROWS
        ],
        "population_train": [
            (contract_id, DAY, 0, churn) for contract_id, churn in OUTCOMES.items()
        ],
        "population_score": [(1, DAY, 0), (4, DAY, 0)],
        "backtest": [(0, *row) for row in LOGGED_SCORES],
        "variable_dictionary": [(1, "x", "Size", "Größe")],
    }
    base_schema = "contract_id bigint, full_dt date, x double, kind string"
    schemas = inputs.FIXED_SCHEMAS | {"contract_base": base_schema}
    tables = {
        name: create_local_dataframe(spark, rows_by_table[name], schemas[name])
        for name in rows_by_table
    }
    for model in (TREES, LinearModel(ENCODING, (0.5, 2.0, -1.0))):
        tables |= build_model_tables(spark, model)
    table_dir = str(tmp_path_factory.mktemp("by_hand"))
    write_tables(spark, tables, table_dir)
    return lambda query: query(spark, table_dir)


def test_metric_curve(ask):
    curve_df = ask(evaluation.metric_curve).filter("score_name = 'm'")
    assert_same_rows(
        curve_df.selectExpr("* EXCEPT (score_name, f1_score)", "round(f1_score, 3)"),
        [
            (0.9, 1, 0, 0.6, 1.0, 1 / 3, 0.5),
            (0.75, 1, 1, 0.4, 0.5, 1 / 3, 0.4),
            (0.5, 3, 1, 0.8, 0.75, 1.0, 0.857),
            (0.1, 3, 2, 0.6, 0.6, 1.0, 0.75),
        ],
    )


def test_roc_curve_drops_collinear_points(ask):
    endpoint = (0.1, 1.0, 1.0)
    m_points = [
        (1.9, 0.0, 0.0),
        (0.9, 1 / 3, 0.0),
        (0.75, 1 / 3, 0.5),
        (0.5, 1.0, 0.5),
        endpoint,
    ]
    line_points = [(1.4, 0.0, 0.0), (0.4, 1 / 3, 0.0), (0.2, 1.0, 0.0), endpoint]
    expected = [("m", *point) for point in m_points] + [
        ("line", *point) for point in line_points
    ]
    assert_same_rows(ask(evaluation.roc_curve), expected)


def test_score_equal_to_threshold_is_predicted_negative(ask):
    youden_df = (
        ask(evaluation.confusion_matrix_youden)
        .filter("score_name = 'm'")
        .drop("score_name")
    )
    assert_same_rows(
        youden_df,
        [
            (0.5, 0, 0, 1, 1 / 3, 0.5, 0.2),
            (0.5, 0, 1, 1, 0.5, 0.5, 0.2),
            (0.5, 1, 0, 2, 2 / 3, 2 / 3, 0.4),
            (0.5, 1, 1, 1, 0.5, 1 / 3, 0.2),
        ],
    )
    fixed_thresholds_df = ask(evaluation.confusion_matrix_thresholds).filter(
        "score_name = 'm'"
    )
    cells = fixed_thresholds_df.orderBy(
        "threshold", "true_label", "predicted_label"
    ).collect()
    assert [cell.n_rows for cell in cells] == [1, 1, 0, 3] * 2 + [1, 1, 2, 1] + [
        2,
        0,
        2,
        1,
    ]


def test_score_distribution(ask):
    non_empty_bins_df = ask(evaluation.score_distribution).filter(
        "score_name = 'm' AND n_rows > 0"
    )
    positive_bins = [
        (1, 0, 0.5, 0.9, 2, 2 / 3 / 0.004),
        (1, 99, 0.5, 0.9, 1, 1 / 3 / 0.004),
    ]
    negative_bins = [
        (0, bin_index, 0.1, 0.75, 1, 0.5 / 0.0065) for bin_index in (0, 99)
    ]
    assert_same_rows(
        non_empty_bins_df.drop("score_name"), positive_bins + negative_bins
    )


def test_positive_weight_is_applied_after_min_support_filter(table):
    schema = (
        "feature string, category string, n_rows long, yes_count long, no_count long"
    )
    counts_df = table(schema, [("f", "a", 10, 8, 2), ("f", "b", 90, 0, 9)])
    rates_df = compute_class_rates(counts_df, min_share=0.1, positive_weight=0.125)
    assert_same_rows(rates_df, [("f", "a", 8, 2, 10, 1.0, 3.0, 100 / 3, 200 / 3)])


def test_logs_row_count_per_split(spark, small_tables, caplog):
    with caplog.at_level(logging.INFO, sampling.__name__):
        splits_df = sampling.split_temporal_predefined(spark, small_tables)
    assert caplog.records[-1].args == dict(
        splits_df.groupBy("split_name").count().collect()
    )
