"""Test contributions against brute-force Shapley values, plus reports with no SQL equivalent."""

from __future__ import annotations

import math
import random
from itertools import combinations, product

import numpy as np
import pytest

from churnlight.models import effects, interactions
from churnlight.models.attribution import compute_attributions
from churnlight.models.classifiers import Leaf, LinearModel, Split, TreeEnsemble
from churnlight.models.encoding import EncodedColumn, Encoding
from churnlight.models.shapley import ShapleyTables, expected_margin
from tests.support import assert_same_rows, to_pandas

ENCODING = Encoding(
    tuple(map(EncodedColumn.named, ["x", "y", "unused", "kind§§a", "kind§§NaN"]))
)
SCHEMA = "x double, y double, unused double, kind string"


def make_random_tree(rng: random.Random, depth: int, n_columns: int) -> Leaf | Split:
    if depth == 0 or rng.random() < 0.1:
        return Leaf(rng.uniform(-1, 1), rng.uniform(0.1, 9))
    yes, no = (make_random_tree(rng, depth - 1, n_columns) for _ in range(2))
    return Split(
        rng.randrange(n_columns), rng.randint(1, 4), yes, no, yes.cover + no.cover
    )


def expected_tree_output(
    node: Leaf | Split, row: list[float], coalition: set[int]
) -> float:
    if isinstance(node, Leaf):
        return node.value
    if node.column in coalition:
        return expected_tree_output(
            node.yes if row[node.column] < node.threshold else node.no, row, coalition
        )
    return sum(
        child.cover / node.cover * expected_tree_output(child, row, coalition)
        for child in (node.yes, node.no)
    )


def shapley_value(trees: list, row: list[float], column: int) -> float:
    other_columns = [index for index in range(len(row)) if index != column]
    return sum(
        (
            expected_tree_output(tree, row, {*coalition, column})
            - expected_tree_output(tree, row, set(coalition))
        )
        / (len(row) * math.comb(len(other_columns), size))
        for size in range(len(row))
        for coalition in combinations(other_columns, size)
        for tree in trees
    )


@pytest.mark.parametrize("depth", [0, 1, 3, 8])
def test_contributions_match_brute_force_shapley_values(depth):
    rng = random.Random(depth)
    trees = [make_random_tree(rng, depth, n_columns=5) for _ in range(3)]
    rows = [[float(rng.randint(0, 4)) for _ in range(5)] for _ in range(12)]
    selected_columns = [4, 0, 1, 3]
    columns = dict(enumerate(np.array(rows).T))
    actual = ShapleyTables(trees, selected_columns).contributions(columns, len(rows))
    expected = [
        [shapley_value(trees, row, column) for column in selected_columns]
        for row in rows
    ]
    assert actual == pytest.approx(np.array(expected), abs=1e-12)
    assert expected_margin(trees) == pytest.approx(
        sum(expected_tree_output(tree, [], set()) for tree in trees)
    )


@pytest.fixture
def grid(table):
    return table(
        SCHEMA, product([0.0, 2.0, None], [0.0, 2.0], [5.0], ["a", None, "new"])
    )


@pytest.fixture
def interacting() -> TreeEnsemble:
    """Return an ensemble in which x interacts strongly with kind and weakly with y."""

    def make_interaction_tree(
        root_column: int, child_column: int, value: float
    ) -> Split:
        child = Split(child_column, 1.0, Leaf(0.0, 1.0), Leaf(value, 1.0), 2.0)
        return Split(root_column, 1.0, Leaf(0.0, 2.0), child, 4.0)

    return TreeEnsemble(
        ENCODING, (make_interaction_tree(3, 0, 8.0), make_interaction_tree(0, 1, 1.0))
    )


def test_contributions_sum_to_margin_for_both_boosters(grid, interacting):
    for model in (
        interacting,
        LinearModel(ENCODING, (1e-5, -2.0, 0.5, 3.0, 4.0), intercept=1.0),
    ):
        attributions = compute_attributions(model.predict(grid), model)
        contributions = to_pandas(attributions.by_feature([*grid.columns, "margin"]))
        by_input_row = contributions.groupby(grid.columns, dropna=False)
        totals = by_input_row.contribution.sum() + by_input_row.base_value.first()
        assert totals.tolist() == pytest.approx(by_input_row.margin.first().tolist())
        assert (
            contributions.contribution[contributions.raw_var == "unused"] == 0
        ).all()


def test_finds_strongest_interaction_per_feature(grid, interacting):
    attributions = compute_attributions(grid, interacting)
    strongest_interactions = interactions.find_strongest_interactions(
        attributions, interacting
    )
    kind_variance = 2.0**2 * (1 / 3) * (2 / 3)
    y_variance = 0.25**2 / 4
    variance_share = kind_variance / (kind_variance + y_variance)
    assert_same_rows(
        strongest_interactions,
        [
            ("x", "kind§§a", math.sqrt(kind_variance), variance_share),
            ("y", "x", 0.25 * math.sqrt(2) / 3, 1.0),
            ("unused", None, 0.0, None),
        ],
    )


def test_reports_are_complete_for_empty_input_and_constant_model(grid, interacting):
    means = effects.mean_effects(compute_attributions(grid.limit(0), interacting))
    assert_same_rows(means.select("n_rows", "mean_contribution"), [(0, None)] * 3)
    constant_model = TreeEnsemble(ENCODING, (Leaf(0.5, 1.0),))
    attributions = compute_attributions(grid, constant_model)
    assert (
        effects.numeric_summary(attributions)
        .where("highest = 0 AND lowest = 0")
        .count()
        == 3
    )
    assert (
        interactions.find_strongest_interactions(attributions, constant_model)
        .where("strength = 0")
        .count()
        == 3
    )
