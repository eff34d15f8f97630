"""Model persistence as plain tables, which any tool can read and any trainer can write.

A model folder contains ``model_columns.parquet`` with one row per encoded column and, for trees,
``model_nodes.parquet`` with one row per node. The optional ``model.json`` stores the booster type,
the intercept and the fill value.

``abs_var`` is a numeric feature's name, or a feature and a category joined by ``§§``. A tree's root
has ``node_no`` 0. A split sends a row to ``yes_key`` if the column ``column_key`` is strictly below
``threshold``, else to ``no_key``. A leaf, whose ``column_key`` is ``Leaf``, adds ``leaf_value`` to
the margin. ``cover`` is the training weight that reached a node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from churnlight.errors import MissingOutputError, ModelMismatchError
from churnlight.functions.missing import NUMERIC_FILL
from churnlight.models.classifiers import (
    LINEAR,
    TREES,
    Classifier,
    Leaf,
    LinearModel,
    Split,
    TreeEnsemble,
)
from churnlight.models.encoding import EncodedColumn, Encoding
from churnlight.session import run_concurrently
from churnlight.sources.files import HadoopFileSystem
from churnlight.sources.small import create_local_dataframe
from churnlight.sources.tables import read_table, table_path, write_tables

COLUMNS_TABLE = "model_columns"
NODES_TABLE = "model_nodes"
DESCRIPTION_FILE = "model.json"
SCHEMAS = {
    COLUMNS_TABLE: "column_key string, abs_var string, linear_weight double",
    NODES_TABLE: (
        "node_key string, tree_no int, node_no int, column_key string, threshold double, "
        "yes_key string, no_key string, leaf_value double, cover double"
    ),
}
LEAF_KEY = "Leaf"


def build_model_tables(spark: SparkSession, model: Classifier) -> dict[str, DataFrame]:
    """Serialize a model to DataFrames, keyed by table name."""
    columns = model.encoding.columns
    weights = model.weights if isinstance(model, LinearModel) else [0.0] * len(columns)
    column_rows = [
        (f"f{i}", encoded.abs_var, weights[i]) for i, encoded in enumerate(columns)
    ]
    tables = {COLUMNS_TABLE: column_rows}
    if isinstance(model, TreeEnsemble):
        tables[NODES_TABLE] = [
            row for tree in enumerate(model.trees) for row in _iter_node_rows(*tree)
        ]
    return {
        name: create_local_dataframe(spark, rows, SCHEMAS[name])
        for name, rows in tables.items()
    }


def _iter_node_rows(
    tree_no: int, node: Leaf | Split, node_no: int = 0
) -> Iterator[tuple]:
    id_fields = (f"{tree_no}-{node_no}", tree_no, node_no)
    if isinstance(node, Leaf):
        yield (*id_fields, LEAF_KEY, 0.0, "", "", node.value, node.cover)
        return
    yes_idx, no_idx = 2 * node_no + 1, 2 * node_no + 2
    child_keys = f"{tree_no}-{yes_idx}", f"{tree_no}-{no_idx}"
    yield (*id_fields, f"f{node.column}", node.threshold, *child_keys, 0.0, node.cover)
    yield from _iter_node_rows(tree_no, node.yes, yes_idx)
    yield from _iter_node_rows(tree_no, node.no, no_idx)


def save_model(spark: SparkSession, model: Classifier, folder: str) -> None:
    """Save a model with its features and encoding. The folder must not already contain a model."""
    tables = {
        name: df.coalesce(1) for name, df in build_model_tables(spark, model).items()
    }
    write_tables(spark, tables, folder)
    metadata = {
        "booster": model.booster,
        "intercept": model.intercept if isinstance(model, LinearModel) else 0.0,
        "numeric_fill": model.encoding.fill,
        "numeric_features": model.encoding.features.numeric,
        "categorical_features": model.encoding.features.categorical,
    }
    HadoopFileSystem(spark).write_json(f"{folder}/{DESCRIPTION_FILE}", metadata)


def model_exists(spark: SparkSession, folder: str) -> bool:
    return HadoopFileSystem(spark).exists(table_path(folder, COLUMNS_TABLE))


def load_model(
    spark: SparkSession, folder: str, booster: str | None = None
) -> Classifier:
    """Load a model from a folder and validate it against its encoded columns.

    ``booster`` selects the model type when the tables contain both trees and linear weights.
    """
    metadata = _read_description(spark, folder)
    has_trees = HadoopFileSystem(spark).exists(table_path(folder, NODES_TABLE))
    booster = booster or metadata.get("booster", TREES if has_trees else LINEAR)
    if booster != metadata.get("booster", booster) or (
        booster == TREES and not has_trees
    ):
        raise ModelMismatchError(f"{folder} holds no model of the booster {booster!r}")

    names = [COLUMNS_TABLE, NODES_TABLE] if booster == TREES else [COLUMNS_TABLE]
    tables = run_concurrently(
        spark, [partial(_read_rows, spark, folder, name) for name in names]
    )
    columns = _sort_by_column_key(tables[0])
    encoding = _build_encoding(columns, metadata)
    if booster == LINEAR:
        weights = tuple(row.linear_weight for row in columns)
        return LinearModel(encoding, weights, metadata.get("intercept", 0.0))
    column_indices = {row.column_key: idx for idx, row in enumerate(columns)}
    return TreeEnsemble(encoding, _build_trees(tables[1], column_indices))


def load_encoding(spark: SparkSession, folder: str) -> Encoding:
    """Load only the encoding of a saved model."""
    metadata = _read_description(spark, folder)
    return _build_encoding(
        _sort_by_column_key(_read_rows(spark, folder, COLUMNS_TABLE)), metadata
    )


def _read_description(spark: SparkSession, folder: str) -> dict:
    fs = HadoopFileSystem(spark)
    path = f"{folder}/{DESCRIPTION_FILE}"
    if not model_exists(spark, folder):
        raise MissingOutputError(
            f"No model is stored in {folder}; train one or name its folder"
        )
    return fs.read_json(path) if fs.exists(path) else {}


def _sort_by_column_key(columns: list[Row]) -> list[Row]:
    return sorted(columns, key=lambda row: (len(row.column_key), row.column_key))


def _build_encoding(columns: list[Row], metadata: dict) -> Encoding:
    encoded = tuple(EncodedColumn.named(row.abs_var) for row in columns)
    encoding = Encoding(encoded, metadata.get("numeric_fill", NUMERIC_FILL))
    has_mixed_types = any(
        len(encoding.columns_of[name]) > 1 for name in encoding.features.numeric
    )
    if has_mixed_types or len(set(encoded)) < len(encoded):
        raise ModelMismatchError(
            "An encoded column is listed twice, or as number and as category"
        )
    return encoding


def _read_rows(spark: SparkSession, folder: str, name: str) -> list[Row]:
    rows = read_table(spark, folder, name, SCHEMAS[name]).collect()
    if not rows or any(None in row for row in rows):
        raise ModelMismatchError(f"{name} is empty, lacks a column or holds nulls")
    return rows


def _build_trees(
    nodes: list[Row], column_indices: dict[str, int]
) -> tuple[Leaf | Split, ...]:
    if unknown := {row.column_key for row in nodes} - {LEAF_KEY, *column_indices}:
        raise ModelMismatchError(
            f"The trees split on unlisted columns: {sorted(unknown)}"
        )
    unvisited = {row.node_key: row for row in nodes}

    def build_node(key: str) -> Leaf | Split:
        row = unvisited.pop(key, None)
        if row is None:
            raise ModelMismatchError(
                f"The node {key!r} is absent or has more than one parent"
            )
        if row.column_key == LEAF_KEY:
            return Leaf(row.leaf_value, row.cover)
        children = build_node(row.yes_key), build_node(row.no_key)
        return Split(
            column_indices[row.column_key], row.threshold, *children, row.cover
        )

    roots = sorted((row.tree_no, row.node_key) for row in nodes if row.node_no == 0)
    trees = tuple(build_node(key) for _, key in roots)
    if unvisited:
        raise ModelMismatchError(
            f"No tree reaches these nodes: {', '.join(sorted(unvisited))}"
        )
    return trees
