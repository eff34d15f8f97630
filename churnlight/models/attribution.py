"""Decompose each row's margin into a base value and per-column or per-feature contributions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlight.functions.expressions import (
    array_sql,
    array_literal,
    double_sql,
    quoted,
    isolate_codegen,
)
from churnlight.models.classifiers import Classifier, LinearModel, TreeEnsemble, sum_sql
from churnlight.models.encoding import Encoding, column_values
from churnlight.models.shapley import ShapleyTables, expected_margin
from churnlight.operators.features import explode_with_position
from churnlight.operators.sizing import repartition_for_parallelism
from churnlight.sources.tables import write_table


@dataclass(frozen=True)
class Attributions:
    """Explained ``rows`` with slot columns and a ``contributions`` array aligned to ``columns``."""

    rows: DataFrame
    encoding: Encoding
    columns: Sequence[int]
    base_value: float

    def cells(self, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Explode to long format with ``column_no``, ``encoded_value`` and ``contribution``."""
        quoted_cols = [quoted(name) for name in keep_cols]
        values_sql = array_sql(map(self.encoding.value_sql, self.columns), "double")
        df = self.rows.selectExpr(
            *quoted_cols, "contributions", f"{values_sql} AS _values"
        )
        return explode_with_position(
            df, "contributions", "_place", "contribution"
        ).select(
            *quoted_cols,
            F.get(array_literal(self.columns, "int"), "_place").alias("column_no"),
            F.get("_values", "_place").alias("encoded_value"),
            "contribution",
        )

    def catalogue(self) -> DataFrame:
        """Return the explained columns with their names and array positions (``place``)."""
        catalogue = self.encoding.catalogue(self.rows.sparkSession, self.columns)
        position = (
            F.array_position(array_literal(self.columns, "int"), F.col("column_no")) - 1
        )
        return catalogue.withColumn("place", position)

    def by_column(self, keep_cols: Sequence[str]) -> DataFrame:
        """Return :meth:`cells` with each column's name (``abs_var``) and the ``base_value``."""
        names = array_literal(
            [column.abs_var for column in self.encoding.columns], "string"
        )
        return self.cells(keep_cols).select(
            *map(quoted, keep_cols),
            F.get(names, "column_no").alias("abs_var"),
            "encoded_value",
            "contribution",
            F.lit(self.base_value).alias("base_value"),
        )

    def by_feature(self, keep_cols: Sequence[str]) -> DataFrame:
        """Sum the encoded columns' contributions for each input row and ``raw_var``."""
        terms = {name: [] for name in self.encoding.slots}
        for position, column_no in enumerate(self.columns):
            terms[self.encoding.columns[column_no].raw_var].append(
                f"contributions[{position}]"
            )
        feature_exprs = {
            name: sum_sql(feature_terms) for name, feature_terms in terms.items()
        }
        return _explode_feature_contributions(
            self.rows, feature_exprs, self.base_value, keep_cols
        )

    def only(self, columns: Sequence[int]) -> Attributions:
        """Select the attributions for ``columns``, using 0 for any that were not explained."""
        if list(columns) == list(self.columns):
            return self
        column_exprs = {
            column_no: f"contributions[{position}]"
            for position, column_no in enumerate(self.columns)
        }
        selected = F.expr(
            array_sql(
                [column_exprs.get(column_no, "0D") for column_no in columns], "double"
            )
        )
        return replace(
            self, rows=self.rows.withColumn("contributions", selected), columns=columns
        )

    def stored(self, folder: str, name: str) -> Attributions:
        """Write the rows, contributions and base value, and return a copy backed by that table."""
        df = self.rows.withColumn("base_value", F.lit(self.base_value))
        table = write_table(df.drop(*self.encoding.slots.values()), folder, name)
        return replace(self, rows=self.encoding.with_slots(table))


def _explode_feature_contributions(
    df: DataFrame,
    feature_exprs: dict[str, str],
    base_value: float,
    keep_cols: Sequence[str],
) -> DataFrame:
    quoted_cols = [quoted(name) for name in keep_cols]
    sums_df = df.select(
        *quoted_cols,
        isolate_codegen(F.expr(array_sql(feature_exprs.values(), "double"))).alias(
            "_sums"
        ),
    )
    return explode_with_position(sums_df, "_sums", "_place", "contribution").select(
        *quoted_cols,
        F.get(array_literal(feature_exprs.keys(), "string"), "_place").alias("raw_var"),
        "contribution",
        F.lit(base_value).alias("base_value"),
    )


def compute_attributions(
    df: DataFrame, model: Classifier, columns: Sequence[int] | None = None
) -> Attributions:
    """Compute the contributions of the encoded ``columns`` for a DataFrame of raw features.

    ``columns`` defaults to all columns the model uses. Linear models use the column means of
    ``df`` itself as the baseline.
    """
    columns = model.used_columns() if columns is None else columns
    encoding = model.encoding
    if isinstance(model, TreeEnsemble):
        contributions = _tree_contributions(model, columns)
        base_value = expected_margin(model.trees)
    else:
        means = column_means(df, encoding)
        terms = [
            f"({encoding.value_sql(column_no)} - {double_sql(means[column_no])})"
            f" * {double_sql(model.weights[column_no])}"
            for column_no in columns
        ]
        contributions = isolate_codegen(F.expr(array_sql(terms, "double")))
        base_value = model.intercept + float(means @ model.weights)
    explained_df = repartition_for_parallelism(encoding.with_slots(df)).withColumn(
        "contributions", contributions
    )
    return Attributions(explained_df, encoding, columns, base_value)


def _tree_contributions(model: TreeEnsemble, columns: Sequence[int]) -> Column:
    shapley_tables = ShapleyTables(model.trees, columns)
    n_columns = len(columns)
    layout = model.encoding.layout
    used_columns = model.used_columns()
    slots = list(model.encoding.slots.values())

    def explain_batch(*arrays: pa.Array) -> pa.Array:
        batch = dict(zip(slots, arrays))
        n_rows = len(arrays[0])
        values = {
            column_no: column_values(layout, batch, column_no)
            for column_no in used_columns
        }
        contributions = shapley_tables.contributions(values, n_rows).ravel()
        return pa.ListArray.from_arrays(
            np.arange(n_rows + 1, dtype=np.int32) * n_columns, contributions
        )

    return F.arrow_udf(explain_batch, "array<double>")(*slots)


def column_means(df: DataFrame, encoding: Encoding) -> np.ndarray:
    """Compute the mean of each encoded column from raw features, including fill values."""
    struct_exprs = [
        (
            f"struct({encoding.columns_of[name][0]} AS column_no, {slot} AS value)"
            if name in encoding.features.numeric
            else f"struct({slot} AS column_no, 1D AS value)"
        )
        for name, slot in encoding.slots.items()
    ]
    # Add a column of ones to get the row count from the same aggregation.
    n_columns = len(encoding.columns)
    struct_exprs.append(f"struct({n_columns} AS column_no, 1D AS value)")
    long_df = encoding.with_slots(df).selectExpr(
        f"inline(array({', '.join(struct_exprs)}))"
    )
    sums = dict(long_df.groupBy("column_no").sum("value").collect())
    return np.array(
        [sums.get(column_no, 0.0) for column_no in range(n_columns)]
    ) / sums.get(n_columns, 1.0)


def linear_feature_attributions(
    df: DataFrame, model: LinearModel, background: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return the margin term minus its background mean for each input row and ``raw_var``."""
    expected_terms = column_means(background, model.encoding) * model.weights
    feature_exprs = {
        name: f"{model.feature_sql(name)} - {double_sql(expected_terms[column_indices].sum())}"
        for name, column_indices in model.encoding.columns_of.items()
    }
    base_value = model.intercept + float(expected_terms.sum())
    return _explode_feature_contributions(
        model.encoding.with_slots(df), feature_exprs, base_value, keep_cols
    )
