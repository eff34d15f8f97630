"""One-hot encoding: imputed numeric columns, followed by one 0/1 column per training category.

Rows are never expanded to the full set of encoded columns. Instead, each raw feature has one *slot*
column, which holds its imputed numeric value or the encoded column index of its category.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlight.errors import FeatureError
from churnlight.functions.expressions import (
    array_sql,
    array_literal,
    quoted,
    isolate_codegen,
)
from churnlight.functions.missing import MISSING_CATEGORY, NUMERIC_FILL
from churnlight.operators.features import (
    Features,
    unpivot_categories,
    lookup_feature_name,
    impute_categorical_sql,
    impute_numeric_sql,
    impute,
    require_columns,
    classify_features,
    with_feature_names,
)
from churnlight.operators.joins import JoinCondition, join_tables
from churnlight.operators.ordered import with_row_number, with_range_buckets
from churnlight.sources.scratch import materialize
from churnlight.sources.small import create_local_dataframe, collect_if_at_most

# Separates the raw feature name from the category in an encoded column name.
SEPARATOR = "§§"

NO_COLUMN = -1
MAX_INLINE_CATEGORIES = 48
BROADCAST_CATEGORIES = 100_000
CATALOGUE_SCHEMA = "column_no int, raw_var string, category string, abs_var string"

SlotLayout = Sequence[tuple[str, bool]]
"""For each encoded column, the name of its slot and whether it is numeric."""


def column_values(
    layout: SlotLayout, slots: pa.RecordBatch | Mapping[str, pa.Array], column_idx: int
) -> np.ndarray:
    """Return an encoded column's values for a batch of rows within a Spark task."""
    slot, is_numeric = layout[column_idx]
    values = slots[slot].to_numpy()
    return values if is_numeric else (values == column_idx).astype(float)


class EncodedColumn(NamedTuple):
    """A numeric feature, or one category of a categorical feature."""

    raw_var: str
    category: str | None = None

    @classmethod
    def named(cls, abs_var: str) -> EncodedColumn:
        raw_var, separator, category = abs_var.partition(SEPARATOR)
        return cls(raw_var, category if separator else None)

    @property
    def abs_var(self) -> str:
        return (
            self.raw_var
            if self.is_numeric
            else f"{self.raw_var}{SEPARATOR}{self.category}"
        )

    @property
    def is_numeric(self) -> bool:
        return self.category is None


@dataclass(frozen=True)
class Encoding:
    """A model's ordered input columns and the fill value for missing numeric features."""

    columns: tuple[EncodedColumn, ...]
    fill: float = NUMERIC_FILL

    @cached_property
    def columns_of(self) -> dict[str, list[int]]:
        """The encoded column indices of each raw feature."""
        indices: dict[str, list[int]] = {}
        for idx, encoded in enumerate(self.columns):
            indices.setdefault(encoded.raw_var, []).append(idx)
        return indices

    @cached_property
    def features(self) -> Features:
        numeric = tuple(
            encoded.raw_var for encoded in self.columns if encoded.is_numeric
        )
        return Features(
            numeric, tuple(name for name in self.columns_of if name not in numeric)
        )

    @cached_property
    def slots(self) -> dict[str, str]:
        """The slot column name of each raw feature."""
        return {name: f"_x{i}" for i, name in enumerate(self.features.names)}

    @property
    def layout(self) -> SlotLayout:
        return [
            (self.slots[encoded.raw_var], encoded.is_numeric)
            for encoded in self.columns
        ]

    @property
    def numeric_columns(self) -> list[int]:
        return [idx for idx, encoded in enumerate(self.columns) if encoded.is_numeric]

    @property
    def category_columns(self) -> list[int]:
        return [
            idx for idx, encoded in enumerate(self.columns) if not encoded.is_numeric
        ]

    def value_sql(self, column_idx: int) -> str:
        """Return the SQL expression that derives an encoded column's value from its slot."""
        encoded = self.columns[column_idx]
        slot = self.slots[encoded.raw_var]
        return slot if encoded.is_numeric else f"double({slot} = {column_idx})"

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add the slot columns. Unknown categories map to ``NO_COLUMN``."""
        require_columns(df, self.features.names, "input of the model")
        if non_numeric := classify_features(df, self.features.numeric).categorical:
            raise FeatureError(f"The model needs numbers in: {', '.join(non_numeric)}")
        slots = {
            self.slots[name]: F.expr(impute_numeric_sql(name, self.fill))
            for name in self.features.numeric
        }
        for name in self.features.categorical:
            slot = self.slots[name]
            category = F.expr(impute_categorical_sql(name))
            indices = self.columns_of[name]
            vocabulary = [self.columns[idx].category for idx in indices]
            if len(vocabulary) <= MAX_INLINE_CATEGORIES:
                position = F.array_position(
                    array_literal(vocabulary, "string"), category
                ).cast("int")
                slots[slot] = array_literal([NO_COLUMN, *indices], "int")[position]
            else:
                schema = f"_known string, {slot} int"
                lookup_df = F.broadcast(
                    create_local_dataframe(
                        df.sparkSession, zip(vocabulary, indices), schema
                    )
                )
                df = df.join(lookup_df, category == F.col("_known"), "left").drop(
                    "_known"
                )
                slots[slot] = F.coalesce(slot, F.lit(NO_COLUMN))
        # Marking one slot is enough to isolate code generation for the whole projection.
        if first_slot := next(iter(slots), None):
            slots[first_slot] = isolate_codegen(slots[first_slot])
        return df.withColumns(slots)

    def catalogue(
        self, spark: SparkSession, numbers: Sequence[int] | None = None
    ) -> DataFrame:
        """List all or selected columns as ``column_no``, ``raw_var``, ``category``, ``abs_var``."""
        numbers = range(len(self.columns)) if numbers is None else numbers
        rows = [(idx, *self.columns[idx], self.columns[idx].abs_var) for idx in numbers]
        return create_local_dataframe(spark, rows, CATALOGUE_SCHEMA)


def _distinct_categories(training: DataFrame, features: Features) -> DataFrame:
    return unpivot_categories(
        training, features.categorical, MISSING_CATEGORY
    ).distinct()


def _try_fit_encoding(
    training: DataFrame, features: Features, fill: float, max_categories: int | None
) -> Encoding | None:
    distinct_df = _distinct_categories(training, features)
    rows = (
        distinct_df.collect()
        if max_categories is None
        else collect_if_at_most(distinct_df, max_categories)
    )
    if rows is None:
        return None
    categories = [
        EncodedColumn(features.categorical[i], category) for i, category in sorted(rows)
    ]
    return Encoding((*map(EncodedColumn, features.numeric), *categories), fill)


def fit_encoding(
    training: DataFrame,
    features: Features,
    fill: float = NUMERIC_FILL,
    max_categories: int | None = None,
) -> Encoding:
    """Fit an encoding: numeric features first, then each feature's categories in code point order.

    A model stores all its categories, so ``max_categories`` guards against an identifier column
    being listed as a feature.
    """
    encoding = _try_fit_encoding(training, features, fill, max_categories)
    if encoding is None:
        raise FeatureError(
            f"More than {max_categories:,} categories are too many for this model; "
            f"is one of these features an identifier? {', '.join(features.categorical)}"
        )
    return encoding


def build_encoding_table(training: DataFrame, features: Features) -> DataFrame:
    """Return the columns of :func:`fit_encoding` as a DataFrame, with no cardinality limit."""
    categories_df = materialize(_distinct_categories(training, features))
    bucketed_df = with_range_buckets(categories_df, "category")
    numbered_df = with_row_number(bucketed_df, ["feature_no"], "category", "row_no")
    cardinalities = dict(categories_df.groupBy("feature_no").count().collect())
    offsets = accumulate(
        map(cardinalities.get, sorted(cardinalities)), initial=len(features.numeric)
    )
    column_no = F.get(array_literal(offsets, "int"), "feature_no") + F.col("row_no")
    raw_var = lookup_feature_name(features.categorical)
    category_columns_df = numbered_df.select(
        column_no.cast("int").alias("column_no"),
        raw_var.alias("raw_var"),
        "category",
        F.concat_ws(SEPARATOR, raw_var, "category").alias("abs_var"),
    )
    numeric_encoding = Encoding(tuple(map(EncodedColumn, features.numeric)))
    return numeric_encoding.catalogue(training.sparkSession).unionByName(
        category_columns_df
    )


def one_hot_rows(
    df: DataFrame, training: DataFrame, features: Features, keep: Sequence[str]
) -> DataFrame:
    """One-hot encode rows in sparse form.

    The result has the ``keep`` columns, the imputed numeric features, the matrix ``width`` and the
    active column indices (``ones``). The encoding is fitted on ``training``. If it is too large to
    broadcast, it is joined as a table instead.
    """
    encoded_df = impute(df, features, keep)
    if encoding := _try_fit_encoding(
        training, features, NUMERIC_FILL, BROADCAST_CATEGORIES
    ):
        encoded_df = encoding.with_slots(encoded_df)
        width = len(encoding.columns)
        slots = [encoding.slots[name] for name in encoding.features.categorical]
    else:
        catalogue_df = materialize(build_encoding_table(training, features))
        width = catalogue_df.count()
        slots = [f"_x{i}" for i in range(len(features.categorical))]
        for name, slot in zip(features.categorical, slots):
            lookup_df = catalogue_df.filter(F.col("raw_var") == name)
            lookup_df = materialize(
                lookup_df.selectExpr("category", f"column_no AS {slot}")
            )
            encoded_df = join_tables(
                encoded_df, lookup_df, [JoinCondition(name, "=", "category")], [slot]
            )
            encoded_df = encoded_df.fillna(NO_COLUMN, [slot])
    return encoded_df.selectExpr(
        *map(quoted, [*keep, *features.numeric]),
        f"{width} AS width",
        f"array_remove({array_sql(slots, 'int')}, {NO_COLUMN}) AS ones",
    )


def find_unknown_categories(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Return categories absent from the encoding, with ``n_rows`` and ``share`` of all rows."""
    feature_names = encoding.features.categorical
    unpivoted_df = unpivot_categories(df, feature_names, MISSING_CATEGORY)
    counts_df = materialize(unpivoted_df.groupBy("feature_no", "category").count())
    totals_df = counts_df.groupBy("feature_no").agg(F.sum("count").alias("n_all"))
    known_df = encoding.catalogue(df.sparkSession).selectExpr(
        "raw_var AS feature", "category"
    )
    return (
        with_feature_names(
            counts_df.join(F.broadcast(totals_df), "feature_no"), feature_names
        )
        .join(F.broadcast(known_df), ["feature", "category"], "left_anti")
        .selectExpr("feature", "category", "count AS n_rows", "count / n_all AS share")
    )
