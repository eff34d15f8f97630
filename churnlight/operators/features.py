"""Feature utilities: schema validation, classification by type, imputation and unpivoting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from churnlight.errors import FeatureError
from churnlight.functions.expressions import (
    array_sql,
    column,
    array_literal,
    double_sql,
    quoted,
    isolate_codegen,
)
from churnlight.functions.missing import MISSING_CATEGORY, NUMERIC_FILL, finite_sql
from churnlight.functions.parsing import parse_number
from churnlight.operators.sizing import repartition_for_parallelism

NUMERIC = "numeric"
CATEGORICAL = "categorical"
UNSUPPORTED = "unsupported"


@dataclass(frozen=True)
class Features:
    """Feature names grouped by kind, preserving input order within each kind."""

    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def kind(self, name: str) -> str:
        return NUMERIC if name in self.numeric else CATEGORICAL

    def without(self, names: Iterable[str]) -> Features:
        excluded = set(names)
        return Features(
            tuple(name for name in self.numeric if name not in excluded),
            tuple(name for name in self.categorical if name not in excluded),
        )


def infer_feature_kind(data_type: DataType) -> str:
    """Classify a data type as numeric, categorical (string or boolean) or unsupported."""
    if isinstance(data_type, NumericType):
        return NUMERIC
    return (
        CATEGORICAL if isinstance(data_type, StringType | BooleanType) else UNSUPPORTED
    )


def require_columns(
    frame: DataFrame, names: Iterable[str], table: str = "input"
) -> None:
    """Raise ``FeatureError`` listing all required columns that are missing from ``frame``."""
    present = set(frame.columns)
    if missing := [name for name in names if name not in present]:
        raise FeatureError(f"The {table} lacks these columns: {', '.join(missing)}")


def classify_features(
    frame: DataFrame, names: Sequence[str], target: str | None = None
) -> Features:
    """Classify features by type, rejecting the target, missing columns and unsupported types."""
    if target in names:
        raise FeatureError(f"The target {target} must not be listed as a feature")
    require_columns(frame, names)
    kinds = {name: infer_feature_kind(frame.schema[name].dataType) for name in names}
    names_by_kind = {
        kind: tuple(name for name in kinds if kinds[name] == kind)
        for kind in (NUMERIC, CATEGORICAL, UNSUPPORTED)
    }
    if names_by_kind[UNSUPPORTED]:
        raise FeatureError(
            f"Neither numbers nor text: {', '.join(names_by_kind[UNSUPPORTED])}"
        )
    return Features(names_by_kind[NUMERIC], names_by_kind[CATEGORICAL])


def infer_features(frame: DataFrame, exclude: Sequence[str]) -> Features:
    """Return all columns of a supported type as features, in schema order, except ``exclude``."""
    fields = [
        field
        for field in frame.schema
        if infer_feature_kind(field.dataType) != UNSUPPORTED
    ]
    return classify_features(
        frame, [field.name for field in fields if field.name not in exclude]
    )


def parse_numeric_columns(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse numeric string columns as doubles; unparseable values become null."""
    require_columns(frame, names)
    return frame.withColumns(
        {name: parse_number(column(name).cast("string")) for name in names}
    )


def nullify_non_finite(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with null in the given columns."""
    float_cols = {
        name for name, dtype in frame.dtypes if dtype in ("float", "double")
    } & set(names)
    return frame.withColumns(
        {name: F.expr(finite_sql(quoted(name))) for name in float_cols}
    )


def impute_numeric_sql(name: str, fill_value: float) -> str:
    """Return SQL that casts a feature to double and imputes null or non-finite values."""
    return f"coalesce(double({finite_sql(quoted(name))}), {double_sql(fill_value)})"


def impute_categorical_sql(name: str) -> str:
    """Return SQL that casts a feature to string and replaces nulls with ``MISSING_CATEGORY``."""
    return f"coalesce(string({quoted(name)}), '{MISSING_CATEGORY}')"


def impute(
    frame: DataFrame,
    features: Features,
    keep: Sequence[str] = (),
    fill_value: float = NUMERIC_FILL,
) -> DataFrame:
    """Select the ``keep`` columns and the features, imputing missing features with constants."""
    require_columns(frame, features.names)
    return frame.selectExpr(
        *map(quoted, keep),
        *[
            f"{impute_numeric_sql(name, fill_value)} AS {quoted(name)}"
            for name in features.numeric
        ],
        *[
            f"{impute_categorical_sql(name)} AS {quoted(name)}"
            for name in features.categorical
        ],
    )


def numeric_cells(
    frame: DataFrame, names: Sequence[str], keep: Sequence[Column] = ()
) -> DataFrame:
    """Unpivot numeric features to ``keep``, ``feature_no`` and ``value`` (null if missing).

    In long format, one small aggregation can profile any number of features in a single scan.
    """
    long_df = _cells(
        frame, [f"double({quoted(name)})" for name in names], "double", keep
    )
    return long_df.withColumn("value", F.expr(finite_sql("value")))


def text_cells(
    frame: DataFrame, names: Sequence[str], keep: Sequence[Column] = ()
) -> DataFrame:
    """Unpivot categorical features to ``keep``, ``feature_no`` and ``value`` (null if missing)."""
    return _cells(frame, [f"string({quoted(name)})" for name in names], "string", keep)


def unpivot_categories(
    frame: DataFrame, names: Sequence[str], fill_value: str, keep: Sequence[Column] = ()
) -> DataFrame:
    """Unpivot categorical features to ``keep``, ``feature_no`` and a non-null ``category``."""
    long_df = text_cells(frame, names, keep)
    return long_df.withColumn("category", F.coalesce("value", F.lit(fill_value))).drop(
        "value"
    )


def _cells(
    frame: DataFrame,
    value_exprs: Sequence[str],
    value_type: str,
    keep: Sequence[Column],
) -> DataFrame:
    value_array = isolate_codegen(F.expr(array_sql(value_exprs, value_type))).alias(
        "_values"
    )
    return explode_with_position(
        repartition_for_parallelism(frame.select(*keep, value_array)),
        "_values",
        "feature_no",
        "value",
    )


def explode_with_position(
    frame: DataFrame, array_col: str, pos_col: str, value_col: str
) -> DataFrame:
    """Explode and drop ``array_col``, adding ``value_col`` and its zero-based ``pos_col``."""
    # A plain explode makes Spark add an empty-array filter, which evaluates the array twice more.
    exploded = frame.selectExpr(
        "*", f"posexplode_outer({array_col}) AS ({pos_col}, {value_col})"
    )
    return exploded.drop(array_col).filter(F.col(pos_col).isNotNull())


def lookup_feature_name(names: Sequence[str], index_col: str = "feature_no") -> Column:
    """Look up a feature name by index. Grouping by index is much cheaper than grouping by name."""
    return F.get(array_literal(names, "string"), index_col).alias("feature")


def with_feature_names(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the ``feature_no`` index with the ``feature`` name."""
    return frame.select(lookup_feature_name(names), "*").drop("feature_no")
