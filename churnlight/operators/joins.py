"""Config-driven joins that minimize the data scanned and shuffled."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType

from churnlight.errors import ConfigError
from churnlight.functions.expressions import column, quoted
from churnlight.operators.features import require_columns
from churnlight.operators.salting import KEEPS_UNMATCHED, JoinSide, skew_aware_join
from churnlight.operators.sizing import (
    is_broadcastable,
    is_estimated_broadcastable,
    broadcast_size_check,
    repartition_for_parallelism,
)
from churnlight.operators.text_codes import (
    find_frequent_strings,
    dictionary_encode,
    dictionary_decode,
)
from churnlight.sources.scratch import materialize

JOIN_TYPES = ("inner", "left", "right", "full")
COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}

BROADCAST_GROUPS = 2_000


@dataclass(frozen=True)
class JoinCondition:
    """A predicate comparing a left column with a right column, or ``between`` two right columns."""

    left: str
    operator: str
    right: str | tuple[str, str]

    def __post_init__(self):
        if isinstance(self.right, str):
            valid = self.operator in COMPARISONS
        else:
            valid = self.operator.lower() == "between" and len(self.right) == 2
        if not valid:
            raise ConfigError(
                f"Not a join condition: {self.left} {self.operator} {self.right}"
            )

    @property
    def right_columns(self) -> tuple[str, ...]:
        return (self.right,) if isinstance(self.right, str) else tuple(self.right)

    def predicate(self) -> Column:
        operands = [column(_right_alias(name)) for name in self.right_columns]
        if len(operands) == 2:
            return column(self.left).between(*operands)
        return COMPARISONS[self.operator](column(self.left), *operands)


def equal_on(*names: str) -> tuple[JoinCondition, ...]:
    """Build equi-join conditions for columns with the same name on both sides."""
    return tuple(JoinCondition(name, "=", name) for name in names)


def _right_alias(name: str) -> str:
    return f"_right_{name}"


def join_tables(
    left: DataFrame,
    right: DataFrame,
    conditions: Sequence[JoinCondition],
    columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join two tables, returning all columns of ``left`` and the given ``columns`` of ``right``.

    As in SQL, null keys never match and duplicate keys multiply rows. ``right`` is broadcast if a
    size check confirms it is small. Otherwise it is prefiltered by the left join keys before the
    shuffle, and skewed keys are salted. If the remaining data is mostly strings, frequent values
    are dictionary-encoded for the shuffle.
    """
    if how not in JOIN_TYPES:
        raise ConfigError(f"The join type must be one of {JOIN_TYPES}: {how!r}")
    equi_conditions = [
        condition for condition in conditions if condition.operator == "="
    ]
    if not equi_conditions:
        raise ConfigError(
            "A join needs at least one equality; otherwise it compares all pairs"
        )
    left_join_cols = [condition.left for condition in conditions]
    right_aliases = {
        name: _right_alias(name) for cond in conditions for name in cond.right_columns
    }
    require_columns(left, left_join_cols, "left side of the join")
    require_columns(right, [*right_aliases, *columns], "right side of the join")

    alias_exprs = [
        f"{quoted(name)} AS {quoted(alias)}" for name, alias in right_aliases.items()
    ]
    right = right.selectExpr(*alias_exprs, *map(quoted, columns))
    on = reduce(operator.and_, [condition.predicate() for condition in conditions])
    output_cols = [quoted(name) for name in (*left.columns, *columns)]
    drops_unmatched_right = how not in KEEPS_UNMATCHED["right"]
    if (
        drops_unmatched_right
        and is_estimated_broadcastable(right)
        and is_broadcastable(right)
    ):
        return (
            repartition_for_parallelism(left)
            .join(F.broadcast(right), on, how)
            .selectExpr(*output_cols)
        )

    right_keys = [right_aliases[cond.right] for cond in equi_conditions]
    left_side = JoinSide(
        "left", left, [cond.left for cond in equi_conditions], left_join_cols
    )
    right_side = JoinSide("right", right, right_keys, list(right_aliases.values()))
    keys_broadcastable = False
    if drops_unmatched_right:
        right_side, keys_broadcastable = _prefilter_by_keys(right_side, left_side)
    is_equi_join = len(equi_conditions) == len(conditions)
    # Encoding is not worth an extra scan for few keys, or an extra shuffle if the keys need a cast.
    try_encoding = (
        not keys_broadcastable and left_side.key_types == right_side.key_types
    )
    if try_encoding and (
        frequent_strings := find_frequent_strings(right_side.rows, columns)
    ):
        encoded = replace(
            right_side, rows=dictionary_encode(right_side.rows, frequent_strings)
        )
        joined = skew_aware_join(
            left_side, encoded, on, how, is_equi_join, keep_partitions=True
        )
        return dictionary_decode(joined, frequent_strings).selectExpr(*output_cols)
    return skew_aware_join(left_side, right_side, on, how, is_equi_join).selectExpr(
        *output_cols
    )


def _prefilter_by_keys(side: JoinSide, other: JoinSide) -> tuple[JoinSide, bool]:
    """Filter ``side`` by the join keys of ``other`` before the shuffle.

    The minimum and maximum keys are pushed down to the scan, so scoring two months does not read
    years of history. If the keys pass the broadcast size check, a broadcast semi join filters the
    rows further. Return the filtered side and whether the keys were broadcast.
    """
    keys_df = other.rows.select(*map(column, dict.fromkeys(other.keys)))
    min_max_sql = {}
    for key, other_key in zip(side.keys, other.keys):
        key_type = side.rows.schema[key].dataType
        supports_range_filter = isinstance(
            key_type, IntegralType | DateType | StringType
        )
        if supports_range_filter and key_type == other.rows.schema[other_key].dataType:
            min_max_sql[key, key_type] = (
                f"array(min({quoted(other_key)}), max({quoted(other_key)}))"
            )
    min_max_aggs = [
        F.expr(f"cast({sql} AS array<string>)") for sql in min_max_sql.values()
    ]
    rows, (keys_broadcastable, *key_ranges) = (
        side.rows,
        keys_df.agg(broadcast_size_check(keys_df), *min_max_aggs).first(),
    )
    for (key, key_type), bounds in zip(min_max_sql, key_ranges):
        rows = rows.filter(
            column(key).between(*[F.lit(bound).cast(key_type) for bound in bounds])
        )
    if keys_broadcastable:
        on = [
            column(side_col) == column(other_col)
            for side_col, other_col in zip(side.keys, other.keys)
        ]
        rows = rows.join(F.broadcast(keys_df), on, "left_semi")
    return replace(side, rows=rows), keys_broadcastable


def join_group_stats(
    rows: DataFrame, group_stats: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each row to its group's statistics, using null-safe equality on ``by``.

    ``group_stats`` is broadcast if its row count is small; otherwise a skew-aware join is used.
    """
    columns = [name for name in group_stats.columns if name not in by]
    stats_head = group_stats.limit(BROADCAST_GROUPS + 1).toArrow()
    if stats_head.num_rows <= BROADCAST_GROUPS:
        local_stats = rows.sparkSession.createDataFrame(stats_head, group_stats.schema)
        local_stats = local_stats.withColumnsRenamed(
            {name: _right_alias(name) for name in by}
        )
        on = [column(name).eqNullSafe(column(_right_alias(name))) for name in by]
        return rows.join(F.broadcast(local_stats), on).drop(*map(_right_alias, by))
    group_key = F.struct(*map(column, by))
    keyed_dfs = [
        df.withColumn("_group", group_key) for df in (rows, materialize(group_stats))
    ]
    return join_tables(*keyed_dfs, equal_on("_group"), columns, "inner").drop("_group")


def compute_join_coverage(
    population: DataFrame, base: DataFrame, keys: Sequence[str], by: str
) -> DataFrame:
    """Count the rows each type of equi-join on ``keys`` would return, per value of the key ``by``.

    No join is executed: both sides are counted per key, and the counts are multiplied.
    """
    all_keys = population.select(*keys, F.lit(True).alias("in_population")).unionByName(
        base.select(*keys, F.lit(False).alias("in_population"))
    )
    key_counts = all_keys.groupBy(*keys).agg(
        F.count_if("in_population").alias("n_population"),
        F.count_if(~F.col("in_population")).alias("n_base"),
    )
    n_pairs = F.col("n_population") * F.col("n_base")
    is_matched = reduce(
        operator.and_, [column(key).isNotNull() for key in keys], n_pairs > 0
    )
    totals = key_counts.groupBy(by).agg(
        F.sum(F.when(is_matched, n_pairs).otherwise(0)).alias("n_matched"),
        F.sum(F.when(is_matched, 0).otherwise(F.col("n_population"))).alias("left"),
        F.sum(F.when(is_matched, 0).otherwise(F.col("n_base"))).alias("right"),
    )
    population_only, base_only = (
        F.when(F.col("join_type").isin(*KEEPS_UNMATCHED[side]), F.col(side)).otherwise(
            0
        )
        for side in ("left", "right")
    )
    return totals.withColumn("join_type", F.explode(F.lit(list(JOIN_TYPES)))).select(
        "join_type",
        by,
        (F.col("n_matched") + population_only + base_only).alias("n_rows"),
        "n_matched",
        population_only.alias("n_population_only"),
        base_only.alias("n_base_only"),
    )
