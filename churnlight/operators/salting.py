"""Salted joins that stay balanced when the join keys are skewed.

Spark's own skew handling cannot split the null-supplying side of an outer join, nor the output of
an aggregation. This module detects skewed keys from a sample. Their rows are distributed over
several salts on the side with more of them, and replicated to all those salts on the other side.
No other key is replicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from churnlight.functions.expressions import column, quoted
from churnlight.session import get_shuffle_partitions

KEEPS_UNMATCHED = {"left": ("left", "full"), "right": ("right", "full")}

ROWS_PER_SALT = 10_000
KEY_SAMPLE_SHARE = 0.002
SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class JoinSide:
    """The ``left`` or ``right`` input, with its equi-join ``keys`` and all ``compared`` columns."""

    name: str
    rows: DataFrame
    keys: Sequence[str]
    compared: Sequence[str]

    @property
    def key_types(self) -> list[DataType]:
        return [self.rows.schema[key].dataType for key in self.keys]

    @property
    def salt(self) -> Column:
        return F.col(f"_salt_{self.name}")

    @property
    def has_heavy_key(self) -> Column:
        return F.col(f"_heavy_{self.name}")

    @property
    def n_copies(self) -> Column:
        """The replication factor of a salted row, or null if it was not replicated."""
        return F.col(f"_copies_{self.name}")


def skew_aware_join(
    left: JoinSide,
    right: JoinSide,
    on: Column,
    how: str,
    is_equi_join: bool,
    keep_partitions: bool = False,
) -> DataFrame:
    """Join with skewed keys salted, returning a plain join's rows, possibly with helper columns.

    Spark coalesces shuffle partitions by compressed size, so highly compressible rows give each
    task more to sort. ``keep_partitions`` prevents this and keeps one task per partition.
    """
    skewed_keys, schema = _find_skewed_keys(left, right)
    if not skewed_keys.num_rows:
        left_df = _repartition_by_keys(left) if keep_partitions else left.rows
        return _shuffled_join(left_df, right.rows, on, how)
    skewed_sides = set(skewed_keys["_side"].to_pylist())
    skewed_keys = left.rows.sparkSession.createDataFrame(skewed_keys, schema)
    left, right = (
        _add_salt(side, skewed_keys, side.name in skewed_sides)
        for side in (left, right)
    )

    on = on & (left.salt == right.salt)
    left_df = _repartition_by_keys(left, left.salt) if keep_partitions else left.rows
    joined = _shuffled_join(left_df, right.rows, on, how)
    replicated_outer_sides = [
        (side, other)
        for side, other in ((left, right), (right, left))
        if other.name in skewed_sides and how in KEEPS_UNMATCHED[side.name]
    ]
    for side, other in replicated_outer_sides:
        # Drop unmatched replicas, since the original row may still match under another salt.
        joined = joined.filter(side.n_copies.isNull() | other.salt.isNotNull())
    # A skewed key exists on the other side, so only non-equi conditions can leave it unmatched.
    for side, other in [] if is_equi_join else replicated_outer_sides:
        joined = joined.unionByName(
            _find_unmatched_rows(side, other, on), allowMissingColumns=True
        )
    return joined


def _repartition_by_keys(side: JoinSide, *salt: Column) -> DataFrame:
    """Make the join's shuffle explicit, using the session's shuffle partition count."""
    n_partitions = get_shuffle_partitions(side.rows.sparkSession)
    return side.rows.repartition(n_partitions, *map(column, side.keys), *salt)


def _shuffled_join(
    left: DataFrame, right: DataFrame, on: Column, how: str
) -> DataFrame:
    """Force a sort-merge join, as Spark would otherwise broadcast a side that has small files."""
    return left.join(right.hint("merge"), on, how)


def _find_skewed_keys(left: JoinSide, right: JoinSide) -> tuple[pa.Table, StructType]:
    """Return each skewed key with its larger ``_side`` and number of ``_salts``, plus the schema.

    A salt holds a quarter of the rows of an average partition, and a key is skewed if it needs
    several. There are thus fewer than four skewed keys per partition, so the limit drops none.
    """
    key_names = [f"_key{i}" for i in range(len(left.keys))]
    left_sample, right_sample = (
        side.rows.select(*map(column, side.keys), F.lit(side.name))
        .toDF(*key_names, "_side")
        .sample(KEY_SAMPLE_SHARE, seed=0)
        for side in (left, right)
    )
    left_count, right_count = (
        F.count_if(F.col("_side") == side.name) for side in (left, right)
    )
    min_samples_per_salt = KEY_SAMPLE_SHARE * ROWS_PER_SALT
    total_salts = SALTS_PER_PARTITION * get_shuffle_partitions(left.rows.sparkSession)
    counts = (
        left_sample.union(right_sample)
        .groupingSets([key_names, []], *key_names)
        .agg(
            F.when(left_count >= right_count, left.name)
            .otherwise(right.name)
            .alias("_side"),
            F.when(F.grouping_id() == 0, F.greatest(left_count, right_count))
            .otherwise(F.count("*") + 1)
            .alias("_sampled"),
        )
        .filter(F.col("_sampled") > min_samples_per_salt)
    )
    # The grand total sorts first, followed by the keys in descending order of frequency.
    top_keys = counts.orderBy(F.desc("_sampled")).limit(1 + total_salts).toArrow()
    sample_counts = top_keys["_sampled"].to_numpy()
    samples_per_salt = max(
        min_samples_per_salt, sample_counts.max(initial=0) / total_salts
    )
    n_salts = np.ceil(sample_counts[1:] / samples_per_salt).astype(np.int32)
    skewed_keys = (
        top_keys.drop_columns("_sampled")[1:]
        .append_column("_salts", [n_salts])
        .filter(n_salts > 1)
    )
    return skewed_keys, counts.drop("_sampled").schema.add("_salts", "integer")


def _add_salt(side: JoinSide, skewed_keys: DataFrame, is_skewed: bool) -> JoinSide:
    input_cols = [quoted(name) for name in side.rows.columns]
    same_key = [
        column(key).eqNullSafe(F.col(f"_key{i}")) for i, key in enumerate(side.keys)
    ]
    tagged_df = side.rows.join(F.broadcast(skewed_keys), same_key, "left")
    salt_sql = "0"
    if is_skewed:
        # Salting by row position distributes duplicate rows too. Sorting first keeps the
        # positions deterministic across task retries.
        row_hash = F.expr(
            f"if(_salts IS NULL, null, xxhash64({', '.join(input_cols)}))"
        )
        tagged_df = tagged_df.withColumn("_content", row_hash).sortWithinPartitions(
            "_content"
        )
        salt_sql = (
            "coalesce(int(pmod(xxhash64(monotonically_increasing_id()), _salts)), 0)"
        )
    keys_not_null = " AND ".join(f"{quoted(key)} IS NOT NULL" for key in side.keys)
    copies_col = f"_copies_{side.name}"
    skew_flag_col = f"_heavy_{side.name}"
    salt_array_sql = (
        f"if({copies_col} IS NULL, array(_scatter), sequence(0, {copies_col} - 1))"
    )
    salted_df = tagged_df.selectExpr(
        *input_cols,
        f"if({keys_not_null} AND _side != '{side.name}', _salts, null) AS {copies_col}",
        f"_salts IS NOT NULL AS {skew_flag_col}",
        f"{salt_sql} AS _scatter",
    ).selectExpr(
        *input_cols,
        copies_col,
        skew_flag_col,
        f"explode({salt_array_sql}) AS _salt_{side.name}",
    )
    return replace(side, rows=salted_df)


def _find_unmatched_rows(side: JoinSide, other: JoinSide, on: Column) -> DataFrame:
    """Return one copy of each replicated row that has no match under any of its salts."""
    replicated_df = side.rows.filter(side.n_copies.isNotNull())
    compared = F.struct(*map(column, dict.fromkeys(side.compared)))
    unmatched_df = (
        _shuffled_join(
            replicated_df, other.rows.filter(other.has_heavy_key), on, "left_anti"
        )
        .groupBy(compared.alias("_compared"))
        .agg(
            (F.count_distinct(side.salt) == F.max(side.n_copies)).alias(
                "_under_all_salts"
            )
        )
        .filter("_under_all_salts")
    )
    return replicated_df.filter(side.salt == 0).join(
        unmatched_df, compared == F.col("_compared"), "left_semi"
    )
