"""Running totals, row numbers and exact quantiles over groups of any size.

A window partitioned by class or by model is skewed: one task gets a large share of all rows. This
module splits the sort order into range buckets of bounded size. It computes partial aggregates per
bucket, accumulates them across buckets, and seeds each bucket's window with the resulting offset.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from churnlight.functions.expressions import column, array_literal, quoted
from churnlight.operators.sizing import estimate_scan_tasks
from churnlight.session import get_task_slots

SLICE = "_slice"
MIN_SLICE_ROWS = 2_000
MAX_SLICE_ROWS = 2_000_000
SLICES_PER_SLOT = 4
SAMPLES_PER_SLICE = 32
# The low bits of monotonically_increasing_id() hold the row number within a partition.
ROW_NUMBER_BITS = 33


class RunningAggregate(NamedTuple):
    """A sum, minimum or maximum over a group's rows ``before`` or ``after`` a row, or ``all``."""

    aggregate: Callable[[str], Column]
    value: Column
    over: Literal["before", "after", "all"]


def with_bucket_index(
    df: DataFrame, name: str, value: str, edges: str, max_edges: int
) -> DataFrame:
    """Add the number of elements in the sorted array ``edges`` that are strictly below ``value``.

    This is a binary search unrolled into one projection per step, so it supports Spark's codegen.
    """
    df = df.withColumn(name, F.lit(0))
    for stride in reversed([1 << power for power in range(max_edges.bit_length())]):
        is_below = f"get({edges}, {name} + {stride - 1}) < {quoted(value)}"
        df = df.withColumn(name, F.expr(f"{name} + if({is_below}, {stride}, 0)"))
    return df


def with_range_buckets(
    df: DataFrame, order: str, like: DataFrame | None = None
) -> DataFrame:
    """Add ``SLICE``, an ascending index of similarly sized range buckets over ``order``.

    Bucket edges come from one sampling pass, which affects only the balance. If ``df`` is an
    aggregate, pass its input as ``like``, which is cheaper to sample.
    """
    target_buckets = SLICES_PER_SLOT * get_task_slots(df.sparkSession)
    values = (
        (df if like is None else like).select(column(order).alias("value")).dropna()
    )
    sample = (
        _weighted_sample(values, target_buckets * SAMPLES_PER_SLICE)
        .toArrow()
        .sort_by("value")
    )
    cumulative_rows = np.cumsum(sample["stride"].to_numpy())
    n_rows = int(cumulative_rows.max(initial=0))
    n_buckets = min(
        n_rows // MIN_SLICE_ROWS, max(target_buckets, n_rows // MAX_SLICE_ROWS)
    )
    edge_indices = np.searchsorted(
        cumulative_rows, np.linspace(0, n_rows, n_buckets + 1)[1:-1]
    )
    edges = sorted(set(sample["value"].take(edge_indices).to_pylist()))
    edges_array = array_literal(edges, df.schema[order].dataType.simpleString())
    with_edges = df.withColumn("_edges", edges_array)
    return with_bucket_index(with_edges, SLICE, order, "_edges", len(edges)).drop(
        "_edges"
    )


def _weighted_sample(values: DataFrame, target_size: int) -> DataFrame:
    """Sample values without counting first, each weighted by the ``stride`` of rows it represents.

    Each task estimates the total row count from the rows it has read so far and lowers its
    sampling rate accordingly, down to the minimum rate needed for the largest bucket size.
    """
    rows_seen = F.monotonically_increasing_id() % (1 << ROW_NUMBER_BITS) + 1
    min_stride, max_stride = (
        F.lit(max(1.0, n / SAMPLES_PER_SLICE)) for n in (MIN_SLICE_ROWS, MAX_SLICE_ROWS)
    )
    stride = F.greatest(
        min_stride,
        F.least(max_stride, rows_seen * (estimate_scan_tasks(values) / target_size)),
    )
    return values.withColumn("stride", stride).filter(F.rand(0) * F.col("stride") < 1)


def with_running_aggregates(
    bucketed_df: DataFrame,
    by: Sequence[str],
    order: str,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Replace ``SLICE`` with running aggregates over each ``by`` group, in ascending ``order``.

    An aggregate over an empty window is null.
    """

    def apply_windows(df: DataFrame, **windows: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                name: spec.aggregate(name).over(windows[spec.over])
                for name, spec in aggregates.items()
            }
        )

    by, order = [quoted(name) for name in by], quoted(order)
    values_df = bucketed_df.withColumns(
        {name: spec.value for name, spec in aggregates.items()}
    )
    partial_aggs = values_df.groupBy(*by, SLICE).agg(
        *[spec.aggregate(name).alias(name) for name, spec in aggregates.items()]
    )
    group_window = Window.partitionBy(*by)
    preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = apply_windows(
        partial_aggs,
        before=preceding.orderBy(SLICE),
        after=preceding.orderBy(F.desc(SLICE)),
        all=group_window,
    )

    # Add each bucket's offset as an extra row that sorts first in both directions.
    total_cols = [name for name, spec in aggregates.items() if spec.over == "all"]
    combined_df = offsets_df.withColumn("_is_row", F.lit(False)).unionByName(
        values_df.withColumn("_is_row", F.lit(True)).drop(*total_cols),
        allowMissingColumns=True,
    )
    preceding = Window.partitionBy(*by, SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    asc_window = preceding.orderBy("_is_row", order)
    desc_window = preceding.orderBy("_is_row", F.desc(order))
    passthrough_cols = [
        quoted(name) for name in bucketed_df.columns if name not in (SLICE, *aggregates)
    ]
    windowed_df = apply_windows(
        combined_df, before=asc_window, after=desc_window, all=asc_window
    )
    return windowed_df.filter("_is_row").select(*passthrough_cols, *aggregates)


def with_row_number(
    bucketed_df: DataFrame, by: Sequence[str], order: str, name: str
) -> DataFrame:
    """Replace ``SLICE`` with a zero-based row number per group and the size ``group_rows``."""
    one = F.lit(1).cast("long")
    aggregates = {
        name: RunningAggregate(F.sum, one, "before"),
        "group_rows": RunningAggregate(F.sum, one, "all"),
    }
    return with_running_aggregates(bucketed_df, by, order, **aggregates).withColumn(
        name, F.coalesce(name, F.lit(0))
    )


def compute_exact_quantiles(
    counts: DataFrame, by: Sequence[str], value: str, **probabilities: float
) -> DataFrame:
    """Compute each group's quantiles from a materialized table of ``n_rows`` per distinct value.

    The p-quantile lies at zero-based position (n - 1) * p and is interpolated linearly. Unlike
    with Spark's ``percentile``, no task ever holds all values of a group.
    """
    ranked = with_running_aggregates(
        with_range_buckets(counts, value),
        by,
        value,
        n_below=RunningAggregate(F.sum, F.col("n_rows"), "before"),
        n_all=RunningAggregate(F.sum, F.col("n_rows"), "all"),
    )

    def value_at(position: str) -> str:
        return f"max(if(coalesce(n_below, 0) <= {position}, {quoted(value)}, null))"

    def quantile(probability: float) -> Column:
        numerator, denominator = Fraction(str(probability)).as_integer_ratio()
        scaled = f"(n_all - 1) * {numerator}"
        lower = value_at(f"{scaled} div {denominator}")
        upper = value_at(f"{scaled} div {denominator} + 1")
        fraction = f"(max({scaled} % {denominator}) / {denominator})"
        return F.expr(f"{lower} + ({upper} - {lower}) * {fraction}")

    return ranked.groupBy(*by).agg(
        *[quantile(p).alias(name) for name, p in probabilities.items()]
    )
