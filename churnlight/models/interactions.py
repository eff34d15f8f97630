"""Feature interactions: find the column that most affects each numeric feature's contribution.

A column's split thresholds divide its values into bins (*bands*). The trees treat all values in a
bin alike, so any remaining variance in a feature's contribution within one of its bins comes from
other columns. Its interaction partner is the column whose bins explain most of that variance.
Only columns that share a path in some tree can interact, so only those are compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlight.functions.expressions import array_literal
from churnlight.models.attribution import Attributions
from churnlight.models.classifiers import TreeEnsemble, iter_splits
from churnlight.models.encoding import SlotLayout, column_values

CELL_KEY_COLUMNS = ["own", "other", "band", "partner_band"]
CELL_SCHEMA = (
    "own bigint, other bigint, band bigint, partner_band bigint, n_rows bigint, total double, "
    "squares double"
)
ROUNDING_TOLERANCE = 1e-12


def find_strongest_interactions(
    explained: Attributions, model: TreeEnsemble
) -> DataFrame:
    """Return each numeric ``feature`` with its ``partner``, which is null without interactions.

    ``strength`` is the standard deviation, in log odds, that the partner causes in the feature's
    contribution. ``explained_share`` is its share of the variance caused by all other columns.
    """
    cells_df = _build_interaction_cells(explained, model)
    partners_df = cells_df.select(
        "feature", "partner", "strength", "explained_share"
    ).distinct()
    numeric_df = explained.only(model.encoding.numeric_columns).catalogue()
    return (
        numeric_df.selectExpr("raw_var AS feature")
        .join(F.broadcast(partners_df), "feature", "left")
        .selectExpr(
            "feature",
            "partner",
            "coalesce(strength, 0D) AS strength",
            "explained_share",
        )
    )


def effects_by_partner(explained: Attributions, model: TreeEnsemble) -> DataFrame:
    """Return each numeric feature's mean contribution by feature bin and partner bin.

    ``value_from`` and ``partner_from`` are the lower bin edges, and are null for the lowest bin.
    """
    thresholds = _get_split_thresholds(model)
    indices = range(len(model.encoding.columns))
    lower_edges = array_literal(
        [[None, *thresholds.get(i, [])] for i in indices], "array<double>"
    )
    return _build_interaction_cells(explained, model).select(
        "feature",
        lower_edges[F.col("own")][F.col("band")].alias("value_from"),
        "partner",
        lower_edges[F.col("other")][F.col("partner_band")].alias("partner_from"),
        "n_rows",
        F.expr("total / n_rows AS mean_contribution"),
    )


def _get_split_thresholds(model: TreeEnsemble) -> dict[int, list[float]]:
    thresholds = defaultdict(set)
    for split in model.splits():
        thresholds[split.column].add(split.threshold)
    return {column: sorted(values) for column, values in thresholds.items()}


def _build_interaction_cells(explained: Attributions, model: TreeEnsemble) -> DataFrame:
    """Aggregate contributions by feature bin and partner bin. The model bounds the output size."""
    encoding = model.encoding
    numeric_indices = model.encoding.numeric_columns
    path_pairs = {
        (ancestor.column, split.column)
        for ancestor in model.splits()
        for split in iter_splits(ancestor)
    }
    candidate_partners = {
        feature: sorted(
            {column for pair in path_pairs if feature in pair for column in pair}
            - {feature}
        )
        for feature in numeric_indices
    }
    aggregate_partition = partial(
        _aggregate_partition_cells,
        encoding.layout,
        encoding.fill,
        _get_split_thresholds(model),
        candidate_partners,
    )
    cells_df = (
        explained.only(numeric_indices)
        .rows.select("contributions", *encoding.slots.values())
        .mapInArrow(aggregate_partition, CELL_SCHEMA)
        .groupBy(*CELL_KEY_COLUMNS)
        .agg(*[F.sum(name).alias(name) for name in ("n_rows", "total", "squares")])
    )

    bin_window = Window.partitionBy("own", "other", "band")
    pair_window = Window.partitionBy("own", "other")
    ss_between = F.sum(F.expr("n_rows * pow(total / n_rows - band_mean, 2)")).over(
        pair_window
    )
    ss_within = F.sum(F.expr("greatest(squares - total * total / n_rows, 0D)")).over(
        pair_window
    )
    strength_window = Window.partitionBy("own").orderBy(F.desc("strength"), "other")
    names = array_literal([encoded.abs_var for encoded in encoding.columns], "string")
    return (
        cells_df.repartition("own")
        .withColumn(
            "band_mean",
            F.sum("total").over(bin_window) / F.sum("n_rows").over(bin_window),
        )
        .withColumn("strength", F.sqrt(ss_between / F.sum("n_rows").over(pair_window)))
        .withColumn("explained_share", F.try_divide(ss_between, ss_between + ss_within))
        .withColumn(
            "is_strongest", F.col("other") == F.first("other").over(strength_window)
        )
        .filter(F.col("is_strongest") & (F.col("strength") > ROUNDING_TOLERANCE))
        .withColumns({"feature": names[F.col("own")], "partner": names[F.col("other")]})
    )


def _aggregate_partition_cells(
    layout: SlotLayout,
    fill: float,
    thresholds: Mapping[int, Sequence[float]],
    rivals: Mapping[int, Sequence[int]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's contributions per cell, excluding rows where the feature is missing."""
    sums = defaultdict(float)
    for batch in batches:
        contributions = (
            batch["contributions"].flatten().to_numpy().reshape(batch.num_rows, -1)
        )
        values = {idx: column_values(layout, batch, idx) for idx in thresholds}
        bins = {idx: np.digitize(values[idx], thresholds[idx]) for idx in thresholds}
        for position, (feature, partners) in enumerate(rivals.items()):
            if not partners:
                continue
            is_present = values[feature] != fill
            effect = contributions[:, position] * is_present
            weights = (is_present.astype(float), effect, effect * effect)
            for partner in partners:
                shape = (len(thresholds[feature]) + 1, len(thresholds[partner]) + 1)
                cell_idx = bins[feature] * shape[1] + bins[partner]
                batch_sums = [
                    np.bincount(cell_idx, weight, shape[0] * shape[1])
                    for weight in weights
                ]
                sums[feature, partner] += np.reshape(batch_sums, (3, *shape))
    for (feature, partner), (n_rows, total, sum_squares) in sums.items():
        nonempty = np.nonzero(n_rows)
        pair_keys = [np.full(len(nonempty[0]), idx) for idx in (feature, partner)]
        stats = [
            n_rows[nonempty].astype(np.int64),
            total[nonempty],
            sum_squares[nonempty],
        ]
        yield pa.record_batch(
            [*pair_keys, *nonempty, *stats],
            [*CELL_KEY_COLUMNS, "n_rows", "total", "squares"],
        )
