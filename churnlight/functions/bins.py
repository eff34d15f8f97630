"""Equal-width histogram bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DISTINCT_VALUES_PER_BIN = 100
MIN_BINS = 10
MAX_BINS = 50


def bin_count(n_distinct: Column) -> Column:
    """Return the number of bins for a feature with ``n_distinct`` distinct values."""
    n_bins = F.floor(n_distinct / DISTINCT_VALUES_PER_BIN)
    return F.least(F.greatest(n_bins, F.lit(MIN_BINS)), F.lit(MAX_BINS)).cast("int")


def bin_range(min_value: Column, max_value: Column) -> list[Column]:
    """Return the bounds as columns ``low`` and ``high``, each padded by 0.5 if they are equal."""
    padding = F.when(min_value == max_value, 0.5).otherwise(0.0)
    return [(min_value - padding).alias("low"), (max_value + padding).alias("high")]


def bin_index(value: Column, low: Column, high: Column, n_bins: Column) -> Column:
    """Return the zero-based bin index of a value. The last bin includes its upper edge."""
    index = F.floor(F.try_divide((value - low) * n_bins, high - low))
    return F.least(index, n_bins - 1).cast("int")


def bin_density(
    count: Column, total: Column, low: Column, high: Column, n_bins: Column
) -> Column:
    """Return the bin height normalized to a total area of 1, or null for an empty histogram."""
    return F.try_divide(F.try_divide(count, total), (high - low) / n_bins)
