"""Skew-resistant joins and aggregations for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlight.llm.columns import unique_column_name
from churnlight.session import get_shuffle_partitions

# Keys have a fixed width of a few machine words, so this limits broadcasts to tens of megabytes.
BROADCAST_KEYS = 1_000_000


def salt(df: DataFrame, *spread_by: Column | str) -> Column:
    """Return a deterministic salt that spreads a key's rows across all shuffle partitions."""
    return F.pmod(
        F.xxhash64(*spread_by), F.lit(get_shuffle_partitions(df.sparkSession))
    )


def hash_prefix_bits(df: DataFrame) -> int:
    """Return the number of leading hash bits that gives a few hash ranges per partition."""
    return (4 * get_shuffle_partitions(df.sparkSession)).bit_length()


def repartition_round_robin(
    rows: DataFrame, group_id_col: str, n_groups: int
) -> DataFrame:
    """Repartition equal-sized groups round-robin by the integer column ``group_id_col``.

    Hash partitioning would assign several of these large groups to some tasks and none to others.
    """
    return rows.repartitionById(
        min(n_groups, 4 * get_shuffle_partitions(rows.sparkSession)), group_id_col
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Sequence[Column | str],
    how: str = "left",
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with at most one row per key.

    Rows are salted by ``spread_by``. Each lookup row is replicated only for the salts that occur
    with its key, so hot keys are spread across all tasks and rare keys add no overhead. ``rows`` is
    scanned twice, once just for its keys.
    """
    salt_col = unique_column_name(rows, "_salt")
    salted = rows.withColumn(salt_col, salt(rows, *spread_by))
    replicated = salted.select(key, salt_col).distinct().join(table, key)
    return salted.join(replicated, [key, salt_col], how).drop(salt_col)


def filter_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame, keep: bool = True
) -> DataFrame:
    """Keep the rows whose ``key`` is in ``keys``, or drop them if ``keep`` is false.

    ``keys`` must be a materialized, single-column table of fixed-width keys. It is counted and, if
    small, broadcast to avoid shuffling wide rows. Larger sets use a shuffle join, where adaptive
    query execution splits the hot keys.
    """
    key_col = unique_column_name(rows, "_key")
    lookup_keys = keys.toDF(key_col)
    if lookup_keys.count() <= BROADCAST_KEYS:
        lookup_keys = F.broadcast(lookup_keys)
    return rows.join(
        lookup_keys, key == F.col(key_col), "left_semi" if keep else "left_anti"
    )


def deduplicate_for_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Return one row for each ``key`` listed in the materialized table ``keys``.

    Rows with the same key must be interchangeable. ``keys`` is counted and, if small, broadcast to
    filter the rows before the shuffle. In either case, each task shuffles a key only once.
    """
    keys = keys.select(key)
    if keys.count() <= BROADCAST_KEYS:
        return rows.join(F.broadcast(keys), key, "left_semi").dropDuplicates([key])
    return rows.dropDuplicates([key]).join(keys, key, "left_semi")
