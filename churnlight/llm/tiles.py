"""Tiled pairwise comparison that keeps task size bounded for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlight.llm.components import find_component_roots
from churnlight.llm.keyed import salted_join
from churnlight.sources.scratch import Workspace

# Instead of emitting every pair, a task emits one row per matched node, with the root of its
# task-local connected component and the number of rows it matched.
MATCHES_SCHEMA = "node binary, root binary, n_links long"


def hash_to_tile(node: Column | str, n_tiles: Column | str) -> Column:
    """Hash a node to a tile index from 0 to ``n_tiles - 1``."""
    return F.pmod(F.xxhash64(node), n_tiles)


def compare_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    partner_tiles: Column,
    compare: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Pair each row's ``tile`` with its ``partner_tiles`` and apply ``compare`` to each pair.

    Each call receives either two tiles to compare against each other or a single tile.
    """
    replicated = df.withColumn("_partner", F.explode(partner_tiles)).withColumns(
        {"_low": F.least("tile", "_partner"), "_high": F.greatest("tile", "_partner")}
    )
    tile_pairs = replicated.drop("_partner").groupBy(*group_cols, "_low", "_high")
    return tile_pairs.applyInArrow(lambda table: compare(table), MATCHES_SCHEMA)


def build_matches_table(
    nodes: pa.ChunkedArray, roots: np.ndarray, n_links: np.ndarray
) -> pa.Table:
    """Build a task's matches from root indices and edge counts, dropping unmatched nodes."""
    matches = pa.table({"node": nodes, "root": nodes.take(roots), "n_links": n_links})
    return matches.filter(n_links > 0)


def resolve_roots(matches: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the ``root`` of each ``node`` across all tasks, excluding the roots themselves."""
    return find_component_roots(
        matches.select("node", "root").filter("node != root"), workspace
    )


def label_components(
    nodes: DataFrame, roots: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add each node's ``root`` and ``component_id``, the minimum ``first_id`` in its component."""
    joined = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    nodes_with_roots = workspace.store(joined)
    labels = nodes_with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return salted_join(nodes_with_roots, labels, "root", ["node"])


def with_edge_counts(nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``n_links``: a node's matches across all tasks plus its ``copies - 1`` duplicates."""
    totals = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    return nodes.join(totals, "node", "left").withColumn("n_links", n_links)
