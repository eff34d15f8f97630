"""Connected components of an edge list, using per-task contraction and pointer jumping."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlight.llm.arrays import column_to_numpy
from churnlight.llm.keyed import salted_join
from churnlight.sources.scratch import Workspace

EDGES_PER_TASK = 500_000


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return updated ``roots`` (smallest connected nodes) after adding edges ``left``-``right``."""
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return roots
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def find_component_roots(
    links: DataFrame, workspace: Workspace, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` must have two non-null columns of the same sortable type. Each iteration
    hash-partitions the edges into tasks of about ``links_per_task``, contracts each task's edges to
    star graphs, and then points every node at its grandparent. Edges are partitioned by leaf node,
    so a giant component is spread across all tasks, and path lengths shrink geometrically.
    """
    forest_df = workspace.store(links.toDF("node", "root"))
    n_edges = forest_df.count()
    partition_cols = ["node", "root"]
    while n_edges:
        n_tasks = math.ceil(n_edges / links_per_task)
        bucketed_df = forest_df.withColumn(
            "task", F.pmod(F.xxhash64(*partition_cols), F.lit(n_tasks))
        )
        stars_df = workspace.store(
            bucketed_df.groupBy("task").applyInArrow(
                _contract_to_stars, forest_df.schema
            )
        )
        workspace.release(forest_df)
        if n_tasks == 1 or _has_converged(stars_df):
            return stars_df
        forest_df = workspace.store(_compress_paths(stars_df))
        workspace.release(stars_df)
        n_edges = forest_df.count()
        partition_cols = ["node"]
    return forest_df


def _contract_to_stars(links: pa.Table) -> pa.Table:
    nodes = pc.unique(
        pa.chunked_array(links["node"].chunks + links["root"].chunks)
    ).sort()
    left, right = (
        column_to_numpy(pc.index_in(links[name], nodes)) for name in ("node", "root")
    )
    roots = merge_roots(np.arange(len(nodes)), left, right)
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"node": nodes.take(leaves), "root": nodes.take(roots[leaves])})


def _has_converged(stars_df: DataFrame) -> bool:
    """Return whether every leaf has exactly one root and no root is also a leaf."""
    nodes_df = stars_df.select("node").union(stars_df.select("root").distinct())
    return nodes_df.groupBy("node").count().filter("count > 1").isEmpty()


def _compress_paths(stars_df: DataFrame) -> DataFrame:
    parents_df = stars_df.groupBy("node").agg(F.min("root")).toDF("root", "above")
    joined_df = salted_join(stars_df, parents_df, "root", spread_by=["node"])
    return joined_df.select("node", F.coalesce("above", "root").alias("root"))
