"""Build an inner-product nearest-neighbour graph with NN-descent (Dong et al., 2011).

Each distinct vector is a node, initialized with random neighbours. In each iteration, a node's
forward and reverse neighbours form its *neighbourhood*. Its members are neighbours of neighbours:
they are compared pairwise (the local join), and each keeps the best candidates seen so far.

Nodes are hash-partitioned into shards of equal, bounded size, and links stay within a shard. Each
vector is therefore shuffled once for all iterations, whereas cross-shard links would shuffle it
once per edge in every iteration.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlight.errors import ConfigError
from churnlight.llm import arrays
from churnlight.llm.arrays import list_column, column_to_numpy
from churnlight.llm.keyed import repartition_round_robin, hash_prefix_bits
from churnlight.llm.vectors import fingerprint, is_valid_vector, to_matrix
from churnlight.operators.ordered import SLICE, with_row_number
from churnlight.session import early_shuffle_cleanup, get_task_slots
from churnlight.sources.files import HadoopFileSystem
from churnlight.sources.scratch import Workspace, materialize
from churnlight.sources.tables import read_table, write_tables

# Per-block limits on vectors requested (including duplicates) and vector components received.
REQUESTS_PER_BLOCK = 1 << 20
CELLS_PER_BLOCK = 16 << 20
SINGLE_SHARD_NODES = 1 << 11
MAX_SHARD_NODES = 1 << 16
CELLS_PER_SHARD = 8 << 20
CIRCLES_PER_MERGE = 8_192
CIRCLES_PER_PRODUCT = 128
PROPOSALS_PER_CIRCLE = 3
# Random long-range links let a search escape a cluster whose members only link to each other.
FAR_LINKS = 2
SHAPE_FILE = "graph.json"


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph stored as two tables: ``nodes`` with their ``links``, and each node's ``members``.

    A node and every node it links to are in shard ``node % n_shards``.
    """

    nodes: DataFrame
    members: DataFrame
    n_nodes: int
    dimensions: int
    max_links: int
    n_shards: int = 1

    def save(self, folder: str) -> None:
        """Write the graph to a new folder, metadata last so that a partial write cannot be loaded."""
        spark = self.nodes.sparkSession
        write_tables(spark, {"nodes": self.nodes, "members": self.members}, folder)
        field_names = ("n_nodes", "dimensions", "max_links", "n_shards")
        metadata = {name: getattr(self, name) for name in field_names}
        HadoopFileSystem(spark).write_json(f"{folder}/{SHAPE_FILE}", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NeighbourGraph:
        """Load a graph written by ``save``, ready to be searched."""
        metadata = HadoopFileSystem(spark).read_json(f"{folder}/{SHAPE_FILE}")
        return cls(
            *(read_table(spark, folder, name) for name in ("nodes", "members")),
            **metadata,
        )


def build_graph(
    vectors: DataFrame,
    degree: int = 32,
    max_iterations: int = 20,
    tolerance: float = 0.1,
    seed: int = 0,
) -> NeighbourGraph:
    """Build a nearest-neighbour graph from rows of ``vec_id`` and ``embedding``.

    A shard converges once the fraction of new neighbours is at most ``tolerance``. Identical
    vectors share a node, and duplicate rows count once. A row is dropped if its id is null, or if
    its vector is null, is zero, has a null or non-finite component, or lacks the most common length
    (the smaller on a tie). Empty input yields an empty graph. Other columns are ignored.
    """
    if degree < 1 or max_iterations < 1:
        raise ConfigError("degree and max_iterations must be at least 1")
    spark = vectors.sparkSession
    valid_rows = vectors.select("vec_id", "embedding").filter(
        F.col("vec_id").isNotNull() & is_valid_vector()
    )
    dimensions = (
        valid_rows.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0] or 0
    )
    valid_rows = valid_rows.filter(F.size("embedding") == dimensions).withColumn(
        "key", fingerprint("embedding")
    )
    members = materialize(valid_rows.select("key", "vec_id").distinct())

    def build_shard(shard: pa.Table) -> pa.Table:
        return _build_shard_graph(shard, degree, max_iterations, tolerance, seed)

    with Workspace(spark) as workspace, early_shuffle_cleanup(spark):
        distinct = workspace.store(
            valid_rows.select("key", "embedding").dropDuplicates(["key"])
        )
        n_nodes = distinct.count()
        n_shards = shard_count(n_nodes, dimensions)
        with_node_ids = _assign_node_ids(distinct)
        schema = with_node_ids.withColumn(
            "links", F.lit(None).cast("array<long>")
        ).schema
        sharded = with_node_ids.withColumn(
            "shard", (F.col("node") % n_shards).cast("int")
        )
        shards = repartition_round_robin(sharded, "shard", n_shards).groupBy("shard")
        nodes = materialize(shards.applyInArrow(build_shard, schema))
    return NeighbourGraph(
        nodes, members, n_nodes, dimensions, 2 * degree + FAR_LINKS + 1, n_shards
    )


def shard_capacity(dimensions: int) -> int:
    """Return the maximum number of nodes that one task may hold."""
    return max(1, min(MAX_SHARD_NODES, CELLS_PER_SHARD // max(1, dimensions)))


def shard_count(n_nodes: int, dimensions: int) -> int:
    """Return the number of shards for a graph.

    More shards parallelize the build and fewer speed up search, so count and size scale together.
    """
    balanced_count = math.sqrt(n_nodes / SINGLE_SHARD_NODES)
    return math.ceil(max(1, balanced_count, n_nodes / shard_capacity(dimensions)))


def random_nodes(key: str, count: int, n_nodes: int, seed: int) -> Column:
    """Sample ``count`` nodes by hashing the key, or return all nodes if there are at most that many."""
    if n_nodes <= count:
        return F.lit(list(range(n_nodes))).cast("array<long>")
    sample_indices = F.sequence(F.lit(1), F.lit(count))
    return F.transform(
        sample_indices, lambda i: F.pmod(F.xxhash64(F.lit(seed), key, i), n_nodes)
    )


def choose_block_count(
    df: DataFrame, n_requests: int, n_nodes: int, dimensions: int
) -> int:
    """Return a block count that keeps all cores busy and bounds requests and vectors per block."""
    min_blocks = n_requests / REQUESTS_PER_BLOCK
    if n_nodes * dimensions > CELLS_PER_BLOCK:
        min_blocks = max(min_blocks, n_requests * dimensions / CELLS_PER_BLOCK)
    return max(math.ceil(min_blocks), 2 * get_task_slots(df.sparkSession))


def fetch_nodes_for_blocks(
    requests: DataFrame,
    node_ids_col: str,
    nodes: DataFrame,
    broadcast_requests: bool = False,
) -> DataFrame:
    """Return the rows of ``nodes`` listed in ``node_ids_col``, once per requesting ``block``.

    Set ``broadcast_requests`` only if the requests are known to be small. It avoids shuffling
    nodes that were not requested.
    """
    requested = requests.select(
        "block", F.explode(node_ids_col).alias("node")
    ).distinct()
    return (F.broadcast(requested) if broadcast_requests else requested).join(
        nodes, "node"
    )


def cogroup_by_block(
    left_df: DataFrame,
    right_df: DataFrame,
    combine: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup two DataFrames by ``block`` and apply ``combine`` to each pair of groups."""
    # Re-alias the columns to avoid self-join ambiguity when one side is derived from the other.
    left, right = (df.toDF(*df.columns).groupBy("block") for df in (left_df, right_df))
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: combine(left_table, right_table), schema
    )


def top_n_distinct_indices(
    owner: np.ndarray, node: np.ndarray, score: np.ndarray, n: int
) -> np.ndarray:
    """Return the first-occurrence indices of each owner's top ``n`` distinct nodes.

    The result is sorted by owner, descending score and node.
    """
    order = np.lexsort((node, owner))
    order = order[arrays.run_offsets(owner[order], node[order])[:-1]]
    order = order[np.lexsort((-score[order], owner[order]))]
    return order[arrays.positions_in_runs(owner[order]) < n]


def _assign_node_ids(distinct: DataFrame) -> DataFrame:
    sliced = distinct.withColumn(
        SLICE, F.shiftright(F.xxhash64("key"), 64 - hash_prefix_bits(distinct))
    )
    nodes = with_row_number(
        sliced.withColumn("order", F.xxhash64("key")), [], "order", "node"
    )
    return nodes.select("node", "key", "embedding")


class _Edges(NamedTuple):
    """Edges between shard-local indices. Accepted edges are sorted by owner and descending score."""

    owner: np.ndarray
    neighbour: np.ndarray
    score: np.ndarray
    is_new: np.ndarray


def _build_shard_graph(
    shard: pa.Table, degree: int, max_iterations: int, tolerance: float, seed: int
) -> pa.Table:
    """Run NN-descent on a shard and add each node's self, forward, reverse and random ``links``."""
    shard = shard.sort_by("node").drop_columns("shard")
    nodes = column_to_numpy(shard["node"])
    size = len(shard)
    vectors = to_matrix(shard["embedding"]).astype(np.float32, copy=False)
    rng = np.random.default_rng([seed % 2**64, nodes[0]])
    edges = _random_edges(size, degree, rng)
    for _ in range(max_iterations):
        edges = _run_nn_descent_step(vectors, edges, degree, rng)
        if edges.is_new.sum() <= tolerance * size * degree:
            break
    neighbourhoods, _ = _build_neighbourhoods(
        edges, size, degree, arrays.positions_in_runs(edges.owner)
    )
    links = np.sort(
        np.hstack([neighbourhoods, rng.integers(size, size=(size, FAR_LINKS))])
    )
    keep_mask = np.diff(links, prepend=-1) > 0
    offsets = arrays.lengths_to_offsets(keep_mask.sum(axis=1))
    return shard.append_column("links", list_column(nodes[links[keep_mask]], offsets))


def _random_edges(size: int, degree: int, rng: np.random.Generator) -> _Edges:
    """Give each node ``degree`` random unscored neighbours, or all other nodes in a small shard."""
    count = min(degree, size - 1)
    owner = np.arange(size).repeat(count)
    if count == size - 1:
        offset = 1 + arrays.positions_in_runs(owner)
    else:
        offset = rng.integers(1, size, len(owner))
    initial_scores = np.full(len(owner), -np.inf, np.float32)
    return _Edges(
        owner, (owner + offset) % size, initial_scores, np.ones(len(owner), bool)
    )


def _run_nn_descent_step(
    vectors: np.ndarray, edges: _Edges, degree: int, rng: np.random.Generator
) -> _Edges:
    """Run one NN-descent iteration and return the updated edges."""
    new_first_key = rng.random(len(edges.owner)) - edges.is_new
    neighbourhoods, is_new = _build_neighbourhoods(
        edges, len(vectors), degree, new_first_key
    )
    edges = edges._replace(is_new=np.zeros_like(edges.is_new))
    for start in range(0, len(neighbourhoods), CIRCLES_PER_MERGE):
        batch = slice(start, start + CIRCLES_PER_MERGE)
        thresholds = np.full(len(vectors), -np.inf, np.float32)
        is_last = arrays.positions_in_runs(edges.owner) == degree - 1
        thresholds[edges.owner[is_last]] = edges.score[is_last]
        edges = _merge_edges(
            edges,
            _propose_edges(vectors, thresholds, neighbourhoods[batch], is_new[batch]),
            degree,
        )
    return edges


def _build_neighbourhoods(
    edges: _Edges, size: int, degree: int, sort_key: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of member indices per neighbourhood (-1 for empty slots) and a new-member mask.

    For a hub node, only the ``degree`` incoming edges with the lowest ``sort_key`` are included.
    """
    owner, neighbour, _, is_new = edges
    incoming = np.lexsort((sort_key, neighbour))
    rank = arrays.positions_in_runs(neighbour[incoming])
    incoming = incoming[rank < degree]
    rank = rank[rank < degree]
    # The lowest bit flags a new member, so after sorting, the last of any duplicates has the flag.
    packed = np.full((size, 2 * degree + 1), -2, np.int32)
    packed[owner, arrays.positions_in_runs(owner)] = 2 * neighbour + is_new
    packed[neighbour[incoming], degree + rank] = 2 * owner[incoming] + is_new[incoming]
    packed[:, -1] = 2 * np.arange(size)
    neighbourhoods, new_flag = np.divmod(np.sort(packed), 2)
    neighbourhoods[:, :-1][neighbourhoods[:, :-1] == neighbourhoods[:, 1:]] = -1
    return neighbourhoods, (new_flag == 1) & (neighbourhoods >= 0)


def _propose_edges(
    vectors: np.ndarray,
    thresholds: np.ndarray,
    neighbourhoods: np.ndarray,
    is_new: np.ndarray,
) -> _Edges:
    """Score pairs within neighbourhoods and propose each member's best edges above its threshold."""
    proposals = []
    diagonal = np.arange(neighbourhoods.shape[1])
    for start in range(0, len(neighbourhoods), CIRCLES_PER_PRODUCT):
        batch, batch_is_new = (
            array[start : start + CIRCLES_PER_PRODUCT]
            for array in (neighbourhoods, is_new)
        )
        scores = vectors[batch] @ vectors[batch].transpose(0, 2, 1)
        # Mask out pairs in which neither member is new, as they have already been compared.
        score_cap = np.where(batch_is_new, np.inf, -np.inf).astype(np.float32)
        np.minimum(
            scores, np.maximum(score_cap[:, :, None], score_cap[:, None, :]), out=scores
        )
        scores.transpose(0, 2, 1)[batch < 0] = scores[:, diagonal, diagonal] = -np.inf
        row, slot = np.nonzero(batch >= 0)
        for _ in range(PROPOSALS_PER_CIRCLE):
            best = scores[row, slot].argmax(axis=1)
            is_better = scores[row, slot, best] > thresholds[batch[row, slot]]
            row = row[is_better]
            slot = slot[is_better]
            best = best[is_better]
            proposals.append(
                (batch[row, slot], batch[row, best], scores[row, slot, best])
            )
            scores[row, slot, best] = -np.inf
    owner, neighbour, score = map(np.concatenate, zip(*proposals))
    return _Edges(owner, neighbour, score, np.ones(len(owner), bool))


def _merge_edges(edges: _Edges, proposed: _Edges, degree: int) -> _Edges:
    """Merge proposals into each node's top ``degree`` edges, dropping the unscored initial edges."""
    is_scored = edges.score > -np.inf
    combined = _Edges(
        *(np.concatenate([old[is_scored], new]) for old, new in zip(edges, proposed))
    )
    edge_key = combined.owner << 32 | combined.neighbour
    order = np.argsort(edge_key, kind="stable")
    order = order[arrays.run_offsets(edge_key[order])[:-1]]
    # One integer key sorts several times faster than two keys, so map scores to order-preserving ints.
    score_bits = combined.score[order].view(np.int32)
    score_key = score_bits ^ (score_bits >> 31 & 0x7FFFFFFF)
    order = order[np.argsort((combined.owner[order] << 32) - score_key, kind="stable")]
    top_indices = order[arrays.positions_in_runs(combined.owner[order]) < degree]
    return _Edges(*(array[top_indices] for array in combined))
