"""Batch approximate nearest neighbour search using greedy beam search over a neighbour graph.

In each graph shard, a query maintains a beam of its highest-scoring nodes. Each step expands the
best unexpanded nodes until none remain, and the top candidates are then merged across shards.
Large query sets are sent to the shards in blocks and searched locally. Small query sets fetch
links and vectors through joins, which shuffle only the requested nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlight.errors import ConfigError
from churnlight.llm import arrays
from churnlight.llm.arrays import flatten_lists, list_column
from churnlight.llm.keyed import BROADCAST_KEYS, repartition_round_robin, salted_join
from churnlight.llm.neighbour_graph import (
    NeighbourGraph,
    top_n_distinct_indices,
    choose_block_count,
    fetch_nodes_for_blocks,
    cogroup_by_block,
    random_nodes,
    shard_capacity,
)
from churnlight.llm.vectors import (
    fingerprint,
    is_valid_vector,
    to_matrix,
    paired_dot_products,
)
from churnlight.session import early_shuffle_cleanup, get_task_slots
from churnlight.sources.scratch import Workspace, materialize
from churnlight.sources.small import create_local_dataframe

BEAM_WIDTH = 192
# Each step expands a third of the beam.
STEPS_PER_BEAM = 3
RANDOM_ENTRY_POINTS = 16
PROBE_QUERIES = 200
MIN_BLOCK_QUERIES = 256
MAX_BLOCK_QUERIES = 8_192
TIE_TOLERANCE = 1e-12
CANDIDATE_SCHEMA = "query binary, node long, score double"


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    beam: int = BEAM_WIDTH,
    skip_own_id: bool = True,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    ``queries`` must have ``query_id`` and ``embedding``. The score is the double-precision inner
    product of the original vectors, with ties broken by the smaller id. The search starts from
    random nodes in each shard, and from the query's own vector if it is indexed. A wider ``beam``
    improves recall. ``skip_own_id`` excludes rows whose id equals the query id.

    Queries that would be invalid as graph rows (see ``build_graph``) return no results. Duplicate
    queries are searched once, but an id with several vectors gets results for each. An empty graph
    or query set returns no rows. Other columns are ignored.
    """
    return _search(graph, queries, k, beam, skip_own_id).drop("query")


def search_with_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    min_recall: float = 0.93,
    beam: int = BEAM_WIDTH,
    skip_own_id: bool = True,
    n_probes: int = PROBE_QUERIES,
) -> tuple[DataFrame, float]:
    """Return ``search_graph`` results and recall, doubling the beam until ``min_recall`` is met.

    The required beam width depends on the size and distribution of the data, so ``n_probes``
    queries are sampled by hash and also searched by brute force. Recall is the fraction of their
    true neighbours that the graph search finds, counting ties as hits. Only the probe queries are
    rerun while tuning, which also stops once the beam can hold an entire shard.
    """
    probes = (
        _filter_valid_queries(graph, queries)
        .orderBy(F.xxhash64("query_id", "key"))
        .limit(n_probes)
    )
    with Workspace(queries.sparkSession) as workspace:
        probes = workspace.store(probes)
        ground_truth = _brute_force_search(graph, probes, k, skip_own_id, workspace)
        min_score = (F.min("score") - TIE_TOLERANCE * F.max(F.abs("score"))).alias(
            "floor"
        )
        join_keys = ["query_id", "query"]
        thresholds = workspace.store(
            ground_truth.groupBy(*join_keys).agg(
                min_score, F.count("*").alias("n_true")
            )
        )
        n_true = thresholds.agg(F.sum("n_true")).first()[0]
        while True:
            results = _search(graph, probes, k, beam, skip_own_id)
            hits = results.join(F.broadcast(thresholds), join_keys).filter(
                "score >= floor"
            )
            recall = hits.count() / n_true if n_true else 1.0
            if recall >= min_recall or beam >= _shard_size(graph):
                break
            beam *= 2
        if probes.count() == n_probes:
            results = _search(graph, queries, k, beam, skip_own_id)
    return results.drop("query"), recall


def _search(
    graph: NeighbourGraph, queries: DataFrame, k: int, beam: int, skip_own_id: bool
) -> DataFrame:
    """Return ranked results, with the key of each query vector in the ``query`` column."""
    if not 0 < k < beam:
        raise ConfigError("k must be at least 1, and the beam wider than k")
    spark = queries.sparkSession
    with Workspace(spark) as workspace, early_shuffle_cleanup(spark):
        valid_queries = workspace.store(_filter_valid_queries(graph, queries))
        n_queries = valid_queries.count()
        entry_points = _select_entry_points(graph, valid_queries, n_queries, beam)
        # Shuffling a whole shard is worthwhile once the queries would fetch that many nodes anyway.
        n_fetched = n_queries * beam * graph.max_links
        if 0 < _shard_size(graph) <= min(n_fetched, shard_capacity(graph.dimensions)):
            candidates = workspace.store(
                _search_by_shard(graph, entry_points, n_queries, k + 1, beam)
            )
        else:
            candidates = _search_by_joins(graph, entry_points, k + 1, beam, workspace)
        return materialize(
            _rank_results(graph, valid_queries, candidates, k, skip_own_id)
        )


def _search_by_shard(
    graph: NeighbourGraph, entry_points: DataFrame, n_queries: int, n: int, width: int
) -> DataFrame:
    """Return each query's top ``n`` nodes, including ties, by searching (shard, block) tiles."""
    blocks_for_parallelism = (
        2 * get_task_slots(entry_points.sparkSession) / graph.n_shards
    )
    min_blocks = n_queries / min(MAX_BLOCK_QUERIES, shard_capacity(graph.dimensions))
    n_blocks = math.ceil(
        max(min_blocks, min(blocks_for_parallelism, n_queries / MIN_BLOCK_QUERIES))
    )
    shard = (F.col("node") % graph.n_shards).alias("shard")
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")
    nodes = graph.nodes.select("node", "embedding", "links", shard, block_ids)
    query_rows = entry_points.withColumn(
        "block", F.pmod(F.xxhash64("key"), F.lit(n_blocks))
    )
    tile = (F.col("shard") * n_blocks + F.col("block")).cast("int")
    combined = nodes.unionByName(query_rows, allowMissingColumns=True).withColumn(
        "tile", tile
    )
    tiles = repartition_round_robin(
        combined, "tile", graph.n_shards * n_blocks
    ).groupBy("tile")
    search = partial(_search_tile, graph.n_shards, n, width)
    candidates = tiles.applyInArrow(lambda tile: search(tile), CANDIDATE_SCHEMA)
    rank = F.rank().over(Window.partitionBy("query").orderBy(F.desc("score")))
    return (
        candidates.withColumn("place", rank).filter(F.col("place") <= n).drop("place")
    )


def _search_tile(n_shards: int, n: int, width: int, tile: pa.Table) -> pa.Table:
    """Return each query's top ``n`` nodes within the tile's shard, including ties."""
    is_node = tile["node"].is_valid()
    shard = tile.select(["node", "embedding", "links"]).filter(is_node).sort_by("node")
    query_rows = tile.filter(tile["key"].is_valid())
    vectors = to_matrix(shard["embedding"])
    queries = to_matrix(query_rows["embedding"]).astype(float)
    # Pad adjacency rows with self-loops. A narrow dtype fits more rows in the CPU cache.
    n_links = arrays.list_lengths(shard["links"])
    index_dtype = np.min_scalar_type(len(shard) - 1)
    links = np.arange(len(shard), dtype=index_dtype)[:, None].repeat(
        n_links.max(), axis=1
    )
    links[np.arange(links.shape[1]) < n_links[:, None]] = (
        flatten_lists(shard["links"]) // n_shards
    )
    end_offsets = np.cumsum(arrays.list_lengths(query_rows["next"]))
    candidates = []
    for i, entry_points in enumerate(
        np.split(flatten_lists(query_rows["next"]) // n_shards, end_offsets[:-1])
    ):
        beam = _beam_search(vectors, links, queries[i], entry_points, width)
        query_idx = np.full(len(beam), i)
        # Rounding in a matrix product can depend on row position, making tied scores differ.
        score = paired_dot_products(queries, query_idx, vectors, beam)
        is_top_n = score >= np.sort(score)[-n:][0]
        candidates.append((query_idx[is_top_n], beam[is_top_n], score[is_top_n]))
    query_idx, node, score = map(np.concatenate, zip(*candidates))
    columns = [query_rows["key"].take(query_idx), shard["node"].take(node), score]
    return pa.table(columns, ["query", "node", "score"])


def _beam_search(
    vectors: np.ndarray,
    links: np.ndarray,
    query: np.ndarray,
    frontier: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the node indices in a query's fully expanded beam, scoring each node at most once."""
    is_reached, is_scored, is_expanded = np.zeros((3, len(vectors)), bool)
    beam, score = np.empty(0, np.int64), np.empty(0)
    while len(frontier):
        is_reached[links.take(frontier, axis=0).astype(np.intp)] = is_expanded[
            frontier
        ] = True
        new_nodes = np.flatnonzero(is_reached > is_scored)
        is_scored[new_nodes] = True
        beam = np.concatenate([beam, new_nodes])
        score = np.concatenate([score, vectors.take(new_nodes, axis=0) @ query])
        if len(beam) > width:
            meets_threshold = score >= np.partition(score, -width)[-width]
            beam = beam[meets_threshold]
            score = score[meets_threshold]
        top_idx = np.lexsort((beam, -score))[:width]
        beam, score = beam[top_idx], score[top_idx]
        frontier = beam[~is_expanded[beam]][: math.ceil(width / STEPS_PER_BEAM)]
    return beam


def _search_by_joins(
    graph: NeighbourGraph,
    entry_points: DataFrame,
    n: int,
    width: int,
    workspace: Workspace,
) -> DataFrame:
    """Return each beam's top ``n`` nodes, including ties, storing two steps' beams at a time."""
    is_active = F.size("next") > 0
    initial_beams = entry_points.select(
        "key",
        "embedding",
        F.array().cast("array<long>").alias("nodes"),
        F.array().cast("array<double>").alias("scores"),
        F.array().cast("array<boolean>").alias("is_followed"),
        "next",
    )
    beams = workspace.store(initial_beams)
    candidates = create_local_dataframe(beams.sparkSession, [], CANDIDATE_SCHEMA)
    n_active = beams.filter(is_active).count()
    while n_active:
        prev_beams, n_prev_active = beams, n_active
        beams = workspace.store(
            _run_search_step(graph, prev_beams.filter(is_active), n_prev_active, width)
        )
        workspace.release(prev_beams)
        n_active = beams.filter(is_active).count()
        if n_active < n_prev_active:
            candidates = candidates.union(
                workspace.store(_select_top_candidates(beams.filter(~is_active), n))
            )
    return candidates


def _brute_force_search(
    graph: NeighbourGraph,
    probes: DataFrame,
    k: int,
    skip_own_id: bool,
    workspace: Workspace,
) -> DataFrame:
    """Return the exact neighbours of a bounded set of queries in a single scan of all nodes."""
    queries = probes.toArrow()

    def select_top_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for nodes in batches if len(queries) else []:
            scores = (
                to_matrix(queries["embedding"]).astype(float)
                @ to_matrix(nodes["embedding"]).T
            )
            cutoff = max(0, len(nodes) - k - 1)
            query, node = np.nonzero(
                scores >= np.partition(scores, cutoff, axis=1)[:, [cutoff]]
            )
            columns = [
                arrays.combine_chunks(queries["key"]).take(query),
                nodes["node"].take(node),
            ]
            yield pa.record_batch(
                [*columns, scores[query, node]], ["query", "node", "score"]
            )

    vectors = graph.nodes.select("node", "embedding")
    candidates = vectors.mapInArrow(select_top_per_batch, CANDIDATE_SCHEMA)
    return _rank_results(graph, probes, workspace.store(candidates), k, skip_own_id)


def _filter_valid_queries(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    is_valid = (
        F.col("query_id").isNotNull()
        & is_valid_vector()
        & (F.size("embedding") == graph.dimensions)
    )
    keyed = queries.select(
        "query_id", "embedding", fingerprint("embedding").alias("key")
    )
    return keyed.filter(is_valid).dropDuplicates(["query_id", "key"])


def _should_broadcast_keys(graph: NeighbourGraph, max_keys: int) -> bool:
    """Return whether ``max_keys`` is below both the broadcast limit and the graph's node count."""
    return max_keys < min(BROADCAST_KEYS, graph.n_nodes)


def _prefilter_by_keys(
    graph: NeighbourGraph, table: DataFrame, keys: DataFrame, max_keys: int
) -> DataFrame:
    """Prefilter a graph table with a broadcast semi join if ``keys`` is small enough."""
    if _should_broadcast_keys(graph, max_keys):
        return table.join(F.broadcast(keys), keys.columns, "left_semi")
    return table


def _shard_size(graph: NeighbourGraph) -> int:
    return math.ceil(graph.n_nodes / graph.n_shards)


def _entry_point_count(graph: NeighbourGraph, width: int) -> int:
    """Return the entry point count: all nodes if a shard fits the beam, so none is unreachable."""
    return _shard_size(graph) if _shard_size(graph) <= width else RANDOM_ENTRY_POINTS


def _select_entry_points(
    graph: NeighbourGraph, queries: DataFrame, n_queries: int, width: int
) -> DataFrame:
    """Return one row per distinct query vector and ``shard``, with entry points in ``next``."""
    vectors = queries.select("key", "embedding").dropDuplicates(["key"])
    node_lookup = _prefilter_by_keys(
        graph, graph.nodes.select("key", "node"), queries.select("key"), n_queries
    )
    shard_ids = F.explode(F.sequence(F.lit(0), F.lit(graph.n_shards - 1)))
    query_shards = vectors.join(node_lookup, "key", "left").withColumn(
        "shard", shard_ids
    )
    exact_match = F.when(
        F.col("node") % graph.n_shards == F.col("shard"), F.col("node")
    )
    positions = random_nodes(
        "key", _entry_point_count(graph, width), _shard_size(graph), seed=-1
    )
    max_position = F.expr(f"({graph.n_nodes - 1} - shard) div {graph.n_shards}")
    sampled_nodes = F.transform(
        positions,
        lambda pos: F.least(pos, max_position) * graph.n_shards + F.col("shard"),
    )
    entry_points = F.array_compact(F.array_union(F.array(exact_match), sampled_nodes))
    return query_shards.select("key", "embedding", "shard", entry_points.alias("next"))


def _run_search_step(
    graph: NeighbourGraph, beams: DataFrame, n_beams: int, width: int
) -> DataFrame:
    n_expanded = n_beams * max(
        math.ceil(width / STEPS_PER_BEAM), _entry_point_count(graph, width) + 1
    )
    n_requests = n_expanded * graph.max_links
    n_blocks = choose_block_count(beams, n_requests, graph.n_nodes, graph.dimensions)
    blocks = beams.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(n_blocks)))
    links, vectors = (
        graph.nodes.select("node", name) for name in ("links", "embedding")
    )
    links = fetch_nodes_for_blocks(
        blocks, "next", links, _should_broadcast_keys(graph, n_expanded)
    )
    vectors = fetch_nodes_for_blocks(
        links, "links", vectors, _should_broadcast_keys(graph, n_requests)
    )
    fetched = links.unionByName(vectors, allowMissingColumns=True)
    return cogroup_by_block(
        blocks, fetched, partial(_advance_beams, width), beams.schema
    )


def _advance_beams(width: int, beams: pa.Table, fetched: pa.Table) -> pa.Table:
    """Expand each beam in a block by one step and keep its top ``width`` nodes."""
    query_idx, node, score = _score_neighbours(width, beams, fetched)
    is_expanded = np.concatenate(
        [flatten_lists(beams["is_followed"]), np.zeros(len(node), bool)]
    )
    query_idx = np.concatenate(
        [
            arrays.lengths_to_parent_indices(arrays.list_lengths(beams["nodes"])),
            query_idx,
        ]
    )
    node = np.concatenate([flatten_lists(beams["nodes"]), node])
    score = np.concatenate([flatten_lists(beams["scores"]), score])
    top_idx = top_n_distinct_indices(query_idx, node, score, width)

    unexpanded = top_idx[~is_expanded[top_idx]]
    frontier = unexpanded[
        arrays.positions_in_runs(query_idx[unexpanded]) < width / STEPS_PER_BEAM
    ]
    is_expanded[frontier] = True
    beam_indices = np.arange(len(beams) + 1)
    offsets = np.searchsorted(query_idx[top_idx], beam_indices)
    return pa.table(
        {
            "key": beams["key"],
            "embedding": beams["embedding"],
            "nodes": list_column(node[top_idx], offsets),
            "scores": list_column(score[top_idx], offsets),
            "is_followed": list_column(is_expanded[top_idx], offsets),
            "next": list_column(
                node[frontier], np.searchsorted(query_idx[frontier], beam_indices)
            ),
        }
    )


def _score_neighbours(
    width: int, beams: pa.Table, fetched: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return the query index, node and score of each neighbour that qualifies for the beam."""
    links, vectors = (
        fetched.filter(fetched[name].is_valid()) for name in ("links", "embedding")
    )
    targets = arrays.lookup_indices(flatten_lists(links["links"]), vectors["node"])
    targets = list_column(
        targets, arrays.lengths_to_offsets(arrays.list_lengths(links["links"]))
    )
    neighbours = targets.take(
        arrays.lookup_indices(flatten_lists(beams["next"]), links["node"])
    )
    query_idx = arrays.lengths_to_parent_indices(
        arrays.list_lengths(beams["next"])
    ).repeat(arrays.list_lengths(neighbours))
    pairs = np.sort(query_idx * len(vectors) + flatten_lists(neighbours))
    query_idx, target_idx = np.divmod(
        pairs[arrays.run_offsets(pairs)[:-1]], len(vectors)
    )
    queries = to_matrix(beams["embedding"])
    candidates = to_matrix(vectors["embedding"])
    score = paired_dot_products(queries, query_idx, candidates, target_idx)

    lengths = arrays.list_lengths(beams["scores"])
    min_scores = np.full(len(beams), -np.inf)
    min_scores[lengths == width] = flatten_lists(beams["scores"])[
        np.cumsum(lengths)[lengths == width] - 1
    ]
    qualifies = score >= min_scores[query_idx]
    return (
        query_idx[qualifies],
        arrays.column_to_numpy(vectors["node"])[target_idx[qualifies]],
        score[qualifies],
    )


def _select_top_candidates(beams: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` nodes of each beam, including ties."""
    min_score = F.try_element_at("scores", F.lit(n)).alias("floor")
    node_scores = F.inline(F.arrays_zip("nodes", "scores")).alias("node", "score")
    candidates = beams.select(F.col("key").alias("query"), min_score, node_scores)
    return candidates.filter("floor is null or score >= floor").drop("floor")


def _rank_results(
    graph: NeighbourGraph,
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool,
) -> DataFrame:
    """Resolve nodes to ranked rows, carrying ``k + 1`` per query to allow for a self-match."""

    def group_top_rows(
        df: DataFrame, group_col: str, *order_by: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(group_col).orderBy(*order_by)
        )
        return (
            df.withColumn("turn", row_number)
            .filter(F.col("turn") <= k + 1)
            .groupBy(group_col)
        )

    n_candidates = candidates.count()
    nodes = _prefilter_by_keys(
        graph,
        graph.nodes.select("key", "node"),
        candidates.select("node"),
        n_candidates,
    )
    members = _prefilter_by_keys(
        graph, graph.members, nodes.select("key"), n_candidates
    )
    ids = group_top_rows(members, "key", "vec_id").agg(
        F.collect_list("vec_id").alias("ids")
    )
    ids = nodes.join(ids, "key").drop("key")
    rows = salted_join(candidates, ids, "node", ["query"]).withColumn(
        "vec_id", F.explode("ids")
    )
    top_matches = F.sort_array(
        F.collect_list(F.struct("turn", "vec_id", "score"))
    ).alias("best")
    results = group_top_rows(rows, "query", F.desc("score"), "vec_id").agg(top_matches)
    query_keys = queries.select("query_id", F.col("key").alias("query"))
    query_results = salted_join(query_keys, results, "query", ["query_id"], "inner")
    top_matches = F.col("best")
    if skip_own_id:
        top_matches = F.filter(top_matches, lambda row: row.vec_id != F.col("query_id"))
    ranked = query_results.select(
        "*", F.posexplode(F.slice(top_matches, 1, k)).alias("place", "row")
    )
    rank = (F.col("place") + 1).alias("rank")
    return ranked.select("query_id", rank, "row.vec_id", "row.score", "query")
