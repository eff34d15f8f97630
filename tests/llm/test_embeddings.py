"""Test embedding near-dedup and nearest-neighbour search against brute-force results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlight.llm import neighbour_graph
from churnlight.llm.embedding_dedup import QuantisedVectors, embedding_components
from churnlight.llm.graph_search import search_graph, search_with_recall
from churnlight.llm.neighbour_graph import NeighbourGraph, build_graph
from churnlight.llm.vectors import fingerprint
from churnlight.sources.scratch import materialize
from tests.llm import support
from tests.llm.support import VECTORS_SCHEMA
from tests.support import assert_same_rows, to_sorted_rows, measure_execution


def make_invalid_vectors(dimensions: int) -> list:
    padding = [1.0] * (dimensions - 1)
    return [
        None,
        [],
        [0.0] * dimensions,
        [None, *padding],
        [math.nan, *padding],
        [-math.inf, *padding],
    ]


@pytest.mark.parametrize("dimensions", [2, 64, 1_500])
def test_cosine_upper_bound_is_valid_and_tight(dimensions):
    unit_vectors = np.random.default_rng(0).standard_t(3, (200, dimensions))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    quantised = QuantisedVectors.of(unit_vectors)
    slack = (
        quantised.upper_bounds(slice(None), slice(None)) - unit_vectors @ unit_vectors.T
    )
    assert quantised.codes.dtype == np.int8 and slack.min() >= 0 and slack.mean() < 0.08


@pytest.mark.parametrize("vectors_per_tile", [4_096, 40])
def test_edges_and_components_match_brute_force(table, vectors_per_tile):
    rng = np.random.default_rng(1)
    # The noise puts many pairs within the quantisation error of the threshold.
    points = rng.normal(size=(12, 16))[rng.integers(12, size=700)]
    points = (points + 0.36 * rng.normal(size=points.shape)) * rng.lognormal(
        0, 3, (700, 1)
    )
    points[600:] = points[0]
    points = points.astype(np.float32).astype(float)
    ids = [None, 5, 5, *map(int, rng.permutation(697) + 10)]
    labels = rng.integers(2, size=700)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(700, dtype=bool)
    )
    components = support.find_connected_components(700, zip(*np.nonzero(adjacency)))
    min_ids = [
        support.min_non_null(ids[node] for node in nodes) for nodes in components
    ]
    expected = [
        (*row, row[0] == row[2])
        for row in zip(ids, adjacency.sum(axis=1).tolist(), min_ids)
    ]

    singletons = [(vector, 0) for vector in make_invalid_vectors(16) * 2] + [
        (points[0].tolist(), None)
    ] * 2
    singletons = [
        (1_000 + i, *row) for i, row in enumerate([*singletons, ([1.0, 2.0], 0)])
    ]
    rows = [*zip(ids, points.tolist(), labels.tolist()), *singletons]
    vectors = support.with_clashing_columns(table(VECTORS_SCHEMA, rows))
    result = embedding_components(vectors, 0.93, "label", vectors_per_tile)
    assert_same_rows(
        result, expected + [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
    )


def test_cosine_threshold_is_inclusive_at_any_magnitude(table):
    rows = [
        (1, [2.0**-900, 0.0]),
        (2, [3 * 2.0**900, 4 * 2.0**900]),
        (3, [3.0, -4.0001]),
    ]
    result = embedding_components(
        table("vec_id long, embedding array<double>", rows), 0.6
    )
    assert to_sorted_rows(result) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_search_achieves_and_reports_high_recall(table):
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(1_500, 24)) * rng.lognormal(0, 0.2, (1_500, 1))).astype(
        "f4"
    )
    vectors = table(VECTORS_SCHEMA, [(*row, 0) for row in enumerate(points.tolist())])
    graph = build_graph(vectors, degree=10)
    query_points = np.vstack([points[:30], rng.normal(size=(30, 24)).astype("f4")])
    ids = [*range(30), *range(-30, 0)]
    queries = table(
        "query_id long, embedding array<float>", zip(ids, query_points.tolist())
    )
    results, recall = search_with_recall(graph, queries, 10, min_recall=0.95, beam=20)

    scores = query_points.astype(float) @ points.astype(float).T
    scores[range(30), range(30)] = -np.inf
    ground_truth = {
        (query_id, i)
        for query_id, row in zip(ids, scores)
        for i in np.argsort(-row)[:10]
    }
    rows = sorted(results.collect())
    assert (
        recall
        == len(ground_truth & {(row.query_id, row.vec_id) for row in rows}) / 600
        >= 0.95
    )
    assert [row.rank for row in rows] == list(range(1, 11)) * 60
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score))
    exact_scores = [scores[row.query_id, row.vec_id] for row in rows]
    assert [row.score for row in rows] == pytest.approx(exact_scores, rel=1e-12)


def make_1d_graph(spark, n_nodes: int, links_expr: str) -> NeighbourGraph:
    """Build a graph of 1-D vectors 1 to ``n_nodes``; ``links_expr`` gives each up to two edges."""
    nodes = spark.range(n_nodes).selectExpr(
        "id AS node", "array(float(id + 1)) AS embedding"
    )
    nodes = nodes.withColumns(
        {"key": fingerprint("embedding"), "links": F.expr(links_expr)}
    )
    nodes = materialize(nodes)
    return NeighbourGraph(
        nodes, nodes.selectExpr("key", "node AS vec_id"), n_nodes, 1, 2
    )


def test_small_query_batch_does_not_shuffle_graph(spark, table, session_settings):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    graph = make_1d_graph(spark, 20_000, "array(node, 19999L)")
    results = []
    queries = table("query_id long, embedding array<float>", [(-1, [2.0])])
    metrics = measure_execution(
        spark,
        lambda: results.extend(to_sorted_rows(search_graph(graph, queries, 1, beam=3))),
    )
    assert results == [(-1, 1, 19_999, 40_000)] and metrics.rows_shuffled < 1_000


def make_vectors_and_queries(table, n_rows: int):
    points = np.random.default_rng(3).normal(size=(n_rows, 12)).astype("f4")
    vectors = table(VECTORS_SCHEMA, [(*row, 0) for row in enumerate(points.tolist())])
    return vectors, vectors.filter("vec_id % 20 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )


def test_build_and_search_do_not_reshuffle_vectors_per_iteration(spark, table):
    (vectors, queries), graphs = make_vectors_and_queries(table, 3_001), []
    build_metrics = measure_execution(
        spark, lambda: graphs.append(build_graph(vectors, degree=10))
    )
    assert build_metrics.rows_shuffled < 6 * 3_001
    search_metrics = measure_execution(
        spark, lambda: search_graph(graphs[0], queries, 3, beam=24)
    )
    assert search_metrics.rows_shuffled < 6 * 3_001


def test_bounded_shards_cover_all_rows_and_match_join_based_search(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbour_graph, "MAX_SHARD_NODES", 100)
    vectors, queries = make_vectors_and_queries(table, 301)
    build_graph(vectors, degree=8).save(str(tmp_path))
    graph = NeighbourGraph.load(spark, str(tmp_path))
    neighbour_shards = {
        row.node: {link % 4 for link in row.links} for row in graph.nodes.collect()
    }
    assert graph.n_shards == 4 and neighbour_shards == {
        node: {node % 4} for node in range(301)
    }
    results, recall = search_with_recall(graph, queries, 5, beam=12, n_probes=10)
    assert recall >= 0.93 and results.count() == 16 * 5
    monkeypatch.setattr(neighbour_graph, "MAX_SHARD_NODES", 1)
    assert to_sorted_rows(search_graph(graph, queries, 5, beam=12)) == to_sorted_rows(
        results
    )


def test_recall_is_measured_per_vector_for_duplicate_query_ids(spark, table):
    graph = make_1d_graph(spark, 2_000, "array(node)")
    queries = table(
        "query_id long, embedding array<float>", [(-1, [0.5]), (-1, [-1.0])]
    )
    results, recall = search_with_recall(graph, queries, 1, min_recall=0, beam=2)
    assert results.columns == ["query_id", "rank", "vec_id", "score"] and recall == 0


def test_reloaded_graph_returns_same_results(spark, table, tmp_path):
    vectors = table(
        VECTORS_SCHEMA, [(i, [i % 7 - 3.5, i % 5 + 1.0], 0) for i in range(40)]
    )
    graph = build_graph(vectors)
    queries = vectors.withColumnRenamed("vec_id", "query_id")
    graph.save(str(tmp_path))
    results = to_sorted_rows(
        search_graph(NeighbourGraph.load(spark, str(tmp_path)), queries, 3)
    )
    assert len(results) == 120 and results == to_sorted_rows(
        search_graph(graph, queries, 3)
    )


def test_search_handles_ties_duplicates_and_invalid_rows(table):
    rows = [(i, [2.0, 0.0]) for i in range(10, 60)] + [
        (10, [2.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (1, [0.0, 1.0]),
        (2, [2.0, -1.0]),
        (3, [9.0, 9.0, 9.0]),
        *enumerate(make_invalid_vectors(2), 100),
    ]
    vectors = support.with_clashing_columns(
        table("vec_id long, embedding array<float>", rows)
    )
    queries = vectors.withColumnRenamed("vec_id", "query_id")
    queries = queries.filter(
        ~F.col("query_id").between(11, 58) | F.col("query_id").isNull()
    )
    results = search_graph(build_graph(vectors), queries, 3)
    neighbours_by_query = {}
    for query_id, _, vec_id, score in sorted(results.collect()):
        neighbours_by_query.setdefault(query_id, []).append((vec_id, score))
    assert neighbours_by_query == {
        1: [(10, 0), (11, 0), (12, 0)],
        2: [(10, 4), (11, 4), (12, 4)],
        10: [(2, 4), (11, 4), (12, 4)],
        59: [(2, 4), (10, 4), (11, 4)],
    }


@pytest.mark.parametrize(
    "n_rows, expected", [(0, []), (1, []), (2, [(0, 1, 1, 2), (1, 1, 0, 2)])]
)
def test_fewer_rows_than_neighbours(table, n_rows, expected):
    vectors = table(VECTORS_SCHEMA, [(i, [i + 1.0], 0) for i in range(n_rows)])
    queries = vectors.withColumnRenamed("vec_id", "query_id")
    results, recall = search_with_recall(build_graph(vectors), queries, 20)
    assert (to_sorted_rows(results), recall) == (expected, 1)


def test_dedup_handles_empty_table(table):
    assert (
        embedding_components(table(VECTORS_SCHEMA, []), 0.93, "label").collect() == []
    )
