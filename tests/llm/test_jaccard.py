"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from churnlight.llm import keyed, seating, shingle_cells
from churnlight.llm.columns import digest
from churnlight.llm.components import find_component_roots
from churnlight.llm.count_tree import PackedRTree, count_vectors
from churnlight.llm.jaccard import drop_near_duplicates, jaccard_components
from churnlight.llm.shingles import Similarity, shingle_sets
from churnlight.sources.scratch import Workspace
from tests.llm import support
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, edited, prose
from tests.support import assert_same_rows, to_sorted_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force_clusters(rows, width: int = 5, threshold_pct: int = 75) -> list[tuple]:
    doc_shingles = [shingles(text, width) for _, text in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(doc_shingles), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (
            rows[i][0],
            len(doc_shingles[i]),
            support.min_non_null(rows[node][0] for node in component),
            degrees[i],
        )
        for i, component in enumerate(
            support.find_connected_components(len(rows), edges)
        )
    ]


def make_corpus() -> list[tuple]:
    """Build dense, sparse and chained clusters, a shared passage, borderline pairs and edge cases."""
    dense_base = prose(150, 1)
    sparse_base = prose(120, 2)
    passage = prose(60, 3)
    long_text = prose(20_000, 4)
    words = prose(400, 5).split()
    texts = [edited(dense_base, seed % 4, seed) for seed in range(60)]
    texts += [edited(sparse_base, 1 + seed % 4, seed) for seed in range(60)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{passage} {prose(1 + seed % 30, 100 + seed)}" for seed in range(60)]
    texts += [
        prose(5 + seed % 9, seed, "ab")[::2].replace("", " ") for seed in range(60)
    ]
    texts += [prose(seed, 200 + seed) for seed in range(40)] + [
        long_text,
        edited(long_text, 300, 0),
    ]
    texts += [prose(79, 6), prose(104, 6), prose(78, 7), prose(104, 7)]
    texts += ["A  b\nC", "a b c", "É", "é", *EDGE_CASE_TEXTS * 2]
    ids = random.Random(0).sample(range(-50, 5_000), len(texts))
    return [
        *zip(ids, texts),
        (None, dense_base),
        (None, "alone"),
        (ids[0], texts[0]),
        (ids[0], "other"),
    ]


@pytest.mark.parametrize("texts_per_tile", [200, 6, 2])
def test_components_match_brute_force(table, monkeypatch, texts_per_tile):
    monkeypatch.setattr(shingle_cells, "TEXT_BYTES_PER_BUCKET", 20_000)
    rows = make_corpus()
    docs = support.with_clashing_columns(table(DOCS_SCHEMA, rows)).repartition(5)
    result = jaccard_components(docs, texts_per_tile=texts_per_tile)
    assert_same_rows(result, [row[:3] for row in brute_force_clusters(rows)])


@pytest.mark.parametrize("width, percent", [(5, 75), (2, 50)])
def test_every_edge_is_counted_once(table, monkeypatch, width, percent):
    monkeypatch.setattr(keyed, "BROADCAST_KEYS", 0)
    rows = make_corpus()
    similarity = Similarity(width, percent / 100)
    result = jaccard_components(
        table(DOCS_SCHEMA, rows), similarity, count_links=True, texts_per_tile=25
    )
    assert_same_rows(result, brute_force_clusters(rows, width, percent))


def test_concatenated_near_duplicates_are_paired_once_and_not_with_their_parts(table):
    parts = [prose(60, seed) for seed in range(200)]
    texts = [*parts, " ".join(parts), " ".join(parts).upper()]
    docs = table(DOCS_SCHEMA, enumerate(texts)).select(
        digest("text").alias("node"), "text"
    )
    nodes = shingle_cells.assign_cells(docs, 0, Similarity())
    assert nodes.filter("size(cells) > 20").count() == 2
    assert (
        seating.build_cell_assignments(nodes, Similarity(), texts_per_tile=200).count()
        == 2
    )


def test_rtree_prunes_candidates_without_false_negatives():
    texts = [
        edited(prose(80 + seed % 5, seed % 25), seed % 3, seed) for seed in range(150)
    ]
    doc_shingles = list(map(shingles, texts))
    similarity = Similarity()
    points = count_vectors(*shingle_sets(pa.array(texts), 5), len(texts))
    tree = PackedRTree(points)
    for i, query in enumerate(doc_shingles):
        candidates = set(tree.search(points[i], similarity, np.ones(len(texts), bool)))
        matches = {
            j
            for j, other in enumerate(doc_shingles)
            if len(query & other) >= 0.75 * len(query | other)
        }
        assert matches <= candidates <= set(range(i % 25, 150, 25))


def test_dedup_keeps_one_row_per_cluster(table):
    text, other_text = prose(100, 0), prose(100, 1)
    rows = [
        (5, text),
        (3, edited(text, 1, 0)),
        (None, text),
        (8, other_text),
        (8, other_text),
        (9, other_text),
    ]
    rows += [(5, "same id, other text"), (None, "no id"), (1, None), (2, ""), (2, "")]
    docs = support.with_clashing_columns(table(DOCS_SCHEMA, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        deduplicated_df.columns == docs.columns
        and support.clashing_columns_preserved(deduplicated_df)
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[1], rows[3], *rows[6:]]
    )


def test_handles_empty_tables_and_blank_texts(table):
    assert jaccard_components(table(DOCS_SCHEMA, [])).collect() == []
    assert drop_near_duplicates(table(DOCS_SCHEMA, [])).collect() == []
    assert to_sorted_rows(
        jaccard_components(table(DOCS_SCHEMA, [(1, None), (2, " ")]))
    ) == [(1, 0, 1), (2, 0, 2)]


def test_components_converge_when_edges_span_many_tasks(spark, table):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((399, leaf) for leaf in range(300, 399))]
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(60)]
    with Workspace(spark) as workspace:
        roots = find_component_roots(
            table("a long, b long", edges), workspace, links_per_task=90
        )
        expected_roots = enumerate(
            map(min, support.find_connected_components(400, edges))
        )
        assert_same_rows(
            roots, [(node, root) for node, root in expected_roots if node != root]
        )
