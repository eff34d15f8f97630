"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

1. Identical texts are deduplicated into one node, keyed by digest.
2. Nodes are assigned to cells so that similar nodes share a cell (``shingle_cells``). A single tree
   over the corpus could not be distributed across tasks, and would prune poorly in high dimensions.
3. Each task indexes a cell's count vectors in an R-tree (``cell_join``), then verifies the
   candidate pairs that remain after pruning against the actual shingles.
4. Large cells are split into tiles (``seating``), with the cell's most central text replicated to
   each. This connects a cluster of near-duplicates at linear cost. Nodes left outside the cell's
   largest component are then compared with the entire cell, one tile pair at a time.

A pair is skipped only if a bound rules it out or its texts are already connected.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlight.llm import seating, tiles
from churnlight.llm.cell_join import connect_in, count_links_in
from churnlight.llm.columns import WORD_PATTERN, byte_count, digest, text_or_empty
from churnlight.llm.keyed import filter_by_keys, salted_join, deduplicate_for_keys
from churnlight.llm.shingle_cells import assign_cells
from churnlight.llm.shingles import Similarity
from churnlight.sources.scratch import Workspace, materialize

TEXTS_PER_TILE = 200

_ROW_KEY_COLUMNS = ["doc_id", "node"]


def jaccard_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    count_links: bool = False,
    texts_per_tile: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the component's minimum doc id.

    ``count_links`` adds ``n_links``, the number of other rows directly linked to each row. Unlike
    finding connected components, this requires verifying every pair in a near-duplicate cluster.

    Texts that are null, empty or have no words produce no shingles and no links. Texts are compared
    in full, and the similarity threshold is inclusive. Each input row yields one output row. Links
    depend only on text, so rows with the same id are not connected unless their texts are. A
    component whose ids are all null has a null ``component_id``. Empty input returns no rows, and
    other columns are ignored.
    """
    with Workspace(docs.sparkSession) as workspace:
        rows = _label_rows(docs, similarity, count_links, texts_per_tile, workspace)
        component_id = F.coalesce("component_id", "doc_id").alias("component_id")
        link_cols = ["n_links"] if count_links else []
        result = rows.select("doc_id", "n_shingles", component_id, *link_cols)
        return materialize(result.fillna(0, ["n_shingles", *link_cols]))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    texts_per_tile: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Keep one row per component of ``jaccard_components``, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by text digest
    and then by a hash of the whole row, so an exact duplicate is kept only once. Rows without words
    form singleton components and are always kept.
    """
    with Workspace(docs.sparkSession) as workspace:
        rows = _label_rows(docs, similarity, False, texts_per_tile, workspace)
        rows = workspace.store(
            rows.filter("node is not null").groupBy("root", *_ROW_KEY_COLUMNS).count()
        )
        canonical = F.min(
            F.struct(F.col("doc_id").isNull().alias("last"), *_ROW_KEY_COLUMNS)
        ).alias("first")
        with_canonical = salted_join(
            rows, rows.groupBy("root").agg(canonical), "root", _ROW_KEY_COLUMNS
        )
        is_canonical = F.col("first").dropFields("last") == F.struct(*_ROW_KEY_COLUMNS)
        flagged = with_canonical.select(
            _row_key("node").alias("key"), is_canonical.alias("stays"), "count"
        )
        duplicates = materialize(flagged.filter("not stays or count > 1"))

    packed = docs.select(
        F.struct("*").alias("row"), _row_key(_text_digest()).alias("row_key")
    )
    unique_rows = filter_by_keys(
        packed, F.col("row_key"), duplicates.select("key"), keep=False
    )
    tied_keys = duplicates.filter("stays").select("key")
    if tied_keys.isEmpty():
        return unique_rows.select("row.*")
    tied_groups = filter_by_keys(packed, F.col("row_key"), tied_keys).groupBy("row_key")
    deduplicated = tied_groups.agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_rows.unionByName(deduplicated).select("row.*")


def _text_digest() -> Column:
    """Return the text's digest, or null if it has no words."""
    return F.when(text_or_empty().rlike(WORD_PATTERN), digest("text"))


def _row_key(node: Column | str) -> Column:
    return F.concat(
        node, F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    )


def _label_rows(
    docs: DataFrame,
    similarity: Similarity,
    count_links: bool,
    texts_per_tile: int,
    workspace: Workspace,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``node``, with the node's component and statistics."""
    texts = docs.select(
        "doc_id", _text_digest().alias("node"), text_or_empty().alias("text")
    )
    rows = workspace.store(
        texts.select("doc_id", "node", byte_count().alias("n_bytes"))
    )
    texts = texts.select("node", "text").filter(F.col("text").rlike(WORD_PATTERN))
    n_bytes = rows.agg(F.sum("n_bytes")).first()[0] or 0
    nodes = workspace.store(
        assign_cells(texts, n_bytes, similarity).dropDuplicates(["node"])
    )
    first_id = F.min("doc_id").alias("first_id")
    node_stats = rows.groupBy("node").agg(first_id, F.count("*").alias("copies"))

    assignments = workspace.store(
        seating.build_cell_assignments(nodes, similarity, texts_per_tile)
    )
    candidate_texts = deduplicate_for_keys(texts, "node", assignments)
    if count_links:
        cells = assignments.groupBy("node").agg(F.collect_list("cell").alias("cells"))
        candidate_texts = candidate_texts.join(
            cells.join(node_stats.drop("first_id"), "node"), "node"
        )
    # Near-duplicates compress into small files, so force a sort-merge join to prevent a broadcast.
    candidate_texts = workspace.store(candidate_texts).hint("merge")
    compare = partial(count_links_in if count_links else connect_in, similarity)

    def find_matches(tile_assignments: DataFrame) -> DataFrame:
        tile_rows = tile_assignments.select(
            "node", "cell", "reach", "root", "tile", "first", "last"
        )
        paired_tiles = F.sequence("first", "last")
        return tiles.compare_tiles(
            tile_rows.join(candidate_texts, "node"), ["cell"], paired_tiles, compare
        )

    nodes = nodes.drop("cells").join(node_stats, "node")
    if count_links:
        matches = workspace.store(
            find_matches(seating.assign_all_tile_pairs(assignments))
        )
        nodes = tiles.with_edge_counts(nodes, matches)
        roots = tiles.resolve_roots(matches, workspace)
    else:
        roots = tiles.resolve_roots(
            find_matches(seating.assign_tiles_with_centre(assignments)), workspace
        )
        split_cells = assignments.filter("n_tiles > 1").join(roots, "node", "left")
        split_cells = workspace.store(
            split_cells.withColumn("root", F.coalesce("root", "node"))
        )
        unresolved = workspace.store(
            seating.assign_unresolved_tile_pairs(split_cells, texts_per_tile)
        )
        if not unresolved.isEmpty():
            roots = tiles.resolve_roots(
                find_matches(unresolved).drop("n_links").union(roots), workspace
            )
    return salted_join(
        rows, tiles.label_components(nodes, roots, workspace), "node", ["doc_id"]
    )
