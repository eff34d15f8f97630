"""Assign texts to the tasks of a Jaccard similarity join using only digests and sizes.

A *cell assignment* maps a text to a cell of candidate matches. Tiling adds a ``tile`` within the
cell, the range of tiles ``first`` to ``last`` to compare with, and the current component ``root``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlight.llm.keyed import salted_join
from churnlight.llm.shingles import Similarity
from churnlight.llm.tiles import hash_to_tile

# A text with more shingles than this counts as multiple texts towards a tile's capacity.
SHINGLES_PER_SIZE_UNIT = 1_500
# Use larger tiles for cross-tile comparisons, since each text is shuffled once per partner tile.
PAIRED_TILE_FACTOR = 4


def build_cell_assignments(
    nodes: DataFrame, similarity: Similarity, texts_per_tile: int
) -> DataFrame:
    """Return the cell assignments that could produce a match, with each cell's ``n_tiles``.

    Matching texts are in the same or adjacent size classes, so cells are split at empty classes.
    Cells with identical members are then merged. This avoids comparing near-duplicates of a long
    compilation once for every text they quote.
    """
    size = F.col("n_shingles")
    max_overlap = F.col("reach")
    size_class = F.floor(F.log(size) / (0.001 - math.log(similarity.threshold)))
    members = nodes.select(
        "node",
        "n_shingles",
        F.ceil(size / SHINGLES_PER_SIZE_UNIT).alias("room"),
        F.try_divide(F.array_max("cells.reach"), size).alias("shared_part"),
        F.inline("cells"),
    ).withColumn("band", F.struct("cell", size_class.alias("size_class")))
    cells = _split_cells_by_size_band(members, similarity, texts_per_tile)
    assignments = salted_join(members.drop("cell"), cells, "band", ["node"], "inner")
    candidates = assignments.filter(
        similarity.is_met(max_overlap, size, F.col("smallest"))
    )
    is_centre = (F.col("node") == F.col("centre")).alias("is_centre")
    grouped = candidates.groupBy("node", "cell", "n_tiles", "room", is_centre)
    return grouped.agg(F.max(max_overlap).alias("reach"))


def assign_all_tile_pairs(assignments: DataFrame) -> DataFrame:
    """Assign tiles so that every pair of texts in a cell is compared."""
    tile = hash_to_tile("node", "n_tiles")
    last = F.col("n_tiles") - 1
    return assignments.withColumns(
        {"root": F.col("node"), "tile": tile, "first": F.lit(0), "last": last}
    )


def assign_tiles_with_centre(assignments: DataFrame) -> DataFrame:
    """Assign tiles for within-tile comparison only, replicating the cell's centre to each tile."""
    all_tiles = F.sequence(F.lit(0), F.col("n_tiles") - 1)
    own_tile = F.array(hash_to_tile("node", "n_tiles"))
    tiled = assignments.withColumn(
        "tile", F.explode(F.when(assignments.is_centre, all_tiles).otherwise(own_tile))
    )
    return tiled.withColumns(
        {"root": F.col("node"), "first": tiled.tile, "last": tiled.tile}
    )


def assign_unresolved_tile_pairs(
    assignments: DataFrame, texts_per_tile: int
) -> DataFrame:
    """Assign tiles to compare texts outside a cell's largest component with the whole cell."""
    texts_per_tile *= PAIRED_TILE_FACTOR
    components = assignments.groupBy("cell", "root").agg(
        F.sum("room").alias("room"), F.count("*").alias("n")
    )
    largest = F.max(F.struct("room", "root", "n"))
    outside_totals = F.sum("room") - largest.room, F.sum("n") - largest.n
    cells = components.groupBy("cell").agg(
        largest.root.alias("largest"),
        _tile_count(largest.room, largest.n, texts_per_tile).alias("n_inside"),
        _tile_count(*outside_totals, texts_per_tile).alias("n_outside"),
    )
    is_inside = F.col("root") == F.col("largest")
    n_outside = F.col("n_outside")
    inside_tile = n_outside + hash_to_tile("node", "n_inside")
    return salted_join(
        assignments, cells.filter(n_outside > 0), "cell", ["node"], "inner"
    ).withColumns(
        {
            "tile": F.when(is_inside, inside_tile).otherwise(
                hash_to_tile("node", n_outside)
            ),
            "first": F.lit(0),
            "last": n_outside + F.when(is_inside, 0).otherwise(F.col("n_inside")) - 1,
        }
    )


def _tile_count(size_units: Column, n_texts: Column, texts_per_tile: int) -> Column:
    return F.least(F.ceil(size_units / texts_per_tile), n_texts)


def _split_cells_by_size_band(
    members: DataFrame, similarity: Similarity, texts_per_tile: int
) -> DataFrame:
    """Map each (cell, size class) band to its final cell, dropping cells with no possible match."""
    size = F.col("n_shingles")
    bands = members.groupBy("band").agg(
        F.count("*").alias("n"),
        F.sum("room").alias("room"),
        F.min(size).alias("smallest"),
        # In any match, the smaller text's overlap bound also allows a match at its own size.
        F.bool_or(similarity.is_met(F.col("reach"), size, size)).alias("has_smaller"),
        F.max(F.struct("shared_part", "node")).alias("centre"),
        F.bit_xor(F.xxhash64("node")).alias("membership"),
    )
    size_window = Window.partitionBy("cell").orderBy("size_class")
    run_id = F.col("size_class") - F.row_number().over(size_window)
    runs = bands.select("*", "band.*").withColumn("run", run_id)
    run_window = Window.partitionBy("cell", "run")
    n_others = F.sum("n").over(run_window) - 1
    cells = runs.select(
        "band",
        F.bit_xor("membership").over(run_window).alias("cell"),
        F.min("smallest").over(size_window.rangeBetween(-1, 0)).alias("smallest"),
        F.max("centre").over(run_window).node.alias("centre"),
        _tile_count(F.sum("room").over(run_window), n_others, texts_per_tile).alias(
            "n_tiles"
        ),
        F.bool_or("has_smaller").over(run_window).alias("has_smaller"),
    )
    return cells.filter("has_smaller AND n_tiles > 0")
