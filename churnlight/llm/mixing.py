"""Mix sources to target weights, where a document may belong to several sources.

Documents are pooled by source set, and a minimum-cost flow (see ``flow``) determines how many
tokens each pool contributes to each source. A pool's documents are ordered on a ring by a seeded
hash, and its sources get consecutive segments of that ring, wrapping around as often as needed.
A plan stores only the hashes at segment boundaries, so applying it shuffles no documents.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnlight.errors import ConfigError
from churnlight.llm.columns import unique_column_name
from churnlight.llm.flow import (
    SourceSet,
    Source,
    compute_capped_targets,
    solve_min_cost_flow,
    source_order,
)
from churnlight.llm.keyed import hash_prefix_bits
from churnlight.operators.ordered import (
    SLICE,
    RunningAggregate,
    with_running_aggregates,
)
from churnlight.sources.scratch import Workspace
from churnlight.sources.small import create_local_dataframe, collect_if_at_most

Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

SAMPLING_HASH_BITS = 62
MAX_SOURCE_SETS = 100_000
# Limits on the documents used to fit boundaries: on each side of one, and across all of them.
BORDER_REACH, TOTAL_REACH = 32, 250_000
BOUNDARY_SCHEMA = "struct<below long, also array<long>>"
SEGMENT_SCHEMA = (
    f"struct<source string, laps int, first {BOUNDARY_SCHEMA}, end {BOUNDARY_SCHEMA}>"
)


class RingBoundary(NamedTuple):
    """A boundary on a hash ring. Hashes less than ``below`` or listed in ``also`` precede it."""

    below: int = 0
    also: tuple[int, ...] = ()


def sampling_hash(seed: int = 0) -> Column:
    """Return a document's ring position: a hash of the seed, its ``doc_id`` and its ``text``."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - SAMPLING_HASH_BITS
    )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. Its size scales with sources and source sets, not documents."""

    source_sizes: dict[Source, int]
    targets: dict[Source, float]
    flows: dict[tuple[SourceSet, Source], int]
    stretches: dict[SourceSet, list[tuple[Source, int, RingBoundary, RingBoundary]]]

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return each ``source`` with its ``source_size``, ``target`` and ``routed`` token count."""
        routed = Counter()
        for (_, source), tokens in self.flows.items():
            routed[source] += tokens
        sizes = self.source_sizes.items()
        rows = [
            (source, size, self.targets[source], routed[source])
            for source, size in sizes
        ]
        schema = "source string, source_size long, target double, routed long"
        return F.broadcast(create_local_dataframe(spark, rows, schema))

    def with_uses(
        self, docs: DataFrame, sources: Column, doc_hash: Column
    ) -> DataFrame:
        """Add ``taken_for``, an array with one source name for each time the document is sampled."""
        source_set_col = unique_column_name(docs, "_pattern")
        segments_col = unique_column_name(docs, "_stretches")
        schema = (
            f"{source_set_col} array<string>, {segments_col} array<{SEGMENT_SCHEMA}>"
        )
        segment_lookup = F.broadcast(
            create_local_dataframe(docs.sparkSession, self.stretches.items(), schema)
        )
        hash_col = unique_column_name(docs, "_draw")

        def is_before(boundary: Column) -> Column:
            is_listed = F.array_contains(boundary.also, F.col(hash_col))
            return ((F.col(hash_col) < boundary.below) | is_listed).cast("int")

        def repeat_source(segment: Column) -> Column:
            n_samples = segment.laps + is_before(segment.end) - is_before(segment.first)
            return F.array_repeat(segment.source, n_samples)

        hashed = docs.withColumn(hash_col, doc_hash)
        joined = hashed.join(
            segment_lookup, _source_set(sources) == F.col(source_set_col), "left"
        )
        taken_for = F.coalesce(
            F.flatten(F.transform(segments_col, repeat_source)), F.array()
        )
        return joined.withColumn("taken_for", taken_for).drop(
            source_set_col, segments_col, hash_col
        )

    def apply(self, docs: DataFrame, sources: Column, doc_hash: Column) -> DataFrame:
        """Return the mix: each document with all its columns, once for each time it is sampled."""
        packed = docs.select(
            F.struct("*").alias("row"), sources.alias("of"), doc_hash.alias("draw")
        )
        annotated = self.with_uses(packed, F.col("of"), F.col("draw"))
        return annotated.select("row", F.explode("taken_for")).select("row.*")


def plan_mix(
    docs: DataFrame,
    sources: Column,
    size: Column,
    doc_hash: Column,
    weights: Weights,
    budget_share: float = 1.0,
    max_passes: int = 3,
    max_patterns: int = MAX_SOURCE_SETS,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the total ``size``, split across sources by weight.

    ``sources`` is an array of names; null is a valid name, and a document with a null or empty
    array is never sampled. ``weights`` may be a function of the sorted names. A source without a
    weight gets no tokens. No document is sampled more than ``max_passes`` times, so each target is
    capped at that multiple of its source's size and the excess is redistributed. Overlapping
    sources may still need more tokens than their shared documents contain; ``MixPlan.summary``
    shows what was routed.

    Documents are never split, so a flow is met as closely as their sizes allow. Rows with the same
    ``doc_hash`` (see ``sampling_hash``), such as duplicates, count as one document and are sampled
    together. A null or negative size counts as 0. Empty input yields an empty plan. The plan is
    broadcast, so more than ``max_patterns`` source sets raise a ``ConfigError``.
    """
    if max_passes < 1 or not 0 <= budget_share < math.inf:
        raise ConfigError(
            "max_passes must be at least 1, and budget_share finite and not negative"
        )
    size = F.greatest(size.cast("long"), F.lit(0))
    doc_sizes = docs.select(
        _source_set(sources).alias("pattern"),
        size.alias("size"),
        doc_hash.alias("draw"),
    )
    with Workspace(docs.sparkSession) as workspace:
        ring = workspace.store(
            doc_sizes.groupBy("pattern", "draw").agg(F.sum("size").alias("size"))
        )
        totals = collect_if_at_most(
            ring.groupBy("pattern").agg(F.sum("size")), max_patterns
        )
        if totals is None:
            raise ConfigError(
                f"The documents have more than {max_patterns} patterns of sources"
            )
        pool_sizes = {tuple(source_set): total for source_set, total in totals}
        source_sizes = _source_sizes(pool_sizes)
        weights = weights(list(source_sizes)) if callable(weights) else weights
        if not all(0 <= weight < math.inf for weight in weights.values()):
            raise ConfigError("Weights must be finite and not negative")
        limits = {source: max_passes * total for source, total in source_sizes.items()}
        targets = compute_capped_targets(
            weights, limits, round(budget_share * sum(pool_sizes.values()))
        )
        quotas = {source: round(target) for source, target in targets.items()}
        flows = solve_min_cost_flow(pool_sizes, quotas, max_passes)
        targets = {source: float(target) for source, target in targets.items()}
        return MixPlan(
            source_sizes,
            targets,
            flows,
            _allocate_ring_segments(ring, pool_sizes, flows),
        )


def _source_set(sources: Column) -> Column:
    names = F.coalesce(sources.cast("array<string>"), F.array())
    return F.sort_array(F.array_distinct(names))


def _source_sizes(pool_sizes: Mapping[SourceSet, int]) -> dict[Source, int]:
    sizes = Counter()
    for source_set, total in pool_sizes.items():
        sizes.update(dict.fromkeys(source_set, total))
    return {source: sizes[source] for source in sorted(sizes, key=source_order)}


def _allocate_ring_segments(
    ring: DataFrame, pool_sizes: Mapping[SourceSet, int], flows: Mapping
) -> dict:
    """Convert each pool's outgoing flows into consecutive segments of its ring."""
    allocated, ends = Counter(), {}
    for (source_set, source), tokens in flows.items():
        allocated[source_set] += tokens
        ends[source_set, source] = divmod(allocated[source_set], pool_sizes[source_set])
    boundaries = _find_ring_boundaries(
        ring, {(source_set, offset) for (source_set, _), (_, offset) in ends.items()}
    )

    segments, previous_ends = {}, {}
    for (source_set, source), (end_pass, offset) in ends.items():
        start_pass, start = previous_ends.get(source_set, (0, RingBoundary()))
        end = boundaries.get((source_set, offset), RingBoundary())
        segments.setdefault(source_set, []).append(
            (source, end_pass - start_pass, start, end)
        )
        previous_ends[source_set] = end_pass, end
    return segments


def _find_ring_boundaries(
    ring: DataFrame, offsets: set[tuple[SourceSet, int]]
) -> dict[tuple, RingBoundary]:
    """For each positive ring offset, find a boundary preceded by approximately that many tokens.

    A document that precedes one boundary also precedes all later ones, so segments never overlap.
    """
    boundaries, included_docs = {}, defaultdict(dict)
    for (source_set, offset), rows in groupby(
        _collect_boundary_docs(ring, offsets), lambda row: row[:2]
    ):
        first, *rest = rows
        source_set = tuple(source_set)
        carryover = {
            doc_hash: size
            for doc_hash, size in included_docs[source_set].items()
            if doc_hash >= first.draw
        }
        candidates = {
            row.draw: row.size for row in (first, *rest) if row.draw not in carryover
        }
        included_docs[source_set] = carryover | _fill_gap(
            candidates, offset - first.start - sum(carryover.values())
        )
        boundaries[source_set, offset] = RingBoundary(
            first.draw, tuple(included_docs[source_set])
        )
    return boundaries


def _collect_boundary_docs(
    ring: DataFrame, offsets: set[tuple[SourceSet, int]]
) -> list[Row]:
    """Collect documents near each offset with their ``start``, sorted by source set, offset and hash."""
    sliced = ring.withColumn(
        SLICE, F.shiftright("draw", SAMPLING_HASH_BITS - hash_prefix_bits(ring))
    )
    doc_positions = with_running_aggregates(
        sliced.filter("size > 0"),
        ["pattern"],
        "draw",
        start=RunningAggregate(F.sum, F.col("size"), "before"),
        place=RunningAggregate(F.sum, F.lit(1).cast("long"), "before"),
    ).fillna(0, ["start", "place"])
    target_offsets = create_local_dataframe(
        ring.sparkSession, offsets, "pattern array<string>, offset long"
    )
    boundary_docs = doc_positions.join(F.broadcast(target_offsets), "pattern").filter(
        "offset - start BETWEEN 1 AND size"
    )
    centres = F.broadcast(
        boundary_docs.selectExpr("pattern", "offset", "place AS centre")
    )
    radius = min(BORDER_REACH, TOTAL_REACH // max(1, len(offsets)))
    nearby_docs = doc_positions.join(centres, "pattern").filter(
        f"abs(place - centre) <= {radius}"
    )
    sort_cols = ["pattern", "offset", "draw"]
    return nearby_docs.select(*sort_cols, "start", "size").orderBy(*sort_cols).collect()


def _fill_gap(sizes: dict[int, int], gap: int) -> dict[int, int]:
    """Greedily select about ``gap`` tokens, in ring order or largest first, whichever is closer."""

    def select_greedily(order: list[int]) -> dict[int, int]:
        selected, remaining = {}, gap
        for doc_hash in order:
            if sizes[doc_hash] <= remaining:
                selected[doc_hash], remaining = (
                    sizes[doc_hash],
                    remaining - sizes[doc_hash],
                )
        smallest = min(
            (doc_hash for doc_hash in order if doc_hash not in selected),
            key=sizes.get,
            default=None,
        )
        if smallest is not None and sizes[smallest] < 2 * remaining:
            selected[smallest] = sizes[smallest]
        return selected

    selections = map(
        select_greedily, [list(sizes), sorted(sizes, key=sizes.get, reverse=True)]
    )
    return min(selections, key=lambda selected: abs(gap - sum(selected.values())))
