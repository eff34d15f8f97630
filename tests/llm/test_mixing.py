"""Test targets and flows against hand-computed and brute-force results, and mixes against both."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from churnlight.errors import ConfigError
from churnlight.llm.columns import word_count
from churnlight.llm.flow import (
    STEPS_PER_PASS,
    compute_capped_targets,
    solve_min_cost_flow,
)
from churnlight.llm.mixing import plan_mix, sampling_hash
from tests.llm.support import clashing_columns_preserved, with_clashing_columns
from tests.support import get_executed_plan, to_sorted_rows

SCHEMA = "doc_id long, text string, sources array<string>"


def run_mix(docs, weights, seed=0, **settings):
    mix_cols = F.col("sources"), sampling_hash(seed)
    plan = plan_mix(docs, mix_cols[0], word_count(), mix_cols[1], weights, **settings)
    return plan, plan.with_uses(docs, *mix_cols), plan.apply(docs, *mix_cols)


def test_excess_over_source_cap_is_redistributed():
    weights = {"a": 5, "b": 2, "c": 1, None: 2}
    caps = {"a": 10, "b": 30, "c": 99, None: 99, "d": 9}
    assert compute_capped_targets(weights, caps, 100) == {
        "a": 10,
        "b": 30,
        "c": 20,
        None: 40,
        "d": 0,
    }
    assert compute_capped_targets(weights, caps, 1_000) == caps | {"d": 0}


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    patterns = [rng.choice([("a",), ("b",), ("c",)]), ("a", "b"), ("b", "c")]
    pools = {pattern: STEPS_PER_PASS * rng.randint(1, 2) for pattern in patterns}
    quotas = {source: rng.randint(0, 7) for source in "abc"}
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flow(arc_flows):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), n in zip(arcs, arc_flows):
            outflow[pattern] += n
            inflow[source] += n
        costs = [
            n * STEPS_PER_PASS // pools[pool]
            for pool in pools
            for n in range(outflow[pool])
        ]
        return (
            outflow <= Counter(pools) and inflow <= Counter(quotas),
            sum(arc_flows),
            -sum(costs),
        )

    flows = solve_min_cost_flow(pools, quotas, max_passes=1)
    candidate_flows = product(*[range(quotas[source] + 1) for _, source in arcs])
    assert score_flow([flows.get(arc, 0) for arc in arcs]) == max(
        map(score_flow, candidate_flows)
    )


def test_flow_over_thousands_of_patterns_fills_quotas_from_cheapest_pools():
    rng = random.Random(0)
    sources = [f"source {n}" for n in range(30)]
    patterns = {
        tuple(sorted(rng.sample(sources, rng.randint(1, 5)))) for _ in range(9_000)
    }
    pools = {
        pattern: STEPS_PER_PASS * rng.randint(1, 50) for pattern in sorted(patterns)
    }
    quotas = {
        source: sum(pools.values()) // (4 + 3 * i) for i, source in enumerate(sources)
    }
    flows = solve_min_cost_flow(pools, quotas, max_passes=3)
    outflow = Counter()
    inflow = Counter()
    for (pattern, source), tokens in flows.items():
        outflow[pattern] += tokens
        inflow[source] += tokens
    assert inflow == quotas and min(flows.values()) > 0

    def get_marginal_cost(pattern, token_index):
        return token_index * STEPS_PER_PASS // pools[pattern]

    for source in sources:
        max_used_cost = max(
            get_marginal_cost(pool, outflow[pool] - 1)
            for pool, dst in flows
            if dst == source
        )
        assert max_used_cost <= min(
            get_marginal_cost(pool, outflow[pool]) for pool in pools if source in pool
        )


def test_overlapping_sources_reach_their_targets(table):
    rng = random.Random(0)
    patterns = [["web"]] * 6 + [
        ["web", "news"],
        ["news", "web"],
        ["law", "news", "law"],
        [None],
    ]
    rows = [
        (doc_id, "word " * rng.randint(0, 20), rng.choice(patterns))
        for doc_id in range(2_000)
    ]
    weights = {"web": 2, "news": 3, "law": 4, None: 1}
    plan, assigned_df, mixed_df = run_mix(table(SCHEMA, rows), weights)

    words_by_source = Counter()
    copies_by_doc = Counter()
    for row in assigned_df.collect():
        assert len(row.taken_for) <= 3 and set(row.taken_for) <= set(row.sources)
        copies_by_doc[row.doc_id] = len(row.taken_for)
        for source in row.taken_for:
            words_by_source[source] += len(row.text.split())
    assert plan.targets["law"] == 3 * plan.source_sizes["law"]
    assert sum(plan.targets.values()) == pytest.approx(
        sum(len(row[1].split()) for row in rows)
    )
    assert all(
        abs(words_by_source[source] - target) <= 2
        for source, target in plan.targets.items()
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == copies_by_doc
    assert "hashpartitioning" not in get_executed_plan(mixed_df)

    assert to_sorted_rows(
        run_mix(table(SCHEMA, rows[::-1]).repartition(5), weights)[2]
    ) == to_sorted_rows(mixed_df)
    assert to_sorted_rows(
        run_mix(table(SCHEMA, rows), weights, seed=1)[2]
    ) != to_sorted_rows(mixed_df)


def test_many_sources_share_one_small_pool_without_overlap(table):
    sources = list("abcdefg")
    docs = table(SCHEMA, [(i, "word " * (1 + i * i % 23), sources) for i in range(30)])
    plan, assigned_df, _ = run_mix(docs, dict.fromkeys(sources, 1), budget_share=2)
    rows = assigned_df.collect()
    assert {len(row.taken_for) for row in rows} == {2}
    for source, target in plan.targets.items():
        sampled_words = sum(
            len(row.text.split()) * row.taken_for.count(source) for row in rows
        )
        assert sampled_words == pytest.approx(target, abs=10)


def test_handles_edge_case_rows(spark, table):
    rows = [
        (1, "a b", ["x"]),
        (1, "a b", ["x"]),
        (None, "c " * 50_000, ["x"]),
        (2, None, ["x"]),
    ]
    excluded_rows = [
        (3, "", ["empty"]),
        (4, "d", None),
        (5, "e", []),
        (6, "f", ["unweighted"]),
    ]
    docs = with_clashing_columns(table(SCHEMA, rows + excluded_rows))
    plan, assigned_df, mixed_df = run_mix(
        docs, {"x": 1, "empty": 1}, budget_share=5, max_passes=2
    )
    assert to_sorted_rows(
        mixed_df.select("doc_id", "text", "sources")
    ) == to_sorted_rows(rows * 2)
    assert mixed_df.columns == docs.columns and clashing_columns_preserved(assigned_df)
    expected_summary = [
        ("empty", 0, 0, 0),
        ("unweighted", 1, 0, 0),
        ("x", 50_004, 100_008, 100_008),
    ]
    assert to_sorted_rows(plan.summary(spark)) == expected_summary


def test_handles_empty_table_and_rejects_invalid_settings(table):
    assert run_mix(table(SCHEMA, []), {"x": 1})[2].collect() == []
    docs = table(SCHEMA, [(1, "a", ["x"]), (2, "b", ["y"])])
    for weights, settings in [
        ({"x": -1}, {}),
        ({}, {"max_passes": 0}),
        ({}, {"max_patterns": 1}),
    ]:
        with pytest.raises(ConfigError):
            run_mix(docs, weights, **settings)
