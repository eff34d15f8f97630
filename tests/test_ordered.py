"""Tests for range-bucketed running aggregates against an unbucketed Python reference."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from churnlight.operators.ordered import (
    SLICE,
    RunningAggregate,
    compute_exact_quantiles,
    with_row_number,
    with_running_aggregates,
    with_range_buckets,
)
from tests.support import assert_same_rows


def test_running_aggregates_span_bucket_boundaries(table, tiny_slices):
    rng = random.Random(1)
    groups = ["large"] * 120 + ["small"] * 3 + [None] * 20 + ["single"]
    rows = [(group, rng.lognormvariate(0, 5), rng.randint(-5, 9)) for group in groups]
    expected = []
    for group, sort_key, n in rows:
        preceding = [value for g, x, value in rows if g == group and x < sort_key]
        following = [value for g, x, value in rows if g == group and x > sort_key]
        aggregates = (
            sum(preceding) if preceding else None,
            min(following, default=None),
            sum(preceding + following) + n,
        )
        expected.append((group, sort_key, n, *aggregates))
    result_df = with_running_aggregates(
        with_range_buckets(table("g string, at double, n bigint", rows), "at"),
        ["g"],
        "at",
        sum_before=RunningAggregate(F.sum, F.col("n"), "before"),
        min_after=RunningAggregate(F.min, F.col("n"), "after"),
        total=RunningAggregate(F.sum, F.col("n"), "all"),
    )
    assert_same_rows(result_df, expected)


def test_row_number_orders_strings_by_code_point(table, tiny_slices):
    words = [
        a + b
        for a in ["", "a", "B", "é", "é", "￦", "😀"]
        for b in ["", " ", "x", "y"]
    ]
    numbered_df = with_row_number(
        with_range_buckets(table("w string", zip(words)), "w"), [], "w", "place"
    )
    assert_same_rows(
        numbered_df, [(word, i, len(words)) for i, word in enumerate(sorted(words))]
    )


def test_range_buckets_are_balanced_for_skewed_values(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 10 = 0, id * 1e9, 0.5 + id * 1e-12) AS x"
    )
    bucket_sizes = [
        row[1] for row in with_range_buckets(df, "x").groupBy(SLICE).count().collect()
    ]
    assert len(bucket_sizes) >= 4
    assert max(bucket_sizes) < 4 * 60_000 / len(bucket_sizes)


def test_quantiles_match_numpy_interpolation(table, tiny_slices):
    rng = random.Random(2)
    samples = {
        "tied": [float(rng.randint(0, 40)) for _ in range(501)],
        "one": [3.0],
        "two": [-1.0, 5.0],
    }
    counts = [
        (g, value, n) for g in samples for value, n in Counter(samples[g]).items()
    ]
    probabilities = {"a": 0.0, "b": 0.05, "c": 0.333, "d": 0.5, "e": 1.0}
    counts_df = table("g string, x double, n_rows bigint", counts)
    expected = [
        (g, *np.quantile(samples[g], list(probabilities.values())).tolist())
        for g in samples
    ]
    assert_same_rows(
        compute_exact_quantiles(counts_df, ["g"], "x", **probabilities), expected
    )
