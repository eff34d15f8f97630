"""Test shard assignment against a sequential longest-processing-time (LPT) schedule."""

import heapq
import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnlight.errors import ConfigError
from churnlight.llm.columns import byte_count
from churnlight.llm.sharding import ShardLoadHeap, assign_shards, write_shards
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    with_clashing_columns,
)
from tests.support import to_sorted_rows


def compute_greedy_shard_loads(sizes, n_shards: int) -> list[int]:
    heap = [(0, shard) for shard in range(n_shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return [load for load, _ in sorted(heap, key=lambda entry: entry[1])]


def assign_shards_by_text(docs, n_shards: int):
    return assign_shards(docs, n_shards, F.col("text"), byte_count() + 16)


@given(st.dictionaries(st.integers(0, 300), st.integers(1, 60)), st.integers(1, 9))
def test_histogram_assignment_matches_sequential_lpt_loads(histogram, n_shards):
    heap = ShardLoadHeap(n_shards)
    loads = [0] * n_shards
    for size in sorted(histogram, reverse=True):
        groups_per_shard = heap.place(size, histogram[size])
        assert groups_per_shard.total() == histogram[size]
        for shard, n_groups in groups_per_shard.items():
            loads[shard] += size * n_groups
    assert loads == compute_greedy_shard_loads(Counter(histogram).elements(), n_shards)


def test_groups_are_colocated_and_slots_are_contiguous(table):
    rng = random.Random(0)
    texts = (
        [f"{n:03d}" * rng.randint(1, 40) for n in range(400)]
        + ["hot"] * 200
        + EDGE_CASE_TEXTS * 2
    )
    rows = [*enumerate(texts), (None, "hot"), (None, None), (0, texts[0])]
    sharded_df = assign_shards_by_text(table(DOCS_SCHEMA, rows), 7)
    result = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)

    group_sizes = Counter()
    loads = [0] * 7
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in result:
        size = len((row.text or "").encode()) + 16
        group_sizes[row.text] += size
        loads[row.shard] += size
        shards_by_text[row.text].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert loads == compute_greedy_shard_loads(group_sizes.values(), 7)
    assert {len(shards) for shards in shards_by_text.values()} == {1}
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert to_sorted_rows(
        assign_shards_by_text(table(DOCS_SCHEMA, rows[::-1]).repartition(5), 7)
    ) == to_sorted_rows(sharded_df)


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark, session_settings):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = spark.range(0, 1_600, 1, 16).selectExpr("7L AS doc_id", "'again' AS text")
    slots, partition_ids = zip(
        *assign_shards_by_text(docs, 3).select("slot", F.spark_partition_id()).collect()
    )
    assert (
        sorted(slots) == list(range(1_600))
        and max(Counter(partition_ids).values()) < 800
    )


def test_preserves_other_columns_and_treats_null_size_as_zero(table):
    docs = with_clashing_columns(table(DOCS_SCHEMA, [(1, "a"), (2, None)])).withColumn(
        "shard", F.lit("x")
    )
    sharded_df = assign_shards(docs, 2, F.col("doc_id"), F.length("text"))
    assert clashing_columns_preserved(sharded_df)
    assert to_sorted_rows(sharded_df.select("doc_id", "shard", "slot")) == [
        (1, 0, 0),
        (2, 1, 0),
    ]


def test_shards_are_written_in_slot_order(table, tmp_path):
    write_shards(
        assign_shards_by_text(table(DOCS_SCHEMA, [(n, str(n)) for n in range(90)]), 3),
        str(tmp_path / "out"),
    )
    for shard in range(3):
        part_files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for path in part_files for slot in pd.read_parquet(path).slot
        ] == list(range(30))


def test_accepts_empty_table_and_rejects_zero_shards(table):
    assert assign_shards_by_text(table(DOCS_SCHEMA, []), 3).collect() == []
    with pytest.raises(ConfigError):
        assign_shards_by_text(table(DOCS_SCHEMA, []), 0)
