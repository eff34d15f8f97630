"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups of rows are assigned, largest first, to the least loaded shard. Groups of equal size are
interchangeable, so the scheduler streams over a size histogram instead of individual groups and
computes how many groups of each size a shard receives. The resulting loads are identical to
scheduling groups one at a time. For a total size T there are at most sqrt(2 T) distinct sizes.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlight.errors import ConfigError
from churnlight.llm.columns import digest
from churnlight.llm.keyed import salted_join, salt
from churnlight.operators.ordered import (
    SLICE,
    RunningAggregate,
    with_running_aggregates,
)
from churnlight.sources.scratch import Workspace, materialize

SIZES_PER_BATCH = 1_000


class ShardLoadHeap:
    """Min-heap of shards ordered by load, with ties broken by lowest shard number."""

    def __init__(self, n_shards: int):
        self._heap = [(0, shard) for shard in range(n_shards)]
        self._heaviest = 0

    def place(self, size: int, n_groups: int) -> Counter[int]:
        """Schedule groups of equal size and return the number assigned to each shard."""
        counts, n_shards = Counter(), len(self._heap)
        while n_groups:
            load, shard = self._heap[0]
            if n_groups >= n_shards and (load + size > self._heaviest or size == 0):
                # Once all loads differ by less than one group, assignment is round-robin.
                n_rounds, n_groups = divmod(n_groups, n_shards)
                self._heap = [
                    (load + n_rounds * size, shard) for load, shard in self._heap
                ]
                self._heaviest += n_rounds * size
                counts.update(dict.fromkeys(range(n_shards), n_rounds))
            else:
                heapq.heapreplace(self._heap, (load + size, shard))
                self._heaviest = max(self._heaviest, load + size)
                counts[shard] += 1
                n_groups -= 1
        return counts


def assign_shards(
    docs: DataFrame, n_shards: int, group_key: Column, size: Column
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the row's consecutive index within its shard.

    Rows with the same ``group_key``, including null, share a shard. The maximum shard load is at
    most 4/3 of the optimum. A null or negative ``size`` counts as 0. Equal-sized groups and slots
    are ordered by hashes of the group key and ``doc_id``, so results are deterministic and each
    shard is read in pseudorandom order. Duplicate rows get distinct slots. Empty input returns no
    rows. All input columns are shuffled, so pass only those you need.
    """
    if n_shards < 1:
        raise ConfigError("n_shards must be at least 1")
    rows = docs.select(
        F.struct("*").alias("row"),
        digest(F.to_json(F.array(group_key))).alias("group"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    )
    # A run holds rows with the same sort key within a single partition, which bounds its size.
    sort_key = F.struct(F.xxhash64("row.doc_id", "group"), "row.doc_id").alias("order")
    rows = rows.withColumn("run", F.struct(sort_key, F.spark_partition_id()))
    with Workspace(docs.sparkSession) as workspace:
        rows = workspace.store(rows)
        groups = workspace.store(rows.groupBy("group").agg(F.sum("size").alias("size")))
        assigned = materialize(
            salted_join(
                rows, _assign_groups_to_shards(groups, n_shards), "group", ["run"]
            )
        )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return _with_slots(assigned).select(row.alias("row")).select("row.*")


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned by shard, sorted by slot."""
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _assign_groups_to_shards(groups: DataFrame, n_shards: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    histogram = (
        groups.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
    )
    quotas = histogram.mapInArrow(
        partial(_compute_shard_quotas, n_shards),
        "size long, shards array<int>, ends array<long>",
    )
    salted = groups.withColumn(SLICE, salt(groups, "group")).withColumn(
        "salt", F.col(SLICE)
    )
    salted_quotas = salted.select("size", "salt").distinct().join(quotas, "size")
    ranked = _with_running_offset(salted, "size", "group", F.lit(1)).join(
        salted_quotas, ["size", "salt"]
    )
    quota_index = F.size(F.filter("ends", lambda end: end <= F.col("place")))
    return ranked.select("group", F.get("shards", quota_index).alias("shard"))


def _compute_shard_quotas(
    n_shards: int, histogram: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the target shards and their cumulative group counts for each group size."""
    loads = ShardLoadHeap(n_shards)
    for batch in histogram:
        for start in range(0, len(batch), SIZES_PER_BATCH):
            chunk = batch.slice(start, SIZES_PER_BATCH)
            quotas = list(
                map(loads.place, chunk["size"].to_pylist(), chunk["count"].to_pylist())
            )
            shards = pa.array([list(quota) for quota in quotas], pa.list_(pa.int32()))
            ends = pa.array([list(accumulate(quota.values())) for quota in quotas])
            yield pa.record_batch(
                {"size": chunk["size"], "shards": shards, "ends": ends}
            )


def _with_slots(assigned: DataFrame) -> DataFrame:
    """Add ``slot`` using per-run offsets, which avoids skew from heavily duplicated rows."""
    run_keys = ["shard", "run"]
    runs = (
        assigned.groupBy(*run_keys)
        .count()
        .withColumn(SLICE, salt(assigned, "run.order"))
    )
    offsets = _with_running_offset(runs, *run_keys, F.col("count")).select(
        *run_keys, "place"
    )
    index_in_run = (
        F.row_number().over(Window.partitionBy(*run_keys).orderBy("size")) - 1
    )
    return assigned.join(offsets, run_keys).withColumn(
        "slot", F.col("place") + index_in_run
    )


def _with_running_offset(
    df: DataFrame, partition_by: str, order_by: str, size: Column
) -> DataFrame:
    prefix_sum = RunningAggregate(F.sum, size.cast("long"), "before")
    return with_running_aggregates(
        df, [partition_by], order_by, place=prefix_sum
    ).fillna(0, "place")
