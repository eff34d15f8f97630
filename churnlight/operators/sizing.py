"""DataFrame size estimates for broadcast and repartitioning decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from churnlight.functions.expressions import column
from churnlight.session import get_task_slots

BROADCAST_FILE_BYTES = 10 << 20
BROADCAST_ROWS = 250_000
BROADCAST_CELLS = 6_000_000
BROADCAST_TEXT_BYTES = 32 << 20
WORTH_SPREADING_BYTES = 256 << 10
SPLIT_BYTES = 4 << 20
ROW_GROUP_BYTES = 64 << 20
TASK_BYTES = 128 << 20


def is_estimated_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would broadcast ``df`` based on file size. Triggers no Spark job."""
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimate) <= BROADCAST_FILE_BYTES


def broadcast_size_check(df: DataFrame) -> Column:
    """Return an aggregate expression that checks whether ``df`` is small enough to broadcast.

    The cell and decoded byte limits bound memory use, and the row limit bounds join fan-out.
    """
    n_bytes = F.lit(0).cast("long")
    for field in df.schema:
        value = column(field.name)
        if isinstance(field.dataType, ArrayType | MapType | StructType):
            value = F.to_json(value)
        elif not isinstance(field.dataType, StringType | BinaryType):
            continue
        n_bytes += F.coalesce(F.sum(F.octet_length(value)), F.lit(0))
    max_rows = min(BROADCAST_ROWS, BROADCAST_CELLS // len(df.columns))
    return (F.count("*") <= max_rows) & (n_bytes <= BROADCAST_TEXT_BYTES)


def is_broadcastable(df: DataFrame) -> bool:
    """Scan ``df`` to check whether it is small enough to broadcast.

    File size can mislead, as duplicate rows and repeated long strings compress to a tiny file.
    """
    return df.agg(broadcast_size_check(df)).first()[0]


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the input files of ``df``. Triggers no Spark job."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def estimate_scan_tasks(df: DataFrame) -> int:
    """Estimate how many tasks scan the input of ``df`` at Spark's default partition size."""
    return 1 + estimate_input_bytes(df) // TASK_BYTES


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a moderately sized table across all cores before expensive per-row work.

    A compact file with few row groups keeps only a few tasks busy. Large tables and joins are
    already parallel and are returned unchanged.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    if df.isStreaming or leaves.size() > 1:
        return df
    slots = get_task_slots(df.sparkSession)
    input_bytes = int(leaves.head().stats().sizeInBytes())
    if not WORTH_SPREADING_BYTES < input_bytes < slots * ROW_GROUP_BYTES:
        return df
    if input_bytes < SPLIT_BYTES * slots / 2:
        parallelism = len(df.inputFiles())
    else:
        parallelism = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(slots) if parallelism < slots / 2 else df
