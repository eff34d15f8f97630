"""Byte-for-byte copies of files and folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from functools import partial
from posixpath import dirname

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from churnlight.session import run_concurrently, get_shuffle_partitions
from churnlight.sources.files import HadoopFileSystem, arrow_location
from churnlight.sources.small import create_local_dataframe

WORTH_A_JOB_BYTES = 64 << 20


def copy_all(spark: SparkSession, sources: Mapping[str, str]) -> None:
    """Copy files and folders, preserving file names.

    ``sources`` maps each target path, which must not exist yet, to its source path. Executors
    stream all files in a single Spark job. If the total size is too small to justify a job, or
    PyArrow cannot open a file system, the driver copies them through Hadoop with the same result.
    """
    files = HadoopFileSystem(spark)
    pairs = [
        (files.qualified(src), files.qualified(dst)) for dst, src in sources.items()
    ]
    n_bytes = sum(
        run_concurrently(spark, [partial(files.size, src) for src, _ in pairs])
    )
    if n_bytes <= WORTH_A_JOB_BYTES or not all(
        _can_open(path) for pair in pairs for path in pair
    ):
        run_concurrently(spark, [partial(files.copy, *pair) for pair in pairs])
        return
    schema = "source string, target string"
    paths_df = create_local_dataframe(spark, pairs, schema).mapInArrow(
        _list_files, schema
    )
    copied_df = paths_df.repartition(
        get_shuffle_partitions(spark), "target"
    ).mapInArrow(_copy_files, schema)
    copied_df.write.format("noop").mode("append").save()


def _can_open(path: str) -> bool:
    try:
        arrow_location(path)
    except (pa.ArrowException, OSError):
        return False
    return True


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_pylist():
            src_fs, path = arrow_location(pair["source"])
            file_infos = [src_fs.get_file_info(path)]
            if not file_infos[0].is_file:
                file_infos = src_fs.get_file_info(fs.FileSelector(path, recursive=True))
            suffixes = [
                info.path.removeprefix(path) for info in file_infos if info.is_file
            ]
            columns = {
                name: [root + suffix for suffix in suffixes]
                for name, root in pair.items()
            }
            yield pa.record_batch(columns, batch.schema)


def _copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in batch.to_pylist():
            (src_fs, src), (dst_fs, dst) = map(arrow_location, pair.values())
            # Use a hidden temp file so a failed or duplicate task attempt leaves no partial target.
            temp_path = f"{dirname(dst)}/.attempt-{uuid.uuid4().hex}"
            dst_fs.create_dir(dirname(dst))
            fs.copy_files(src, temp_path, src_fs, dst_fs)
            dst_fs.move(temp_path, dst)
        yield batch
