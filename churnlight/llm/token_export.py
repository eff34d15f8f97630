"""Export a corpus as a token stream ordered by ``doc_id``, sharded into compressed binary files.

An export directory contains ``data/*.pfor`` (see ``token_file``) and a ``manifest.parquet`` table.
Each task attempt writes uniquely named files, and Spark commits only the successful attempt's
manifest rows. A failed or duplicate attempt can therefore only leave orphan files that are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlight.errors import ConfigError
from churnlight.llm.arrays import binary_column, iter_chunk_slices, iter_text_chunks
from churnlight.llm.columns import text_or_empty
from churnlight.llm.fragments import FragmentEncoder, WorkerSingleton
from churnlight.llm.pfor import VALUE_DTYPE
from churnlight.llm.token_file import TokenFileReader, TokenFileWriter
from churnlight.llm.vocabularies import json_encoder
from churnlight.operators.ordered import (
    SLICE,
    RunningAggregate,
    with_running_aggregates,
)
from churnlight.session import get_shuffle_partitions
from churnlight.sources.files import HadoopFileSystem, arrow_location
from churnlight.sources.tables import read_table, write_table

MANIFEST = "manifest"
MANIFEST_SCHEMA = (
    "part long, sequence long, file string, n_documents long, n_tokens long"
)
TOKENS_PER_FILE = 64 << 20
CHUNK_BYTES = 4 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    vocab_path: str | Path,
    end_id: int,
    percentile: float = 90,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize each text with a JSON vocabulary, write a new export, and return its manifest.

    ``end_id`` is appended to every document, so null or empty text produces only that token. Null
    doc IDs sort first. Rows with duplicate IDs are all written, ordered by text hash. Each block is
    packed at the bit width that fits ``percentile`` percent of its token IDs. Files roll over once
    they reach ``tokens_per_file`` tokens, but a document is never split across files. Empty input
    produces an empty manifest. Other columns are ignored. ``folder`` must be accessible to PyArrow.
    """
    if not (0 <= percentile <= 100 and 0 <= end_id <= np.iinfo(VALUE_DTYPE).max):
        raise ConfigError(
            "percentile must be 0 to 100, and end_id an unsigned 32-bit integer"
        )
    spark = docs.sparkSession
    folder = HadoopFileSystem(spark).qualified(folder)
    encoder = WorkerSingleton(spark, json_encoder, Path(vocab_path).read_bytes())
    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    # Duplicate rows are interchangeable, so they can be split across ranges by source partition.
    partitioned_df = texts.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(*sort_keys, "origin")
    sorted_df = partitioned_df.drop("origin").sortWithinPartitions(*sort_keys)
    write_partition = partial(
        _write_part, folder, encoder, end_id, percentile, tokens_per_file
    )
    # The manifest has only one small row per file, so a single partition is enough.
    manifest = sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA).repartition(1)
    return write_table(manifest, folder, MANIFEST)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` contains little-endian unsigned 32-bit
    integers that can be read with ``numpy.frombuffer``.
    """
    manifest = read_table(spark, folder, MANIFEST, MANIFEST_SCHEMA).withColumn(
        SLICE, F.col("part")
    )
    preceding_tokens = RunningAggregate(F.sum, F.col("n_tokens"), "before")
    files = with_running_aggregates(
        manifest, [], "sequence", start=preceding_tokens
    ).fillna(0, "start")
    partitioned_df = files.select("file", "start").repartition(
        get_shuffle_partitions(spark), "file"
    )
    read_partition = partial(_read_files, HadoopFileSystem(spark).qualified(folder))
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_part(
    folder: str,
    encoder: WorkerSingleton[FragmentEncoder],
    end_id: int,
    percentile: float,
    tokens_per_file: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, path = arrow_location(f"{folder}/data")
    partition_id = TaskContext.get().partitionId()
    chunks = iter_text_chunks(batches, min(CHUNK_BYTES, tokens_per_file))
    for sequence, first_chunk in enumerate(chunks):
        filename = f"{partition_id:06d}-{sequence:04d}-{uuid.uuid4().hex}.pfor"
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{filename}") as stream:
            writer = TokenFileWriter(stream, percentile)
            for chunk in chain([first_chunk], chunks):
                token_ids, offsets = encoder.get().encode(chunk["text"])
                terminated_ids = np.insert(
                    token_ids.astype(VALUE_DTYPE), offsets[1:], end_id
                )
                writer.append(chunk["doc_id"], terminated_ids, np.diff(offsets) + 1)
                if writer.n_tokens >= tokens_per_file:
                    break
            writer.finish()
        entry = {"part": partition_id, "sequence": sequence, "file": filename}
        totals = {"n_documents": writer.n_documents, "n_tokens": writer.n_tokens}
        yield pa.RecordBatch.from_pylist([entry | totals])


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = arrow_location(f"{folder}/data")
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path}/{entry['file']}") as stream:
            reader = TokenFileReader(stream)
            for doc_slice in iter_chunk_slices(
                np.diff(reader.starts), CHUNK_BYTES // VALUE_DTYPE.itemsize
            ):
                offsets = reader.starts[doc_slice.start : doc_slice.stop + 1]
                data = reader.read(offsets[0], offsets[-1]).view(np.uint8)
                token_ids = binary_column(
                    data, (offsets - offsets[0]) * VALUE_DTYPE.itemsize
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[doc_slice],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": token_ids.cast(pa.binary()),
                    }
                )
