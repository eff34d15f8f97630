"""Assign texts to blocking cells so that every matching pair shares at least one cell.

This uses prefix filtering. With shingles ordered rarest first, the first shingle shared by two
matching texts must be in the prefix of both, or too few would remain for the required overlap.
Each shingle has an *anchor*: the first text containing it, in an order that favours short texts.
A text is assigned to the cell of every anchor in its prefix. Near-duplicates share an anchor for
most prefix shingles, so they get one or two cells. A text with enough unique shingles gets none.

Frequencies and anchors are computed over the whole corpus in two shuffles. Texts are read in
chunks. Each chunk sends every distinct shingle once to its hash bucket, as six bytes plus a count,
and the bucket responds only for shingles that occur more than once. Collisions between truncated
hashes can add a cell but never drop one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from churnlight.errors import ConfigError
from churnlight.llm import arrays
from churnlight.llm.arrays import (
    flatten_lists,
    list_column,
    run_offsets,
    column_to_numpy,
)
from churnlight.llm.columns import byte_count
from churnlight.llm.keyed import repartition_round_robin
from churnlight.llm.shingles import Similarity, shingle_sets

TEXT_BYTES_PER_CHUNK = 4 << 20
TEXT_BYTES_PER_BUCKET = 8 << 20
# A text id packs the chunk id and the text's index in the chunk. A chunk id packs the bit length
# of its longest text's size, the partition id and the chunk's index in the partition. A shingle
# rank packs the bit length of its frequency and its anchor's text id.
PLACE_BITS = 15
NUMBER_BITS = 13
PARTITION_BITS = 24
NAME_BITS = 57
TOKEN_BITS = 32

# A chunk's shingles for one bucket: the remaining hash bits, the first text containing each, and
# the document count (requests) or rank (responses). A negative bucket marks the chunk's manifest,
# which lists its texts and the additional occurrences of shingles repeated within the chunk.
MESSAGE = pa.schema(
    {
        "bucket": pa.int32(),
        "chunk": pa.int64(),
        "tokens": pa.list_(pa.int32()),
        "holders": pa.list_(pa.int16()),
        "counts": pa.list_(pa.int32()),
        "ranks": pa.list_(pa.int64()),
        "shingles": pa.list_(pa.int64()),
        "nodes": pa.list_(pa.binary()),
        "sizes": pa.list_(pa.int64()),
    }
)
CELLS_SCHEMA = (
    "node binary, n_shingles long, cells array<struct<cell long, reach long>>"
)


def assign_cells(texts: DataFrame, n_bytes: int, similarity: Similarity) -> DataFrame:
    """Return ``node``, ``n_shingles`` and ``cells`` for each (``node``, ``text``) input row.

    Each cell entry includes ``reach``, an upper bound on the overlap with any text whose first
    shared shingle belongs to that cell. Duplicates produce identical rows and may be collapsed.
    ``n_bytes`` is the total size of the texts.
    """
    bucket_bits = (n_bytes // TEXT_BYTES_PER_BUCKET).bit_length()
    schema = from_arrow_schema(MESSAGE)
    # Sort so that a retried task produces the same chunks and text ids stay stable.
    sorted_df = texts.select("node", "text").sortWithinPartitions(byte_count(), "node")
    requests = sorted_df.mapInArrow(
        partial(_emit_shingle_requests, similarity.width, bucket_bits), schema
    )
    buckets = repartition_round_robin(requests, "bucket", 1 << bucket_bits).groupBy(
        "bucket"
    )
    responses = buckets.applyInArrow(_resolve_shingle_requests, schema)
    return responses.groupBy("chunk").applyInArrow(
        lambda table: _cells(similarity, table), CELLS_SCHEMA
    )


def _build_message_batch(**columns) -> pa.RecordBatch:
    n_rows = len(columns["bucket"])
    all_columns = [
        columns.get(field.name, pa.nulls(n_rows, field.type)) for field in MESSAGE
    ]
    return pa.record_batch(all_columns, schema=MESSAGE)


def _emit_shingle_requests(
    width: int, bucket_bits: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for chunk_index, rows in enumerate(
        arrays.iter_text_chunks(batches, TEXT_BYTES_PER_CHUNK)
    ):
        if chunk_index >> NUMBER_BITS:
            raise ConfigError(
                "A partition holds gigabytes of text; use smaller partitions"
            )
        length_class = rows["text"][-1].as_buffer().size.bit_length()
        chunk_id = (
            length_class << PARTITION_BITS | partition_id
        ) << NUMBER_BITS | chunk_index
        rows = rows.take(run_offsets(column_to_numpy(rows["node"]))[:-1])
        hashes, text_idx = shingle_sets(rows["text"], width)
        shingles = (hashes >> np.uint64(64 - TOKEN_BITS - bucket_bits)).astype(np.int64)
        runs = run_offsets(shingles)
        run_starts = runs[:-1]
        yield _build_message_batch(
            bucket=[-1 - (partition_id + chunk_index) % (1 << bucket_bits)],
            chunk=[chunk_id],
            shingles=[np.delete(shingles, run_starts)],
            holders=[np.delete(text_idx, run_starts).astype(np.int16)],
            nodes=list_column(rows["node"], [0, len(rows)]),
            sizes=[np.bincount(text_idx, minlength=len(rows))],
        )

        buckets = shingles[run_starts] >> TOKEN_BITS
        offsets = run_offsets(buckets)
        yield _build_message_batch(
            bucket=buckets[offsets[:-1]].astype(np.int32),
            chunk=np.full(len(offsets) - 1, chunk_id),
            tokens=list_column(shingles[run_starts].astype(np.int32), offsets),
            holders=list_column(text_idx[run_starts].astype(np.int16), offsets),
            counts=list_column(np.diff(runs).astype(np.int32), offsets),
        )


def _resolve_shingle_requests(questions: pa.Table) -> pa.Table:
    if questions["bucket"][0].as_py() < 0:
        return questions
    tokens = flatten_lists(questions["tokens"])
    text_idx = flatten_lists(questions["holders"])
    lengths = arrays.list_lengths(questions["tokens"])
    text_ids = (
        np.repeat(column_to_numpy(questions["chunk"]), lengths) << PLACE_BITS | text_idx
    )
    counts = flatten_lists(questions["counts"])

    order = np.argsort(tokens)
    runs = run_offsets(tokens[order])
    frequency = np.add.reduceat(counts[order], runs[:-1], dtype=np.int64)
    frequency_class = np.frexp(frequency - 1)[1].astype(np.int64)
    rank = frequency_class << NAME_BITS | np.minimum.reduceat(
        text_ids[order], runs[:-1]
    )
    ranks = np.empty_like(text_ids)
    ranks[order] = np.repeat(rank, np.diff(runs))

    shared_idx = np.flatnonzero(ranks >> NAME_BITS)
    offsets = np.searchsorted(shared_idx, arrays.lengths_to_offsets(lengths))
    responses = _build_message_batch(
        bucket=arrays.combine_chunks(questions["bucket"]),
        chunk=arrays.combine_chunks(questions["chunk"]),
        tokens=list_column(tokens[shared_idx], offsets),
        holders=list_column(text_idx[shared_idx], offsets),
        ranks=list_column(ranks[shared_idx], offsets),
    )
    return pa.table(responses.filter(np.diff(offsets) > 0))


def _cells(similarity: Similarity, messages: pa.Table) -> pa.Table:
    manifest = messages.filter(pc.field("bucket") < 0)
    sizes = flatten_lists(manifest["sizes"])
    text_idx, ranks = _find_shared_shingles(
        manifest, messages.filter(pc.field("bucket") >= 0)
    )

    # The overlap bound decreases from a text's rarest shared shingle to its most frequent.
    max_overlap = np.bincount(text_idx, minlength=len(sizes))[
        text_idx
    ] - arrays.positions_in_runs(text_idx)
    prefix = np.flatnonzero(similarity.could_be_met(max_overlap, sizes[text_idx]))
    anchors = ranks & ((1 << NAME_BITS) - 1)
    prefix = prefix[np.lexsort((anchors[prefix], text_idx[prefix]))]
    selected = prefix[run_offsets(text_idx[prefix], anchors[prefix])[:-1]]

    cells = pa.StructArray.from_arrays(
        [anchors[selected], max_overlap[selected]], ["cell", "reach"]
    )
    return pa.table(
        {
            "node": arrays.combine_chunks(manifest["nodes"]).flatten(),
            "n_shingles": sizes,
            "cells": list_column(
                cells, np.searchsorted(text_idx[selected], range(len(sizes) + 1))
            ),
        }
    )


def _find_shared_shingles(
    manifest: pa.Table, responses: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted text indices and ranks for a chunk's shingles that occur in multiple texts."""
    buckets = np.repeat(
        column_to_numpy(responses["bucket"]), arrays.list_lengths(responses["tokens"])
    )
    shingles = buckets.astype(np.int64) << TOKEN_BITS | flatten_lists(
        responses["tokens"]
    ).astype(np.uint32)
    repeated_idx = column_to_numpy(
        pc.index_in(flatten_lists(manifest["shingles"]), pa.array(shingles))
    )
    text_idx = np.concatenate(
        [flatten_lists(responses["holders"]), flatten_lists(manifest["holders"])]
    )
    ranks = flatten_lists(responses["ranks"])
    ranks = np.concatenate([ranks, ranks[repeated_idx]])
    order = np.lexsort((ranks, text_idx))
    return text_idx[order], ranks[order]
