"""Encode texts with a fragment cache, so that each frequent word is tokenized only once.

A tokenizer declares the byte pairs that no token can span. Texts are split at all such boundaries,
the distinct fragments are tokenized, and their token IDs are concatenated in the original order.
The result is identical to tokenizing the full texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from churnlight.llm.arrays import (
    binary_column,
    flatten_lists,
    list_column,
    lengths_to_offsets,
    to_utf8_buffers,
    column_to_numpy,
)

T = TypeVar("T")

MEMO_BYTES = 24 << 20
AGEING = 0.9
FRAGMENTS_PER_CALL = 2_048


def empty_split_table() -> np.ndarray:
    """Return an all-false lookup table of split points, indexed by (previous byte, next byte)."""
    return np.zeros((256, 256), bool)


class FragmentEncoder:
    """Encodes text columns using a size-bounded cache of tokenized fragments."""

    def __init__(
        self,
        encode: Callable[[list[str]], Sequence[Sequence[int]]],
        split_table: np.ndarray,
    ):
        self._encode = encode
        self._cuts = split_table.ravel()
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.empty(0, np.float32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token IDs with per-text offsets."""
        data, text_offsets = to_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        fragments = binary_column(data, boundaries).dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        self._forget_rare()
        return (
            flatten_lists(ids),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _ids_of(self, distinct: pa.Array) -> pa.ListArray:
        # Probe the batch's fragments with the much larger cache to keep the hash table small.
        matches = column_to_numpy(pc.index_in(self._known, distinct).fill_null(-1))
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._uses[hits] += 1
        self._learn(distinct.take(misses))
        return self._known_ids.take(cache_indices)

    def _learn(self, fragments: pa.Array) -> None:
        id_chunks = [self._known_ids]
        for start in range(0, len(fragments), FRAGMENTS_PER_CALL):
            batch = fragments.slice(start, FRAGMENTS_PER_CALL).cast(pa.large_string())
            ids = self._encode(batch.to_pylist())
            flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
            id_chunks.append(
                list_column(
                    flat_ids, lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
                )
            )
        self._known = pa.concat_arrays([self._known, fragments])
        self._known_ids = pa.concat_arrays(id_chunks)
        self._uses = np.append(self._uses, np.ones(len(fragments), np.float32))

    def _forget_rare(self) -> None:
        """Evict the least frequently used quarter until the cache fits, decaying usage counts."""
        while self._known.nbytes + self._known_ids.nbytes > MEMO_BYTES:
            n_retained = len(self._known) * 3 // 4
            retained = np.sort(np.argpartition(-self._uses, n_retained)[:n_retained])
            self._known, self._known_ids = self._known.take(
                retained
            ), self._known_ids.take(retained)
            self._uses = self._uses[retained] * AGEING


class WorkerSingleton(Generic[T]):
    """An object built lazily, once per Python worker, from a broadcast vocabulary file.

    It is reused across tasks and released when Spark removes the broadcast.
    """

    def __init__(
        self, spark: SparkSession, build: Callable[[bytes], T], content: bytes
    ):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"content": content})

    def get(self) -> T:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(state["content"])
        return state["built"]
