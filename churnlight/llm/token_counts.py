"""Cached token counting, which avoids re-encoding a text with the same tokenizer.

The cache is partitioned by ``tokenizer=<version digest>`` and stores the ``content`` hash and
``n_tokens`` of each text. Each run writes a separate Parquet table, because concurrent appends to
one table share a staging directory, which is deleted by the first job to finish.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import partial
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlight.errors import ConfigError
from churnlight.llm.arrays import iter_text_chunks
from churnlight.llm.columns import byte_count, digest, text_or_empty
from churnlight.llm.fragments import WorkerSingleton
from churnlight.llm.keyed import filter_by_keys, salted_join, deduplicate_for_keys
from churnlight.llm.pieces import PieceEncoder
from churnlight.llm.vocabularies import json_encoder
from churnlight.sources.files import HadoopFileSystem
from churnlight.sources.scratch import Workspace, materialize
from churnlight.sources.tables import write_table

CACHE_SCHEMA = "content binary, n_tokens long"
# Vocabulary file extension -> (libraries that affect token counts, encoder factory).
BACKENDS = {
    ".json": (["tokenizers"], json_encoder),
    ".model": (["tokenizers", "sentencepiece"], PieceEncoder),
}


class TokenCountCache:
    """Persistent token counts for one vocabulary file and the installed library versions."""

    def __init__(self, spark: SparkSession, folder: str, vocab_path: str | Path):
        vocab_path = Path(vocab_path)
        if vocab_path.suffix not in BACKENDS:
            raise ConfigError(
                f"A vocabulary file must end with {' or '.join(BACKENDS)}"
            )
        libraries, self._build_encoder = BACKENDS[vocab_path.suffix]
        self._spark = spark
        self._vocabulary = vocab_path.read_bytes()
        versions = "".join(f"{library} {version(library)}\n" for library in libraries)
        tokenizer_hash = hashlib.sha256(
            versions.encode() + self._vocabulary
        ).hexdigest()
        self._path = f"{folder.rstrip('/')}/tokenizer={tokenizer_hash}"

    def exists(self) -> bool:
        return HadoopFileSystem(self._spark).exists(self._path)

    def entries(self) -> DataFrame:
        """Read the current cache entries. Concurrent runs may have written duplicates."""
        return self._spark.read.schema(CACHE_SCHEMA).parquet(
            self._path, recursiveFileLookup=True
        )

    def add(self, texts: DataFrame) -> DataFrame:
        """Encode each ``text``, cache its token count by ``content``, and return the new rows."""
        encoder = WorkerSingleton(self._spark, self._build_encoder, self._vocabulary)
        counts = texts.select("content", "text").mapInArrow(
            partial(_count_batch_tokens, encoder), CACHE_SCHEMA
        )
        return write_table(counts, self._path, uuid.uuid4().hex)


def count_tokens(
    docs: DataFrame, cache: TokenCountCache, text: Column | str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, encoding only cache misses.

    ``text`` may be an expression that applies extra normalisation, e.g. of line endings; its result
    is hashed, measured and encoded. Null is always treated as empty (0 tokens), and invalid UTF-8
    is repaired. Texts are not truncated and no special tokens are added. Duplicate rows are
    preserved, empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select("doc_id", text_or_empty(text).alias("text"))
    texts = texts.withColumn("content", digest("text"))
    doc_hashes = materialize(
        texts.select("doc_id", "content", byte_count().alias("n_bytes"))
    )
    if cache.exists():
        counts = _get_or_compute_counts(
            texts, doc_hashes.select("content").distinct(), cache
        )
    else:
        counts = cache.add(texts.dropDuplicates(["content"]))
    return salted_join(doc_hashes, counts, "content", ["doc_id"]).select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _get_or_compute_counts(
    texts: DataFrame, hashes: DataFrame, cache: TokenCountCache
) -> DataFrame:
    """Return one token count per content hash.

    The cache is scanned once and is not shuffled when the batch is small.
    """
    with Workspace(texts.sparkSession) as workspace:
        hashes = workspace.store(hashes)
        cached_counts = filter_by_keys(cache.entries(), F.col("content"), hashes)
        hits = materialize(
            cached_counts.groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))
        )
        misses = workspace.store(hashes.join(hits, "content", "left_anti"))
        if misses.isEmpty():
            return hits
        return hits.unionByName(
            cache.add(deduplicate_for_keys(texts, "content", misses))
        )


def _count_batch_tokens(
    encoder: WorkerSingleton, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        _, offsets = encoder.get().encode(chunk["text"])
        n_tokens = np.diff(offsets).astype(np.int64)
        yield pa.record_batch({"content": chunk["content"], "n_tokens": n_tokens})
