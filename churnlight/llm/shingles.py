"""Word shingling with 64-bit hashes, and the Jaccard threshold for matching shingle sets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from churnlight.errors import ConfigError
from churnlight.llm import arrays

MILLION = 1_000_000
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Match criterion: Jaccard similarity of at least ``threshold`` on ``width``-word shingles."""

    width: int = 5
    threshold: float = 0.75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ConfigError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    def is_met(self, overlap, size, other_size):
        """Check the threshold using exact integer arithmetic. Accepts arrays or Spark columns."""
        threshold_ppm = round(self.threshold * MILLION)
        return (
            overlap * (threshold_ppm + MILLION) >= (size + other_size) * threshold_ppm
        )

    def could_be_met(self, overlap, size):
        """Check the threshold in the best case, where the other set is a subset of this one."""
        return self.is_met(overlap, size, overlap)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (shingle hash, text index) pairs as two arrays, sorted by hash then index.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``width`` words yields a single shingle of all its words; a text with no words yields none.
    """
    word_lists = arrays.split_words(pc.ascii_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    n_words = arrays.list_lengths(word_lists)
    vocab = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )

    # Zero-pad each text so that short texts still fill one shingle.
    starts = arrays.lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[arrays.concat_ranges(starts[:-1], n_words)] = word_hashes[
        arrays.column_to_numpy(words.indices)
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes ^= padded[shift : shift + len(hashes)]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    n_windows = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    hashes = hashes[arrays.concat_ranges(starts[:-1], n_windows)]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_idx = arrays.lengths_to_parent_indices(n_windows)[order]
    distinct_idx = arrays.run_offsets(hashes, text_idx)[:-1]
    return hashes[distinct_idx], text_idx[distinct_idx]
