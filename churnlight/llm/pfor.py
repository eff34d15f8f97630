"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block of 256 values has the following little-endian layout:

    base        4 bytes   the block's minimum, which is subtracted from every value
    width       1 byte    the bit width needed for the chosen percentile of the differences
    exceptions  1 byte    the number of differences that exceed that width
    patch size  1 byte    the bytes needed for the largest patch
    planes      32 bytes per bit of the width, lowest first: that bit of all 256 differences
    positions   1 byte per exception
    patches     the overflowing high bits of each exception

Encoding and decoding are vectorized: each block is a row of a matrix wide enough for the longest
block. A mask derived from the headers alone selects the bytes in use.
"""

from __future__ import annotations

import numpy as np

from churnlight.llm.arrays import positions_in_runs

BLOCK = 256
HEADER_BYTES = 7
PLANE_BYTES = BLOCK // 8
VALUE_DTYPE = np.dtype("<u4")


def encode_blocks(
    blocks: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a matrix of one or more blocks and return the bytes and each block's encoded length."""
    bases = blocks.min(axis=1, keepdims=True).astype(VALUE_DTYPE)
    differences = blocks.astype(VALUE_DTYPE, copy=False) - bases
    rank = round((BLOCK - 1) * percentile / 100)
    widths = _bit_lengths(np.partition(differences, rank, axis=1)[:, rank])
    high_bits = differences >> widths[:, None]
    patch_sizes = (_bit_lengths(high_bits.max(axis=1)) + 7) // 8
    block_index, position = np.nonzero(high_bits)
    n_exceptions = np.bincount(block_index, minlength=len(blocks)).astype(np.uint8)

    layout = _BlockLayout(
        np.column_stack([bases.view(np.uint8), widths, n_exceptions, patch_sizes])
    )
    for bit in range(layout.planes.shape[1]):
        if bit % 8 == 0:
            octets = (differences >> bit).astype(np.uint8)
        layout.planes[:, bit] = np.packbits(
            octets & (1 << bit % 8), axis=1, bitorder="little"
        )
    exception_index = positions_in_runs(block_index)
    layout.positions[block_index, exception_index] = position
    layout.patches[block_index, exception_index] = high_bits[block_index, position]
    return layout.matrix[layout.in_use], np.count_nonzero(layout.in_use, axis=1)


def decode_blocks(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode one or more consecutive blocks into a matrix. They must span ``data`` exactly."""
    headers = data[block_offsets[:, None] + np.arange(HEADER_BYTES)]
    layout = _BlockLayout(headers)
    layout.matrix[layout.in_use] = data
    values = np.zeros((len(block_offsets), BLOCK), VALUE_DTYPE)
    n_planes = layout.planes.shape[1]
    for low_bit in range(0, n_planes, 8):
        octets = np.zeros(values.shape, np.uint8)
        for bit in reversed(range(low_bit, min(low_bit + 8, n_planes))):
            octets += octets + np.unpackbits(
                layout.planes[:, bit], axis=1, bitorder="little"
            )
        values |= octets.astype(VALUE_DTYPE) << low_bit
    block_index, exception_index = np.nonzero(layout.patches)
    patches = layout.patches[block_index, exception_index] << layout.widths[block_index]
    values[block_index, layout.positions[block_index, exception_index]] |= patches
    return values + headers[:, : VALUE_DTYPE.itemsize].view(VALUE_DTYPE)


class _BlockLayout:
    """A zero-initialized matrix with one row per header, section views and a mask of bytes in use."""

    def __init__(self, headers: np.ndarray):
        n_blocks = len(headers)
        self.widths, n_exceptions, patch_sizes = headers[:, VALUE_DTYPE.itemsize :].T
        has_exception = _prefix_mask(n_exceptions)
        has_patch = (
            has_exception[:, :, None]
            & _prefix_mask(patch_sizes, VALUE_DTYPE.itemsize)[:, None, :]
        )
        section_masks = [
            np.ones(headers.shape, bool),
            _prefix_mask(self.widths).repeat(PLANE_BYTES, axis=1),
            has_exception,
            has_patch.reshape(n_blocks, -1),
        ]
        self.in_use = np.hstack(section_masks)
        self.matrix = np.zeros(self.in_use.shape, np.uint8)
        section_offsets = np.cumsum([mask.shape[1] for mask in section_masks[:-1]])
        header, planes, self.positions, patches = np.hsplit(
            self.matrix, section_offsets
        )
        header[:] = headers
        self.planes = planes.reshape(n_blocks, -1, PLANE_BYTES)
        self.patches = patches.view(VALUE_DTYPE)


def _prefix_mask(counts: np.ndarray, n_columns: int | None = None) -> np.ndarray:
    """Return a boolean mask in which row ``i`` has its first ``counts[i]`` elements set."""
    return np.arange(counts.max() if n_columns is None else n_columns) < counts[:, None]


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)
