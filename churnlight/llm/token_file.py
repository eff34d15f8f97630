"""Binary file format that gives training jobs random access to token IDs without Spark.

File layout (little-endian):

    blocks         token IDs in patched frame-of-reference blocks; the last is padded with its last ID
    block offsets  int64: byte offset of each block, followed by the end offset
    token offsets  int64: token offset of each document, followed by the end offset
    doc IDs        one int64 per document
    null mask      one byte per document: 1 if its doc ID is null
    trailer        block count and document count as int64, followed by the file signature
"""

from __future__ import annotations

import os
import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from churnlight.errors import ChurnlightError
from churnlight.llm.arrays import lengths_to_offsets, column_to_numpy
from churnlight.llm.pfor import BLOCK, VALUE_DTYPE, decode_blocks, encode_blocks

FILE_SIGNATURE = b"PFORTOK1"
TRAILER_FORMAT = "<qq8s"
INT64_DTYPE = np.dtype("<i8")


class TokenFileError(ChurnlightError):
    """Raised when a file is incomplete or is not a token file."""


class TokenFileWriter:
    """Appends documents to a stream, buffering only the index and one partial block in memory."""

    def __init__(self, stream: BinaryIO, percentile: float = 90):
        self._stream = stream
        self._percentile = percentile
        self._open_block = np.empty(0, VALUE_DTYPE)
        self._block_bytes = [np.empty(0, INT64_DTYPE)]
        self._lengths = [np.empty(0, INT64_DTYPE)]
        self._doc_ids = [pa.array([], pa.int64())]
        self.n_documents = self.n_tokens = 0

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(lengths)
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        buffer = np.concatenate([self._open_block, token_ids.astype(VALUE_DTYPE)])
        full_blocks, self._open_block = np.split(buffer, [len(buffer) // BLOCK * BLOCK])
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        """Flush the last block, then write the index and trailer."""
        if len(self._open_block):
            self._write_blocks(
                np.pad(self._open_block, (0, BLOCK - len(self._open_block)), "edge")
            )
        block_offsets = lengths_to_offsets(np.concatenate(self._block_bytes))
        token_offsets = lengths_to_offsets(np.concatenate(self._lengths))
        doc_ids = pa.concat_arrays(self._doc_ids)
        index_values = np.concatenate(
            [block_offsets, token_offsets, column_to_numpy(doc_ids.fill_null(0))]
        )
        self._stream.write(index_values.astype(INT64_DTYPE).tobytes())
        self._stream.write(column_to_numpy(doc_ids.is_null()).tobytes())
        self._stream.write(
            struct.pack(
                TRAILER_FORMAT, len(block_offsets) - 1, len(doc_ids), FILE_SIGNATURE
            )
        )

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        if len(token_ids):
            data, block_bytes = encode_blocks(
                token_ids.reshape(-1, BLOCK), self._percentile
            )
            self._stream.write(data.tobytes())
            self._block_bytes.append(block_bytes)


class TokenFileReader:
    """Reads token ranges from a seekable stream, decoding only the blocks that overlap the range.

    Document ``i`` has ID ``doc_ids[i]`` and spans token offsets ``starts[i]`` to ``starts[i + 1]``.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        file_size = stream.seek(0, os.SEEK_END)
        index_end = file_size - struct.calcsize(TRAILER_FORMAT)
        if index_end < 0 or not (trailer := self._bytes(index_end, file_size)).endswith(
            FILE_SIGNATURE
        ):
            raise TokenFileError(
                "The file does not end with the signature of a token file"
            )
        n_blocks, n_documents, _ = struct.unpack(TRAILER_FORMAT, trailer)
        n_index_values = n_blocks + 2 * n_documents + 2
        index = self._bytes(
            index_end - n_index_values * INT64_DTYPE.itemsize - n_documents, index_end
        )
        self._block_starts, self.starts, doc_ids = np.split(
            np.frombuffer(index, INT64_DTYPE, n_index_values),
            [n_blocks + 1, n_index_values - n_documents],
        )
        is_null = np.frombuffer(
            index, bool, offset=n_index_values * INT64_DTYPE.itemsize
        )
        self.doc_ids = pa.array(doc_ids, mask=is_null)

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs in the half-open range ``[start, end)``, relative to this file."""
        if not 0 <= start <= end <= self.starts[-1]:
            raise IndexError(
                f"The file has {self.starts[-1]} ids, and no range {start} to {end}"
            )
        if start == end:
            return np.empty(0, VALUE_DTYPE)
        block_offsets = self._block_starts[start // BLOCK : (end - 1) // BLOCK + 2]
        data = np.frombuffer(self._bytes(block_offsets[0], block_offsets[-1]), np.uint8)
        token_ids = decode_blocks(data, block_offsets[:-1] - block_offsets[0]).ravel()
        return token_ids[start % BLOCK :][: end - start]

    def _bytes(self, start: int, end: int) -> bytes:
        self._stream.seek(int(start))
        return self._stream.read(int(end - start))
