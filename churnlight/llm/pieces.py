"""SentencePiece encoding and decoding of a corpus, built on the tokenizers library.

The converted tokenizer encodes batches with one thread per task core. Every distinct fragment is
also encoded with the SentencePiece library, which checks parity on all text at a fraction of the
cost. ``find_parity_failures`` runs the same comparison on whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from churnlight.functions.expressions import column
from churnlight.llm import arrays
from churnlight.llm.columns import text_or_empty
from churnlight.llm.fragments import FragmentEncoder, WorkerSingleton, empty_split_table
from churnlight.llm.piece_model import (
    BYTE,
    CONTROL,
    SPACE_MARKER,
    NORMAL,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    Piece,
    PieceModel,
)
from churnlight.llm.vocabularies import encode_batch, configure_tokenizer_threads

# Appending this message to a model file clears the character map and disables the dummy prefix
# and whitespace collapsing, because later protobuf field values override earlier ones.
NO_NORMALISATION = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])
# Appended to a fragment's ids when the two libraries encode it differently.
MISMATCH_SENTINEL = -1
IDS_PER_CHUNK = 1 << 20
ENCODING_SCHEMA = (
    StructType()
    .add("ids", ArrayType(IntegerType()))
    .add("n_tokens", "long")
    .add("parity", "boolean")
    .add("round_trip", "boolean")
)


class PieceEncoder:
    """Encodes Arrow text arrays using a serialised SentencePiece model."""

    def __init__(self, content: bytes):
        configure_tokenizer_threads()
        self._model = PieceModel.parse(content)
        self._normaliser = self._model.normaliser()
        reference = SentencePieceProcessor(model_proto=content + NO_NORMALISATION)
        encode = partial(_encode_verified, self._model.tokenizer(), reference)
        self._fragments = FragmentEncoder(encode, _cuts(self._model))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. ``texts`` must not contain nulls."""
        return self.encode_with_parity(texts)[:2]

    def encode_with_parity(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids, offsets and a per-text flag for whether both libraries agreed."""
        if self._normaliser:
            texts = pa.array(
                map(self._normaliser.normalize_str, texts.to_pylist()), texts.type
            )
        if self._model.dummy_prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, prefixed)
        ids, offsets = self._fragments.encode(texts)
        sentinels = np.flatnonzero(ids == MISMATCH_SENTINEL)
        sentinels_before = np.searchsorted(sentinels, offsets)
        return (
            np.delete(ids, sentinels),
            offsets - sentinels_before,
            np.diff(sentinels_before) == 0,
        )


class PieceDecoder:
    """Decodes token ids with a vectorised lookup of each piece's bytes."""

    def __init__(self, content: bytes):
        self._model = model = PieceModel.parse(content)
        self._unknown = model.unknown_id
        surfaces = [self._surface(piece, opening=False) for piece in model.pieces]
        surfaces += [self._surface(piece, opening=True) for piece in model.pieces]
        self._table = pa.array(surfaces, pa.large_binary())
        # Flag the pieces that start a text. Whitespace collapsing drops all leading space markers.
        start_surfaces = surfaces[len(model.pieces) * bool(model.squeeze_spaces) :]
        self._begins_text = np.array([bool(surface) for surface in start_surfaces])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode flattened token ids into one text per offset range."""
        n_pieces = len(self._model.pieces)
        ids = np.where((ids >= 0) & (ids < n_pieces), ids, self._unknown)
        position, end = offsets[:-1], offsets[1:]
        while (is_active := position < end).any():
            position = position[is_active]
            end = end[is_active]
            starts_text = self._begins_text[ids[position]]
            ids[position] += n_pieces
            position = np.where(starts_text, end, position + 1)
        data, piece_offsets = arrays.to_utf8_buffers(self._table.take(ids))
        texts = arrays.binary_column(data, piece_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(map(_replace_invalid_utf8, texts.to_pylist()), pa.string())

    def _surface(self, piece: Piece, opening: bool) -> bytes:
        if piece.kind == BYTE:
            return bytes.fromhex(piece.text.removeprefix("<0x").removesuffix(">"))
        if piece.kind in (UNKNOWN, CONTROL):
            return self._model.unknown_text if piece.kind == UNKNOWN else b""
        strip_marker = opening and (
            self._model.dummy_prefix or self._model.squeeze_spaces
        )
        text = piece.text.removeprefix(SPACE_MARKER) if strip_marker else piece.text
        return text.replace(SPACE_MARKER, " ").encode()


def encode_pieces(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Replace ``text`` with its untruncated ``ids``, ``n_tokens`` and two validation flags.

    ``parity`` is false if the converted tokenizer and SentencePiece disagree on any fragment, in
    which case the SentencePiece ids are used. ``round_trip`` indicates whether the ids decode back
    to the input; it is false if normalisation changes the text or it has a literal space marker.
    Null text is treated as empty and yields no ids. No BOS or EOS id is added. Rows are encoded
    independently without a shuffle, so duplicates are preserved and empty input returns no rows.
    """
    content = Path(model_file).read_bytes()
    encoder = WorkerSingleton(docs.sparkSession, PieceEncoder, content)
    decoder = WorkerSingleton(docs.sparkSession, PieceDecoder, content)
    column_names = docs.drop("text", *ENCODING_SCHEMA.names).columns
    passthrough_cols = [
        column(name).alias(f"carried_{i}") for i, name in enumerate(column_names)
    ]
    texts = docs.select(*passthrough_cols, text_or_empty().alias("text"))

    # Unlike a scalar UDF, this yields each chunk's ids before encoding the next chunk.
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            ids, offsets, parity = encoder.get().encode_with_parity(chunk["text"])
            round_trip = pc.equal(decoder.get().decode(ids, offsets), chunk["text"])
            new_cols = [
                arrays.list_column(ids, offsets),
                np.diff(offsets),
                parity,
                round_trip,
            ]
            passthrough = chunk.drop_columns("text")
            yield pa.record_batch(
                [*passthrough.columns, *new_cols],
                passthrough.column_names + ENCODING_SCHEMA.names,
            )

    encoded = texts.mapInArrow(
        encode, StructType([*texts.drop("text").schema, *ENCODING_SCHEMA])
    )
    return encoded.toDF(*column_names, *ENCODING_SCHEMA.names)


def decode_pieces(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, matching SentencePiece.

    A null array decodes to null. A null or out-of-range id decodes as the unknown piece, and each
    invalid UTF-8 byte is replaced with U+FFFD.
    """
    decoder = WorkerSingleton(
        df.sparkSession, PieceDecoder, Path(model_file).read_bytes()
    )

    def decode_chunk(id_lists: pa.Array) -> pa.Array:
        ids = arrays.column_to_numpy(id_lists.flatten().fill_null(-1))
        texts = decoder.get().decode(
            ids, arrays.lengths_to_offsets(arrays.list_lengths(id_lists))
        )
        return pc.if_else(id_lists.is_valid(), texts, None)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        spans = arrays.iter_chunk_slices(arrays.list_lengths(id_lists), IDS_PER_CHUNK)
        return pa.concat_arrays([decode_chunk(id_lists[span]) for span in spans])

    return df.withColumn("text", decode("ids"))


def find_parity_failures(encoded: DataFrame, model_file: str | Path) -> DataFrame:
    """Return rows whose ``ids`` differ from the SentencePiece encoding of their full ``text``.

    This also checks the normaliser, so run it when adopting a new model. ``encode_pieces`` drops
    ``text``, so pass it a copy of that column under another name to retain both text and ids.
    """
    processor = WorkerSingleton(
        encoded.sparkSession,
        lambda content: SentencePieceProcessor(model_proto=content),
        Path(model_file).read_bytes(),
    )

    @F.arrow_udf("boolean")
    def is_mismatch(texts: pa.Array, id_lists: pa.Array) -> pa.Array:
        encode = processor.get().encode
        return pa.array(
            [encode(text.as_py()) != ids.as_py() for text, ids in zip(texts, id_lists)]
        )

    return encoded.filter(is_mismatch(text_or_empty(), "ids"))


def _encode_verified(
    tokenizer: Tokenizer, witness: SentencePieceProcessor, fragments: list[str]
) -> list[list[int]]:
    pairs = zip(
        encode_batch(tokenizer, fragments), witness.encode(fragments, num_threads=1)
    )
    return [
        ids if ids == expected else [*expected, MISMATCH_SENTINEL]
        for ids, expected in pairs
    ]


def _cuts(model: PieceModel) -> np.ndarray:
    """Build a table allowing splits before known ASCII characters, unless a piece spans them."""

    def get_byte_variants(character: str) -> list[bytes]:
        return (
            [SPACE_MARKER.encode(), b" "]
            if character == SPACE_MARKER
            else [character.encode()]
        )

    splits = empty_split_table()
    pieces = model.ids_of(NORMAL, USER_DEFINED, UNUSED)
    vocab = model.ids_of(NORMAL)
    splits[
        :,
        [byte for byte in range(128) if chr(byte).replace(" ", SPACE_MARKER) in vocab],
    ] = True
    for left, right in {pair for text in pieces for pair in pairwise(text)}:
        for left_bytes, right_bytes in product(
            get_byte_variants(left), get_byte_variants(right)
        ):
            splits[left_bytes[-1], right_bytes[0]] = False
    return splits


def _replace_invalid_utf8(data: bytes) -> str:
    return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
