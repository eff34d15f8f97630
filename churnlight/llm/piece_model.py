"""Parse SentencePiece model files and rebuild them from ``tokenizers`` library components."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers

from churnlight.errors import ConfigError

# The whitespace marker, and the model file's enum values for model type and piece type.
SPACE_MARKER = "▁"
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6

# Field numbers of the protobuf messages in a model file.
MODEL_FIELDS = {1: "piece", 2: "trainer", 3: "normaliser"}
PIECE_FIELDS = {1: "text", 2: "score", 3: "kind"}
TRAINER_FIELDS = {
    3: "algorithm",
    24: "marker_as_suffix",
    35: "byte_fallback",
    44: "unknown_text",
}
NORMALISER_FIELDS = {
    2: "character_map",
    3: "dummy_prefix",
    4: "squeeze_spaces",
    5: "mark_spaces",
}

# Protobuf wire types, and the byte sizes of the fixed-width ones.
VARINT = 0
LENGTH_DELIMITED = 2
FIXED_SIZES = {1: 8, 5: 4}


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding settings of a model file. Defaults match the file format."""

    pieces: tuple[Piece, ...]
    algorithm: int = UNIGRAM
    marker_as_suffix: bool = False
    byte_fallback: bool = False
    unknown_text: bytes = " ⁇ ".encode()
    character_map: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True
    mark_spaces: bool = True

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a unigram or BPE model. Raise ``ConfigError`` if it cannot be rebuilt faithfully."""
        pieces, settings = [], {}
        try:
            for name, message in _iter_protobuf_fields(content, MODEL_FIELDS):
                if name == "piece":
                    piece = dict(_iter_protobuf_fields(message, PIECE_FIELDS))
                    (score,) = struct.unpack("<f", piece.get("score", bytes(4)))
                    pieces.append(
                        Piece(piece["text"].decode(), score, piece.get("kind", NORMAL))
                    )
                else:
                    field_names = (
                        TRAINER_FIELDS if name == "trainer" else NORMALISER_FIELDS
                    )
                    settings.update(_iter_protobuf_fields(message, field_names))
        except (LookupError, TypeError, ValueError, struct.error) as error:
            raise ConfigError("The file is not a SentencePiece model") from error
        model = cls(tuple(pieces), **settings)
        if not model.ids_of(UNKNOWN):
            raise ConfigError(
                "The file is not a SentencePiece model: it has no unknown piece"
            )
        if (
            model.algorithm not in (UNIGRAM, BPE)
            or model.marker_as_suffix
            or not model.mark_spaces
        ):
            raise ConfigError(
                "Only unigram and BPE models that mark word starts are supported"
            )
        return model

    def ids_of(self, *kinds: int) -> dict[str, int]:
        """Return a mapping from text to id for the pieces of the given kinds."""
        return {
            piece.text: index
            for index, piece in enumerate(self.pieces)
            if piece.kind in kinds
        }

    def normaliser(self) -> normalizers.Normalizer | None:
        """Build the normalizer that runs before the dummy prefix is added, or None if there is none."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
            )
        return normalizers.Sequence(steps) if steps else None

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer for normalized text with the dummy prefix, or chunks of such text."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARKER)
        tokenizer.add_tokens(list(self.ids_of(USER_DEFINED)))
        return tokenizer

    @property
    def unknown_id(self) -> int:
        return min(self.ids_of(UNKNOWN).values())

    def _spellings(self) -> list[str]:
        """Return the piece texts, prefixing unknown, control and unused pieces with a space.

        Spaces in the input are replaced by ``SPACE_MARKER``, so those pieces can never match.
        """
        return [
            " " * (kind in (UNKNOWN, CONTROL, UNUSED)) + text
            for text, _, kind in self.pieces
        ]

    def _unigram(self) -> models.Unigram:
        vocab = [
            (text, piece.score) for text, piece in zip(self._spellings(), self.pieces)
        ]
        return models.Unigram(vocab, self.unknown_id, bool(self.byte_fallback))

    def _bpe(self) -> models.BPE:
        # The file scores pieces, not merges: any two pieces that concatenate to a third may merge.
        # SentencePiece breaks score ties by merging leftmost first, so prefer longer left pieces.
        mergeable = self.ids_of(NORMAL)
        merges = sorted(
            (-self.pieces[index].score, -split, text[:split], text[split:])
            for text, index in mergeable.items()
            for split in range(1, len(text))
            if text[:split] in mergeable and text[split:] in mergeable
        )
        return models.BPE(
            {text: index for index, text in enumerate(self._spellings())},
            [(left, right) for _, _, left, right in merges],
            unk_token=self._spellings()[self.unknown_id],
            fuse_unk=True,
            byte_fallback=bool(self.byte_fallback),
        )


def _iter_protobuf_fields(
    message: bytes, field_names: dict[int, str]
) -> Iterator[tuple[str, int | bytes]]:
    """Yield ``(name, value)`` for the protobuf fields listed in ``field_names``, in wire order."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == VARINT:
            value, position = _read_varint(message, position)
        else:
            if wire_type == LENGTH_DELIMITED:
                size, position = _read_varint(message, position)
            else:
                size = FIXED_SIZES[wire_type]
            (value,), position = (
                struct.unpack_from(f"{size}s", message, position),
                position + size,
            )
        if field_number in field_names:
            yield field_names[field_number], value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
