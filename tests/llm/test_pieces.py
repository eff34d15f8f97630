"""Test the reimplemented SentencePiece tokenizer against the SentencePiece library."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from churnlight.errors import ConfigError
from churnlight.llm.arrays import list_column, lengths_to_offsets
from churnlight.llm.piece_model import BPE, UNIGRAM, PieceModel
from churnlight.llm.pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
    find_parity_failures,
)
from churnlight.llm.vocabularies import vocabulary_path
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_executed_plan, to_sorted_rows

MODEL_FILE = vocabulary_path("piece_bpe_32k.model")


def encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def make_synthetic_model(
    algorithm: int, byte_fallback: bool, normaliser_spec: bytes
) -> bytes:
    """Build a serialized model with a small vocabulary and arbitrary scores."""
    rng = random.Random(0)
    pieces = [("<unk>", 2), ("<s>", 3), ("</s>", 3), ("<sep>", 4)]
    pieces += [(f"<0x{byte:02X}>", 6) for byte in range(256 * byte_fallback)]
    pieces += [
        (text, 1)
        for text in [*"▁abcthe.", *"▁a ▁t he ▁the ab bc abc ▁ab th ca".split()]
    ]
    scores = [-rng.uniform(1, 9) * (piece_type == 1) for _, piece_type in pieces]
    serialized_pieces = b"".join(
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + encode_protobuf_field(2, score)
            + encode_protobuf_field(3, piece_type),
        )
        for (text, piece_type), score in zip(pieces, scores)
    )
    return (
        serialized_pieces
        + encode_protobuf_field(
            2,
            encode_protobuf_field(3, algorithm)
            + encode_protobuf_field(35, byte_fallback),
        )
        + encode_protobuf_field(3, normaliser_spec)
    )


def make_edge_case_texts() -> list[str]:
    rng = random.Random(1)
    parts = [
        *"abcthe.  \n\tx1é世🙂▁ﬁ　",
        "the",
        " the",
        "<s>",
        "<sep>",
        "<unk>",
        "<0x41>",
    ]
    return [
        "".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(500)
    ] + EDGE_CASE_TEXTS[1:]


NFKC_NORMALISER_SPEC = SentencePieceNormalizer(
    rule_name="nmt_nfkc"
).serialized_normalizer_spec()
WHITESPACE_RULES = (
    encode_protobuf_field(3, True)
    + encode_protobuf_field(4, True)
    + encode_protobuf_field(5, True)
)
MODELS = {
    "public": MODEL_FILE.read_bytes(),
    "unigram with bytes": make_synthetic_model(
        UNIGRAM, True, encode_protobuf_field(4, False)
    ),
    "unigram with a character map": make_synthetic_model(
        UNIGRAM, False, NFKC_NORMALISER_SPEC + WHITESPACE_RULES
    ),
    "bpe without a prefix": make_synthetic_model(
        BPE, False, encode_protobuf_field(3, False) + encode_protobuf_field(4, False)
    ),
    "bpe that squeezes spaces": make_synthetic_model(BPE, True, b""),
}


@pytest.mark.parametrize("name", MODELS)
def test_encoding_and_decoding_match_sentencepiece(name):
    model_bytes = MODELS[name]
    texts = make_edge_case_texts()
    reference = SentencePieceProcessor(model_proto=model_bytes)
    expected = reference.encode(texts)
    ids, offsets, parity = PieceEncoder(model_bytes).encode_with_parity(pa.array(texts))
    assert list_column(ids, offsets).to_pylist() == expected
    assert PieceDecoder(model_bytes).decode(
        ids, offsets
    ).to_pylist() == reference.decode(expected)

    # The tokenizers library's unigram model encodes a byte piece's literal name as that byte.
    expected_parity = [
        name != "unigram with bytes" or "<0x41>" not in text for text in texts
    ]
    assert parity.tolist() == expected_parity


def test_decoding_arbitrary_ids_matches_sentencepiece():
    reference = SentencePieceProcessor(model_proto=MODELS["public"])
    sequences = [
        [1, 28705, 28705, 5],
        [0, 272],
        [35, 272],
        [200, 200, 272],
        [1, 272, 2, 272],
        [1],
        [],
    ]
    ids = np.array([token_id for sequence in sequences for token_id in sequence])
    decoded = PieceDecoder(MODELS["public"]).decode(
        ids, lengths_to_offsets(list(map(len, sequences)))
    )
    assert decoded.to_pylist() == reference.decode(sequences)


@pytest.mark.parametrize(
    "content", [b"", b"not a model", make_synthetic_model(3, False, b"")]
)
def test_rejects_invalid_or_unsupported_model_files(content):
    with pytest.raises(ConfigError):
        PieceModel.parse(content)


def test_corpus_round_trips_without_shuffle(table):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(30_000, 0)]),
        (None, "no id"),
        (4, "one"),
    ]
    docs = with_clashing_columns(table(DOCS_SCHEMA, rows)).withColumn(
        "ids", F.lit("replaced")
    )
    encoded_df = encode_pieces(docs, MODEL_FILE)
    reference_encode = SentencePieceProcessor(model_file=str(MODEL_FILE)).encode
    expected = [
        (
            doc_id,
            ids := reference_encode(text or ""),
            len(ids),
            True,
            "▁" not in (text or ""),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df.select("doc_id", "ids", "n_tokens", "parity", "round_trip"), expected
    )
    assert clashing_columns_preserved(encoded_df)
    plan = get_executed_plan(encoded_df)
    assert "Exchange" not in plan and plan.count("MapInArrow") == 1

    decoded_df = decode_pieces(encoded_df.select("doc_id", "ids"), MODEL_FILE).drop(
        "ids"
    )
    assert_same_rows(
        decoded_df, [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows]
    )


def test_parity_check_finds_mismatched_ids(table):
    df = table(
        "text string, ids array<int>", [("the", [272]), ("the", [273]), (None, [])]
    )
    assert to_sorted_rows(find_parity_failures(df, MODEL_FILE)) == [("the", [273])]


def test_handles_null_and_out_of_range_ids_and_empty_tables(table):
    df = table(
        "n int, ids array<int>", [(0, None), (1, [None]), (2, [-1, 32_000]), (3, [])]
    )
    texts = [text for _, _, text in to_sorted_rows(decode_pieces(df, MODEL_FILE))]
    assert texts == [None, " ⁇ ", " ⁇  ⁇ ", ""]
    assert (
        decode_pieces(
            encode_pieces(table(DOCS_SCHEMA, []), MODEL_FILE), MODEL_FILE
        ).collect()
        == []
    )
