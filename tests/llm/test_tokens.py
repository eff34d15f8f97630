"""Test token files and token counts against full-text encoding by the reference tokenizers."""

import io
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from churnlight.llm import fragments, pfor
from churnlight.llm.arrays import list_column, lengths_to_offsets
from churnlight.llm.token_counts import TokenCountCache, count_tokens
from churnlight.llm.token_export import read_tokens, write_tokens
from churnlight.llm.token_file import TokenFileError, TokenFileReader, TokenFileWriter
from churnlight.llm.vocabularies import json_encoder, vocabulary_path
from churnlight.session import run_concurrently
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, prose, with_clashing_columns
from tests.support import assert_same_rows, to_sorted_rows, measure_execution

BYTE_BPE_PATH = vocabulary_path("byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　'.,|<>01asté世🙂",
    "'ll",
    "<|endoftext|>",
    "the",
]
ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, prose(30_000, 0), *(prose(n, n) for n in range(60))], -5
    ),
    *[(None, "no id"), (7_000, "twice"), (7_000, "twice"), (2**62, "one")],
]


def load_reference_encoder(path):
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path)).encode
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return load_reference_encoder(BYTE_BPE_PATH)


@pytest.fixture(scope="module")
def encoder():
    return json_encoder(BYTE_BPE_PATH.read_bytes())


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=30
        ).map("".join)
    )
)
def test_fragment_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids = list_column(*encoder.encode(pa.array(texts, pa.string())))
    assert ids.to_pylist() == list(map(encode, texts))


def test_fragment_cache_eviction_preserves_token_ids(encoder, encode, monkeypatch):
    monkeypatch.setattr(fragments, "MEMO_BYTES", 2_000)
    for text in [prose(500, seed % 2) for seed in range(4)]:
        assert encoder.encode(pa.array([text]))[0].tolist() == encode(text)


@pytest.mark.parametrize("percentile", [0, 50, 90, 100])
def test_pfor_blocks_round_trip_at_every_bit_width(percentile):
    rng = np.random.default_rng(0)
    blocks = np.array(
        [rng.integers(1 << bits, size=pfor.BLOCK) for bits in range(33)] * 2
    )
    blocks[33:, ::17] = rng.integers(1 << 32, size=(33, 16))
    for batch in (
        blocks,
        blocks[:1],
        blocks[:9] + 1_000,
        np.full((2, pfor.BLOCK), 2**32 - 1),
    ):
        data, sizes = pfor.encode_blocks(batch.astype(np.uint32), percentile)
        assert np.array_equal(
            pfor.decode_blocks(data, lengths_to_offsets(sizes)[:-1]), batch
        )


def test_pfor_patches_outlier_without_increasing_bit_width():
    block = np.full((1, pfor.BLOCK), 1_000, np.uint32)
    block[0, 1::2] += 1
    block[0, 6] += 600
    data, _ = pfor.encode_blocks(block)
    header = (1_000).to_bytes(4, "little") + bytes([1, 1, 2])
    bit_plane = bytes([0b10101010] * 32)
    assert data.tobytes() == header + bit_plane + bytes([6]) + (300).to_bytes(
        2, "little"
    )


def test_reader_supports_random_access_and_rejects_truncated_files():
    ids = np.random.default_rng(1).zipf(1.3, 2_000) % 50_000
    stream = io.BytesIO()
    writer = TokenFileWriter(stream)
    writer.append(pa.array([None, 4]), ids[:100], np.array([1, 99]))
    writer.append(pa.array([9]), ids[100:], np.array([1_900]))
    writer.finish()
    reader = TokenFileReader(stream)
    assert reader.doc_ids.to_pylist() == [None, 4, 9]
    assert reader.starts.tolist() == [0, 1, 100, 2_000]
    for start, end in [(0, 2_000), (0, 256), (255, 257), (512, 512), (1_999, 2_000)]:
        assert np.array_equal(reader.read(start, end), ids[start:end])
    with pytest.raises(IndexError):
        reader.read(0, 2_001)
    for truncated in (b"", stream.getvalue()[:-1]):
        with pytest.raises(TokenFileError):
            TokenFileReader(io.BytesIO(truncated))


def test_export_contains_all_token_ids_in_order(
    spark, table, tmp_path, encode, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    export_dir = tmp_path / "with space"
    docs = with_clashing_columns(table(DOCS_SCHEMA, ROWS)).repartition(3)
    manifest = write_tokens(
        docs, str(export_dir), BYTE_BPE_PATH, end_id=0, tokens_per_file=500
    )
    assert manifest.count() > manifest.select("part").distinct().count() > 1
    (export_dir / "data" / "000000-0000-lost-attempt.pfor").write_bytes(b"half written")

    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0]))
    ids = [np.array([*encode(text or ""), 0], "<u4") for _, text in sorted_rows]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(
        [doc_id for doc_id, _ in sorted_rows], offsets, map(len, ids), map(bytes, ids)
    )
    assert_same_rows(read_tokens(spark, str(export_dir)), expected)


def test_duplicate_rows_are_written_across_multiple_tasks(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = spark.range(0, 1_600, 1, 16).selectExpr("7L AS doc_id", "'again' AS text")
    manifest = write_tokens(docs, str(tmp_path), BYTE_BPE_PATH, end_id=0)
    assert max(row.n_documents for row in manifest.collect()) < 800
    offsets = [row.start for row in read_tokens(spark, str(tmp_path)).collect()]
    assert sorted(offsets) == list(range(0, 3_200, 2))


def test_export_and_count_handle_empty_tables(spark, table, tmp_path):
    write_tokens(
        table(DOCS_SCHEMA, []), str(tmp_path / "export"), BYTE_BPE_PATH, end_id=0
    )
    assert read_tokens(spark, str(tmp_path / "export")).collect() == []
    cache = TokenCountCache(spark, str(tmp_path / "cache"), BYTE_BPE_PATH)
    assert count_tokens(table(DOCS_SCHEMA, []), cache).collect() == []


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(spark, table, tmp_path, name):
    path = vocabulary_path(name)
    encode = load_reference_encoder(path)
    cache = TokenCountCache(spark, str(tmp_path), path)
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in ROWS
    ]
    assert_same_rows(
        count_tokens(with_clashing_columns(table(DOCS_SCHEMA, ROWS)), cache), expected
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, table, tmp_path):
    def get_counts(texts, path=BYTE_BPE_PATH, text="text"):
        cache = TokenCountCache(spark, str(tmp_path), path)
        counts_df = count_tokens(table(DOCS_SCHEMA, enumerate(texts)), cache, text)
        return [n_tokens for _, _, n_tokens in to_sorted_rows(counts_df)]

    assert get_counts(["a b", "a b", None, ""]) == [2, 2, 0, 0]
    (partition_dir,) = tmp_path.glob("tokenizer=*")
    assert sorted(pd.read_parquet(partition_dir).n_tokens) == [0, 2]

    # Inject a sentinel count to verify that hits are served from the cache.
    entries = pd.read_parquet(partition_dir).query("n_tokens == 2")
    entries.assign(n_tokens=-7).to_parquet(
        partition_dir / "planted.parquet", index=False
    )
    assert get_counts(["a b", "a b c", "a b c"]) == [-7, 3, 3]
    assert get_counts([" a b "], text=F.trim("text")) == [-7]
    assert sorted(pd.read_parquet(partition_dir).n_tokens) == [-7, 0, 2, 3]
    assert get_counts(["a b"], vocabulary_path("word_bpe_49k.json")) == [2]


def test_concurrent_runs_can_share_cache(spark, table, tmp_path, encode):
    def get_counts(rows):
        cache = TokenCountCache(spark, str(tmp_path), BYTE_BPE_PATH)
        return to_sorted_rows(
            count_tokens(table(DOCS_SCHEMA, rows), cache).drop("n_bytes")
        )

    batches = [
        [(n, prose(20, n)) for n in range(start, start + 30)]
        for start in (0, 20, 40, 60)
    ]
    results = run_concurrently(spark, [partial(get_counts, rows) for rows in batches])
    assert results == [
        to_sorted_rows((n, len(encode(text))) for n, text in rows) for rows in batches
    ]
    assert (
        TokenCountCache(spark, str(tmp_path), BYTE_BPE_PATH)
        .entries()
        .distinct()
        .count()
        == 90
    )


def test_small_batch_scans_large_cache_once_without_shuffling_it(
    spark, table, tmp_path
):
    cache = TokenCountCache(spark, str(tmp_path), BYTE_BPE_PATH)
    count_tokens(
        spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text"), cache
    )
    metrics = measure_execution(
        spark,
        lambda: count_tokens(table(DOCS_SCHEMA, [(1, "7"), (2, "x")]), cache).collect(),
    )
    assert metrics.rows_shuffled < 200 and 20_000 <= metrics.rows_read < 21_000


def test_invalid_utf8_bytes_are_replaced(spark, tmp_path, encode):
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")
    counts_df = count_tokens(docs, TokenCountCache(spark, str(tmp_path), BYTE_BPE_PATH))
    assert to_sorted_rows(counts_df) == [(1, 5, len(encode("a�b")))]
