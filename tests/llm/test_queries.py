"""Test the built-in corpus queries and pipeline on the standard tables plus edge-case rows."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from churnlight.llm import queries, queries_sql
from churnlight.llm.vocabularies import vocabulary_path
from churnlight.sources.scratch import materialize
from churnlight.sources.tables import read_table
from tests.llm.support import INTERNAL_COLUMN_NAMES
from tests.support import assert_same_rows, read_frame, run_sql, to_pandas


@pytest.fixture(scope="module")
def folder(tables, tmp_path_factory):
    edge_case_rows = {
        "documents": [
            {"doc_id": 10**6},
            {"doc_id": 10**6 + 1, "text": "1 2 3", "source": "src1"},
        ],
        "embeddings": [
            {"vec_id": 10**6},
            {"vec_id": 10**6 + 20, "embedding": [0.0] * 64},
        ],
    }
    folder = tmp_path_factory.mktemp("corpus")
    for name, rows in edge_case_rows.items():
        original = pq.read_table(f"{tables}/{name}.parquet")
        if name == "embeddings":
            rows += [
                row | {"vec_id": -1 - row["vec_id"]}
                for row in original[:30].to_pylist()
            ]
        combined = pa.concat_tables(
            [original, pa.Table.from_pylist(rows, original.schema)]
        )
        pq.write_table(combined, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def beside_docs(spark, folder):
    """Return a function that runs a query and joins its result to the documents, ordered by doc_id."""
    docs = read_frame(folder, "documents").fillna({"text": ""}).sort_values("doc_id")

    def run_and_join(query):
        result = to_pandas(query(spark, folder))
        assert sorted(result.doc_id) == list(docs.doc_id)
        return docs.merge(result, on="doc_id")

    return run_and_join


@pytest.mark.parametrize("name", ["near_duplicate_texts", "near_duplicate_embeddings"])
def test_near_duplicates_match_reference_sql(spark, folder, name):
    expected = run_sql(getattr(queries_sql, name.upper()), folder)
    assert len(set(expected["component_id"].to_pylist())) < len(expected)
    assert_same_rows(getattr(queries, name)(spark, folder), expected)


def test_shards_are_balanced(beside_docs):
    rows = beside_docs(queries.balanced_shards)
    assert list(rows["size"]) == [len(text.encode()) + 16 for text in rows.text]
    assert list(rows.text_crc32) == [zlib.crc32(text.encode()) for text in rows.text]
    loads = rows.groupby("shard")["size"].sum()
    assert list(loads.index) == list(range(40)) and loads.max() < 1.01 * loads.min()
    assert rows.groupby("text").shard.nunique().max() == 1


def test_token_files_and_counts_match_reference_tokenizer(beside_docs):
    packed = beside_docs(queries.packed_token_files)
    counts = beside_docs(queries.token_counts)
    tokenizer = Tokenizer.from_file(str(vocabulary_path(queries.BYTE_VOCABULARY)))
    ids = [[*encoding.ids, 0] for encoding in tokenizer.encode_batch(list(packed.text))]
    assert list(packed.ids_crc32) == [
        zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids
    ]
    assert list(packed.n_tokens) == list(counts.n_tokens + 1) == list(map(len, ids))
    assert list(packed.start) == list(packed.n_tokens.cumsum() - packed.n_tokens)
    assert list(counts.over_limit) == [len(token_ids) > 513 for token_ids in ids]


def test_detects_all_license_notices(beside_docs):
    rows = beside_docs(queries.document_licenses)
    has_notice = rows.text.str.contains(
        r"(?m)(?:icensed|eleased) under .*\.$|^All rights reserved"
    )
    assert has_notice.any() and list(rows.licenses.map(len) > 0) == list(has_notice)


def test_identifies_languages_of_held_out_documents(beside_docs):
    rows = beside_docs(queries.document_languages)
    assert list(rows.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.doc_id
    ]
    held_out = rows[rows.held_out & rows.lang.notna()]
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.99 and held_out.rejected.mean() < 0.01
    assert list(rows.lang_pred[-2:]) == ["und", "und"]


def test_sentencepiece_round_trips_all_texts(beside_docs):
    rows = beside_docs(queries.sentence_pieces)
    assert rows.parity.all() and rows.round_trip.all()


def test_source_mix_is_within_tolerance_of_targets(beside_docs):
    rows = beside_docs(queries.source_mix)
    assert list(rows["size"]) == [
        len(re.findall(r"[^ \t-\r]+", text)) for text in rows.text
    ]
    assert (rows.taken <= 3 * rows["size"]).all()
    sources = rows.dropna(subset="source").groupby("source")
    weights = np.resize([5, 2, 1], len(sources))
    targets = rows["size"].sum() * weights / weights.sum()
    assert list(sources.target.first()) == pytest.approx(targets)
    assert list(sources.source_size.first()) == list(sources["size"].sum())
    assert list(sources.taken.sum()) == pytest.approx(targets, rel=0.01)


def test_nearest_neighbours_have_high_recall(spark, folder):
    vectors = (
        read_frame(folder, "embeddings").query("vec_id < 1e6").sort_values("vec_id")
    )
    ids = vectors.vec_id.to_numpy()
    embeddings = np.stack(vectors.embedding).astype(float)
    scores = np.where(np.eye(len(ids)), -np.inf, (embeddings @ embeddings.T).round(12))
    top_k = ids[np.argsort(-scores, kind="stable")[:, :20]]
    expected = {
        (query_id, vec_id)
        for query_id, row in zip(ids, top_k)
        if query_id % 20 == 0
        for vec_id in row
    }
    actual = (
        queries.nearest_neighbours(spark, folder).select("query_id", "vec_id").collect()
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.98 * len(
        expected
    )


def test_each_pipeline_stage_consumes_previous_stage_output(spark, folder):
    stage_dfs = [read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, mixed, encoded = map(to_pandas, stage_dfs)

    assert filtered.doc_id.max() < 10**6 and len(filtered) > 0.99 * len(raw)
    components = (
        run_sql(queries_sql.NEAR_DUPLICATE_TEXTS, folder).to_pandas().merge(filtered)
    )
    assert sorted(deduplicated.doc_id) == sorted(
        components.groupby("component_id").doc_id.min()
    )
    assert set(mixed.doc_id) < set(
        deduplicated.doc_id
    ) and mixed.doc_id.value_counts().max() in (2, 3)
    encode = SentencePieceProcessor(
        model_file=str(vocabulary_path(queries.PIECE_MODEL))
    ).encode
    expected = list(zip(mixed.doc_id, encode(list(mixed.text))))
    assert sorted(zip(encoded.doc_id, map(list, encoded.ids))) == sorted(expected)
    assert_same_rows(
        corpus_pipeline.run(spark, folder).select("doc_id", "ids"), expected
    )


ROW_LEVEL_QUERIES = [
    queries.balanced_shards,
    queries.packed_token_files,
    queries.near_duplicate_texts,
    queries.near_duplicate_embeddings,
    queries.document_licenses,
    queries.document_languages,
    queries.sentence_pieces,
    queries.source_mix,
    queries.token_counts,
]


@pytest.mark.parametrize("n_rows", [0, 3], ids=["empty", "all null"])
def test_queries_handle_empty_and_all_null_tables(spark, folder, tmp_path, n_rows):
    for name in ("documents", "embeddings"):
        schema = pq.read_schema(f"{folder}/{name}.parquet")
        schema = pa.schema(
            [
                *schema,
                *[(column_name, pa.string()) for column_name in INTERNAL_COLUMN_NAMES],
            ]
        )
        pq.write_table(
            pa.Table.from_pylist([{}] * n_rows, schema), tmp_path / f"{name}.parquet"
        )
    for query in ROW_LEVEL_QUERIES:
        assert len(query(spark, str(tmp_path)).collect()) == n_rows
    assert queries.nearest_neighbours(spark, str(tmp_path)).collect() == []
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    docs = read_table(spark, str(tmp_path), "documents")
    row_counts = [
        len(stage(spark, docs, str(tmp_path)).collect())
        for _, stage in corpus_pipeline.PIPELINE_STAGES
    ]
    assert row_counts == [0, n_rows, 0, n_rows]
