"""Predefined corpus queries over the ``documents`` and ``embeddings`` tables in a directory."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlight.llm.columns import byte_count, digest, word_count
from churnlight.llm.embedding_dedup import embedding_components
from churnlight.llm.flow import Source
from churnlight.llm.graph_search import search_with_recall
from churnlight.llm.jaccard import jaccard_components
from churnlight.llm.language import fit_language_model, identify_languages
from churnlight.llm.licenses import scan_licenses
from churnlight.llm.mixing import plan_mix, sampling_hash
from churnlight.llm.neighbour_graph import build_graph
from churnlight.llm.pieces import encode_pieces
from churnlight.llm.sharding import assign_shards
from churnlight.llm.token_counts import TokenCountCache, count_tokens
from churnlight.llm.token_export import read_tokens, write_tokens
from churnlight.llm.vocabularies import vocabulary_path
from churnlight.sources.scratch import materialize, scratch_folder
from churnlight.sources.tables import read_table

N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 0
CONTEXT_TOKENS = 512
DUPLICATE_COSINE = 0.93
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_STRIDE = 20
N_NEIGHBOURS = 20


def source_weights(sources: list[Source]) -> dict[Source, int]:
    """Assign the default weights to a sorted list of sources, cycling through 5, 2, 1."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def balanced_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Assign documents to slots in 40 shards balanced by bytes, co-locating duplicates."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, table_dir, "documents").select(
        "doc_id",
        (byte_count() + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        digest(text).alias("content"),
    )
    return assign_shards(docs, N_SHARDS, F.col("content"), F.col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_token_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the corpus as token files and return each document's offset, length and checksum."""
    output_dir = scratch_folder(spark)
    docs = read_table(spark, table_dir, "documents")
    write_tokens(docs, output_dir, vocabulary_path(BYTE_VOCABULARY), END_ID)
    tokens = read_tokens(spark, output_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.75 on five-word shingles."""
    return jaccard_components(read_table(spark, table_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each vector's match count and component within its label, at cosine >= 0.93."""
    vectors = read_table(spark, table_dir, "embeddings")
    return embedding_components(vectors, DUPLICATE_COSINE, within="label")


def document_licenses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Detect known licence texts and licence notices in each document."""
    return scan_licenses(read_table(spark, table_dir, "documents"))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out set."""
    docs = read_table(spark, table_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out()))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def sentence_pieces(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids with parity and round-trip flags."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, vocabulary_path(PIECE_MODEL))


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sample whole documents by the default source weights and report the words taken from each."""
    docs = read_table(spark, table_dir, "documents")
    docs = materialize(
        docs.select(
            "doc_id",
            "source",
            word_count().alias("size"),
            sampling_hash().alias("draw"),
        )
    )
    sources = F.array("source")
    size = F.col("size")
    sample_hash = F.col("draw")
    plan = plan_mix(docs, sources, size, sample_hash, source_weights)
    usage = plan.with_uses(docs, sources, sample_hash)
    summary = plan.summary(spark)
    n_copies = F.size("taken_for")
    return usage.join(summary, usage.source.eqNullSafe(summary.source)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (size * n_copies).alias("taken"),
        n_copies.alias("copies"),
    )


def token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the 512-token context limit."""
    cache = TokenCountCache(
        spark, scratch_folder(spark), vocabulary_path(BYTE_VOCABULARY)
    )
    counts = count_tokens(read_table(spark, table_dir, "documents"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_neighbours(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding itself."""
    vectors = read_table(spark, table_dir, "embeddings")
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0).toDF(
        "query_id", "embedding"
    )
    neighbours, recall = search_with_recall(build_graph(vectors), queries, N_NEIGHBOURS)
    return neighbours.withColumn("measured_recall", F.lit(recall))
