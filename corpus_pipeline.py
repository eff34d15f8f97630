"""Turn raw documents into token ids: language filter, near-dedup, source mix, SentencePiece.

Every stage processes full texts, accepts null and duplicate ids, preserves extra columns, and
returns no rows for an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlight.llm.columns import word_count
from churnlight.llm.jaccard import drop_near_duplicates
from churnlight.llm.language import drop_rejected, fit_language_model
from churnlight.llm.mixing import plan_mix, sampling_hash
from churnlight.llm.pieces import encode_pieces
from churnlight.llm.queries import PIECE_MODEL, is_held_out, source_weights
from churnlight.llm.vocabularies import vocabulary_path
from churnlight.sources.scratch import Workspace, materialize
from churnlight.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop the documents it rejects.

    Texts that are null or have no letters are also dropped. Unlabelled ones are scored as usual.
    """
    return drop_rejected(docs, fit_language_model(docs.filter(~is_held_out())))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near-duplicates.

    Identical rows are kept once. Documents without words never count as duplicates, so all remain.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so word counts per source match the standard weights.

    Null is treated as a separate source, and a source without words contributes no documents.
    """
    sources = F.array("source")
    hash_col = sampling_hash()
    return plan_mix(docs, sources, word_count(), hash_col, source_weights).apply(
        docs, sources, hash_col
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with SentencePiece ids and check the round trip. Null yields no ids."""
    return encode_pieces(docs, vocabulary_path(PIECE_MODEL))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents`` in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = PIPELINE_STAGES
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
