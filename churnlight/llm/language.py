"""Language identification: fit a model on a bounded sample and label every document."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlight.llm.arrays import iter_text_slices, combine_chunks
from churnlight.llm.columns import byte_count, text_or_empty, with_struct_fields
from churnlight.llm.fragments import WorkerSingleton
from churnlight.llm.keyed import salted_join, deduplicate_for_keys
from churnlight.llm.language_model import LanguageModel, train
from churnlight.sources.scratch import Workspace
from churnlight.sources.small import create_local_dataframe
from churnlight.sources.tables import read_table, write_table

MAX_DOCUMENTS = 4_000
MAX_BYTES = 16 << 20
MODEL_TABLE = "language_model"


def fit_language_model(
    docs: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
    seed: int = 0,
    **settings,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of a sample of documents.

    The sample has at most ``max_documents`` complete texts and ``max_bytes`` in total. It is drawn
    by seeded hash, roughly balanced across languages, and deduplicated. Rows with a null label or
    no letters are excluded; if none remain, the model has no languages. ``settings`` are passed to
    ``language_model.train``.
    """
    labelled = docs.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    labelled = labelled.withColumn("draw", F.xxhash64(F.lit(seed), "lang", "text"))
    key_rows = [
        (key,) for key in _stratified_sample_keys(labelled, max_documents, max_bytes)
    ]
    sample_keys = create_local_dataframe(docs.sparkSession, key_rows, "draw long")
    sample = (
        deduplicate_for_keys(labelled, "draw", sample_keys).toArrow().sort_by("draw")
    )
    return train(
        combine_chunks(sample["text"]),
        sample["lang"].to_pylist(),
        seed=seed,
        **settings,
    )


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Save a model so later batches are scored consistently. ``folder`` must not contain one."""
    write_table(
        create_local_dataframe(spark, [(model.to_bytes(),)], "content binary"),
        folder,
        MODEL_TABLE,
    )


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model written by ``save_language_model``, including its rejection thresholds."""
    return LanguageModel.from_bytes(
        read_table(spark, folder, MODEL_TABLE).first().content
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag.

    Predictions depend only on the full text. ``lang_pred`` is the most probable trained language,
    with ties broken alphabetically, even if the row is ``rejected`` for low confidence. Texts that
    are null or have no letters are labelled ``und`` with score 0 and rejected. Rows are labelled
    independently without a shuffle, so duplicates are preserved and empty input returns no rows.
    """
    return with_struct_fields(docs, _prediction(docs, model))


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, preserving the input schema."""
    return docs.filter(~_prediction(docs, model).rejected)


def _prediction(docs: DataFrame, model: LanguageModel) -> Column:
    shared_model = WorkerSingleton(
        docs.sparkSession, cloudpickle.loads, cloudpickle.dumps(model)
    )

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                shared_model.get().predict(texts[span])
                for span in iter_text_slices(texts)
            ]
        )

    return predict(text_or_empty())


def _stratified_sample_keys(
    labelled: DataFrame, max_documents: int, max_bytes: int
) -> Iterator[int]:
    """Yield sample keys, interleaving languages by each text's expected rank in its language."""
    with Workspace(labelled.sparkSession) as workspace:
        texts = labelled.select(
            "lang", "draw", byte_count().alias("n_bytes")
        ).distinct()
        texts = workspace.store(texts)
        with_counts = salted_join(
            texts, texts.groupBy("lang").count(), "lang", ["draw"]
        )
        ranked = with_counts.withColumn(
            "turn", (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
        )
        top_ranked = ranked.filter(F.col("turn") <= max_documents).orderBy(
            "turn", "draw"
        )
        candidates = top_ranked.select("draw", "n_bytes").take(max_documents)
    for key, n_bytes in candidates:
        if n_bytes <= max_bytes:
            max_bytes -= n_bytes
            yield key
