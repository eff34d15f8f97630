"""Test language identification on synthetic languages that differ only in letter frequencies."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnlight.llm import language
from churnlight.llm.language import (
    drop_rejected,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    prose,
    with_clashing_columns,
)
from tests.support import get_executed_plan, to_sorted_rows

LABELLED_SCHEMA = "text string, lang string"
LETTERS_BY_LANGUAGE = {"aa": "aaabbbcdefg", "cc": "abcccdddefg", "ee": "abcdeeefffg"}


def make_labelled_samples(
    n_texts: int, n_words: int, first_seed: int
) -> list[tuple[str, str]]:
    seeded_langs = enumerate([*LETTERS_BY_LANGUAGE] * n_texts, first_seed)
    return [
        (prose(n_words, seed, LETTERS_BY_LANGUAGE[lang]), lang)
        for seed, lang in seeded_langs
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_samples(60, 150, 0) + [
        (None, "xx"),
        ("123 ?", "xx"),
        ("abc", None),
    ]
    return fit_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))


def test_held_out_texts_are_classified_correctly_and_accepted(model, table):
    rows = make_labelled_samples(100, 25, 1_000) + make_labelled_samples(
        1, 30_000, 2_000
    )
    predictions = identify_languages(table(LABELLED_SCHEMA, rows), model)
    assert model.languages == tuple(LETTERS_BY_LANGUAGE)
    assert all(
        row.lang_pred == row.lang and not row.rejected for row in predictions.collect()
    )
    assert "Exchange" not in get_executed_plan(predictions)


def test_scores_are_calibrated_and_rejection_improves_accuracy(model):
    texts, labels = zip(
        *[
            row
            for n in (1, 2, 4, 8, 16)
            for row in make_labelled_samples(200, n, 5_000 * n)
        ]
    )
    predictions, scores, rejected = map(
        np.array, model.predict(pa.array(texts)).flatten()
    )
    is_correct = predictions == np.array(labels)
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert (
        is_correct[~rejected].mean() > is_correct.mean() > is_correct[rejected].mean()
    )


def test_reloaded_model_returns_same_predictions(spark, model, table, tmp_path):
    language.save_language_model(spark, model, str(tmp_path))
    loaded = language.load_language_model(spark, str(tmp_path))
    docs = table(
        LABELLED_SCHEMA,
        make_labelled_samples(30, 2, 9_000)
        + [(text, None) for text in EDGE_CASE_TEXTS],
    )
    assert loaded.languages == model.languages
    assert to_sorted_rows(identify_languages(docs, loaded)) == to_sorted_rows(
        identify_languages(docs, model)
    )


def test_handles_edge_case_rows(model, table):
    known_text = prose(30, 0, LETTERS_BY_LANGUAGE["aa"])
    unknown_text = prose(30, 0, "абвгдежз")
    rows = [(0, None), (1, ""), (2, "12 $ 🙂 …"), (3, unknown_text)]
    rows += [(None, known_text), (None, known_text.upper())]
    docs = with_clashing_columns(table(DOCS_SCHEMA, rows)).withColumn(
        "score", F.lit("own")
    )
    predictions = identify_languages(docs, model)
    result = to_sorted_rows(
        predictions.select("doc_id", "lang_pred", "score", "rejected")
    )
    assert result[:3] == [(doc_id, "und", 0, True) for doc_id in range(3)]
    assert result[3][1] in LETTERS_BY_LANGUAGE and result[3][3]
    assert result[4] == result[5] == (None, "aa", pytest.approx(1, abs=0.2), False)
    assert clashing_columns_preserved(predictions)
    assert to_sorted_rows(drop_rejected(docs, model)) == to_sorted_rows(
        docs.filter("doc_id is null")
    )
    scores = (
        identify_languages(table(DOCS_SCHEMA, enumerate(EDGE_CASE_TEXTS)), model)
        .select("score")
        .collect()
    )
    assert all(0 <= score <= 1 for (score,) in scores)
    assert identify_languages(table(DOCS_SCHEMA, []), model).collect() == []


@pytest.mark.parametrize(
    "rows, answer", [([], ("und", 0, True)), ([("a", "x")], ("x", 1, False))]
)
def test_fits_with_zero_or_one_language(table, rows, answer):
    model = fit_language_model(table(LABELLED_SCHEMA, rows), steps=5)
    assert to_sorted_rows(
        identify_languages(table(DOCS_SCHEMA, [(1, "a")]), model)
    ) == [(1, "a", *answer)]


def test_training_sample_is_bounded_balanced_and_deterministic(table, monkeypatch):
    monkeypatch.setattr(
        language, "train", lambda texts, labels, seed: (texts.to_pylist(), labels)
    )
    rows = [(f"common {n:04d}", "big") for n in range(3_000)] + [
        ("copy", "big")
    ] * 1_000
    rows += [(f"scarce {n:04d}", "small") for n in range(60)] + [("x" * 5_000, "small")]
    texts, labels = fit_language_model(
        table(LABELLED_SCHEMA, rows), max_documents=100, max_bytes=4_000
    )
    assert (
        99 <= len(set(texts)) == len(texts) <= 100 and 35 <= labels.count("small") <= 60
    )
    reordered_df = table(LABELLED_SCHEMA, rows[::-1]).repartition(3)
    assert fit_language_model(reordered_df, max_documents=100, max_bytes=4_000) == (
        texts,
        labels,
    )
    assert 500 < len("".join(fit_language_model(reordered_df, max_bytes=550)[0])) <= 550
