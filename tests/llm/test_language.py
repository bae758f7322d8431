"""Test mixed-language identification on held-out texts in synthetic languages."""

import numpy as np
import pytest

from lakeprep.llm import language
from lakeprep.llm.language import identify_languages, fit_language_model
from lakeprep.operators.reshape import create_literal_df
from tests.llm.support import (
    SYLLABLES,
    collect_sorted_by_id,
    create_corpus_df,
    generate_text,
)


def create_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (lang, generate_text(seed, 200, lang))
        for lang in SYLLABLES
        for seed in range(10)
    ]
    return create_labelled_df(
        spark, [*rows, (None, "unlabelled"), ("aa", None), ("digits", "123")]
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples)


def predict_languages(spark, model, texts):
    return collect_sorted_by_id(
        identify_languages(create_corpus_df(spark, texts), model)
    )


def test_detects_single_language_in_monolingual_text(spark, model):
    cases = [(lang, n_words) for lang in SYLLABLES for n_words in (3, 40, 100_000)]
    predictions = predict_languages(
        spark, model, [generate_text(99, n_words, lang) for lang, n_words in cases]
    )
    assert [row.languages for row in predictions] == [
        [(lang, 1.0)] for lang, _ in cases
    ]


def test_shares_are_proportional_to_segment_lengths(spark, model):
    segments = {
        "bb": generate_text(50, 500, "bb"),
        "aa": generate_text(51, 300, "aa"),
        "cc": generate_text(52, 100, "cc"),
    }
    [row] = predict_languages(spark, model, [" ".join(segments.values())])
    expected_shares = [len(segment) / len(row.text) for segment in segments.values()]
    assert [detected.lang for detected in row.languages] == list(segments)
    assert [detected.share for detected in row.languages] == pytest.approx(
        expected_shares, abs=0.02
    )
    assert (row.lang_pred, row.score) == row.languages[0]


def test_short_foreign_phrase_does_not_add_a_language(spark, model):
    [row] = predict_languages(
        spark,
        model,
        [
            f"{generate_text(60, 200)} {generate_text(61, 3, 'cc')} {generate_text(62, 200)}"
        ],
    )
    assert row.languages == [("aa", 1.0)]


def test_text_without_letters_is_undetermined(spark, model):
    predictions = predict_languages(spark, model, [None, "", "12 + 3!", "😀", "語"])
    assert [(row.lang_pred, row.score) for row in predictions[:4]] == [("und", 0.0)] * 4
    assert predictions[4].lang_pred in model.languages == list(SYLLABLES)


def test_breaks_ties_by_language_name(spark):
    tied_model = fit_language_model(
        create_labelled_df(spark, [("y", "same text"), ("x", "same text")])
    )
    assert predict_languages(spark, tied_model, ["same"])[0].lang_pred == "x"


def test_predicts_undetermined_without_training_data(spark):
    assert (
        predict_languages(
            spark, fit_language_model(create_labelled_df(spark, [])), ["text"]
        )[0].lang_pred
        == "und"
    )


def test_model_does_not_depend_on_partitioning(examples, model):
    assert np.array_equal(
        fit_language_model(examples.coalesce(1)).log_probabilities,
        model.log_probabilities,
    )


def test_model_size_is_bounded_across_languages(spark, examples, monkeypatch):
    monkeypatch.setattr(language, "MODEL_CELLS", 1 << 14)
    small_model = fit_language_model(examples)
    assert small_model.log_probabilities.size <= 1 << 14
    assert (
        predict_languages(spark, small_model, [generate_text(70, 30, "bb")])[
            0
        ].lang_pred
        == "bb"
    )
