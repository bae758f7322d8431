"""Test Bradley-Terry weight fitting and quality thresholds on prose and corrupted text."""

import numpy as np
import pytest

from lakeprep.llm.preference import (
    fit_weights,
    fit_from_labels,
    fit_from_preferences,
    score_quality,
)
from lakeprep.operators.reshape import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus_df,
    generate_text,
)

TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text[:60]}\n" * 20,
)


def create_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, quality int")


def test_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([1.5, -0.7, 0.0])
    differences = rng.normal(size=(400_000, 3))
    first_preferred = rng.random(400_000) < 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    fitted_weights = fit_weights(
        np.where(first_preferred[:, None], differences, -differences)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.02)


@pytest.mark.parametrize("sample_size", [20_000, 15])
def test_classifies_unlabelled_documents(spark, sample_size):
    quality = [int(n % 4 > 0) for n in range(240)]
    texts = [generate_text(n, 60 + n) for n in range(240)]
    texts = [
        text if quality[n] else TEXT_CORRUPTIONS[n % 3](text)
        for n, text in enumerate(texts)
    ]
    documents_df = create_corpus_df(
        spark, [*texts, generate_text(999, 200_000), *EDGE_CASE_TEXTS]
    )
    labels = [
        *enumerate(quality[:120]),
        (1, 1),
        (None, 0),
        (200, None),
        (201, 7),
        (5000, 0),
    ]
    model = fit_from_labels(documents_df, create_labels_df(spark, labels), sample_size)

    actual = collect_sorted_by_id(score_quality(documents_df, model))
    assert [row.predicted for row in actual[:241]] == [*quality, 1]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    assert model.rejected_share == pytest.approx(
        np.mean([1 - row.predicted for row in actual])
    )
    assert actual[241].score == actual[242].score


def test_duplicates_do_not_bias_training_sample(spark):
    def fit_with_copies(n_copies):
        texts = [generate_text(n, 80) for n in range(5)] * n_copies + [
            generate_text(9, 80).upper()
        ]
        labels_df = create_labels_df(
            spark, [(n, int(not text.isupper())) for n, text in enumerate(texts)]
        )
        return fit_from_labels(
            create_corpus_df(spark, texts), labels_df, sample_size=5
        ).weights

    assert fit_with_copies(20) == pytest.approx(fit_with_copies(1))


def test_preference_model_ranks_documents_and_rejects_bottom_quantile(spark):
    def generate_noisy_text(seed, level):
        return generate_text(seed, 200).replace(" ", " ## ", 20 * level)

    pairs = [
        (generate_noisy_text(n, n % 9), generate_noisy_text(-n, n % 9 + 1))
        for n in range(1, 200)
    ]
    documents_df = create_corpus_df(
        spark, [generate_noisy_text(1000, level) for level in range(10)]
    )
    pairs = create_literal_df(
        spark, [*pairs, (None, None)], "preferred string, other string"
    )
    actual = collect_sorted_by_id(
        score_quality(documents_df, fit_from_preferences(documents_df, pairs, 0.3))
    )
    assert [row.predicted for row in actual] == [1] * 7 + [0] * 3
    assert actual == sorted(actual, key=lambda row: -row.score)


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)], [(0, 0), (0, 1)]])
def test_keeps_all_documents_when_labels_imply_no_preference(spark, labels):
    documents_df = create_corpus_df(spark, ["some text", "OTHER $$$", None])
    scored_df = score_quality(
        documents_df, fit_from_labels(documents_df, create_labels_df(spark, labels))
    )
    assert [row.predicted for row in scored_df.collect()] == [1, 1, 1]
