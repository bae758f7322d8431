"""A quality classifier trained on pairwise document preferences.

In the Bradley-Terry model, the probability that one document is preferred to another is the
logistic function of the difference in their strengths. Strength is a linear score over a few text
features, so the weights are fitted by logistic regression on feature differences. Differences do
not determine an intercept, so the rejection threshold is a quantile of the corpus's linear scores.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.arrays import (
    to_list_array,
    row_histograms,
    row_sums,
    offsets_to_row_indices,
    split_words,
)
from lakeprep.llm.frames import to_valid_utf8
from lakeprep.llm.text_statistics import (
    CHARACTER_CLASSES,
    compute_base_counts,
    character_histograms,
)
from lakeprep.llm.udfs import map_slices
from lakeprep.sources.scratch import working_tables

# Bin edges of the word length histogram: 1 character, 2-3, 4-6, and so on.
WORD_LENGTH_EDGES = (2, 4, 7, 11, 21)
N_FEATURES = len(CHARACTER_CLASSES) + len(WORD_LENGTH_EDGES) + 1 + 4

# Number of training pairs per labelled document of the majority class.
PAIRS_PER_DOCUMENT = 8

L2_PENALTY = 1e-4
MAX_NEWTON_ITERATIONS = 50

# Histogram bins per unit of asinh(linear score). The asinh transform keeps the histogram to a few
# thousand rows.
BINS_PER_UNIT = 256


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the linear score threshold, the corpus's ``rejected_share`` quantile."""

    weights: np.ndarray
    threshold: float = 0.0
    rejected_share: float = 0.0


def fit_from_preferences(
    corpus: DataFrame,
    pairs: DataFrame,
    reject_fraction: float,
    sample_size: int = 200_000,
) -> QualityModel:
    """Fit a model on ``pairs`` of ``preferred`` and ``other`` texts to reject part of the corpus.

    The weights are fitted to the ``sample_size`` distinct pairs with the smallest hashes, while the
    quantile is computed over all documents. Tied scores are never split, so ``reject_fraction`` is
    met as closely as ties allow. Without pairs, all documents score the same and none is rejected.
    """
    features_df = pairs.select(
        _feature_column("preferred").alias("won"),
        _feature_column("other").alias("lost"),
    )
    sample = _sample_distinct(features_df, sample_size)
    weights = fit_weights(
        _to_feature_matrix(sample["won"]) - _to_feature_matrix(sample["lost"])
    )
    thresholds, fractions = _score_quantiles(
        corpus.select(_feature_column("text").alias("features")), weights
    )
    best_index = np.abs(fractions - reject_fraction).argmin()
    return QualityModel(weights, thresholds[best_index], fractions[best_index])


def fit_from_labels(
    corpus: DataFrame, labels: DataFrame, sample_size: int = 20_000
) -> QualityModel:
    """Fit a model on ``labels`` of ``doc_id`` and ``quality``, where any 1 is preferred to any 0.

    Pairs are sampled from the ``sample_size`` distinct documents with the smallest hashes in each
    class. The threshold is the quantile of all documents' linear scores that classifies the most
    labelled documents correctly, taking the middle one on ties.

    A label counts once per row with its id. Labels with a null or any other value are ignored.
    Unless both classes are present, all documents score the same and none is rejected.
    """
    labels = (
        labels.select("doc_id", "quality")
        .filter(F.col("quality").isin(0, 1))
        .distinct()
    )
    with working_tables(corpus.sparkSession) as store:
        features_df = store(
            corpus.select("doc_id", _feature_column("text").alias("features"))
        )
        labelled_df = store(features_df.join(labels, "doc_id").drop("doc_id"))
        negatives, positives = (
            _to_feature_matrix(
                _sample_distinct(
                    labelled_df.filter(F.col("quality") == label), sample_size
                )["features"]
            )
            for label in (0, 1)
        )
        if not len(negatives) or not len(positives):
            return QualityModel(np.zeros(N_FEATURES))
        weights = fit_weights(_paired_differences(positives, negatives))
        thresholds, fractions = _score_quantiles(features_df, weights)
        edges, net_positives = _score_histogram(
            labelled_df, weights, 2 * F.col("quality") - 1
        )

    errors = np.concatenate([[0], net_positives.cumsum()])[
        np.searchsorted(edges[0], thresholds)
    ]
    minima = np.flatnonzero(errors == errors.min())
    best_index = minima[
        np.abs(thresholds[minima] - thresholds[minima[[0, -1]]].mean()).argmin()
    ]
    return QualityModel(weights, thresholds[best_index], fractions[best_index])


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` and ``predicted``, computed per row from the full ``text`` without a shuffle.

    The score is the probability of being preferred to a document at the threshold. ``predicted``
    is 1 if the score is at least 0.5 and 0 otherwise. Null text is scored as empty text, whose
    features are all zero.
    """
    logit = _linear_score(_feature_column("text"), model.weights) - float(
        model.threshold
    )
    scored_df = documents.withColumn("score", 1 / (1 + F.exp(-logit)))
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_weights(differences: np.ndarray) -> np.ndarray:
    """Minimise L2-regularised logistic loss on preferred-minus-other features by Newton's method."""
    n_pairs = max(1, len(differences))
    n_features = differences.shape[1]
    weights = np.zeros(n_features)
    for _ in range(MAX_NEWTON_ITERATIONS):
        misrank_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = L2_PENALTY * weights - differences.T @ misrank_prob / n_pairs
        hessian = (
            (differences.T * (misrank_prob * (1 - misrank_prob)))
            @ differences
            / n_pairs
        )
        step = np.linalg.solve(hessian + L2_PENALTY * np.eye(n_features), gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _feature_column(column: str) -> Column:
    return map_slices(_extract_features, "array<float>", to_valid_utf8(column))


def _extract_features(texts: pa.Array) -> pa.Array:
    """Compute the feature vector of each text.

    Features are the fractions of character classes, word lengths, symbols, and repeated lines,
    passages and words. A square root transform amplifies small fractions of rare features.
    """
    words, offsets = split_words(texts)
    dict_encoded = words.dictionary_encode()
    counts = compute_base_counts(texts, dict_encoded, offsets)
    is_run_start = np.diff(
        [dict_encoded.indices.to_numpy(), offsets_to_row_indices(offsets)], prepend=-1
    ).any(axis=0)
    char_counts = character_histograms(texts)
    length_bins = np.digitize(pc.utf8_length(words), WORD_LENGTH_EDGES)
    n_characters = np.maximum(char_counts.sum(axis=1), 1)
    n_words = np.maximum(np.diff(offsets), 1)
    fractions = np.column_stack(
        [
            char_counts / n_characters[:, None],
            row_histograms(length_bins, offsets, len(WORD_LENGTH_EDGES) + 1)
            / n_words[:, None],
            counts["n_symbols"] / n_characters,
            counts["n_dup_lines"]
            / (char_counts[:, CHARACTER_CLASSES.index("newline")] + 1),
            counts["n_repeat_words"] / n_words,
            row_sums(~is_run_start, offsets) / n_words,
        ]
    )
    return to_list_array(
        np.sqrt(fractions).astype(np.float32).ravel(),
        N_FEATURES * np.arange(len(texts) + 1),
    )


def _linear_score(features: Column, weights: np.ndarray) -> Column:
    terms = F.zip_with(
        features, F.lit(weights.tolist()), lambda feature, weight: feature * weight
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def _sample_distinct(df: DataFrame, size: int) -> pa.Table:
    """Sample distinct rows by hash. Duplicates share a hash and could otherwise fill the sample."""
    return df.distinct().orderBy(F.xxhash64(*df.columns)).limit(size).toArrow()


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(features).to_numpy().astype(np.float64).reshape(-1, N_FEATURES)
    )


def _paired_differences(positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
    indices = np.arange(PAIRS_PER_DOCUMENT * max(len(positives), len(negatives)))
    return (
        positives[indices % len(positives)]
        - negatives[np.random.default_rng(0).permutation(indices) % len(negatives)]
    )


def _score_histogram(
    df: DataFrame, weights: np.ndarray, value: Column
) -> tuple[np.ndarray, ...]:
    """Return the lower and upper edges of non-empty score bins, and the sum of ``value`` in each."""
    bin_index = F.floor(
        F.asinh(_linear_score(F.col("features"), weights)) * BINS_PER_UNIT
    )
    bin_rows = df.groupBy(bin_index).agg(F.sum(value)).collect()
    bins, totals = np.array(sorted(bin_rows), np.int64).reshape(-1, 2).T
    return np.sinh(np.array([bins, bins + 1]) / BINS_PER_UNIT), totals


def _score_quantiles(
    df: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return thresholds below all scores and between bins, and the fraction of rows below each."""
    (lower, upper), counts = _score_histogram(df, weights, F.lit(1))
    thresholds = np.concatenate(
        [[lower.min(initial=0) - 1], (upper[:-1] + lower[1:]) / 2]
    )
    return thresholds, np.concatenate([[0], counts.cumsum()[:-1]]) / max(
        1, counts.sum()
    )
