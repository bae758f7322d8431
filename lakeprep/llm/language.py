"""Language identification with support for multilingual documents.

Each language has a distribution over hashed character n-grams, estimated from all labelled texts. A
document is modelled as a sequence of short segments, each drawn from one language.
Expectation-maximisation (EM) estimates the mixture weights from the segment likelihoods. Languages
are then added greedily by descending weight while each improves the log likelihood by more than a
penalty, following Lui, Lau and Baldwin, "Automatic Detection and Language Identification of
Multilingual Documents" (2014).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.arrays import (
    Batches,
    lengths_to_offsets,
    encode_characters,
    concat_ranges,
    offsets_to_row_indices,
    iter_slices,
)
from lakeprep.llm.frames import to_valid_utf8
from lakeprep.llm.udfs import map_slices

UNDETERMINED = "und"

LONGEST_GRAM = 3
SEGMENT_CHARACTERS = 32
EM_STEPS = 12

# Hash buckets per language, reduced if the total across languages would exceed MODEL_CELLS.
MOST_BUCKETS = 1 << 18
MODEL_CELLS = 1 << 24

# Smoothing: the probability mass spread uniformly over a language's buckets for unseen n-grams.
UNSEEN_SHARE = 0.01

# Floor on a segment's likelihood relative to its most likely language, so that a single foreign
# name or quotation cannot outweigh the penalty.
LEAST_LIKELIHOOD = 1e-3

_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language names and a language-by-hash-bucket matrix of log probabilities."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Fit a model by counting the n-grams in the full ``text`` of each row, grouped by ``lang``.

    Rows with a null language or no letters are ignored. Counts are pre-aggregated before the
    shuffle, and the model has at most ``MODEL_CELLS`` parameters regardless of corpus size.
    """
    labelled_df = labelled_df.select(
        F.col("lang").cast("string"), to_valid_utf8().alias("text")
    ).dropna()
    n_languages = labelled_df.select("lang").distinct().count()
    bits = max(
        1, min(MOST_BUCKETS, MODEL_CELLS // max(1, n_languages)).bit_length() - 1
    )
    counts = (
        labelled_df.mapInArrow(
            partial(_count_ngrams, bits), "lang string, bucket long, grams long"
        )
        .groupBy("lang", "bucket")
        .agg(F.sum("grams").alias("grams"))
        .toArrow()
    )
    languages = counts["lang"].unique().sort()
    count_matrix = np.zeros((len(languages), 1 << bits))
    indices = (
        pc.index_in(counts["lang"], languages).to_numpy(),
        counts["bucket"].to_numpy(),
    )
    count_matrix[indices] = counts["grams"].to_numpy()
    discounted_probs = (
        (1 - UNSEEN_SHARE) * count_matrix / count_matrix.sum(axis=1, keepdims=True)
    )
    log_probabilities = np.log(discounted_probs + UNSEEN_SHARE / (1 << bits)).astype(
        np.float32
    )
    return LanguageModel(languages.to_pylist(), log_probabilities)


def identify_languages(
    documents_df: DataFrame, model: LanguageModel, penalty: float = 8.0
) -> DataFrame:
    """Add the languages detected in the full ``text`` of each row, without a shuffle.

    ``languages`` lists the selected languages as ``(lang, share)``, sorted by descending share and
    then by name. ``lang_pred`` and ``score`` come from the first entry. Each additional language
    must improve the log likelihood by ``penalty`` plus half the log of the segment count.

    If the text is null or has no letters, or the model has no languages, the result is an empty
    list, ``und`` and a score of 0. Rows are processed independently.
    """
    infer = partial(_infer_mixtures, model, penalty)
    mixtures = map_slices(
        infer, "array<struct<lang string, share double>>", to_valid_utf8()
    )
    top_language = F.get("languages", 0)
    return documents_df.withColumn("languages", mixtures).withColumns(
        {
            "lang_pred": F.coalesce(top_language["lang"], F.lit(UNDETERMINED)),
            "score": F.coalesce(top_language["share"], F.lit(0.0)),
        }
    )


def _letter_code(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else 0


def _hash_ngrams(texts: pa.Array, bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return, for each n, the bucket of the n-gram ending at each character, plus row offsets.

    Letters are lowercased, and each run of non-letters after a word collapses to one separator.
    """
    letters, offsets = encode_characters(texts, _letter_code)
    keep_mask = (letters | _lag_within_rows(letters, offsets)) != 0
    letters = letters[keep_mask]
    offsets = lengths_to_offsets(keep_mask)[offsets]
    hashes, buckets = np.zeros_like(letters), []
    for length in range(1, LONGEST_GRAM + 1):
        hashes = (
            _lag_within_rows(hashes, offsets) ^ letters ^ np.uint32(length << 24)
        ) * _GRAM_MULTIPLIER
        buckets.append((hashes >> (32 - bits)).astype(np.intp))
    return buckets, offsets


def _lag_within_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lag the values by one position within each row, filling the first position with zero."""
    shifted = np.insert(values, 0, 0)
    shifted[offsets] = 0
    return shifted[:-1]


def _count_ngrams(bits: int, batches: Batches) -> Batches:
    for batch in batches:
        for language in batch["lang"].unique():
            counts = np.zeros(1 << bits, np.int64)
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                for buckets in _hash_ngrams(texts, bits)[0]:
                    counts += np.bincount(buckets, minlength=len(counts))
            bucket_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(bucket_ids)),
                    "bucket": bucket_ids,
                    "grams": counts[bucket_ids],
                }
            )


def _infer_mixtures(model: LanguageModel, penalty: float, texts: pa.Array) -> pa.Array:
    weights = np.zeros((len(texts), len(model.languages)))
    grams, offsets = _hash_ngrams(
        texts, model.log_probabilities.shape[1].bit_length() - 1
    )
    n_segments = -(-np.diff(offsets) // SEGMENT_CHARACTERS)
    if model.languages and n_segments.any():
        segment_starts = concat_ranges(offsets[:-1], n_segments, SEGMENT_CHARACTERS)
        likelihoods = _segment_likelihoods(model, grams, segment_starts)
        weights[n_segments > 0] = _select_languages(
            likelihoods, n_segments[n_segments > 0], penalty
        )

    order = np.argsort(-weights, axis=1, kind="stable")
    weights = np.take_along_axis(weights, order, axis=1)
    names = pa.array(model.languages, pa.string()).take(order[weights > 0])
    predictions = pa.StructArray.from_arrays(
        [names, weights[weights > 0]], ["lang", "share"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets((weights > 0).sum(axis=1)), predictions
    )


def _segment_likelihoods(
    model: LanguageModel, grams: list[np.ndarray], segment_starts: np.ndarray
) -> np.ndarray:
    """Return a segment-by-language likelihood matrix, scaled so that each row's maximum is 1."""
    log_likelihoods = np.column_stack(
        [
            np.add.reduceat(
                sum(log_probs.take(buckets) for buckets in grams), segment_starts
            )
            for log_probs in model.log_probabilities
        ]
    )
    # Divide by LONGEST_GRAM because each character was counted once per n-gram length.
    log_ratios = (log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)).astype(
        np.float64
    ) / LONGEST_GRAM
    return np.maximum(np.exp(log_ratios), LEAST_LIKELIHOOD)


def _select_languages(
    likelihoods: np.ndarray, n_segments: np.ndarray, penalty: float
) -> np.ndarray:
    """Greedily select each document's languages by penalised likelihood; return their weights."""
    n_documents = len(n_segments)
    n_languages = likelihoods.shape[1]
    full_weights, _ = _fit_mixture_weights(
        likelihoods, n_segments, np.ones((n_documents, n_languages))
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=1, kind="stable"), axis=1)

    best_weights = np.zeros_like(full_weights)
    best_scores = np.full(n_documents, -np.inf)
    active_docs = np.arange(n_documents)
    for k in range(1, n_languages + 1):
        weights, log_likelihood = _fit_mixture_weights(
            likelihoods, n_segments, ranks[active_docs] < k
        )
        scores = log_likelihood - k * (penalty + np.log(n_segments) / 2)
        improved = scores > best_scores[active_docs]
        if not improved.any():
            break
        active_docs = active_docs[improved]
        best_weights[active_docs], best_scores[active_docs] = (
            weights[improved],
            scores[improved],
        )
        likelihoods = likelihoods[np.repeat(improved, n_segments)]
        n_segments = n_segments[improved]
    return best_weights


def _fit_mixture_weights(
    likelihoods: np.ndarray, n_segments: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the languages in ``language_mask`` and return the weights and log likelihoods."""
    offsets = lengths_to_offsets(n_segments)
    doc_indices = offsets_to_row_indices(offsets)
    weights = language_mask / language_mask.sum(axis=1, keepdims=True)
    for _ in range(EM_STEPS if language_mask.sum(axis=1).max() > 1 else 0):
        joint_probs = likelihoods * weights[doc_indices]
        expected_counts = np.add.reduceat(
            joint_probs / joint_probs.sum(axis=1, keepdims=True), offsets[:-1]
        )
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
    marginal_likelihoods = (likelihoods * weights[doc_indices]).sum(axis=1)
    return weights, np.add.reduceat(np.log(marginal_likelihoods), offsets[:-1])
