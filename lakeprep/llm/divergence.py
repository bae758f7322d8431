"""Quality rules that compare a document's distributions with per-language reference profiles.

Prose in a given language has stable character-class and common-word frequencies, while all-caps
text, tables, keyword lists and markup deviate from them. Each language in a corpus provides a
reference for both histograms, and a document is kept if both are close to a reference by
Jensen-Shannon distance.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.llm.arrays import (
    Batches,
    row_histograms,
    offsets_to_row_indices,
    iter_slices,
    split_words,
)
from lakeprep.llm.frames import to_valid_utf8
from lakeprep.llm.text_statistics import (
    BASE_COUNTS,
    CHARACTER_CLASSES,
    PROSE_PUNCTUATION,
    compute_base_counts,
    character_histograms,
)
from lakeprep.llm.udfs import map_slices
from lakeprep.sources.files import unique_name

# Minimum occurrences of a word in a document for it to count towards the word's document frequency.
MIN_COMMON_WORD_COUNT = 3

# Number of buckets used to quantize the square root of a frequency when computing its median.
FREQUENCY_BUCKETS = 250

_METRIC_TYPES = {
    **dict.fromkeys(BASE_COUNTS, "long"),
    "reference_lang": "string",
    "char_distance": "double",
    "word_distance": "double",
    "diverges": "boolean",
}


@dataclass(frozen=True)
class LanguageProfile:
    """Typical character-class and common-word frequencies. The last word bin is all other words."""

    language: str | None
    characters: np.ndarray
    common_words: list[str]
    words: np.ndarray


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Distances range from 0 to 1."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.15
    max_word_distance: float = 0.35
    min_words_for_word_distance: int = 50
    noise: float = 2.0

    def widened(self, threshold: float, n_bins: int, n_words: np.ndarray) -> np.ndarray:
        """Relax a threshold to allow for ``noise`` times the sampling error of a short document.

        A histogram of n samples over k bins has a squared distance of about (k - 1) / (8 n ln 2)
        from its source distribution. The sample size is the word count, because characters within
        a word are correlated.
        """
        sampling_error = (n_bins - 1) / (8 * np.log(2) * np.maximum(n_words, 1))
        return np.sqrt(threshold**2 + self.noise * sampling_error)


def fit_language_profiles(
    corpus_df: DataFrame, vocab_size: int = 24
) -> list[LanguageProfile]:
    """Fit one profile per ``lang`` value on all its texts, ordered by descending row count.

    Null is treated as its own language, so an unlabelled corpus produces one profile. Languages
    with no words are skipped. Words are lowercased and stripped of punctuation. The common words
    are those used repeatedly in the most documents, with ties broken alphabetically. Requiring
    repeated use keeps the long tail of the vocabulary out of the shuffle. Each frequency is the
    median across documents, weighted by word count, so low-quality text does not skew the profile.
    """
    corpus_df = corpus_df.select(
        F.col("lang").cast("string"), to_valid_utf8().alias("text")
    )
    lang_counts_df = corpus_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    names = [row.lang for row in lang_counts_df.collect()]
    rank_window = Window.partitionBy("language").orderBy(F.desc("documents"), "word")
    count_doc_freqs = partial(_count_document_frequencies, names)
    top_words_df = (
        corpus_df.mapInArrow(
            count_doc_freqs, "language long, word string, documents long"
        )
        .groupBy("language", "word")
        .agg(F.sum("documents").alias("documents"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= vocab_size)
    )
    vocabularies = [[] for _ in names]
    for row in sorted(top_words_df.collect(), key=lambda row: row.place):
        vocabularies[row.language].append(row.word)

    count_buckets = partial(_count_frequency_buckets, names, vocabularies)
    buckets_df = corpus_df.mapInArrow(
        count_buckets, "language long, bin long, step long, words long"
    )
    medians_df = buckets_df.groupBy("language", "bin").agg(
        F.percentile("step", 0.5, F.col("words"))
    )
    n_classes = len(CHARACTER_CLASSES)
    median_freqs = [np.zeros(n_classes + len(words) + 1) for words in vocabularies]
    for lang_index, bin_index, median_bucket in medians_df.collect():
        median_freqs[lang_index][bin_index] = (median_bucket / FREQUENCY_BUCKETS) ** 2
    return [
        LanguageProfile(name, freqs[:n_classes], words, freqs[n_classes:])
        for name, words, freqs in zip(names, vocabularies, median_freqs)
        if freqs[:n_classes].any() and freqs[n_classes:].any()
    ]


def apply_quality_rules(
    documents_df: DataFrame,
    references: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Evaluate the full ``text`` of each row independently, without a shuffle. Adds:

    - ``n_words`` (split on ASCII whitespace), ``word_chars`` (characters in those words),
      ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words
      in repeated 8-grams);
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``reference_lang`` of the closest profile (the first on ties), ``char_distance`` and
      ``word_distance`` from it, and ``diverges``, true if either exceeds its threshold;
    - ``kept``: neither ``base_failed`` nor ``diverges`` is true.

    Null text is treated as empty and therefore fails. A distance is null if there are too few words
    to compute it, and both are null if there are no profiles. A null distance never rejects a row.
    """
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _METRIC_TYPES.items())
    metrics_col = unique_name("measures")
    metrics_df = documents_df.withColumn(
        metrics_col,
        map_slices(
            partial(_compute_metrics, references, rules), schema, to_valid_utf8()
        ),
    ).withColumns({name: F.col(metrics_col)[name] for name in _METRIC_TYPES})
    is_too_short = F.col("n_words") < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    flagged_df = metrics_df.drop(metrics_col).withColumn(
        "base_failed", is_too_short | is_repetitive
    )
    return flagged_df.withColumn("kept", ~F.col("base_failed") & ~F.col("diverges"))


def jensen_shannon_distance(
    histograms: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of counts and the reference."""
    p = _normalize_histograms(histograms)
    q = reference / reference.sum()
    divergence = _entropy((p + q) / 2) - (_entropy(p) + _entropy(q)) / 2
    return np.sqrt(np.clip(divergence, 0, 1))


def _normalize_histograms(histograms: np.ndarray) -> np.ndarray:
    return histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), PROSE_PUNCTUATION)


def _word_bins(normalized_words: pa.Array, common_words: list[str]) -> np.ndarray:
    indices = pc.index_in(normalized_words, pa.array(common_words, pa.string()))
    return indices.fill_null(len(common_words)).to_numpy()


def _iter_language_slices(
    names: list[str | None], batches: Batches
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(language index, text slice)`` pairs for the languages in ``names``."""
    for batch in batches:
        lang_indices = pc.index_in(batch["lang"], pa.array(names, pa.string()))
        for lang_index in lang_indices.drop_null().unique().to_pylist():
            for texts in iter_slices(
                batch["text"].filter(pc.equal(lang_indices, lang_index))
            ):
                yield lang_index, texts


def _count_document_frequencies(names: list[str | None], batches: Batches) -> Batches:
    for lang_index, texts in _iter_language_slices(names, batches):
        words, offsets = split_words(texts)
        encoded_words = words.dictionary_encode()
        normalized_words = _normalize_words(
            encoded_words.dictionary
        ).dictionary_encode()
        word_ids = (
            normalized_words.indices.take(encoded_words.indices)
            .to_numpy()
            .astype(np.int64)
        )
        word_doc_keys, term_counts = np.unique_counts(
            word_ids * len(texts) + offsets_to_row_indices(offsets)
        )
        frequent_ids, doc_freqs = np.unique_counts(
            word_doc_keys[term_counts >= MIN_COMMON_WORD_COUNT] // len(texts)
        )
        counts_batch = pa.record_batch(
            [
                np.full(len(frequent_ids), lang_index),
                normalized_words.dictionary.take(frequent_ids),
                doc_freqs,
            ],
            ["language", "word", "documents"],
        )
        yield counts_batch.filter(
            pc.match_substring_regex(counts_batch["word"], r"\pL")
        )


def _count_frequency_buckets(
    names: list[str | None], vocabularies: list[list[str]], batches: Batches
) -> Batches:
    """Sum document word counts by language, histogram bin and frequency bucket."""
    for lang_index, texts in _iter_language_slices(names, batches):
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        common_words = vocabularies[lang_index]
        bins = _word_bins(_normalize_words(words.dictionary), common_words)[
            words.indices.to_numpy()
        ]
        word_counts = row_histograms(bins, offsets, len(common_words) + 1)
        freqs = np.hstack(
            [
                _normalize_histograms(character_histograms(texts)),
                _normalize_histograms(word_counts),
            ]
        )
        buckets = np.rint(np.sqrt(freqs) * FREQUENCY_BUCKETS).astype(np.intp)
        weights = np.zeros((freqs.shape[1], FREQUENCY_BUCKETS + 1), np.int64)
        np.add.at(
            weights, (np.arange(len(weights)), buckets), np.diff(offsets)[:, None]
        )
        indices = weights.nonzero()
        yield pa.record_batch(
            [np.full(len(indices[0]), lang_index), *indices, weights[indices]],
            ["language", "bin", "step", "words"],
        )


def _compute_metrics(
    references: Sequence[LanguageProfile], rules: QualityRules, texts: pa.Array
) -> pa.Array:
    words, offsets = split_words(texts)
    words = words.dictionary_encode()
    n_words = np.diff(offsets)
    char_counts = character_histograms(texts)
    normalized_words = _normalize_words(words.dictionary)
    has_enough_words = n_words >= np.array(
        [[1], [max(1, rules.min_words_for_word_distance)]]
    )

    # Select the profile that minimizes the larger of the two distance-to-threshold ratios.
    best_ratio = np.full(len(texts), np.inf if references else 0.0)
    best_languages = np.full(len(texts), None)
    best_distances = np.full((2, len(texts)), np.nan)
    for reference in references:
        bins = _word_bins(normalized_words, reference.common_words)[
            words.indices.to_numpy()
        ]
        word_counts = row_histograms(bins, offsets, len(reference.words))
        distances = [
            jensen_shannon_distance(char_counts, reference.characters),
            jensen_shannon_distance(word_counts, reference.words),
        ]
        thresholds = [
            rules.widened(rules.max_char_distance, len(reference.characters), n_words),
            rules.widened(rules.max_word_distance, len(reference.words), n_words),
        ]
        ratio = np.where(has_enough_words, np.divide(distances, thresholds), 0).max(
            axis=0
        )
        is_closer = ratio < best_ratio
        best_ratio[is_closer] = ratio[is_closer]
        best_languages[is_closer & has_enough_words[0]] = reference.language
        best_distances[:, is_closer] = np.where(has_enough_words, distances, np.nan)[
            :, is_closer
        ]

    columns = [
        *compute_base_counts(texts, words, offsets).values(),
        pa.array(best_languages, pa.string()),
        *(pa.array(distance, from_pandas=True) for distance in best_distances),
        best_ratio > 1,
    ]
    return pa.StructArray.from_arrays(columns, list(_METRIC_TYPES))
