"""Test base counts against plain Python, and quality filtering on prose and corrupted text."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from lakeprep.llm.divergence import (
    apply_quality_rules,
    jensen_shannon_distance,
    fit_language_profiles,
)
from lakeprep.llm.text_statistics import BASE_COUNTS
from lakeprep.operators.reshape import create_literal_df
from tests.llm.support import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus_df,
    generate_text,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def references(spark):
    labels = {"aa": "aa", "bb": "bb", "cc": None}
    rows = [
        (labels[lang], generate_text(seed, 400, lang))
        for lang in labels
        for seed in range(20)
    ]
    return fit_language_profiles(
        create_literal_df(spark, [*rows, ("mute", None)], "lang string, text string")
    )


def test_base_counts_match_reference(spark):
    rng = random.Random(3)
    fragments = ["a", "a", "a", "é#", " ", " ", " ", "\n", "\r\n", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)]
    texts += [" ".join(rng.choices("ab", k=size)) for size in range(100)]
    texts += [*EDGE_CASE_TEXTS, generate_text(1, 200_000), *["a b c d e f g h"] * 20]
    actual = collect_sorted_by_id(
        apply_quality_rules(create_corpus_df(spark, texts), [])
    )
    assert [tuple(row[name] for name in BASE_COUNTS) for row in actual] == [
        *map(plain_counts, texts)
    ]
    for row in actual:
        assert row.base_failed == (
            row.n_words < 20 or 10 * row.n_repeat_words > 3 * row.n_words
        )
        assert row.kept != row.base_failed and row.char_distance is None


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [0, 9], [1, 1]]), np.array([2, 0])
    )
    assert distances == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_learns_common_words_per_language(references):
    top_words = {
        profile.language: set(profile.common_words[:6]) for profile in references
    }
    assert top_words == dict(zip(["aa", "bb", None], map(set, COMMON_WORDS.values())))
    assert [profile.words[:6].sum() for profile in references] == pytest.approx(
        [1 / 3] * 3, abs=0.02
    )


def test_fits_profile_for_rare_language_among_many(spark):
    rows = [(f"a{n}", generate_text(n, 100)) for n in range(300)] + [
        ("cc", generate_text(0, 400, "cc"))
    ]
    profiles = fit_language_profiles(
        create_literal_df(spark, rows, "lang string, text string")
    )
    assert {profile.language for profile in profiles} == {lang for lang, _ in rows}
    [row] = apply_quality_rules(
        create_corpus_df(spark, [generate_text(1, 400, "cc")]), profiles
    ).collect()
    assert (row.reference_lang, row.kept) == ("cc", True)


def test_keeps_prose_of_any_length_and_language_mix(spark, references):
    texts = [
        generate_text(100 + n, 20 + n * n, lang)
        for n in range(30)
        for lang in COMMON_WORDS
    ]
    texts.append(f"{generate_text(200, 300, 'aa')} {generate_text(201, 300, 'bb')}")
    actual = collect_sorted_by_id(
        apply_quality_rules(create_corpus_df(spark, texts), references)
    )
    assert all(row.kept for row in actual)
    assert [row.reference_lang for row in actual[-4:-1]] == ["aa", "bb", None]
    assert actual[0].word_distance is None and actual[-1].word_distance > 0


def test_divergence_filter_rejects_non_prose(spark, references):
    text = generate_text(300, 400)
    keywords = " ".join(word for word in text.split() if len(word.strip(".")) > 3)
    numbers = " ".join(map(str, range(400)))
    corrupted_texts = [
        text.upper(),
        text.replace(" ", " | "),
        text.replace(" ", "$$$ "),
        keywords,
        numbers,
    ]
    actual = collect_sorted_by_id(
        apply_quality_rules(create_corpus_df(spark, corrupted_texts), references)
    )
    assert [(row.base_failed, row.kept) for row in actual] == [(False, False)] * len(
        corrupted_texts
    )
