"""Test suffix ranks against a naive sort, and span removal against brute-force window counts."""

import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from lakeprep.llm.repeated_spans import remove_repeated_spans
from lakeprep.llm.suffix_array import rank_suffixes
from lakeprep.operators.reshape import create_literal_df
from lakeprep.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus_df,
    generate_text,
)


def reference_remove_spans(texts, min_bytes):
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [data[start : start + min_bytes] for start in range(len(data) - min_bytes + 1)]
        for data in encoded_texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    for data, doc_windows in zip(encoded_texts, windows):
        removal_mask = bytearray(len(data))
        for start in (
            start
            for start, window in enumerate(doc_windows)
            if window_counts[window] > 1
        ):
            removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield [run.span() for run in re.finditer(b"\1+", removal_mask)], kept_bytes


def assert_removal_matches_reference(spark, texts, min_bytes):
    actual = collect_sorted_by_id(
        remove_repeated_spans(create_corpus_df(spark, texts), min_bytes)
    )
    assert [(row.removed_spans, row.kept_bytes) for row in actual] == [
        *reference_remove_spans(texts, min_bytes)
    ]


@pytest.mark.parametrize("depth", [9, 50])
def test_ranks_match_sorted_suffix_order(spark_without_broadcasts, depth):
    rng = random.Random(depth)
    strings = [rng.choices([1, 2], k=size) for size in (*range(1, 30), 400)]
    strings += [[7] * 60, [1, 2, 2] * 30, [2**63 - 1, 1], strings[20], strings[20][1:]]
    strings_df = create_literal_df(
        spark_without_broadcasts, enumerate(strings), "string long, symbols array<long>"
    )
    ranks = dict(rank_suffixes(strings_df, depth, materialize).collect())

    prefixes = sorted(
        symbols[start : start + depth]
        for symbols in strings
        for start in range(len(symbols))
    )
    for string_id, symbols in enumerate(strings):
        assert len(ranks[string_id]) == len(symbols)
        for start, rank in enumerate(ranks[string_id]):
            prefix = symbols[start : start + depth]
            assert (
                bisect_left(prefixes, prefix) <= rank < bisect_right(prefixes, prefix)
            )


def test_removal_is_byte_exact_near_length_threshold(any_spark):
    rng = random.Random(9)
    shared_text = generate_text(0, 400, "bb")
    texts = [
        *EDGE_CASE_TEXTS,
        "short copy",
        "short copy",
        *[generate_text(1, 90)] * 30,
        generate_text(2, 70) * 2,
    ]
    for size in range(390, 410):
        passage = generate_text(size, 100)[:size]
        texts += [
            f"<{passage}>",
            f"{generate_text(size + 50, 20)}({passage}){generate_text(size + 100, 20)}",
        ]
    for seed in range(600, 660):
        start = rng.randrange(len(shared_text))
        texts.append(
            generate_text(seed, 9)
            + shared_text[start : start + rng.randrange(600)]
            + generate_text(-seed, 9)
        )
    text_to_split = generate_text(3, 100)[:500]
    texts += [
        text_to_split,
        text_to_split[:250],
        text_to_split[250:],
        generate_text(4, 40_000) + generate_text(1, 90)[7:450],
    ]
    assert_removal_matches_reference(any_spark, texts, 400)


@pytest.mark.parametrize("size", [1, 14, 60])
def test_periodic_and_overlapping_repeats_match_reference(spark, size):
    rng = random.Random(size)
    blocks = ["".join(rng.choices("ab", k=rng.randint(1, size))) for _ in range(12)]
    texts = ["".join(rng.choices(blocks, k=rng.randrange(12))) for _ in range(60)]
    texts += [
        "c" * size,
        "d" * (size + 1),
        ("efg" * size)[: size + 2],
        ("hi" * size)[: size + 2],
    ]
    assert_removal_matches_reference(spark, texts, size)
