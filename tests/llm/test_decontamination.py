"""Test leak detection against brute-force containment of every item in every document."""

import random

import pytest
import regex

from lakeprep.llm.decontamination import find_leaks
from lakeprep.operators.reshape import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus_df,
    generate_text,
)


def benchmark(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def reference_find_leaks(text, items, threshold):
    doc_shingles = shingles(text)
    shingled_items = [(item_id, shingles(item)) for item_id, item in items]
    containments = {
        (item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for item_id, item_shingles in shingled_items
        if item_shingles
    }
    return sorted(leak for leak in containments if leak[1] >= threshold)


@pytest.mark.parametrize("threshold", [0.8, 0.35, 1.0])
def test_leaks_match_reference(any_spark, threshold):
    rng = random.Random(5)
    items = [(size, generate_text(size, size)) for size in (*range(1, 30), 60, 61, 300)]
    items += [(9, generate_text(900, 40)), (10, items[9][1]), (400, None), (401, "")]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1000, 100_000)} {items[20][1].upper().replace(' ', ' , ')}",
    ]
    for seed in range(300):
        words = rng.choice(items[:-2])[1].split()
        for _ in range(rng.randint(0, 2)):
            words[rng.choice([0, -1, rng.randrange(len(words))])] = "changed"
        texts.append(
            " ".join([generate_text(2000 + seed, rng.choice([0, 50])), *words])
        )

    result_df = find_leaks(
        create_corpus_df(any_spark, texts),
        benchmark(any_spark, items),
        threshold=threshold,
    )
    expected = [reference_find_leaks(text, items, threshold) for text in texts]
    assert [
        (row.leaks, row.contaminated) for row in collect_sorted_by_id(result_df)
    ] == [(leaks, bool(leaks)) for leaks in expected]
    assert 50 < sum(map(bool, expected)) < 280


def test_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(14)]
    documents_df = create_corpus_df(spark, [" ".join(words[:12]), " ".join(words[:11])])
    actual = collect_sorted_by_id(
        find_leaks(documents_df, benchmark(spark, [(None, " ".join(words))]))
    )
    assert [row.leaks for row in actual] == [[(None, 0.8)], []]


def test_empty_benchmark_yields_no_leaks(spark):
    [row] = find_leaks(
        create_corpus_df(spark, [generate_text(1, 50)]), benchmark(spark, [])
    ).collect()
    assert not row.contaminated
