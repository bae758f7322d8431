"""Check SimHash, the Gray-order index and near-duplicate groups against brute force."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lakeprep.llm.gray_index import find_hamming_components, find_spanning_edges
from lakeprep.llm.simhash import drop_near_duplicates, near_duplicate_groups
from lakeprep.operators.reshape import create_literal_df
from lakeprep.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus_df,
    generate_text,
)
from tests.support import collect_sorted_rows


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(adjacency):
    """Label each node of an adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    while (
        labels
        != (
            neighbour_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1)
        )
    ).any():
        labels = np.minimum(labels, neighbour_labels)
    return labels.tolist()


def reference_cluster_fingerprints(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return find_connected_components(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )


def generate_clustered_fingerprints(seed, count):
    """Generate isolated fingerprints, chains a few bits apart per step, and one dense cluster."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        base = rng.choice([rng.getrandbits(64), fingerprints[-1], fingerprints[1]])
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_hierarchical_pruning_preserves_components(distance):
    fingerprints = generate_clustered_fingerprints(distance, 1500)
    assert find_hamming_components(
        np.array(fingerprints, np.uint64), distance
    ).tolist() == reference_cluster_fingerprints(fingerprints, distance)


@pytest.mark.parametrize(
    ("distance", "page_codes"), [(4, 1 << 20), (4, 25), (6, 100), (0, 25)]
)
def test_spanning_edges_preserve_components_across_pages(
    spark_at_scale, distance, page_codes
):
    fingerprints = generate_clustered_fingerprints(7, 1200)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = create_literal_df(spark_at_scale, zip(signed), "code long")
    indices = {code: i for i, code in enumerate(signed)}
    adjacency = np.eye(len(fingerprints), dtype=bool)
    for src, dst in find_spanning_edges(
        df, distance, materialize, page_codes
    ).collect():
        adjacency[indices[src], indices[dst]] = adjacency[
            indices[dst], indices[src]
        ] = True
    assert find_connected_components(adjacency) == reference_cluster_fingerprints(
        fingerprints, distance
    )


def test_dense_cluster_does_not_emit_all_pairs(spark):
    edges_df = find_spanning_edges(spark.range(1 << 14), 4, materialize)
    assert edges_df.count() <= 5 << 14


def test_near_duplicate_groups_match_brute_force(either_spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 20_000), "ONE two\tTHREE", "a b c d e"]
    for seed in range(30):
        words = generate_text(seed, 300).split()
        texts += [" ".join(words[: 300 - 4 * step]) for step in range(6)]
    expected = [reference_simhash(text) for text in texts]
    actual = collect_sorted_by_id(
        near_duplicate_groups(create_corpus_df(either_spark, texts))
    )
    assert [row.fingerprint % 2**64 for row in actual] == expected
    assert [row.component_id for row in actual] == reference_cluster_fingerprints(
        expected, 4
    )
    assert len({row.component_id for row in actual}) < len(set(expected))


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    first, second, third, fourth = (generate_text(seed, 80) for seed in range(4))
    rows = [(5, first), (5, first), (None, first), (9, first.upper()), (5, second)]
    rows += [(None, third), (None, third), (None, fourth), (7, None), (8, " ")]
    deduplicated_df = drop_near_duplicates(
        create_literal_df(spark, rows, "doc_id long, text string")
    )
    expected = {(5, first), (5, second), (None, third), (None, fourth), (7, None)}
    assert sorted(collect_sorted_rows(deduplicated_df), key=repr) == sorted(
        expected, key=repr
    )
