"""Test byte-level BPE against tiktoken and with encode/decode round trips."""

import random

import pytest
import tiktoken

from lakeprep.llm import byte_bpe
from lakeprep.llm.byte_bpe import Vocabulary
from lakeprep.llm.pieces import vocabulary_path
from lakeprep.operators.reshape import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus_df,
    generate_text,
)

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def assert_encodes_like_tiktoken(spark, vocabulary, texts):
    reference_encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    round_trip_df = byte_bpe.decode(
        byte_bpe.encode(create_corpus_df(spark, texts), vocabulary), vocabulary
    )
    for text, row in zip(texts, collect_sorted_by_id(round_trip_df), strict=True):
        assert row.token_ids == reference_encoding.encode_ordinary(text or "")
        assert row.decoded == (text or "").encode()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken(spark, name):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab e's\n\t1é日!\xa0", k=200)) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(1, 300_000),
        generate_text(2, 500, "cc"),
    ]
    assert_encodes_like_tiktoken(spark, Vocabulary.read(vocabulary_path(name)), texts)


def test_pre_tokenization_matches_tiktoken_across_code_points(spark):
    """Each probe character merges with the next byte only if both are in the same pre-token."""
    pairs = [probe.encode() + bytes([byte]) for probe in "a1!\t" for byte in range(256)]
    vocabulary = Vocabulary(
        BYTE_VOCABULARY | {pair: rank for rank, pair in enumerate(pairs, 256)}
    )
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    probe_texts = [
        f"a{chr(code_point)}\n1{chr(code_point)}\n!{chr(code_point)}\n"
        for code_point in code_points
    ]
    texts = ["".join(probe_texts[i : i + 500]) for i in range(0, len(probe_texts), 500)]
    assert_encodes_like_tiktoken(spark, vocabulary, texts)


def test_ties_merge_leftmost_first_with_non_contiguous_ranks(spark):
    vocabulary = Vocabulary(BYTE_VOCABULARY | {b"ab": 900, b"aa": 300, b"aab": 500})
    encoded_df = byte_bpe.encode(
        create_corpus_df(spark, ["aaa", "aaab", "aaaab"]), vocabulary
    )
    assert [row.token_ids for row in collect_sorted_by_id(encoded_df)] == [
        [300, 97],
        [300, 900],
        [300, 500],
    ]


def test_exact_vocabulary_match_needs_no_intermediate_merges(spark):
    assert_encodes_like_tiktoken(
        spark, Vocabulary(BYTE_VOCABULARY | {b"xyz": 256}), ["xyz", "xyzw"]
    )


def test_token_ids_do_not_depend_on_pool_size(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "POOLED_BYTES", 2000)
    texts = [generate_text(seed, 100) for seed in range(60)]
    assert_encodes_like_tiktoken(
        spark, Vocabulary(BYTE_VOCABULARY | {b"th": 256, b" th": 257}), texts
    )


def test_decode_skips_null_and_unknown_ids(spark):
    sequences = enumerate([None, [], [104, None, -5, 256, 99_999, 105], [0xC3]])
    tokens_df = create_literal_df(spark, sequences, "doc_id long, token_ids array<int>")
    decoded_rows = collect_sorted_by_id(
        byte_bpe.decode(tokens_df, Vocabulary(BYTE_VOCABULARY))
    )
    assert [row.decoded for row in decoded_rows] == [b"", b"", b"hi", b"\xc3"]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
