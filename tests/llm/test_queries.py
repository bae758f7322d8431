"""Test the corpus queries on the sample tables against plain Python, SQL and held-out labels."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from lakeprep.llm import queries, queries_sql
from lakeprep.llm.__main__ import main
from lakeprep.llm.pieces import vocabulary_path
from lakeprep.queries import discover_queries
from tests.llm.support import collect_sorted_by_id, table
from tests.llm.test_divergence import plain_counts
from tests.llm.test_repeated_spans import reference_remove_spans
from tests.llm.test_sanitisation import REFERENCE_DETECTORS, reference_find_pii_spans
from tests.llm.test_simhash import reference_simhash, reference_cluster_fingerprints

CORPUS_TABLES = ("documents", "labels", "benchmark", "conversations")


def sha256(data):
    return hashlib.sha256(
        data if isinstance(data, bytes) else data.encode()
    ).hexdigest()


def read_document_texts(zone_path):
    return [
        row["text"]
        for row in sorted(table(zone_path, "documents"), key=lambda row: row["doc_id"])
    ]


def read_quality_labels(zone_path):
    return {row["doc_id"]: row["quality"] for row in table(zone_path, "labels")}


def test_byte_bpe_round_trip(spark, small_zone):
    vocabulary = queries.load_byte_vocabulary()
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    actual = collect_sorted_by_id(queries.byte_bpe_round_trip(spark, small_zone))
    for row, text in zip(actual, read_document_texts(small_zone), strict=True):
        token_ids = encoding.encode_ordinary(text)
        assert row[1:] == (
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(text),
        )


def test_simhash_groups(spark, small_zone):
    fingerprints = [reference_simhash(text) for text in read_document_texts(small_zone)]
    expected = list(
        zip(
            (f"{fingerprint:016x}" for fingerprint in fingerprints),
            reference_cluster_fingerprints(fingerprints, 4),
        )
    )
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.simhash_groups(spark, small_zone))
    ] == expected


def test_language_mixtures(spark, medium_zone):
    languages = {row["doc_id"]: row["lang"] for row in table(medium_zone, "documents")}
    actual = queries.language_mixtures(spark, medium_zone).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in actual
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in actual if row.held_out]
        )
        > 0.98
    )


def test_benchmark_leaks(spark, medium_zone):
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_zone}/{name}.parquet'"
            )
        expected = sorted(connection.sql(queries_sql.BENCHMARK_LEAKS_SQL).fetchall())
    assert collect_sorted_by_id(queries.benchmark_leaks(spark, medium_zone)) == expected
    assert any(row[1] for row in expected)


def test_token_record_round_trip(spark, small_zone):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(queries.WORD_TOKENIZER)))
    offset = 0
    actual = collect_sorted_by_id(queries.token_record_round_trip(spark, small_zone))
    for row, text in zip(actual, read_document_texts(small_zone), strict=True):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        assert row[1:] == (offset, len(token_ids), zlib.crc32(token_ids))
        offset += len(token_ids)


def test_chat_perspectives(spark, small_zone):
    loss_turns = [
        (row.conv_id, row.perspective, row.text[start:end].removesuffix("<|im_end|>"))
        for row in queries.chat_perspectives(spark, small_zone).collect()
        for start, end in row.loss_spans
    ]
    turns = [
        (row["conv_id"], row["role"], row["text"])
        for row in table(small_zone, "conversations")
    ]
    assert sorted(loss_turns) == sorted(turn for turn in turns if turn[1] != "system")


def test_divergence_filter_results(spark, medium_zone):
    actual = collect_sorted_by_id(queries.divergence_filter_results(spark, medium_zone))
    labels = read_quality_labels(medium_zone)
    assert [row[1:6] for row in actual] == [
        plain_counts(text) for text in read_document_texts(medium_zone)
    ]
    eval_rows = [row for row in actual if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.98


def test_personal_data_spans(spark, medium_zone):
    actual = collect_sorted_by_id(queries.personal_data_spans(spark, medium_zone))
    for row, text in zip(actual, read_document_texts(medium_zone), strict=True):
        spans = reference_find_pii_spans(text)
        serialized_spans = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_DETECTORS
        ]
        assert row[1:6] == (*counts, sha256(serialized_spans))
        assert row.spans.startswith(serialized_spans) and bool(row.spans) == bool(spans)


def test_repeated_span_removal(spark, small_zone):
    texts = read_document_texts(small_zone)
    actual = collect_sorted_by_id(queries.repeated_span_removal(spark, small_zone))
    for row, text, (spans, kept_bytes) in zip(
        actual, texts, reference_remove_spans(texts, 400), strict=True
    ):
        n_bytes = len(text.encode())
        assert row[1:] == (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )


def test_quality_scores(spark, medium_zone):
    actual = queries.quality_scores(spark, medium_zone).collect()
    labels = read_quality_labels(medium_zone)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in actual
    )
    eval_rows = [row for row in actual if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.98


@pytest.fixture
def empty_corpus(small_zone, tmp_path):
    for name in CORPUS_TABLES:
        pq.write_table(
            pq.read_table(f"{small_zone}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    return str(tmp_path)


def test_empty_tables_return_empty_results(spark, empty_corpus):
    all_queries = discover_queries(queries).values()
    with ThreadPoolExecutor(5) as pool:
        results = list(
            pool.map(lambda query: query(spark, empty_corpus).collect(), all_queries)
        )
    assert results == [[]] * 10


def test_cli_writes_query_result(spark, small_zone, tmp_path):
    main(["chat_perspectives", small_zone, str(tmp_path)])
    assert not spark.read.parquet(str(tmp_path / "chat_perspectives")).isEmpty()
