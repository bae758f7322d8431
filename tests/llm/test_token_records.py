"""Tests for binary token records: byte layout, ordering, shuffled reads and corrupt files."""

import struct
import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from lakeprep.llm.pieces import vocabulary_path
from lakeprep.llm.token_records import (
    CorruptRecordError,
    frame,
    read_records,
    tokenize,
    decode_record,
    write_records,
)
from lakeprep.operators.reshape import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus_df,
    generate_text,
)


def create_token_ids_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, token_ids array<int>")


@pytest.mark.parametrize(
    ("name", "by_words"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_tokenizers_library(spark, name, by_words):
    path = vocabulary_path(name)
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 50_000), generate_text(2, 300, "bb")]
    tokenizer = Tokenizer.from_file(str(path))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
    actual = collect_sorted_by_id(
        tokenize(create_corpus_df(spark, texts), path, 2, by_words=by_words)
    )
    assert [row.token_ids for row in actual] == expected


def test_by_words_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="independently"):
        tokenize(
            create_corpus_df(spark, []),
            vocabulary_path("byte_bpe_50k.json"),
            2,
            by_words=True,
        )


def test_record_matches_documented_byte_layout():
    def masked_crc(data):
        crc = zlib.crc32(data)
        return struct.pack("<I", ((crc >> 15) + (crc << 17) + 0xA282EAD8) % 2**32)

    payload = b"\x01\x07" + bytes(7) + b"\x02\x01\x00\x02\x01"
    length = b"\x0e" + bytes(7)
    assert frame(7, np.array([1, 258])) == length + masked_crc(
        length
    ) + payload + masked_crc(payload)


def test_detects_corruption_or_truncation_at_any_byte():
    record = frame(3, np.array([5, 70_000]))
    for i in range(len(record)):
        for corrupted in (
            record[:i],
            record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                decode_record(corrupted)


def test_records_are_sorted_by_id_across_shards(spark_at_scale, tmp_path):
    rows = [(n * 37 % 101 - 9, list(range(n % 9))) for n in range(101)]
    rows += [
        (None, [1]),
        (500, None),
        (501, [2**31 - 1] * 300_000),
        *[(502, [4, 4])] * 3,
    ]
    output_dir = tmp_path / "a data set"
    index = write_records(
        create_token_ids_df(spark_at_scale, rows), str(output_dir)
    ).collect()

    expected = [
        rows[101],
        *sorted((doc_id, ids or []) for doc_id, ids in rows if doc_id is not None),
    ]
    offsets = np.cumsum([0, *(len(ids) for _, ids in expected)]).tolist()
    actual = read_records(spark_at_scale, str(output_dir)).collect()
    assert actual == [
        (doc_id, offset, ids) for (doc_id, ids), offset in zip(expected, offsets)
    ]

    shards = sorted((output_dir / "records").iterdir())
    assert len(shards) > 1 and {shard.name for shard in shards} == {
        entry.file for entry in index
    }
    expected_bytes = b"".join(
        frame(doc_id, np.array(ids, np.int64)) for doc_id, ids in expected
    )
    assert b"".join(shard.read_bytes() for shard in shards) == expected_bytes


def test_duplicate_rows_do_not_skew_shards(spark_at_scale, tmp_path):
    index_df = write_records(
        create_token_ids_df(spark_at_scale, [(1, [7])] * 4000), str(tmp_path)
    )
    assert max(size for _, size in index_df.groupBy("shard").count().collect()) < 2000


def test_shuffled_read_order_depends_only_on_seed(spark, spark_at_scale, tmp_path):
    write_records(
        create_token_ids_df(spark_at_scale, [(n, [n]) for n in range(200)]),
        str(tmp_path),
    )
    first, same_seed, other_seed = (
        read_records(session, str(tmp_path), seed).collect()
        for session, seed in [(spark, 1), (spark_at_scale, 1), (spark, 2)]
    )
    assert first == same_seed != other_seed
    assert (
        first
        != sorted(first)
        == sorted(other_seed)
        == [(n, n, [n]) for n in range(200)]
    )


def test_reads_only_indexed_files_and_reports_corruption(spark, tmp_path):
    write_records(create_token_ids_df(spark, [(1, [1])]), str(tmp_path))
    [entry] = write_records(
        create_token_ids_df(spark, [(2, [2])]), str(tmp_path)
    ).collect()
    assert read_records(spark, str(tmp_path)).collect() == [(2, 0, [2])]

    # Truncate the shard to simulate corruption.
    shard = tmp_path / "records" / entry.file
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match=f"{entry.file} at byte 0"):
        read_records(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("ids", [[1, None], [-1]])
def test_rejects_null_or_out_of_range_token_ids(spark, tmp_path, ids):
    with pytest.raises(PythonException, match="null or out of range"):
        write_records(create_token_ids_df(spark, [(1, ids)]), str(tmp_path))
