"""Test document operators on edge-case text, null or duplicate IDs and column name conflicts."""

import pytest
from pyspark.sql import functions as F

from lakeprep.llm import byte_bpe, token_records
from lakeprep.llm.decontamination import find_leaks
from lakeprep.llm.divergence import apply_quality_rules, fit_language_profiles
from lakeprep.llm.language import identify_languages, fit_language_model
from lakeprep.llm.pieces import vocabulary_path
from lakeprep.llm.preference import fit_from_labels, score_quality
from lakeprep.llm.queries import WORD_TOKENIZER, load_byte_vocabulary
from lakeprep.llm.repeated_spans import remove_repeated_spans
from lakeprep.llm.sanitisation import sanitise
from lakeprep.operators.reshape import create_literal_df
from tests.llm.support import generate_text
from tests.support import collect_sorted_rows

INTERNAL_COLUMN_NAMES = [
    "key",
    "text_key",
    "data",
    "words",
    "size",
    "start",
    "end",
    "hash",
    "features",
]
INTERNAL_COLUMN_NAMES += ["quality", "item_id", "count", "string", "row", "a.b"]

OPERATORS = {
    "encode": lambda df: byte_bpe.encode(df, load_byte_vocabulary()),
    "languages": lambda df: identify_languages(df, fit_language_model(df)),
    "leaks": lambda df: find_leaks(df, df.selectExpr("doc_id AS item_id", "text")),
    "tokenize": lambda df: token_records.tokenize(
        df, vocabulary_path(WORD_TOKENIZER), 2
    ),
    "rules": lambda df: apply_quality_rules(df, fit_language_profiles(df)),
    "sanitise": sanitise,
    "repeats": remove_repeated_spans,
    "quality": lambda df: score_quality(
        df, fit_from_labels(df, df.selectExpr("doc_id", "doc_id % 2 AS quality"))
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_case_rows_and_conflicting_columns_pass_through(spark, name):
    # The email address is fake, and the last text is intentionally invalid UTF-8.
    text = f"{generate_text(1, 90)} a@example.org".encode()
    rows = [
        (1, text, "aa"),
        (1, text, "aa"),
        (1, b"", None),
        (None, None, None),
        (2, b"a\xff", "b"),
    ]
    documents_df = create_literal_df(
        spark, rows, "doc_id long, text binary, lang string"
    )
    documents_df = documents_df.withColumn("text", F.col("text").cast("string"))
    baseline_df = OPERATORS[name](documents_df).withColumn("text", F.hex("text"))

    added_columns = [
        column for column in baseline_df.columns if column not in documents_df.columns
    ]
    conflicting_columns = [
        F.lit("mine").alias(column)
        for column in (*INTERNAL_COLUMN_NAMES, *added_columns)
    ]
    result_df = OPERATORS[name](
        documents_df.select("*", *conflicting_columns)
    ).withColumn("text", F.hex("text"))
    assert sorted(result_df.columns) == sorted(
        [*baseline_df.columns, *INTERNAL_COLUMN_NAMES]
    )
    actual = collect_sorted_rows(
        result_df.select(
            *baseline_df.columns, *(f"`{column}`" for column in INTERNAL_COLUMN_NAMES)
        )
    )
    assert actual == [
        (*row, *["mine"] * len(INTERNAL_COLUMN_NAMES))
        for row in collect_sorted_rows(baseline_df)
    ]
    assert len(actual) == len(rows)
