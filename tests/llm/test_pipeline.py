"""End-to-end tests for the corpus pipeline. All documents and PII are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeprep.operators.reshape import create_literal_df
from lakeprep.sources.zone import Zone
from tests.llm.support import collect_sorted_by_id, generate_text

CONFLICTING_COLUMN_NAMES = [
    "score",
    "predicted",
    "contaminated",
    "spans",
    "sanitised",
    "decoded",
    "row",
    "group",
]


@pytest.fixture
def zone(spark, tmp_path):
    """Create a zone with 40 clean documents and, from ID 100, one to exercise each stage."""
    benchmark_text, texts = generate_text(500, 30), {
        n: generate_text(n, 150) for n in range(40)
    }
    texts |= {n: generate_text(n, 150).replace(" ", "$$$ ") for n in range(90, 101)}
    texts |= {
        101: texts[3].replace(" ", "  ", 1),
        102: f"{generate_text(102, 150)} {benchmark_text}",
    }
    texts |= {103: f"{generate_text(103, 150)} ann@example.org"}
    rows = [(doc_id, text, None, len(text)) for doc_id, text in texts.items()]
    documents_df = create_literal_df(
        spark, rows + rows[:2], "doc_id long, text string, lang string, n_chars long"
    )
    labels = [(doc_id, int(doc_id < 90)) for doc_id in texts if doc_id < 100]

    zone = Zone(spark, str(tmp_path))
    zone.write(
        "documents",
        documents_df.withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
        ),
    )
    zone.write("labels", create_literal_df(spark, labels, "doc_id long, quality int"))
    zone.write(
        "benchmark",
        create_literal_df(spark, [(1, benchmark_text)], "item_id long, text string"),
    )
    return zone


def test_pipeline_applies_every_stage(spark, zone):
    result_df = corpus_pipeline.run(spark, zone.root)
    actual = collect_sorted_by_id(result_df)
    assert result_df.dtypes[:-3] == zone.read("documents").dtypes
    assert [row.doc_id for row in actual] == [*range(40), 103]
    assert actual[-1].text == f"{generate_text(103, 150)} [EMAIL]"
    for row in actual:
        assert (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))
        assert row.round_trips and all(
            row[name] == "mine" for name in CONFLICTING_COLUMN_NAMES
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_tables_and_null_rows(spark, zone, name, stage):
    documents_df = zone.read("documents")
    assert stage(spark, documents_df.limit(0), zone.root).collect() == []

    nulls_df = spark.createDataFrame(
        [[None] * len(documents_df.columns)] * 2, documents_df.schema
    )
    actual = stage(spark, nulls_df, zone.root).select(documents_df.columns).collect()
    assert actual == nulls_df.take(1 if name == "simhash_near_dedup" else 2)
