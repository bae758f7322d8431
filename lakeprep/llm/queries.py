"""Queries that run the corpus operators on a folder of tables and return easily compared results.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``conversations`` (conv_id, turn, role, text). Where an operator returns long
texts or id sequences, its query reports their digests.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm import byte_bpe, token_records
from lakeprep.llm.chat import render_per_speaker
from lakeprep.llm.decontamination import find_leaks
from lakeprep.llm.divergence import apply_quality_rules, fit_language_profiles
from lakeprep.llm.frames import to_valid_utf8
from lakeprep.llm.language import identify_languages, fit_language_model
from lakeprep.llm.personal_data import DETECTORS
from lakeprep.llm.pieces import vocabulary_path
from lakeprep.llm.preference import QualityModel, fit_from_labels, score_quality
from lakeprep.llm.repeated_spans import remove_repeated_spans
from lakeprep.llm.sanitisation import sanitise
from lakeprep.llm.simhash import near_duplicate_groups
from lakeprep.llm.text_statistics import BASE_COUNTS
from lakeprep.llm.udfs import map_slices
from lakeprep.sources.scratch import unique_scratch_path
from lakeprep.sources.zone import Zone

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    vocabulary = load_byte_vocabulary()
    encoded_df = byte_bpe.encode(_read_documents(spark, folder), vocabulary)
    return byte_bpe.decode(encoded_df, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return near_duplicate_groups(_read_documents(spark, folder)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def language_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's languages with a model trained without the ``held_out`` quarter."""
    documents = _read_documents(spark, folder).withColumn("held_out", _in_fold(2, of=4))
    model = fit_language_model(documents.filter("NOT held_out"))
    predictions_df = identify_languages(documents, model)
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "languages"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the benchmark items found in each document and their maximum containment score."""
    return find_leaks(
        _read_documents(spark, folder), Zone(spark, folder).read("benchmark")
    ).select(
        "doc_id",
        "contaminated",
        F.array_distinct("leaks.item_id").alias("item_ids"),
        F.coalesce(F.array_max("leaks.containment"), F.lit(0.0)).alias("containment"),
    )


def token_record_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's offset, token count and id checksum, read back from binary records."""
    documents = _read_documents(spark, folder)
    tokenizer_path = vocabulary_path(WORD_TOKENIZER)
    sequences = token_records.tokenize(
        documents, tokenizer_path, END_OF_DOCUMENT_ID, by_words=True
    )
    output_path = unique_scratch_path(spark, "token_records")
    token_records.write_records(sequences, output_path)
    return token_records.read_records(spark, output_path).select(
        "doc_id",
        "start",
        F.size("token_ids").cast("long").alias("n_tokens"),
        map_slices(_checksums, "long", F.col("token_ids")).alias("ids_crc32"),
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation as one masked training example per speaker."""
    return render_per_speaker(Zone(spark, folder).read("conversations"))


def divergence_filter_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, distances from the language profiles, and filter result."""
    documents = _read_documents(spark, folder)
    result_columns = [
        "base_failed",
        "kept",
        "reference_lang",
        "char_distance",
        "word_distance",
    ]
    results_df = apply_quality_rules(documents, fit_language_profiles(documents))
    return results_df.select("doc_id", *BASE_COUNTS, *result_columns)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts by kind and its spans to sanitise as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    kinds = [detector.kind for detector in DETECTORS]
    return sanitise(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return per-document counts and a digest of the rest."""
    n_bytes = F.octet_length(to_valid_utf8()).cast("long")
    return remove_repeated_spans(_read_documents(spark, folder)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a model trained without the ``held_out`` third of the labels."""
    documents = _read_documents(spark, folder)
    scored_df = score_quality(documents, train_quality_model(documents, folder))
    return scored_df.select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", "predicted"
    )


def load_byte_vocabulary() -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary.read(vocabulary_path(BYTE_VOCABULARY))


def train_quality_model(documents: DataFrame, folder: str) -> QualityModel:
    """Train a quality model for the documents on the folder's labels, excluding held-out ones."""
    labels = Zone(documents.sparkSession, folder).read("labels")
    return fit_from_labels(documents, labels.filter(~_label_is_held_out()))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return Zone(spark, folder).read("documents")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``crc32(doc_id) % of`` equals ``fold``. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _label_is_held_out() -> Column:
    return _in_fold(1, of=3)


def _checksums(sequences: pa.Array) -> pa.Array:
    packed = (np.asarray(ids.values, "<u4") for ids in sequences)
    return pa.array(map(zlib.crc32, packed), pa.int64())
