"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, mask, encode.

Each stage takes the session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages except the last return their input columns,
regardless of column names, and every stage accepts an empty DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm import byte_bpe
from lakeprep.llm.decontamination import find_leaks
from lakeprep.llm.frames import to_valid_utf8
from lakeprep.llm.preference import score_quality
from lakeprep.llm.queries import load_byte_vocabulary, train_quality_model
from lakeprep.llm.sanitisation import sanitise
from lakeprep.llm.simhash import drop_near_duplicates
from lakeprep.sources.scratch import materialize, working_tables
from lakeprep.sources.zone import Zone

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the preference model.

    Nothing is dropped unless both label classes are present. Null text is scored as empty text,
    and duplicate rows get the same prediction.
    """
    scored_df = score_quality(_pack_rows(docs), train_quality_model(docs, sf_dir))
    return _unpack_rows(scored_df.filter("predicted = 1"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate group.

    Duplicates of that row are also dropped. Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are always kept."""
    flagged_df = find_leaks(_pack_rows(docs), Zone(spark, sf_dir).read("benchmark"))
    return _unpack_rows(flagged_df.filter("NOT contaminated"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, and update ``n_chars`` for the masked rows.

    No rows are dropped. Rows without PII, including those with null text, are unchanged.
    """
    row = F.col("row").withField("text", F.col("sanitised"))
    if "n_chars" in docs.columns:
        length = F.when(F.size("spans") > 0, F.length("sanitised")).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    return _unpack_rows(sanitise(_pack_rows(docs)), row)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text).

    Null text produces no token ids.
    """
    vocabulary = load_byte_vocabulary()
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(_pack_rows(docs), vocabulary), vocabulary
    )
    row = (
        F.col("row")
        .withField("token_ids", F.col("token_ids"))
        .withField("n_tokens", F.size("token_ids").cast("long"))
        .withField("round_trips", F.col("decoded") == to_valid_utf8().cast("binary"))
    )
    return _unpack_rows(decoded_df, row)


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii", mask_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the materialized result.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read back, so
    executor loss does not recompute earlier stages. Intermediate outputs are deleted at the end.
    """
    docs = Zone(spark, sf_dir).read("documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with working_tables(spark) as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all columns in a ``row`` struct so operators can't overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def _unpack_rows(packed_df: DataFrame, row: Column | str = "row") -> DataFrame:
    return packed_df.select(row).toDF("row").select("row.*")
