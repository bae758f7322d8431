"""Detect benchmark contamination in documents using only Spark built-in functions.

An item's containment in a document is the fraction of its word shingles that occur there.
Fixed-length signatures cannot measure this, because a short item and a long document have near-zero
Jaccard similarity. Items are therefore partitioned by size, as in Zhu et al., "LSH Ensemble"
(2016), and each partition has its own MinHash parameters:

- An item's signature is its k smallest shingle hashes. If a partition's largest item can be missing
  at most m shingles, k is m plus ``GUARANTEED_MATCHES``, so every document that meets the threshold
  matches at least ``GUARANTEED_MATCHES`` hashes. There are no false negatives, and an isolated
  common phrase does not produce a candidate.
- A document's signature is all its hashes up to the maximum hash in any item signature, so it grows
  with the text. It is matched only against partitions whose smallest item the document is long
  enough to match.

Candidates are then verified by computing exact containment on the shingles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.names import bind
from lakeprep.llm.frames import (
    broadcast_if_small,
    index_range,
    prefilter_by_hash,
    text_key,
    to_valid_utf8,
)
from lakeprep.operators.joins import lookup
from lakeprep.sources.files import unique_name
from lakeprep.sources.scratch import materialize, working_tables

SHINGLE_WORDS = 5
CONTAINMENT_THRESHOLD = 0.8
GUARANTEED_MATCHES = 3

# Words are runs of letters, marks and digits, so case and punctuation cannot hide a leak.
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Annotate each document with the ``benchmark_df`` items (``item_id``, ``text``) it contains.

    ``leaks`` is a sorted array of ``(item_id, containment)`` for items with at least ``threshold``
    of their distinct shingles anywhere in the text. ``contaminated`` is true if it is non-empty.

    Null text is treated as empty. Documents and items shorter than one shingle never match. Items
    with the same id are evaluated separately, and identical results are deduplicated. Documents are
    keyed by text, so ``doc_id`` may be null or non-unique, and duplicate texts are verified once.
    """
    if not 0 < threshold <= 1 or shingle_size < 1:
        raise ValueError("the threshold must be in (0, 1], and a shingle needs a word")
    key_col = unique_name("text_key")
    leaks_col = unique_name("leaks")
    texts_df = documents_df.select(
        text_key().alias("key"), to_valid_utf8().alias("text")
    )
    with working_tables(documents_df.sparkSession) as store:
        items_df = store(_prepare_benchmark_items(benchmark_df, shingle_size))
        signatures_df = store(_build_signatures(items_df, threshold))
        candidates_df = store(
            _find_candidate_pairs(texts_df, signatures_df, shingle_size)
        )
        leaks_df = _verify_candidates(
            texts_df, candidates_df, items_df, shingle_size, threshold
        )
        leaks_df = materialize(leaks_df.toDF(key_col, leaks_col))
    joined_df = lookup(
        documents_df.withColumn(key_col, text_key()),
        broadcast_if_small(leaks_df),
        [key_col],
    )
    empty_array = F.array().cast(leaks_df.schema[leaks_col].dataType)
    new_columns = {
        "leaks": F.coalesce(leaks_col, empty_array),
        "contaminated": F.isnotnull(leaks_col),
    }
    return joined_df.withColumns(new_columns).drop(key_col, leaks_col)


def _words(text: Column | str) -> Column:
    return F.array_remove(F.split(F.lower(text), WORD_SEPARATOR_PATTERN), "")


def _shingle_at(words: Column, start: Column, shingle_size: int) -> Column:
    return F.concat_ws(" ", *(words[start + offset] for offset in range(shingle_size)))


def _distinct_shingles(text: Column | str, shingle_size: int) -> Column:
    def build_shingles(words: Column) -> Column:
        starts = index_range(F.size(words) - shingle_size + 1)
        return F.transform(
            starts, lambda start: _shingle_at(words, start, shingle_size)
        )

    return F.array_distinct(bind(_words(text), build_shingles))


def _prepare_benchmark_items(benchmark_df: DataFrame, shingle_size: int) -> DataFrame:
    """Return the distinct items with non-empty ``shingles``, each with a unique ``item`` id."""
    items_df = benchmark_df.select("item_id", to_valid_utf8().alias("text")).distinct()
    items_df = items_df.select(
        "item_id", _distinct_shingles("text", shingle_size).alias("shingles")
    )
    return items_df.filter("size(shingles) > 0").withColumn(
        "item", F.monotonically_increasing_id()
    )


def _build_signatures(items_df: DataFrame, threshold: float) -> DataFrame:
    """Return each item's bottom-k hashes, with the minimum match count and document size.

    Partition p holds the items with more than 2**((p - 1) / 2) and at most 2**(p / 2) shingles.
    """
    partition = F.ceil(2 * F.log2(F.size("shingles")))
    min_size = F.floor(2 ** ((partition - 1) / 2))
    max_size = F.ceil(2 ** (partition / 2))
    max_missing = (max_size - F.floor(max_size * threshold)).cast("int")
    hashes = F.array_sort(
        F.array_distinct(F.transform("shingles", lambda x: F.xxhash64(x)))
    )
    signatures_df = items_df.select(
        "item",
        F.slice(hashes, 1, max_missing + GUARANTEED_MATCHES).alias("signature"),
        max_missing.alias("may_miss"),
        F.floor(min_size * threshold).alias("least_size"),
    )
    min_matches = (F.size("signature") - F.col("may_miss")).alias("least_matches")
    return signatures_df.select(
        "item", "least_size", min_matches, F.explode("signature").alias("hash")
    )


def _find_candidate_pairs(
    texts_df: DataFrame, signatures_df: DataFrame, shingle_size: int
) -> DataFrame:
    """Return the ``(key, item)`` pairs whose text and item signatures share enough hashes."""
    max_hash = signatures_df.agg(F.max("hash")).first()[0]
    words_df = texts_df.select("key", _words("text").alias("words"))
    with_size_df = words_df.withColumn("size", F.size("words") - shingle_size + 1)
    exploded_df = with_size_df.withColumn(
        "start", F.explode(index_range(F.col("size")))
    )
    hashes_df = exploded_df.select(
        "key",
        "size",
        F.xxhash64(_shingle_at(F.col("words"), F.col("start"), shingle_size)).alias(
            "hash"
        ),
    )
    return (
        prefilter_by_hash(
            hashes_df.filter(F.col("hash") <= F.lit(max_hash)),
            signatures_df,
            F.col("hash"),
        )
        .join(broadcast_if_small(signatures_df), "hash")
        .filter("size >= least_size")
        .groupBy("key", "item", "least_matches")
        .agg(F.size(F.collect_set("hash")).alias("matches"))
        .filter("matches >= least_matches")
        .select("key", "item")
    )


def _verify_candidates(
    texts_df: DataFrame,
    candidates_df: DataFrame,
    items_df: DataFrame,
    shingle_size: int,
    threshold: float,
) -> DataFrame:
    """Compute exact containment and return the ``key`` and leaks of each contaminated text."""
    candidates_df = broadcast_if_small(candidates_df)
    candidate_texts_df = texts_df.join(
        candidates_df, "key", "left_semi"
    ).dropDuplicates(["key"])
    pairs_df = (
        candidate_texts_df.select(
            "key", _distinct_shingles("text", shingle_size).alias("held")
        )
        .join(candidates_df, "key")
        .join(broadcast_if_small(items_df), "item")
    )
    # Spark builds the hash set from the second argument of array_intersect.
    containment = F.size(F.array_intersect("held", "shingles")) / F.size("shingles")
    leaks_df = pairs_df.select(
        "key", F.struct("item_id", containment.alias("containment")).alias("leak")
    )
    leaks_df = leaks_df.filter(F.col("leak.containment") >= threshold)
    return leaks_df.groupBy("key").agg(F.array_sort(F.collect_set("leak")))
