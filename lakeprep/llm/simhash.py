"""Near-duplicate detection with SimHash (Charikar, 2002), which gives similar texts similar hashes."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakeprep.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    offsets_to_row_indices,
    split_words,
)
from lakeprep.llm.frames import text_key, to_valid_utf8
from lakeprep.llm.gray_index import find_spanning_edges
from lakeprep.llm.udfs import map_slices
from lakeprep.operators.components import component_roots
from lakeprep.operators.joins import lookup
from lakeprep.sources.files import unique_name
from lakeprep.sources.scratch import materialize, working_tables

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Maximum number of shingles a task hashes at a time.
MAX_SHINGLES_IN_MEMORY = 1 << 18


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the full ``text`` as a long.

    Words are split on ASCII whitespace, with A to Z lower-cased. A bit is set if it is set in the
    XXH64 of over half the shingles, including duplicates, so a tie leaves it clear. A text shorter
    than ``shingle_words`` is one shingle. A null text or one without words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_slices(
        partial(_compute_fingerprints, shingle_words), "long", to_valid_utf8()
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``fingerprint``, ``group`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    In each connected component, ``group`` is the smallest fingerprint and ``component_id`` the
    smallest id, which is null only if all ids are. Rows with a null or duplicate id are grouped by
    text like any other. Each distinct fingerprint is indexed only once.
    """
    fingerprints = materialize(
        documents.select(
            "doc_id",
            text_key().alias("text_key"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    with working_tables(documents.sparkSession) as store:
        distinct = store(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        roots = component_roots(
            find_spanning_edges(distinct.select("fingerprint"), max_distance, store)
        )
        members = roots.selectExpr(
            "explode(array(node, root)) AS fingerprint", "root AS group"
        )
        members = store(members.distinct().join(distinct, "fingerprint"))
        component_ids = members.groupBy("group").agg(
            F.min("first_id").alias("component_id")
        )
        labelled_members = lookup(members, component_ids, ["group"]).drop("first_id")
        groups = materialize(
            distinct.join(labelled_members, "fingerprint", "left").select(
                "fingerprint",
                F.coalesce("group", "fingerprint").alias("group"),
                F.coalesce("component_id", "first_id").alias("component_id"),
            )
        )
    return lookup(fingerprints, groups, ["fingerprint"])


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the :func:`near_duplicate_groups`.

    Null ids sort last. Ties between different texts with the same id are broken deterministically
    by text digest. Among rows with the same id and text, an arbitrary one is kept.
    """
    join_key = unique_name("identity")
    sort_key = F.struct(
        F.isnull("doc_id"), F.struct("doc_id", "text_key").alias("identity")
    )
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    representatives = groups.groupBy("group").agg(
        F.min(sort_key)["identity"].alias(join_key)
    )
    # A struct key is null-safe, and lets the deduplication and the join share one shuffle.
    keyed = documents.withColumn(
        join_key, F.struct("doc_id", text_key().alias("text_key"))
    )
    return (
        keyed.dropDuplicates([join_key])
        .join(representatives.select(join_key), join_key)
        .drop(join_key)
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, offsets = split_words(pc.ascii_lower(texts))
    word_bytes, word_starts = flatten_bytes(pc.binary_join_element_wise(words, "", " "))
    n_words = np.diff(offsets)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    first_words = concat_ranges(offsets[:-1], n_shingles)
    row_indices = offsets_to_row_indices(lengths_to_offsets(n_shingles))
    starts = word_starts[first_words]
    ends = word_starts[first_words + widths[row_indices]] - 1

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for chunk_start in range(0, len(starts), MAX_SHINGLES_IN_MEMORY):
        chunk = slice(chunk_start, chunk_start + MAX_SHINGLES_IN_MEMORY)
        shingles = [
            word_bytes[start:end]
            for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        chunk_rows, row_starts = np.unique(row_indices[chunk], return_index=True)
        for bit in range(64):
            bit_counts[chunk_rows, bit] += np.add.reduceat(
                hashes.view(np.int64) >> bit & 1, row_starts
            )
    bits = np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
    return pa.array(bits.view("<i8").ravel())
