"""Exact substring deduplication of a corpus using a distributed suffix array.

The goal is that of Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
A *window* is a substring of ``min_bytes`` bytes at a given offset. A suffix array with one row per
byte would be dozens of times the size of the corpus, so the text is first reduced losslessly:

1. Each window selects one long n-gram as its anchor. If that n-gram is selected nowhere else, the
   window is unique. The remaining windows are merged into *regions*.
2. Regions are split into *phrases* by content-defined chunking, so identical passages produce
   identical phrases. The phrases are the symbols of the suffix array.
3. A suffix starts a repeated span if its first ``min_bytes`` of phrases match those of an adjacent
   suffix in the suffix array.
4. Repeats rarely end on a phrase boundary. Windows that extend beyond those spans are checked
   exactly against all candidate matches.

Texts and windows are compared by 128-bit digests. Phrases are compared by 64-bit hashes, but only
between adjacent suffixes, so the collision risk does not grow quadratically with corpus size.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from lakeprep.functions.names import bind
from lakeprep.llm.arrays import concat_ranges
from lakeprep.llm.frames import text_key, to_valid_utf8
from lakeprep.llm.suffix_array import rank_suffixes
from lakeprep.llm.udfs import map_to_struct_array
from lakeprep.llm.winnowing import Anchors, select_anchors
from lakeprep.operators.joins import lookup, semi_join
from lakeprep.sources.files import unique_name
from lakeprep.sources.scratch import Store, materialize, working_tables

MIN_SPAN_BYTES = 400

# Number of leading phrases used to sort suffixes. A window has about 12; windows that exceed this
# depth are handled in step 4.
SUFFIX_SORT_DEPTH = 27

# Adjacent suffixes are compared within blocks of this many ranks; step 4 handles cross-block pairs.
RANKS_PER_BLOCK = 1 << 10

_SPAN_SCHEMA = "start int, end int"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_repeated_spans(
    documents: DataFrame, min_bytes: int = MIN_SPAN_BYTES
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, the remaining UTF-8 bytes of the full ``text``.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs elsewhere in
    the input, in the same document or another, overlapping or not. All occurrences are removed,
    including the first. The spans are the maximal removed ranges, as byte offsets ``[start, end)``.
    They may split a multi-byte character, so the remainder is returned as binary.

    Null text is treated as empty. Each row is a separate document regardless of ``doc_id``, so
    duplicate rows lose all their text unless it is shorter than a window. Duplicate texts are
    indexed once.
    """
    if min_bytes < 1:
        raise ValueError("a repeated string needs at least one byte")
    spark = documents.sparkSession
    chunker = _Cutter(min_bytes)
    texts = documents.select(
        text_key().alias("key"), to_valid_utf8().cast("binary").alias("data")
    )
    texts = texts.filter(F.length("data") >= min_bytes)
    key_col = unique_name("text_key")
    spans_col = unique_name("spans")

    with _eager_shuffle_cleanup(spark), working_tables(spark) as store:
        duplicate_spans, regions = _find_duplicates_and_regions(texts, chunker, store)
        confirmed_spans = _find_adjacent_suffix_spans(regions, store)
        edge_spans = _find_repeated_edge_windows(
            regions, confirmed_spans, chunker, store
        )
        region_spans = confirmed_spans.unionByName(edge_spans).join(
            regions.select("string", "key", "at"), "string"
        )
        text_spans = region_spans.select("key", "at", F.inline("spans")).selectExpr(
            "key", "start + at AS start", "end + at AS end"
        )
        spans = materialize(
            _merge_spans(text_spans.unionByName(duplicate_spans), "key").toDF(
                key_col, spans_col
            )
        )

    joined_df = lookup(documents.withColumn(key_col, text_key()), spans, [key_col])
    removed_spans = F.coalesce(
        spans_col, F.array().cast(spans.schema[spans_col].dataType)
    )
    kept_bytes = bind(
        to_valid_utf8().cast("binary"),
        lambda data: _remove_byte_spans(data, removed_spans),
    )
    return joined_df.withColumns(
        {"removed_spans": removed_spans, "kept_bytes": kept_bytes}
    ).drop(key_col, spans_col)


def _find_duplicates_and_regions(
    texts: DataFrame, chunker: "_Cutter", store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return full-text spans for exact duplicates, and the regions of the distinct texts.

    Each region has an id (``string``), its text's ``key``, its offset (``at``), its ``data`` and
    its ``phrases``.
    """
    with working_tables(texts.sparkSession) as store_temp:
        anchors = map_to_struct_array(
            chunker.picked_grams, f"gram long, {_SPAN_SCHEMA}", "data"
        )
        distinct_texts = store_temp(
            texts.select(
                "key", F.length("data").alias("length"), anchors.alias("picks")
            )
            .groupBy("key", "length")
            .agg(F.count("*").alias("copies"), F.first("picks").alias("picks"))
        )
        duplicate_spans = distinct_texts.filter("copies > 1").selectExpr(
            "key", "0 AS start", "length AS end"
        )
        repeated_anchors = _filter_repeated_keys(
            distinct_texts.select("key", F.inline("picks")), ["gram"]
        )
        window_ranges = store_temp(_merge_spans(repeated_anchors, "key"))

        region_array = F.transform(
            "spans", lambda span: _extract_region(F.col("data"), span, chunker.window)
        )
        regions = (
            texts.dropDuplicates(["key"])
            .join(window_ranges, "key")
            .select("key", region_array.alias("cut"))
        )
        phrases = map_to_struct_array(
            chunker.phrases, f"symbol long, width int, {_SPAN_SCHEMA}", "data"
        )
        new_columns = {"phrases": phrases, "string": F.monotonically_increasing_id()}
        return store(duplicate_spans), store(
            regions.select("key", F.inline("cut")).withColumns(new_columns)
        )


def _extract_region(data: Column, window_range: Column, window_size: int) -> Column:
    """Return the offset (``at``) and bytes (``data``) covered by a range of windows."""
    start = window_range["start"]
    length = window_range["end"] - window_range["start"] - 1 + window_size
    return F.struct(
        start.alias("at"), F.substring(data, start + 1, length).alias("data")
    )


def _find_adjacent_suffix_spans(regions: DataFrame, store: Store) -> DataFrame:
    """Sort the phrase suffixes and return each region's ``spans`` shared with an adjacent suffix."""
    sequences = regions.select(
        "string", "phrases", F.col("phrases.symbol").alias("symbols")
    )
    sequences = sequences.filter("size(symbols) > 0")
    with working_tables(regions.sparkSession) as store_temp:
        ranks = rank_suffixes(sequences.drop("phrases"), SUFFIX_SORT_DEPTH, store_temp)
        ranked_df = sequences.join(ranks, "string")
        suffix_starts = ranked_df.select("*", F.posexplode("phrases").alias("at", "of"))
        prefix_hash = F.xxhash64(F.slice("symbols", F.col("at") + 1, F.col("of.width")))
        suffixes = suffix_starts.select(
            "string",
            "of.start",
            "of.end",
            F.get("ranks", "at").alias("rank"),
            F.when(F.col("of.width") > 0, prefix_hash).alias("prefix"),
        )
        window_spec = Window.partitionBy(F.expr(f"rank div {RANKS_PER_BLOCK}")).orderBy(
            "rank"
        )
        neighbours = F.lag("prefix").over(window_spec), F.lead("prefix").over(
            window_spec
        )
        flagged_df = suffixes.dropna().withColumn(
            "is_shared", F.col("prefix").isin(*neighbours)
        )
        return store(_merge_spans(flagged_df.filter("is_shared"), "string"))


def _find_repeated_edge_windows(
    regions: DataFrame, confirmed_spans: DataFrame, chunker: "_Cutter", store: Store
) -> DataFrame:
    """Return each region's ``spans`` of repeated windows that ``confirmed_spans`` may not cover.

    Identical windows share a *stem*, a long substring starting at their first phrase. A window is
    compared in full only if its stem is repeated and at least one window with that stem extends
    beyond the confirmed spans.
    """
    regions = regions.select("string", "data")
    with working_tables(regions.sparkSession) as store_temp:
        schema = f"stem long, sticks_out boolean, {_SPAN_SCHEMA}"
        stems = map_to_struct_array(
            chunker.stems, schema, "data", *_span_bounds("spans")
        )
        stems = store_temp(
            regions.join(confirmed_spans, "string", "left").select(
                "string", stems.alias("stems")
            )
        )
        stems = stems.select("string", F.inline("stems"))
        candidate_stems = _filter_repeated_keys(
            stems, ["stem"], having=F.bool_or("sticks_out")
        )
        candidate_ranges = store_temp(_merge_spans(candidate_stems, "string"))

        schema = "high long, low long, start int"
        digests = map_to_struct_array(
            chunker.windows, schema, "data", *_span_bounds("spans")
        )
        windows = regions.join(candidate_ranges, "string").select(
            "string", digests.alias("windows")
        )
        # A unique window is the only row in its group, so the groups need not be joined back.
        unique_windows = (
            windows.select("string", F.inline("windows"))
            .groupBy("high", "low")
            .agg(F.count("*").alias("n"), *map(F.min, ["string", "start"]))
            .toDF("high", "low", "n", "string", "start")
            .filter("n = 1")
            .repartition("string")
            .groupBy("string")
            .agg(F.collect_list("start").alias("unique"))
        )
        repeated_spans = map_to_struct_array(
            chunker.other_windows,
            _SPAN_SCHEMA,
            *_span_bounds("spans"),
            _coalesce_to_empty("unique"),
        )
        joined_df = candidate_ranges.join(unique_windows, "string", "left")
        return store(joined_df.select("string", repeated_spans.alias("spans")))


@dataclass(frozen=True)
class _Cutter:
    """Chunks and hashes individual texts and regions. Windows are identified by start offset."""

    window: int

    @property
    def _longest_phrase(self) -> int:
        return max(1, self.window // 6)

    def picked_grams(self, text: bytes) -> tuple[np.ndarray, ...]:
        """Return each anchor n-gram's hash and the range of windows that select it."""
        anchors = select_anchors(text, (self.window + 1) // 2, self.window)
        return anchors.hash, anchors.first, anchors.stop

    def phrases(self, region: bytes) -> tuple[np.ndarray, ...]:
        """Return each phrase's symbol, and the count and span of phrases covering its window.

        The window starts at the phrase. The count is 0 if the region ends before it is covered.
        """
        boundaries = self._phrase_starts(region).position
        symbols = (
            _hash_byte_ranges(region, boundaries[:-1], boundaries[1:]).view(np.uint64)
            >> 1
            | 1
        ).view(np.int64)
        end_indices = np.searchsorted(boundaries, boundaries[:-1] + self.window)
        widths = np.where(
            end_indices < len(boundaries), end_indices - np.arange(len(end_indices)), 0
        )
        return (
            symbols,
            widths,
            boundaries[:-1],
            boundaries.take(end_indices, mode="clip"),
        )

    def stems(
        self, region: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each stem's hash, whether its windows extend beyond the spans, and their range."""
        n_windows = len(region) - self.window + 1
        anchors = self._phrase_starts(region)
        position, _, first, stop = (
            column[anchors.first < n_windows] for column in anchors
        )
        stop = np.minimum(stop, n_windows)
        covered_end = np.append(0, ends)[np.searchsorted(starts, first, side="right")]
        stem_hashes = _hash_byte_ranges(
            region, position, position + self.window - self._longest_phrase + 1
        )
        return stem_hashes, covered_end < stop - 1 + self.window, first, stop

    def windows(self, region: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple:
        """Return the two 64-bit digest halves and the offset of each window in the ranges."""
        offsets = concat_ranges(starts, stops - starts)
        digests = b"".join(
            xxh3_128_digest(region[offset : offset + self.window])
            for offset in offsets.tolist()
        )
        return *np.frombuffer(digests, np.int64).reshape(-1, 2).T, offsets

    def other_windows(
        self, starts: np.ndarray, stops: np.ndarray, unique_offsets: np.ndarray
    ) -> tuple:
        """Return the spans covered by the windows in the ranges, excluding ``unique_offsets``."""
        offsets = np.setdiff1d(
            concat_ranges(starts, stops - starts), unique_offsets, assume_unique=True
        )
        return _merge_intervals(offsets, offsets + self.window)

    def _phrase_starts(self, region: bytes) -> Anchors:
        gram_size = max(1, self.window // 50)
        return select_anchors(region, gram_size, gram_size + self._longest_phrase - 1)


def _hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    slices = (data[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    return np.fromiter(map(xxh3_64_intdigest, slices), np.uint64).view(np.int64)


def _filter_repeated_keys(
    df: DataFrame, keys: list[str], having: Column | bool = True
) -> DataFrame:
    """Return the rows with duplicate keys, using map-side aggregation to avoid hot-key skew."""
    key_flags = df.groupBy(*keys).agg(((F.count("*") > 1) & having).alias("recurs"))
    return semi_join(df, key_flags.filter("recurs").select(keys), keys)


def _span_bounds(spans_col: str) -> list[Column]:
    """Return the start and end arrays of a span array column, or empty arrays if it is null."""
    return [_coalesce_to_empty(f"{spans_col}.{field}") for field in ("start", "end")]


def _coalesce_to_empty(array_col: str) -> Column:
    return F.coalesce(array_col, F.array().cast("array<int>"))


def _merge_spans(df: DataFrame, key_col: str) -> DataFrame:
    """Merge overlapping or adjacent ranges into maximal ``spans`` for each text or region."""
    grouped = df.select(key_col, "start", "end").repartition(key_col).groupBy(key_col)
    grouped = grouped.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return grouped.select(
        key_col,
        map_to_struct_array(
            _merge_intervals, _SPAN_SCHEMA, *_span_bounds("spans")
        ).alias("spans"),
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = np.sort(starts), np.sort(ends)
    merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
    return np.delete(starts, merge_indices + 1), np.delete(ends, merge_indices)


def _remove_byte_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted spans.

    ``array_join`` only accepts strings, and Spark casts binary to string without validating UTF-8.
    """
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    segments = F.zip_with(
        starts, ends, lambda a, b: F.substring(data, a + 1, b - a).cast("string")
    )
    return F.array_join(segments, "").cast("binary")


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each step's shuffle files as soon as its table is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
