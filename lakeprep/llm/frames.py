"""Column expressions and join hints shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.names import bind
from lakeprep.session import Threshold

# Materialized tables up to this size are broadcast to avoid shuffling the texts.
BROADCAST_THRESHOLD_BYTES = Threshold("spark.lakeprep.broadcastBytes", 16 * 1024 * 1024)

# Maximum number of 64-bit words in the :func:`prefilter_by_hash` bitmap.
FILTER_BITMAP_WORDS = 1 << 19


def to_valid_utf8(column: str = "text") -> Column:
    """Return the column as a string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def text_key() -> Column:
    """Return a 16-byte hash of the text. Unlike ``doc_id``, it is never null or ambiguous."""
    return F.unhex(F.substring(F.sha2(to_valid_utf8(), 256), 1, 32))


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    empty_array = F.array().cast("array<int>")
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(empty_array)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive scan, such as a running sum or maximum, in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            index_range(F.length(F.bin(F.size(array)))), array, scan_step
        )

    return bind(values, scan)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized table's measured size fits; larger tables shuffle."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return (
        F.broadcast(df)
        if size_bytes <= BROADCAST_THRESHOLD_BYTES.of(df.sparkSession)
        else df
    )


def prefilter_by_hash(df: DataFrame, keys_df: DataFrame, hash_col: Column) -> DataFrame:
    """Keep the rows whose ``hash_col`` value occurs in ``keys_df``, allowing false positives.

    Builds a bounded-size bitmap (a single-hash Bloom filter) however many keys there are, and uses
    it to drop most non-matching rows before an exact join has to shuffle them.
    """
    word_index = F.pmod(F.shiftright(hash_col, 6), F.lit(FILTER_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(hash_col, F.lit(64)).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(F.broadcast(bitmap_df), is_set, "left_semi")
