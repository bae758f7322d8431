"""Bitmap filtering that isolates the few rows needing a shuffle, so the rest can skip it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.names import quoted
from lakeprep.sources.scratch import materialize

# Maximum number of 64-bit words in a bitmap, which keeps it safe to broadcast.
BITMAP_WORDS = 1 << 20


def split_by_hash(
    rows: DataFrame, hashes: Sequence[Column], targets_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows by whether any of their ``hashes`` may be in the single-column ``targets_df``.

    Returns the possible matches, then the remaining rows. Rows with equal hashes stay together.
    False positives increase with the number of target hashes, but there are no false negatives.
    """
    word_index, bit_mask = _bitmap_position(F.col("hash"))
    words_df = (
        targets_df.toDF("hash")
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bit_mask).alias("_bits"))
    )
    bitmap_df = materialize(words_df.sortWithinPartitions("_word"), compact=True)
    joined_df, is_candidate = rows, F.lit(False)
    for i, (word_index, bit_mask) in enumerate(map(_bitmap_position, hashes)):
        word_col, bits_col = f"_word_{i}", f"_bits_{i}"
        joined_df = joined_df.join(
            F.broadcast(bitmap_df.toDF(word_col, bits_col)),
            word_index == F.col(word_col),
            "left",
        )
        is_candidate |= F.zeroifnull(F.col(bits_col)).bitwiseAND(bit_mask) != 0
    columns = list(map(quoted, rows.columns))
    return joined_df.filter(is_candidate).select(columns), joined_df.filter(
        ~is_candidate
    ).select(columns)


def _bitmap_position(hashed: Column) -> tuple[Column, Column]:
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(hashed, F.lit(64)).cast("int")
    )
    return F.pmod(F.shiftright(hashed, 6), F.lit(BITMAP_WORDS)), bit_mask
