"""Deterministic, hash-based random sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.functions.names import quoted
from lakeprep.operators.joins import lookup
from lakeprep.operators.repeats import deduplicate


def sampling_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash that depends only on the column values and the seed.

    Unlike ``rand``, it is unaffected by row order, file layout and task retries.
    ``xxhash64`` skips nulls, so a null indicator for each column is hashed as well.
    """
    hash_args = ", ".join(f"{quoted(name)} IS NULL, {quoted(name)}" for name in columns)
    return F.expr(f"xxhash64({seed}L, {hash_args})")


def is_holdout(columns: Sequence[str], fraction: float, seed: int = 0) -> Column:
    """Flag a reproducible random ``fraction`` of rows; duplicates fall in the same split."""
    return sampling_hash(columns, seed) < int((fraction - 0.5) * 2**64)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` distinct rows per stratum, adding ``sample_no`` and ``stratum_rows``.

    Spark applies the rank limit in each task before the shuffle, so even a very large stratum
    shuffles only ``size`` rows per task.
    """
    distinct_df = deduplicate(df)
    sample_window = Window.partitionBy(*strata).orderBy(
        sampling_hash(df.columns, seed), *map(quoted, df.columns)
    )
    ranked_df = distinct_df.withColumn("sample_no", F.row_number().over(sample_window))
    sizes_df = distinct_df.groupBy(*strata).agg(F.count("*").alias("stratum_rows"))
    return lookup(ranked_df.filter(F.col("sample_no") <= size), sizes_df, strata)
