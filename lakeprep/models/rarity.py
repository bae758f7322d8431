"""Score rows by the rarity of their combination of values, measured in bits.

Each feature is discretized into a few buckets, and the model is their joint frequency table. It
handles categorical and missing values directly and makes no distributional assumptions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.operators.joins import lookup
from lakeprep.sources.scratch import materialize


def log2_bucket(value: Column, unit: float) -> Column:
    """Assign signed buckets that double in width; bucket 0 holds values within ``unit`` of zero."""
    return (F.signum(value) * F.floor(F.log2(F.abs(value) / unit + 1))).try_cast("int")


def with_rarity_scores(df: DataFrame, bucket_cols: Sequence[str]) -> DataFrame:
    """Add three scores based on self-information, the negative log2 of a relative frequency.

    ``rarity`` scores the row's combination of buckets, and ``single_rarity`` its rarest individual
    bucket. ``anomaly_score`` is their difference: it is high when common values occur in an
    unusual combination, and low when one value alone explains why the row is rare.
    """
    joined_df = counts_df = materialize(df.groupBy(*bucket_cols).count())
    total = counts_df.agg(F.sum("count")).scalar()
    for name in bucket_cols:
        marginal_df = counts_df.groupBy(name).agg(F.sum("count").alias(f"{name}_count"))
        joined_df = lookup(joined_df, marginal_df, [name])
    min_marginal_count = F.least(*(f"{name}_count" for name in bucket_cols))
    scores_df = joined_df.select(
        *bucket_cols,
        F.log2(total / F.col("count")).alias("rarity"),
        F.log2(total / min_marginal_count).alias("single_rarity"),
        F.log2(min_marginal_count / F.col("count")).alias("anomaly_score"),
    )
    return lookup(df, materialize(scores_df), bucket_cols)
