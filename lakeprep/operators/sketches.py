"""Profile columns with mergeable sketches, in a single scan and without shuffling the values."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.names import quoted
from lakeprep.operators.reshape import (
    COLUMN_KEY,
    Tables,
    filled_count,
    aggregate_columns,
)

# 2^15 HyperLogLog registers give a standard error of 0.6 percent.
REGISTER_BITS = 15

# The count error of a frequent-items sketch with m counters is at most COUNTER_ERROR * N / m.
COUNTER_ERROR = 3.5


def estimate_distinct_counts(tables: Tables) -> DataFrame:
    """Return each column's exact ``filled_count`` and a ``distinct_estimate`` capped at it."""

    def hll_estimate_sql(name: str, _data_type: str) -> str:
        # The sketch ignores empty strings, which count as values here, so hash the input first.
        hash_sql = (
            f"CASE WHEN {quoted(name)} IS NOT NULL THEN xxhash64({quoted(name)}) END"
        )
        return f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {REGISTER_BITS}))"

    return aggregate_columns(
        tables, filled_count=filled_count, estimate=hll_estimate_sql
    ).select(
        *COLUMN_KEY,
        "filled_count",
        F.least("estimate", "filled_count").alias("distinct_estimate"),
    )


def find_frequent_values(tables: Tables, support: float = 0.01) -> DataFrame:
    """Find and count values that make up at least ``support`` of a column's non-null values.

    The frequency error is less than ``support / 4`` and the cutoff is ``support * 3 / 4``, so
    every value above ``support`` is found and none below ``support / 2`` is reported.
    """
    cutoff = support * 3 / 4
    max_items = math.ceil(2 / support)
    num_counters = math.ceil(COUNTER_ERROR / (support / 4))

    def top_k_sql(name: str, _data_type: str) -> str:
        return (
            f"approx_top_k(string({quoted(name)}), {max_items}, {num_counters}) "
            f"FILTER (WHERE {quoted(name)} IS NOT NULL)"
        )

    return (
        aggregate_columns(tables, filled_count=filled_count, top=top_k_sql)
        .select(
            *COLUMN_KEY,
            F.inline("top").alias("value", "count_estimate"),
            "filled_count",
        )
        .filter(F.col("count_estimate") >= F.col("filled_count") * cutoff)
    )
