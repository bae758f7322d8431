"""Join and union helpers for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.names import quoted
from lakeprep.operators.filters import drop_nulls


def lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``lookup_df`` to ``df`` on ``keys`` using null-safe equality.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    skewed partitions across tasks. Skew handling requires a fresh shuffle on both sides, which a
    table just grouped by the join keys would normally skip. Null-safe keys hash differently from
    plain keys and so force that shuffle, unless the table comes from another lookup on the same
    keys. Materialize such a table first.
    """
    return _null_safe_join(df, lookup_df, keys, "left")


def semi_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` with a match in ``lookup_df``, using a null-safe left semi join."""
    return _null_safe_join(df, lookup_df, keys, "left_semi")


def deduplicate_dimension(
    dimension: DataFrame, key: str, **attributes: str
) -> DataFrame:
    """Reduce a dimension to one row per key so that joins against it do not fan out.

    Rows with a null key are dropped. Each attribute, given as ``name=column``, takes the column's
    minimum non-null value for the key.
    """
    min_exprs = [F.min(column).alias(name) for name, column in attributes.items()]
    return drop_nulls(dimension, key).groupBy(key).agg(*min_exprs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    joined = left_df.join(right_df.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())
