"""Operators over ordered changes to keyed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.operators.windows import with_row_number, with_previous_value


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each non-null key, according to ``order_by``.

    Uses an aggregate rather than a window, so each task shuffles at most one row for a hot key.
    """
    value_cols = [name for name in df.columns if name != key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("latest")
    return df.dropna(subset=key).groupBy(key).agg(latest).select(key, "latest.*")


def versions(
    changes_df: DataFrame, key: str, attributes: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD2) from each key's change records.

    ``order_by`` starts with the record's timestamp, which is null for a state with no start time.
    A record starts a version if it is the first or differs from the previous one. Returns the key,
    a 1-based ``version``, the attributes, ``valid_from``, ``valid_to`` and ``is_current``.
    """
    time_col = order_by[0]
    states_df = changes_df.select(key, *order_by, F.struct(*attributes).alias("state"))
    versions_df = with_previous_value(
        states_df, [key], order_by, "state", "previous"
    ).filter("state IS DISTINCT FROM previous")
    numbered_df = with_row_number(versions_df.drop("previous"), [key], order_by)
    return with_previous_value(
        numbered_df, [key], [F.desc("position")], time_col, "valid_to"
    ).select(
        key,
        F.col("position").cast("int").alias("version"),
        "state.*",
        F.col(time_col).alias("valid_from"),
        "valid_to",
        (F.col("position") == F.col("group_size")).alias("is_current"),
    )


def value_as_of(
    df: DataFrame, updates_df: DataFrame, key: str, column: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``column`` from the key's latest update at or before each row (an as-of join).

    Both sides need the ``order_by`` columns: the timestamp first, then any tiebreakers. They are
    unioned into one timeline rather than joined, which avoids row explosion on hot keys.
    """
    time_col, *tiebreakers = order_by
    keyed_updates_df = updates_df.dropna(subset=key).select(
        key, *order_by, F.col(column).alias("_update")
    )
    timeline_df = df.withColumn("_is_row", F.lit(True)).unionByName(
        keyed_updates_df.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
    )
    filled_df = with_previous_value(
        timeline_df, [key], [time_col, "_is_row", *tiebreakers], "_update", column
    )
    return filled_df.filter("_is_row").drop("_is_row", "_update")
