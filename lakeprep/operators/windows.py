"""Skew-aware window functions for groups that may be too large for one task.

A Spark window sends each group to a single task, so it is applied directly only to small groups.
Skewed groups are range-partitioned by key and sort order into evenly sized slices. Each slice is
processed independently, and one summary row per group and slice carries state from earlier slices.

``order_by`` must uniquely order the rows within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakeprep.functions.names import alias_columns
from lakeprep.operators.joins import lookup
from lakeprep.session import HOT_GROUP_ROWS
from lakeprep.sources.scratch import materialize, reusable

type Order = Sequence[Column | str]


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add the named group aggregates to every row; each must be a single aggregate call.

    The input is materialized, and the aggregates use map-side aggregation and are joined back.
    """
    rows = reusable(rows)
    return lookup(rows, rows.groupBy(*keys).agg(*alias_columns(aggregates)), keys)


def with_running_total(
    rows: DataFrame, keys: Sequence[str], order_by: Order, amount: Column | str
) -> DataFrame:
    """Add ``running_total``, the group's cumulative sum of ``amount``, and ``group_total``."""
    regular_df, sliced_df = _range_partition_skewed_groups(rows, keys, order_by)
    totals_df = _with_totals(regular_df, keys, order_by, amount)
    if sliced_df is None:
        return totals_df

    slice_keys = [*keys, "_slice"]
    slice_sums_df = sliced_df.groupBy(*slice_keys).agg(F.sum(amount).alias("_sum"))
    offsets_df = _with_totals(slice_sums_df, keys, ["_slice"], "_sum").select(
        *slice_keys, F.expr("running_total - _sum AS _offset"), "group_total"
    )
    local_total = F.sum(amount).over(
        _window_spec(slice_keys, ["_position"], Window.currentRow)
    )
    skewed_df = lookup(sliced_df, offsets_df, slice_keys)
    skewed_df = skewed_df.withColumn("running_total", F.col("_offset") + local_total)
    return totals_df.unionByName(skewed_df.drop("_slice", "_position", "_offset"))


def with_row_number(rows: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add ``position``, the 1-based row number within the group, and ``group_size``."""
    ranked_df = with_running_total(rows, keys, order_by, F.lit(1))
    return ranked_df.withColumnsRenamed(
        {"running_total": "position", "group_total": "group_size"}
    )


def with_previous_value(
    rows: DataFrame, keys: Sequence[str], order_by: Order, column: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the last non-null value of ``column`` in the group's preceding rows."""
    regular_df, sliced_df = _range_partition_skewed_groups(rows, keys, order_by)
    lagged_df = regular_df.withColumn(
        output_col, _previous_non_null(column, keys, order_by)
    )
    if sliced_df is None:
        return lagged_df

    slice_keys = [*keys, "_slice"]
    last_non_null = F.max_by(
        column, F.when(F.col(column).isNotNull(), F.col("_position"))
    )
    carryover_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(last_non_null.alias("_last"))
        .select(
            *slice_keys, _previous_non_null("_last", keys, ["_slice"]).alias(output_col)
        )
    )
    skewed_df = lookup(sliced_df, carryover_df, slice_keys)
    skewed_df = skewed_df.withColumn(
        output_col,
        F.coalesce(_previous_non_null(column, slice_keys, ["_position"]), output_col),
    )
    return lagged_df.unionByName(skewed_df.drop("_slice", "_position"))


def split_skewed_groups(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and skewed groups (``None`` if no skew)."""
    rows = reusable(rows)
    sizes_df = rows.groupBy(*keys).agg(F.count("*").alias("_hot_rows"))
    skewed_keys_df = sizes_df.filter(
        F.col("_hot_rows") > HOT_GROUP_ROWS.of(rows.sparkSession)
    )
    if not skewed_keys_df.count():
        return rows, None
    flagged_df = lookup(rows, materialize(skewed_keys_df), keys)
    is_skewed = F.isnotnull("_hot_rows")
    return flagged_df.filter(~is_skewed).drop("_hot_rows"), flagged_df.filter(
        is_skewed
    ).drop("_hot_rows")


def _range_partition_skewed_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Order
) -> tuple[DataFrame, DataFrame | None]:
    """Split off the skewed groups and range-partition them into sorted slices.

    Range boundaries come from sampling, so the slices are materialized to keep them stable.
    """
    regular_df, skewed_df = split_skewed_groups(rows, keys)
    if skewed_df is None:
        return regular_df, None
    sorted_df = skewed_df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    slice_columns = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return regular_df, materialize(sorted_df.withColumns(slice_columns))


def _with_totals(
    rows: DataFrame, keys: Sequence[str], order_by: Order, amount: Column | str
) -> DataFrame:
    total = F.sum(amount)
    return rows.withColumns(
        {
            "running_total": total.over(
                _window_spec(keys, order_by, Window.currentRow)
            ),
            "group_total": total.over(
                _window_spec(keys, order_by, Window.unboundedFollowing)
            ),
        }
    )


def _previous_non_null(column: str, keys: Sequence[str], order_by: Order) -> Column:
    return F.last(column, ignorenulls=True).over(_window_spec(keys, order_by, -1))


def _window_spec(keys: Sequence[str], order_by: Order, end: int) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, end)
    )
