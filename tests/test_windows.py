"""Tests that window operations give the same results whether or not skewed groups are split."""

import random
from datetime import datetime
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lakeprep.operators.changes import latest_per_key, value_as_of, versions
from lakeprep.operators.reshape import create_literal_df
from lakeprep.operators.windows import (
    split_skewed_groups,
    with_group_aggregates,
    with_row_number,
    with_previous_value,
    with_running_total,
)
from tests.support import sort_rows, collect_sorted_rows

PARTITION_SIZES = {"hot": 300, None: 50, "cold": 5, "single": 1}


@pytest.fixture
def steps(either_spark):
    rows = [
        (key, step) for key, size in PARTITION_SIZES.items() for step in range(size)
    ]
    random.Random(5).shuffle(rows)
    return create_literal_df(either_spark, rows, "k string, step int")


def test_only_oversized_groups_are_treated_as_skewed(spark_at_scale):
    rows = [(key,) for key, size in PARTITION_SIZES.items() for _ in range(size)]
    non_skewed_df, skewed_df = split_skewed_groups(
        create_literal_df(spark_at_scale, rows, "k string"), ["k"]
    )
    assert dict(non_skewed_df.groupBy("k").count().collect()) == {
        "cold": 5,
        "single": 1,
    }
    assert dict(skewed_df.groupBy("k").count().collect()) == {"hot": 300, None: 50}


def test_running_totals(steps):
    expected = [
        (key, step, total, sum(range(size)))
        for key, size in PARTITION_SIZES.items()
        for step, total in enumerate(accumulate(range(size)))
    ]
    assert collect_sorted_rows(
        with_running_total(steps, ["k"], ["step"], "step")
    ) == sort_rows(expected)


def test_row_numbers_in_descending_order(steps):
    expected = [
        (key, step, n - step, n)
        for key, n in PARTITION_SIZES.items()
        for step in range(n)
    ]
    assert collect_sorted_rows(
        with_row_number(steps, ["k"], [F.desc("step")])
    ) == sort_rows(expected)


def test_previous_value_is_forward_filled_across_all_null_partitions(steps):
    non_null_steps = [2, 290]
    sparse_df = steps.withColumn(
        "mark", F.when(F.col("step").isin(non_null_steps), F.col("step"))
    )
    expected = [
        (
            key,
            step,
            max((value for value in non_null_steps if value < step), default=None),
        )
        for key, size in PARTITION_SIZES.items()
        for step in range(size)
    ]
    filled_df = with_previous_value(sparse_df, ["k"], ["step"], "mark", "last_mark")
    assert collect_sorted_rows(filled_df.drop("mark")) == sort_rows(expected)


def test_group_aggregates_are_added_to_every_row(steps):
    expected = [
        (key, step, size)
        for key, size in PARTITION_SIZES.items()
        for step in range(size)
    ]
    assert collect_sorted_rows(
        with_group_aggregates(steps, ["k"], size=F.count("*"))
    ) == sort_rows(expected)


def test_latest_per_key_preserves_null_values(spark):
    rows = [(1, 1, "old"), (1, 2, None), (2, 1, "only"), (None, 9, "no key")]
    changes_df = create_literal_df(spark, rows, "id int, time int, note string")
    assert collect_sorted_rows(latest_per_key(changes_df, "id", ["time"])) == [
        (1, 2, None),
        (2, 1, "only"),
    ]


def test_reverting_to_earlier_value_creates_new_scd2_version(spark):
    days = [None, *(datetime(2025, 1, day) for day in (1, 2, 3, 4))]
    rows = [
        (7, *change) for change in zip(days, ["a", "a", None, None, "a"], strict=True)
    ]
    changes_df = create_literal_df(
        spark, rows, "id int, time timestamp_ntz, town string"
    )
    assert collect_sorted_rows(versions(changes_df, "id", ["town"], ["time"])) == [
        (7, 1, "a", None, days[2], False),
        (7, 2, None, days[2], days[4], False),
        (7, 3, "a", days[4], None, True),
    ]


def test_as_of_join_includes_updates_at_same_timestamp(spark):
    schema = "id int, time int, line int"
    df = create_literal_df(
        spark, [(1, 0, 1), (1, 5, 1), (1, 9, 1), (None, 9, 1)], schema
    )
    prices = [(1, 5, 7, 10), (1, 5, 8, 11), (1, 8, 1, 12), (None, 1, 1, 13)]
    updates_df = create_literal_df(spark, prices, f"{schema}, price int")
    result_df = value_as_of(df, updates_df, "id", "price", ["time", "line"]).drop(
        "line"
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        [(1, 0, None), (1, 5, 11), (1, 9, 12), (None, 9, None)]
    )
