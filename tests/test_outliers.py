"""Tests for quantiles, IQR fences, outlier repair and trimming on small, hand-checkable data."""

import math
import random
from fractions import Fraction

import pytest

from lakeprep.operators.distributions import histogram
from lakeprep.operators.outliers import find_outliers, with_fences
from lakeprep.operators.quantiles import (
    MEDIAN,
    Q1,
    Q3,
    compute_all_modes,
    compute_quantiles,
)
from lakeprep.operators.repair import correct_outliers, impute_mean, repair
from lakeprep.operators.reshape import create_literal_df
from lakeprep.operators.trimming import trim_until_stable
from lakeprep.session import HOT_GROUP_ROWS
from tests.support import (
    assert_same_rows,
    capture_executed_plans,
    sort_rows,
    collect_sorted_rows,
)


def create_segments_df(spark, values_by_key):
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    return create_literal_df(spark, rows, "k string, v double")


def exact_quantile(values, probability):
    return sorted(values)[math.ceil(len(values) * probability) - 1]


def test_quantiles_use_nearest_rank(either_spark):
    rng = random.Random(2)
    sizes = {"hot": 400, None: 30, **{str(size): size for size in range(1, 10)}}
    groups = {
        key: [float(rng.randrange(150)) for _ in range(n)] for key, n in sizes.items()
    }
    df = create_segments_df(either_spark, groups | {"empty": [None]})
    expected = [
        (key, len(values), *(exact_quantile(values, p) for p in (Q1, MEDIAN, Q3)))
        for key, values in groups.items()
    ]
    assert collect_sorted_rows(
        compute_quantiles(df, ["k"], "v", q1=Q1, median=MEDIAN, q3=Q3)
    ) == sort_rows(expected)


def test_fences_equal_exact_values_rounded_to_nearest_double(spark):
    rng, expected = random.Random(3), []
    for _ in range(2000):
        limit, denominator = 10 ** rng.randint(1, 15), 10 ** rng.randint(0, 40)
        q1, q3 = sorted(
            Fraction(rng.randrange(1 - limit, limit), denominator) for _ in range(2)
        )
        margin = (q3 - q1) * 3 / 2
        expected.append(tuple(map(float, (q1, q3, q1 - margin, q3 + margin))))
    quartiles_df = create_literal_df(
        spark, (row[:2] for row in expected), "q1 double, q3 double"
    )
    assert collect_sorted_rows(
        with_fences(quartiles_df, floor_zero=False)
    ) == sort_rows(expected)


def test_value_equal_to_fence_is_not_outlier(spark):
    df = create_segments_df(
        spark, {"on": [0.1, 0.1, 0.3, 0.3, 0.6], "over": [0.1, 0.1, 0.3, 0.3, 0.61]}
    )
    assert collect_sorted_rows(find_outliers(df, ["k"], "v")) == [
        ("over", 0.61, 0.0, 0.6)
    ]


def test_floor_zero_flags_negative_values_as_outliers(spark):
    df = create_segments_df(spark, {"a": [-1.0, 1.0, 5.0, 9.0, 10.0]})
    assert [row.v for row in find_outliers(df, ["k"], "v").collect()] == [-1.0]
    assert find_outliers(df, ["k"], "v", floor_zero=False).isEmpty()


def test_modes_include_ties_and_nulls(spark):
    df = create_segments_df(
        spark, {"tied": [1.0, 1.0, 2.0, 2.0, 3.0], None: [None, None, 1.0]}
    )
    expected = [("tied", 1.0, 2, 2), ("tied", 2.0, 2, 2), (None, None, 2, 1)]
    assert collect_sorted_rows(compute_all_modes(df, ["k"], "v")) == sort_rows(expected)


@pytest.mark.parametrize("accuracy", [None, 1000])
def test_outlier_correction_preserves_row_count(spark, accuracy):
    base_values = [2.0, 2.0, 1.0, 1.0, None, None, None]
    df = create_segments_df(
        spark, {"a": [*base_values, 90.0], None: [*base_values, 90.0]}
    )
    corrected_df = correct_outliers(df, "k", "v", accuracy=accuracy)
    expected_df = create_segments_df(
        spark, {"a": [*base_values, 1.0], None: [*base_values, 90.0]}
    )
    assert collect_sorted_rows(corrected_df.select("k", "v")) == collect_sorted_rows(
        expected_df
    )
    assert collect_sorted_rows(
        corrected_df.filter("is_outlier").select("k", "old_v")
    ) == [("a", 90.0)]


def test_missing_values_are_mean_imputed_or_set_to_null(spark):
    df = create_segments_df(
        spark, {"mean": [4.0, 0.0, 6.0, None], "zeros": [0.0, None], None: [0.0, 5.0]}
    )
    expected = {"mean": [4.0, 5.0, 6.0, 5.0], "zeros": [None, None], None: [None, 5.0]}
    imputed_df = impute_mean(df, "k", "v", places=2)
    assert collect_sorted_rows(imputed_df.select("k", "v")) == collect_sorted_rows(
        create_segments_df(spark, expected)
    )
    assert imputed_df.filter("is_imputed").count() == 2


def test_repair_matches_correction_followed_by_imputation(either_spark):
    rng = random.Random(4)
    prices = [None, 0.0, -3.0, 500.0, *(cents / 100 for cents in range(900, 960))]
    quantities = [None, 0, 0, 1, 2, 2, 3, 40]
    keys = [None, "hot", "hot", "hot", *"abcdef"]
    rows = [(n, *map(rng.choice, (keys, prices, quantities))) for n in range(600)]
    df = create_literal_df(
        either_spark, rows, "n int, k string, price double, units int"
    )
    decimal_places = {"price": 2, "units": 0}

    repaired_df = repair(df, "k", decimal_places)
    assert repaired_df.dtypes[:4] == df.dtypes
    for measure in decimal_places:
        corrected_df = correct_outliers(df, "k", measure).select(df.columns)
        expected_df = impute_mean(corrected_df, "k", measure, decimal_places[measure])
        assert collect_sorted_rows(
            repaired_df.select("n", measure)
        ) == collect_sorted_rows(expected_df.select("n", measure))


def test_trimming_iterates_until_no_outliers_remain(either_spark):
    def compute_trimmed_stats(key, values):
        remaining, passes = values, 0
        while True:
            q1, q3 = exact_quantile(remaining, Q1), exact_quantile(remaining, Q3)
            inliers = [
                v
                for v in remaining
                if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)
            ]
            if inliers == remaining:
                stats = (
                    len(remaining),
                    min(remaining),
                    max(remaining),
                    sum(remaining) / len(remaining),
                )
                return key, passes, len(values) - len(remaining), *stats
            remaining, passes = inliers, passes + 1

    groups = {
        "hot": [2.0**power for power in range(30)] + [1.0] * 5,
        "masked": [10.0, 10.0, 11.0, 11.0, 11.0, 12.0, 20.0, 60.0, 900.0],
        "single": [5.0],
    }
    expected = [compute_trimmed_stats(key, values) for key, values in groups.items()]
    assert expected[0][1] > 3
    result_df = trim_until_stable(create_segments_df(either_spark, groups), ["k"], "v")
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("hot_group_rows", [1, 1000])
def test_preserves_ten_decimal_places_regardless_of_skew_threshold(
    spark, hot_group_rows
):
    session = spark.newSession()
    session.conf.set(HOT_GROUP_ROWS.setting, hot_group_rows)
    df = create_segments_df(
        session, {"a": [float(f"1.000000000{digit}") for digit in range(1, 6)]}
    )
    assert find_outliers(df, ["k"], "v").isEmpty()
    assert trim_until_stable(df, ["k"], "v").first()[1:4] == (0, 0, 5)
    assert collect_sorted_rows(histogram(df, ["k"], "v", bins=4).select("bin")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_trimming_uses_no_python_udfs(spark):
    plans = capture_executed_plans(
        lambda: trim_until_stable(create_segments_df(spark, {"a": [1.0]}), ["k"], "v")
    )
    assert "Python" not in "".join(plans)


def test_histogram_bins_include_lower_edge(spark):
    df = create_segments_df(
        spark, {"tenths": [n / 10 for n in range(1, 12)], "constant": [3.0, 3.0]}
    )
    bins_df = histogram(df, ["k"], "v", bins=10).select("k", "bin", "min_value")
    expected = [("constant", 10, 3.0), *(("tenths", n, n / 10) for n in range(1, 11))]
    assert collect_sorted_rows(bins_df) == sort_rows(expected)
