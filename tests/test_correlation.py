"""Check correlations against the standard library, covering ties, nulls and extreme values."""

import random
from statistics import correlation

from lakeprep.operators.correlation import compute_correlations
from lakeprep.operators.reshape import create_literal_df
from tests.support import assert_same_rows, collect_sorted_rows


def test_ranks_use_pairwise_complete_rows(spark_at_scale):
    rng = random.Random(1)
    rows = [
        (rng.choice([1.0, rng.random()]), rng.choice([None, 1e9 + n % 40]), 0.1)
        for n in range(300)
    ]
    df = create_literal_df(
        spark_at_scale, rows, "`a.b` double, count double, level double"
    )
    x, y = zip(*(row[:2] for row in rows if row[1] is not None), strict=True)
    assert_same_rows(
        collect_sorted_rows(compute_correlations(df, df.columns)),
        [
            (
                "a.b",
                "count",
                len(x),
                correlation(x, y),
                correlation(x, y, method="ranked"),
            ),
            ("a.b", "level", 300, None, None),
            ("count", "level", len(x), None, None),
        ],
    )


def test_handles_values_whose_squares_overflow(spark):
    df = create_literal_df(
        spark, [(n * 1e200, -n) for n in range(4)], "x double, y int"
    )
    assert_same_rows(
        collect_sorted_rows(compute_correlations(df, ["y", "x"])),
        [("x", "y", 4, -1.0, -1.0)],
    )
