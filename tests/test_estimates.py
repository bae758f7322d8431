"""Check that sketch-based and sampled results stay within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from lakeprep import retail
from lakeprep.operators.reshape import create_literal_df
from lakeprep.operators.sampling import stratified_sample
from lakeprep.plans import outliers, profile
from lakeprep.plans.parts_sql import ALL_CELLS, ALL_ROWS, decimal, double, whole
from lakeprep.plans.profile_sql import COLUMN_COUNTS
from tests.support import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["medium_zone", "odd_zone"])
def zone(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(value, sorted_values, quantile, tolerance):
    """Assert that ``value`` occurs at a rank within ``n * tolerance`` of ``n * quantile``."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    target_rank = math.ceil(len(sorted_values) * quantile)
    max_error = math.ceil(len(sorted_values) * tolerance)
    assert min_rank <= max_rank
    assert min_rank - max_error <= target_rank <= max_rank + max_error


def test_distinct_estimates(spark, zone):
    counts_sql = f"SELECT table_name, column_name, filled_count, distinct_count FROM ({COLUMN_COUNTS})"
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(counts_sql, zone)}
    estimates = {
        row[:2]: row[2:]
        for row in profile.approx_distinct_profile(spark, zone).collect()
    }
    assert estimates.keys() == exact.keys()
    for column, (filled_count, distinct_count) in exact.items():
        assert estimates[column] == (
            filled_count,
            pytest.approx(distinct_count, rel=0.03),
        )
        assert estimates[column][1] <= filled_count


def test_frequent_values(spark, zone):
    counts_sql = f"""
    SELECT table_name, column_name, text, count(*),
           (sum(count(*)) OVER (PARTITION BY table_name, column_name))::BIGINT
    FROM ({ALL_CELLS})
    WHERE text IS NOT NULL AND table_name IN ('venta', 'compra', 'gasto', 'cliente')
    GROUP BY table_name, column_name, text
    """
    exact = {row[:3]: row[3:] for row in fetch_sql_rows(counts_sql, zone)}
    estimates = {
        row[:3]: row[3:]
        for row in profile.approx_frequent_values(spark, zone).collect()
    }
    assert estimates.keys() >= {
        key
        for key, (count, filled_count) in exact.items()
        if count >= filled_count / 100
    }
    for key, (estimate, filled_count) in estimates.items():
        assert exact[key] == (
            pytest.approx(estimate, abs=filled_count / 200),
            filled_count,
        )
        assert exact[key][0] >= filled_count / 200


def test_outlier_screen_counts_match_reported_iqr_bounds(spark, zone):
    values_by_segment = defaultdict(list)
    for check in retail.OUTLIER_CHECKS:
        for column in check.columns:
            values_sql = f"SELECT {check.segment}, {double(column)} FROM {check.table} ORDER BY 2"
            for segment, value in fetch_sql_rows(values_sql, zone):
                if segment is not None and value is not None:
                    values_by_segment[check.table, column, segment].append(value)

    segment_stats = outliers.approx_outlier_screen(spark, zone).collect()
    assert sorted(row[:3] for row in segment_stats) == sorted(values_by_segment)
    for row in segment_stats:
        values, iqr_margin = values_by_segment[row[:3]], 1.5 * (row.q3 - row.q1)
        assert_near_rank(row.q1, values, 1 / 4, tolerance=1 / 20)
        assert_near_rank(row.q3, values, 3 / 4, tolerance=1 / 20)
        assert row.n == len(values)
        assert row.lower_bound == pytest.approx(max(row.q1 - iqr_margin, 0), abs=1e-9)
        assert row.upper_bound == pytest.approx(row.q3 + iqr_margin)
        assert row.outlier_count == sum(
            not row.lower_bound <= v <= row.upper_bound for v in values
        )


def test_outlier_correction_with_approximate_quartiles(spark, zone):
    columns = f"{whole('idventa')}, {whole('idproducto')}, {decimal('precio')}::DOUBLE"
    sales = fetch_sql_rows(
        f"SELECT {columns} FROM (SELECT DISTINCT * FROM venta) ORDER BY 3", zone
    )
    prices_by_product = defaultdict(list)
    for _, product, price in sales:
        if product is not None and price is not None:
            prices_by_product[product].append(price)
    modes = {
        product: Counter(prices).most_common(1)[0][0]
        for product, prices in prices_by_product.items()
    }

    corrected = outliers.approx_outlier_correction(spark, zone).collect()
    assert Counter(row[:3] for row in corrected) == Counter(sales)
    quartiles = {
        (row.idproducto, row.q1, row.q3) for row in corrected if row.q1 is not None
    }
    assert sorted(product for product, _, _ in quartiles) == sorted(prices_by_product)
    for product, q1, q3 in quartiles:
        assert_near_rank(q1, prices_by_product[product], 1 / 4, tolerance=1 / 10_000)
        assert_near_rank(q3, prices_by_product[product], 3 / 4, tolerance=1 / 10_000)
    for _, product, old_price, q1, q3, new_price in corrected:
        is_checkable = old_price is not None and q1 is not None
        is_outlier = (
            is_checkable
            and round(max(q1 - old_price, old_price - q3) - 1.5 * (q3 - q1), 6) > 0
        )
        assert new_price == (modes[product] if is_outlier else old_price)


def test_preview_returns_subset_of_source_rows(spark, zone):
    source_rows = fetch_sql_rows(
        f"SELECT table_name, row_values FROM ({ALL_ROWS})", zone
    )
    preview_rows = profile.table_preview(spark, zone).collect()
    assert Counter((t, *values) for t, _, values in preview_rows) <= Counter(
        (t, *v) for t, v in source_rows
    )
    sizes = Counter(table for table, _ in source_rows)
    expected = [
        (table, n + 1) for table, size in sizes.items() for n in range(min(size, 10))
    ]
    assert sorted(row[:2] for row in preview_rows) == sorted(expected)


def test_sample_covers_every_stratum(spark, zone):
    distinct_sales = set(fetch_sql_rows("FROM venta", zone))
    sizes = Counter((sale[5], sale[3]) for sale in distinct_sales)
    sample = profile.stratified_review_sample(spark, zone).collect()
    assert len({row[:10] for row in sample} & distinct_sales) == len(sample)
    assert Counter(
        (row.idsucursal, row.idcanal, *row[10:]) for row in sample
    ) == Counter(
        (*stratum, n + 1, size)
        for stratum, size in sizes.items()
        for n in range(min(size, 20))
    )


def test_sample_is_uniform_and_ignores_order_and_duplicates(spark):
    rows = [(stratum, item) for stratum in range(500) for item in range(10)]
    shuffled_rows = random.Random(9).sample(rows * 2, len(rows) * 2)
    first, second = (
        collect_sorted_rows(
            stratified_sample(
                create_literal_df(spark, input_rows, "s int, item int"), ["s"], 4
            )
        )
        for input_rows in (rows, shuffled_rows)
    )
    assert first == second
    sample_counts = Counter(item for _, item, _, _ in first)
    assert all(160 <= sample_counts[item] <= 240 for item in range(10))
