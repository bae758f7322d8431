"""Compare each query with its DuckDB reference SQL on typical, edge-case and empty tables.

Queries based on sampling, sketches or ML models have no reference SQL and are only smoke-tested
here; ``test_estimates.py`` and ``test_learning.py`` validate their results.
"""

import importlib
import importlib.util
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakeprep.queries import QUERIES
from tests.support import assert_matches_sql

CONCURRENT_CHECKS = 5
QUERIES_MARKDOWN = (Path(__file__).parents[1] / "QUERIES.md").read_text(
    encoding="utf-8"
)
DOCUMENTED_COLUMNS = dict(
    re.findall(r"^\| `(\w+)` \| .* \| (.*) \|$", QUERIES_MARKDOWN, re.MULTILINE)
)

# Maps each test case to the names of its Spark session and input data fixtures.
CASES = {
    "ordinary": ("spark", "medium_zone"),
    "odd_at_scale": ("spark_at_scale", "odd_zone"),
    "empty": ("spark", "empty_zone"),
}
APPROXIMATE_QUERIES = {
    "approx_distinct_profile",
    "approx_frequent_values",
    "approx_outlier_correction",
    "approx_outlier_screen",
    "cliente_fuzzy_linkage",
    "cliente_geo_clusters",
    "demand_forecast",
    "learned_price_imputation",
    "learned_product_type",
    "stratified_review_sample",
    "table_preview",
    "venta_anomaly_scores",
}


def get_reference_sql(name: str) -> str | None:
    """Return the SQL constant named after the query from its sibling ``_sql`` module, if any."""
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


def check(name: str, spark: SparkSession, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    assert ", ".join(result_df.columns) == DOCUMENTED_COLUMNS[name]
    if reference_sql := get_reference_sql(name):
        assert_matches_sql(result_df, reference_sql, folder)
    else:
        result_df.write.format("noop").mode("overwrite").save()


@pytest.fixture(scope="module")
def checks(request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected checks concurrently, since a single check leaves most cores idle."""
    selected = [
        (item.callspec.params["name"], item.callspec.params["case"])
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(CONCURRENT_CHECKS) as pool:
        yield {
            (name, case): pool.submit(
                check, name, *map(request.getfixturevalue, CASES[case])
            )
            for name, case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name, case):
    checks[name, case].result()


def test_only_approximate_queries_lack_reference_sql():
    assert {
        name for name in QUERIES if get_reference_sql(name) is None
    } == APPROXIMATE_QUERIES


def test_all_queries_are_documented():
    assert DOCUMENTED_COLUMNS.keys() == QUERIES.keys()
