"""Tests for connected components, nearest sites and frequent pairs against brute-force results."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from lakeprep.functions.geo import EARTH_RADIUS_KM
from lakeprep.operators.components import component_roots, roots_by_shared_key
from lakeprep.operators.nearest import find_nearest_site
from lakeprep.operators.pairs import find_frequent_pairs
from lakeprep.operators.reshape import create_literal_df
from lakeprep.retail import COUNTRY
from tests.support import assert_same_rows, collect_sorted_rows

POINTS_SCHEMA = "point_id int, longitude double, latitude double"
SITES_SCHEMA = "site_id int, longitude double, latitude double"


def haversine_km(start, end):
    (lon1, lat1), (lon2, lat2) = (map(math.radians, point) for point in (start, end))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    lat_term = math.sin((lat1 - lat2) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(lon_term + lat_term))


def test_long_chains_use_smallest_node_as_root(either_spark):
    nodes = random.Random(6).sample(range(10**12), 3000)
    chains = [nodes[:2500], nodes[2500:2998], nodes[2998:]]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [(5, 5), (6, None)]
    roots_df = component_roots(
        create_literal_df(either_spark, edges, "a bigint, b bigint")
    )
    expected = [(node, min(chain)) for chain in chains for node in sorted(chain)[1:]]
    assert sorted(roots_df.collect()) == sorted(expected)


def test_high_degree_node_connects_components_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    edges_df = (
        session.range(300, numPartitions=6).selectExpr("300L", "id AS b").toDF("a", "b")
    )
    assert dict(component_roots(edges_df).collect()) == dict.fromkeys(range(1, 301), 0)


def test_only_non_null_shared_keys_connect_nodes(spark):
    node_keys = [(node, "hot") for node in range(10, 500)] + [(499, "x"), (3, "x")]
    df = create_literal_df(
        spark, [*node_keys, (1, None), (2, None)], "node int, key string"
    )
    assert dict(roots_by_shared_key(df).collect()) == dict.fromkeys(range(10, 500), 3)


def test_nearest_site_is_exact_for_dense_and_distant_points(spark):
    rng = random.Random(7)

    def sample_locations(count):
        stddevs = rng.choices([0.001, 0.3, 8], k=count)
        return [(rng.gauss(-60, stddev), rng.gauss(-35, stddev)) for stddev in stddevs]

    locations = sample_locations(80)
    sites = list(enumerate(locations + locations[:20]))
    points = [
        (n % 400, coords)
        for n, coords in enumerate(
            [(100.0, 60.0), *sample_locations(450), *locations[:9]]
        )
    ]
    nearest = {}
    for point_id, coords in points:
        candidates = [(haversine_km(coords, site), site_id) for site_id, site in sites]
        nearest[point_id] = min(*candidates, nearest.get(point_id, candidates[0]))

    result_df = find_nearest_site(
        create_literal_df(spark, ((n, *coords) for n, coords in points), POINTS_SCHEMA),
        create_literal_df(spark, ((n, *coords) for n, coords in sites), SITES_SCHEMA),
        COUNTRY,
        few=4,
    )
    assert_same_rows(
        result_df.collect(), ((n, site, km) for n, (km, site) in nearest.items())
    )


def test_points_are_preserved_when_no_sites_exist(spark):
    points_df = create_literal_df(spark, [(1, -60.0, -35.0)], POINTS_SCHEMA)
    result_df = find_nearest_site(
        points_df, create_literal_df(spark, [], SITES_SCHEMA), COUNTRY
    )
    assert collect_sorted_rows(result_df) == [(1, None, None)]


@pytest.mark.parametrize("block_items", [1, 4, 256])
def test_frequent_pair_counts_are_exact(spark, block_items):
    rng = random.Random(8)
    sizes = [70, 40, 40, 12, *rng.choices(range(1, 7), k=120)]
    baskets = [sorted({*rng.sample(range(80), size), size % 3 * 30}) for size in sizes]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= 2
    ]
    line_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = create_literal_df(spark, line_items + line_items[:50], "basket int, item int")
    assert_same_rows(find_frequent_pairs(df, block_items).collect(), expected)


def test_single_large_basket_avoids_pair_explosion(spark):
    large_basket_df = spark.range(200_000).selectExpr("0 AS basket", "id AS item")
    df = large_basket_df.union(
        create_literal_df(spark, [(1, 5), (1, 9)], "basket int, item bigint")
    )
    assert collect_sorted_rows(find_frequent_pairs(df)) == [(5, 9, 2, 2, 2, 1.0)]


def test_large_baskets_of_frequent_items_avoid_pair_explosion(spark):
    """Each item also has a single-item basket, and consecutive large baskets share two items."""
    items_df = spark.range(200_000).toDF("item")
    basket_expr = (
        "explode(array(item DIV 50000, (item - 2) DIV 50000, -1 - item)) AS basket"
    )
    result_df = find_frequent_pairs(items_df.selectExpr(basket_expr, "item"))
    assert sorted(row[:3] for row in result_df.collect()) == [
        (n, n + 1, 2) for n in (50_000, 100_000, 150_000)
    ]
