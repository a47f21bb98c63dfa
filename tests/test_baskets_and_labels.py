"""Test product pairs, frequent bundles and connected components against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from ordermart.operators import baskets
from ordermart.operators.components import connected_components
from tests.support import frame, collect_tuples


def items(spark, orders):
    rows = [
        (str(order_id), product)
        for order_id, order in enumerate(orders)
        for product in order
    ]
    return frame(spark, "order_id STRING, product_id STRING", rows)


def count_frequent_itemsets(orders, sizes, min_support):
    counts = Counter(
        s for order in orders for n in sizes for s in combinations(sorted(order), n)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_support}


def generate_random_orders(sizes, catalogue):
    rng = random.Random(5)
    return [[f"P{n}" for n in rng.sample(range(catalogue), size)] for size in sizes]


@pytest.mark.parametrize("min_orders", [1, 3])
def test_pair_counts_are_exact_with_oversized_baskets(spark, min_orders):
    orders = generate_random_orders(
        [1, 2, 3, 4] * 10 + [5, 9, 15, 15, 20, 30], catalogue=30
    )
    pairs = baskets.product_pairs(items(spark, orders), min_orders, ordinary_size=4)
    actual = {(a, b): count for a, b, count, *_ in collect_tuples(pairs)}
    assert actual == count_frequent_itemsets(orders, [2], min_orders)


def test_full_catalogue_baskets_avoid_pair_explosion(spark):
    """Enumerating the five billion pairs in either large basket would hang the test."""
    all_products = [f"P{n}" for n in range(100_000)]
    pairs = baskets.product_pairs(
        items(spark, [all_products, all_products, ["P1", "P2"]])
    )
    assert collect_tuples(pairs) == [("P1", "P2", 3, 3, 3, 1.0)]


def test_large_basket_pairs_are_distributed_across_tasks(spark):
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    basket = items(spark, [[f"P{n}" for n in range(3_000)]]).withColumn(
        "size", F.lit(3_000)
    )
    pairs = baskets.tiled_pairs(basket, baskets.MAX_REGULAR_BASKET_SIZE)
    partition_sizes = [
        count
        for _, count in collect_tuples(pairs.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 3_000 * 2_999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.mark.parametrize("ordinary_size", [3, 400])
def test_bundles_of_all_sizes_match_brute_force(spark, ordinary_size):
    orders = generate_random_orders([1, 2, 4, 6, 8] * 6, catalogue=9) + [["rare", "P1"]]
    bundles = baskets.frequent_bundles(items(spark, orders), 1_000, 3, ordinary_size)
    actual = {tuple(products): count for products, _, count in collect_tuples(bundles)}
    assert actual == count_frequent_itemsets(orders, range(2, 9), 3)


def test_bundles_handle_basket_containing_all_frequent_products(spark):
    catalogue = [f"P{n:04}" for n in range(2_000)]
    pairs = [catalogue[n : n + 2] for n in range(0, len(catalogue), 2)]
    bundles = baskets.frequent_bundles(items(spark, pairs * 4 + [catalogue]))
    assert sorted(collect_tuples(bundles)) == [(pair, 2, 5) for pair in pairs]


def test_connected_components_handle_long_chains_rings_and_stars(spark):
    nodes = random.Random(8).sample(range(1000), 300)
    chain = nodes[:200]
    ring = nodes[200:250]
    star = nodes[250:]
    edges = [
        *pairwise(chain),
        *pairwise([*ring, ring[0]]),
        *((star[0], node) for node in star),
    ]
    expected = [
        (n, min(component))
        for component in (chain, ring, star)
        for n in component
        if n != min(component)
    ]
    result_df = connected_components(frame(spark, "a INT, b INT", edges))
    assert sorted(collect_tuples(result_df)) == sorted(expected)
