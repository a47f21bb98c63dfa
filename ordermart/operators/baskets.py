"""Market basket analysis: co-purchased product pairs and frequent itemsets (bundles)."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.skew import broadcast_if_few, salted_join
from ordermart.session import materialize

MIN_PAIR_ORDERS = 3
# Baskets of up to this many products are exploded into pairs directly, without tiling.
MAX_REGULAR_BASKET_SIZE = 400

PAIR_COLUMNS = ["product_a", "product_b"]


def basket_items(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the distinct non-empty product IDs of each order in `orders`."""
    valid_lines = lines.where("product_id != ''").select("order_id", "product_id")
    return materialize(valid_lines.distinct().join(orders, "order_id", "left_semi"))


def product_pairs(
    items: DataFrame,
    min_orders: int = MIN_PAIR_ORDERS,
    ordinary_size: int = MAX_REGULAR_BASKET_SIZE,
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` baskets, with their lift."""
    basket_sizes = materialize(
        items.groupBy("order_id").agg(F.count("*").alias("size"))
    )
    oversized = basket_sizes.where(F.col("size") > ordinary_size)
    if oversized.isEmpty():
        pair_counts = _count_pairs(_regular_basket_pairs(items))
    else:
        pair_counts = _count_pairs_with_oversized_baskets(
            items, oversized, min_orders, ordinary_size
        )
    support = items.groupBy("product_id").count()
    pairs = materialize(pair_counts.where(F.col("pair_orders") >= min_orders))
    pairs = salted_join(
        pairs, support.toDF("product_a", "orders_a"), ["product_a"], "product_b"
    )
    pairs = salted_join(
        pairs, support.toDF("product_b", "orders_b"), ["product_b"], "product_a"
    )
    lift = (
        F.col("pair_orders")
        / F.col("orders_a")
        * basket_sizes.count()
        / F.col("orders_b")
    )
    return pairs.select(
        *PAIR_COLUMNS, "pair_orders", "orders_a", "orders_b", lift.alias("lift")
    )


def frequent_bundles(
    items: DataFrame,
    support_divisor: int = 1_000,
    min_orders: int = 5,
    ordinary_size: int = MAX_REGULAR_BASKET_SIZE,
) -> DataFrame:
    """Return all frequent itemsets of two or more products.

    An itemset must appear in at least 1 / `support_divisor` of all baskets, and in at least
    `min_orders` baskets. As in Apriori, each pass extends only frequent itemsets by one product.
    The first pass leaves at most `support_divisor` times the mean basket size in products, which
    bounds the size of any basket, and pair generation is tiled for large baskets. MLlib's FP-growth
    is not used because its trees cause a stack overflow on large baskets.
    """
    min_support = max(
        math.ceil(items.select("order_id").distinct().count() / support_divisor),
        min_orders,
    )
    itemset_keys = ["prefix", "product_id"]
    candidates = items.withColumn("prefix", F.array().cast("ARRAY<STRING>"))
    levels = []
    while True:
        frequent = materialize(
            candidates.groupBy(*itemset_keys)
            .count()
            .where(F.col("count") >= min_support)
        )
        levels.append(frequent)
        # A frequent itemset of size n + 1 requires n + 1 frequent subsets of size n.
        if (num_frequent := frequent.count()) <= len(levels):
            break
        extensions = materialize(
            candidates.join(
                broadcast_if_few(frequent, num_frequent), itemset_keys, "left_semi"
            )
            .groupBy("order_id", "prefix")
            .agg(F.collect_list("product_id").alias("products"))
            .where("size(products) > 1")
        )
        candidates = _extend_prefixes(extensions, ordinary_size).select(
            "order_id",
            F.array_append("prefix", F.col("product_a")).alias("prefix"),
            F.col("product_b").alias("product_id"),
        )
    products = F.array_append("prefix", F.col("product_id"))
    return (
        reduce(DataFrame.union, levels)
        .select(products, F.size(products), "count")
        .toDF("products", "product_count", "order_count")
        .where("product_count > 1")
    )


def _extend_prefixes(extensions: DataFrame, ordinary_size: int) -> DataFrame:
    """Generate pairs from the `products` that extend each prefix within a basket."""
    basket_keys = ("order_id", "prefix")
    size = F.size("products")
    pairs = _explode_pairs(
        extensions.where(size <= ordinary_size), "products", "products", *basket_keys
    )
    oversized = extensions.where(size > ordinary_size)
    if oversized.isEmpty():
        return pairs
    oversized_items = oversized.select(
        *basket_keys, size.alias("size"), F.explode("products").alias("product_id")
    )
    return pairs.union(tiled_pairs(oversized_items, ordinary_size, basket_keys))


def _count_pairs_with_oversized_baskets(
    items: DataFrame, oversized: DataFrame, min_orders: int, ordinary_size: int
) -> DataFrame:
    """Compute exact pair counts without generating every pair in oversized baskets.

    Uses prefix filtering, as in similarity joins. If two products share `min_orders` baskets, the
    smallest of those is not among the `min_orders` - 1 largest baskets of either product. Each
    product can therefore be pruned from that many oversized baskets without losing a qualifying
    pair. The pruned items are then checked against the candidate pairs to complete the counts.
    """
    items_with_size = materialize(
        salted_join(items, oversized, ["order_id"], "product_id")
    )
    oversized_items = items_with_size.where("size IS NOT NULL")
    size_window = Window.partitionBy("product_id").orderBy(F.desc("size"), "order_id")
    pruned_items = materialize(
        oversized_items.withColumn("place", F.row_number().over(size_window))
        .where(F.col("place") < min_orders)
        .select("order_id", "product_id")
    )
    retained_items = oversized_items.join(
        pruned_items, pruned_items.columns, "left_anti"
    )
    regular_pairs = _regular_basket_pairs(items_with_size.where("size IS NULL"))
    candidates = materialize(
        _count_pairs(regular_pairs.union(tiled_pairs(retained_items, ordinary_size)))
    )

    def find_pruned_pairs(pruned_col: str, other_col: str) -> DataFrame:
        probes = candidates.join(
            pruned_items.withColumnRenamed("product_id", pruned_col), pruned_col
        )
        other_items = oversized_items.withColumnRenamed("product_id", other_col)
        return probes.join(other_items, ["order_id", other_col], "left_semi").select(
            *PAIR_COLUMNS, "order_id"
        )

    pruned_pairs = (
        find_pruned_pairs(*PAIR_COLUMNS)
        .union(find_pruned_pairs(*reversed(PAIR_COLUMNS)))
        .distinct()
    )
    counts = candidates.union(pruned_pairs.select(*PAIR_COLUMNS, F.lit(1)))
    return counts.groupBy(*PAIR_COLUMNS).agg(F.sum("pair_orders").alias("pair_orders"))


def _regular_basket_pairs(items: DataFrame) -> DataFrame:
    baskets = items.groupBy("order_id").agg(
        F.collect_list("product_id").alias("products")
    )
    return _explode_pairs(baskets, "products", "products", "order_id")


def tiled_pairs(
    items: DataFrame, tile_size: int, basket_keys: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Generate pairs for large baskets in parallel, tiling each based on its `size` column."""
    tiles = (
        items.withColumn("tiles", F.ceil(F.col("size") / tile_size))
        .groupBy(
            *basket_keys,
            "tiles",
            F.pmod(F.xxhash64("product_id"), "tiles").alias("tile"),
        )
        .agg(F.collect_list("product_id").alias("products"))
    )
    # Tiles are tiny until exploded, so AQE would otherwise coalesce them into one partition.
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    other_tile = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    join_keys = [*basket_keys, "x", "y"]
    left = tiles.select(*basket_keys, "tile", other_tile, "products").toDF(
        *join_keys, "products"
    )
    right = tiles.select(*basket_keys, other_tile, "tile", "products").toDF(
        *join_keys, "partners"
    )
    grid = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    return _explode_pairs(grid, "products", "partners", *basket_keys)


def _explode_pairs(
    df: DataFrame, left_col: str, right_col: str, *passthrough_cols: str
) -> DataFrame:
    return (
        df.select(*passthrough_cols, F.explode(left_col).alias("product_a"), right_col)
        .select(*passthrough_cols, "product_a", F.explode(right_col).alias("product_b"))
        .where("product_a < product_b")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("pair_orders"))
