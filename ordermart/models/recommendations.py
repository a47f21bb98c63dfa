"""Recommend products that are popular among customers with the same favourite category.

Products are ranked once per peer group. For a customer who has bought n products, the top n + 10
always contain at least ten unpurchased ones, so the candidate set scales with the number of
purchases rather than the cross join of customers and products.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.ordered import OrderedGroups, total_before
from ordermart.operators.skew import salted_join
from ordermart.session import materialize

# Sentinel peer group for all customers. Categories are trimmed, so none can collide with it.
_GLOBAL_PEER_GROUP = " everyone "
_RANKS_PER_ROW = 1_000


def distinct_purchases(facts: DataFrame) -> DataFrame:
    """Return distinct customer-product pairs, excluding null IDs and empty product IDs."""
    valid_facts = facts.where("customer_id IS NOT NULL AND product_id != ''")
    return valid_facts.select("customer_id", "product_id").distinct()


def recommend(purchases: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """Return up to `limit` top-ranked products that each customer has not bought yet.

    Falls back to overall best sellers when the peer group has too few candidates.
    """
    purchases = materialize(purchases)
    profiles = materialize(_build_customer_profiles(purchases, products))
    rankings = materialize(_rank_products_by_popularity(purchases, profiles))
    ranking_sizes = rankings.groupBy("peers").agg(F.count("*").alias("length"))
    requests = profiles.withColumn("depth", F.col("owned") + limit)
    underfilled = salted_join(requests, ranking_sizes, ["peers"], "customer_id").where(
        "length < depth"
    )
    fallbacks = underfilled.drop("length").withColumn(
        "peers", F.lit(_GLOBAL_PEER_GROUP)
    )
    candidate_ranks = materialize(_explode_ranks(requests.unionByName(fallbacks)))
    peer_rank = F.when(F.col("peers") != _GLOBAL_PEER_GROUP, F.col("rank"))
    # Spark also applies the row_number limit before the shuffle, so window partitions stay small.
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.asc_nulls_last("peer_rank"), "rank"
    )
    return (
        salted_join(
            candidate_ranks, rankings, ["peers", "rank"], "customer_id", "inner"
        )
        .groupBy("customer_id", "product_id")
        .agg(F.min(peer_rank).alias("peer_rank"), F.min("rank").alias("rank"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("position"),
            "product_id",
        )
        .where(F.col("position") <= limit)
    )


def _build_customer_profiles(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return each customer's product count and favourite category (their peer group, `peers`).

    Popular products are down-weighted because they say little about individual preference.
    """
    weights = purchases.groupBy("product_id").agg(
        (1 / F.log1p(F.count("*"))).alias("weight")
    )
    weighted_products = weights.join(
        products.select("product_id", "category"), "product_id"
    )
    return (
        salted_join(
            purchases, weighted_products, ["product_id"], "customer_id", "inner"
        )
        .groupBy("customer_id", "category")
        .agg(
            F.count("*").alias("owned"),
            F.sum(F.col("weight").cast("DECIMAL(8,6)")).alias("pull"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("owned").alias("owned"),
            F.min_by("category", F.struct(-F.col("pull"), "category")).alias("peers"),
        )
    )


def _rank_products_by_popularity(
    purchases: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Rank products by descending buyer count, both per peer group and globally."""
    buyer_counts = materialize(
        salted_join(purchases, profiles, ["customer_id"], "product_id", "inner")
        .select(
            F.explode(F.array("peers", F.lit(_GLOBAL_PEER_GROUP))).alias("peers"),
            "product_id",
        )
        .groupBy("peers", "product_id")
        .agg((-F.count("*")).alias("most_buyers_first"))
    )
    ordered = OrderedGroups.of(
        buyer_counts, ["peers"], ["most_buyers_first", "product_id"]
    )
    ranked = ordered.scan(ahead=total_before(F.lit(1))).rows
    return ranked.select("peers", (F.col("ahead") + 1).alias("rank"), "product_id")


def _explode_ranks(requests: DataFrame) -> DataFrame:
    """Explode to one row per `rank` from 1 to `depth`, in two stages to avoid partition skew."""
    first_rank, depth = F.col("first"), F.col("depth")
    last_rank = F.least(first_rank + _RANKS_PER_ROW - 1, depth)
    return (
        requests.withColumn(
            "first", F.explode(F.sequence(F.lit(1), depth, F.lit(_RANKS_PER_ROW)))
        )
        .repartition("customer_id", first_rank)
        .withColumn("rank", F.explode(F.sequence(first_rank, last_rank)))
        .select("customer_id", "peers", "rank")
    )
