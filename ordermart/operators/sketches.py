"""Approximate aggregations using fixed-size sketches to avoid the shuffle cost of exact results."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import calendar_parts, utc_day
from ordermart.functions.text import or_unknown
from ordermart.operators.calendar import CALENDAR_LEVELS, subtotals

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Tracking this many products limits the count error to 1/2,000 of the total line count.
TRACKED_PRODUCTS = 6_000


def monthly_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a mergeable HyperLogLog sketch of customer IDs per month."""
    return (
        orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
        .withColumns(calendar_parts(utc_day("order_date")))
        .groupBy(*CALENDAR_LEVELS)
        .agg(
            F.count("*").alias("order_count"),
            # Hash the ID first because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS).alias("customers"),
        )
    )


def active_customers(monthly_sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers by month, quarter, year and grand total."""
    return subtotals(
        monthly_sketches,
        CALENDAR_LEVELS,
        F.sum("order_count").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )


def order_value_quantiles(
    order_facts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate order value percentiles per channel."""
    fractions = [percentile / 100 for percentile in percentiles]
    order_value = F.col("line_revenue_usd").cast("double")
    channel_stats = order_facts.groupBy(or_unknown("channel").alias("channel")).agg(
        F.count("*").alias("order_count"),
        F.percentile_approx(order_value, fractions, QUANTILE_ACCURACY).alias(
            "order_value"
        ),
    )
    pairs = F.arrays_zip(F.lit(list(percentiles)).alias("percentile"), "order_value")
    return channel_stats.select("channel", "order_count", F.inline(pairs)).select(
        "channel", "percentile", "order_count", "order_value"
    )


def frequent_products(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find products that appear on at least `min_share` of the lines, in a single pass.

    The threshold is lowered by the sketch's error bound to avoid false negatives.
    """
    threshold = min_share - 3 / TRACKED_PRODUCTS
    if threshold * TRACKED_PRODUCTS < 2:
        raise ValueError(
            f"A share of {min_share} is too small to estimate; count exactly."
        )
    top_k_expr = (
        f"approx_top_k(product_id, {math.ceil(2 / threshold)}, {TRACKED_PRODUCTS})"
    )
    return (
        lines.where("product_id IS NOT NULL")
        .agg(F.expr(top_k_expr).alias("leaders"), F.count("*").alias("total_lines"))
        .select(F.inline("leaders").alias("product_id", "approx_lines"), "total_lines")
        .where(F.col("approx_lines") >= threshold * F.col("total_lines"))
    )
