"""Checks for outlier and missing prices on order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.text import is_non_empty
from ordermart.operators.ordered import (
    OrderedGroups,
    group_total,
    previous,
    total_before,
)
from ordermart.operators.skew import salted_join

OUTLIER_FACTOR = 2


def median_prices(lines: DataFrame) -> DataFrame:
    """Compute each product's exact median price from cumulative counts of its distinct prices."""
    count = F.col("count")
    below = F.col("below")
    total = F.col("total")
    price_counts = lines.groupBy("product_id", "unit_price").count()
    groups = OrderedGroups.of(price_counts, ["product_id"], ["unit_price"])
    cumulative_counts = groups.scan(
        below=total_before(count), total=group_total(count)
    ).rows
    median_rows = cumulative_counts.where(
        (2 * below <= total) & (2 * (below + count) >= total)
    )
    return median_rows.groupBy("product_id").agg(
        ((F.min("unit_price") + F.max("unit_price")) / 2).alias("median_price")
    )


def price_outliers(lines: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return lines priced more than `factor` times above or below their product's median."""
    price = F.col("unit_price")
    median = F.col("median_price")
    priced_lines = lines.where(F.isnotnull("product_id") & (price > 0))
    return (
        salted_join(
            priced_lines,
            median_prices(priced_lines),
            ["product_id"],
            "line_id",
            "inner",
        )
        .where((price > median * factor) | (price * factor < median))
        .select("line_id", "order_id", "product_id", "unit_price", "median_price")
    )


def missing_prices(lines: DataFrame) -> DataFrame:
    """Return unpriced lines with the product's last known price and the revenue at that price."""
    price = F.col("unit_price")
    candidates = lines.where(
        is_non_empty("product_id") & (price.isNull() | (price > 0))
    )
    # Priced lines dominate the shuffle and only supply an ID and price, so omit their other fields.
    review_fields = F.when(
        price.isNull(), F.struct("order_id", "quantity", "discount_pct")
    )
    projected = candidates.select(
        "product_id", "line_id", price, review_fields.alias("review")
    )
    last_known = previous(F.when(price.isNotNull(), F.struct("line_id", price)))
    scanned = (
        OrderedGroups.of(projected, ["product_id"], ["line_id"])
        .scan(known=last_known)
        .rows
    )
    estimated_revenue = money.net_amount(
        money.quantity_or_one("review.quantity"),
        F.col("known.unit_price"),
        money.or_zero("review.discount_pct"),
    )
    return scanned.where(price.isNull()).select(
        "line_id",
        "review.order_id",
        "product_id",
        F.col("known.line_id").alias("source_line_id"),
        F.col("known.unit_price").alias("last_price"),
        estimated_revenue.alias("revenue_at_stake"),
    )
