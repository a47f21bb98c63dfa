"""Revenue reports.

Each report takes facts already filtered to revenue-eligible statuses and aggregates them by key
before joining a dimension, so a skewed customer or product contributes only one row to the join.
Reports that do not use products accept facts at either line grain or order grain.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.dates import calendar_parts, month_label, month_start
from ordermart.functions.text import or_unknown
from ordermart.operators.calendar import CALENDAR_LEVELS, subtotals
from ordermart.operators.ranking import dense_rank
from ordermart.session import materialize

Reports = Mapping[str, DataFrame]

# Maps each published report's columns to the common schema used by `stack_reports`.
STACKED_COLUMN_MAPPINGS = {
    "monthly_revenue": {"sales_month": "item", "total_revenue_usd": "revenue"},
    "top_products": {"product_id": "item", "product_name": "detail"},
    "revenue_by_segment_channel": {"segment": "item", "channel": "detail"},
    "customer_rank": {
        "customer_id": "item",
        "full_name": "detail",
        "total_revenue": "revenue",
    },
}
PUBLISHED_REPORTS = tuple(STACKED_COLUMN_MAPPINGS)
HISTORICAL_REPORTS = (
    "revenue_by_historical_segment",
    "customers_as_of",
    "date_drilldown",
)
# Fact columns required by the published reports, excluding the product ID.
ORDER_INPUT_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date_key",
    "channel",
    "line_revenue_usd",
)


def revenue(output_col: str = "revenue") -> Column:
    """Return the unrounded sum of line revenue in USD."""
    return F.sum("line_revenue_usd").alias(output_col)


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """Return revenue per month, sorted by month. Undated facts are grouped under a null month."""
    by_month = facts.groupBy(month_start("order_date_key").alias("month"))
    return (
        by_month.agg(revenue("total_revenue_usd"))
        .select(month_label("month").alias("sales_month"), "total_revenue_usd")
        .orderBy("sales_month")
    )


def product_shares(facts: DataFrame) -> DataFrame:
    """Return revenue per product with its percentage of the total."""
    return _with_share(facts.groupBy("product_id").agg(revenue()))


def top_products(facts: DataFrame, products: DataFrame) -> DataFrame:
    """List products by descending revenue, grouping those not in the dimension under a null ID."""
    product_totals = facts.groupBy(F.col("product_id").alias("sold_id")).agg(revenue())
    enriched = (
        product_totals.join(products, F.col("sold_id") == F.col("product_id"), "left")
        .groupBy("product_id", "product_name")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return _with_share(enriched).orderBy(F.desc("revenue"), "product_id")


def revenue_by_segment_channel(
    facts: DataFrame, current_customers: DataFrame
) -> DataFrame:
    """Return revenue by current customer segment and channel, in descending order."""
    segments = current_customers.select("customer_id", "segment")
    per_customer = facts.groupBy("customer_id", "channel").agg(revenue())
    return sum_by_segment_channel(per_customer.join(segments, "customer_id", "left"))


def sum_by_segment_channel(df: DataFrame) -> DataFrame:
    """Sum `revenue` by segment and channel, in descending order. Null labels become 'Unknown'."""
    group_cols = [or_unknown(name).alias(name) for name in ("segment", "channel")]
    totals = df.groupBy(*group_cols).agg(F.sum("revenue").alias("revenue"))
    return totals.orderBy(F.desc("revenue"), "segment", "channel")


def customer_totals(facts: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Return each customer's current name, order count and revenue. Null IDs form one group."""
    totals = facts.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("order_count"), revenue("total_revenue")
    )
    names = current_customers.select("customer_id", "full_name")
    return totals.join(names, "customer_id", "left").select(
        "customer_id", "full_name", "order_count", "total_revenue"
    )


def customer_rank(facts: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Dense-rank all customers by descending revenue."""
    totals = customer_totals(facts, current_customers)
    return dense_rank(totals, "total_revenue", "revenue_rank", spread_by="customer_id")


def date_drilldown(facts: DataFrame) -> DataFrame:
    """Roll up revenue and order counts of dated facts by month, quarter, year and grand total.

    Each order belongs to a single month, so monthly order counts are additive.
    """
    monthly_totals = facts.groupBy(month_start("order_date_key").alias("start")).agg(
        revenue(), F.count_distinct("order_id").alias("order_count")
    )
    return subtotals(
        monthly_totals.where("start IS NOT NULL").withColumns(calendar_parts("start")),
        CALENDAR_LEVELS,
        F.sum("revenue").alias("revenue"),
        F.sum("order_count").alias("order_count"),
    )


def restate_months(
    facts: DataFrame, replaced: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Compare monthly revenue before and after `incoming` facts supersede the `replaced` orders.

    Both totals are computed in one pass over the stored facts. `has_revenue_after` is false for
    months with no facts remaining after the load.
    """
    amount = F.col("line_revenue_usd")
    flagged = facts.join(
        replaced.select("order_id", F.lit(True).alias("goes")), "order_id", "left"
    )
    existing_amounts = flagged.select(
        "order_date_key",
        amount.alias("before"),
        F.when(F.isnull("goes"), amount).alias("after"),
    )
    incoming_amounts = incoming.select("order_date_key", amount.alias("after"))
    before = money.or_zero(F.sum("before"))
    after = money.or_zero(F.sum("after"))
    return (
        existing_amounts.unionByName(incoming_amounts, allowMissingColumns=True)
        .groupBy(month_start("order_date_key").alias("sales_month"))
        .agg(
            before.alias("revenue_before"),
            after.alias("revenue_after"),
            (before != after).alias("restated"),
            (F.count("after") > 0).alias("has_revenue_after"),
        )
        .withColumn("sales_month", month_label("sales_month"))
    )


def stack_reports(reports: Reports) -> DataFrame:
    """Union published reports into a common schema for comparison or auditing."""
    aligned = [
        df.withColumnsRenamed(STACKED_COLUMN_MAPPINGS[name]).withColumn(
            "report", F.lit(name)
        )
        for name, df in reports.items()
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned)
    columns = (
        "report",
        "item",
        "detail",
        "revenue",
        "pct_share",
        "order_count",
        "revenue_rank",
    )
    return stacked.select(*(name for name in columns if name in stacked.columns))


def stack_historical_reports(reports: Reports) -> DataFrame:
    """Union the `HISTORICAL_REPORTS` into a common schema.

    Periods are formatted as 2024, 2024-Q2 or 2024-06.
    """
    level = F.col("level")
    period = (
        F.when(level == "year", F.format_string("%04d", "year"))
        .when(level == "quarter", F.format_string("%04d-Q%d", "year", "quarter"))
        .when(level == "month", F.format_string("%04d-%02d", "year", "month"))
    )
    labels = [
        ("segment", F.col("channel")),
        ("customer_id", F.col("segment")),
        ("level", period),
    ]
    aligned = [
        reports[name].withColumns(
            {"report": F.lit(name), "item": F.col(item), "detail": detail}
        )
        for name, (item, detail) in zip(HISTORICAL_REPORTS, labels, strict=True)
    ]
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned
    ).select(
        *("report", "item", "detail", "revenue", "order_count"),
        *("full_name", "effective_date", "expiration_date"),
    )


def _with_share(totals: DataFrame) -> DataFrame:
    # Materialize, or the scalar subquery would rerun the fact join without splitting hot keys.
    df = materialize(totals)
    grand_total = df.agg(F.sum("revenue")).scalar()
    return df.withColumn(
        "pct_share", money.rounded_percent_of(F.col("revenue"), grand_total)
    )
