"""Queries that analyse segments, products, baskets, sales reps and geography."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import baskets, customers, facts, marts, products, segments
from ordermart.operators.label_groups import label_groups
from ordermart.plans.output import cast_decimals_to_double
from ordermart.plans.sales import SalesDatasets


def segment_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly delivered revenue by segment at the time of sale and by current segment."""
    sales = SalesDatasets(spark, data_dir)
    versions = customers.effective_versions(sales.headers)
    return cast_decimals_to_double(
        segments.restate_segment_revenue(sales.delivered_orders, versions)
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly segment migration counts and the average time spent in the prior segment."""
    return segments.count_segment_migrations(SalesDatasets(spark, data_dir).headers)


def segment_headcount_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each segment at every month end."""
    return segments.monthly_headcount(SalesDatasets(spark, data_dir).headers)


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue per category and year, with their category share."""
    sales = SalesDatasets(spark, data_dir)
    product_dim = products.dim_product(sales.lines)
    return cast_decimals_to_double(
        marts.top_products_by_category(sales.delivered_lines, product_dim)
    )


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per product with prior-month, prior-year and year-to-date values."""
    return cast_decimals_to_double(
        marts.product_growth(SalesDatasets(spark, data_dir).delivered_lines)
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention and revenue by cohort (month of first delivered order)."""
    return cast_decimals_to_double(
        marts.customer_cohorts(SalesDatasets(spark, data_dir).delivered_orders)
    )


def product_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by delivered revenue and return their cumulative share."""
    return cast_decimals_to_double(
        marts.product_pareto(SalesDatasets(spark, data_dir).delivered_lines)
    )


def category_discounts_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross revenue, discounts, returns and cancellations by category and channel."""
    sales = SalesDatasets(spark, data_dir)
    return cast_decimals_to_double(
        marts.revenue_bridge(sales.all_lines, products.dim_product(sales.lines))
    )


def sales_rep_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sales reps by delivered revenue within each quarter."""
    return cast_decimals_to_double(
        marts.sales_rep_ranking(SalesDatasets(spark, data_dir).delivered_orders)
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up delivered orders, customers, revenue and shipping by region, country and city."""
    sales = SalesDatasets(spark, data_dir)
    totals = facts.order_totals(facts.delivered(sales.headers), sales.lines)
    return cast_decimals_to_double(marts.geography_rollup(totals))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs delivered together at least three times, with their lift."""
    return baskets.product_pairs(_delivered_items(SalesDatasets(spark, data_dir)))


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent product itemsets with at least 0.1% support among delivered orders."""
    return baskets.frequent_bundles(_delivered_items(SalesDatasets(spark, data_dir)))


def category_label_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group category labels by shared products and propose a canonical label for each group."""
    return label_groups(SalesDatasets(spark, data_dir).lines)


def _delivered_items(sales: SalesDatasets) -> DataFrame:
    return baskets.basket_items(facts.delivered(sales.headers), sales.lines)
