"""Data quality queries for stored and incoming data."""

from pyspark.sql import DataFrame, SparkSession

from ordermart import star
from ordermart.operators import customers, feed, integrity, prices, products, quality
from ordermart.plans.output import cast_decimals_to_double
from ordermart.plans.sales import SalesDatasets
from ordermart.session import materialize
from ordermart.sources.tables import SourceTables
from ordermart.sources.warehouse import Warehouse


def dq_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear under more than one category."""
    return products.category_conflicts(SourceTables(spark, data_dir).lines)


def dedupe_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate order lines and log each removed duplicate as a data quality issue."""
    lines = SourceTables(spark, data_dir).lines.drop("product_name", "category")
    deduplicated = materialize(quality.deduplicate_lines(lines))
    issues = quality.duplicate_issues(lines, deduplicated)
    Warehouse(spark, out_dir).overwrite(star.DQ_DUPLICATE_LINES, issues)
    return deduplicated


def dq_duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate lines overstate each month's delivered revenue."""
    return cast_decimals_to_double(
        quality.duplicate_impact(SalesDatasets(spark, data_dir).delivered_lines)
    )


def dq_currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum delivered revenue per currency, flagging where a missing exchange rate defaults to 1."""
    return cast_decimals_to_double(
        quality.currency_exposure(SalesDatasets(spark, data_dir).delivered_orders)
    )


def dq_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key, not-null and foreign key violations per rule and key value."""
    source = SourceTables(spark, data_dir)
    feed_orders = feed.drop_redeliveries(source.feed)
    versions = source.legacy_customers
    return integrity.audit(
        {
            "line_null_order": integrity.find_null_keys(source.lines, "order_id"),
            "line_unknown_order": integrity.find_orphan_keys(
                source.lines, "order_id", source.headers
            ),
            "feed_null_order": integrity.find_null_keys(feed_orders, "order_id"),
            "feed_repeated_order": integrity.find_duplicate_keys(
                feed_orders, "order_id", ["batch_date"]
            ),
            "fact_unknown_customer": integrity.find_orphan_keys(
                source.legacy_facts, "customer_id", versions
            ),
            "customer_several_current": integrity.find_duplicate_keys(
                customers.current(versions), "customer_id"
            ),
        }
    )


def dq_currency_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing currencies or exchange rates, and missing or out-of-range discounts."""
    source = SourceTables(spark, data_dir)
    return quality.currency_and_discount_issues(source.headers, source.lines)


def dq_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legacy customers with SCD2 overlaps, gaps, empty intervals or invalid current flags."""
    return integrity.find_interval_violations(
        SourceTables(spark, data_dir).legacy_customers
    )


def dq_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the six known data quality issues by month."""
    source = SourceTables(spark, data_dir)
    return quality.monthly_scorecard(source.headers, source.lines)


def dq_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines priced at more than twice or less than half their product's median price."""
    return cast_decimals_to_double(
        prices.price_outliers(SourceTables(spark, data_dir).lines)
    )


def missing_price_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a missing price, each with its product's last known price."""
    return cast_decimals_to_double(
        prices.missing_prices(SourceTables(spark, data_dir).lines)
    )
